"""Templates for common license notices, each mapped to the license's SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice template for a `license`. If `is_name` is set, it only matches in a sentence that grants the license."""

    license: str
    text: str
    is_name: bool = False


# Placeholder for the licenses listed in the SPDX expression after the tag.
SPDX_TAG = Template("SPDX", "SPDX-License-Identifier")

# Identifiers with this prefix are not on the SPDX list. Most of them name a license but not its version.
LICENSE_REF_PREFIX = "LicenseRef-"

# License names and aliases as they appear in prose.
_LICENSE_NAMES = {
    "0BSD": ("0BSD", "Zero-Clause BSD License", "BSD Zero Clause License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache Software License 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "BSD-2",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "3-Clause BSD License",
        "BSD-3",
        "New BSD",
        "Modified BSD",
        "Revised BSD",
    ),
    "BSL-1.0": (
        "Boost Software License, Version 1.0",
        "Boost Software License",
        "BSL-1.0",
    ),
    "BUSL-1.1": ("Business Source License 1.1", "BUSL-1.1"),
    "CC0-1.0": (
        "CC0 1.0",
        "CC0",
        "Creative Commons Zero version 1.0",
        "Creative Commons Zero",
    ),
    "CDDL-1.0": ("Common Development and Distribution License 1.0", "CDDL 1.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL 2.0"),
    "EUPL-1.2": ("European Union Public License 1.2", "EUPL 1.2"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "Expat License"),
    "MIT-0": ("MIT-0", "MIT No Attribution"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "ODbL-1.0": (
        "Open Database License 1.0",
        "Open Database License",
        "ODbL 1.0",
        "ODbL",
    ),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "OFL 1.1"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL",),
    "Zlib": ("zlib License",),
    f"{LICENSE_REF_PREFIX}Apache": ("Apache License", "Apache Software License"),
    f"{LICENSE_REF_PREFIX}BSD": ("BSD License",),
    f"{LICENSE_REF_PREFIX}MPL": ("Mozilla Public License",),
}

# GNU licenses: abbreviation -> (title, versions).
_GNU_LICENSES = {
    "GPL": ("General Public", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public", ("2.1", "3.0")),
    "AGPL": ("Affero General Public", ("3.0",)),
    "GFDL": ("Free Documentation", ("1.2", "1.3")),
}
_GNU_NAME_FORMATS = (
    "{name}, version {version}",
    "version {version} of the {name}",
    "{name} as published by the Free Software Foundation, either version {version}",
)

# Creative Commons conditions: abbreviation -> full name.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""

_MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT_PREFIXES = (
    "Neither the name of the copyright holder nor the names of its contributors may",
    "The name of the author may not",
)
_BSD_ENDORSEMENT = "be used to endorse or promote products derived from this software without specific prior written"

# In English, German, French (with and without accents), Spanish, Portuguese, Italian and Dutch.
_RIGHTS_RESERVED_NOTICES = (
    "All rights reserved.",
    "Alle Rechte vorbehalten.",
    "Tous droits réservés.",
    "Tous droits reserves.",
    "Todos los derechos reservados.",
    "Todos os direitos reservados.",
    "Tutti i diritti riservati.",
    "Alle rechten voorbehouden.",
)

_GRANT_TEMPLATES = (
    Template(
        "MIT", f"{_MIT_GRANT}, subject to the following conditions: {_MIT_CONDITION}"
    ),
    Template("MIT", f"{_MIT_GRANT}, subject to the following conditions"),
    Template("MIT-0", _MIT_GRANT),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}"),
    Template("0BSD", _ISC_GRANT),
    Template("BSD-2-Clause", _BSD),
    *(
        Template("BSD-3-Clause", f"{_BSD} {prefix} {_BSD_ENDORSEMENT} permission.")
        for prefix in _BSD_ENDORSEMENT_PREFIXES
    ),
    Template("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Template("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    Template("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(f"{LICENSE_REF_PREFIX}All-Rights-Reserved", notice)
        for notice in _RIGHTS_RESERVED_NOTICES
    ),
)


def _gnu_name_variants(short_name: str) -> tuple[str, ...]:
    title, _ = _GNU_LICENSES[short_name]
    return short_name, f"{title} License", f"{title} License ({short_name})"


TEMPLATES = (
    *_GRANT_TEMPLATES,
    SPDX_TAG,
    *(
        Template(license_id, name, True)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(
            f"{short_name}-{version}",
            name_format.format(name=name, version=version),
            True,
        )
        for short_name, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for name in _gnu_name_variants(short_name)
        for name_format in _GNU_NAME_FORMATS
    ),
    *(
        Template(LICENSE_REF_PREFIX + short_name, name, True)
        for short_name in _GNU_LICENSES
        for name in _gnu_name_variants(short_name)
    ),
    *(
        Template(
            (
                f"CC-{short_name}-{version}"
                if version
                else f"{LICENSE_REF_PREFIX}CC-{short_name}"
            ),
            f"{name} {version}".strip(),
            True,
        )
        for short_name, full_name in _CC_LICENSES.items()
        for version in (*_CC_VERSIONS, "")
        for name in (
            f"CC {short_name}",
            f"Creative Commons {short_name}",
            f"Creative Commons {full_name}",
        )
    ),
    *(
        Template(
            f"CC-{short_name}-{version}",
            f"creativecommons.org/licenses/{short_name.lower()}/{version}",
        )
        for short_name in _CC_LICENSES
        for version in _CC_VERSIONS
    ),
)

# Every notice contains or is adjacent to a word with one of these prefixes. Uppercase entries are case-sensitive.
CUES = (
    *"licen unlicen sublicen copyright reserved permission redistribut commons unencumbered apache".split(),
    *"creativecommons gpl lgpl agpl gfdl bsd cddl eupl odbl wtfpl cc0 cc-by MIT ISC MPL EPL CC".split(),
    *"lizenz vorbehalten droits reservados riservati voorbehouden".split(),
)

# Words that a notice may add or omit and still match a template.
STOP_WORDS = frozenset(
    "the a an of either version gnu license licensed under terms".split()
)

# Words that distinguish one license name from another.
QUALIFIERS = frozenset(
    "lesser library affero nc nd sa noncommercial noderivatives sharealike".split()
)

# Words that change what a notice grants, so a match must not insert or delete them.
DECISIVE_WORDS = QUALIFIERS | {"not", "no", "never", "neither", "non", "except"}

# Words that introduce a license grant, and the connectives allowed between them and the license name.
INTRO_WORDS = frozenset(
    "under license licensed licensing terms governed covered subject pursuant accordance compliance"
    " released distributed published provided marked comes ships has carries uses adopts".split()
)
CONNECTIVES = STOP_WORDS | frozenset(
    "and or both by to with is as at your option conditions following standard permissive open source osi approved"
    " name type only later any".split()
)

# Words that unambiguously refer to a license. A name without one requires one of GRANT_WORDS in its sentence.
LICENSE_WORDS = frozenset(
    "gpl lgpl agpl gfdl mpl epl cddl eupl odbl wtfpl unlicense clause cc commons".split()
)
GRANT_WORDS = frozenset(
    "license licensed licensing released distributed published available provided offered shared terms copyright"
    " covered governed subject code software".split()
)

# Words that negate a notice, and the words allowed between the negation and the notice.
NEGATION_WORDS = frozenset("not never longer no neither nor non without".split())
NEGATION_SCOPE_WORDS = (CONNECTIVES - {"only"}) | INTRO_WORDS
NEGATION_SCOPE_WORDS |= frozenset(
    "available provided offered shared be been being made yet currently actually".split()
)

# License grant and negation vocabulary in German, French, Spanish, Portuguese, Italian and Dutch.
_TRANSLATIONS = {
    "license": "lizenz licencia licença licenza licentie",
    "licensed": "lizenziert licencié licenciée licenciado licenciada gelicentieerd",
    "published": "veröffentlicht publié publiée publicado publicada pubblicato pubblicata gepubliceerd",
    "distributed": "verbreitet distribué distribuée distribuido distribuye distribuído distribuito verspreid",
    "under": "unter sous bajo sob sotto onder",
    "terms": "bedingungen termes términos termos termini voorwaarden",
    "the": "der den la les",
    "a": "einer une una uma een",
    "of": "de da della van",
    "or": "oder ou",
    "not": "nicht pas não niet",
    "version": "versión versão versione versie",
}

# Maps spelling variants and translations to their canonical form.
CANONICAL_SPELLINGS = {
    **{
        word: english
        for english, words in _TRANSLATIONS.items()
        for word in words.split()
    },
    "licence": "license",
    "licences": "license",
    "licenses": "license",
    "licenced": "licensed",
    "relicensed": "licensed",
    "v": "version",
    "ver": "version",
    "two": "2",
    "three": "3",
    "cannot": "not",
    "noderivs": "noderivatives",
    "noderivativeworks": "noderivatives",
}
