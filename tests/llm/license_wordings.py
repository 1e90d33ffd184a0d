"""Synthetic test texts that declare, negate or only mention a license, worded differently from the templates."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

POSITIVE_CASES = {
    "This project is available under the MIT licence, see LICENSE for details.": [
        "MIT"
    ],
    "## License\n\nMIT © Ada Example": ["MIT"],
    "The code is MIT-licensed.": ["MIT"],
    '{"name": "left-pad", "license": "ISC"}': ["ISC"],
    "---\nlicense: mit\nlanguage: en\n---": ["MIT"],
    "license: cc-by-nc-sa-4.0": ["CC-BY-NC-SA-4.0"],
    'license = "MIT OR Apache-2.0"': ["Apache-2.0", "MIT"],
    "Dual licensed under the MIT and GPLv2 licenses.": ["GPL-2.0", "MIT"],
    "Released under MIT.": ["MIT"],
    "/* @license Apache-2.0 */": ["Apache-2.0"],
    "The ASF licenses this file to you under the Apache License,\n * Version 2.0 (the License)": [
        "Apache-2.0"
    ],
    "Distributed under Apache v2.": ["Apache-2.0"],
    "Classifier: License :: OSI Approved :: Apache Software License": [
        "LicenseRef-Apache"
    ],
    "Use of this source code is governed by a BSD-style license.": ["LicenseRef-BSD"],
    "It is distributed under the three-clause BSD license.": ["BSD-3-Clause"],
    "Covered by the New BSD License.": ["BSD-3-Clause"],
    "License: BSD-2-Clause": ["BSD-2-Clause"],
    "Licensed under GNU GPL v2 or later.": ["GPL-2.0"],
    "License: GPL-3+": ["GPL-3.0"],
    "You may copy it under the terms of version 2 of the GNU General Public License.": [
        "GPL-2.0"
    ],
    "# under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation;"
    " either\n# version 2.1 of the License, or (at your option) any later version.": [
        "LGPL-2.1"
    ],
    "The server is AGPLv3 licensed.": ["AGPL-3.0"],
    "This plugin is GPL licensed, like its host.": ["LicenseRef-GPL"],
    "This library comes under LGPL-3.0-or-later.": ["LGPL-3.0"],
    "Copy this manual under the terms of the GNU Free Documentation License, Version 1.3 or later.": [
        "GFDL-1.3"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Made available under the terms of the Eclipse Public License v1.0 which accompanies it.": [
        "EPL-1.0"
    ],
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": [
        "BSL-1.0"
    ],
    "Photo: Ada Example, CC BY-SA 2.0": ["CC-BY-SA-2.0"],
    "Text is available under the Creative Commons Attribution-Share Alike License 3.0; more": [
        "CC-BY-SA-3.0"
    ],
    "Shared under a Creative Commons Attribution Non-Commercial No Derivatives 4.0 licence.": [
        "CC-BY-NC-ND-4.0"
    ],
    "An open access article under the CC BY license.": ["LicenseRef-CC-BY"],
    "The data are released under CC0.": ["CC0-1.0"],
    "Map data is available under the Open Database License (ODbL).": ["ODbL-1.0"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "OFL-1.1"
    ],
    "Dedicated to everyone under the Unlicense.": ["Unlicense"],
    "(c) 2020 Example Ltd - ALL RIGHTS RESERVED": [ALL_RIGHTS_RESERVED],
    "It is not under the GPL but under the MIT License.": ["MIT"],
    "DO NOT EDIT\nLicensed under the zlib license": ["Zlib"],
    "Believe it or not\nLicensed under the EUPL-1.2": ["EUPL-1.2"],
    "This file is subject to the MPL-2.0.": ["MPL-2.0"],
    "The dataset has a CC0 license.": ["CC0-1.0"],
    "It comes with an MIT license.": ["MIT"],
    "See https://creativecommons.org/licenses/by-nc/4.0/deed.en": ["CC-BY-NC-4.0"],
    "We release our weights with the Apache 2.0 license.": ["Apache-2.0"],
    "We went with GPLv3 for this one.": ["GPL-3.0"],
    "Veröffentlicht unter der MIT-Lizenz.": ["MIT"],
}

NEGATIVE_CASES = [
    "The MIT License is the most popular one on code hosts.",
    "She studied under MIT professors.",
    "The site runs under Apache 2.4 on a BSD host.",
    "Er kam mit License Plates aus Ohio.",
    "Is it compatible with the GPL?",
    "Critics say that the GPL is viral.",
    "This file is not released under the GPLv3 or the MIT License.",
    "It is no longer distributed under the\nApache License 2.0.",
    "Licensed under neither the GPL nor the LGPL.",
    "Not all rights reserved seats are taken.",
    "Licensed under BSD-3-Clause-Clear-Custom.",
    "Please CC by tomorrow everyone who holds a license.",
    "The House of Commons reserved its permission.",
]
