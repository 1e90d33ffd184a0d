"""Split hot keys: large groups of dissimilar lines that share a segment, such as templated URLs and log lines.

With one more segment than allowed edits, a similar line contains at least one segment unchanged, wherever the split
points are. A hot group can therefore be re-segmented into much smaller subgroups, using split points that spread the
varying text across the segments. Split points are chosen from a sample, which affects only performance.

Each member of a `group` is a line (`node`, `length`) with its current cluster (`root`, `is_outsider`). Members on the
probe side (`seek`) must be compared with those on the target side (`sought`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pipwise.llm.batches import to_code_points, decoded
from pipwise.plans.joins import union_by_name
from pipwise.runtime import Setting, Stage

# Split a group if that is estimated to eliminate more than this many candidate pairs per member, counting both sides.
HOT_KEY_PAIR_THRESHOLD = Setting("spark.pipwise.crowdPairs", 2**5)

_SAMPLE_LINES = 48
_SAMPLE_CHARS = 2**18
_CANDIDATE_SPLIT_POINTS = 32

# If a sampled pair differs in n characters of a segment, other pairs are assumed to match with this probability ** n.
_MATCH_PROBABILITY = 1 / 32
_MATCH_PROBABILITY_POWERS = _MATCH_PROBABILITY ** np.arange(24, dtype=np.float32)

_SUBGROUP_TYPE = pa.struct({"part": pa.int64(), "is_own": pa.bool_()})


def split_hot_keys(members: DataFrame, lines: DataFrame, stage: Stage) -> DataFrame:
    """Split hot groups so that every probe still shares a group with each target that is similar to it.

    Both inputs must be staged. `members` also needs each line's `edits`, and `lines` needs `node` and `text`. The
    result adds each group's `seekers` and `targets` counts and `longest` line length to its members. A hot group is
    left intact if no split would reduce its pairs, e.g. when each line differs from one original at a single, distinct
    position.
    """
    columns, finalized = members.columns, []
    members = members.withColumn("pairs_before", F.lit(float("inf")))
    pair_count = _pairs()
    overhead = HOT_KEY_PAIR_THRESHOLD.of(members.sparkSession) * (
        F.col("seekers") + F.col("targets")
    )
    while True:
        groups = stage(_groups(members))
        hot_groups = groups.filter(
            (pair_count > overhead) & (pair_count <= 0.75 * F.col("pairs_before"))
        )
        sizes = groups.select("group", "seekers", "targets", "longest")
        if not hot_groups.isEmpty():
            hot_groups = stage(_with_split_points(hot_groups, members, lines)).filter(
                pair_count * (1 - F.col("share_left")) > overhead
            )
        if hot_groups.isEmpty():
            return union_by_name(
                [*finalized, members.select(*columns).join(sizes, "group")]
            )
        finalized.append(
            members.select(*columns).join(
                stage(sizes.join(hot_groups, "group", "left_anti")), "group"
            )
        )
        members = stage(
            _assign_subgroups(members.select(*columns), hot_groups, lines).select(
                *columns, "pairs_before"
            )
        )


def best_cuts(
    seekers: Sequence[str], targets: Sequence[str], edits: int
) -> tuple[list[int], float]:
    """Return the bounds of the `edits` + 1 segments that minimize candidate pairs, and the estimated fraction left."""
    sampled_pairs = *zip(seekers, cycle(targets[::-1])), *zip(
        cycle(seekers), targets[1:]
    )
    pairs = [(probe, target) for probe, target in sampled_pairs if probe != target]
    if not pairs:
        return [], 1.0
    width = max(len(line) for pair in pairs for line in pair) + edits + 1
    probe_matrix = _to_code_point_matrix(
        ["\n" * edits + probe for probe, _ in pairs], width + 2 * edits
    )
    target_matrix = _to_code_point_matrix([target for _, target in pairs], width)
    mismatches = np.stack(
        [
            probe_matrix[:, shift : shift + width] != target_matrix
            for shift in range(2 * edits + 1)
        ]
    )

    cumulative_mismatches = np.cumsum(mismatches.sum(axis=1).min(axis=0))
    quantiles = (
        np.searchsorted(
            cumulative_mismatches,
            np.linspace(0, cumulative_mismatches[-1], _CANDIDATE_SPLIT_POINTS),
        )
        + 1
    )
    split_points = np.union1d(quantiles, np.linspace(0, width, edits + 2).astype(int))
    prefix_sums = np.insert(
        np.add.reduceat(mismatches, split_points[:-1], axis=2, dtype=np.int32).cumsum(
            axis=2
        ),
        0,
        0,
        axis=2,
    )
    match_probs = np.stack(
        [
            _MATCH_PROBABILITY_POWERS.take(
                sums[:, None] - sums[:, :, None], mode="clip"
            ).mean(axis=0)
            for sums in prefix_sums
        ]
    )
    match_probs[:, np.tri(len(split_points), dtype=bool)] = np.inf

    costs, paths = np.where(split_points == 0, 0, np.inf), [[0]] * len(split_points)
    for segment in range(edits + 1):
        candidate_costs = costs[:, None] + match_probs[
            edits - segment : edits + segment + 1
        ].sum(axis=0)
        costs = candidate_costs.min(axis=0)
        paths = [
            [*paths[start], int(end)]
            for start, end in zip(candidate_costs.argmin(axis=0), split_points)
        ]
    return paths[-1], float(costs[-1])


def iter_segments(
    line: str, cuts: Sequence[int], seek: bool
) -> Iterator[tuple[int, int, str]]:
    """Yield (index, shift, text) for a line's segments. With `seek`, segment i is shifted up to i positions each way.

    This is sufficient because, for some i, segment i is unchanged and preceded by exactly i edits.
    """
    padded = line.ljust(cuts[-1] + len(cuts), "\n")
    for index, (start, end) in enumerate(pairwise(cuts)):
        for shift in range(-index, index + 1) if seek else [0]:
            yield index, shift, padded[start + shift : end + shift]


def _to_code_point_matrix(lines: Sequence[str], width: int) -> np.ndarray:
    return to_code_points("".join(line.ljust(width, "\n") for line in lines)).reshape(
        -1, width
    )


def _decode_and_strip(samples: pa.ListArray) -> Iterator[list[str]]:
    return (
        [decoded(line).strip() for line in sample] for sample in samples.to_pylist()
    )


def _pairs() -> Column:
    return F.col("seekers").cast("double") * F.col("targets")


def _groups(members: DataFrame) -> DataFrame:
    """Return statistics for groups that could still link clusters, deduplicating groups with identical members."""
    member_hash = F.xxhash64("node", "is_outsider", "seek", "sought").cast(
        "decimal(20, 0)"
    )
    aggregations = {
        "seekers": F.count_if("seek"),
        "targets": F.count_if("sought"),
        "longest": F.max("length"),
        "most_edits": F.max("edits"),
        "pairs_before": F.min("pairs_before"),
        "lowest_hash": F.min(F.xxhash64("node")),
    }
    groups = members.groupBy("group").agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.sum(member_hash).alias("members"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    unresolved = groups.filter("is_mixed AND seekers > 0 AND targets > 0")
    return (
        unresolved.groupBy("members")
        .agg(*(F.max(name).alias(name) for name in ("group", *aggregations)))
        .drop("members")
    )


def _with_split_points(
    hot_groups: DataFrame, members: DataFrame, lines: DataFrame
) -> DataFrame:
    def choose_split_points(
        seekers: pa.Array, targets: pa.Array, edits: pa.Array
    ) -> pa.Array:
        splits = map(
            best_cuts,
            _decode_and_strip(seekers),
            _decode_and_strip(targets),
            edits.to_pylist(),
        )
        return pa.array(
            splits,
            pa.struct({"cuts": pa.list_(pa.int32()), "share_left": pa.float64()}),
        )

    def is_sampled(role_col: str, count_col: str) -> Column:
        sample_size = F.greatest(
            F.least(F.lit(_SAMPLE_LINES), _SAMPLE_CHARS / F.col("longest")), F.lit(4)
        )
        return (
            F.col(role_col)
            & (F.pmod(F.xxhash64("node"), F.col(count_col)) < sample_size)
        ).alias(role_col)

    def collect_sample(role_col: str) -> Column:
        return F.collect_list(F.when(F.col(role_col), F.col("text").cast("binary")))

    hot_members = members.select("group", "node", "seek", "sought").join(
        hot_groups, "group"
    )
    flagged = hot_members.select(
        *hot_groups.columns,
        "node",
        is_sampled("seek", "seekers"),
        is_sampled("sought", "targets"),
    )
    sampled_lines = flagged.filter("seek OR sought").join(
        lines.select("node", "text"), "node"
    )
    best_split = F.arrow_udf(choose_split_points, "cuts array<int>, share_left double")(
        collect_sample("seek"), collect_sample("sought"), "most_edits"
    )
    return (
        sampled_lines.groupBy(*hot_groups.columns)
        .agg(best_split.alias("choice"))
        .select(*hot_groups.columns, "choice.*")
    )


def _assign_subgroups(
    members: DataFrame, hot_groups: DataFrame, lines: DataFrame
) -> DataFrame:
    """Segment each hot group's lines at its `cuts` and assign them to one subgroup per segment index and text.

    Lines from one template share several segments, so they form several hot groups with nearly the same members. Such
    groups usually have the same minimum member hash too. They are merged first, which can only add candidate pairs.
    """

    def get_subgroups(
        group: int, text: bytes, cuts: Sequence[int], seek: bool
    ) -> list[tuple[int, bool]]:
        is_own_by_key = {}
        for index, shift, segment in iter_segments(decoded(text).strip(), cuts, seek):
            key = (
                xxhash.xxh3_64_intdigest(f"{group} {index} {segment}".encode()) - 2**63
            )
            is_own_by_key[key] = is_own_by_key.get(key) or shift == 0
        return list(is_own_by_key.items())

    def get_batch_subgroups(
        groups: pa.Array, texts: pa.Array, cuts: pa.Array, seek: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                get_subgroups,
                *(column.to_pylist() for column in (groups, texts, cuts, seek)),
            ),
            pa.list_(_SUBGROUP_TYPE),
        )

    largest_group = F.max(
        F.struct(_pairs().alias("pairs_before"), F.col("group").alias("united"), "cuts")
    )
    group_mapping = hot_groups.select(
        "group",
        largest_group.over(Window.partitionBy("lowest_hash", "most_edits")).alias(
            "largest"
        ),
    )
    remapped = members.join(
        group_mapping.select("group", "largest.*"), "group"
    ).withColumn("group", F.col("united"))
    roles = ("seek", "sought")
    hot_members = remapped.groupBy(*remapped.drop(*roles).columns).agg(
        *(F.bool_or(role).alias(role) for role in roles)
    )
    subgroups = F.arrow_udf(
        get_batch_subgroups, from_arrow_type(pa.list_(_SUBGROUP_TYPE))
    )("group", F.col("text").cast("binary"), "cuts", "seek")
    exploded = hot_members.join(lines.select("node", "text"), "node").select(
        "*", F.inline(subgroups)
    )
    return exploded.withColumns(
        {"group": F.col("part"), "sought": F.col("sought") & F.col("is_own")}
    )
