"""Exact similarity joins over an inverted index that scale even when a third of the items are near-duplicates.

An item is a row with these columns:

- `node`, a unique bigint, and `origin`, which identifies the item's source and defines the sort order;
- `digest`, equal for exact duplicates;
- `keys`, 64-bit hashes packed into one binary value, some of which similar items are guaranteed to share;
- `profile`, a small struct used to prune most dissimilar pairs without reading their texts.

Exact duplicates are separated first. For clustering, each item is then compared with the leader of one of its keys,
which resolves a large group of near-duplicates in linear time. Only pairs that are still in different clusters reach
the exhaustive join, which runs in tiles of bounded size. No link that could change a cluster is missed.
"""

from __future__ import annotations

import itertools
import math
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.components import connected_components, map_to_roots
from pipwise.llm.postings import KEY_BYTES, find_shared_postings
from pipwise.plans.joins import split_by_id
from pipwise.runtime import Setting, Stage

# Items that share a key are compared in tiles with about this many items per side.
TILE_SIDE = Setting("spark.pipwise.tileSide", 2**10)

# More leader rounds are tried while the exhaustive join would compare more than this many pairs per input key.
PAIRS_PER_KEY = Setting("spark.pipwise.pairsPerKey", 2**7)


class Similarity(Protocol):
    """Interface for the similarity measure used by a join. The `one` and `other` arguments are profiles."""

    def could_link(self, one: Column, other: Column) -> Column:
        """Prefilter a pair, returning false only if the two items cannot be similar."""

    def matches_needed(self, one: Column, other: Column) -> Column:
        """Return the minimum number of keys the two items must share to be similar."""

    def texts(self, items: DataFrame) -> DataFrame:
        """Return `node` and `text` for the items identified by `node` and `origin`."""

    def are_similar(self, left_text: Column, right_text: Column) -> Column:
        """Apply the exact similarity check to two texts."""

    def join_tiles(
        self, postings: DataFrame, items: DataFrame, stage: Stage
    ) -> DataFrame:
        """Return staged links (`one`, `other`) connecting all similar items paired by `replicate_to_tiles(postings)`."""


def find_duplicate_members(
    items: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return `node` and `origin` for all but the first item in each cluster, with that item's origin as `first`.

    A cluster is a connected component of the similarity graph. `items` must be staged.
    """
    copies = _copies(items, F.min("node"), stage)
    clusters = _cluster_items(items, copies, similarity, stage)
    assignments = stage(map_to_roots(copies, "root", clusters).unionByName(clusters))
    all_assignments = assignments.unionByName(
        assignments.select("root").distinct().withColumn("node", F.col("root"))
    )
    members = stage(items.select("node", "origin").join(all_assignments, "node"))
    first_members = stage(
        members.groupBy("root").agg(F.min(F.struct("origin", "node")).alias("head"))
    )
    duplicates = members.join(first_members, "root").filter(
        F.col("node") != F.col("head.node")
    )
    return duplicates.select("node", "origin", F.col("head.origin").alias("first"))


def all_links(items: DataFrame, similarity: Similarity, stage: Stage) -> DataFrame:
    """Return the origins (`one`, `other`) of all links from the exhaustive join, skipping the leader rounds.

    Each exact duplicate is linked only to its first occurrence and flagged with `is_copy`.
    """
    copies = _copies(items, F.min_by("node", "origin"), stage)
    postings, _ = _build_postings(items, copies, stage)
    postings, _ = _unresolved_postings(postings, stage)
    links = similarity.join_tiles(postings, items, stage)
    links = links.withColumn("is_copy", F.lit(False)).union(
        copies.select("root", "node", F.lit(True))
    )
    pairs = _join_both_endpoints(links, items, "origin")
    origin_cols = "one_origin", "other_origin"
    return pairs.select(
        F.least(*origin_cols).alias("one"),
        F.greatest(*origin_cols).alias("other"),
        "is_copy",
    )


def replicate_to_tiles(postings: DataFrame) -> DataFrame:
    """Replicate each posting to every `tile` it belongs to within its key.

    Within a tile, `probe` postings are to be compared with `probed` postings. Across all tiles, each item outside the
    key's largest cluster is paired exactly once with each item that has the key.
    """
    tile_side = F.lit(TILE_SIDE.of(postings.sparkSession))
    return in_tiles(
        postings,
        F.col("is_outsider"),
        F.lit(True),
        F.col("outsiders") / tile_side,
        F.col("holders") / tile_side,
    )


def in_tiles(
    members: DataFrame, seek: Column, sought: Column, columns: Column, rows: Column
) -> DataFrame:
    """Hash a group's `seek` members across tile `columns` and `sought` members across `rows`, rounding both counts up."""
    rows, columns = F.ceil(rows), F.ceil(columns)
    row, column = (F.pmod(F.xxhash64("node"), count) for count in (rows, columns))
    row_tiles = F.sequence(row * columns, row * columns + columns - 1)
    column_tiles = F.sequence(column, rows * columns - 1, columns)
    tiles = (
        F.when(seek & sought, F.array_union(row_tiles, column_tiles))
        .when(seek, column_tiles)
        .otherwise(row_tiles)
    )
    roles = {
        "probe": seek & (F.col("tile") % columns == column),
        "probed": sought & (F.call_function("div", F.col("tile"), columns) == row),
    }
    return members.withColumn("tile", F.explode(tiles)).withColumns(roles)


def verified(
    pairs: DataFrame, items: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Stage and return the `pairs` that pass the exact check. Only the candidates' texts are fetched and shuffled."""
    pairs = stage(pairs)
    if pairs.isEmpty():
        return pairs
    texts = stage(
        lookup_texts(
            pairs.select(F.explode(F.array("one", "other")).alias("node")),
            items,
            similarity,
        )
    )
    similar_pairs = _join_both_endpoints(pairs, texts, "text").filter(
        similarity.are_similar(F.col("one_text"), F.col("other_text"))
    )
    return stage(similar_pairs.select("one", "other"))


def lookup_texts(
    nodes: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `node` and `text` for the items listed in `nodes`."""
    return similarity.texts(
        items.select("node", "origin").join(nodes.select("node"), "node", "left_semi")
    )


def hamming_distance(one: Column, other: Column, words: int) -> Column:
    """Return the number of bits that differ between two bigint arrays."""
    return sum(F.bit_count(one[word].bitwiseXOR(other[word])) for word in range(words))


def _copies(items: DataFrame, root_agg: Column, stage: Stage) -> DataFrame:
    """Map each exact duplicate `node` to the representative `root` selected by the `root_agg` aggregate."""
    groups = items.groupBy("digest").agg(
        root_agg.alias("root"), F.count("*").alias("size")
    )
    representatives = stage(groups.filter(F.col("size") > 1).drop("size"))
    copies = (
        items.select("digest", "node")
        .join(representatives, "digest")
        .filter(F.col("node") != F.col("root"))
    )
    return stage(copies.select("node", "root"))


def _build_postings(
    items: DataFrame, copies: DataFrame, stage: Stage
) -> tuple[DataFrame, int]:
    """Return shared-key postings for the deduplicated items, each as its own `root`, and the total input key count."""
    key_count = (
        items.select(F.sum(F.octet_length("keys"))).first()[0] or 0
    ) // KEY_BYTES
    _, unique_items = split_by_id(items.select("node", "keys"), copies, "node")
    return (
        stage(find_shared_postings(unique_items, key_count)).withColumn(
            "root", F.col("node")
        ),
        key_count,
    )


def _cluster_items(
    items: DataFrame, copies: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    postings, key_count = _build_postings(items, copies, stage)
    postings = postings.withColumn("is_outsider", F.lit(True))
    links, previous_pair_count = None, math.inf
    for iteration in itertools.count():
        new_links = verified(
            _leader_candidate_pairs(postings, items, similarity, iteration, stage),
            items,
            similarity,
            stage,
        )
        links = new_links if links is None else links.unionByName(new_links)
        remapped = map_to_roots(
            postings.select("key", "node", "place", "root"),
            "root",
            connected_components(links, stage),
        )
        postings, pair_count = _unresolved_postings(stage(remapped), stage)
        if (
            pair_count <= PAIRS_PER_KEY.of(items.sparkSession) * key_count
            or pair_count > previous_pair_count / 2
        ):
            break
        # Stage the postings so the upstream join can split a skewed key before they are grouped by that key.
        postings = stage(postings)
        previous_pair_count = pair_count
    return connected_components(
        links.unionByName(similarity.join_tiles(postings, items, stage)), stage
    )


def _leader_candidate_pairs(
    postings: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    iteration: int,
    stage: Stage,
) -> DataFrame:
    """Pair each item with at most one leader: of those passing the prefilter, the one that leads most of its keys.

    A key's leader is chosen from its `is_outsider` postings. The first iteration picks the item with that key earliest
    in its key list; later iterations pick pseudo-randomly.
    """
    precedence = F.hash(F.lit(iteration), "node") + (
        F.col("place").cast("long") * 2**32 if iteration == 0 else 0
    )
    leader_aggs = F.min_by("node", precedence).alias("other"), F.min_by(
        "root", precedence
    ).alias("other_root")
    leaders = stage(postings.filter("is_outsider").groupBy("key").agg(*leader_aggs))
    followers = postings.join(leaders, "key").filter(
        F.col("root") != F.col("other_root")
    )
    shared_key_counts = followers.groupBy(F.col("node").alias("one"), "other").agg(
        F.count("*").alias("votes")
    )
    item_profile = F.col("one_profile")
    leader_profile = F.col("other_profile")
    candidates = _join_both_endpoints(shared_key_counts, items, "profile").filter(
        similarity.could_link(item_profile, leader_profile)
        & (F.col("votes") >= similarity.matches_needed(item_profile, leader_profile))
    )
    return candidates.groupBy("one").agg(F.max_by("other", "votes").alias("other"))


def _unresolved_postings(postings: DataFrame, stage: Stage) -> tuple[DataFrame, float]:
    """Return postings whose key spans multiple clusters, and the number of pairs the exhaustive join would compare.

    Adds `holders` (items with the key), `outsiders` (those outside its largest cluster) and the `is_outsider` flag.
    """
    cluster_counts = postings.groupBy("key", "root").count()
    key_stats = cluster_counts.groupBy("key").agg(
        F.max_by("root", "count").alias("largest"),
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    key_stats = stage(key_stats.filter(F.col("outsiders") > 0))
    pair_count = (
        key_stats.select(
            F.sum(F.col("holders").cast("double") * F.col("outsiders"))
        ).first()[0]
        or 0
    )
    return (
        postings.join(key_stats, "key").withColumn(
            "is_outsider", F.col("root") != F.col("largest")
        ),
        pair_count,
    )


def _join_both_endpoints(
    pairs: DataFrame, node_lookup: DataFrame, column: str
) -> DataFrame:
    """Look up `column` for both endpoints. `other` is skewed toward leaders, so join it first while rows are narrow."""
    for endpoint in ("other", "one"):
        pairs = pairs.join(
            node_lookup.select(
                F.col("node").alias(endpoint),
                F.col(column).alias(f"{endpoint}_{column}"),
            ),
            endpoint,
        )
    return pairs
