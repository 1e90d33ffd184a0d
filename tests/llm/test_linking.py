"""Tests for the utilities shared by the similarity joins."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pipwise.llm.components import LINKS_PER_TASK, connected_components
from pipwise.llm.postings import find_shared_postings
from pipwise.runtime import staging
from tests.helpers import settings, sorted_tuples
from tests.llm.corpus import classes


@pytest.mark.parametrize("links_per_task", [1000, 5])
def test_connected_components_of_chains_stars_and_loops(spark, links_per_task):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    edges += [
        (7000, 7000),
        (2**62, 900),
        (900, 2**62),
        *((node, node + 1) for node in range(100, 112)),
    ]
    with settings(spark, {LINKS_PER_TASK.key: links_per_task}), staging(
        spark, "test"
    ) as stage:
        edges_df = stage(
            spark.createDataFrame(pa.table(dict(zip(("one", "other"), zip(*edges)))))
        )
        actual = sorted_tuples(connected_components(edges_df, stage), "node", "root")
    expected = classes({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_returns_only_shared_keys_and_spreads_hot_key_across_partitions(crowded):
    rng = random.Random(1)
    keys = [
        [-7] * (node % 2) + rng.sample(range(5000), rng.randrange(4))
        for node in range(2000)
    ]
    key_counts = Counter(key for node_keys in keys for key in node_keys)
    packed_keys = [np.array(node_keys, np.int64).tobytes() for node_keys in keys]
    nodes_df = crowded.createDataFrame(
        pa.table({"node": range(2000), "keys": packed_keys})
    )
    with settings(crowded, {"spark.sql.adaptive.enabled": "false"}):
        actual = sorted_tuples(
            find_shared_postings(nodes_df, key_counts.total()).selectExpr(
                "*", "spark_partition_id()"
            )
        )
    expected = [
        (key, node, pos)
        for node, node_keys in enumerate(keys)
        for pos, key in enumerate(node_keys)
        if key_counts[key] > 1
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    assert (
        max(
            Counter(
                partition_id for key, _, _, partition_id in actual if key == -7
            ).values()
        )
        < 400
    )
