"""A Spark session with low thresholds, so small inputs exercise the code paths for large corpora."""

import pytest

from pipwise.llm.components import LINKS_PER_TASK
from pipwise.llm.jaccard import FREQUENCY_BUCKETS
from pipwise.llm.line_crowds import HOT_KEY_PAIR_THRESHOLD
from pipwise.llm.linking import PAIRS_PER_KEY, TILE_SIDE
from pipwise.llm.neighbours import BLOCK_BYTES
from pipwise.plans.joins import BROADCAST_BYTES


@pytest.fixture(scope="session")
def crowded(spark):
    session = spark.newSession()
    limits = {
        BROADCAST_BYTES: 0,
        LINKS_PER_TASK: 60,
        FREQUENCY_BUCKETS: 500,
        PAIRS_PER_KEY: 0,
        TILE_SIDE: 8,
    }
    limits |= {HOT_KEY_PAIR_THRESHOLD: 2, BLOCK_BYTES: 4000}
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session
