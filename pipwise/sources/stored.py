"""A transactional Parquet table that incremental and streaming jobs can update without a full rewrite.

Each write stores only its own rows, as a new layer, and then publishes a small commit file listing the active layers.
Readers always see a consistent snapshot. The commit also records the load position, so a batch replayed after a
restart is detected. Only one writer at a time is supported.

Keyed tables are merged on read, returning the rows with the highest version for each key. Newer layers are compacted
periodically; an older layer is included only once the newer ones reach a set fraction of its size.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipwise import filesystem
from pipwise.errors import MissingSourceError
from pipwise.functions.sql import create_empty_df, extend
from pipwise.operators.versions import get_latest_rows, upsert
from pipwise.runtime import repartition_for_write

# Compaction runs when the layer count exceeds this threshold.
MAX_LAYERS = 16

# Compaction skips a layer that is more than this many times the total size of the newer layers.
_SIZE_RATIO = 4

_PART = "part"
_VERSION = "_version"
_DATA = "data-"

# Load progress: a batch ID, or a list of integers compared lexicographically.
Position = int | list[int]

logger = logging.getLogger(__name__)


class StoredTable:
    """The table at `location`, as of its latest commit."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        num_commits = _count_commits(spark, self.location)
        if not num_commits:
            raise MissingSourceError(f"no table at {location}")
        self._state = json.loads(
            filesystem.read_text(spark, _commit_file(self.location, num_commits - 1))
        )

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether a table exists at `location`."""
        return filesystem.exists(spark, _commit_file(location, 0))

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        version: str | None = None,
        partition: str | None = None,
    ) -> StoredTable:
        """Open the table, or create an empty one if it doesn't exist. An existing table keeps its schema and layout.

        `version` is the column that determines precedence among rows with equal `keys`; the default is last-write-wins.
        `partition` is a SQL expression that must return a non-null integer or date, identical for equal keys.
        """
        if not cls.exists(spark, location):
            schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            ).toNullable()
            layout = {
                "keys": list(keys),
                "version": version or _VERSION,
                "partition": partition,
            }
            state = {
                "schema": schema.add(_VERSION, "long").jsonValue(),
                "number": 0,
                "position": None,
                "layers": [],
            }
            filesystem.write_text_atomic(
                spark, _commit_file(location, 0), json.dumps(layout | state)
            )
        return cls(spark, location)

    @property
    def position(self) -> Position | None:
        """The load position recorded by the latest write that specified one."""
        return self._state["position"]

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition value, as a string."""
        return f"string({self._state['partition'] or 0})"

    def has_reached(self, position: Position | None) -> bool:
        """Return whether the write at `position` has already been committed."""
        return (
            position is not None
            and self.position is not None
            and position <= self.position
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of `partitions` (default: all), dropping internal columns prefixed with `_`."""
        df = self._current(self._state["layers"], partitions)
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def look_up(
        self,
        key_filter: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the current rows for a few keys, with all columns. `key_filter` must keep every row of those keys."""
        filtered_df = key_filter(self._scan(self._state["layers"], partitions))
        return get_latest_rows(
            filtered_df, self._state["keys"], self._state["version"]
        ).drop(_VERSION)

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        """Append `df` unless `position` is already committed. Rows with equal keys must have the same version."""
        if self.has_reached(position):
            return
        row_version = self._state["number"] if self._state["version"] == _VERSION else 0
        layer = self._write(extend(df, {_VERSION: f"{row_version}L"}))
        self._commit(
            [*self._state["layers"], layer],
            self.position if position is None else position,
        )
        if len(layers := self._state["layers"]) > MAX_LAYERS:
            compact_from = len(layers) - 2
            while compact_from and not _exceeds_size_ratio(
                layers[compact_from - 1], layers[compact_from:]
            ):
                compact_from -= 1
            self._commit(
                [
                    *layers[:compact_from],
                    self._write(self._current(layers[compact_from:])),
                ],
                self.position,
            )

    def unused_folders(self) -> list[str]:
        """List data directories the latest commit doesn't reference. Safe to archive while no job uses the table."""
        referenced_dirs = {layer["folder"] for layer in self._state["layers"]}
        dir_names = filesystem.list_names(self.spark, self.location, _DATA)
        return [
            f"{self.location}/{name}"
            for name in dir_names
            if name not in referenced_dirs
        ]

    def _current(
        self, layers: Sequence[dict], partitions: Collection[str] | None = None
    ) -> DataFrame:
        layers = [layer for layer in layers if self._paths([layer], partitions)]
        if len(layers) < 2 or not self._state["keys"]:
            return self._scan(layers, partitions)
        base_df = self._scan(layers[:1], partitions)
        updates_df = self._scan(layers[1:], partitions)
        # Ranking all rows gives a simpler plan, but it would shuffle a large base layer and drop a log's duplicate rows.
        if (
            _exceeds_size_ratio(layers[0], layers[1:])
            or self._state["version"] != _VERSION
        ):
            return upsert(
                base_df, updates_df, self._state["keys"], self._state["version"]
            )
        return get_latest_rows(
            base_df.unionByName(updates_df), self._state["keys"], self._state["version"]
        )

    def _paths(
        self, layers: Sequence[dict], partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self.location}/{layer['folder']}/{_PART}={partition}"
            for layer in layers
            for partition in layer["partitions"]
            if partitions is None or partition in partitions
        ]

    def _scan(
        self, layers: Sequence[dict], partitions: Collection[str] | None
    ) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        paths = self._paths(layers, partitions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(self, df: DataFrame) -> dict:
        layer_name = f"{_DATA}{uuid.uuid4().hex}"
        layer_dir = f"{self.location}/{layer_name}"
        prefix = f"{_PART}="
        if self._state["partition"]:
            repartition_for_write(
                extend(df, {_PART: self.partition}), [_PART]
            ).write.partitionBy(_PART).parquet(layer_dir)
        else:
            df.write.parquet(f"{layer_dir}/{prefix}0")
        partitions = [
            name.removeprefix(prefix)
            for name in filesystem.list_names(self.spark, layer_dir, prefix)
        ]
        return {
            "folder": layer_name,
            "partitions": partitions,
            "bytes": filesystem.size(self.spark, layer_dir),
        }

    def _commit(self, layers: list[dict], position: Position | None) -> None:
        state = self._state | {
            "number": self._state["number"] + 1,
            "position": position,
            "layers": layers,
        }
        filesystem.write_text_atomic(
            self.spark, _commit_file(self.location, state["number"]), json.dumps(state)
        )
        self._state = state
        logger.info("committed change %d to %s", state["number"], self.location)


def _exceeds_size_ratio(layer: dict, newer_layers: Sequence[dict]) -> bool:
    return layer["bytes"] > _SIZE_RATIO * sum(other["bytes"] for other in newer_layers)


def _commit_file(location: str, commit_number: int) -> str:
    return f"{location}/commit-{commit_number:012d}.json"


def _count_commits(spark: SparkSession, location: str) -> int:
    """Count commits by exponential search to avoid listing a long history. Relies on gapless numbering from 0."""

    def is_missing(commit_number: int) -> bool:
        return not filesystem.exists(spark, _commit_file(location, commit_number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_missing)
