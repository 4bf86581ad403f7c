"""Merge-on-read Parquet tables with one row per key and atomic upserts."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import folders
from tallyloom.sources.schemas import Schema, to_struct_type
from tallyloom.sources.tables import create_empty_df, read_parquet

MAX_LAYERS = 8

_COMMIT_FILE = "_commit.json"


@dataclass
class _Commit:
    """Commit metadata: the active versions (oldest first) with their sizes in bytes, and the last merged batch ID."""

    layers: dict[str, int] = field(default_factory=dict)
    last_batch: int = -1


class KeyedTable:
    """A table that supports upserts by key, stored in `table_version=N/` directories.

    A merge writes only its changes as a new version (a layer) and then publishes a commit file; until then
    readers see the previous snapshot. Layers are merged on read. When there are more than `max_layers`, the newest
    layers of similar size are compacted into one, so a large table is rewritten only after a comparable
    volume of changes.

    Superseded layers written by this instance are deleted at the next compaction, which gives readers time to
    finish. Layers from earlier runs are left to a retention job. Concurrent writers are not supported.

    `combine` reduces rows of the table's schema to one per non-null key and must be associative and commutative.
    `partition_by` names a column to partition each layer by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        max_layers: int = MAX_LAYERS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.keys = list(keys)
        self.combine = combine
        self.partition_by = [partition_by] if partition_by else []
        self.max_layers = max_layers
        self._written: set[str] = set()
        self._retired: set[str] = set()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Unchanged rows in the base layer bypass `combine`."""
        return self._combined(list(self._last_commit().layers))

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        stored_df = self._stacked(list(self._last_commit().layers))
        return self.combine(stored_df.join(keys, self.keys, "left_semi")).select(
            *self.schema.names
        )

    def last_batch(self) -> int:
        """Return the last merged batch ID, or -1 if there is none."""
        return self._last_commit().last_batch

    def unused_versions(self) -> list[str]:
        """Return the directories of old versions that are no longer referenced, for a retention job to expire."""
        active_layers = self._last_commit().layers
        return [
            self._folder(name)
            for name in self._versions()
            if name < max(active_layers, default="") and name not in active_layers
        ]

    def merge(self, changes_df: DataFrame, batch: int | None = None) -> None:
        """Upsert `changes_df`, at a cost that depends on the size of the changes rather than the table.

        Batch IDs, when given, must be increasing. Each batch is merged only once, so retries are
        idempotent even when `combine` is additive.
        """
        commit = self._last_commit()
        if batch is not None:
            if batch <= commit.last_batch:
                return
            commit.last_batch = batch
        self._add_layer(self.combine(changes_df.select(*self.schema.names)), commit)
        if len(commit.layers) > self.max_layers:
            self._fold(commit)

    def _fold(self, commit: _Commit) -> None:
        names = list(commit.layers)
        sizes = list(commit.layers.values())
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        self._add_layer(
            self._combined(names[start:]),
            _Commit(dict(zip(names[:start], sizes)), commit.last_batch),
        )
        for name in self._retired:
            folders.remove_work_dir(self.spark, self._folder(name))
        self._retired = self._written.intersection(names[start:])
        self._written -= self._retired

    def _combined(self, layers: list[str]) -> DataFrame:
        base_df = self._stacked(layers[:1])
        delta_df = self._stacked(layers[1:])
        if len(layers) < 2:
            return base_df
        upserted_df = self.combine(
            delta_df.unionByName(base_df.join(delta_df, self.keys, "left_semi"))
        )
        return (
            base_df.join(delta_df, self.keys, "left_anti")
            .unionByName(upserted_df)
            .select(*self.schema.names)
        )

    def _stacked(self, layers: list[str]) -> DataFrame:
        layer_dfs = (
            read_parquet(self.spark, self._folder(name), self.schema) for name in layers
        )
        return reduce(
            DataFrame.union, layer_dfs, create_empty_df(self.spark, self.schema)
        )

    def _add_layer(self, df: DataFrame, commit: _Commit) -> None:
        # Skip the numbers of uncommitted versions so that their orphaned files are never read.
        version_number = (
            max((int(name.split("=")[1]) for name in self._versions()), default=0) + 1
        )
        version = f"table_version={version_number:09d}"
        version_dir = self._folder(version)
        df.hint("rebalance", *self.partition_by).write.parquet(
            version_dir, partitionBy=self.partition_by
        )
        self._written.add(version)
        commit.layers[version] = folders.get_size_in_bytes(self.spark, version_dir)
        folders.publish_text(
            self.spark, f"{version_dir}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )

    def _folder(self, version: str) -> str:
        return f"{self.path}/{version}"

    def _versions(self) -> list[str]:
        return folders.list_names(self.spark, self.path, "table_version=")

    def _last_commit(self) -> _Commit:
        for version in reversed(self._versions()):
            if folders.exists(
                self.spark, commit_path := f"{self._folder(version)}/{_COMMIT_FILE}"
            ):
                return _Commit(**json.loads(folders.read_text(self.spark, commit_path)))
        return _Commit()
