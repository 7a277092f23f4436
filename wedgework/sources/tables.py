"""Parquet result tables, either written once or updated incrementally in versioned batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from wedgework import settings
from wedgework.plans.checkpoints import Checkpoint
from wedgework.sources.files import (
    attempt_folder,
    finished_attempts,
    published_folder,
    read_folders,
)

MAX_PARTS = 1 << 16
# Partition layouts for edge tables that support lookups by either endpoint.
ENDPOINT_LAYOUTS = (("u",), ("v",))

Layouts = Sequence[Sequence[str]]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it."""
    with published_folder(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return read_folders(df.sparkSession, df.schema, path)


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a small report as a single JSON file in a new folder."""
    with published_folder(report_df.sparkSession, path) as staging_path:
        report_df.repartition(1).write.json(staging_path)


class _VersionFolder(NamedTuple):
    """Metadata for a folder of changes from versions ``since`` to ``version``, with row and partition counts."""

    version: int
    since: int
    rows: int
    parts: int
    path: str


class _VersionedTable:
    """A single-writer table stored as one immutable Parquet folder per version.

    Writes are atomic and idempotent: a version is visible only once complete, and rewriting it is a no-op. A job
    that derives version ``n`` from ``read(before=n)`` can therefore be replayed after any failure.

    Each folder is hash-partitioned on the columns of each of the ``layouts``, with one copy of a row per layout,
    so a lookup reads only the partitions its keys hash to. Once a read needs more than ``compact_after`` folders,
    the next write compacts them, newest first, stopping at the first much larger folder. Each row is therefore
    rewritten only a logarithmic number of times.
    """

    _hidden_columns = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layouts: Layouts = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_after = compact_after
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self._layouts = layouts or [list(self._types)]

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return max((folder.version + 1 for folder in self._folders()), default=0)

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version < self.next_version()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        return self._current(
            [self._scan(folder).filter("_copy = 0") for folder in self._live(before)]
        )

    def around(self, pairs_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows sharing an endpoint with any pair ``(u, v)``. Needs a layout per endpoint."""
        endpoints_df = pairs_df.selectExpr("bigint(u) AS u", "bigint(v) AS v")
        return self._current(self._touched(endpoints_df, ENDPOINT_LAYOUTS, before))

    def superseded_folders(self) -> list[str]:
        """List folders not needed for reads or for replaying the last batch, which a retention job can delete."""
        folders = self._folders()
        required_folders = (
            {*self._live(folders[-1].version), folders[-1]} if folders else set()
        )
        return [folder.path for folder in folders if folder not in required_folders]

    def _folders(self) -> list[_VersionFolder]:
        attempts = finished_attempts(self.spark, self.path)
        return sorted(
            _VersionFolder(*map(int, label.split("-")), path)
            for label, path in attempts.items()
        )

    def _live(self, before: int | None) -> list[_VersionFolder]:
        live = []
        for folder in reversed(self._folders()):
            if before is None or folder.version < before:
                live, before = [folder, *live], folder.since
        return live

    def _scan(self, folder: _VersionFolder) -> DataFrame:
        return read_folders(
            self.spark,
            f"{self.schema}{self._hidden_columns}, _copy int, _part long",
            folder.path,
        )

    def _parts(self, layouts: Layouts, num_parts: int) -> Column:
        return array(*(pmod(xxhash64(*columns), num_parts) for columns in layouts))

    def _touched(
        self, keys_df: DataFrame, layouts: Layouts, before: int | None
    ) -> list[DataFrame]:
        """Scan each live folder, pruned to the partitions that ``keys_df`` hashes to under ``layouts``."""
        live = self._live(before)
        max_parts = max((folder.parts for folder in live), default=1)
        # At most MAX_PARTS rows are collected to the driver.
        rows = (
            keys_df.select(explode(self._parts(layouts, max_parts)))
            .distinct()
            .collect()
            if max_parts > 1
            else [(0,)]
        )
        part_ids = [part_id for (part_id,) in rows]
        if len(part_ids) == max_parts:
            return [self._scan(folder).filter("_copy = 0") for folder in live]

        def format_part_ids(num_parts: int) -> str:
            return (
                ", ".join(map(str, {part_id % num_parts for part_id in part_ids}))
                or "NULL"
            )

        # Filter every folder to the same keys, or a stale row could be read without the change that superseded it.
        return [
            self._scan(folder)
            .filter(
                f"_part IN ({format_part_ids(folder.parts)}) AND _copy < {len(layouts)}"
            )
            .withColumn("_part", get(self._parts(self._layouts, max_parts), "_copy"))
            .filter(f"_part IN ({format_part_ids(max_parts)})")
            for folder in live
        ]

    def _among(
        self, lookup_df: DataFrame, key: list[str], before: int | None
    ) -> DataFrame:
        keys_df = lookup_df.select(*(col(name).cast(self._types[name]) for name in key))
        return self._current(self._touched(keys_df, self._layouts[:1], before)).join(
            keys_df, key, "left_semi"
        )

    def _current(self, dfs: Sequence[DataFrame]) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        merged_df = (
            self._merge(dfs, whole=True)
            if dfs
            else self.spark.createDataFrame([], self.schema).limit(0)
        )
        return merged_df.select(*self._types)

    def _merge(self, dfs: Sequence[DataFrame], whole: bool) -> DataFrame:
        """Merge the rows of consecutive version folders. ``whole`` indicates that they cover the entire table."""
        return reduce(DataFrame.unionByName, (df.drop("_copy", "_part") for df in dfs))

    def _typed_columns(self) -> list[Column]:
        return [col(name).cast(data_type) for name, data_type in self._types.items()]

    def _write(self, version: int, df: DataFrame, replacing: bool = False) -> None:
        if self.has(version):
            return
        batch = Checkpoint(df, rows=count("*"))
        live = [] if replacing else self._live(version)
        dfs = [batch.rows]
        row_count = batch.metrics["rows"]
        while live and (
            len(live) > self.compact_after
            or len(dfs) > 1
            and live[-1].rows <= 2 * row_count
        ):
            dfs = [self._scan(live[-1]), *dfs]
            row_count = row_count + live.pop().rows
        stored_row_count = row_count * len(self._layouts)
        num_parts = min(
            1 << (stored_row_count // settings.part_rows(self.spark)).bit_length(),
            MAX_PARTS,
        )
        layout_columns = posexplode(self._parts(self._layouts, num_parts)).alias(
            "_copy", "_part"
        )
        out_df = self._merge(dfs, whole=not live).select("*", layout_columns)
        label = f"{version:010d}-{live[-1].version + 1 if live else 0}-{row_count}-{num_parts}"
        with attempt_folder(self.spark, self.path, label) as folder:
            (
                out_df.hint("rebalance", "_part") if num_parts > 1 else out_df
            ).write.partitionBy("_part").parquet(folder)
        batch.discard()


class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def absent(
        self, df: DataFrame, key: list[str], before: int | None = None
    ) -> DataFrame:
        """Return rows of ``df`` whose key is not in the table. ``key`` must include the first layout's columns."""
        return df.join(self._among(df, key, before).select(key), key, "left_anti")

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df`` as ``version``, unless that version already exists."""
        self._write(version, df.select(self._typed_columns()))

    def folders_without(self, condition: Column) -> list[str]:
        """List folders that are superseded or have no rows matching ``condition``, which a retention job can delete.

        The latest folder is never included.
        """
        expired = (
            folder.path
            for folder in self._live(None)[:-1]
            if self._scan(folder).filter(condition).isEmpty()
        )
        return sorted([*self.superseded_folders(), *expired])


class KeyedTable(_VersionedTable):
    """A versioned table with one row per key that supports inserts, updates and deletes.

    Uses merge-on-read: each batch writes only the changed rows, and readers merge them with earlier versions.
    """

    _hidden_columns = ", _deleted boolean"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layouts: Layouts = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, layouts or [key], compact_after)
        self.key = list(key)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before``, optionally filtered to the keys in ``among``."""
        return (
            super().read(before)
            if among is None
            else self._among(among, self.key, before)
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as ``version``, unless that version already exists."""
        self._write(
            version,
            df.select(*self._typed_columns(), lit(False).alias("_deleted")),
            replacing=True,
        )

    def upsert(
        self, version: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` as ``version``, unless that version already exists. Keys in ``df`` must be unique."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._write(
            version, df.select(*self._typed_columns(), is_deleted.alias("_deleted"))
        )

    def _merge(self, dfs: Sequence[DataFrame], whole: bool) -> DataFrame:
        merged_df, *delta_dfs = (df.select(*self._types, "_deleted") for df in dfs)
        if delta_dfs:
            changes_df = reduce(
                DataFrame.union,
                (df.withColumn("_age", lit(-i)) for i, df in enumerate(delta_dfs)),
            )
            aggs = (
                min_by(name, "_age").alias(name)
                for name in merged_df.columns
                if name not in self.key
            )
            merged_df = merged_df.join(changes_df, self.key, "left_anti").unionByName(
                changes_df.groupBy(self.key).agg(*aggs)
            )
        return merged_df.filter(~col("_deleted")) if whole else merged_df
