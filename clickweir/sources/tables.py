"""Parquet result tables that are safe against job reruns and micro-batch replays.

Every write goes to a hidden staging directory, which is then renamed to its batch or version directory. If that
directory already exists, the write is a replay and is skipped. Data is never overwritten, so a failed write
leaves the previous result readable. A table has a single writer and one of two layouts:

* append-only: ``batch=<n>/`` partitions, all of them active. Any Parquet reader can read the table directory.
* replaced or upserted: ``version-<n>/`` directories. ``_current.json`` lists the active ``folders`` and
  contains the ``sql`` query that returns the current rows, for readers that do not use this library.
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.times import HOUR
from clickweir.sources.files import Location

BATCH_PREFIX = "batch="
VERSION_PREFIX = "version-"
POINTER_FILE = "_current.json"
# An upsert compacts directories, newest first, while each has at most this many times the rows accumulated so far.
COMPACTION_RATIO = 2
# Directories with more rows than this are never compacted.
COMPACTION_ROW_LIMIT = 500_000_000


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with equal ``keys``. Each column uses its SQL aggregate, or else the latest value.

    Without keys, rows are appended and never merged.
    """

    keys: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        agg_exprs = (
            F.expr(self._expression(name))
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).select(df.columns)

    def sql(self, columns: Sequence[str], source: str) -> str:
        if not self.keys:
            return f"SELECT {', '.join(columns)} FROM {source}"
        return f"SELECT {', '.join(map(self._expression, columns))} FROM {source} GROUP BY {', '.join(self.keys)}"

    def _expression(self, name: str) -> str:
        if name in self.aggregates:
            return f"{self.aggregates[name]}({name}) AS {name}"
        return name if name in self.keys else f"max_by({name}, _version) AS {name}"


@dataclass(frozen=True)
class Snapshot:
    """The directories of a ``version`` (``folders``) and the previous one (``before``), with upserted row counts."""

    version: int = -1
    folders: Mapping[str, int] = field(default_factory=dict)
    before: Mapping[str, int] = field(default_factory=dict)
    schema: dict | None = None
    fold: MergeSpec = MergeSpec()

    def folders_before(self, version: int) -> Mapping[str, int]:
        """Return the base directories for a write of ``version``, including a replay of the latest write."""
        return self.folders if self.version < version else self.before


class Table:
    """A result table at ``path``. Superseded versions are kept for ``retention`` so that readers can finish."""

    def __init__(self, spark: SparkSession, path: str, retention: timedelta = HOUR):
        self.spark = spark
        self.folder = Location(spark, path)
        self.retention = retention
        self._own_folders: dict[str, float] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._snapshot().folders or self.folder.numbers(BATCH_PREFIX))

    def paths(self) -> list[str]:
        """Return the directory paths of the current version."""
        return self._paths(self._snapshot().folders)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        snapshot = self._snapshot()
        if not snapshot.folders:
            return self.spark.read.parquet(self.folder.path).drop("batch")
        return self._rows(snapshot, snapshot.folders)

    def read_before(
        self, version: int, like: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before ``version`` was written, or return None if it did not exist yet.

        If ``like`` is given, semi-join with it on all of its columns. The min/max range of its first column is
        pushed down to the scan, which skips most of a table whose values in that column increase over time.
        """
        snapshot = self._snapshot()
        folders = snapshot.folders_before(version)
        return self._rows(snapshot, folders, like) if folders else None

    def in_range_before(self, version: int) -> Column:
        """Return a filter on the min/max range of the table's first column before ``version`` was written."""
        previous_df = self.read_before(version)
        return F.lit(False) if previous_df is None else _build_range_filter(previous_df)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, unless it has already been committed."""
        self._publish(f"{BATCH_PREFIX}{batch_id}", df.write.parquet)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df`` as ``version``, which defaults to the next available one."""
        self.replace_with(df.write.parquet, df.schema, version)

    def replace_with(
        self,
        write_fn: Callable[[str], None],
        schema: StructType | None = None,
        version: int | None = None,
    ) -> None:
        """Like ``replace``, but take a callback that writes to a new directory, for example to save a model."""
        current = self._snapshot()
        if version is None:
            version = next(
                n
                for n in count(current.version + 1)
                if not (self.folder / f"{VERSION_PREFIX}{n}").exists()
            )
        if version > current.version:
            self._publish(f"{VERSION_PREFIX}{version}", write_fn)
            folders = {f"{VERSION_PREFIX}{version}": 0}
            self._point_to(
                Snapshot(
                    version, folders, current.folders, schema and schema.jsonValue()
                )
            )

    def upsert(self, changes: DataFrame, version: int, merge_spec: MergeSpec) -> None:
        """Upsert ``changes``, which must have one row per key. The DataFrame is evaluated twice, so cache it.

        Changes are written to a new directory and merged on read. Only directories of similar size are
        compacted with them, so both the directory count and the number of rewrites per row are logarithmic.
        """
        current = self._snapshot()
        row_count = changes.count()
        if version <= current.version or (current.folders and not row_count):
            return
        df = changes.withColumn("_version", F.lit(version).cast("long"))
        retained = dict(current.folders)
        to_compact = []
        while retained and next(reversed(retained.values())) <= min(
            COMPACTION_RATIO * row_count, COMPACTION_ROW_LIMIT
        ):
            name, folder_row_count = retained.popitem()
            to_compact.append(name)
            row_count += folder_row_count
        if to_compact:
            df = merge_spec.apply(
                df.union(
                    self.spark.read.schema(df.schema).parquet(*self._paths(to_compact))
                )
            )
        name = f"{VERSION_PREFIX}{version}"
        self._publish(name, df.sortWithinPartitions(df.columns[0]).write.parquet)
        self._point_to(
            Snapshot(
                version,
                retained | {name: row_count},
                current.folders,
                changes.schema.jsonValue(),
                merge_spec,
            )
        )

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [f"{self.folder.path}/{name}" for name in folders]

    def _rows(
        self,
        snapshot: Snapshot,
        folders: Collection[str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema).add("_version", "long")
        df = self.spark.read.schema(schema).parquet(*self._paths(folders))
        if like is not None:
            df = df.filter(_build_range_filter(like)).join(
                like, like.columns, "left_semi"
            )
        return (snapshot.fold.apply(df) if len(folders) > 1 else df).select(
            schema.names[:-1]
        )

    def _snapshot(self) -> Snapshot:
        pointer_file = self.folder / POINTER_FILE
        if not pointer_file.exists():
            return Snapshot()
        fields = json.loads(pointer_file.read_text())
        del fields["sql"]
        return Snapshot(**fields | {"fold": MergeSpec(**fields["fold"])})

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        target_dir = self.folder / name
        if target_dir.exists():
            return False
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.rename(target_dir.path)
        if name.startswith(VERSION_PREFIX):
            self._own_folders[name] = time.monotonic()
        return True

    def _point_to(self, snapshot: Snapshot) -> None:
        """Commit ``snapshot``, then delete directories that have not been referenced for ``retention``.

        Only directories written by this instance are deleted; versions from earlier runs are kept.
        """
        columns = (
            [column["name"] for column in snapshot.schema["fields"]]
            if snapshot.schema
            else None
        )
        source = " UNION ALL ".join(
            f"SELECT * FROM parquet.`{path}`" for path in self._paths(snapshot.folders)
        )
        sql = columns and snapshot.fold.sql(columns, f"({source})")
        self.folder.write_text(
            POINTER_FILE, json.dumps(asdict(snapshot) | {"sql": sql})
        )
        now = time.monotonic()
        for name, last_referenced in list(self._own_folders.items()):
            if name in snapshot.folders or name in snapshot.before:
                self._own_folders[name] = now
            elif now - last_referenced >= self.retention.total_seconds():
                (self.folder / name).remove()
                del self._own_folders[name]


def _build_range_filter(df: DataFrame) -> Column:
    """Build a range filter on the first column of ``df``, using its min and max values as literals."""
    name, sql_type = df.dtypes[0]
    # Collect timestamps as microseconds: Python datetimes depend on the local time zone and have a limited year range.
    encode, decode = (
        (F.unix_micros, F.timestamp_micros)
        if sql_type == "timestamp"
        else (F.col, F.lit)
    )
    bounds = df.select(F.min(encode(name)), F.max(encode(name))).first()
    return (
        F.lit(False)
        if None in tuple(bounds)
        else F.col(name).between(*(decode(F.lit(bound)) for bound in bounds))
    )


class Output:
    """A job's output directory of named tables. Tables whose names start with an underscore are internal."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        if name not in self._tables:
            retention = timedelta(0) if name.startswith("_") else HOUR
            self._tables[name] = Table(
                self.spark, f"{self.folder.path}/{name}", retention
            )
        return self._tables[name]

    def read(self, *names: str) -> DataFrame:
        """Read the current rows of one table, or the union of several tables with the same columns."""
        return reduce(
            DataFrame.unionByName, (self.table(name).read() for name in names)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents and read them back from storage."""
        self.table(name).replace(df)
        return self.read(name)

    def store_by_status(
        self, df: DataFrame, statuses_by_table: Mapping[str, Collection[str]]
    ) -> DataFrame:
        """Route each row to the table that lists its ``status``, and return all stored rows.

        A single partitioned write covers all the tables, so ``df`` is neither cached nor recomputed.
        """
        routes = (
            F.when(F.col("status").isin(*statuses), name)
            for name, statuses in statuses_by_table.items()
        )
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        try:
            df.withColumn("table", F.coalesce(*routes)).write.partitionBy(
                "table"
            ).parquet(staging_dir.path)
            for name in statuses_by_table:
                partition_dir = staging_dir / f"table={name}"
                write_fn = (
                    partition_dir.rename
                    if partition_dir.exists()
                    else df.limit(0).write.parquet
                )
                self.table(name).replace_with(write_fn, df.schema)
        finally:
            staging_dir.remove()
        return self.read(*statuses_by_table)
