"""Versioned Parquet tables in a warehouse folder, with atomic writes.

Overwriting a Parquet folder deletes it first, so a failed job would lose the table. Instead, every
write goes to a new folder and is committed by a small version file that lists the active folders::

    <warehouse>/<layer>/<table>/load=<id>/<partition>=<value>/*.parquet
    <warehouse>/<layer>/<table>/_versions/<number>.json

Readers see the previous version until that file is published. Nothing is ever deleted, and no catalog
service is needed. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from footfall.functions.clock import utc_date
from footfall.session import COMPACT_CODEC, setting, estimate_task_count
from footfall.sources.folders import Folder
from footfall.sources.tables import CORE_TABLES, LAYERS, TableSpec

# Spark's folder name for a null partition value, and the placeholder partition of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED_KEY = ""

# Target rows per write task. Sorting this many takes a few hundred megabytes and does not spill.
TASK_ROWS = 1_000_000

_VERSION_FILE = "_versions/{:010d}.json"
_MAX_OPEN_FILES = 8
_SPLIT_BYTES = 8 << 20


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema does not match the target table."""


class BatchId(NamedTuple):
    """The load id of a streaming micro-batch. Batches arrive in order, so a table tracks only the latest."""

    stream: str
    number: int


LoadId = str | BatchId


@dataclass
class _TableVersion:
    """A table version: the active partitions per load folder, the committed load ids, and job metadata."""

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    taken: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


def _read_latest_version(folder: Folder) -> dict | None:
    """Read the latest version file, or return None if there is none.

    Version numbers are contiguous, so a binary search avoids listing the many files a stream produces.
    """
    upper_bound = 1
    while folder.exists(_VERSION_FILE.format(upper_bound)):
        upper_bound *= 2
    latest = bisect(
        range(1, upper_bound),
        False,
        key=lambda number: not folder.exists(_VERSION_FILE.format(number)),
    )
    return (
        json.loads(folder.read_text(_VERSION_FILE.format(latest))) if latest else None
    )


class Table:
    """A versioned Parquet table. A table that has never been written reads as empty.

    A write with a ``load_id`` is skipped if that id has already been committed, which makes reruns
    and replayed micro-batches idempotent. Rows are shuffled by partition before writing to avoid
    small files. Pass ``balanced`` to skip the shuffle when the rows are already evenly distributed
    across tasks and each task holds only a few dates.
    """

    def __init__(self, spark: SparkSession, warehouse_folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self.folder = Folder(spark, f"{warehouse_folder}/{spec.layer}/{spec.name}")
        self._stored = (
            StructType.fromDDL(f"{spec.columns}, {spec.bookkeeping}")
            if spec.bookkeeping
            else self.schema
        )
        self._by_utc_date = (
            bool(spec.partition_by)
            and self._stored[spec.partition_by].dataType == TimestampType()
        )
        self._partition_name = (
            "date_hour"
            if spec.hourly
            else "utc_date" if self._by_utc_date else spec.partition_by
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        if self.version() == 0:
            self._publish(_TableVersion(number=1))

    def version(self) -> int:
        """Return the version number, which increases with every write, or 0 if the table does not exist."""
        return self._current().number

    def is_loaded(self) -> bool:
        """Return whether the table has any data files."""
        return bool(self._current().loads)

    def note(self) -> dict:
        """Return the job metadata committed with the data, such as an input offset."""
        return self._current().note

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions, as they appear in folder names."""
        return {
            value for values in self._current().loads.values() for value in values
        } - {_UNPARTITIONED_KEY}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` would be written to: at most one per date, or per hour."""
        if self.spec.partition_by is None:
            return {_UNPARTITIONED_KEY}
        partition_value = F.coalesce(
            self._partition_value().cast("string"), F.lit(NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the current version, optionally from ``start`` to ``end`` inclusive. A range excludes null dates."""
        if start is None and end is None:
            return self._scan(lambda value: True)
        if self.spec.partition_by is None:
            raise ValueError(f"{self.spec.name} is not partitioned by date.")
        lower = (start or date.min).isoformat()
        upper = (end or date.max).isoformat()
        return self._scan(
            lambda value: value != NULL_PARTITION
            and lower <= value[: len(upper)] <= upper
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing any other folders."""
        return self._scan(lambda value: value in partitions)

    def read_with_bookkeeping(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or the given partitions, including the bookkeeping columns."""
        return self._scan(
            lambda value: partitions is None or value in partitions, self._stored
        )

    def unseen(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows whose ``response_id`` is not in the table yet.

        A redelivered call produces the same rows, so only their ``partitions`` are scanned. The stored
        ids are first semi-joined to the incoming ids, so a small load can filter them without a shuffle.
        """
        if not self.is_loaded():
            return df
        stored_ids = self.read_with_bookkeeping(
            partitions or self.partitions_of(df)
        ).select("response_id")
        duplicate_ids = stored_ids.join(
            df.select("response_id").distinct(), "response_id", "left_semi"
        )
        return df.join(duplicate_ids, "response_id", "left_anti")

    @contextmanager
    def balancing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the file-backed ``df``, partitioned so that a write inside the block sorts few rows per task.

        Parquet data expands about 20x in memory, so the files are read in small splits. A large row group
        cannot be split, so the rows are repartitioned if any split still exceeds :data:`TASK_ROWS`.
        """
        with setting(
            self.spark, "spark.sql.files.maxPartitionBytes", str(_SPLIT_BYTES)
        ):
            keys = [
                name for name in (self.spec.partition_by, *self.spec.cluster_by) if name
            ]
            split_counts = df.select().groupBy(F.spark_partition_id()).count()
            if keys and not split_counts.filter(F.col("count") > TASK_ROWS).isEmpty():
                df = df.repartitionByRange(
                    estimate_task_count(df, TASK_ROWS), *keys, F.xxhash64(*df.columns)
                )
            yield df

    def append(
        self, df: DataFrame, load_id: LoadId | None = None, balanced: bool = False
    ) -> None:
        """Append ``df`` to the table."""
        self._write(df, load_id, keep=lambda value: True, balanced=balanced)

    def append_unseen(self, df: DataFrame, balanced: bool = False) -> None:
        """Append only rows with a new ``response_id``, so overlapping loads do not create duplicates."""
        self.append(self.unseen(df), balanced=balanced and not self.is_loaded())

    def replace(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        balanced: bool = False,
        note: dict | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, load_id, keep=lambda value: False, balanced=balanced, note=note)

    def replace_in_order(
        self, df: DataFrame, load_id: LoadId | None = None, note: dict | None = None
    ) -> None:
        """Overwrite the table with a ``df`` that is already balanced and sorted by partition and cluster keys.

        Spark loses track of the sort order when it explodes arrays, and would sort the exploded rows again.
        Allowing a few concurrent file writers per task avoids that sort.
        """
        with setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
        ):
            self._write(
                df,
                load_id,
                keep=lambda value: False,
                balanced=True,
                note=note,
                in_order=True,
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        load_id: LoadId | None = None,
        balanced: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        self._write(
            df, load_id, keep=lambda value: value not in partitions, balanced=balanced
        )

    def fragmented_partitions(self, max_loads: int) -> set[str]:
        """Return the partitions that are spread across more than ``max_loads`` load folders."""
        load_counts = Counter(
            value for values in self._current().loads.values() for value in values
        )
        return {value for value, count in load_counts.items() if count > max_loads}

    def compact(self, partitions: Collection[str]) -> None:
        """Compact the small files of the given partitions into full-sized, clustered files."""
        self.replace_partitions(self.read_with_bookkeeping(partitions), partitions)

    def superseded_folders(self) -> list[str]:
        """Return the folders that the current version does not reference, for cleanup by storage lifecycle rules.

        Call this only while no job is writing, because an uncommitted load is also unreferenced.
        """
        active_loads = self._current().loads
        unused = [
            f"{self.folder.path}/{load}"
            for load in self.folder.names()
            if load not in active_loads
        ]
        for load, values in active_loads.items():
            unused += [
                self._path(load, value)
                for value in self._written_partitions(load)
                if value not in values
            ]
        return sorted(unused)

    def _current(self) -> _TableVersion:
        manifest = _read_latest_version(self.folder)
        return _TableVersion(**manifest["version"]) if manifest else _TableVersion()

    def _publish(self, version: _TableVersion) -> None:
        manifest = {"spec": asdict(self.spec), "version": asdict(version)}
        self.folder.publish_text(
            _VERSION_FILE.format(version.number), json.dumps(manifest)
        )

    def _path(self, load: str, partition_value: str) -> str:
        suffix = (
            ""
            if partition_value == _UNPARTITIONED_KEY
            else f"/{self._partition_name}={partition_value}"
        )
        return f"{self.folder.path}/{load}{suffix}"

    def _partition_value(self) -> Column:
        column = F.col(self.spec.partition_by)
        if self.spec.hourly:
            return F.concat(
                column.cast("string"),
                F.format_string("T%02d", F.pmod(F.zeroifnull("base_hour"), 24)),
            )
        return utc_date(column) if self._by_utc_date else column

    def _written_partitions(self, load: str) -> list[str]:
        if self.spec.partition_by is None:
            return [_UNPARTITIONED_KEY]
        return [name.partition("=")[2] for name in self.folder.names(load)]

    def _scan(
        self, predicate: Callable[[str], bool], read_schema: StructType | None = None
    ) -> DataFrame:
        loads = self._current().loads
        schema = read_schema or self.schema
        paths = [
            self._path(load, value)
            for load, values in loads.items()
            for value in values
            if predicate(value)
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        # Cap the file listing parallelism; by default Spark launches one task per folder, however small.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        load_id: LoadId | None,
        keep: Callable[[str], bool],
        balanced: bool,
        note: dict | None = None,
        in_order: bool = False,
    ) -> None:
        previous = self._current()
        load_key, batch_number = (
            load_id if isinstance(load_id, BatchId) else (load_id, 0)
        )
        if batch_number <= previous.taken.get(load_key, -1):
            return
        new_load = f"load=w{uuid.uuid4().hex}"
        self._write_files(
            self._conformed(df), f"{self.folder.path}/{new_load}", balanced, in_order
        )
        loads = {
            load: [value for value in values if keep(value)]
            for load, values in previous.loads.items()
        }
        loads[new_load] = self._written_partitions(new_load)
        committed_ids = (
            previous.taken
            if load_key is None
            else {**previous.taken, load_key: batch_number}
        )
        active_loads = {load: values for load, values in loads.items() if values}
        self._publish(
            _TableVersion(
                previous.number + 1, active_loads, committed_ids, note or previous.note
            )
        )

    def _write_files(
        self, df: DataFrame, path: str, balanced: bool, in_order: bool
    ) -> None:
        partition_cols = [self._partition_name] if self.spec.partition_by else []
        if self._partition_name != self.spec.partition_by:
            df = df.withColumn(self._partition_name, self._partition_value())
        if partition_cols and not balanced:
            # Unlike repartition, a rebalance splits skewed dates across tasks and coalesces small ones.
            df = df.hint("rebalance", *partition_cols)
        if (partition_cols or self.spec.cluster_by) and not in_order:
            df = df.sortWithinPartitions(*partition_cols, *self.spec.cluster_by)
        df.write.partitionBy(*partition_cols).option(
            "compression", COMPACT_CODEC
        ).parquet(path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        columns = [
            column
            for column in self._stored
            if column.name in (*self.schema.names, *df.columns)
        ]
        expected = {(column.name, column.dataType.simpleString()) for column in columns}
        actual = set(df.dtypes)
        if actual != expected:
            raise SchemaMismatch(
                f"Rows for {self.spec.name} lack {sorted(expected - actual)} and bring {sorted(actual - expected)}."
            )
        return df.select(*(column.name for column in columns))


class Warehouse:
    """The ``raw``, ``stg``, ``mart`` and ``ml`` layers under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def create(self) -> None:
        """Create any missing layers and core tables. Idempotent."""
        root = Folder(self.spark, self.folder)
        for layer in LAYERS:
            root.make(layer)
        for spec in CORE_TABLES:
            self.table(spec).create()

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(self.spark, self.folder, spec)

    def read(
        self, name: str, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a stored table by name, scanning only the date partitions from ``start`` to ``end``."""
        for layer in LAYERS:
            if table := self._stored(layer, name):
                return table.read(start, end)
        raise KeyError(f"{self.folder} holds no table {name}.")

    def stored_tables(self) -> list[Table]:
        """Return all tables in the warehouse."""
        root = Folder(self.spark, self.folder)
        return [
            table
            for layer in LAYERS
            for name in root.names(layer)
            if (table := self._stored(layer, name))
        ]

    def register_views(self) -> None:
        """Register the current version of every stored table as a temporary view of the same name."""
        for table in self.stored_tables():
            table.read().createOrReplaceTempView(table.spec.name)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored result."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def extend(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append the rows of ``df`` with a new ``response_id`` and return the updated table."""
        table = self.table(spec)
        table.append_unseen(df)
        return table.read()

    def compact(self, max_loads: int = 8) -> list[str]:
        """Compact partitions that span more than ``max_loads`` loads and return the unreferenced folders."""
        tables = self.stored_tables()
        for table in tables:
            if fragmented := table.fragmented_partitions(max_loads):
                table.compact(fragmented)
        return [folder for table in tables for folder in table.superseded_folders()]

    def _stored(self, layer: str, name: str) -> Table | None:
        manifest = _read_latest_version(
            Folder(self.spark, f"{self.folder}/{layer}/{name}")
        )
        return self.table(TableSpec(**manifest["spec"])) if manifest else None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
