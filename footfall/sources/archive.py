"""Raw zone storage for valid payloads as JSON, partitioned by source, UTC date and hour."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, timezone
from fnmatch import fnmatchcase
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.clock import timestamp_literal, utc_date, format_utc
from footfall.functions.text import unquote_path
from footfall.operators.joins import union_all
from footfall.sources.folders import Folder, ManagedFolder
from footfall.sources.warehouse import Warehouse, empty_dataframe

_PARTITION_COLUMNS = "source string, date date, hour string"
_RECORD_COLUMNS = "response_id bigint, manifest_id bigint, name string, collected_at timestamp, object_key string, body string"
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Patterns for Spark part files and for single-payload files named NAME-STAMP.json.
_PART_FILE_GLOB = "part-*c[0-9][0-9][0-9].json*"
_SINGLE_FILE_GLOB = "*-????????T??????Z.json"
_OBJECT_PATH_REGEX = (
    r"/source=([^/]*)/date=[^/]*/hour=[^/]*/([^/]*)-(\d{8}T\d{6}Z)\.json\z"
)
_HIDDEN_FILE_REGEX = r"/[_.][^/]*\z"
_HIDDEN_SINGLE_FILE_GLOB = f"[_.]{_SINGLE_FILE_GLOB}"

# Maps Hadoop object store URI schemes to Arrow's. For these stores, Arrow paths start with the bucket name.
_ARROW_SCHEMES = {"s3": "s3", "s3a": "s3", "gs": "gs"}

_RETENTION_CUTOFF_FOLDER = "_expired"
_RETENTION_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def object_key(source: Column, name: Column, collected_at: Column) -> Column:
    """Build a payload's object key: ``raw/source=S/date=D/hour=HH/NAME-STAMP.json``."""
    utc_timestamp = format_utc(collected_at)
    return F.format_string(
        "raw/source=%s/date=%s/hour=%s/%s-%sZ.json",
        source,
        F.substring(utc_timestamp, 1, 10),
        F.substring(utc_timestamp, 12, 2),
        F.translate(name, "/ ", "__"),
        F.translate(utc_timestamp, " -:", "T"),
    )


class Archive:
    """Payload archive that batches payloads into JSON Lines files to avoid the small files problem.

    New files are uncompressed, so any tool can read them, unless ``compression`` is set. Reads support both.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Folder, compression: str | None = None
    ):
        self.spark = spark
        self.compression = compression
        self.folder = Folder(spark, folder) if isinstance(folder, str) else folder

    @staticmethod
    def of(warehouse: Warehouse) -> Archive:
        """Return the archive stored alongside the warehouse's layers."""
        return Archive(warehouse.spark, f"{warehouse.folder}/archive")

    def append(self, calls_df: DataFrame) -> None:
        """Append one payload per row whose ``response_id`` is not yet archived, leaving existing data unchanged.

        A redelivered call has the same source and timestamp, so only the batch's hourly partitions are scanned.
        """
        if self.folder.names():
            partition_path = F.format_string(
                "source=%s/date=%s/hour=%s",
                "source",
                F.col("date").cast("string"),
                "hour",
            )
            partitions = [
                path
                for (path,) in _to_archive_records(calls_df)
                .select(partition_path)
                .distinct()
                .collect()
            ]
            archived_df = self._read_records(
                list(filter(self.folder.exists, partitions))
            )
            calls_df = calls_df.join(
                archived_df.select("response_id"), "response_id", "left_anti"
            )
        self._write(calls_df)

    def read(
        self,
        sources: Sequence[str] = (),
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read payloads, optionally filtered by source and UTC date range. Only matching partitions are listed.

        A corrupt file fails the read, so partial data is never mistaken for a complete archive.
        """
        return self._unexpired(
            self._read_records(self._date_folders(sources, start, end))
        )

    def read_any_layout(
        self,
        sources: Sequence[str] = (),
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include payloads that a simple collector wrote as one file per object key.

        Their metadata comes from the key alone: there are no IDs, timestamps have second precision,
        and slashes and spaces in names are replaced with underscores.
        """
        date_partitions = self._date_folders(sources, start, end)
        batched_df = self._read_records(date_partitions).drop(
            "object_key", "date", "hour"
        )
        return self._unexpired(
            union_all([batched_df, self._read_single_files(date_partitions)])
            if date_partitions
            else batched_df
        )

    def expire(self, cutoff: datetime) -> None:
        """Soft-delete payloads collected at or before ``cutoff``, excluding them from subsequent reads.

        The files may belong to any earlier run, so they are not deleted here. To reclaim the space,
        pass :meth:`expired_folders` to a storage lifecycle rule.
        """
        current_cutoff = self.horizon()
        if current_cutoff is None or cutoff > current_cutoff:
            self.folder.publish_text(
                f"{_RETENTION_CUTOFF_FOLDER}/{cutoff.astimezone(timezone.utc):{_RETENTION_CUTOFF_FORMAT}}",
                "",
            )

    def horizon(self) -> datetime | None:
        """Return the current retention cutoff, or ``None`` if none has been set."""
        markers = self.folder.names(_RETENTION_CUTOFF_FOLDER)
        return (
            datetime.strptime(markers[-1], _RETENTION_CUTOFF_FORMAT).replace(
                tzinfo=timezone.utc
            )
            if markers
            else None
        )

    def read_hidden(self) -> DataFrame:
        """Read expired payloads whose files have not been deleted yet."""
        cutoff = self.horizon()
        if cutoff is None:
            return self._read_records([])
        expired_partitions, boundary_partitions = self._hour_folders_until(cutoff)
        return self._read_records(expired_partitions + boundary_partitions).filter(
            F.col("collected_at") <= timestamp_literal(cutoff)
        )

    def expired_folders(self) -> list[str]:
        """List the fully expired hourly partitions, relative to the archive root."""
        cutoff = self.horizon()
        return self._hour_folders_until(cutoff)[0] if cutoff else []

    def _write(self, calls_df: DataFrame) -> None:
        partition_cols = ("source", "date", "hour")
        writer = (
            _to_archive_records(calls_df)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
            .options(**_JSON_OPTIONS)
        )
        writer.mode("append").json(self.folder.path, compression=self.compression)

    def _read_records(self, partitions: list[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{_RECORD_COLUMNS}, {_PARTITION_COLUMNS}")
        if not partitions:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self.folder.path, **_JSON_OPTIONS
        )
        return reader.json(
            self._paths(partitions), mode="FAILFAST", pathGlobFilter=_PART_FILE_GLOB
        )

    def _read_single_files(self, date_partitions: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"value string, {_PARTITION_COLUMNS}").option(
            "basePath", self.folder.path
        )
        files_df = reader.text(
            self._paths(date_partitions),
            wholetext=True,
            pathGlobFilter=_SINGLE_FILE_GLOB,
        )
        files_df = files_df.select(
            unquote_path(F.col("_metadata.file_path")).alias("path"), "value"
        )
        files_df = files_df.filter(~F.col("path").rlike(_HIDDEN_FILE_REGEX)).union(
            _read_hidden_files(self.spark, self.folder, date_partitions)
        )
        source, name, timestamp_str = (
            F.regexp_extract("path", _OBJECT_PATH_REGEX, group) for group in (1, 2, 3)
        )
        collected_at = F.to_timestamp_ltz(timestamp_str, F.lit("yyyyMMdd'T'HHmmssX"))
        return files_df.select(source, name, collected_at, "value").toDF(
            "source", "name", "collected_at", "body"
        )

    def _unexpired(self, payloads_df: DataFrame) -> DataFrame:
        cutoff = self.horizon()
        return (
            payloads_df.filter(F.col("collected_at") > timestamp_literal(cutoff))
            if cutoff
            else payloads_df
        )

    def _date_folders(
        self, sources: Sequence[str], start: date | None, end: date | None
    ) -> list[str]:
        lower_bound = f"date={start or date.min}"
        upper_bound = f"date={end or date.max}"
        source_partitions = [
            f"source={source}" for source in dict.fromkeys(sources)
        ] or self.folder.names()
        return [
            f"{s}/{day}"
            for s in source_partitions
            for day in self.folder.names(s)
            if lower_bound <= day <= upper_bound
        ]

    def _paths(self, partitions: list[str]) -> list[str]:
        return [f"{self.folder.path}/{partition}" for partition in partitions]

    def _hour_folders_until(self, cutoff: datetime) -> tuple[list[str], list[str]]:
        """Return the hourly partitions before the UTC ``cutoff`` and, separately, those that contain it."""
        cutoff_hour = f"date={cutoff.date()}/hour={cutoff:%H}"
        date_partitions = self._date_folders((), None, cutoff.date())
        hour_partitions = [
            f"{day}/{hour}"
            for day in date_partitions
            for hour in self.folder.names(day)
        ]
        return [h for h in hour_partitions if h.partition("/")[2] < cutoff_hour], [
            h for h in hour_partitions if h.endswith(cutoff_hour)
        ]


class ManagedArchive(Archive):
    """Gzip-compressed archive in a new directory owned by the current run, so its files can be deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, ManagedFolder(spark, "archive"), compression="gzip")

    def expire(self, cutoff: datetime) -> None:
        """Hard-delete expired payloads, leaving partitions without any unchanged.

        In partitions that contain the cutoff, unexpired payloads are rewritten before the old files
        are deleted, so an interruption cannot lose data.
        """
        cutoff = cutoff.astimezone(timezone.utc)
        is_expired = F.col("collected_at") <= timestamp_literal(cutoff)
        expired_partitions, boundary_partitions = self._hour_folders_until(cutoff)
        for partition in expired_partitions:
            self.folder.remove(partition)
        for partition in boundary_partitions:
            payloads_df = self._read_records([partition])
            old_files = self.folder.names(partition)
            if not payloads_df.filter(is_expired).isEmpty():
                self._write(payloads_df.filter(~is_expired))
                for file in old_files:
                    self.folder.remove(f"{partition}/{file}")


def _to_archive_records(calls_df: DataFrame) -> DataFrame:
    collected_at = F.col("collected_at")
    return calls_df.select(
        "response_id",
        "manifest_id",
        "name",
        "collected_at",
        object_key(F.col("source"), F.col("name"), collected_at).alias("object_key"),
        "body",
        "source",
        utc_date(collected_at).alias("date"),
        F.substring(format_utc(collected_at), 12, 2).alias("hour"),
    )


def _read_hidden_files(
    spark: SparkSession, root: Folder, date_partitions: list[str]
) -> DataFrame:
    """Read the ``path`` and ``value`` of files that Spark skips because of a leading underscore or dot.

    Such keys occur when a target name starts with a space or slash. Executors list the date partitions
    and read the files through Arrow. Raises if such files exist on a file system that Arrow cannot access.
    """
    scheme, host, base_path, *_ = urlsplit(root.uri())
    storage_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    prefix = (host if scheme in _ARROW_SCHEMES else "") + unquote(base_path)
    schema = StructType.fromDDL("path string, value string")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(storage_uri)
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for file_info in fs.get_file_info(
                FileSelector(f"{prefix}/{date_partitions[index]}", recursive=True)
            ):
                if fnmatchcase(file_info.base_name, _HIDDEN_SINGLE_FILE_GLOB):
                    with fs.open_input_stream(file_info.path) as file:
                        yield pa.record_batch(
                            {
                                "path": [file_info.path],
                                "value": [file.read().decode(errors="replace")],
                            }
                        )

    try:
        FileSystem.from_uri(storage_uri)
    except (OSError, pa.ArrowException):
        if any(
            root.matching(f"{day}/hour=*/{_HIDDEN_SINGLE_FILE_GLOB}")
            for day in date_partitions
        ):
            raise
        return empty_dataframe(spark, schema)
    return spark.range(len(date_partitions)).mapInArrow(read_files, schema)
