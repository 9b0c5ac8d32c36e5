"""Read landing folders as streams, and backfill streaming jobs from stored tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.sources.folders import Folder, new_temp_name
from footfall.sources.schemas import INPUT_SCHEMAS

# Builds an unstarted stream writer, with no trigger set, from its input stream.
StreamJob = Callable[[DataFrame], DataStreamWriter]

# Maximum Parquet bytes per micro-batch, so a backlog is processed incrementally. A larger file gets its own batch.
MAX_BATCH_BYTES = 4 << 30


def read_landing(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders, using an input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes, **options
    ).parquet(folder)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    source_df: DataFrame,
    source_path: str,
    work_dir: str,
    table_name: str,
    job: StreamJob,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Backfill a streaming job from the Parquet table at ``source_path``; ``source_df`` selects the needed columns.

    A multi-file table is streamed in place: one file first, so that a faulty job fails fast, then the
    rest after a restart. A stream cannot split a single file across batches, so a single-file table is
    copied in chunks to ``work_dir``. In both cases a rerun resumes and ingests nothing twice.
    """
    spark = source_df.sparkSession
    files = source_df.inputFiles()
    if len(files) < 2:
        _backfill_in_chunks(
            source_df, Folder(spark, work_dir), table_name, job, max_batch_bytes
        )
        return
    first_file_glob = re.sub(r"(\W)", r"\\\1", unquote(min(files)).rpartition("/")[2])
    for path_glob in (first_file_glob, "*"):
        # By default the file source skips files more than a week older than the newest one it has seen.
        run_available_now(
            job(
                read_landing(
                    spark,
                    source_path,
                    table_name,
                    max_batch_bytes,
                    pathGlobFilter=path_glob,
                    maxFileAge="36500d",
                )
            )
        )


def _backfill_in_chunks(
    source_df: DataFrame,
    root: Folder,
    table_name: str,
    job: StreamJob,
    max_batch_bytes: int,
    num_chunks: int = 3,
) -> None:
    """Publish the rows to a landing folder in consecutive chunks, restarting the job for each chunk."""
    if not root.exists("waiting"):
        row_index = F.col("_metadata.row_index")
        temp_name = new_temp_name()
        chunked = source_df.withColumn(
            "delivery",
            F.floor(
                row_index * num_chunks / source_df.agg(F.max(row_index) + 1).scalar()
            ),
        )
        chunked.write.partitionBy("delivery").parquet(f"{root.path}/{temp_name}")
        root.publish(temp_name, "waiting")

    root.make("landing")
    writer = job(
        read_landing(
            source_df.sparkSession, f"{root.path}/landing", table_name, max_batch_bytes
        )
    )
    if root.names("landing"):
        run_available_now(writer)
    for chunk_dir in root.names("waiting"):
        root.publish(
            f"waiting/{chunk_dir}", f"landing/{chunk_dir.removeprefix('delivery=')}"
        )
        run_available_now(writer)
