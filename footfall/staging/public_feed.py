"""Parse and load the public hourly population feed, which is delivered as CSV files."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import geo
from footfall.functions.clock import LOCAL_ZONE, hour_start, timestamp_literal
from footfall.functions.payload import evaluate_once
from footfall.functions.text import parse_count, unquote_path
from footfall.operators.joins import union_all
from footfall.operators.picking import max_row_per_key
from footfall.session import materialize, scratch_scope, run_concurrently
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse
from footfall.staging.population import FACT_KEY, locate

# This feed's value in the source column of the fact table.
PUBLIC_FEED = "living_population"

CSV_COUNTS = ("population_total", "male_count", "female_count")
CSV_FIELDS = ("base_date", "base_hour", "area_id", "area_name", *CSV_COUNTS)

# The publisher's placeholder for a count that is suppressed because it is too small.
SUPPRESSED_MARKER = "*"

# Spark's CSV parser silently repairs malformed quoting, so lines are validated against RFC 4180 first.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CSV_FIELDS) - 1}}}\z"
)
_HEADER_PATTERN = r'^(?: *base_date *|" *base_date *")(?:,|\z)'


def read_csv_lines(
    spark: SparkSession, folder: str, encoding: str | None = None
) -> DataFrame:
    """Read the files in a folder as one row per line. Large files are split, so ``line_no`` is null.

    Files are read as UTF-8 unless ``encoding`` names another superset of ASCII, such as ``MS949``.
    Those encodings require ``spark.sql.legacy.javaCharsets`` on the session.
    """
    text = (
        F.decode(F.col("value").cast("binary"), encoding)
        if encoding
        else F.col("value")
    )
    return spark.read.text(folder).select(
        unquote_path(F.col("_metadata.file_name")).alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.regexp_replace(text, "^\ufeff", "").alias("line_text"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, if that is ``ok``, typed values. Skip headers and empty lines.

    The other statuses are ``bad_shape``, ``bad_time``, ``no_area`` and ``bad_count``, whichever
    applies first. Empty fields and suppressed counts become null.
    """
    line = F.col("line_text")
    is_data = (
        ~F.col("line_no").eqNullSafe(1) & (line != "") & ~line.rlike(_HEADER_PATTERN)
    )
    fields = F.from_csv(
        line, ", ".join(f"{name} string" for name in CSV_FIELDS), {"escape": '"'}
    )

    text = {name: F.nullif(F.trim(f"fields.{name}"), F.lit("")) for name in CSV_FIELDS}
    iso_date = F.regexp_replace(
        text["base_date"], r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
    )
    typed_columns = {
        **text,
        "base_date": F.when(
            text["base_date"].rlike(r"^(?!0000)\d{8}\z"), iso_date.try_cast("date")
        ),
        "base_hour": F.when(
            text["base_hour"].rlike(r"^([01]?\d|2[0-3])\z"),
            text["base_hour"].try_cast("long"),
        ),
        **{name: parse_count(text[name]) for name in CSV_COUNTS},
    }
    count_checks = [
        text[name].isNull() | (text[name] == SUPPRESSED_MARKER) | F.isnotnull(name)
        for name in CSV_COUNTS
    ]
    status = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(F.isnull("base_date") | F.isnull("base_hour"), "bad_time")
        .when(F.isnull("area_id"), "no_area")
        .when(~reduce(and_, count_checks), "bad_count")
        .otherwise("ok")
    )
    value_columns = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in CSV_FIELDS
    ]
    return (
        lines.filter(is_data)
        .withColumn(
            "fields", evaluate_once(F.when(line.rlike(_VALID_LINE_PATTERN), fields))
        )
        .withColumns(typed_columns)
        .withColumn("status", evaluate_once(status))
        .select("file_name", "line_text", "status", *value_columns)
    )


def load_csv_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: str | None = None
) -> None:
    """Append valid lines to the staging table and malformed lines to the quarantine table."""
    parsed = parse_csv_lines(lines)
    is_ok = F.col("status") == "ok"
    staging_table = warehouse.table(tables.PUBLIC_POPULATION)
    rejected_table = warehouse.table(tables.REJECTED_LINES)
    run_concurrently(
        warehouse.spark,
        lambda: staging_table.append(
            parsed.filter(is_ok).drop("line_text", "status"), load_id
        ),
        lambda: rejected_table.append(parsed.filter(~is_ok).drop(*CSV_FIELDS), load_id),
    )


@scratch_scope()
def merge_csv_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    areas: DataFrame,
    loaded_at: datetime,
    zone: str = LOCAL_ZONE,
) -> None:
    """Upsert valid lines into the fact table and quarantine the malformed ones.

    For each area and hour, the row from the last file in name order replaces this feed's stored rows,
    regardless of arrival order. The selected rows are kept in staging with their file name and first
    load time, and the facts are derived from that table. The merge is therefore idempotent, and
    rerunning it after an interruption completes it. Only date partitions with changes are rewritten.
    """
    parsed = materialize(parse_csv_lines(lines), "delivered-lines")
    is_ok = F.col("status") == "ok"
    rejected_table = warehouse.table(tables.REJECTED_LINES)
    malformed = parsed.filter(~is_ok).select(*rejected_table.schema.names)
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: _upsert_latest_rows(
            warehouse,
            parsed.filter(is_ok).withColumn("loaded_at", timestamp_literal(loaded_at)),
        ),
        lambda: rejected_table.append(malformed.exceptAll(rejected_table.read())),
    )

    fact_table = warehouse.table(tables.POPULATION)
    derived_columns = {
        "source": F.lit(PUBLIC_FEED),
        "base_time": hour_start(zone),
        "geom": geo.valid_point(),
    }
    fact_rows = (
        locate(latest, areas)
        .withColumns(derived_columns)
        .drop("file_name", "lng", "lat")
    )
    existing = fact_table.read_partitions(fact_table.partitions_of(latest)).filter(
        F.col("source") == PUBLIC_FEED
    )
    changed = materialize(
        fact_rows.subtract(existing.select(*fact_rows.columns)), "changed-facts"
    )
    if dates := fact_table.partitions_of(changed):
        stored = fact_table.read_partitions(dates)
        is_public_feed = F.col("source").eqNullSafe(PUBLIC_FEED)
        merged = union_all(
            [
                stored.filter(is_public_feed).join(
                    changed, list(FACT_KEY), "left_anti"
                ),
                changed,
            ]
        )
        # Rows from other feeds are never replaced, so they bypass the join and its shuffles.
        with fact_table.balancing(stored.filter(~is_public_feed)) as other_feeds:
            fact_table.replace_partitions(
                union_all([other_feeds, merged.hint("rebalance", "base_date")]),
                dates,
                balanced=True,
            )


def _upsert_latest_rows(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert the latest row per area and hour into staging, and return the affected date partitions as stored."""
    table = warehouse.table(tables.PUBLIC_HOURS)
    dates = table.partitions_of(incoming)
    candidates = union_all(
        [incoming, table.read_partitions(dates).withColumn("is_stored", F.lit(True))]
    )
    order_by = ["file_name", *CSV_COUNTS, "area_name", "is_stored", "loaded_at"]
    latest = max_row_per_key(
        candidates, ["area_id", "base_date", "base_hour"], order_by
    )
    table.replace_partitions(latest.drop("is_stored"), dates)
    return table.read_partitions(dates)
