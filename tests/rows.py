"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.schemas import INPUT_SCHEMAS


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def point(lng: float | None, lat: float | None) -> dict:
    return {"lng": lng, "lat": lat}


def make_df(
    spark: SparkSession, schema_or_table: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or an input table name. Columns missing from a dict row are null."""
    schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema_or_table, schema_or_table))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted deterministically with nulls first."""
    rows = [
        tuple(row.values())
        for row in df.select(*(columns or df.columns)).toArrow().to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, (dict, list)) else v) for v in row
        ],
    )


def make_api_call(
    response_id: int,
    source: str,
    name: str,
    time: str,
    body: dict | str | None,
    **overrides,
) -> dict:
    """Build a recorded API call, with HTTP status 200 unless set in ``overrides``."""
    body_text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    ids = {"response_id": response_id, "run_id": 1, "manifest_id": 1, "ordinal": 0}
    return {
        **ids,
        "source": source,
        "name": name,
        "collected_at": parse_utc(time),
        "http_status": 200,
        "body": body_text,
        **overrides,
    }


def make_population_call(
    response_id: int,
    time: str,
    observed_time: str,
    total,
    area_id: str = "A1",
    **overrides,
) -> dict:
    """Build a population API call containing one record observed at ``observed_time`` (UTC)."""
    record = {
        "area_id": area_id,
        "base_time": parse_utc(observed_time).isoformat(),
        "population_total": total,
    }
    return make_api_call(
        response_id,
        "seoul_population",
        f"{area_id} 광장",
        time,
        {"rows": [record]},
        **overrides,
    )


def make_population_row(
    area_id: str | None,
    day: str | None,
    hour: int | None,
    total: int | None,
    **overrides,
) -> dict:
    """Build a row of the population fact table."""
    base_date = date.fromisoformat(day) if day else None
    return {
        "area_id": area_id,
        "base_date": base_date,
        "base_hour": hour,
        "population_total": total,
        **overrides,
    }


def distance_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance between two (lng, lat) pairs from the chord between their unit vectors."""

    def to_unit_vector(lng: float, lat: float) -> tuple[float, float, float]:
        lng, lat = math.radians(lng), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each ``part-*`` file under ``folder``, keyed by relative path."""
    files = (path for path in Path(folder).rglob("part-*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
