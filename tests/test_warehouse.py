"""Tests for warehouse tables: schema validation, file layout, atomic writes and idempotent reruns."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.sources import tables
from footfall.sources.inputs import Inputs
from footfall.sources.tables import TableSpec
from footfall.sources.warehouse import (
    NULL_PARTITION,
    BatchId,
    SchemaMismatch,
    Warehouse,
)
from tests.rows import parse_utc, get_file_mtimes, make_df, values

VISITS_SPEC = TableSpec(
    "mart",
    "visits",
    "day date, name string, n bigint",
    partition_by="day",
    cluster_by=("name",),
)
MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
ROWS = [(None, "x", 0), (MONDAY, "a", 1), (MONDAY, "a", 1), (TUESDAY, None, 2)]


@pytest.fixture
def visits(spark, warehouse):
    table = warehouse.table(VISITS_SPEC)
    table.append(make_df(spark, VISITS_SPEC.columns, ROWS), load_id="first")
    return table


def test_reopened_warehouse_reads_same_rows_by_table_name(spark, warehouse, visits):
    reopened = Warehouse(spark.newSession(), warehouse.folder)
    assert values(reopened.read("visits")) == ROWS
    assert visits.partitions() == {"2025-02-03", "2025-02-04", NULL_PARTITION}
    with pytest.raises(KeyError):
        reopened.read("nothing")


def test_date_range_read_prunes_partitions(warehouse, visits):
    filtered_df = warehouse.read("visits", start=TUESDAY)
    assert values(filtered_df) == [(TUESDAY, None, 2)]
    assert all("day=2025-02-04" in path for path in filtered_df.inputFiles())


def test_append_is_idempotent_per_load_id(spark, visits):
    new_df = make_df(spark, VISITS_SPEC.columns, [(MONDAY, "b", 5)])
    for load_id in ("first", "second", "second"):
        visits.append(new_df, load_id)
    assert visits.read().count() == len(ROWS) + 1


@pytest.mark.parametrize(
    "columns",
    [
        "day date, name string",
        "day date, name string, n int",
        "day date, name string, n bigint, more int",
    ],
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    with pytest.raises(SchemaMismatch):
        warehouse.table(VISITS_SPEC).append(make_df(spark, columns, []))


def test_failed_write_leaves_table_unchanged(visits):
    failing_df = visits.read().withColumn(
        "n", F.when(F.col("n") == 2, F.raise_error("lost")).otherwise(F.col("n"))
    )
    with pytest.raises(Exception, match="lost"):
        visits.replace(failing_df)
    assert values(visits.read()) == ROWS


def test_replace_drops_old_partitions_without_affecting_existing_readers(visits):
    snapshot_df = visits.read()
    visits.replace(snapshot_df.filter("n = 2"))
    assert visits.partitions() == {"2025-02-04"}
    assert values(snapshot_df) == ROWS


def test_compaction_rewrites_only_selected_partitions(visits):
    files_before = visits.read().inputFiles()
    visits.compact({"2025-02-03"})
    assert values(visits.read()) == ROWS
    assert {path for path in files_before if "2025-02-03" not in path} == set(
        files_before
    ) & set(visits.read().inputFiles())
    assert [Path(folder).name for folder in visits.superseded_folders()] == [
        "day=2025-02-03"
    ]


def test_files_are_sorted_by_cluster_keys(spark, warehouse):
    table = warehouse.table(VISITS_SPEC)
    unsorted_rows = [
        (day, f"{n * 37 & 127:03}", n) for n in range(128) for day in (MONDAY, TUESDAY)
    ]
    table.append(make_df(spark, VISITS_SPEC.columns, unsorted_rows))
    for file in get_file_mtimes(table.folder.path):
        names = pq.ParquetFile(Path(table.folder.path, file)).read()["name"].to_pylist()
        assert names == sorted(names)


def test_raw_tables_are_partitioned_by_utc_date(spark, warehouse):
    table = warehouse.table(tables.POPULATION_RAW)
    timestamps = [
        parse_utc("2025-03-02 23:59:59.999999"),
        parse_utc("2025-03-03 00:00"),
    ]
    table.append(
        make_df(spark, table.spec.columns, [{"collected_at": ts} for ts in timestamps])
    )
    assert table.read().columns == ["collected_at", "area_name", "raw_json", "source"]
    assert values(table.read(end=date(2025, 3, 2)), "collected_at") == [
        (timestamps[0],)
    ]


def test_create_initializes_table_schemas_and_is_idempotent(spark, warehouse):
    warehouse.create()
    warehouse.table(tables.PLACES).append(
        make_df(spark, "dim_place", [{"place_id": "p"}])
    )
    warehouse.create()
    assert {path.name for path in Path(warehouse.folder).iterdir()} == {
        "raw",
        "stg",
        "mart",
        "ml",
    }
    assert [len(warehouse.read(spec.name).columns) for spec in tables.CORE_TABLES] == [
        5,
        4,
        15,
        21,
        13,
    ]
    assert values(warehouse.read("dim_place"), "place_id") == [("p",)]


def test_batch_append_is_idempotent_per_stream_across_compaction(
    spark, warehouse, visits
):
    new_df = make_df(spark, VISITS_SPEC.columns, [(MONDAY, "b", 5)])
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 1),
        BatchId("one", 0),
        BatchId("other", 0),
    ):
        visits.append(new_df, batch_id)
    assert (visits.read().count(), visits.version()) == (len(ROWS) + 3, 4)

    rows_before = values(visits.read())
    assert {Path(folder).name for folder in warehouse.compact(max_loads=3)} >= {
        "day=2025-02-03"
    }
    visits.append(new_df, BatchId("one", 1))
    assert values(visits.read()) == rows_before
    assert (visits.fragmented_partitions(1), visits.version()) == (set(), 5)


def test_loaded_dimension_table_overrides_input_table(spark, warehouse, sample_tables):
    warehouse.create()
    warehouse.table(tables.PLACES).append(
        make_df(spark, "dim_place", [{"place_id": "p"}])
    )
    inputs = Inputs(spark, sample_tables, warehouse)
    assert values(inputs.places, "place_id") == [("p",)]
    assert (
        inputs.population.inputFiles()
        == Inputs(spark, sample_tables).population.inputFiles()
    )
