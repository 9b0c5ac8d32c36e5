"""The default reporting period and other default settings for plans."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from footfall.analytics.dashboard import DashboardFilters
from footfall.quality.places import BoundingBox
from footfall.session import new_folder_path
from footfall.sources.inputs import Inputs
from footfall.sources.tables import TableSpec
from footfall.sources.warehouse import Warehouse

DEFAULT_NOW = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)

# The local date range of the population history, and the first date held out from forecast training.
HISTORY_START = date(2025, 2, 3)
HISTORY_END = date(2025, 3, 2)
FORECAST_CUTOFF = date(2025, 2, 24)

# The local date and hour that the map shows.
MAP_DAY, MAP_HOUR = date(2025, 2, 28), 18

# Run times that simulate a schedule on the recorded calls: a week ago, ten minutes ago and now.
SCHEDULED_RUNS = (
    DEFAULT_NOW - timedelta(days=7),
    DEFAULT_NOW - timedelta(minutes=10),
    DEFAULT_NOW,
)

# The load id used when seeding a warehouse table from its input table.
SEED_LOAD_ID = "seed"

SERVICE_REGION = BoundingBox(south=33, north=44, west=124, east=135)

# The dashboard's default view: squares, restaurants and cafes with at least moderate crowding, Friday to Sunday.
WEEKEND_OUTING_FILTERS = DashboardFilters(
    dates=(date(2025, 2, 10), date(2025, 2, 23)),
    hours=(11, 21),
    name_parts=("광장", "식당", "카페"),
    weekdays=("Friday", "Saturday", "Sunday"),
    bands=("moderate", "high", "very_high"),
)


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at ``output``, or a new one in the shared folder."""
    return Warehouse(spark, output or new_folder_path(spark, "warehouse"))


def open_inputs_and_warehouse(
    spark: SparkSession, tables_dir: str, output: str | None
) -> tuple[Inputs, Warehouse]:
    """Open the inputs and the output warehouse, whose master and fact tables take precedence over the input tables."""
    warehouse = open_warehouse(spark, output)
    return Inputs(spark, tables_dir, warehouse), warehouse


def open_seeded_warehouse(
    inputs: Inputs, output: str | None, *specs: TableSpec
) -> Warehouse:
    """Open a warehouse and seed the given tables from the input tables of the same name. Seeding is idempotent."""
    warehouse = open_warehouse(inputs.spark, output)
    for table in map(warehouse.table, specs):
        with table.balancing(inputs.table(table.spec.name)) as seed_df:
            table.append(seed_df, SEED_LOAD_ID, balanced=True)
    return warehouse
