"""Readers for the Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import tables
from footfall.sources.schemas import INPUT_SCHEMAS
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for ``<folder>/<table>.parquet``, which may be a file or a directory.

    If ``warehouse`` is set, its place dimension and population fact tables take precedence once loaded,
    since merges keep them up to date, and its call log is unioned with the recorded calls.
    """

    spark: SparkSession
    folder: str
    warehouse: Warehouse | None = None

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    @property
    def manifests(self) -> DataFrame:
        """Place search queries and area names for each collector."""
        return self.table("target_manifests")

    @property
    def calls(self) -> DataFrame:
        """Recorded API calls. Redelivered calls appear as exact duplicate rows."""
        recorded_df = self.table(tables.RECORDED_CALLS.name)
        return (
            recorded_df.unionByName(self.warehouse.table(tables.RECORDED_CALLS).read())
            if self.warehouse
            else recorded_df
        )

    @property
    def places(self) -> DataFrame:
        """The place dimension table."""
        return self._current(tables.PLACES)

    @property
    def areas(self) -> DataFrame:
        """The area dimension table, with the centre coordinates of each measurement area."""
        return self.table("dim_area")

    @property
    def population(self) -> DataFrame:
        """Population counts per area as loaded from the feeds, with multiple rows per hour."""
        return self._current(tables.POPULATION)

    @property
    def csv_lines(self) -> DataFrame:
        """Raw lines from the public feed's CSV files."""
        return self.table("population_csv_lines")

    @property
    def districts(self) -> DataFrame:
        """Polygons of administrative districts and trade areas."""
        return self.table("district_shapes")

    @property
    def holidays(self) -> DataFrame:
        """Public holidays."""
        return self.table("holiday_calendar")

    @property
    def weather(self) -> DataFrame:
        """Readings per weather zone."""
        return self.table("weather_readings")

    @property
    def listings(self) -> DataFrame:
        """The daily event feed. An event gets a new listing whenever its details change."""
        return self.table("event_listings")

    @property
    def ridership(self) -> DataFrame:
        """Subway ridership per station, line and hour."""
        return self.table("station_ridership")

    @property
    def spend(self) -> DataFrame:
        """Card payments per area, hour and business category."""
        return self.table("card_spend")

    def _current(self, spec: tables.TableSpec) -> DataFrame:
        if self.warehouse and self.warehouse.table(spec).is_loaded():
            return self.warehouse.table(spec).read()
        return self.table(spec.name)
