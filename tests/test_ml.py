"""Tests for holdout forecast accuracy, data leakage, cluster quality and approximate aggregates."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.mart.nearby import PLACE_KEYS, nearby_days
from footfall.ml import clusters, levels, next_hour, week_ahead
from footfall.operators.day_rows import aggregate_to_day_rows
from footfall.plans import ml, quality
from footfall.plans.defaults import FORECAST_CUTOFF
from footfall.plans.definitions import load_sql_definition
from footfall.sources.inputs import Inputs
from footfall.staging.hourly import AREA_HOUR_KEYS, build_area_series
from tests.comparison import connect_duckdb
from tests.rows import make_df, make_population_row, point, values


def inflate_population_where(population_df, condition):
    """Multiply counts by 7 and raise the congestion level to the highest label in rows matching the condition."""
    replacements = {
        name: F.col(name) * 7 for name in ("population_total", "max_population")
    }
    replacements["congestion_level"] = F.regexp_replace(
        "congestion_level", "(?i)relaxed|normal|busy", "crowded"
    )
    inflated_cols = {
        name: F.when(condition, expr).otherwise(F.col(name))
        for name, expr in replacements.items()
    }
    return population_df.withColumns(inflated_cols)


def test_week_forecast_is_no_worse_than_seasonal_mean_without_leakage(
    spark, warehouse, sample_tables
):
    sort_keys = ["place_id", "base_date", "base_hour"]
    forecast_pdf = (
        ml.congestion_forecast(spark, sample_tables, warehouse.folder)
        .toPandas()
        .sort_values(sort_keys)
    )
    forecast_cols = ("predicted", "seasonal_mean")
    scaled_mae = {
        name: (
            (forecast_pdf[name] - forecast_pdf.actual).abs()
            / forecast_pdf.training_mean
        ).mean()
        for name in forecast_cols
    }
    assert (
        np.isfinite(forecast_pdf.predicted).all()
        and (forecast_pdf.predicted >= 0).all()
    )
    assert scaled_mae["predicted"] <= scaled_mae["seasonal_mean"]

    inputs = Inputs(spark, sample_tables)
    perturbed_df = nearby_days(
        inputs.places,
        inflate_population_where(
            inputs.population, F.col("base_date") >= FORECAST_CUTOFF
        ),
    )
    rerun_pdf = (
        week_ahead.forecast_week(warehouse, perturbed_df, FORECAST_CUTOFF)
        .toPandas()
        .sort_values(sort_keys)
    )
    assert rerun_pdf.actual.sum() > forecast_pdf.actual.sum()
    np.testing.assert_allclose(
        rerun_pdf.predicted, forecast_pdf.predicted, rtol=1e-6, atol=1e-6
    )


def test_outlook_covers_full_horizon_and_is_no_worse_than_seasonal_mean(
    spark, sample_tables
):
    outlook = ml.crowd_outlook(spark, sample_tables, start=FORECAST_CUTOFF).toArrow()
    connection = connect_duckdb(sample_tables)
    connection.register("outlook", outlook)
    connection.sql(
        f"CREATE TABLE happened AS {load_sql_definition('week_forecast_baseline')}"
    )
    hours_per_place = connection.sql(
        "SELECT count(DISTINCT (base_date, base_hour)) FROM outlook GROUP BY place_id"
    )
    assert set(hours_per_place.fetchall()) == {(7 * 24,)}

    n_missing, model_error, seasonal_error = connection.sql(
        """SELECT count(*) - count(predicted), avg(abs(predicted - actual) / training_mean),
                  avg(abs(seasonal_mean - actual) / training_mean)
        FROM happened LEFT JOIN outlook USING (place_id, base_date, base_hour)"""
    ).fetchall()[0]
    assert n_missing == 0 and model_error <= seasonal_error

    history_flags = connection.sql(
        f"""SELECT place_id, sum(population_500m) > 0, sum(population_500m) <= 0
        FROM ({load_sql_definition("nearby_population")})
        WHERE place_id NOTNULL AND base_hour NOTNULL AND base_date < '{FORECAST_CUTOFF}' GROUP BY place_id"""
    )
    prediction_flags = connection.sql(
        """SELECT place_id, count(*) = count(*) FILTER (isfinite(predicted_index) AND predicted_index >= 0),
                  bool_and(predicted = 0 AND predicted_index ISNULL)
        FROM outlook GROUP BY place_id"""
    )
    assert set(prediction_flags.fetchall()) == set(history_flags.fetchall())


def test_next_hour_forecast_beats_persistence_baseline_without_leakage(
    spark, warehouse, sample_tables
):
    forecast_pdf = (
        ml.next_hour_forecast(spark, sample_tables, warehouse.folder)
        .toPandas()
        .sort_values(list(AREA_HOUR_KEYS))
    )
    assert (
        np.isfinite(forecast_pdf.predicted).all()
        and (forecast_pdf.predicted >= 0).all()
    )
    assert (forecast_pdf.predicted - forecast_pdf.actual).abs().mean() <= 0.95 * (
        forecast_pdf.previous_population - forecast_pdf.actual
    ).abs().mean()

    inputs = Inputs(spark, sample_tables)
    day = F.col("base_date")
    hour = F.col("base_hour")
    perturbed_df = inflate_population_where(
        inputs.population,
        (day > FORECAST_CUTOFF) | ((day == FORECAST_CUTOFF) & (hour >= 12)),
    )
    rerun_df = next_hour.forecast_next_hour(
        warehouse, build_area_series(perturbed_df), inputs.holidays, FORECAST_CUTOFF
    )
    until_noon_pdf = (
        rerun_df.where((day == FORECAST_CUTOFF) & (hour <= 12))
        .toPandas()
        .sort_values(list(AREA_HOUR_KEYS))
    )
    expected_pdf = forecast_pdf[
        (forecast_pdf.base_date == FORECAST_CUTOFF) & (forecast_pdf.base_hour <= 12)
    ]
    np.testing.assert_allclose(
        until_noon_pdf.predicted, expected_pdf.predicted, rtol=1e-6
    )


def test_level_forecast_is_no_worse_than_usual_level_baseline(
    spark, warehouse, sample_tables
):
    forecast_pdf = ml.congestion_level_forecast(
        spark, sample_tables, warehouse.folder
    ).toPandas()
    assert set(forecast_pdf.predicted_level) <= set(levels.CONGESTION_LEVELS)
    assert (forecast_pdf.predicted_level == forecast_pdf.actual_level).mean() >= (
        forecast_pdf.usual_level == forecast_pdf.actual_level
    ).mean()


def test_level_features_do_not_leak_future_labels(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    perturbed_df = inflate_population_where(
        inputs.population, F.col("base_date") >= FORECAST_CUTOFF
    )
    original_features, perturbed_features = (
        levels.build_level_features(
            levels.get_hourly_levels(df), inputs.holidays, FORECAST_CUTOFF
        )
        for df in (inputs.population, perturbed_df)
    )
    assert values(original_features, *AREA_HOUR_KEYS, "label", "inputs") == values(
        perturbed_features, *AREA_HOUR_KEYS, "label", "inputs"
    )


@pytest.mark.parametrize(("n_training_days", "label"), [(1, "relaxed"), (9, "busy")])
def test_forecasts_handle_constant_history(spark, warehouse, n_training_days, label):
    days = [
        str(FORECAST_CUTOFF - timedelta(days=n)) for n in range(n_training_days + 1)
    ]
    location = point(127.0, 37.5)
    rows = [
        make_population_row("A1", day, hour, 50, congestion_level=label, geom=location)
        for day in days
        for hour in (3, 4)
    ]
    population_df = make_df(spark, "fact_population_hourly", rows)
    holidays_df = make_df(spark, "holiday_calendar", [])
    nearby_df = nearby_days(
        make_df(spark, "dim_place", [{"place_id": "P1", "geom": location}]),
        population_df,
    )

    for forecast_df in (
        week_ahead.forecast_week(warehouse, nearby_df, FORECAST_CUTOFF),
        next_hour.forecast_next_hour(
            warehouse, build_area_series(population_df), holidays_df, FORECAST_CUTOFF
        ),
    ):
        assert {
            round(predicted) for (predicted,) in values(forecast_df, "predicted")
        } == {50}
    level_forecast_df = levels.forecast_levels(
        warehouse, population_df, holidays_df, FORECAST_CUTOFF
    )
    assert values(level_forecast_df, "predicted_level") == [(label,)] * 2


def test_clustering_recovers_synthetic_profiles_and_excludes_incomplete_places(
    spark, warehouse
):
    peak_hours = {
        "lunch": 12,
        "lunch too": 12,
        "night": 23,
        "night too": 23,
        "gappy": 5,
        None: 5,
    }
    rows = [
        (
            place,
            FORECAST_CUTOFF,
            hour,
            None if (place, hour) == ("gappy", 0) else 100.0 * (hour == peak),
        )
        for place, peak in peak_hours.items()
        for hour in (*range(24), None)
    ]
    mart_df = make_df(
        spark,
        "place_id string, base_date date, base_hour long, popularity_index double",
        rows + rows[:9],
    )
    assignments = values(
        clusters.cluster_places(warehouse, mart_df),
        "place_id",
        "cluster_id",
        "centre_distance",
    )
    place_ids, (lunch, lunch_too, night, night_too), distances = zip(*assignments)
    assert place_ids == ("lunch", "lunch too", "night", "night too")
    assert lunch == lunch_too != night == night_too and set(distances) == {0.0}


def test_outlook_extrapolates_weekly_pattern_despite_edge_case_rows(spark, warehouse):
    def expected_population(day: date, hour: int) -> int:
        return 100 + 10 * hour + 200 * (day.weekday() == 5)

    training_days = [FORECAST_CUTOFF - timedelta(days=n) for n in range(1, 22)]
    rows = [
        ("steady", "a", day, hour, expected_population(day, hour))
        for day in training_days
        for hour in range(24)
    ]
    rows += [
        ("steady", None, training_days[0], 3, 1),
        ("steady", "a", None, 3, 1),
        ("steady", "a", training_days[0], None, 1),
    ]
    rows += [
        (None, "a", training_days[0], 3, 50),
        ("empty", "a", training_days[0], 3, 0),
        ("new", "a", FORECAST_CUTOFF, 3, 50),
    ]
    schema = "place_id string, place_name string, base_date date, base_hour long, population_nearby long"
    day_rows_df = aggregate_to_day_rows(
        make_df(spark, schema, rows), PLACE_KEYS, "population_nearby"
    )
    outlook_rows = values(week_ahead.outlook(warehouse, day_rows_df, FORECAST_CUTOFF))
    assert len({row[:3] for row in outlook_rows}) == len(outlook_rows) == 2 * 7 * 24
    assert {
        (place, *predicted) for place, _, _, *predicted in outlook_rows[: 7 * 24]
    } == {("empty", 0.0, None)}
    for place, day, hour, *predicted in outlook_rows[7 * 24 :]:
        assert place == "steady" and predicted == pytest.approx(
            [expected_population(day, hour), expected_population(day, hour) / 5.3],
            rel=0.01,
        )


def test_clusters_are_compact_and_centre_distances_are_correct(
    spark, warehouse, sample_tables
):
    clustered_df = ml.place_pattern_clusters(spark, sample_tables, warehouse.folder)
    assignments = clustered_df.toPandas().set_index("place_id").sort_index()
    hourly_pdf = (
        connect_duckdb(sample_tables)
        .sql(load_sql_definition("popular_times"))
        .df()
        .query("grain == 'hour'")
    )
    profiles = (
        hourly_pdf.pivot(index="place_id", columns="base_hour", values="mean_index")
        .dropna()
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index) and set(
        assignments.cluster_id
    ) <= set(range(5))

    centres = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centres.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centres.loc[assignments.cluster_id].to_numpy(), axis=1
    )
    np.testing.assert_allclose(
        assignments.centre_distance, assigned_distances, atol=1e-9
    )
    np.testing.assert_allclose(assignments.profile_mean, profiles.mean(axis=1))
    stored_centres = values(
        warehouse.read("day_pattern_centres"), "cluster_id", "centre"
    )
    np.testing.assert_allclose([centre for _, centre in stored_centres], centres)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize("tables_fixture", ["sample_tables", "awkward_tables"])
def test_approx_quantile_rank_error_is_within_half_a_percent(
    spark, request, tables_fixture
):
    tables_dir = request.getfixturevalue(tables_fixture)
    groups = connect_duckdb(tables_dir).sql(
        """SELECT area_id, source, list(coalesce(population_total, max_population)) FROM fact_population_hourly
        WHERE area_id IS NOT NULL AND coalesce(population_total, max_population) >= 0 GROUP BY ALL"""
    )
    counts_by_group = {
        (area_id, source): np.array(counts)
        for area_id, source, counts in groups.fetchall()
    }
    quantile_rows = values(quality.population_quantiles_approx(spark, tables_dir))
    assert len(quantile_rows) == len(counts_by_group)
    for area_id, source, n_rows, peak, *estimates in quantile_rows:
        group = counts_by_group[area_id, source]
        assert (n_rows, peak) == (len(group), group.max())
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in group
            assert (group < estimate).mean() <= q + 0.005 and (
                group <= estimate
            ).mean() >= q - 0.005


@pytest.mark.parametrize("tables_fixture", ["sample_tables", "awkward_tables"])
def test_approx_coverage_is_within_five_percent(spark, request, tables_fixture):
    tables_dir = request.getfixturevalue(tables_fixture)
    exact_counts = connect_duckdb(tables_dir).sql(
        """SELECT source, base_date, count(*), count(DISTINCT area_id), count(DISTINCT (area_id, base_time))
        FROM fact_population_hourly WHERE COLUMNS('^(source|area_id|base_date|base_time)$') IS NOT NULL
        GROUP BY source, ROLLUP (base_date) ORDER BY source, base_date NULLS FIRST"""
    )
    for actual, expected in zip(
        values(quality.feed_coverage_approx(spark, tables_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
