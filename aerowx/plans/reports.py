"""Report jobs over a data folder.

Each job composes the models lazily from the landed tables and aggregates
them; reports that are published are also saved as a header CSV under a
fresh results folder of the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx import tables
from aerowx.operators import nearest, reports, staging
from aerowx.operators.joins import materialize
from aerowx.plans.models import fact, mapped_daily_weather, staged_flights, staged_weather
from aerowx.session import run_folder
from aerowx.sinks.tables import export_result


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute a report once, save it as CSV under the results folder, return it."""
    result = materialize(df)
    export_result(result, f"{run_folder(spark, 'results')}/{name}")
    return result


def route_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_delays(fact(spark, root))


def top_delayed_routes(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "top_delayed_routes", reports.top_delayed_routes(fact(spark, root)))


def delay_by_wind_severity(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "delay_by_wind_severity", reports.delay_by_wind_severity(fact(spark, root)))


def delay_by_visibility_severity(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_by_visibility_severity(fact(spark, root))


def delay_by_weather_grid(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_by_weather_grid(fact(spark, root))


def carrier_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "carrier_weather_delays", reports.carrier_weather_delays(fact(spark, root)))


def carrier_arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.carrier_arrival_delays(fact(spark, root))


def origin_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_risk_scores(fact(spark, root))


def delay_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_extremes(fact(spark, root))


def carrier_month_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.carrier_month_performance(fact(spark, root))


def origin_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_daily_summary(fact(spark, root))


def day_of_week_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.day_of_week_delays(fact(spark, root))


def weather_coverage_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_coverage_by_origin(fact(spark, root))


def weather_delay_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_delay_correlation(fact(spark, root))


def origin_bad_weather_lift(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_bad_weather_lift(fact(spark, root))


def route_weather_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per route on bad- against good-weather days at the origin."""
    return reports.route_weather_sensitivity(fact(spark, root))


def origin_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.origin_monthly_rank(fact(spark, root))


def rolling_7day_origin_delay(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_7day_origin_delay(fact(spark, root))


def approx_route_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_route_delay_quantiles(fact(spark, root))


def delay_cause_breakdown_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return reports.delay_cause_breakdown_by_carrier(staged_flights(spark, root))


def hourly_departure_delays(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_departure_delays(staged_flights(spark, root))


def approx_distinct_tails(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_tails(staged_flights(spark, root))


def cancellations_by_wind_severity(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellations_by_wind_severity(tables.flights(spark, root),
                                                  mapped_daily_weather(spark, root))


def flight_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.flight_duplicate_summary(tables.flights(spark, root))


def dedupe_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return reports.dedupe_weather_observations(staged_weather(spark, root))


def late_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_weather_rows(staged_weather(spark, root))


def present_weather_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.present_weather_counts(tables.weather(spark, root))


def station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_coverage_gaps(tables.stations(spark, root), staged_weather(spark, root))


def unmatched_station_codes(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_station_codes(tables.stations(spark, root),
                                           staging.kept_airports(tables.airports(spark, root)),
                                           staged_weather(spark, root))


def destination_weather_delays(spark: SparkSession, root: str) -> DataFrame:
    """Mean arrival delay per daily worst wind rank at the destination."""
    return reports.destination_weather_delays(fact(spark, root), mapped_daily_weather(spark, root))


def carrier_weather_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weather share of cause minutes per carrier and month."""
    return reports.carrier_weather_share_trend(staged_flights(spark, root))


def station_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Readings and hours covered per listed station and day."""
    return reports.station_day_completeness(tables.stations(spark, root), staged_weather(spark, root))


def fact_with_nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    return nearest.fact_with_nearest_weather(staged_flights(spark, root), mapped_daily_weather(spark, root), tables.airports(spark, root))
