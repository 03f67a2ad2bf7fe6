"""Reports and checks on a few made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from aerowx.operators import quality, reports, sequences
from aerowx.operators.staging import stg_weather
from aerowx.plans import models
from aerowx.schemas import WEATHER_SCHEMA

FACT = """carrier_code string, origin_airport string, destination_airport string, flight_date string, year string, month string,
    arrival_delay_minutes double, weather_delay_minutes double, wind_severity_score int, visibility_severity_score int,
    max_wind_speed_kmh double, min_visibility_meters double, delay_risk_score double, is_significantly_delayed boolean"""
NONE = (None,) * 4


def _day(day: int, month: int = 3) -> dt.date:
    return dt.date(2025, month, day)


@pytest.fixture(scope="module")
def fact(spark):
    march = ("2025", "03")
    return spark.createDataFrame([
        ("AA", "JFK", "LAX", "2025-03-03", *march, 10.0, None, 1, 1, 10.0, 9e3, 2.0, False),
        ("AA", "JFK", "LAX", "2025-03-03", *march, 30.0, 10.0, 1, 1, 10.0, 9e3, 4.0, True),
        ("AA", "JFK", "BOS", "2025-03-04", *march, 50.0, 20.0, 4, 1, 60.0, 9e3, 8.0, True),
        ("UA", "ORD", "JFK", "2025-03-10", *march, 0.0, None, 1, 4, 5.0, 800.0, 6.0, False),
        ("UA", "BOS", "JFK", "2025-03-10", *march, 90.0, None, *NONE, 3.0, True),
        ("UA", "SFO", "JFK", "2025-03-20", *march, 30.0, None, *NONE, 1.0, True),
        ("UA", "BOS", "JFK", "2025-02-28", "2025", "02", 20.0, None, *NONE, 2.0, True),
    ], FACT)


EXPECTED = {
    "delay_by_visibility_severity": [(1, 30, 3), (4, 0, 1)],
    "delay_by_weather_grid": [(1, 1, 2, 20, 0.5, 3), (1, 4, 1, 0, 0, 6), (4, 1, 1, 50, 1, 8)],
    "delay_extremes": [("highest_avg_delay_carrier", 1, "UA", 35), ("highest_avg_delay_carrier", 2, "AA", 30), ("highest_risk_origin", 1, "ORD", 6), ("lowest_avg_delay_carrier", 1, "AA", 30)],
    "carrier_month_performance": [("AA", "2025", "03", 3, 30, 1 / 3, 15), ("UA", "2025", "02", 1, 20, 0, None), ("UA", "2025", "03", 3, 40, 1 / 3, None)],
    "origin_daily_summary": [("BOS", "2025-02-28", 1, 20, 1, None, None), ("BOS", "2025-03-10", 1, 90, 1, None, None), ("JFK", "2025-03-03", 2, 20, 1, 1, 1),
                             ("JFK", "2025-03-04", 1, 50, 1, 4, 1), ("ORD", "2025-03-10", 1, 0, 0, 1, 4), ("SFO", "2025-03-20", 1, 30, 1, None, None)],
    "day_of_week_delays": [(1, 4, 32.5, 0.5), (2, 1, 50, 1), (4, 1, 30, 1), (5, 1, 20, 1)],
    "weather_coverage_by_origin": [("BOS", 2, 0, 0), ("JFK", 3, 3, 1), ("ORD", 1, 1, 1), ("SFO", 1, 0, 0)],
    "weather_delay_correlation": [("JFK", "03", 3, math.sqrt(3) / 2, None), ("ORD", "03", 1, None, None)],
    "origin_bad_weather_lift": [("JFK", 2, 1, 20, 50, 30), ("ORD", 0, 1, None, 0, None)],
    "route_weather_sensitivity": [("JFK", "BOS", 0, 1, None, 50, None), ("JFK", "LAX", 2, 0, 20, None, None), ("ORD", "JFK", 0, 1, None, 0, None)],
    "origin_monthly_rank": [("2025", "02", "BOS", 1, 20, 1), ("2025", "03", "BOS", 1, 90, 1), ("2025", "03", "JFK", 3, 30, 2), ("2025", "03", "ORD", 1, 0, 3), ("2025", "03", "SFO", 1, 30, 2)],
}


def _in_order(rows: list) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: [str(float(v)) if isinstance(v, float | int) else str(v) for v in r])


def _equal(found, expected: list[tuple]) -> None:
    close = [tuple(pytest.approx(v) if isinstance(v, float | int) else v for v in r) for r in _in_order(expected)]
    assert _in_order(found.collect()) == close


@pytest.mark.parametrize("name", EXPECTED)
def test_fact_reports(fact, name):
    _equal(getattr(reports, name)(fact), EXPECTED[name])


def test_seven_days_end_with_the_day(spark):
    rows = [("A", f"2025-03-0{day}", float(delay)) for day, delay in [(1, 10), (1, 20), (7, 30), (8, 90)]]
    found = reports.rolling_7day_origin_delay(spark.createDataFrame(rows, "origin_airport string, flight_date string, arrival_delay_minutes double"))
    _equal(found, [("A", _day(1), 2, 15.0), ("A", _day(7), 3, 20.0), ("A", _day(8), 2, 60.0)])


def test_weather_at_the_destination(spark, fact):
    daily = spark.createDataFrame([("LAX", _day(3), 3), ("JFK", _day(10), 2), ("JFK", _day(3), 4)], "airport_code string, observation_date date, wind_severity_score int")
    _equal(reports.destination_weather_delays(fact, daily), [(2, 45.0, 2), (3, 20.0, 2)])


def test_causes_and_hours(spark):
    causes = ", ".join(f"{c}_delay_minutes double" for c in ("carrier", "weather", "nas", "security", "late_aircraft"))
    stg = spark.createDataFrame([
        ("AA", "2025", "03", "0905", 5.0, 20.0, 10.0, 5.0, None, 0.0, 5.0), ("AA", "2025", "03", "0959", None, 40.0, *(None,) * 5),
        ("AA", "2025", "02", "9:15", 7.0, 9.0, *(0.0,) * 5), (None, "2025", "03", "2300", 3.0, None, *(None,) * 5),
    ], f"carrier_code string, year string, month string, scheduled_departure_time string, departure_delay_minutes double, arrival_delay_minutes double, {causes}")
    _equal(reports.delay_cause_breakdown_by_carrier(stg), [("AA", 10.0, 5.0, 0.0, 0.0, 5.0, 0.25), (None, 0.0, 0.0, 0.0, 0.0, 0.0, None)])
    _equal(reports.hourly_departure_delays(stg), [(9, 2, 5.0, 30.0)])
    _equal(reports.carrier_weather_share_trend(stg), [("AA", "2025", "02", 0.0, 0.0, None), ("AA", "2025", "03", 5.0, 20.0, 0.25), (None, "2025", "03", 0.0, 0.0, None)])


def test_cancellations_and_repeated_rows(spark):
    rows = [("JFK", "LAX", "0.00", "03"), ("JFK", "LAX", "1.00", "03"), ("JFK", None, "1.00", "03"), ("JFK", None, "1.00", "03"), ("JFK", "LAX", "0", "03"), ("ORD", "LAX", "1.00", "02")]
    flights = spark.createDataFrame([(*r[:3], "2025-03-03", "2025", r[3]) for r in rows], "origin string, dest string, cancelled string, flightdate string, year string, month string")
    daily = spark.createDataFrame([("JFK", _day(3), 4), ("ORD", _day(4), 2)], "airport_code string, observation_date date, wind_severity_score int")
    _equal(reports.cancellations_by_wind_severity(flights, daily), [(4, 2, 1, 0.5)])
    _equal(reports.flight_duplicate_summary(flights), [("2025", "02", 1, 1, 0), ("2025", "03", 5, 4, 1)])


def test_delays_after_late_legs(spark):
    legs = [("AA", "0800", 20.0), ("AA", "0900", 15.0), ("AA", "0900", 15.0), ("UA", "1000", 5.0), ("UA", "1100", 30.0), ("UA", "1030", None)]
    stg = spark.createDataFrame([(c, "N1", "7", "2025-03-03", at, "A", "B", d) for c, at, d in legs] + [("UA", "", "7", "2025-03-03", t, "A", "B", 50.0) for t in ("0100", "0200")],
                                "carrier_code string, tail_number string, flight_number string, flight_date string, scheduled_departure_time string, origin_airport string, destination_airport string, arrival_delay_minutes double")
    _equal(sequences.knock_on_delay_rate(stg), [("AA", 1, 1, 1.0, 0, 0, None), ("UA", 1, 0, 0.0, 1, 1, 1.0)])


@pytest.fixture(scope="module")
def weather(spark):
    def reading(station, stamp, said="[]", day="02"):
        return station, stamp, None, 10.0, None, None, said, "", "2025", "03", day

    return spark.createDataFrame([
        *[reading("KAAA", "2025-03-02T05:10:00+00:00", '[{"weather": "rain"}, {"weather": null}, {"weather": "rain"}]')] * 2,
        reading("KAAA", "2025-03-02T05:50:00+00:00", '[{"weather": "fog"}]', "04"), reading("KAAA", "2025-03-03T00:00:00+00:00", "no list"),
        reading(None, "2025-03-02T05:10:00+00:00", '[{"weather": "hail"}]'),
    ], WEATHER_SCHEMA)


def test_weather_reports(spark, weather):
    staged, first, last = stg_weather(weather), _day(1), _day(3)
    stations = spark.createDataFrame([("KAAA",), ("KBBB",)], "station_id string")
    assert reports.dedupe_weather_observations(staged).count() == 3
    _equal(reports.late_weather_rows(staged), [("KAAA", "2025-03-02T05:50:00+00:00", _day(2), _day(4), 2), ("KAAA", "2025-03-03T00:00:00+00:00", _day(3), _day(2), -1)])
    _equal(reports.present_weather_counts(weather), [("KAAA", "03", "fog", 1), ("KAAA", "03", "rain", 4)])
    _equal(reports.station_coverage_gaps(stations, staged, first, last), [("KAAA", _day(1)), *(("KBBB", _day(d)) for d in (1, 2, 3))])
    _equal(reports.station_day_completeness(stations.limit(1), staged, first, last), [("KAAA", _day(1), 0, 0, 0.0), ("KAAA", _day(2), 3, 1, 1 / 24), ("KAAA", _day(3), 1, 1, 1 / 24)])
    kept = spark.createDataFrame([("KBBB",), ("kaaa",)], "ident string")
    _equal(reports.unmatched_station_codes(stations, kept, staged), [("KAAA", 4)])


def test_checks_count_each_fault(spark):
    """Every table has one row without any value; one airport code is there three times, one twice."""
    tables = {t: spark.createDataFrame([("",) * len(c), (None,) * len(c)], ", ".join(f"{x} string" for x in c)) for t, c in quality.NOT_NULL_CHECKS.items()}
    tables["flights"] = tables["flights"].na.drop()
    tables["dim_airports"] = spark.createDataFrame([(c,) for c in ("A", "A", "A", "B", "B", "C", None, None)], "airport_code string")
    _equal(quality.check_not_null(tables["weather"], "weather", ["station_id", "timestamp"]), [("weather", "station_id", 1), ("weather", "timestamp", 1)])
    _equal(quality.check_unique(tables["dim_airports"], "airport_code"), [("A", 3), ("B", 2)])
    found = {tuple(r[:3]): (r["failures"], r["status"]) for r in quality.quality_report(tables).collect()}
    assert len(found) == 14
    assert found["dim_airports", "airport_code", "unique"] == found["dim_airports", "airport_code", "not_null"] == (2, "fail")
    assert found["fct_delay_weather", "delay_risk_score", "not_null"] == (1, "warn")
    assert found["flights", "origin", "not_null"] == (0, "pass")
    assert found["stg_weather", "observation_date", "not_null"] == (1, "fail")


def test_models_are_counted(spark, odd):
    views = dict(map(tuple, models.publish_staging_views(spark, odd).collect()))
    assert views == {"stg_flights": models.staged_flights(spark, odd).count(), "stg_weather": models.staged_weather(spark, odd).count()}
    counts = {r[0]: r[1] for r in models.mart_row_counts(spark, odd).collect()}
    assert counts == {"fct_delay_weather": models.fact(spark, odd).count(), "dim_airports": models.build_dim_airports(spark, odd).count()}
