"""Hand-made rows: the worked example of the fact and the boundary cases of
each rule (classes, casts, score points, airport filter, periods, payload
outcomes).  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerowx.functions.measures import delay_points, lenient_double, visibility_category, wind_severity
from aerowx.operators import marts, reports, staging
from aerowx.schemas import AIRPORT_COLUMNS, FLIGHTS_SCHEMA, WEATHER_SCHEMA


def _weather(spark, rows):
    full = [(s, t, temp, wind, None, vis, "[]", "OBS", "2025", "03", "01") for s, t, temp, wind, vis in rows]
    return spark.createDataFrame(full, WEATHER_SCHEMA)


def _flights(spark, rows):
    cols = FLIGHTS_SCHEMA.fieldNames()
    out = []
    for date, carrier, origin, dest, cancelled, arr, wx in rows:
        rec = dict.fromkeys(cols, "")
        rec.update(flightdate=date, reporting_airline=carrier, origin=origin, dest=dest,
                   cancelled=cancelled, arrdelayminutes=arr, weatherdelay=wx, year="2025", month="03",
                   tail_number="N1", flight_number_reporting_airline="1", crsdeptime="0900")
        out.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(out, FLIGHTS_SCHEMA)


def _airports(spark, rows):
    out = []
    for ident, kind, country, code in rows:
        rec = dict.fromkeys(AIRPORT_COLUMNS, "")
        rec.update(id=ident, ident=ident, type=kind, iso_country=country, iata_code=code,
                   latitude_deg="40.0", longitude_deg="-70.0")
        out.append(tuple(rec[c] for c in AIRPORT_COLUMNS))
    return spark.createDataFrame(out, ",".join(f"{c} string" for c in AIRPORT_COLUMNS))


@pytest.fixture(scope="module")
def example(spark):
    weather = _weather(spark, [
        ("KJFK", "2025-03-01T06:00:00+00:00", 10.0, 10.0, 16000.0),
        ("KJFK", "2025-03-01T23:30:00-05:00", 12.0, 50.0, 900.0),
        ("KLAX", "2025-03-01T12:00:00+00:00", None, None, None),
        ("KORD", "2025-03-01T12:00:00+00:00", -2.0, 15.0, 9000.0),
        (None, "2025-03-01T12:00:00+00:00", 0.0, 99.0, 0.0),
        ("KORD", None, 0.0, 99.0, 0.0),
    ])
    flights = _flights(spark, [
        ("2025-03-01", "AA", "JFK", "LAX", "0.00", "0.00", ""),
        ("2025-03-01", "AA", "LAX", "JFK", "0.00", "15.00", "0.00"),
        ("2025-03-01", "UA", "ORD", "JFK", "0.00", " 60.00 ", "20.00"),
        ("2025-03-02", "UA", "ORD", "JFK", "0.00", "120.00", "40.00"),
        ("2025-03-01", "G4", "HGR", "MCO", "0.00", "30.00", ""),
        ("2025-03-01", "AA", "JFK", "LAX", "1.00", "", ""),
        ("2025-03-01", "AA", "JFK", "LAX", "0", "5.00", ""),
        ("2025-03-01", "AA", "JFK", "LAX", "0.00", "NA", ""),
    ])
    airports = _airports(spark, [("KJFK", "large_airport", "US", "JFK"),
                                 ("KLAX", "large_airport", "US", "LAX"),
                                 ("KORD", "large_airport", "US", "ORD")])
    stg_w = staging.stg_weather(weather)
    daily_mapped = marts.daily_weather(staging.map_station_codes(stg_w, airports))
    daily_raw = marts.daily_weather(stg_w)
    stg_f = staging.stg_flights(flights)
    return {
        "stg_flights": stg_f,
        "mapped": marts.fct_delay_weather(stg_f, daily_mapped),
        "unmapped": marts.fct_delay_weather(stg_f, daily_raw),
        "daily": daily_mapped,
    }


def _scores(fct):
    return sorted((r["carrier_code"], r["origin_airport"], r["flight_date"], r["delay_risk_score"],
                   r["is_significantly_delayed"]) for r in fct.collect())


def test_staging_drops_cancelled_and_text_zero(example):
    assert example["stg_flights"].count() == 6
    assert example["mapped"].count() == 5


def test_scores_without_station_mapping(example):
    assert _scores(example["unmapped"]) == [
        ("AA", "JFK", "2025-03-01", 3.0, False), ("AA", "LAX", "2025-03-01", 4.0, True),
        ("G4", "HGR", "2025-03-01", 5.0, True), ("UA", "ORD", "2025-03-01", 6.0, True),
        ("UA", "ORD", "2025-03-02", 7.0, True)]


def test_scores_with_station_mapping(example):
    assert _scores(example["mapped"]) == [
        ("AA", "JFK", "2025-03-01", 10.0, False), ("AA", "LAX", "2025-03-01", 4.0, True),
        ("G4", "HGR", "2025-03-01", 5.0, True), ("UA", "ORD", "2025-03-01", 7.5, True),
        ("UA", "ORD", "2025-03-02", 7.0, True)]


def test_daily_weather_of_jfk(example):
    jfk = example["daily"].filter(F.col("airport_code") == "JFK").first()
    assert jfk["observation_date"] == dt.date(2025, 3, 1)
    assert (jfk["avg_temperature_celsius"], jfk["avg_wind_speed_kmh"], jfk["max_wind_speed_kmh"]) == (11.0, 30.0, 50.0)
    assert (jfk["avg_visibility_meters"], jfk["min_visibility_meters"]) == (8450.0, 900.0)
    assert (jfk["wind_severity_score"], jfk["visibility_severity_score"]) == (4, 4)


def test_reports_on_the_example(example):
    fct = example["mapped"]
    top = [(r["origin_airport"], r["destination_airport"], r["avg_delay"], r["flight_count"])
           for r in reports.top_delayed_routes(fct).collect()]
    assert top == [("ORD", "JFK", 90.0, 2), ("HGR", "MCO", 30.0, 1), ("LAX", "JFK", 15.0, 1)]
    wind = [tuple(r) for r in reports.delay_by_wind_severity(fct).collect()]
    assert wind == [(1, 15.0, 1), (2, 60.0, 1), (4, 0.0, 1)]
    assert [tuple(r) for r in reports.carrier_weather_delays(fct).collect()] == [("UA", 30.0, 2)]
    carriers = {r["carrier_code"]: r["avg_delay"] for r in reports.carrier_arrival_delays(fct).collect()}
    assert carriers == {"UA": 90.0, "G4": 30.0, "AA": 7.5}
    risk = {r["origin_airport"]: r["avg_risk_score"] for r in reports.origin_risk_scores(fct).collect()}
    assert risk == {"JFK": 10.0, "ORD": 7.25, "HGR": 5.0, "LAX": 4.0}
    assert reports.delay_by_wind_severity(example["unmapped"]).count() == 0


def test_boundaries_of_classes_and_points(spark):
    df = spark.createDataFrame([(v,) for v in [None, 14.9, 15.0, 29.9, 30.0, 49.9, 50.0]], "x double")
    assert [r[0] for r in df.select(wind_severity(F.col("x"))).collect()] == \
        ["calm", "calm", "light", "light", "moderate", "moderate", "severe"]
    df = spark.createDataFrame([(v,) for v in [999.0, 1000.0, 4999.0, 5000.0, 8999.0, 9000.0, None]], "x double")
    assert [r[0] for r in df.select(visibility_category(F.col("x"))).collect()] == \
        ["very_low", "low", "low", "moderate", "moderate", "good", "good"]
    df = spark.createDataFrame([(v,) for v in [14.0, 15.0, 29.0, 30.0, 59.0, 60.0, 119.0, 120.0]], "x double")
    assert [r[0] for r in df.select(delay_points(F.col("x"))).collect()] == [0, 1, 1, 2, 2, 3, 3, 4]


def test_lenient_measure_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["", "NA", "1,234", " 1.5 ", "1e2", None]], "x string")
    assert [r[0] for r in df.select(lenient_double("x")).collect()] == [None, None, None, 1.5, 100.0, None]


def test_airport_filter_and_strict_coordinates(spark):
    airports = _airports(spark, [("A", "small_airport", "US", "AAA"), ("B", "large_airport", "CA", "BBB"),
                                 ("C", "large_airport", "US", None), ("D", "large_airport", "US", ""),
                                 ("E", "medium_airport", "US", " "), ("F", "large_airport", "US", "DUP"),
                                 ("G", "medium_airport", "US", "DUP")])
    dim = staging.dim_airports(airports)
    assert sorted(r["airport_code"] for r in dim.collect()) == [" ", "DUP", "DUP"]
    bad = _airports(spark, [("H", "large_airport", "US", "HHH")]).withColumn("latitude_deg", F.lit(""))
    with pytest.raises(Exception):
        staging.dim_airports(bad).collect()


def _feature(temperature):
    # A made-up observation feature.
    return {"properties": {"timestamp": "2025-04-01T00:00:00+00:00", "temperature": temperature,
                           "windSpeed": {"value": 10}, "windDirection": {"value": None},
                           "visibility": {"value": 16000}, "presentWeather": [], "rawMessage": "X"}}
