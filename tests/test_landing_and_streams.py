"""Landing round trips, partition-level reloads, catalog registration and
the payload stream, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from aerowx.schemas import FLIGHTS_SCHEMA, WEATHER_SCHEMA
from aerowx.streaming import daily


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _flight(spark, **values):
    rec = dict.fromkeys(FLIGHTS_SCHEMA.fieldNames(), None)
    rec.update(values)
    return tuple(rec[c] for c in FLIGHTS_SCHEMA.fieldNames())


def _records(spark, station, day, temps):
    rows = [(station, f"2025-03-{day}T0{i}:00:00+00:00", t, None, None, None, "[]", "M", "2025", "03", day)
            for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, WEATHER_SCHEMA)


def _payload(station, day, received, temp, status=200):
    # A made-up delivered payload with one observation.
    body = json.dumps({"features": [{"properties": {
        "timestamp": f"2025-04-{day:02d}T10:00:00+00:00", "temperature": {"value": temp},
        "windSpeed": {"value": 5}, "windDirection": {"value": 90}, "visibility": {"value": 10000},
        "presentWeather": [], "rawMessage": f"M{temp}"}}]})
    return (station, dt.date(2025, 4, day), status, body, received)


def test_daily_weather_stream_drops_late_rows_to_side_output(spark):
    root = _scratch()
    rows = [("KAAA", "2025-03-01T01:00:00+00:00", 1.0, 10.0, None, 8000.0, "[]", "a", "2025", "03", "01"),
            ("KAAA", "2025-03-01T02:00:00+00:00", 3.0, 40.0, None, 500.0, "[]", "b", "2025", "03", "03"),
            ("KAAA", "2025-03-01T03:00:00+00:00", 99.0, 99.0, None, 1.0, "[]", "c", "2025", "03", "04")]
    df = spark.createDataFrame(rows, WEATHER_SCHEMA)
    for day in ("01", "03", "04"):
        df.filter(F.col("day") == day).write.mode("append").partitionBy("year", "month", "day") \
            .parquet(f"{root}/inbox")
        daily.run_daily_weather_stream(spark, f"{root}/inbox", f"{root}/out", f"{root}/checkpoint")
    got = daily.current_daily_weather(spark, f"{root}/out").collect()
    assert len(got) == 1
    r = got[0]
    assert (r["avg_temperature_celsius"], r["max_wind_speed_kmh"], r["min_visibility_meters"]) == (2.0, 40.0, 500.0)
    assert (r["wind_severity_score"], r["visibility_severity_score"]) == (3, 4)
    late = daily.late_rows(spark, f"{root}/out").collect()
    assert [(x["raw_message"] if "raw_message" in x else x["days_late"]) for x in late] == [3]
