"""Weather that is missing in part (measures read from raw reports) or as a whole (the nearest airport's). All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aerowx.operators import nearest, staging
from aerowx.plans import models
from aerowx.schemas import AIRPORT_COLUMNS, WEATHER_SCHEMA

REPORTS = {
    "METAR KAAA 150253Z 23001KT 10SM FEW050 10/M05 A3016 RMK 99999KT": (1.852, 16093.44, 10.0),
    "18012G20KT 1 1/2SM M03/M05": (12 * 1.852, 1.5 * 1609.344, -3.0),
    "VRB100KT M1/4SM M00/M01": (185.2, 0.25 * 1609.344, 0.0),
    "P6SM 05/ 27005KT 27099KT 3SM": (5 * 1.852, 6 * 1609.344, 5.0),
    "RMK 18012KT 10SM 05/02": (None, None, None),
    "1/0SM 10SM 18012kt 5/2 005/02 1801KT R12/05": (None, None, None),
    "18012KT\n10SM": (None, None, None),
    "AUTO 18012KT RMKS 3/4SM 11/10": (12 * 1.852, 0.75 * 1609.344, 11.0),
    "": (None, None, None),
    None: (None, None, None),
}


def test_measures_read_from_raw_reports(spark):
    rows = [("KAAA", "2025-03-01T06:00:00+00:00", None, None, None, None, "[]", raw, "2025", "03", "01") for raw in REPORTS]
    rows.append(("KAAA", "2025-03-01T06:00:00+00:00", 1.0, 60.0, None, None, "[]", "18012KT 1/2SM 05/02", "2025", "03", "01"))
    filled = staging.fill_missing_measures(staging.stg_weather(spark.createDataFrame(rows, WEATHER_SCHEMA)))
    for row in filled.collect()[:-1]:
        wind, visibility, temperature = REPORTS[row["raw_message"]]
        assert (row["wind_speed_kmh"], row["visibility_meters"], row["temperature_celsius"]) == pytest.approx((wind, visibility, temperature)), row
        assert row["filled"] == 3 - [wind, visibility, temperature].count(None)
        assert math.copysign(1, row["temperature_celsius"] or 0.0) == 1 or temperature < 0
    last = filled.collect()[-1]
    assert (last["wind_speed_kmh"], last["temperature_celsius"], last["filled"]) == (60.0, 1.0, 1)
    assert (last["wind_severity"], last["visibility_category"], last["visibility_km"]) == ("severe", "very_low", pytest.approx(0.804672))
    again = staging.fill_missing_measures(filled)
    assert again.drop("filled").exceptAll(filled.drop("filled")).isEmpty()
    assert again.agg(F.sum("filled")).first()[0] == 0


def test_filling_keeps_every_row(spark, odd):
    before, after = models.stg_weather(spark, odd), models.fill_missing_measures(spark, odd)
    assert after.count() == before.count()
    known = "wind_speed_kmh is not null and visibility_meters is not null and temperature_celsius is not null"
    assert before.filter(known).exceptAll(after.filter("filled = 0").drop("filled")).isEmpty()


def _places() -> dict[str, tuple[float, float]]:
    draw = random.Random(8)
    places = {f"A{i:03}": (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(300)}
    return places | {"POLE": (90.0, 10.0), "POLF": (90.0, -100.0), "DATE": (0.0, 180.0), "DATF": (0.0, -180.0), "B000": places["A000"], "C000": places["A000"]}


def _km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_station_equals_brute_force(spark):
    places, draw, days = _places(), random.Random(9), [dt.date(2025, 3, d) for d in range(1, 5)]
    # Many stations on the first day, a few, one, and none.
    stations = {day: draw.sample(sorted(places), k) + ["B000"] * (k > 0) for day, k in zip(days, (150, 12, 1, 0), strict=True)}
    schema = "airport_code string, day date, latitude double, longitude double"
    wanted = spark.createDataFrame([(c, day, *p) for c, p in places.items() for day in days], schema)
    given = spark.createDataFrame([(c, day, *places[c]) for day, codes in stations.items() for c in set(codes)], schema)
    found = {(r["airport_code"], r["day"]): (r["nearest"], r["distance_km"]) for r in nearest.nearest_by_day(wanted, given).collect()}
    assert len(found) == 3 * len(places)
    for (code, day), (station, away) in found.items():
        best = min((round(_km(places[code], places[s]), 6), s) for s in stations[day])
        assert away == pytest.approx(best[0], abs=1e-5)
        assert station == best[1]


def test_flights_get_the_nearest_weather(spark, example_airports):
    flights = [("2025-03-01", "AA", "1", "AAA", "BBB", 0.0), ("2025-03-01", "AA", "2", "BBB", "AAA", 130.0), ("2025-03-01", "AA", "2", "BBB", "AAA", 130.0),
               ("2025-03-02", "AA", "3", "BBB", "AAA", 20.0), ("2025-03-03", "AA", "4", "AAA", "BBB", 1.0), ("2025-03-01", "AA", "5", "ZZZ", "AAA", 1.0),
               (None, "AA", "6", "AAA", "BBB", 1.0), ("2025-03-01", "AA", "7", "KXXX", "BBB", 1.0), ("2025-03-01", "AA", "8", "AAA", "BBB", None)]
    stg = spark.createDataFrame(flights, "flight_date string, carrier_code string, flight_number string, origin_airport string, destination_airport string, arrival_delay_minutes double")
    first, second = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    daily = spark.createDataFrame([("AAA", first, 4, 2), ("DDD", first, 1, 1), ("KXXX", first, 3, 3), ("DDD", second, 2, 1), ("CCC", second, 1, 4)],
                                  "airport_code string, observation_date date, wind_severity_score int, visibility_severity_score int")
    found = nearest.fact_with_nearest_weather(stg, daily, example_airports)
    said = sorted((r["flight_number"], r["weather_airport"], None if r["distance_km"] is None else round(r["distance_km"]), r["wind_severity_score"], r["delay_risk_score"]) for r in found.collect())
    km = round(_km((10, 10), (10, 11)))
    assert said == [("1", "AAA", 0, 4, 9.0), ("2", "AAA", km, 4, 10.0), ("2", "AAA", km, 4, 10.0), ("3", "CCC", km, 1, 8.5), ("4", None, None, None, 3.0),
                    ("5", None, None, None, 3.0), ("6", None, None, None, 3.0), ("7", "KXXX", 0, 3, 9.0)]


@pytest.fixture
def example_airports(spark):
    """BBB lies between AAA and CCC; DDD is far away. A second BBB without service doesn't count."""
    rows = []
    for i, code, lat, lon, served in [("9", "AAA", "10", "10", "no"), ("8", "BBB", "10", "11", "yes"), ("7", "BBB", "80", "11", "no"), ("5", "CCC", "10", "12", "yes"), ("4", "DDD", "-50", "11", "yes")]:
        record = dict.fromkeys(AIRPORT_COLUMNS, "")
        record.update(id=i, ident=f"K{code}", type="large_airport", iso_country="US", iata_code=code, latitude_deg=lat, longitude_deg=lon, scheduled_service=served)
        rows.append(tuple(record[c] for c in AIRPORT_COLUMNS))
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in AIRPORT_COLUMNS))
