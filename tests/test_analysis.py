"""As-of weather over split stations; the exact
leg numbering under forced skew against a brute-force pandas version."""

from __future__ import annotations

import pandas as pd

from aerowx.operators.sequences import ordered_legs
from tests.compare import assert_same_rows, rows_of_spark

def test_ordered_legs_splits_one_huge_group_exactly(spark):
    # A made-up table: one group holds most rows (a hot key), plus small
    # groups, NULL keys and exact duplicates.
    rows = [("HOT", "d1", f"{i % 97:04d}", float(i % 13)) for i in range(3000)]
    rows += [("A", "d1", "0900", 1.0), ("A", "d1", "0800", 2.0), ("A", "d1", "0800", 2.0),
             ("B", "d2", "1000", 3.0), (None, "d1", "0100", 4.0), ("A", None, "0700", 5.0)]
    df = spark.createDataFrame(rows, "g string, d string, t string, v double")
    got = ordered_legs(df, ["g", "d"], ["t", "v"], "v", partitions=7).toPandas()

    pdf = pd.DataFrame(rows, columns=["g", "d", "t", "v"])
    pdf = pdf.sort_values(["g", "d", "t", "v"], na_position="first", kind="mergesort")
    keys = [pdf["g"].fillna("<null>"), pdf["d"].fillna("<null>")]
    pdf["leg_number"] = pdf.groupby(keys).cumcount() + 1
    pdf["previous_value"] = pdf.groupby(keys)["v"].shift(1)

    def canon(frame):
        frame = frame.fillna({"g": "<null>", "d": "<null>"})
        return sorted(frame[["g", "d", "t", "v", "leg_number", "previous_value"]]
                      .astype(str).itertuples(index=False, name=None))

    assert canon(got) == canon(pdf)


def test_asof_exact_when_stations_split_over_many_partitions(spark, sf001):
    from aerowx import tables
    from aerowx.operators import asof
    from aerowx.plans.models import staged_flights, staged_weather

    tables_read = (staged_flights(spark, sf001), staged_weather(spark, sf001), tables.airports(spark, sf001), tables.stations(spark, sf001))
    split, whole = (asof.departure_weather_asof(*tables_read, partitions=n) for n in (41, 1))
    assert_same_rows(rows_of_spark(split), rows_of_spark(whole))


def test_asof_carries_a_reading_across_partitions(spark):
    from aerowx.operators import asof
    from aerowx.operators.staging import STG_WEATHER_COLUMNS
    from aerowx.schemas import AIRPORT_COLUMNS

    # Made-up rows: one station, one early reading, many flights after it.
    flights = spark.createDataFrame(
        [("2025-01-01", "AA", str(i), "HUB", f"{10 + i // 60:02d}{i % 60:02d}", float(i)) for i in range(200)],
        "flight_date string, carrier_code string, flight_number string, origin_airport string, "
        "scheduled_departure_time string, arrival_delay_minutes double")
    weather = spark.createDataFrame(
        [("KHUB", "2025-01-01T09:30:00+00:00", None, None, 8.0, None, 900.0, 0.9, "calm", "very_low", "A",
          "2025", "01", "01"),
         ("KHUB", "2025-01-01T06:30:00-05:00", None, None, 60.0, None, 100.0, 0.1, "severe", "very_low",
          "B", "2025", "01", "01")],
        ", ".join(f"{c} {t}" for c, t in zip(STG_WEATHER_COLUMNS, [
            "string", "string", "date", "double", "double", "double", "double", "double", "string",
            "string", "string", "string", "string", "string"])))
    rec = dict.fromkeys(AIRPORT_COLUMNS, "")
    rec.update(ident="KHUB", type="large_airport", iso_country="US", iata_code="HUB")
    airports = spark.createDataFrame([tuple(rec[c] for c in AIRPORT_COLUMNS)],
                                     ", ".join(f"{c} string" for c in AIRPORT_COLUMNS))
    stations = spark.createDataFrame([("KHUB", "+00:00")], "station_id string, utc_offset string")
    got = {r["flight_number"]: r for r in
           asof.departure_weather_asof(flights, weather, airports, stations, partitions=9).collect()}
    assert len(got) == 200
    for i in range(200):
        minutes = 10 * 60 + i  # departure, minutes after midnight UTC
        r = got[str(i)]
        if minutes < 11 * 60 + 30:
            assert r["observation_timestamp"] == "2025-01-01T09:30:00+00:00"
        else:
            assert r["observation_timestamp"] == "2025-01-01T06:30:00-05:00"
            assert r["wind_severity"] == "severe"
