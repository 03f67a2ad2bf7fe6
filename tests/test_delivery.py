"""One month from delivery to the named marts, and delay carried into a hub. The legs are made up for the test."""

from __future__ import annotations

import datetime as dt

from aerowx.operators.sequences import delay_propagation_by_hub
from aerowx.operators.staging import dim_airports
from aerowx.plans.delivery_jobs import deliver_month
from aerowx.tables import airports


def test_missing_coordinates_stay_missing(spark, odd, scratch_dir):
    deliver_month(spark, odd, scratch_dir, 2025, 4)
    columns = ["airport_code", "latitude", "longitude"]
    stored = spark.table("dim_airports").select(columns)
    direct = dim_airports(airports(spark, odd)).select(columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))


def test_delay_carried_into_a_hub(spark):
    day = dt.date(2025, 3, 1)
    legs = [
        (1, "N1", "AAA", "HUB", 8, 0.0, 20.0, False),
        (2, "N1", "HUB", "BBB", 10, 15.0, 0.0, False),  # carried in
        (3, "N2", "AAA", "HUB", 8, 0.0, 14.0, False),
        (4, "N2", "HUB", "BBB", 10, 30.0, 0.0, False),  # made at the hub
        (5, None, "HUB", "BBB", 11, 40.0, 0.0, False),
        (6, "N1", "HUB", "BBB", 9, None, None, True),
        (7, "N3", "HUB", "HUB", 8, None, 50.0, False),
        (8, "N3", "HUB", "BBB", 9, 50.0, 50.0, False),  # its aircraft had not been elsewhere
    ]
    rows = [(i, tail, a, b, day, dt.datetime(2025, 3, 1, hour), out, into, gone) for i, tail, a, b, hour, out, into, gone in legs]
    frame = spark.createDataFrame(rows, "leg_id long, tail_number string, origin_airport string, destination_airport string, flight_date date, "
                                        "scheduled_departure timestamp, departure_delay_minutes double, arrival_delay_minutes double, cancelled boolean")
    found = {r["hub_airport"]: tuple(r)[2:] for r in delay_propagation_by_hub(frame).collect()}
    assert found == {"AAA": (2, 0, 0, None), "HUB": (5, 4, 1, 0.25)}
