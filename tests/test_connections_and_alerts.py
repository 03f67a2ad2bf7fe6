"""Failed connections, carriers compared like for like and weather alerts, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from aerowx.operators.connections import layover_risk_by_hub
from aerowx.operators.like_for_like import carrier_delay_like_for_like
from aerowx.schemas import AIRPORT_COLUMNS, WEATHER_SCHEMA
from aerowx.streaming import alerts

LEGS = """leg_id long, carrier_code string, flight_number string, flight_date date, origin_airport string, destination_airport string,
    scheduled_departure timestamp, scheduled_arrival timestamp, departure_delay_minutes double, arrival_delay_minutes double, cancelled boolean"""
DAILY = "airport_code string, observation_date date, wind_severity_score int, visibility_severity_score int"
START = dt.datetime(2025, 3, 1)


def _legs() -> list[tuple]:
    """Half of all legs are of one carrier from or to one airport; some have no carrier, airport or delay."""
    draw, rows = random.Random(4), []
    for i in range(700):
        leaves = START + dt.timedelta(minutes=draw.choice([30, 30, 7, 1]) * draw.randrange(96))
        carrier, (origin, dest) = draw.choice(["HH", "HH", "C1", None]), draw.choice([draw.sample("ABCD", 2), draw.choice([["A", "B"], ["B", "C"]]), [draw.choice(["A", None]), draw.choice("AB")]])
        delays = [draw.choice([None, 0.0, 0.0, 20.0, 55.0, 300.0]) for _ in range(2)]
        rows.append((i, carrier, str(i), leaves.date(), origin, dest, leaves, leaves + dt.timedelta(minutes=draw.choice([30, 61])), *delays, draw.random() < 0.1))
    return rows


def test_connections_equal_all_pairs(spark):
    legs, weather = _legs(), {("B", START.date()): (4, 1), ("A", START.date()): (1, 2)}
    expected = defaultdict(lambda: [0, 0, 0])
    for a in legs:
        for b in legs:
            layover = (b[6] - a[7]).total_seconds() / 60
            if None in (a[1], a[4], b[5]) or a[1] != b[1] or a[5] != b[4] or b[5] == a[4] or not 30 <= layover < 240:
                continue
            gone = a[10] or b[10]
            if not gone and None in (a[9], b[8]):
                continue
            ranks = weather.get((b[4], b[3]))
            out = expected[b[4], "unknown" if ranks is None else "bad" if max(ranks) >= 3 else "good", int(layover // 30 * 30)]
            out[0] += 1
            out[1] += gone
            out[2] += not gone and layover - a[9] + b[8] < 30
    found = layover_risk_by_hub(spark.createDataFrame(legs, LEGS), spark.createDataFrame([(*k, *v) for k, v in weather.items()], DAILY)).collect()
    assert {tuple(r[:3]): list(r[3:6]) for r in found} == dict(expected)
    assert all(r["failed_share"] == pytest.approx((r["cancelled"] + r["missed"]) / r["connections"]) for r in found)
    assert len(expected) > 15 and sum(v[2] for v in expected.values()) > 100


def test_like_for_like_equals_a_dense_regression(spark):
    draw = random.Random(2)
    places = {"AA": "XY", "BB": "YZ", "CC": "Z", "DD": "PQ", "EE": "Q", "LONE": "L"}
    rows = [(c, draw.choice(places[c]), f"2025-03-0{draw.randrange(1, 5)}", draw.choice([0.0, 10.0, 45.0, 300.0])) for c in draw.choices(list(places), k=500)]
    schema = "carrier_code string, origin_airport string, flight_date string, arrival_delay_minutes double"
    odd = [(None, "X", "2025-03-01", 5.0), ("AA", "X", None, 5.0)]
    found = {r[0]: tuple(r[1:]) for r in carrier_delay_like_for_like(spark.createDataFrame(rows + odd, schema)).collect()}
    for group in (["AA", "BB", "CC"], ["DD", "EE"], ["LONE"]):
        own = [r for r in rows if r[0] in group]
        days = sorted({r[1:3] for r in own})
        design = np.array([[r[0] == c for c in group] + [r[1:3] == d for d in days] for r in own], float)
        delay = np.array([r[3] for r in own])
        effect = np.linalg.lstsq(design, delay, rcond=None)[0][: len(group)]
        effect += delay.mean() - (design[:, : len(group)] @ effect).mean()
        for code, value in zip(group, effect, strict=True):
            plain = [r[3] for r in own if r[0] == code]
            assert found.pop(code) == (group[0], len(plain), pytest.approx(np.mean(plain)), pytest.approx(value))
    assert not found


def _reading(station: str | None, stamp: str | None, wind: float | None, visibility: float | None, landed: str) -> tuple:
    return station, stamp, None, wind, None, visibility, "[]", "", *landed.split("-")


def test_alerts_survive_a_restart(spark, scratch_dir):
    record = dict.fromkeys(AIRPORT_COLUMNS, "") | {"id": "1", "ident": "KAAA", "type": "large_airport", "iso_country": "US", "iata_code": "AAA"}
    airports = spark.createDataFrame([tuple(record.values())], ",".join(f"{c} string" for c in AIRPORT_COLUMNS))
    legs = [(i, "C1", str(i), START.date(), origin, "ZZZ", START + dt.timedelta(minutes=m), START, None, None, i == 2)
            for i, (origin, m) in enumerate([("AAA", 599), ("AAA", 600), ("AAA", 780), ("AAA", 781), ("BBB", 600), ("AAA", 900), ("AAA", 1440)])]
    first = [_reading("KAAA", "2025-03-01T10:00:00+00:00", 50.0, None, "2025-03-01")] * 2 + [
        _reading("KAAA", "2025-03-01T05:30:00-05:00", None, 999.0, "2025-03-01"), _reading("KAAA", "2025-03-01T09:00:00+00:00", 49.0, 1000.0, "2025-03-01"),
        _reading("BBB", "soon", 90.0, None, "2025-03-01"), _reading(None, "2025-03-01T10:00:00+00:00", 90.0, None, "2025-03-01")]
    second = [first[0], _reading("KAAA", "2025-03-01T23:00:00+00:00", 70.0, None, "2025-03-02"), _reading("KAAA", "2025-03-01T20:30:00-05:00", 70.0, None, "2025-03-02")]
    for part in (first, second, []):
        if part:
            spark.createDataFrame(part, WEATHER_SCHEMA).write.mode("append").partitionBy("year", "month", "day").parquet(f"{scratch_dir}/inbox")
        alerts.run_weather_alerts(spark, f"{scratch_dir}/inbox", spark.createDataFrame(legs, LEGS), airports, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    found = alerts.current_alerts(spark, f"{scratch_dir}/out").orderBy("leg_id").collect()
    ten, half_past = START.replace(hour=10), START.replace(hour=10, minute=30)
    assert [(r["leg_id"], r["first_warning"], r["severe_wind"], r["very_low_visibility"]) for r in found] == [
        (1, ten, True, False), (2, ten, True, True), (3, half_past, False, True)]
    assert [tuple(r) for r in alerts.late_readings(spark, f"{scratch_dir}/out").collect()] == [("AAA", dt.date(2025, 3, 2), 1)]
