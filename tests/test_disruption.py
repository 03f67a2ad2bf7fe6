"""Spells of bad weather, chains of late legs and conditions that go with delays, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerowx.operators import disruption
from aerowx.operators.runs import OrderedGroups
from aerowx.plans import analysis_jobs, models
from aerowx.schemas import AIRPORT_COLUMNS, WEATHER_SCHEMA

DAILY = "airport_code string, observation_date date, wind_severity_score int, visibility_severity_score int"


def _day(k: int) -> dt.date:
    return dt.date(2025, 2, 20) + dt.timedelta(k)


def test_spells_and_their_flights(spark):
    bad = {"AAA": [0, 1, 2, 5, 8, 9], "BBB": [3]}
    daily = [(code, _day(k), 4 if k in days and k % 2 else 1, 3 if k in days and not k % 2 else 2) for code, days in bad.items() for k in range(12) if k != 4]
    flights = [("AAA", 0, "0.00", "10.00"), ("AAA", 2, "1.00", ""), ("AAA", 2, "0.00", "30.00"), ("AAA", 2, "0.00", "30.00"), ("AAA", 2, "0", "99.00"), ("AAA", 3, "0.00", "7.00"),
               ("AAA", 5, "0.00", ""), ("AAA", 9, "1.00", ""), ("AAA", 7, "0.00", "50.00"), ("BBB", 4, "0.00", "5.00"), (None, 0, "0.00", "5.00")]
    rows = [(code, "XXX", _day(k).isoformat(), gone, delay) for code, k, gone, delay in flights] + [("AAA", None, _day(0).isoformat(), "0.00", "5.00"), ("AAA", "XXX", "soon", "0.00", "5.00")]
    found = disruption.bad_weather_spells(spark.createDataFrame(rows, "origin string, dest string, flightdate string, cancelled string, arrdelayminutes string"),
                                          spark.createDataFrame([*daily, ("AAA", None, 4, 4)], DAILY))
    assert sorted(map(tuple, found.collect())) == [
        ("AAA", _day(0), _day(2), 3, 4, 1, pytest.approx(70 / 3), 7.0), ("AAA", _day(5), _day(5), 1, 1, 0, None, None),
        ("AAA", _day(8), _day(9), 2, 1, 1, None, None), ("BBB", _day(3), _day(3), 1, 0, 0, None, 5.0)]


def test_spells_never_touch_and_add_up(spark, odd):
    spells = analysis_jobs.bad_weather_spells(spark, odd).collect()
    bad = models.mapped_daily_weather(spark, odd).filter(disruption.is_bad_day() & F.col("observation_date").isNotNull()).count()
    assert sum(s["days"] for s in spells) == bad > 0
    by_airport = defaultdict(list)
    for s in spells:
        by_airport[s["airport_code"]].append((s["start_date"], s["end_date"]))
    for runs in by_airport.values():
        runs.sort()
        assert all((b[0] - a[1]).days > 1 for a, b in zip(runs, runs[1:], strict=False))


def _legs() -> list[tuple]:
    """One aircraft has a third of all legs, most of them on one day."""
    draw, rows = random.Random(6), []
    for i in range(900):
        tail = draw.choice(["HOT", f"N{draw.randrange(60)}", f"N{draw.randrange(60)}"])
        day = _day(0 if tail == "HOT" and draw.random() < 0.8 else draw.randrange(3))
        rows.append((i, tail, day, dt.datetime(2025, 3, 1, draw.randrange(24)), draw.choice("AB"), draw.choice("AB"), draw.choice([0.0, 15.0, 40.0, 60.0, 14.0, 90.0]), False))
    return [*rows, (900, None, _day(0), rows[0][3], "A", "B", 50.0, False), (901, "", _day(0), rows[0][3], "A", "B", 50.0, False),
            (902, "HOT", _day(0), rows[0][3], "A", "B", None, False), (903, "HOT", _day(0), rows[0][3], "A", "B", None, True)]


@pytest.mark.parametrize("partitions", [1, 11])
def test_chains_equal_a_walk_through_each_day(spark, partitions):
    expected, groups = defaultdict(lambda: [0, 0, 0.0, 0]), defaultdict(list)
    for leg in _legs():
        if leg[1] and leg[6] is not None and not leg[7]:
            groups[leg[1], leg[2]].append(leg)
    weather = {("A", _day(0)): (3, 1), ("B", _day(0)): (1, 1), ("A", _day(1)): (1, 4)}
    for (_, day), legs in groups.items():
        chains, before = [], None
        for leg in sorted(legs, key=lambda leg: (leg[3], leg[0])):
            if leg[6] >= 15:
                if before and before[6] >= 15 and before[5] == leg[4]:
                    chains[-1].append(leg)
                else:
                    chains.append([leg])
            before = leg
        for chain in chains:
            ranks = weather.get((chain[0][4], day))
            out = expected[chain[0][4], "unknown" if ranks is None else "bad" if max(ranks) >= 3 else "good"]
            out[0] += 1
            out[1] += len(chain) - 1
            out[2] += sum(leg[6] for leg in chain[1:])
            out[3] = max(out[3], len(chain))
    schema = "leg_id long, tail_number string, flight_date date, scheduled_departure timestamp, origin_airport string, destination_airport string, arrival_delay_minutes double, cancelled boolean"
    daily = spark.createDataFrame([(*k, *v) for k, v in weather.items()], DAILY)
    found = disruption.delay_chain_sources(spark.createDataFrame(_legs(), schema), daily, partitions).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == dict(expected)


def test_values_carried_across_slices(spark):
    draw = random.Random(1)
    rows = [(g, k, draw.choice([None, None, None, None, k])) for g in ("a", "b", "c") for k in range(5 if g == "b" else 400)]
    frame = OrderedGroups(spark.createDataFrame(rows, "g string, k int, v int"), ["g"], ["k"], 16)
    assert frame.rows.select("_slice").distinct().count() > 8
    found = frame.with_previous("before", F.col("v")).with_last("last", F.col("v")).frame().orderBy("g", "k").collect()
    last = before = group = None
    for r in found:
        if r["g"] != group:
            group, last, before = r["g"], None, None
        last = r["v"] if r["v"] is not None else last
        assert (r["before"], r["last"]) == (before, last)
        before = r["v"]


def _pearson(x: list[float], y: list[float]) -> float:
    mx, my = sum(x) / len(x), sum(y) / len(y)
    return sum((a - mx) * (b - my) for a, b in zip(x, y, strict=True)) / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y))


def test_conditions_equal_a_dense_computation(spark):
    draw, codes = random.Random(3), ["AAA", "BBB", "KCCC", "DDD"]
    said = {(c, k): draw.sample(["rain", "fog", "snow", "Rain"], draw.randrange(3)) for c in codes for k in range(40) if draw.random() < 0.9}
    temperature = {key: draw.choice([None, 1.5, -4.0, 20.0]) for key in said}
    weather = [(f"K{c}" if c == "AAA" else c, f"{_day(k)}T0{n}:00:00+00:00", temperature[c, k], 10.0, None, k * 100.0, json.dumps([{"weather": p}, {"weather": None}, {"weather": 5}]), "", "2025", "03", "01")
               for (c, k), found in said.items() for n, p in enumerate(found or [None])]
    weather += [(None, f"{_day(0)}T00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, '[{"weather": "hail"}]', "", "2025", "03", "01"), ("BBB", f"{_day(2)}T00:00:00+00:00", None, 10.0, None, 200.0, '{"weather": "hail"}', "", "2025", "03", "01"),
                ("DDD", f"{_day(2)}T00:00:00+00:00", None, 10.0, None, 200.0, "hail", "", "2025", "03", "01")]
    said.setdefault(("BBB", 2), []), said.setdefault(("DDD", 2), [])
    flights = [(draw.choice(codes[:3] + ["AAA"] * 3), draw.randrange(40), draw.choice([0.0, 5.0, 90.0, 1e6])) for _ in range(600)] + [("DDD", k, 3.0) for k in range(30)]
    record = dict.fromkeys(AIRPORT_COLUMNS, "") | {"id": "1", "ident": "KAAA", "type": "large_airport", "iso_country": "US", "iata_code": "AAA"}
    airports = spark.createDataFrame([tuple(record.values())], ",".join(f"{c} string" for c in AIRPORT_COLUMNS))
    stg = spark.createDataFrame([(c, f"{_day(k):%Y-%m-%d}", delay, f"{_day(k):%Y}", f"{_day(k):%m}") for c, k, delay in [*flights, ("AAA", 1, None)]], "origin_airport string, flight_date string, arrival_delay_minutes double, year string, month string")
    given = spark.createDataFrame(weather, WEATHER_SCHEMA)
    daily = models.marts.daily_weather(models.staging.map_station_codes(models.staging.stg_weather(given), airports))
    found = disruption.strongest_weather_conditions(stg, daily, disruption.reported_phenomena(given, airports)).collect()

    expected, months = {}, defaultdict(list)
    for c, k, delay in flights:
        if (c, k) in said:
            months[c, f"{_day(k):%m}"].append((k, delay))
    for (c, month), rows in months.items():
        conditions = {"temperature": lambda k: temperature.get((c, k)), "visibility": lambda k: k * 100.0, "wind": lambda k: 10.0}
        conditions |= {f"reported:{p}": (lambda k, p=p: float(p in said[c, k])) for p in ("rain", "fog", "snow", "Rain")}
        for condition, value in conditions.items():
            pairs = [(value(k), d) for k, d in rows if value(k) is not None]
            if len(pairs) > 1 and len({x for x, _ in pairs}) > 1 and len({d for _, d in pairs}) > 1:
                expected[c, month, condition] = (len(pairs), _pearson(*map(list, zip(*pairs, strict=True))))
    assert {(r["origin_airport"], r["month"], r["condition"]): (r["flights"], r["correlation"]) for r in found} == {k: (n, pytest.approx(v, abs=1e-9)) for k, (n, v) in expected.items()}
    assert len(expected) > 20 and not any(k[0] == "DDD" for k in expected)
    for r in found:
        stronger = {round(abs(o["correlation"]), 6) for o in found if o[:3] == r[:3]}
        assert r["strength_rank"] == 1 + sum(s > round(abs(r["correlation"]), 6) for s in stronger)
