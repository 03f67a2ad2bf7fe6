"""Landing and counting must cope with many stations, large archives and wide rows.  All input is made up."""

from __future__ import annotations

import glob
import io
import re
import zipfile
from aerowx.operators.reports import flight_duplicate_summary
from aerowx.schemas import FLIGHTS_SCHEMA, WEATHER_SCHEMA


def _readings(spark, stations: range, value: float):
    rows = [(f"K{i:03d}", f"2025-03-01T0{h}:00:00+00:00", value, None, None, None, "[]", "M", "2025", "03", "01") for i in stations for h in range(2)]
    return spark.createDataFrame(rows, WEATHER_SCHEMA)


def test_repeated_rows_are_counted_without_holding_their_text(spark):
    names = FLIGHTS_SCHEMA.fieldNames()
    rows = [{"origin": "A"}, {"origin": "A"}, {"dest": "A"}, {"origin": ""}, {}, {}, {"origin": 'A","dest":"A'}]
    flights = spark.createDataFrame([tuple({"year": "2025", "month": "03", **r}.get(c) for c in names) for r in rows], FLIGHTS_SCHEMA)
    found = flight_duplicate_summary(flights)
    assert [tuple(r) for r in found.collect()] == [("2025", "03", 7, 5, 2)]
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and all(k.count("#") <= 3 for k in keys)
