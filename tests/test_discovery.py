"""Landed folders whose columns change between deliveries. All files are made up."""

from __future__ import annotations

import json
import os

from aerowx.plans.catalog_jobs import landed_schema_report
from aerowx.sources.discovery import landed_schema, read_landed


def _put(root: str, folder: str, name: str, text: str) -> None:
    os.makedirs(f"{root}/{folder}", exist_ok=True)
    with open(f"{root}/{folder}/{name}", "w", newline="") as f:
        f.write(text)


def _schema(frame) -> dict:
    return {r["column_name"]: (r["data_type"], r["is_partition_key"], r["folders"], r["changed"]) for r in frame.collect()}


def test_json_that_changes(spark, scratch_dir):
    old = [{"a": 1, "b": 2.5, "c": None, "d": "x", "e": True}, {"a": 2.25, "b": 3, "f": {"g": 1}}]
    new = [{"a": 3, "b": "far", "c": None, "d": None, "h": 1e300}]
    _put(scratch_dir, "month=03", "a.json", "\n".join(map(json.dumps, old)) + "\n{broken\n")
    _put(scratch_dir, "month=04", "a.json", "\n".join(map(json.dumps, new)) + "\n")
    assert _schema(landed_schema(spark, scratch_dir, "json")) == {
        "a": ("double", False, 2, False), "b": ("string", False, 2, True), "c": ("string", False, 2, False), "d": ("string", False, 2, False),
        "e": ("string", False, 1, True), "f": ("string", False, 1, True), "h": ("double", False, 1, True), "month": ("string", True, 2, False)}
    rows = read_landed(spark, scratch_dir, "json").orderBy("month", "a").collect()
    assert [(r["a"], r["b"], r["h"], r["month"]) for r in rows] == [(None, None, None, "03"), (1.0, "2.5", None, "03"), (2.25, "3", None, "03"), (3.0, "far", 1e300, "04")]
    assert [r["f"] for r in rows] == [None, None, '{"g": 1}', None]


def test_csv_whose_columns_move(spark, scratch_dir):
    _put(scratch_dir, "year=2025/month=01", "a.csv", 'x,"y z",w\n1,"a\nb",c\n2,,\n')
    _put(scratch_dir, "year=2025/month=01", "b.csv", 'w,x\nq,3\n')
    _put(scratch_dir, "year=2025/month=02", "a.csv", 'x,v\r\n4,d\r\n')
    report = landed_schema_report(spark, {"made_up": (scratch_dir, "csv")})
    assert {r["table_name"] for r in report.collect()} == {"made_up"}
    assert _schema(report) == {"x": ("string", False, 2, False), "y z": ("string", False, 1, True), "w": ("string", False, 1, True), "v": ("string", False, 1, True),
                               "year": ("string", True, 2, False), "month": ("string", True, 2, False)}
    rows = spark.sql("SELECT x, `y z`, w, v, month FROM landed_made_up ORDER BY x").collect()
    assert [tuple(r) for r in rows] == [("1", "a\nb", "c", None, "01"), ("2", None, None, None, "01"), ("3", None, "q", None, "01"), ("4", None, None, "d", "02")]
