"""Archives that lie as files in a folder, and flight lines with quotes gone wrong. All archives are made up."""

from __future__ import annotations

import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from aerowx.functions.measures import lenient_double
from aerowx.schemas import FLIGHT_SOURCE_COLUMNS

WIDTH = len(FLIGHT_SOURCE_COLUMNS)
HEADER = ",".join(FLIGHT_SOURCE_COLUMNS) + ",\r\n"


def _line(*first: str) -> str:
    return ",".join([*first, *['"x"'] * (WIDTH - len(first))]) + ",\r\n"


def _put(folder: str, name: str, member: str | None, text: str = "", cut: int | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/{name}", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("readme.html", "x")
        if member:
            z.writestr(member, text)
    if cut:
        with open(f"{folder}/{name}", "rb+") as f:
            f.truncate(cut)
    return f"file:{folder}/{name}"


def test_white_space_around_measures(spark):
    rows = spark.createDataFrame([("\t12.5\n",), (" 620.00 ",), ("1 2",), (" \t",)], "x string")
    assert [r[0] for r in rows.select(lenient_double(F.col("x"))).collect()] == [12.5, 620.0, None, None]
