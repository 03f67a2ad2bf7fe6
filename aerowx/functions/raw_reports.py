"""Measures read from an observation's raw report text (METAR).

A report is a list of groups between single spaces; remarks follow the group
``RMK`` and are not read.  The first group of a kind counts.  All are built-in
expressions and give NULL where a report has no such group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KMH_PER_KNOT = 1.852
METRES_PER_MILE = 1609.344

_WIND = r" (?:[0-9]{3}|VRB)([0-9]{2,3})(?:G[0-9]{2,3})?KT "
_VISIBILITY = r" [MP]?(?:([0-9]+)|(?:([0-9]+) )?([0-9]+)/([0-9]+))SM "
_TEMPERATURE = r" (M?)([0-9]{2})/(?:M?[0-9]{2})? "


def _body(report: Column) -> Column:
    """The groups before the remarks, with a space on both sides of each."""
    return F.concat(F.substring_index(F.concat(F.lit(" "), report, F.lit(" ")), " RMK ", 1), F.lit(" "))


def _number(report: Column, pattern: str, part: int) -> Column:
    return F.regexp_extract(_body(report), pattern, part).try_cast("double")


def wind_kmh(report: Column) -> Column:
    """Wind speed of a group like 18012G20KT; gusts are left out."""
    return _number(report, _WIND, 1) * F.lit(KMH_PER_KNOT)


def visibility_metres(report: Column) -> Column:
    """Visibility of a group like 10SM, 1/2SM or 1 1/2SM."""
    whole, miles, above, below = (_number(report, _VISIBILITY, part) for part in (1, 2, 3, 4))
    return F.coalesce(whole, F.coalesce(miles, F.lit(0.0)) + F.try_divide(above, below)) * F.lit(METRES_PER_MILE)


def temperature_celsius(report: Column) -> Column:
    """Temperature of a group like 05/M02, where M means below zero."""
    degrees = _number(report, _TEMPERATURE, 2)
    below = F.regexp_extract(_body(report), _TEMPERATURE, 1) == "M"
    return F.when(below & (degrees != 0), -degrees).otherwise(degrees)
