"""Column expressions shared by the models: lenient casts, weather classes,
severity ranks, the delay risk score and the significant-delay flag.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind classes by speed in km/h (lower bounds, checked from the top).
WIND_SEVERE_KMH = 50.0
WIND_MODERATE_KMH = 30.0
WIND_LIGHT_KMH = 15.0

# Visibility classes by distance in metres (upper bounds, exclusive).
VISIBILITY_VERY_LOW_M = 1000.0
VISIBILITY_LOW_M = 5000.0
VISIBILITY_MODERATE_M = 9000.0

# Daily rank of each class: the worst reading of a day sets the day's rank.
WIND_RANK = {"severe": 4, "moderate": 3, "light": 2, "calm": 1}
VISIBILITY_RANK = {"very_low": 4, "low": 3, "moderate": 2, "good": 1}

# Delay points of the risk score by arrival delay in minutes (lower bounds).
DELAY_POINTS = [(120.0, 4), (60.0, 3), (30.0, 2), (15.0, 1)]
RISK_WEIGHT = 1.5
RISK_CAP = 10.0
SIGNIFICANT_DELAY_MIN = 15.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def trimmed(c: Column) -> Column:
    """Text without white space around it, tabs and line breaks included."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def lenient_double(c: Column | str) -> Column:
    """Trimmed text to double; anything but a plain number gives NULL, never an error.

    A cast alone would also take ``NaN``, ``inf`` and ``12d`` for numbers.
    """
    c = trimmed(F.col(c) if isinstance(c, str) else c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def wind_severity(speed_kmh: Column) -> Column:
    """'severe', 'moderate', 'light' or 'calm'; a missing speed is calm."""
    return (F.when(speed_kmh >= WIND_SEVERE_KMH, "severe")
            .when(speed_kmh >= WIND_MODERATE_KMH, "moderate")
            .when(speed_kmh >= WIND_LIGHT_KMH, "light")
            .otherwise("calm"))


def visibility_category(visibility_m: Column) -> Column:
    """'very_low', 'low', 'moderate' or 'good'; a missing visibility is good."""
    return (F.when(visibility_m < VISIBILITY_VERY_LOW_M, "very_low")
            .when(visibility_m < VISIBILITY_LOW_M, "low")
            .when(visibility_m < VISIBILITY_MODERATE_M, "moderate")
            .otherwise("good"))


def class_rank(label: Column, ranks: dict) -> Column:
    """Rank of a class label; any other label (or NULL) ranks 1."""
    expr = None
    for name, rank in ranks.items():
        if rank == 1:
            continue
        expr = (F.when(label == name, F.lit(rank)) if expr is None
                else expr.when(label == name, F.lit(rank)))
    return expr.otherwise(F.lit(1))


def delay_points(arrival_delay: Column) -> Column:
    expr = None
    for bound, pts in DELAY_POINTS:
        expr = (F.when(arrival_delay >= bound, F.lit(pts)) if expr is None
                else expr.when(arrival_delay >= bound, F.lit(pts)))
    return expr.otherwise(F.lit(0))


def delay_risk_score(wind_rank: Column, visibility_rank: Column, arrival_delay: Column) -> Column:
    """min(10, 1.5·wind + 1.5·visibility + delay points) to one decimal; a missing rank counts 1."""
    raw = (F.coalesce(wind_rank, F.lit(1)) * F.lit(RISK_WEIGHT)
           + F.coalesce(visibility_rank, F.lit(1)) * F.lit(RISK_WEIGHT)
           + delay_points(arrival_delay))
    return F.round(F.least(F.lit(RISK_CAP), raw.cast("double")), 1)


def significant_delay(arrival_delay: Column) -> Column:
    """True when the arrival delay is 15 minutes or more, else false (never NULL)."""
    return F.when(arrival_delay >= SIGNIFICANT_DELAY_MIN, F.lit(True)).otherwise(F.lit(False))


def text_date(c: Column) -> Column:
    """A 'YYYY-MM-DD' text prefix read as a date; anything else gives NULL."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
