"""Carriers compared as if all flew from the same airports on the same days.

Each arrival delay is explained by an effect of its carrier and one of its origin
and day, by least squares.  Flights are first added up by carrier, origin and day.
The effects of origins and days then drop out of the equations, and what is left
is one equation for each carrier of a peer group: carriers that share an origin
and day, directly or through others."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.operators.graph import connected_components
from aerowx.operators.joins import materialize

if TYPE_CHECKING:
    import pandas as pd

RESULT = "carrier_code string, peer_group string, flights long, avg_arrival_delay double, adjusted_delay double"


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """Effects of the carriers of one peer group, from their shared flights and what they are late beyond their origin and day."""
    import numpy as np
    import pandas as pd

    own = rows[rows["carrier_code"] == rows["other"]].sort_values("carrier_code")
    codes, flights = own["carrier_code"].to_numpy(), own["flights"].to_numpy(float)
    shared = np.zeros((len(codes), len(codes)))
    shared[np.searchsorted(codes, rows["carrier_code"]), np.searchsorted(codes, rows["other"])] = rows["shared"]
    # Effects are only known up to a common shift, so the first one is held at zero.
    effect = np.zeros(len(codes))
    effect[1:] = np.linalg.solve((np.diag(flights) - shared)[1:, 1:], own["excess"].to_numpy()[1:])
    total = own["delay"].to_numpy()
    effect += (total.sum() - effect @ flights) / flights.sum()
    return pd.DataFrame({"carrier_code": codes, "peer_group": codes[0], "flights": own["flights"].to_numpy(), "avg_arrival_delay": total / flights, "adjusted_delay": effect})


def carrier_delay_like_for_like(fact: DataFrame) -> DataFrame:
    """Mean arrival delay of each carrier, plain and adjusted for where and when it flew.

    A task holds one peer group as a square matrix of its carriers, whatever the number of flights."""
    day = ["origin_airport", "flight_date"]
    known = fact.filter(F.col("carrier_code").isNotNull() & F.col("flight_date").isNotNull() & F.col("arrival_delay_minutes").isNotNull())
    cells = materialize(known.groupBy(*day, "carrier_code").agg(F.count("*").alias("n"), F.sum("arrival_delay_minutes").alias("delay")))
    days = cells.groupBy(*day).agg(F.sum("n").alias("day_n"), F.sum("delay").alias("day_delay"))
    excess = F.col("delay") - F.col("n") * F.col("day_delay") / F.col("day_n")
    sums = cells.join(days, day).groupBy("carrier_code").agg(F.sum("n").alias("flights"), F.sum("delay").alias("delay"), F.sum(excess).alias("excess"))
    others = cells.select(*day, F.col("carrier_code").alias("other"), F.col("n").alias("other_n"))
    shared = materialize(cells.join(others, day).join(days, day).groupBy("carrier_code", "other").agg(F.sum(F.col("n") * F.col("other_n") / F.col("day_n")).alias("shared")))
    groups = connected_components(shared.select(F.col("carrier_code").alias("src"), F.col("other").alias("dst")))
    whole = shared.join(sums, "carrier_code").join(groups.withColumnRenamed("airport_code", "carrier_code"), "carrier_code")
    return whole.groupBy("component_id").applyInPandas(_solve, RESULT)
