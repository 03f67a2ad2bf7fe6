"""Refreshing one month of the stored fact leaves it equal to a full rebuild,
and a second refresh changes nothing."""

from __future__ import annotations

from aerowx.plans import models
from aerowx.sinks.tables import read_stored
from tests.compare import assert_same_rows, rows_of_spark


def test_month_refresh_keeps_the_fact_whole(spark, odd):
    paths = models.build_models(spark, odd)
    stored = paths["fct_delay_weather"]
    full = rows_of_spark(models.fact(spark, odd))
    models.refresh_fact_month(spark, odd, stored, "2025", "02")
    assert_same_rows(rows_of_spark(read_stored(spark, stored, models.FACT_SCHEMA)), full)
    models.refresh_fact_month(spark, odd, stored, "2025", "02")
    assert_same_rows(rows_of_spark(read_stored(spark, stored, models.FACT_SCHEMA)), full)
