"""Data-quality checks and row quarantines.

The declared checks (13 not-null checks and one uniqueness check) run as one
aggregate per table: a single scan counts the NULLs of every checked column
of that table, and the results are unpivoted into one row per check.
Quarantines tag each raw row with the first rule it breaks, so valid rows
continue to staging and the others are stored with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.measures import lenient_double, trimmed
from aerowx.schemas import FLIGHT_SOURCE_COLUMNS, WEATHER_COLUMNS

# The declared not-null checks, per table.
NOT_NULL_CHECKS = {
    "flights": ["origin", "dest", "flightdate"],
    "weather": ["station_id", "timestamp"],
    "stg_flights": ["flight_date", "carrier_code", "origin_airport", "destination_airport"],
    "stg_weather": ["airport_code", "observation_date"],
    "fct_delay_weather": ["delay_risk_score"],
    "dim_airports": ["airport_code"],
}

# The declared uniqueness check.
UNIQUE_CHECKS = {"dim_airports": ["airport_code"]}

# Checks whose failure only warns.
WARN_ONLY = {("fct_delay_weather", "delay_risk_score", "not_null")}


def check_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures): NULL rows per column, one scan; '' passes."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    return (counts.unpivot([], columns, "column_name", "failures")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("failures").cast("long").alias("failures")))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for every non-NULL value occurring more than once."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All declared checks: table_name, column_name, check_name, failures, status.

    ``models`` maps table names (flights, weather, stg_flights, stg_weather,
    fct_delay_weather, dim_airports) to their DataFrames.  Status is 'pass'
    with no failures, else 'warn' for warn-only checks and 'fail' otherwise.
    """
    parts = []
    for table, cols in NOT_NULL_CHECKS.items():
        parts.append(check_not_null(models[table], table, cols)
                     .withColumn("check_name", F.lit("not_null")))
    for table, cols in UNIQUE_CHECKS.items():
        for c in cols:
            dup = check_unique(models[table], c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.col("failures").cast("long").alias("failures"),
                                    F.lit("unique").alias("check_name")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    warn = None
    for t, c, k in WARN_ONLY:
        cond = (F.col("table_name") == t) & (F.col("column_name") == c) & (F.col("check_name") == k)
        warn = cond if warn is None else warn | cond
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(warn, F.lit("warn")).otherwise(F.lit("fail")))
    return report.select("table_name", "column_name", "check_name", "failures", status.alias("status"))


def run_failed(report: DataFrame) -> bool:
    """True when any check has status 'fail' ('warn' does not fail a run)."""
    return report.filter(F.col("status") == "fail").limit(1).count() > 0


# ---- quarantines ---------------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _iso_date_text(c: Column) -> Column:
    """True when text is a valid calendar date written YYYY-MM-DD."""
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def _bad_measure(c: Column) -> Column:
    return c.isNotNull() & (trimmed(c) != "") & lenient_double(c).isNull()


def flight_rule_violation(df: DataFrame) -> Column:
    """The first rule a raw flight row breaks, or NULL."""
    return (F.when(_blank(F.col("origin")) | _blank(F.col("dest")) | _blank(F.col("flightdate")),
                   F.lit("missing_key"))
            .when(~_iso_date_text(F.col("flightdate")), F.lit("bad_date"))
            .when(~F.coalesce(F.col("cancelled").isin("0.00", "1.00"), F.lit(False)), F.lit("bad_cancelled"))
            .when(_bad_measure(F.col("distance")) | _bad_measure(F.col("depdelayminutes"))
                  | _bad_measure(F.col("arrdelayminutes")), F.lit("bad_measure")))


def flight_row_quarantine(flights: DataFrame) -> DataFrame:
    """Raw flight rows breaking a rule: fields (109 columns), year, month, reason."""
    tagged = flights.withColumn("reason", flight_rule_violation(flights))
    return (tagged.filter(F.col("reason").isNotNull())
            .select(F.array(*[F.col(c) for c in FLIGHT_SOURCE_COLUMNS]).alias("fields"),
                    "year", "month", "reason"))


def flights_passing_rules(flights: DataFrame) -> DataFrame:
    """Raw flight rows that break no rule and continue to staging."""
    return flights.filter(flight_rule_violation(flights).isNull())


def weather_rule_violation(df: DataFrame) -> Column:
    """The first rule a landed observation breaks, or NULL."""
    ts = F.col("timestamp")
    return (F.when(_blank(F.col("station_id")), F.lit("missing_station"))
            .when(_blank(ts), F.lit("missing_timestamp"))
            .when(~_iso_date_text(F.substring(ts, 1, 10)), F.lit("bad_timestamp")))


def weather_row_quarantine(weather: DataFrame) -> DataFrame:
    """Landed observation rows without a usable station or time, with the reason."""
    return (weather.withColumn("reason", weather_rule_violation(weather))
            .filter(F.col("reason").isNotNull())
            .select(*WEATHER_COLUMNS, "reason"))


def weather_passing_rules(weather: DataFrame) -> DataFrame:
    return weather.filter(weather_rule_violation(weather).isNull())
