"""Daily station weather kept up to date as observation files arrive.

The stream stages each landed observation as ``stg_weather`` does.  A row
counts when it was landed at most ``allowed_lateness_days`` after the date
it carries; later rows go to a side output (an exactly-once file sink) and
never touch the summary.  Counting rows feed a stateful streaming
aggregate keyed by (station, observation day), whose state is one row for
each such day.  Each micro-batch's updated days are stored under the
batch id, and the current summary is the latest version of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.marts import DAILY_WEATHER_COLUMNS, daily_weather_aggregates
from aerowx.operators.staging import stg_weather
from aerowx.schemas import WEATHER_SCHEMA


def partition_date() -> F.Column:
    """Date of the folder that a reading was landed in."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def staged_with_lateness(weather: DataFrame) -> DataFrame:
    """Staged observations with the days between landing and observation."""
    return (stg_weather(weather)
            .withColumn("partition_date", partition_date())
            .withColumn("days_late", F.datediff("partition_date", "observation_date")))


def run_daily_weather_stream(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                             allowed_lateness_days: int = 2) -> None:
    """Process every observation file that arrived in ``inbox`` since the last
    run: update the daily summaries under ``out/updates`` and append late rows
    to ``out/late``."""
    source = spark.readStream.schema(WEATHER_SCHEMA).parquet(inbox)
    staged = staged_with_lateness(source)
    counting = staged.filter(F.col("days_late") <= allowed_lateness_days)
    late = staged.filter(F.col("days_late") > allowed_lateness_days)

    # No watermark: one reading dated ahead would shut out the days before it.
    # The state is one row for each station and day.
    summary = (counting
               .withColumn("_day_ts", F.col("observation_date").cast("timestamp"))
               .groupBy("airport_code", "_day_ts")
               .agg(*daily_weather_aggregates()))

    def store_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("observation_date", F.to_date("_day_ts")).drop("_day_ts")
         .write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}"))

    updates = (summary.writeStream.outputMode("update")
               .option("checkpointLocation", f"{checkpoint}/summary")
               .foreachBatch(store_updates)
               .trigger(availableNow=True).start())
    side = (late.select("airport_code", "observation_timestamp", "observation_date", "partition_date",
                        "days_late", "year", "month", "day")
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/late")
            .option("path", f"{out}/late")
            .trigger(availableNow=True).start())
    for q in (updates, side):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def current_daily_weather(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every (station, observation day) summary."""
    versions = spark.read.parquet(f"{out}/updates")
    cols = [c for c in DAILY_WEATHER_COLUMNS if c not in ("airport_code", "observation_date")]
    latest = (versions.groupBy("airport_code", "observation_date")
              .agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v")))
    return latest.select("airport_code", "observation_date", *[F.col(f"_v.{c}").alias(c) for c in cols])


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The side output: observations landed more than the allowed lateness after their date."""
    return spark.read.parquet(f"{out}/late")

