"""From one delivered month to marts that SQL users query by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx import tables
from aerowx.functions import payloads as P
from aerowx.operators import marts, quality, staging
from aerowx.operators.joins import materialize
from aerowx.plans.landing_jobs import landed_weather, load_month
from aerowx.plans.models import DIM_SCHEMA, FACT_SCHEMA
from aerowx.session import run_folder
from aerowx.sinks import landing
from aerowx.sinks.tables import publish_table, publish_view, read_stored
from aerowx.sources import files
from aerowx.sources import payloads as S
from aerowx.sources.archives import archive_files


@dataclass
class DeliveredMonth:
    fact: DataFrame
    report: DataFrame
    failed: bool


def deliver_month(spark: SparkSession, root: str, lake: str, year: int, month: int,
                  inbox: str | None = None) -> DeliveredMonth:
    """Land a month's archives and station payloads below ``lake``, rebuild
    that month of the fact from the landed files and check the result.

    Archives are taken from the folder ``inbox``, if given, else from the table
    ``flight_archives``.  Other stored months stay as they were, and running a month again replaces
    it.  ``fct_delay_weather`` and ``dim_airports`` become views of the session
    over the stored marts.  Fails, landing nothing, when a chosen archive is unusable."""
    archives = archive_files(spark, inbox) if inbox else tables.flight_archives(spark, root)
    load_month(spark, archives, f"{lake}/flights", year=year, month=month)
    in_month = (F.year("request_date") == year) & (F.month("request_date") == month)
    listed = S.listed_only(tables.station_responses(spark, root).filter(in_month), tables.stations(spark, root))
    loaded = P.with_outcome(listed).filter(F.col("_outcome") == P.SUCCESS).drop("_outcome", "_feature_count")
    records = S.observation_records(S.latest_responses(loaded), ["station_id", "request_date"], checked=True)
    landing.land_weather(records.select(*S.OBSERVATION_RECORD_COLUMNS, *S.day_parts(F.col("request_date"))),
                         f"{lake}/weather")
    landing.seed_airports(tables.airports(spark, root), f"{lake}/airports")

    landed = (F.col("year") == f"{year:04d}") & (F.col("month") == f"{month:02d}")
    flights = files.scan_flights_csv(spark, f"{lake}/flights").filter(landed)
    weather = landed_weather(spark, f"{lake}/weather")
    airports = files.scan_airports_csv(spark, f"{lake}/airports")
    # A missing coordinate is landed as an empty field.
    airports = airports.withColumns({c: F.nullif(c, F.lit("")) for c in ("latitude_deg", "longitude_deg")})
    flights_v, weather_v = staging.stg_flights(flights), staging.stg_weather(weather)
    fact = marts.fct_delay_weather(flights_v, marts.daily_weather(staging.map_station_codes(weather_v, airports)))
    stored = f"{lake}/fct_delay_weather"
    publish_table(fact.drop("year", "month"), f"{stored}/year={year:04d}/month={month:02d}")
    publish_table(staging.dim_airports(airports), f"{lake}/dim_airports")
    publish_view(read_stored(spark, stored, FACT_SCHEMA), "fct_delay_weather")
    publish_view(read_stored(spark, f"{lake}/dim_airports", DIM_SCHEMA), "dim_airports")
    rows = spark.table("fct_delay_weather").filter(landed)
    report = materialize(quality.quality_report({
        "flights": flights, "weather": weather, "stg_flights": flights_v, "stg_weather": weather_v,
        "fct_delay_weather": rows, "dim_airports": spark.table("dim_airports")}))
    return DeliveredMonth(rows, report, quality.run_failed(report))


def delivered_month_to_fact(spark: SparkSession, root: str, year: int = 2025, month: int = 4) -> DataFrame:
    """One delivered month, landed in a fresh folder, as rows of the fact."""
    return deliver_month(spark, root, run_folder(spark, "lake"), year, month).fact
