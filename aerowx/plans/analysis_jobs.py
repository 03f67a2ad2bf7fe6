"""Analysis jobs over a data folder: aircraft rotations, the route network,
as-of departure weather, approximate and learned delay summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx import tables
from aerowx.operators import asof, connections, disruption, graph, learn, like_for_like, sequences
from aerowx.plans.models import fact, mapped_daily_weather, staged_flights, staged_weather


def tail_rotation_sequence(spark: SparkSession, root: str) -> DataFrame:
    return sequences.tail_rotation_sequence(staged_flights(spark, root))


def knock_on_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return sequences.knock_on_delay_rate(staged_flights(spark, root))


def delay_propagation_by_hub(spark: SparkSession, root: str) -> DataFrame:
    return sequences.delay_propagation_by_hub(tables.read_table(spark, root, "aircraft_legs"))


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the operated route network."""
    return graph.route_network_components(staged_flights(spark, root))


def airport_hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    """Fewest legs from the busiest origin to each airport."""
    return graph.airport_hops_from_hub(staged_flights(spark, root))


def departure_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    return asof.departure_weather_asof(staged_flights(spark, root), staged_weather(spark, root),
                                       tables.airports(spark, root), tables.stations(spark, root))


def significant_delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learn.significant_delay_classifier(fact(spark, root))


def arrival_delay_regressor(spark: SparkSession, root: str) -> DataFrame:
    return learn.arrival_delay_regressor(fact(spark, root))


def bad_weather_spells(spark: SparkSession, root: str) -> DataFrame:
    return disruption.bad_weather_spells(tables.flights(spark, root), mapped_daily_weather(spark, root))


def delay_chain_sources(spark: SparkSession, root: str) -> DataFrame:
    return disruption.delay_chain_sources(tables.read_table(spark, root, "aircraft_legs"), mapped_daily_weather(spark, root))


def strongest_weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    phenomena = disruption.reported_phenomena(tables.weather(spark, root), tables.airports(spark, root))
    return disruption.strongest_weather_conditions(staged_flights(spark, root), mapped_daily_weather(spark, root), phenomena)


def layover_risk_by_hub(spark: SparkSession, root: str) -> DataFrame:
    """How often connections fail at each airport, by weather and layover."""
    return connections.layover_risk_by_hub(tables.read_table(spark, root, "aircraft_legs"), mapped_daily_weather(spark, root))


def carrier_delay_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    """Carriers' arrival delays as if all flew from the same airports on the same days."""
    return like_for_like.carrier_delay_like_for_like(fact(spark, root))
