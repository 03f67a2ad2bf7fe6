"""Route-network graph jobs: connected components and hop distance.

Flights are first reduced to distinct airport pairs (a partial aggregate, so
a hub's legs collapse map-side); the iterations then run on the route
graph, whose size is bounded by the number of airports, not of flights.
Each iteration is a join and a grouped min, and its result is checkpointed
so the lineage stays one step long however many rounds the graph needs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.operators.joins import materialize


def route_edges(stg: DataFrame, directed: bool, drop_blank: bool = True) -> DataFrame:
    """Distinct (src, dst) airport pairs flown; both directions when undirected."""
    if drop_blank:
        stg = stg.filter((F.col("origin_airport") != "") & (F.col("destination_airport") != ""))
    legs = stg.select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
    if not directed:
        legs = legs.unionByName(legs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return legs.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(airport_code, component_id): the smallest code in each connected part.

    Min-label propagation: every vertex repeatedly takes the smallest label
    among itself and its neighbours until no label changes."""
    edges = materialize(edges.filter(F.col("src") != F.col("dst")).unionByName(
        edges.select("src", F.col("src").alias("dst"))).distinct())
    labels = materialize(edges.select(F.col("src").alias("v")).distinct()
                         .withColumn("label", F.col("v")))
    while True:
        offered = (edges.join(labels, edges["src"] == labels["v"])
                   .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("label")))
        nxt = materialize(offered)
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "v")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            break
    return labels.select(F.col("v").alias("airport_code"), F.col("label").alias("component_id"))


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """(airport_code, hops): fewest directed legs from ``source`` (itself 0);
    unreachable airports are absent.  Breadth-first, one round per hop."""
    spark = edges.sparkSession
    edges = materialize(edges)
    visited = materialize(spark.createDataFrame([(source, 0)], "airport_code string, hops int"))
    frontier = visited
    for depth in count(1):
        reached = (frontier.join(edges, frontier["airport_code"] == edges["src"])
                   .select(F.col("dst").alias("airport_code")).distinct())
        new = materialize(reached.join(visited, "airport_code", "left_anti")
                          .withColumn("hops", F.lit(depth)))
        if new.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(new))
        frontier = new
    return visited


def busiest_origin(stg: DataFrame) -> str | None:
    """The origin with the most legs; ties go to the smallest code."""
    top = (stg.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("origin_airport")).limit(1).collect())
    return top[0]["origin_airport"] if top else None


def route_network_components(stg: DataFrame) -> DataFrame:
    return connected_components(route_edges(stg, directed=False))


def airport_hops_from_hub(stg: DataFrame) -> DataFrame:
    hub = busiest_origin(stg)
    if hub is None:
        return stg.sparkSession.createDataFrame([], "airport_code string, hops int")
    return hops_from(route_edges(stg, directed=True, drop_blank=False), hub)
