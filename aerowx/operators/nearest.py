"""Flights with the weather of the nearest airport that has some on their day.

Most origins have no station.  For each origin and day without weather the
nearest airport with some is searched in a grid of cubes around the globe: all
points within one edge of a point lie in its cube or the 26 around it, so the
nearest one found there is the nearest of all if it is no further than an edge.
Who finds none is searched for again with wider cubes, until one step covers the
globe.  So each search looks at near stations only, and no step pairs all
origins with all stations.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.measures import delay_risk_score, text_date
from aerowx.operators.joins import lookup_join, materialize
from aerowx.operators.marts import filter_arrived_flights
from aerowx.operators.staging import kept_airports

EARTH_RADIUS_KM = 6371.0

#: Edges of the cubes, in radii of the globe: about 190 km, then wider.
EDGES = (0.03, 0.1, 0.4, 2.0)


def airport_points(airports: DataFrame) -> DataFrame:
    """(airport_code, latitude, longitude) of the airport dimension, one row per code.

    Of several airports with one code, the one with scheduled service counts,
    then the smallest id."""
    place = F.struct(F.col("latitude_deg").cast("double").alias("latitude"), F.col("longitude_deg").cast("double").alias("longitude"))
    first = F.struct((F.coalesce("scheduled_service", F.lit("")) != "yes").alias("unserved"), "id")
    chosen = kept_airports(airports).groupBy(F.col("iata_code").alias("airport_code")).agg(F.min_by(place, first).alias("p"))
    return chosen.select("airport_code", "p.*").filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance (haversine)."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    """The cube of a point, by its place on a globe of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / edge).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_by_day(wanted: DataFrame, stations: DataFrame) -> DataFrame:
    """(airport_code, day, nearest, distance_km) for each wanted place and day that has a station.

    Both sides have airport_code, day, latitude and longitude.  Of equally near
    stations (to the millimetre) the smallest code counts."""
    stations, found = materialize(stations), None
    for edge in EDGES:
        near = F.array(*(F.struct(*(F.lit(step).alias(f"d{k}") for k, step in enumerate(steps))) for steps in product((-1, 0, 1), repeat=3)))
        cells = wanted.withColumns(dict(zip("xyz", _cube(edge)))).withColumn("near", F.explode(near))
        cells = cells.select("airport_code", "day", "latitude", "longitude", *(F.col(c) + F.col(f"near.d{k}") for k, c in enumerate("xyz"))).toDF("airport_code", "day", "latitude", "longitude", *"xyz")
        places = stations.select("day", F.col("airport_code").alias("code"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *(c.alias(n) for c, n in zip(_cube(edge), "xyz")))
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        best = cells.join(places, ["day", *"xyz"]).groupBy("airport_code", "day").agg(F.min(F.struct(F.round(away, 6), F.col("code").alias("nearest"), away.alias("distance_km"))).alias("best"))
        best = best.select("airport_code", "day", "best.nearest", "best.distance_km")
        if edge < EDGES[-1]:  # straight through the globe, and a little less for rounding
            best = best.filter(2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM)) <= edge * (1 - 1e-9))
        best = materialize(best)
        found = best if found is None else found.unionByName(best)
        wanted = materialize(wanted.join(best, ["airport_code", "day"], "left_anti"))
        if wanted.isEmpty():
            break
    return found


def fact_with_nearest_weather(stg_flights_df: DataFrame, daily: DataFrame, airports: DataFrame) -> DataFrame:
    """Every arrived flight with its origin's weather or else that of the nearest
    airport with some on that day, and the risk score that follows from it."""
    ranks = ["wind_severity_score", "visibility_severity_score"]
    flights = filter_arrived_flights(stg_flights_df).select("flight_date", "carrier_code", "flight_number", "origin_airport", "destination_airport", "arrival_delay_minutes", text_date(F.col("flight_date")).alias("_day"))
    weather = materialize(daily.filter("observation_date IS NOT NULL").select("airport_code", F.col("observation_date").alias("day"), *ranks))
    points = airport_points(airports)
    origins = flights.select(F.col("origin_airport").alias("airport_code"), F.col("_day").alias("day")).filter("day IS NOT NULL").distinct()
    without = origins.join(weather, ["airport_code", "day"], "left_anti").join(points, "airport_code")
    nearest = nearest_by_day(materialize(without), weather.select("airport_code", "day").join(points, "airport_code"))
    lent = nearest.join(weather.withColumnRenamed("airport_code", "nearest"), ["nearest", "day"])
    own = weather.select("airport_code", "day", F.col("airport_code").alias("nearest"), F.lit(0.0).alias("distance_km"), *ranks)
    lookup = own.unionByName(lent).withColumnsRenamed({"airport_code": "_origin", "day": "_on", "nearest": "weather_airport"})
    joined = lookup_join(flights, lookup, ["origin_airport", "_day"], ["_origin", "_on"])
    score = delay_risk_score(*(F.col(r) for r in ranks), F.col("arrival_delay_minutes"))
    return joined.select(*flights.columns[:-1], "weather_airport", "distance_km", *ranks, score.alias("delay_risk_score"))
