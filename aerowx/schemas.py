"""Declared schemas of the landed tables and of the observation payload.

Raw landed data is text: the on-time file and the airport registry are bound by
position to the column names below, every column a string, and partition keys
stay zero-padded strings ('03', never 3).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 109 columns of the monthly on-time file, in file order.
FLIGHT_SOURCE_COLUMNS = [
    "year_col", "quarter", "month_col", "dayofmonth", "dayofweek",
    "flightdate", "reporting_airline", "dot_id_reporting_airline", "iata_code_reporting_airline", "tail_number",
    "flight_number_reporting_airline", "originairportid", "originairportseqid", "origincitymarketid", "origin",
    "origincityname", "originstate", "originstatefips", "originstatename", "originwac",
    "destairportid", "destairportseqid", "destcitymarketid", "dest", "destcityname",
    "deststate", "deststatefips", "deststatename", "destwac", "crsdeptime",
    "deptime", "depdelay", "depdelayminutes", "depdel15", "departuredelaygroups",
    "deptimeblk", "taxiout", "wheelsoff", "wheelson", "taxiin",
    "crsarrtime", "arrtime", "arrdelay", "arrdelayminutes", "arrdel15",
    "arrivaldelaygroups", "arrtimeblk", "cancelled", "cancellationcode", "diverted",
    "crselapsedtime", "actualelapsedtime", "airtime", "flights", "distance",
    "distancegroup", "carrierdelay", "weatherdelay", "nasdelay", "securitydelay",
    "lateaircraftdelay", "firstdeptime", "totaladdgtime", "longestaddgtime", "divairportlandings",
    "divreacheddest", "divactualelapsedtime", "divarrdelay", "divdistance", "div1airport",
    "div1airportid", "div1airportseqid", "div1wheelson", "div1totalgtime", "div1longestgtime",
    "div1wheelsoff", "div1tailnum", "div2airport", "div2airportid", "div2airportseqid",
    "div2wheelson", "div2totalgtime", "div2longestgtime", "div2wheelsoff", "div2tailnum",
    "div3airport", "div3airportid", "div3airportseqid", "div3wheelson", "div3totalgtime",
    "div3longestgtime", "div3wheelsoff", "div3tailnum", "div4airport", "div4airportid",
    "div4airportseqid", "div4wheelson", "div4totalgtime", "div4longestgtime", "div4wheelsoff",
    "div4tailnum", "div5airport", "div5airportid", "div5airportseqid", "div5wheelson",
    "div5totalgtime", "div5longestgtime", "div5wheelsoff", "div5tailnum",
]

FLIGHT_PARTITION_COLUMNS = ["year", "month"]

FLIGHT_SOURCE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLIGHT_SOURCE_COLUMNS]
)

FLIGHTS_SCHEMA = T.StructType(
    FLIGHT_SOURCE_SCHEMA.fields
    + [T.StructField(c, T.StringType()) for c in FLIGHT_PARTITION_COLUMNS]
)

# The eight keys of one landed observation record (NDJSON), in record order.
WEATHER_RECORD_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("wind_direction_deg", T.DoubleType()),
    T.StructField("visibility_m", T.DoubleType()),
    T.StructField("present_weather", T.StringType()),
    T.StructField("raw_message", T.StringType()),
])

WEATHER_PARTITION_COLUMNS = ["year", "month", "day"]

WEATHER_SCHEMA = T.StructType(
    WEATHER_RECORD_SCHEMA.fields
    + [T.StructField(c, T.StringType()) for c in WEATHER_PARTITION_COLUMNS]
)

WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

# The 18 columns of the airport registry file, in file order.
AIRPORT_COLUMNS = [
    "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
    "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
    "gps_code", "iata_code", "local_code", "home_link", "wikipedia_link", "keywords",
]

AIRPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in AIRPORT_COLUMNS])

# The part of an observation payload that is read: features[].properties.
_MEASURE = T.StructType([T.StructField("value", T.DoubleType())])
OBSERVATION_PROPERTIES = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", _MEASURE),
    T.StructField("windSpeed", _MEASURE),
    T.StructField("windDirection", _MEASURE),
    T.StructField("visibility", _MEASURE),
    T.StructField("rawMessage", T.StringType()),
])


# Observations asked for per station-day; the payload is not paged.
OBSERVATION_LIMIT = 500
