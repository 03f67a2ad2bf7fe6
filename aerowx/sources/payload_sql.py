"""Reference SQL of the payload jobs, for DuckDB over ``station_responses``
and ``stations``; the tests compare the DataFrame jobs with it."""

OUTCOME = """
CASE
  WHEN status_code = 404 THEN 'skipped'
  WHEN status_code <> 200 THEN 'failed'
  WHEN body IS NULL OR NOT json_valid(body) THEN 'failed'
  WHEN json_type(body, '$.features') IS NULL OR json_type(body, '$.features') = 'NULL' THEN 'skipped'
  WHEN json_type(body, '$.features') <> 'ARRAY' THEN 'failed'
  WHEN json_array_length(body, '$.features') = 0 THEN 'skipped'
  WHEN list_bool_or(list_transform(json_type(body, '$.features[*]'), lambda t: t = 'NULL'))
    OR list_bool_or(list_transform(json_type(body, '$.features[*].properties'), lambda t: t = 'NULL'))
    OR list_bool_or(list_transform(json_type(body, '$.features[*].properties.temperature'), lambda t: t = 'NULL'))
    OR list_bool_or(list_transform(json_type(body, '$.features[*].properties.windSpeed'), lambda t: t = 'NULL'))
    OR list_bool_or(list_transform(json_type(body, '$.features[*].properties.windDirection'), lambda t: t = 'NULL'))
    OR list_bool_or(list_transform(json_type(body, '$.features[*].properties.visibility'), lambda t: t = 'NULL'))
    THEN 'failed'
  ELSE 'success'
END
"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT station_id, request_date, received_at, status_code, {OUTCOME} AS outcome,
       CASE WHEN json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.features') AS INTEGER) END AS feature_count
FROM station_responses
"""

LATEST_RESPONSES_SQL = """
SELECT station_id, request_date, status_code, body, received_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, request_date ORDER BY received_at DESC) AS rn
  FROM station_responses) WHERE rn = 1
"""

SELECT_STATION_DAY_SQL = """
SELECT station_id, request_date, status_code, body, received_at,
       '2025' AS year, '04' AS month, '15' AS day
FROM station_responses
WHERE request_date = DATE '2025-04-15' AND station_id IN (SELECT station_id FROM stations)
"""

INGEST_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, request_date ORDER BY received_at DESC) AS rn
    FROM station_responses WHERE station_id IN (SELECT station_id FROM stations)) WHERE rn = 1),
o AS (SELECT request_date, {OUTCOME} AS outcome FROM latest)
SELECT strftime(request_date, '%Y-%m-%d') AS date,
       COUNT(*) FILTER (WHERE outcome = 'success') AS stations_success,
       COUNT(*) FILTER (WHERE outcome = 'failed') AS stations_failed,
       (SELECT COUNT(*) FROM stations) AS total_stations
FROM o GROUP BY request_date
"""

_FEATURE_ROWS = f"""
WITH ok AS (SELECT * FROM {{source}} WHERE ({OUTCOME}) = 'success'),
f AS (SELECT station_id, request_date, received_at,
             json_extract(body, '$.features[' || i || ']') AS feature
      FROM ok, range(CAST(LEAST(json_array_length(body, '$.features'), 500) AS BIGINT)) AS r(i))
SELECT station_id, request_date, received_at,
       json_extract_string(feature, '$.properties.timestamp') AS timestamp,
       TRY_CAST(json_extract(feature, '$.properties.temperature.value') AS DOUBLE) AS temperature_c,
       TRY_CAST(json_extract(feature, '$.properties.windSpeed.value') AS DOUBLE) AS wind_speed_kmh,
       TRY_CAST(json_extract(feature, '$.properties.windDirection.value') AS DOUBLE) AS wind_direction_deg,
       TRY_CAST(json_extract(feature, '$.properties.visibility.value') AS DOUBLE) AS visibility_m,
       CAST(json_extract(feature, '$.properties.presentWeather') AS VARCHAR) AS present_weather,
       json_extract_string(feature, '$.properties.rawMessage') AS raw_message
FROM f
"""

FLATTEN_OBSERVATIONS_SQL = _FEATURE_ROWS.format(source="station_responses")

DAILY_WEATHER_LOAD_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, request_date ORDER BY received_at DESC) AS rn
    FROM station_responses
    WHERE request_date = DATE '2025-04-15' AND station_id IN (SELECT station_id FROM stations))
  WHERE rn = 1),
rows AS (""" + _FEATURE_ROWS.format(source="latest") + """)
SELECT station_id, timestamp, temperature_c, wind_speed_kmh, wind_direction_deg, visibility_m,
       present_weather, raw_message, '2025' AS year, '04' AS month, '15' AS day
FROM rows
"""
