"""Reference SQL of the quarantines, for DuckDB over the
landed tables; the tests compare the DataFrame jobs with it."""

from aerowx.schemas import FLIGHT_SOURCE_COLUMNS

_FIELDS = "[" + ", ".join(FLIGHT_SOURCE_COLUMNS) + "]"
_BAD_MEASURE = ("({c} IS NOT NULL AND trim({c}) <> '' AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL)")

FLIGHT_ROW_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT *, CASE
    WHEN origin IS NULL OR origin = '' OR dest IS NULL OR dest = '' OR flightdate IS NULL OR flightdate = ''
      THEN 'missing_key'
    WHEN NOT (regexp_matches(flightdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              AND TRY_CAST(flightdate AS DATE) IS NOT NULL) THEN 'bad_date'
    WHEN cancelled IS NULL OR cancelled NOT IN ('0.00', '1.00') THEN 'bad_cancelled'
    WHEN {_BAD_MEASURE.format(c='distance')} OR {_BAD_MEASURE.format(c='depdelayminutes')}
         OR {_BAD_MEASURE.format(c='arrdelayminutes')} THEN 'bad_measure'
  END AS reason FROM flights)
SELECT {_FIELDS} AS fields, year, month, reason FROM t WHERE reason IS NOT NULL
"""

WEATHER_ROW_QUARANTINE_SQL = """
WITH t AS (
  SELECT *, CASE
    WHEN station_id IS NULL OR station_id = '' THEN 'missing_station'
    WHEN timestamp IS NULL OR timestamp = '' THEN 'missing_timestamp'
    WHEN NOT (regexp_matches(substr(timestamp, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              AND TRY_CAST(substr(timestamp, 1, 10) AS DATE) IS NOT NULL) THEN 'bad_timestamp'
  END AS reason FROM weather)
SELECT * FROM t WHERE reason IS NOT NULL
"""
