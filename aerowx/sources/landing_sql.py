"""Reference SQL of the landing jobs, for DuckDB over the landed tables:
what a round trip through files must give back."""

from aerowx.schemas import AIRPORT_COLUMNS

AIRPORT_SNAPSHOT_SEED_SQL = ("SELECT " + ", ".join(f"COALESCE({c}, '') AS {c}" for c in AIRPORT_COLUMNS)
                             + " FROM airports")

SELECT_MONTH_SQL = """
SELECT path, 2025 AS year, 4 AS month FROM flight_archives WHERE ends_with(path, '_2025_4.zip')
"""
