"""DuckDB reference queries for the ingest jobs."""

from floortally.functions.sql import FEEDS_WITH_GAMING_DAY
from floortally.sources.schemas import SCHEMAS

_OUTCOMES = {
    "no_property": "provider_abbr IS NULL",
    "bad_date": "provider_abbr IS NOT NULL AND gamingday IS NULL",
    "loaded": "provider_abbr IS NOT NULL AND gamingday IS NOT NULL",
}

SOURCE_LOAD_QUARANTINE = " UNION ALL ".join(
    f"""SELECT '{feed}' AS source, '{outcome}' AS outcome,
               count(*) AS row_count, count(DISTINCT gamingday) AS day_count
        FROM {subquery} WHERE {condition}"""
    for feed, subquery in FEEDS_WITH_GAMING_DAY.items()
    for outcome, condition in _OUTCOMES.items()
)

RATINGS_CURRENT_UPSERT = f"""
SELECT * FROM ratings
QUALIFY 1 = row_number() OVER (
  PARTITION BY ratingid
  ORDER BY loadtime DESC, status IS NOT DISTINCT FROM 'OPEN',
           {", ".join(f"{column} DESC NULLS LAST" for column in SCHEMAS["ratings"].names)}
)
"""

DEVICE_ZONE_HISTORY = """
WITH moves AS (SELECT devid, movetime, max(zoneid) AS zoneid FROM device_moves GROUP BY ALL),
arrivals AS (
  SELECT * FROM moves
  WINDOW w AS (PARTITION BY devid ORDER BY movetime)
  QUALIFY row_number() OVER w = 1 OR zoneid IS DISTINCT FROM lag(zoneid) OVER w
)
SELECT devid, zoneid, movetime AS valid_from, lead(movetime) OVER (PARTITION BY devid ORDER BY movetime) AS valid_to
FROM arrivals
"""
