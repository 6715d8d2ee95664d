"""DuckDB reference queries for the rows and observed columns of model outputs. Predictions are excluded."""

from floortally.functions.sql import IS_CARDED_PLAY, METERS, SESSIONS, cast_money

PLAY_BY_AGE = f"(SELECT *, DATE '2021-06-06' - gamingday AS days_ago FROM {SESSIONS} WHERE {IS_CARDED_PLAY})"
_RECENT = "days_ago BETWEEN 0 AND 55"
_LATER = "days_ago BETWEEN -28 AND -1"

LAPSE_OUTCOMES = f"""
SELECT ptnid, count(DISTINCT gamingday) FILTER ({_RECENT}) AS recent_trips, count(*) FILTER ({_LATER}) = 0 AS lapsed
FROM {PLAY_BY_AGE} GROUP BY ptnid HAVING recent_trips > 0
"""

BUY_IN_OUTCOMES = f"""
SELECT ptnid, {cast_money(f"sum(totbuyin) FILTER ({_RECENT})")} AS recent_buy_in,
  {cast_money(f"coalesce(sum(totbuyin) FILTER ({_LATER}), 0)")} AS actual_buy_in
FROM {PLAY_BY_AGE} WHERE totbuyin > 0 GROUP BY ptnid HAVING recent_buy_in > 0
"""

COIN_IN_OUTCOMES = f"""
WITH readings AS (
  SELECT devid, gamingday, max(coininamt) AS actual_ci FROM {METERS}
  WHERE devid IS NOT NULL AND playcnt >= 0 AND coininamt >= 0 GROUP BY ALL
),
coming_week AS (
  SELECT devid, avg(actual_ci) AS recent_mean, DATE '2021-06-27' + unnest(range(1, 8))::INT AS gamingday
  FROM readings r WHERE r.gamingday BETWEEN DATE '2021-05-31' AND DATE '2021-06-27' GROUP BY devid
)
SELECT devid, gamingday, recent_mean, actual_ci FROM coming_week LEFT JOIN readings USING (devid, gamingday)
"""

PATRON_PROFILES = f"""
SELECT ptnid, count(DISTINCT gamingday) AS trips, sum(totbuyin)::DOUBLE / trips AS buy_in_per_trip,
  avg((devtypid = 3)::INT) AS table_share
FROM {PLAY_BY_AGE} WHERE totbuyin > 0 AND gamingday IS NOT NULL GROUP BY ptnid
"""
