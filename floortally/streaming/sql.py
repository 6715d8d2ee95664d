"""DuckDB reference queries for each streaming job's expected result after all input is processed."""

from floortally.functions.sql import (
    IS_CARDED_PLAY,
    END_TIME,
    IS_IDENTIFIED,
    IS_PLAY,
    SESSION_DAY,
    SESSION_WIN,
    SESSIONS,
    IS_TIMED,
    cast_money,
)
from floortally.ingest.sql import RATINGS_CURRENT_UPSERT
from floortally.plans.sql import FULL_REPORT_TABLE

STREAM_DAILY_REPORT = FULL_REPORT_TABLE

STREAM_CORRECTED_PLAY = f"""
SELECT provider_abbr, {SESSION_DAY} AS gamingday, count(*) AS session_count, count(DISTINCT ptnid) AS trips,
  sum(timeondevsec)::BIGINT AS play_seconds, {SESSION_WIN} AS win
FROM ({RATINGS_CURRENT_UPSERT}) WHERE {IS_CARDED_PLAY} AND gamingday IS NOT NULL GROUP BY 1, 2
"""

STREAM_METER_DEDUPE = "SELECT DISTINCT * EXCLUDE (loadtime) FROM device_days"

STREAM_HOURLY_PLAY = f"""
SELECT provider_abbr, time_bucket(INTERVAL 15 MINUTE, starttime) - to_minutes(earlier) AS window_start,
  count(*) AS row_count, count(*) FILTER (ptnid <> 0) AS carded_rows, {cast_money("sum(totbuyin)")} AS buy_in
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ratings)
WHERE {IS_PLAY} AND loadtime <= starttime + INTERVAL 72 HOUR GROUP BY 1, 2
"""

STREAM_OPEN_SESSIONS = """
SELECT ratingid, min(provider_abbr) AS provider_abbr, min(ptnid) AS ptnid, min(devid) AS devid,
  min(loadtime) AS opened_at
FROM ratings
WHERE status = 'OPEN' AND ratingid NOT IN (SELECT ratingid FROM ratings WHERE status IN ('CLOSED', 'VOID'))
GROUP BY ratingid HAVING opened_at < (SELECT max(loadtime) FROM ratings) - INTERVAL 24 HOUR
"""

STREAM_LARGE_CASH_ALERTS = f"""
SELECT provider_abbr, ptnid, gamingday, {cast_money("sum(cash)")} AS cash_total, count(*) AS session_count
FROM (
  SELECT provider_abbr, ptnid, gamingday, ratingid, max(cashbuyin) AS cash
  FROM {SESSIONS} WHERE {IS_CARDED_PLAY} AND cashbuyin > 0 AND gamingday IS NOT NULL GROUP BY ALL
)
GROUP BY 1, 2, 3 HAVING cash_total > 10000
"""

STREAM_PATRON_VISITS = f"""
WITH sessions AS (
  SELECT *, {END_TIME} AS endtime, row_number() OVER (ORDER BY starttime) AS place
  FROM ratings WHERE {IS_CARDED_PLAY} AND {IS_TIMED}
),
marked AS (
  SELECT *, starttime >= INTERVAL 2 HOUR + max(endtime) OVER (
    PARTITION BY ptnid, provider_abbr ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
  FROM sessions
),
numbered AS (
  SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY ptnid, provider_abbr ORDER BY place) AS visit FROM marked
)
SELECT ptnid, provider_abbr, min(starttime) AS visit_start, max(endtime) AS visit_end,
  count(DISTINCT ratingid) AS session_count, count(DISTINCT devid) AS device_count
FROM numbered GROUP BY ptnid, provider_abbr, visit
"""

STREAM_SIGNUP_FIRST_PLAY = f"""
SELECT s.provider_abbr, s.ptnid, anndate, min(starttime) AS first_play, count(DISTINCT ratingid) AS session_count
FROM signups s LEFT JOIN (FROM ratings WHERE {IS_PLAY}) r ON s.provider_abbr = r.provider_abbr AND s.ptnid = r.ptnid
  AND starttime >= anndate AND starttime < anndate + INTERVAL 24 HOUR
WHERE s.provider_abbr IS NOT NULL AND anndate IS NOT NULL AND s.ptnid <> 0 AND {IS_IDENTIFIED} GROUP BY 1, 2, 3
"""
