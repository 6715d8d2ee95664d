"""DuckDB SQL equivalents of the patron analyses."""

from floortally.functions.sql import (
    IS_CARDED_PLAY,
    END_TIME,
    FEED_DAY,
    FREE_PLAY_VALUE,
    MONTH,
    IS_IDENTIFIED,
    IS_IDENTIFIED_PLAY,
    IS_PLAY,
    POINT_RATE,
    POINTS_VALUE,
    REDEMPTIONS,
    SESSION_DAY,
    SESSION_WIN,
    SESSIONS,
    IS_TIMED,
    safe_divide,
    cast_money,
)
from floortally.ingest.sql import RATINGS_CURRENT_UPSERT

_DATED_PLAY = f"(SELECT *, {MONTH} AS month_start FROM {SESSIONS} WHERE {IS_IDENTIFIED_PLAY} AND gamingday IS NOT NULL)"

CARDED_TOTAL_CUTOFF_HOUR = f"""
SELECT provider_abbr, (starttime - INTERVAL 6 HOUR)::DATE AS gamingday, count(DISTINCT ptnid) AS cardedtotaltrips,
  sum(timeondevsec)::BIGINT AS cardedtotalsec, {SESSION_WIN} AS cardedtotalgrosswin
FROM ratings JOIN patrons USING (ptnid) WHERE {IS_CARDED_PLAY} AND {IS_IDENTIFIED} GROUP BY ALL
"""

CARDED_MONTHLY_TOTALS = f"""
SELECT ['property_month', 'property', 'month', 'all'][1 + grouping(provider_abbr, month_start)] AS grain,
  provider_abbr, month_start, count(DISTINCT ptnid) AS patron_count, count(DISTINCT (ptnid, gamingday)) AS trips,
  sum(timeondevsec)::BIGINT AS play_seconds, {SESSION_WIN} AS win
FROM {_DATED_PLAY} JOIN patrons USING (ptnid) WHERE {IS_IDENTIFIED}
GROUP BY CUBE (provider_abbr, month_start) HAVING count(*) > 0
"""

PATRON_TRIP_TABLE = f"""
WITH trips AS (
  SELECT ptnid, provider_abbr, gamingday, count(DISTINCT ratingid) AS session_count,
    CASE WHEN max(devtypid) < 3 THEN 'machines' WHEN min(devtypid) = 3 THEN 'tables' ELSE 'both' END AS played,
    sum(timeondevsec)::BIGINT AS play_seconds, {SESSION_WIN} AS win
  FROM {_DATED_PLAY} GROUP BY ALL
)
SELECT *, (gamingday - (SELECT max(e.gamingday) FROM trips e WHERE e.ptnid = t.ptnid AND e.gamingday < t.gamingday)
  )::INT AS days_since_last
FROM trips t
"""

TOP_PATRONS_MONTHLY = f"""
SELECT provider_abbr, month_start,
  (row_number() OVER (PARTITION BY provider_abbr, month_start ORDER BY win DESC, ptnid))::INT AS place,
  ptnid, win, trips
FROM (
  SELECT provider_abbr, month_start, ptnid, {SESSION_WIN} AS win, count(DISTINCT gamingday) AS trips
  FROM {_DATED_PLAY} GROUP BY ALL
)
WHERE win IS NOT NULL QUALIFY place <= 20
"""

PATRON_WORTH_DECILES = f"""
SELECT ptnid, win, row_number() OVER w AS place,
  (1 + 10 * (row_number() OVER w - 1) // count(*) OVER ())::INT AS decile, sum(win) OVER w AS running_win
FROM (SELECT ptnid, {SESSION_WIN} AS win FROM ratings WHERE {IS_IDENTIFIED_PLAY} GROUP BY ptnid)
WHERE win IS NOT NULL WINDOW w AS (ORDER BY win DESC, ptnid)
"""

FREE_PLAY_REINVESTMENT = f"""
WITH given AS (
  SELECT ptnid, {MONTH} AS month_start, {FREE_PLAY_VALUE} AS given
  FROM {REDEMPTIONS} WHERE ptnid <> 0 AND gamingday IS NOT NULL GROUP BY 1, 2
),
won AS (
  SELECT ptnid, {MONTH} AS month_start, {SESSION_WIN} AS won
  FROM {SESSIONS} WHERE {IS_CARDED_PLAY} AND gamingday IS NOT NULL GROUP BY 1, 2
)
SELECT ptnid, month_start, coalesce(g.given, 0) AS free_play, coalesce(w.won, 0) AS win,
  win::DECIMAL(38, 6) - free_play AS net_win, if(win > 0, {safe_divide("free_play", "win")}, NULL) AS reinvestment
FROM given g FULL JOIN won w USING (ptnid, month_start)
"""

SIGNUP_COHORT_RETENTION = f"""
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM (SELECT ptnid, date_trunc('month', min(anndate))::DATE AS cohort_month
        FROM signups WHERE ptnid <> 0 AND anndate IS NOT NULL AND {IS_IDENTIFIED} GROUP BY ptnid)
)
SELECT cohort_month, date_diff('month', cohort_month, {MONTH})::INT AS months_since, cohort_size,
  count(DISTINCT ptnid) AS active_patrons, active_patrons / cohort_size AS retention
FROM members JOIN {SESSIONS} USING (ptnid) WHERE {IS_PLAY} AND gamingday >= cohort_month GROUP BY 1, 2, 3
"""

MONTHLY_PATRON_FLOW = f"""
WITH cards AS (
  SELECT provider_abbr, ptnid, list(DISTINCT {MONTH}) AS months
  FROM {SESSIONS} WHERE {IS_CARDED_PLAY} AND gamingday IS NOT NULL GROUP BY 1, 2
)
SELECT provider_abbr, month_start, count(*) AS active, count(*) FILTER (month_start = list_min(months)) AS first_seen,
  count(*) FILTER ((month_start - INTERVAL 1 MONTH)::DATE IN months) AS kept, active - first_seen - kept AS won_back,
  CASE WHEN any_value(days) > 0 THEN count(*) FILTER (next_month NOT IN months) END AS lost_next_month,
  any_value(days) AS next_month_days
FROM (SELECT *, (month_start + INTERVAL 1 MONTH)::DATE AS next_month FROM cards, unnest(months) AS m(month_start)) card,
  LATERAL (
    SELECT count(DISTINCT gamingday) AS days FROM {SESSIONS} later
    WHERE {IS_CARDED_PLAY} AND later.provider_abbr IS NOT DISTINCT FROM card.provider_abbr AND {MONTH} = next_month
  )
GROUP BY 1, 2
"""

CROSS_PROPERTY_OVERLAP = f"""
WITH seen AS (
  SELECT ptnid, provider_abbr, list(DISTINCT gamingday) AS days,
    count(*) OVER (PARTITION BY provider_abbr) AS visitors
  FROM {_DATED_PLAY} GROUP BY 1, 2
)
SELECT a.provider_abbr AS provider_a, b.provider_abbr AS provider_b, a.visitors AS patrons_a,
  b.visitors AS patrons_b, count(*) AS shared_patrons,
  count(*) FILTER (list_has_any(a.days, b.days)) AS same_day_patrons,
  count(*) / (a.visitors + b.visitors - count(*)) AS overlap_ratio
FROM seen a JOIN seen b ON a.ptnid = b.ptnid AND a.provider_abbr < b.provider_abbr GROUP BY 1, 2, 3, 4
"""

OVERLAPPING_CARD_SESSIONS = f"""
WITH sessions AS (
  SELECT ptnid, ratingid, min(starttime) AS session_start, max({END_TIME}) AS session_end
  FROM ratings WHERE {IS_CARDED_PLAY} AND {IS_TIMED} GROUP BY ALL
)
SELECT a.ptnid, a.ratingid, a.session_start, a.session_end, count(*) AS overlap_count
FROM sessions a JOIN sessions b ON a.ptnid = b.ptnid AND a.ratingid <> b.ratingid
  AND a.session_start < b.session_end AND b.session_start < a.session_end
GROUP BY ALL
"""

FREQUENT_GAME_SETS = f"""
WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY gameid) / max(trip) OVER () AS share, max(trip) OVER () AS n
  FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY ptnid, provider_abbr, gamingday) AS trip, gameid
        FROM {_DATED_PLAY} WHERE gameid IS NOT NULL)
),
pairs AS (
  SELECT a.trip, a.n, [a.gameid, b.gameid] AS games, a.share * b.share AS expected
  FROM items a JOIN items b ON a.trip = b.trip AND a.gameid < b.gameid
),
triples AS (
  SELECT p.trip, p.n, list_append(games, gameid) AS games, expected * share AS expected
  FROM pairs p JOIN items c ON p.trip = c.trip AND games[2] < gameid
)
SELECT games, count(*) AS trips, count(*) / n / expected AS lift
FROM (FROM pairs UNION ALL FROM triples) GROUP BY games, n, expected HAVING trips >= 2 AND 1000 * trips >= n
"""

MERGED_ACCOUNT_SURVIVORS = """
WITH RECURSIVE accounts AS (SELECT ptnid, min(nullif(mergedto, ptnid)) AS target FROM patrons GROUP BY ptnid),
walks AS (
  SELECT ptnid, [ptnid] AS path, target FROM accounts
  UNION ALL
  SELECT w.ptnid, list_append(path, w.target), a.target
  FROM walks w LEFT JOIN accounts a ON a.ptnid = w.target WHERE NOT list_contains(path, w.target)
)
SELECT ptnid, path[-1] AS survivor, len(path) - 1 AS hops
FROM accounts LEFT JOIN (FROM walks WHERE target IS NULL) USING (ptnid)
"""

TRIPS_BY_PERSON = f"""
SELECT provider_abbr, gamingday, count(DISTINCT ptnid) AS account_trips,
  count(DISTINCT coalesce(survivor, ptnid)) AS person_trips,
  count(DISTINCT ptnid) FILTER (survivor <> ptnid) AS retired_trips
FROM {_DATED_PLAY} JOIN ({MERGED_ACCOUNT_SURVIVORS}) USING (ptnid) GROUP BY ALL
"""

SPLIT_CASH_WATCHLIST = f"""
WITH daily AS (
  SELECT ptnid, provider_abbr, gamingday, {cast_money("sum(cash)")} AS cash
  FROM (SELECT ptnid, provider_abbr, gamingday, ratingid, max(cashbuyin) AS cash
        FROM {SESSIONS} WHERE {IS_CARDED_PLAY} AND cashbuyin > 0 GROUP BY ALL)
  GROUP BY ALL
)
SELECT e.ptnid, e.gamingday, sum(cash) AS cash_total, max(cash) AS largest_part, count(*) AS parts
FROM (SELECT DISTINCT ptnid, gamingday FROM daily) e
JOIN daily d ON d.ptnid = e.ptnid AND d.gamingday BETWEEN e.gamingday - 2 AND e.gamingday
GROUP BY 1, 2 HAVING cash_total > 10000 AND largest_part <= 10000
"""

FREE_PLAY_WITHOUT_PLAY = f"""
WITH unplayed AS (
  FROM {REDEMPTIONS} ANTI JOIN (FROM {SESSIONS} WHERE {IS_PLAY}) USING (ptnid, provider_abbr, gamingday) WHERE ptnid <> 0
),
days AS (SELECT DISTINCT ptnid, provider_abbr, gamingday FROM unplayed WHERE eprused > 0 OR noncashableused > 0)
SELECT ptnid, provider_abbr, {MONTH} AS month_start, count(DISTINCT gamingday) AS day_count,
  coalesce({POINTS_VALUE}, 0) AS points_value,
  coalesce(sum(eprused) FILTER ({POINT_RATE} IS NULL), 0) AS unrated_points,
  coalesce(sum(noncashableused), 0) AS credit
FROM unplayed JOIN days USING (ptnid, provider_abbr, gamingday) GROUP BY 1, 2, 3
"""

COMPANION_GROUPS = f"""
WITH RECURSIVE seats AS (SELECT ptnid, devid, starttime FROM ratings WHERE {IS_IDENTIFIED_PLAY} AND devtypid = 3),
links AS MATERIALIZED (
  SELECT a.ptnid, b.ptnid AS companion
  FROM seats a JOIN seats b ON a.devid = b.devid AND a.ptnid <> b.ptnid
    AND abs(epoch_us(a.starttime) - epoch_us(b.starttime)) <= 300000000
  GROUP BY 1, 2 HAVING count(DISTINCT least(a.starttime, b.starttime)::DATE) >= 3
),
reach AS (
  SELECT ptnid, ptnid AS reached FROM links
  UNION SELECT r.ptnid, companion FROM reach r JOIN links l ON l.ptnid = reached
)
SELECT ptnid, min(reached) AS group_id, count(*) AS group_size,
  (SELECT count(*) FROM links l WHERE l.ptnid = r.ptnid) AS companions
FROM reach r GROUP BY ptnid
"""

_CURRENT_PLAY = f"(SELECT *, {SESSION_DAY} AS gamingday FROM ({RATINGS_CURRENT_UPSERT}) WHERE {IS_PLAY})"

PATRON_THEORETICAL_WIN = f"""
WITH sessions AS (
  SELECT *, {safe_divide("sum(totbuyin::DECIMAL(28, 2) - totwalkwith) OVER game", "sum(totbuyin) OVER game")} AS hold
  FROM {_CURRENT_PLAY} WHERE gamingday IS NOT NULL AND totbuyin > 0 AND totwalkwith >= 0
  WINDOW game AS (PARTITION BY gameid)
)
SELECT ptnid, {MONTH} AS month_start, count(DISTINCT gamingday) AS trips, sum(totbuyin) AS buy_in,
  {SESSION_WIN} AS actual_win, sum(totbuyin * hold) AS theoretical_win, theoretical_win / trips AS theoretical_per_trip
FROM sessions WHERE ptnid <> 0 GROUP BY 1, 2
"""

OFFER_HOLDOUT_RESULTS = f"""
WITH entries AS (
  SELECT ptnid, {FEED_DAY} AS offer_date, max(arm) = 'OFFERED' AS offered FROM offers
  WHERE arm IN ('OFFERED', 'HELD_OUT') AND ptnid <> 0 AND amount > 0 AND offer_date IS NOT NULL GROUP BY 1, 2
),
outcomes AS (
  SELECT offer_date, offered, count(DISTINCT gamingday)::DOUBLE AS trips,
    coalesce(sum(totbuyin) FILTER (totbuyin > 0), 0)::DOUBLE AS buy_in
  FROM entries LEFT JOIN {_CURRENT_PLAY} play ON play.ptnid = entries.ptnid AND gamingday - offer_date BETWEEN 0 AND 27
  GROUP BY entries.ptnid, offer_date, offered
)
SELECT offer_date, measure, count(*) FILTER (offered) AS offered_count, count(*) FILTER (NOT offered) AS held_out_count,
  avg(x) FILTER (offered) AS offered_mean, avg(x) FILTER (NOT offered) AS held_out_mean,
  offered_mean - held_out_mean AS effect,
  sqrt(var_samp(x) FILTER (offered) / offered_count + var_samp(x) FILTER (NOT offered) / held_out_count)
    AS standard_error
FROM (UNPIVOT outcomes ON trips, buy_in INTO NAME measure VALUE x) GROUP BY 1, 2
"""
