"""DuckDB SQL equivalents of the floor analyses."""

from floortally.functions.sql import (
    END_TIME,
    IS_HYBRID_ZONE,
    ZONE_JOINS,
    MACHINE_WIN,
    METERS,
    MONTH,
    IS_IDENTIFIED_PLAY,
    IS_PLAY,
    SESSIONS,
    SHIFTS,
    TABLE_DROP,
    TABLE_WIN,
    IS_TIMED,
    safe_divide,
    cast_money,
)
from floortally.plans.sql import FULL_REPORT_TABLE

DAILY_OPERATING_RATIOS = f"""
SELECT provider_abbr, gamingday,
  coalesce(propslotgrosswin, 0) + prophybridwin + proptablegrosswin + proppokerwin AS total_win,
  total_win::DECIMAL(38, 6) - allfspused AS net_win,
  {safe_divide("propslotgrosswin", "propslotci")} AS slot_hold,
  {safe_divide("propslotgrosswin", "slotunits")} AS win_per_unit,
  {safe_divide("proptablegrosswin", "proptabledrop")} AS table_hold,
  {safe_divide("cardedtotalgrosswin", "total_win")} AS carded_share,
  {safe_divide("cardedtotalgrosswin", "cardedtotaltrips")} AS win_per_trip
FROM ({FULL_REPORT_TABLE})
"""

WIN_TREND_TO_DATE = f"""
WITH daily AS (SELECT provider_abbr, gamingday, total_win FROM ({DAILY_OPERATING_RATIOS}))
SELECT d.provider_abbr, d.gamingday, d.total_win,
  sum(e.total_win) FILTER (e.gamingday >= date_trunc('month', d.gamingday)) AS month_to_date,
  sum(e.total_win) FILTER (e.gamingday >= date_trunc('year', d.gamingday)) AS year_to_date,
  sum(e.total_win) FILTER (e.gamingday > d.gamingday - 7) AS last_7_days,
  sum(e.total_win) FILTER (e.gamingday = d.gamingday - 7) AS week_ago,
  d.total_win - week_ago AS week_change
FROM daily d JOIN daily e ON d.provider_abbr IS NOT DISTINCT FROM e.provider_abbr AND e.gamingday <= d.gamingday
GROUP BY 1, 2, 3
"""

ZONE_PERFORMANCE = f"""
WITH kept AS (
  SELECT *, {MONTH} AS month_start FROM {METERS} {ZONE_JOINS}
  WHERE gamingday IS NOT NULL AND ({IS_HYBRID_ZONE} AND playcnt > 0 OR NOT {IS_HYBRID_ZONE} AND playcnt >= 0)
),
floors AS (
  SELECT provider_abbr, month_start, {safe_divide(MACHINE_WIN, "count(assetnum)")} AS rate FROM kept GROUP BY ALL
),
zone_months AS (
  SELECT provider_abbr, month_start, zoneid, zonename, count(assetnum) AS unit_days,
    {cast_money("sum(coininamt)")} AS coin_in, {MACHINE_WIN} AS win, {safe_divide("win", "unit_days")} AS win_per_unit
  FROM kept GROUP BY 1, 2, 3, 4
)
SELECT z.*, {safe_divide("win_per_unit", "rate")} AS floor_index
FROM zone_months z
JOIN floors f ON z.provider_abbr IS NOT DISTINCT FROM f.provider_abbr AND z.month_start = f.month_start
"""

_CENTS_PER_DAY = (
    "sign(win) * (((abs(win) * 200)::HUGEINT + day_count) // (2 * day_count))"
)

MACHINE_WIN_RANKING = f"""
WITH months AS (
  SELECT provider_abbr, {MONTH} AS month_start, devid, count(DISTINCT gamingday) AS day_count, {MACHINE_WIN} AS win
  FROM {METERS} WHERE devid IS NOT NULL AND gamingday IS NOT NULL AND playcnt >= 0 GROUP BY ALL
),
ranked AS (
  SELECT *, if(win IS NULL, NULL, rank() OVER (
    PARTITION BY provider_abbr, month_start ORDER BY win_per_day DESC NULLS LAST)) AS win_rank
  FROM (SELECT *, {cast_money(f"({_CENTS_PER_DAY})::DECIMAL(30, 0) * 0.01")} AS win_per_day FROM months)
)
SELECT r.*, p.win_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON r.provider_abbr IS NOT DISTINCT FROM p.provider_abbr AND r.devid = p.devid
  AND p.month_start + INTERVAL 1 MONTH = r.month_start
"""

METER_OUTLIERS = f"""
WITH readings AS (
  SELECT *, median(coininamt::DECIMAL(30, 4)) OVER (PARTITION BY devid) AS usual
  FROM {METERS} WHERE devid IS NOT NULL AND coininamt IS NOT NULL AND playcnt > 0
),
described AS (SELECT *, median(abs(coininamt - usual)) OVER (PARTITION BY devid) AS mad FROM readings)
SELECT devid, provider_abbr, gamingday, coininamt, usual::DOUBLE AS usual_ci, mad::DOUBLE AS spread
FROM described WHERE mad > 0 AND abs(coininamt - usual) > 10 * mad
"""

_ZONE_OF_DAY = """(
  SELECT zoneid FROM device_moves v WHERE v.devid = m.devid AND movetime::DATE <= gamingday
  ORDER BY movetime DESC, zoneid DESC NULLS LAST LIMIT 1
)"""

MACHINE_WIN_ZONE_AS_OF = f"""
WITH classes AS (
  SELECT zoneid, if(bool_or({IS_HYBRID_ZONE}), 'hybrid', 'slot') AS kind FROM zones WHERE zonename IS NOT NULL GROUP BY 1
),
placed AS (
  SELECT *, {_ZONE_OF_DAY} AS zone_then, (SELECT max(zoneid) FROM devices d WHERE d.devid = m.devid) AS zone_now
  FROM {METERS} m WHERE gamingday IS NOT NULL AND playcnt > 0
)
SELECT provider_abbr, gamingday, coalesce(t.kind, 'none') AS class_then, coalesce(n.kind, 'none') AS class_now,
  count(*) AS row_count, {cast_money("sum(coininamt)")} AS coin_in, {MACHINE_WIN} AS win
FROM placed LEFT JOIN classes t ON t.zoneid = zone_then LEFT JOIN classes n ON n.zoneid = zone_now
GROUP BY ALL
"""

_FIT_ITERATION_CTES = ", ".join(
    f"""levels{i} AS MATERIALIZED (
          SELECT devid, sum(coin) / sum(zone_factor) AS machine_level
          FROM readings JOIN factors{i - 1} USING (zoneid) GROUP BY devid),
        factors{i} AS MATERIALIZED (
          SELECT zoneid, sum(coin) / sum(machine_level) AS zone_factor
          FROM readings JOIN levels{i} USING (devid) GROUP BY zoneid)"""
    for i in range(1, 11)
)

MACHINE_ZONE_EFFECTS = f"""
WITH readings AS MATERIALIZED (
  FROM (SELECT devid, coininamt::DOUBLE AS coin, {_ZONE_OF_DAY} AS zoneid
        FROM {METERS} m WHERE gamingday IS NOT NULL AND playcnt > 0 AND coininamt > 0)
  WHERE zoneid IS NOT NULL
),
factors0 AS (SELECT DISTINCT zoneid, 1::DOUBLE AS zone_factor FROM readings), {_FIT_ITERATION_CTES}
SELECT devid, zoneid, count(*) AS row_count, machine_level, zone_factor
FROM readings JOIN levels10 USING (devid) JOIN factors10 USING (zoneid) GROUP BY ALL
"""

TABLE_HOLD_BY_GAME = f"""
SELECT provider_abbr, {MONTH} AS month_start, gameid, shiftnum, count(DISTINCT devid) AS table_count,
  {TABLE_DROP} AS total_drop, {TABLE_WIN} AS win, {safe_divide("win", "total_drop")} AS hold_ratio
FROM {SHIFTS} WHERE gameid IS NOT NULL AND gamingday IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHIP_COUNT_BREAKS = f"""
WITH shifts AS (
  SELECT devid, gamingday, shiftnum, max({cast_money("opener")} + opener_adj) AS opening,
    max({cast_money("closer")} + closer_adj) AS closing,
    row_number() OVER (PARTITION BY devid ORDER BY gamingday, shiftnum) AS place
  FROM {SHIFTS} WHERE devid IS NOT NULL AND shiftnum IS NOT NULL AND gamingday IS NOT NULL GROUP BY 1, 2, 3
)
SELECT s.devid, s.gamingday, s.shiftnum, p.gamingday AS previous_day, p.shiftnum AS previous_shiftnum,
  s.opening, p.closing AS previous_closing, s.opening - p.closing AS difference
FROM shifts s JOIN shifts p ON s.devid = p.devid AND s.place = p.place + 1 WHERE s.opening <> p.closing
"""

RATED_VS_POSTED_DROP = f"""
SELECT devid, gamingday, {cast_money("sum(cashbuyin)")} AS rated_cash, {cast_money("sum(posteddrop)")} AS posted_drop,
  CASE WHEN bool_and(rated) THEN 'no_shift' WHEN NOT bool_or(rated) THEN 'no_rating'
       WHEN rated_cash > posted_drop THEN 'over' WHEN rated_cash <= posted_drop THEN 'ok'
       ELSE 'unknown' END AS verdict
FROM (
  SELECT devid, gamingday, cashbuyin, true AS rated FROM {SESSIONS} WHERE status = 'CLOSED' AND devtypid = 3
  UNION ALL BY NAME SELECT devid, gamingday, posteddrop, false AS rated FROM {SHIFTS}
)
WHERE devid IS NOT NULL AND gamingday IS NOT NULL GROUP BY 1, 2
"""

HOURLY_FLOOR_OCCUPANCY = f"""
WITH sessions AS (
  SELECT provider_abbr, devtypid, devid, date_trunc('second', starttime) AS began,
    began + to_seconds(timeondevsec) AS ended
  FROM ratings WHERE {IS_PLAY} AND {IS_TIMED} AND devid IS NOT NULL
),
edges AS (
  SELECT provider_abbr, devtypid, devid, unnest([began, ended]) AS instant, unnest([1, -1]) AS step FROM sessions
),
busy AS (
  SELECT *, lead(instant) OVER w AS following FROM edges
  WINDOW w AS (PARTITION BY provider_abbr, devtypid, devid ORDER BY instant)
  QUALIFY sum(step) OVER w > 0 AND following > instant
),
pieces AS (
  SELECT *, unnest(range(date_trunc('hour', instant), following, INTERVAL 1 HOUR)) AS hour_start FROM busy
)
SELECT provider_abbr, devtypid, hour_start, count(DISTINCT devid) AS busy_devices,
  sum(date_diff('second', greatest(instant, hour_start), least(following, hour_start + INTERVAL 1 HOUR)))::BIGINT
    AS busy_seconds
FROM pieces GROUP BY ALL
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH sessions AS (
  SELECT DISTINCT provider_abbr, ratingid, starttime, timeondevsec FROM ratings WHERE {IS_PLAY} AND {IS_TIMED}
),
loads AS (
  SELECT *, sum(step) OVER (PARTITION BY provider_abbr ORDER BY instant)::BIGINT AS running
  FROM (SELECT provider_abbr, unnest([starttime, {END_TIME}]) AS instant, unnest([1, -1]) AS step FROM sessions)
)
SELECT provider_abbr, instant::DATE AS start_date, count(*) AS sessions_started, max(running) AS peak_sessions,
  first(instant ORDER BY running DESC, instant) AS peak_time
FROM loads WHERE step = 1 GROUP BY ALL
"""

_PAGERANK_CTES = ", ".join(f"""scores{i} AS MATERIALIZED (
          SELECT devid, moves_in, moves_out, n, 0.15 / n + 0.85 * (
              coalesce(inflow, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n) AS score
          FROM scores{i - 1} LEFT JOIN (
            SELECT arrival AS devid, sum(score / moves_out) AS inflow
            FROM moves JOIN scores{i - 1} ON departure = devid GROUP BY arrival
          ) USING (devid))""" for i in range(1, 21))

DEVICE_FLOW_RANK = f"""
WITH stops AS (
  SELECT DISTINCT ptnid, starttime, devid FROM ratings
  WHERE {IS_IDENTIFIED_PLAY} AND starttime IS NOT NULL AND devid IS NOT NULL
),
moves AS MATERIALIZED (
  SELECT devid AS departure, lead(devid) OVER (PARTITION BY ptnid, starttime::DATE ORDER BY starttime, devid)
    AS arrival
  FROM stops QUALIFY departure <> arrival
),
scores0 AS MATERIALIZED (
  SELECT devid, count(*) FILTER (arrives) AS moves_in, count(*) FILTER (NOT arrives) AS moves_out,
    (count(*) OVER ())::DOUBLE AS n, 1 / count(*) OVER () AS score
  FROM (SELECT unnest([departure, arrival]) AS devid, unnest([false, true]) AS arrives FROM moves) GROUP BY devid
), {_PAGERANK_CTES}
SELECT devid, moves_in, score FROM scores20
"""
