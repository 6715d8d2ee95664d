"""DuckDB SQL equivalents of the audits. The column profile is omitted because its distinct counts are approximate."""

from floortally.functions.sql import (
    FEEDS_WITH_GAMING_DAY,
    FEED_DAY,
    IS_HYBRID_ZONE,
    IS_IDENTIFIED,
    POINT_RATE,
    SESSIONS,
    SHIFTS,
    cast_money,
)
from floortally.metrics.sql import METRIC_BLOCK_EXPORT, SLOT_MACHINES, long_format_sql

_FOREIGN_KEYS = {
    "ratings_device": ("(FROM ratings WHERE devtypid IN (1, 2))", "devid", "devices"),
    "ratings_patron": ("ratings", "ptnid", "patrons"),
    "meters_device": ("device_days", "devid", "devices"),
    "device_zone": ("devices", "zoneid", "zones"),
}

UNMATCHED_KEYS_AUDIT = " UNION ALL ".join(
    f"""SELECT '{fk_name}' AS link, r.{key} AS missing_id, count(*) AS row_count FROM {referencing_table} r
        WHERE NOT EXISTS (FROM {target_table} t WHERE t.{key} = r.{key}) GROUP BY r.{key}"""
    for fk_name, (referencing_table, key, target_table) in _FOREIGN_KEYS.items()
)

REPEATED_ROWS_AUDIT = " UNION ALL ".join(
    f"""SELECT '{feed}' AS source, provider_abbr, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
               count(*) FILTER (copies >= 2) AS repeated_records, count(*) FILTER (loads >= 2) AS resent_records
        FROM (SELECT * EXCLUDE (loadtime), count(*) AS copies, count(DISTINCT loadtime) AS loads
              FROM {feed} GROUP BY ALL)
        GROUP BY provider_abbr"""
    for feed in FEEDS_WITH_GAMING_DAY
)

FEED_LATENESS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS source, provider_abbr, count(*) AS row_count, count(*) FILTER (days > 3) AS missed_rows,
               list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag,
               max(days) AS max_lag, max(loadtime) AS last_loadtime
        FROM (SELECT *, (loadtime::DATE - gamingday)::INT AS days FROM {relation} WHERE gamingday IS NOT NULL)
        GROUP BY provider_abbr"""
    for feed, relation in FEEDS_WITH_GAMING_DAY.items()
)

METER_GAP_RUNS = f"""
WITH present AS (
  SELECT DISTINCT devid, {FEED_DAY} AS seen FROM device_days WHERE devid IS NOT NULL AND seen IS NOT NULL
),
calendar AS (SELECT seen, row_number() OVER (ORDER BY seen) AS place FROM present GROUP BY seen),
spans AS (SELECT devid, min(seen) AS first_seen, max(seen) AS last_seen FROM present GROUP BY devid),
missed AS (
  SELECT devid, seen, place - row_number() OVER (PARTITION BY devid ORDER BY seen) AS run
  FROM spans JOIN calendar ON seen BETWEEN first_seen AND last_seen ANTI JOIN present USING (devid, seen)
)
SELECT devid, min(seen) AS first_missed, max(seen) AS last_missed, count(*) AS missed_days
FROM missed GROUP BY devid, run
"""

_ZONE_MATCH_COUNT = (
    "SELECT count(*) FROM devices d JOIN zones USING (zoneid) WHERE d.devid = r.devid"
)
_NAME_MATCH_COUNT = (
    f"(SELECT count(*) FROM patrons p WHERE p.ptnid = r.ptnid AND {IS_IDENTIFIED})"
)
_ON_MACHINE = "status = 'CLOSED' AND devtypid IN (1, 2) AND ptnid <> 0"
_TRACED_SESSIONS = f"""
SELECT *,
  if({_ON_MACHINE}, ({_ZONE_MATCH_COUNT} AND NOT {IS_HYBRID_ZONE}), 0) AS slot_times,
  if({_ON_MACHINE}, ({_ZONE_MATCH_COUNT} AND {IS_HYBRID_ZONE}), 0) AS hybrid_times,
  if(status = 'CLOSED' AND devtypid = 3 AND gameid <> '5023', {_NAME_MATCH_COUNT}, 0) AS table_times,
  if(status = 'CLOSED' AND devtypid IN (1, 2, 3) AND ptnid <> 0, {_NAME_MATCH_COUNT}, 0) AS total_times
FROM {SESSIONS} r
"""

SESSION_BLOCK_TRACE = f"""
SELECT ratingid, provider_abbr, gamingday, slot_times, hybrid_times, table_times, total_times FROM ({_TRACED_SESSIONS})
"""

CARDED_TOTAL_BRIDGE = f"""
SELECT provider_abbr, gamingday,
  CASE WHEN ptnid = 0 THEN 'no_card' WHEN total_times = 0 THEN 'patron_not_named'
       WHEN parts > 0 THEN 'repeated_key' WHEN devtypid = 3 THEN 'poker_or_no_game'
       ELSE 'machine_not_placed' END AS reason,
  count(*) AS row_count, sum((total_times - parts) * coalesce(timeondevsec, 0))::BIGINT AS seconds_gap
FROM (SELECT *, slot_times + hybrid_times + table_times AS parts FROM ({_TRACED_SESSIONS}))
WHERE total_times <> parts GROUP BY ALL
"""

POOLED_VS_PROPERTY_GAPS = f"""
SELECT gamingday, measure, coalesce(p.value, 0) AS pooled_value, coalesce(s.value, 0) AS summed_value
FROM ({long_format_sql("gamingday")}) p
JOIN (SELECT gamingday, measure, sum(value) AS value FROM ({METRIC_BLOCK_EXPORT}) GROUP BY ALL) s
  USING (gamingday, measure)
WHERE measure <> 'hybridestdrop' AND abs(pooled_value - summed_value) >= 0.01
"""

_UNREPORTED_WIN = "sum(value) FILTER (measure IN ('prophybridwin', 'proptablegrosswin', 'proppokerwin'))"

UNREPORTED_PROPERTY_DAYS = f"""
SELECT provider_abbr, gamingday,
  if(provider_abbr IS NULL OR gamingday IS NULL, 'null_key', 'no_slot_rows') AS reason,
  list_sort(list(DISTINCT block)) AS blocks, {cast_money(f"coalesce({_UNREPORTED_WIN}, 0)")} AS lost_win
FROM ({METRIC_BLOCK_EXPORT}) ANTI JOIN ({SLOT_MACHINES}) USING (provider_abbr, gamingday)
GROUP BY provider_abbr, gamingday
"""

_ADDED_COLUMNS = "closer closer_adj credit credit_adj posteddrop tbl_audit_adj marker marker_adj".split()
_SUBTRACTED_COLUMNS = "opener opener_adj fill fill_adj tbljp tbljp_adj".split()
_MISSING_COLUMNS = ", ".join(
    f"if(count({column}) = 0, '{column}', NULL)"
    for column in _ADDED_COLUMNS + _SUBTRACTED_COLUMNS
)
_KNOWN_WIN = " ".join(
    f"{'+' if c in _ADDED_COLUMNS else '-'} sum(coalesce({c}, 0))"
    for c in _ADDED_COLUMNS + _SUBTRACTED_COLUMNS
)

MASKED_TABLE_WIN = f"""
SELECT provider_abbr, gamingday, if(gameid = '5023', 'poker', 'table_games') AS block,
  list_sort(list_distinct([{_MISSING_COLUMNS}])) AS missing_columns, count(*) AS shift_rows, {cast_money(_KNOWN_WIN)} AS known_win
FROM {SHIFTS} WHERE gameid IS NOT NULL GROUP BY 1, 2, 3 HAVING len(missing_columns) > 0
"""

SLOT_OVERSTATEMENT = f"""
WITH counted AS (
  SELECT * EXCLUDE (loadtime), {FEED_DAY} AS gamingday, ({_ZONE_MATCH_COUNT} AND NOT {IS_HYBRID_ZONE}) AS matches
  FROM device_days r WHERE playcnt >= 0
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY counted) AS copy FROM counted WHERE matches > 0)
SELECT provider_abbr, gamingday, {cast_money("sum(coininamt * matches)")} AS reported_ci,
  {cast_money("sum(coininamt)")} AS single_match_ci, {cast_money("sum(coininamt) FILTER (copy = 1)")} AS distinct_ci,
  (sum(matches) - count(*) FILTER (copy = 1))::BIGINT AS surplus_matches
FROM numbered GROUP BY ALL
"""

FREE_PLAY_EXCLUSIONS = f"""
SELECT provider_abbr, gstid,
  CASE WHEN {POINT_RATE} IS NULL THEN 'no_rate' WHEN eprused IS NULL THEN 'no_points'
       WHEN noncashableused IS NULL THEN 'no_credit' END AS reason,
  count(*) AS row_count, {cast_money("sum(eprused)")} AS points, {cast_money("sum(noncashableused)")} AS noncashable
FROM patron_days WHERE reason IS NOT NULL GROUP BY ALL
"""
