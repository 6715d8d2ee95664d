"""DuckDB SQL equivalents of the metric blocks."""

from floortally.functions.sql import (
    IS_CARDED_PLAY,
    FREE_PLAY_VALUE,
    IS_HYBRID_ZONE,
    ZONE_JOINS,
    MACHINE_WIN,
    METERS,
    IS_IDENTIFIED,
    IS_PLAY,
    POINTS_VALUE,
    REDEMPTIONS,
    SESSION_WIN,
    SESSIONS,
    SHIFTS,
    SIGNUPS,
    TABLE_DROP,
    TABLE_WIN,
    cast_money,
)

_TRIPS = "count(DISTINCT ptnid)"
_SECONDS = "sum(timeondevsec)::BIGINT"
_CASH = cast_money("sum(cashbuyin)")
_UNITS = "count(assetnum)"
_CASH_DROP = cast_money("sum(estcashdrop)")
_NAMED_SESSIONS = f"{SESSIONS} JOIN patrons USING (ptnid) WHERE {IS_IDENTIFIED}"
_MACHINE_SESSIONS = f"{SESSIONS} {ZONE_JOINS} WHERE {IS_CARDED_PLAY} AND devtypid <> 3"

BLOCK_SOURCES = {
    "slot_machines": f"{METERS} {ZONE_JOINS} WHERE playcnt >= 0 AND NOT {IS_HYBRID_ZONE}",
    "hybrid_machines": f"{METERS} {ZONE_JOINS} WHERE playcnt > 0 AND {IS_HYBRID_ZONE}",
    "carded_slots": f"{_MACHINE_SESSIONS} AND NOT {IS_HYBRID_ZONE}",
    "carded_hybrids": f"{_MACHINE_SESSIONS} AND {IS_HYBRID_ZONE}",
    "carded_tables": f"{_NAMED_SESSIONS} AND {IS_PLAY} AND devtypid = 3 AND gameid <> '5023'",
    "carded_total": f"{_NAMED_SESSIONS} AND {IS_CARDED_PLAY}",
    "free_play": f"{REDEMPTIONS} WHERE true",
    "new_signups": f"{SIGNUPS} WHERE {IS_IDENTIFIED}",
    "table_games": f"{SHIFTS} WHERE gameid <> '5023'",
    "poker": f"{SHIFTS} WHERE gameid = '5023'",
}

AGGREGATES = {
    "slot_machines": {
        "slotunits": _UNITS,
        "propslotci": cast_money("sum(coininamt)"),
        "propslotgrosswin": MACHINE_WIN,
        "propslotestcashdrop": _CASH_DROP,
    },
    "hybrid_machines": {
        "hybridunits": _UNITS,
        "prophybridwin": MACHINE_WIN,
        "prophybridestcashdrop": _CASH_DROP,
        "hybridestdrop": _CASH_DROP,
    },
    "carded_slots": {
        "cardedslottrips": _TRIPS,
        "cardedslotsec": _SECONDS,
        "cardedslotci": _CASH,
        "cardedslotgrosswin": SESSION_WIN,
    },
    "carded_hybrids": {
        "cardedhybridtrips": _TRIPS,
        "cardedhybridsec": _SECONDS,
        "cardedhybridcashdrop": _CASH,
        "cardedhybridwin": SESSION_WIN,
    },
    "carded_tables": {
        "cardedtabletrips": _TRIPS,
        "cardedtablesec": _SECONDS,
        "cardedtabledrop": _CASH,
        "cardedtablegrosswin": SESSION_WIN,
    },
    "carded_total": {
        "cardedtotaltrips": _TRIPS,
        "cardedtotalsec": _SECONDS,
        "cardedtotalgrosswin": SESSION_WIN,
    },
    "free_play": {"allfspused": FREE_PLAY_VALUE, "eprused": POINTS_VALUE},
    "new_signups": {"newsignups": "count(ptnid)"},
    "table_games": {
        "proptabledrop": TABLE_DROP,
        "proptablegrosswin": TABLE_WIN,
        "tablempl": cast_money(
            "sum(posteddrop_other::DECIMAL(28, 2) + posteddrop_other_adj)"
        ),
    },
    "poker": {"proppokerwin": TABLE_WIN},
}

ATTACHED_BLOCK_NAMES = [name for name in AGGREGATES if name != "slot_machines"]


def block(
    name: str, keys: str = "provider_abbr, gamingday", where: str = "true"
) -> str:
    """Build the query for one block's measures, grouped by ``keys``."""
    measures = ", ".join(
        f"{sql} AS {measure}" for measure, sql in AGGREGATES[name].items()
    )
    return f"SELECT {keys}, {measures} FROM {BLOCK_SOURCES[name]} AND ({where}) GROUP BY {keys}"


def long_format_sql(keys: str) -> str:
    """Build a query that unpivots the attached blocks to one row per key and measure."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS block, {keys}, unnest({list(AGGREGATES[name])}) AS measure,
              unnest([{", ".join(f"{measure}::DECIMAL(38, 6)" for measure in AGGREGATES[name])}]) AS value
            FROM ({block(name, keys)})"""
        for name in ATTACHED_BLOCK_NAMES
    )


SLOT_MACHINES = block("slot_machines")
HYBRID_MACHINES = block("hybrid_machines")
CARDED_SLOTS = block("carded_slots")
CARDED_HYBRIDS = block("carded_hybrids")
CARDED_TABLES = block("carded_tables")
CARDED_TOTAL = block("carded_total")
POOLED_CARDED_TOTAL = block("carded_total", "gamingday")
FREE_PLAY = block("free_play")
NEW_SIGNUPS = block("new_signups")
TABLE_GAMES = block("table_games")
POKER = block("poker")
METRIC_BLOCK_EXPORT = long_format_sql("provider_abbr, gamingday")
