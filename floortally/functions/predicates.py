"""Business predicates on feed columns.

Predicates follow SQL null semantics, so a row with a null code matches neither a predicate nor its
negation. For example, a null ``gameid`` counts as neither poker nor another table game.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from floortally.rules import HouseRules


def is_finished(rules: HouseRules) -> Column:
    """Match session messages with the finished status."""
    return col("status") == rules.finished_status


def is_carded(rules: HouseRules) -> Column:
    """Match rows linked to a loyalty card."""
    return col("ptnid") != rules.no_card_id


def is_at_machine(rules: HouseRules) -> Column:
    """Match sessions played on a slot or hybrid machine."""
    return col("devtypid").isin(*rules.machine_types)


def is_at_table(rules: HouseRules) -> Column:
    """Match sessions played at a gaming table."""
    return col("devtypid").isin(*rules.table_types)


def is_play(rules: HouseRules) -> Column:
    """Match finished sessions on any machine or table, carded or not."""
    return is_finished(rules) & col("devtypid").isin(
        *rules.machine_types, *rules.table_types
    )


def is_carded_play(rules: HouseRules) -> Column:
    """Match finished, carded sessions on any machine or table."""
    return is_play(rules) & is_carded(rules)


def is_carded_machine_play(rules: HouseRules) -> Column:
    """Match finished, carded sessions on a machine."""
    return is_finished(rules) & is_at_machine(rules) & is_carded(rules)


def is_table_play(rules: HouseRules) -> Column:
    """Match finished sessions at a table, carded or not."""
    return is_finished(rules) & is_at_table(rules)


def is_timed(rules: HouseRules) -> Column:
    """Match sessions with a start time and a valid duration, as required for time-based analysis."""
    return col("starttime").isNotNull() & col("timeondevsec").between(
        1, rules.longest_session_seconds
    )


def is_poker(rules: HouseRules) -> Column:
    """Match poker sessions or shifts."""
    return col("gameid") == rules.poker_game


def is_hybrid_zone(rules: HouseRules) -> Column:
    """Match hybrid machine zones."""
    return col("zonename").isin(*rules.hybrid_zones)


def is_slot_zone(rules: HouseRules) -> Column:
    """Match non-hybrid zones with a non-null name."""
    return col("zonename").isNotNull() & ~is_hybrid_zone(rules)


def is_named(rules: HouseRules) -> Column:
    """Match identified patrons, whose last name is non-null and has no placeholder prefix."""
    last_name = col("lastname")
    return reduce(
        and_,
        (~last_name.startswith(prefix) for prefix in rules.placeholder_prefixes),
        last_name.isNotNull(),
    )


def is_in_service() -> Column:
    """Match machines in service that day, whether played or idle. A negative count indicates a meter reset."""
    return col("playcnt") >= 0


def is_played() -> Column:
    """Match machines that were played that day."""
    return col("playcnt") > 0
