"""Identity resolution for merged loyalty accounts."""

from pyspark.sql import DataFrame

from floortally.functions.formulas import named_exprs
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.metrics.dimensions import filter_identified_patrons
from floortally.operators.graphs import resolve_roots
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules


def resolve_surviving_accounts(patrons: DataFrame) -> DataFrame:
    """Resolve each account to the ``survivor`` at the end of its merge chain, with the number of ``hops``.

    An account with several merge targets uses the smallest id. Both results are null if the chain has a cycle.
    """
    merges = (
        patrons.filter("mergedto <> ptnid")
        .groupBy(*named_exprs(node="ptnid"))
        .agg(*named_exprs(target="min(mergedto)"))
    )
    roots = resolve_roots(merges).selectExpr(
        "node AS ptnid", "root", "hops", "true AS was_merged"
    )
    return (
        patrons.select("ptnid")
        .distinct()
        .join(roots, "ptnid", "left")
        .selectExpr(
            "ptnid",
            "IF(was_merged, root, ptnid) AS survivor",
            "IF(was_merged, hops, 0L) AS hops",
        )
    )


def trips_by_person(
    ratings: DataFrame, patrons: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Count trips per property and day, both by account (as in the report) and deduplicated by surviving account.

    ``retired_trips`` counts trips on cards merged into another account. An account in a merge cycle keeps its own id.
    """
    trips = (
        dated_carded_play(ratings, rules).select(*PROPERTY_DAY_KEYS, "ptnid").distinct()
    )
    return (
        trips.join(
            filter_identified_patrons(
                resolve_surviving_accounts(patrons), patrons, rules
            ),
            "ptnid",
        )
        .groupBy(*PROPERTY_DAY_KEYS)
        .agg(
            *named_exprs(
                account_trips="count(*)",
                person_trips="count(DISTINCT coalesce(survivor, ptnid))",
                retired_trips="count_if(hops > 0)",
            )
        )
    )
