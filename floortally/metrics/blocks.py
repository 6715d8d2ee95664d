"""Metric block definitions: the source feed, row filter and measures of each block."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from floortally.functions import predicates
from floortally.functions.formulas import (
    COUNT,
    HIGH_PRECISION_MONEY,
    MACHINE_WIN,
    MONEY,
    SESSION_WIN,
    TABLE_DROP,
    TABLE_WIN,
    Formula,
    shares_as_money,
    total,
)
from floortally.rules import HouseRules

PROPERTY_DAY_KEYS = ("provider_abbr", "gamingday")


@dataclass(frozen=True)
class MetricBlock:
    """A group of daily measures computed over the filtered rows of one feed.

    With ``zone_class``, each row is weighted by its machine's number of device-zone matches in that
    class. With ``named_only``, it is weighted by the number of matching identified patron records.
    Unmatched rows are therefore dropped, and duplicate dimension rows multiply every measure except trips.
    """

    name: str
    feed: str
    condition: Callable[[HouseRules], Column]
    measures: Mapping[str, Formula]
    zone_class: str | None = None
    named_only: bool = False

    @property
    def tables(self) -> tuple[str, ...]:
        """The source tables that the block reads."""
        if self.zone_class:
            return self.feed, "devices", "zones"
        return (self.feed, "patrons") if self.named_only else (self.feed,)

    @property
    def zone_weight(self) -> str:
        """The SQL expression for the weight of a row that passes the filter, before patron weighting."""
        return f"{self.zone_class}_matches" if self.zone_class else "1L"

    def measure_sql(self, rules: HouseRules) -> dict[str, str]:
        """Return the SQL expression that computes each measure from a row of summed amounts."""
        return {
            name: (
                shares_as_money(formula.of_row, rules)
                if formula.dtype == HIGH_PRECISION_MONEY
                else formula.of_row
            )
            for name, formula in self.measures.items()
        }


TRIPS = total("trips", COUNT)
SECONDS = total("timeondevsec", COUNT)
CASH_BUY_IN = total("cashbuyin")
UNITS = total("units", COUNT)
CASH_DROP = total("estcashdrop")

BLOCKS: Mapping[str, MetricBlock] = {
    block.name: block
    for block in (
        MetricBlock(
            "slot_machines",
            "device_days",
            lambda rules: predicates.is_in_service(),
            {
                "slotunits": UNITS,
                "propslotci": total("coininamt"),
                "propslotgrosswin": MACHINE_WIN,
                "propslotestcashdrop": CASH_DROP,
            },
            zone_class="slot",
        ),
        MetricBlock(
            "carded_slots",
            "ratings",
            predicates.is_carded_machine_play,
            {
                "cardedslottrips": TRIPS,
                "cardedslotsec": SECONDS,
                "cardedslotci": CASH_BUY_IN,
                "cardedslotgrosswin": SESSION_WIN,
            },
            zone_class="slot",
        ),
        MetricBlock(
            "free_play",
            "patron_days",
            lambda rules: lit(True),
            {
                "allfspused": total("free_play_shares", HIGH_PRECISION_MONEY),
                "eprused": total("point_shares", HIGH_PRECISION_MONEY),
            },
        ),
        MetricBlock(
            "table_games",
            "table_shifts",
            lambda rules: ~predicates.is_poker(rules),
            {
                "proptabledrop": TABLE_DROP,
                "proptablegrosswin": TABLE_WIN,
                "tablempl": total("other_drop"),
            },
        ),
        MetricBlock(
            "carded_tables",
            "ratings",
            lambda rules: predicates.is_table_play(rules) & ~predicates.is_poker(rules),
            {
                "cardedtabletrips": TRIPS,
                "cardedtablesec": SECONDS,
                "cardedtabledrop": CASH_BUY_IN,
                "cardedtablegrosswin": SESSION_WIN,
            },
            named_only=True,
        ),
        MetricBlock(
            "hybrid_machines",
            "device_days",
            lambda rules: predicates.is_played(),
            {
                "hybridunits": UNITS,
                "prophybridwin": MACHINE_WIN,
                "prophybridestcashdrop": CASH_DROP,
                "hybridestdrop": CASH_DROP,
            },
            zone_class="hybrid",
        ),
        MetricBlock(
            "carded_hybrids",
            "ratings",
            predicates.is_carded_machine_play,
            {
                "cardedhybridtrips": TRIPS,
                "cardedhybridsec": SECONDS,
                "cardedhybridcashdrop": CASH_BUY_IN,
                "cardedhybridwin": SESSION_WIN,
            },
            zone_class="hybrid",
        ),
        MetricBlock(
            "carded_total",
            "ratings",
            predicates.is_carded_play,
            {
                "cardedtotaltrips": TRIPS,
                "cardedtotalsec": SECONDS,
                "cardedtotalgrosswin": SESSION_WIN,
            },
            named_only=True,
        ),
        MetricBlock(
            "poker", "table_shifts", predicates.is_poker, {"proppokerwin": TABLE_WIN}
        ),
        MetricBlock(
            "new_signups",
            "signups",
            predicates.is_named,
            {"newsignups": total("members", COUNT)},
        ),
    )
}

# The base block determines which report rows exist; the other nine are attached to those rows.
BASE_BLOCK = "slot_machines"
ATTACHED_BLOCKS = tuple(name for name in BLOCKS if name != BASE_BLOCK)


def block_named(name: str) -> MetricBlock:
    """Look up a block by name, raising a ``ValueError`` that lists the valid names if it is unknown."""
    if name not in BLOCKS:
        raise ValueError(
            f"unknown metric block {name!r}; choose one of {', '.join(sorted(BLOCKS))}"
        )
    return BLOCKS[name]


def group_blocks_by_feed(block_names: Iterable[str]) -> dict[str, list[MetricBlock]]:
    """Group the named blocks by source feed."""
    blocks_by_feed: dict[str, list[MetricBlock]] = {}
    for block in map(block_named, block_names):
        blocks_by_feed.setdefault(block.feed, []).append(block)
    return blocks_by_feed


def get_additive_amounts(blocks: Iterable[MetricBlock]) -> dict[str, str]:
    """Map each additive input column of the blocks to the data type of its sum. Trips are not additive."""
    formulas = [
        formula
        for block in blocks
        for formula in block.measures.values()
        if formula != TRIPS
    ]
    return {
        column: COUNT if formula.dtype == COUNT else MONEY
        for formula in formulas
        for column in formula.columns
    }
