"""Win, drop and free-play formulas.

Arithmetic over many columns is built as SQL strings, so each output column takes a single call to Spark.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from math import lcm

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

from floortally.rules import HouseRules

COUNT = "bigint"
MONEY = "decimal(38,2)"
HIGH_PRECISION_MONEY = "decimal(38,6)"

_MAX_SHARES_PER_UNIT = 10**12


@dataclass(frozen=True)
class Formula:
    """A measure defined by columns to add and columns to subtract.

    When aggregating, each column is summed separately before the sums are combined. A row with a null amount
    therefore still contributes its other amounts, while a column that is null for a whole group makes the result null.
    """

    added: tuple[str, ...]
    subtracted: tuple[str, ...] = ()
    dtype: str = MONEY

    @property
    def columns(self) -> tuple[str, ...]:
        return self.added + self.subtracted

    @property
    def of_row(self) -> str:
        """The formula as a row-level SQL expression."""
        return f"CAST({self.over('{}')} AS {self.dtype})"

    @property
    def of_sums(self) -> str:
        """The formula as an aggregate SQL expression."""
        return f"CAST({self.over('sum({})')} AS {self.dtype})"

    def over(self, template: str) -> str:
        """Return SQL for the formula, substituting each column for the ``{}`` in ``template``."""
        gross = " + ".join(map(template.format, self.added))
        return f"({' - '.join([gross, *map(template.format, self.subtracted)])})"


# House win: buy-in minus cash-out for sessions, and wagers minus payouts and jackpots for machines.
SESSION_WIN = Formula(("totbuyin",), ("totwalkwith",))
MACHINE_WIN = Formula(("coininamt",), ("coinoutamt", "metjp"))

# Table drop is counted cash plus issued credit. Table win adds the change in chip inventory,
# net of transfers to and from the cage, and subtracts jackpots. Every amount has an adjustment column.
TABLE_DROP = Formula(("posteddrop", "tbl_audit_adj", "marker", "marker_adj"))
TABLE_WIN = Formula(
    ("closer", "closer_adj", "credit", "credit_adj", *TABLE_DROP.added),
    ("opener", "opener_adj", "fill", "fill_adj", "tbljp", "tbljp_adj"),
)


def total(column: str, dtype: str = MONEY) -> Formula:
    """Return a formula that sums a single column."""
    return Formula((column,), dtype=dtype)


def money_sum(amount: str) -> str:
    """Return SQL that sums an amount and casts it to the standard output money type."""
    return total(amount).of_sums


def ratio(dividend: str, divisor: str) -> str:
    """Return SQL for an unrounded ratio, which is null if either operand is null or the divisor is zero."""
    return f"try_divide(CAST({dividend} AS double), CAST({divisor} AS double))"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` arguments."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return named_exprs(**{column: f"sum({column})" for column in columns})


def lookup_by_site(values_by_site: Mapping[str, int]) -> Column:
    """Look up the value for a redemption's site, yielding null for unmapped sites."""
    site_map = create_map(*map(lit, chain.from_iterable(values_by_site.items()))).cast(
        "map<string,bigint>"
    )
    return try_element_at(site_map, col("gstid"))


def shares_per_unit(rules: HouseRules) -> int:
    """Return the scale factor (shares per currency unit) that makes a point a whole number of shares at every site.

    Free play is summed in shares and divided once at the end, which keeps totals exact. If the least
    common multiple of the rates exceeds the cap, a redemption is still valued to 14 decimal places.
    """
    return min(lcm(*rules.point_rates.values()), _MAX_SHARES_PER_UNIT)


def point_shares(rules: HouseRules) -> Column:
    """Convert redeemed points to shares, yielding null for sites without a point rate."""
    return (
        col("eprused") * shares_per_unit(rules) / lookup_by_site(rules.point_rates)
    ).cast("decimal(32,2)")


def free_play_shares(rules: HouseRules) -> Column:
    """Return the combined value of redeemed points and credit in shares, or null if either is null."""
    return point_shares(rules) + col("noncashableused") * shares_per_unit(rules)


def shares_as_money(shares: str, rules: HouseRules) -> str:
    """Return SQL that converts shares to currency, rounding half away from zero to six decimal places."""
    return f"CAST(CAST({shares} AS {MONEY}) / {shares_per_unit(rules)} AS {HIGH_PRECISION_MONEY})"
