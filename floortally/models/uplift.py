"""Estimate the causal effect of free play on buy-in.

High-value patrons both receive more free play and play more, so a direct comparison would overstate
the effect. This uses cross-fitted partialling-out (Chernozhukov et al., 2018): predict both from
pre-treatment controls, then regress the later buy-in residuals on the free play residuals.
The estimate is causal only to the extent that the controls explain who used free play; for
mailings with a randomized holdout group, ``floortally.patrons.offers`` is more reliable.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit, to_date

from floortally.functions.formulas import (
    MONEY,
    free_play_shares,
    named_exprs,
    shares_as_money,
    sum_columns,
)
from floortally.functions.predicates import is_carded, is_carded_play
from floortally.models.features import (
    HORIZON_DAYS,
    RECENT_DAYS,
    filter_around_cutoff,
    aggregate_daily_buy_ins,
    build_feature_snapshot,
)
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize

# Controls predict both free play and later buy-in; the treatment effect may vary with the effect modifiers.
CONTROLS = (
    "1",
    "recent_trips",
    "trips_28d",
    "trips_14d",
    "ln(recent_trips)",
    "log1p(days_since_last)",
    "recent_buy_in",
    "buy_in_28d",
    "sqrt(buy_in_28d * trips_28d)",
    "is_new_member",
    "earlier_free_play",
)
EFFECT_MODIFIERS = (
    "1",
    "ln(recent_trips)",
    "log1p(recent_buy_in / recent_trips)",
    "is_new_member",
)
NUM_FOLDS = 5
NEW_MEMBER_DAYS = 365
CONFIDENCE_Z = 1.96


def estimate_free_play_uplift(
    patron_days: DataFrame,
    ratings: DataFrame,
    signups: DataFrame,
    cutoff: date,
    break_even: float = 5.0,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate how free play in the four weeks up to the cutoff affects buy-in in those weeks and the next four.

    The outcome includes the trip on which free play is redeemed. Controls use only the pre-treatment
    period, and the result has one row per card that was active in that period.

    ``uplift`` is the incremental buy-in per unit of free play for similar patrons, and ``extra_buy_in`` is
    the amount attributed to the card's own free play. ``advice`` is ``more`` or ``less`` when the entire 95%
    confidence interval lies above or below ``break_even``, and ``keep`` otherwise.
    The default ``break_even`` assumes a house hold of 20% of buy-in.
    """
    patrons = _with_residuals(
        materialize(
            _build_patron_features(patron_days, ratings, signups, cutoff, rules)
        )
    )

    regressors = [f"free_play_left * ({modifier})" for modifier in EFFECT_MODIFIERS]
    gram = _cross_products(patrons, [*regressors, "buy_in_left"], "weight").sum(axis=0)
    gram_inverse = _scaled_pseudo_inverse(gram[:-1, :-1])
    uplift_sql = _linear_combination_sql(gram_inverse @ gram[:-1, -1], EFFECT_MODIFIERS)

    # White's heteroskedasticity-robust covariance allows the error variance to differ between patrons.
    squared_residual_sql = (
        f"pow(weight * (buy_in_left - free_play_left * {uplift_sql}), 2)"
    )
    covariance = (
        gram_inverse
        @ _cross_products(patrons, regressors, squared_residual_sql).sum(axis=0)
        @ gram_inverse
    )
    variance_sql = " + ".join(
        f"({term}) * {_linear_combination_sql(covariance[i], EFFECT_MODIFIERS)}"
        for i, term in enumerate(EFFECT_MODIFIERS)
    )

    is_significant = f"standard_error > 0 AND abs(uplift - {break_even}) > {CONFIDENCE_Z} * standard_error"
    advice_sql = (
        f"IF({is_significant}, IF(uplift > {break_even}, 'more', 'less'), 'keep')"
    )
    estimates = named_exprs(
        uplift=uplift_sql, standard_error=f"sqrt(greatest({variance_sql}, 0))"
    )
    return patrons.select("ptnid", "free_play", "later_buy_in", *estimates).select(
        "*", *named_exprs(extra_buy_in="uplift * free_play", advice=advice_sql)
    )


def _build_patron_features(
    patron_days: DataFrame,
    ratings: DataFrame,
    signups: DataFrame,
    cutoff: date,
    rules: HouseRules,
) -> DataFrame:
    sessions = ratings.filter(is_carded_play(rules)).filter("totbuyin > 0")
    feature_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    redeemed_sql = shares_as_money(
        f"sum(shares) FILTER (WHERE gamingday {{}} DATE '{feature_cutoff}')", rules
    ).format
    redemptions = (
        filter_around_cutoff(
            patron_days.filter(is_carded(rules)),
            "patron_days",
            feature_cutoff,
            RECENT_DAYS,
            HORIZON_DAYS,
        )
        .withColumn("shares", free_play_shares(rules))
        .groupBy("ptnid")
        .agg(
            *named_exprs(
                redeemed=redeemed_sql(">"), redeemed_earlier=redeemed_sql("<=")
            )
        )
    )
    outcomes = (
        filter_around_cutoff(sessions, "ratings", feature_cutoff, 0, 2 * HORIZON_DAYS)
        .groupBy("ptnid")
        .agg(*sum_columns("totbuyin"))
    )
    tenures = signups.groupBy("ptnid").agg(
        datediff(lit(feature_cutoff), F.min(to_date("anndate"))).alias("tenure")
    )
    return (
        build_feature_snapshot(
            aggregate_daily_buy_ins(
                filter_around_cutoff(
                    sessions, "ratings", feature_cutoff, RECENT_DAYS, 0
                )
            ),
            feature_cutoff,
        )
        .drop("later_buy_in")
        .join(outcomes, "ptnid", "left")
        .join(redemptions, "ptnid", "left")
        .join(tenures, "ptnid", "left")
        .select(
            "*",
            *named_exprs(
                free_play="greatest(redeemed, 0)",
                earlier_free_play="greatest(redeemed_earlier, 0)",
                later_buy_in=f"CAST(coalesce(totbuyin, 0) AS {MONEY})",
                is_new_member=f"IF(tenure BETWEEN 0 AND {NEW_MEMBER_DAYS}, 1, 0)",
                fold=f"pmod(xxhash64(ptnid), {NUM_FOLDS})",
                # Variance grows with buy-in; without weights, a house card would dominate the fit.
                weight="pow(500 + recent_buy_in, -1.5)",
            ),
        )
    )


def _with_residuals(patrons: DataFrame) -> DataFrame:
    """Add out-of-fold residuals from regressing free play and later buy-in on the controls."""
    targets = {"free_play_left": "free_play", "buy_in_left": "later_buy_in"}
    fold_grams = _cross_products(patrons, [*CONTROLS, *targets.values()], "weight")
    num_controls = len(CONTROLS)
    fold_coefficients = [
        _scaled_pseudo_inverse(train_gram[:num_controls, :num_controls])
        @ train_gram[:num_controls, num_controls:]
        for train_gram in fold_grams.sum(axis=0) - fold_grams
    ]
    residuals = {}
    for index, (name, target) in enumerate(targets.items()):
        when_clauses = " ".join(
            f"WHEN {fold} THEN {_linear_combination_sql(coefficients[:, index], CONTROLS)}"
            for fold, coefficients in enumerate(fold_coefficients)
        )
        residuals[name] = f"{target} - CASE fold {when_clauses} END"
    return patrons.select("*", *named_exprs(**residuals))


def _cross_products(
    patrons: DataFrame, terms: Sequence[str], weight_sql: str
) -> np.ndarray:
    """Compute each fold's weighted Gram matrix of the terms, the sufficient statistics for least squares."""
    row_indices, col_indices = np.triu_indices(len(terms))
    terms_df = patrons.selectExpr(
        "fold",
        f"{weight_sql} AS w",
        *(f"double({term}) AS t{i}" for i, term in enumerate(terms)),
    )
    sums_sql = ", ".join(
        f"sum(w * t{row} * t{column})"
        for row, column in zip(row_indices, col_indices, strict=True)
    )
    fold_grams = np.zeros((NUM_FOLDS, len(terms), len(terms)))
    for fold, upper_triangle in (
        terms_df.groupBy("fold").agg(expr(f"array({sums_sql})")).collect()
    ):
        fold_grams[fold, row_indices, col_indices] = fold_grams[
            fold, col_indices, row_indices
        ] = upper_triangle
    return fold_grams


def _scaled_pseudo_inverse(gram: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse using unit-diagonal scaling, tolerating constant and collinear terms."""
    norms = np.sqrt(np.abs(np.diag(gram)))
    norms[norms == 0] = 1
    scale = np.outer(norms, norms)
    return np.linalg.pinv(gram / scale, rcond=1e-10, hermitian=True) / scale


def _linear_combination_sql(coefficients: np.ndarray, terms: Sequence[str]) -> str:
    return f"({' + '.join(f'{c:.17e}D * ({term})' for c, term in zip(coefficients, terms, strict=True))})"
