"""Predict churn risk and buy-in over the next four weeks for each recently active patron.

Both models train on a snapshot taken four weeks before the cutoff, so all labels are known by
the cutoff. Data after the cutoff is used only for evaluation.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded_play
from floortally.models.backtest import BacktestResult
from floortally.models.features import (
    HORIZON_DAYS,
    RECENT_DAYS,
    filter_around_cutoff,
    aggregate_daily_buy_ins,
    build_feature_snapshot,
)
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.session import run_concurrently
from floortally.storage.workspace import materialize

# Visit frequency, recency, and recency relative to the patron's usual visit interval.
VISIT_FEATURES = (
    "ln(recent_trips)",
    "log1p(trips_28d)",
    "log1p(trips_14d)",
    "log1p(days_since_last)",
    "log1p(days_since_first)",
    "log1p(days_since_last * recent_trips / (days_since_first - days_since_last + 7))",
)
SPEND_FEATURES = (
    "log1p(recent_buy_in)",
    "log1p(buy_in_28d)",
    "ln(recent_trips) * log1p(recent_buy_in)",
)
REGULARIZATION = 0.01


def lapse_risk(
    ratings: DataFrame, cutoff: date, rules: HouseRules = DEFAULT_RULES
) -> BacktestResult:
    """Predict each patron's probability of no trips in the four weeks after the cutoff, using logistic regression."""
    train_df, scoring_df = _build_train_and_scoring_snapshots(
        ratings.filter(is_carded_play(rules)), cutoff, VISIT_FEATURES, "later_trips = 0"
    )
    num_examples, num_lapsed = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_lapsed < num_examples:
        model = LogisticRegression(regParam=REGULARIZATION).fit(train_df)
        scored_df = model.transform(scoring_df).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    else:
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        scored_df = scoring_df.withColumn(
            "risk", lit((num_lapsed + 1) / (num_examples + 2))
        )

    metric_exprs = named_exprs(
        patrons="count(*)",
        squared_error="avg(pow(risk - label, 2))",
        constant_error="var_pop(label)",
    )
    metrics = scored_df.select(*metric_exprs).first().asDict()
    for name, score_sql in {
        "roc_area": "risk",
        "fewest_trips_roc_area": "-CAST(recent_trips AS double)",
    }.items():
        eval_df = scored_df.selectExpr(f"{score_sql} AS rawPrediction", "label")
        metrics[name] = (
            BinaryClassificationEvaluator().evaluate(eval_df)
            if metrics["constant_error"]
            else None
        )
    return BacktestResult(
        cutoff,
        scored_df.selectExpr("ptnid", "recent_trips", "label = 1 AS lapsed", "risk"),
        metrics,
    )


def future_worth(
    ratings: DataFrame, cutoff: date, rules: HouseRules = DEFAULT_RULES
) -> BacktestResult:
    """Predict each patron's buy-in for the four weeks after the cutoff, using ridge regression on a log scale.

    The log transform keeps high rollers from dominating the fit, and yields a typical amount rather than the mean.
    """
    sessions = ratings.filter(is_carded_play(rules)).filter("totbuyin > 0")
    train_df, scoring_df = _build_train_and_scoring_snapshots(
        sessions, cutoff, VISIT_FEATURES + SPEND_FEATURES, "log1p(later_buy_in)"
    )
    baseline_sql = f"log1p(recent_buy_in * {HORIZON_DAYS / RECENT_DAYS}D)"
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        scored_df = (
            LinearRegression(regParam=REGULARIZATION, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
    else:
        # The training set is empty or its labels are constant, so fall back to the run-rate baseline.
        scored_df = scoring_df.withColumn("prediction", expr(baseline_sql))
    scored_df = scored_df.withColumn(
        "predicted_buy_in", expr("expm1(least(greatest(prediction, 0), 100))")
    )

    metric_exprs = named_exprs(
        patrons="count(*)",
        squared_log_error="avg(pow(log1p(predicted_buy_in) - label, 2))",
        same_pace_error=f"avg(pow({baseline_sql} - label, 2))",
        constant_error="var_pop(label)",
    )
    predictions = scored_df.selectExpr(
        "ptnid", "recent_buy_in", "later_buy_in AS actual_buy_in", "predicted_buy_in"
    )
    return BacktestResult(
        cutoff, predictions, scored_df.select(*metric_exprs).first().asDict()
    )


def _build_train_and_scoring_snapshots(
    sessions: DataFrame, cutoff: date, feature_exprs: Sequence[str], label_sql: str
) -> list[DataFrame]:
    """Build the training and scoring snapshots, each with ``features`` and ``label`` columns."""
    trips = materialize(
        aggregate_daily_buy_ins(
            filter_around_cutoff(
                sessions, "ratings", cutoff, RECENT_DAYS + HORIZON_DAYS, HORIZON_DAYS
            )
        )
    )
    columns = {
        "features": array_to_vector(expr(f"array({', '.join(feature_exprs)})")),
        "label": expr(f"CAST({label_sql} AS double)"),
    }
    snapshot_dates = (cutoff - timedelta(days=HORIZON_DAYS), cutoff)
    return run_concurrently(
        sessions.sparkSession,
        lambda day: materialize(
            build_feature_snapshot(trips, day).withColumns(columns)
        ),
        snapshot_dates,
    )
