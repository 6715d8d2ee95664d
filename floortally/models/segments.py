"""Marketing segmentation by trip frequency, buy-in and game type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, expr, lit

from floortally.functions.dates import DAY_OF_MONTH_BITMASK, month_start
from floortally.functions.formulas import named_exprs, ratio
from floortally.functions.predicates import is_at_table
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize

CLUSTERING_FEATURES = ("ln(trips)", "ln(buy_in_per_trip)", "table_share")


def patron_segments(
    ratings: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each card's trips, buy-in per trip, share of table sessions and k-means ``segment``.

    Segments are numbered from 0 in ascending order of their members' typical total buy-in.
    """
    profiles = materialize(
        dated_carded_play(ratings.filter("totbuyin > 0"), rules)
        .groupBy("ptnid", month_start())
        .agg(
            count_if(is_at_table(rules)).alias("at_tables"),
            *named_exprs(
                sessions="count(*)",
                days=f"bit_count({DAY_OF_MONTH_BITMASK})",
                buy_in="sum(totbuyin)",
            ),
        )
        .groupBy("ptnid")
        .agg(
            *named_exprs(
                trips="sum(days)",
                buy_in_per_trip=ratio("sum(buy_in)", "sum(days)"),
                table_share=ratio("sum(at_tables)", "sum(sessions)"),
            )
        )
    )
    stats_exprs = (
        f"struct(avg({feature}), IF(min({feature}) < max({feature}), stddev_pop({feature}), NULL))"
        for feature in CLUSTERING_FEATURES
    )
    means, stddevs = zip(*profiles.selectExpr(*stats_exprs).first(), strict=True)
    if not any(stddevs):
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            CLUSTERING_FEATURES, means, stddevs, strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)

    log_buy_in = [
        centroid[0] * (stddevs[0] or 0) + centroid[1] * (stddevs[1] or 0)
        for centroid in model.clusterCenters()
    ]
    clusters_by_buy_in = sorted(range(len(log_buy_in)), key=log_buy_in.__getitem__)
    segment = array_position(lit(clusters_by_buy_in), col("prediction")).cast("int") - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
