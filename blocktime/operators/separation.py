"""Exact classification metrics for flight delay scores, computed without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from blocktime.functions.frames import create_local_df
from blocktime.functions.windows import cumulative_frame
from blocktime.operators.features import FEATURES, LABEL


def compute_classification_metrics(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute counts, ROC AUC, correlation and Brier score for each value of ``group_col``.

    ``scored`` must have a non-null ``score`` and the delay label. AUC is the fraction of positive
    (delayed) and negative pairs in which the positive scores higher (``wins``), with ties counting
    half. Pairs are never materialized. Rows are pre-aggregated by score so that a frequent score does
    not become a hot key. The distinct scores are then range-partitioned; wins are counted with a
    running sum within each partition, and from partition totals across partitions.
    """
    positives = col("late")
    negatives = col("other")
    score = col("score")
    counts = scored.groupBy(group_col, "score").agg(
        count_if(LABEL).alias("late"), count_if(~col(LABEL)).alias("other")
    )

    range_window = cumulative_frame(
        Window.partitionBy(group_col, "range").orderBy("score")
    )
    sum_exprs = {
        "late": positives,
        "other": negatives,
        "wins": positives * col("beaten"),
        "distinct_scores": lit(1),
        "late_sum": positives * score,
        "score_sum": (positives + negatives) * score,
        "square_sum": (positives + negatives) * score * score,
    }
    range_totals = (
        counts.repartitionByRange(group_col, "score")
        .withColumn("range", spark_partition_id())
        .withColumn("beaten", F.sum(negatives).over(range_window) - negatives / 2)
        .groupBy(group_col, "range")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    )

    lower_range_negatives = (
        F.sum(negatives).over(Window.partitionBy(group_col).orderBy("range"))
        - negatives
    )
    group_totals = (
        range_totals.withColumn(
            "wins", col("wins") + positives.cast("double") * lower_range_negatives
        )
        .groupBy(group_col)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
    )

    total = positives + negatives
    positive_sum = col("late_sum")
    score_sum = col("score_sum")
    square_sum = col("square_sum")
    co_moment = positive_sum - score_sum * positives / total
    moment_product = (
        (square_sum - score_sum * score_sum / total) * positives * negatives / total
    )
    return group_totals.select(
        group_col,
        total.alias("flights"),
        positives.alias("delayed_flights"),
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
        when(
            col("distinct_scores") > 1, try_divide(co_moment, sqrt(moment_product))
        ).alias("correlation"),
        ((positives - 2 * positive_sum + square_sum) / total).alias("brier"),
    )


def compute_feature_strength(enriched: DataFrame) -> DataFrame:
    """Return one row per feature with its univariate predictive power for delays, ignoring null values."""
    numeric_df = enriched.select(
        LABEL, *(col(name).cast("double") for name in FEATURES)
    )
    scored = numeric_df.unpivot(LABEL, list(FEATURES), "feature", "score").where(
        "score IS NOT NULL"
    )
    all_features = create_local_df(
        enriched.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    metrics = all_features.join(
        compute_classification_metrics(scored, "feature").drop("brier"),
        "feature",
        "left",
    )
    return metrics.fillna(0, ["flights", "delayed_flights"])
