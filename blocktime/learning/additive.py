"""An additive generalized linear model with one effect per feature.

Logistic regression scans its training data once per iteration, so similar flights are first aggregated
into *cells* that hold a row count and mean inputs, and MLlib iterates over those weighted cells. The
number of cells is bounded by the terms defined below, regardless of the number of flights.

The fitted model is a small table that compiles to a native column expression: scoring needs no shuffle
or UDF, and every score decomposes exactly into per-feature effects.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, from_json, get, lit, pmod

from blocktime.functions.frames import create_local_df
from blocktime.storage.scratch import checkpoint

# A binomial model predicts the log-odds of a binary target; a gaussian model predicts the mean of a numeric one.
BINOMIAL, GAUSSIAN = "binomial", "gaussian"

_NUM_BUCKETS = 2_048
# Target encoding smoothing: shrink each bucket toward the global mean as if it had this many extra flights at that mean.
_PRIOR_FLIGHTS = 100
# Total L2 penalty. It is divided by the row count, so it stabilizes small fits and barely affects large ones.
_REG_PARAM = 0.1
# Stop once no weight changes by more than this. Convergence is quadratic, so a loose tolerance is enough.
_TOLERANCE = 0.01

_MODEL_SCHEMA = "feature string, kind string, points array<double>, weights array<double>, intercept double"


@dataclass(frozen=True)
class Curve:
    """A piecewise linear term with knots at ``points``, constant outside their range. Nulls are treated as 0."""

    feature: str
    points: tuple[float, ...]

    def inputs(self) -> list[Column]:
        """Return one column per interval between knots: the value scaled to that interval and clipped to [0, 1]."""
        value = f"coalesce(double({self.feature}), 0)"
        scaled_exprs = (
            f"({value} - {low}) * {1 / (high - low)}d"
            for low, high in pairwise(self.points)
        )
        return [expr(f"least(greatest({scaled}, 0), 1)") for scaled in scaled_exprs]


@dataclass(frozen=True)
class Category:
    """A target-encoded categorical feature. ``points`` holds each bucket's deviation from the global label mean.

    Categories are hashed into buckets, so no vocabulary is needed and unseen values need no special handling.
    """

    feature: str
    points: tuple[float, ...]

    def inputs(self) -> list[Column]:
        """Return the target encoding of the category's bucket, centered on 0.5."""
        encodings = from_json(lit(json.dumps(self.points)), "array<double>")
        return [get(encodings, _hash_bucket(self.feature, len(self.points))) + 0.5]


Term = Curve | Category

# Calendar, schedule, categorical and look-back features. A flight's own outcome is excluded to avoid leakage.
NUMERIC_TERMS = (
    Curve("prev_flight_arr_delay", (10, 40, 70, 120)),
    Curve("origin_hourly_avg_delay_30d", (-5, 20)),
    Curve("origin_hourly_flight_count", (1, 20)),
    Curve("carrier_90d_avg_delay", (-10, 15)),
    Curve("route_90d_avg_delay", (-15, 15)),
    Curve("is_weekend", (0, 1)),
    Curve("is_holiday_season", (0, 1)),
    Curve("crs_dep_time", (500, 1200, 2400)),
    Curve("distance", (0, 1500)),
)
CATEGORICAL_FEATURES = ("day_of_week", "carrier_code", "origin")
INPUT_COLUMNS = (*(term.feature for term in NUMERIC_TERMS), *CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept and the input weights of each term."""

    intercept: float
    weights: dict[Term, list[float]]

    @classmethod
    def fit(cls, flights: DataFrame, target: Column, family: str) -> AdditiveModel:
        """Fit ``target`` on enriched flights in two scans. A constant target yields an intercept-only model."""
        examples = flights.select(*INPUT_COLUMNS, target.cast("double").alias("label"))
        stats = _CodeTotals.of(examples)
        if not stats.varies:
            return cls(
                stats.constant_score(family),
                {term: [0.0] * len(term.inputs()) for term in NUMERIC_TERMS},
            )

        inputs = {term: term.inputs() for term in (*NUMERIC_TERMS, *stats.categories())}
        binned_df = _aggregate_binned_examples(
            examples, [column for columns in inputs.values() for column in columns]
        )
        estimator = GeneralizedLinearRegression(
            family=family,
            weightCol="flights",
            regParam=_REG_PARAM / stats.flights,
            tol=_TOLERANCE,
        )
        model = estimator.fit(checkpoint(binned_df))
        weights = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept,
            {
                term: list(islice(weights, len(columns)))
                for term, columns in inputs.items()
            },
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> AdditiveModel:
        """Load a model from :meth:`as_table` output. Terms are stored too, so it survives changes to their definitions."""
        term_types = {term_type.__name__: term_type for term_type in (Curve, Category)}
        rows = table.collect()
        return cls(
            rows[0].intercept,
            {
                term_types[row.kind](row.feature, tuple(row.points)): row.weights
                for row in rows
            },
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term."""
        rows = [
            (term.feature, type(term).__name__, term.points, weights, self.intercept)
            for term, weights in self.weights.items()
        ]
        return create_local_df(spark, rows, _MODEL_SCHEMA)

    @property
    def features(self) -> list[str]:
        """The names of the model's feature columns."""
        return [term.feature for term in self.weights]

    def transform(self, flights: DataFrame) -> DataFrame:
        """Replace each feature column with its effect and add ``score``, the intercept plus all effects."""
        effects = {
            term.feature: sum(
                column * weight
                for column, weight in zip(term.inputs(), weights, strict=True)
            )
            for term, weights in self.weights.items()
        }
        return flights.withColumns(effects).withColumn(
            "score", expr(" + ".join(effects)) + self.intercept
        )


def _aggregate_binned_examples(
    examples: DataFrame, inputs: Sequence[Column]
) -> DataFrame:
    """Group examples by their binarized inputs and compute the count, mean ``label`` and mean ``features``."""
    names = [f"input_{i}" for i in range(len(inputs))]
    bitmask_expr = " + ".join(
        f"if({name} > 0.5d, {2**i}L, 0)" for i, name in enumerate(names)
    )
    means = array(*map(avg, names))
    return (
        examples.select("label", *inputs)
        .toDF("label", *names)
        .groupBy(expr(bitmask_expr).alias("cell"))
        .agg(
            F.count("*").alias("flights"),
            avg("label").alias("label"),
            array_to_vector(means).alias("features"),
        )
    )


def _hash_bucket(feature: str, num_buckets: int) -> Column:
    return pmod(F.hash(feature), num_buckets)


@dataclass(frozen=True)
class _CodeTotals:
    """Flight counts and label sums per hash bucket for each of the :data:`CATEGORICAL_FEATURES`."""

    buckets: dict[tuple[str, int], tuple[int, float]]
    flights: int
    label_sum: float
    varies: bool

    @classmethod
    def of(cls, examples: DataFrame) -> _CodeTotals:
        """Compute the statistics in one scan. The bucket count bounds the rows collected to the driver."""
        bucketed_df = examples.unpivot(
            "label",
            [
                _hash_bucket(feature, _NUM_BUCKETS).alias(feature)
                for feature in CATEGORICAL_FEATURES
            ],
            "code",
            "bucket",
        )
        aggregations = {
            "flights": F.count,
            "label_sum": F.sum,
            "lowest": F.min,
            "highest": F.max,
        }
        stats_df = bucketed_df.groupBy("code", "bucket").agg(
            *(agg_fn("label").alias(name) for name, agg_fn in aggregations.items())
        )
        rows = stats_df.collect()
        first_feature_rows = [
            row for row in rows if row.code == CATEGORICAL_FEATURES[0]
        ]
        return cls(
            buckets={
                (row.code, row.bucket): (row.flights, row.label_sum) for row in rows
            },
            flights=sum(row.flights for row in first_feature_rows),
            label_sum=sum(row.label_sum for row in first_feature_rows),
            varies=len(
                {
                    label
                    for row in first_feature_rows
                    for label in (row.lowest, row.highest)
                }
            )
            > 1,
        )

    def constant_score(self, family: str) -> float:
        """Return the score of an intercept-only model. Add-one smoothing keeps the log-odds finite."""
        if family == BINOMIAL:
            return math.log((self.label_sum + 1) / (self.flights - self.label_sum + 1))
        return self.label_sum / max(self.flights, 1)

    def categories(self) -> list[Category]:
        """Build a smoothed target-encoded term for each categorical feature."""
        mean = self.label_sum / self.flights
        encodings = {feature: [0.0] * _NUM_BUCKETS for feature in CATEGORICAL_FEATURES}
        for (feature, bucket), (count, label_sum) in self.buckets.items():
            encodings[feature][bucket] = (label_sum - mean * count) / (
                count + _PRIOR_FLIGHTS
            )
        return [
            Category(feature, tuple(values)) for feature, values in encodings.items()
        ]
