"""Iterative graph analyses. Flights are scanned once and aggregated into edges, which the iterations run on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from blocktime.concurrency import run_concurrently
from blocktime.functions.clock import MONTH_COLUMNS
from blocktime.functions.frames import create_local_df, union_all
from blocktime.functions.measures import DELAY_THRESHOLD_MINUTES, aggregate_measures
from blocktime.operators.features import with_dep_hour
from blocktime.storage.scratch import checkpoint

# Spark re-plans a query after each shuffle, so checkpoint periodically to truncate the lineage.
_CHECKPOINT_INTERVAL = 5
# Virtual node holding the score shared by all airports. No airport in the graph has an empty code.
_GLOBAL_NODE = ""


def propagate(node_values: DataFrame, edge_tables: Sequence[DataFrame]) -> DataFrame:
    """Propagate the ``value`` of each ``node`` through the edge tables in order.

    An edge has a ``source``, a ``target``, a ``weight`` and an ``offset``. A target's new value is the
    sum over its incoming edges of the offset plus the weighted source value.
    """
    join_condition = col("source") == col("node")
    target_node = col("target").alias("node")
    new_value = F.sum(col("offset") + col("weight") * col("value")).alias("value")
    for step, edges in enumerate(edge_tables):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            node_values = checkpoint(node_values)
        node_values = (
            edges.join(node_values, join_condition).groupBy(target_node).agg(new_value)
        )
    return node_values


def compute_delay_pagerank(
    flights: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score airports by the delay they propagate, using PageRank on the reversed graph of delayed flights.

    Each score is stored as a per-airport component plus a global component. The global component is a
    virtual node that collects the scores of dangling nodes (airports with no delayed arrivals). Each
    iteration is therefore a single join and sum, with no separate global aggregation.
    """
    delayed_flights = _filter_valid_routes(flights).where(
        col("arr_delay") >= DELAY_THRESHOLD_MINUTES
    )
    routes = checkpoint(
        delayed_flights.groupBy("origin", "dest").agg(
            F.sum("arr_delay").alias("minutes")
        )
    )
    outbound = routes.select("origin", "minutes").toDF("node", "sent")
    inbound = routes.select("dest", "minutes").toDF("node", "received")
    endpoints = union_all([outbound, inbound])
    airports = checkpoint(
        endpoints.groupBy("node").agg(
            F.sum("sent").alias("sent"), F.sum("received").alias("received")
        )
    )
    uniform_score = 1 / max(airports.count(), 1)

    global_node = lit(_GLOBAL_NODE)
    source_nodes = explode(array("node", global_node))
    arrivals = routes.join(airports, col("dest") == col("node"))
    edges = union_all(
        [
            _to_edges(
                arrivals,
                source_nodes,
                "origin",
                weight=damping * col("minutes") / col("received"),
            ),
            _to_edges(
                airports.where("received IS NULL"),
                source_nodes,
                global_node,
                weight=damping * uniform_score,
            ),
            _to_edges(
                airports,
                global_node,
                global_node,
                offset=(1 - damping) * uniform_score**2,
            ),
        ]
    )
    transitions = checkpoint(
        edges.groupBy("source", "target").sum("weight", "offset").toDF(*edges.columns)
    )
    initial_scores = create_local_df(
        flights.sparkSession,
        [(_GLOBAL_NODE, uniform_score)],
        "node string, value double",
    )
    score_components = checkpoint(propagate(initial_scores, [transitions] * iterations))

    global_score = (
        score_components.where(col("node") == global_node).select("value").scalar()
    )
    return airports.join(score_components, "node", "left").select(
        col("node").alias("airport_code"),
        (global_score + coalesce("value", lit(0))).alias("score"),
        coalesce("sent", lit(0)).alias("delay_minutes_sent"),
    )


def compute_adjusted_delay_rates(flights: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each carrier's delay rate, controlling for departure slot (origin airport and hour).

    Fits ``delayed = carrier effect + slot effect`` by backfitting: starting from zero slot effects,
    each set of effects is updated in turn to the mean residual of the other.
    """
    carrier_slot_counts = checkpoint(
        with_dep_hour(flights)
        .groupBy("carrier_code", "origin", "dep_hour")
        .agg(*aggregate_measures("total_flights", "delayed_flights"))
        .withColumn("slot", struct("origin", "dep_hour"))
    )

    def build_backfit_edges(target: str, source: str) -> DataFrame:
        group_sizes = carrier_slot_counts.groupBy(target).agg(
            F.sum("total_flights").alias("size")
        )
        weight = -col("total_flights") / col("size")
        offset = col("delayed_flights") / col("size")
        return checkpoint(
            _to_edges(
                carrier_slot_counts.join(group_sizes, target),
                source,
                target,
                weight,
                offset,
            )
        )

    iteration_edges = run_concurrently(
        flights.sparkSession,
        lambda: build_backfit_edges("slot", source="carrier_code"),
        lambda: build_backfit_edges("carrier_code", source="slot"),
    )
    carriers = carrier_slot_counts.groupBy("carrier_code").agg(
        F.sum("total_flights").alias("total_flights"),
        (F.sum("delayed_flights") / F.sum("total_flights")).alias("pct_delayed"),
    )
    # With zero slot effects, a carrier's effect is its unadjusted delay rate. This counts as the first iteration.
    initial_effects = carriers.select("carrier_code", "pct_delayed").toDF(
        "node", "value"
    )
    carrier_effects = propagate(initial_effects, iteration_edges * (iterations - 1))
    return carriers.join(
        carrier_effects.toDF("carrier_code", "adjusted_pct_delayed"), "carrier_code"
    )


def compute_shortest_paths(flights: DataFrame, hub: str) -> DataFrame:
    """Compute the minimum number of legs from ``hub`` to each airport per month, or null if unreachable.

    Runs a breadth-first search on all monthly route graphs at once, until the frontier is empty.
    """
    routes = checkpoint(
        _filter_valid_routes(flights)
        .dropna(subset=MONTH_COLUMNS)
        .select(*MONTH_COLUMNS, "origin", "dest")
        .distinct()
    )
    endpoints = routes.select(
        *MONTH_COLUMNS, explode(array("origin", "dest")).alias("airport_code")
    )
    airports = endpoints.distinct().withColumn(
        "legs", when(col("airport_code") == hub, 0)
    )
    outbound_routes = routes.where(col("origin") == hub)
    legs = 1
    while True:
        candidates = airports.union(
            outbound_routes.select(*MONTH_COLUMNS, "dest", lit(legs))
        )
        airports = checkpoint(
            candidates.groupBy(*MONTH_COLUMNS, "airport_code").agg(
                F.min("legs").alias("legs")
            )
        )
        frontier = airports.where(col("legs") == legs).withColumnRenamed(
            "airport_code", "origin"
        )
        if frontier.isEmpty():
            return airports
        outbound_routes = routes.join(frontier, [*MONTH_COLUMNS, "origin"], "left_semi")
        legs = legs + 1


def _filter_valid_routes(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin and destination are non-empty and different."""
    return flights.where("origin <> '' AND dest <> '' AND origin <> dest")


def _to_edges(
    df: DataFrame,
    source: Column | str,
    target: Column | str,
    weight: Column | float = 0.0,
    offset: Column | float = 0.0,
) -> DataFrame:
    """Project ``df`` to the edge schema expected by :func:`propagate`."""
    return df.select(source, target, lit(weight), lit(offset)).toDF(
        "source", "target", "weight", "offset"
    )
