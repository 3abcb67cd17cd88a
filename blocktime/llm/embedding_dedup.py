"""Near-duplicate detection for embeddings, using range search over robust-pruned flat graphs.

1. Identical vectors with the same label are deduplicated into one point, weighted by their count.
2. Each label is recursively partitioned by k-means into regions that fit in one task. A point is assigned to one
   primary region (``resident``) and replicated to any other region whose boundary it is close to.
3. Each region's graph is built from overlapping cluster shards and queried with all primary and replicated points.
   Candidates are verified in double precision. A task emits link counts and a spanning forest, never the full pair list.
4. Recall is estimated by comparing a sample of points against all others by brute force. If it is too low, the search
   is retried with a wider beam and larger boundary margins.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from blocktime.functions.frames import union_all
from blocktime.llm.components import connected_components
from blocktime.llm.corpus import (
    with_shuffle_hash_hint,
    join_annotations,
    index_array,
    repartition_and_group,
)
from blocktime.llm.vector_regions import POINT_COLUMNS, RegionSearch, compare_with_all
from blocktime.storage.scratch import materialize

_POINT_KEY = ("id_key", "vector_key")
# Two halves of a 128-bit hash, used as the join key for identical vectors of a label to avoid shuffling the vectors.
_CONTENT_HASH_COLUMNS = ("content_high", "content_low")
_LINKS_DDL = "point struct<id_key: long, vector_key: long>, links long"
_CENTROID_SAMPLE_ROWS = 2048
_MARGIN_MULTIPLIERS = (1, 2, 4)


def group_similar_embeddings(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    region_rows: int = 4096,
    beam_width: int = 16,
    audit_rows: int = 512,
    min_recall: float = 0.98,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they share a label and have a cosine similarity of at least ``least_cosine`` (inclusive). Each
    connected component is identified by its smallest id, whose row is kept. ``audit_recall``, constant across rows, is
    the mean link recall over ``audit_rows`` sampled points. A region's centroids are fitted on about 2,048 points.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows count as links of one another, and rows
    with the same id share a component. A row with a null id is kept, with a null component.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vec_id = F.expr("bigint(vec_id)")
    region = xxhash64("label", size(vector))
    key_exprs = coalesce(vec_id, lit(0)), xxhash64(vec_id, vector, region)
    join_key = [
        expr.alias(name) for expr, name in zip(key_exprs, _POINT_KEY, strict=True)
    ]
    content_hash = [
        xxhash64(lit(name), region, vector).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    ]
    valid_vectors = vectors.where(
        _is_valid_vector(vector) & vec_id.isNotNull() & col("label").isNotNull()
    )
    keyed = valid_vectors.select(
        *join_key, *content_hash, region.alias("region"), vector.alias("vector")
    )

    deduplicated = keyed.groupBy(*_CONTENT_HASH_COLUMNS, "region").agg(
        F.min(struct(*_POINT_KEY)).alias("point"),
        count("*").alias("weight"),
        first("vector").alias("vector"),
    )
    points = materialize(deduplicated.withColumn("resident", lit(True)))
    ground_truth = _count_exact_links(points, least_cosine, audit_rows)
    for multiplier in _MARGIN_MULTIPLIERS:
        search = RegionSearch(
            least_cosine, region_rows, beam_width * multiplier, multiplier
        )
        matches = materialize(
            _search_regions(
                _partition_into_regions(points.select(*POINT_COLUMNS), search), search
            )
        )
        link_counts = materialize(
            matches.groupBy("point").agg(F.sum("links").alias("links"))
        )
        audited = ground_truth.join(link_counts, "point", "left")
        [[recall]] = audited.selectExpr(
            "coalesce(avg(coalesce(links, 0) / true_links), 1.0)"
        ).collect()
        if recall >= min_recall:
            break

    members = materialize(
        keyed.join(points, list(_CONTENT_HASH_COLUMNS))
        .select(*_POINT_KEY, "point", "weight")
        .distinct()
    )
    duplicates = members.where("id_key != point.id_key").select(
        "point.id_key", "id_key"
    )
    components = connected_components(
        duplicates.union(matches.select("root", "point.id_key")).toDF("left", "right")
    )
    linked = members.join(link_counts, "point", "left").join(
        components, F.expr("id_key = node"), "left"
    )
    n_links = coalesce("links", lit(0)) + col("weight") - 1
    results = with_shuffle_hash_hint(
        linked.select(*_POINT_KEY, n_links.alias("n_links"), "component_id")
    )
    component = coalesce("component_id", "doc.vec_id")
    columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(col("doc.vec_id")),
        "audit_recall": lit(recall),
    }
    return join_annotations(vectors, join_key, results, columns)


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero, finite and free of nulls. Relies on Spark ordering NaN above infinity."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def _partition_into_regions(points: DataFrame, search: RegionSearch) -> DataFrame:
    """Split regions until none has more than ``search.region_rows`` primary points.

    A large region is routed by multiple tasks, each with its own copy of the centroids.
    """
    finished = []
    while True:
        n_parts = ceil(count("*") / search.region_rows)
        sizes = points.groupBy("region").agg(
            count_if("resident").alias("count"), n_parts.alias("parts")
        )
        oversized = materialize(sizes.where(col("count") > search.region_rows))
        if oversized.isEmpty():
            return union_all([*finished, points])
        finished.append(points.join(oversized, "region", "left_anti"))
        to_split = points.join(oversized, "region")
        row_hash = xxhash64("point", "region")
        samples = to_split.where(
            col("resident") & (pmod(row_hash, "count") < _CENTROID_SAMPLE_ROWS)
        ).groupBy("region")
        schema = "region long, parts long, centres binary"
        centroids = materialize(
            samples.applyInArrow(lambda sample: search.fit_centres(sample), schema)
        )
        copies = centroids.select(
            "region", explode(index_array("parts")), "centres"
        ).toDF("parent", "copy", "centres")
        salted = to_split.withColumn("part", pmod(row_hash, "parts"))
        cogrouped = repartition_and_group(salted, "region", "part").cogroup(
            repartition_and_group(copies, "parent", "copy")
        )
        points = materialize(
            cogrouped.applyInArrow(
                lambda rows, model: search.route(rows, model), points.schema
            )
        )


def _search_regions(points: DataFrame, search: RegionSearch) -> DataFrame:
    """Run a range search in each region.

    The number of replicated points is unbounded, so they are salted into batches, each with a copy of the region's
    primary points.
    """
    n_batches = greatest(
        ceil(count_if(~col("resident")) / (4 * search.region_rows)), lit(1)
    )
    with_batch_counts = points.join(
        materialize(points.groupBy("region").agg(n_batches.alias("waves"))), "region"
    )
    salts = when(col("resident"), index_array("waves")).otherwise(
        array(pmod(xxhash64("point"), "waves"))
    )
    grouped = repartition_and_group(
        with_batch_counts.withColumn("wave", explode(salts)), "region", "wave"
    )
    return grouped.applyInArrow(
        lambda region: search.search(region), f"{_LINKS_DDL}, root long"
    )


def _count_exact_links(
    points: DataFrame, least_cosine: float, audit_rows: int
) -> DataFrame:
    """Count ``true_links`` by brute force against all points, for the ``audit_rows`` points with the lowest hashes."""
    sample = (
        points.orderBy("point.vector_key")
        .limit(audit_rows)
        .select(*POINT_COLUMNS)
        .toArrow()
    )
    counts = points.select(*POINT_COLUMNS).mapInArrow(
        partial(compare_with_all, sample, least_cosine), _LINKS_DDL
    )
    return materialize(counts.groupBy("point").agg(F.sum("links").alias("true_links")))
