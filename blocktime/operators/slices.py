"""Exact look-back windows over groups that are too large for one task.

A Spark window sends each key to one task, and all flights belong to about two dozen carriers. Large
groups are therefore split into *slices*: ranges of consecutive rows that are windowed independently.
Each slice also gets a *lead-in*: overlap rows copied from the previous slice, which fill the window
frames of its first rows and are dropped afterwards. The data is still shuffled only once::

    one group, in order    a b c d e f g h i j k l
    slice 0                a b c d
    slice 1                   (c d)e f g h
    slice 2                           (g h)i j k l

Slice boundaries come from a sample, but results do not depend on it. A slice starts at a sampled row, and its
lead-in starts ``reach`` sampled rows earlier, so it always contains at least ``reach`` input rows. Boundaries
use the full sort key, so even duplicates of one flight, or one very busy minute, are split evenly.

A group's slices are assigned to tasks round-robin, which balances load better than hash partitioning.

Inputs that need very many slices are split in two levels: coarse boundaries come from a subsample, then each coarse
slice is split using its own sampled rows. This way no task sorts more than a few million sampled rows, and only the
coarse boundaries must be small enough to broadcast, regardless of the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lag,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from blocktime.concurrency import run_concurrently
from blocktime.functions.frames import materialize_with_counts, quoted, union_all
from blocktime.operators.joins import LookupTable, join_null_safe
from blocktime.session import MIN_SLICE_ROWS, get_parallelism, get_setting
from blocktime.storage.scratch import checkpoint

# Approximate number of flights a task can sort without spilling.
_ROWS_PER_TASK = 2_000_000
_SLICES_PER_TASK = 16
# The boundaries for this many slices just fit in a broadcast. Above it, slices per task shrink toward the minimum.
_TARGET_TOTAL_SLICES = 262_144
_MIN_SLICES_PER_TASK = 4
_MAX_COARSE_SLICES = 4_096
_BYTES_PER_BOUNDARY = 192
_SAMPLES_PER_SLICE = 1_024
# Spark adds the partition index to the seed, so nested samples need widely spaced seeds.
_SEED_STRIDE = 2**32
# An input of up to this many slices fits in one task even if it is a single group, so it is not split.
_SMALL_INPUT_MAX_SLICES = 8


@dataclass(frozen=True)
class WindowOrdering:
    """A window definition: partition ``keys``, a total ``order``, and a maximum look-back of ``reach`` rows."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    reach: int

    @property
    def window(self) -> WindowSpec:
        """The window spec over whole, unsliced groups."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries and task count for one ordering. Spark chooses the count if ``tasks`` is None.

    ``cuts`` has one row per large group, with a ``_cuts`` array of at most ``most_cuts`` boundaries.
    If it is None, every group is a single slice. ``finer`` holds the second-level boundaries of each coarse slice.
    """

    ordering: WindowOrdering
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0
    finer: LookupTable | None = None
    most_finer: int = 0

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns identifying a slice after :meth:`spread`. The ID is first, as it sorts faster than strings."""
        return ("_slice", *self.ordering.keys)

    @property
    def window(self) -> WindowSpec:
        """The window spec over sliced rows. Equivalent to the unsliced window for look-backs up to ``reach`` rows."""
        return Window.partitionBy(*self.partition).orderBy(*self.ordering.order)

    def with_columns(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add columns that are computed over :attr:`window`."""
        return self.gather(self.spread(df).withColumns(dict(columns)))

    def spread(
        self, df: DataFrame, derived_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Assign each row a ``_slice`` ID, add overlap rows flagged ``_lead_in``, and repartition by slice.

        A group's slice IDs are consecutive and start at its key hash, so groups begin on different tasks.
        The hash and any ``derived_columns`` are dropped before the shuffle and recomputed afterwards
        to reduce shuffle size.
        """
        base_id = shiftright(F.hash(*self.ordering.keys), 1)
        sliced = df.withColumn("_slice", base_id)
        if self.cuts is not None:
            with_boundaries = join_null_safe(
                sliced, broadcast(self.cuts), self.ordering.keys
            )
            sliced = self._split(
                with_boundaries.withColumn("_lead_in", lit(False)), self.most_cuts
            )
        if self.finer is not None:
            with_boundaries = self.finer.attach(sliced, salt_by=self.ordering.order[-1])
            strided_id = base_id + (col("_slice") - base_id) * (self.most_finer + 1)
            sliced = self._split(
                with_boundaries.withColumn("_slice", strided_id), self.most_finer
            )
        recomputed = {
            name: expr
            for name, expr in (derived_columns or {}).items()
            if name not in self.ordering.keys
        }
        shuffle_input = sliced.withColumn("_slice", col("_slice") - base_id).drop(
            *recomputed
        )
        slice_id = base_id + col("_slice")
        repartitioned = (
            shuffle_input.repartitionById(self.tasks, slice_id)
            if self.tasks
            else shuffle_input
        )
        return repartitioned.withColumns({"_slice": slice_id, **recomputed}).selectExpr(
            *map(quoted, sliced.columns)
        )

    def without_lead_in(self, df: DataFrame) -> DataFrame:
        """Drop the lead-in rows but keep the slice IDs for further per-slice processing."""
        return df if self.cuts is None else df.where("NOT _lead_in").drop("_lead_in")

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the lead-in rows and slice IDs added by :meth:`spread`, keeping any columns computed since."""
        return self.without_lead_in(df).drop("_slice")

    def first_rows(self) -> DataFrame:
        """Return the group keys and sort values of each slice boundary."""
        tables = [self.cuts, self.finer.table] if self.finer else [self.cuts]
        return union_all(
            table.select(*self.ordering.keys, inline("_cuts.first_row"))
            for table in tables
        )

    def attach_per_cut(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a lookup with one or two rows per boundary, which is safe to broadcast unless ``finer`` is set."""
        if self.finer is None:
            return join_null_safe(df, broadcast(lookup), keys, how)
        return LookupTable.of(lookup, keys).attach(
            df, how, salt_by=self.ordering.order[-1]
        )

    def _split(self, with_boundaries: DataFrame, max_boundaries: int) -> DataFrame:
        """Increment each row's slice ID per boundary at or before it, and copy lead-in rows to the next slice."""
        sort_key = col("_position")
        index = col("_cuts_passed")
        indexed = with_boundaries.withColumns(
            {"_position": struct(*self.ordering.order), "_cuts_passed": lit(0)}
        )
        # Binary search over the boundaries, with one projection per bit.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = index + 2**bit
            is_reached = get("_cuts", candidate - 1)["first_row"] <= sort_key
            indexed = indexed.withColumn(
                "_cuts_passed", when(is_reached, candidate).otherwise(index)
            )

        in_next_lead_in = get("_cuts", index)["lead_in"] <= sort_key
        is_copy = col("_is_copy")
        copy_flags = when(in_next_lead_in, lit([False, True])).otherwise(lit([False]))
        updates = {
            "_slice": col("_slice") + index + is_copy.cast("int"),
            "_lead_in": col("_lead_in") | is_copy,
        }
        exploded = indexed.withColumn("_is_copy", explode(copy_flags))
        return exploded.withColumns(updates).drop(
            "_cuts", "_cuts_passed", "_position", "_is_copy"
        )


def plan_slices(
    df: DataFrame, *orderings: WindowOrdering, row_count: int | None = None
) -> list[SlicePlan]:
    """Build a slice plan for each ordering in a single pass over ``df``.

    If ``row_count`` is given, either exact or as a close upper bound, small inputs skip the pass.
    """
    if row_count is not None and row_count <= _SMALL_INPUT_MAX_SLICES * get_setting(
        df.sparkSession, MIN_SLICE_ROWS
    ):
        return [SlicePlan(ordering) for ordering in orderings]
    return plan_slices_with_counts(df, orderings, (), row_count)[0]


def plan_slices_with_counts(
    df: DataFrame,
    orderings: Sequence[WindowOrdering],
    count_exprs: Sequence[Column],
    row_count: int | None = None,
) -> tuple[list[SlicePlan], list[int]]:
    """Like :func:`plan_slices`, but also evaluate ``count_exprs`` over all rows during the sampling pass."""
    spark = df.sparkSession
    min_slice_rows = get_setting(spark, MIN_SLICE_ROWS)
    max_fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    required_columns = dict.fromkeys(
        column for ordering in orderings for column in ordering.keys + ordering.order
    )

    def checkpoint_sample(observed_df: DataFrame) -> DataFrame:
        return checkpoint(
            observed_df.select(*required_columns).sample(max_fraction, seed=0)
        )

    sample, (observed_row_count, *counts) = materialize_with_counts(
        df, checkpoint_sample, count("*"), *count_exprs
    )
    row_count = row_count or observed_row_count
    if row_count <= _SMALL_INPUT_MAX_SLICES * min_slice_rows:
        return [SlicePlan(ordering) for ordering in orderings], counts

    num_tasks = min(
        max(get_parallelism(spark), math.ceil(row_count / _ROWS_PER_TASK)),
        row_count // min_slice_rows,
    )
    target_slices = max(
        min(_SLICES_PER_TASK * num_tasks, _TARGET_TOTAL_SLICES),
        _MIN_SLICES_PER_TASK * num_tasks,
    )
    slice_rows = max(min_slice_rows, row_count // target_slices)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    subsample = sample.sample(
        min(1.0, samples_per_slice / slice_rows / max_fraction), seed=_SEED_STRIDE
    )
    build_plan = partial(
        _build_slice_plan,
        subsample,
        num_tasks,
        samples_per_slice,
        math.ceil(row_count / slice_rows / _MAX_COARSE_SLICES),
    )
    return (
        run_concurrently(
            spark, *(partial(build_plan, ordering) for ordering in orderings)
        ),
        counts,
    )


def _build_slice_plan(
    sample: DataFrame,
    tasks: int,
    samples_per_slice: int,
    coarseness: int,
    ordering: WindowOrdering,
) -> SlicePlan:
    """Build a plan that splits large groups into coarse slices, each subdivided into about ``coarseness`` slices."""
    subsample = sample.sample(1 / coarseness, seed=2 * _SEED_STRIDE)
    boundaries, max_coarse, total_coarse = _select_boundaries(
        subsample, ordering, ordering.keys, samples_per_slice
    )
    # The sample is sized for at most _MAX_COARSE_SLICES boundaries; this check puts a hard limit on the broadcast size.
    if total_coarse > 2 * _MAX_COARSE_SLICES:
        return _build_slice_plan(
            sample, tasks, samples_per_slice, 2 * coarseness, ordering
        )
    coarse_plan = SlicePlan(ordering, None, boundaries, max_coarse)
    if coarseness > 1:
        fine_boundaries, max_fine, total_fine = _select_boundaries(
            coarse_plan.spread(sample),
            ordering,
            coarse_plan.partition,
            samples_per_slice,
        )
        if total_fine:
            lookup = LookupTable(
                fine_boundaries, coarse_plan.partition, total_fine * _BYTES_PER_BOUNDARY
            )
            return replace(coarse_plan, tasks=tasks, finer=lookup, most_finer=max_fine)
    return (
        replace(coarse_plan, tasks=tasks)
        if total_coarse
        else SlicePlan(ordering, tasks)
    )


def _select_boundaries(
    sample: DataFrame, ordering: WindowOrdering, group_keys: Sequence[str], step: int
) -> tuple[DataFrame, int, int]:
    """Return boundaries at every ``step``-th sampled row of each group, the maximum count per group, and the total."""
    sort_key = struct(*ordering.order)
    window = Window.partitionBy(*group_keys).orderBy(*ordering.order)
    numbered = sample.select(
        *group_keys,
        sort_key.alias("first_row"),
        lag(sort_key, ordering.reach).over(window).alias("lead_in"),
        row_number().over(window).alias("place"),
    )
    # A lead-in must lie within the previous slice, since a row is copied only into the next slice.
    boundaries = checkpoint(
        numbered.where(col("place") % max(step, ordering.reach + 1) == 0)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("first_row", "lead_in"))).alias("_cuts"))
    )
    [(max_boundaries, total_boundaries)] = boundaries.agg(
        F.max(size("_cuts")), F.sum(size("_cuts"))
    ).collect()
    return boundaries, max_boundaries or 0, total_boundaries or 0
