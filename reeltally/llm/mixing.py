"""Source mixing to target weights by entropy balancing, using only DataFrame operations.

Entropy balancing (Hainmueller, 2012) finds the document sampling rates closest to one, in relative
entropy, that give each source its target token count. With an upper bound, the rates are
``min(max_copies, exp(tilt * size))``, where a source's ``tilt`` is the Lagrange multiplier of its
token constraint. Newton's method minimises the convex dual in these multipliers: each step is one
aggregation over the histogram of document sizes. The rates are then rounded to integer copy counts.

Per-source tables stay distributed, so there is no limit on the number of sources.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reeltally.llm.corpus import (
    quoted_columns,
    unique_column_name,
    row_struct,
    with_struct_fields,
)
from reeltally.llm.workspace import Workspace, workspace
from reeltally.operators.joins import lookup_join, estimate_size_bytes
from reeltally.operators.ordered import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_global_row_number,
    with_preceding_aggregate,
)
from reeltally.storage.scratch import materialize

MAX_NEWTON_STEPS = 100
# Convergence tolerance on the relative error between a source's expected and target token counts.
TOLERANCE = 1e-6

SourceJoiner = Callable[[DataFrame, DataFrame], DataFrame]


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source``, including the null source, as ``source_size``."""
    return docs.groupBy("source").agg(F.sum(_size_or_zero(size)).alias("source_size"))


def cycle_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    numbered = with_global_row_number(sources, [asc_nulls_last("source")], "weight")
    weight_index = (col("weight") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def allocate_targets(sources: DataFrame, epochs: float, max_copies: int) -> DataFrame:
    """Add a ``target`` that allocates ``epochs`` times the total size in proportion to ``weight``.

    Each target is capped at ``max_copies`` times its ``source_size``; the excess is redistributed
    to the other sources until none exceeds its cap. A source without a positive weight gets 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_target = max_copies * col("source_size").cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (epochs * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, max_target))
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    size: Column,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each row's expected (``rate``) and actual (``copies``) number of copies.

    ``targets`` has one row per ``source`` with its ``target`` in units of ``size``. Null is treated
    as a regular source, and sources missing from ``targets`` get no copies. A source's sampled size
    is within half a document's size of its target, unless ``max_copies`` makes that infeasible.
    The result depends only on ``seed``, ids and sizes, not on partitioning. The value columns of
    ``targets`` are also joined onto each source's rows.

    A null size is treated as 0. Such rows do not count towards the target and get one copy if their
    source is sampled at all. Rows with the same source, id (including null) and size are rounded
    as a group.
    """
    plan_col = unique_column_name(docs, "plan")
    size_col = unique_column_name(docs, "measured")
    docs = docs.withColumn(size_col, _size_or_zero(size))
    size = col(size_col)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    with workspace(docs.sparkSession, "mix") as work:
        rows = docs.select(
            _source_key().alias("key"), size.alias("size"), uniform_draw.alias("draw")
        )
        rows = work.save("rows", rows)
        target_fields = struct(quoted_columns(targets.drop("source"))).alias("facts")
        keyed_targets = work.save(
            "sources", targets.select(_source_key().alias("key"), target_fields)
        )
        sources = keyed_targets.select(
            "key", col("facts.target").cast("double").alias("target")
        )
        sources = sources.filter("target > 0")
        # Later per-source tables have the same keys and at most this many times as many values.
        lookup_bytes = max(len(targets.columns), 2) * estimate_size_bytes(keyed_targets)

        def join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return lookup_join(df, lookup_df, ["key"], "inner", lookup_bytes)

        histogram = (
            rows.filter("size > 0")
            .groupBy("key", "size")
            .agg(F.sum("size").alias("tokens"))
        )
        tilts = _solve_dual(
            work, work.save("histogram", histogram), sources, join_on_source, max_copies
        )
        plans = keyed_targets.join(
            _build_rounding_plans(rows, tilts, join_on_source, max_copies),
            "key",
            "left",
        )
        plans = materialize(plans.select("key", struct("*").alias(plan_col)))

    keyed_docs = docs.select(_source_key().alias("key"), "doc_id", row_struct(docs))
    docs_with_plan = lookup_join(
        keyed_docs, plans, ["key"], "left", lookup_bytes
    ).select("row.*", plan_col)
    tilt = col(plan_col).tilt
    cutoff = col(plan_col).cutoff
    rate = when(tilt.isNull(), 0.0).otherwise(_sampling_rate(tilt, size, max_copies))
    should_round_up = (_sampling_priority(rate, uniform_draw) <= cutoff).eqNullSafe(
        True
    )
    copies = (floor(rate) + should_round_up.cast("int")).cast("int")
    result = struct(f"{plan_col}.facts.*", rate.alias("rate"), copies.alias("copies"))
    return with_struct_fields(docs_with_plan, result).drop(plan_col, size_col)


def repeat_copies(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    copy_col = unique_column_name(docs, "copy")
    return docs.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def _size_or_zero(size: Column) -> Column:
    return coalesce(size.cast("long"), lit(0))


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return least(exp(tilt * size), lit(float(max_copies)))


def _solve_dual(
    work: Workspace,
    histogram: DataFrame,
    sources: DataFrame,
    join_on_source: SourceJoiner,
    max_copies: int,
) -> DataFrame:
    """Find each source's ``tilt`` by Newton's method, bisecting if a step leaves the bracket."""
    size, tokens, target, tilt = map(col, ("size", "tokens", "target", "tilt"))
    # At this tilt, even a single-token document has its rate capped at max_copies.
    max_tilt = math.log(max_copies) + 1
    state = join_on_source(
        histogram.groupBy("key").agg(F.sum("tokens").alias("tokens")), sources
    ).select(
        "key",
        least(target, max_copies * tokens).alias("target"),
        when(target >= max_copies * tokens, max_tilt).otherwise(0.0).alias("tilt"),
        least(log(target / tokens) - 1, lit(0.0)).alias("low"),
        lit(max_tilt).alias("high"),
    )
    state = work.save("tilts", state)

    rate = _sampling_rate(tilt, size, max_copies)
    gradient = col("expected") - target
    curvature = col("curvature")
    has_converged = F.abs(gradient) <= TOLERANCE * target
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, curvature)
    next_tilt = when(has_converged, tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    for _ in range(MAX_NEWTON_STEPS):
        aggregates = (
            join_on_source(histogram, state.drop("settled"))
            .groupBy("key", "target", "tilt", "low", "high")
            .agg(
                F.sum(tokens * rate).alias("expected"),
                F.sum(when(rate < max_copies, rate * tokens * size)).alias("curvature"),
            )
        )
        state = aggregates.select(
            "key",
            "target",
            next_tilt.otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            has_converged.alias("settled"),
        )
        state = work.save("tilts", state)
        if state.filter("NOT settled").isEmpty():
            # Round to single precision to drop the low-order bits, which depend on summation order.
            return state.select("key", "target", tilt.cast("float").cast("double"))
    raise RuntimeError(f"the tilts did not converge in {MAX_NEWTON_STEPS} Newton steps")


def _sampling_priority(rate: Column, uniform_draw: Column) -> Column:
    """Return a document's priority for an extra copy (0 to 1, lowest first; null if rate is whole).

    Uses Pareto sampling (Rosén, 1997): the priority is below 0.5 with probability equal to
    the fractional part of the rate.
    """
    fraction = rate - floor(rate)
    numerator = uniform_draw * (1 - fraction)
    return when(fraction > 0, numerator / (numerator + (1 - uniform_draw) * fraction))


def _build_rounding_plans(
    rows: DataFrame, tilts: DataFrame, join_on_source: SourceJoiner, max_copies: int
) -> DataFrame:
    """Return each source's ``tilt`` and the priority ``cutoff`` that best matches its target."""
    size = col("size")
    rate = _sampling_rate(col("tilt"), size, max_copies)
    rows_with_tilt = join_on_source(rows, tilts)
    residuals = rows_with_tilt.groupBy("key", "tilt").agg(
        (F.max("target") - F.sum(floor(rate) * size)).alias("wanted")
    )
    candidates = (
        rows_with_tilt.groupBy(
            "key", _sampling_priority(rate, col("draw")).alias("priority")
        )
        .agg(F.sum(size).alias("size"))
        .dropna(subset="priority")
    )
    candidates = with_range_chunks(candidates, ["key", "priority"])
    candidates = with_preceding_aggregate(
        candidates, ["key"], ["priority"], col(CHUNK_COLUMN), F.sum, ahead=size
    )
    within_budget = coalesce("ahead", lit(0)) + size / 2 <= col("wanted")
    selected = (
        join_on_source(candidates, residuals)
        .filter(within_budget)
        .select("key", "tilt", "priority")
    )
    return (
        selected.unionByName(tilts.drop("target"), allowMissingColumns=True)
        .groupBy("key", "tilt")
        .agg(F.max("priority").alias("cutoff"))
    )
