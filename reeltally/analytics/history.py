"""Reconstruct the history of averages and ranks from the stored averages and later ratings.

Ratings are pre-aggregated to one row per movie and period, so a movie's window partition holds
at most one row per half hour, regardless of how many ratings the movie has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from reeltally.frames import literal_frame
from reeltally.functions.clock import CYCLE, DAY, Period, day_number_to_date
from reeltally.functions.exact import cents_to_decimal, decimal_to_cents
from reeltally.functions.ratings import is_valid_rating, rating_cents
from reeltally.operators.aggregate import MOVIE_KEY, aggregate_by_movie, with_mean_cents
from reeltally.operators.intervals import explode_intervals, top_n_per_step
from reeltally.operators.joins import lookup_join
from reeltally.operators.merge import add_ratings, legacy_merge_average, stored_weight
from reeltally.operators.ordered import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_global_row_number,
    with_preceding_aggregate,
)
from reeltally.operators.ranking import ranking_order, qualifies
from reeltally.operators.reports import diff_top_lists
from reeltally.rules import DEFAULT_POLICY, RANKING_THRESHOLD, RankingPolicy
from reeltally.sources.tables import read_tables
from reeltally.storage.scratch import materialize, resolve_output_path, write_table

# A movie's sender-reported averages are processed in chunks of 2 ** CYCLE_CHUNK_BITS half hours.
CYCLE_CHUNK_BITS = 8


def running_averages(
    averages: DataFrame, events: DataFrame, period: Period = CYCLE
) -> DataFrame:
    """Return each movie's ``avg_rating`` and ``cnt`` after each period with ``added`` ratings."""
    cumulative_window = (
        Window.partitionBy(MOVIE_KEY)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        aggregate_by_movie(events, period.number("dumped_at").alias("period"))
        .join(averages, MOVIE_KEY)
        .withColumns(
            {
                "count_so_far": F.sum("rating_count").over(cumulative_window),
                "cents_so_far": F.sum("cents_sum").over(cumulative_window),
            }
        )
    )
    return add_ratings(totals, col("count_so_far"), col("cents_so_far")).select(
        *MOVIE_KEY, "period", col("rating_count").alias("added"), "avg_rating", "cnt"
    )


def build_average_versions(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 row per movie and cycle with ratings, valid from that cycle's end."""
    next_period = lead("period").over(Window.partitionBy(MOVIE_KEY).orderBy("period"))
    return running_averages(averages, events).select(
        "movie_id",
        CYCLE.start(col("period") + 1).alias("valid_from"),
        CYCLE.start(next_period + 1).alias("valid_to"),
        "added",
        "avg_rating",
        "cnt",
    )


def compute_sender_lag(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Measure per movie how often and how far ``old_rating`` differs from the published average.

    This is an as-of join. Published and sender-reported averages are sorted into one timeline per
    movie, and each reported value is compared with the latest average published when it was sent.
    Identical reported values are pre-aggregated.
    """
    initial_averages = averages.select(
        "movie_id", lit(None).cast("long").alias("cycle"), "avg_rating"
    )
    updated_averages = running_averages(averages, events).select(
        "movie_id", (col("period") + 1).alias("cycle"), "avg_rating"
    )
    reported_averages = (
        events.filter(
            isnotnull("movie_id") & isnotnull("sent_at") & is_valid_rating("old_rating")
        )
        .groupBy(
            "movie_id",
            CYCLE.number("sent_at").alias("cycle"),
            rating_cents("old_rating").alias("claimed"),
        )
        .agg(count("*").alias("claims"))
    )
    timeline = materialize(
        initial_averages.union(updated_averages).unionByName(
            reported_averages, allowMissingColumns=True
        )
    )
    version = when(isnotnull("avg_rating"), struct("cycle", "avg_rating"))
    chunk = shiftright("cycle", CYCLE_CHUNK_BITS)
    return (
        with_preceding_aggregate(
            timeline, ["movie_id"], ["cycle", "claimed"], chunk, F.max, last=version
        )
        .withColumn(
            "gap", F.abs(col("claimed") - decimal_to_cents(col("last.avg_rating")))
        )
        .filter(isnotnull("gap"))
        .groupBy("movie_id")
        .agg(
            F.sum("claims").alias("checked"),
            F.sum(when(col("gap") > 0, col("claims")).otherwise(0)).alias("stale"),
            cents_to_decimal(F.max("gap"), digits=4).alias("max_gap"),
        )
    )


def compute_daily_rankings(
    averages: DataFrame, events: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Compute the full ranking at the end of each dump day, with changes since the previous one.

    All days are numbered in one distributed sort; a rank is the offset from the day's first row.
    """
    timeline = _build_timeline(events, DAY)
    daily_averages = explode_intervals(
        _build_qualified_versions(averages, events, DAY, timeline, threshold)
    )
    numbered = with_global_row_number(
        daily_averages, ["step", *ranking_order()], "position"
    )
    day_offsets = (
        numbered.groupBy("step")
        .agg(F.min("position").alias("first"))
        .join(timeline, "step")
    )
    previous_rank = lag("movie_rank").over(
        Window.partitionBy("movie_id").orderBy("step")
    )
    return (
        lookup_join(numbered, materialize(day_offsets), ["step"])
        .withColumn("movie_rank", (col("position") - col("first")).cast("int"))
        .select(
            day_number_to_date(col("period")).alias("dump_day"),
            "movie_id",
            "avg_rating",
            "movie_rank",
            (previous_rank - col("movie_rank")).alias("rank_diff"),
        )
    )


def find_top_n_streaks(
    averages: DataFrame, events: DataFrame, policy: RankingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find each movie's streaks of consecutive cycles in the top N, with the best rank in each."""
    timeline = _build_timeline(events, CYCLE)
    versions = _build_qualified_versions(
        averages, events, CYCLE, timeline, policy.threshold
    )
    appearance_number = row_number().over(
        Window.partitionBy("movie_id").orderBy("step")
    )
    return (
        top_n_per_step(versions, ranking_order(), policy.report_size)
        .join(timeline, "step")
        .withColumn("cycles_missed", col("step") - appearance_number)
        .groupBy("movie_id", "cycles_missed")
        .agg(
            CYCLE.start(F.min("period")).alias("first_cycle"),
            CYCLE.start(F.max("period")).alias("last_cycle"),
            count("*").alias("cycles"),
            (F.min("place") - 1).alias("best_rank"),
        )
        .drop("cycles_missed")
    )


def find_top_n_changes(
    averages: DataFrame, events: DataFrame, policy: RankingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find every change in the top N, with the ``cycle_start`` of the cycle that caused it."""
    # Step 0 is a baseline cycle with no ratings, ranked on the stored averages alone.
    timeline = _build_timeline(events, CYCLE).withColumn("step", col("step") + 1)
    timeline = timeline.union(
        literal_frame(events.sparkSession, [(None, 0)], timeline.schema)
    )
    versions = _build_qualified_versions(
        averages, events, CYCLE, timeline, policy.threshold
    )
    top_movies = top_n_per_step(versions, ranking_order(), policy.report_size)
    top_lists = materialize(top_movies.join(averages.select(MOVIE_KEY), "movie_id"))
    changes = diff_top_lists(
        top_lists.withColumn("step", col("step") + 1), top_lists, "step"
    )
    cycles = timeline.dropna().select(
        CYCLE.start(col("period")).alias("cycle_start"), "step"
    )
    return cycles.join(changes, "step").drop("step")


def find_qualifying_ratings(
    averages: DataFrame, events: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Find the movies whose rating count crosses the threshold, and the event that caused it.

    Totals identify these movies first, so only their ratings need sorting, which is done in chunks.
    """
    start_count = col("start_cnt")
    newly_qualified = materialize(
        averages.select(*MOVIE_KEY, stored_weight().alias("start_cnt"))
        .join(aggregate_by_movie(events), MOVIE_KEY)
        .select(
            *MOVIE_KEY,
            start_count,
            (start_count + col("rating_count")).alias("final_cnt")
        )
        .filter((start_count <= threshold) & (col("final_cnt") > threshold))
    )
    arrival_order = ["dumped_at", "event_id"]
    event_counts = (
        lookup_join(
            events.filter(is_valid_rating()).select(*MOVIE_KEY, *arrival_order),
            newly_qualified,
            MOVIE_KEY,
        )
        .groupBy("movie_id", "start_cnt", "final_cnt", *arrival_order)
        .agg(count("*").alias("copies"))
    )
    chunked = with_range_chunks(event_counts, ["movie_id", *arrival_order])
    running_counts = with_preceding_aggregate(
        chunked,
        ["movie_id"],
        arrival_order,
        col(CHUNK_COLUMN),
        F.sum,
        earlier=col("copies"),
    )
    count_before = start_count + coalesce("earlier", lit(0))
    crosses_threshold = (count_before <= threshold) & (
        count_before + col("copies") > threshold
    )
    return running_counts.filter(crosses_threshold).select(
        "movie_id",
        start_count,
        "event_id",
        col("dumped_at").alias("crossed_at"),
        "final_cnt",
    )


def compute_legacy_drift(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each average's drift due to the legacy system's fixed count and repeated rounding.

    Each legacy step depends on the previous rounded result, so a movie's cycles are reduced
    sequentially over an array with one element per half hour.
    """
    batches = sort_array(collect_list(struct("cycle", "mean_cents", "rating_count")))
    movie_batches = (
        with_mean_cents(
            aggregate_by_movie(events, CYCLE.number("dumped_at").alias("cycle"))
        )
        .groupBy(MOVIE_KEY)
        .agg(
            batches.alias("batches"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("cents_sum").alias("cents_sum"),
        )
    )

    def merge_batch(average: Column, batch: Column) -> Column:
        return legacy_merge_average(
            average, col("cnt"), batch["mean_cents"], batch["rating_count"]
        )

    legacy_cents = aggregate(
        "batches", decimal_to_cents(col("avg_rating")), merge_batch
    )
    movies = (
        averages.filter(isnotnull("avg_rating") & (col("cnt") > 0))
        .join(movie_batches, MOVIE_KEY)
        .withColumn("legacy_rating", cents_to_decimal(legacy_cents))
    )
    return add_ratings(movies, col("rating_count"), col("cents_sum")).select(
        "movie_id",
        size("batches").cast("long").alias("cycles"),
        "legacy_rating",
        col("avg_rating").alias("exact_rating"),
        (col("legacy_rating") - col("avg_rating")).alias("drift"),
    )


def average_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the history of every movie's average, one version per cycle with new ratings."""
    history = build_average_versions(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )
    return write_table(history, resolve_output_path(spark, out, "history"))


def stale_old_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far sender-reported averages lag behind the published ones."""
    return compute_sender_lag(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def daily_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day ranking snapshots."""
    return compute_daily_rankings(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's streaks of consecutive cycles in the top ten."""
    return find_top_n_streaks(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that become eligible for ranking, and the rating that qualified each one."""
    return find_qualifying_ratings(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def replay_legacy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all cycles with the legacy merge logic to measure drift from the exact averages."""
    return compute_legacy_drift(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def _build_timeline(events: DataFrame, period: Period) -> DataFrame:
    """Return the distinct ``dumped_at`` periods with a zero-based ``step`` index."""
    periods = events.select(period.number("dumped_at").alias("period")).distinct()
    return with_global_row_number(periods, ["period"], "step")


def _build_qualified_versions(
    averages: DataFrame,
    events: DataFrame,
    period: Period,
    timeline: DataFrame,
    threshold: int,
) -> DataFrame:
    """Return each movie's averages while it qualified, valid from ``from_step`` to ``to_step``."""
    columns = ["movie_id", "avg_rating", "cnt", "step"]
    initial_averages = averages.withColumn("step", lit(-1)).select(columns)
    updated_averages = lookup_join(
        running_averages(averages, events, period), timeline, ["period"]
    )
    # Counts never decrease, so all versions after a qualifying one also pass the filter.
    qualified = initial_averages.union(updated_averages.select(columns)).filter(
        qualifies(threshold)
    )
    movie_window = Window.partitionBy("movie_id").orderBy("step")
    return qualified.select(
        "movie_id",
        "avg_rating",
        greatest("step", lit(0)).alias("from_step"),
        lead("step", default=timeline.count()).over(movie_window).alias("to_step"),
    )
