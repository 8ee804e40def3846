"""Data quality checks for the stored tables, incoming ratings and topic completeness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    rint,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from reeltally.functions.clock import CYCLE, MICROS, micros_between, utc_day
from reeltally.functions.exact import decimal_to_cents, quotient, wide
from reeltally.functions.ratings import is_valid_rating
from reeltally.operators.offsets import deduplicate_messages, with_preceding_max
from reeltally.operators.ordered import with_preceding_aggregate
from reeltally.operators.ranking import qualifies
from reeltally.rules import MAX_RATING, MIN_RATING, RANKING_THRESHOLD, MAX_TITLE_LENGTH
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.scratch import materialize

# Bits needed for a stored average in cents (-999..999) after adding an offset of 1000.
AVERAGE_BITS = 11

# Ranks are 32-bit integers, so this split keeps both the chunk size and the chunk count small.
RANK_CHUNK_BITS = 14


def audit_catalogue(averages: DataFrame) -> DataFrame:
    """Validate the averages table and return one row per movie id and ``finding``:

    * ``repeated_id``: the id is duplicated, so a merge would count its ratings more than once;
    * ``no_title``: the title is null, so no rating can join to the movie;
    * ``long_title``: the title exceeds the maximum length;
    * ``bad_count``: the count is null or negative, so the next merge discards the average;
    * ``lost_average``: the count is positive but the average is null, and will remain null;
    * ``impossible_average`` and ``impossible_spread``: no valid ratings could produce that value.
    """
    count = col("cnt")
    mean = decimal_to_cents(col("avg_rating"))
    stddev = decimal_to_cents(col("rating_std"))
    # Bhatia-Davis inequality (2000): variance <= (max - mean) * (mean - min). Allow a rounding
    # tolerance of one cent on both the stored mean and the standard deviation.
    max_variance = (100 * MAX_RATING - mean + 1) * (mean - 100 * MIN_RATING + 1)
    excess_variance = (stddev - 1) * (stddev - 1) - max_variance
    exceeds_bound = (
        is_valid_rating("avg_rating")
        & (count > 1)
        & (wide(excess_variance) * wide(count - 1) > max_variance)
    )
    row_checks = {
        "no_title": isnull("title"),
        "long_title": length("title") > MAX_TITLE_LENGTH,
        "bad_count": count.isNull() | (count < 0),
        "lost_average": mean.isNull() & (count > 0),
        "impossible_average": mean.isNotNull() & ~is_valid_rating("avg_rating"),
        "impossible_spread": (stddev < 0) | exceeds_bound,
    }
    movie_flags = averages.groupBy("movie_id").agg(
        (F.count("*") > 1).alias("repeated_id"),
        *[bool_or(condition).alias(name) for name, condition in row_checks.items()],
    )
    findings = _failed_check_names(
        {name: col(name) for name in ["repeated_id", *row_checks]}
    )
    return movie_flags.select(explode(findings).alias("finding"), "movie_id")


def audit_ranks(
    averages: DataFrame, ranks: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Return one row per movie id and ``finding``, with the id's row count as ``rank_rows``.

    Findings: ``null_id``, ``repeated_id``, ``unknown_movie``, ``stale`` (ranked but no longer
    qualifying), ``unlisted`` (qualifying but without a row), ``null_rank`` and ``shared_rank``.
    """
    movie_rank_counts = ranks.groupBy("movie_id", "movie_rank").agg(
        F.count("*").alias("rows")
    )
    rank_stats = movie_rank_counts.groupBy("movie_id").agg(
        F.sum("rows").alias("rank_rows"),
        F.count("movie_rank").alias("ranks_held"),
        bool_or(isnull("movie_rank")).alias("lacks_rank"),
    )
    # Count each movie's unshared ranks to avoid a skewed join when many movies share a rank.
    unshared_rank_counts = (
        movie_rank_counts.dropna()
        .groupBy("movie_rank")
        .agg(F.min("movie_id").alias("movie_id"), F.count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("movie_id")
        .agg(F.count("*").alias("ranks_held_alone"))
    )
    eligibility = averages.select(
        "movie_id", qualifies(threshold).eqNullSafe(True).alias("qualifies")
    )
    movies = (
        rank_stats.join(unshared_rank_counts, "movie_id", "left")
        .join(eligibility, "movie_id", "full")
        .fillna(0, ["rank_rows", "ranks_held_alone"])
    )
    row_count = col("rank_rows")
    checks = {
        "repeated_id": row_count > 1,
        "unknown_movie": isnull("qualifies"),
        "stale": (row_count > 0) & ~col("qualifies"),
        "unlisted": (row_count == 0) & col("qualifies"),
        "null_rank": col("lacks_rank"),
        "shared_rank": col("ranks_held") > col("ranks_held_alone"),
    }
    null_id_finding = array(lit("null_id"))
    findings = when(isnull("movie_id"), null_id_finding).otherwise(
        _failed_check_names(checks)
    )
    return movies.select(explode(findings).alias("finding"), "movie_id", "rank_rows")


def compute_rank_correlation(
    averages: DataFrame, ranks: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Compute Kendall's tau-b between stored ranks and current averages, with its pair counts."""
    ranks_by_movie = ranks.dropna(subset=["movie_id", "movie_rank"]).groupBy("movie_id")
    contingency_table = materialize(
        averages.filter(qualifies(threshold) & isnotnull("avg_rating"))
        .join(ranks_by_movie.agg(F.min("movie_rank").alias("movie_rank")), "movie_id")
        .groupBy(
            "movie_rank", (decimal_to_cents(col("avg_rating")) + 1000).alias("level")
        )
        .agg(F.count("*").alias("movies"))
    )
    rank_ties = contingency_table.groupBy("movie_rank").agg(
        _pair_count(F.sum("movies")).alias("tied_rank")
    )
    average_ties = contingency_table.groupBy("level").agg(
        _pair_count(F.sum("movies")).alias("tied_average"),
        F.sum("movies").alias("movie_count"),
    )
    count_columns = [
        "movie_count",
        "concordant",
        "discordant",
        "tied_rank",
        "tied_average",
    ]
    total_pairs = _pair_count(col("movie_count"))
    untied_product = (total_pairs - col("tied_rank")).cast("double") * (
        total_pairs - col("tied_average")
    )
    return (
        _count_untied_pairs(contingency_table)
        .unionByName(rank_ties, allowMissingColumns=True)
        .unionByName(average_ties, allowMissingColumns=True)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns])
        .withColumn(
            "tau",
            try_divide(col("concordant") - col("discordant"), sqrt(untied_product)),
        )
    )


def count_daily_violations(events: DataFrame) -> DataFrame:
    """Count violations of each rule, late arrivals and duplicate events per dump day."""
    rating = col("rating")
    is_missing = rating.isNull() | isnan(rating)
    checks = {
        "null_ids": isnull("movie_id"),
        "empty_titles": isnull("title") | (col("title") == ""),
        "long_titles": length("title") > MAX_TITLE_LENGTH,
        "missing_ratings": is_missing,
        "out_of_range": ~is_missing & ~is_valid_rating(),
        "fractional": is_valid_rating() & (rating != rint(rating)),
        "late": micros_between("sent_at", "dumped_at") > CYCLE.seconds * MICROS,
    }
    daily_counts = events.groupBy(utc_day("dumped_at").alias("dump_day")).agg(
        F.count("*").alias("row_count"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    # A day's duplicate count is its row count minus the events first dumped on that day.
    new_events = (
        events.groupBy("event_id")
        .agg(utc_day(F.min("dumped_at")).alias("dump_day"))
        .groupBy("dump_day")
        .agg(F.count("*").alias("new_events"))
    )
    duplicate_count = col("row_count") - coalesce("new_events", lit(0))
    return daily_counts.join(new_events, "dump_day", "left").select(
        *daily_counts.columns, duplicate_count.alias("repeats")
    )


def find_missing_offsets(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the timestamps of the adjacent messages."""
    messages = with_preceding_max(
        deduplicate_messages(records), previous=struct("msg_offset", "sent_at")
    )
    first_missing = col("previous.msg_offset") + 1
    return messages.filter(first_missing < col("msg_offset")).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - first_missing).alias("missing_count"),
        col("previous.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored averages for values that are invalid or would corrupt a merge."""
    return audit_catalogue(read_table(spark, data_dir, "avg_ratings"))


def rank_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rank table for duplicate keys, unknown movies, shared ranks and stale rows."""
    return audit_ranks(*read_tables(spark, data_dir, "avg_ratings", "movie_ranks"))


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the stored ranking is by its rank correlation with the current averages."""
    return compute_rank_correlation(
        *read_tables(spark, data_dir, "avg_ratings", "movie_ranks")
    )


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and duplicate rating events per day."""
    return count_daily_violations(read_table(spark, data_dir, "rating_events"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of the review topic that were never delivered."""
    return find_missing_offsets(read_table(spark, data_dir, "review_messages"))


def _failed_check_names(checks: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )


def _pair_count(count: Column) -> Column:
    return quotient(wide(count) * wide(count - 1), lit(2))


def _count_untied_pairs(contingency_table: DataFrame) -> DataFrame:
    """Return partial counts of ``concordant`` and ``discordant`` pairs for the caller to sum.

    Pairs are never enumerated. Two distinct averages have exactly one highest differing bit, so
    running counts of higher and lower averages in rank order, per bit and common prefix, suffice.
    """
    movie_count = col("movies")
    is_higher = col("leading_bits") % 2
    leading_bits = array(*[shiftright("level", bit) for bit in range(AVERAGE_BITS)])
    bit_counts = (
        contingency_table.select(
            "movie_rank",
            movie_count,
            posexplode(leading_bits).alias("bit", "leading_bits"),
        )
        .groupBy("bit", shiftright("leading_bits", 1).alias("prefix"), "movie_rank")
        .agg(
            F.sum(movie_count * is_higher).alias("higher"),
            F.sum(movie_count * (1 - is_higher)).alias("lower"),
        )
    )
    return with_preceding_aggregate(
        bit_counts,
        ["bit", "prefix"],
        ["movie_rank"],
        shiftright("movie_rank", RANK_CHUNK_BITS),
        F.sum,
        higher_ahead=col("higher"),
        lower_ahead=col("lower"),
    ).select(
        (col("higher_ahead") * col("lower")).alias("concordant"),
        (col("lower_ahead") * col("higher")).alias("discordant"),
    )
