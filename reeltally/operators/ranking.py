"""Rank movies by average rating and track rank changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from reeltally.operators.ordered import with_global_row_number
from reeltally.rules import RANKING_THRESHOLD
from reeltally.schemas import RANKS_SCHEMA


def ranking_order() -> list[Column]:
    """Return the ranking sort order. ``movie_id`` breaks ties to keep ranks deterministic."""
    return [desc_nulls_last("avg_rating"), asc("movie_id")]


def qualifies(threshold: int = RANKING_THRESHOLD) -> Column:
    """Return whether a movie has enough ratings to be ranked."""
    return col("cnt") > threshold


def rank_movies(averages: DataFrame, threshold: int = RANKING_THRESHOLD) -> DataFrame:
    """Return the qualifying movies with a zero-based ``new_rank``."""
    ranked = with_global_row_number(
        averages.filter(qualifies(threshold)), ranking_order(), "new_rank"
    )
    return ranked.withColumn("new_rank", col("new_rank").cast("int"))


def deduplicate_ranks(ranks: DataFrame) -> DataFrame:
    """Keep one row per non-null ``movie_id``: the lowest rank, then the lowest ``rank_diff``."""
    nulls_last_key = struct(
        isnull("movie_rank").alias("no_rank"),
        "movie_rank",
        isnull("rank_diff").alias("no_diff"),
        "rank_diff",
    )
    return (
        ranks.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(nulls_last_key).alias("best"))
        .select("movie_id", "best.movie_rank", "best.rank_diff")
    )


def surplus_rank_rows(ranks: DataFrame) -> DataFrame:
    """Return each distinct row ``deduplicate_ranks`` drops, its dropped ``copies`` and a reason."""
    deduplicated = deduplicate_ranks(ranks).withColumn("copies", lit(-1))
    reason = when(col("movie_id").isNull(), "null_id").otherwise("repeated_id")
    return (
        ranks.select(*RANKS_SCHEMA.names, lit(1).alias("copies"))
        .unionByName(deduplicated)
        .groupBy(RANKS_SCHEMA.names)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("reason", reason)
    )


def rerank(
    ranks: DataFrame,
    averages: DataFrame,
    threshold: int = RANKING_THRESHOLD,
    insert_missing: bool = False,
) -> DataFrame:
    """Update a rank table, unique by movie, from ``averages`` and add each row's ``outcome``.

    Rows of ranked movies are ``updated``, with ``rank_diff`` set to the positions gained. Other
    rows are ``kept`` unchanged. A ranked movie missing from ``ranks`` still occupies its rank, but
    is ``inserted`` only if ``insert_missing`` is set.
    """
    ranked = rank_movies(averages.select("movie_id", "avg_rating", "cnt"), threshold)
    is_ranked = col("new_rank").isNotNull()
    rank_diff = try_subtract("movie_rank", "new_rank")
    outcome = (
        when(~is_ranked, "kept").when(col("listed"), "updated").otherwise("inserted")
    )
    return (
        ranks.withColumn("listed", lit(True))
        .join(ranked, "movie_id", "full" if insert_missing else "left")
        .select(
            "movie_id",
            coalesce("new_rank", "movie_rank").alias("movie_rank"),
            when(is_ranked, rank_diff).otherwise(col("rank_diff")).alias("rank_diff"),
            outcome.alias("outcome"),
        )
    )


def build_standings(averages: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return every stored movie's average and count, left-joined with its rank columns."""
    return averages.join(ranks, "movie_id", "left").select(
        "movie_id", "avg_rating", "cnt", "movie_rank", "rank_diff"
    )
