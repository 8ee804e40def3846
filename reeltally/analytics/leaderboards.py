"""Alternative leaderboards and catalogue rollups that complement the official ranking."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    pmod,
    try_subtract,
    when,
)

from reeltally.functions.exact import decimal_to_cents, divide_half_up, wide
from reeltally.functions.ratings import is_valid_rating, is_usable
from reeltally.operators.ordered import with_global_row_number, top_per_group
from reeltally.operators.ranking import qualifies, rank_movies
from reeltally.rules import DEFAULT_POLICY, RANKING_THRESHOLD, RankingPolicy
from reeltally.sources.tables import read_table, read_tables


def rank_by_release_year(
    averages: DataFrame, policy: RankingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the top-ranked movies per release year, with their rank in that year and overall."""
    ranked = rank_movies(averages, policy.threshold).filter(isnotnull("release_year"))
    return top_per_group(
        ranked, ["release_year"], ["new_rank"], policy.report_size
    ).select(
        "release_year",
        (col("place") - 1).alias("year_rank"),
        "movie_id",
        "title",
        "avg_rating",
        col("new_rank").alias("movie_rank"),
    )


def rank_by_bayesian_average(
    averages: DataFrame, prior_weight: int = RANKING_THRESHOLD
) -> DataFrame:
    """Rank all rated movies as if each had ``prior_weight`` more ratings at the global mean.

    Scores of movies with few ratings shrink toward that mean, so no hard threshold is needed.
    """
    movies = averages.filter((col("cnt") > 0) & is_valid_rating("avg_rating"))
    weight = col("cnt")
    avg_cents = decimal_to_cents(col("avg_rating"))
    global_mean = divide_half_up(
        F.sum(wide(avg_cents) * wide(weight)), F.sum(wide(weight))
    )
    prior_adjustment = (
        (movies.agg(global_mean).first()[0] or 0) - avg_cents
    ) * prior_weight
    score_millionths = divide_half_up(
        prior_adjustment * 10_000, weight + prior_weight, plus=avg_cents * 10_000
    )
    score = (score_millionths.cast("decimal(9,0)") * Decimal("0.000001")).cast(
        "decimal(7,6)"
    )
    scored = movies.select("movie_id", "avg_rating", "cnt", score.alias("score"))
    ranked = with_global_row_number(scored, [desc("score"), "movie_id"], "score_rank")
    return ranked.withColumn("score_rank", col("score_rank").cast("int"))


def build_era_rollup(
    averages: DataFrame, events: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Roll up stored and incoming ratings at the ``year``, ``decade`` and ``all`` grains."""
    incoming_totals = (
        events.filter(is_usable())
        .groupBy("movie_id")
        .agg(count("*").alias("new_count"), F.sum("rating").alias("new_sum"))
    )
    year = col("release_year")
    movies = averages.join(incoming_totals, "movie_id", "left").withColumn(
        "decade", try_subtract(year, pmod(year, lit(10)))
    )
    # Rollup returns no rows on empty input. An uncounted all-null row guarantees a grand total row.
    null_row = averages.sparkSession.range(1).select(
        lit(None).cast("long").alias("movie_id")
    )
    weight = when(isnotnull("avg_rating") & (col("cnt") > 0), col("cnt").cast("double"))
    grain = when(grouping("decade") == 1, "all").when(grouping(year) == 1, "decade")
    measures = {
        "movie_count": count("movie_id"),
        "ranked_count": count_if(qualifies(threshold)),
        "stored_mean": F.sum(col("avg_rating") * weight) / F.sum(weight),
        "new_count": coalesce(F.sum("new_count"), lit(0)),
        "new_mean": F.sum("new_sum") / F.sum("new_count"),
    }
    return (
        movies.unionByName(null_row, allowMissingColumns=True)
        .rollup("decade", "release_year")
        .agg(
            grain.otherwise("year").alias("grain"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .filter((col("movie_count") > 0) | (col("grain") == "all"))
        .select("grain", "decade", "release_year", *measures)
    )


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten qualifying movies of each release year."""
    return rank_by_release_year(read_table(spark, data_dir, "avg_ratings"))


def shrunk_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalogue by Bayesian average, shrinking low-count scores toward the global mean."""
    return rank_by_bayesian_average(read_table(spark, data_dir, "avg_ratings"))


def release_era_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and incoming ratings by release year, by decade and overall."""
    return build_era_rollup(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )
