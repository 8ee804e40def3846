"""Title-based entity resolution for movies: duplicates, aliases and fuzzy matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    struct,
    when,
)

from reeltally.functions.exact import (
    cents_to_decimal,
    decimal_to_cents,
    divide_half_up,
    wide,
)
from reeltally.functions.text import title_key
from reeltally.operators.aggregate import MOVIE_KEY, aggregate_by_movie
from reeltally.operators.components import connected_components
from reeltally.operators.joins import lookup_join
from reeltally.operators.merge import add_ratings
from reeltally.operators.nearest_text import nearest_within_two_edits
from reeltally.rules import MAX_TITLE_LENGTH
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.scratch import materialize

# Shorter titles have too many candidates within edit distance 2 to be matched reliably.
MIN_MATCH_TITLE_LENGTH = 5


def find_duplicate_titles(averages: DataFrame) -> DataFrame:
    """Return duplicate catalogue titles and their pooled averages, ignoring case and whitespace."""
    weight = when(isnotnull("avg_rating") & (col("cnt") > 0), wide(col("cnt")))
    weighted_cents = wide(decimal_to_cents(col("avg_rating"))) * weight
    pooled_avg_cents = divide_half_up(col("pooled_cents"), col("pooled_cnt"))
    return (
        averages.groupBy(title_key().alias("title_key"))
        .agg(
            count("*").alias("movie_count"),
            count_distinct("release_year").alias("year_count"),
            F.min(_popularity_sort_key())["movie_id"].alias("main_movie_id"),
            coalesce(F.sum(weight).cast("long"), lit(0)).alias("pooled_cnt"),
            F.sum(weighted_cents).alias("pooled_cents"),
        )
        .filter((col("title_key") != "") & (col("movie_count") > 1))
        .withColumn("pooled_rating", cents_to_decimal(pooled_avg_cents))
        .drop("pooled_cents")
    )


def find_alias_groups(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Group movie ids that are linked by identical titles, directly or transitively.

    Each id is linked only to the lowest id with the same title, so a title shared by many ids
    adds one edge per id rather than one per pair.
    """
    movie_keys = averages.select(MOVIE_KEY).union(events.select(MOVIE_KEY))
    id_titles = materialize(movie_keys.filter(isnotnull("movie_id")).distinct())
    shared_titles = materialize(
        id_titles.filter(col("title") != "")
        .groupBy("title")
        .agg(F.min("movie_id").alias("b"), count("*").alias("carriers"))
        .filter(col("carriers") > 1)
    )
    edges = lookup_join(id_titles, shared_titles, ["title"]).select(
        col("movie_id").alias("a"), "b"
    )
    members = connected_components(edges).withColumnRenamed("node", "movie_id")
    groups = members.groupBy("component").agg(
        F.min("movie_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        id_titles.select("movie_id")
        .distinct()
        .join(
            lookup_join(members, materialize(groups), ["component"]), "movie_id", "left"
        )
        .select(
            "movie_id",
            coalesce("group_id", "movie_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def suggest_movies(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Fuzzy-match the titles of events with a missing or unknown movie id against the catalogue.

    Selects the closest movie within edit distance 2, ignoring case and breaking ties by highest
    rating count. Unmatched titles get nulls.
    """
    event_counts = (
        events.filter(length("title").between(MIN_MATCH_TITLE_LENGTH, MAX_TITLE_LENGTH))
        .groupBy(MOVIE_KEY)
        .agg(count("*").alias("row_count"))
    )
    unmatched = materialize(
        lookup_join(
            event_counts, averages.select("movie_id"), ["movie_id"], "left_anti"
        )
        .groupBy("title")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("text", lower("title"))
    )
    catalogue = averages.filter(isnotnull("title")).select(
        lower("title").alias("text"), _popularity_sort_key().alias("choice")
    )
    return unmatched.join(
        nearest_within_two_edits(unmatched, catalogue), "text", "left"
    ).select(
        "title",
        "row_count",
        col("choice.movie_id").alias("matched_movie_id"),
        "distance",
    )


def compute_recovered_averages(averages: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute averages for movies that lose ratings to title case or whitespace mismatches.

    ``recovered`` counts those ratings, ``strict_rating`` is the average after an exact-match
    merge, and ``avg_rating`` and ``cnt`` also include the recovered ratings.
    """
    catalogue = averages.withColumn("key", title_key()).withColumnRenamed(
        "title", "stored_title"
    )
    event_totals = aggregate_by_movie(events).withColumn("key", title_key())
    is_exact_match = col("title") == col("stored_title")
    movies = (
        lookup_join(event_totals, catalogue, ["movie_id", "key"])
        .groupBy("movie_id", "avg_rating", "cnt")
        .agg(
            F.sum(when(is_exact_match, col("rating_count"))).alias("matched"),
            F.sum(when(is_exact_match, col("cents_sum"))).alias("matched_cents"),
            F.sum(when(~is_exact_match, col("rating_count"))).alias("recovered"),
            F.sum(when(~is_exact_match, col("cents_sum"))).alias("recovered_cents"),
        )
        .filter(col("recovered") > 0)
    )
    strict_averages = add_ratings(movies, col("matched"), col("matched_cents"))
    strict_averages = strict_averages.withColumn("strict_rating", col("avg_rating"))
    return add_ratings(
        strict_averages, col("recovered"), col("recovered_cents")
    ).select("movie_id", "recovered", "strict_rating", "avg_rating", "cnt")


def duplicate_catalogue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue movies that share a title."""
    return find_duplicate_titles(read_table(spark, data_dir, "avg_ratings"))


def movie_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movie ids connected by shared titles, to help reconcile mismatched ratings."""
    return find_alias_groups(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def match_unknown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue match for ratings with an unknown or missing movie id."""
    return suggest_movies(*read_tables(spark, data_dir, "avg_ratings", "rating_events"))


def recover_mistitled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages that include ratings whose title differs only in case or whitespace."""
    return compute_recovered_averages(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def _popularity_sort_key() -> Column:
    """Return a sort key that orders by rating count descending (nulls last), then by movie id."""
    count_is_null = isnull("cnt")
    count_desc = bitwise_not("cnt")
    return struct(
        count_is_null.alias("uncounted"), count_desc.alias("rarity"), "movie_id"
    )
