"""Standalone jobs for the ranking and reporting steps of a cycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract

from reeltally.operators.ranking import deduplicate_ranks, rank_movies
from reeltally.plans import state
from reeltally.rules import RankingPolicy
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import resolve_output_path


def preview_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored averages and compare them with the stored ranks, without writing anything.

    Unlike the rank table, the result includes qualifying movies that have no rank row.
    """
    stored_ranks = deduplicate_ranks(read_table(spark, data_dir, "movie_ranks"))
    return (
        rank_movies(
            read_table(spark, data_dir, "avg_ratings").drop(
                "rating_std", "release_year"
            )
        )
        .join(stored_ranks, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "avg_rating",
            "cnt",
            col("movie_rank").alias("stored_rank"),
            "new_rank",
            try_subtract("movie_rank", "new_rank").alias("rank_diff"),
        )
    )


def update_movie_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the stored averages and return the committed rank table."""
    draft = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    ).begin()
    state.update_ranks(draft)
    return state.read_ranks(draft.commit())


def upsert_movie_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating events and upsert the ranks, inserting rows for newly qualified movies."""
    draft = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    ).begin()
    state.merge_ratings(draft, read_table(spark, data_dir, "rating_events"))
    state.update_ranks(draft, RankingPolicy(insert_missing=True))
    return draft.commit().read(state.RANKS_TABLE)


def publish_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write CSV reports of the top ten and the largest rank gains and drops from the stored tables."""
    store = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    )
    return state.publish(
        store.latest(), Folder(spark, resolve_output_path(spark, out, "reports"))
    )
