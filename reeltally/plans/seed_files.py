"""Build the bulk-load files that seed the service from a raw rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate

from reeltally import schemas
from reeltally.concurrency import run_concurrently
from reeltally.frames import conform_to_schema
from reeltally.functions.exact import (
    cents_to_decimal,
    divide_half_up,
    sample_std_half_up,
)
from reeltally.operators.aggregate import TOTAL_COLUMNS, aggregate_by_movie, usual_title
from reeltally.operators.ordered import with_global_row_number
from reeltally.operators.ranking import ranking_order, qualifies
from reeltally.rules import RANKING_THRESHOLD
from reeltally.sources.bulk_files import load_averages, load_ranks
from reeltally.sources.dump_formats import LOSSLESS_CSV_OPTIONS
from reeltally.sources.tables import read_table
from reeltally.sources.text_files import read_numbered_lines
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import resolve_output_path

AVERAGE_FILES, RANK_FILES = "averages", "ranks"


def build_seed_movies(
    ratings: DataFrame, threshold: int = RANKING_THRESHOLD
) -> DataFrame:
    """Compute each rated movie's exact statistics, most frequent title and initial rank.

    Line breaks in titles are replaced with spaces. Cycles never insert rank rows, so every movie
    gets one here; those that don't exceed the threshold rank last.
    """
    rating_count, cents_sum, sum_of_squares = map(F.sum, TOTAL_COLUMNS)
    movies = (
        aggregate_by_movie(ratings)
        .groupBy("movie_id")
        .agg(
            translate(usual_title(), "\n\r", "  ").alias("title"),
            cents_to_decimal(divide_half_up(cents_sum, rating_count)).alias(
                "avg_rating"
            ),
            cents_to_decimal(
                sample_std_half_up(rating_count, cents_sum, sum_of_squares)
            ).alias("rating_std"),
            rating_count.alias("cnt"),
        )
    )
    ranked = with_global_row_number(
        movies, [~qualifies(threshold), *ranking_order()], "movie_rank"
    )
    return ranked.withColumn("rank_diff", lit(0))


def write_seed_files(movies: DataFrame, folder: Folder) -> None:
    """Write CSV files with headers to the new subfolders ``averages`` and ``ranks``."""
    averages = conform_to_schema(movies, schemas.AVERAGES_SCHEMA).withColumnRenamed(
        "cnt", "count"
    )
    ranks = conform_to_schema(movies, schemas.RANKS_SCHEMA)
    run_concurrently(
        folder.spark,
        lambda: averages.write.options(**LOSSLESS_CSV_OPTIONS).csv(
            folder / AVERAGE_FILES, header=True
        ),
        lambda: ranks.write.options(**LOSSLESS_CSV_OPTIONS).csv(
            folder / RANK_FILES, header=True
        ),
    )


def build_seed_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write average and rank files from the rating events, then read them back with the bulk loader."""
    folder = Folder(spark, resolve_output_path(spark, out, "seed"))
    write_seed_files(
        build_seed_movies(read_table(spark, data_dir, "rating_events")), folder
    )
    averages = load_averages(read_numbered_lines(folder.child(AVERAGE_FILES))).rows
    ranks = load_ranks(read_numbered_lines(folder.child(RANK_FILES)), averages).rows
    return averages.join(ranks, "movie_id").drop("release_year", "rank_diff")
