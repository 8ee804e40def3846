"""Deterministic sampling for manual review, and bootstrap confidence intervals."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.ratings import is_usable
from reeltally.operators.aggregate import first_deliveries, rating_histogram
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import top_per_group
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize

# Target number of distinct rating values in each chunk of a movie's histogram.
CHUNK_VALUES = 10_000

# Approximate limit on the counts drawn per multinomial call and the sums per output batch.
BLOCK_VALUES = 250_000


def sample_per_movie(events: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` valid events per movie, adding its ``population`` size.

    Selects the events with the lowest id hashes, so the result is independent of row order.
    Counting and sampling share a single shuffle of the events.
    """
    valid = (
        first_deliveries(events)
        .filter(is_usable())
        .select("event_id", "movie_id", "rating")
    )
    populations = valid.groupBy("movie_id").agg(count("*").alias("population"))
    sampled = top_per_group(
        valid, ["movie_id"], [xxhash64(lit(seed), "event_id")], size
    )
    return sampled.join(populations, "movie_id").select(*valid.columns, "population")


def bootstrap_mean_intervals(
    events: DataFrame, min_ratings: int = 30, resamples: int = 1000, level: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each movie's mean, given ``min_ratings`` or more ratings.

    Resampling with replacement is a single multinomial draw over the movie's exact histogram.
    Histograms with many distinct ratings are split into chunks. The chunks use a shared seed to
    draw the same per-chunk sample sizes, then sample their own ratings independently. Resample sums
    are shuffled only for multi-chunk movies; all others are reduced to their lower and upper bounds
    in the task that sampled them.
    """
    histogram = materialize(rating_histogram(events))
    movie_stats = materialize(
        histogram.groupBy("movie_id")
        .agg(
            F.sum("times").alias("rating_count"),
            (F.sum(col("rating") * col("times")) / F.sum("times")).alias("mean_rating"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
            ceil(count("*") / CHUNK_VALUES).alias("chunks"),
        )
        .filter(col("rating_count") >= min_ratings)
    )
    chunks = materialize(
        lookup_join(histogram, movie_stats.select("movie_id", "chunks"), ["movie_id"])
        .groupBy("movie_id", pmod(xxhash64("rating"), "chunks").alias("chunk"))
        .agg(
            F.sum("times").alias("size"),
            sort_array(collect_list(struct("rating", "times"))).alias("bins"),
        )
    )
    chunk_sizes = chunks.groupBy("movie_id").agg(
        sort_array(collect_list(struct("chunk", "size"))).alias("siblings")
    )

    chunk_idx = array_position("siblings.chunk", col("chunk")) - 1
    # Chunks are small but CPU-intensive, so size-based partitioning would leave most cores idle.
    num_partitions = max(
        chunks.sparkSession.sparkContext.defaultParallelism,
        chunks.rdd.getNumPartitions(),
    )
    indexed_chunks = (
        chunks.join(materialize(chunk_sizes), "movie_id")
        .select(
            "movie_id",
            chunk_idx.alias("place"),
            "siblings.size",
            "bins.rating",
            "bins.times",
        )
        .repartition(num_partitions, "movie_id", "place")
    )
    resample = partial(_resampled_sums, draws=resamples)
    single_chunk_sums, partial_sums = (
        indexed_chunks.filter(condition).mapInArrow(
            resample, "movie_id long, totals array<double>"
        )
        for condition in (F.size("size") == 1, F.size("size") > 1)
    )
    multi_chunk_sums = (
        partial_sums.select("movie_id", posexplode("totals").alias("resample", "total"))
        .groupBy("movie_id", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("movie_id")
        .agg(collect_list("total").alias("totals"))
    )
    sorted_sums = single_chunk_sums.union(multi_chunk_sums).select(
        "movie_id", sort_array("totals").alias("totals")
    )
    quantiles = [
        _quantile("totals", resamples, q) for q in ((1 - level) / 2, (1 + level) / 2)
    ]
    bounds = sorted_sums.select("movie_id", array(quantiles).alias("totals"))
    low, high = (
        least(greatest(col("totals")[i] / col("rating_count"), "lowest"), "highest")
        for i in range(2)
    )
    return movie_stats.join(bounds, "movie_id").select(
        "movie_id",
        "rating_count",
        "mean_rating",
        low.alias("mean_low"),
        high.alias("mean_high"),
    )


def sample_ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 20 ratings per movie for manual review."""
    return sample_per_movie(read_table(spark, data_dir, "rating_events"))


def resampled_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean of each movie with at least 30 ratings."""
    return bootstrap_mean_intervals(read_table(spark, data_dir, "rating_events"))


def _quantile(column: str, size: int, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array of ``size`` numbers."""
    position = (size - 1) * probability
    lower = math.floor(position)
    upper = math.ceil(position)
    low = col(column)[lower]
    high = col(column)[upper]
    return when(low == high, low).otherwise(
        (upper - position) * low + (position - lower) * high
    )


def _resampled_sums(
    batches: Iterable[pa.RecordBatch], draws: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk sums in small batches, as they are much larger than a typical histogram."""
    step = max(1, BLOCK_VALUES // draws)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            block = batch.slice(start, step)
            columns = [
                column.to_numpy(zero_copy_only=False) for column in block.columns
            ]
            totals = [_resample(*chunk, draws) for chunk in zip(*columns)]
            yield pa.record_batch({"movie_id": block["movie_id"], "totals": totals})


def _resample(
    movie_id: int,
    place: int,
    sizes: np.ndarray,
    values: np.ndarray,
    times: np.ndarray,
    draws: int,
) -> np.ndarray:
    """Return each resample's partial sum for the chunk at index ``place``."""
    seed = int(movie_id) % 2**64
    movie_rng = np.random.default_rng(seed)
    chunk_rng = np.random.default_rng([seed, 1 + place])
    step = max(1, BLOCK_VALUES // max(len(sizes), len(values)))
    sums = []
    for start in range(0, draws, step):
        counts = movie_rng.multinomial(
            sizes.sum(), sizes / sizes.sum(), min(step, draws - start)
        )
        sums.append(
            chunk_rng.multinomial(counts[:, place], times / times.sum()) @ values
        )
    return np.concatenate(sums)
