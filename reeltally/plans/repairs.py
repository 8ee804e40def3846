"""Reconcile the ratings excluded from the averages and recover them where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from reeltally.functions.ratings import is_valid_rating
from reeltally.functions.text import matches
from reeltally.operators.aggregate import MOVIE_KEY
from reeltally.operators.joins import lookup_join
from reeltally.operators.merge import with_mismatch_reason
from reeltally.operators.ordered import with_preceding_aggregate
from reeltally.schemas import RATINGS_SCHEMA
from reeltally.sources.dump_formats import (
    LEGACY_END_PATTERN,
    LEGACY_LINE_PATTERN,
    LEGACY_START_PATTERN,
    parse_legacy_lines,
)
from reeltally.sources.messages import decode_named_reviews
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.text_files import is_hidden
from reeltally.storage.scratch import materialize

# Possible outcomes for a dump line. Each line has exactly one.
LINE_OUTCOMES = (
    "counted",
    "malformed",
    "out_of_range",
    "unknown_movie",
    "title_mismatch",
)

# A file's malformed lines are processed in chunks of 2 ** LINE_CHUNK_BITS line numbers.
LINE_CHUNK_BITS = 16


def count_line_outcomes(averages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each visible legacy dump's total ``line_count`` and its line count per outcome."""
    record_counts = (
        parse_legacy_lines(lines.filter(~is_hidden()))
        .groupBy("file_name", "status", *MOVIE_KEY)
        .agg(count("*").alias("copies"))
    )
    error_status = when(col("status") != "ok", col("status"))
    outcome = coalesce(error_status, "mismatch", lit("counted"))
    copies = col("copies")
    outcome_counts = [
        F.sum(when(outcome == name, copies).otherwise(0)).alias(name)
        for name in LINE_OUTCOMES
    ]
    grouped_by_file = with_mismatch_reason(record_counts, averages).groupBy("file_name")
    return grouped_by_file.agg(F.sum(copies).alias("line_count"), *outcome_counts)


def reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble legacy dump records that were split by line breaks in their titles.

    A split record spans any number of consecutive malformed lines, from one matching the start
    pattern to the next matching the end pattern. Each result includes its file, first ``line_no``
    and ``line_count``. Spans are identified from line numbers alone, which avoids collecting the
    text of invalid lines that follow an unterminated record start.
    """
    text = col("line_text")
    line_no = col("line_no")
    start = col("start")
    fragments = materialize(
        lines.filter(~is_hidden() & ~matches(text, LEGACY_LINE_PATTERN))
    )
    start_line = when(matches(text, f"{LEGACY_START_PATTERN}.*"), line_no)
    end_line = when(matches(text, f".*{LEGACY_END_PATTERN}"), line_no)
    chunk_id = shiftright(line_no, LINE_CHUNK_BITS)
    fragments = materialize(
        with_preceding_aggregate(
            fragments,
            ["file_name"],
            [line_no],
            chunk_id,
            F.max,
            opened=start_line,
            closed=end_line,
        )
        .withColumn("start", coalesce(start_line, "opened"))
        .filter(coalesce("closed", start - 1) < start)
        .select("file_name", start, line_no, text)
    )
    complete_spans = (
        fragments.groupBy("file_name", start)
        .agg(count("*").alias("line_count"), F.max(end_line).alias("end"))
        .filter(col("line_count") == col("end") - start + 1)
    )
    sorted_fragments = sort_array(collect_list(struct(line_no, text)))
    reassembled = (
        lookup_join(fragments, materialize(complete_spans), ["file_name", "start"])
        .groupBy("file_name", start, "line_count")
        .agg(array_join(sorted_fragments["line_text"], "\n").alias("line_text"))
    )
    records = parse_legacy_lines(reassembled).filter(col("status") != "malformed")
    return records.select(
        "file_name",
        start.alias("line_no"),
        "line_count",
        "status",
        *RATINGS_SCHEMA.names,
    )


def match_reviews_by_title(averages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``movie_id`` and ``outcome`` to reviews that have only a ``title`` and a ``rating``.

    A review is ``converted`` if its title matches exactly one stored movie. Otherwise the id is null
    and the outcome gives the reason: ``bad_rating``, ``unknown_title`` or ``ambiguous_title``.
    """
    title_lookup = averages.groupBy("title").agg(
        F.min("movie_id").alias("bearer_id"), count("*").alias("bearers")
    )
    outcome = (
        when(~is_valid_rating(), "bad_rating")
        .when(isnull("bearers"), "unknown_title")
        .when(col("bearers") > 1, "ambiguous_title")
        .otherwise("converted")
    )
    return lookup_join(reviews, materialize(title_lookup), ["title"], "left").select(
        *reviews.columns,
        when(outcome == "converted", col("bearer_id")).alias("movie_id"),
        outcome.alias("outcome"),
    )


def reconcile_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each dump a merge accepts, and how many it rejects for each reason."""
    return count_line_outcomes(
        *read_tables(spark, data_dir, "avg_ratings", "dump_lines")
    )


def rejoin_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the dump records that were split by a line break in their title."""
    return reassemble_records(read_table(spark, data_dir, "dump_lines"))


def convert_named_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages that contain only a movie title and a score into ratings of stored movies."""
    averages, records = read_tables(spark, data_dir, "avg_ratings", "review_messages")
    return match_reviews_by_title(averages, decode_named_reviews(records))
