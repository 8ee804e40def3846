"""Batch jobs for the review topic: publishing, decoding and dead-lettering messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, isnotnull, isnull

from reeltally.functions.ratings import score_to_stars
from reeltally.operators.joins import lookup_join
from reeltally.schemas import RATINGS_SCHEMA
from reeltally.sources.messages import decode_messages, encode_payload
from reeltally.sources.tables import read_table
from reeltally.sources.topics import FolderTopic, Topic
from reeltally.storage.scratch import resolve_output_path, write_table


def publish_scores(scores: DataFrame, averages: DataFrame, topic: Topic) -> None:
    """Publish a whole-star rating for each raw score (``movie_id``, ``rating``) of a stored movie.

    The title and the average shown to the sender are looked up in ``averages``.
    """
    star_ratings = scores.select(
        "movie_id", score_to_stars("rating").alias("rating")
    ).dropna()
    old_rating = col("avg_rating").cast("double").alias("old_rating")
    ratings = lookup_join(
        star_ratings, averages.select("movie_id", "title", old_rating), ["movie_id"]
    )
    topic.publish(ratings.select(encode_payload().alias("payload")))


def dead_letters(records: DataFrame) -> DataFrame:
    """Return each rejected message with its rejection reason and delivery count."""
    return (
        decode_messages(records)
        .filter(isnotnull("reason"))
        .groupBy("topic_partition", "msg_offset", "reason", "payload")
        .agg(count("*").alias("deliveries"))
        .select("topic_partition", "msg_offset", "reason", "deliveries", "payload")
    )


def publish_rating_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the rating event scores to a folder topic and return its decoded messages."""
    topic = FolderTopic(resolve_output_path(spark, out, "topic"))
    scores = read_table(spark, data_dir, "rating_events")
    publish_scores(scores, read_table(spark, data_dir, "avg_ratings"), topic)
    decoded = topic.read(spark).select(
        "payload", from_json("payload", RATINGS_SCHEMA).alias("message")
    )
    return decoded.select("payload", "message.*")


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode an archived topic's accepted deliveries into typed ratings with partition and offset."""
    decoded = decode_messages(read_table(spark, data_dir, "review_messages"))
    return decoded.filter(isnull("reason")).drop("payload", "reason")


def review_message_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the dead-letter table for the review topic."""
    rejects = dead_letters(read_table(spark, data_dir, "review_messages"))
    return write_table(rejects, resolve_output_path(spark, out, "dead-letters"))
