"""Operators over topic offsets. A topic has few partitions, each too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from reeltally.operators.ordered import with_preceding_aggregate

MESSAGE_KEY = ["topic_partition", "msg_offset"]

# Each topic partition is processed in chunks of 2 ** CHUNK_BITS offsets.
CHUNK_BITS = 14


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Return the distinct partition, offset and ``sent_at`` rows, dropping redeliveries."""
    return records.select(*MESSAGE_KEY, "sent_at").distinct()


def with_preceding_max(messages: DataFrame, **columns: Column) -> DataFrame:
    """Add the maximum of each of ``columns`` over preceding offsets in the same topic partition."""
    chunk_id = shiftright("msg_offset", CHUNK_BITS)
    return with_preceding_aggregate(
        messages, ["topic_partition"], ["msg_offset"], chunk_id, F.max, **columns
    )
