"""Expand and rank rows that are valid over an interval of numbered steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    lit,
    log2,
    sequence,
    when,
)

from reeltally.operators.ordered import SortOrder, top_per_group


def explode_intervals(versions: DataFrame) -> DataFrame:
    """Return one row per ``step`` from ``from_step`` (inclusive) to ``to_step`` (exclusive)."""
    steps = explode(sequence("from_step", col("to_step") - 1))
    valid = versions.filter(col("from_step") < col("to_step"))
    return valid.withColumn("step", steps).drop("from_step", "to_step")


def top_n_per_step(versions: DataFrame, order: SortOrder, size: int) -> DataFrame:
    """Return the top ``size`` rows per step with their rank (``place``), without exploding all rows.

    As in a segment tree, each interval is split into aligned blocks with power-of-two lengths, at
    most two of each length. Rows in a block are valid at all of its steps, so only its top ``size``
    rows can appear in the result. The work per row is logarithmic in the number of steps.
    """
    block = col("block")
    length = col("block_length")
    start = ceil(col("from_step") / length)
    end = floor(col("to_step") / length)
    boundary_blocks = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    levels = sequence(lit(0), ceil(log2(col("to_step") - col("from_step"))))
    blocks = (
        versions.filter(col("from_step") < col("to_step"))
        .withColumn("level", explode(levels))
        .withColumn("block_length", F.pow(2, "level").cast("long"))
        .filter(start < end)
        .withColumn("block", explode(boundary_blocks))
        .filter(block.isNotNull())
        .withColumns({"from_step": block * length, "to_step": (block + 1) * length})
        .select(versions.columns)
    )
    candidates = top_per_group(blocks, ["from_step", "to_step"], order, size).drop(
        "place"
    )
    return top_per_group(explode_intervals(candidates), ["step"], order, size)
