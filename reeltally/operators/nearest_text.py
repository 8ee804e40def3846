"""Find the exact nearest text within an edit distance of two, without a cross join.

Candidates come from equi-joins on two kinds of signature, neither of which has false negatives.

*Blocks.* A target is split into six blocks. Two edits leave at least four of them intact, so a
matching query must share the target's signature for some pair of omitted blocks. This needs a fixed
number of signatures regardless of text length, and resolves most queries.

*Deletions.* Texts that follow one pattern, such as the episodes of a series, share a hot block
signature. Only these are expanded to every variant with up to two characters deleted (Mor and
Fraenkel, 1982; Bocek, Hunt and Stiller, 2007), which costs more but bounds candidates under skew.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from reeltally.functions.literals import array_literal
from reeltally.operators.joins import lookup_join, estimate_size_bytes
from reeltally.storage.scratch import materialize

MAX_EDITS = 2
NUM_BLOCKS = 6

# A block signature with more targets than this is a hot key, and falls back to deletion variants.
CROWDED_TARGETS = 100

# The possible length changes of the two omitted blocks in the query, relative to the target.
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def nearest_within_two_edits(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest target's ``distance`` and ``choice`` for each distinct query ``text``.

    ``targets`` has a ``text`` and an orderable ``choice``; ties on distance are broken by the
    lowest choice. Queries without a target within two edits are omitted.
    """
    queries = queries.select(col("text").alias("query")).distinct()
    targets = targets.groupBy("text").agg(F.min("choice").alias("choice"))
    distance = levenshtein("query", "text", MAX_EDITS).alias("distance")
    return (
        _generate_candidates(queries, targets)
        .select("query", distance, "choice")
        .filter(col("distance") >= 0)
        .groupBy(col("query").alias("text"))
        .agg(F.min(struct("distance", "choice")).alias("best"))
        .select("text", "best.*")
    )


def _generate_candidates(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate (``query``, ``text``, ``choice``) rows that include every best match."""
    query_signatures = _block_signatures(queries, "query", _LENGTH_DELTAS)
    target_signatures = _block_signatures(targets, "text", [(0, 0)])
    counts = target_signatures.groupBy("signature").count()
    hot_keys = materialize(
        counts.filter(col("count") > CROWDED_TARGETS).select("signature")
    )
    hot_keys_bytes = estimate_size_bytes(hot_keys)
    if not hot_keys_bytes:
        return _shuffle_join(query_signatures, target_signatures, "signature").drop(
            "signature"
        )

    def join_hot_keys(signatures: DataFrame, how: str) -> DataFrame:
        return lookup_join(signatures, hot_keys, ["signature"], how, hot_keys_bytes)

    block_candidates = _shuffle_join(
        join_hot_keys(query_signatures, "left_anti"),
        join_hot_keys(target_signatures, "left_anti"),
        "signature",
    )
    deletion_candidates = _candidates_by_deletion(
        join_hot_keys(query_signatures, "left_semi").drop("signature").distinct(),
        join_hot_keys(target_signatures, "left_semi").drop("signature").distinct(),
    )
    return block_candidates.drop("signature").unionByName(deletion_candidates)


def _block_signatures(
    texts: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate a ``signature`` for each pair of omitted blocks and each pair of length deltas."""
    splits = [
        pair + deltas
        for pair in combinations(range(NUM_BLOCKS), 2)
        for deltas in length_deltas
    ]
    first, second, first_delta, second_delta = (col("cut")[n] for n in range(4))
    text = col(column)
    length = col("target_length")

    def block_offset(block: Column) -> Column:
        return (length * block / NUM_BLOCKS).cast("int")

    prefix = F.left(text, block_offset(first))
    middle = text.substr(
        block_offset(first + 1) + first_delta + 1,
        block_offset(second) - block_offset(first + 1),
    )
    suffix = substr(text, block_offset(second + 1) + first_delta + second_delta + 1)
    signature = xxhash64(length, first, second, prefix, middle, suffix)
    return (
        _repartition_texts(texts, column)
        .withColumn("cut", explode(array_literal(splits, "array<int>")))
        .withColumn("target_length", F.length(text) - first_delta - second_delta)
        .select(*texts.columns, signature.alias("signature"))
    )


def _candidates_by_deletion(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair the queries and targets that are equal after deleting up to two characters from each.

    Targets that yield the same variant by deleting the same positions align identically with any
    query, so only the best one is kept. The number of candidates per query is therefore bounded by
    the query's length, however many near-duplicate targets there are.
    """
    query_variants = _deletion_variants(queries, "query").select("form", "query")
    distinct_variants = query_variants.select("form").distinct()
    representatives = (
        _shuffle_join(_deletion_variants(targets, "text"), distinct_variants, "form")
        .groupBy("form", "first_cut", "second_cut")
        .agg(F.min(struct("choice", "text")).alias("target"))
    )
    return _shuffle_join(query_variants, representatives, "form").select(
        "query", "target.*"
    )


def _deletion_variants(texts: DataFrame, column: str) -> DataFrame:
    """Return one row per way of deleting up to two characters. Position 0 means no deletion."""
    first_pos = col("first_cut")
    second_pos = col("second_cut")
    return (
        _repartition_texts(texts, column)
        .withColumn("first_cut", explode(sequence(lit(0), F.length(column))))
        .withColumn("shorter", _delete_char(col(column), first_pos))
        .withColumn(
            "second_cut", explode(sequence(lit(0), greatest(first_pos - 1, lit(0))))
        )
        .withColumn("form", xxhash64(_delete_char(col("shorter"), second_pos)))
    )


def _delete_char(text: Column, position: Column) -> Column:
    return concat(F.left(text, position - 1), substr(text, position + 1))


def _shuffle_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Force a sort-merge join, as Spark would broadcast one side based on its pre-explode size."""
    return left.join(right.hint("merge"), key)


def _repartition_texts(texts: DataFrame, column: str) -> DataFrame:
    """Repartition to a fixed partition count, since the input size understates the exploded size."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(num_partitions, xxhash64(column))
