"""Distributed document scoring with a Pitman-Yor model too large for a single machine.

Each token is shuffled to the grid cell that holds its pair. The cell looks up the required word
statistics from their shards, averages the predictive probability over the retained Gibbs samples,
and returns one partial sum per document, in the same packed format as the tokens. To handle skew,
hot cells are replicated and their tokens are split across the replicas.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
)

from reeltally.frames import literal_frame
from reeltally.llm.batches import (
    lengths_to_offsets,
    pack,
    run_offsets,
    slice_batches_by_text,
    unpack,
)
from reeltally.llm.corpus import select_texts_with_id, deduplicate_by_id
from reeltally.llm.pair_grid import (
    CELL_BYTES,
    CONTEXTS,
    ROLES,
    PairCounts,
    partition_values,
    unpack_column,
    hash_tokens,
    filter_by_role,
)
from reeltally.llm.pitman_yor import (
    DISCOUNT,
    PARENT_STRENGTH,
    REPLIES_SCHEMA,
    LanguageModel,
)
from reeltally.llm.words import mix
from reeltally.llm.workspace import workspace
from reeltally.storage.scratch import materialize

# Target number of tokens scored by each cell replica.
COPY_TOKENS = 2_000_000
# Maximum number of cells to replicate, which bounds the list collected to the driver.
BUSY_CELLS = 1_000_000
_CHUNK_TOKENS = 250_000

_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": float,
    "score": float,
}


def score_documents(docs: DataFrame, model: LanguageModel, waves: int = 3) -> DataFrame:
    """Return each document's ``score`` (log10 probability of its full text) and ``perplexity``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
    probability under a unigram model with add-one smoothing. All out-of-vocabulary words are treated
    as the same unknown word. A null text is treated as empty and has only the end-of-text token.
    Rows without an id are excluded, and the rest are deduplicated by id.

    Cells are processed in ``waves`` passes, each of which reads all texts. More waves use less disk.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(deduplicate_by_id(docs))
    with workspace(spark, "perplexity") as work:
        scorer = _Scorer(
            model, _count_cell_replicas(texts, model), min(waves, model.grid.n_cells)
        )
        partial_scores = [
            work.save(f"wave{n}", scorer.wave(texts, n)) for n in range(scorer.waves)
        ]
        sums = [F.sum(name).alias(name) for name in _SUM_DTYPES]
        scores = reduce(DataFrame.union, partial_scores).groupBy("doc_id").agg(*sums)
        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return materialize(scores.withColumn("perplexity", perplexity))


def _sum_partial_scores(parts: pa.Table) -> pa.Table:
    """Sum the partial scores from all cells for one partition of the documents."""
    doc_idx, doc_ids = pd.factorize(unpack_column(parts, "doc_id"))
    sums = {
        name: np.bincount(doc_idx, unpack_column(parts, name, dtype)).astype(dtype)
        for name, dtype in _SUM_DTYPES.items()
    }
    return pa.table({"doc_id": doc_ids, **sums})


def _count_cell_replicas(texts: DataFrame, model: LanguageModel) -> pd.Series:
    """Return the replica count for each cell that needs more than one replica."""

    def count_cell_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text(batches):
            tokens, _ = hash_tokens(batch["text"])
            counts = np.bincount(model.grid.cells(np.roll(tokens, 1), tokens))
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "tokens": counts[counts > 0]}
            )

    hot_cells = (
        texts.select("text")
        .mapInArrow(count_cell_tokens, "cell long, tokens long")
        .groupBy("cell")
        .agg(ceil(F.sum("tokens") / COPY_TOKENS).alias("copies"))
        .where("copies > 1")
        .orderBy(desc("copies"), "cell")
        .limit(BUSY_CELLS)
    )
    return pd.Series(dict(hot_cells.collect()), dtype=np.int64)


@dataclass(frozen=True)
class _Scorer:
    """Stages of the scoring pipeline. Replica n of a cell has the id ``cell + n * n_cells``."""

    model: LanguageModel
    copies: pd.Series
    waves: int

    def wave(self, texts: DataFrame, wave: int) -> DataFrame:
        spark = texts.sparkSession
        schema = "cell long, contexts binary, words binary, doc_ids binary"
        tokens = texts.mapInArrow(partial(self.deal, wave), schema).repartition("cell")
        requests = tokens.groupBy("cell").applyInArrow(
            lambda rows: self.ask(rows),
            "shard long, keys binary, cell long, role string",
        )
        lexicon = self.model.table(spark, "lexicon").groupBy("shard")
        model_data = lexicon.cogroup(requests.groupBy("shard"))
        model_data = model_data.applyInArrow(
            lambda shard, shard_requests: self.answer(shard, shard_requests),
            REPLIES_SCHEMA,
        )

        replica_counts = literal_frame(
            spark, list(self.copies.items()), "cell long, copies long"
        )
        replica_idx = explode(sequence(lit(0), coalesce("copies", lit(1)) - 1))
        salted_cell = col("cell") + col("copy") * self.model.grid.n_cells
        for name in ("pairs", "seats"):
            cells = self.model.table(spark, name).where(
                col("cell") % self.waves == wave
            )
            cells = cells.join(broadcast(replica_counts), "cell", "left").withColumn(
                "copy", replica_idx
            )
            cells = cells.withColumns({"cell": salted_cell, "role": lit(name)}).drop(
                "copies", "copy"
            )
            model_data = model_data.unionByName(cells, allowMissingColumns=True)

        schema = ", ".join(
            ["share long", *(f"{name} binary" for name in ("doc_id", *_SUM_DTYPES))]
        )
        cogrouped = tokens.groupBy("cell").cogroup(model_data.groupBy("cell"))
        partial_scores = cogrouped.applyInArrow(
            lambda cell_tokens, cell_data: self.score(cell_tokens, cell_data), schema
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return partial_scores.groupBy("share").applyInArrow(_sum_partial_scores, schema)

    def deal(
        self, wave: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        grid = self.model.grid
        replica_counts = np.ones(grid.n_cells, np.uint32)
        replica_counts[self.copies.index.to_numpy(np.int64)] = self.copies
        for batch in slice_batches_by_text(batches, CELL_BYTES):
            words, counts = hash_tokens(batch["text"])
            contexts = np.roll(words, 1)
            cells = grid.cells(contexts, words)
            selected = np.flatnonzero(cells % self.waves == wave)
            cells = cells[selected]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)[selected]
            cells += (mix(doc_ids.view(np.uint64)) % replica_counts[cells]).view(
                np.int64
            ) * grid.n_cells
            yield partition_values(
                "cell",
                cells,
                contexts=contexts[selected],
                words=words[selected],
                doc_ids=doc_ids,
            )

    def ask(self, tokens: pa.Table) -> pa.Table:
        build_requests = partial(self.model.grid.to_shards, tokens["cell"][0].as_py())
        return pa.Table.from_batches(
            [
                build_requests(role, np.sort(pd.unique(unpack_column(tokens, role))))
                for role in ROLES
            ]
        )

    def answer(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up each key's count and per-sample table counts (contexts) or weights (words)."""
        keys = unpack_column(shard, "keys")
        n_samples = len(self.model.samples)
        stats = np.zeros((2, len(keys) + 1, 1 + n_samples))
        stats[:, :-1, 0] = unpack_column(shard, "counts")
        stats[0, :-1, 1:] = (
            unpack_column(shard, "weights", float).reshape(n_samples, -1).T
        )
        stats[1, :-1, 1:] = unpack_column(shard, "own").reshape(n_samples, -1).T
        requested_keys, sizes = unpack(requests["keys"], np.int64)
        is_context = np.repeat(requests["role"].to_numpy() == CONTEXTS, sizes).astype(
            int
        )
        values = pack(
            stats[is_context, pd.Index(keys).get_indexer(requested_keys)],
            lengths_to_offsets(sizes),
        )
        return requests.select(["cell", "role", "shard"]).append_column(
            "values", values
        )

    def score(self, tokens: pa.Table, model_data: pa.Table) -> pa.Table:
        model = self.model
        strength, parent_customers, parent_tables = np.array(model.samples, float).T
        (context_idx, contexts), (word_idx, words) = (
            pd.factorize(unpack_column(tokens, role), sort=True) for role in ROLES
        )
        context_stats, word_stats = (
            unpack_column(filter_by_role(model_data, role), "values", float).reshape(
                -1, 1 + len(strength)
            )
            for role in ROLES
        )
        normalizers = strength + context_stats[:, :1]
        backoff_weights = strength + DISCOUNT * context_stats[:, 1:]
        base_mass = (PARENT_STRENGTH + DISCOUNT * parent_tables) / (model.n_words + 1)
        parent_probs = (word_stats[:, 1:] + base_mass) / (
            PARENT_STRENGTH + parent_customers
        )

        pairs = PairCounts.of(filter_by_role(model_data, "pairs"))
        tables = np.ones((len(pairs.codes), len(strength)))
        sampled_tables = unpack_column(filter_by_role(model_data, "seats"), "tables")
        tables[pairs.counts > 1] = sampled_tables.reshape(len(strength), -1).T
        # Unseen pairs get index -1, which selects the trailing row of zeros.
        weights = np.vstack(
            [pairs.counts[:, None] - DISCOUNT * tables, np.zeros(len(strength))]
        )
        model_context_idx = pd.Index(pairs.contexts).get_indexer(contexts)
        model_word_idx = pd.Index(pairs.words).get_indexer(words)
        codes = pd.Index(pairs.codes)
        scores = np.empty(len(word_idx))
        for start in range(0, len(scores), _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            u, w = context_idx[chunk], word_idx[chunk]
            code = model_context_idx[u] * len(pairs.words) + model_word_idx[w]
            pair_idx = codes.get_indexer(np.where(model_word_idx[w] < 0, -1, code))
            probs = (
                weights[pair_idx] + backoff_weights[u] * parent_probs[w]
            ) / normalizers[u]
            scores[chunk] = np.log10(probs.mean(axis=1))

        doc_ids = unpack_column(tokens, "doc_ids")
        counts = word_stats[:, 0]
        doc_offsets = run_offsets(doc_ids)
        base_scores = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
        token_metrics = (counts > 0)[word_idx], base_scores[word_idx], scores
        sums = [
            np.diff(doc_offsets),
            *(np.add.reduceat(values, doc_offsets[:-1]) for values in token_metrics),
        ]
        doc_ids = doc_ids[doc_offsets[:-1]]
        partition_ids = mix(doc_ids.view(np.uint64)) % (
            model.grid.n_cells + int(self.copies.sum())
        )
        partition_ids = partition_ids.view(np.int64) // self.waves
        return pa.table(
            partition_values(
                "share", partition_ids, doc_id=doc_ids, **dict(zip(_SUM_DTYPES, sums))
            )
        )
