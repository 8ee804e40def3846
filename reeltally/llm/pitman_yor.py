"""Train a hierarchical Pitman-Yor language model (Teh, 2006) with Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Every table contributes one customer to a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown word.

The sampler state is the table count for each word in each restaurant. These counts are
conditionally independent given an auxiliary gamma variable per restaurant and a sample of the
parent distribution. All grid cells can therefore resample in parallel, and even the largest
restaurant is distributed over many tasks. The discount is fixed at 0.5, which gives a closed-form
update that is exact for any count. The strength parameter of the context restaurants is sampled
along with the table counts.

A singleton pair always has exactly one table, so the sweeps only resample repeated pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from reeltally.llm.batches import lengths_to_offsets, pack, unpack
from reeltally.llm.pair_grid import (
    CONTEXTS,
    PAIRS_SCHEMA,
    ROLES,
    WORDS,
    Grid,
    PairCounts,
    unpack_column,
    pack_row,
    sum_by,
    filter_by_role,
)
from reeltally.llm.workspace import workspace
from reeltally.models.special import log_gamma
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import resolve_output_path, write_table

DISCOUNT = 0.5
PARENT_STRENGTH = 1.0
# Candidate strength values for the context restaurants, with a uniform prior.
STRENGTHS = np.geomspace(0.01, 1e5, 57)

SEATING_SCHEMA = f"{PAIRS_SCHEMA}, tables binary"
# Per word: its count; its singleton-pair table counts as a context (single_own) and as a word
# (single_served); and, per retained sample, its total table count as a context and its parent weight.
_WORD_COUNTS_SCHEMA = (
    "shard long, keys binary, counts binary, single_own binary, single_served binary"
)
LEXICON_SCHEMA = "shard long, keys binary, counts binary, own binary, weights binary"
_STATE_SCHEMA = (
    f"{_WORD_COUNTS_SCHEMA}, own binary, weights binary, masses binary, asked binary, askers binary,"
    " sums array<double>"
)
_TALLIES_SCHEMA = (
    "shard long, keys binary, tables binary, counts binary, cell long, role string"
)
REPLIES_SCHEMA = "cell long, role string, shard long, values binary"


class Sample(NamedTuple):
    """The strength and parent restaurant totals of one Gibbs sample."""

    strength: float
    parent_customers: int
    parent_tables: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, backed by Parquet tables under ``path`` that grow with the corpus."""

    path: str
    grid: Grid
    n_tokens: int
    n_words: int
    samples: tuple[Sample, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        samples = tuple(Sample(*sample) for sample in metadata["samples"])
        return cls(
            path,
            Grid(metadata["side"]),
            metadata["n_tokens"],
            metadata["n_words"],
            samples,
        )

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        schema = {
            "pairs": PAIRS_SCHEMA,
            "seats": "cell long, tables binary",
            "lexicon": LEXICON_SCHEMA,
        }[name]
        return spark.read.schema(schema).parquet(f"{self.path}/{name}")


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row and save the model to a new folder at ``path``.

    Texts are tokenized into words, with A to Z lower-cased, plus one end-of-text token per row. A
    null text yields only that token. Rows are not deduplicated. After ``burn_in`` sweeps, the next
    ``samples`` states are retained. The model depends on the texts and the seed, but not on how the
    input is partitioned.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must be at least 0, and samples at least 1")
    spark = docs.sparkSession
    folder = Folder(spark, resolve_output_path(spark, path, "language-model"))
    sampler = _Sampler(Grid.for_texts(docs), burn_in, seed)
    rng = np.random.default_rng(seed)
    with workspace(spark, "seating") as work:
        pairs = write_table(sampler.grid.count_pairs(docs), folder / "pairs")
        word_counts = pairs.mapInArrow(sampler.tally, _TALLIES_SCHEMA).groupBy("shard")
        word_counts = word_counts.applyInArrow(
            _aggregate_word_counts, f"{_WORD_COUNTS_SCHEMA}, sums array<long>"
        )
        state = work.save("state", word_counts)
        n_tokens, n_words = map(int, _aggregate_sums(state, 2))
        seating = work.save("seats", pairs.mapInArrow(_init_seating, SEATING_SCHEMA))

        chain, parent_tables = [], n_words
        for sweep in range(burn_in + samples):
            base_rate = rng.gamma(PARENT_STRENGTH / DISCOUNT + parent_tables) / (
                n_words + 1
            )
            tallies = seating.mapInArrow(sampler.tally, _TALLIES_SCHEMA).groupBy(
                "shard"
            )
            state = (
                state.drop("masses", "asked", "askers")
                .groupBy("shard")
                .cogroup(tallies)
            )
            state = work.save(
                "state",
                state.applyInArrow(sampler.parent(sweep, base_rate), _STATE_SCHEMA),
            )
            parent_customers, parent_tables, total_mass, *log_likelihoods = (
                _aggregate_sums(state, 3 + len(STRENGTHS))
            )
            strength = STRENGTHS[
                np.argmax(log_likelihoods + rng.gumbel(size=len(STRENGTHS)))
            ]
            chain.append(
                Sample(float(strength), int(parent_customers), int(parent_tables))
            )
            if len(chain) < burn_in + samples:
                total_mass += _sample_unoccupied_mass(rng, base_rate, None)
                replies = state.select(
                    "shard", "counts", "own", "masses", "asked", "askers"
                )
                replies = replies.mapInArrow(
                    partial(sampler.reply, sweep, strength, total_mass), REPLIES_SCHEMA
                )
                seating = seating.groupBy("cell").cogroup(replies.groupBy("cell"))
                seating = work.save(
                    "seats",
                    seating.applyInArrow(sampler.children(sweep), SEATING_SCHEMA),
                )

        seating.select("cell", "tables").write.parquet(folder / "seats")
        state.select("shard", "keys", "counts", "own", "weights").write.parquet(
            folder / "lexicon"
        )
    sizes = {"side": sampler.grid.side, "n_tokens": n_tokens, "n_words": n_words}
    folder.write_text("model.json", json.dumps({**sizes, "samples": chain[burn_in:]}))
    return LanguageModel.load(spark, folder.path)


def resample_table_counts(
    rng: np.random.Generator,
    customers: np.ndarray,
    tables: np.ndarray,
    rate: np.ndarray | float,
) -> np.ndarray:
    """Resample the table count of each word with one Gibbs step.

    ``rate`` is the restaurant's gamma variable times the word's probability in the parent. The
    seatings of c customers at t tables have total weight (2c-t-1)! / ((t-1)! (c-t)!) * (2 rate)^t.
    Writing the first factorial as a gamma integral gives a binomial distribution for t - 1.
    """
    aux_gamma = rng.gamma(2 * customers - tables)
    return 1 + rng.binomial(customers - 1, 2 * rate / (2 * rate + aux_gamma))


def _sample_unoccupied_mass(rng: np.random.Generator, rate: float, size: int | None):
    """Sample the mass of a word's unoccupied tables from an inverse Gaussian distribution."""
    return rng.wald(rate / 2, rate**2 / 2, size)


def _aggregate_sums(state: DataFrame, size: int) -> np.ndarray:
    sums = dict(state.select(posexplode("sums")).groupBy("pos").sum("col").collect())
    return np.array([sums.get(pos, 0) for pos in range(size)])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _sum_tallies_by_key(
    tallies: pa.Table, keys: np.ndarray, role: str, column: str
) -> np.ndarray:
    tallies = filter_by_role(tallies, role)
    key_idx = np.searchsorted(keys, unpack_column(tallies, "keys"))
    return sum_by(key_idx, unpack_column(tallies, column), len(keys))


def _aggregate_word_counts(tallies: pa.Table) -> pa.Table:
    keys = np.unique(unpack_column(tallies, "keys"), return_counts=True)[0]
    counts = _sum_tallies_by_key(tallies, keys, WORDS, "counts")
    return pack_row(
        shard=tallies["shard"][0].as_py(),
        keys=keys,
        counts=counts,
        single_own=_sum_tallies_by_key(tallies, keys, CONTEXTS, "tables"),
        single_served=_sum_tallies_by_key(tallies, keys, WORDS, "tables"),
        sums=[counts.sum(), len(keys)],
    )


def _init_seating(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        pairs = PairCounts.of(row)
        repeated_pairs = PairCounts.tally(
            *(column[pairs.counts > 1] for column in pairs.spelled_out())
        )
        tables = (repeated_pairs.counts**DISCOUNT).astype(np.int64)
        cell = row["cell"][0].as_py()
        yield from pack_row(
            cell=cell, **repeated_pairs._asdict(), tables=tables
        ).to_batches()


def _strength_log_likelihoods(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log likelihood of each value in ``STRENGTHS``, given customer and table counts."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        lengths, frequencies = np.unique(lengths, return_counts=True)
        return (
            log_gamma(starts[:, None] + lengths) - log_gamma(starts[:, None] + 1)
        ) @ frequencies

    return sum_log_rising_factorials(
        STRENGTHS / DISCOUNT, tables
    ) - sum_log_rising_factorials(STRENGTHS, customers)


@dataclass(frozen=True)
class _Sampler:
    """Stages of a Gibbs sweep. Columns with a sample history store the latest sample last."""

    grid: Grid
    burn_in: int
    seed: int

    def tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word's table and token counts to its shard.

        Table counts come from the latest sample if there is one, otherwise from singleton pairs.
        """
        for row in _iter_rows(batches):
            pairs = PairCounts.of(row)
            has_tables = "tables" in row.column_names
            tables = (
                unpack_column(row, "tables")[-len(pairs.codes) :]
                if has_tables
                else pairs.counts == 1
            )
            for role, keys in zip(ROLES, pairs):
                sum_by_key = partial(sum_by, pairs.places(role), size=len(keys))
                sums = {
                    "tables": sum_by_key(tables),
                    "counts": sum_by_key(pairs.counts),
                }
                yield self.grid.to_shards(row["cell"][0].as_py(), role, keys, **sums)

    def parent(self, sweep: int, base_rate: float):
        """Return a function that resamples each word's table count and mass in the parent."""

        def resample_parent(state: pa.Table, tallies: pa.Table) -> pa.Table:
            rng = self._random(sweep, 0, state["shard"])
            keys = unpack_column(state, "keys")
            context_tables = unpack_column(state, "single_own") + _sum_tallies_by_key(
                tallies, keys, CONTEXTS, "tables"
            )
            customers = unpack_column(state, "single_served") + _sum_tallies_by_key(
                tallies, keys, WORDS, "tables"
            )
            tables = np.ones_like(customers)
            is_repeated = customers > 1
            for _ in range(4):
                tables[is_repeated] = resample_table_counts(
                    rng, customers[is_repeated], tables[is_repeated], base_rate
                )
            weights = customers - DISCOUNT * tables
            masses = rng.gamma(weights) + _sample_unoccupied_mass(
                rng, base_rate, len(keys)
            )
            requested_keys, sizes = unpack(tallies["keys"], np.int64)
            is_word = tallies["role"].to_numpy() == WORDS
            log_likelihoods = _strength_log_likelihoods(
                unpack_column(state, "counts"), context_tables
            )
            return pack_row(
                shard=state["shard"][0].as_py(),
                **{
                    name: unpack_column(state, name)
                    for name in ("keys", "counts", "single_own", "single_served")
                },
                own=self._remember(state, "own", context_tables, sweep),
                weights=self._remember(state, "weights", weights, sweep),
                masses=masses,
                asked=np.searchsorted(keys, requested_keys),
                askers=np.c_[tallies["cell"].to_numpy(), is_word, sizes],
                sums=[
                    float(customers.sum()),
                    float(tables.sum()),
                    masses.sum(),
                    *log_likelihoods,
                ],
            )

        return resample_parent

    def reply(
        self,
        sweep: int,
        strength: float,
        total_mass: float,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Send each context's gamma variable and each word's probability back to the cells."""
        for row in _iter_rows(batches):
            parent_probs = unpack_column(row, "masses", float) / total_mass
            requested_idx = unpack_column(row, "asked")
            context_tables = unpack_column(row, "own")[-len(parent_probs) :]
            gammas = self._random(sweep, 1, row["shard"]).gamma(
                strength / DISCOUNT + context_tables
            )
            cells, is_word, sizes = unpack_column(row, "askers").reshape(-1, 3).T
            values = np.where(
                np.repeat(is_word, sizes),
                parent_probs[requested_idx],
                gammas[requested_idx],
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "role": pa.array(ROLES).take(is_word),
                    "shard": pa.repeat(row["shard"][0], len(cells)),
                    "values": pack(values, lengths_to_offsets(sizes)),
                }
            )

    def children(self, sweep: int):
        """Return a function that resamples the table count of every repeated pair in a cell."""

        def resample_children(seating: pa.Table, replies: pa.Table) -> pa.Table:
            pairs = PairCounts.of(seating)
            rng = self._random(sweep, 2, seating["cell"])
            gammas, parent_probs = (
                unpack_column(filter_by_role(replies, role), "values", float)[
                    pairs.places(role)
                ]
                for role in ROLES
            )
            tables = unpack_column(seating, "tables")[-len(pairs.codes) :]
            tables = resample_table_counts(
                rng, pairs.counts, tables, gammas * parent_probs
            )
            history = self._remember(seating, "tables", tables, sweep + 1)
            return pack_row(
                cell=seating["cell"][0].as_py(), **pairs._asdict(), tables=history
            )

        return resample_children

    def _remember(
        self, row: pa.Table, column: str, latest: np.ndarray, sample_idx: int
    ) -> np.ndarray:
        if sample_idx <= self.burn_in:
            return latest
        return np.concatenate([unpack_column(row, column, latest.dtype), latest])

    def _random(
        self, sweep: int, step: int, partition_id: pa.Array
    ) -> np.random.Generator:
        """Return a deterministically seeded generator so task retries draw the same values."""
        return np.random.default_rng(
            [self.seed, 1 + sweep, step, partition_id[0].as_py()]
        )
