import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reeltally.frames import literal_frame
from reeltally.llm import pair_grid, perplexity
from reeltally.llm.pair_grid import PairCounts, unpack_column, hash_tokens
from reeltally.llm.perplexity import score_documents
from reeltally.llm.pitman_yor import (
    LanguageModel,
    resample_table_counts,
    train_language_model,
)
from reeltally.llm.queries import language_model_scores
from reeltally.llm.sql import UNIGRAM_SCORES
from tests.llm.support import DOCS_SCHEMA, collect_by_id, make_random_text, sql_rows


def chain(seed: int, n_words: int = 60) -> str:
    """Generate text from a Markov chain in which word i is usually followed by word i + 1."""
    rng, words = random.Random(seed), [0]
    for _ in range(n_words):
        words.append((words[-1] + 1) % 30 if rng.random() < 0.7 else rng.randrange(30))
    return " ".join(f"w{word}" for word in words)


TRAINING = [*map(chain, range(240)), None, "", "W1 once", chain(0)]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pair_grid, "CELL_BYTES", 7200)
        patch.setattr(pair_grid, "PENDING_PAIRS", 5)
        docs = literal_frame(spark, [(None, text) for text in TRAINING], DOCS_SCHEMA)
        return train_language_model(docs, burn_in=1, samples=2)


def get_bigrams(text):
    tokens = hash_tokens(pa.array([text], pa.string()))[0].tolist()
    return list(zip([0, *tokens], tokens))


def seating(spark, model, sample):
    """Read each bigram's (customer count, table count) for one sample of the saved model."""
    seats = collect_by_id(model.table(spark, "seats"), "cell")
    counts = {}
    cells = model.table(spark, "pairs").toArrow()
    for i, cell in enumerate(cells["cell"].to_pylist()):
        history = unpack_column(
            pa.table({"tables": [bytes(seats[cell].tables)]}), "tables"
        )
        tables = iter(history.reshape(len(model.samples), -1)[sample].tolist())
        for context, word, count in zip(*PairCounts.of(cells[i : i + 1]).spelled_out()):
            counts[context, word] = count, next(tables) if count > 1 else 1
    return counts


@pytest.mark.parametrize(
    "customers, strength, share", [(2, 1, 0.3), (7, 0.5, 0.9), (60, 20, 0.05)]
)
def test_resampling_matches_chinese_restaurant_process_posterior(
    customers, strength, share
):
    weights = {1: 1.0}
    for seated in range(1, customers):
        weights = {
            t: weights.get(t, 0) * (seated - t / 2)
            + weights.get(t - 1, 0) * (strength + (t - 1) / 2) * share
            for t in range(1, seated + 2)
        }
    rng = np.random.default_rng(0)
    tables = np.ones(20_000, np.int64)
    for _ in range(30):
        tables = resample_table_counts(
            rng, customers, tables, rng.gamma(2 * strength + tables) * share
        )
    expected = np.array(list(weights.values())) / sum(weights.values())
    actual = np.bincount(tables - 1, minlength=customers) / len(tables)
    assert actual == pytest.approx(expected, abs=0.015)


def test_model_stores_every_bigram_with_valid_table_count(spark, model):
    first, second = (seating(spark, model, sample) for sample in range(2))
    counts = Counter(pair for text in TRAINING for pair in get_bigrams(text))
    assert model.grid.side == 3 and LanguageModel.load(spark, model.path) == model
    assert {pair: count for pair, (count, _) in first.items()} == counts
    assert (
        all(1 <= tables <= count for count, tables in second.values())
        and first != second
    )
    assert model.samples[1].parent_customers == sum(
        tables for _, tables in second.values()
    )


def test_scores_average_probabilities_across_samples(
    spark, frame, model, monkeypatch, scattered
):
    monkeypatch.setattr(perplexity, "COPY_TOKENS", 2_000)
    parent_weights = {}
    for shard in model.table(spark, "lexicon").collect():
        weights = np.frombuffer(shard.weights).reshape(2, -1).T
        parent_weights.update(zip(np.frombuffer(shard["keys"], np.int64), weights))
    seatings = [seating(spark, model, sample) for sample in range(2)]

    def predict_prob(context, word, sample):
        strength, customers, tables = model.samples[sample]
        base_weight = (1 + tables / 2) / (model.n_words + 1)
        parent_prob = (parent_weights.get(word, [0, 0])[sample] + base_weight) / (
            1 + customers
        )
        context_counts = [
            counts for (u, _), counts in seatings[sample].items() if u == context
        ]
        customers, tables = np.sum([(0, 0), *context_counts], axis=0)
        count, word_tables = seatings[sample].get((context, word), (0, 0))
        return (count - word_tables / 2 + (strength + tables / 2) * parent_prob) / (
            strength + customers
        )

    unknown = -1
    for context in (0, get_bigrams("w3")[0][1], unknown):
        assert sum(
            predict_prob(context, w, 1) for w in [*parent_weights, unknown]
        ) == pytest.approx(1)

    texts = [
        chain(999),
        None,
        "",
        "unknown words w3 ONCE",
        "w1 " * 20_000,
        make_random_text(0, 200, 60),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = frame(rows, DOCS_SCHEMA).withColumns({"cell": lit("x"), "score": lit("x")})
    actual = collect_by_id(score_documents(docs, model, waves=2))
    assert set(actual) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        pairs = Counter(get_bigrams(text))
        probs = {
            pair: (predict_prob(*pair, 0) + predict_prob(*pair, 1)) / 2
            for pair in pairs
        }
        expected = sum(count * math.log10(probs[pair]) for pair, count in pairs.items())
        assert actual[doc_id].score == pytest.approx(expected)
        assert actual[doc_id].n_tokens == pairs.total()

    transitions = pairwise(int(word[1:]) for word in texts[0].split())
    probs = [
        1 / 62,
        *(0.71 if curr == (prev + 1) % 30 else 0.01 for prev, curr in transitions),
    ]
    assert actual[0].score == pytest.approx(np.log10(probs).sum(), rel=0.1)


def test_model_trained_on_empty_corpus_predicts_only_unknown_token(frame):
    empty_model = train_language_model(frame([], DOCS_SCHEMA), burn_in=0, samples=2)
    assert score_documents(frame([], DOCS_SCHEMA), empty_model).collect() == []
    assert score_documents(frame([(1, "a b")], DOCS_SCHEMA), empty_model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_docs(
    spark, sample_dir
):
    actual = collect_by_id(language_model_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 7 == 2) for n, row in actual.items()
    )
    training_ids = pa.table(
        {"doc_id": [n for n, row in actual.items() if not row.held_out]}
    )
    expected = sql_rows(sample_dir, UNIGRAM_SCORES, training_ids=training_ids)
    assert len(actual) == len(expected)
    for doc_id, *columns in expected:
        assert list(actual[doc_id][2:6]) == pytest.approx(columns, rel=1e-9)
    held_out = [row for row in actual.values() if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8
