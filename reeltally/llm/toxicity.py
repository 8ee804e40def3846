"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but seldom confirm clean ones. Non-negative positive-unlabelled
(nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) needs no negative examples: the loss on
clean text is estimated as the loss on unlabelled text minus the class prior times the loss on toxic
text. This estimate is constrained to be non-negative to prevent overfitting.

The model is linear in binary bag-of-words features, so a toxic word has the same weight regardless
of document length. Spark selects the words that are more common in toxic text, NumPy fits their
weights, and scoring is a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
)

from reeltally.llm.batches import (
    list_column,
    lengths_to_offsets,
    row_indices,
    run_offsets,
    slice_batches_by_text,
    sliced_udf,
    unpack,
)
from reeltally.llm.corpus import select_texts_with_id, sanitized_text
from reeltally.llm.words import LETTER, NUMBER, find_runs, hash_spans, decode_utf8
from reeltally.llm.workspace import workspace

# Feature selection thresholds: the minimum number of toxic examples containing a feature, and its
# minimum likelihood-ratio statistic against the unlabelled text.
MIN_EXAMPLES = 2
MIN_EVIDENCE = 10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters.

    At most ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled documents are sampled by id
    hash. Only their ``max_features`` candidate features are collected, never their texts.
    """

    max_toxic: int = 5_000
    max_unlabelled: int = 25_000
    max_features: int = 2_000
    sparsity: float = 0.03
    steps: int = 500
    step_size: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: word hashes, their weights, and a bias (the log odds with no matches)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices = _match_features(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[feature_indices], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with the ``docs`` listed in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. Rows with a null ``doc_id`` are
    ignored, and the rest are deduplicated by id. If there are no toxic examples, or the prior is 0
    or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    with workspace(docs.sparkSession, "toxicity") as ws:
        sample = ws.save(
            "sample",
            _sample_training_docs(select_texts_with_id(docs), toxic_ids, config),
        )
        n_toxic, n_unlabelled = sample.agg(
            count_if("toxic"), count_if("unlabelled")
        ).first()
        if not n_toxic or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        features = _select_features(sample, n_toxic, n_unlabelled, config.max_features)
        features_udf = sliced_udf(
            lambda texts: _feature_index_lists(features, texts), "array<int>"
        )
        examples = sample.select("toxic", "unlabelled", features_udf("text")).toArrow()
    toxic, unlabelled, indices = (
        column.combine_chunks() for column in examples.columns
    )
    rows = row_indices(indices.value_lengths().to_numpy())
    columns = indices.flatten().to_numpy()
    weights, bias = minimise_nn_pu_risk(
        rows, columns, np.asarray(toxic), np.asarray(unlabelled), prior, config
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], weights[nonzero], bias)


def fit_toxicity_on_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a labelled random sample: ``toxic = 1`` marks positives, whose rate is the prior.

    Labels of 0 only affect the prior. Null labels and labels for ids not in ``docs`` are ignored.
    """
    labels = labels.select("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity(docs, labels.where("toxic = 1"), prior, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``, based only on each row's full ``text``.

    Null and empty texts score the same as any text with no toxic features. Duplicate rows are kept.
    """
    score_udf = sliced_udf(lambda texts: pa.array(model.score(texts)), "double")
    return docs.withColumn(output_col, score_udf(sanitized_text()))


def minimise_nn_pu_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    toxic: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimising the nnPU risk with sigmoid loss, using projected Adam.

    ``rows`` and ``columns`` are the COO indices of the binary feature matrix. Weights are kept
    non-negative so that padding can't lower a score, and an L1 penalty drops redundant features.
    """
    toxic_weights = prior * toxic / toxic.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    clean_weights = unlabelled_weights - toxic_weights
    n_features = columns.max(initial=-1) + 1
    penalty = config.sparsity * prior / toxic.sum()
    parameters = np.append(np.zeros(n_features), _logit(prior))
    moment1, moment2 = np.zeros((2, n_features + 1))
    for step in range(1, config.steps + 1):
        probs = _sigmoid(
            parameters[-1] + np.bincount(rows, parameters[columns], len(toxic))
        )
        # A negative risk on clean text indicates overfitting, so switch to gradient ascent on it.
        overfit = clean_weights @ probs < 0
        logit_grads = (
            probs
            * (1 - probs)
            * (-clean_weights if overfit else clean_weights - toxic_weights)
        )
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], n_features) + penalty,
            logit_grads.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= config.step_size * (1 - step / config.steps) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sample_training_docs(
    texts: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    ids = texts.select("doc_id").distinct()

    def sample_ids(candidate_ids: DataFrame, size: int, role: str) -> DataFrame:
        sampled_ids = candidate_ids.orderBy(xxhash64(lit(config.seed), "doc_id")).limit(
            size
        )
        return sampled_ids.withColumn("role", lit(role))

    confirmed_ids = ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = sample_ids(confirmed_ids, config.max_toxic, "toxic")
    sampled_ids = sampled_ids.union(
        sample_ids(ids, config.max_unlabelled, "unlabelled")
    )
    role_flags = [
        bool_or(col("role") == role).alias(role) for role in ("toxic", "unlabelled")
    ]
    sampled_docs = texts.join(broadcast(sampled_ids), "doc_id")
    return sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"), *role_flags)


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int
) -> np.ndarray:
    """Select the features most overrepresented in toxic versus unlabelled documents by G-test."""
    counts = (
        sample.mapInArrow(_count_features, "feature long, toxic long, unlabelled long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
    )
    toxic_rate = col("toxic") / (n_toxic + 1)
    base_rate = (col("unlabelled") + 1) / (n_unlabelled + 2)
    divergence = toxic_rate * log(toxic_rate / base_rate) + (1 - toxic_rate) * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    g_statistic = 2 * n_toxic * divergence
    is_candidate = (
        (col("toxic") >= MIN_EXAMPLES)
        & (toxic_rate > base_rate)
        & (g_statistic >= MIN_EVIDENCE)
    )
    top_features = (
        counts.where(is_candidate)
        .orderBy(desc(g_statistic), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text(batches):
        rows, hashes = _extract_features(batch["text"])
        codes, features = pd.factorize(hashes)
        rows, codes = _distinct_pairs(rows, codes)
        counts = {
            role: np.bincount(
                codes[np.asarray(batch[role])[rows]], minlength=len(features)
            )
            for role in ("toxic", "unlabelled")
        }
        yield pa.record_batch({"feature": features, **counts})


def _feature_index_lists(features: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, feature_indices = _match_features(texts, features)
    return list_column(
        feature_indices.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased alphanumeric token."""
    data, sizes = unpack(pc.utf8_lower(texts), np.uint8)
    _, classes, offsets = decode_utf8(data)
    n_characters = np.diff(np.searchsorted(offsets, lengths_to_offsets(sizes)))
    starts, ends, counts = find_runs(
        (classes == LETTER) | (classes == NUMBER), n_characters
    )
    return row_indices(counts), hash_spans(data, offsets[starts], offsets[ends]).view(
        np.int64
    )


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs for ``features`` found in ``texts``."""
    rows, hashes = _extract_features(texts)
    feature_indices = pd.Index(features).get_indexer(hashes)
    return _distinct_pairs(
        rows[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | codes)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-12), 1 - 1e-12)
    return float(np.log(probability / (1 - probability)))
