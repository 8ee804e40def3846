import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltally.llm import toxicity
from reeltally.llm.queries import toxicity_scores
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    make_random_text,
    collect_sorted_rows,
)

# Made-up insults for the test.
INSULTS = ("snarg", "blörf", "grumkin", "злюка")
LABELS_SCHEMA = "doc_id long, toxic int"


def corpus(size: int) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows where every fifth document contains an insult."""
    choose = random.Random(0).choice
    return [
        (n, make_random_text(n, 40, 300) + f" {choose(INSULTS)}" * (n % 5 == 0))
        for n in range(size)
    ]


def test_flags_unlabelled_toxic_text_but_not_clean_text(frame, with_clashing_columns):
    rows = [*corpus(1500), (None, "snarg"), (1500, None), (1501, ""), *corpus(10)]
    positive_ids = frame(
        [(n,) for n in [*range(0, 1500, 20), 0, None, -7]], "doc_id long"
    )
    config = toxicity.TrainingConfig(max_toxic=60, max_unlabelled=1000)
    model = toxicity.fit_toxicity(frame(rows, DOCS_SCHEMA), positive_ids, 0.2, config)

    long_text = make_random_text(0, 300_000, 300)
    toxic = [f"{long_text} “SNARG!”", "You Blörf.", "ЗЛЮКА", "grumkin", "grumkin"]
    clean = [long_text, None, "", "snargle", make_random_text(9999, 50, 300)]
    docs = frame([(None, text) for text in toxic + clean], DOCS_SCHEMA)
    scored = with_clashing_columns(
        lambda docs: toxicity.score_toxicity(docs, model), docs
    )
    assert [row.score >= 0.5 for row in scored] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_clean_class_risk_stays_non_negative():
    # Each labelled positive has a unique feature, so an unbiased risk estimate would overfit to -0.2.
    positive_mask = np.arange(100) < 10
    unlabelled_mask = np.ones(100, bool)
    indices = np.arange(10)
    config = toxicity.TrainingConfig(sparsity=0)
    weights, bias = toxicity.minimise_nn_pu_risk(
        indices, indices, positive_mask, unlabelled_mask, 0.3, config
    )
    losses = 1 / (1 + np.exp(-bias - np.append(weights, np.zeros(90))))
    assert losses.mean() - 0.3 * losses[:10].mean() > -0.01


@pytest.mark.parametrize(
    "size, labels, score", [(0, [], 0), (9, [(1, None)], 0), (9, [(0, 1)], 1)]
)
def test_scores_fall_back_to_prior_for_degenerate_training_data(
    frame, size, labels, score
):
    docs = frame(corpus(size), DOCS_SCHEMA)
    model = toxicity.fit_toxicity_on_labels(docs, frame(labels, LABELS_SCHEMA))
    scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([score] * size, abs=1e-9)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    scores = toxicity_scores(spark, str(data_root / "sf0.1"))
    rows_by_id = collect_by_id(scores)
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0)
        for n, row in rows_by_id.items()
    )
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    y_true = np.array([label["toxic"] for label in held_out])
    y_pred = np.array([rows_by_id[label["doc_id"]].predicted for label in held_out])
    assert y_true[y_pred == 1].mean() > 0.9 and y_pred[y_true == 1].mean() > 0.8

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)
