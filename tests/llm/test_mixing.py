import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reeltally.llm import mixing
from reeltally.llm.queries import compute_production_targets, source_mix
from tests.llm.support import collect_by_id, collect_sorted_rows, words_of

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, target double"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)}, {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if weights[s] * scale > 2 * sizes[s]
        }
        if not newly_capped:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= newly_capped


def test_targets_use_code_point_order_and_redistribute_excess(frame):
    sizes = {"b": 900, "B": 10, "a": 400, None: 700, "😀": 3000, "￿": 50, "": 0}
    actual = compute_production_targets(
        frame(list(sizes.items()), "source string, source_size long")
    )
    assert {row.source: row.target for row in actual.collect()} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_tilted_rates_match_targets_and_sampled_sizes_approximate_them(
    frame, scattered
):
    rng = random.Random(0)
    ratios = {"rare": 0.02, "half": 0.5, None: 1.4, "most": 2.9, "full": 5}
    sources = [*ratios, "unlisted"]
    rows = [(n, sources[n % 6], int(rng.lognormvariate(4, 1)) + 1) for n in range(1800)]
    totals = {s: sum(size for _, source, size in rows if source == s) for s in ratios}
    targets = frame([(s, float(ratios[s] * totals[s])) for s in ratios], TARGETS_SCHEMA)
    mixed = mixing.mix_sources(
        frame(rows, DOC_SIZES_SCHEMA), targets, col("size"), max_copies=3
    ).collect()
    assert len(mixed) == len(rows) and all(
        abs(row.copies - row.rate) < 1 for row in mixed
    )
    assert not any(row.copies for row in mixed if row.source == "unlisted")
    for source, ratio in ratios.items():
        source_rows, target = [row for row in mixed if row.source == source], min(
            ratio, 3
        ) * totals[source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_raises_when_fit_does_not_converge(frame, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    docs = frame([(1, "a", 90)], DOC_SIZES_SCHEMA)
    targets = frame([("a", 9.0)], TARGETS_SCHEMA)
    with pytest.raises(RuntimeError, match="converge"):
        mixing.mix_sources(docs, targets, col("size"))


def test_handles_edge_case_rows_without_broadcast(
    frame, monkeypatch, with_clashing_columns
):
    monkeypatch.setattr("reeltally.operators.joins.BROADCAST_BYTES", -1)
    rows = [
        (None, "a", 10**9),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "void", 0),
    ]
    targets = frame([("a", 3e9), ("void", 0.0), ("absent", 9.0)], TARGETS_SCHEMA)
    copies = with_clashing_columns(
        lambda docs: mixing.repeat_copies(
            mixing.mix_sources(docs, targets, col("size"))
        ),
        frame(rows, DOC_SIZES_SCHEMA),
    )
    assert Counter(row.doc_id for row in copies) == {None: 2, 1: 4, 2: 1}


def test_handles_empty_input(frame):
    docs = frame([], DOC_SIZES_SCHEMA)
    size = col("size")
    targets = compute_production_targets(mixing.compute_source_sizes(docs, size))
    assert mixing.mix_sources(docs, targets, size).collect() == []


def test_query_meets_targets_without_python_udfs_for_any_partitioning(
    spark, sample_dir, set_conf
):
    mixed = source_mix(spark, sample_dir)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    actual = collect_by_id(mixed)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row, size = actual[doc["doc_id"]], len(words_of(doc["text"]))
        assert row.size == size and row.taken in (0, size, 2 * size)
        sizes[doc["source"]] += size
        sampled_sizes[doc["source"]] += row.taken
    targets = compute_expected_targets(sizes)
    assert {row.source: row.source_size for row in actual.values()} == sizes
    assert {row.source: row.target for row in actual.values()} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.05)
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert collect_sorted_rows(source_mix(spark, sample_dir)) == collect_sorted_rows(
        mixed
    )
