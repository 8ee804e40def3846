"""Helpers for building small test corpora and collecting results. Generated text is synthetic."""

import random
import re
from pathlib import Path

import duckdb

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str, **extra_tables) -> list[tuple]:
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    for name, table in extra_tables.items():
        connection.register(name, table)
    return sorted(connection.sql(sql).fetchall(), key=repr)
