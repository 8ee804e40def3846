import textwrap
from importlib.resources import files

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from reeltally.llm import licenses
from reeltally.llm.known_licenses import TEXTS, iter_known_texts
from reeltally.llm.queries import document_licenses
from tests.llm.support import DOCS_SCHEMA, collect_by_id, make_random_text

CATALOGUE_SCHEMA = "license string, text string"


def canonicalize(text: str) -> str:
    return " ".join(word for line in licenses.canonicalize_lines(text) for word in line)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The  LICENCE,\r\n“as-is” & more", "the license as is and more"),
        ("sub-license sublicence", "sub license sub license"),
        ("Licencees relicenced licencing", "licensees relicensed licensing"),
        ("sublicences sub-licenses", "sub licenses sub licenses"),
        (" * Copyright (C) 2020 Someone\n\nAll rights reserved.\n1. Use it", "use it"),
        ("© Someone\n(c) 1999 Another\n(c) third clause", "third clause"),
        ("the above\ncopyright notice", "the above copyright notice"),
    ],
)
def test_canonical_forms(text, expected):
    assert canonicalize(text) == expected


def test_canonical_texts_are_unambiguous_and_independent_of_line_wrapping():
    text_license_pairs = {
        (canonicalize(text), name) for name, text in iter_known_texts()
    }
    assert len(text_license_pairs) == len(dict(text_license_pairs))
    for text in TEXTS.values():
        for width in range(20, 90):
            wrapped = [
                textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
            ]
            if all(len(word) <= width for word in text.split()):
                assert canonicalize("\n\n".join(wrapped)) == canonicalize(text)


def test_detects_full_and_embedded_licenses_but_not_modified_ones(frame):
    # The copyright holders are fictional.
    reformatted = (
        TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence").replace('"', "”")
    )
    commented = textwrap.indent(
        TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR"), " * "
    )
    rows = [
        (1, f"The MIT Licence\n\nCopyright (c) 2021 A. Person\n{reformatted}"),
        (
            2,
            f"Copyright 1999 Example Ltd\nAll rights reserved.\n{commented}\n{make_random_text(0, 200_000)}",
        ),
        (3, TEXTS["MIT"].replace("without restriction", "with restriction")),
        (
            4,
            "Intro\nReleased under the MIT License.\nText\nLicensed under CC BY-SA 4.0",
        ),
        (5, "This is not released under the MIT License."),
        *[(6, None), (7, ""), (7, ""), (None, TEXTS["ISC"])],
    ]
    docs = frame(rows, DOCS_SCHEMA).withColumns({"license": lit("x"), "digest": lit(0)})
    actual = collect_by_id(licenses.scan_licenses(docs))
    assert {doc_id: (row.license, row.licenses) for doc_id, row in actual.items()} == {
        1: ("MIT", ["MIT"]),
        2: (None, ["BSD-3-Clause"]),
        4: (None, ["CC-BY-SA-4.0", "MIT"]),
        **dict.fromkeys([3, 5, 6, 7], (None, [])),
    }
    assert actual[4].matches == [(1, 1, "MIT"), (3, 3, "CC-BY-SA-4.0")]


def test_supports_custom_catalogue(frame, monkeypatch):
    entries = [
        ("B", "Share!"),
        ("A", "share"),
        ("A", "share"),
        ("C", "..."),
        (None, "x"),
    ]
    catalogue = frame(entries, CATALOGUE_SCHEMA)
    docs = frame([(1, "SHARE"), (2, "share\nit")], DOCS_SCHEMA)
    actual = collect_by_id(licenses.scan_licenses(docs, catalogue))
    assert [actual[doc_id][2:4] for doc_id in (1, 2)] == [
        ("A", ["A", "B"]),
        (None, ["A", "B"]),
    ]
    assert (
        licenses.scan_licenses(
            frame([], DOCS_SCHEMA), frame([], CATALOGUE_SCHEMA)
        ).collect()
        == []
    )
    monkeypatch.setattr(licenses, "MAX_CATALOGUE_TEXTS", 1)
    with pytest.raises(ValueError, match="at most"):
        licenses.scan_licenses(docs, catalogue)


def test_reads_catalogue_from_license_directory(spark, frame, tmp_path):
    # The licenses are synthetic, and one intentionally contains invalid UTF-8.
    long_text = make_random_text(0, 6000)
    short_text = make_random_text(1, 30)
    (tmp_path / "Long-2.0+.txt").write_text(
        f"Copyright 2007 Someone\n{textwrap.fill(long_text)}"
    )
    (tmp_path / "Short 1.1").write_bytes(short_text.encode() + b" \xa7")
    (tmp_path / "Empty.txt").touch()
    (tmp_path / ".hidden").write_text(short_text)
    rows = [
        (1, textwrap.fill(long_text.upper(), 40)),
        (2, short_text),
        (3, f"{long_text} altered"),
        (4, ""),
    ]
    catalogue = licenses.read_catalogue(spark, str(tmp_path))
    actual = collect_by_id(licenses.scan_licenses(frame(rows, DOCS_SCHEMA), catalogue))
    assert [actual[doc_id].licenses for doc_id, _ in rows] == [
        ["Long-2.0+"],
        ["Short 1.1"],
        [],
        [],
    ]


def test_query_detects_full_text_of_long_licenses(spark, frame, tmp_path):
    names = [
        "Apache-2.0",
        "GPL-3.0-only",
        "GPL-2.0-only",
        "LGPL-2.1-only",
        "MPL-2.0",
        "CC0-1.0",
    ]
    license_dir = files("reeltally.llm") / "license_texts"
    texts = [
        (license_dir / f"{name}.txt").read_text(encoding="utf-8") for name in names
    ]
    apache, gpl = texts[:2]
    texts += [apache.partition("APPENDIX:")[0], textwrap.indent(gpl.upper(), "# ")]
    # The modified license is synthetic test data.
    texts += [
        f"{make_random_text(0, 30)}\n{gpl}",
        apache.replace("irrevocable", "revocable"),
    ]
    frame(list(enumerate(texts)), DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_id(document_licenses(spark, str(tmp_path)))
    assert [actual[doc_id].license for doc_id in range(10)] == [
        *names,
        *names[:2],
        None,
        None,
    ]
    assert "GPL-3.0-only" in actual[8].licenses


def test_query_flags_exactly_the_documents_with_license_notices(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc["doc_id"]: [
            name for line, name in notices.items() if line in doc["text"].split("\n")
        ]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    actual = collect_by_id(document_licenses(spark, sample_dir))
    assert (
        any(expected.values())
        and {doc_id: row.licenses for doc_id, row in actual.items()} == expected
    )
