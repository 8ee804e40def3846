import csv
import json
import math
import random
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, isnull, lit

from reeltally import schemas
from reeltally.functions.text import INTEGER, NUMBER
from reeltally.plans.messages import publish_scores
from reeltally.sources import growing_dumps
from reeltally.sources.bulk_files import load_averages, load_ranks
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.dump_formats import read_lossless, write_lossless
from reeltally.sources.messages import (
    PAYLOAD_FIELDS,
    FAST_PATH_PATTERN,
    decode_messages,
    encode_payload,
)
from reeltally.sources.spool import Spool
from reeltally.sources.text_files import read_numbered_lines
from reeltally.sources.topics import (
    FolderTopic,
    with_default_trigger_limit,
    from_kafka,
    open_topic,
)
from reeltally.storage.folders import Folder
from tests.awkward import BAD_PAYLOADS, BAD_RATINGS, EDGE_CASE_TITLES, UNUSUAL_PAYLOADS
from tests.support import assert_rows, at, file_lines, movie


def test_lossless_dumps_round_trip_all_values(spark, frame, tmp_path):
    rng = random.Random(6)
    fuzzed_titles = [
        "".join(rng.choices('",\\\n\r\t #\0é', k=rng.randrange(6))) for _ in range(500)
    ]
    numbers = [*BAD_RATINGS, 0.1 + 0.2, 5e-324]
    rows = [
        (
            rng.choice([None, -1, 2**63 - 1]),
            title,
            rng.choice(numbers),
            rng.choice(numbers),
        )
        for title in [*EDGE_CASE_TITLES, *fuzzed_titles]
    ]
    rows.append((None, None, None, None))
    write_lossless(
        frame(rows, schemas.RATINGS_SCHEMA),
        str(tmp_path / "dumps"),
        records_per_file=20,
    )
    assert_rows(
        read_lossless(spark.read, str(tmp_path / "dumps"))[
            schemas.RATINGS_SCHEMA.names
        ],
        rows,
    )

    titles = []
    for path in (tmp_path / "dumps").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records = list(csv.reader(file))
        assert len(records) <= 20
        titles += [record[1] for record in records]
    assert sorted(titles) == sorted(row[1] or "" for row in rows)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.text(),
            st.floats(0, 5),
            st.floats(allow_nan=False, allow_infinity=False),
        ),
        min_size=30,
    )
)
def test_message_encoding_round_trips(frame, rows):
    payloads = frame(rows, schemas.RATINGS_SCHEMA).select(
        encode_payload().alias("payload")
    )
    assert_rows(
        decode_messages(payloads).drop("payload"), [(*row, None) for row in rows]
    )


def test_rejects_invalid_payloads_and_accepts_valid_edge_cases(frame):
    payloads = frame(
        [(text,) for text in BAD_PAYLOADS + UNUSUAL_PAYLOADS], "payload string"
    )
    accepted = decode_messages(payloads).filter(isnull("reason"))
    assert_rows(
        accepted.select(schemas.RATINGS_SCHEMA.names),
        [(1, "M1", 4.5, -7.0), (1, "M1", 2.5, 3.0), (-(2**63), "NaN, ]", 0.0, 3.5)],
    )


def get_rejection_reasons(frame, payloads: list[str]) -> list[str | None]:
    decoded = decode_messages(frame(list(enumerate(payloads)), "n int, payload string"))
    return [reason for _, reason in sorted(decoded.select("n", "reason").collect())]


def test_parser_handles_adversarial_payloads(frame):
    # These adversarial payloads are synthetic test data.
    numeric_fields = '"rating":4,"old_rating":3,"movie_id":1'
    nested_array = "[" * 1100 + "]" * 1100
    fields = f'{numeric_fields},"title":"T"'
    cases = {
        f'],"items":[{{{fields}}}': "not_json",
        f'{{{fields},"x":{"9" * 1200}}}': None,
        f'{{{fields},"x":{nested_array}}}': None,
        f'{{"{"x" * 60_000}":1,{fields}}}': None,
        f'{{"{"x" * 60_000}\\q":1,{fields}}}': "not_json",
        f'{{{numeric_fields},"title":"{"x" * 60_000}"}}': None,
        f'{{{fields},"x":"' + '\\"' * 60_000: "not_json",
        f'{{{numeric_fields},"title":{{"a":1,"a":2}}}}': "bad_type",
        f'{{{numeric_fields},"tit\\u006Ce":{nested_array}}}': "bad_type",
        f'{{{fields},"rating":{nested_array}}}': "bad_type",
    }
    assert get_rejection_reasons(frame, list(cases)) == list(cases.values())


def expected_rejection_reason(payload: str) -> str | None:
    class JsonNumber(str):
        pass

    try:
        message = json.loads(
            payload, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return "not_json"
    if not isinstance(message, dict):
        return "not_json"
    *ratings, movie_id, title = values = [message.get(name) for name in PAYLOAD_FIELDS]
    if None in values:
        return "missing_field"
    has_valid_types = (
        type(title) is str
        and re.fullmatch(INTEGER, str(movie_id))
        and -(2**63) <= int(movie_id) < 2**63
        and all(
            re.fullmatch(NUMBER, str(r)) and math.isfinite(float(r)) for r in ratings
        )
    )
    if not has_valid_types:
        return "bad_type"
    return None if 0 <= float(ratings[0]) <= 5 else "out_of_range"


def test_fuzzed_payload_rejection_reasons_match_strict_parser(frame):
    rng = random.Random(11)
    values = ["4", "4", '"3"', '"3"', "2.5", "7", "1e0", "1e999"]
    values += ["null", "true", "[]", '{"title":1}']
    fuzz_tokens = [
        *'{}[]",:\\ \t\n\x0b\x00-.e0',
        "",
        "NaN",
        "'",
        "//",
        '"title":',
        '],"items":[',
    ]
    payloads = []
    for _ in range(6000):
        names = rng.sample([*PAYLOAD_FIELDS, "title", "extra"], rng.choice([4, 6, 6]))
        value_pool = values[: rng.choice([4, 6, 12])]
        text = (
            "{"
            + ",".join(f'"{name}": {rng.choice(value_pool)}' for name in names)
            + "}"
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fuzz_tokens)
                + text[position + rng.randrange(2) :]
            )
        payloads.append(text)
    expected = {payload: expected_rejection_reason(payload) for payload in payloads}
    assert len(set(expected.values())) == 5
    assert dict(zip(payloads, get_rejection_reasons(frame, payloads))) == expected


def test_fast_path_decoding_matches_general_parser(frame):
    rng = random.Random(7)
    numbers = ["0.0", "4.5", "5.000000001", "9.9", "2.6750000001", "4.", "04.0"]
    ids = ["1", "9" * 18, "9" * 19, "0", "07", "-3"]
    titles = ["", "a, b: c}", "é🎬", "tab\there", 'a\\"b', 'x", "title": "y', "\x7f"]
    fast_path_candidates = [
        '{{"rating":{0}{1},{0}"old_rating":{0}{2},'
        '{0}"movie_id":{0}{3},{0}"title":{0}"{4}"}}'.format(
            *map(rng.choice, (["", " "], numbers, numbers, ids, titles))
        )
        for _ in range(600)
    ]

    def decode_with_prefix(prefix: str):
        rows = [(n, prefix + text) for n, text in enumerate(fast_path_candidates)]
        payloads = frame(rows, "n int, payload string")
        return decode_messages(payloads).drop("payload")

    assert (
        sum(
            bool(re.fullmatch(FAST_PATH_PATTERN, text)) for text in fast_path_candidates
        )
        > 20
    )
    assert_rows(decode_with_prefix(""), decode_with_prefix(" "), tolerance=0)


def test_published_messages_have_all_fields_in_order_and_unique_offsets(
    spark, frame, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    scores = frame([(1, 3.2), (1, 3.2), (2, 1.0)], "movie_id long, rating double")
    for _ in range(2):
        publish_scores(
            scores, frame([movie(1, None, avg=None)], schemas.AVERAGES_SCHEMA), topic
        )
    records = topic.read(spark).collect()
    assert len({(record.topic_partition, record.msg_offset) for record in records}) == 4
    for record in records:
        expected_fields = [
            ("rating", 4.0),
            ("old_rating", None),
            ("movie_id", 1),
            ("title", None),
        ]
        assert list(json.loads(record.payload).items()) == expected_fields


def test_kafka_topics_are_read_from_earliest_offset(frame):
    topic = open_topic("kafka://one:9092,two:9092", {"maxOffsetsPerTrigger": "50000"})
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "movie_reviews",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "50000",
    }
    assert open_topic("kafka://one:9092/other").sink_options()["topic"] == "other"
    assert open_topic("hdfs://cluster/topic") == FolderTopic("hdfs://cluster/topic")

    kafka_records = frame(
        [(None, "é".encode(), 3, 2**40, at())],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    assert from_kafka(kafka_records).schema == schemas.TOPIC_RECORDS_SCHEMA
    assert_rows(from_kafka(kafka_records), [(3, 2**40, at(), "é")])


def test_micro_batches_are_bounded_by_default():
    assert (
        int(open_topic("kafka://one:9092").source_options()["maxOffsetsPerTrigger"]) > 0
    )
    assert list(with_default_trigger_limit()) == ["maxBytesPerTrigger"]
    assert with_default_trigger_limit({"maxFilesPerTrigger": "1"}) == {
        "maxFilesPerTrigger": "1"
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    texts = [f"line {number}" if number % 7 else "" for number in range(1000)]
    (tmp_path / "big file.csv").write_text("\n".join(texts) + "\n")
    (tmp_path / "_skipped.csv").write_text("hidden\n")
    for path in (tmp_path, tmp_path / "big file.csv"):
        lines = read_numbered_lines(Folder(spark, str(path)))
        assert_rows(lines, file_lines("big file.csv", *texts))


def test_bulk_lines_are_loaded_or_rejected_with_reason(frame):
    # The invalid lines are synthetic test data.
    average_lines = [
        "header",
        "1,A,3.5,1,10,2000",
        "01,B,,,,",
        '2,a"b,,,,',
        "x,C,x,,,",
        "3,D,x,,,",
    ]
    averages = load_averages(
        frame(file_lines("a.csv", *average_lines), schemas.FILE_LINES_SCHEMA)
    )
    assert_rows(averages.rows, [movie(1, "A")])
    assert_rows(
        averages.rejects.select("line_no", "reason"),
        [(3, "duplicate_id"), (4, "bad_shape"), (5, "bad_id"), (6, "bad_number")],
    )
    rank_lines = file_lines("r.csv", "header", "1,0,", ",1,1", "3,2,2", "1,x,1")
    ranks = load_ranks(frame(rank_lines, schemas.FILE_LINES_SCHEMA), averages.rows)
    assert_rows(ranks.rows, [(1, 0, None), (None, 1, 1)])
    assert_rows(
        ranks.rejects.select("line_text", "reason"),
        [("3,2,2", "unknown_movie"), ("1,x,1", "bad_number")],
    )


def test_dump_folder_reads_only_pending_files(spark, tmp_path):
    pending_files = ["new.csv", "old [1]*%41.csv"]
    for name in (*pending_files, "old 1.csv", "_a.csv", ".b.csv", "_c=1.csv"):
        (tmp_path / name).write_text('1,"T",4.0,3.5\n')
    manifest = spark.range(20_000).select(
        format_string("old %d.csv", "id").alias("file_name")
    )
    records = DumpFolder(spark, str(tmp_path)).read(manifest)
    assert len(records.inputFiles()) == 2
    assert_rows(records.select("file_name"), [(name,) for name in pending_files])


def test_growing_file_is_read_in_byte_ranges_up_to_last_newline(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing_dumps, "RANGE_BYTES", 25)
    lines = [f'{n},"{"é" * n}",4,1\n'.encode() for n in range(30)]
    (tmp_path / "a.csv").write_bytes(b"".join(lines) + b'30,"half writ')
    manifest = frame(
        [("a.csv", len(b"".join(lines[:n])), at()) for n in (2, 5)],
        schemas.MANIFEST_SCHEMA,
    )
    records = growing_dumps.GrowingDumpFolder(spark, str(tmp_path)).read(manifest)
    expected = [(n, "é" * n, len(b"".join(lines))) for n in range(5, 30)]
    assert_rows(records.select("movie_id", "title", "byte_count"), expected)


def test_drain_archives_only_committed_files_without_overwriting(
    spark, frame, tmp_path
):
    contents = {
        "dumps/sub/a": "new",
        "dumps/b": "new",
        "dumps/c": "grown",
        "dumps/_d": "new",
    }
    contents |= {"archive/b": "old", "outside": "new"}
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    names = ("sub/a", "b", "c", "_d", "gone", "../outside")
    dumps = DumpFolder(
        spark, str(tmp_path / "dumps"), archive=str(tmp_path / "archive")
    )
    manifest = frame([(name, 3, at()) for name in names], schemas.MANIFEST_SCHEMA)
    dumps.drain(manifest, Folder(spark, str(tmp_path / "lists")))
    contents["archive/sub/a"] = contents.pop("dumps/sub/a")
    assert {name: (tmp_path / name).read_text() for name in contents} == contents
    assert not (tmp_path / "dumps/sub/a").exists()
    with pytest.raises(ValueError, match="outside"):
        DumpFolder(spark, str(tmp_path), archive=str(tmp_path / "archive"))


def test_drain_does_not_delete_from_user_supplied_folder(spark, frame, tmp_path):
    (tmp_path / "dumps").mkdir()
    for name in ("read.csv", "grown.csv", "waiting.csv"):
        (tmp_path / "dumps" / name).write_text("0123456789")
    manifest = frame(
        [("read.csv", 10, at()), ("grown.csv", 4, at())], schemas.MANIFEST_SCHEMA
    )
    lists_folder = Folder(spark, str(tmp_path / "lists"))
    released = DumpFolder(spark, str(tmp_path / "dumps")).drain(manifest, lists_folder)
    assert_rows(released, [("read.csv",)])
    assert (
        "".join(path.read_text() for path in tmp_path.glob("lists/*/*.txt"))
        == "read.csv\n"
    )
    assert len(list((tmp_path / "dumps").iterdir())) == 3


def test_spool_deletes_only_its_own_committed_files(spark, frame, tmp_path):
    spool = Spool(spark)
    restored_files = ("done.csv", "waiting.csv", "_hidden.csv")
    lines = [row for name in restored_files for row in file_lines(name, "b", "a")]
    spool.restore(frame(lines[::-1], schemas.FILE_LINES_SCHEMA))
    spool.folder.write_text("foreign.csv", "text")
    names = ("done.csv", "_hidden.csv", "foreign.csv", "gone.csv", "../unfinished")
    manifest = frame([(name, None, at()) for name in names], schemas.MANIFEST_SCHEMA)
    for _ in range(2):
        spool.drain(manifest, Folder(spark, str(tmp_path)))
        assert spool.folder.names() == ["_hidden.csv", "foreign.csv", "waiting.csv"]
    assert spool.folder.read_text("waiting.csv") == "b\na\n"


def test_spool_round_trips_unsafe_file_names_without_path_traversal(spark, frame):
    names = [
        "a/../../escaped",
        "12:30.csv",
        "plain.gz",
        "x._COPYING_",
        "a+b c~1%.csv",
        "*",
        "",
    ]
    spool = Spool(spark)
    spool.restore(
        frame([(name, 1, '1,"T",4,1') for name in names], schemas.FILE_LINES_SCHEMA)
    )
    assert len(spool.folder.names()) == len(names)
    assert not (
        Path(spool.folder.path.removeprefix("file:")).parent / "escaped"
    ).exists()
    assert_rows(
        spool.read().select("file_name", "status"), [(name, "ok") for name in names]
    )


def test_restore_does_not_split_large_file(spark, tmp_path):
    spool = Spool(spark)
    line_col = lit('1,"T",4,1').alias("line_text")
    file_name_col = lit("long.csv").alias("file_name")
    spool.restore(
        spark.range(300_000).select(file_name_col, col("id").alias("line_no"), line_col)
    )
    assert spool.folder.names() == ["long.csv"]

    tally = spool.tally(spool.read())
    assert_rows(tally.records, [(None, "ok", 1, "T", 4.0, None, 300_000)])
    assert_rows(spool.drain(tally.files, Folder(spark, str(tmp_path))), [("long.csv",)])
    assert_rows(spool.inventory(), [("long.csv", 300_000, False)])


def test_restore_preserves_byte_order_mark_in_first_line(spark, frame):
    spool = Spool(spark)
    spool.restore(
        frame(file_lines("a.csv", '\ufeff1,"T",4,1'), schemas.FILE_LINES_SCHEMA)
    )
    for source in (spool, growing_dumps.GrowingDumpFolder(spark, spool.folder.path)):
        assert_rows(
            source.read().select("status", "line_text"),
            [("malformed", '\ufeff1,"T",4,1')],
        )
