"""Test repairs on hand-written rows. All lines and payloads are synthetic; corruption is intentional."""

from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.merge import stored_weight
from reeltally.plans import cycle, repairs
from reeltally.sources.tables import read_table
from tests.support import assert_rows, at, file_lines, movie


def test_reassembles_multiline_records_and_skips_truncated_records(frame, monkeypatch):
    monkeypatch.setattr(repairs, "LINE_CHUNK_BITS", 1)
    lines = file_lines(
        "a.csv",
        '1,"Cut o',
        '2,"Three',
        "",
        '"parts",4.5,3',
        'stray end",1,1',
        '3,"Interrupted',
        '4,"Whole",5,5',
        'by a good line",2,2',
        '5,"',
        '",9,1',
        '6,"Ends in another file',
    )
    lines += file_lines("b.csv", 'so it is lost",1,1')
    lines += file_lines("_c.csv", '7,"Un', 'finished",1,1')
    assert_rows(
        repairs.reassemble_records(frame(lines, schemas.FILE_LINES_SCHEMA)),
        [
            ("a.csv", 2, 3, "ok", 2, 'Three\n\n"parts', 4.5, 3.0),
            ("a.csv", 9, 2, "out_of_range", 5, "\n", 9.0, 1.0),
        ],
    )


def test_reassembles_record_with_many_line_breaks(frame):
    lines = file_lines(
        "a.csv", '1,"', *[""] * 299, '",4,3', '2,"Never closed', *["junk"] * 300
    )
    reassembled = repairs.reassemble_records(frame(lines, schemas.FILE_LINES_SCHEMA))
    assert_rows(reassembled, [("a.csv", 1, 301, "ok", 1, "\n" * 300, 4.0, 3.0)])


def test_converts_named_review_only_if_title_is_unique(spark, make_data):
    payloads = [
        '{"movie_name": "Only", "review_score": "3.5"}',
        '{"review_score": 4, "\\u006dovie_name": "Twin"}',
        '{"movie_name": "only", "review_score": 1}',
        '{"movie_name": "Only", "review_score": 7}',
        '{"movie_name": "Only"}',
        '{"movie_name": 1984, "review_score": 1}',
        '{"movie_name": "Only", "review_score": 1} and more',
        '{"rating": 4, "old_rating": 3, "movie_id": 1, "title": "Only", "movie_name": "Only"}',
    ]
    data_dir = make_data(
        avg_ratings=[
            movie(1, "Only"),
            movie(2, "Twin"),
            movie(3, "Twin"),
            movie(4, "1984"),
        ],
        review_messages=[
            (0, offset, at(), text) for offset, text in enumerate(payloads)
        ],
    )
    reviews = repairs.convert_named_reviews(spark, data_dir)
    assert_rows(
        reviews.select("msg_offset", "rating", "movie_id", "outcome"),
        [
            (0, 3.5, 1, "converted"),
            (1, 4.0, None, "ambiguous_title"),
            (2, 1.0, None, "unknown_title"),
            (3, 7.0, None, "bad_rating"),
            (4, None, None, "bad_rating"),
        ],
    )


def test_reconciled_line_count_matches_merge_count_delta(spark, awkward_dir):
    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    before = sum_column(read_table(spark, awkward_dir, "avg_ratings"), stored_weight())
    after = sum_column(cycle.merge_dump_files(spark, awkward_dir), stored_weight())
    assert (
        sum_column(repairs.reconcile_dump_files(spark, awkward_dir), "counted")
        == after - before
        > 0
    )
