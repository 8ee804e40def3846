import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, IntegerType

from reeltally.functions.clock import CYCLE, label_to_time, time_to_label, utc_day
from reeltally.functions.exact import divide_half_up, sample_std_half_up
from reeltally.functions.ratings import rating_cents, score_to_stars
from reeltally.functions.text import parse_as, title_key
from tests.awkward import INF, NAN
from tests.support import assert_rows, at


def round_half_up(value: Decimal) -> int:
    return int(value.quantize(Decimal(1), ROUND_HALF_UP))


def test_division_rounds_half_away_from_zero(frame):
    fractions = [
        (numerator, denominator)
        for numerator in range(-12, 13)
        for denominator in range(1, 7)
    ]
    fractions += [(2**63 - 1, 2), (2**62 - 1, 2**63 - 1), (2**62, 2**63 - 1)]
    result = frame(fractions, "a long, b long").select(
        "*", divide_half_up(col("a"), col("b"))
    )
    assert_rows(result, [(a, b, round_half_up(Decimal(a) / b)) for a, b in fractions])


def test_division_with_offset_rounds_ties_by_sign_of_sum(frame):
    cases = [
        (offset, numerator) for offset in range(-3, 4) for numerator in (-3, -1, 1, 3)
    ]
    rounded = divide_half_up(col("top"), lit(2), plus=col("plus"))
    result = frame(cases, "plus long, top long").select("*", rounded)
    assert_rows(
        result,
        [
            (offset, numerator, round_half_up(offset + Decimal(numerator) / 2))
            for offset, numerator in cases
        ],
    )


def test_division_returns_null_for_null_input_or_non_positive_denominator(frame):
    fractions = frame([(1, 0), (1, -1), (1, None), (None, 1)], "a long, b long")
    assert_rows(fractions.select(divide_half_up(col("a"), col("b"))), [(None,)] * 4)


def test_sample_stddev_rounds_half_up_exactly(frame):
    rng = random.Random(1)
    tie_samples = [[0, 0, 0, 1], [0, 0, 0, 535]]
    samples = tie_samples + [
        rng.choices(range(501), k=rng.randint(2, 6)) for _ in range(300)
    ]
    aggregates = [(len(s), sum(s), sum(x * x for x in s)) for s in samples]
    aggregates += [
        (n * 10**k, t * 10**k, q * 10**k)
        for n, t, q in aggregates[:20]
        for k in (5, 6, 12)
    ]
    std = sample_std_half_up(col("n"), col("total"), col("squares"))
    expected = [
        (
            n,
            total,
            sum_sq,
            round_half_up((Decimal(n * sum_sq - total**2) / (n * (n - 1))).sqrt()),
        )
        for n, total, sum_sq in aggregates
    ]
    assert_rows(
        frame(aggregates, "n long, total long, squares long").select("*", std), expected
    )


def test_three_decimal_ratings_round_without_floating_point_error(frame):
    ratings = [Decimal(thousandths) / 1000 for thousandths in range(5001)]
    result = frame([(float(r),) for r in ratings], "rating double").select(
        "*", rating_cents()
    )
    assert_rows(result, [(float(r), round_half_up(r * 100)) for r in ratings])


def test_rating_cents_returns_null_for_invalid_ratings(frame):
    invalid = frame(
        [(r,) for r in (None, NAN, INF, -INF, -0.001, 5.001, 1e300)], "rating double"
    )
    assert_rows(invalid.select(rating_cents()), [(None,)] * 7)


def test_scores_are_clamped_and_rounded_up_to_whole_stars(frame):
    cases = [(-INF, 0.0), (-0.3, 0.0), (0.01, 1.0), (3.0, 3.0), (INF, 5.0)]
    cases += [(NAN, None), (None, None)]
    scores = frame([case[:1] for case in cases], "score double")
    assert_rows(scores.select("*", score_to_stars("score")), cases)


def test_periods_use_utc_with_inclusive_start(frame):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    cases = [
        (at(30), at(30), at().date()),
        (at(-0.001), at(-30), at(days=-1).date()),
        (before_epoch, datetime(1969, 12, 31, 23, 30, tzinfo=UTC), before_epoch.date()),
    ]
    timestamps = frame([case[:1] for case in cases], "t timestamp")
    assert_rows(timestamps.select("t", CYCLE.floor("t"), utc_day("t")), cases)


def test_labels_round_trip_in_session_timezone_dst_gap(frame):
    chatham_dst_gap = datetime(2024, 9, 29, 3, 5, 9, tzinfo=UTC)
    label = time_to_label("t")
    result = frame([(chatham_dst_gap,)], "t timestamp").select(
        label, label_to_time(label)
    )
    assert_rows(result, [("20240929030509", chatham_dst_gap)])


def test_invalid_labels_parse_to_null(frame):
    labels = [("20230229000000",), ("20240301240000",), ("20240301000060",), ("",)]
    assert_rows(
        frame(labels, "l string").select(label_to_time(col("l"))), [(None,)] * 4
    )


def test_text_is_parsed_strictly(frame):
    cases = [
        ("+007", 7, Decimal("7.00")),
        ("-9.994", None, Decimal("-9.99")),
        ("9.995", None, None),
        ("2147483648", None, None),
        ("0." + "4" * 60, None, Decimal("0.44")),
        *(
            (text, None, None)
            for text in (" 1", "1\n", "1.", ".5", "1e0", "١", "NaN", "")
        ),
    ]
    text = col("text")
    result = frame([case[:1] for case in cases], "text string").select(
        text, parse_as(text, IntegerType()), parse_as(text, DecimalType(3, 2))
    )
    assert_rows(result, cases)


def test_title_key_normalizes_only_case_and_ascii_whitespace(frame):
    titles = frame([("\t Ça \r\n VA ",)], "title string")
    assert_rows(titles.select(title_key()), [("ça va ",)])
