"""A small dataset of edge cases. All rows are synthetic, and malformed values are intentional."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import at, event, file_lines, movie

NAN, INF = float("nan"), float("inf")
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

EDGE_CASE_TITLES = [
    "Plain",
    "plain",
    " Plain\t",
    "Comma, The",
    'Said "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "",
    " ",
    "NULL",
    "Café",
    "Café",
    "🎬 Кино 映画",
    "#hash'); DROP TABLE avg_ratings; --",
    "x" * 255,
    None,
]

RATINGS = [
    0.0,
    -0.0,
    0.5,
    1.0,
    1.0,
    1.005,
    2.0,
    2.675,
    3.0,
    3.1,
    4.0,
    4.0,
    4.999,
    5.0,
    5.0,
]
BAD_RATINGS = [None, NAN, INF, -INF, -0.001, 5.001, 99.0]

BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "ping",
    "{}",
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"} trailing',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"}]}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"},{}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1",}',
    '[{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"}]',
    "{'rating': 4.0, 'old_rating': 3.5, 'movie_id': 1, 'title': 'M1'}",
    '{"rating": NaN, "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1", "x": [-Infinity]}',
    '{"Rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"inner": {"rating": 4.0}, "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": 4.0, "old_rating": null, "movie_id": "x", "title": "M1"}',
    '{"movie_name": "M1", "review_score": 3.5}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1.0, "title": "M1"}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1e0, "title": "M1"}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": " 1", "title": "M1"}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 9223372036854775808, "title": "M1"}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": 1}',
    '{"rating": 4.0, "old_rating": 3.5, "movie_id": 1, "title": ["M1"]}',
    '{"rating": true, "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": [4], "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": "NaN", "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": "4d", "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
    '{"rating": 9.0, "old_rating": "1e999", "movie_id": 1, "title": "M1"}',
    '{"rating": 5.01, "old_rating": 3.5, "movie_id": 1, "title": "M1"}',
]

UNUSUAL_PAYLOADS = [
    ' {\n"title":"M1","movie_id":"1","old_rating":"-7","rating":"4.5"}\n',
    '{"x": {"title": 1}, "rating": 25e-1, "old_rating": 3, "movie_id": 1, "title": "\\u004d1"}',
    '{"rating": 0, "old_rating": 3.5, "movie_id": -9223372036854775808, "title": "NaN, ]"}',
]

MALFORMED_DUMP_LINES = [
    "",
    "movie_id,title,rating,rating_old",
    "1,M1,4.0,3.5",
    '1,",4.0,3.5',
    '1,"M1",4.0',
    '1,"M1",4.0,3.5,7',
    '1,"M1",,3.5',
    '1,"M1",4.,3.5',
    '1,"M1",4e0,3.5',
    '1,"M1",4.0,NaN',
    ' 1,"M1",4.0,3.5',
    '1,"M1",4.0,3.5\r',
    '9223372036854775808,"M1",4.0,3.5',
    '+01,"M1",+2.675,-1',
    '1,"M1",5.001,3.5',
]

AVERAGE_LINES = [
    '2,"Later copy",1.00,1.00,1,1999',
    '+003,"Said ""hi"", twice","2.675",0.004999,6000,"2001"',
    '4,"",,,,',
    "5,back\\,9.994,-9.994,-1,-5",
    "6,Too big,9.995,1,1,1",
    "7,Long count,1,1,9223372036854775808,1",
    "8,Long year,1,1,1,2147483648",
    "9,Blank, 1,1,1,1",
    "10,Exponent,1e0,1,1,1",
    ",No id,1,1,1,1",
    "1.0,Bad id,x,1,1,1",
    '11,"Unclosed,1,1,1,1',
    '12,"Closed" early,1,1,1,1',
    "13,Too,many,1,1,1,1",
    "14,Too few,1,1,1",
    "",
    f"15,{'🎬' * 255},1,1,1,1",
    f"16,{'x' * 256},1,1,1,1",
    "16,Second try,1,1,1,1",
    "3,Repeated,1,1,1,1",
    "777,Newcomer,4.5,0.5,7000,",
]

RANK_LINES = [
    "2,5,1",
    "2,5,1",
    '"3","0",""',
    ",1,1",
    "4,,-2",
    "6,1,1",
    "x,1,1",
    "5,2147483648,1",
    "",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table, skewed so that one movie has a third of the ratings."""
    rng = random.Random(20)
    movies = _make_movies(rng)
    return {
        "avg_ratings": movies,
        "movie_ranks": _make_ranks(rng, movies),
        "rating_events": _make_events(rng, movies),
        "review_messages": _make_messages(rng, movies),
        "dump_lines": _make_dump_lines(rng, movies),
        "applied_files": [
            ("ratings_dump_20240301000000.csv", None, at(5)),
            ("ratings_dump_20240301000000.csv", None, at(1)),
            ("odd name+%é[1].csv", None, at(2)),
            ("_unfinished.csv", None, at(3)),
            ("long_gone.csv", None, at(4)),
        ],
        "avg_csv_lines": [
            *file_lines("a.csv", "header", *AVERAGE_LINES),
            *file_lines("B.csv", "1,Header only,1,1,1,1", "2,First,4.5,1,9000,"),
        ],
        "rank_csv_lines": file_lines("ranks.csv", "header", *RANK_LINES),
    }


def _make_movies(rng: random.Random) -> list[tuple]:
    averages = ["4.00", "4.00", "4.00", "3.99", "4.01", "0.00", "7.50", "-1.25", None]
    counts = [None, -3, 0, 1, 2, 40, 4995, 4999, 5000, 5000, 5001, 5001, 9000]
    edge_case_keys = [(100 + i, title) for i, title in enumerate(EDGE_CASE_TITLES)]
    plain_keys = [(i, f"M{i}") for i in [*range(2, 45), LOWEST_ID, HIGHEST_ID, -5]]
    return [
        movie(1, "M1", "4.00", 4800),
        movie(45, "M45", "4.99", 2**62),
        *(
            movie(
                *key,
                avg=rng.choice(averages),
                cnt=rng.choice(counts),
                std=rng.choice(["1.10", "0.25", "0.00", None]),
                year=rng.choice([1999, 2000, 2000, 2009, 0, -5, None]),
            )
            for key in [*plain_keys, *edge_case_keys]
        ),
    ]


def _make_ranks(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in movies] + [None, 999]
    return [
        (
            rng.choice(ids),
            rng.choice([None, *range(25)]),
            rng.choice([None, *range(-5, 6)]),
        )
        for _ in range(120)
    ]


def _make_rating(rng: random.Random, movies: list[tuple]) -> tuple:
    movie_id, title = (movies[0] if rng.random() < 1 / 3 else rng.choice(movies))[:2]
    if rng.random() < 0.08:
        movie_id = rng.choice([None, 900, 901, 902])
    if rng.random() < 0.04:
        title = rng.choice([*EDGE_CASE_TITLES, "y" * 256, "Coma, The", "PLAINS"])
    elif title and movie_id in (6, 100, 102, 107) and rng.random() < 0.5:
        title = f" {title.upper()}\t"
    rating, old = (
        rng.choice(BAD_RATINGS if rng.random() < 0.08 else RATINGS) for _ in range(2)
    )
    return movie_id, title, rating, old


def _make_events(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    dump_minutes = (0, 29.99, 30, 200, 1439.99)
    dump_times = [at(minutes, days) for days in (0, 1, 4) for minutes in dump_minutes]
    delays = [-1, 0, 5, 5.0001, 10, 30, 30.0001, 3000]
    events = []
    for event_id in range(1200):
        movie_id, title, rating, old = _make_rating(rng, movies)
        dumped_at = rng.choice(dump_times)
        sent_at = dumped_at - timedelta(minutes=rng.choice(delays))
        if rng.random() < 0.04:
            sent_at = rng.choice(
                [None, datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)]
            )
        if movie_id in (2, 3) or (movie_id == 1 and event_id % 400 < 200):
            rating = rng.choice([0.0, 0.5, 1.0] * 4 + [1.005, None])
        copies = rng.choice([1, 1, 2])
        events += [
            event(event_id, movie_id, rating, title, old, sent_at, dumped_at)
        ] * copies
        if rng.random() < 0.05:
            later = dumped_at + timedelta(days=rng.choice([0.01, 1]))
            events.append(
                event(event_id, movie_id, rng.choice(RATINGS), title, old, None, later)
            )
    events += [event(5000, 4, 1.0, "M4", sent=at(7), dumped=at(8))] * 300
    rng.shuffle(events)
    return events


def _make_messages(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    fields = ["movie_id", "title", "rating", "old_rating"]
    ratings = [dict(zip(fields, _make_rating(rng, movies))) for _ in range(300)]
    payloads = [
        json.dumps(
            {name: values[name] for name in fields[2:] + fields[:2]}, ensure_ascii=i % 2
        )
        for i, values in enumerate(ratings)
    ]
    offsets = {0: -70, 1: 2**32 - 40, 7: 2**62}
    records = []
    for i, payload in enumerate(payloads + BAD_PAYLOADS + UNUSUAL_PAYLOADS):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 20 + [2, 64, 50_000])
        sent_at = rng.choice([at(i)] * 6 + [at(i - 31), at(i - 90.5), None])
        records += [(partition, offsets[partition], sent_at, payload)] * rng.choice(
            [1, 1, 1, 3]
        )
    rng.shuffle(records)
    return records


def _make_dump_lines(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    file_names = [
        "ratings_dump_20240301000000.csv",
        "ratings_dump_20240929023000.csv",
        "ratings_dump_20240230000000.csv",
        "odd name+%é[1].csv",
        "other 100%.txt",
        "_unfinished.csv",
        "_day=1.csv",
        ".ratings_dump_20240301003000.csv.tmp",
    ]
    lines = []
    for file_name in file_names:
        records = [
            '{},"{}",{},{}'.format(*_make_rating(rng, movies)) for _ in range(80)
        ]
        lines += file_lines(
            file_name, *"\n".join(records).split("\n"), *MALFORMED_DUMP_LINES
        )
    return lines
