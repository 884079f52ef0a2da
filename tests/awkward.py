"""Small edge-case tables for tests. All data is synthetic, including the malformed CSV lines."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**62

_WORDS = (
    ["the"] * 6
    + ["of"] * 3
    + "vormel melfal dracly rating léon 2023 a1 q.v kal's ōst".split()
)
_GENRES = [
    "Drama",
    "Comedy",
    "Drama|Comedy",
    "Comedy|Drama",
    "Drama|Drama|",
    " Drama",
    "drama",
    "Space",
    "",
    None,
]
_EDGE_CASE_TITLES = [
    None,
    "",
    "?! — …",
    "ΟΔΟΣ ΣΟΦΙΑΣ İzmir",
    "千と千尋 🎬 Léon",
    'Q.V. Zun-Kal\'s 21,000 Vol.2 "x\\y"',
    "𝒳ylo ﬁn ｚed",
    " ".join(["the", "vormel", *(f"w{n}" for n in range(60))] * 3),
]
_EDGE_CASE_USER_IDS = [
    None,
    "",
    "007",
    "0" * 30 + "3",
    "-1",
    "+3",
    " 3",
    "3\n",
    "12.0",
    "３",
    str(2**63),
    str(2**63 - 1),
    "me",
]
_MOVIE_LINES = [
    "1,The Vormel (1999),Drama",
    '2,"Melfal, The ""Of""",Comedy|Drama',
    '0003,say "hi" of\\,',
    '"4","",""',
    "1,Again,Drama",
    "",
    "5,short",
    "6,too,many,fields",
    '7,"unclosed,Drama',
    '8,"closed"late,Drama',
    '9,"a"",Drama',
    "movieId,title,genres",
    ",no id,Drama",
    " 10,padded,Drama",
    "9223372036854775808,too large,Drama",
    "9223372036854775807, the largest ,Drama",
]
_RATING_LINES = [
    "1,1,4.0,100",
    "01,1,2,never",
    '"2","2","3.5",""',
    "2,1,17,",
    "2,99,0.25,1",
    "3,1,NaN,1",
    "3,1,,1",
    '3,1,"3,5",1',
    "3,1,3,5,1",
    "3,1,-1,1",
    "3,1,4.,1",
    "3,1,1e1,1",
    f"3,1,{'9' * 400},1",
    "x,1,good,1",
    '4,1,3,"open',
    "",
    "userId,movieId,rating,timestamp",
]


def make_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    """Build the rows of a raw-lines table from each file's lines, including its header."""
    rows = [
        (file_name, line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build skewed tables with negative, zero and very large ids.

    One user and one movie each account for about a third of the ratings.
    """
    rng = random.Random(5)

    def random_text() -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(1, 5)))

    def random_timestamp() -> datetime | None:
        return rng.choice(
            [None, *(datetime(2020 + year, 12, 31, 23, 59, 59) for year in range(4))]
        )

    def random_pair() -> tuple[int, int]:
        return rng.choice([3] * 12 + user_ids), rng.choice(
            [0] * 30 + movie_ids[:-5] + [777, 778]
        )

    def random_rating() -> tuple:
        return (
            *random_pair(),
            rng.choice(
                [
                    1.0,
                    2.5,
                    3.0,
                    4.0,
                    4.0,
                    5.0,
                    5.0,
                    0.1,
                    0.0,
                    -9.0,
                    12.0,
                    None,
                    NAN,
                    INF,
                ]
            ),
            random_timestamp(),
        )

    movie_ids = [-7, LARGE_ID, *range(58)]
    user_ids = [-13, LARGE_ID + 1, *range(22)]
    titles = _EDGE_CASE_TITLES + [random_text() for _ in movie_ids]
    movies = [
        (movie_id, title, rng.choice(_GENRES))
        for movie_id, title in zip(movie_ids, titles)
    ]
    ratings = [random_rating() for _ in range(420)] + [
        (50, 1, NAN, None),
        (51, 777, 2.0, None),
        (52, 9, 4.0, None),
    ]
    now = datetime(2025, 1, 1, 23, 30)
    rating_updates = [random_rating() for _ in range(150)] + [
        (None, 1, 3.0, now),
        (1, None, 3.0, now),
        (60, 4, 2.0, None),
    ]
    events = [
        (event_id, *update, now)
        for event_id, update in enumerate([*rating_updates, (52, 778, 1.0, now)])
    ]
    arrivals = [
        (
            arrival_id,
            rng.randint(1, 4),
            rng.choice([None, -7, 1, 2, 9, 100, 101, 102]),
            rng.choice([None, random_text(), random_text()]),
            rng.choice(_GENRES),
            now - timedelta(days=rng.randint(0, 2)),
        )
        for arrival_id in range(30)
    ]
    search_inputs = [(title, "3") for title in _EDGE_CASE_TITLES] + [
        ("of THE", user_text) for user_text in _EDGE_CASE_USER_IDS
    ]
    search_inputs += [
        (random_text(), str(rng.choice(user_ids + [50, 51, 99]))) for _ in range(30)
    ]
    search_inputs += [("zzz yyy", "1"), ("zzz the", "1")]
    requests = [
        (request_id, *search_input, now + timedelta(hours=request_id))
        for request_id, search_input in enumerate(search_inputs)
    ]
    pairs = [random_pair() for _ in range(200)] + [
        (None, 1),
        (1, None),
        (99, 1),
        (50, 1),
        (51, 2),
        (52, 778),
        (60, 5),
    ]
    movie_header = "movieId,title,genres"
    rating_header = "userId,movieId,rating,timestamp"
    return {
        "movies": movies,
        "ratings": ratings + ratings[:20],
        "rating_events": events + events[:9],
        "movie_arrivals": arrivals,
        "search_requests": requests + requests[::7],
        "candidate_pairs": pairs,
        "movie_lines": make_line_rows(
            {
                "a.csv": [movie_header, *_MOVIE_LINES],
                "b c+d.csv": [movie_header, "2,Late,x"],
            }
        ),
        "rating_lines": make_line_rows(
            {
                "a.csv": [rating_header, *_RATING_LINES],
                "b.csv": [rating_header, "2,2,1.5,0"],
            }
        ),
        "documents": list(enumerate(titles)),
        "benchmark": list(enumerate(titles[:12])),
    }
