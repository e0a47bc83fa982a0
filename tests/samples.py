"""Small test tables covering edge cases. All titles, lines and malformed records are synthetic."""

import random

LARGE_ID = 2**62
HOT_MOVIE_ID = 1
HOT_USER_ID = 1
RATING_VALUES = [step / 2 for step in range(1, 11)]

TITLES = [
    None,
    "",
    " ",
    "abc",
    "1999)",
    "Twin (1990)",
    "Twin (1990)",
    "  Padded (1991) ",
    "Year inside (1984) only",
    'Say "Hi", Bob (2001)',
    '"Quoted" (1950)',
    'Ends in a quote"',
    '""',
    'Back\\slash \\" (1975)',
    "Trailing backslash\\",
    "#1 Fan (1899)",
    "Cafe\u0301 \U0001f3ac (2008)",
    "Wide digits (\uff11\uff19\uff19\uff19)",
    "Typo (9999)",
    "Ancient (0001)",
    "Tab\there (1960)",
    "NA (1970)",
    "Long " + 'la, "la" ' * 3000 + "(1980)",
]
GENRES = [
    None,
    "",
    "|",
    "Comedy|Comedy",
    "Drama||Comedy|",
    "|Drama",
    " Comedy",
    "comedy",
    "Dark-Comedy",
    "(untagged)",
    "A|B|C|D|E|F|G|Drama",
    "A|B|C|D|E|F|G|H|I|Drama",
    "\uff5e|\U0001f3ac",
    'Odd, "tag"',
]
TAGS = ["Comedy", "Drama", "Quest", "Romance", "Thriller"]
TIMESTAMPS = [None, 0, 946684799, 946684800, 819000000, 1231000000, 9_999_999_999]

MALFORMED_RATING_LINES = [
    None,
    "",
    "\r",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::web",
    "1::2::0::4",
    "1::2::0.0::4",
    "1::2::5.5::4",
    "1::2::3.7::4",
    "1::2::3.::4",
    "1::2::NA::4",
    " 1::2::3::4",
    "1::2::3::4 ",
    "1::2::3::4\u2028",
    "1::2::3::4\x85",
    "-1::2::3::4",
    "\u0661::2::3::4",
    "1:::2::3::4",
    "1234567890123456789::2::3::4",
    "1::2::3::12345678901",
    "9" * 50_000,
]
EDGE_CASE_MOVIE_LINES = [
    None,
    "",
    "x::Bad id (1990)::Drama",
    " 5::Padded id::Drama",
    "1234567890123456789::Too long::Drama",
    "5\u2028",
    "001::Same id again (1990)::Quest",
    "901",
    "902::",
    "903::No genres (1990)\r",
    "904::a: b::x::y",
    "905:::Colon first:::Drama",
    "906:Single colon",
]
EXPORT_LINES = [
    '"user_id","movie_id","rating","ts","title","genres"',
    '"user_id","movie_id","rating","ts","title","genres"\r',
    "user_id,movie_id,rating,ts,title,genres",
    '1,2,3.5,4,"Plain (1990)","Drama"',
    '1,2,3.5,4,"Plain (1990)","Drama"\r',
    '001,002,007.250,000,"a, ""b""","x\\"',
    "NA,NA,NA,NA,NA,NA",
    '1,2,3,4,"NA",""',
    '1,2,3,4,""",""",NA',
    '1,2,3,4," padded ","\U0001f3ac\u2028"',
    '1,2,3,4,"' + 'la, ""la"" ' * 20_000 + '","Drama"',
    None,
    "",
    '1,2,3,4,"Unclosed,"Drama"',
    '1,2,3,4,"Cut',
    '1,2,3,4,"a","b",extra',
    '1,2,3,4,"a" ,"b"',
    '1,2,3,4,bare,"b"',
    '1,2,three,4,"a","b"',
    '1,2,3.,4,"a","b"',
    '1,,3,4,"a","b"',
    '"1",2,3,4,"a","b"',
    '1234567890123456789,2,3,4,"a","b"',
]


def number_lines(lines: list) -> list[tuple]:
    return list(enumerate(lines, start=1))


def make_edge_case_tables(seed: int = 0, size: int = 2400) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, large and negative IDs, and skew on one movie, user and row."""
    rng = random.Random(seed)
    movies = [
        (
            movie_id,
            (
                TITLES[index % len(TITLES)]
                if index >= 34
                else f"Film {index} ({1915 + index * 11 % 90})"
            ),
            (
                GENRES[index // 3 % len(GENRES)]
                if index % 3 == 2
                else "|".join(sorted(rng.sample(TAGS, 1 + index % 4)))
            ),
        )
        for index, movie_id in enumerate([*range(1, 58), 0, -4, LARGE_ID])
    ]
    movie_ids = [movie_id for movie_id, _, _ in movies if movie_id not in (20, 21)] + [
        700,
        701,
    ]
    user_ids = [*range(1, 70), 0, -9, LARGE_ID]

    def make_rating_row(cold_start_rate: float = 0.0) -> tuple:
        if rng.random() < 0.1:
            return HOT_USER_ID, HOT_MOVIE_ID, 4.0, 1_000_000_000
        user = HOT_USER_ID if rng.random() < 0.2 else rng.choice(user_ids)
        movie = HOT_MOVIE_ID if rng.random() < 0.25 else rng.choice(movie_ids)
        if rng.random() < 0.1 + cold_start_rate:
            user = rng.randrange(100, 300)
        if rng.random() < 0.03 + cold_start_rate:
            movie = rng.choice(
                [21, *range(800, 840)] if cold_start_rate else range(800, 830)
            )
        rating = (
            None
            if rng.random() < 0.03
            else rng.choice([3.0, 4.0] if user % 9 == 0 else RATING_VALUES)
        )
        ts = (
            rng.choice(TIMESTAMPS)
            if rng.random() < 0.15
            else rng.randrange(820_000_000, 1_230_000_000)
        )
        return user, movie, rating, ts

    ratings = [make_rating_row() for _ in range(size)] + [
        (500, 2, None, 5),
        (2, 20, None, 5),
    ]
    ratings += rng.sample(ratings, size // 20)
    test_ratings = (
        [make_rating_row(0.05) for _ in range(size // 8)]
        + ratings[-30:]
        + [(500, 2, 3.0, 5), (2, 20, 3.0, 5)] * 2
    )
    events = [
        (
            event_id,
            *make_rating_row(0.05),
            1_231_718_400 + event_id * 3000 - rng.randrange(6000),
        )
        for event_id in range(size // 6)
    ]
    feed = events + rng.choices(events, k=size // 40) + [events[0]] * (size // 12)
    rng.shuffle(feed)

    def make_rating_line() -> str:
        user, movie, rating, ts = make_rating_row()
        return (
            f"{user:0{rng.choice([1, 5])}}::{movie}::{rating or 'NA'}::{ts}"
            + rng.choice(["", "", "\r"])
        )

    rating_lines = (
        [make_rating_line() for _ in range(size)]
        + MALFORMED_RATING_LINES
        + ["1::2::3::4", "1::904::5::4"] * 12
    )
    rng.shuffle(rating_lines)
    movie_lines = [
        f"{movie_id}::{title or ''}::{genres or ''}"
        for movie_id, title, genres in movies
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "test_ratings": [(test_id, *row) for test_id, row in enumerate(test_ratings)],
        "rating_feed": feed,
        "rating_lines": number_lines(rating_lines),
        "movie_lines": number_lines(movie_lines + EDGE_CASE_MOVIE_LINES),
        "export_lines": number_lines(EXPORT_LINES),
    }
