"""Small tables covering every data quality issue and type of skew the jobs must handle.

All titles, tags and corrupted values are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

from halfstar.functions.genres import GENRES
from tests.support import write_tables

HOT_USER_ID = 2**40
HOT_MOVIE_ID = 6
UNKNOWN_MOVIE_ID = 2**62

EDGE_CASE_MOVIES = [
    (1, 'The "Quoted" Kite, A (1995)', "Animation|Children"),
    (2, "Bar in the Year (|900) (1999)", "Sci-Fi"),
    (3, "No Year", "(no genres listed)"),
    (4, "Far Ahead (2915) [x] (29)", "IMAX"),
    (5, "Early Reel (1902)", "War|Western"),
    (6, "On the Edge (1920)", "Drama"),
    (7, "2001 Lanterns (1968)", "Sci-Fi|Drama|Drama"),
    (8, "Two Years (2000) (1999)", "Live-Action|Anti-War"),
    (9, "Too Early (1897)", "drama| Comedy |"),
    (10, None, "Film-Noir|Noir"),
    (11, "", ""),
    (12, "Full Width (１９９４)", None),
    (13, "Tab\tand::Colons (1087)", "Music|Comédie|🎬"),
    (14, "Long " * 500 + "(1955)", "Musical||Ｚ"),
]
INVALID_RATINGS = [None, 0.0, -1.0, 3.7, 5.5, 99.0, float("nan"), float("inf")]
EDGE_CASE_TIMESTAMPS = [0, -1, -90, -95, 86_399, 2**31 - 1, -(2**31)]


def write_edge_case_tables(output_dir):
    """Write deterministic `ratings`, `movies`, `rating_feed` and `score_requests` tables."""
    rng = random.Random(7)
    movies = EDGE_CASE_MOVIES + [
        (
            i,
            f"Plain {i} ({rng.randint(1960, 2011)})",
            "|".join(rng.sample(GENRES[:12], 2)),
        )
        for i in range(15, 91)
    ]
    movie_ids = [movie_id for movie_id, _, _ in movies[:-3]] + [UNKNOWN_MOVIE_ID]
    ratings = _ratings(rng, movie_ids)
    user_ids = [None, None, HOT_USER_ID, 1, 2, 555_555]
    requests = [
        (i, rng.choice(user_ids), rng.choice([*movie_ids, 90, 91])) for i in range(300)
    ]
    feed = _generate_feed_events(rng, movie_ids, ratings)
    return write_tables(
        output_dir,
        ratings=ratings,
        movies=movies,
        rating_feed=feed,
        score_requests=requests,
    )


def _random_rating(rng):
    return rng.randint(1, 10) / 2


def _ratings(rng, movie_ids):
    pairs = [
        (user, movie) for user in range(1, 41) for movie in rng.sample(movie_ids, 30)
    ]
    pairs += [(HOT_USER_ID, movie) for movie in movie_ids[4:] for _ in range(8)]
    pairs += [(user, HOT_MOVIE_ID) for user in range(1_000, 1_800)]
    rows = [
        (*pair, _random_rating(rng), rng.randrange(11 * 10**8, 12 * 10**8))
        for pair in pairs
    ]
    rows += [(3, 5, 4.0, 1_150_000_090)] * 1_000
    rows += [(4, 7, rating, 1_160_000_000) for rating in (1.0, 4.5, 2.0)]
    rows += [
        (user, 8, rating, 1_170_000_000)
        for user in (5, 5, 900)
        for rating in INVALID_RATINGS
    ]
    rows += [(6, 9, _random_rating(rng), rated_at) for rated_at in EDGE_CASE_TIMESTAMPS]
    rows += [(7, 88, 3.0, 1_180_000_091), (901, 89, 3.0, 1_180_000_092)]
    rng.shuffle(rows)
    return rows


def _generate_feed_events(rng, movie_ids, ratings):
    start = datetime(2012, 1, 1, tzinfo=UTC)
    events = []
    for event_id in range(900):
        received_at = start + timedelta(
            seconds=event_id * 480, microseconds=-(event_id % 2)
        )
        delay = rng.choice([0, 0, 5, 40_000, 900_000, 10**8, -90_000])
        rated_at = (int(received_at.timestamp()) - delay) // 3_600 * 3_600
        user = rng.choice([None, *range(30, 60)])
        movie = rng.choice([HOT_MOVIE_ID] * 8 + movie_ids[:14] + movie_ids[-2:])
        if event_id % 10 == 0:
            user, movie, _, existing_rated_at = rng.choice(ratings)
            rated_at = existing_rated_at - rng.choice([0, 1]) * (existing_rated_at > 0)
        rating = (
            rng.choice(INVALID_RATINGS) if event_id % 17 == 0 else _random_rating(rng)
        )
        events.append((event_id, user, movie, rating, rated_at, received_at))
    events += rng.sample(events, 100) + [events[1]] * 300
    rng.shuffle(events)
    return events
