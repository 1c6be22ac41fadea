"""Fuzz tests for parsing and tag matching against plain Python reference implementations.

The malformed lines and the tags are synthetic.
"""

import random
from fractions import Fraction

from halfstar.operators.catalogue import tag_bridge, tag_vocabulary
from halfstar.sources.delimited import parse_rating_lines
from halfstar.sources.tables import RATING_COLUMNS, create_local_table
from tests.support import make_dataframe


def is_number(text, max_digits):
    return text.isascii() and text.isdigit() and len(text) <= max_digits


def reference_parse_line(line):
    fields = [field.strip(" ") for field in line.split("::")]
    if len(fields) != 4:
        return "fields"
    user_id, movie_id, rating, rated_at = fields
    if not (is_number(user_id, 18) and is_number(movie_id, 18)):
        return "id"
    if not all(is_number(part, len(rating)) for part in rating.split(".", 1)):
        return "rating"
    if Fraction(rating) * 2 not in range(1, 11):
        return "rating"
    if not is_number(rated_at.removeprefix("-"), 10):
        return "time"
    return int(user_id), int(movie_id), float(rating), int(rated_at)


def test_parser_matches_reference_on_mutated_rating_lines(spark):
    rng, lines = random.Random(11), set()
    while len(lines) < 8_000:
        ids = [rng.randrange(10 ** rng.choice([1, 18])) for _ in range(2)]
        chars = list(
            f"{ids[0]}::{ids[1]}::{rng.randrange(12) / 2}::{rng.randrange(10**10)}"
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*"0005 .-+:ed\t\x85٣", "", "0" * 30]
            )
        lines.add("".join(chars))
    df = create_local_table(
        spark, [("f", line) for line in lines], "file_name string, line string"
    )
    rows = parse_rating_lines(df).select("line", "reason", *RATING_COLUMNS).collect()
    assert {row.line: row.reason or row[2:] for row in rows} == {
        x: reference_parse_line(x) for x in lines
    }


def test_vocabulary_and_bridge_handle_overlapping_tags(spark):
    rng = random.Random(13)
    texts = [
        "".join(rng.choices("aab é🎬%_||", k=rng.randrange(14))) for _ in range(300)
    ]
    movies = make_dataframe(
        spark, "movies", [(i, None, text) for i, text in enumerate(texts)]
    )
    vocabulary = sorted({tag for text in texts for tag in text.split("|") if tag})
    assert [
        row.tag for row in tag_vocabulary(movies).orderBy("place").collect()
    ] == vocabulary
    assert sorted(map(tuple, tag_bridge(movies).collect())) == [
        (i, tag, tag in text.split("|"))
        for i, text in enumerate(texts)
        for tag in vocabulary
        if tag in text
    ]


def test_bridge_handles_long_free_text_tags(spark, no_broadcast):
    rng = random.Random(17)
    texts = [
        "".join(rng.choices("abcde é🎬", k=rng.randrange(1, 2_000))) for _ in range(340)
    ]
    texts += [
        texts[i][rng.randrange(len(texts[i])) :][: 1 + i * i // 4] for i in range(60)
    ]
    movies = make_dataframe(
        spark, "movies", [(i, None, text) for i, text in enumerate(texts)]
    )
    assert sorted(map(tuple, tag_bridge(movies).collect())) == [
        (i, tag, tag == text)
        for i, text in enumerate(texts)
        for tag in sorted(set(texts))
        if tag in text
    ]
