"""Test phrase counts and collocation ranking against Python references. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from halfstar.llm.collocations import rank_collocations
from halfstar.llm.frequent_phrases import frequent_phrases
from halfstar.sources.tables import create_local_table

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def table(spark, rows):
    conflicting_columns = (
        f"'junk' AS {name}" for name in ("seed", "phrase", "count", "key", "n_words")
    )
    docs = create_local_table(spark, rows, "lang string, text string").repartition(3)
    return docs.selectExpr("NULL AS doc_id", "*", *conflicting_columns)


def make_corpus():
    rng = random.Random(2)
    words = [
        *"abcdefgh",
        "A",
        "É",
        "é",
        "new york",
        "as well as",
        "x\x00y",
        "w" * 60,
        "🙂",
        "～",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\x0b",
        "?!",
        " ; ",
        ":",
        "\r",
        "\xa0",
        "-",
    ]

    def make_text(n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    rows = [
        (rng.choice(["en", "en", "de", None, "und", ""]), make_text(40))
        for _ in range(300)
    ]
    rows += [("en", "One two THREE four five six seven")] * 12 + [("en", "two three")]
    return rows + [
        ("fr", None),
        ("fr", ""),
        ("fr", " .\t"),
        ("la", "la " * 15),
        ("de", make_text(9000)),
    ]


def reference_counts(rows, min_count, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update((lang, " ".join(words[n : n + size])) for n in starts)
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_ranking(counts, percent):
    rows = []
    for (lang, phrase), count in counts.items():
        words, total_words = phrase.split(" "), counts[lang, ""]
        is_subsumed = any(
            100 * other_count >= percent * count
            and f" {phrase} " in f" {other_phrase} "
            for (other_lang, other_phrase), other_count in counts.items()
            if other_lang == lang and other_phrase != phrase
        )
        if len(words) > 1 and not is_subsumed:
            splits = [(words[:i], words[i:]) for i in range(1, len(words))]
            split_counts = [
                [counts[lang, " ".join(part)] for part in split] for split in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
            )
            rows.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total_words,
                    1000 * count * total_words // (left * right),
                )
            )
    ranks, ranking = Counter(), []
    for lang, *row in sorted(
        rows, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranking.append((lang, ranks[lang], *row))
    return ranking


def collect_counts(result):
    rows = result.counts.collect()
    assert all(row.n_words == len(re.findall("[^ ]+", row.phrase)) for row in rows)
    return {(row.lang, row.phrase): row["count"] for row in rows}


def ranked(spark, counts, percent=100):
    rows = [
        (*key, len(re.findall("[^ ]+", key[1])), count) for key, count in counts.items()
    ]
    ranked_df = rank_collocations(
        create_local_table(spark, rows, COUNTS_SCHEMA), percent
    )
    return sorted(map(tuple, ranked_df.collect()))


@pytest.mark.parametrize("options", [{}, {"sample_share": 0.5, "filter_bytes": 64}])
def test_counts_are_exact_regardless_of_sample_fraction_and_filter_size(spark, options):
    result = frequent_phrases(table(spark, make_corpus()), 10, **options)
    assert collect_counts(result) == reference_counts(make_corpus(), 10)


def test_full_sample_needs_one_pass(spark):
    result = frequent_phrases(
        table(spark, make_corpus()), 10, max_words=3, sample_share=1.0
    )
    assert result.failures == [0] and collect_counts(result) == reference_counts(
        make_corpus(), 10, 3
    )


def test_empty_sample_recovers_one_phrase_length_per_pass(spark):
    result = frequent_phrases(table(spark, make_corpus()), 10, sample_share=0.0)
    expected = reference_counts(make_corpus(), 10)
    by_length = Counter(phrase.count(" ") + 1 for _, phrase in expected if phrase)
    assert result.failures == [
        by_length[1],
        by_length[2],
        by_length[3],
        by_length[4],
        0,
    ]
    assert collect_counts(result) == expected


def test_distinguishes_phrases_with_colliding_primary_hashes(spark, monkeypatch):
    # Force collisions by limiting the primary hash to 256 values for thousands of phrases.
    monkeypatch.setattr(
        "halfstar.llm.frequent_phrases.mix", lambda values: values >> 56 << 56
    )
    result = frequent_phrases(table(spark, make_corpus()), 10, max_words=3)
    assert collect_counts(result) == reference_counts(make_corpus(), 10, 3)


@pytest.mark.parametrize("percent", [100, 60])
def test_ranking_matches_reference(spark, no_broadcast, many_partitions, percent):
    counts = reference_counts(make_corpus(), 10)
    assert ranked(spark, counts, percent) == reference_ranking(counts, percent)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count, total = 10**15 + 1, 3 * 10**16 + 29
    counts = {
        "": total,
        "x": 3 * count,
        "y": 5 * count,
        "z": 3 * count + 1,
        "x y": 2 * count,
        "y z": 2 * count,
        "x y z": count,
    }
    ranking = ranked(
        spark, {("en", phrase): frequency for phrase, frequency in counts.items()}
    )
    assert ranking[0] == ("en", 1, "x y z", count, 3 * count, 2 * count, total, 4999)


@pytest.mark.parametrize("rows", [[], [("en", None)]])
def test_input_without_words_returns_no_collocations(spark, rows):
    result = frequent_phrases(table(spark, rows), 1)
    assert result.failures == [0] and rank_collocations(result.counts).count() == 0
