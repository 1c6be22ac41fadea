"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from halfstar.sources.tables import create_local_table

# Internal and output column names of the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "block",
    "place",
    "spans",
    "score",
    "label",
    "region",
    "start",
    "n_words",
    "rank",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "a b \x00 c\x1cd É é 日本語 🙂"),
    (-(2**63), "x" * 300),
    (2**63 - 1, "x" * 300 + "y"),
]


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame of (doc_id, text) rows with `CONFLICTING_COLUMNS` added."""
    df = create_local_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.selectExpr("*", *(f"'junk' AS {name}" for name in CONFLICTING_COLUMNS))


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, size=5):
    """Return the distinct word shingles, lowercasing ASCII only; a short text is one shingle."""
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def random_text(rng, n_words, vocab_size=5000):
    """Generate a text of random words of varying length."""
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(f"w{word_id}" + "é" * (word_id % 7) for word_id in word_ids)


def replace_random_words(rng, text, n_edits):
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_corpus_with_duplicates(seed, n_docs=60):
    """Generate a corpus with exact duplicates, near duplicates and shared passages.

    It also includes periodic texts, one long text and `EDGE_CASE_ROWS`.
    """
    rng = random.Random(seed)
    passages = [random_text(rng, n_words) for n_words in (12, 34, 35, 36, 70)]
    texts = [random_text(rng, rng.randrange(1, 120)) for _ in range(n_docs)]
    texts += [
        f"{random_text(rng, 9)}\n{rng.choice(passages)}\t{random_text(rng, 9)}"
        for _ in range(n_docs)
    ]
    texts += [
        replace_random_words(rng, rng.choice(texts), rng.randrange(3))
        for _ in range(n_docs)
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        "ab cd ef " * 200,
        "z" * 100,
        "q" * 101,
        *passages,
    ]
    texts += [
        f"{random_text(rng, 30_000)} {passages[-1]}",
        " and ".join([random_text(rng, 40)] * 2),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]
