"""Text quality classifier: an additive model with pairwise interactions over text features."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.additive import AdditiveModel, fit_additive
from halfstar.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    rebatch_by_text_bytes,
)
from halfstar.llm.scoring import score_texts
from halfstar.llm.tables import sample_labelled_docs
from halfstar.llm.text import TextBuffer, WordSpans, distinct_hashes_per_text, shingles

MAX_TRAINING_ROWS = 20_000

# Each byte class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}

FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "distinct_words",
    "distinct_trigrams",
    "stops_per_word",
    "lines_per_word",
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_pairs: int = 4,
) -> AdditiveModel:
    """Train a model to predict `labels.quality` using at most `max_rows` labelled documents.

    Model terms index into `FEATURES`. Null and duplicate labels are handled as in
    `sample_labelled_docs`. Unless both classes are present, the model predicts the smoothed
    positive rate for every text, which is 0.5 when there are no labels.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            columns = [
                batch["doc_id"],
                batch["label"],
                *extract_text_features(batch["text"]).T,
            ]
            yield pa.record_batch(columns, ["doc_id", "label", *FEATURES])

    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} double" for name in FEATURES)]
    )
    sample = sample_labelled_docs(docs, labels, "quality", max_rows).mapInArrow(
        featurize_batches, schema
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive(features, sample["label"].to_numpy(), n_pairs)


def score_quality(
    docs: DataFrame, model: AdditiveModel, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `carry` columns and `score`, the probability of good quality, per row.

    Null texts are scored as empty, and texts are never truncated. The score depends only on the
    text, so null ids and duplicate rows are passed through. Other columns are ignored. Empty input
    produces an empty result.
    """
    return score_texts(
        docs, lambda texts: model.probabilities(extract_text_features(texts)), carry
    )


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    texts = TextBuffer(column)
    words = WordSpans(texts, lower=True)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text or b"", np.uint8), minlength=256)
            for text in texts.values
        ]
    )
    byte_freqs = byte_counts / np.maximum(texts.sizes, 1)[:, None]
    trigrams, n_trigrams = shingles(hashes, words.counts, 3)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.first]) / n_words

    def count_bytes(charset: bytes) -> np.ndarray:
        return byte_counts[:, list(charset)].sum(axis=1)

    features = {
        **{
            name: count_bytes(charset) / np.maximum(texts.sizes, 1)
            for name, charset in BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        "log_words": np.log1p(words.counts),
        "word_length": average_over_words(lengths),
        "short_words": average_over_words((lengths >= 2) & (lengths <= 4)),
        "long_words": average_over_words(lengths > 24),
        "stuttered_words": average_over_words(
            ~is_run_start(hashes, counts_to_group_ids(words.counts))
        ),
        "distinct_words": distinct_hashes_per_text(hashes, words.counts)[1] / n_words,
        "distinct_trigrams": distinct_hashes_per_text(trigrams, n_trigrams)[1]
        / np.maximum(n_trigrams, 1),
        "stops_per_word": count_bytes(b".") / n_words,
        "lines_per_word": count_bytes(b"\n") / n_words,
    }
    return np.column_stack([features[name] for name in FEATURES])
