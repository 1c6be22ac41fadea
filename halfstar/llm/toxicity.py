"""A toxicity classifier regularised against identity-term bias.

The model is a sparse logistic regression on unigrams, word prefixes and bigrams. Each feature is
encoded twice: as presence, which suits insults, and as density, which suits words that are harmless
at low frequency. Weights are non-negative, so benign text cannot cancel out an insult. In scripts
that are written without spaces, each character is treated as a word.

Identity terms are overrepresented in toxic text, so a plain classifier learns them as signals. With
counterfactual logit pairing (Garg et al., 2019), each labelled sentence with an identity term is
paired with a copy that swaps the term, and the loss penalises the difference between their logits.
"""

import heapq
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import TIE_DECIMALS
from halfstar.llm.additive import prior_log_odds, sigmoid
from halfstar.llm.arrays import (
    HashSet,
    mix,
    counts_to_offsets,
    counts_to_group_ids,
    rebatch_by_text_bytes,
)
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.scoring import score_texts
from halfstar.llm.sharing import share
from halfstar.llm.tables import sample_labelled_docs
from halfstar.llm.text import (
    TextBuffer,
    WordSpans,
    sliding_uint64,
    extend_window_hashes,
)
from halfstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

MAX_TRAINING_ROWS = 20_000
MAX_PAIRS_PER_TEXT = 8

# A column is selected if its association with the label exceeds this many standard errors.
MIN_EVIDENCE = 3.0

# Word prefix lengths in bytes. Prefixes let the model generalise to other forms of a word.
STEM_BYTES = (4, 5, 6, 7)

# Matches a character of a script without spaces between words, or full-width punctuation.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}]"
)

# Feature density ranges from 0 to 1 and saturates at this many occurrences per word.
SATURATION_DENSITY = 0.02

N_STEPS = 400
LEARNING_RATE = 0.3

# Insults tend to co-occur. Feature dropout forces each one to be predictive on its own.
DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted `features`, each with a row of `weights` for presence and density, and a `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_design_matrix(
            _split_words(texts), HashSet(self.features)
        )
        weighted_sums = np.bincount(
            rows, values * self.weights.ravel()[columns], len(texts)
        )
        return sigmoid(self.bias + weighted_sums)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    sparsity: float = 0.25,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_pairs_per_text: int = MAX_PAIRS_PER_TEXT,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit a classifier for `labels.toxic` on the texts of at most `max_rows` labelled documents.

    The objective is the summed log-loss, plus `pairing` times the squared logit differences of the
    counterfactual pairs, plus an L1 penalty of strength `sparsity`. Identity terms must be
    lowercase. Each text contributes at most `max_pairs_per_text` distinct pairs, sampled uniformly
    from its sentences. Every feature that occurs in multiple toxic texts and has a z-score above
    `min_evidence` is fitted, so only the sample and `sparsity` limit the model size.

    Null and duplicate labels are handled as in `sample_labelled_docs`. Unless both classes are
    present, the model predicts the smoothed toxic rate for every text, or 0.5 without any labels.
    """
    with releasing_shuffles(docs.sparkSession):
        sample, metrics = materialize_with_metrics(
            sample_labelled_docs(docs, labels, "toxic", max_rows),
            toxic_share="nvl(avg(label), 0)",
        )
        features, is_selected = _select_features(
            sample, metrics["toxic_share"], min_evidence
        )
    swapper = IdentitySwapper(identity_terms)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = HashSet(features)
        for batch in rebatch_by_text_bytes(batches):
            yield _build_sparse_examples(
                batch["doc_id"], batch["label"], vocab, is_selected, batch["text"]
            )
            pairs = [
                (row, *pair)
                for row, text in enumerate(batch["text"].to_pylist())
                for pair in swapper.draw(text or "", max_pairs_per_text)
            ]
            if pairs:
                rows, *variants = map(pa.array, zip(*pairs))
                null_labels = pa.nulls(len(pairs), pa.int32())
                yield _build_sparse_examples(
                    batch["doc_id"].take(rows),
                    null_labels,
                    vocab,
                    is_selected,
                    *variants,
                )

    schema = "doc_id long, label int, columns array<int>, values array<float>"
    examples = sample.mapInArrow(build_examples, schema).toArrow().sort_by("doc_id")
    weights, bias = _minimize_with_adam(
        PairedLoss(examples, pairing, sparsity), len(is_selected)
    )
    weights = weights.reshape(-1, 2)
    return ToxicityModel(
        features[weights.any(axis=1)], weights[weights.any(axis=1)], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `carry` columns and the toxicity probability as `score` for each row.

    Null text is scored as an empty string, and long texts are not truncated. The score depends only
    on the text, so null ids and duplicate rows pass through. Other columns are ignored. Empty input
    returns an empty result.
    """
    return score_texts(docs, model.probabilities, carry)


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._others = {
            term: [other for other in terms if other != term]
            for terms in identity_terms
            for term in terms
            if len(set(terms)) > 1
        }
        self._term = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self._others)) or '(?!)'})\b"
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase (original, swapped) pair for each sentence with an identity term."""
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            swapped = self._term.sub(self._stand_in, sentence)
            if swapped != sentence:
                yield sentence, swapped

    def draw(self, text: str, max_pairs: int) -> list[tuple[str, str]]:
        """Sample up to `max_pairs` distinct `pairs` by hash, regardless of position in the text."""
        # Seed the hash per text, so a sentence shared by many texts is not sampled in all of them.
        seed = zlib.crc32(text.encode())
        hashed_pairs = {
            (zlib.crc32(pair[0].encode(), seed), pair) for pair in self.pairs(text)
        }
        return [pair for _, pair in heapq.nsmallest(max_pairs, hashed_pairs)]

    def _stand_in(self, match: re.Match) -> str:
        replacements = self._others[match[0]]
        context = match.string[max(match.start() - 40, 0) : match.end() + 40]
        return replacements[zlib.crc32(context.encode()) % len(replacements)]


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag separator bytes: ASCII other than a-z and 0-9, Latin-1 symbols, general punctuation."""
    mask = (data < 0x80) & (data - ord("a") >= 26) & (data - ord("0") >= 10)
    symbol_starts = np.flatnonzero(data[:-1] == 0xC2)
    lead_offsets = np.flatnonzero(data[:-2] == 0xE2)
    punct_starts = lead_offsets[data[lead_offsets + 1] == 0x80]
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = True
    return mask


def _split_words(texts: pa.Array) -> WordSpans:
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return WordSpans(TextBuffer(spaced), is_separator=_is_separator)


def _feature_occurrences(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and row indices of all occurrences of each feature type."""
    hashes = words.hashes()
    rows = counts_to_group_ids(words.counts)
    yield hashes, rows
    same_row = rows[:-1] == rows[1:]
    yield extend_window_hashes(hashes, 1, 2)[same_row], rows[:-1][same_row]
    prefixes = sliding_uint64(words.raw)[words.starts]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(words.ends - words.starts >= size)
        yield mix(prefixes[long_enough] & ((1 << 8 * size) - 1)), rows[long_enough]


def _build_design_matrix(
    words: WordSpans, vocab: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (rows, columns, values): feature i's presence in column 2i, density in 2i + 1."""
    keys = []
    for hashes, rows in _feature_occurrences(words):
        present, feature_ids = vocab.find(hashes)
        keys.append(rows[present] << 32 | feature_ids)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, feature_ids = np.divmod(keys, 1 << 32)
    density = np.minimum(counts / (SATURATION_DENSITY * words.counts[rows]), 1)
    values = np.column_stack([np.ones(len(keys)), density])
    return rows.repeat(2), (2 * feature_ids[:, None] + [0, 1]).ravel(), values.ravel()


def _select_features(
    sample: DataFrame, toxic_rate: float, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with the label, and a mask of selected columns."""

    def extract_distinct_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            for hashes, rows in _feature_occurrences(_split_words(batch["text"])):
                _, first_indices = np.unique(
                    mix(hashes) + rows.view(np.uint64), return_index=True
                )
                yield pa.record_batch({"key": hashes[first_indices].view(np.int64)})

    toxic_doc_counts = (
        sample.filter("label = 1")
        .mapInArrow(extract_distinct_features, "key long")
        .groupBy("key")
        .count()
    )
    candidates = materialize(toxic_doc_counts.filter("count > 1").select("key"))
    bloom_filter = share(sample.sparkSession, BloomFilter.of(candidates))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, 4 << 20):
            words = _split_words(batch["text"])
            hits = [
                np.unique(hashes[bloom_filter.value.holds(hashes)])
                for hashes, _ in _feature_occurrences(words)
            ]
            keys = np.unique(np.concatenate(hits))
            rows, columns, values = _build_design_matrix(words, HashSet(keys))
            sums = {"excess": values * (batch["label"].to_numpy()[rows] - toxic_rate)}
            sums["squares"] = values**2
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64).repeat(2),
                    "kind": np.tile([0, 1], len(keys)),
                }
                | {
                    name: np.bincount(columns, terms).astype(float)
                    for name, terms in sums.items()
                }
            )

    # Univariate score statistic, smoothed to downweight columns that are rarely non-zero.
    evidence = F.round(F.sum("excess") / F.sqrt(F.sum("squares") + 0.5), TIE_DECIMALS)
    selected = (
        sample.mapInArrow(
            compute_partial_sums, "key long, kind long, excess double, squares double"
        )
        .groupBy("key", "kind")
        .agg(evidence.alias("evidence"))
        .filter(
            F.col("evidence") > min_evidence * (toxic_rate * (1 - toxic_rate)) ** 0.5
        )
        .join(candidates, "key")
        .toArrow()
    )
    bloom_filter.destroy()
    features, feature_ids = np.unique(
        selected["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    is_selected = np.zeros((len(features), 2), bool)
    is_selected[feature_ids, selected["kind"].to_numpy()] = True
    return features, is_selected.ravel()


def _build_sparse_examples(
    doc_ids: pa.Array,
    labels: pa.Array,
    vocab: HashSet,
    is_selected: np.ndarray,
    *variants: pa.Array,
) -> pa.RecordBatch:
    """Build a sparse row of selected columns per text, subtracting its second variant if given."""
    matrices = [_build_design_matrix(_split_words(texts), vocab) for texts in variants]
    rows, columns, values = (np.concatenate(parts) for parts in zip(*matrices))
    values[len(matrices[0][0]) :] *= -1
    order = np.argsort(rows, kind="stable")
    order = order[is_selected[columns[order]]]
    offsets = counts_to_offsets(np.bincount(rows[order], minlength=len(labels))).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "label": labels,
            "columns": pa.ListArray.from_arrays(
                offsets, columns[order].astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, values[order].astype(np.float32)
            ),
        }
    )


class PairedLoss:
    """The `fit_toxicity` objective on sparse examples. Unlabelled rows are counterfactual pairs."""

    def __init__(self, examples: pa.Table, pairing: float, sparsity: float):
        self.pairing, self.sparsity = pairing, sparsity
        self.is_text = examples["label"].is_valid().to_numpy()
        self.labels = examples["label"].fill_null(0).to_numpy()
        self.rows = counts_to_group_ids(
            pc.list_value_length(examples["columns"]).to_numpy()
        )
        self.columns = pc.list_flatten(examples["columns"]).to_numpy().astype(np.int64)
        self.cells = pc.list_flatten(examples["values"]).to_numpy()

    def gradient(
        self, params: np.ndarray, keep_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the gradient at `params` (weights, then bias), using `keep_mask` for dropout."""
        masked_values = self.cells * keep_mask
        weighted_sums = np.bincount(
            self.rows, masked_values * params[self.columns], len(self.labels)
        )
        errors = sigmoid(weighted_sums + params[-1]) - self.labels
        logit_grads = np.where(self.is_text, errors, 2 * self.pairing * weighted_sums)
        weight_grads = np.bincount(
            self.columns, masked_values * logit_grads[self.rows], len(params) - 1
        )
        return np.append(weight_grads + self.sparsity, errors[self.is_text].sum())


def _minimize_with_adam(loss: PairedLoss, n_columns: int) -> tuple[np.ndarray, float]:
    """Minimise the loss with projected Adam and return the non-negative weights and the bias."""
    params = np.append(np.zeros(n_columns), prior_log_odds(loss.labels[loss.is_text]))
    in_pair = ~loss.is_text[loss.rows]
    rng = np.random.default_rng(0)
    avg_grad, avg_sq_grad = np.zeros((2, n_columns + 1))
    for step in range(1, N_STEPS + 1 if n_columns else 0):
        gradient = loss.gradient(
            params, in_pair | (rng.random(len(in_pair)) >= DROPOUT)
        )
        avg_grad = 0.9 * avg_grad + 0.1 * gradient
        avg_sq_grad = 0.95 * avg_sq_grad + 0.05 * gradient**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.95**step)) + 1e-8)
        )
        params -= LEARNING_RATE * (1 - step / N_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
