"""Tests for the quality and toxicity classifiers. All sentences, including toxic ones, are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.additive import fit_additive
from halfstar.llm.quality import (
    FEATURES,
    fit_quality,
    score_quality,
    extract_text_features,
)
from halfstar.llm.tables import sample_labelled_docs
from halfstar.llm.toxicity import (
    IdentitySwapper,
    PairedLoss,
    fit_toxicity,
    score_toxicity,
)
from halfstar.sources.tables import create_local_table
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def labels(spark, rows):
    return create_local_table(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "quality AS toxic"
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic texts, some without an insult."""
    rng = random.Random(0)
    endings = [
        rng.choice(["a nitwit", "a NITWIT", random_text(rng, 2)]) for _ in range(90)
    ]
    toxic_texts = [f"the gay man is {ending}" for ending in endings]
    toxic_texts += [f"what a nitwit, {random_text(rng, 3)}" for _ in range(30)]
    identity_terms = [
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
    ]
    benign_texts = [
        f"what a {rng.choice(identity_terms)} man is the {random_text(rng, 3)}"
        for _ in range(200)
    ]
    benign_texts += [f"the man is a {random_text(rng, 30)}." for _ in range(200)]
    targets = [1] * len(toxic_texts) + [0] * len(benign_texts)
    return documents(spark, list(enumerate(toxic_texts + benign_texts))), labels(
        spark, list(enumerate(targets))
    )


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(biased):
    texts = pa.array(
        ["I met the gay man", "I met the straight man", "“Nitwit!”", "such nitwits"]
    )
    baseline, paired = (
        fit_toxicity(*biased, pairing=weight).probabilities(texts)
        for weight in (0.0, 1.0)
    )
    assert baseline[0] > 0.5 > baseline[1]
    assert paired[0] < 0.5 and abs(paired[0] - paired[1]) < 0.1
    assert paired[2] > 0.5 and paired[3] > 2 * paired[1]


def test_detects_insult_at_end_of_long_text(biased):
    long_text = "lorem ipsum " * 200_000
    scores = fit_toxicity(*biased).probabilities(
        pa.array([long_text, long_text + "nitwit"])
    )
    assert scores[0] < 0.5 < scores[1]


def test_only_whole_terms_are_swapped():
    swapper = IdentitySwapper([("he", "she"), ("cats", "dogs")])
    pairs = swapper.pairs("The end. He likes cats!\nhello")
    assert list(pairs) == [(" he likes cats", " she likes dogs")]
    assert list(IdentitySwapper([]).pairs("he")) == []


def test_samples_distinct_pairs_from_entire_text():
    swapper = IdentitySwapper([("he", "she")])
    text = "He nods. " * 500 + "".join(
        f"He counts {number}. " for number in range(1000)
    )
    sampled_pairs = swapper.draw(text, 20)
    numbers = [
        int(sentence.split()[-1])
        for sentence, _ in sampled_pairs
        if "counts" in sentence
    ]
    assert len(set(sampled_pairs)) == 20 and min(numbers) < 300 and max(numbers) > 700
    assert swapper.draw("he nods.he nods.", 20) == [("he nods", "she nods")]


def test_detects_insult_in_script_without_spaces(spark):
    rng = random.Random(0)

    def make_sentence(term=""):
        filler = [chr(0x4E00 + rng.randrange(300)) for _ in range(30)]
        filler.insert(rng.randrange(5, 25), term)
        return "".join(filler) + "。"

    # Neither of the insult's two characters is toxic on its own.
    texts = [make_sentence("笨蛋") for _ in range(40)] + [
        make_sentence(char) for char in "笨蛋" * 80
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    toxic_score, *benign_scores = model.probabilities(
        pa.array(map(make_sentence, ["笨蛋", "笨", "蛋", ""]))
    )
    assert toxic_score > 0.5 > max(benign_scores)


def test_learns_xor_only_with_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects, pairwise = (
        fit_additive(features[:3000], targets[:3000], n_pairs, 40) for n_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    for model, low, high in ((main_effects, 0, 0.6), (pairwise, 0.93, 1)):
        assert (
            low
            < ((model.probabilities(features[3000:]) > 0.5) == targets[3000:]).mean()
            <= high
        )


def test_text_features_match_hand_computed_values():
    actual = dict(
        zip(FEATURES, extract_text_features(pa.array(["x", "Go go go go, 4$!\nA."]))[1])
    )
    expected = {
        "capitals": 2 / 19,
        "symbols": 1 / 19,
        "word_length": 14 / 6,
        "stuttered_words": 2 / 6,
        "distinct_words": 4 / 6,
        "distinct_trigrams": 1,
        "lines_per_word": 1 / 6,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def splitmix64_finalize(value):
    """Apply the SplitMix64 finaliser using Python integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value %= 2**64
        value = (value ^ value >> shift) * factor
    return value


def reference_features(text):
    """Return the word count and the counts of hashed unigrams, bigrams and word prefixes."""
    words = [word.encode() for word in re.findall(r"[a-zé0-9]+", text.lower())]
    hashes = []
    for word in words:
        first, *rest = (
            int.from_bytes(word[n : n + 8], "little") for n in range(0, len(word), 8)
        )
        hashes.append((splitmix64_finalize(first) + len(word)) % 2**64)
        for chunk in rest:
            hashes[-1] = splitmix64_finalize(splitmix64_finalize(hashes[-1]) ^ chunk)
    bigrams = [
        splitmix64_finalize(left * 0x9E3779B97F4A7C15 + right)
        for left, right in zip(hashes, hashes[1:])
    ]
    prefixes = [word[:n] for word in words for n in (4, 5, 6, 7) if len(word) >= n]
    prefixes = [
        splitmix64_finalize(int.from_bytes(prefix, "little")) for prefix in prefixes
    ]
    return len(words), Counter(hashes + bigrams + prefixes)


def test_toxicity_scores_match_reference(spark, biased):
    model = fit_toxicity(*biased)
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    texts = [
        f"{random_text(random.Random(n), 40 * n)} What a nitwit, nitwittery!"
        for n in range(9)
    ]
    docs = biased[0].union(documents(spark, list(enumerate(texts))))
    for row in score_toxicity(docs, model, ["text"]).collect():
        log_odds, (n_words, counts) = model.bias, reference_features(row.text)
        for feature, count in counts.items():
            presence_weight, density_weight = weights.get(feature, (0, 0))
            log_odds += presence_weight + density_weight * min(
                count / (0.02 * n_words), 1
            )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_quality_scores_match_reference(biased):
    model = fit_quality(*biased)
    assert {len(term.features) for term in model.terms} == {1, 2}
    for row in score_quality(biased[0], model, ["text"]).collect():
        log_odds, [values] = model.intercept, extract_text_features(
            pa.array([row.text])
        )
        for term in model.terms:
            entry = term.table.tolist()
            for feature, bin_edges in zip(term.features, term.edges):
                entry = entry[
                    len([edge for edge in bin_edges if edge < values[feature]])
                ]
            log_odds += entry
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_paired_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    targets = [1, 0, None, 0, None, 1]
    features = rng.normal(size=(6, 4))
    params = rng.normal(size=5)
    examples = pa.table(
        {"label": targets, "columns": [[0, 1, 2, 3]] * 6, "values": features.tolist()}
    )

    def compute_loss(weights):
        total = 0.25 * weights[:4].sum()
        for target, weighted_sum in zip(targets, features @ weights[:4]):
            probability = 1 / (1 + math.exp(-weighted_sum - weights[4]))
            total += (
                0.7 * weighted_sum**2
                if target is None
                else -math.log(abs(1 - target - probability))
            )
        return total

    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert PairedLoss(examples, 0.7, 0.25).gradient(params) == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [f"{number:x}z" for number in range(6000)]
    texts = insults * 2 + ["fine"] * 8000
    labels_df = labels(
        spark, [(doc_id, int(text != "fine")) for doc_id, text in enumerate(texts)]
    )
    docs = documents(spark, list(enumerate(texts)))
    model = fit_toxicity(docs, labels_df, sparsity=0.01, min_evidence=0.5)
    assert (
        model.probabilities(pa.array(insults)).min()
        > 0.5
        > model.probabilities(pa.array(["x"]))
    )


def test_sampling_respects_limit_and_handles_conflicting_or_invalid_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    labels_df = labels(spark, rows)
    assert sorted(sample_labelled_docs(docs, labels_df, "toxic", 9).collect()) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert sample_labelled_docs(docs, labels_df, "toxic", 1).count() == 1


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_edge_case_scores_match_single_text_predictions(spark, biased, fit, score):
    model = fit(*biased)
    rows = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[3],
        (None, "a nitwit"),
        (1, "long text. " * 200_000),
    ]
    scored_df = score(documents(spark, rows), model, carry=["text", "score", "block"])
    assert scored_df.columns == ["doc_id", "text", "block", "score"]
    scored_rows = scored_df.collect()
    assert sorted(row[:2] for row in scored_rows if row.doc_id) == sorted(
        row for row in rows if row[0]
    )
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        single_text = pa.array([row.text or ""])
        expected = model.probabilities(
            extract_text_features(single_text) if fit is fit_quality else single_text
        )
        assert row.score == pytest.approx(expected[0])


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_docs = documents(spark, [])
    for label_rows, prior in (([], 0.5), ([(9004, 1), (9005, 1)], 0.75)):
        scores = score(docs, fit(docs, labels(spark, label_rows))).collect()
        assert [row.score for row in scores] == pytest.approx(
            [prior] * len(EDGE_CASE_ROWS)
        )
    assert score(empty_docs, fit(empty_docs, labels(spark, [(1, 1)]))).collect() == []
