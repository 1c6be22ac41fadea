"""Test language identification on synthetic sentences, and Viterbi decoding against brute force."""

import math
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from halfstar.llm.language import viterbi_decode, fit_language_model, identify_languages
from halfstar.sources.tables import create_local_table
from tests.llm.support import documents

SENTENCES = {
    "en": "the weather was fine and they thought that nothing would change through the whole night",
    "de": "das wetter war schön und sie dachten dass sich die ganze nacht nichts ändern würde",
    "ru": "погода была хорошая и они думали что ничего не изменится",
    "ja": "今日は天気がとても良いです",
}


def fitted(spark, rows):
    return fit_language_model(
        create_local_table(spark, rows, "lang string, text string").repartition(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted(
        spark, [*SENTENCES.items(), (None, "zzz"), ("en", None), ("xx", "123")]
    )


def predict_languages(spark, model, texts, **options):
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), model, **options
    )
    return predictions.orderBy("doc_id").collect()


def test_mixed_text_is_segmented_at_language_boundaries(spark, model):
    segments = [
        SENTENCES["de"].upper(),
        SENTENCES["en"],
        SENTENCES["ru"],
        SENTENCES["en"],
    ]
    text = "🙂 " + "!\n".join(segments) + "."
    [row] = predict_languages(spark, model, [text])
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == list(zip(["de", "en", "ru", "en"], segments))
    n_letters = [sum(map(str.isalpha, segment)) for segment in segments]
    assert (row.lang_pred, row.score) == (
        "en",
        pytest.approx(2 * n_letters[1] / sum(n_letters)),
    )


def test_loanword_gets_own_span_only_without_switch_penalty(spark, model):
    text = "they thought that nacht would change"
    for penalty, n_spans in ((12.0, 1), (0.0, 3)):
        assert (
            len(
                predict_languages(spark, model, [text], switch_penalty=penalty)[0].spans
            )
            == n_spans
        )


def test_falls_back_to_script_for_unseen_trigrams(spark, model):
    predictions = predict_languages(spark, model, ["щъ", "猫", "ωψ"])
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("ru", 1),
        ("ja", 1),
        ("de", 0.25),
    ]


def trigrams(word):
    return [f" {word} "[start : start + 3] for start in range(len(word))]


def test_labels_and_scores_match_reference(spark, model):
    counts = {
        lang: Counter(
            trigram for word in SENTENCES[lang].split() for trigram in trigrams(word)
        )
        for lang in ("de", "en")
    }

    def score_word(word, lang):
        frequencies = (
            counts[lang][trigram] / counts[lang].total() for trigram in trigrams(word)
        )
        return (
            sum(math.log(0.99 * frequency + 0.01 / 2**16) for frequency in frequencies)
            / 3
        )

    texts = [
        "wa",
        "the nacht",
        "sie dachten that night",
        "das weather war fine und nichts",
        "ang",
    ]
    for text, row in zip(
        texts, predict_languages(spark, model, texts, switch_penalty=4.0)
    ):
        words = text.split()
        best_path = max(
            product(counts, repeat=len(words)),
            key=lambda path: sum(map(score_word, words, path))
            - 4 * len(list(groupby(path))),
        )
        words_by_lang = {
            lang: [w for w, label in zip(words, best_path) if label == lang]
            for lang in counts
        }
        dominant_lang = max(counts, key=lambda lang: len("".join(words_by_lang[lang])))
        likelihoods = {
            lang: math.exp(
                sum(score_word(w, lang) for w in words_by_lang[dominant_lang])
            )
            for lang in counts
        }
        coverage = len("".join(words_by_lang[dominant_lang])) / len("".join(words))
        assert [span.lang for span in row.spans] == [
            lang for lang, _ in groupby(best_path)
        ]
        assert row.lang_pred == dominant_lang
        assert row.score == pytest.approx(
            coverage * likelihoods[dominant_lang] / sum(likelihoods.values()), rel=1e-4
        )


def test_edge_case_rows(spark, model):
    assert model.languages == sorted(SENTENCES)
    for row in predict_languages(spark, model, [None, "", " 12 ?! 🙂", "́ा"]):
        assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    long_text = f"{SENTENCES['en']} " * 1000 + f"{SENTENCES['de']} " * 2000
    rows = [(None, long_text), (1, "nichts"), (1, "nichts")]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row[:2] for row in predictions] == [(None, "de"), (1, "de"), (1, "de")]


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, fitted(spark, []), ["word"]) == [(0, "und", 0, [])]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_brute_force(penalty):
    sequence_lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = np.random.default_rng(0).normal(size=(3, sequence_lengths.sum()))
    scores[0, ::4] = -np.inf
    expected = []
    for sequence_scores in np.hsplit(scores, np.cumsum(sequence_lengths)[:-1]):
        expected += max(
            product(range(3), repeat=sequence_scores.shape[1]),
            key=lambda path: sum(
                sequence_scores[label, position] for position, label in enumerate(path)
            )
            - penalty * sum(a != b for a, b in pairwise(path)),
        )
    assert viterbi_decode(scores, sequence_lengths, penalty).tolist() == expected
