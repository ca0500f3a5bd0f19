"""Test language identification, which scores known words and backs off to ever shorter n-grams."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from dealprism.llm.language_id import LanguageTrainingConfig, fit_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
)
from tests.tables import make_df

SCHEMA = "lang string, text string"
TRAINING_CONFIG = LanguageTrainingConfig(longest_gram=3, min_share=1e-3)
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("an", "é", "eau", "on", "ou", "que"),
    "cc": ("на", "ко", "an"),
}
TRAINING_EXAMPLES = [
    (lang, generate_text(n, 80, syllables))
    for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    for n in range(20)
]


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def extract_features(word, ngram_size):
    return (
        [f" {word} "[i : i + ngram_size] for i in range(len(word) + 3 - ngram_size)]
        if ngram_size
        else [word]
    )


def reference_predictions(texts):
    counts = defaultdict(Counter)
    for lang, text in TRAINING_EXAMPLES:
        for word in extract_words(text):
            for ngram_size in range(4):
                counts[lang, ngram_size].update(extract_features(word, ngram_size))
    freqs = defaultdict(dict)
    for (lang, ngram_size), feature_counts in counts.items():
        for feature, n in feature_counts.items():
            if n / feature_counts.total() >= TRAINING_CONFIG.min_share:
                freqs[ngram_size, feature][lang] = n / feature_counts.total()

    def score_word(word, lang):
        for ngram_size in (0, 3, 2, 1):
            if matches := [
                freqs[ngram_size, feature]
                for feature in extract_features(word, ngram_size)
                if freqs[ngram_size, feature]
            ]:
                return fmean(
                    math.log(lang_freqs.get(lang, TRAINING_CONFIG.min_share / 10))
                    for lang_freqs in matches
                )

    for text in texts:
        scores = {
            lang: math.exp(
                fmean(score_word(word, lang) for word in extract_words(text))
            )
            for lang in SYLLABLES_BY_LANGUAGE
        }
        yield max(scores, key=scores.get), max(scores.values()) / sum(scores.values())


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (None, generate_text(1, 500)),
        ("aa", None),
        ("bb", ""),
        ("dd", "123"),
    ]
    return fit_language_model(
        make_df(spark, SCHEMA, *TRAINING_EXAMPLES, *invalid_examples), TRAINING_CONFIG
    )


def test_scores_match_reference_implementation(spark, model):
    texts = [
        generate_text(100 + n, n, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
        for n in (1, 2, 5, 40)
    ]
    texts += ["QUEQUEQUEQUEQUE!!", "zéz", "週末", "an an42the_ко"]
    rows = collect_sorted_by_doc_id(model.identify(documents(spark, texts)))
    for row, (lang, score) in zip(rows, reference_predictions(texts), strict=True):
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, rel=1e-5))


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    bilingual_text = f"{generate_text(1, 3000)} {generate_text(2, 9000, SYLLABLES_BY_LANGUAGE['bb'])}"
    texts = ["12 + 3 🙂", *EDGE_CASE_TEXTS, bilingual_text, bilingual_text]
    rows = collect_sorted_by_doc_id(
        model.identify(documents(spark, texts, "lang", "lang_pred", "score"))
    )
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0)] * 5
    assert all(
        row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 < row.score <= 1
        for row in rows[5:]
    )
    assert [row.lang_pred for row in rows[-3:]] == ["aa", "bb", "bb"]


@pytest.mark.parametrize(
    "examples, expected",
    [([], ("und", 0.0)), ([("y", "same"), ("x", "same")], ("x", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, examples, expected):
    fitted_model = fit_language_model(make_df(spark, SCHEMA, *examples))
    assert_rows_equal(
        fitted_model.identify(documents(spark, ["same"])), [(0, "same", *expected)]
    )
    assert_rows_equal(fitted_model.identify(documents(spark, [])), [])


def test_rejects_model_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="min_share"):
        fit_language_model(
            make_df(spark, SCHEMA, *TRAINING_EXAMPLES),
            LanguageTrainingConfig(max_entries=10),
        )


def test_regex_split_runs_only_on_distinct_non_ascii_words(model, monkeypatch):
    original_split = pc.split_pattern_regex
    regex_inputs = []

    def split_spy(texts, pattern):
        regex_inputs.extend(filter(None, texts.to_pylist()))
        return original_split(texts, pattern)

    monkeypatch.setattr(pc, "split_pattern_regex", split_spy)
    texts = [f"{generate_text(1, 500)} {'Éan—ON, ' * 200}", "an"]
    predictions = model.predict(pa.array(["left out", *texts])[1:]).to_pylist()
    assert regex_inputs == ["éan—on"]
    for row, (lang, score) in zip(
        predictions, reference_predictions(texts), strict=True
    ):
        assert row == {"lang_pred": lang, "score": pytest.approx(score, rel=1e-5)}
