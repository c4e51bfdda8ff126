import re
from collections import Counter

import pytest

from cyclewatch.llm.language import identify_language, fit_language_profiles
from tests.llm.corpora import collect_by_id, make_documents, with_conflicting_columns

# Synthetic sentences written for these tests.
TRAINING_DOCUMENTS = [
    (
        1,
        "The weather is fine, and the children are playing in the garden with their friends.",
        "en",
    ),
    (
        2,
        "She thought that nothing would change without another long evening of talking.",
        "en",
    ),
    (
        3,
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
        "de",
    ),
    (
        4,
        "Sie dachte, dass sich ohne einen weiteren langen Abend nichts ändern würde.",
        "de",
    ),
    (5, "Погода хорошая, и дети играют в саду со своими друзьями.", "ru"),
]


def build_ngram_profile(text, size):
    ngram_counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        ngram_counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def brute_force_identify_language(text, size):
    doc_profile = build_ngram_profile(text, size)
    distances = {}
    for lang in sorted({row[2] for row in TRAINING_DOCUMENTS}):
        lang_profile = build_ngram_profile(
            " ".join(row[1] for row in TRAINING_DOCUMENTS if row[2] == lang), size
        )
        distances[lang] = sum(
            abs(lang_profile.index(g) - rank) if g in lang_profile else size
            for rank, g in enumerate(doc_profile)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(
        1 - distances[best_lang] / (size * len(doc_profile))
    )


def collect_language_predictions(spark, rows, profiles):
    return collect_by_id(
        identify_language(make_documents(spark, rows), profiles).select(
            "doc_id", "lang_pred", "score"
        )
    )


@pytest.mark.parametrize("size", [30, 400])
def test_profile_distances_match_brute_force(spark, size):
    texts = [
        "Their friends thought otherwise!",
        "ÄNDERN die Freunde 12 nichts?",
        "дети в саду",
        "a",
        "漢字",
    ]
    predictions = collect_language_predictions(
        spark,
        enumerate(texts),
        fit_language_profiles(make_documents(spark, TRAINING_DOCUMENTS), size),
    )
    assert predictions == {
        n: brute_force_identify_language(text, size) for n, text in enumerate(texts)
    }
    assert [predictions[n][0] for n in range(3)] == ["en", "de", "ru"]
    assert predictions[4] == ("de", 0)


def test_long_text_is_scored_without_truncation(spark):
    text = TRAINING_DOCUMENTS[0][1] * 2000 + TRAINING_DOCUMENTS[2][1] * 20_000
    assert (
        collect_language_predictions(
            spark,
            [(1, text)],
            fit_language_profiles(make_documents(spark, TRAINING_DOCUMENTS)),
        )[1][0]
        == "de"
    )


def test_handles_edge_case_rows(spark):
    edge_rows = [
        (6, None, "en"),
        (7, "", "fr"),
        (8, "12 + 3 ́", "fr"),
        (None, "the", None),
        (None, "the", None),
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, TRAINING_DOCUMENTS + edge_rows)
    )
    profiles = fit_language_profiles(input_df)
    result_df = identify_language(input_df, profiles)
    assert profiles.languages == ["de", "en", "ru"]
    assert sorted(result_df.columns) == sorted(input_df.columns)
    assert Counter((row.lang_pred, row.score > 0) for row in result_df.collect()) == {
        ("en", True): 4,
        ("de", True): 2,
        ("ru", True): 1,
        ("und", False): 3,
    }


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = fit_language_profiles(make_documents(spark, []))
    assert collect_language_predictions(spark, [(1, "the")], profiles) == {
        1: ("und", 0)
    }
    assert collect_language_predictions(spark, [], profiles) == {}
