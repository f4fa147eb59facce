from collections import Counter
from statistics import mean

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_multiset, make_df
from titlebook.llm import queries
from titlebook.llm.language import identify_language, learn_profiles

# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ["str", "pf", "ung", "ß", "ich"],
    "cc": ["队", "伍", "\U00020bb7"],
}
TRAINING_ROWS = [
    (lang, generate_text(seed, 50, SYLLABLES_BY_LANGUAGE[lang]))
    for lang in SYLLABLES_BY_LANGUAGE
    for seed in range(4)
]


def make_labelled_df(rows):
    return with_conflicting_columns(make_df("lang string, text string", rows))


def top_ngrams(text, size):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    ngram_counts = Counter(
        f" {word} "[i : i + length]
        for word in words
        for length in (1, 2, 3)
        for i in range(len(word) + 3 - length)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def predict_language(text, size, top):
    if not (doc_profile := top_ngrams(text, top)):
        return "und", 0.0
    distances = {}
    for lang in SYLLABLES_BY_LANGUAGE:
        lang_profile = top_ngrams(
            " ".join(sample for label, sample in TRAINING_ROWS if label == lang), size
        )
        distances[lang] = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(doc_profile)
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, 1 - distances[best_lang] / (len(doc_profile) * size)


def test_prediction_minimizes_out_of_place_distance(small_batches):
    ignored_rows = [(None, "unlabelled"), ("dd", None), ("dd", "123")]
    profiles = learn_profiles(make_labelled_df(TRAINING_ROWS + ignored_rows), size=40)
    rows = edge_case_rows() + [
        (50, generate_text(9, 8, syllables).upper())
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    predictions_df = identify_language(documents(rows), profiles, top=25)
    assert as_multiset(
        predictions_df.select("doc_id", "lang_pred", "score", "key")
    ) == as_multiset(
        (doc_id, *predict_language(text, size=40, top=25), "extra")
        for doc_id, text in rows
    )


def test_ties_are_broken_alphabetically():
    profiles = learn_profiles(make_labelled_df([("zz", "same"), ("yy", "same")]))
    assert profiles.identify(b"same", top=300) == ("yy", 1.0)


def test_language_is_undetermined_without_training_data():
    profiles = learn_profiles(make_labelled_df([]))
    assert (
        identify_language(documents([(1, "text")]), profiles).first().lang_pred == "und"
    )
    assert identify_language(documents([]), profiles).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium):
    predictions_df = queries.document_languages(spark, medium.folder).join(
        medium["documents"], "doc_id"
    )
    rows = predictions_df.collect()
    assert len(rows) == medium["documents"].count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert mean(row.held_out for row in rows) == pytest.approx(0.25, abs=0.03)
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.97
