import random
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    collect_by_id,
    corpus,
    sort_rows,
    with_conflicting_columns,
)
from tillwatch.llm.language import LanguageProfiles

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra".split(),
    "bb": "sch ung ra ei ö ß".split(),
    "cc": "да но ми ка ст".split(),
    "dd": [chr(0x4E00 + i) for i in range(12)] + ["\U00020000"],
}


def example(doc_id):
    rng = random.Random(doc_id)
    lang = sorted(SYLLABLES)[doc_id % 4]
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(rng.randint(6, 60))
    ]
    return doc_id, " ".join(words).capitalize() + ".", lang


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split():
            counts.update(
                f" {word} "[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(word) + 3 - n)
            )
    return sorted(set(counts) - {" "}, key=lambda ngram: (-counts[ngram], ngram))[:size]


def brute_force_language(text, profiles, size, document_size):
    if not (doc_profile := build_ngram_profile([text], document_size)):
        return "und", 0.0
    distances = {
        lang: sum(
            abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
            for rank, ngram in enumerate(doc_profile)
        )
        for lang, ngrams in profiles.items()
    }
    best_lang = min(sorted(distances), key=distances.get)
    return best_lang, (size * len(doc_profile) - distances[best_lang]) / (
        size * len(doc_profile)
    )


@pytest.fixture(scope="module")
def training():
    return [
        *map(example, range(80)),
        example(0),
        (None, "kalo", "aa"),
        (90, None, "aa"),
        (91, "zzz zzz", None),
    ]


def test_predictions_and_scores_match_brute_force(spark, training):
    model = LanguageProfiles.train(
        with_conflicting_columns(corpus(spark, training, ", lang string")), size=60
    )
    profiles = {
        lang: build_ngram_profile(
            [text for _, text, label in training if label == lang], 60
        )
        for lang in SYLLABLES
    }
    large_alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    rows = [
        *EDGE_CASE_ROWS,
        *NULL_AND_DUPLICATE_ID_ROWS,
        (99, large_alphabet),
        *(example(doc_id)[:2] for doc_id in range(100, 140)),
    ]
    result = model.identify(
        with_conflicting_columns(corpus(spark, rows)), document_size=25
    ).collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, *brute_force_language(text, profiles, 60, 25)) for doc_id, text in rows
    )


def test_identifies_language_of_unseen_documents(spark, training):
    holdout_rows = list(map(example, range(100, 300)))
    model = LanguageProfiles.train(corpus(spark, training, ", lang string"))
    result = collect_by_id(
        model.identify(corpus(spark, [row[:2] for row in holdout_rows]))
    )
    assert all(
        result[doc_id].lang_pred == lang and 0 < result[doc_id].score <= 1
        for doc_id, _, lang in holdout_rows
    )


def test_empty_training_set_and_empty_input(spark):
    empty_df = corpus(spark, [], ", lang string")
    model = LanguageProfiles.train(empty_df)
    assert model.identify(corpus(spark, [(1, "some words")])).collect() == [
        (1, "und", 0.0)
    ]
    assert model.identify(empty_df).collect() == []
