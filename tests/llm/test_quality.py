import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    corpus,
    sort_rows,
    random_sentence,
    with_conflicting_columns,
)
from tillwatch.llm.additive_model import AdditiveModel
from tillwatch.llm.quality import FEATURES, QualityClassifier, extract_text_features
from tillwatch.sources.tables import create_small_dataframe


def example(doc_id):
    """Return a synthetic (doc_id, text) row: prose for even IDs, low-quality text for odd IDs."""
    text = random_sentence(doc_id, 20 + doc_id % 50)
    return (
        doc_id,
        [text, text.upper().replace(" ", "!! "), text, f"{text.split()[0]} " * 40][
            doc_id % 4
        ],
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (0, None),
        (2, 7),
        (4, 1),
        (999, 0),
    ]
    return corpus(spark, map(example, [*range(200), 6])), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.train(with_conflicting_columns(training[0]), training[1])


def test_features_match_hand_computed_values():
    empty_features, sample_features, next_features = extract_text_features(
        pa.array(["", "Go go GO on\n42!!", "42!!"])
    )
    assert (
        not empty_features.any()
        and not next_features[FEATURES.index("stutter_share") :].any()
    )
    char_stats = {
        "upper_case_share": 3 / 16,
        "digit_share": 2 / 16,
        "symbol_share": 2 / 16,
        "line_break_share": 1 / 16,
    }
    word_stats = {
        "n_words": 5,
        "mean_word_length": 2.4,
        "short_word_share": 0.8,
        "stutter_share": 0.4,
    }
    repetition_stats = {
        "top_word_share": 0.4,
        "repeated_word_share": 0.4,
        "repeated_pair_share": 0.2,
    }
    assert {
        name: value for name, value in zip(FEATURES, sample_features) if value
    } == pytest.approx(char_stats | word_stats | repetition_stats)


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(6_000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    with_pair, without_pair = (
        AdditiveModel.fit(features[:4_000], labels[:4_000], n_pairs=n) for n in (1, 0)
    )
    assert with_pair.terms[-1].features == (1, 3)
    assert (
        (with_pair.probability(features[4_000:]) > 0.5) == labels[4_000:]
    ).mean() > 0.95
    assert (
        (without_pair.probability(features[4_000:]) > 0.5) == labels[4_000:]
    ).mean() < 0.6


def test_scores_on_unseen_documents_match_after_save_and_load(
    spark, classifier, tmp_path
):
    classifier.save(spark, f"{tmp_path}/model.json")
    unseen_df = corpus(spark, map(example, range(1_000, 1_100)))
    scores = sorted(classifier.score(unseen_df).collect())
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores)
    assert (
        sorted(
            QualityClassifier.load(spark, f"{tmp_path}/model.json")
            .score(unseen_df)
            .collect()
        )
        == scores
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    sample_sizes, original_fit = [], AdditiveModel.fit
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda *args: sample_sizes.append(len(args[1])) or original_fit(*args),
    )
    models = [
        QualityClassifier.train(
            *(df.repartition(n) for df in training), max_examples=60
        ).model
        for n in (1, 5)
    ]
    assert (
        40 < sample_sizes[0] <= 60
        and models[0].to_document() == models[1].to_document()
    )


def test_edge_case_rows_are_scored_and_filtered_by_score(spark, classifier):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS)
    )
    scores = classifier.score(docs).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    accepted = [
        row for row, scored in zip(docs.collect(), scores) if scored.score >= 0.5
    ]
    assert sort_rows(classifier.keep_accepted(docs).collect()) == sort_rows(accepted)


def test_handles_no_labels_single_class_and_empty_input(spark, training):
    docs = training[0]
    untrained_classifier = QualityClassifier.train(docs, make_labels_df(spark, []))
    assert {row.score for row in untrained_classifier.score(docs).collect()} == {0.5}
    assert (
        QualityClassifier.train(docs, make_labels_df(spark, [(1, 0)]))
        .keep_accepted(docs)
        .isEmpty()
    )
    assert untrained_classifier.score(corpus(spark, [])).collect() == []
