import random

import numpy as np
import pytest

from lastro.llm import queries
from lastro.llm.toxicity import ToxicityModel
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
)
from tests.support import get_data_folder, table, values

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic toxic terms. The last is a bigram whose words are non-toxic on their own.
TOXIC_TERMS = ["zorblat", "Quux!", "wet sock"]
VOCABULARY = [*generate_words("vocabulary", 300), *["wet", "sock"] * 4]


def generate_document_text(doc_id: int) -> str:
    """Generate random text, inserting one toxic term three times in every fourth document."""
    rng = random.Random(doc_id)
    words = " ".join(rng.choices(VOCABULARY, k=80)).replace("wet sock", "wet").split()
    for _ in range(3 * (doc_id % 4 == 0)):
        words.insert(rng.randrange(len(words)), TOXIC_TERMS[doc_id % 3])
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    documents_df = make_corpus_df(
        spark,
        *((n, generate_document_text(n)) for n in range(400)),
        *make_edge_case_rows(),
    )
    edge_case_labels = (
        (9000, 0),
        (9001, None),
        (9004, 0),
        (9004, 1),
        (None, 1),
        (77_777, 1),
    )
    return documents_df, table(
        spark,
        LABEL_SCHEMA,
        *((n, int(n % 4 == 0)) for n in range(400)),
        *edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.fit(*examples)


def test_classifies_unseen_texts_by_unigrams_and_bigrams(spark, model):
    unseen_df = make_corpus_df(
        spark, *((n, generate_document_text(n)) for n in range(1000, 1200))
    )
    assert values(model.score(unseen_df).filter("predicted = 1"), "doc_id") == [
        *range(1000, 1200, 4)
    ]
    non_toxic_df = model.drop_toxic(unseen_df)
    assert non_toxic_df.columns == unseen_df.columns
    assert values(non_toxic_df, "doc_id") == [n for n in range(1000, 1200) if n % 4]


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    models = model.language_models
    word_ids = np.arange(len(models.words) + 1)
    assert len(models.pairs) > 0
    for previous_id in word_ids:
        probabilities = np.exp(
            models.log_probabilities(np.full_like(word_ids, previous_id), word_ids)
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_scoring_uses_full_text_and_normalizes_by_length(spark, model):
    text_with_toxic_suffix = f"{generate_document_text(1)} " * 500 + "quux " * 2000
    rows = (
        (1, generate_document_text(0)),
        (2, f"{generate_document_text(0)} " * 500),
        (3, text_with_toxic_suffix),
    )
    results = collect_by_doc_id(model.score(make_corpus_df(spark, *rows)))
    margins = [
        results[n].toxic_log_likelihood - results[n].ordinary_log_likelihood
        for n in (1, 2)
    ]
    assert margins[0] == pytest.approx(margins[1], rel=0.05)
    assert results[3].predicted == 1


def test_handles_edge_cases_and_empty_input(spark, model):
    scored_rows = model.score(make_corpus_df(spark, *make_edge_case_rows())).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored_rows)
    assert model.score(make_corpus_df(spark)).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, examples, labels, score
):
    documents_df, _ = examples
    scored_df = ToxicityModel.fit(
        documents_df, table(spark, LABEL_SCHEMA, *labels)
    ).score(documents_df)
    assert values(scored_df.select("score").distinct(), "score") == pytest.approx(
        [score]
    )


def test_max_bytes_per_class_limits_vocabulary_size(examples):
    small_model = ToxicityModel.fit(*examples, max_bytes_per_class=600)
    assert 0 < len(small_model.language_models.words) < 200


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_data_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
