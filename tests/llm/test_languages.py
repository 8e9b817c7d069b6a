from itertools import pairwise, product

import numpy as np
import pytest

from lastro.llm import queries
from lastro.llm.languages import LanguageModel, viterbi_decode
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_data_folder

# The consonants and vowels of three synthetic languages.
ALPHABETS_BY_LANGUAGE = {
    "aa": "bdfgklmnprst aeiou",
    "bb": "chjklqvwxz aeyäö",
    "cc": "бвгдклмн аеиоу",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 20)
    ]
    return LanguageModel.fit(
        make_corpus_df(
            spark, *rows, (100, None, "aa"), (101, "", "aa"), *make_edge_case_rows()
        )
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, (30, 3))
    offsets = np.cumsum([0, *rng.integers(0, 8, 40)])
    ids = rng.integers(0, 30, offsets[-1])
    paths = viterbi_decode(scores, ids, offsets, 1.5)
    for start, end in pairwise(offsets):

        def score_path(path: tuple) -> float:
            n_switches = sum(
                previous != current for previous, current in pairwise(path)
            )
            return (
                sum(scores[index] for index in zip(ids[start:end], path))
                - 1.5 * n_switches
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(paths[start:end]) == pytest.approx(best_score)


def test_splits_multilingual_text_into_language_spans(spark, model):
    segments = [
        generate_text("x", n, ALPHABETS_BY_LANGUAGE[lang])
        for lang, n in (("bb", 20), ("aa", 60), ("cc", 1))
    ]
    text = f"😀 {segments[0].upper()}. 12 {segments[1]} ({segments[2]})"
    (result,) = model.label(make_corpus_df(spark, (1, text))).collect()
    spans = [(text[span.start : span.end].lower(), span.lang) for span in result.spans]
    assert spans == list(zip(segments, ["bb", "aa", "cc"]))
    letter_counts = [len(segment.replace(" ", "")) for segment in segments]
    assert (result.lang_pred, result.score) == (
        "aa",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    documents_df = make_corpus_df(
        spark, (1, f"{generate_text(1, 20)} xäzy {generate_text(2, 20)}")
    )
    assert [span.lang for span in model.label(documents_df).first().spans] == ["aa"]
    assert "bb" in [
        span.lang for span in model.label(documents_df, switch_penalty=1).first().spans
    ]


def test_handles_edge_cases_and_empty_input(spark, model):
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 30_000, ALPHABETS_BY_LANGUAGE['bb'])}"
    rows = [
        (1, "12 + 3 😀"),
        (2, "\N{DEVANAGARI VOWEL SIGN AA}"),
        (3, "中文"),
        (4, long_text),
        *make_edge_case_rows(),
    ]
    labelled_df = model.label(make_corpus_df(spark, *rows))
    results = collect_by_doc_id(labelled_df)
    assert labelled_df.count() == len(rows)
    assert all(results[n][1:] == ("und", 0, []) for n in (1, 2, 9000, 9001, 9002))
    assert results[3][1:3] == ("aa", 0)
    assert [results[n].lang_pred for n in (4, 9003, 9004, None)] == [
        "bb",
        "aa",
        "aa",
        "aa",
    ]
    assert model.label(make_corpus_df(spark, (1, None))).collect() == [
        (1, "und", 0, [])
    ]
    assert model.label(make_corpus_df(spark)).isEmpty()


def test_language_is_undetermined_without_training_data(spark):
    labelled_df = LanguageModel.fit(make_corpus_df(spark)).label(
        make_corpus_df(spark, (1, "some words"))
    )
    assert labelled_df.collect() == [(1, "und", 0, [])]


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_data_folder("sf0.01")
    held_out_df = queries.language_spans(spark, data_dir).filter("held_out")
    rows = held_out_df.join(queries.read_table(spark, data_dir), "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
