import random
from itertools import pairwise, product

import numpy as np
import pytest

from footfall.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    viterbi,
)
from tests.llm.corpora import collect_row_counts, make_documents_df, random_text

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "north": "sk or th ing wy ck".split(),
    "south": "la mi ño que za bé".split(),
    "east": "ка ро ни ще ду".split(),
    "hangul": "가 나 도 리 수".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (random_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    edge_cases = [
        (None, "north"),
        ("", "south"),
        ("unlabelled", None),
        ("123", "mute"),
        rows[0],
    ]
    return train_language_model(
        spark.createDataFrame(rows + edge_cases, "text string, lang string")
    )


def run_language_identification(spark, model, texts):
    return (
        identify_languages(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    offsets = np.cumsum([0, 5, 0, 1, 7, 3, 7, 0])
    scores = (
        np.random.default_rng(seed)
        .integers(-6, 1, size=(offsets[-1], 3))
        .astype(np.float32)
    )
    path = viterbi(scores, offsets, switch_penalty=3)
    for start, end in pairwise(offsets):

        def score_path(labels, sequence_scores=scores[start:end]):
            return sum(
                row[label] for row, label in zip(sequence_scores, labels)
            ) - 3 * sum(a != b for a, b in pairwise(labels))

        assert score_path(path[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(14)
    langs = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [
        random_text(rng, rng.randint(3, 50), SYLLABLES[lang]).title() for lang in langs
    ]
    rows = run_language_identification(spark, model, texts)
    assert [row.lang_pred for row in rows] == langs and all(
        0.9 < row.score <= 1 for row in rows
    )


def test_segments_mixed_language_text_but_ignores_single_loanword(spark, model):
    rng = random.Random(15)
    north, south, east = (
        random_text(rng, size, SYLLABLES[lang])
        for lang, size in zip(SYLLABLES, (20, 20_000, 15))
    )
    mixed_row, loanword_row = run_language_identification(
        spark, model, [f"😀 {north}. {south}, {east}!", f"{north} quezamiño {north}"]
    )
    assert [
        (span.lang, mixed_row.text[span.start : span.end])
        for span in mixed_row.lang_spans
    ] == list(zip(SYLLABLES, (north, south, east)))
    assert mixed_row.lang_pred == "south" and 0.99 < mixed_row.score < 1
    assert [span.lang for span in loanword_row.lang_spans] == ["north"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    *no_letter_rows, greek_row = run_language_identification(
        spark, model, [None, "", "12 + 3 = ½ 😀", "́", "γλώσσα"]
    )
    assert {
        (row.lang_pred, row.score, len(row.lang_spans)) for row in no_letter_rows
    } == {("und", 0, 0)}
    assert (
        greek_row.lang_pred in model.languages
        and greek_row.score == 0
        and greek_row.value == "extra"
    )


def test_filter_drops_rows_with_low_language_score(spark, model):
    valid_rows = [(1, "thing skor"), (1, "thing skor"), (None, "lamiño zabé")]
    trilingual_text = "thing skor " * 9 + "lamiño zabé " * 9 + "каро нищеду " * 9
    docs_df = make_documents_df(
        spark, [*valid_rows, (2, None), (3, "..."), (4, "γλώσσα"), (5, trilingual_text)]
    )
    assert collect_row_counts(
        filter_by_language_score(docs_df, model)
    ) == collect_row_counts(make_documents_df(spark, valid_rows))


def test_rare_language_among_hundreds_is_learned_and_passes_filter(spark):
    rng = random.Random(24)
    rows = [(random_text(rng, 5), f"lang{i}") for i in range(300) for _ in range(2)]
    rows.append((random_text(rng, 50, SYLLABLES["east"]), "rare"))
    large_model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    text = random_text(rng, 20, SYLLABLES["east"])
    assert (
        len(large_model.languages) == 301
        and run_language_identification(spark, large_model, [text])[0].lang_pred
        == "rare"
    )
    assert (
        filter_by_language_score(
            make_documents_df(spark, [(1, text)]), large_model
        ).count()
        == 1
    )


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert [
        (row.lang_pred, row.score)
        for row in run_language_identification(spark, empty_model, ["thing"])
    ] == [("und", 0)]
    assert run_language_identification(spark, model, []) == []
