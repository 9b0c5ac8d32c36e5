# The insults and their obfuscated spellings are synthetic test data.

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity
from tests.llm.corpora import make_documents_df, random_text, with_edge_case_rows, words

LEXICON = Lexicon(
    {"idiot": 1.0, "loser": 0.8, "trash": 0.5, "stupid": 0.7, "shut up": 0.4}
)


def run_toxicity_scoring(spark, texts, lexicon=LEXICON):
    return (
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), lexicon)
        .orderBy("doc_id")
        .collect()
    )


def test_matches_obfuscated_terms_as_whole_words_only(spark):
    cases = {
        "You IDIOT, idiot!": {"idiot": 2},
        "1d10t l0s3r 1oser": {"idiot": 1, "loser": 2},
        "іdіоt ＳＴＵＰＩＤ": {"idiot": 1, "stupid": 1},
        "$tup!d tr@sh$$$ id​iot": {"stupid": 1, "trash": 1, "idiot": 1},
        "“idiot”😀 shut,\n up": {"idiot": 1, "shut up": 1},
        "idiotic closer trashy": {},
        "An idiot-proof trash can is trash": {"trash": 1},
    }
    assert [row.toxic_terms for row in run_toxicity_scoring(spark, cases)] == list(
        cases.values()
    )


def test_fold_preserves_accents():
    assert fold("Réé, ßa_ÑO") == ["réé", "ßa", "ño"]


def test_score_increases_with_term_weight_and_decreases_with_length(spark):
    filler = "so " * 30
    texts = [
        f"{filler}idiot",
        f"{filler}trash",
        f"{'so ' * 200_000}idiot",
        filler,
        "",
        None,
    ]
    rows = run_toxicity_scoring(spark, texts)
    assert (
        1
        > rows[0].score
        > rows[1].score
        > rows[2].score
        > rows[3].score
        == rows[4].score
        == rows[5].score
        > 0
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0, 0, 0] and rows[
        0
    ].value == "extra"


def test_learned_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(12)
    insults = ["grobnak", "snerd", "plonk", "yarp", "blerg"]

    def make_text(toxic):
        tokens = words(rng, rng.randint(50, 300))
        return " ".join(
            rng.choice(insults) if toxic and i % 40 == 0 else word
            for i, word in enumerate(tokens)
        )

    duplicate_text = f"harmless {make_text(True)}"
    rows = [(doc_id, make_text(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (doc_id, duplicate_text) for doc_id in range(606, 900, 6)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows if doc_id >= 200] + [
        (None, 1),
        (201, None),
        (202, 0),
        (9001, 1),
    ]
    docs = make_documents_df(spark, with_edge_case_rows(rows))
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), max_documents=400
    )
    assert set(insults) == {
        term for term, weight in lexicon.weights.items() if weight > 0.8
    }
    held_out = score_toxicity(docs, lexicon).filter("doc_id BETWEEN 0 AND 199")
    assert (
        held_out.filter(
            F.col("predicted") != (F.col("doc_id") % 6 == 0).cast("int")
        ).count()
        <= 2
    )


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    texts = [random_text(random.Random(1), 30)]
    lexicon = learn_lexicon(
        make_documents_df(spark, [(0, texts[0])]),
        spark.createDataFrame(marks, "doc_id long, toxic int"),
    )
    assert [row.predicted for row in run_toxicity_scoring(spark, texts, lexicon)] == [
        0
    ] and run_toxicity_scoring(spark, [], lexicon) == []
