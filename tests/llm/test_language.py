import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillworks.llm import jobs, language
from tillworks.llm.corpus import read_table

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("the weather in the north is often wet, and the nights there are long", "en"),
    ("das Wetter im Norden ist oft nass, und die Nächte sind dort lang", "de"),
    ("погода на севере часто сырая, и ночи там длинные", "ru"),
    ("words without a label", None),
    (None, "null text"),
    ("12 34", "no letters"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))


def test_classifies_held_out_documents_accurately(spark, samples):
    sf_dir = str(samples / "sf0.1")
    predictions = jobs.document_languages(spark, sf_dir).filter("held_out")
    joined = predictions.join(read_table(spark, sf_dir, "documents"), "doc_id")
    n_docs, n_correct = joined.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert n_docs > 1500 and n_correct / n_docs > 0.99


def test_identify_handles_edge_case_texts(spark, model):
    expected = {
        "THE NIGHTS ARE WET": "en",
        "die Nächte sind nass": "de",
        "НОЧИ": "ru",
        "1 " * 1_500_000 + "ночи там": "ru",
        **dict.fromkeys([None, "", " 12, 34 😀", "́"], "und"),
    }
    docs = with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, [(text, "de") for text in expected] * 2)
    )
    rows = language.identify(docs, model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert_same_rows(
        [(row.text, row.lang_pred) for row in rows], [*expected.items()] * 2
    )
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0 for row in rows
    )


def test_model_depends_on_character_order_but_not_row_order(spark, model):
    retrained_model = language.train(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1]).repartition(4)
    )
    assert np.array_equal(retrained_model.prototypes, model.prototypes)
    text = TRAINING_ROWS[0][0]
    docs = create_df(spark, LABELLED_SCHEMA, [(text, None), (text[::-1], None)])
    scores = dict(language.identify(docs, model).select("text", "score").collect())
    assert scores[text] == pytest.approx(1) and scores[text[::-1]] < 0.3


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [("the north", None), ("漢字とかなの文章", "en"), ("12", "en"), (None, "en")]
    docs = with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    assert language.filter_by_language(docs, model).collect() == docs.take(1)


@pytest.mark.parametrize("size", [300, 12_000])
def test_filter_keeps_large_alphabet_language_regardless_of_corpus_size(spark, size):
    # Synthetic texts: random Chinese characters with a Zipf frequency distribution.
    rng, ranks = random.Random(0), np.arange(1, 3001)
    alphabet = [chr(0x4E00 + rank) for rank in ranks]
    cum_weights = np.cumsum(1 / ranks).tolist()
    texts = [
        "".join(rng.choices(alphabet, cum_weights=cum_weights, k=rng.randint(20, 39)))
        for _ in range(size + 100)
    ]
    rows = [(text, "zh" if index < size else None) for index, text in enumerate(texts)]
    docs = create_df(spark, LABELLED_SCHEMA, rows + TRAINING_ROWS[:3])
    assert (
        language.filter_by_language(docs, language.train(docs)).count() == len(rows) + 3
    )


def test_filter_has_no_false_positives_for_unknown_script(spark, model):
    # Synthetic texts: random Greek letters.
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω ", k=30)), None)
        for _ in range(3000)
    ]
    assert (
        language.filter_by_language(
            create_df(spark, LABELLED_SCHEMA, rows), model
        ).count()
        == 0
    )


def test_filter_matches_known_letters_in_any_case_or_position_but_not_combining_marks(
    spark,
):
    trained_model = language.train(
        create_df(spark, LABELLED_SCHEMA, [("İ", "tr"), ("e\u0301", "fr")])
    )
    expected = [("İ", None), ("E", None), ("漢 " * 600_000 + "e", None)]
    docs = create_df(
        spark, LABELLED_SCHEMA, [*expected, ("\u0301", None), ("и\u0301", None)]
    )
    assert_same_rows(language.filter_by_language(docs, trained_model), expected)


def test_filter_keeps_requested_languages_and_raises_for_untrained_language(
    spark, model
):
    docs = create_df(
        spark, LABELLED_SCHEMA, [*TRAINING_ROWS[:3], ("漢字とかなの文章", "de")]
    )
    assert_same_rows(
        language.filter_by_language(docs, model, ["de", "ru"]), TRAINING_ROWS[1:3]
    )
    with pytest.raises(ValueError, match="fr"):
        language.filter_by_language(docs, model, ["fr"])


def test_empty_model_predicts_undetermined_language(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [("words", None), ("12", None)])
    empty_model = language.train(docs.limit(0))
    assert [
        row.lang_pred for row in language.identify(docs, empty_model).collect()
    ] == ["und", "und"]
    assert_same_rows(language.filter_by_language(docs, empty_model), [("words", None)])
