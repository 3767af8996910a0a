import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_words,
    split_words,
    generate_texts_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, create_df
from tillworks.llm import quality
from tillworks.llm.corpus import read_table
from tillworks.llm.decision_lists import Rule, Threshold, learn_rules

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    long_text = " ".join(random_words(random.Random(0), 200_000, vocabulary=90))
    texts = [
        *generate_texts_with_duplicates(seed=2),
        "a\n \na\r\n \na\n#*$ %&|<>",
        "a a a",
        "a a a a",
        long_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    expected = [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows]
    assert_same_rows(quality.apply_rules(docs_df, []).select(columns), expected)


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (examples["a"] > 0.8) | (examples["b"] <= 0.3) & (examples["c"] > 0.6)
    rules = learn_rules(examples, true_labels ^ (rng.random(4000) < 0.03))
    assert (
        np.mean(np.any([rule.holds(examples) for rule in rules], axis=0) == true_labels)
        > 0.99
    )
    assert sum(len(rule.thresholds) for rule in rules) <= 8


def test_learned_rules_generalize_to_unseen_documents(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), t) for t in ("documents", "labels")
    )
    rules = quality.learn(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1000
    )
    classified_df = quality.apply_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    pass_rates_df = (
        classified_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_reports_first_matching_rule_without_python_udfs(spark):
    clean_text = " ".join(f"w{n}" for n in range(60))
    docs_df = create_documents_df(
        spark,
        {
            1: clean_text,
            2: clean_text.replace(" ", " # "),
            3: clean_text.upper(),
            4: "short",
        },
    )
    rules = [
        Rule((Threshold(name, True, 0.1),))
        for name in ("symbols_per_word", "capital_share")
    ]
    classified_df = quality.apply_rules(docs_df, rules).select(
        "doc_id", "kept", "rejected_by"
    )
    reasons = ["symbols_per_word > 0.1", "capital_share > 0.1", "n_words < 50"]
    assert_same_rows(
        classified_df, [(1, True, None), *zip((2, 3, 4), [False] * 3, reasons)]
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(classified_df))


def test_learns_no_rules_without_examples_of_both_classes(spark):
    docs_df = create_documents_df(spark, {1: " ".join(f"w{n}" for n in range(60))})
    assert (
        quality.learn(
            docs_df, create_df(spark, LABELS_SCHEMA, [(1, 0), (None, 1), (1, None)])
        )
        == []
    )
    assert quality.learn(docs_df.limit(0), create_df(spark, LABELS_SCHEMA, [])) == []
    assert quality.apply_rules(docs_df.limit(0), []).collect() == []
