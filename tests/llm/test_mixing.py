import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, create_df, write_table
from tillworks.llm import jobs, mixing

DOC_SIZE_SCHEMA = "doc_id bigint, source string, n bigint"


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 100, "b": 0, "é": 690, None: 700}
    docs = create_df(
        spark, DOC_SIZE_SCHEMA, [(n, *item) for n, item in enumerate(sizes.items())]
    )
    plan = mixing.plan_mix(docs, F.col("n"), mixing.round_robin_weights([5, 2, 1]))
    # "B" is capped immediately and "a" only after receiving its excess, leaving 1170 to split 5:2.
    expected = [
        ("B", 5, 30.0),
        ("a", 2, 300.0),
        ("b", 1, 0.0),
        ("é", 5, 5850 / 7),
        (None, 2, 2340 / 7),
    ]
    assert_same_rows(plan.select("source", "weight", "target"), expected)


def test_sampling_follows_rates_regardless_of_partitioning(spark):
    rows = [(n, "hot" if n % 4 else "rare", 10) for n in range(8000)] + [
        (-1, "unwanted", 10)
    ]
    docs = with_conflicting_columns(create_df(spark, DOC_SIZE_SCHEMA, rows))
    weights = mixing.weights_by_name({"hot": 0.4, "rare": 0.6})
    plan = mixing.plan_mix(docs, F.col("n"), weights)
    mixed = mixing.apply_mix(docs, plan)
    copy_counts = Counter((row.source, row.doc_id) for row in mixed.collect())

    assert mixed.columns == docs.columns
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed))
    assert {(source, n) for (source, _), n in copy_counts.items()} == {
        ("hot", 1),
        ("rare", 2),
        ("rare", 3),
    }
    source_counts = Counter(source for source, _ in copy_counts.elements())
    assert source_counts == pytest.approx({"hot": 3200, "rare": 4800}, rel=0.003)
    assert_same_rows(
        mixing.apply_mix(docs.repartition(5), plan).select("source", "doc_id"),
        copy_counts.elements(),
    )
    reseeded_plan = mixing.plan_mix(docs, F.col("n"), weights, seeds=[99])
    assert mixing.apply_mix(docs, reseeded_plan).exceptAll(mixed).count() > 1000


def test_source_mix_returns_one_result_per_edge_case_row(spark, tmp_path):
    rows = [
        (n % 5 or None, text, [None, "", "s"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    write_table(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string, source string",
        rows,
    )
    result = jobs.source_mix(spark, str(tmp_path)).collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in result], sizes)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(sum(n for _, n in sizes))
    assert all(0 <= row.taken <= 3 * row.size for row in result)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = create_df(spark, DOC_SIZE_SCHEMA, rows)
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(docs, F.col("n"), jobs.SOURCE_WEIGHTS)
        ).collect()
        == []
    )
