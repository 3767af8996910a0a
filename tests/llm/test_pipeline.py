"""Tests for the LLM jobs that have SQL specs, and for the end-to-end corpus pipeline."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assign_doc_ids,
    generate_texts_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, write_table
from tillworks import specs
from tillworks.llm import __main__ as command_line
from tillworks.llm import jobs
from tillworks.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.archived_pages,
        jobs.nearest_vectors,
        jobs.repeated_passages,
    ],
)
def test_job_matches_sql_spec(spark, sample_dir, job):
    assert (
        assert_matches_sql(
            job(spark, sample_dir), sample_dir, specs.statement(job.__name__)
        )
        > 0
    )


def test_edge_case_text_hashes_match_sql_spec(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in assign_doc_ids(
            generate_texts_with_duplicates(4, 30)
        ).items()
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    result_df = jobs.repeated_passages(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), specs.statement("repeated_passages"))


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    with patch.object(command_line, "build_session", return_value=spark):
        command_line.main(
            ["license_scan", "--data", sample_dir, "--output", f"{tmp_path}/labels"]
        )
    output_df = spark.read.parquet(f"{tmp_path}/labels")
    assert (
        output_df.count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )


def test_each_stage_consumes_previous_stage_output(spark):
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(num_words))

    base_text = generate_text(200)
    shared_passage = generate_text(60)
    unique_text = generate_text(100)
    long_text = generate_text(9000)
    texts = {
        1: f"{base_text}\n{shared_passage}",
        2: f"{base_text}\n{shared_passage}",
        3: f"{base_text} added\n{shared_passage}",
        4: f"{unique_text}\n{shared_passage}",
        5: shared_passage,
        6: long_text,
        7: "12 34",
        8: None,
        9: "",
        None: generate_text(20),
    }
    rows = [
        (doc_id, text, "xx", "big" if doc_id == 6 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    stage_dfs = [
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    language_filtered, deduplicated, spans_removed, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [1, 1, 2, 3, 4, 5, 6, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == [1, 4, 5, 6]
    assert {row.doc_id: row.text for row in spans_removed} == {
        1: texts[1],
        4: unique_text,
        6: long_text,
    }
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == row.n_words == "theirs"
        for row in spans_removed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        set(mixed) <= set(spans_removed)
        and copy_counts[1] == copy_counts[4] == 3
        and copy_counts[6] <= 1
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_packs_only_texts_identified_as_main_language(spark, tmp_path):
    # Synthetic texts. Documents 6 and 7 are intentionally mislabelled.
    labelled_texts = {
        1: (
            "the weather in the north is often wet, and the nights there are long",
            "en",
        ),
        2: ("in the south the days are warm, and the evenings there are short", "en"),
        3: ("when the wind is from the west, the rain reaches the hills", "en"),
        4: ("das Wetter im Norden ist oft nass, und die Nächte sind dort lang", "de"),
        5: ("im Süden sind die Tage warm, und die Abende sind dort kurz", "de"),
        6: ("die Nächte sind dort nass", "en"),
        7: ("the nights there are wet", "de"),
        8: ("the evenings in the north are long", None),
        9: ("die Abende im Norden sind lang", None),
    }
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in labelled_texts.items()
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in packed) == [1, 2, 3, 7, 8]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
