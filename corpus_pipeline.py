"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. Its
result is materialized as Parquet in the shared directory and read back by the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import jaccard, jobs, language, mixing, substrings
from tillworks.llm.corpus import read_table
from tillworks.scratch import materialize, scratch_scope
from tillworks.session import apply_defaults, build_session


def keep_main_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and filter to the majority language."""
    apply_defaults(spark)
    model = language.train(docs)
    majority_lang = language.get_majority_language(docs, model)
    return language.filter_by_language(
        docs, model, None if majority_lang is None else [majority_lang]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    apply_defaults(spark)
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents, dropping any document this leaves empty."""
    apply_defaults(spark)
    other_columns = F.struct("*").dropFields("text").alias("others")
    cleaned = substrings.remove_repeated_spans(
        docs.select("doc_id", "text", other_columns)
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    remaining = cleaned.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of the words matches its weight."""
    apply_defaults(spark)
    plan = mixing.plan_mix(docs, mixing.word_count(F.col("text")), jobs.SOURCE_WEIGHTS)
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence, including repeated rows."""
    apply_defaults(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_main_language),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the dataset directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
