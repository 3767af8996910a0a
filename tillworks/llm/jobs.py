"""Jobs that run each corpus operator on a full table of a dataset and summarize the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    extraction,
    jaccard,
    language,
    licenses,
    mixing,
    nearest,
    packing,
    quality,
    substrings,
    tokens,
    warc,
)
from tillworks.llm.corpus import WHITESPACE_CHARS, read_table
from tillworks.llm.license_templates import BASE_NAMES
from tillworks.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = mixing.round_robin_weights([5, 2, 1])
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates into connected components and count each document's matches."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate mentions of the four most common ones."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_NAMES)
    )
    return licenses.detect_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.zeroifnull(F.array_max("licenses.score")).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to a new folder as payload-deduplicated WARC files and read back an inventory."""
    pages = read_table(spark, data_dir, "pages")
    files = warc.write_archives(pages, folder or new_scratch_path(spark, "archives"))
    return warc.build_page_inventory(warc.read_archives(files))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to all documents."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.apply_rules(
        docs, quality.learn(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their target weights and report the words sampled per document."""
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    sampled = mixing.with_copy_counts(
        doc_sizes, mixing.plan_mix(doc_sizes, F.col("size"), SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each `vec_id` divisible by 100."""
    vectors = nearest.quantize(read_table(spark, data_dir, "embeddings"))
    return nearest.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that appear in earlier documents and hash the remaining words."""
    cleaned = substrings.remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    tokenizer_path = (
        tokenizer_path or f"{os.environ[TOKENIZER_FOLDER_VARIABLE]}/{TOKENIZER_NAME}"
    )
    chunks = tokens.tokenize_documents(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
