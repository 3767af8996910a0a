"""Remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are
partitioned by content. Each word window has an anchor (its minimizer, the shorter n-gram in it with
the smallest hash) and is routed by the anchor's `home`, the first document containing that anchor.
Identical windows are co-located, copied passages are shuffled whole, and windows whose anchor is
unique to one document are not shuffled at all. Hashes are only used for routing: each shard indexes
the exact words, and backward search finds the match length in earlier documents at each position.

A home that exceeds the target shard size is salted by document. The first occurrence of each window
in each salted shard is then repartitioned by window hash and searched in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import offsets_from_counts, concat_ranges, find_runs, mix64
from tillworks.llm.corpus import (
    columns_except,
    hash_bucket,
    expand_struct,
    compute_num_buckets,
    deduplicate_by_id,
    sum_column,
    words,
)
from tillworks.llm.fingerprints import BucketEntries, Fingerprints
from tillworks.llm.fm_index import FMIndex
from tillworks.llm.packets import apply_per_bucket
from tillworks.llm.texts import Words, encode_texts, split_batches, text_slices
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize_and_clean_up, materialize

WINDOW_WORDS = 13
SHARD_WORDS = 300_000
# Maximum windows per passage. Longer passages are split so a shard can search many in parallel.
PASSAGE_WINDOWS = 112

# Sentinel `home` for anchors that are too frequent to look up.
_COMMON_GROUP_ID = -(1 << 63)
_ROUTES_SCHEMA = "doc_id long, home long, start long, windows long"
_PASSAGES_SCHEMA = "doc_id long, shard long, start long, text string"
_MATCHES_SCHEMA = "doc_id long, start long, stop long, repeated boolean, text string"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Find the spans covered by word windows that also occur in a document with a smaller id.

    Returns `doc_id` and the zero-based word offsets `start` and `stop`; spans may overlap. Words
    are compared without normalization, and repeats within a document are ignored. Null text is
    treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
    the maximum text. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _compute_spans(docs, window, shard_words)
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove repeated spans (see `find_repeated_spans`) from `text`; add `n_words` and `n_removed`.

    The remaining text keeps its spacing and line breaks. Null texts and texts without repeats are
    unchanged. Other columns are preserved, but existing `n_words` and `n_removed` are overwritten.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")

    def collect_spans_by_doc() -> DataFrame:
        spans = _compute_spans(docs.select("doc_id", "text"), window, shard_words)
        return spans.groupBy("doc_id").agg(
            F.collect_list(F.array("start", "stop")).alias("spans")
        )

    doc_spans = materialize_and_clean_up(docs.sparkSession, collect_spans_by_doc)
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text string, n_words long, n_removed long"
    )
    return docs.join(doc_spans, docs["doc_id"] == doc_spans["doc_id"], "left").select(
        *columns_except(docs, ["text", "n_words", "n_removed"]),
        expand_struct(remove_spans_udf(docs["text"], doc_spans["spans"])),
    )


def _compute_spans(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    routes = materialize(_build_routes(docs, window))
    passages = docs.join(_assign_shards(routes, window, shard_words), "doc_id")
    passages = passages.select(F.col("doc_id").cast("long"), "text", "routes")
    matches = materialize(
        _search_shards(
            passages.mapInArrow(partial(_extract_passages, window), _PASSAGES_SCHEMA),
            window,
        )
    )

    unresolved = matches.filter(~F.col("repeated"))
    window_count = sum_column(unresolved, F.col("stop") - F.col("start") - window + 1)
    if window_count:
        num_shards = compute_num_buckets(
            docs.sparkSession, window_count * window, shard_words
        )
        matches = matches.union(
            _search_shards(_explode_windows(unresolved, window, num_shards), window)
        )
    return matches.filter("repeated").select("doc_id", "start", "stop")


def _find_anchor_runs(window: int, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns the run count per text, then each run's anchor, first window offset and length.
    """
    ngrams_per_window = window // 3 + 1
    all_words = Words(texts)
    ngram_counts, ngram_hashes = all_words.grams(window - ngrams_per_window + 1)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])

    window_counts = np.maximum(all_words.counts - window + 1, 0)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    anchors = min_hashes[
        concat_ranges(offsets_from_counts(ngram_counts)[:-1], window_counts)
    ]
    starts, lengths = find_runs(text_idx, anchors)
    run_counts = np.bincount(text_idx[starts], minlength=len(texts))
    return (
        run_counts,
        mix64(anchors[starts]),
        starts - offsets_from_counts(window_counts)[text_idx[starts]],
        lengths,
    )


def _anchor_group_ids(anchors: BucketEntries) -> np.ndarray:
    return np.where(anchors.common, _COMMON_GROUP_ID, anchors.first_holder)


def _build_routes(docs: DataFrame, window: int) -> DataFrame:
    """Return the window ranges that may repeat across documents, with their anchors' `home`."""

    def merge_runs(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, group_ids, starts, lengths = records[
            :, np.lexsort((records[2], records[0]))
        ]
        run_starts, _ = find_runs(
            doc_ids, group_ids, starts - offsets_from_counts(lengths)[:-1]
        )
        window_counts = np.add.reduceat(lengths, run_starts)
        passage_counts = -(-window_counts // PASSAGE_WINDOWS)
        record_idx = np.repeat(run_starts, passage_counts)
        offsets = concat_ranges(0, passage_counts) * PASSAGE_WINDOWS
        window_counts = np.minimum(
            np.repeat(window_counts, passage_counts) - offsets, PASSAGE_WINDOWS
        )
        columns = [
            doc_ids[record_idx],
            group_ids[record_idx],
            starts[record_idx] + offsets,
            window_counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "home", "start", "windows"])

    shared_anchors = Fingerprints(docs, partial(_find_anchor_runs, window)).shared(
        _anchor_group_ids, details=2
    )
    return apply_per_bucket(shared_anchors, 4, merge_runs, _ROUTES_SCHEMA)


def _assign_shards(routes: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Assign a shard to each route and collect `routes` per document. Salted shards have ids < 0."""
    length = F.col("windows") + window - 1
    num_shards = compute_num_buckets(
        routes.sparkSession, sum_column(routes, length), shard_words
    )
    salt_counts = routes.groupBy("home").agg(
        F.ceil(F.sum(length) / shard_words).alias("parts")
    )
    salted_shard = -1 - hash_bucket(
        1 << 62, "home", hash_bucket(F.col("parts"), "doc_id", "start")
    )
    shard = F.when(F.col("parts").isNull(), hash_bucket(num_shards, "home")).otherwise(
        salted_shard
    )
    route = F.struct(shard.alias("shard"), "start", "windows")
    joined = lookup_join(routes, salt_counts.filter(F.col("parts") > 1), "home", "left")
    return joined.groupBy("doc_id").agg(F.collect_list(route).alias("routes"))


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        all_words = Words(encode_texts(batch["text"]))
        row_idx = batch["routes"].value_parent_indices().to_numpy()
        shards, starts, window_counts = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        texts = all_words.passages(
            all_words.firsts[row_idx] + starts, window_counts + window - 1
        )
        columns = [
            batch["doc_id"].take(row_idx),
            shards,
            starts,
            _to_string_array(texts),
        ]
        yield pa.record_batch(columns, ["doc_id", "shard", "start", "text"])


def _explode_windows(passages: DataFrame, window: int, num_shards: int) -> DataFrame:
    offset = F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("skip")
    windows = passages.select("doc_id", "start", words(F.col("text")).alias("words"))
    windows = windows.select("*", offset).select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.concat_ws(" ", F.slice("words", F.col("skip") + 1, window)).alias("text"),
    )
    return windows.withColumn("shard", hash_bucket(num_shards, "text"))


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    """Build an FM-index per shard and query it with the shard's passages to find repeated spans.

    Salted shards also return their unmatched spans, including the text, for the second pass.
    """

    def search_shard(rows: pa.Table) -> pa.Table:
        all_words = Words(encode_texts(rows["text"]))
        doc_ids = rows["doc_id"].to_numpy()
        passage_idx = np.repeat(np.arange(len(rows)), all_words.counts + 1)
        word_offsets = concat_ranges(0, all_words.counts + 1)
        remaining = all_words.counts[passage_idx] - word_offsets
        word_ids = np.zeros(len(passage_idx), np.int64)
        word_ids[remaining > 0] = (
            all_words.strings().dictionary_encode().indices.to_numpy() + 1
        )
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1][passage_idx]
        repeated = (
            FMIndex(word_ids, doc_ranks, window).matching_statistics(
                word_ids, doc_ranks
            )
            == window
        )

        run_starts, window_counts = find_runs(repeated, remaining >= window)
        is_salted = rows["shard"][0].as_py() < 0
        output_mask = (
            (remaining[run_starts] >= window) if is_salted else repeated[run_starts]
        )
        run_starts, lengths = (
            run_starts[output_mask],
            window_counts[output_mask] + window - 1,
        )
        starts = (
            rows["start"].to_numpy()[passage_idx[run_starts]] + word_offsets[run_starts]
        )
        texts = all_words.passages(run_starts - passage_idx[run_starts], lengths)
        texts = [
            None if is_repeated else text
            for is_repeated, text in zip(repeated[run_starts], texts)
        ]
        columns = [
            doc_ids[passage_idx[run_starts]],
            starts,
            starts + lengths,
            repeated[run_starts],
        ]
        return pa.table(
            [*columns, _to_string_array(texts)],
            ["doc_id", "start", "stop", "repeated", "text"],
        )

    return passages.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    word_counts = np.zeros(len(texts), np.int64)
    removed_counts = np.zeros_like(word_counts)
    for chunk in text_slices(texts):
        all_words = Words([text or b"" for text in output_texts[chunk]])
        word_counts[chunk] = all_words.counts
        for row, row_spans in enumerate(spans[chunk].to_pylist()):
            if row_spans:
                output_texts[chunk.start + row], removed_counts[chunk.start + row] = (
                    _remove_spans_from_text(all_words, row, row_spans)
                )
    columns = [
        _to_string_array(output_texts),
        pa.array(word_counts),
        pa.array(removed_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans_from_text(
    all_words: Words, row: int, spans: list[list[int]]
) -> tuple[bytes, int]:
    """Remove word spans from one text; return the result and the number of words removed.

    A removed span that crosses lines is replaced with a line break.
    """
    keep_mask = np.ones(all_words.counts[row], bool)
    for start, stop in spans:
        keep_mask[start:stop] = False
    boundaries = all_words.firsts[row] + np.flatnonzero(
        np.diff(keep_mask, prepend=False, append=False)
    )
    segments, previous_end = [], None
    for start, end in zip(
        all_words.starts[boundaries[0::2]], all_words.ends[boundaries[1::2] - 1]
    ):
        if segments:
            segments.append(
                b"\n" if b"\n" in all_words.data[previous_end:start] else b" "
            )
        segments.append(all_words.data[start:end])
        previous_end = end
    return b"".join(segments), len(keep_mask) - np.count_nonzero(keep_mask)


def _to_string_array(texts: list[bytes | None]) -> pa.Array:
    """Build an Arrow string array from raw bytes, preserving invalid UTF-8 as Spark does."""
    return pa.array(texts, pa.binary()).view(pa.string())
