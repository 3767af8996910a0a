"""Find the fingerprints that each document shares with other documents.

Most of a corpus is unique. This module finds the duplicated parts without shuffling any text:
fingerprints are bucketed by value, and the shared ones are then shuffled back by document ID.

A fingerprint that occurs in very many documents is a hot key that would skew its bucket. A first
pass over all texts therefore collects these common fingerprints. They are known to be shared, so
they are salted by document ID instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import offsets_from_counts, find_runs, mix64, value_counts
from tillworks.llm.corpus import compute_num_buckets, sum_column
from tillworks.llm.packets import PACKETS_SCHEMA, Exchange, apply_per_bucket
from tillworks.llm.texts import encode_texts, split_batches
from tillworks.scratch import materialize

BUCKET_RECORDS = 600_000
# Approximate document frequency at which a fingerprint counts as common. The list of common ones
# is broadcast, so its size is capped; any overflow is bucketed by value, with the same result.
COMMON_HOLDERS = 256
MAX_COMMON = 250_000

# A task only reports fingerprints that occur at least this often within one batch of texts.
_MIN_SAMPLED_DOC_FREQUENCY = 4
# The bucket ID already distinguishes fingerprints, so their low bits need not be shuffled.
_DROPPED_BITS = 16
_COMMON_ID_OFFSET = 1 << 64 - _DROPPED_BITS
_DOC_STATS_SCHEMA = "doc_id long, fingerprints long, sightings array<struct<fingerprint long, holders long>>"

# Returns the fingerprint count per text, the fingerprints, and any extra per-fingerprint columns.
FingerprintExtractor = Callable[[list[bytes]], tuple[np.ndarray, ...]]


class BucketEntries(NamedTuple):
    """Statistics for the distinct fingerprints in one bucket.

    `number` identifies a fingerprint across all buckets. Common fingerprints have a separate ID
    space, ordered by ascending frequency, and their `holders` (document frequency) and
    `first_holder` (minimum document ID) cover this bucket only.
    """

    number: np.ndarray
    holders: np.ndarray
    first_holder: np.ndarray
    common: np.ndarray


class Fingerprints:
    """The fingerprints of a corpus. `doc_id` must be unique and non-null.

    `counts` has one row per `doc_id`, with its fingerprint count in `fingerprints`.
    """

    def __init__(self, docs_df: DataFrame, extractor: FingerprintExtractor):
        self._docs = docs_df.select(F.col("doc_id").cast("long"), "text")
        self._extract = extractor
        stats_df = materialize(self._census())
        self.counts = stats_df.drop("sightings")

        min_buckets = compute_num_buckets(
            docs_df.sparkSession, sum_column(stats_df, "fingerprints"), BUCKET_RECORDS
        )
        self._buckets = _next_prime(min_buckets)
        common_df = (
            stats_df.select(F.inline("sightings"))
            .groupBy("fingerprint")
            .agg(F.sum("holders").alias("holders"))
            .filter(F.col("holders") >= COMMON_HOLDERS)
            .orderBy(F.desc("holders"), "fingerprint")
            .limit(MAX_COMMON)
        )
        self._common = common_df.toArrow()["fingerprint"].to_numpy()[::-1].copy()

    @property
    def document_bucket(self) -> Column:
        """The bucket that `shared` assigns to the records of each `doc_id`."""
        return F.pmod("doc_id", F.lit(self._buckets)).alias("bucket")

    def shared(
        self, label: Callable[[BucketEntries], np.ndarray], details: int = 0
    ) -> DataFrame:
        """Return packets of (doc_id, label, details...) for every shared or common fingerprint.

        `details` is the number of extra columns that the extractor returns.
        """
        extractor = self._extract
        num_buckets = self._buckets
        exchange = Exchange(num_buckets, 2 + details)
        common_broadcast = self._docs.sparkSession.sparkContext.broadcast(self._common)

        def emit_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_index = pd.Index(common_broadcast.value)
            for batch in split_batches(batches):
                counts, hashes, *extra_columns = extractor(encode_texts(batch["text"]))
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
                keys = hashes >> _DROPPED_BITS & _COMMON_ID_OFFSET - 1
                bucket_ids = hashes % num_buckets
                ranks = common_index.get_indexer(hashes)
                salted_indices = np.flatnonzero(ranks >= 0)
                keys[salted_indices] = _COMMON_ID_OFFSET + ranks[salted_indices]
                bucket_ids[salted_indices] = (
                    mix64(doc_ids[salted_indices]) % num_buckets
                )
                yield exchange.send(bucket_ids, [doc_ids, keys, *extra_columns])

        def label_shared(bucket: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
            order = np.argsort(records[1])
            doc_ids = records[0][order]
            keys = records[1][order]
            starts, doc_freqs = find_runs(keys)
            min_doc_ids = np.minimum.reduceat(doc_ids, starts)
            is_shared = (min_doc_ids < np.maximum.reduceat(doc_ids, starts)) | (
                keys[starts] >= _COMMON_ID_OFFSET
            )
            order = order[np.repeat(is_shared, doc_freqs)]
            keys = keys[starts[is_shared]]

            is_common = keys >= _COMMON_ID_OFFSET
            ids = np.where(
                is_common,
                keys - _COMMON_ID_OFFSET,
                np.arange(len(keys)) * num_buckets + bucket,
            )
            entries = BucketEntries(
                ids, doc_freqs[is_shared], min_doc_ids[is_shared], is_common
            )
            labeled_records = records[:, order]
            labeled_records[1] = np.repeat(label(entries), entries.holders)
            labeled_records = labeled_records[:, np.argsort(labeled_records[0])]
            yield exchange.send(labeled_records[0] % num_buckets, labeled_records)

        packets_df = exchange.forwarded(
            self._docs.mapInArrow(emit_fingerprints, PACKETS_SCHEMA)
        )
        return exchange.forwarded(
            apply_per_bucket(packets_df, 2 + details, label_shared, PACKETS_SCHEMA)
        )

    def _census(self) -> DataFrame:
        """Count the fingerprints in each document.

        The first row of each batch stores the whole batch's frequent fingerprints in `sightings`.
        """
        extractor = self._extract

        def compute_doc_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                counts, hashes, *_ = extractor(encode_texts(batch["text"]))
                distinct, doc_freqs = value_counts(hashes)
                stats = pa.StructArray.from_arrays(
                    [distinct, doc_freqs], ["fingerprint", "holders"]
                )
                stats = stats.filter(doc_freqs >= _MIN_SAMPLED_DOC_FREQUENCY)
                offsets = offsets_from_counts(len(stats) * (np.arange(len(batch)) == 0))
                columns = [
                    batch["doc_id"],
                    counts,
                    pa.ListArray.from_arrays(offsets, stats),
                ]
                yield pa.record_batch(columns, ["doc_id", "fingerprints", "sightings"])

        return self._docs.mapInArrow(compute_doc_stats, _DOC_STATS_SCHEMA)


def _next_prime(start: int) -> int:
    """Return the smallest prime >= `start`. A prime bucket count avoids skew from strided IDs."""
    return next(
        n
        for n in count(max(start, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
