"""Shuffle billions of small integer records as a small number of compressed rows.

Every Spark row carries dozens of bytes of overhead. Each task therefore batches its records into one
packet per destination bucket, and Spark shuffles the packets. When there are so many buckets that
packets would be nearly empty, the shuffle runs in two stages: records first go to intermediate
buckets (hubs), each of which repacks them for a subset of the final buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import split_by_weight, find_runs

PACKETS_SCHEMA = "bucket long, packet binary"
# With up to this many buckets, a task's packets still hold a few dozen records each.
MAX_DIRECT_BUCKETS = 16_384

_REPACKED_BYTES = 2 << 20
_BUCKETS_PER_HUB_TASK = 64


class Exchange:
    """Routes records of `width` integers from any task to their destination buckets."""

    def __init__(self, num_buckets: int, width: int):
        self._width = width
        self._per_hub = (
            math.isqrt(num_buckets) if num_buckets > MAX_DIRECT_BUCKETS else 1
        )

    def send(
        self, buckets: np.ndarray, columns: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        """Encode records within a task. The resulting DataFrame must be passed to `forwarded`."""
        if self._per_hub == 1:
            return to_packets(buckets, columns)
        return to_packets(buckets // self._per_hub, [*columns, buckets % self._per_hub])

    def forwarded(self, df: DataFrame) -> DataFrame:
        """Repack hub packets by final bucket. This is a no-op for a single-stage shuffle."""
        if self._per_hub == 1:
            return df

        def repack(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for packets in (batch["packet"] for batch in batches):
                for chunk in split_by_weight(
                    pc.binary_length(packets).to_numpy(), _REPACKED_BYTES
                ):
                    *columns, bucket_offsets = from_packets(
                        packets[chunk].to_pylist(), self._width + 1
                    )
                    yield to_packets(
                        key[0].as_py() * self._per_hub + bucket_offsets, columns
                    )

        salt = F.spark_partition_id() % math.ceil(self._per_hub / _BUCKETS_PER_HUB_TASK)
        return (
            df.withColumn("lane", salt)
            .groupBy("bucket", "lane")
            .applyInArrow(repack, PACKETS_SCHEMA)
        )


def to_packets(buckets: np.ndarray, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Encode one packet per bucket. Records compress best when sorted by their first column.

    The first column is delta-encoded, and all bytes are grouped by significance (byte shuffling) so
    that the leading zeros of small values compress away.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(buckets[order])
    records = np.array([column[order] for column in columns], "<i8")
    base_values = records[0, starts]
    records[0, 1:] = np.diff(records[0])
    records[0, starts] = base_values
    byte_planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)

    compress = zstandard.ZstdCompressor(level=1).compress
    packets = [
        compress(byte_planes[..., a:b].tobytes())
        for a, b in zip(starts, starts + lengths)
    ]
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "packet": pa.array(packets, pa.binary())}
    )


def from_packets(packets: Iterable[bytes], width: int) -> np.ndarray:
    """Decode packets into a columnar array of shape (`width`, record count)."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.empty((width, 0), np.int64)]
    for packet in packets:
        byte_planes = np.frombuffer(decompress(packet), np.uint8).reshape(width, 8, -1)
        records = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=-1).view("<i8")[
            ..., 0
        ]
        records[0] = np.cumsum(records[0])
        chunks.append(records)
    return np.concatenate(chunks, axis=1)


def apply_per_bucket(
    packets: DataFrame,
    width: int,
    func: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group packets by bucket and call `func` with each bucket's id and decoded records."""

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_packets = (
            packet for batch in batches for packet in batch["packet"].to_pylist()
        )
        yield from func(key[0].as_py(), from_packets(bucket_packets, width))

    return packets.groupBy("bucket").applyInArrow(process_bucket, schema)
