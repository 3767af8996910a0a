"""Write pages to WARC archives and read archives in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only reports candidates: each offset that looks like a record start, and the matching end offset.
The real records are those on the chain starting at byte 0. Pointer jumping resolves this chain in a
logarithmic number of steps, locally within each range and with joins across ranges.

Tasks open the files through PyArrow, so folders may be local, or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import warc_format
from tillworks.llm.arrays import split_by_weight
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize
from tillworks.sources.files import HadoopFileSystem

RANGE_BYTES = 8 << 20
ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100

# Standard WARC profile for a revisit record whose payload is already stored.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "_manifest"
_FILES_SCHEMA = "path string, length long"
_RANGES_SCHEMA = f"{_FILES_SCHEMA}, start long"
_CANDIDATES_SCHEMA = (
    f"{_RANGES_SCHEMA}, offsets array<long>, successors array<long>, exits array<long>"
)
_RECORDS_SCHEMA = (
    "path string, offset long, headers map<string, string>, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row (`page_id`, `url`, `html`) into a new folder; return its files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. Null `html` is written as empty and a null
    `url` as `about:blank`. Pages with a null id always get a response record. Duplicate rows
    produce duplicate records.

    Each task attempt writes its own files. Spark commits a manifest of the files from successful
    attempts, which `list_archive_files` reads.
    """
    spark = pages.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    pages = pages.select(
        "page_id",
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        pages.filter(
            (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1)
    )
    records = lookup_join(pages, materialize(originals), "digest", "left").select(
        _serialize_record()
    )
    write_partition = partial(_store, folder, compress, archive_bytes)
    records.mapInArrow(write_partition, _FILES_SCHEMA).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return list_archive_files(spark, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `path` and `length` from the manifest, falling back to a file glob."""
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/{_MANIFEST}"):
        manifest = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/{_MANIFEST}")
        return manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path", "length")


def read_archives(
    files: DataFrame, range_bytes: int = RANGE_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Return every record's `path`, `offset`, `headers` (keyed by lowercase name) and `payload`.

    Files may be uncompressed or gzipped per record. A corrupt or truncated file raises an error
    unless `allow_damage` is set, in which case the records before the corruption are returned.
    """
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.filter(F.col("length") > 0).select("path", "length").distinct()
    ranges = ranges.withColumn("start", F.explode(starts))
    range_count, last_start = ranges.agg(F.count("*"), F.max("start")).first()
    num_partitions = max(range_count, 1)

    scan = partial(_scan, range_bytes)
    candidates = materialize(
        ranges.repartition(num_partitions).mapInArrow(scan, _CANDIDATES_SCHEMA)
    )
    entries = _find_chain_entries(candidates, hops=(last_start or 0) // range_bytes)
    entries = entries.withColumn("start", F.col("entry") - F.col("entry") % range_bytes)
    reachable_ranges = candidates.join(entries, ["path", "start"]).repartition(
        num_partitions
    )
    return reachable_ranges.mapInArrow(
        partial(_read_ranges, range_bytes, allow_damage), _RECORDS_SCHEMA
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """List the archived pages, each with the size and SHA-256 of its full payload.

    Both are computed from the stored bytes. Revisit records take them from the referenced response,
    whose page id is in `refers_to`; they are null if that response is missing from `records`.
    """
    headers = F.col("headers")
    pages = materialize(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "stored_in"
            ),
        )
    )
    responses = pages.filter(F.col("record_type") == "response")
    response_lookup = responses.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = pages.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(revisits, response_lookup.distinct(), "stored_in", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("stored_in")


def _serialize_record() -> Column:
    """Serialize a page as a WARC record. Revisits keep the HTTP headers but omit the payload."""

    def build_record_id(page_id_col: str, url_col: str) -> Column:
        name_hash = F.md5(F.concat_ws(" ", page_id_col, url_col, "digest"))
        uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = [
            F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
        ]
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast(
            "binary"
        )

    is_revisit = F.col("original.page_id") < F.col("page_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id", "url"),
        "WARC-Date": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        format_header("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    ).alias("record")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _open(path: str) -> tuple[io.BufferedReader, bool]:
    """Open an archive; return the stream and whether it is gzipped."""
    fs, fs_path = _resolve_filesystem(path)
    file = fs.open_input_file(fs_path)
    compressed = file.read(len(warc_format.GZIP_MAGIC)) == warc_format.GZIP_MAGIC
    return io.BufferedReader(file, 1 << 20), compressed


def _store(
    folder: str, compress: bool, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, fs_folder = _resolve_filesystem(folder)
    records = (record for batch in batches for record in batch["record"].to_pylist())
    records = map(warc_format.gzip_member, records) if compress else records
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.warc" + (".gz" if compress else "")
        with fs.open_output_stream(f"{fs_folder}/{name}", None, 1 << 20) as archive:
            length = archive.write(first_record)
            while length < archive_bytes and (record := next(records, None)):
                length += archive.write(record)
        yield pa.record_batch({"path": [name], "length": [length]})


def _scan(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each range for candidate records, their successors, and their chains' exit offsets."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        stream, compressed = _open(row["path"])
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
        with stream:
            stream.seek(row["start"])
            hits = re.finditer(
                re.escape(magic), stream.read(range_bytes + len(magic) - 1)
            )
            candidates = [
                (offset, end)
                for offset in (row["start"] + hit.start() for hit in hits)
                if (
                    end := warc_format.find_record_end(
                        stream, offset, row["length"], compressed
                    )
                )
            ]
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        tail_idx, _ = _trace_chains(offsets, successors, entry=-1)
        array_columns = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[tail_idx],
        }
        yield pa.record_batch(
            {name: [value] for name, value in (row | array_columns).items()}
        )


def _trace_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's chain tail in the range and a mask of those reachable from `entry`."""
    pointers = np.searchsorted(offsets, successors)
    pointers = np.where(np.isin(successors, offsets), pointers, np.arange(len(offsets)))
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _find_chain_entries(candidates: DataFrame, hops: int) -> DataFrame:
    """Return the `path` and `entry` offset where each file's real record chain enters each range."""
    initial_entry = F.lit(0).cast("long").alias("entry")
    entries = candidates.filter(F.col("start") == 0).select("path", initial_entry)
    if not hops:
        return entries
    edges = candidates.select(
        "path", "length", F.inline(F.arrays_zip("offsets", "exits"))
    )
    edges = edges.filter("exits < length").drop("length").toDF("path", "entry", "to")
    candidate_entries = entries.union(edges.select("path", "to")).distinct()
    pointers = materialize(edges.join(candidate_entries, ["path", "entry"], "semi"))
    for steps_left in reversed(range(hops.bit_length())):
        new_entries = entries.join(pointers, ["path", "entry"]).select("path", "to")
        entries = materialize(entries.union(new_entries))
        if steps_left:
            next_hops = pointers.toDF("path", "to", "further")
            doubled = pointers.join(next_hops, ["path", "to"]).select(
                "path", "entry", "further"
            )
            pointers = materialize(doubled.toDF("path", "entry", "to"))
    return entries


def _read_ranges(
    range_bytes: int, allow_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    header_type = pa.map_(pa.string(), pa.string())
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        offsets, successors = np.array([row["offsets"], row["successors"]], np.int64)
        _, reachable = _trace_chains(offsets, successors, row["entry"])
        offsets, successors = offsets[reachable], successors[reachable]
        end = successors.max(initial=row["entry"])
        if end < min(row["start"] + range_bytes, row["length"]) and not allow_damage:
            raise ValueError(f"{row['path']} has no whole record at byte {end}")

        stream, compressed = _open(row["path"])
        with stream:
            stream.seek(row["entry"])
            for chunk in split_by_weight(successors - offsets, 1 << 20):
                records = [
                    (row["path"], offset, *record)
                    for offset, stop in zip(
                        offsets[chunk].tolist(), successors[chunk].tolist()
                    )
                    for record in warc_format.parse_records(
                        stream.read(stop - offset), compressed
                    )
                ]
                paths, starts, headers, payloads = zip(*records)
                columns = [
                    pa.array(paths),
                    pa.array(starts),
                    pa.array(headers, header_type),
                ]
                names = ["path", "offset", "headers", "payload"]
                yield pa.record_batch([*columns, pa.array(payloads)], names)
