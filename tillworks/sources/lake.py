"""Lake tables: plain directories of files that Spark writes and any engine can read.

A table named `silver/orders` is stored in `<root>/silver/orders`. After Spark commits the data
files, a small manifest is written alongside them. A directory without a manifest is an incomplete
initial write and is never read.

Overwrites are atomic. New data is fully staged, then committed by writing a commit marker: a
manifest that points to the staged files. Only then does Spark overwrite the table directory.
Readers follow the marker meanwhile, so they see a consistent snapshot even if a write fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.scratch import new_scratch_path
from tillworks.session import apply_defaults
from tillworks.sources.files import HadoopFileSystem

BATCH_COLUMN = "batch_id"
# Holds each row's output file index in writes that specify `files`.
FILE_COLUMN = "_file"
# Formats that manage their own schema and file list, so partitions are not plain directories.
TABLE_FORMATS = ("delta",)
# Compresses much better than Spark's default. A codec set on the session takes precedence.
PARQUET_CODEC = "zstd"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_MANIFEST = "_manifest.json"
_ATTEMPT_COLUMN = "write_attempt"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or only partially written."""


def _new_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class _TableManifest:
    """Table metadata. `load` identifies the last full load and `version` the last write.

    If set, `staged` is the directory holding the data for `partitions`, or for the whole table.
    """

    schema: dict
    partition_by: Sequence[str] = ()
    stamp: Any = None
    load: str = ""
    version: str = ""
    staged: str | None = None
    partitions: Sequence[Sequence] | None = field(default=None, compare=False)
    files: int | None = None


def build_partition_filter(
    columns: Sequence[Column | str], partitions: Iterable[Sequence]
) -> Column:
    """Build a predicate matching rows whose values in `columns` are among `partitions`."""
    partition_keys = [
        "/".join(str(value) for value in values if value is not None)
        for values in partitions
    ]
    return F.concat_ws("/", *columns).isin(partition_keys)


class Lake:
    """Manages the tables under a root directory. Each table supports one writer at a time.

    Writes accept a `stamp`, any JSON value, which is committed with the data. Jobs use it to
    detect work that is already complete. When `files` is set, each row has a `FILE_COLUMN` index
    less than `files`, and one file is written for each combination of partition and index.

    `file_format` is a Spark data source. `TABLE_FORMATS` support full-table writes only.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = apply_defaults(spark)
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def tables(self) -> list[str]:
        """List the committed tables in all layers, as `layer/name`."""
        names = {
            f"{layer}/{name.removesuffix('.json')}"
            for parent in (self.root, self.path("_staged"))
            for layer in self._files.names_in(parent)
            for name in self._files.names_in(f"{parent}/{layer}")
        }
        return sorted(filter(self.has, names))

    def has(self, table: str) -> bool:
        return self._manifest(table) is not None

    def stamp(self, table: str) -> Any:
        """Return the stamp of the table's last committed write, or None."""
        manifest = self._manifest(table)
        return manifest.stamp if manifest else None

    def load_id(self, table: str) -> str:
        """Return the ID of the last full load, which `replace` changes and `rewrite` preserves."""
        return self._required_manifest(table).load

    def partition_columns(self, table: str) -> list[str]:
        return list(self._required_manifest(table).partition_by)

    def partition_numbers(self, table: str) -> list[int]:
        """List the integer values of the first partition column without scanning any data."""
        prefix = f"{self.partition_columns(table)[0]}="
        partition_dirs = (
            name
            for name in self._files.names_in(self.path(table))
            if name.startswith(prefix)
        )
        return sorted(int(name.removeprefix(prefix)) for name in partition_dirs)

    def read(self, table: str) -> DataFrame:
        """Read a consistent snapshot, retrying if the manifest changes during file listing."""
        manifest = self._required_manifest(table)
        previous_manifest = None
        while manifest != previous_manifest:
            df = self._scan([self.path(manifest.staged or table)], manifest)
            if manifest.partitions is not None:
                is_replaced = build_partition_filter(
                    manifest.partition_by, manifest.partitions
                )
                df = (
                    self._scan([self.path(table)], manifest)
                    .filter(~is_replaced)
                    .union(df)
                )
            manifest, previous_manifest = self._required_manifest(table), manifest
        return df

    def read_partitions(self, table: str, values: Iterable[int]) -> DataFrame:
        """Read the given `partition_numbers`. Others are not listed unless a write is staged."""
        manifest = self._required_manifest(table)
        values = set(values)
        column = manifest.partition_by[0]
        if manifest.staged:
            return self.read(table).filter(F.col(column).isin(values))
        existing_values = sorted(values.intersection(self.partition_numbers(table)))
        paths = [self.path(f"{table}/{column}={value}") for value in existing_values]
        return self._scan(paths, manifest, basePath=self.path(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: Any = None,
        files: int | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite a table's data and schema with `df`, and return the stored table.

        Set `clustered` to skip the shuffle if `df` is already clustered by the partition columns.
        """
        schema = df.drop(FILE_COLUMN).schema.jsonValue()
        manifest = _TableManifest(
            schema, partition_by, stamp, _new_id(), _new_id(), files=files
        )
        return self._write(
            table, df if clustered else _clustered(df, manifest), manifest
        )

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partitions: Sequence[Sequence] | None = None,
        stamp: Any = None,
        partition_by: Sequence[str] = (),
        files: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Rewrite a table with `df`, which may derive from the table if read after `recover`.

        If `partitions` is given, only those are overwritten, and all rows must belong to them.
        Otherwise the whole table is overwritten, and `partition_by` may change its partitioning.
        The stamp is preserved unless a new one is given. `check` receives the staged data and can
        raise to abort the write, leaving the table unchanged.
        """
        if partitions is not None or check:
            self._require_partition_folders()
        previous_manifest = self._required_manifest(table)
        manifest = _TableManifest(
            df.drop(FILE_COLUMN).schema.jsonValue(),
            partition_by or previous_manifest.partition_by,
            previous_manifest.stamp if stamp is None else stamp,
            previous_manifest.load,
            _new_id(),
            partitions=partitions,
            files=files,
        )
        return self._write(table, _clustered(df, manifest), manifest, check)

    def recover(self, *tables: str) -> None:
        """Roll forward interrupted writes. Only the tables' writer may call this."""
        for table in tables:
            marker = self._read_note(self._note_path(table))
            if marker:
                self._install(
                    table, self._scan([self.path(marker.staged)], marker, True), marker
                )
                self._write_note(self._note_path(table), None)

    def buffer(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in place, without staging. Only its writer may read the table."""
        manifest = _TableManifest(df.schema.jsonValue())
        self._install(table, df, manifest)
        return self._scan([self.path(table)], manifest)

    def append_batch(
        self, table: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch, partitioned by `partition_by` and then by batch ID.

        The write is idempotent: a batch replayed after a restart overwrites its own partitions.
        """
        self._require_partition_folders()
        self.recover(table)
        partition_cols = [*partition_by, BATCH_COLUMN]
        manifest = self._manifest(table)
        if manifest and list(manifest.partition_by) != partition_cols:
            raise ValueError(
                f"{table} was loaded in full and cannot take a stream's batches"
            )
        df = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        self._save(df, self.path(table), partition_cols, overwrite_mode="dynamic")
        if manifest is None:
            manifest = _TableManifest(
                df.schema.jsonValue(), partition_cols, load=_new_id()
            )
            self._write_note(self._manifest_path(table), manifest)

    def _require_partition_folders(self) -> None:
        if self.file_format in TABLE_FORMATS:
            raise NotImplementedError(
                f"a {self.file_format} lake takes whole tables only"
            )

    def _write(
        self,
        table: str,
        df: DataFrame,
        manifest: _TableManifest,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write and commit a table. Each staged attempt overwrites any left by a failed write."""
        if not self.has(table) or self.file_format in TABLE_FORMATS:
            self._install(table, df, manifest)
            return self._scan([self.path(table)], manifest)
        self.recover(table)
        staging_dir = self.path(f"_staged/{table}")
        with self._files.working_folder(
            f"{staging_dir}/{_ATTEMPT_COLUMN}=run"
        ) as attempt_dir:
            attempt_id = F.lit(attempt_dir.rpartition("=")[2])
            attempt_df = df.withColumn(_ATTEMPT_COLUMN, attempt_id)
            self._save(
                attempt_df, staging_dir, [_ATTEMPT_COLUMN, *manifest.partition_by]
            )
            self._files.make_folder(attempt_dir)
            if check:
                check(self._scan([attempt_dir], manifest))
            marker = replace(manifest, staged=attempt_dir.removeprefix(self.path("")))
            self._write_note(self._note_path(table), marker)
            self.recover(table)
        return self._scan([self.path(table)], manifest)

    def _install(self, table: str, df: DataFrame, manifest: _TableManifest) -> None:
        """Idempotently overwrite a table or selected partitions, then write its manifest."""
        if manifest.files:
            df = df.repartitionById(manifest.files, FILE_COLUMN).drop(FILE_COLUMN)
        mode = "static" if manifest.partitions is None else "dynamic"
        self._save(df, self.path(table), manifest.partition_by, mode)
        for values in manifest.partitions or ():
            subdir = "/".join(f"{c}={v}" for c, v in zip(manifest.partition_by, values))
            target_dir, staged_dir = (
                self.path(f"{p}/{subdir}") for p in (table, manifest.staged)
            )
            if self._files.exists(target_dir) and not self._files.exists(staged_dir):
                self._save(df.drop(*manifest.partition_by).limit(0), target_dir)
        final_manifest = replace(manifest, staged=None, partitions=None, files=None)
        self._write_note(self._manifest_path(table), final_manifest)

    def _save(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        overwrite_mode: str = "static",
    ) -> None:
        writer = df.write.format(self.file_format).mode("overwrite")
        writer = writer.option("overwriteSchema", overwrite_mode == "static")
        if (
            self.file_format == "parquet"
            and self.spark.conf.get(_CODEC_SETTING, None) is None
        ):
            writer = writer.option("compression", PARQUET_CODEC)
        writer.save(
            path, partitionBy=list(partition_by), partitionOverwriteMode=overwrite_mode
        )

    def _scan(
        self,
        paths: list[str],
        manifest: _TableManifest,
        with_file_id: bool = False,
        **options: str,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if with_file_id and manifest.files:
            schema.add(FILE_COLUMN, "integer")
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        read_schema = None if self.file_format in TABLE_FORMATS else schema
        df = self.spark.read.load(paths, self.file_format, read_schema, **options)
        return df.select(schema.names) if manifest.partition_by else df

    def _manifest(self, table: str) -> _TableManifest | None:
        marker = self._read_note(self._note_path(table))
        return marker or self._read_note(self._manifest_path(table))

    def _required_manifest(self, table: str) -> _TableManifest:
        manifest = self._manifest(table)
        if manifest is None:
            raise IncompleteTableError(
                f"{self.path(table)} is missing or only partly written"
            )
        return manifest

    def _manifest_path(self, table: str) -> str:
        return self.path(f"{table}/{_MANIFEST}")

    def _note_path(self, table: str) -> str:
        return self.path(f"_staged/{table}.json")

    def _read_note(self, path: str) -> _TableManifest | None:
        """Read a manifest or commit marker, treating a truncated file as missing."""
        try:
            payload = json.loads(self._files.read_text(path) or "null")
        except json.JSONDecodeError:
            return None
        return payload and _TableManifest(**payload)

    def _write_note(self, path: str, manifest: _TableManifest | None) -> None:
        self._files.write_text(path, json.dumps(manifest and asdict(manifest)))


def _clustered(df: DataFrame, manifest: _TableManifest) -> DataFrame:
    """Rebalance by partition columns to avoid small files; Spark splits skewed partitions."""
    if manifest.files or not manifest.partition_by:
        return df
    return df.hint("rebalance", *manifest.partition_by)
