"""Readers for the shop's delimited export files.

Parsing is permissive: every non-blank line produces one row, including headers. Missing, empty
and unparsable fields become null, and extra fields are dropped. A double-quoted field may contain
the separator and backslash-escaped quotes. Text is never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillworks.entities import Entity
from tillworks.functions.parsing import parse_field
from tillworks.sources.files import HadoopFileSystem

# Spark's CSV parser fails the job on a line with more fields than this.
MAX_FIELDS_PER_LINE = 1_000_000


def is_blank(line: Column | str) -> Column:
    return F.ltrim(line) == ""


def split_fields(
    line: Column | str, separator: str, field_names: Sequence[str]
) -> Column:
    """Parse a line's leading fields into a struct of strings named by `field_names`."""
    options = {"sep": separator, "maxColumns": str(MAX_FIELDS_PER_LINE)}
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), options
    )


def parse_lines(
    lines_df: DataFrame, entity: Entity, column: str = "line_text"
) -> DataFrame:
    """Parse text lines from a file, table or stream into rows with the entity's schema."""
    fields = split_fields(column, entity.separator, entity.columns)
    fields_df = lines_df.filter(~is_blank(column)).select(fields.alias("fields"))
    return fields_df.select(
        *(
            parse_field(F.col(f"fields.{field.name}"), field.sql_type).alias(field.name)
            for field in entity.fields
        )
    )


def read_line_stream(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream (file_name, line_text) from files in a directory and its subdirectories."""
    lines_df = reader.text(landing_dir, recursiveFileLookup=True)
    return lines_df.selectExpr("_metadata.file_name", "value AS line_text")


@dataclass(frozen=True)
class SourceFiles:
    """A directory with one export per entity: a file, a directory of part files or a glob.

    With `skip_headers`, header lines are dropped wherever they appear in a file.
    """

    spark: SparkSession
    root: str
    layout: str = "{entity}/{file}"
    skip_headers: bool = False

    def path(self, entity: Entity) -> str:
        return f"{self.root}/{self.layout.format(entity=entity.name, file=entity.file_name)}"

    def read(self, entity: Entity) -> DataFrame:
        lines_df = self.spark.read.text(self.path(entity))
        if self.skip_headers:
            lines_df = lines_df.filter(F.col("value") != entity.header)
        return parse_lines(lines_df, entity, "value")

    @classmethod
    def unpack(
        cls, lines_df: DataFrame, entities: Sequence[Entity], root: str
    ) -> SourceFiles:
        """Write a DataFrame of (file_name, line_text) as source files in a new directory.

        An export is created for each of `entities`, even if it has no lines.
        """
        source = cls(lines_df.sparkSession, root, layout="file_name={file}")
        lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(
            root
        )
        fs = HadoopFileSystem(source.spark, root)
        for entity in entities:
            fs.make_folder(source.path(entity))
        return source
