"""Detect malformed source lines that permissive parsing accepts but corrupts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import Entity
from tillworks.functions.parsing import count_fields, parse_field
from tillworks.operators.frames import union_all
from tillworks.sources.delimited import is_blank, split_fields


def find_malformed_lines(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Find malformed lines in the entities' source files, in one pass per separator.

    `reason` is the first match among header, too_few_fields, too_many_fields and bad_value.
    For bad_value, `bad_column` names the first non-null field that fails to parse.
    """
    return union_all(
        _find_malformed_for_separator(
            lines, separator, [e for e in entities if e.separator == separator]
        )
        for separator in sorted({entity.separator for entity in entities})
    )


def _find_malformed_for_separator(
    lines: DataFrame, separator: str, entities: Sequence[Entity]
) -> DataFrame:
    def resolve_by_file(get_value: Callable[[Entity], object]) -> Column:
        return F.coalesce(
            *(F.when(F.col("file_name") == e.file_name, get_value(e)) for e in entities)
        )

    line = F.col("line_text")
    field_names = [
        f"_{position}" for position in range(max(len(e.fields) for e in entities))
    ]
    split_df = lines.filter(
        F.col("file_name").isin([entity.file_name for entity in entities])
        & ~is_blank(line)
    ).withColumn("fields", split_fields(line, separator, field_names))
    diagnostics = F.struct(
        (line == resolve_by_file(lambda entity: entity.header)).alias("is_header"),
        resolve_by_file(lambda entity: len(entity.fields)).alias("column_count"),
        count_fields(line, separator).alias("field_count"),
        resolve_by_file(_first_bad_column).alias("bad_column"),
    )
    reason = (
        F.when(F.col("is_header"), "header")
        .when(F.col("field_count") < F.col("column_count"), "too_few_fields")
        .when(F.col("field_count") > F.col("column_count"), "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    # `inline` blocks predicate pushdown, which would otherwise split each line once per field.
    return (
        split_df.select("line_id", "file_name", F.inline(F.array(diagnostics)))
        .select(
            "line_id", "file_name", reason.alias("reason"), "field_count", "bad_column"
        )
        .filter(F.col("reason").isNotNull())
        .withColumn(
            "bad_column", F.when(F.col("reason") == "bad_value", F.col("bad_column"))
        )
    )


def _first_bad_column(entity: Entity) -> Column:
    parse_failures = []
    for position, field in enumerate(entity.fields):
        if field.sql_type != "string":
            raw_value = F.col(f"fields._{position}")
            is_unparsable = (
                raw_value.isNotNull() & parse_field(raw_value, field.sql_type).isNull()
            )
            parse_failures.append(F.when(is_unparsable, field.name))
    return F.coalesce(*parse_failures)
