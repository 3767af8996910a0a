"""Column profiling with exact statistics, for checking loaded data before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.entities import ENTITIES, Field
from tillworks.operators.frames import literal_rows, union_all
from tillworks.operators.joins import count_by
from tillworks.shop import Shop

# All columns are unpivoted into one table. Each SQL type maps to one of three typed value columns
# (slots), so numbers are compared numerically and never cast to strings.
_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_SLOTS = {
    "int": "whole",
    "bigint": "whole",
    "date": "whole",
    "double": "real",
    "string": "text",
}


def column_profile(raw: Shop) -> DataFrame:
    """Compute each column's row count, null count, distinct count and top value frequency.

    Also reports the maximum length of string columns. Each table is scanned once.
    """
    columns = [(entity, field) for entity in ENTITIES for field in entity.fields]
    unpivoted_df = union_all(
        raw.table(entity).select(
            F.inline(
                F.array(
                    *(
                        _value_struct(columns.index((entity, f)), f)
                        for f in entity.fields
                    )
                )
            )
        )
        for entity in ENTITIES
    )
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES))
    stats_df = (
        count_by(unpivoted_df, "position", *_SLOT_TYPES, name="rows")
        .groupBy("position")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(~is_null, F.col("rows"))).alias("top_value_rows"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    metadata_df = literal_rows(
        unpivoted_df.sparkSession,
        [
            {"position": position, "table_name": entity.name, "column_name": field.name}
            for position, (entity, field) in enumerate(columns)
        ],
        "position int, table_name string, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_value_rows"]
    return (
        metadata_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def _value_struct(position: int, field: Field) -> Column:
    value_expr = f"unix_date({field.name})" if field.sql_type == "date" else field.name
    slot_exprs = (
        f"CAST({value_expr if slot == _SLOTS[field.sql_type] else 'NULL'} AS {sql_type}) AS {slot}"
        for slot, sql_type in _SLOT_TYPES.items()
    )
    return F.expr(f"struct({position} AS position, {', '.join(slot_exprs)})")
