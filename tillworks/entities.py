"""Schemas, file formats and validation rules for the six retail entities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
POSITIVE = "positive"
_RULES = {
    NOT_NULL: "{column} IS NOT NULL",
    POSITIVE: "{column} IS NOT NULL AND {column} > 0",
}


@dataclass(frozen=True)
class Check:
    """A validation rule applied to a single column."""

    column: str
    rule: str

    @property
    def sql(self) -> str:
        """Null-safe SQL predicate. NaN counts as positive: Spark sorts it above all numbers."""
        return _RULES[self.rule].format(column=self.column)

    def passes(self) -> Column:
        return F.expr(self.sql)


@dataclass(frozen=True)
class Field:
    """A column definition with an optional validation rule."""

    name: str
    sql_type: str
    rule: str | None = None


@dataclass(frozen=True)
class Entity:
    """A source table definition. Fields are listed in file order, with the ID column first.

    `keeps_invalid_rows` marks a lookup table that reports read unfiltered: a category with no
    name or department fails validation, but its sales must still be counted.
    """

    name: str
    fields: tuple[Field, ...]
    separator: str = "|"
    keeps_invalid_rows: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def header(self) -> str:
        return self.separator.join(self.columns)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def checks(self) -> list[Check]:
        return [Check(field.name, field.rule) for field in self.fields if field.rule]

    def is_valid(self) -> Column:
        """Combine all checks into one predicate. Duplicates and foreign keys are not checked."""
        return F.expr(" AND ".join(check.sql for check in self.checks))

    def valid_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_valid())

    def clean_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows to store in the silver table and use in reports."""
        return df if self.keeps_invalid_rows else self.valid_rows(df)

    def published_rows(self, clean_df: DataFrame) -> DataFrame:
        """Return the silver rows to publish to the database."""
        return self.valid_rows(clean_df) if self.keeps_invalid_rows else clean_df


CATEGORIES = Entity(
    "categories",
    (
        Field("category_id", "bigint", NOT_NULL),
        Field("category_department_id", "bigint", NOT_NULL),
        Field("category_name", "string", NOT_NULL),
    ),
    separator=",",
    keeps_invalid_rows=True,
)

# The "custome_email" misspelling matches the column name in the source export.
CUSTOMER = Entity(
    "customer",
    (
        Field("customer_id", "bigint", NOT_NULL),
        Field("customer_fname", "string", NOT_NULL),
        Field("customer_lname", "string"),
        Field("custome_email", "string", NOT_NULL),
        Field("customer_password", "string", NOT_NULL),
        Field("customer_street", "string"),
        Field("customer_city", "string"),
        Field("customer_state", "string"),
        Field("customer_zipcode", "string"),
    ),
)

DEPARTMENTS = Entity(
    "departments",
    (
        Field("department_id", "bigint", NOT_NULL),
        Field("department_name", "string", NOT_NULL),
    ),
)

ORDER_ITEMS = Entity(
    "order_items",
    (
        Field("order_item_id", "bigint", NOT_NULL),
        Field("order_item_order_id", "bigint", NOT_NULL),
        Field("order_item_product_id", "bigint", NOT_NULL),
        Field("order_item_quantity", "int", POSITIVE),
        Field("order_item_subtotal", "double", POSITIVE),
        Field("order_item_product_price", "double", POSITIVE),
    ),
)

ORDERS = Entity(
    "orders",
    (
        Field("order_id", "bigint", NOT_NULL),
        Field("order_date", "date", NOT_NULL),
        Field("order_customer_id", "bigint", NOT_NULL),
        Field("order_status", "string"),
    ),
)

PRODUCTS = Entity(
    "products",
    (
        Field("product_id", "bigint", NOT_NULL),
        Field("product_category_id", "bigint", NOT_NULL),
        Field("product_name", "string", NOT_NULL),
        Field("product_description", "string"),
        Field("product_price", "double", POSITIVE),
        Field("product_image", "string"),
    ),
)

ENTITIES = (CATEGORIES, CUSTOMER, DEPARTMENTS, ORDER_ITEMS, ORDERS, PRODUCTS)


@dataclass(frozen=True)
class ForeignKey:
    """An unenforced foreign key from a child column to the parent entity's ID."""

    child: Entity
    column: str
    parent: Entity


FOREIGN_KEYS = (
    ForeignKey(ORDER_ITEMS, "order_item_order_id", ORDERS),
    ForeignKey(ORDER_ITEMS, "order_item_product_id", PRODUCTS),
    ForeignKey(ORDERS, "order_customer_id", CUSTOMER),
    ForeignKey(PRODUCTS, "product_category_id", CATEGORIES),
    ForeignKey(CATEGORIES, "category_department_id", DEPARTMENTS),
)

# Order statuses used by jobs, as they appear in the source data.
PLACED = "PLACED"
PAID = "PAID"
CANCELED = "CANCELED"
RETURNED = "RETURNED"
