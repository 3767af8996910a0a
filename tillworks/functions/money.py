"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order, so the same report can differ by a cent between runs.
Decimal sums are exact, but high-precision decimals make aggregations several times slower and
cannot represent NaN. `Money` instead splits an amount into three primitive components, which are
summed independently and combined only for output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_CENT = 10_000
MICROS_PER_UNIT = 1_000_000
LARGEST_EXACT_AMOUNT = "1e12"


def micros(column: str) -> str:
    """Return SQL that converts a double column's decimal value to integer micros (millionths).

    The result is null for NaN, infinities and magnitudes above `LARGEST_EXACT_AMOUNT`. The first
    branch is a fast path that skips the decimal cast for typical amounts that scale to an integer.
    """
    return f"""CASE
        WHEN abs({column}) < 1e9 AND rint({column} * 1e6) / 1e6 = {column}
            THEN CAST(rint({column} * 1e6) AS BIGINT)
        WHEN abs({column}) <= {LARGEST_EXACT_AMOUNT}
            THEN CAST(try_cast({column} AS DECIMAL(19, 6)) * {MICROS_PER_UNIT} AS BIGINT)
    END"""


@dataclass(frozen=True)
class Money:
    """Three SQL expressions representing the amount `cents / 100 + micros / 1,000,000 + inexact`.

    `inexact` is zero except for NaN, infinities and magnitudes above `LARGEST_EXACT_AMOUNT`, which
    follow floating-point semantics. Totals can reach about 9e16 currency units before overflowing.
    Counts and conditions are also passed as SQL expressions, typically column names.
    """

    cents: str
    micros: str
    inexact: str

    @classmethod
    def from_double(cls, column: str) -> Money:
        """Convert a double column using its decimal value, rounded to six places."""
        return cls(
            f"({micros(column)} div {MICROS_PER_CENT})",
            f"({micros(column)} % {MICROS_PER_CENT})",
            f"IF(abs({column}) <= {LARGEST_EXACT_AMOUNT}, 0D, {column})",
        )

    @classmethod
    def col(cls, column: str) -> Money:
        """Reference a struct column created by `alias` or `sum_over`."""
        return cls(f"{column}.cents", f"{column}.micros", f"{column}.inexact")

    def times(self, count: str) -> Money:
        """Multiply by an integer expression."""
        return self._each(lambda component: f"({component} * ({count}))")

    def only_if(self, condition: str) -> Money:
        """Return the amount where the condition is true, otherwise null."""
        return self._each(lambda component: f"IF({condition}, {component}, NULL)")

    def sum(self) -> Money:
        """Sum over a group, treating nulls as zero. An empty group sums to zero."""
        return self._each(lambda component: f"coalesce(sum({component}), 0)")

    def rounded(self) -> Money:
        """Round to the nearest cent, with ties rounded away from zero."""
        fraction = f"pmod({self.micros}, {MICROS_PER_CENT})"
        floor = f"({self.cents} + ({self.micros} - {fraction}) div {MICROS_PER_CENT})"
        should_round_up = f"{fraction} + IF({floor} < 0, 0, 1) > {MICROS_PER_CENT // 2}"
        return Money(f"({floor} + IF({should_round_up}, 1, 0))", "0L", self.inexact)

    def alias(self, name: str) -> Column:
        """Pack the amount into a named struct column for downstream joins and aggregations."""
        fields_sql = ", ".join(
            f"{sql} AS {field_name}" for field_name, sql in asdict(self).items()
        )
        return F.expr(f"struct({fields_sql}) AS {name}")

    def sum_over(self, window: WindowSpec) -> Column:
        """Sum over a window and return the result as a struct column."""
        sums = (
            F.zeroifnull(F.expr(f"sum({sql})").over(window)).alias(field_name)
            for field_name, sql in asdict(self).items()
        )
        return F.struct(*sums)

    def to_double(self) -> Column:
        """Return the amount as a double rounded to cents for reporting."""
        return F.expr(f"{self.rounded().cents} / 100 + {self.inexact}")

    def mean_to_double(self, count: str) -> Column:
        """Divide this sum of whole-cent amounts by `count`, rounding half-up to cents.

        The sum must be non-negative.
        """
        mean_cents = f"({self.cents} * 2 + {count}) div ({count} * 2)"
        return F.expr(f"({mean_cents}) / 100 + {self.inexact} / {count}")

    def _each(self, transform: Callable[[str], str]) -> Money:
        return Money(
            transform(self.cents), transform(self.micros), transform(self.inexact)
        )
