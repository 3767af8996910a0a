"""Generate a small random shop dataset with far more data quality issues than real data.

IDs are drawn from small ranges to produce duplicates, conflicts and orphaned foreign keys, and are
skewed so that ID 1 accounts for a third of the rows. Values cluster on the edge cases the jobs must
handle: half cents, year boundaries, tied timestamps, and gaps of exactly 30 minutes or one day.
All personal details, passwords and malformed lines are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import START
from tillworks.entities import Entity
from tillworks.sources.dataset import EXPORT_TABLES, RAW_TABLES

STATUSES = (
    *("PLACED", "PLACED", "placed ", "PAID", " paid", "HELD", ""),
    *("CANCELED", "CANCELED", "canceled", "CANCELED ", "CANCELLED"),
)
CATEGORY_NAMES = (
    "Rugs",
    "rugs",
    "Rugs ",
    "Gießkannen",
    "GIESSKANNEN",
    "Pots, Pans",
    "Café",
    "",
)
AMOUNTS = (
    0.004,
    0.005,
    1.005,
    2.675,
    9.99,
    10.0,
    10.01,
    19.98,
    333.3349,
    500.002,
    999.995,
    1500.5,
)
BAD_AMOUNTS = (0.0, -0.0, -0.005, -12.345)
BAD_FIELDS = (
    *("N/A", "$4.99", "2.0", "12d", "1e", "0x1F", "9" * 21, "3000000000", "١٢"),
    *("2023-02-30", "17/03/2024", "2024-13-01", '""', '12"'),
)
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _ShopDataGenerator(seed)
    tables = {
        "shop_departments": generator.rows(generator.department, 8),
        "shop_categories": generator.rows(generator.category, 14),
        "shop_products": generator.rows(generator.product, 50),
        "shop_customers": generator.rows(generator.customer, 70),
        "shop_orders": generator.rows(generator.order, 260),
        "shop_order_items": generator.rows(generator.item, 900),
        "order_updates": generator.feed(
            lambda: (generator.choice("IIIUUD"), *generator.order(ids=60)), 600
        ),
        "customer_updates": generator.feed(
            lambda: (generator.choice("IUUD"), *generator.customer(ids=25)), 300
        ),
        "price_updates": generator.feed(
            generator.price, 120, start=START - timedelta(days=400)
        ),
    }
    for table, entities in EXPORT_TABLES.items():
        lines = [("notes.txt", "1|2|3")]
        for entity in entities:
            entity_lines = generator.export(entity, tables[RAW_TABLES[entity]])
            lines += [(entity.file_name, text) for text in entity_lines]
        generator.shuffle(lines)
        tables[table] = [(line_number, *line) for line_number, line in enumerate(lines)]
    return tables


class _ShopDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def any_id(self, upper_bound: int) -> int | None:
        base_id = 1 if self.random() < 1 / 3 else self.randint(-1, upper_bound)
        return self.maybe(base_id + 2**33 if base_id % 7 == 0 else base_id)

    def amount(self) -> float | None:
        return self.one_of(*(BAD_AMOUNTS if self.random() < 0.08 else AMOUNTS))

    def rows(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows

    def department(self) -> tuple:
        return (self.any_id(4), self.one_of("Home", "home", "Étoffes", ""))

    def category(self) -> tuple:
        return (self.any_id(7), self.any_id(5), self.one_of(*CATEGORY_NAMES, None))

    def product(self) -> tuple:
        name = self.one_of("Lamp", 'Saw 12"', "red|blue rug", " ")
        return (
            self.any_id(30),
            self.any_id(8),
            name,
            self.maybe("soft"),
            self.amount(),
            None,
        )

    def customer(self, ids: int = 45) -> tuple:
        email_number = self.randint(1, 60)
        return (
            self.any_id(ids),
            self.one_of("Ada", "ada ", "Zoë", "Zoë", "Ada Quill", ""),
            self.one_of("Quill", "QUILL", "", None),
            self.one_of(
                f"u{email_number}@x.example",
                f" U{email_number}@x.example",
                "a@b.invalid",
                "a",
                " ",
            ),
            self.maybe("made-up"),
            self.one_of("1 Elm Row", "1 Elm Row", "1 elm row"),
            self.maybe("Elmtown"),
            self.one_of("ZA", "ZA", "ZA", " za", "ZB"),
            self.one_of("00120", "00120", "00120", "7"),
        )

    def order(self, ids: int = 200) -> tuple:
        order_date = date(2023, 12, 5) + timedelta(days=self.randint(0, 50))
        if self.random() < 0.15:
            order_date = self.choice(
                (
                    date(1970, 1, 1),
                    date(2024, 2, 29),
                    date(2024, 12, 31),
                    date(2025, 1, 1),
                )
            )
        return (
            self.any_id(ids),
            self.maybe(order_date),
            self.any_id(50),
            self.one_of(*STATUSES),
        )

    def item(self) -> tuple:
        ids = (self.any_id(700), self.any_id(210), self.any_id(33))
        return (
            *ids,
            self.one_of(1, 1, 1, 2, 2, 3, 300, 0, -1),
            self.amount(),
            self.amount(),
        )

    def price(self) -> tuple:
        return (self.any_id(33), self.amount())

    def feed(self, row_factory, count: int, start=START) -> list[tuple]:
        update_ids = iter(self.sample(range(10 * count), count))

        def generate_change_event() -> tuple:
            changed_at = start + ONE_MICROSECOND * self.choice((0, 0, 0, 1, -1))
            changed_at += timedelta(
                days=self.choice((0, 1, 2, 8, 9, 15, 30)),
                minutes=10 * self.randint(-12, 12),
            )
            delay = timedelta(
                days=self.choice((0, 0, 0, 1, 9))
            ) + ONE_MICROSECOND * self.choice((0, 1))
            return (next(update_ids), changed_at, changed_at + delay, *row_factory())

        return self.rows(generate_change_event, count)

    def export(self, entity: Entity, rows: list[tuple]) -> list[str]:
        lines = [
            entity.separator.join(entity.columns),
            "END OF EXPORT",
            "",
            "   ",
            "\t",
        ]
        for row in rows:
            fields = [self.field(value, entity.separator) for value in row]
            if self.random() < 0.06:
                fields = (fields + ["", "x"])[: self.randint(1, len(fields) + 2)]
            lines.append(entity.separator.join(fields))
        return lines

    def field(self, value, separator: str) -> str:
        if self.random() < 0.03:
            return self.choice(BAD_FIELDS)
        text = "" if value is None else str(value)
        if isinstance(value, date):
            text += self.choice(("", " 00:00:00.0", " 23:59:59"))
        if isinstance(value, float) and self.random() < 0.1:
            text = f"{value:+.8e}"
        if separator in text or self.random() < 0.1:
            return '"' + text.replace('"', '\\"') + '"'
        return text
