"""Generate small input tables covering the edge cases that their schemas allow.

All values are synthetic, and many are deliberately malformed. They are drawn from small pools so
that key collisions and ties are common. The first value of each pool fills about a third of rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tablewright.schema import EXPORT_FIELDS

LONG_NOTE = "leave at the side gate " * 40

FIELD_VALUES = {
    "order_id": [
        "7",
        *map(str, range(100, 220)),
        "007",
        " 101 ",
        "0",
        "9" * 18,
        "9" * 19,
        "",
        "x1",
        "5.0",
        "-3",
        "\t8",
        None,
    ],
    "customer_name": [
        "Ana Ruiz",
        "ANA RUIZ",
        " ana ruiz ",
        "Bo Lee",
        "Bo Lee",
        "Cy Oz",
        "cy oz",
        "Émile Roy",
        "Émile Roy",
        "Юрий Ко",
        'Di "D" Fox, Jr.',
        "2125550101",
        "\tTab",
        "",
        " ",
        LONG_NOTE,
        None,
    ],
    "email": [
        "shop@example.com",
        " SHOP@example.com",
        *[f"user{n}@example.com" for n in range(25)],
        "2125550101",
        "none",
        "\xa0",
        *["N/A", " n/a ", "", None] * 5,
    ],
    "phone": [
        "(212) 555-0101",
        "+12125550101",
        *[f"212.555.01{n:02}" for n in range(2, 25)],
        "0000000000",
        "11111111111",
        "555-0101",
        "212-555-0101 x12",
        "２１２５５５０１０１",
        "N/A",
        *["", None] * 6,
    ],
    "city": ["Austin", "austin ", "Reno", "RENO", "Mesa", "Zürich", "", " ", None],
    "state": ["TX", " tx", "NV", "az", "", None],
    "product_name": [
        "Tea Pot",
        "tea  pot",
        "TEA   POT",
        "Tea Pots",
        "Tea Pods",
        "Sea Pods",
        "Ink Pen",
        "Ink Pin",
        "nk Pin",
        'Rod 14", teal',
        "a",
        "b",
        "ab",
        "\U0001f375",
        "～",
        "back\\slash",
        "",
        " ",
        LONG_NOTE,
        LONG_NOTE + "x",
        None,
    ],
    "category": [
        "Kitchen",
        " kitchen",
        "ART SUPPLIES",
        "art supplies",
        "décor",
        "Bath",
        "",
        " ",
        None,
    ],
    "unit_price": [
        "12.50",
        "12.5",
        "12.50",
        "13",
        "3.25",
        "1250",
        "0.005",
        "-2.345",
        ".5",
        "5.",
        "1e2",
        "1e",
        "4e30",
        "9" * 16,
        "9" * 17,
        " 7 ",
        "\t7",
        "1,299.00",
        "$5",
        "call",
        "",
        None,
    ],
    "quantity": [
        "1",
        *"1112222333",
        "+3",
        " 2 ",
        "3.7",
        "1 pcs",
        "9" * 12,
        "9" * 22,
        "",
        " ",
        "\t",
        "0",
        "-1",
        None,
    ],
    "order_date": [
        "2024-03-04",
        "3/4/2024",
        "04-03-2024",
        " 3/4/24\t",
        "5/5/24",
        "12/31/99",
        "1/2/68",
        "1/2/69",
        "13-01-2024",
        "1900-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2/29/00",
        "2/30/2024",
        "0000-01-01",
        "2024/03/04",
        "2024-03-04 10:00",
        "\xa03/4/24",
        "\t",
        "",
        None,
    ],
    "status": [
        "Shipped",
        " SHIPPED",
        "delivered",
        "Cancelled",
        "canceled",
        "pending",
        "",
        None,
    ],
}


class _RandomTableGenerator(random.Random):
    def pick(self, pool):
        return pool[0] if self.random() < 0.33 else self.choice(pool)

    def positions(self, count: int) -> list[int]:
        return [*self.sample(range(-1_000, 5_000), count - 2), -(2**62), 2**62]

    def export_rows(self, count: int) -> list[dict]:
        """Generate rows, about half duplicating an earlier row with up to two fields resampled."""
        rows: list[dict] = []
        for _ in range(count):
            new_row = {field: self.pick(pool) for field, pool in FIELD_VALUES.items()}
            if not rows:
                new_row = {field: pool[0] for field, pool in FIELD_VALUES.items()}
            elif self.random() < 0.5:
                changed_fields = self.sample(
                    [*EXPORT_FIELDS, *["order_id"] * 8], self.randrange(3)
                )
                new_row = {
                    **self.pick(rows),
                    **{field: new_row[field] for field in changed_fields},
                }
            rows.append(new_row)
        return [
            {**row, "row_seq": seq} for row, seq in zip(rows, self.positions(count))
        ]

    def feed_rows(self, count: int) -> list[dict]:
        rows = self.export_rows(count)
        for row in rows:
            offset = timedelta(
                hours=12 * self.randrange(9), microseconds=self.randrange(2)
            )
            sent_at = (
                self.choice([datetime(2026, 1, 13), datetime(2026, 3, 7, 14, 30)])
                + offset
            )
            delay = timedelta(minutes=self.choice([0, 1, 60, 61, 3_000, -5]))
            row.update(
                received_at=sent_at + delay, sent_at=self.pick([sent_at] * 9 + [None])
            )
        return rows

    def export_lines(self, count: int) -> list[tuple]:
        header = ",".join(EXPORT_FIELDS)
        files = {
            name: [header]
            for name in ("b.csv", "B 1+1%.csv", "_é:=.csv", "010", "only.csv")
        }
        for row in self.export_rows(count):
            buffer = io.StringIO()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(buffer, lineterminator="", quoting=quoting)
            writer.writerow(map(row.get, EXPORT_FIELDS))
            line = buffer.getvalue()
            corrupted = [
                "",
                header,
                " ",
                line[: len(line) // 2],
                line + ",",
                'x"' + line,
                line + "\r",
            ]
            files[self.pick(list(files)[:-1])] += [
                line,
                *self.sample(corrupted, self.randrange(2)),
            ]
        lines = [
            (name, n, text) for name in files for n, text in enumerate(files[name], 1)
        ]
        return self.sample(lines, len(lines))

    def table(self, ids, *pools, replayed: int = 0) -> list[tuple]:
        rows = [(row_id, *map(self.pick, pools)) for row_id in ids]
        rows += self.sample(rows, replayed)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name for ``write_data_folder``."""
    generator = _RandomTableGenerator(seed)
    customer_ids = [*range(1, 60), -7, 10**15]
    product_ids = [*range(1, 25), -2]
    order_ids = [7, *range(90, 200), -5, 0, 10**18 - 1, 2**62]
    customer_fks, product_fks, order_fks = (
        [*ids, 999, None] for ids in (customer_ids, product_ids, order_ids)
    )
    names = [
        "Ana ruiz",
        "Ana ruis",
        "Anna ruiz",
        "Bo lee",
        "Bo leee",
        'Di "d", jr',
        "a\nb",
        "c\r\nd",
        " pad ",
    ]
    keys = [
        None,
        *[f"user{n}@example.com" for n in range(70)],
        "shop@example.com",
        "cy oz",
        "",
    ]
    phones = [
        None,
        "2125550101",
        *[f"21255502{n:02}" for n in range(15)],
        "+1 (555)",
        "1234567890",
        "",
    ]
    prices = [
        *map(Decimal, ["12.50", "3.25", "13.00", "0.00", "-1.10", "9" * 16 + ".99"]),
        None,
    ]
    dates = [
        date(2023, 3, 4),
        date(2023, 3, 5),
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(1900, 1, 1),
    ]
    dates += [date(1968, 12, 31), date(2069, 1, 1), date(1899, 1, 1), None]
    statuses = [
        "Shipped",
        "Pending",
        "Delivered",
        "Cancelled",
        "Shipped",
        " shipped",
        "lost",
        "",
        None,
    ]
    product_keys = [
        None,
        "tea pot",
        "tea pot",
        "ink pen",
        "",
        *[f"thing {n}" for n in range(20)],
    ]
    timestamps = [datetime(2024, 5, 1, hour) for hour in range(3)]
    raw_orders = generator.export_rows(700)
    row_seqs = [*[row["row_seq"] for row in raw_orders], 7_777]
    return {
        "raw_orders": raw_orders,
        "order_feed": generator.feed_rows(400),
        "export_lines": generator.export_lines(250),
        "stored_customers": generator.table(
            customer_ids,
            [*names, "", None],
            keys,
            phones,
            FIELD_VALUES["city"],
            FIELD_VALUES["state"],
            keys[1:] + keys,
        ),
        "stored_products": generator.table(
            product_ids,
            ["Tea Pot", "Ink  Pen", " x y ", "", None],
            ["Kitchen", "Bath", "", None],
            prices,
            product_keys[1:] + product_keys,
        ),
        "stored_orders": generator.table(
            order_ids, customer_fks, dates, statuses, replayed=15
        ),
        "stored_order_items": generator.table(
            range(-40, 700),
            order_fks,
            product_fks,
            [1, 1, 2, 3, 0, -1, 10**12, None],
            prices,
        ),
        "contact_fixes": generator.table(
            range(200),
            customer_fks,
            ["phone", "city", "state", "Phone", "email", None],
            ["(212) 555-0199", "1 212 555 0198", " Reno ", "nv", "555", "", " ", None],
            [*timestamps, None],
            replayed=20,
        ),
        "price_changes": generator.table(
            range(150), product_fks, prices, dates, replayed=15
        ),
        "reviewed_pairs": generator.table(
            range(-10, 200), row_seqs, row_seqs, [0, 1, 2, None], [0, 1, -1, None]
        ),
    }
