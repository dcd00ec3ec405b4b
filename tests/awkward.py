"""Small edge-case tables with ties, nulls, duplicates, hot keys and unusual text.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from stocklens.settings import month_start
from stocklens.sources.layouts import ENCODING, LAYOUTS
from tests.support import write_tables

HOT_CODE = "HOT-1"
CODES = [f"P{n}" for n in range(14)] + ["007", "7", "AÇ-1", "Z\U0001f9ea", "ZＡ"]
CODES += ["NA", 'Q"|1', "#1", "\x00X\x1a"]
NAMES = [
    *(f"Luva {size} cx {count}" for size in "PMG" for count in (10, 100)),
    "LUVA  p cx 10 ",
    'Tubo 3/4" a|b \\',
    '"Gaze"',
    "Álcool\n70",
    "Gaze \U0001f9ea",
    "longo " * 300,
    "null",
    " ",
    "",
    None,
]
BRANDS = ["Alfa", " Alfa\t", "alfa", "Beta & Cia", "Épsilon", "\xa0", "", None]
EDGE_CASE_QUANTITIES = [
    *(
        "-3",
        "-0.6",
        "11.9",
        "1.234",
        "1.234,50",
        "2,5",
        "-2,5",
        "+4",
        " 7\xa0",
        "1e2",
        "15E-1",
    ),
    *(
        ".5",
        "5.",
        "0.99999999999999999999999",
        "5d",
        "1_0",
        "s/ qtd",
        "NaN",
        "٣",
        "9" * 24,
    ),
    *("0", "", None),
]
EDGE_CASE_DATES = [
    *("31/04/2024", "29/02/2023", "29/02/2024", "05/03/24", "2024-03-05", " 5/3/2024"),
    *(
        "5/3/2024\n",
        "005/3/2024",
        "1/1/1677",
        "1/1/1678",
        "31/12/2261",
        "1/1/2262",
        "",
        None,
    ),
]
PRICES = [
    "2.50",
    "2.5",
    "10",
    " 7.25 ",
    "0.07",
    "2,50",
    "R$ 1.00",
    "1.005",
    "-1",
    "",
    None,
]
STATUSES = [
    "Pendente",
    "Pendente",
    "Parcialm. Atend.",
    "Atendida",
    "pendente",
    "Pendente ",
    None,
]
TRANSIT_NOTES = ["Sim", " SIM ", "Assim que faturar", "Não", "S", None]
INACTIVE_FLAGS = ["Não", "Não", "0", "1", "1.0", " SIM", "inativo\xa0", "Sim?", None]
PURCHASE_DATES = [
    "10/01/24",
    "1/7/24",
    "5/3/69",
    "5/3/68",
    "01/07/2024",
    "2/7/2024",
    "/ /",
    None,
]
FOLDERS = ["filial-", "São Paulo " * 40]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def product(self, hot_key_rate: float, extra_code: str) -> dict:
        code = (
            HOT_CODE
            if self.chance(hot_key_rate)
            else self.pick([*CODES, extra_code, "", None])
        )
        if code and self.chance(0.3):
            code = (
                self.pick(["\t", " ", "\u3000"])
                + code.lower()
                + self.pick(["", "\xa0"])
            )
        product_rng = Random(str(code).strip().upper())
        return {
            "product_code": code,
            "product_name": (
                self.pick(NAMES) if self.chance(0.03) else product_rng.choice(NAMES)
            ),
            "brand": (
                self.pick(BRANDS) if self.chance(0.1) else product_rng.choice(BRANDS)
            ),
        }

    def quantity(self, max_qty: int) -> str | None:
        valid_qty = str(self.random.randint(0, max_qty))
        return self.pick(EDGE_CASE_QUANTITIES) if self.chance(0.25) else valid_qty

    def day(self, start_date: date, n_days: int) -> date:
        return start_date + timedelta(days=self.random.randrange(n_days))

    def date_text(self, day: date) -> str | None:
        return (
            self.pick(EDGE_CASE_DATES) if self.chance(0.1) else f"{day.day}/{day:%m/%Y}"
        )

    def sales(self) -> dict:
        is_recent = self.chance(0.3)
        day = (
            self.day(date(2024, 9, 25), 45)
            if is_recent
            else self.day(date(2021, 9, 1), 1150)
        )
        delay = timedelta(days=self.pick([0, 0, 0, 1, 70, -40]))
        line = {
            **self.product(1 / 3, "SOLD"),
            "quantity": self.quantity(9),
            "invoice_date": self.date_text(day),
            "invoice_no": self.pick(["1", "2", "2 ", " ", None]),
            "unit_price": self.pick(PRICES),
            "received_at": datetime(day.year, day.month, day.day) + delay,
        }
        if self.chance(0.02):
            line |= {
                "product_code": self.pick(["ORDERED", "LOT", "UNDATED"]),
                "invoice_date": "?",
            }
        return line

    def stock(self) -> dict:
        return {
            **self.product(0.15, "STOCKED"),
            "available_qty": self.quantity(self.pick([3, 60, 300])),
            "is_inactive": self.pick(INACTIVE_FLAGS),
        }

    def orders(self) -> dict:
        return {
            **self.product(1 / 3, "ORDERED"),
            "status": self.pick(STATUSES),
            "po_number": self.pick(["001", " 2", "", None]),
            "in_transit": self.pick(TRANSIT_NOTES),
            "pending_qty": self.quantity(90),
        }

    def lots(self) -> dict:
        expiry = self.date_text(self.day(date(2024, 9, 1), 500))
        return {
            **self.product(1 / 3, "LOT"),
            "expiry": self.pick(
                [expiry, expiry, expiry, "13/04/2025", " ", "12/2025", None]
            ),
            "lot_qty": self.quantity(120),
            "last_purchase_date": self.pick(PURCHASE_DATES),
        }

    def snapshot(self) -> dict:
        month = month_start(date(2023, 9, 1), self.random.randrange(15))
        return {
            **self.stock(),
            "snapshot_date": month - timedelta(days=self.pick([1, 1, 1, 12])),
        }

    def counter_sale(self) -> dict:
        line = self.sales()
        if self.chance(0.9):
            line["product_code"] = f"k{self.random.randrange(60)}"
        return line

    def review(self) -> dict:
        """Pair counter codes, mostly within small groups, so that reviews chain and conflict."""
        group_start = 4 * self.random.randrange(16)
        code_a, code_b = (f" K{group_start + self.random.randrange(4)}" for _ in "ab")
        return {
            "code_a": code_a.lower(),
            "code_b": (
                self.product(1 / 3, "STOCKED")["product_code"]
                if self.chance(0.1)
                else code_b
            ),
            "same_product": self.pick([True, True, True, False, None]),
            "reviewed_on": self.day(date(2024, 11, 11), 3),
        }

    def table(self, row_factory, n_rows: int) -> list[dict]:
        """Generate rows with duplicates. ``src_order`` has gaps and differs from physical order."""
        rows = [row_factory() for _ in range(n_rows)]
        rows += self.random.sample(rows, n_rows // 10) + rows[:3] * (n_rows // 100)
        positions = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [
            {**row, "src_order": position} for row, position in zip(rows, positions)
        ]

    def export(self, source: str, n_rows: int) -> bytes | None:
        fields = LAYOUTS[source].fields
        columns = [(self.pick(field.headers), name) for name, field in fields.items()]
        columns = [
            c
            for c in columns
            if not self.chance(0.01 if fields[c[1]].required else 0.25)
        ]
        if self.chance(0.4):
            columns += [
                ("Outra", "last_purchase_date"),
                (self.pick(columns)[0], "brand"),
            ]
        if self.chance(0.3):
            self.random.shuffle(columns)
        lines = ["|".join(self.field(header) for header, _ in columns)]
        for _ in range(n_rows):
            row = getattr(self, source)()
            line = [self.field(row.get(name)) for _, name in columns]
            malformed_lines = [
                line[:2],
                [*line, ""],
                [*line, "x"],
                [""],
                [" "],
                [lines[0]],
            ]
            lines.append(
                "|".join(self.pick(malformed_lines) if self.chance(0.15) else line)
            )
        newline = self.pick(["\n", "\r\n"])
        text = (
            self.pick(["", "", newline])
            + newline.join(lines)
            + self.pick(["", newline])
        )
        content = text.encode(ENCODING, "replace")
        corrupt_files = [
            None,
            b"",
            lines[0].encode(ENCODING),
            text.encode(),
            content.replace(b"|", b";"),
        ]
        return self.pick(corrupt_files) if self.chance(0.1) else content

    def field(self, value: str | None) -> str:
        text = (value or "").replace("\n", "\r ")
        if "|" in text or text.startswith('"') or self.chance(0.1):
            return '"' + text.replace('"', '""') + '"'
        return text

    def export_files(self) -> list[dict]:
        files = [
            {
                "folder": "only backups",
                "file_name": "old.txt.bak",
                "file_bytes": b"a|b\n1|2",
            }
        ]
        for folder in [
            "a/b=c%",
            "",
            *(f"{name}{n}" for name in FOLDERS for n in range(14)),
        ]:
            for source, layout in LAYOUTS.items():
                if not self.chance(0.05):
                    content = self.export(source, self.pick([1, 4, 12, 25]))
                    files.append(
                        {
                            "folder": folder,
                            "file_name": layout.file_name,
                            "file_bytes": content,
                        }
                    )
        return files


def _make_stockout_product() -> tuple[list[dict], dict]:
    """Build sales and a snapshot covering low stock, a stockout, recovery and a second stockout."""
    units_by_day = {
        "1/3": 120,
        "2/10": 10,
        "6/10": 30,
        "12/10": 50,
        "21/10": -70,
        "30/10": 80,
    }
    sales = [
        {
            "src_order": 50_000 + index,
            "product_code": "DRAINED",
            "quantity": str(units),
            "invoice_date": f"{day}/2024",
            "received_at": datetime.strptime(f"{day}/2024", "%d/%m/%Y"),
        }
        for index, (day, units) in enumerate(units_by_day.items())
    ]
    stock = {
        "product_code": "DRAINED",
        "available_qty": "80",
        "snapshot_date": date(2024, 9, 30),
    }
    return sales, {"src_order": 50_000, **stock}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    snapshots = generator.table(generator.snapshot, 700)
    stockout_sales, stockout_snapshot = _make_stockout_product()
    return write_tables(
        output_dir,
        invoice_lines=generator.table(generator.sales, 1200) + stockout_sales,
        stock_levels=generator.table(generator.stock, 36),
        purchase_order_lines=generator.table(generator.orders, 120),
        stock_lots=generator.table(generator.lots, 90),
        stock_snapshots=[*snapshots, *snapshots[:40], stockout_snapshot],
        export_files=generator.export_files(),
        counter_sales=generator.table(generator.counter_sale, 150),
        code_reviews=generator.table(generator.review, 130),
    )
