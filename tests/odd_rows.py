"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic.

Values are sampled from small pools to force key collisions and exercise every rule's edge cases.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenbooks import schemas
from tests.helpers import make_arrow_table

DATA_TABLES = (
    schemas.GL_JOURNAL,
    schemas.SL_AGGREGATES,
    schemas.SL_POSTINGS,
    schemas.STATEMENT_LINES,
    schemas.EXPORT_LINES,
    schemas.EXCEPTION_REVIEWS,
    schemas.MANUAL_MATCHES,
)
LOOKUP_TABLES = (
    schemas.DEPOSIT_PREFIXES,
    schemas.DOCUMENT_TYPES,
    schemas.GL_ACCOUNTS,
    schemas.PROFIT_CENTERS,
)

DAYS = [date(2025, 11, 28) + timedelta(offset) for offset in range(6)] * 4
DAYS += [
    None,
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
BASE_CODES = ["SVGPAYXF000777", "svgpayxf000777", "FXDNEWXF000778"] * 3
BASE_CODES += [
    None,
    "",
    " ",
    " SVGPAYXF000777",
    "SVGPAYXF000777 ",
    "SVGPAYXF0007770",
    "SVGPAYXF" + "é" * 42,
]
DIGITS = ["0", "1"] * 5 + [None, "", "0 ", " 1", "2", "toolong"]
REFERENCES = [
    "AB12",
    "ab12",
    " AB12 ",
    "AB13",
    "AB1",
    "BA12X",
    "XY99",
    "A",
    None,
    "",
    " ",
    "7000000000000001",
]
ACCOUNTS = ["1010301"] * 6 + [
    "1010302",
    "1010301 ",
    " 1010301",
    "2300301",
    "2400301 ",
    "999",
    "",
    None,
]
DOCUMENT_NUMBERS = [str(number) for number in range(5, 125)] + [
    "7 ",
    " 7",
    "x7",
    "X7",
    "",
    None,
]
AMOUNT_TEXTS = ["10.00", "-10.00", "20", "1,000.00", "-1,000.00"] * 5
AMOUNT_TEXTS += [
    None,
    "",
    " ",
    "0",
    "0.004",
    "-0.005",
    "+.5",
    "5.",
    ".",
    " 7 ",
    ", 7",
    "1e3",
    "12.50-",
    "(5)",
    '"5"',
]
AMOUNT_TEXTS += [
    "1 2",
    "--1",
    "1.2.3",
    "\t5",
    "5\n",
    "٣",
    "9,999,999,999,999,999.99",
    "9999999999999999.995",
]
AMOUNTS = [
    Decimal(text)
    for text in ["10.00", "-10.00", "20.00", "1000.00", "0.00", "10.04"] * 3
]
AMOUNTS += [None, Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Copy the input tables from `source_dir` to `target_dir`, appending edge-case rows."""
    rng = random.Random(seed)
    extra_rows_by_table = {
        "gl_journal": _generate_journal(rng),
        "sl_aggregates": [_generate_subledger_row(rng) for _ in range(300)],
        "sl_postings": _generate_postings(rng),
        "statement_lines": [
            _generate_statement_line(rng, 10**9 + i) for i in range(400)
        ],
        "export_lines": _generate_export_lines(rng),
        "deposit_prefixes": [{"prefix": "SVGPAY", "description": "Shorter prefix"}],
    }
    for table in DATA_TABLES + LOOKUP_TABLES:
        extra_table = make_arrow_table(table, extra_rows_by_table.get(table.name, []))
        source_table = pq.read_table(source_dir / f"{table.name}.parquet").cast(
            extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            target_dir / f"{table.name}.parquet",
        )


def write_empty_data_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the lookup tables from `source_dir` to `target_dir` and write empty data tables alongside them."""
    for table in DATA_TABLES + LOOKUP_TABLES:
        source_table = pq.read_table(source_dir / f"{table.name}.parquet")
        pq.write_table(
            source_table if table in LOOKUP_TABLES else source_table.slice(0, 0),
            target_dir / f"{table.name}.parquet",
        )


def _generate_journal(rng: random.Random) -> list[dict]:
    lines = [_generate_journal_line(rng) for _ in range(700)]
    duplicates = [
        line | {"document_number": f"copy{i}"} for line in lines[:3] for i in range(3)
    ]
    return lines + lines[:40] + duplicates + duplicates[:1]


def _generate_journal_line(rng: random.Random) -> dict:
    choice = rng.choice
    base_code = rng.choice(BASE_CODES)
    referenced_document = rng.randrange(135)
    return {
        "cleared_open_items_symbol": choice(
            [None, "", "Open", "open", "x\\CLEARED", "posted, cleared", "#h4\\held# "]
        ),
        "company_code": choice(["C01"] * 20 + ["", None]),
        "account": choice(ACCOUNTS),
        "document_number": choice(DOCUMENT_NUMBERS),
        "document_type": choice(
            ["AU", "au", "MN ", "RV", "rv ", " RV", "QQ", ""] * 3 + [None]
        ),
        "document_date": choice(DAYS),
        "posting_date": choice(DAYS),
        "reference_key_3": choice(REFERENCES),
        "amount_in_local_currency": choice(AMOUNT_TEXTS),
        "local_currency": choice(["XTS"] * 5 + ["xts ", " XTS", "XXX", "", None]),
        "tax_code": choice([None, "T1", "t1 ", " T1"]),
        "clearing_document": choice(
            [None] * 12 + ["", " ", choice(DOCUMENT_NUMBERS), "nowhere"]
        ),
        "je_text": choice(
            [
                None,
                f"REVERSAL OF {referenced_document}",
                f"reversal of x, reversal of {referenced_document}b",
                'a "b", c',
                "😀" * 301,
            ]
        ),
        "profit_center": choice([None, "401", "402 ", "4", "999"]),
        "cost_center": choice([None, "701", "70100000000"]),
        "transaction_code": base_code
        and base_code + choice(["0", "1"] * 4 + ["", "X", "0 "]),
    }


def _generate_subledger_row(rng: random.Random) -> dict:
    values = [rng.choice(pool) for pool in (DAYS, BASE_CODES, DIGITS, DIGITS, AMOUNTS)]
    return dict(zip(schemas.SL_AGGREGATES.columns, values))


def _generate_postings(rng: random.Random) -> list[dict]:
    # Timestamps around this one fall in the gap where clocks go forward for daylight saving time.
    dst_start = datetime(2025, 3, 9, 2)
    versions = []
    for i in range(300):
        row = _generate_subledger_row(rng)
        booked_at = dst_start + timedelta(
            microseconds=rng.randrange(-3 * 3600 * 10**6, 3600 * 10**6)
        )
        row.update(
            posting_id=-rng.randrange(1, 120),
            transaction_reference=rng.choice(REFERENCES),
            transaction_amount=row.pop("transaction_total_amount"),
            booked_at=rng.choice(
                [booked_at] * 9 + [booked_at + timedelta(days=400), None]
            ),
            updated_at=dst_start + timedelta(seconds=i * 20.5),
        )
        versions.append(row)
    return versions + versions[::7]


def _generate_statement_line(rng: random.Random, line_id: int) -> dict:
    return {
        "line_id": line_id,
        "account": rng.choice(ACCOUNTS),
        "posting_date": rng.choice(DAYS),
        "reference": rng.choice(REFERENCES),
        "amount": rng.choice(AMOUNTS),
        "description": rng.choice([None, "", "IN FROM NOBODY"]),
        "statement_id": -rng.choice([1, 1, 1, rng.randrange(2, 40)]),
        "line_no": rng.randrange(-1, 200),
        "balance": rng.choice(AMOUNTS),
    }


def _generate_export_lines(rng: random.Random) -> list[dict]:
    """Generate July and August deliveries, including duplicates, post-close corrections and empty redeliveries."""
    rows = []
    for layout in ("GL", "SL", "BANK_A", "BANK_B", "BANK_C"):
        first_batch, second_batch = (
            [_generate_csv_line(rng, layout) for _ in range(150)] for _ in range(2)
        )
        deliveries = [
            (7, datetime(2025, 8, 2, 6), first_batch),
            (7, datetime(2025, 12, 3), first_batch[:100] + second_batch),
            (7, datetime(2025, 12, 9, 15, 0, 0, 250), second_batch + first_batch[:100]),
            (8, datetime(2025, 9, 2, 6), second_batch[:50]),
            (8, datetime(2025, 12, 3), []),
        ]
        for i, (month, delivered_at, lines) in enumerate(deliveries):
            file_name = f"{layout} a+b 5% {i}.csv" if i % 2 else f"_{layout}: é[{i}].gz"
            file_metadata = {
                "file_name": file_name,
                "layout": layout,
                "delivered_at": delivered_at,
            }
            # Line 1 holds a data record here, but must still be skipped as the header.
            for line_no, text in enumerate([first_batch[0], *lines], start=1):
                rows.append(
                    file_metadata
                    | {
                        "file_month": date(2025, month, 1),
                        "line_no": line_no,
                        "line_text": text,
                    }
                )
    return rows


def _generate_csv_line(rng: random.Random, layout: str) -> str:
    choice = rng.choice
    separator = ";" if layout == "BANK_C" else ","

    def generate_date_string(date_format: str) -> str | None:
        day = choice(DAYS)
        return choice(
            [day and day.strftime(date_format)] * 12
            + ["2025-02-30", "2025-1-5", "20251130", "30.11.2025"]
        )

    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "\r")
        return (
            '"' + text.replace('"', '""') + '"'
            if separator in text or rng.random() < 0.6
            else text
        )

    account = choice(ACCOUNTS)
    reference = choice(REFERENCES)
    amount = choice(AMOUNT_TEXTS)
    withdrawal = choice([None, "-10.00", amount])
    european_amount = amount and amount.translate(str.maketrans(".,", ",."))
    fields = {
        "GL": (
            _generate_journal_line(rng)
            | {"posting_date": generate_date_string("%Y-%m-%d")}
        ).values(),
        "SL": [
            generate_date_string("%Y-%m-%d"),
            choice(BASE_CODES),
            choice(DIGITS),
            choice(DIGITS),
            amount,
        ],
        "BANK_A": [
            account,
            generate_date_string("%Y-%m-%d"),
            reference,
            " a\\ ",
            amount,
        ],
        "BANK_B": [
            generate_date_string("%m/%d/%Y"),
            account,
            None,
            reference,
            withdrawal,
            choice([None, amount]),
        ],
        "BANK_C": [
            account,
            generate_date_string("%d.%m.%Y"),
            reference,
            european_amount,
            choice(["C", "D", "D", "c", None]),
            "a,b",
        ],
    }[layout]
    line = separator.join(map(format_field, fields))
    return choice(
        [line] * 20
        + [
            line + "\r",
            line + "\r\r",
            line + separator,
            line[:-9],
            line + 'x"',
            "",
            "\r",
            " ",
        ]
    )
