"""Synthetic market data for edge-case tests, with deliberately malformed values and files."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ingotrisk.sources.deliveries import POSITION_HEADERS, PRICE_HEADERS
from ingotrisk.sources.inputs import SCHEMAS

END = date(2026, 9, 30)
BUSINESS_DAYS = [
    day for n in range(560, -1, -1) if (day := END - timedelta(n)).weekday() < 5
]
FEED_START = datetime(2026, 10, 1, 18, tzinfo=UTC)

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

# Values: (metal, maturity, exchange, quoted slice of BUSINESS_DAYS, price overrides by day index).
INSTRUMENTS = {
    "steady": ("Nickel", "12/16/2026", "ORVX", slice(None), {}),
    "spiked": (
        "Nickel",
        "3/17/2027",
        "ORVX",
        slice(None),
        {200: 9e5, 250: 4e4, 300: 2.0},
    ),
    "pounds": ("Nickel", "12/29/2026", "KLMQ", slice(None), {}),
    "listed late": ("Nickel", "6/16/2027", "ORVX", slice(-150, None), {}),
    "expired": ("Nickel", "2/18/2026", "ORVX", slice(-160), {}),
    "negative": ("Zinc", "12/16/2026", "ORVX", slice(None), {-1: -35.0, -40: -2.0}),
    "frozen": (
        "Zinc",
        "1/20/2027",
        "ORVX",
        slice(None),
        dict.fromkeys(range(-9, 0), 1010.1),
    ),
    "long gone": ("Zinc", "7/16/2025", "ORVX", slice(60), {59: 0.0}),
    "zero between": ("Tin", "12/16/2026", "ORVX", slice(None), {-30: 0.0}),
    "after the zero": ("Tin", "1/20/2027", "KLMQ", slice(-20, None), {}),
    "ends on zero": ('Lead "B", Ø8', "12/16/2026", "ORVX", slice(-5), {-6: 0.0}),
    "constant": (
        "zinc",
        "12/16/2026",
        "ORVX",
        slice(None),
        dict.fromkeys(range(len(BUSINESS_DAYS)), 0.1),
    ),
    "one quote": ("Cobalt", "12/16/2026", "TESV", slice(-1, None), {}),
    "two quotes": ("Gallium", "12/16/2026", "TESV", slice(-2, None), {}),
    "never quoted": ("Unobtainium", "12/16/2026", "ORVX", slice(0), {}),
}

BOOKS = {
    "Core": ["steady", "spiked", "pounds", "negative", "frozen"],
    "core": ["steady", "listed late", "expired"],
    "Fjörd": ["steady", "frozen", "constant", "zero between"],
    "Past the zero": ["zero between", "after the zero"],
    "Carried zero": ["ends on zero", "steady"],
    "Only zero": ["ends on zero"],
    "Partly stale": ["long gone", "frozen"],
    "Stale": ["expired"],
    "Partly unpriced": ["never quoted", "steady"],
    "Unpriced": ["never quoted"],
    "Newborn": ["one quote"],
    "Young": ["two quotes"],
    " ": ["steady", "pounds"],
}


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    positions = _generate_positions(rng)
    return {
        "raw_prices": _add_row_ids("quote_id", quotes),
        "raw_positions": _add_row_ids("position_id", positions),
        "price_files": _add_row_ids("file_id", _generate_price_files(rng, quotes)),
        "position_files": _add_row_ids(
            "file_id", _generate_position_files(rng, positions)
        ),
        "price_updates": _simulate_feed(rng, _generate_price_messages(rng)),
        "position_updates": _simulate_feed(
            rng, _generate_position_messages(rng, positions)
        ),
        "market_activity": _build_table_rows("market_activity", _ACTIVITY_ROWS),
        "quote_reviews": _build_table_rows("quote_reviews", _REVIEW_ROWS),
        "book_limits": _build_table_rows("book_limits", _LIMIT_ROWS),
        "var_requests": _build_table_rows("var_requests", _REQUEST_ROWS),
        "price_shocks": _build_table_rows("price_shocks", _SHOCK_ROWS),
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``folder``; tables missing from ``rows_by_table`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "date": pa.date32(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<string>": pa.list_(pa.string()),
    }
    schema = pa.schema(
        [(column, arrow_types[dtype]) for column, dtype in _fields(table_name)]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def position(
    book: str, instrument: str, side: str | None = "L", volume="10", **overrides
) -> dict:
    metal, maturity, exchange, *_ = INSTRUMENTS[instrument]
    return {
        "maturity": maturity,
        "contract_type": "Future",
        "business_line": "Flow",
        "strategy": "Carry",
        "metal": metal,
        "exchange": exchange,
        "currency": "USD",
        "long_short": side,
        "volume": volume,
        "unit": " MT ",
        "source_book": book,
    } | overrides


def make_quote(instrument: str, day: date, price: float, **overrides) -> dict:
    metal, maturity, exchange, *_ = INSTRUMENTS[instrument]
    in_pounds = instrument == "pounds"
    return {
        "price_date": f"{day.month}/{day.day}/{day.year}",
        "maturity": maturity,
        "quote_value": f"{price * 0.0004536:.5f}" if in_pounds else f"{price:,.2f}",
        "metal": metal,
        "exchange": exchange,
        "unit": "USD/LB" if in_pounds else "USD/MT",
    } | overrides


def _generate_quotes(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.01) for _ in BUSINESS_DAYS]
    rows = []
    for instrument, (
        metal,
        _,
        exchange,
        day_slice,
        price_overrides,
    ) in INSTRUMENTS.items():
        price = 1000.0
        beta = 0.2 if metal == "Tin" else 1.0
        for day_index in range(len(BUSINESS_DAYS))[day_slice]:
            price *= 1 + beta * market_returns[day_index] + rng.gauss(0, 0.003)
            override = price_overrides.get(
                day_index, price_overrides.get(day_index - len(BUSINESS_DAYS))
            )
            row = make_quote(
                instrument,
                BUSINESS_DAYS[day_index],
                price if override is None else override,
            )
            if override is not None or day_index >= len(BUSINESS_DAYS) - 2:
                rows.append(row)
            elif not (exchange == "KLMQ" and day_index % 37 == 0):
                rows += _inject_quote_errors(rng, row, BUSINESS_DAYS[day_index], price)
    rows.append(make_quote("expired", END, 0, quote_value="n/a"))
    rows.append(make_quote("never quoted", END, 0, quote_value=None))
    rows.append(make_quote("steady", date(2026, 8, 2), 0, quote_value=""))
    rows.append(make_quote("steady", date(2026, 9, 1), 990, metal="Silver"))
    rng.shuffle(rows)
    return rows


def _inject_quote_errors(
    rng: random.Random, row: dict, day: date, price: float
) -> list[dict]:
    month, _, year = row["maturity"].split("/")
    error_cases = [
        [],
        [row, row, row],
        [row, row | {"quote_value": f"{price + 3:.3E}", "unit": "USD/MT"}],
        [row, row | {"maturity": f"{month}/1/{year}"}],
        [
            row
            | {
                "price_date": day.isoformat(),
                "metal": f"\t{row['metal']}{NO_BREAK_SPACE}",
            }
        ],
        [row | {"price_date": f"{WIDE_SPACE}{day:%m/%d/%Y} "}],
        [row, *(row | invalid_key for invalid_key in _INVALID_KEY_OVERRIDES)],
        [row | {"quote_value": rng.choice(["nan", "1.2.3", "12d", "1e999", None])}],
        [row | {"quote_value": f"{price:.2f}", "unit": None}] * 2,
    ]
    return rng.choice(error_cases) if rng.random() < 0.06 else [row]


def _generate_positions(rng: random.Random) -> list[dict]:
    rows = []
    for book, instruments in BOOKS.items():
        for instrument in instruments * 3:
            is_fully_priced = book in ("Core", " ")
            labels = {
                "business_line": rng.choice(
                    ["Flow", " Flow", None] if is_fully_priced else [book]
                ),
                "strategy": rng.choice(
                    [" Time Spread", None] if is_fully_priced else ["time spread"]
                ),
            }
            volume = f"{rng.uniform(1, 3000):,.2f}"
            rows.append(position(book, instrument, rng.choice("LS"), volume, **labels))
    return rows + [
        *[position("Core", "pounds", "S", "13,227,720", unit=" LB ")] * 2,
        position(" Core\t", "steady", "l", "-40", unit="KG", currency="EUR"),
        position(
            "Core", "steady", None, "1.5E+2", maturity="2026-12-01", currency=None
        ),
        position("Core", "steady", "L", "5 lots"),
        position("Core", "steady", "L", "5", metal=None, exchange=""),
        position("Unusable", "steady", "L", "5", maturity="31/12/2026"),
        position("Flat", "spiked", "L", "25"),
        position("Flat", "spiked", "S", "25"),
        position("Nothing", "steady", "S", "0", business_line="line one\r\nline two"),
    ]


def _render_csv(
    rng: random.Random, rows: list[dict], header_to_column: dict[str, str]
) -> str:
    headers = rng.sample(list(header_to_column), len(header_to_column))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow([*(f" {header} " for header in headers), "COMMENT", headers[0]])
    for index, row in enumerate(rows):
        fields = [
            *(row[header_to_column[header]] for header in headers),
            'said "firm",\nthen not',
            "ignored",
        ]
        writer.writerow(fields)
        if index % 50 == 3:
            writer.writerows([[], fields[:2], [*fields, "one too many"], ["  "]])
    return rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue()


def _generate_price_files(rng: random.Random, quotes: list[dict]) -> list[dict]:
    file_rows = [
        row for row in quotes if rng.random() < 0.995 and row["metal"] != "Tin"
    ]
    file_rows += [
        make_quote("steady", BUSINESS_DAYS[-9], 1.0),
        make_quote("never quoted", BUSINESS_DAYS[-3], 5.0),
    ]
    contents = [
        _render_csv(rng, chunk, PRICE_HEADERS)
        for chunk in (file_rows[:2100], file_rows[2000:])
    ]
    contents += ["", "\r\n", ",".join(PRICE_HEADERS)]
    return [
        {"received_at": FEED_START - timedelta(hours=index), "content": content}
        for index, content in enumerate(contents)
    ]


def _generate_position_files(rng: random.Random, positions: list[dict]) -> list[dict]:
    core_positions = [row for row in positions if row["source_book"] == "Core"]
    contents = [
        (" Core", _render_csv(rng, core_positions[:8], POSITION_HEADERS)),
        ("Core", _render_csv(rng, core_positions[6:], POSITION_HEADERS)),
        ("New", "METAL,EXCHANGE,MATURITY,VOLUME\nZinc,ORVX,1/20/2027,7"),
        ("New and empty", ""),
        ("Stale", "METAL,VOLUME\r\n"),
    ]
    return [
        {"source_book": book, "received_at": FEED_START, "content": text}
        for book, text in contents
    ]


def _generate_price_messages(rng: random.Random) -> list[dict]:
    days = (
        [date(2026, 10, 1)] * 4
        + [date(2026, 10, 2)] * 4
        + [BUSINESS_DAYS[-31], BUSINESS_DAYS[370]]
    )
    instruments = [*BOOKS["Core"]] * 3 + ["constant", "two quotes", "never quoted"]
    rows = [
        make_quote(rng.choice(instruments), rng.choice(days), rng.uniform(900, 1100))
        for _ in range(150)
    ]
    return rows + [
        make_quote("steady", END, 5e4, price_date=None),
        make_quote("steady", END, 0, quote_value="#VALUE!"),
    ]


def _generate_position_messages(
    rng: random.Random, positions: list[dict]
) -> list[dict]:
    rows = []
    for _ in range(120):
        change_type = rng.choice(
            ["new", " new ", "amend", "Cancel", "cancel", " cancel", ""]
        )
        position_id = rng.choice([1, 1, rng.randint(2, 14), rng.randint(500, 510)])
        payload = (
            {}
            if change_type.strip() == "cancel"
            else rng.choice(positions[:15] + positions[-8:])
        )
        rows.append(payload | {"position_id": position_id, "change_type": change_type})
    cancelled_ids = [
        row_id
        for row_id, row in enumerate(positions, 1)
        if row["source_book"] == "Young"
    ]
    rows += [
        {"position_id": row_id, "change_type": "cancel"} for row_id in cancelled_ids
    ]
    return rows + [
        position("Opened", "steady") | {"position_id": 900, "change_type": "new"}
    ]


def _simulate_feed(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Simulate an out-of-order feed with timestamp ties, duplicates and delays under and over two hours."""
    rows = []
    for message in _add_row_ids("update_id", messages):
        sent_at = FEED_START + timedelta(
            hours=rng.randint(0, 12), seconds=rng.choice([0, 9])
        )
        delay = timedelta(seconds=rng.choice([1, 1, 1, 7200, 7200.001, 90000]))
        rows.append(message | {"sent_at": sent_at, "received_at": sent_at + delay})
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _add_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, 1)]


def _fields(table_name: str) -> list[list[str]]:
    return [field.split() for field in SCHEMAS[table_name].split(", ")]


def _build_table_rows(table_name: str, values: list[tuple]) -> list[dict]:
    columns = [name for name, _ in _fields(table_name)]
    return [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(values, 1)]


_INVALID_KEY_OVERRIDES = [
    {"price_date": "TBD"},
    {"exchange": " "},
    {"maturity": "2/30/2027"},
]

_ACTIVITY_ROWS = [
    ("9/28/2026", "12/16/2026", "Nickel", "ORVX", "9,999", "9", "MT"),
    ("2026-09-28", "12/16/2026", " Nickel", "ORVX\t", "1,000", "5,000", "MT"),
    ("9/28/2026", "12/16/2026", "Nickel", "ORVX", "-4", "7", "MT"),
    ("9/28/2026", "12/29/2026", "Nickel", "ORVX", "1,000,000", None, " LB "),
    ("9/29/2026", "12/16/2026", "Nickel", "ORVX", "0", "-1", "lots"),
    ("TBD", "12/16/2026", "Nickel", "ORVX", "70", "70", "MT"),
    ("9/29/2026", "12/16/2026", "Zinc", "ORVX", "0", "0", "MT"),
    ("9/29/2026", "12/16/2026", "Tin", "ORVX", "n/a", "30", "MT"),
    ("9/29/2026", "12/16/2026", "NICKEL", "ORVX", "12", None, None),
    ("9/29/2026", "12/16/2026", "Nickel", " ", "12", "12", "MT"),
]

_REVIEW_ROWS = [(1, True), (1, False), (1, None), (2, None), (3, False), (99999, True)]

_LIMIT_ROWS = [
    ("Core", date(2025, 1, 1), 1e9),
    (" Core ", END, 10.0),
    ("Core", END + timedelta(1), 5.0),
    ("Fjörd", date(2026, 1, 1), 1.0),
    ("Fjörd", date(2026, 1, 1), 1e9),
    ("Flat", date(2026, 1, 1), 0.0),
    ("Stale", date(2025, 1, 1), 100.0),
    ("Stale", date(2026, 1, 1), None),
    ("Unpriced", date(2026, 1, 1), 100.0),
    ("Young", None, 100.0),
    (None, date(2026, 1, 1), 100.0),
]

_REQUEST_ROWS = [
    (None, None, None, None, None),
    (True, ["source_book", "maturity_month", "source_book"], 0.9, 40, 10),
    (False, ["source_book", "volume", None], 0.95, 25, 4),
    (False, ["source_book", "unit"], 0.975, 2**31 - 1, None),
    (True, ["metal"], 0.99, 2**31 - 1, 1),
    (False, ["metal"], 0.99, 0, 1),
    (True, ["Total"], 0.99, 0, 1),
    (True, [], 0.99, 365, 1),
    (True, ["Total"], 1.0, 365, 1),
    (False, ["Total"], float("nan"), 365, 1),
    (True, ["Total"], 0.99, -1, 1),
    (True, ["Total"], 0.99, 365, 0),
]

_SHOCK_ROWS = [
    ("slump", None, None, None, None, -0.2),
    ("slump", " Nickel ", " ", None, None, -0.9),
    ("squeeze", None, "ORVX", date(2026, 12, 31), date(2027, 1, 1), 0.1),
    ("squeeze", None, "ORVX", date(2026, 12, 31), date(2027, 1, 1), 0.1),
    ("wash", "Zinc", "ORVX", None, None, 0.1),
    ("wash", "Zinc", None, None, None, -0.1),
    ("draft", None, None, None, None, None),
    ("miss", "Gold", None, None, None, 0.5),
]
