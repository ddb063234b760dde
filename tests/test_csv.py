"""Tests for reading and writing CSV. Files are synthetic, some deliberately malformed."""

import csv
import io
import random

import pytest

from ingotrisk.cli import main
from ingotrisk.operators.cleaning import prepare_quotes
from ingotrisk.sources import csv_files, deliveries
from tests.awkward import BYTE_ORDER_MARK, END, make_quote
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows
from tests.test_worked_example import POSITIONS, PRICES

HEADERS = {"A": "a", "B": "b"}


def read_csv_records(spark, *contents):
    files = make_df(spark, "file_id bigint, content string", enumerate(contents))
    return deliveries.read_records(files, HEADERS)


def test_parsed_records_match_csv_module(spark):
    rng = random.Random(1)
    contents, expected = [], []
    for file_id in range(40):
        header = rng.sample(["A", "B", "C"], 3)
        n_rows = 2500 if file_id == 0 else rng.randint(0, 9)
        rows = [
            {
                name: "".join(rng.choices('x ,"\n\ré', k=rng.randint(0, 4)))
                for name in header
            }
            for _ in range(n_rows)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer, header, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writeheader()
        writer.writerows(rows)
        contents.append(buffer.getvalue())
        expected += [(file_id, row["A"] or None, row["B"] or None) for row in rows]
    actual = deliveries.accepted(read_csv_records(spark, *contents)).select(
        "file_id", "a", "b"
    )
    assert rows_of(actual) == sorted(expected, key=repr)


def test_handles_malformed_and_edge_case_files(spark):
    long_field = 'x"",' * 200_000
    records = read_csv_records(
        spark,
        f'{BYTE_ORDER_MARK}\n" B ",a,B\n\n1,2,3\n4\n5,6,7,8\n,,,\n',
        f'A\n"{long_field}"',
        'A,B\n5" bar,1\nnext,2',
        "A,B\n",
        "",
    )
    assert rows_of(deliveries.accepted(records).select("file_id", "a", "b")) == [
        (0, None, "1"),
        (0, None, "4"),
        (1, long_field.replace('""', '"'), None),
        (2, '5" bar', "1"),
        (2, "next", "2"),
    ]
    assert rows_of(deliveries.rejected(records)) == [(0, ",,,"), (0, "5,6,7,8")]
    first_record = records.filter("b = '1' AND file_id = 0").first()
    assert first_record["other_columns"] == [("a", "2"), ("B", "3")]


def test_quote_export_round_trips(spark, tmp_path):
    names = ['a,"b"', '""', "#Ø", "two\nlines", "two\r\nlines", "a\rb"]
    names += ["back\\slash\\", "\x01edge\x01"]
    rows = [
        make_quote(
            "steady",
            END,
            0,
            metal=name,
            quote_id=index,
            quote_value=f"{0.1 * index}e-7",
        )
        for index, name in enumerate(names)
    ]
    rows += [
        make_quote("steady", END, 1, quote_id=90, price_date="3/4/2026"),
        {"quote_id": 91},
    ]
    quotes = prepare_quotes(make_df(spark, "raw_prices", rows))
    exported = csv_files.export_quotes(quotes, str(tmp_path))
    columns = [name for name in exported.columns if not name.endswith("_text")]
    assert rows_of(exported.select(*columns)) == rows_of(quotes.select(*columns))
    assert exported.filter("quote_id = 90").first()["price_date_text"] == "04/03/2026"


@pytest.fixture
def delivery(tmp_path):
    """Write the worked example as CSV files, with a different column order for each book."""
    layouts = {
        "Prop": (
            "BUSINESS LINE,METAL,MATURITY,LONGSHORT, VOLUME ,EXCHANGE, UNIT ",
            "{},LME, MT ",
        ),
        "Hedge": (
            "DESK,EXCHANGE,BUSINESS LINE,METAL,MATURITY,LONGSHORT,VOLUME",
            "north,LME,{}",
        ),
    }
    for book, (header, row_template) in layouts.items():
        lines = [
            row_template.format(",".join(row)) for row in POSITIONS if row[0] == book
        ]
        (tmp_path / "books" / book).mkdir(parents=True)
        text = "\r\n".join([header, *lines, lines[0] + ",one too many"])
        (tmp_path / "books" / book / "today.csv").write_bytes(
            (BYTE_ORDER_MARK + text).encode()
        )
    lines = [
        f"1/{day}/2025,12/31/2025,{price},{metal},LME,USD/MT"
        for metal, prices in PRICES.items()
        for day, price in prices.items()
    ]
    header = "Price Date,Maturity,QuoteValue,Metal,Exchange,Unit"
    (tmp_path / "prices.csv").write_text(
        "\n".join([header, *lines, "1/2/2025", "a,b,c,d,e,f,g"])
    )
    return tmp_path


def test_explicit_book_paths_and_folder_listing_return_same_records(spark, delivery):
    book_paths = [(book, f"{delivery}/books/{book}") for book in ("Prop", "Hedge")]
    from_paths = csv_files.read_position_csvs(spark, book_paths)
    files = csv_files.list_book_files(spark, f"{delivery}/books")
    from_listing = deliveries.read_records(files, deliveries.POSITION_HEADERS)
    columns = ["source_book", *deliveries.POSITION_HEADERS.values()]
    assert_same_rows(
        *(deliveries.accepted(df).select(*columns) for df in (from_paths, from_listing))
    )
    assert [deliveries.rejected(df).count() for df in (from_paths, from_listing)] == [
        2,
        2,
    ]


def test_price_csv_accepts_missing_fields_and_rejects_extra_fields(spark, delivery):
    records = csv_files.read_price_csv(spark, f"{delivery}/prices.csv")
    assert (
        deliveries.accepted(records).filter("metal IS NULL").first()["price_date"]
        == "1/2/2025"
    )
    assert [row["record"] for row in deliveries.rejected(records).collect()] == [
        "a,b,c,d,e,f,g"
    ]


def test_cli_publishes_report_from_csv_files(spark, delivery, capsys):
    common_args = [
        "report",
        "--prices",
        f"{delivery}/prices.csv",
        "--output",
        f"{delivery}/out",
    ]
    main([*common_args, "--books", f"{delivery}/books"])
    assert "$37.72" in capsys.readouterr().out

    book_args = [
        f"--book={book}={delivery}/books/{book}/today.csv" for book in ("Prop", "Hedge")
    ]
    main(
        [
            *common_args,
            *book_args,
            "--method",
            "parametric",
            "--levels",
            "BUSINESS LINE",
            "DESK",
        ]
    )
    latest_report_dir = max((delivery / "out" / "var_report").iterdir())
    published = {
        (path.parent.name, row["member"]): row["var_text"]
        for path in latest_report_dir.glob("*/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    }
    assert published == {
        ("section=VaR_by_BUSINESS_LINE", "Hedge"): "$39.66",
        ("section=VaR_by_BUSINESS_LINE", "Prop"): "$71.26",
        ("section=VaR_by_DESK", "north"): "$39.66",
        ("section=VaR_by_DESK", ""): "$71.26",
    }


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "var_by_book: Historical and parametric" in capsys.readouterr().out
    main(
        [
            "query",
            "book_holdings",
            "--data",
            awkward_dir,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert "gross_volume" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
