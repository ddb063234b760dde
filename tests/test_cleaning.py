"""Tests for cleaning text, numbers and dates. Inputs are synthetic, many deliberately malformed."""

import math
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ingotrisk.functions.parsing import WHITESPACE
from ingotrisk.functions.units import format_dollars
from ingotrisk.operators.cleaning import (
    DATE,
    NUMBER,
    TEXT,
    clean_table,
    prepare_lots,
    prepare_positions,
)
from ingotrisk.operators.holdings import level_holdings
from ingotrisk.sources.inputs import read_positions, read_quotes, read_table
from tests.awkward import position
from tests.building import make_df, rows_of
from tests.comparing import assert_same_rows


def clean_values(spark, column_type, texts, **options):
    df = make_df(spark, "text string, value string", [(text, text) for text in texts])
    return dict(
        clean_table(df.repartition(1), {"value": column_type}, **options).collect()
    )


def reference_parse_date(text):
    text = text.strip(WHITESPACE)
    mdy_match = re.fullmatch(r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})", text, re.ASCII)
    date_match = mdy_match or re.fullmatch(
        r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", text, re.ASCII
    )
    try:
        return date_match and date(*(int(date_match[name]) for name in "ymd"))
    except ValueError:
        return None


def reference_parse_number(text):
    digits = text.strip(WHITESPACE).replace(",", "")
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits, re.ASCII
    )
    return float(digits) if is_decimal and math.isfinite(float(digits)) else None


def test_date_parsing_accepts_only_default_formats(spark):
    tokens = [
        "",
        "0",
        "1",
        "01",
        "001",
        "2",
        "12",
        "13",
        "29",
        "31",
        "+1",
        "1 ",
        "1T",
        "1-1",
        "٣",
    ]
    years = ["2024", "2025", "0001", "9999"]
    years += ["0000", "26", "12026", "+2026", "-2026", "2026 ", "2026T"]
    texts = [f"{m}/{d}/{y}" for m, d, y in product(tokens, tokens, years)]
    texts += [f"{y}-{m}-{d}" for m, d, y in product(tokens, tokens, years)]
    texts += [
        "",
        "TBD",
        "45291",
        "2026",
        "1/2026",
        "1/1/1/2026",
        "2026-01-02 03:04",
        "10/10/1582",
    ]
    assert clean_values(spark, DATE, texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_number_parsing_accepts_only_finite_decimals(spark):
    texts = [
        "".join(chars) for n in range(5) for chars in product("1.,-e d\xa0", repeat=n)
    ]
    texts += ["1,234.5", "+7", "nan", "NaN", "Infinity", "1e999"]
    texts += ["0x1p3", "0X1P3", "1_0", "1f", "١٢"]
    assert clean_values(spark, NUMBER, texts) == {
        text: reference_parse_number(text) for text in texts
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(WHITESPACE + "aZ~é\x00\x1f\x7f😀", max_size=5), min_size=50))
def test_text_cleaning_trims_only_surrounding_whitespace(spark, texts):
    assert clean_values(spark, TEXT, texts) == {
        text: text.strip(WHITESPACE) or None for text in texts
    }


def test_supports_custom_date_formats(spark):
    formats = ["d.M.yyyy", "yyyyMMdd"]
    actual = clean_values(
        spark, DATE, ["04.03.2026", "20260304", "3/4/2026"], date_formats=formats
    )
    assert actual == {
        "04.03.2026": date(2026, 3, 4),
        "20260304": date(2026, 3, 4),
        "3/4/2026": None,
    }


def test_strict_mode_raises_on_invalid_number_but_allows_blanks(spark):
    assert clean_values(spark, NUMBER, ["1", " ", None], strict=True) == {
        "1": 1,
        " ": None,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="value is not a number: abc"):
        clean_values(spark, NUMBER, ["abc"], strict=True)


def test_type_map_skips_missing_columns_and_preserves_unmapped_columns(spark):
    df = make_df(
        spark, "` volume ` string, `trade.note` string", [(" 1,500 ", " as is ")]
    )
    actual = clean_table(df, {"volume": NUMBER, "maturity": DATE})
    assert (actual.columns, rows_of(actual)) == (
        ["volume", "trade.note"],
        [(1500.0, " as is ")],
    )
    with pytest.raises(ValueError, match="unknown type"):
        clean_table(df, {"volume": "float"})


def test_net_volume_applies_unit_conversion_and_side_sign(spark):
    rows = [
        position("A", "steady", "S", "13,227,720", unit=" LB ", position_id=1),
        position("A", "steady", "l", "5", unit="KG", position_id=2),
        position("A", "steady", None, "5", unit=None, position_id=3),
        position("A", "steady", " L", "5", unit="lb", position_id=4),
    ]
    raw_df = make_df(spark, "raw_positions", rows)
    tonnes = dict(
        prepare_positions(raw_df).select("position_id", "net_volume").collect()
    )
    assert tonnes == pytest.approx({1: -6000.093792, 2: -5, 3: -5, 4: 5})
    kg_position = prepare_positions(raw_df, units={"KG": 0.001}).filter(
        "position_id = 2"
    )
    assert kg_position.first()["net_volume"] == -0.005


@pytest.mark.parametrize(
    "levels", [["source_book", "maturity_month", "Total"], ["volume"]]
)
def test_lots_and_individual_positions_net_to_same_holdings(spark, awkward_dir, levels):
    raw_df = read_table(spark, awkward_dir, "raw_positions")
    assert_same_rows(
        level_holdings(prepare_lots(raw_df, levels), levels),
        level_holdings(prepare_positions(raw_df), levels),
    )


def test_format_dollars(spark):
    amounts = make_df(
        spark, "x double", [(1234.5,), (-0.2,), (-0.004,), (1e9 + 0.125,), (None,)]
    )
    formatted = [row[0] for row in amounts.select(format_dollars(F.col("x"))).collect()]
    assert formatted == ["$1,234.50", "-$0.20", "$0.00", "$1,000,000,000.13", None]


@pytest.mark.parametrize("read", [read_positions, read_quotes])
def test_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, read, capsys
):
    df = read(spark, awkward_dir)
    df.collect()
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
