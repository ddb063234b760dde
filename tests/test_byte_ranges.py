"""Tests for splitting CSV files by byte range. Files are synthetic, some deliberately malformed."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from ingotrisk.sources import csv_files, deliveries
from ingotrisk.sources.byte_ranges import split_files, write_bundles
from tests.awkward import BYTE_ORDER_MARK
from tests.building import make_df, rows_of
from tests.measuring import largest_task_share, create_unoptimised_session
from tests.watching import watch

HEADERS = {"A": "a", "B": "b"}


def parsed(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@pytest.mark.parametrize(
    ("range_bytes", "broadcasts"), [(20_000, True), (20_000, False), (10**7, True)]
)
def test_large_file_with_quoted_newlines_matches_csv_module(
    spark, tmp_path, range_bytes, broadcasts
):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        ["".join(rng.choices('x ,"\n\n\ré', k=rng.randint(0, 7))) for _ in "BCA"]
        for _ in range(15_000)
    ]
    # These fields span several byte ranges and contain lines that look like records or are blank.
    rows[5000][0], rows[9000][2] = '1,"2",3\n' * 9000, "\n" * 70_000
    csv.writer(buffer).writerows([["B", "C", "A"], *rows])
    (tmp_path / "large.csv").write_bytes((BYTE_ORDER_MARK + buffer.getvalue()).encode())

    session = spark.newSession() if broadcasts else create_unoptimised_session(spark)
    with watch(session) as run:
        records = csv_files.read_files(
            session, str(tmp_path), HEADERS, range_bytes=range_bytes
        )
        session.conf.set("spark.sql.files.maxPartitionBytes", "777")
        actual = rows_of(deliveries.accepted(records).select("a", "b"))
    expected = [(a or None, b or None) for b, _, a in parsed(buffer.getvalue())[1:]]
    assert actual == sorted(expected, key=repr)
    assert largest_task_share(records) < 1 / 5 or range_bytes > len(buffer.getvalue())
    run.assert_plans_scale()
    assert ("hashpartitioning" not in run.plans[-1]) == broadcasts


def test_splitting_with_random_quoting_matches_csv_module(spark, tmp_path):
    rng, expected = random.Random(2), {}
    for file_index in range(30):
        text = "".join(
            rng.choices(['"', '"', ",", "x", "\n", "\r\n"], k=rng.randint(0, 70))
        )
        (tmp_path / str(file_index)).write_bytes(f"{text}.".encode())
        header, *rows = parsed(f"{text}.")
        expected[str(file_index)] = [header], sorted([row] for row in rows)
    files, records = split_files(spark, str(tmp_path), range_bytes=16)
    records_by_file = records.groupBy("file_id").agg(F.collect_list("record"))
    joined = files.join(records_by_file, "file_id", "left")
    assert expected == {
        path.rpartition("/")[2]: (
            parsed(header),
            sorted(map(parsed, file_records or [])),
        )
        for _, path, _, header, file_records in joined.collect()
    }


def test_folder_without_quoted_newlines_is_read_without_python_udf(spark, tmp_path):
    files = {
        "R+D 100%/a.csv": '\r\n\nMETAL, VOLUME \r\n"Tin","1,000"\r\n\r\n5" bar\r\nx,y,z',
        "R+D 100%/empty.csv": "",
        "Fjörd/header.csv": "METAL\n",
        "Fjörd/b.csv": "VOLUME,METAL\nVOLUME,METAL\n",
        "Fjörd/notes.txt": "METAL\nnot a position\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    with watch(spark) as run:
        records = csv_files.read_book_folder(spark, str(tmp_path), range_bytes=10)
        assert rows_of(
            deliveries.accepted(records).select("source_book", "metal", "volume")
        ) == [
            ("Fjörd", "METAL", "VOLUME"),
            ("R+D 100%", '5" bar', None),
            ("R+D 100%", "Tin", "1,000"),
        ]
    assert "MapInArrow" not in "".join(run.plans)
    assert deliveries.rejected(records).first().record == "x,y,z"


def test_reads_empty_folder_and_compressed_file(spark, tmp_path):
    assert csv_files.read_files(spark, str(tmp_path), HEADERS).count() == 0
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b'A,"long\nname",B\n"1\n2",x,3\n')
    )
    records = csv_files.read_files(spark, str(tmp_path), HEADERS, range_bytes=8)
    actual = rows_of(records.select("a", "b", "other_columns"))
    assert actual == [("1\n2", "3", [("long\nname", "x")])]


def test_small_ranges_are_packed_into_few_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n" + "1,2\n" * 1000)
    records = split_files(spark, str(tmp_path), range_bytes=20).records
    assert records.count() == 1000
    assert records.rdd.getNumPartitions() < 20


@pytest.mark.parametrize("broadcasts", [True, False])
def test_bundled_files_are_split_independently(spark, tmp_path, broadcasts):
    session = spark if broadcasts else create_unoptimised_session(spark)
    rng = random.Random(4)
    tokens = ['"', '"', ",", "x", "\t", "\n", "\r\n"]
    texts = {
        n: "".join(rng.choices(tokens, k=rng.randint(0, 70))) + "." for n in range(30)
    }
    rows = [(n, BYTE_ORDER_MARK * (n % 2) + text) for n, text in texts.items()] + [
        (30, "")
    ]
    delivery_df = make_df(session, "name long, content string", rows).coalesce(1)
    write_bundles(delivery_df, "name", str(tmp_path / "all"))
    assert len(list(tmp_path.rglob("part-*"))) == 1
    files, records = split_files(
        session, str(tmp_path / "all"), range_bytes=90, bundled=True
    )
    records_by_file = records.groupBy("file_id").agg(F.collect_list("record"))
    actual = {
        int(path.rpartition("/")[2]): (
            parsed(header),
            sorted(map(parsed, file_records or [])),
        )
        for _, path, _, header, file_records in files.join(
            records_by_file, "file_id", "left"
        ).collect()
    }
    tables = {n: parsed(text) for n, text in texts.items()}
    assert actual == {
        n: (table[:1], sorted([row] for row in table[1:]))
        for n, table in tables.items()
    }
