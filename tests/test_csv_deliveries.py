"""Loading a folder of delivered CSV files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from tests.fixtures import HEADER
from tillroll.sources.csv import read_records

# Made-up deliveries with quoted commas, quotes and line breaks, bad lines and a bad file.
GOOD = (
    f'{HEADER}\n1,"Lee, ""Al""",TV,2,50.5,2024-01-05\n2,"Ann\n\nLee",TV,1,50,\n3,Bo\n,,,,,\n'
    '4,"",  TV ,1,50,2024-01-05\n5,Cy,TV,1,50,2024-01-05,more\nx,Cy,TV,1,50,2024-01-05\n'
)
# Made-up lines with quotes inside fields that don't start with one, and behind a closing quote.
INCHES = f'{HEADER}\n1,Ann,12" pipe,1,50,\n2,"Bo\nLee",TV,1,50,\n3,Cy,5" nail,1,50,\n4,"Di, ""D""" x,7",1,50,\n5,Ed,TV,1,50,\n'
ROWS = {(1, 'Lee, "Al"', "TV"), (2, "Ann\n\nLee", "TV"), (4, None, "  TV ")}


@pytest.fixture()
def folder() -> Path:
    path = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (path / "good.csv").write_text(GOOD, newline="")
    (path / "inches.csv").write_text(INCHES, newline="")
    (path / "windows.csv").write_text(f"{HEADER}\r\n1,Ann,TV,1,50,2024-01-05\r\n", newline="")
    (path / "semicolons.csv").write_text(HEADER.replace(",", ";") + "\n1,Ann,TV,1,50,2024-01-05\n")
    (path / "twice.csv").write_text(f"{HEADER}\n" + "1,Ann,TV,1,50,2024-01-05\n" * 2)
    return path


def test_a_quote_inside_an_unquoted_field_is_text(spark, folder):
    found = read_records(spark, str(folder / "inches.csv")).where("line_no > 1").orderBy("line_no").collect()
    assert [(r.line_no, *r.fields[:3]) for r in found] == [
        (2, "1", "Ann", '12" pipe'), (3, "2", "Bo\nLee", "TV"), (4, "3", "Cy", '5" nail'), (5, "4", '"Di, ""D""" x', '7"'), (6, "5", "Ed", "TV")
    ]


@pytest.mark.parametrize("size", [7, 100_000])
def test_a_quote_that_never_closes_costs_one_line(spark, size):
    """Made-up deliveries with one, two and three quotes too many, and more lines behind them."""
    path = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    line = "{},Ann,TV,1,50,2024-01-05\n".format
    more = "".join(map(line, range(10, 20)))
    (path / "one.csv").write_text(f'{HEADER}\n{line(1)}2,"Ann,TV,1,50,\n{more}')
    (path / "last.csv").write_text(f'{HEADER}\n{line(1)}2,"Ann,TV,1,50,')
    (path / "later.csv").write_text(f'{HEADER}\n2,"Ann,TV,1,50,\n{more}20,"Bo\nLee",TV,1,50,\n21,"Cy,TV,1,50,\n{line(22)}')
    (path / "fine.csv").write_text(f'{HEADER}\n{line(1)}')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        found: dict[str, list] = {}
        for r in read_records(spark, str(path)).where("line_no > 1").orderBy("source_file", "line_no").collect():
            found.setdefault(r.source_file, []).append((r.fields[0], len(r.fields)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    tens = [(str(k), 6) for k in range(10, 20)]
    assert found["one.csv"] == [("1", 6), ('2,"Ann,TV,1,50,', 1), *tens]
    assert found["last.csv"] == [("1", 6), ('2,"Ann,TV,1,50,', 1)]
    assert found["fine.csv"] == [("1", 6)]
    assert found["later.csv"][-1] == ("22", 6)


@pytest.mark.parametrize("size", [7, 40])
def test_files_read_in_pieces_give_the_same_records(spark, folder, size):
    whole = {tuple(r) for r in read_records(spark, str(folder)).select("source_file", "line_no", "text").collect()}
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        pieces = read_records(spark, str(folder)).select("source_file", "line_no", "text").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(pieces) == len(whole) and {tuple(r) for r in pieces} == whole
