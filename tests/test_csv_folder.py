"""Loading folders of CSV files: line numbers across splits, strict rules, and each file only once."""

import os
from decimal import Decimal

import pytest

from ledgerline.sources import csv_folder
from ledgerline.sources.csv_export import HEADER, classify_lines, read_export_files
from ledgerline.sources.csv_folder import INVOICES, QUARANTINE, load_csv_folder, write_line_files
from ledgerline.sources.table_set import TableSet
from ledgerline.sources.tables import read_source


def _line(invoice, amount="1.50", text="invoice"):
    return f"{invoice},,,7,{text},paid,EUR,,wire,{amount},,1.1,"


def _write(folder, name, data):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data.encode())


def test_lines_keep_their_numbers_when_files_are_split(spark, tmp_path):
    """Made-up files: lines of very different length, some longer than a split, blank ones at the end."""
    texts = {f"f{k}.csv": ["x" * (n * n * 37 % 900) for n in range(60 + k)] + ["\r", "", ""] for k in range(3)}
    for name, lines in texts.items():
        _write(tmp_path, name, "".join(f"{line}\n" for line in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        found = read_export_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((os.path.basename(r.file_name), r.line_number, r.line) for r in found) == sorted(
        (name, n + 1, line) for name, lines in texts.items() for n, line in enumerate(lines))


def test_each_file_is_loaded_once(spark, tmp_path):
    folder = tmp_path / "in box"
    _write(folder, "day 1/a+b.csv", f"{HEADER}\n{_line(1)}\n{_line(2, '')}\n{_line(1)}\n\n\r\n{_line('x')}\n{HEADER}\n")
    _write(folder, "day 2/only.csv", f"{HEADER}\n")
    _write(folder, "day 2/empty.csv", "")
    location = str(tmp_path / "tables")
    first = {tuple(r) for r in load_csv_folder(TableSet(spark, location), str(folder)).collect()}
    nothing = Decimal("0.00")
    assert first == {("day 1/a+b.csv", 7, 3, 2, 2, Decimal("3.00")), ("day 2/only.csv", 0, 0, 0, 0, nothing)}
    again = load_csv_folder(TableSet(spark, location), str(folder))
    assert {tuple(r) for r in again.collect()} == first
    _write(folder, "day 2/empty.csv", f"{HEADER}\n{_line(9, '-2')}\n")
    more = {tuple(r) for r in load_csv_folder(TableSet(spark, location), str(folder)).collect()}
    assert more - first == {("day 2/empty.csv", 1, 1, 0, 0, Decimal("-2.00"))} and first < more
    tables = TableSet(spark, location)
    assert sorted(r.invoice_id for r in tables.read(INVOICES).collect()) == [1, 1, 2, 9]
    assert sorted((r.file_name, r.line_number, r.reason) for r in tables.read(QUARANTINE).collect()) == [
        ("day 1/a+b.csv", 7, "bad_number"), ("day 1/a+b.csv", 8, "header")]


def test_recorded_lines_come_back_from_their_files(spark, small, tmp_path):
    lines = read_source(spark, small, "invoice_export_lines")
    folder = write_line_files(lines, str(tmp_path / "files"))
    found = read_export_files(spark, folder).selectExpr(
        "substring_index(file_name, '/files/', -1) file_name", "line_number", "line")
    assert found.exceptAll(lines).count() == 0 and lines.exceptAll(found).count() == 0


@pytest.mark.parametrize("line, reason", [
    (_line(1) + "\r", None), (_line(1) + "\r\r", "bad_number"), (_line(1, "2.50\r"), "bad_number"), (_line("1\n"), "bad_number"),
    (_line(1, "2.50\n"), "bad_number"), ("\r", "blank"), ("\r\r", "field_count"), (_line(1, text='"a"'), "bad_text")])
def test_only_one_trailing_return_is_removed(spark, line, reason):
    rows = spark.createDataFrame([("f", 2, line)], "file_name string, line_number long, line string")
    assert classify_lines(rows).first().reason == reason


def test_a_long_file_is_written_in_pieces_and_joined_in_order(spark, tmp_path, monkeypatch):
    """Made-up lines, given in reverse order."""
    monkeypatch.setattr(csv_folder, "PIECE_LINES", 10)
    join, joined = csv_folder._join_pieces, []

    def watched(session, pieces, folder):
        joined.extend(len(session.read.text(p).collect()) for p in pieces)
        join(session, pieces, folder)

    monkeypatch.setattr(csv_folder, "_join_pieces", watched)
    rows = [(name, n, f"{name} {n}" if n % 7 else "") for name, last in (("day/long.csv", 123), ("short.csv", 9)) for n in range(last, 0, -1)]
    folder = write_line_files(spark.createDataFrame(rows, "file_name string, line_number long, line string"), str(tmp_path / "files"))
    for name in ("day/long.csv", "short.csv"):
        assert (tmp_path / "files" / name).read_text() == "".join(f"{line}\n" for f, _, line in reversed(rows) if f == name)
    assert sum(joined) == 123 and max(joined) == 10
    assert not os.path.exists(f"{folder}_parts")
