"""The export CSV parser against Python's csv module, and the file-folder reader."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from civitas.sources import exports as E

NAMES = [h for h, _ in E.EXPORT_COLUMNS]


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((name, i, text if isinstance(text, bytes) else text.encode("latin-1")))
    return spark.createDataFrame(rows, E.EXPORT_LINES_SCHEMA)


def brute_force(rows):
    files = {}
    for name, no, line in rows:
        files.setdefault(name, {})[no] = line
    out = []
    for name, lines in files.items():
        if 1 not in lines:
            continue
        header = [h.strip().upper() for h in next(csv.reader([lines[1].decode("latin-1")], delimiter=";"))]
        for no, raw in lines.items():
            if no == 1 or not raw:
                continue
            fields = next(csv.reader([raw.decode("latin-1")], delimiter=";"))
            if len(fields) > len(header):
                continue
            values = dict(zip(header, fields))
            out.append((name, no, *[(values.get(n) or None) for n in NAMES]))
    return sorted(out, key=repr)


def test_hand_made_cases(spark):
    files = {
        "a.csv": ["DATA_DEMANDA;BAIRRO;SITUACAO", "3;z;w;extra", "2;y", '4;"q;r";t', '5;"say ""hi""";x', "", "6;;"],
        "b.csv": ["SITUACAO;DATA_DEMANDA;LOGRADOURO", "s1;d1;l1"],
        # Latin-1 bytes, made up for the test.
        "c.csv": [b"BAIRRO", b"S\xc3O"],
        "no_header.csv": [],
    }
    got = {(r["file_name"], r["line_no"]): r for r in E.parse_export_lines(_lines(spark, files)).collect()}
    assert ("a.csv", 2) not in got
    assert got[("a.csv", 3)]["data_demanda"] == "2" and got[("a.csv", 3)]["situacao"] is None
    assert got[("a.csv", 4)]["bairro"] == "q;r"
    assert got[("a.csv", 5)]["bairro"] == 'say "hi"'
    assert ("a.csv", 6) not in got
    assert got[("a.csv", 7)]["bairro"] is None
    assert got[("b.csv", 2)]["situacao"] == "s1" and got[("b.csv", 2)]["logradouro"] == "l1" and got[("b.csv", 2)]["bairro"] is None
    assert got[("c.csv", 2)]["bairro"] == "SÃO"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_python_csv(spark, data_root, folder):
    path = os.path.join(data_root, folder, "export_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no export lines in this folder")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    got = sorted((tuple(r) for r in E.parse_export_lines(spark.read.parquet(path)).collect()), key=repr)
    assert got == brute_force(rows)


def test_counts_per_file_and_total(spark):
    files = {"a.csv": ["A;BAIRRO", "1;x", "2;y;z", ""], "b.csv": ["BAIRRO"]}
    got = {r["file_name"]: r["rows"] for r in E.ingest_counts(_lines(spark, files)).collect()}
    assert got == {"a.csv": 1, "b.csv": 0, None: 1}


def test_no_loadable_file_fails(spark):
    df = spark.createDataFrame([("x.csv", 2, b"1;2")], E.EXPORT_LINES_SCHEMA)
    with pytest.raises(ValueError):
        E.check_loadable(df)


def test_folder_reader_numbers_lines_exactly(spark, scratch):
    # Files of invented tickets, written for the test in Latin-1 with differing headers.
    with open(os.path.join(scratch, "one.csv"), "wb") as fh:
        fh.write("DATA_DEMANDA;BAIRRO\n".encode("latin-1"))
        for i in range(5000):
            fh.write(f"2024-01-{1 + i % 28:02d};ÁREA {i}\n".encode("latin-1"))
    with open(os.path.join(scratch, "two.csv"), "wb") as fh:
        fh.write(b"BAIRRO;SITUACAO\r\nX;ATENDIDA\r\nY;PENDENTE;extra\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = E.read_export_folder(spark, scratch)
        numbered = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(numbered) == 5004
    assert numbered[("one.csv", 1)] == b"DATA_DEMANDA;BAIRRO"
    assert numbered[("one.csv", 5001)] == f"2024-01-{1 + 4999 % 28:02d};ÁREA 4999".encode("latin-1")
    parsed = {(r["file_name"], r["line_no"]): r for r in E.parse_export_lines(E.read_export_folder(spark, scratch)).collect()}
    assert parsed[("one.csv", 2)]["bairro"] == "ÁREA 0"
    # Only a line feed ends a line, so a carriage return before it belongs to the last value.
    assert parsed[("two.csv", 2)]["situacao"] == "ATENDIDA\r"
    assert ("two.csv", 3) not in parsed


def test_folder_reader_leaves_out_unreadable_files(spark, scratch, caplog):
    """Files of invented tickets; a link that leads nowhere and a folder can't be read."""
    with open(os.path.join(scratch, "good.csv"), "wb") as fh:
        fh.write(b"BAIRRO;SITUACAO\nA\rB;x\n\nC;y")
    os.symlink(os.path.join(scratch, "nowhere"), os.path.join(scratch, "lost.csv"))
    os.mkdir(os.path.join(scratch, "folder.csv"))
    got = {(r["file_name"], r["line_no"]): r["bairro"] for r in E.parse_export_lines(E.read_export_folder(spark, scratch)).collect()}
    assert got == {("good.csv", 2): "A\rB", ("good.csv", 4): "C"}
    assert "folder.csv" in caplog.text
    os.mkdir(os.path.join(scratch, "empty"))
    with pytest.raises(ValueError):
        E.read_export_folder(spark, os.path.join(scratch, "empty"))


def test_encoding_is_decided_by_whole_files(spark):
    lines = [("u.csv", 1, "BAIRRO"), ("u.csv", 2, "SÃO"), ("l.csv", 1, "BAIRRO"), ("l.csv", 2, "SÃO"), ("l.csv", 3, "JOÃO")]
    rows = [(f, n, bytearray(t.encode("latin-1" if (f, n) == ("l.csv", 2) else "utf-8"))) for f, n, t in lines]
    parsed = E.parse_export_lines(E.decoded_by_file(spark.createDataFrame(rows, E.EXPORT_LINES_SCHEMA)))
    got = {(r["file_name"], r["line_no"]): r["bairro"] for r in parsed.collect()}
    assert got == {("u.csv", 2): "SÃO", ("l.csv", 2): "SÃO", ("l.csv", 3): "JOÃ\x83O"}
