"""Scan of the semicolon-separated export files."""

import pytest
from pyspark.sql import functions as F

from windvane.plans.export import department_lines, feed_messages
from windvane.sources.delimited import read_export_files, scan_export

# Made-up export files: column order differs, a byte-order mark, carriage returns, a quoted cell
# holding ';', a short line, a blank line, a trailing ';' and a file without the accent.
FILES = {
    "a.csv": [
        "﻿station;Température;department (name);date (UTC)\r",
        "1;282.65;Rhône;2021-03-15T06:00:00+00:00\r",
        "2;;Rhône;2021-03-15T09:00:00+00:00\r",
        "3;296.45;Guyane;2021-03-15T06:00:00+00:00\r",
        "4;280.15;Côte-d'Or;2021-03-15T06:00:00+00:00\r",
        "5;281.0; Rhône;2021-03-15T06:00:00+00:00\r",
        "6;279.0;;2021-03-15T06:00:00+00:00\r",
        "7;nan;Rhône;2021-03-15T06:00:00+00:00\r",
        "8;282,65;Rhône;2021-03-15T06:00:00+00:00\r",
        "\r",
        "9;280.0;Rhône\r",
        "10;280.0;Rhône;2021-03-15T06:00:00+00:00;\r",
    ],
    "b.csv": [
        "department (name);commentaire;station;Température;date (UTC)",
        'Guyane;"a;b";11;300.5;2021-03-15T06:00:00+00:00',
        'Guyane;"say ""hi""";12;301.5;2021-03-15T06:00:00+00:00',
    ],
    "c.csv": ["station;Temperature;department (name)", "13;1.0;Rhône"],
}


def _lines(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")


def test_accepted_rows(spark):
    scan = scan_export(_lines(spark))
    got = {(r.file_name, r.line_no): r for r in scan.accepted.collect()}
    assert sorted(got) == [("a.csv", n) for n in range(2, 10)] + [("b.csv", 2), ("b.csv", 3)]
    assert got[("a.csv", 2)].dep == "Rhône" and got[("a.csv", 2)].temp == 282.65 and got[("a.csv", 2)].station_id == 1
    assert got[("a.csv", 3)].temp_text is None and got[("a.csv", 3)].temp is None
    assert got[("a.csv", 6)].dep == " Rhône"
    assert got[("a.csv", 7)].dep is None
    assert got[("a.csv", 8)].temp != got[("a.csv", 8)].temp
    assert got[("a.csv", 9)].temp is None and got[("a.csv", 9)].temp_text == "282,65"
    assert got[("b.csv", 2)].station_id == 11 and got[("b.csv", 2)].temp == 300.5
    assert str(got[("a.csv", 2)].obs_time) == "2021-03-15 06:00:00"


def test_rejections(spark):
    scan = scan_export(_lines(spark))
    assert [(r.file_name, r.reason) for r in scan.rejected_files.collect()] == [("c.csv", "header lacks Température")]
    assert sorted((r.file_name, r.line_no) for r in scan.bad_lines.collect()) == [("a.csv", 11), ("a.csv", 12)]


def test_exact_department_filter_and_messages(spark):
    accepted = scan_export(_lines(spark)).accepted
    lines = department_lines(accepted, "Rhône")
    assert sorted(r.line_no for r in lines.collect()) == [2, 3, 8, 9]
    values = {r.line_no: r.value for r in feed_messages(lines).collect()}
    assert values[2] == '"Rhône,282.65"' and values[3] == '"Rhône,nan"' and values[8] == '"Rhône,nan"'


def _write(folder, name, lines):
    (folder / name).parent.mkdir(exist_ok=True)
    (folder / name).write_bytes(("\n".join(lines) + "\n").encode("utf-8"))


def test_files_on_disk_equal_stored_lines(spark, tmp_path):
    for name, lines in FILES.items():
        _write(tmp_path, name, lines)
    files = read_export_files(spark, str(tmp_path))
    want = sorted((r.file_name, r.line_no, r.line.lstrip("\ufeff")) for r in _lines(spark).collect())
    assert sorted(tuple(r) for r in files.lines.collect()) == want
    for kind in ("accepted", "rejected_files", "bad_lines"):
        got, want = (sorted(map(str, getattr(scan, kind).collect())) for scan in (files.scan(), scan_export(_lines(spark))))
        assert got == want


def test_several_tasks_read_one_large_file(spark, tmp_path):
    # Made-up lines of very different lengths, so that ranges end within lines; some lines are blank.
    long = ["station;Température;department (name)"] + [f"{k};{k / 8};{'é' * (k % 97)}" if k % 13 else "" for k in range(6000)]
    _write(tmp_path, "x/long.csv", long)
    _write(tmp_path, "x/short.csv", FILES["b.csv"])
    _write(tmp_path, "y/short.csv", FILES["a.csv"])
    (tmp_path / "x" / "empty.csv").write_bytes(b"")
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        files = read_export_files(spark, [f"{tmp_path}/x", f"{tmp_path}/y"])
        lines = files.lines.withColumn("task", F.spark_partition_id()).collect()
        found = {}
        for r in lines:
            found.setdefault(r.file_name, {})[r.line_no] = r.line
        assert len({r.task for r in lines if r.file_name == "long.csv"}) > 5
        assert [found["long.csv"][k + 1] for k in range(len(long))] == long and len(found) == 3
        assert sorted(map(len, found.values())) == sorted(map(len, (long, FILES["a.csv"], FILES["b.csv"])))
        assert files.scan().accepted.count() == sum(map(bool, long[1:])) + 10
        assert files.lines.where("file_name = 'long.csv' AND line_no = 4000").first().line == long[3999]
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # as if the cluster had changed
        with pytest.raises(Exception, match="byte ranges"):
            files.lines.collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
