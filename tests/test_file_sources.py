"""Typed CSV, zipped CSV and zipped SQLite sources on small made-up files."""

import io
import os
import sqlite3
import zipfile

from pyspark.sql import types as T

from touchline.session import shared_dir
from touchline.sources import files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_typed_csv_keeps_malformed_lines(spark):
    root = _local(shared_dir(spark, "csv"))
    os.makedirs(root)
    # made-up export lines: two good, one too short, one with text in a number
    with open(f"{root}/a.csv", "w") as fh:
        fh.write("series_id,start_of_week,revenue\nm1,03-01-21,10.5\nm1,10-01-21,\nm2,17-01-21\n"
                 "m3,24-01-21,abc\n")
    schema = T.StructType([T.StructField("series_id", T.StringType()),
                           T.StructField("start_of_week", T.DateType()),
                           T.StructField("revenue", T.DoubleType())])
    rows = files.read_typed_csv(spark, root, schema, "dd-MM-yy").collect()
    assert len(rows) == 4
    good = [r for r in rows if r["corrupt_record"] is None]
    assert sorted((r["series_id"], str(r["start_of_week"]), r["revenue"]) for r in good) == [
        ("m1", "2021-01-03", 10.5), ("m1", "2021-01-10", None)]


def test_zipped_csv(spark):
    root = _local(shared_dir(spark, "zips"))
    os.makedirs(root)
    with zipfile.ZipFile(f"{root}/one.zip", "w") as z:
        z.writestr("a.csv", "sample_id,f1,f2,label\n1,0.5,,A\n2,1.25,3,B\n")
        z.writestr("b.csv", "sample_id,f1,f2,label\n3,,,C\n")
        z.writestr("notes.txt", "skip me")
    with open(f"{root}/broken.zip", "wb") as fh:
        fh.write(b"not a zip")
    got = sorted(tuple(r) for r in files.read_zipped_csv(spark, root, "sample_id", "label").collect())
    assert got == [(1, "A", [0.5, None]), (2, "B", [1.25, 3.0]), (3, "C", [None, None])]


def test_sqlite_archives_and_report(spark):
    root = _local(shared_dir(spark, "sqlite"))
    os.makedirs(root)
    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE t (id text, v real)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [("a", 1.5), ("b", None)])
    con.commit()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("db.sqlite", con.serialize())
    with open(f"{root}/good.zip", "wb") as fh:
        fh.write(buf.getvalue())
    with open(f"{root}/bad.zip", "wb") as fh:
        fh.write(b"nope")
    # deliberately corrupted for the test: the list of members is whole, one member's bytes are not
    damaged = bytearray(buf.getvalue())
    damaged[200:220] = b"x" * 20
    with open(f"{root}/damaged.zip", "wb") as fh:
        fh.write(damaged)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.DoubleType())])
    rows, report = files.read_sqlite_archives(spark, root, "t", schema)
    assert sorted(tuple(r) for r in rows.collect()) == [("a", 1.5), ("b", None)]
    assert sorted((r["path"].rsplit("/", 1)[1], r["problem"]) for r in report.collect()) == [
        ("bad.zip", "not a zip archive"), ("damaged.zip", "not a zip archive")]
