"""File sources: typed CSV, CSV members of zip archives and tables in zipped SQLite files.

CSV is Spark's own reader with a declared schema; malformed lines are kept
in a corrupt-record column instead of failing the job.  Spark has no zip
codec, so archives are listed with the ``binaryFile`` source and each one is
decoded inside a task with ``mapInArrow`` — the archives are spread over the
cluster and nothing passes through the driver.
"""

from __future__ import annotations

import io
import sqlite3
import zipfile
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ship_code

CORRUPT_COLUMN = "corrupt_record"


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   date_format: str = "yyyy-MM-dd",
                   corrupt_column: str = CORRUPT_COLUMN) -> DataFrame:
    """CSV with a header read against ``schema``; malformed lines keep their raw text.

    A well-formed line gives its typed values and a null corrupt column; a
    line with too few fields or an unparsable value gives nulls where values
    fail and its text in ``corrupt_column``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(full).option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column)
            .option("dateFormat", date_format).option("nullValue", "")
            .option("enforceSchema", False)
            .csv(path))


#: Rows of an archived table decoded at once.
CHUNK_ROWS = 20_000


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _open_archive(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None when it is no zip file or any member of it is damaged."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return None if archive.testzip() else archive
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError):
        return None


def read_zipped_csv(spark: SparkSession, path: str, id_column: str, label_column: str,
                    id_type: str = "bigint") -> DataFrame:
    """Every data line of every CSV member of the zip archives under ``path``.

    Output: the id, the label and ``features`` holding the remaining columns
    in file order as doubles (an empty field gives a null element).  Members
    that are not ``.csv`` or have no header are skipped, and so are damaged
    archives.
    """
    ship_code(spark)
    out_schema = T.StructType([
        T.StructField(id_column, T.LongType() if id_type == "bigint" else T.StringType()),
        T.StructField(label_column, T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ])
    arrow_schema = pa.schema([
        pa.field(id_column, pa.int64() if id_type == "bigint" else pa.string()),
        pa.field(label_column, pa.string()),
        pa.field("features", pa.list_(pa.float64())),
    ])

    def typed(frame: pd.DataFrame) -> pa.RecordBatch:
        feats = [c for c in frame.columns if c not in (id_column, label_column)]
        text = frame[feats].to_numpy(dtype=object)
        empty = text == ""
        values = np.where(empty, "nan", text).astype(np.float64)
        flat = pa.array(values.ravel(), mask=empty.ravel())
        offsets = pa.array(np.arange(0, values.size + 1, len(feats), dtype=np.int32))
        ids = frame[id_column].replace("", None)
        ids = pa.array(pd.to_numeric(ids).astype("Int64")) if id_type == "bigint" \
            else pa.array(ids)
        labels = pa.array(frame[label_column].replace("", None))
        return pa.RecordBatch.from_arrays(
            [ids, labels, pa.ListArray.from_arrays(offsets, flat)], schema=arrow_schema)

    def decode(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                archive = _open_archive(content)
                for name in archive.namelist() if archive else []:
                    if not name.lower().endswith(".csv"):
                        continue
                    try:
                        frames = pd.read_csv(archive.open(name), dtype=str, keep_default_na=False,
                                             chunksize=CHUNK_ROWS)
                    except pd.errors.EmptyDataError:
                        continue
                    yield from (typed(f) for f in frames if not f.empty)

    return _archives(spark, path).mapInArrow(decode, out_schema)


SQLITE_REPORT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("problem", T.StringType())])


def read_sqlite_archives(spark: SparkSession, path: str, table: str,
                         schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` from every zipped SQLite database under ``path``, and a report.

    Each archive is opened in a task; its database members are loaded into
    an in-memory SQLite connection (no temporary files).  Archives that are
    not valid zip files, have a damaged member or hold no such table
    contribute no rows and get a line in the report.  Returns (rows typed by
    ``schema``, report).
    """
    ship_code(spark)
    cols = [f.name for f in schema.fields]
    out = T.StructType([T.StructField("_kind", T.StringType()),
                        T.StructField("_path", T.StringType()),
                        T.StructField("_problem", T.StringType())]
                       + [T.StructField(f.name, f.dataType) for f in schema.fields])
    arrow_out = pa.schema([pa.field("_kind", pa.string()), pa.field("_path", pa.string()),
                           pa.field("_problem", pa.string())]
                          + [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    select = f"SELECT {', '.join(cols)} FROM {table}"

    def report(p, problem):
        data = {"_kind": ["report"], "_path": [p], "_problem": [problem]}
        data.update({c: [None] for c in cols})
        return pa.RecordBatch.from_pydict(data, schema=arrow_out)

    def typed(p, rows):
        payload = {"_kind": ["row"] * len(rows), "_path": [p] * len(rows),
                   "_problem": [None] * len(rows)}
        payload.update({c: list(v) for c, v in zip(cols, zip(*rows))})
        return pa.RecordBatch.from_pydict(payload, schema=arrow_out)

    def decode(batches):
        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(),
                                  batch.column("content").to_pylist()):
                archive = _open_archive(content)
                if archive is None:
                    yield report(p, "not a zip archive")
                    continue
                found = False
                for name in archive.namelist():
                    data = archive.read(name)
                    if not data.startswith(b"SQLite format 3\x00"):
                        continue
                    con = sqlite3.connect(":memory:")
                    try:
                        con.deserialize(data)
                        # all or nothing: a broken page may only show up at the end, so read all once before
                        for _ in con.execute(select):
                            pass
                        found = True
                        cursor = con.execute(select)
                        yield from (typed(p, rows) for rows in iter(lambda: cursor.fetchmany(CHUNK_ROWS), []))
                    except sqlite3.Error:
                        continue
                    finally:
                        con.close()
                if not found:
                    yield report(p, f"no table {table}")

    decoded = _archives(spark, path).mapInArrow(decode, out)
    rows = decoded.where(F.col("_kind") == "row").select(*cols)
    problems = decoded.where(F.col("_kind") == "report").select(
        F.col("_path").alias("path"), F.col("_problem").alias("problem"))
    return rows, problems


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    raise TypeError(f"unsupported column type {t}")


def read_db_table(spark: SparkSession, url: str, table: str, column: str, lower, upper,
                  partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of ``column``.

    The first range also takes values below ``lower`` and nulls and the last
    values above ``upper``, so every row is read exactly once whatever the
    bounds.  ``column`` may be numeric, date or timestamp.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_db_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                   properties: dict[str, str] | None = None) -> None:
    """Write a DataFrame to a database table, replacing (overwrite) or appending."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
