"""Delimited text import and export of the stored tables.

Files carry one header row, use CSV quoting (fields holding the delimiter,
quotes or line breaks are quoted, quotes doubled) and bind columns by position
to the declared schema.  Datetimes of transactions and the analysis date are
read day first in tab-separated loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillscope.sources.schemas import LOAD_ORDER, schemas

DAY_FIRST = "d.M.yyyy H:mm:ss"
# Exports write NULL as this marker, so that an empty text value survives the round trip.
NULL_MARKER = "\\N"
EXPORT_TIMESTAMPS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DAY_FIRST_TABLES = {"transactions", "analysis_date"}


def _reader(spark: SparkSession, table: str, delimiter: str):
    """A reader of text files of ``table``.

    Only text fields can hold line breaks.  Files of the other tables, receipts and
    their lines among them, are cut at any line, so that many tasks read one file.
    """
    broken_lines = any(isinstance(field.dataType, StringType) for field in schemas()[table])
    return (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", broken_lines)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        # A character that no text file holds marks NULL, so that quoted empty text stays text.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )


def read_delimited(
    spark: SparkSession,
    table: str,
    path: str,
    delimiter: str = ",",
    datetime_format: str | None = None,
) -> DataFrame:
    """Read a delimited file (or folder) of ``table`` with its declared schema.

    Columns bind by position and the header row is skipped.  A field that
    does not convert fails the read as a whole.  ``datetime_format`` sets the
    pattern of TIMESTAMP_NTZ fields.
    """
    reader = _reader(spark, table, delimiter).schema(schemas()[table])
    if datetime_format:
        reader = reader.option("timestampNTZFormat", datetime_format)
    return reader.csv(path)


def import_csv(spark: SparkSession, table: str, path: str, delimiter: str = ",") -> DataFrame:
    """Rows of a delimited file of ``table``, typed by position (ISO datetimes)."""
    return read_delimited(spark, table, path, delimiter)


def import_tsv(spark: SparkSession, table: str, path: str, delimiter: str = "\t",
               datetime_format: str = DAY_FIRST) -> DataFrame:
    """Rows of a tab-separated file; transactions and the analysis date read day-first datetimes."""
    fmt = datetime_format if table in DAY_FIRST_TABLES else None
    return read_delimited(spark, table, path, delimiter, fmt)


def append_rows(rows: DataFrame, target: str) -> DataFrame:
    """Append typed rows to the stored Parquet table at ``target``; returns the appended rows.

    The rows are written once, to a new file set, so a failing conversion
    leaves the stored table unchanged.
    """
    rows.write.mode("append").parquet(target)
    return rows


def write_delimited(df: DataFrame, folder: str, delimiter: str = "\t") -> None:
    """Write ``df`` as delimited files with a header row, values unchanged; NULL is ``\\N``."""
    (
        df.write.mode("overwrite")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", '""')
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", EXPORT_TIMESTAMPS)
        .csv(folder)
    )


def export_table(df: DataFrame, table: str, folder: str, delimiter: str = "\t") -> DataFrame:
    """Export one table and return the folder read back with the declared schema."""
    write_delimited(df, folder, delimiter)
    return read_exported(df.sparkSession, table, folder, delimiter)


def read_exported(spark: SparkSession, table: str, folder: str, delimiter: str = "\t") -> DataFrame:
    """Read back a folder written by :func:`export_table`."""
    reader = (
        _reader(spark, table, delimiter)
        .schema(schemas()[table])
        .option("timestampNTZFormat", EXPORT_TIMESTAMPS)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
    )
    return reader.csv(folder)


def export_dataset(tables: dict[str, DataFrame], location: str, delimiter: str = "\t") -> DataFrame:
    """Export the eight loyalty tables (all but segments), one folder each under ``location``.

    Returns (table_name, rows_written) counted from the folders read back.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in LOAD_ORDER:
        folder = f"{location.rstrip('/')}/{name}"
        write_delimited(tables[name], folder, delimiter)
        back = read_exported(spark, name, folder, delimiter)
        counts.append(back.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
