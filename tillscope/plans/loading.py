"""Loads of the eight loyalty tables: all of them or none, or every row that breaks no rule.

A load publishes its tables as one new version of a folder, whose marker is written
last.  Readers take the newest version with a marker, so a load that dies midway
changes nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructType, TimestampNTZType

from tillscope.functions.materialize import materialize
from tillscope.operators import validation as V
from tillscope.sources import storage
from tillscope.sources.incoming import AMOUNT, INTEGER, day_first_datetime
from tillscope.sources.schemas import KEYS, LOAD_ORDER, MONEY, OPTIONAL, schemas
from tillscope.sources.tables import Tables

log = logging.getLogger(__name__)


def _counted(frames: dict[str, DataFrame], *counts: Column) -> DataFrame:
    """One row per table: its name and ``counts``."""
    return reduce(DataFrame.unionByName, [frames[n].select(F.lit(n).alias("table_name"), *counts) for n in LOAD_ORDER])


def load_together(frames: dict[str, DataFrame], target: str, read: DataFrame | None = None) -> DataFrame:
    """Validate the eight tables together and publish all of them under ``target``, or none.

    ``read`` holds table_name, rows_read and, for inputs that may not convert,
    unreadable; by default the rows of ``frames`` are counted.  Returns it with the
    violations of each table and whether the tables were loaded.
    """
    spark = next(iter(frames.values())).sparkSession
    t = Tables(**frames, segments=spark.createDataFrame([], schemas()["segments"]))
    found = V.validation_report(t, tables=LOAD_ORDER).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    read = read if read is not None else _counted(frames, F.count(F.lit(1)).alias("rows_read"))
    counts = read.join(found, "table_name", "left").select(
        *read.columns, F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    ).checkpoint()
    faults = [F.sum(c) for c in counts.columns if c in ("unreadable", "violations")]
    loaded = counts.select(reduce(lambda a, b: a + b, faults)).first()[0] == 0
    if loaded:
        storage.publish_tables(spark, {n: frames[n] for n in LOAD_ORDER}, target)
    else:
        log.error("nothing loaded: rows of the dataset can't be read or break a rule")
    return counts.withColumn("loaded", F.lit(loaded))


def _typed(text: Column, kind) -> Column:
    """Text as a value of ``kind``; NULL when it does not convert."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, LongType):
        return F.when(text.rlike(INTEGER), text.try_cast("long"))
    if isinstance(kind, DecimalType):
        value = F.when(text.rlike(AMOUNT), text.try_cast(MONEY))
        return F.when(F.abs(value) < 100000, value)
    if isinstance(kind, TimestampNTZType):
        return day_first_datetime(text)
    raise TypeError(f"no text form for {kind.simpleString()}")


def parse_table_lines(lines: DataFrame, table: str) -> DataFrame:
    """Tab-separated ``line`` texts as typed rows of ``table``, with ``readable``.

    A line with a wrong number of fields, or a field that does not convert, is not
    readable.  An empty field is NULL, a quoted empty field is empty text.
    """
    declared = schemas()[table]
    raw = StructType()
    for f in declared:
        raw.add(f.name, StringType())
    raw.add("malformed_line", StringType())
    # A character that no text file holds marks NULL, so that quoted empty text stays text.
    options = {"sep": "\t", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed_line"}
    fields = lines.select(F.from_csv("line", F.lit(raw.simpleString()), options).alias("r")).select("r.*")
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in declared}
    converts = [F.col(c).isNull() | value.isNotNull() for c, value in typed.items()]
    readable = reduce(lambda a, b: a & b, converts, F.col("malformed_line").isNull())
    return fields.select(*[value.alias(c) for c, value in typed.items()], readable.alias("readable"))


def load_text_files(files: DataFrame, target: str) -> DataFrame:
    """Load the eight tables from lines of delimited files (source_file, line_number, line), all or none.

    Files named ``<table>.tsv``, in any folder, form one table; line 1 is a header.
    """
    name = F.element_at(F.split("source_file", "/"), -1)
    parsed = {
        n: materialize(parse_table_lines(files.where((name == f"{n}.tsv") & (F.col("line_number") > 1)), n))
        for n in LOAD_ORDER
    }
    read = _counted(parsed, F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("readable")).alias("unreadable"))
    return load_together({n: df.where("readable").drop("readable") for n, df in parsed.items()}, target, read)


def _marked(df: DataFrame, on: dict[str, str], others: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: whether its ``on`` columns name a row of ``others`` (distinct keys)."""
    keys = others.select(*[F.col(theirs).alias(f"__{ours}") for ours, theirs in on.items()], F.lit(True).alias(flag))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__{c}") for c in on])
    return df.join(keys, same, "left").drop(*[f"__{c}" for c in on]).withColumn(flag, F.coalesce(flag, F.lit(False)))


def reasons(t: Tables) -> dict[str, DataFrame]:
    """Each table with ``reason``: why a row can't be loaded, or NULL.

    Tables are judged parents first, so a row whose parent is turned away is turned
    away too.  All rows that share a repeated key are.
    """
    judged: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        df, checks = t.get(name), []
        columns = df.columns
        required = [F.col(c).isNull() for c in columns if c not in OPTIONAL.get(name, set())]
        checks.append((reduce(lambda a, b: a | b, required), "null_value"))
        if name == "personal_information":
            checks += [(~F.col(c).rlike(pattern), rule) for c, rule, pattern in V.FORMAT_RULES]
        if name in KEYS:
            repeated = df.groupBy(*KEYS[name]).count().where("count > 1")
            df = _marked(df, {k: k for k in KEYS[name]}, repeated, "__repeated")
            checks.append((F.col("__repeated"), "duplicate_key"))
        parents = [(c, p, pc) for child, c, p, pc in V.REFERENCES if child == name]
        if name == "transactions":
            parents.append(("transaction_store_id", "store_prices", "transaction_store_id"))
        for column, parent, key in parents:
            loaded = judged[parent].where("reason IS NULL").select(key).distinct()
            df = _marked(df, {column: key}, loaded, f"__in_{parent}")
            checks.append((~F.col(f"__in_{parent}"), f"{name}.{column}"))
        reason = F.coalesce(*[F.when(broken, F.lit(rule)) for broken, rule in checks])
        judged[name] = materialize(df.select(*columns, reason.alias("reason")))
    return judged


def load_valid_rows(t: Tables, target: str) -> DataFrame:
    """Publish every row that breaks no rule, and the others, with their reason, as ``quarantine/<table>``.

    Returns rows read, loaded and quarantined per table.
    """
    judged = reasons(t)
    tables = {n: df.where("reason IS NULL").drop("reason") for n, df in judged.items()}
    tables |= {f"quarantine/{n}": df.where("reason IS NOT NULL") for n, df in judged.items()}
    storage.publish_tables(t.spark, tables, target)
    return _counted(
        judged,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count("reason").alias("rows_quarantined"),
    ).checkpoint()
