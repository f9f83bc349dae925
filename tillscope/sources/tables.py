"""Typed scans of the stored tables and the holder that operators read from."""

from __future__ import annotations

import datetime as dt
import functools
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DecimalType, IntegerType, LongType, ShortType

from tillscope.sources.schemas import default_segments_rows, schemas

TABLE_NAMES = [
    "personal_information",
    "cards",
    "sku_groups",
    "skus",
    "store_prices",
    "transactions",
    "checks",
    "analysis_date",
    "segments",
]


class Tables:
    """The nine tables of the loyalty data model, as typed DataFrames.

    Each is an attribute.  A table given as a function is opened when it is first
    used, so that a report looks only at the tables it reads.
    """

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]):
        if unknown := set(frames) - set(TABLE_NAMES):
            raise TypeError(f"no such table: {', '.join(sorted(unknown))}")
        self._frames = frames

    def get(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if not isinstance(frame, DataFrame):
            frame = self._frames[name] = frame()
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.get(name)

    def replace(self, **changes: DataFrame) -> Tables:
        return Tables(**{**self._frames, **changes})

    @property
    def spark(self) -> SparkSession:
        return self.transactions.sparkSession


def table_path(root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet``, or ``<root>/<name>`` as a folder."""
    candidate = os.path.join(root, f"{name}.parquet")
    return candidate if _exists(SparkSession.active(), candidate) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored Parquet table with its declared schema.

    A missing column, or one stored with a type that the declared type can't hold
    without loss, raises TypeError before anything is read.
    """
    declared, path = schemas()[name], table_path(root, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    for column in declared:
        if column.name not in stored or not _holds(column.dataType, stored[column.name]):
            found = stored[column.name].simpleString() if column.name in stored else "no such column"
            raise TypeError(f"{name}.{column.name} must be {column.dataType.simpleString()}; stored: {found}")
    return spark.read.schema(declared).parquet(path)


def _holds(declared: DataType, stored: DataType) -> bool:
    """Whether every stored value fits the declared type unchanged."""
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        whole = declared.precision - declared.scale >= stored.precision - stored.scale
        return whole and declared.scale >= stored.scale
    return declared == stored or isinstance(declared, LongType) and isinstance(stored, (ByteType, ShortType, IntegerType))


def load_tables(spark: SparkSession, root: str, segments: DataFrame | None = None) -> Tables:
    """The nine tables stored under ``root``; each is checked against its declared schema when it is first used.

    ``segments`` defaults to the stored table when present, else to the 27
    label combinations with their standard ids.
    """
    frames = {name: functools.partial(read_table, spark, root, name) for name in TABLE_NAMES}
    stored = segments is None and _exists(spark, table_path(root, "segments"))
    if segments is not None or not stored:
        frames["segments"] = segments if segments is not None else default_segments(spark)
    return Tables(**frames)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def default_segments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(default_segments_rows(), schemas()["segments"])


def analysis_instant(t: Tables) -> dt.datetime:
    """The single analysis instant; raises unless ``analysis_date`` holds exactly one row."""
    rows = t.analysis_date.select("analysis_formation").limit(2).collect()
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"analysis_date must hold exactly one non-NULL row, found {len(rows)}")
    return rows[0][0]


def ntz(value: dt.datetime | dt.date | str):
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory); raises when neither is set, because a machine-local folder
    is not visible to every executor.
    """
    path, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if current and not (path and re.sub("^[a-z0-9]+:/*", "/", path).rstrip("/") in current):
        path = current  # set explicitly, after the session began
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")
