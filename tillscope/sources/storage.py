"""Folders of job outputs: plain tables, and versioned tables that are replaced atomically.

A versioned table is a folder of ``v=<n>`` subfolders; a version counts once
its ``_SUCCESS`` marker exists, so a job that dies mid-write leaves the
previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.tables import shared_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def output_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the cluster's shared folder."""
    return "/".join([shared_folder(spark), "tillscope", *[p.strip("/") for p in parts]])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in subfolders(spark, path):
        if name.startswith("v=") and name[2:].isdigit() and exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/v={versions[-1]}")


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the versioned table at ``path``; returns it read back."""
    spark = df.sparkSession
    existing = [int(n[2:]) for n in subfolders(spark, path) if n.startswith("v=") and n[2:].isdigit()]
    version = (max(existing) + 1) if existing else 1
    target = f"{path}/v={version}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def next_version(spark: SparkSession, path: str) -> str:
    """The folder of a new version of ``path``, which counts once :func:`commit_version` marks it."""
    taken = [int(n[2:]) for n in subfolders(spark, path) if n.startswith("v=") and n[2:].isdigit()]
    return f"{path}/v={max(taken, default=0) + 1}"


def commit_version(spark: SparkSession, folder: str) -> None:
    marker, fs = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(marker, False).close()


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write ``tables`` as subfolders of one new version of ``path``; its marker comes last. Returns the version's folder."""
    target = next_version(spark, path)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    commit_version(spark, target)
    return target
