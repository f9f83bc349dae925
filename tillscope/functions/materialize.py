"""Cutting lineage of inputs shared by many branches of one report."""

from __future__ import annotations

import contextlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.tables import shared_folder

_scopes = threading.local()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from the copy.

    Reports whose inputs feed many branches would otherwise recompute (and
    re-plan) the whole input in each branch.  The copy lives in the cluster's
    shared ``spark.checkpoint.dir``, so it survives the loss of an executor,
    and later scans of it read only the columns they need.  Inside
    :func:`scratch_scope` the copy is removed when the scope ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tillscope-materialized/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def brief_shuffles(spark: SparkSession):
    """Remove the shuffle files of every action inside this block as soon as the action ends.

    Otherwise they stay until the driver happens to collect its garbage, so a job of
    many steps holds the files of all of them on disk.  Use it where each step is
    written or checkpointed, since a later step that reads them would make them again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on exit, the copies that :func:`materialize` wrote inside this block.

    Use it around a job that writes its result, once the result no longer
    reads the copies.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
