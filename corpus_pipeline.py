"""From raw documents to training files, stage by stage.

Each stage takes ``(spark, docs, path)`` and returns a DataFrame; :func:`run`
writes it as Parquet and hands the table to the next one.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.jobs import token_digest
from tillscope.llm.language import UNDETERMINED, fit, identify
from tillscope.llm.mixing import mix_sources
from tillscope.llm.overlap import find_overlaps
from tillscope.llm.simhash import near_duplicates
from tillscope.sources.tables import shared_folder

#: Texts whose likeliest language has a lower probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in a language that the model knows; texts that are null, have no letter or fit no language go."""
    found = identify(docs, fit(docs), keep=docs.columns)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id come last, and a hash of the text decides between
    equal ids; of repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(key.alias("document_key"), F.struct("*").alias("row"))
    kept = near_duplicates(keyed, "document_key", "row.text").select(F.col("component_id").alias("document_key")).distinct()
    return keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without a passage of a benchmark item.

    Null and empty texts have no passage and stay; repeated rows are judged alike.
    """
    benchmark = spark.read.parquet(f"{path}/benchmark.parquet")
    return find_overlaps(docs, benchmark, keep=docs.columns).where("size(spans) = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    Documents without a source are a source of their own.  Null and empty texts have
    size 0 and go along with the rest of their source; repeated rows count one by one.
    """
    mixed = mix_sources(docs.select(F.struct("*").alias("row")), "row.doc_id", "row.text", "row.source")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select("row.*")


def write_ids(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token-id files of all documents, read back: each document's place and checksum.

    A null or empty text has the closing id only; every row, repeated or not, is a document.
    """
    return token_digest(docs)


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", write_ids),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents in ``path``; each stage's table stays in the shared folder for inspection."""
    folder = f"{shared_folder(spark)}/tillscope/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
