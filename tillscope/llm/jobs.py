"""Corpus jobs: each applies one operator to its whole table, with production parameters.

Every job takes ``(spark, path)``, the folder with the corpus tables, and returns
one row per document (or embedding).  Jobs cut lineage with ``checkpoint()``, so
the session needs a checkpoint folder that all executors reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.materialize import materialize
from tillscope.llm.alignment import add_rare_links, align, count_links
from tillscope.llm.embeddings import close_vectors
from tillscope.llm.language import fit, identify
from tillscope.llm.licenses import PHRASE, scan
from tillscope.llm.lm import score_documents
from tillscope.llm.main_text import extract_main_text
from tillscope.llm.mixing import mix_sources
from tillscope.llm.overlap import find_overlaps
from tillscope.llm.passages import shared_passages
from tillscope.llm.simhash import near_duplicates
from tillscope.llm.token_counts import count_tokens
from tillscope.llm.token_ids import read_tokens, write_tokens
from tillscope.sources.tables import shared_folder

#: Closes each document in a token file.
END_ID = 2
#: Documents with more tokens don't fit one training sequence.
TOKEN_LIMIT = 2048


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_language(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents (fold 2 of 4) is held out from learning.

    Documents without an id count as learned from, not held out.
    """
    docs = _table(spark, path, "documents")
    held = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    found = identify(docs, fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, path, "documents"))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document lie in a passage of a benchmark item, and which items those are."""
    found = find_overlaps(_table(spark, path, "documents"), _table(spark, path, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Words that a mix of the sources at their target weights takes from every document."""
    mixed = mix_sources(_table(spark, path, "documents"))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def token_digest(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to new files in the shared folder and read back a digest of every document."""
    folder = f"{shared_folder(docs.sparkSession)}/tillscope/token-ids/{uuid.uuid4().hex}"
    files = write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_ID)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = read_tokens(files, kind)
    count = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", count.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the ids of all documents to files, read them back, and return each document's place and checksum."""
    return token_digest(_table(spark, path, "documents"))


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = count_tokens(_table(spark, path, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """License phrases and detected licenses of every document, with the strongest evidence as score."""
    found = scan(_table(spark, path, "documents"))
    words = F.transform("places", lambda place: place["word"])
    phrases = F.array_distinct(F.transform("places", lambda place: place["label"]))
    detected = F.transform("detections", lambda hit: hit["label"])
    weakest = F.when(F.size("places") > 0, F.lit(PHRASE)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.concat_ws(",", F.array_sort(phrases)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(phrases, detected))).alias("labels"),
        F.greatest(weakest, F.array_max(F.transform("detections", lambda hit: hit["score"]))).alias("score"),
    )


def document_shared_passages(spark: SparkSession, path: str) -> DataFrame:
    """Passages that every document shares with others, and which of them to remove."""
    return shared_passages(_table(spark, path, "documents"))


def document_language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log probability of every document by the language model and by word counts; a seventh (fold 2 of 7) is held out."""
    return score_documents(_table(spark, path, "documents"), _fold("doc_id", 7) == 2)


def embedding_links(spark: SparkSession, path: str) -> DataFrame:
    """Near duplicates of every embedding, whatever its label."""
    return close_vectors(_table(spark, path, "embeddings"))


def tokenizer_alignment(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its links are in the corpus."""
    docs, files = _table(spark, path, "documents"), [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    links = materialize(count_links(docs, *files))
    found = align(docs, links, *files).withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return add_rare_links(materialize(found.withColumn("groups_sha256", digest).drop("groups")), links)


def page_main_text(spark: SparkSession, path: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(_table(spark, path, "pages")).withColumn("n_chars", F.length("text").cast("long"))
