"""The corpus operators as functions of (spark, path to the tables).

Each runs its operator with production settings over its whole table and
returns one row per input row, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    ppm,
    repeats,
    url_filter,
    vector_dedup,
    whitening,
)
from ordermart.sources.storage import work_path


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def mix_sources(spark: SparkSession, path: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    mixed = mixing.mix(_table(spark, path, "documents"))
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def exact_copies(spark: SparkSession, path: str) -> DataFrame:
    """Each document's group of exact copies, found by loading all documents into a new digest index."""
    found = exact_dedup.deduplicate(
        _table(spark, path, "documents"), f"{work_path(spark, 'digest_index')}"
    )
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def encode_and_decode(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes decoded from them."""
    coded = bpe.round_trip(_table(spark, path, "documents"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document; one third, by a checksum of its id, is held out of training."""
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicting(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 4-word shingles."""
    return near_dedup.near_duplicates(_table(spark, path, "documents"), words=4, percent=80)


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """PPM and unigram scores of all documents; one fifth, by a checksum of the id, is held out of training."""
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ppm.score_documents(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    cut = repeats.remove_repeats(_table(spark, path, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the trees that learnt from the rules."""
    return url_filter.judge(_table(spark, path, "pages"))


def near_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(_table(spark, path, "embeddings"))


def whitened_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The four leading whitened components of every usable embedding."""
    found = whitening.whiten(_table(spark, path, "embeddings"), components=4)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document holds."""
    found = line_dedup.drop_repeated_lines(_table(spark, path, "documents"), least=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
