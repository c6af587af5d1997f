"""The corpus operators applied to the stored tables, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``conversations.parquet``, and covers every row of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (
    bpe_codec,
    chat_rotation,
    collocations,
    language,
    packing,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    similar,
    suffix_dedup,
    vector_search,
)
from cadence.llm.encoding import RANK_FILE
from cadence.llm.text import use_small_batches
from cadence.llm.vocabulary import Vocabulary
from cadence.sources.tables import TableSource

SHARDS = 16


def _read(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    use_small_batches(spark)
    return TableSource(tables).read(spark, name).select(*columns)


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard once there are 17."""
    docs = _read(spark, tables, "documents", "doc_id", "text")
    placed = sharding.assign_shards(docs, [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The rule measures of every document and whether it is kept."""
    return quality_rules.judge(_read(spark, tables, "documents", "doc_id", "text"))


def dialogue_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation rendered once from each speaker's side."""
    return chat_rotation.rotate(_read(spark, tables, "conversations", "conv_id", "turn", "role", "text"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the digest of what is kept."""
    cut = repeats.remove_repeats(_read(spark, tables, "documents", "doc_id", "text"))
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return packing.pack_documents(_read(spark, tables, "documents", "doc_id", "text"), Vocabulary(RANK_FILE))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Length and digest of every document's ids, and the digest of what they decode to."""
    coded = bpe_codec.encode_documents(_read(spark, tables, "documents", "doc_id", "text"), Vocabulary(RANK_FILE))
    decoded = bpe_codec.decode_documents(coded, Vocabulary(RANK_FILE))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score under a scorer fitted on the same documents."""
    docs = _read(spark, tables, "documents", "doc_id", "text")
    quality = quality_model.score(F.col("text"), quality_model.fit(docs))
    return docs.select("doc_id", quality.alias("quality")).withColumn("kept", F.col("quality") >= 0.5)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them.

    The documents whose CRC-32 of the id leaves 2 on division by 4 are held out.
    """
    docs = _read(spark, tables, "documents", "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out), Vocabulary(language.MULTILINGUAL))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return similar.similar_groups(_read(spark, tables, "documents", "doc_id", "text"), width=4, percent=85)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, in steps of 1/64 per component."""
    vectors = _read(spark, tables, "embeddings", "vec_id", "embedding")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)).cast("double"))
    found = vector_search.top_k(vectors.withColumn("embedding", whole), F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")
    return found.select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score")
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.find_collocations(_read(spark, tables, "documents", "text", "lang"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies in a passage of 200 bytes that also occurs elsewhere, and what is left."""
    cut = suffix_dedup.remove_repeated_bytes(_read(spark, tables, "documents", "doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
