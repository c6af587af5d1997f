"""Stable assignment of records to weighted shards by rendezvous hashing.

Every (key, shard) pair has its own pseudo-random score and a record goes to the shard with
the highest one.  A record's shard therefore depends on its key and the shard list alone: when
a shard is added, the only records that move are those that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered block by block; a shard of n records has about n / BLOCKS in each.
BLOCKS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based position in ``weights``) of a key; expected shares follow the weights.

    Null is a key like any other, so all rows without a key share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be a non-empty sequence of positive numbers")
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
        scores.append(F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"), F.lit(-shard).alias("s")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["s"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], grown: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard, slot and checksum of every row.

    Returns the id, ``size`` (UTF-8 bytes of the text plus one; a null text is empty),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard under the longer list
    ``grown``.  Slots number a shard's rows from 0 without gaps, the same way on every run.
    Repeated rows each get their own slot.  Other columns are ignored.

    Only these narrow rows are shuffled.  Equal rows are counted before the shuffle, and slots
    come from running totals within hash blocks plus the blocks' offsets, so neither a shard
    nor a repeated row has to fit in one task.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    row = [id_col, "size", "text_crc32", "shard", "grown_shard"]
    counted = (
        docs.select(
            key,
            (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(key, weights).alias("shard"),
            shard_of(key, grown).alias("grown_shard"),
        )
        .groupBy(*row)
        .agg(F.count("*").alias("copies"))
        .withColumn("block", F.pmod(F.xxhash64(*row), F.lit(BLOCKS)))
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy("shard", "block")
        .agg(F.sum("copies").alias("rows"))
        .select(
            "shard",
            "block",
            F.coalesce(F.sum("rows").over(earlier.partitionBy("shard").orderBy("block")), F.lit(0)).alias("offset"),
        )
    )
    before = F.coalesce(F.sum("copies").over(earlier.partitionBy("shard", "block").orderBy(*row)), F.lit(0))
    return (
        counted.withColumn("before", before)
        .join(offsets, ["shard", "block"])
        .select(*row, (F.col("offset") + F.col("before")).alias("first"), "copies")
        .select(*row, "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
        .select(*row, (F.col("first") + F.col("copy")).alias("slot"))
    )


def write_shards(
    docs: DataFrame, location: str, weights: Sequence[float], files: int = 8, id_col: str = "doc_id"
) -> None:
    """Write whole rows as Parquet folders ``shard=N``, each of up to ``files`` files.

    An existing column named ``shard`` is replaced.  Fails if ``location`` exists.
    """
    sharded = docs.withColumn("shard", shard_of(F.col(id_col), weights))
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(files))
    sharded.repartition(len(weights) * files, "shard", salt).write.partitionBy("shard").parquet(location)
