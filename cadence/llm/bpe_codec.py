"""Encoding documents to token ids and back, column by column and without a shuffle.

Ids are kept as binary, four little-endian bytes each, which takes half the room of an array
column and passes between Spark and Python without conversion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.encoding import load_ranks, prefix_encoder
from cadence.llm.vocabulary import Vocabulary


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``ids``, which replaces one of that name; a null text has no ids."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, _ = prefix_encoder(vocabulary.read())
        for texts in batches:
            yield texts.map(encoder)

    return docs.withColumn("ids", F.pandas_udf(encode, "binary")(F.coalesce(F.col(text_col), F.lit(""))))


def decode_documents(coded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """``coded`` with the column ``decoded``: the bytes that the ids stand for, empty for null ids."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks = load_ranks(vocabulary.read())
        tokens = np.full(max(ranks.values(), default=0) + 1, None, object)
        tokens[list(ranks.values())] = list(ranks)
        for ids in batches:
            yield ids.map(lambda x: b"".join(tokens[np.frombuffer(x, "<u4")]))

    return coded.withColumn("decoded", F.pandas_udf(decode, "binary")(F.coalesce(F.col(ids_col), F.lit(b""))))
