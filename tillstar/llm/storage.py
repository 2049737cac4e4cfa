"""Help for jobs that read their texts more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import storage_root

_FILTER_WORDS = 1 << 14


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder in the shared storage and read it back.

    Unlike a checkpoint the table is compressed and read by column. It stays
    until the storage is cleaned, as the result may still be read.
    """
    path = f"{storage_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_in(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` with ``maybe``: false only if ``doc``, a hash, is not in ``listed``.

    The filter has 2**20 bits whatever the size of the list, so it can be
    broadcast; it keeps texts that need no second look out of the shuffle.
    """
    word = F.shiftrightunsigned("doc", 6).bitwiseAND(F.lit(_FILTER_WORDS - 1))
    bit = F.expr("shiftleft(1L, cast(doc & 63 as int))")
    bits = listed.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (docs.withColumn("word", word).join(F.broadcast(bits), "word", "left")
            .withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits"))


def drop_listed(docs: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose hash ``key`` is among ``listed(doc)``.

    Only rows that may be listed are shuffled."""
    rows = maybe_in(docs.select(F.struct("*").alias("row"), key.alias("doc")), listed)
    unsure = rows.where("maybe").join(listed.select("doc").distinct(), "doc", "left_anti")
    return rows.where("not maybe").select("row.*").union(unsure.select("row.*"))
