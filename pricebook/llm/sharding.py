"""Deal documents to shards so that bytes, tokens and rows are balanced together.

Equal texts form a group and stay together where they can. Packing single
groups in order of size would need all of them in one place, so groups are
first gathered by hash into a fixed number of bundles, and groups too large
for that are cut into pieces. The bundles' and pieces' total vectors (bytes,
tokens, rows), a few thousand at any table size, are then packed: from the
largest to the smallest, each goes to the shard whose residual capacity has the
largest dot product with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.session import checkpoint_root

BUNDLES = 4096
#: A group is cut when it holds more than this part of a shard's capacity.
PIECE = 1 / 64


def pack_vectors(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector: vector bin packing by largest dot product.

    Sizes are measured as parts of a shard's capacity. A shard that the vector
    would overfill is passed over while another has room.
    """
    total = vectors.sum(axis=0)
    parts = vectors / np.where(total > 0, total, 1) * shards
    room = np.ones((shards, vectors.shape[1]))
    chosen = np.zeros(len(vectors), dtype=np.int64)
    for i in np.lexsort((np.arange(len(parts)), -parts.max(axis=1))):
        fits = (room - parts[i]).min(axis=1) >= 0
        score = room @ parts[i]
        if fits.any():
            score = np.where(fits, score, -np.inf)
        else:  # the first dimension decides where nothing fits
            score = room[:, 0] - 1e-9 * np.arange(shards)
        chosen[i] = int(np.argmax(score))
        room[chosen[i]] -= parts[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int = 16, bundles: int = BUNDLES) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of docs.

    size is the text's UTF-8 length plus 1; slot numbers a shard's rows from 0
    without gaps. A null text has size 1 and the checksum of an empty text, and
    null texts form one group. Repeated rows each get a slot. Only doc_id and
    text are read, so further columns cannot clash.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"), F.xxhash64(text).alias("group"),
    ).checkpoint()
    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    if not totals[2]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    limit = [max(1.0, (x or 0) / shards * PIECE) for x in totals]
    sums = [F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count("*").alias("r")]
    # At most 3 * shards / PIECE groups can be over a limit.
    large = (rows.groupBy("group").agg(*sums)
             .where((F.col("b") > limit[0]) | (F.col("t") > limit[1]) | (F.col("r") > limit[2]))
             .where(F.col("r") > 1)
             .select("group", F.ceil(F.greatest(F.col("b") / limit[0], F.col("t") / limit[1], F.col("r") / limit[2]))
                     .cast("long").alias("pieces")))
    unit = F.when(F.col("pieces").isNull(), F.pmod(F.col("group"), F.lit(bundles))).otherwise(
        bundles + F.pmod(F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))), F.lit(1 << 40)))
    units = rows.join(F.broadcast(large), "group", "left").withColumn("unit", unit).drop("pieces", "group")
    sizes = units.groupBy("unit").agg(*sums).orderBy("unit").collect()
    shard = pack_vectors(np.array([[r["b"], r["t"], r["r"]] for r in sizes], dtype=float), shards)
    start, first = np.zeros(shards, dtype=np.int64), []
    for r, s in zip(sizes, shard, strict=True):
        first.append((r["unit"], int(s), int(start[s])))
        start[s] += r["r"]
    places = F.broadcast(spark.createDataFrame(first, "unit long, shard int, first_slot long"))
    order = Window.partitionBy("unit").orderBy("doc_id", "text_crc32", "size")
    return (units.withColumn("place", F.row_number().over(order) - 1).join(places, "unit")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def balanced_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
