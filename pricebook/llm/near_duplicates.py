"""Groups of near-duplicate documents by order min-hash and banded alignment.

A sketch keeps, for one hash function, the few smallest five-word shingles of a
text in the order in which they stand there, with repeated shingles numbered.
Texts share a sketch only if they share these shingles and their order, so the
chance follows edit similarity. Texts with a sketch in common are aligned, and
those whose aligned shingles make up at least 0.8 of all their shingles are
linked. Linked texts form a group.

Where many texts share a sketch, each is first aligned only with the one text
that holds most of what is common there. Then every pair that is still in
different groups is aligned too, unless shingle counts rule out that it is
similar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import slices
from pricebook.llm.decontamination import words_of
from pricebook.session import scratch_path, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts at the threshold share one of 8 two-shingle sketches with a chance of 0.9997.
SKETCHES = 8
SHINGLES_PER_SKETCH = 2
#: In buckets of at most so many texts all pairs are aligned at once.
SMALL_BUCKET = 5
#: Texts are counted per shingle in so many slots; shingles that share one only make the search slower.
SLOTS = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = (np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHashes()


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


def shingles(text: str | bytes | None) -> np.ndarray:
    """Hashes of the text's five-word shingles in order; a shorter text is one shingle."""
    words = words_of(text.encode() if isinstance(text, str) else text)
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(one) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(one))):
        out = _mix(out + one[k:k + n])
    return out


def numbered(found: np.ndarray) -> np.ndarray:
    """Shingles with equal ones told apart by how often they have occurred before."""
    order = np.argsort(found, kind="stable")
    same = np.append(False, found[order][1:] == found[order][:-1])
    if not same.any():
        return found
    index = np.arange(len(found))
    times = index - np.maximum.accumulate(np.where(same, 0, index))
    out = found.copy()
    out[order] = _mix(found[order] + times.astype(np.uint64) * _ODD)
    return out


def sketches(text: str | bytes | None) -> np.ndarray:
    """One number per hash function: its smallest shingles, joined in text order."""
    found = shingles(text)
    if not len(found):
        return np.empty(0, np.int64)
    found = numbered(found)
    values = _mix(found[None, :] ^ _SEEDS)
    k = min(SHINGLES_PER_SKETCH, len(found))
    at = np.argpartition(values, k - 1, axis=1)[:, :k] if k < len(found) else np.tile(np.arange(k), (SKETCHES, 1))
    at.sort(axis=1)
    h = _SEEDS[:, 0].copy()
    for column in at.T:
        h = _mix(h + found[column])
    return h.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that an order-keeping alignment matches, as a part of all shingles of both texts.

    The alignment runs in a band around the diagonal that is wide enough for
    every pair of similarity `least`; for less similar pairs the result may be
    too low, but it stays below `least`.
    """
    total = len(a) + len(b)
    most_apart = int(total * (1 - least) / (1 + least)) + 1  # unmatched shingles that `least` allows
    if abs(len(a) - len(b)) > most_apart:
        return 0.0
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    head = int(differs[0]) if len(differs) else n
    differs = np.flatnonzero(a[len(a) - n + head:][::-1] != b[len(b) - n + head:][::-1])
    tail = int(differs[0]) if len(differs) else n - head
    matched, a, b = head + tail, a[head:len(a) - tail], b[head:len(b) - tail]
    if len(a) and len(b):
        # Bit-parallel longest common subsequence: bit i of `free` is cleared when a[i] is matched.
        places: dict[int, int] = {}
        wanted = np.isin(a, b)
        for i in np.flatnonzero(wanted).tolist():
            places[x] = places.get(x := int(a[i]), 0) | 1 << i
        free = full = (1 << len(a)) - 1
        band = (1 << 2 * most_apart + 1) - 1
        for j, x in enumerate(b.tolist()):
            if (here := places.get(x)) is not None:
                low = j - most_apart
                here &= band << low if low > 0 else band >> -low
                step = free & here
                free = (free + step | free - step) & full
        matched += len(a) - free.bit_count()
    return matched / (total - matched)


def _sketch_rows(texts: DataFrame) -> DataFrame:
    """(sketch, key) for every sketch of every text."""
    def compute(batches):
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            found = [sketches(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.empty(0, np.int64)])), batch.column("key").take(pa.array(rows))],
                                             names=["sketch", "key"])

    return texts.mapInArrow(compute, "sketch long, key string")


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of keys in buckets of at most SMALL_BUCKET texts."""
    keys = members.groupBy("sketch").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    first = keys.select("keys", F.posexplode("keys").alias("at", "a"))
    return first.select("a", F.explode(F.expr("slice(keys, at + 2, size(keys))")).alias("b"))


def _text_counts(texts: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each slot."""
    def compute(batches):
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            found = [np.unique(_slots(numbered(shingles(t)))) for t in batch.column("text").to_pylist()]
            slot, n = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array(n, pa.int64())], names=["slot", "n"])

    rows = texts.select("text").mapInArrow(compute, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    counts = np.ones(SLOTS, np.int64)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"]
    return counts


def _slots(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(SLOTS)).astype(np.int64)


def _with_centres(members: DataFrame, texts: DataFrame, counts) -> DataFrame:
    """Pairs of every member with the centre of its bucket.

    The centre is the text with the most common shingles after those that only it holds are taken off.
    """
    def compute(batches):
        often = 1 + 2 * counts.value.mean()
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            common = [counts.value[_slots(numbered(shingles(t)))] > often for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([2 * int(c.sum()) - len(c) for c in common], pa.int64())],
                                             names=["key", "common"])

    path = scratch_path(members.sparkSession, "common")
    members.join(texts.select("key", "text").mapInArrow(compute, "key string, common long"), "key").write.parquet(path)
    members = members.sparkSession.read.parquet(path)
    centres = members.groupBy("sketch").agg(F.max(F.struct("common", "key"))["key"].alias("a"))
    return members.join(centres, "sketch").select("a", F.col("key").alias("b")).where("a != b")


def _still_apart(texts: DataFrame, counts) -> DataFrame:
    """All pairs of texts (key, root, text) with different roots that can be similar.

    With the shingles of all texts in one order, two similar texts share one of
    their first ones, and enough are left from there on. Rare shingles come
    first, so texts that only have a common passage do not meet.
    """
    def compute(batches):
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            tokens, left, size = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
            for text in batch.column("text").to_pylist():
                found = numbered(shingles(text))
                first = len(found) - int(np.ceil(SIMILARITY * len(found) - 1e-6)) + 1
                tokens.append(found[np.lexsort((found, counts.value[_slots(found)]))[:first]])
                left.append(len(found) - np.arange(len(tokens[-1])))
                size.append(len(found))
            times = [len(t) for t in tokens[1:]]
            rows = pa.array(np.repeat(np.arange(len(size)), times))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(left)), pa.array(np.repeat(np.array(size, np.int64), times)),
                 batch.column("key").take(rows), batch.column("root").take(rows)], names=["shingle", "left", "size", "key", "root"])

    spark = texts.sparkSession
    path = scratch_path(spark, "first_shingles")
    texts.select("key", "root", "text").mapInArrow(compute, "shingle long, left long, size long, key string, root string").write.parquet(path)
    rows = spark.read.parquet(path)
    # One of two texts with different roots is outside the largest group that has the shingle.
    largest = (rows.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("*").alias("roots")).where("roots > 1").drop("roots"))
    one = rows.join(largest, "shingle").where("root != largest").drop("largest")
    one, other = (side.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("left", "size", "key", "root")])
                  for name, side in (("a", one), ("b", rows)))
    least = SIMILARITY / (1 + SIMILARITY)
    return (one.join(other, "shingle").where("root_a != root_b")
            .where(F.least("left_a", "left_b") >= least * (F.col("size_a") + F.col("size_b")) - 1e-6)
            .select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct())


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough, each once."""
    def compute(batches):
        last: tuple = (None, None)
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            good = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if last[0] != b:
                    last = (b, shingles(b))
                good.append(aligned_similarity(shingles(a), last[1]) >= SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    with_a = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compute, "a string, b string"), "linked")


def connected(links: DataFrame) -> DataFrame:
    """(key, root) for every linked key: the smallest key that it is connected with.

    Alternates the two star steps until nothing moves: each key's larger
    neighbours are joined to its smallest one, then its smaller ones are.
    """
    spark = links.sparkSession
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b")).where("a != b").distinct()
        path = scratch_path(spark, "links")
        small.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("key"), F.col("b").alias("root")).unionByName(roots)
        before = now


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with group_id, the smallest doc_id of its group, and is_first, true for that document.

    Equal texts always share a group, empty ones included; a null text is alone.
    Rows with the same doc_id are one document and get the same is_first. A
    document with a null doc_id is first only where no other has an id.
    Columns of docs named group_id or is_first are replaced.

    Equal texts are compared once. Texts that share a sketch are either aligned,
    already in one group, or too different by their shingle counts.
    """
    spark = docs.sparkSession
    key = F.md5(F.col("text").cast("string").cast("binary"))
    texts = docs.select(key.alias("key"), F.col("text").cast("string").alias("text")).where("text is not null")
    path = scratch_path(spark, "sketches")
    _sketch_rows(texts).write.parquet(path)
    shared = spark.read.parquet(path)
    crowded = shared.groupBy("sketch").agg(F.min("key").alias("_a"), F.max("key").alias("_b")).where("_a != _b").select("sketch")
    path = scratch_path(spark, "buckets")
    shared.join(crowded, "sketch").distinct().write.parquet(path)
    members = spark.read.parquet(path)
    path = scratch_path(spark, "texts")
    (texts.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
     .write.parquet(path))
    compared = spark.read.parquet(path)
    crowded = members.groupBy("sketch").count().where(F.col("count") > SMALL_BUCKET).select("sketch")
    large = stored(members.join(crowded, "sketch"), "large")
    pairs = _all_pairs(members.join(large.select("sketch").distinct(), "sketch", "left_anti"))
    if large.isEmpty():
        roots = connected(_linked(pairs, compared))
    else:
        in_large = compared.join(large.select("key").distinct(), "key", "left_semi")
        counts = spark.sparkContext.broadcast(_text_counts(in_large))
        roots = connected(_linked(pairs.unionByName(_with_centres(large, in_large, counts)), compared))
        rooted = stored(large.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "rooted")
        mixed = rooted.groupBy("sketch").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a != _b").select("sketch")
        apart = compared.join(rooted.join(mixed, "sketch").select("key", "root").distinct(), "key")
        more = _linked(_still_apart(apart, counts), compared)
        if not more.isEmpty():
            roots = connected(more.unionByName(roots.select(F.col("key").alias("a"), F.col("root").alias("b"))))
    taken = {"group_id", "is_first"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])
    own = docs.select("doc_id", key.alias("key")).where("key is not null").distinct()
    rooted = own.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    firsts = rooted.join(groups, "root").select("key", "group_id").distinct()
    group = F.when(F.col("_found.key").isNull(), F.col("_docs.doc_id")).otherwise(F.col("_found.group_id"))
    return docs.alias("_docs").join(firsts.alias("_found"), key == F.col("_found.key"), "left").select(
        *[F.col(f"_docs.`{c}`") for c in docs.columns], group.alias("group_id"), F.col("_docs.doc_id").eqNullSafe(group).alias("is_first"))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "group_id", "is_first")
