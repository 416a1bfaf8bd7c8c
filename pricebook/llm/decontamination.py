"""Find passages of benchmark items in documents by multi-pattern search.

The patterns are the windows of 13 consecutive words of the items (an item
with fewer words is one window). They are searched with Wu and Manber's
method over words: the last two words under the search position index a shift
table, which tells how far the position can move without missing a pattern;
where the shift is zero, the same two words choose a bucket, the window's first
two words choose the patterns in it, and a direct comparison confirms them.
Almost all positions of a clean document are skipped.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, as_bytes, text_only

WINDOW_WORDS = 13
#: Bytes of item texts that one search index holds, which takes about 160 times as much memory; more items are searched in further passes.
INDEX_BYTES = 1 << 20

# Lower-cases A-Z and turns every other ASCII character that is no letter or
# digit into a space; bytes of non-ASCII characters belong to words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class WindowIndex:
    """Shift table and buckets for patterns of one length, counted in words."""

    def __init__(self, length: int, windows: dict[tuple, list[str]]):
        self.length = length
        self.block = block = min(2, length)
        self.far = length - block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(block, length + 1):
                key = window[end - block:end]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.buckets[window[-block:]][window[:block]].append((window, items))

    def search(self, words: list[bytes]):
        """(start, item ids) of every occurrence, from left to right."""
        length, block, far, shift = self.length, self.block, self.far, self.shift
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block:end])
            step = shift.get(key, far)
            if step:
                end += step
                continue
            start = end - length
            for window, items in self.buckets[key].get(tuple(words[start:start + block]), ()):
                if window == tuple(words[start:end]):
                    yield start, items
            end += 1


def build_indexes(items: list[tuple[str | None, bytes | None]], window_words: int) -> list[WindowIndex]:
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[i:i + length])].add(item_id)
    return [WindowIndex(n, {w: sorted(i for i in ids if i is not None) for w, ids in windows.items()})
            for n, windows in sorted(by_length.items())]


_built: dict[str, list[WindowIndex]] = {}  # of this Python worker


def _indexes(key: str, items, window_words: int) -> list[WindowIndex]:
    if key not in _built:
        _built.clear()
        _built[key] = build_indexes(items.value, window_words)
    return _built[key]


FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
]


def _merge(starts: list[tuple[int, int]]) -> list[list[int]]:
    spans: list[list[int]] = []
    for start, end in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _search(docs: DataFrame, items: list, window_words: int) -> DataFrame:
    shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    def compute(batch):
        n_words, spans, ids = [], [], []
        indexes = _indexes(key, shared, window_words)
        for text in as_bytes(batch.column("text")):
            words, at, found = words_of(text), [], set()
            for index in indexes:
                for start, items_here in index.search(words):
                    at.append((start, start + index.length))
                    found.update(items_here)
            n_words.append(len(words))
            spans.append(_merge(at))
            ids.append(sorted(found))
        return [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                pa.array(ids, pa.list_(pa.string()))]

    return append_columns(docs, FOUND, compute)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       index_bytes: int = INDEX_BYTES) -> DataFrame:
    """docs with n_words, hit_spans, n_hit, item_ids and contaminated.

    hit_spans lists the [start, end) word ranges covered by item windows,
    n_hit counts their words, item_ids names the items they come from, and a
    document is contaminated when at least a twentieth of its words are hit.

    The item texts are measured first. Up to `index_bytes` they are sent to all
    tasks as one index; beyond that, items are split by hash into blocks of
    that size, each searched in a pass of its own and merged per document.

    Null and empty texts have no words and are clean. Items without words
    match nothing; an item with a null id is searched but not named. Columns
    of docs with the names above are replaced; repeated rows are all kept.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // index_bytes) or 1
    if blocks == 1:
        found = _search(docs, [(r[0], r[1].encode() if r[1] else None) for r in items.collect()], window_words)
    else:
        found = _search_in_blocks(docs, items, blocks, window_words)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def _search_in_blocks(docs: DataFrame, items: DataFrame, blocks: int, window_words: int) -> DataFrame:
    """One pass over doc_id and text per block of items; matches are merged per distinct document."""
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    hits = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        part = _search(text_only(docs), [(r[0], r[1].encode() if r[1] else None) for r in own.collect()], window_words)
        part = part.where(F.size("hit_spans") > 0).select(*key, "hit_spans", "item_ids")
        hits = part if hits is None else hits.unionByName(part)
    merged = T.ArrayType(T.ArrayType(T.LongType()))

    def merge(batch):
        return [pa.array([_merge([tuple(s) for s in spans]) for spans in batch.column("_spans").to_pylist()],
                         pa.list_(pa.list_(pa.int64())))]

    hits = hits.groupBy("_id", "_text").agg(
        F.array_distinct(F.flatten(F.collect_list("hit_spans"))).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    hits = append_columns(hits, [T.StructField("hit_spans", merged)], merge, drop=("_spans",))
    taken = {"n_words", "hit_spans", "item_ids"}
    base = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])
    counted = base.withColumn("n_words", F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long"))
    same = F.col("_docs.doc_id").eqNullSafe(F.col("_hits._id")) & (F.xxhash64("_docs.text") == F.col("_hits._text"))
    return counted.alias("_docs").join(hits.alias("_hits"), same, "left").select(
        *[F.col(f"_docs.`{c}`") for c in base.columns], F.coalesce("_docs.n_words", F.lit(0).cast("long")).alias("n_words"),
        F.coalesce("_hits.hit_spans", F.array().cast(merged)).alias("hit_spans"),
        F.coalesce("_hits.item_ids", F.array().cast("array<string>")).alias("item_ids"))


def benchmark_overlap(spark, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they belong to."""
    docs = text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
