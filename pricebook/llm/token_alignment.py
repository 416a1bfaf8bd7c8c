"""Align the tokens that two tokenizers give for the same texts.

The corpus is shuffled by full text, so that every distinct text is tokenised
and aligned once, however many documents hold it. Counts of linked token pairs
weigh a text by its number of documents. The measures of each text are joined
back to the documents.

Tokens are cut into groups where a token of either tokenizer ends at the same
byte. Two tokens are linked when they end together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricebook.llm.arrow import slices, text_only
from pricebook.session import stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: The pairs with the highest counts, so many at most, are sent to all tasks; the others are joined.
FREQUENT_PAIRS = 1_000_000
#: Texts with at least this part of all documents are joined by broadcast; there are no more than its inverse.
HOT_SHARE = 1e-4
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of the byte-level vocabulary's split pattern: the code points with the White_Space property.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A space behind a character that is no white space starts a token in both tokenizations.
_CHUNKS = re.compile(f" (?:[^ ]+|(?<=[{_BLANK}]) +)*")


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner(dict):
    """Chunk of text to its aligned tokens: (tokens of a, tokens of b, groups, their ids as text, link codes), or None where bytes differ."""

    MOST = 150_000

    def __init__(self, byte_vocabulary: bytes, piece_vocabulary: bytes):
        super().__init__()
        model, value = json.loads(byte_vocabulary), _byte_values()
        special = {t["id"] for t in model["added_tokens"]}
        # Ids of a byte-level vocabulary follow the order of its merges, so they serve as ranks.
        ranks = {bytes(value[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        self.blank = self.b.piece_to_id("▁")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = {i: t for t, i in ranks.items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        size = max(self.bytes_a) + 1
        self.length_a, self.length_b = np.array([len(self.bytes_a.get(i, b"")) for i in range(size)]), np.array([len(t) for t in self.bytes_b])
        # Ids of a inside a group and at its end, then those of b.
        self.written = [f"{i}{mark}" for n, mark in ((size, ","), (size, "|"), (len(pieces), ","), (len(pieces), ";")) for i in range(n)]

    def learn(self, chunks: set[str]) -> None:
        """Add the chunks that are not known yet."""
        new = chunks.difference(self)
        if len(self) + len(new) > self.MOST:
            self.clear()
            new = chunks
        new = list(new)
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            a = [self.a.encode_ordinary(c) for c in part]
            b = self.b.encode([c[1:] for c in part], num_threads=1)  # the model puts a space before each text
            b = [ids if c != " " else [self.blank] for c, ids in zip(part, b)]
            whole = "".join(part).encode()
            if any(b"".join(map(of.__getitem__, chain.from_iterable(ids))) != whole for of, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                same = [b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == c.encode()
                        for c, x, y in zip(part, a, b)]
                self.update((c, None) for c, own in zip(part, same) if not own)
                part, a, b = (list(compress(x, same)) for x in (part, a, b))
            if part:
                self.update(zip(part, self.align(a, b)))

    def align(self, a: list[list[int]], b: list[list[int]]):
        """Aligns many chunks at once, as one text: a chunk's end is always the end of a group."""
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a, b = np.fromiter(chain.from_iterable(a), np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        links = (a[last_a] << 16 | b[last_b]).astype("<u4").tobytes()
        # In the written order, a group's tokens of b follow those of a.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, stop_b)[np.cumsum(last_a) - last_a]] = a + last_a * len(self.length_a)
        order[np.arange(len(b)) + stop_a[np.cumsum(last_b) - last_b]] = 2 * len(self.length_a) + b + last_b * len(self.length_b)
        written = list(map(self.written.__getitem__, order.tolist()))
        token, group = np.append(0, np.cumsum(n_a + n_b)), np.append(0, np.cumsum(last_a)[np.cumsum(n_a) - 1])
        return [(x, y, end - start, "".join(written[i:k]), links[4 * start:4 * end]) for x, y, start, end, i, k in zip(
            n_a.tolist(), n_b.tolist(), group.tolist(), group[1:].tolist(), token.tolist(), token[1:].tolist())]


_aligners: dict[str, Aligner] = {}  # of this Python worker


def align_texts(texts: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """Per row of texts (text, n_docs): key, the text's digest, its token counts, groups_sha256 and links.

    links holds a number of four bytes per link, the id of a in the upper and
    that of b in the lower half. A text whose tokens do not give its bytes again
    has none.
    """
    folder = os.environ["TOKENIZER_DIR"] if not (byte_vocabulary and piece_vocabulary) else ""
    files = [byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY)]
    shared, name = texts.sparkSession.sparkContext.broadcast([open(f, "rb").read() for f in files]), uuid.uuid4().hex

    def compute(batches):
        if name not in _aligners:
            _aligners.clear()
            _aligners[name] = Aligner(*shared.value)
        aligner = _aligners[name]
        for batch in (part for whole in batches for part in slices(whole, 2 << 20)):
            chunks = [_CHUNKS.findall(" " + t) if t else [] for t in batch.column("text").to_pylist()]
            aligner.learn(set().union(*chunks))
            rows = []
            for own in chunks:
                found = [aligner[c] for c in own]
                if not found or None in found:
                    rows.append((0, 0, 0, "", b""))
                    continue
                a, b, groups, ids, links = zip(*found)
                digest = hashlib.sha256("".join(ids)[:-1].encode()).hexdigest()
                rows.append((sum(a), sum(b), sum(groups), digest, b"".join(links)))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_docs"), *map(pa.array, columns, types)],
                                             names=["key", "n_docs", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return texts.select(F.md5(F.col("text").cast("binary")).alias("key"), "n_docs", "text").mapInArrow(
        compute, "key string, n_docs long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, count and is_best: in how many links of the corpus a pair is, and whether no pair with its b is in more."""
    def compute(batches):
        for batch in (part for whole in batches for part in slices(whole, 8 << 20)):
            links = [np.frombuffer(x, "<u4") for x in batch.column("links").to_pylist()]
            pair, at = np.unique(np.concatenate([*links, np.empty(0, "<u4")]), return_inverse=True)
            times = np.repeat(batch.column("n_docs").to_numpy(zero_copy_only=False), [len(x) for x in links])
            count = np.zeros(len(pair), np.int64)
            np.add.at(count, at, times)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(count)], names=["pair", "count"])

    counts = aligned.select("n_docs", "links").mapInArrow(compute, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = stored(counts, "pairs")
    best = counts.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("count").alias("most"))
    return stored(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFF)).join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best")), "counts")


def _measure_links(aligned: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    """aligned with n_links, n_best and count_sum in place of links."""
    spark = aligned.sparkSession
    top = counts.orderBy(F.desc("count"), "pair").limit(frequent).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "count", "is_best")])

    def compute(batches):
        pairs, count, best = shared.value
        for batch in (part for whole in batches for part in slices(whole, 8 << 20)):
            links = [np.frombuffer(x, "<u4") for x in batch.column("links").to_pylist()]
            size = np.array([len(x) for x in links], np.int64)
            row, all_links = np.repeat(np.arange(len(links)), size), np.concatenate([*links, np.empty(0, "<u4")]).astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, all_links), len(pairs) - 1)
            known = pairs[at] == all_links if len(pairs) else np.zeros(0, bool)
            sums = np.zeros((2, len(links)), np.int64)
            np.add.at(sums[0], row[known], best[at[known]])
            np.add.at(sums[1], row[known], count[at[known]])
            rest, start = all_links[~known], np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(links))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(size), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(rest, pa.int64()))], names=[*kept, "n_links", "n_best", "count_sum", "rest"])

    kept = [c for c in aligned.columns if c != "links"]
    types = dict(aligned.dtypes)
    found = aligned.mapInArrow(compute, ", ".join(f"{c} {types[c]}" for c in kept) + ", n_links long, n_best long, count_sum long, rest array<long>")
    if counts.count() <= frequent:
        return found.drop("rest")
    found = stored(found, "measures")
    rare = (found.select("key", F.explode("rest").alias("pair")).groupBy("key", "pair").agg(F.count("*").alias("times")).join(counts, "pair")
            .groupBy("key").agg(F.sum(F.col("times") * F.col("is_best").cast("long")).alias("_best"), F.sum(F.col("times") * F.col("count")).alias("_count")))
    zero = F.lit(0)
    return found.drop("rest").join(rare, "key", "left").withColumns(
        {"n_best": F.col("n_best") + F.coalesce("_best", zero), "count_sum": F.col("count_sum") + F.coalesce("_count", zero)}).drop("_best", "_count")


def align_documents(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
                    frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """doc_id with the measures of its text's alignment, for every row of docs.

    n_a and n_b are token counts, n_groups and n_links those of groups and
    links. n_best counts the links whose pair is the most frequent one of its b
    token in the corpus, ties included, and count_sum adds up the pairs' counts.
    groups_sha256 is a digest of the groups' ids. Null and empty texts, and those
    that the tokens do not give back byte by byte, have zeros and an empty digest.
    Repeated rows are all returned. Only doc_id and text are read.
    """
    docs = text_only(docs)
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("n_docs"))
    aligned = stored(align_texts(texts, byte_vocabulary, piece_vocabulary), "aligned")
    measured = stored(_measure_links(aligned, count_pairs(aligned), frequent), "measured")
    total = measured.agg(F.sum("n_docs")).first()[0] or 0
    hot = F.col("n_docs") >= max(2, HOT_SHARE * total)
    columns = [*MEASURES, "groups_sha256"]
    keyed = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"))
    # Documents with a very common text find its measures by broadcast, so they need not meet in one task.
    common = measured.where(hot).select("key", F.struct(*columns).alias("_common"))
    rare = measured.where(~hot).select("key", F.struct(*columns).alias("_rare"))
    joined = keyed.join(F.broadcast(common), "key", "left")
    joined = joined.withColumn("key", F.when(F.col("_common").isNull(), F.col("key"))).join(rare, "key", "left")
    found = joined.select("doc_id", F.coalesce("_common", "_rare").alias("m"))
    zero = F.lit(0).cast("long")
    return found.select("doc_id", *[F.coalesce(F.col(f"m.{c}"), zero).alias(c) for c in MEASURES], F.coalesce("m.groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the measures of how a byte-level and a piece vocabulary cut its text."""
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
