"""Remove passages that repeat across documents, keeping their first occurrence.

Texts are cut into sentences, and every run of three consecutive sentences is
hashed; where they are short, the run goes on until it has enough characters.
Runs are joined over the whole corpus; a sentence covered by any run
that also stands earlier, in document order and then in text order, is removed.
A removed sentence always survives somewhere: its earliest copy is covered by
no earlier run.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, slices, text_only
from pricebook.session import scratch_path, stored

RUN = 3
#: Shorter texts are too common to count as a repeated passage.
MIN_CHARS = 60
#: Longer sentences are cut at commas too, and after words chosen by their hash where they have none.
LONG_SENTENCE = 100
MOST_WORDS = 32

_SENTENCES = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|\Z)|[.!?]+|\n|\Z)\s*")
_CLAUSES = re.compile(r"[^,;:]*(?:[,;:]+|\Z)\s*")
_WORDS = re.compile(r"\S+\s*")


def sentences(text: str) -> list[str]:
    """The text in order, cut into sentences with the white space that follows them."""
    out: list[str] = []
    for sentence in _SENTENCES.findall(text):
        if len(sentence) <= LONG_SENTENCE:
            if sentence:
                out.append(sentence)
            continue
        for clause in _CLAUSES.findall(sentence):
            if len(clause) <= LONG_SENTENCE:
                if clause:
                    out.append(clause)
                continue
            start, count = 0, 0
            for word in _WORDS.finditer(clause):
                count += 1
                if count == MOST_WORDS or xxhash.xxh3_64_intdigest(word[0].strip().lower()) % 8 == 0:
                    out.append(clause[start:word.end()])
                    start, count = word.end(), 0
            if start < len(clause):
                out.append(clause[start:])
    return out


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, dtype=np.uint64)))


def run_hashes(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest run from each sentence that has RUN sentences and MIN_CHARS characters."""
    n = len(parts)
    plain = [p.strip().lower() for p in parts]
    one = np.array([xxhash.xxh3_64_intdigest(p) for p in plain], dtype=np.uint64)
    chars = np.cumsum([0] + [len(p) for p in plain])
    start = np.arange(n)
    end = np.maximum(start + RUN, np.searchsorted(chars, chars[:-1] + MIN_CHARS))
    start, end = start[end <= n], end[end <= n]
    # Sums of hashes times powers of an odd number, brought to the same power for every start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(one * _powers(_BASE, n)[:n])])
    h = (sums[end] - sums[start]) * _powers(_BASE_INVERSE, n)[start]
    return start, end, (h ^ (h >> np.uint64(31))).view(np.int64)


def _runs(docs: DataFrame) -> DataFrame:
    """doc_id, position and hash of every run."""
    schema = T.StructType([T.StructField("run", T.LongType()), docs.schema["doc_id"], T.StructField("at", T.IntegerType())])

    def compute(batches):
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            starts, hashes, rows = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                at, _, h = run_hashes(sentences(text)) if text else ((), (), ())
                if len(at):
                    starts.append(at)
                    hashes.append(h)
                    rows.append(np.full(len(at), i))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes)), batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(starts).astype(np.int32))], names=["run", "doc_id", "at"])

    return docs.mapInArrow(compute, schema)


def _strip(text: str | None, later: list[dict] | None) -> tuple[str | None, int]:
    """The text without the sentences of its later runs, and how many those are."""
    if not text or not later:
        return text, 0
    parts = sentences(text)
    own = {(a, h): e for a, e, h in zip(*(x.tolist() for x in run_hashes(parts)))}
    gone = {k for r in later for k in range(r["at"], own.get((r["at"], r["run"]), 0))}
    return "".join(p for i, p in enumerate(parts) if i not in gone).strip() if gone else text, len(gone)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs with repeated sentences cut from text, and n_removed, their number.

    Documents without repeats keep their text unchanged; one that consists of
    repeats only keeps an empty text. Null and empty texts stay as they are.
    The order of documents is that of doc_id, nulls first. Rows with the same
    doc_id and text count as one document and are treated alike. Documents
    without an id count as one too, so a passage that stands at the same place
    in several of them stays in all. A column named n_removed is replaced.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "runs")
    _runs(text_only(docs)).write.parquet(path)
    runs = spark.read.parquet(path)
    place = F.struct("doc_id", "at")
    first = (runs.groupBy("run").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
             .where(~F.col("_first").eqNullSafe(F.col("_last"))).select("run", "_first"))
    # Stored, so that adaptive execution can split the runs of a very common passage over tasks.
    later = (runs.join(stored(first, "repeated"), "run").where(~place.eqNullSafe(F.col("_first")))
             .groupBy("doc_id").agg(F.collect_set(F.struct("at", "run")).alias("later")))
    own = f"later-{uuid.uuid4().hex}"
    joined = docs.alias("_docs").join(later.alias("_later"), F.col("_docs.doc_id").eqNullSafe(F.col("_later.doc_id")), "left").select(
        *[F.col(f"_docs.`{c}`") for c in docs.columns], F.col("_later.later").alias(own))

    def compute(batch):
        done = [_strip(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column(own).to_pylist())]
        return [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]

    fields = [T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]
    return append_columns(joined, fields, compute, drop=(own,), slice_bytes=4 << 20)


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return remove_repeats(text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))).select("doc_id", "text", "n_removed")
