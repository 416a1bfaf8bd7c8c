"""Keep or reject documents by how far their text can be compressed.

Repetitive text compresses far below what prose does, and encoded or random
data hardly compresses at all. The ratio of compressed to plain size of the
whole text and of its fixed-size chunks must lie inside a band that depends on
the length, because short texts compress less.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, as_bytes, text_only

#: Median ratio of compressed to plain size that was measured on prose, for texts from this many bytes on.
#: Shorter ones are not judged by their ratio.
TYPICAL = ((128, 0.71), (256, 0.63), (512, 0.57), (1024, 0.51), (2048, 0.48), (4096, 0.45), (16384, 0.42))
#: The band around it, as multiples of it.
LOWEST, HIGHEST = 0.6, 1.4
CHUNK_BYTES = 4096
#: A text is rejected when more than this part of its chunks lies outside their band.
BAD_CHUNKS = 0.3
LEVEL = 3

MIN_WORDS = 50
MAX_REPEATED_PCT = 50

_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"

COLUMNS = [
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("ratio", T.DoubleType()), T.StructField("bad_chunks", T.DoubleType()),
    T.StructField("in_band", T.BooleanType()),
]


def inside(size: int, ratio: float) -> bool:
    typical = next((typical for least, typical in reversed(TYPICAL) if size >= least), None)
    return typical is None or LOWEST * typical <= ratio <= HIGHEST * typical


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, done = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, done)
            done = i + 3
    return total


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = (len(words), len(text.translate(None, _SPACE + _CONTINUATION)), len(text) - len(text.translate(None, _SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(words))
    if not text:
        return *counts, None, None, True
    ratio = len(compressor.compress(text)) / len(text)
    chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
    bad = sum(not inside(len(c), len(compressor.compress(c)) / len(c)) for c in chunks) / max(1, len(chunks))
    return *counts, ratio, bad, inside(len(text), ratio) and bad <= BAD_CHUNKS


def judge_quality(docs: DataFrame) -> DataFrame:
    """docs with word and repetition counts, compression figures, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows. kept: not base_failed, and the ratios lie inside their
    bands. Null and empty texts have no words, null ratios and are not kept.
    Columns of docs with these names are replaced.
    """
    def compute(batch):
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [measure(text or b"", compressor) for text in as_bytes(batch.column("text"))]
        types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
        return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return (append_columns(docs, COLUMNS, compute, slice_bytes=8 << 20)
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_band")))


def compression_quality(spark, sf_dir: str) -> DataFrame:
    """Per document: word and repetition counts, and whether its quality is good enough to keep."""
    docs = text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                                      "kept", "ratio", "bad_chunks")
