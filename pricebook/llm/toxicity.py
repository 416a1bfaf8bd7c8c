"""Score documents for toxicity and find the sentences that make them toxic.

Labels exist for documents only, so each document is treated as a bag of
sentences: it is toxic if any sentence is. Sentence probabilities come from a
logistic model over beginnings, ends and whole forms of words, and are joined
by noisy-or; the weights are fitted to the document labels through that join.
"""

from __future__ import annotations

import uuid
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, as_bytes, text_only

#: Training reads at most this many labelled documents of each class, none longer than SAMPLE_CHARS.
SAMPLE_PER_CLASS = 2500
SAMPLE_CHARS = 20_000
AFFIX_BYTES = range(3, 8)
#: Least log-likelihood ratio between the classes for a word part to enter the model, and how many may enter.
MIN_EVIDENCE = 25.0
MAX_PARTS = 4000
THRESHOLD = 0.7

# Lower-cases A-Z and turns other ASCII characters that are no letters or digits into spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True


def word_parts(word: bytes) -> set[bytes]:
    """The whole word, its beginnings and its ends, with spaces marking where the word ends."""
    return {b" " + word + b" "} | {b" " + word[:k] for k in AFFIX_BYTES if k < len(word)} | {
        word[-k:] + b" " for k in AFFIX_BYTES if k < len(word)}


def choose_parts(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Word parts found in clearly more toxic than clean documents, best first."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, y in zip(texts, toxic, strict=True):
        seen[int(y)].update(set().union(*map(word_parts, set(text.translate(_FOLD).split()))))
    n1 = toxic.sum()
    n0 = len(toxic) - n1
    found = []
    for part, a in seen[1].items():
        b = seen[0].get(part, 0)
        if a >= 3 and a * n0 > 2 * b * n1:
            both = (a + b) / (n0 + n1)
            evidence = 2 * (a * np.log(a / (n1 * both)) + (b * np.log(b / (n0 * both)) if b else 0))
            if evidence >= MIN_EVIDENCE:
                found.append((-evidence, part))
    return [part for _, part in sorted(found)[:MAX_PARTS]]


def matcher(parts: list[bytes]):
    found = ahocorasick.Automaton()
    for i, part in enumerate(parts):
        found.add_word(part.decode("latin-1"), i)
    if parts:
        found.make_automaton()
    return found


def sentence_parts(text: bytes, automaton) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of sentences, their end offsets, and the (sentence, part) pairs found, each once."""
    ends = np.flatnonzero(_ENDS[np.frombuffer(text, np.uint8)])
    ends = np.append(ends[np.diff(ends, prepend=-1) > 1], len(text))
    hits = list(automaton.iter(" " + text.translate(_FOLD).decode("latin-1") + " ")) if len(automaton) else []
    if not hits:
        return len(ends), ends, np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.array(hits, dtype=np.int64)
    # A part ending in the space after a word belongs to the sentence of that word.
    pairs = np.unique(np.stack([np.searchsorted(ends, at[:, 0] - 2), at[:, 1]]), axis=1)
    return len(ends), ends, pairs[0], pairs[1]


def fit_noisy_or(texts: list[bytes], toxic: np.ndarray, steps: int = 800) -> tuple[list[bytes], np.ndarray, float]:
    """Word parts, their weights and the bias, fitted by full gradient steps on the labels' likelihood."""
    parts = choose_parts(texts, toxic)
    automaton, base, sentence, part, owner, plain = matcher(parts), 0, [], [], [], []
    for d, text in enumerate(texts):
        n, _, s, p = sentence_parts(text, automaton)
        own, s = np.unique(s, return_inverse=True)
        sentence.append(s + base)
        part.append(p)
        owner.append(np.full(len(own), d))
        plain.append(n - len(own))
        base += len(own)
    sentence, part, owner, plain = np.concatenate(sentence), np.concatenate(part), np.concatenate(owner), np.array(plain)
    w, bias, grads = np.full(len(parts), 0.5), -6.0, np.zeros((2, len(parts) + 1))
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, w[part], base)
        clean = np.bincount(owner, np.logaddexp(0, z), len(texts)) + plain * np.logaddexp(0, bias)  # -log P(no toxic sentence)
        slope = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0) / len(texts)
        by_sentence = slope[owner] * sigmoid(z)
        g = np.append(np.bincount(part, by_sentence[sentence], len(parts)) + 1e-6 * w,
                      by_sentence.sum() + (slope * plain).sum() * sigmoid(bias))
        grads[0] = 0.9 * grads[0] + 0.1 * g
        grads[1] = 0.99 * grads[1] + 0.01 * g * g
        move = 0.1 * (grads[0] / (1 - 0.9**step)) / (np.sqrt(grads[1] / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return parts, w, float(bias)


_matchers: dict = {}  # of this Python worker

SCORED = [T.StructField("score", T.DoubleType()), T.StructField("toxic_sentences", T.ArrayType(T.StringType()))]


def score_toxicity(docs: DataFrame, model: tuple[list[bytes], np.ndarray, float], drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with the toxicity score of the whole text and its offending sentences.

    Null and empty texts score 0 and name no sentence. Columns of docs named
    score or toxic_sentences are replaced.
    """
    parts, weights, bias = model
    key = uuid.uuid4().hex

    def compute(batch):
        if key not in _matchers:
            _matchers.clear()
            _matchers[key] = matcher(parts)
        plain, scores, found = np.logaddexp(0, bias), [], []
        for text in as_bytes(batch.column("text")):
            if not text:
                scores.append(0.0)
                found.append([])
                continue
            n, ends, sentence, part = sentence_parts(text, _matchers[key])
            own, at = np.unique(sentence, return_inverse=True)
            z = bias + np.bincount(at, weights[part], len(own))
            scores.append(float(-np.expm1(-np.logaddexp(0, z).sum() - plain * (n - len(own)))))
            found.append([text[ends[s - 1] + 1 if s else 0:ends[s] + 1].decode(errors="replace").strip() for s in own[z > 0]])
        return [pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))]

    return append_columns(docs, SCORED, compute, drop=drop)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray, float]:
    """Fit the model on a bounded sample of labelled documents, drawn by a hash of their ids.

    Rows without a text, a label or an id are left out. Without examples of
    both classes the model scores every text near 0.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic")))
    ids = None
    for kind in (0, 1):
        part = known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        ids = part if ids is None else ids.unionByName(part)
    texts = text_only(docs).where(F.length("text").between(1, SAMPLE_CHARS))
    rows = texts.join(F.broadcast(ids), "doc_id").select("text", "_toxic").distinct().collect()
    rows = sorted((r[0].encode(), r[1]) for r in rows)
    toxic = np.array([r[1] == 1 for r in rows], dtype=bool)
    if not toxic.any() or toxic.all():
        return [], np.empty(0), -30.0
    return fit_noisy_or([r[0] for r in rows], toxic)


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels), drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")
