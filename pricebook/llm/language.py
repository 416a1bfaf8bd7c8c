"""Language of a text from unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece. A word can be cut into pieces
in many ways, and its probability is the sum over all of them, which the
forward algorithm computes without listing them. The piece probabilities are
fitted by expectation maximisation over the same sums.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, text_only

VOCABULARY = "piece_bpe_32k.model"
TRAINING_PART = 24  # longer words of the training sample are learned in parts of this length
#: About so many documents train the models in all, none longer than SAMPLE_CHARS, but no fewer than LEAST_DOCUMENTS a language.
SAMPLE_DOCUMENTS = 6000
LEAST_DOCUMENTS = 10
SAMPLE_CHARS = 20_000
ROUNDS = 3
UNKNOWN = 1e-7  # probability of a character that is no piece, in every language
UNDETERMINED = "und"

_WORDS = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Finds the pieces at all positions of many words at once."""

    SLOT_BITS = 18

    def __init__(self, pieces: list[str]):
        self.pieces, self.longest = pieces, max(map(len, pieces))
        codes = [self._hash(np.array([[ord(c) for c in p]], dtype=np.uint64)) for p in pieces]
        keys = np.array([int(c[0]) for c in codes], dtype=np.uint64)
        for salt in range(1, 1000, 2):  # two tables hold all pieces under one of the salts
            self.salts = [np.uint64(salt * 0x2545F4914F6CDD1D & (2**64 - 1) | 1), np.uint64(salt * 0x9FB21C651E98DF25 & (2**64 - 1) | 1)]
            self.tables, left = [], np.arange(len(keys))
            for s in self.salts:
                slot = self._slot(keys[left], s)
                _, first = np.unique(slot, return_index=True)
                key, number = np.zeros(1 << self.SLOT_BITS, np.uint64), np.full(1 << self.SLOT_BITS, len(keys), np.int32)
                key[slot[first]], number[slot[first]] = keys[left[first]], left[first]
                self.tables.append((key, number))
                left = np.delete(left, first)
            if not len(left):
                return
        raise ValueError("the vocabulary is too large for the tables")

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        h = np.zeros(codes.shape[0], np.uint64)
        for column in codes.T:
            h = (h + column + np.uint64(1)) * _STEP
        return h

    def _slot(self, keys: np.ndarray, salt: np.uint64) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * salt) >> np.uint64(64 - self.SLOT_BITS)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        (key_a, number_a), (key_b, number_b) = self.tables
        a, b = (self._slot(keys, s) for s in self.salts)
        return np.where(key_a[a] == keys, number_a[a], np.where(key_b[b] == keys, number_b[b], len(self.pieces)))

    def lattice(self, words: list[str]):
        """Word lengths, and per piece length the piece number at every start (len(pieces) where there is none)."""
        size = np.array([len(w) for w in words])
        codes = np.array(words, dtype=f"U{size.max()}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        h, found = np.zeros_like(codes), []
        for n in range(1, min(self.longest, codes.shape[1]) + 1):
            h = (h[:, :codes.shape[1] - n + 1] + codes[:, n - 1:] + np.uint64(1)) * _STEP
            found.append(self.lookup(h))
        found[0] = np.where(found[0] == len(self.pieces), len(self.pieces) + 1, found[0])  # a lone character always fits
        return size, found


def forward(size: np.ndarray, found: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Probability of each word's first 0, 1, 2, ... characters under every language, over all ways to cut them."""
    total = np.zeros((size.max() + 1, len(size), chance.shape[1]))
    total[0] = 1
    for end in range(1, size.max() + 1):
        for n in range(1, min(len(found), end) + 1):
            total[end] += total[end - n] * chance[found[n - 1][:, end - n]]
    return total


def log_chances(size: np.ndarray, found: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Logarithm of each whole word's probability under every language, over all ways to cut it.

    Holds only as many of the forward sums as the longest piece is long. They
    are scaled up now and then, so that words of any length keep a probability.
    """
    sums, scale = [np.ones((len(size), chance.shape[1]))], np.zeros((len(size), chance.shape[1]))
    out, none = np.zeros_like(scale), len(chance) - 2
    for end in range(1, size.max() + 1):
        total = sums[-1] * chance[found[0][:, end - 1]]
        for n in range(2, min(len(found), end) + 1):
            piece = found[n - 1][:, end - n]
            at = np.flatnonzero(piece != none)
            if len(at):
                total[at] += sums[-n][at] * chance[piece[at]]
        sums = [*sums[1 - len(found):], total] if len(found) > 1 else [total]
        done = size == end
        out[done] = np.log(total[done]) + scale[done]
        if end % 16 == 0:
            ended = size <= end
            total = np.where(ended[:, None], 1, total)
            scale += np.log(total)
            sums = [s / total for s in sums]
    return out


def _with_unknown(chance: np.ndarray) -> np.ndarray:
    return np.vstack([chance, np.zeros(chance.shape[1]), np.full(chance.shape[1], UNKNOWN)])


def training_parts(word: str) -> list[str]:
    word = "▁" + word
    return [word[i:i + TRAINING_PART] for i in range(0, len(word), TRAINING_PART)]


def fit_chances(pieces: Pieces, counts: Counter, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its word counts."""
    words = sorted(counts)
    weight = np.array([counts[w] for w in words], dtype=float)
    n = len(pieces.pieces)
    chance = np.array([2.0 ** (len(p) - 1) for p in pieces.pieces])[:, None] / n / 64
    for _ in range(rounds):
        expected = np.zeros(n + 2)
        for at in range(0, len(words), 20_000):
            size, found = pieces.lattice(words[at:at + 20_000])
            p = _with_unknown(chance)
            ahead = forward(size, found, p)[:, :, 0]
            behind = np.zeros_like(ahead)
            row = np.arange(len(size))
            behind[size, row] = 1
            for start in range(size.max() - 1, -1, -1):
                for k in range(1, min(len(found), size.max() - start) + 1):
                    behind[start] += behind[start + k] * p[found[k - 1][:, start], 0]
            scale = weight[at:at + 20_000] / ahead[size, row]
            for k, numbers in enumerate(found, 1):
                for start in range(numbers.shape[1]):
                    own = numbers[:, start]
                    expected += np.bincount(own, ahead[start] * p[own, 0] * behind[start + k] * scale, n + 2)
        chance = ((expected[:n] + 0.01) / (expected[:n].sum() + 0.01 * n))[:, None]
    return chance[:, 0]


class WordScores(dict):
    """Word to the row that holds its log probabilities; words are scored together as they turn up."""

    MOST = 400_000

    def __init__(self, pieces: list[str], chance: np.ndarray):
        super().__init__()
        self.pieces, self.chance = Pieces(pieces), _with_unknown(chance)
        self.rows = np.zeros((0, chance.shape[1]))

    def learn(self, words: set[str]) -> None:
        new = list(words.difference(self))
        if len(self) + len(new) > self.MOST:
            self.clear()
            self.rows = self.rows[:0]
            new = list(words)
        new.sort(key=len, reverse=True)  # words of like length share a matrix
        added, at = [self.rows], 0
        while at < len(new):
            own = ["▁" + w for w in new[at:at + max(1, min(5000, 200_000 // len(new[at])))]]
            added.append(log_chances(*self.pieces.lattice(own), self.chance))
            at += len(own)
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.rows = np.concatenate(added)


_scores: dict[str, WordScores] = {}  # of this Python worker


def identify_language(docs: DataFrame, model: tuple[list[str], list[str], np.ndarray], drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with lang_pred and its probability `score`.

    Texts without a letter, null ones included, are `und` with score 0, and so
    is every text when the model knows no language. Columns of docs with these
    names are replaced.
    """
    languages, pieces, chance = model
    shared, key = docs.sparkSession.sparkContext.broadcast((pieces, chance)), uuid.uuid4().hex

    def compute(batch):
        if key not in _scores:
            _scores.clear()
            _scores[key] = WordScores(*shared.value)
        scores = _scores[key]
        texts = [_WORDS.findall((t or "").lower()) for t in batch.column("text").to_pylist()]
        scores.learn(set().union(*texts))
        best, chances = [], []
        for words in texts:
            if not languages or not any(c.isalpha() for w in words for c in w):
                best.append(UNDETERMINED)
                chances.append(0.0)
                continue
            total = scores.rows[np.fromiter(map(scores.__getitem__, words), np.int64, len(words))].sum(axis=0)
            top = int(total.argmax())
            best.append(languages[top])
            chances.append(float(1 / np.exp(total - total[top]).sum()))
        return [pa.array(best, pa.string()), pa.array(chances, pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return append_columns(docs, fields, compute, drop, slice_bytes=6 << 20)


def train_languages(docs: DataFrame, vocabulary: str | None = None) -> tuple[list[str], list[str], np.ndarray]:
    """Languages, pieces and their probabilities from docs with a text and a lang.

    A sample of about SAMPLE_DOCUMENTS, even over the languages and drawn by a
    hash of the ids, is read; the model has a probability per language and piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    known = text_only(docs, "lang").where("lang is not null").where(F.length("text").between(1, SAMPLE_CHARS))
    sizes = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sizes = {r[0]: r[1] for r in sizes.collect()}
    if not sizes:
        return [], ["▁"], np.zeros((1, 0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max(LEAST_DOCUMENTS, SAMPLE_DOCUMENTS / len(sizes)) / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counts: dict[str, Counter] = {k: Counter() for k in sorted(sizes)}
    for lang, text in known.where(drawn).select("lang", "text").distinct().collect():
        counts[lang].update(_WORDS.findall(text.lower()))
    used = {c for own in counts.values() for w in own for c in w}
    pieces = sorted({p for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
                     and (p := model.id_to_piece(i)) == p.lower() and used.issuperset(p.lstrip("▁"))})
    finder, chance = Pieces(pieces), []
    for own in counts.values():
        parts = Counter()
        for word, n in own.items():
            for part in training_parts(word):
                parts[part] += n
        chance.append(fit_chances(finder, parts) if parts else np.full(len(pieces), 1 / len(pieces)))
    return list(counts), pieces, np.stack(chance, axis=1)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_language(text_only(docs), train_languages(docs.where(~held_out)), drop=("text",))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
