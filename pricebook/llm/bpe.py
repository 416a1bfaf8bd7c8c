"""Byte-level BPE: texts to token ids and back, with a public rank file.

Pre-tokens are found without a regular expression. Every code point gets a
class (letter, number, punctuation, some kinds of white space, apostrophe that
may start a contraction), and each class is a function on the eight states of
a small automaton. Composition of these functions is associative, so the state
before every character comes from a blocked prefix scan over arrays. The slices
between boundaries go to pair merging, whose results are cached.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import append_columns, text_only

RANK_FILE = "byte_bpe_50k.tiktoken"

# States: in letters, in numbers, in punctuation, after a space that belongs to
# the next pre-token, in white space, two or one characters of a contraction
# left, and at a point where a pre-token must start.
LETTERS, NUMBERS, MARKS, PREFIX, BLANKS, TWO_LEFT, ONE_LEFT, FRESH = range(8)
# Classes of characters; an apostrophe is SHORT before s, t, m or d and LONG before re, ve or ll.
LETTER, NUMBER, MARK, SHORT, LONG, LEAD_SPACE, LAST_BLANK, BLANK, END = range(9)
# The code points with the White_Space property.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH}.get(state, LETTERS)
    if kind in (SHORT, LONG) and state not in (MARKS, PREFIX):
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {NUMBER: NUMBERS, LEAD_SPACE: PREFIX, BLANK: BLANKS, LAST_BLANK: FRESH, END: FRESH}.get(kind, MARKS)


def _starts(state: int, kind: int) -> bool:
    joins = {LETTER: (LETTERS, PREFIX, TWO_LEFT, ONE_LEFT), NUMBER: (NUMBERS, PREFIX), BLANK: (BLANKS,),
             LEAD_SPACE: (), LAST_BLANK: (), END: ()}
    return state not in joins.get(kind, (MARKS, PREFIX))


def _transition_monoid():
    """All functions that compositions of the classes' functions give, and their composition table."""
    found = [tuple(_next_state(s, k) for s in range(8)) for k in range(9)]
    found = [tuple(range(8)), *dict.fromkeys(found)]
    for f in found:
        for g in found[:10]:
            both = tuple(g[f[s]] for s in range(8))
            if both not in found:
                found.append(both)
    number = {f: i for i, f in enumerate(found)}
    size = len(found)
    compose = np.array([[number[tuple(g[x] for x in f)] for g in found] for f in found], dtype=np.uint8)
    of_class = np.array([number[tuple(_next_state(s, k) for s in range(8))] for k in range(9)], dtype=np.uint8)
    return compose.ravel(), size, of_class, np.array([f[FRESH] for f in found], dtype=np.uint8)


COMPOSE, SIZE, OF_CLASS, FROM_FRESH = _transition_monoid()
STARTS = np.array([[_starts(s, k) for k in range(9)] for s in range(8)]).ravel()


def scan(functions: np.ndarray, block: int = 64) -> np.ndarray:
    """Prefix compositions: entry i is functions[0], then functions[1], up to functions[i]."""
    n = len(functions)
    if n <= block:
        out = functions.copy()
        for i in range(1, n):
            out[i] = COMPOSE[int(out[i - 1]) * SIZE + int(functions[i])]
        return out
    rows = -(-n // block)
    grid = np.zeros((rows, block), dtype=np.uint8)  # 0 is the identity
    grid.ravel()[:n] = functions
    grid = np.ascontiguousarray(grid.T)
    for j in range(1, block):
        grid[j] = COMPOSE[grid[j - 1].astype(np.uint16) * SIZE + grid[j]]
    before = np.concatenate([np.zeros(1, np.uint8), scan(grid[-1], block)[:-1]])
    return np.ascontiguousarray(COMPOSE[before.astype(np.uint16) * SIZE + grid].T).ravel()[:n]


def _only(characters: str) -> tiktoken.Encoding:
    """Gives the bytes of those characters of a text that are in a class."""
    return tiktoken.Encoding(characters, pat_str=characters, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})


# Letters and numbers by the character tables of the library whose ids are to be matched; Python's may be older.
_TABLES = {LETTER: _only(r"\p{L}"), NUMBER: _only(r"\p{N}")}
_kinds = np.full(0x110000, 255, dtype=np.uint8)  # filled as code points turn up
_kinds[WHITE] = BLANK


def _classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    kind = _kinds[codes]
    if (kind == 255).any():
        new = np.unique(codes[kind == 255])
        _kinds[new] = MARK
        text = "".join(map(chr, new[(new < 0xD800) | (new > 0xDFFF)].tolist()))
        for own, table in _TABLES.items():
            _kinds[[ord(c) for c in bytes(table.encode_ordinary(text)).decode()]] = own
        kind = _kinds[codes]
    kind[ends] = END
    solid = np.append(kind[1:] < BLANK, False)  # something follows that is neither white space nor the end
    blank = kind == BLANK
    kind[blank & solid] = LAST_BLANK
    kind[blank & solid & (codes == 32)] = LEAD_SPACE
    marks = np.flatnonzero((codes == 39) & (kind == MARK))
    if len(marks):
        after = np.append(codes, [0, 0])
        a, b = after[marks + 1], after[marks + 2]
        kind[marks[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
        kind[marks[((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))]] = LONG
    return kind


def split_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by a character each, where pre-tokens start and end in it, and how many each text has."""
    joined = "\0".join(texts) + "\0"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = _classes(codes, ends)
    state = np.concatenate([[FRESH], FROM_FRESH[scan(OF_CLASS[kind])][:-1]]).astype(np.uint8)
    starts = np.flatnonzero(STARTS[state * np.uint8(9) + kind])  # an end always starts a slice
    stops = np.append(starts[1:], len(joined))
    at_end = np.searchsorted(starts, ends)
    own = np.ones(len(starts), dtype=bool)
    own[at_end] = False
    return joined, np.stack([starts[own], stops[own]]), np.diff(at_end, prepend=-1) - 1


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbouring parts whose union has the lowest rank, leftmost first, until none has a rank."""
    n = len(piece)
    stop = list(range(1, n + 1))  # end of the part that starts here
    back = list(range(-1, n - 1))  # start of the part before
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = stop[i]
        if middle < 0 or middle >= n or stop[middle] != end:
            continue  # one of the two parts has changed
        stop[i], stop[middle] = end, -1
        if end < n:
            back[end] = i
            if (r := ranks.get(piece[i:stop[end]])) is not None:
                heapq.heappush(heap, (r, i, stop[end]))
        if (left := back[i]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (r, left, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:stop[i]]])
        i = stop[i]
    return out


class Encoder(dict):
    """Pre-token to its ids as little-endian unsigned 32-bit integers.

    Unseen pre-tokens of up to LONGEST bytes are merged together, a row of a
    matrix each, one merge per row and step.
    """

    MOST = 150_000
    LONGEST = 32

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        unions = {(left << 32) + right: rank for token, rank in ranks.items() for k in range(1, len(token))
                  if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None}
        self.pairs = np.array(sorted(unions))
        self.unions = np.array([unions[p] for p in self.pairs.tolist()])
        self.byte_unions = self.union(*np.divmod(np.arange(1 << 16), 256), of_bytes=True)
        self.sizes = np.zeros(self.none, dtype=np.int64)  # bytes of each token
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def union(self, left: np.ndarray, right: np.ndarray, of_bytes: bool = False) -> np.ndarray:
        """The id of two tokens joined, or `none`."""
        if of_bytes:
            left, right = self.byte_ids[left], self.byte_ids[right]
        pair = (left << 32) + right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.unions[at], self.none)

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of those pieces that are not known yet."""
        new = list(set(pieces).difference(self))
        if len(self) + len(new) > self.MOST:
            self.clear()
            new = list(set(pieces))
        coded = [p.encode("utf-8", "surrogatepass") for p in new]
        by_size: dict[int, list[int]] = {8: [], 16: [], self.LONGEST: []}
        for i, piece in enumerate(coded):
            if piece in self.ranks:
                self[new[i]] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > self.LONGEST:
                self[new[i]] = np.array(merge_pairs(piece, self.ranks), dtype="<u4").tobytes()
            else:
                by_size[8 if len(piece) <= 8 else 16 if len(piece) <= 16 else self.LONGEST].append(i)
        for width, own in by_size.items():
            for at, ids in self.merge_rows([coded[i] for i in own], width):
                for k, row in zip(at.tolist(), ids):
                    self[new[own[k]]] = row

    def merge_rows(self, pieces: list[bytes], width: int):
        """Yields row numbers with their ids, as rows have no pair left to join."""
        if not pieces:
            return
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width).astype(np.int64)
        rank = self.byte_unions[(raw[:, :-1] << 8) + raw[:, 1:]]
        rank[np.arange(1, width) >= size[:, None]] = self.none
        token, row, column = self.byte_ids[raw], np.arange(len(pieces)), np.arange(width)
        while len(row):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(row)), at]
            if (done := best == self.none).any():
                ids = token[done].astype("<u4")
                yield row[done], [r[:n].tobytes() for r, n in zip(ids, size[done].tolist())]
                row, token, rank, size, at, best = (x[~done] for x in (row, token, rank, size, at, best))
            # Column `at` takes the union; what stands right of it moves up by one.
            width = token.shape[1] - 1
            move = column[:width] + (column[:width] > at[:, None])
            token = np.take_along_axis(token, move, axis=1)
            rank = np.take_along_axis(rank, move[:, :-1] + (column[:width - 1] == at[:, None]), axis=1)
            each, size = np.arange(len(row)), size - 1
            token[each, at] = best
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side + 1 < size))
                rank[has, side[has]] = self.union(token[has, side[has]], token[has, side[has] + 1])
            last = np.flatnonzero((at + 1 >= size) & (at < width - 1))
            rank[last, at[last]] = self.none


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[str, Encoder] = {}  # of this Python worker
_tokens: dict[str, list] = {}


def _worker_encoder(key: str, ranks) -> Encoder:
    """The encoder that this worker keeps from one task to the next."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks.value)
    return _encoders[key]


def _worker_tokens(key: str, ranks) -> list[bytes]:
    """The bytes of every token, kept in the same way."""
    if key not in _tokens:
        _tokens.clear()
        _tokens[key] = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            _tokens[key][rank] = token
    return _tokens[key]


def _shared_ranks(spark: SparkSession, rank_file: str | None):
    """The vocabulary, whose size is fixed, sent once to every executor."""
    return spark.sparkContext.broadcast(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_texts(docs: DataFrame, rank_file: str | None = None, offsets: bool = True, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with n_tokens, token_ids and, if asked for, token_offsets.

    token_ids holds little-endian unsigned 32-bit ids; token_offsets, in the
    same form, the byte of the UTF-8 text at which each token starts. Null and
    empty texts have no tokens. Columns of docs with these names are replaced.
    """
    ranks, key = _shared_ranks(docs.sparkSession, rank_file), uuid.uuid4().hex

    def compute(batch):
        encoder = _worker_encoder(key, ranks)
        joined, (starts, stops), counts = split_texts([t or "" for t in batch.column("text").to_pylist()])
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        encoder.learn(pieces)
        ids, first = [], 0
        for n in counts.tolist():
            ids.append(b"".join(map(encoder.__getitem__, pieces[first:first + n])))
            first += n
        out = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        if offsets:
            sizes = [encoder.sizes[np.frombuffer(x, "<u4")] for x in ids]
            out.append(pa.array([(np.cumsum(s) - s).astype("<u4").tobytes() for s in sizes], pa.binary()))
        return out

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    return append_columns(docs, fields + [T.StructField("token_offsets", T.BinaryType())] * offsets, compute, drop, 1 << 19)


def decode_tokens(docs: DataFrame, rank_file: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """docs with `decoded`, the bytes that token_ids stand for; null ids give no bytes."""
    ranks, key = _shared_ranks(docs.sparkSession, rank_file), uuid.uuid4().hex

    def compute(batch):
        token = _worker_tokens(key, ranks).__getitem__
        return [pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist()))
                          for x in batch.column("token_ids").to_pylist()], pa.binary())]

    return append_columns(docs, [T.StructField("decoded", T.BinaryType())], compute, drop, 2 << 20)


def token_digests(spark, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    coded = decode_tokens(encode_texts(docs, offsets=False, drop=("text",)))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
