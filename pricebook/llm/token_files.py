"""Token ids of documents in binary files, with an index that finds a document by its id.

A shard file holds the ids of its documents one after the other, as unsigned
integers of two or four bytes, and behind them where each document starts and
the last one ends, counted in ids, as unsigned integers of eight bytes.
Documents follow each other by doc_id over all shards.

An index file holds a minimal perfect hash of the ids that belong to it. Each
level is a bit field in which every key that meets no other has its bit; the
rest go on to the next level. The number of set bits before a key's own is its
slot, which holds a fingerprint of the key and the document's shard and row. So
a lookup costs the same whatever the number of documents. An id that is not in
the files is taken for another one with a chance of one in four billion.

The tables `shards` and `indexes` list the files that count. A file that a lost
task left behind is in neither.
"""

from __future__ import annotations

import io
import os
import re
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pricebook.llm.arrow import slices, text_only
from pricebook.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
KEYS_PER_INDEX = 1_000_000
SHARD_COLUMNS = ("shard", "file", "n_rows", "n_ids", "id_bytes")
# Words of Latin letters, digits and ASCII marks, and the parts into which the vocabulary's split pattern cuts them.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^A-Za-zÀ-ÖØ-öø-ÿ0-9]+", re.I | re.A)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordIds(dict):
    """Ids of words as bytes. The vocabulary's splits never cross white space, so words are encoded alone, once."""

    MOST = 150_000

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        vocab = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_part[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        words = [t.split() if t else [] for t in texts]
        new = set().union(*words).difference(self)
        if len(self) + len(new) > self.MOST:
            self.clear()
            new = set().union(*words)
        words_of_text = {w: w.decode() for w in new}
        plain = [w for w, text in words_of_text.items() if _PLAIN.fullmatch(text)]
        for at in range(0, len(plain), 10_000):
            part = plain[at:at + 10_000]
            self.update(zip(part, self.encode_plain([words_of_text[w] for w in part])))
        rest = list(new.difference(plain))
        for at in range(0, len(rest), 10_000):
            part = rest[at:at + 10_000]
            coded = self.tokenizer.encode_batch([words_of_text[w] for w in part], add_special_tokens=False)
            self.update((w, np.array(c.ids, self.type).tobytes()) for w, c in zip(part, coded))
        return [b"".join(map(self.__getitem__, own)) for own in words]

    def encode_plain(self, words: list[str]) -> list[bytes]:
        """Encodes many words as few long texts, which is faster, and cuts the ids where tokens end a word part."""
        texts = [" ".join(words[i:i + 200]) for i in range(0, len(words), 200)]
        coded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(c.ids, self.type) for c in coded])
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        stops = (ends[np.cumsum([len(_PARTS.findall(w)) for w in words]) - 1] * ids.itemsize).tolist()
        whole = ids.tobytes()
        return [whole[start:stop] for start, stop in zip([0, *stops], stops)]


_words: dict[str, WordIds] = {}  # of this Python worker


def _worker_words(key: str, vocabulary) -> WordIds:
    """The ids that this worker keeps from one task to the next."""
    if key not in _words:
        _words.clear()
        _words[key] = WordIds(vocabulary.value)
    return _words[key]


def _slot(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    h = (a ^ (b * np.uint64(2 * level + 1))) * _MIX
    return ((h ^ (h >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build_index(a: np.ndarray, b: np.ndarray, places: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays of an index over distinct keys, given by two hashes each, with what is stored for them."""
    fields, sizes, left = [], [], np.arange(len(a))
    while len(left):
        if len(sizes) == 200:
            raise ValueError("two keys have the same hashes")
        size = 64 * (1 + len(left) * 3 // 128)
        slot = _slot(a[left], b[left], len(sizes), size)
        alone = np.bincount(slot, minlength=size)[slot] == 1
        field = np.zeros(size, bool)
        field[slot[alone]] = True
        fields.append(np.packbits(field, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone]
    words = np.concatenate([*fields, np.empty(0, "<u8")])
    index = {"words": words, "sizes": np.array(sizes, np.int64), "ranks": np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))}
    slots = _slots(index, a, b)
    for name, values in {"fingerprint": (b >> np.uint64(32)).astype(np.uint32), **places}.items():
        index[name] = np.empty_like(values)
        index[name][slots] = values
    return index


def _slots(index: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some of those that are not in the index."""
    slots, left, before = np.full(len(a), -1), np.arange(len(a)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        bit = before + _slot(a[left], b[left], level, size)
        word, low = index["words"][bit >> 6], (bit & 63).astype(np.uint64)
        own = (word >> low) & np.uint64(1) == 1
        under = np.bitwise_count(word & ((np.uint64(1) << low) - np.uint64(1)))
        slots[left[own]] = (index["ranks"][bit >> 6] + under)[own]
        left, before = left[~own], before + size
    return slots


def find_keys(index: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the keys that are in the index, and their slots."""
    slots = _slots(index, a, b)
    found = np.flatnonzero(slots >= 0)
    found = found[index["fingerprint"][slots[found]] == (b[found] >> np.uint64(32))]
    return found, slots[found]


def _hashes():
    key = F.col("doc_id").cast("string")
    return F.xxhash64(key).alias("a"), F.xxhash64(key, key).alias("b")


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder if "://" in folder else "file://" + os.path.abspath(folder.removeprefix("file:")))


def _save(folder: str, kind: str, arrays: dict[str, np.ndarray]) -> str:
    store, path = _open(folder)
    store.create_dir(path)
    content, name = io.BytesIO(), f"{kind}-{uuid.uuid4().hex}"
    np.savez(content, **arrays)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(content.getbuffer())
    return name


def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    store, path = _open(folder)
    with store.open_input_stream(f"{path}/{name}") as source:
        return dict(np.load(io.BytesIO(source.read())))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode the texts of docs and write shard and index files into a new folder.

    Every document ends with `end_id`; a null or empty text has no other id.
    Rows that share a doc_id are all written, side by side, and one lookup finds
    them all; rows without a doc_id come first and are found by None. Only doc_id
    and text are read. Without rows there are no files.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as content:
        shared, key = spark.sparkContext.broadcast(content.read()), uuid.uuid4().hex

    def write(batches):
        words = _worker_words(key, shared)
        shard, name = TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}"
        end = np.array([end_id], words.type).tobytes()
        store, path = _open(folder)
        store.create_dir(path)
        starts, last = [0], None
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in (part for whole in batches for part in slices(whole, 1 << 20)):
                runs = []
                coded = words.encode(batch.column("text").cast(pa.binary()).to_pylist())
                for a, b, ids in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), coded):
                    if last != (a, b):
                        runs.append([a, b, len(starts) - 1, 0, 0])
                    elif not runs:  # the id goes on from the last batch
                        runs.append([a, b, len(starts) - 1, 0, 0])
                    last, n = (a, b), len(ids) // len(end) + 1
                    out.write(ids + end)
                    starts.append(starts[-1] + n)
                    runs[-1][3] += 1
                    runs[-1][4] += n
                columns = list(zip(*runs)) if runs else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(runs), pa.int64()), pa.array([name] * len(runs), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["shard", "file", "a", "b", "row", "n_rows", "n_ids"])
            out.write(np.array(starts, "<u8").tobytes())

    rows = text_only(docs).select(*_hashes(), "doc_id", "text")
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("a", "b", "text")
    path = scratch_path(spark, "documents")
    ordered.mapInArrow(write, "shard long, file string, a long, b long, row long, n_rows long, n_ids long").write.parquet(path)
    runs = spark.read.parquet(path)
    width = np.dtype(WordIds(shared.value).type).itemsize
    (runs.groupBy("shard", "file").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_ids").alias("n_ids")).withColumn("id_bytes", F.lit(width))
     .coalesce(1).write.parquet(f"{folder}/shards"))

    keys = runs.groupBy("a", "b").agg(F.min(F.struct("shard", "row")).alias("first"), F.sum("n_rows").alias("n_rows"))
    parts = max(1, -(-runs.count() // KEYS_PER_INDEX))

    def index(table: pa.Table) -> pa.Table:
        a, b = (table.column(c).to_numpy().view(np.uint64) for c in "ab")
        name = _save(folder, "index", build_index(a, b, {c: table.column(c).to_numpy() for c in ("shard", "row", "n_rows")}))
        return pa.table({"part": table.column("part")[:1], "file": pa.array([name])})

    (keys.select(F.pmod("a", F.lit(parts)).alias("part"), "a", "b", "first.shard", "first.row", "n_rows")
     .groupBy("part").applyInArrow(index, "part long, file string").coalesce(1).write.parquet(f"{folder}/indexes"))


class Shards:
    """The shard files of a folder: where each begins among all rows and ids, and reading of single rows."""

    def __init__(self, folder: str, listed: list[tuple[int, str, int, int, int]]):
        self.folder, listed = folder, sorted(listed)
        self.place = {shard: i for i, (shard, *_) in enumerate(listed)}
        self.numbers, self.files, self.rows, ids, self.widths = zip(*listed) if listed else [()] * 5
        self.first_id = np.append(0, np.cumsum(np.array(ids, np.int64)))
        self._open: tuple = (None, None, None)

    def runs(self, shard: int, row: int, n_rows: int):
        """(shard, row, n_rows) of rows that may go on in the next shards."""
        at = self.place[shard]
        while n_rows:
            here = min(n_rows, self.rows[at] - row)
            yield self.numbers[at], row, here
            at, row, n_rows = at + 1, 0, n_rows - here

    def read(self, shard: int, row: int) -> tuple[int, np.ndarray]:
        """Number of ids in all rows before, and the row's own ids."""
        at = self.place[shard]
        if self._open[0] != shard:
            store, path = _open(self.folder)
            source = store.open_input_file(f"{path}/{self.files[at]}")
            self._open = (shard, source, source.size() - 8 * (self.rows[at] + 1))
        _, source, starts = self._open
        start, end = np.frombuffer(source.read_at(16, starts + 8 * row), "<u8").tolist()
        width = self.widths[at]
        return int(self.first_id[at]) + start, np.frombuffer(source.read_at((end - start) * width, start * width), f"<u{width}")


def read_token_files(ids: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and token_ids of the documents that the column doc_id of `ids` names.

    start is the number of ids before the document in all files, token_ids its
    own as little-endian unsigned 32-bit integers. Repeated ids are looked up
    once; those that are not in the files give no row.
    """
    spark = ids.sparkSession
    shards = Shards(folder, [tuple(r) for r in spark.read.parquet(f"{folder}/shards").select(*SHARD_COLUMNS).collect()])
    files = {r["part"]: r["file"] for r in spark.read.parquet(f"{folder}/indexes").collect()}
    parts = max(files, default=0) + 1
    id_field = ids.schema["doc_id"]

    def find(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        index = _load(folder, files[part]) if part in files else build_index(*[np.empty(0, np.uint64)] * 2, {})
        found, slots = find_keys(index, *(table.column(c).to_numpy().view(np.uint64) for c in "ab"))
        places = [index[c][slots].tolist() for c in ("shard", "row", "n_rows")] if len(found) else [[]] * 3
        runs = [(i, *run) for i, *place in zip(found.tolist(), *places) for run in shards.runs(*place)]
        number, *columns = zip(*runs) if runs else [()] * 4
        return pa.table([table.column("doc_id").take(pa.array(number, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                        names=["doc_id", "shard", "row", "n_rows"])

    def read(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("shard", "row")]
            for at in range(0, batch.num_rows, 500):
                rows = [shards.read(*place) for place in zip(*(c[at:at + 500] for c in columns))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, 500), pa.array([s for s, _ in rows], pa.int64()), pa.array([len(x) for _, x in rows], pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for _, x in rows], pa.binary())], names=["doc_id", "start", "n_tokens", "token_ids"])

    numbers = [T.StructField(c, T.LongType()) for c in ("shard", "row", "n_rows")]
    places = (ids.select("doc_id").distinct().select("doc_id", *_hashes()).withColumn("part", F.pmod("a", F.lit(parts)))
              .groupBy("part").applyInArrow(find, T.StructType([id_field, *numbers])))
    rows = places.select("doc_id", "shard", F.explode(F.expr("sequence(row, row + n_rows - 1)")).alias("row"))
    result = T.StructType([id_field, T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])
    return rows.repartition("shard").sortWithinPartitions("shard", "row").mapInArrow(read, result)


class TokenReader:
    """Reads the ids of single documents without Spark."""

    def __init__(self, folder: str):
        store, path = _open(folder)
        self.folder = folder
        shards, indexes = (pq.read_table(f"{path}/{name}", filesystem=store).to_pylist() for name in ("shards", "indexes"))
        self.shards = Shards(folder, [tuple(r[c] for c in SHARD_COLUMNS) for r in shards])
        self.files = {r["part"]: r["file"] for r in indexes}
        self.loaded: dict[int, dict[str, np.ndarray]] = {}

    def get(self, doc_id) -> list[np.ndarray]:
        """The ids of every row with this doc_id."""
        key = None if doc_id is None else str(doc_id).encode()
        a = 42 if key is None else xxhash.xxh64_intdigest(key, 42)
        b = 42 if key is None else xxhash.xxh64_intdigest(key, a)
        part = (a - (a >> 63 << 64)) % (max(self.files, default=0) + 1)
        if part not in self.files:
            return []
        if part not in self.loaded:
            self.loaded[part] = _load(self.folder, self.files[part])
        index = self.loaded[part]
        found, slots = find_keys(index, np.array([a], np.uint64), np.array([b], np.uint64))
        return [self.shards.read(shard, r)[1] for s in slots.tolist()
                for shard, row, n in self.shards.runs(*(int(index[c][s]) for c in ("shard", "row", "n_rows"))) for r in range(row, row + n)]


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in new token files, and a checksum of its ids, read back from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "token_files")
    write_token_files(docs, folder)
    return read_token_files(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
