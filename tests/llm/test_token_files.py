import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebook.llm import bpe, token_files
from pricebook.llm.token_files import END_OF_DOCUMENT, VOCABULARY, TokenReader, build_index, find_keys, read_token_files, write_token_files
from pricebook.session import scratch_path

TEXTS = [
    "Don't stop!  Prix: 3,50 €", "", None, "   \n\t ", "a" * 5000, "word " * 3000, "İstanbul Σίσυφος ΣΑΣ", "é ́x   nbsp wide",
    "<|endoftext|> is plain text", "日本語 テキスト 123456", "\x1c\x1f control \x00 marks",
    "I'LL it's o'dea rock'n'roll 'tis ''s a.b,c--d 3,14!? ÀÉÎß×÷ naïve's </w> x</w>y <|startoftext|>1<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found.encode_special_tokens = True
    return found


def test_documents_are_found_with_their_place_and_ids(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(TEXTS * 9)] + [(None, "no id"), (5, "again"), (5, "again"), (5, "and again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("a", "b", "shard", "row", "start")})
    folder = scratch_path(spark, "test")
    write_token_files(docs.repartition(3), folder)
    found = read_token_files(docs, folder).orderBy("start").collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"]) for r in found) == sorted((d is not None, d) for d, _ in rows)
    assert [r["doc_id"] for r in found] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    at, reader = 0, TokenReader(folder)
    wanted = {}
    for doc_id, text in rows:
        wanted.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_DOCUMENT])
    for r in found:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert (r["start"], r["n_tokens"]) == (at, len(ids))
        assert ids in wanted[r["doc_id"]]
        at += len(ids)
    for doc_id, own in wanted.items():
        assert sorted(x.tolist() for x in reader.get(doc_id)) == sorted(own)
    assert reader.get(123456) == []


def test_other_ids_and_no_rows(spark):
    docs = spark.createDataFrame([("x", "one"), ("y", "two")], "doc_id string, text string")
    for rows, found in ((docs, 1), (docs.limit(0), 0)):
        folder = scratch_path(spark, "test")
        write_token_files(rows, folder)
        ids = spark.createDataFrame([("y",), ("z",), ("y",)], "doc_id string")
        assert read_token_files(ids, folder).count() == found
        assert len(TokenReader(folder).get("y")) == found


def test_perfect_hash_is_minimal_and_knows_its_keys():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 64, (2, 50_000), np.uint64)
    a[:100] = a[0]  # told apart by the second hash
    index = build_index(a[:40_000], b[:40_000], {"row": np.arange(40_000)})
    found, slots = find_keys(index, a, b)
    assert found.tolist() == list(range(40_000))
    assert sorted(slots.tolist()) == list(range(40_000))
    assert index["row"][slots].tolist() == found.tolist()
    with pytest.raises(ValueError):
        build_index(a[[1, 1]], b[[1, 1]], {})


def test_workers_keep_their_vocabulary_from_one_task_to_the_next(spark, tmp_path):
    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(bpe._encoders)] * batch.num_rows), pa.array([len(token_files._words)] * batch.num_rows)],
                                             names=["encoders", "words"])

    docs = spark.createDataFrame([(i, f"text {i}") for i in range(8)], "doc_id long, text string").repartition(4)
    bpe.encode_texts(docs).collect()
    token_files.write_token_files(docs, str(tmp_path / "files"))
    found = spark.range(0, 32, 1, 32).mapInArrow(held, "encoders long, words long").collect()
    assert max(r["encoders"] for r in found) == 1 and max(r["words"] for r in found) == 1
