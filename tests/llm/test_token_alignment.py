import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricebook.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_documents

TEXTS = [
    "The quick brown fox, don't jump!", "The quick brown fox, don't jump!", "  two  spaces \n and\n  lines \n", "ends in a space ", " ", "  ", "\n", "",
    None, "größer als 日本語 🙂", "with ▁ inside", "a b   c\x1c.\x1f d\x85 e", "<|endoftext|> and <0x41> </s>", "x" * 3000, "tab\t tab \t\tx  ",
]


def align_by_hand(rows):
    """Measures from the whole texts' tokens, without cutting texts or joining copies."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
    ends_of, counts, out = [], Counter(), []
    for _, text in rows:
        plain = (" " + text).encode() if text else b""
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        b_parts = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_parts) != plain:
            ends_of.append(None)
            continue
        a_end, b_end, at = {}, {}, 0
        for k, token in enumerate(a.tokens):  # a byte-level token has a character for every byte
            at += len(token)
            a_end[at] = k + 1
        at = 0
        for k, part in enumerate(b_parts):
            at += len(part)
            b_end[at] = k + 1
        both = [(a_end[e], b_end[e]) for e in sorted(a_end.keys() & b_end.keys())]
        links = [(a.ids[i - 1], b[j - 1]) for i, j in both]
        groups = [f"{','.join(map(str, a.ids[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *both], both)]
        counts.update(links)
        ends_of.append((len(a.ids), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for (doc_id, _), found in zip(rows, ends_of):
        if found is None:
            out.append((doc_id, *[0] * 6, ""))
        else:
            n_a, n_b, links, digest = found
            out.append((doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest))
    return out


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_measures_equal_whole_texts_aligned_by_hand(spark, frequent):
    rows = list(enumerate(TEXTS)) + [(7, "The fox"), (7, "The fox"), (None, "The")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("key", "n_docs", "n_a", "links", "pair")})
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, align_documents(docs, frequent=frequent).collect()), key=key) == sorted(align_by_hand(rows), key=key)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert align_documents(docs.limit(0)).count() == 0
    assert [tuple(r) for r in align_documents(docs).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
