"""Corpus operators on small tables built here, odd rows included."""

import base64
import hashlib
import os
import random
import struct
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pricebook.llm import (
    bpe,
    decontamination,
    html_text,
    language,
    language_model,
    near_duplicates,
    quality,
    repeats,
    sharding,
    toxicity,
)

CLASHING = ("score", "shard", "n_words", "key", "run", "unit", "word", "kept")
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, n: int = 120) -> str:
    """Made-up sentences of random words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def table(spark, texts):
    rows = [(i, t, "en", *["x"] * len(CLASHING)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = " ".join(prose(i, 900) for i in range(30))
    same = prose(1)
    return table(spark, [(1, same), (2, same), (2, same), (3, None), (4, ""), (5, " \n\t "), (None, prose(2)), (6, "a" * 30_000),
                         (7, long_text), (8, "漢字 kana かな 🙂 é"), (9, "!!! ... ???"), (10, "word")])


EVERY = {
    "repeats": repeats.remove_repeats,
    "benchmark": lambda d: decontamination.find_contamination(
        d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 1 or doc_id is null or text is null or text = ''")),
    "shards": sharding.assign_shards,
    "quality": quality.judge_quality,
    "toxicity": lambda d: toxicity.score_toxicity(d, ([b" wor"], np.array([9.0]), -5.0)),
    "near duplicates": near_duplicates.group_near_duplicates,
    "tokens": lambda d: bpe.decode_tokens(bpe.encode_texts(d)),
    "languages": lambda d: language.identify_language(d, language.train_languages(d)),
    "language model": lambda d: language_model.score_texts(d, language_model.train_language_model(d, F.lit(True))),
}


@pytest.mark.parametrize("name", EVERY)
def test_odd_rows_are_all_returned(odd, name):
    assert len(EVERY[name](odd).collect()) == odd.count()


@pytest.mark.parametrize("name", EVERY)
def test_empty_table(odd, name):
    assert EVERY[name](odd.limit(0)).collect() == []


def test_repeated_passage_stays_in_its_first_document_only(spark):
    passage = "\n" + prose(50, 60) + "\n"
    docs = table(spark, [(i, prose(i) + passage + prose(100 + i)) for i in range(5)] + [(9, prose(9))])
    got = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()}
    assert passage.strip() in got[0] and got[9] == prose(9)
    for i in range(1, 5):
        assert passage.strip()[:200] not in got[i] and prose(i) in got[i] and prose(100 + i) in got[i]


def test_cutting_sentences_loses_nothing():
    for text in ("a b. c\n\nd", " x", "no end", "Yes?! No...", prose(3) * 3, "w " * 500, "a,b;c:" * 50):
        assert "".join(repeats.sentences(text)) == text


def brute_hits(text, items, n=13):
    words, hit, found = decontamination.words_of((text or "").encode()), set(), set()
    for item_id, item in items:
        own = decontamination.words_of((item or "").encode())
        size = min(n, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("index_bytes", [1 << 20, 600])
def test_benchmark_search_against_brute_force(spark, index_bytes):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 13, 15, 20]))) for i in range(6, 18)] + [(1, None), (2, "..."), (3, "Zwölf Äpfel, x")]
    docs = [(i, text(rng.choice([0, 5, 40, 300]))) for i in range(30)] + [(90, items[0][1].upper()), (91, None), (92, "zwölf--Äpfel x")]
    found = decontamination.find_contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"),
                                               index_bytes=index_bytes)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()}
    assert got == {i: brute_hits(t, items) for i, t in docs}


def test_shards_are_even_and_slots_gapless_with_a_hot_text(spark):
    hot = prose(7, 200)
    docs = table(spark, [(i, hot if i % 3 == 0 else prose(i, 20 + i % 50)) for i in range(3000)])
    rows = sharding.assign_shards(docs, shards=8).collect()
    sizes = np.zeros(8)
    slots = [[] for _ in range(8)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sizes.max() / sizes.min() < 1.03
    assert all(sorted(s) == list(range(len(s))) for s in slots) and len(rows) == 3000


def test_page_text_leaves_out_what_surrounds_the_article():
    story = ["The house is on the hill and it was built for a family that had to leave the town in the war.", "Short one."]
    page = f"""<html><head><title>No</title></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies to make this site work for you and for all of the others on it.</div>
      <article><h2>A &amp; B</h2><p>{story[0]}<p>{story[1]}<script>var a = "<p>";</script>
      <form><p>Your name and the address to which we can send it</p></form>
      <div id="comments"><p>I think that this is the best of all the stories that I have read on the site.</p></div></article>
      <footer>&copy; The owner of the site and all of its parts</footer></body>"""
    assert html_text.main_text(page) == "\n\n".join(["A & B", *story])
    plain = f"<div><p>{story[0]}</p><p>{story[1]}</p></div><ul><li><a href=y>More of this</a></li></ul>"
    assert html_text.main_text(plain) == "\n\n".join(story)
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_unclosed_and_cut_markup_is_read_to_its_end():
    assert html_text.main_text("<article><p>One<b>two</b> three<br>four<p>five &lt;six&gt; <a hre") == "Onetwo three four\n\nfive <six> <a hre"


@pytest.mark.parametrize("before", [
    "<head><title>Name</title><script>var a = '<p>';</script><body>", "<head><title>Name<body>", "<svg width='9' />", "<svg><path d='M0'>",
    "<script src='a.js' /><script>run()</script>", "<button>Go", "<select><option>One", "<p><iframe src='a' /></p>"])
def test_hidden_elements_without_an_end_tag_leave_the_text_after_them(before):
    text = "This is the text of the page and it is long enough to be one of the blocks that are kept."
    assert html_text.main_text(f"<html>{before}<p>{text}</p><button>Send</button></html>") == text


def test_spelling_restaurants_give_a_distribution():
    rng = np.random.default_rng(0)
    alphabet = np.full(0x110000, language_model.OTHER, np.uint8)
    alphabet[[97, 98]] = 0, 1
    start = language_model.Spelling(alphabet, np.zeros(64**3, np.int32), np.full((1, 64), 1 / 64))
    context, symbol, _, _ = start.cells([b"ab", b"abab", b"b", b"aab"] * 50)
    cells, n = np.unique(context * 64 + symbol, return_counts=True)
    fitted = language_model.sample_spelling(alphabet, cells, n, rng)
    assert np.allclose(fitted.chance.sum(axis=1), 1)
    good, bad = fitted.log_chance([b"abab", b"bbbb"])
    assert good > bad


def test_text_probabilities_beat_single_word_counts_on_held_out_documents(spark, sf001):
    scores = language_model.text_probabilities(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_order_of_words_counts(spark):
    text = prose(3)
    words = text.split()
    model = language_model.train_language_model(table(spark, [(i, t) for i, t in enumerate([text, text, prose(4)])]), F.lit(True))
    mixed = " ".join(random.Random(1).sample(words, len(words)))
    ordered, other = (language_model.score_texts(table(spark, [(1, t)]), model).first() for t in (text, mixed))
    assert ordered["base_score"] == pytest.approx(other["base_score"])
    assert ordered["score"] > other["score"] + len(words) / 10


def test_chances_of_the_next_word_sum_to_one_after_every_word(spark):
    docs = table(spark, [(1, "a b a b c a"), (2, "b a b a"), (3, "c c c"), (4, None)])
    model = language_model.train_language_model(docs, F.lit(True))
    words = {bytes(r["word"]): r for r in model.words.collect()}
    gains = {r["pair"]: r["gain"] for r in model.pairs.collect()}
    codes = spark.createDataFrame([(language_model.word_codes([w])[0].tolist()[-1], bytearray(w)) for w in words], "code long, word binary")
    pairs = codes.select(F.col("code").alias("context"), F.col("word").alias("first")).crossJoin(codes).select(
        "first", "word", language_model.pair_code(F.col("context"), F.col("code")).alias("pair")).collect()
    assert len(gains) == 11  # the end of a text counts as a word
    for context, own in words.items():
        chance = sum(10 ** (words[bytes(r["word"])]["log10_chance"] + own["log10_new"] + gains.get(r["pair"], 0))
                     for r in pairs if bytes(r["first"]) == context)
        assert chance + 10 ** (model.unknown + own["log10_new"]) == pytest.approx(1, abs=1e-6)


def test_words_that_the_model_does_not_list_count_as_unknown(spark):
    docs = table(spark, [(1, prose(1)), (2, "heldout")])
    model = language_model.train_language_model(docs, F.col("doc_id") == 1)
    listed, other = (language_model.score_texts(table(spark, [(1, t)]), model).first() for t in ("heldout", "neverseen"))
    assert other["n_tokens"] == 2 and other["n_known"] == listed["n_known"] == 1
    assert other["score"] == pytest.approx(listed["score"]) and other["base_score"] == pytest.approx(listed["base_score"])


def test_repetitive_and_random_texts_are_rejected(spark):
    noise = "".join(random.Random(1).choice("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/ -_=;") for _ in range(9000))
    rows = table(spark, [(1, prose(1, 300)), (2, "one two three four five six seven " * 60), (3, noise.replace("a", "é\x01")), (4, "a b")])
    got = {r["doc_id"]: r for r in quality.judge_quality(rows).collect()}
    assert got[1]["kept"] and not got[2]["kept"] and not got[4]["kept"]
    assert got[2]["n_repeat_words"] == 420 and got[4]["word_chars"] == 2


def test_bands_alone_reject_keyword_lists_and_encoded_data(spark):
    """Made-up texts of enough words that seldom repeat three in a row."""
    rng = random.Random(5)
    tags = ["".join(rng.choices("abcdefghij", k=20)) for _ in range(40)]
    listing = " ".join(rng.choices(tags, k=400))
    encoded = " ".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(80))
    half = prose(7, 1400) + " " + " ".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(110))
    got = quality.judge_quality(table(spark, enumerate([prose(8, 900), listing, encoded, half]))).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in got] == [False] * 4
    assert [r["kept"] for r in got] == [True, False, False, False]


def test_repeated_words_are_counted_once():
    words = [b"a", b"b", b"c", b"a", b"b", b"c", b"x", b"y"]
    assert quality.repeated_words(words) == 6
    assert quality.repeated_words([b"a"] * 5) == 5


def test_toxic_sentences_are_learned_from_document_labels(spark):
    bad = ["grobnik", "grobnaz", "grobnel"]  # made-up insults of one stem
    texts = [(i, prose(i, 90) + (f" You are a {bad[i % 3]} there. " if i % 4 == 0 else " ") + prose(1000 + i, 60)) for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts if i % 3], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where("doc_id % 3 = 0").collect()
    right = [(r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in got]
    assert np.mean(right) > 0.97
    assert all("grobn" in s for r in got if r["doc_id"] % 4 == 0 for s in r["toxic_sentences"])


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(i, 150) for i in range(25)]
    for base in range(10):
        for edits in (1, 2, 3, 9):
            words = texts[base].split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0]] * 30 + ["two words", "Two words!"]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= near_duplicates.SIMILARITY * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    assert {i: min(k for k in got if root[k] == root[i]) for i in got} == got


def test_near_duplicates_are_found_among_many_texts_with_a_common_passage(spark):
    passage = prose(5000, 90)
    texts = []
    for i in range(300):
        own = prose(6000 + i, 36)
        texts += [f"{passage} {own}", f"{passage} {own} changed"]
    got = near_duplicates.group_near_duplicates(table(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {i: i - i % 2 for i in range(600)}


def test_copies_that_are_similar_only_to_their_original_share_its_group(spark):
    rng = random.Random(5)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(original)]
    for i in range(600):
        copy = original.copy()
        for k, at in enumerate(rng.sample(range(300), 5)):
            copy[at] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    shingles = [near_duplicates.shingles(t) for t in texts]
    assert all(near_duplicates.aligned_similarity(shingles[0], s) >= 0.8 for s in shingles)
    assert sum(near_duplicates.aligned_similarity(shingles[1], s) >= 0.8 for s in shingles) < 60
    docs = table(spark, enumerate(texts))
    assert {r["group_id"] for r in near_duplicates.group_near_duplicates(docs).collect()} == {0}


def test_pairs_that_are_still_apart_include_every_similar_one(spark):
    rng = random.Random(6)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for i in range(60):
        text = common + [f"t{i}w{k}" for k in range(60)]
        for _ in range(3):
            texts.append(" ".join(text))
            text = text.copy()
            text[rng.randrange(120)] = f"new{len(texts)}"
    shingles = [near_duplicates.shingles(t) for t in texts]
    similar = {(f"{a:03}", f"{b:03}") for b in range(len(texts)) for a in range(b)
               if near_duplicates.aligned_similarity(shingles[a], shingles[b]) >= 0.8}
    rows = spark.createDataFrame([(f"{i:03}", f"{i:03}", t) for i, t in enumerate(texts)], "key string, root string, text string")
    counts = spark.sparkContext.broadcast(near_duplicates._text_counts(rows))
    found = {(r["a"], r["b"]) for r in near_duplicates._still_apart(rows, counts).collect()}
    assert len(similar) >= 120 and similar <= found
    assert len(found) < 2 * len(similar)


def test_aligned_similarity_is_that_of_the_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() > 0.08] + [99] * rng.randint(0, 2)
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        true = row[-1] / (len(a) + len(b) - row[-1])
        got = near_duplicates.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got == pytest.approx(true) or max(got, true) < near_duplicates.SIMILARITY


def test_tokens_equal_those_of_the_public_library_and_decode_again(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["".join(rng.choice("aest'' \n\t1,!é漢ßlvrdm \x1c🙂") for _ in range(rng.randint(0, 80))) for _ in range(2000)]
    texts += ["don't we'll I'VE 's's", "x" * 5000, "", prose(1, 500)]
    rows = bpe.decode_tokens(bpe.encode_texts(table(spark, list(enumerate(texts))))).collect()
    for r in rows:
        ids = public.encode_ordinary(r["text"])
        assert bytes(r["token_ids"]) == struct.pack(f"<{len(ids)}I", *ids), r["text"]
        assert hashlib.sha256(r["decoded"]).digest() == hashlib.sha256(r["text"].encode()).digest()
        starts = np.frombuffer(r["token_offsets"], "<u4").tolist()
        assert [r["text"].encode()[a:b] for a, b in zip(starts, [*starts[1:], None])] == [public.decode_single_token_bytes(i) for i in ids]


def test_forward_sum_covers_all_ways_to_cut_a_word():
    pieces = ["▁", "a", "b", "ab", "▁a", "▁ab", "ba"]
    chance = np.array([[0.1], [0.2], [0.15], [0.25], [0.1], [0.05], [0.15]])
    p = dict(zip(pieces, chance[:, 0]))

    def total(word):
        return 1.0 if not word else sum(p[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in p)

    size, found = language.Pieces(pieces).lattice(["▁abab", "▁ba", "▁"])
    got = language.forward(size, found, language._with_unknown(chance))[size, range(3), 0]
    assert got == pytest.approx([total("▁abab"), total("▁ba"), total("▁")])
    assert np.exp(language.log_chances(size, found, language._with_unknown(chance)))[:, 0] == pytest.approx(got)


def test_words_of_any_length_have_a_chance_under_every_language():
    pieces = language.Pieces(["▁", "a", "b", "ab", "abababababab"])
    chance = language._with_unknown(np.array([[0.1, 0.1], [0.2, 1e-6], [0.15, 0.2], [0.25, 1e-5], [0.3, 1e-9]]))
    short, long = "▁" + "ab" * 20, "▁" + "ab" * 3000 + "?"
    both = language.log_chances(*pieces.lattice([short, long]), chance)
    alone = language.forward(*pieces.lattice([short]), chance)[len(short), 0]
    assert np.exp(both[0]) == pytest.approx(alone, rel=1e-9)
    assert np.isfinite(both).all() and (both[1] < 20 * both[0]).all()


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


TEXT = "The river was high that spring, and the people of the town had to move their boats to the upper side of the bridge."
MORE = "It was not until the summer that they could bring them back, and by then most of the boats had to be mended."


@pytest.mark.parametrize("page", [
    f'<div class="layout with-sidebar"><p>{TEXT}</p><p>{MORE}</p><div class="sidebar"><p>{TEXT} No.</p></div></div>',
    f'<body class="no-sidebar has-comments"><section id="category-banner"><p>{TEXT}</p><p>{MORE}</p></section></body>',
    f'<form action="/"><div><p>{TEXT}</p><p>{MORE}</p></div><form><p>Your name</p></form></form>',
    f'<div class="widget"><h1></h1><p>{TEXT}</p><p>{MORE}</p></div><div id="commentList"><p>{TEXT}</p></div>',
    f'<p>{TEXT}</p><p>{MORE}</p><article><a href="/x">More about boats</a></article>',
    f'<nav><a href="/">Home</a></nav><article><p>{TEXT}</p><p><a href="/b">{MORE}</a></p><ul><li><a href="/c">Next story</a></li></ul></article>',
])
def test_main_text_survives_common_page_shapes(page):
    assert html_text.main_text(page) == f"{TEXT}\n\n{MORE}"


def test_columns_with_inner_names_are_kept(spark):
    passage = prose(77, 60)
    rows = [(1, passage), (2, f"{prose(78, 60)} {passage}"), (None, "short"), (3, None)]
    names = ("_id", "_text", "_key", "key", "_later", "later", "run", "_docs")
    docs = table(spark, rows).drop("key", "run").withColumns({c: F.col("doc_id") for c in names})
    items = spark.createDataFrame([("a", passage), ("b", prose(79, 60))], "item_id string, text string")
    for found in (repeats.remove_repeats(docs), near_duplicates.group_near_duplicates(docs),
                  decontamination.find_contamination(docs, items), decontamination.find_contamination(docs, items, index_bytes=200)):
        got = found.collect()
        assert len(got) == 4 and all(r[c] == r["doc_id"] for r in got for c in names)
        if "contaminated" in found.columns:
            assert {r["doc_id"] for r in got if r["contaminated"]} == {1, 2}


def test_characters_newer_than_pythons_tables(spark):
    text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn" and c % 16 < 12
                   and (c < 0x40000 and c % 65536 < 0xFFF0))[:400_000]
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    wanted = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text)
    ids = bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["token_ids"]
    assert np.frombuffer(ids, "<u4").tolist() == wanted
