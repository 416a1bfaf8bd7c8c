"""Score texts with a hierarchical Pitman-Yor language model.

Every preceding word has a restaurant of the words that follow it. Their new
tables are served by one restaurant of all words, and its new tables by a
spelling model: restaurants for every context of up to three preceding
characters, each of which takes its dishes from the restaurant of the next
shorter context. Table counts are drawn by Gibbs sampling, a cell at a time
given the restaurant above it, and predictive probabilities are averaged over
several draws.

Counts of words and word pairs cover the whole training corpus and stay
distributed; pairs are held as hashes of their two words. The spelling
model has a fixed alphabet, and so a fixed largest size, and is sampled on the
driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.llm.arrow import slices, text_only
from pricebook.session import scratch_path, stored

#: The most frequent characters have a symbol each; OTHER stands for the rest, EDGE for a word's start and end.
SYMBOLS = 64
OTHER, EDGE = 62, 63
ORDER = 3
CODE_POINTS = 0x110000
STRENGTH = 10.0
#: Gibbs sweeps over the spelling model per pass over the words, and how many of the last ones are averaged.
SWEEPS, KEPT_SWEEPS = 8, 4
PASSES = 2
WORD_DRAWS = 4
PAIR_DRAWS = 4
#: So many of the most frequent words are sent to all tasks; the others are joined.
FREQUENT = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, and an empty word as the end of the text."""
    return (text.translate(_LOWER).split() if text else []) + [b""]


def word_codes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each distinct token, the tokens of all texts in order as places in it, and tokens per text."""
    place: defaultdict[bytes, int] = defaultdict(count().__next__)
    end = place[b""]
    tokens, sizes = [], []
    for text in texts:
        own = tokens_of(text)
        tokens.append(np.fromiter(map(place.__getitem__, own), np.int64, len(own)))
        sizes.append(len(own))
    codes = np.array([xxhash.xxh3_64_intdigest(w) for w in place], np.uint64).view(np.int64)
    return codes, np.concatenate([[end], *tokens]).astype(np.int64), np.array(sizes, np.int64)


def draw_tables(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each cell sit, where a new one opens with weight `new_table`.

    Customers are seated one by one up to the 16th, and then in blocks that
    grow by a tenth and within which the weights are held.
    """
    tables = (customers > 0).astype(np.int64)
    low, most = 1, int(customers.max(initial=0))
    while low < most:
        high = low + 1 + (low // 10 if low >= 16 else 0)
        own = np.flatnonzero(customers > low)
        chance = new_table[own] / (new_table[own] + low - discount * tables[own])
        tables[own] += rng.binomial(np.minimum(customers[own], high) - low, np.clip(chance, 0, 1))
        low = high
    return tables


def discount_of(singles: float, pairs: float) -> float:
    return min(0.95, max(0.05, singles / (singles + 2 * pairs))) if singles else 0.5


@dataclass
class Spelling:
    """Probabilities of the next symbol after every known context, with the shorter contexts as fallback."""

    alphabet: np.ndarray  # symbol of each code point
    row_of: np.ndarray  # context of three symbols -> row
    chance: np.ndarray  # row, symbol

    def cells(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Contexts and symbols of all words' characters and ends, where words start, and which characters are OTHER."""
        text = (b"\n".join(words) + b"\n").decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        end = codes == 10
        symbol = np.where(end, EDGE, self.alphabet[codes]).astype(np.int64)
        since = np.arange(len(codes)) - np.maximum.accumulate(np.where(np.append(True, end[:-1]), np.arange(len(codes)), 0))
        context = np.zeros(len(codes), np.int64)
        for back in range(ORDER, 0, -1):
            before = np.append(np.full(min(back, len(codes)), EDGE), symbol[:-back])[:len(codes)]
            context = context * SYMBOLS + np.where(since >= back, before, EDGE)
        return context, symbol, np.append(0, np.flatnonzero(end)[:-1] + 1), symbol == OTHER

    def log_chance(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        if not words:
            return np.empty(0)
        context, symbol, start, other = self.cells(words)
        return np.add.reduceat(np.log(self.chance[self.row_of[context], symbol]) - other * np.log(CODE_POINTS), start)


def sample_spelling(alphabet: np.ndarray, cells: np.ndarray, customers: np.ndarray, rng: np.random.Generator) -> Spelling:
    """Gibbs sampling of the character restaurants; cells are contexts times SYMBOLS plus symbols."""
    levels = []  # per context length: cells, and for each cell of the next longer contexts its place here
    for length in range(ORDER, -1, -1):
        if length < ORDER:
            cells, parent = np.unique(cells % SYMBOLS ** (length + 1), return_inverse=True)
            levels[-1].append(parent)
        contexts, restaurant = np.unique(cells // SYMBOLS, return_inverse=True)
        levels.append([cells, contexts, restaurant])
    levels[-1].append(None)
    tables = [None] * (ORDER + 1)
    uniform = np.full(SYMBOLS, 1 / SYMBOLS)
    total = None
    for sweep in range(SWEEPS):
        # Seat from the longest contexts down; tables are the customers of the restaurant above.
        counts = [customers]
        for i, (own, contexts, restaurant, parent) in enumerate(levels):
            c = counts[i]
            d = discount_of((c == 1).sum(), (c == 2).sum())
            above = (previous[i + 1][parent] if parent is not None else uniform[own % SYMBOLS]) if sweep else np.full(len(own), 1 / SYMBOLS)
            seated = tables[i] if sweep else c > 0
            weight = STRENGTH + d * np.bincount(restaurant, seated, len(contexts))
            tables[i] = draw_tables(c, weight[restaurant] * above, d, rng)
            if parent is not None:
                counts.append(np.bincount(parent, tables[i], len(levels[i + 1][0])).astype(np.int64))
        # Predictive probabilities from the shortest contexts up.
        previous, dense, known = [None] * (ORDER + 1), uniform[None, :], np.zeros(1, np.int64)
        for i in range(ORDER, -1, -1):
            own, contexts, restaurant, _ = levels[i]
            c, t = counts[i].astype(float), tables[i]
            d = discount_of((c == 1).sum(), (c == 2).sum())
            size = np.bincount(restaurant, c, len(contexts)) + STRENGTH
            weight = STRENGTH + d * np.bincount(restaurant, t, len(contexts))
            base = dense if i == ORDER else dense[known[contexts % (SYMBOLS ** (ORDER - i - 1))]]
            chance = base * (weight / size)[:, None]
            chance[restaurant, own % SYMBOLS] += (c - d * t) / size[restaurant]
            previous[i] = chance[restaurant, own % SYMBOLS]
            # Contexts never seen keep the row of their next shorter context.
            shorter = known if i == ORDER else known[np.arange(SYMBOLS ** (ORDER - i)) % len(known)]
            known = shorter.copy()
            known[contexts] = np.arange(len(contexts)) + len(dense)
            dense = np.vstack([dense, chance])
        if sweep >= SWEEPS - KEPT_SWEEPS:
            total = dense if total is None else total + dense
    return Spelling(alphabet, known.astype(np.int32), total / KEPT_SWEEPS)


@dataclass
class LanguageModel:
    words: DataFrame  # word, n (training tokens), log10_chance, log10_new (weight of new tables among the words after it)
    pairs: DataFrame  # pair, gain: what a word's log10 probability wins after this preceding word
    tokens: int
    distinct: int
    unknown: float  # log10_chance of words that are not listed


def count_words(docs: DataFrame, training) -> DataFrame:
    """word, its hash `code` and n, its tokens in training texts; words of other texts are listed with 0."""
    def compute(batches):
        for batch in batches:
            for part in slices(batch):
                seen: tuple[Counter, Counter] = (Counter(), Counter())
                for text, own in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("own").to_pylist()):
                    seen[bool(own)].update(tokens_of(text))
                counts = dict.fromkeys(seen[0], 0) | seen[1]
                codes = np.array([xxhash.xxh3_64_intdigest(w) for w in counts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                                 names=["code", "word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"), training.alias("own"))
    return texts.mapInArrow(compute, "code long, word binary, n long").groupBy("code", "word").agg(F.sum("n").alias("n"))


def pair_code(context, word):
    """One hash for a pair of word hashes, from Columns."""
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(word)


def count_pairs(docs: DataFrame, training) -> DataFrame:
    """context, word (hashes) and n, how often the word follows the context in training texts.

    The end of a text is also the context of a text's first word.
    """
    def compute(batches):
        for batch in batches:
            for part in slices(batch, 8 << 20):
                codes, tokens, _ = word_codes(part.column("text").cast(pa.binary()).to_pylist())
                pairs, n = np.unique(tokens[:-1] * len(codes) + tokens[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes[pairs // len(codes)]), pa.array(codes[pairs % len(codes)]), pa.array(n)],
                                                 names=["context", "word", "n"])

    texts = docs.where(training).select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(compute, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat_pairs(pairs: DataFrame, words: DataFrame, tokens: int, discount: float) -> DataFrame:
    """pairs with the tables of each word in its context's restaurant: one draw, and the mean of several.

    words: code and n. A word that came once sits at one table, so only the others are joined.
    """
    contexts = pairs.groupBy("context").agg(F.count("*").alias("weight"))

    def draw(batches):
        for batch in batches:
            n = batch.column("n").to_numpy()
            weight = (STRENGTH + discount * batch.column("weight").to_numpy()) * batch.column("chance").to_numpy()
            rng = np.random.default_rng(xxhash.xxh3_64_intdigest(batch.column("word").to_numpy().tobytes()))
            draws = [draw_tables(n, weight, discount, rng) for _ in range(PAIR_DRAWS)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("context", "word", "n")), pa.array(draws[-1]),
                                              pa.array(sum(draws) / PAIR_DRAWS)], names=["context", "word", "n", "tables", "mean_tables"])

    often = pairs.where("n > 1").join(words.select(F.col("code").alias("word"), (F.col("n") / tokens).alias("chance")), "word").join(contexts, "context")
    return often.mapInArrow(draw, "context long, word long, n long, tables long, mean_tables double").unionByName(
        pairs.where("n = 1").select("*", F.lit(1).cast("long").alias("tables"), F.lit(1.0).alias("mean_tables")))


def _alphabet(words: DataFrame) -> np.ndarray:
    def compute(batches):
        seen = np.zeros(CODE_POINTS, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("word").to_pylist()).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            seen += np.bincount(codes, minlength=CODE_POINTS)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["code", "n"])

    top = words.select("word").mapInArrow(compute, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    symbols = np.full(CODE_POINTS, OTHER, np.uint8)
    for i, row in enumerate(top.orderBy(F.desc("n"), "code").limit(OTHER).collect()):
        symbols[row["code"]] = i
    return symbols


def train_language_model(docs: DataFrame, training) -> LanguageModel:
    """Count the words of docs and fit the model to the texts for which the column `training` is true.

    Words that no training text has are one event, the unknown word, which
    gets the probability of all spellings outside the vocabulary. Null texts
    count as empty. Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    listed = stored(count_words(docs, training), "words")
    sums = listed.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = int(sums[0] or 0), int(sums[1] or 0)
    pairs = stored(count_pairs(docs, training), "pairs")
    pair_discount = discount_of(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    pairs = stored(seat_pairs(pairs, listed, max(1, tokens), pair_discount), "seated_pairs")
    # The tables of all contexts are the customers of the restaurant above them.
    served = pairs.groupBy(F.col("word").alias("code")).agg(F.sum("tables").alias("customers"))
    words = stored(listed.join(served, "code", "left").na.fill(0, ["customers"]), "customers")
    sums = words.agg(F.sum("customers"), F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first()
    customers, discount = int(sums[0] or 0), discount_of(sums[1] or 0, sums[2] or 0)
    known = words.where("n > 0")
    spelling = Spelling(_alphabet(known), np.zeros(SYMBOLS**ORDER, np.int32), np.full((1, SYMBOLS), 1 / SYMBOLS))
    tables = distinct
    for turn in range(PASSES if distinct else 0):
        shared, weight = spark.sparkContext.broadcast(spelling), STRENGTH + discount * tables

        def seat(batches, turn=turn, shared=shared, weight=weight):
            """Tables of each word given the spelling model, as counts of the cells that they add to it."""
            for batch in batches:
                own, n = batch.column("word").to_pylist(), batch.column("customers").to_numpy()
                rng = np.random.default_rng([turn, xxhash.xxh3_64_intdigest(own[0]) if own else 0])
                t = draw_tables(n, weight * np.exp(shared.value.log_chance(own)), discount, rng) if turn else np.ones(len(n), np.int64)
                context, symbol, start, _ = shared.value.cells(own)
                cell, place = np.unique(context * SYMBOLS + symbol, return_inverse=True)
                each = np.repeat(t, np.diff(np.append(start, len(context))))
                yield pa.RecordBatch.from_arrays([pa.array(np.append(cell, -1)), pa.array(np.append(
                    np.bincount(place, each, len(cell)).astype(np.int64), t.sum()))], names=["cell", "n"])

        cells = known.mapInArrow(seat, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")
        tables = int(cells["n"].iloc[0])  # cell -1
        spelling = sample_spelling(spelling.alphabet, cells["cell"].to_numpy()[1:], cells["n"].to_numpy()[1:], np.random.default_rng(turn))
    shared, weight = spark.sparkContext.broadcast(spelling), STRENGTH + discount * tables

    def seat_often(batches):
        """Mean tables of each word over several draws, and its part of all spellings."""
        for batch in batches:
            own, n = batch.column("word").to_pylist(), batch.column("customers").to_numpy()
            spelled = np.exp(shared.value.log_chance(own))
            rng = np.random.default_rng(xxhash.xxh3_64_intdigest(own[0]) if own else 0)
            seated = sum(draw_tables(n, weight * spelled, discount, rng) for _ in range(WORD_DRAWS)) / WORD_DRAWS
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("code", "word", "n", "customers")), pa.array(seated), pa.array(spelled)],
                                             names=["code", "word", "n", "customers", "seated", "spelled"])

    fitted = stored(words.mapInArrow(seat_often, "code long, word binary, n long, customers long, seated double, spelled double"), "model")
    sums = fitted.where("n > 0").agg(F.sum("seated"), F.sum("spelled")).first()
    weight_of_new = STRENGTH + discount * (sums[0] or 0)
    # The words outside the vocabulary share what the spelling model leaves to them.
    left = 1 - min(1 - 1e-9, sums[1] or 0)
    unknown = float(np.log10(weight_of_new * left / (STRENGTH + customers)))
    listed_chance = F.log10((F.col("customers") - discount * F.col("seated") + weight_of_new * F.col("spelled")) / (STRENGTH + customers))
    fitted = fitted.select("code", "word", "n", F.when(F.col("n") > 0, listed_chance).otherwise(unknown).alias("log10_chance"))
    # P(word | context) = (n - discount * tables + new * P(word)) / (STRENGTH + all n), with new = STRENGTH + discount * all tables.
    # Its logarithm is split into log P(word), a part of the context alone, and a gain that only pairs of the training texts have.
    new = STRENGTH + pair_discount * F.sum("mean_tables")
    contexts = stored(pairs.groupBy("context").agg(new.alias("new"), F.log10(new / (STRENGTH + F.sum("n"))).alias("log10_new")), "contexts")
    seated = pairs.select("context", "word", (F.col("n") - pair_discount * F.col("mean_tables")).alias("seated"))
    shares = seated.join(contexts.select("context", "new"), "context").select(
        pair_code(F.col("context"), F.col("word")).alias("pair"), "word", (F.col("seated") / F.col("new")).alias("share"))
    gains = shares.join(fitted.select(F.col("code").alias("word"), "log10_chance"), "word").select(
        "pair", F.log10(1 + F.col("share") / F.pow(F.lit(10.0), F.col("log10_chance"))).alias("gain"))
    scored = fitted.join(contexts.select(F.col("context").alias("code"), "log10_new"), "code", "left")
    return LanguageModel(stored(scored.select("word", "n", "log10_chance", F.coalesce("log10_new", F.lit(0.0)).alias("log10_new")), "scored_words"),
                         stored(gains, "gains"), tokens, distinct, unknown)


def text_pairs(docs: DataFrame) -> DataFrame:
    """key of each row of docs, the pairs of consecutive words in it, and how often each comes."""
    def compute(batches):
        for batch in batches:
            for part in slices(batch, 8 << 20):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                codes, tokens, sizes = word_codes(texts)
                context = codes[tokens[:-1]].view(np.uint64)
                pair = ((context << np.uint64(1)) | (context >> np.uint64(63))) ^ codes[tokens[1:]].view(np.uint64)
                distinct, place = np.unique(pair, return_inverse=True)
                own, times = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(distinct) + place, return_counts=True)
                keys = np.array([row_key(i, t) for i, t in zip(part.column("doc_id").to_pylist(), texts)], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[own // max(1, len(distinct))]), pa.array(distinct[own % max(1, len(distinct))].view(np.int64)),
                                                  pa.array(times)], names=["key", "pair", "times"])

    return text_only(docs).mapInArrow(compute, "key long, pair long, times long")


def row_key(doc_id, text: bytes | None) -> int:
    """Hash of a row; only equal rows share it."""
    return xxhash.xxh3_64_intdigest(text or b"", xxhash.xxh3_64_intdigest(repr((doc_id, text is None)))) - (1 << 63)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of docs.

    score is the log10 probability of the text, base_score that under add-one
    counts of single words. Frequent words are summed while a text is read; the
    others are joined with the model's words and summed per document, and so are
    pairs of consecutive words. Words that the model does not list count as the
    unknown word. A null text is scored as
    an empty one. Repeated rows are all returned. Only doc_id and text are read,
    so further columns cannot clash.
    """
    spark = docs.sparkSession
    events = float(model.tokens + model.distinct + 1)
    base = F.log10((F.col("n") + 1) / F.lit(events))
    unlisted = {"known": 0, "base": -float(np.log10(events)), "own": model.unknown}
    words = model.words.select("word", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"),
                               (F.col("log10_chance") + F.col("log10_new")).alias("own"))
    top = model.words.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word")
    top = words.join(F.broadcast(top), "word", "left_semi").toPandas()
    shared = spark.sparkContext.broadcast((top["word"].map(bytes).tolist(), top[["known", "base", "own"]].to_numpy()))
    id_type = docs.schema["doc_id"].dataType

    def compute(batches):
        place, values = {w: i for i, w in enumerate(shared.value[0])}, shared.value[1]
        for batch in batches:
            for part in slices(batch, 8 << 20):
                rows, rest_words, rest_times, rest_keys, rest_count = [], [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                    tokens = tokens_of(text)
                    at = np.array([place.get(w, -1) for w in tokens])
                    key = row_key(doc_id, text)
                    rows.append((key, len(tokens), *values[at[at >= 0]].sum(axis=0).tolist()))
                    rare = Counter([tokens[i] for i in np.flatnonzero(at < 0).tolist()])
                    rest_words.extend(rare)
                    rest_times.extend(rare.values())
                    rest_keys.append(key)
                    rest_count.append(len(rare))
                n, m = len(rows), len(rest_words)
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([pa.array(columns[0], pa.int64()), pa.array(np.repeat(np.array(rest_keys, np.int64), rest_count))]),
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(m, part.column("doc_id").type)]),
                    pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array(rest_words, pa.binary())]),
                    pa.concat_arrays([pa.array(columns[1], pa.int64()), pa.array(rest_times, pa.int64())]),
                    *(pa.concat_arrays([pa.array(c, pa.float64()), pa.nulls(m, pa.float64())]) for c in columns[2:]),
                ], names=["key", "doc_id", "word", "times", "known_sum", "base_sum", "own_sum"])

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("doc_id", id_type), T.StructField("word", T.BinaryType()),
                           T.StructField("times", T.LongType()),
                           *(T.StructField(c, T.DoubleType()) for c in ("known_sum", "base_sum", "own_sum"))])
    rows = text_only(docs).mapInArrow(compute, schema)
    path = scratch_path(spark, "tokens")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    whole = rows.where("word is null").select("key", "doc_id", F.lit(1).alias("copies"), "times", "known_sum", "base_sum", "own_sum")
    rest = rows.where("word is not null").join(words, "word", "left").select(
        "key", F.lit(None).cast(id_type).alias("doc_id"), F.lit(0).alias("copies"), F.lit(0).cast("long").alias("times"),
        *((F.col("times") * F.coalesce(c, F.lit(value))).cast("double").alias(f"{c}_sum") for c, value in unlisted.items()))
    follows = text_pairs(docs).join(model.pairs, "pair").select(
        "key", F.lit(None).cast(id_type).alias("doc_id"), F.lit(0).alias("copies"), F.lit(0).cast("long").alias("times"),
        F.lit(0.0).alias("known_sum"), F.lit(0.0).alias("base_sum"), (F.col("times") * F.col("gain")).alias("own_sum"))
    # Equal rows have equal sums, so each of the copies gets its part.
    one = lambda c: F.sum(c) / F.sum("copies")
    sums = whole.unionByName(rest).unionByName(follows).groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), one("times").cast("long").alias("n_tokens"),
        F.round(one("known_sum")).cast("long").alias("n_known"), one("base_sum").alias("base_score"), one("own_sum").alias("score"))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    docs = text_only(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train_language_model(docs, ~held_out)
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
