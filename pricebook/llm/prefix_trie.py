"""Prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes, so the trie tells how
much text a shared prefix saves. It is built as a van Emde Boas layout is: all
sequences are cut at half of the greatest depth and the cut prefixes are named;
the trie above the cut and the forest below it, whose roots are those names,
are cut in half again, and so on. All tries of one height are cut in the same
pass, so the number of passes grows with the logarithm of the depth. On the way
back, the totals of each lower trie are grafted onto the path above its root.

A prefix is named by the exclusive or of its turns' hashes, which include the
turns' positions. No step needs a conversation, or the members of a node, as a
whole.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.session import stored

#: So many ids are joined to one text before they are hashed.
IDS_PER_PIECE = 10_000


def number_turns(turns: DataFrame, *order: str) -> DataFrame:
    """turns with `position`, 1 for the first turn of each conversation in this order, and `length`, their number.

    Rows are sorted over all partitions, so a conversation may spread over many.
    """
    ordered = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    runs = rows.groupBy("conv_id", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    parts = Window.partitionBy("conv_id").orderBy("_part")
    runs = runs.withColumns({"_before": F.sum("_n").over(parts) - F.col("_n"), "length": F.sum("_n").over(Window.partitionBy("conv_id"))})
    return (rows.join(runs.drop("_n"), ["conv_id", "_part"])
            .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before") + 1)
            .select(*turns.columns, "position", "length"))


def _trie(position: str, height: int) -> Column:
    """Number of the layer of this height in which a position lies."""
    return F.floor((F.col(position) - 1) / height).cast("long")


def _below_cut(position: str, half: int) -> Column:
    return (F.col(position) - 1).bitwiseAND(half) != 0


def name_prefixes(steps: DataFrame, height: int) -> DataFrame:
    """steps (conv_id, position, length, a, b) with above_a and above_b, which name the turns before each one."""
    zero = F.lit(0).cast("long")
    steps = steps.withColumns({"above_a": zero, "above_b": zero})
    half = height // 2
    while half:
        below, trie = _below_cut("position", half), _trie("position", 2 * half)
        crosses = F.col("length") > trie * 2 * half + half
        cut = steps.where(~below & crosses).groupBy("conv_id", trie.alias("trie")).agg(F.bit_xor("a").alias("_a"), F.bit_xor("b").alias("_b"))
        lower = steps.where(below).withColumn("trie", trie).join(cut, ["conv_id", "trie"]).withColumns(
            {"above_a": F.col("above_a").bitwiseXOR(F.col("_a")), "above_b": F.col("above_b").bitwiseXOR(F.col("_b"))})
        steps = stored(steps.where(~below).unionByName(lower.select(*steps.columns)), "prefixes")
        half //= 2
    return steps


def graft_totals(nodes: DataFrame, paths: DataFrame, height: int, sums: list[str]) -> DataFrame:
    """nodes (conv_id, depth, parent_conv_id and the columns `sums`), each with its sums over its whole subtree.

    paths has, per turn of a conversation, the conv_id that names its node.
    """
    half = 1
    while half < height:
        is_root = (F.col("depth") - 1).bitwiseAND(2 * half - 1) == half
        grafts = nodes.where(is_root).groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
            *[F.sum(c).alias(c) for c in sums])
        grafts = grafts.withColumn("trie", _trie("depth", half)).drop("depth")
        above = paths.withColumn("trie", _trie("position", half)).join(grafts, ["conv_id", "trie"]).groupBy(
            F.col("node").alias("conv_id"), F.col("position").alias("depth")).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        grown = nodes.join(above, ["conv_id", "depth"], "left").withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums})
        nodes = stored(grown.select(*nodes.columns), "totals")
        half *= 2
    return nodes


def digest_members(members: DataFrame) -> DataFrame:
    """(conv_id, depth) with ends_sha256, the SHA-256 of its `member` ids in order, joined by commas.

    Ids are joined to pieces in all tasks; only the pieces of a node meet in one, which reads them one by one.
    """
    node, id_type = ["conv_id", "depth"], members.schema["conv_id"].dataType

    def join_ids(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*node, "member")]
            rows, own = [], []
            for conv_id, depth, member in zip(*columns):
                if not rows or rows[-1][:2] != (conv_id, depth) or len(own) >= IDS_PER_PIECE:
                    if rows:
                        rows[-1] += (",".join(own),)
                    rows.append((conv_id, depth, member))
                    own = []
                own.append(str(member))
            if rows:
                rows[-1] += (",".join(own),)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), [*batch.schema, pa.field("ids", pa.string())])],
                                                 names=[*node, "first", "ids"])

    def hash_pieces(batches):
        last, digest = None, hashlib.sha256()
        for batch in batches:
            rows = []
            for conv_id, depth, ids in zip(*[batch.column(c).to_pylist() for c in (*node, "ids")]):
                if last == (conv_id, depth):
                    digest.update(b",")
                elif last:
                    rows.append((*last, digest.hexdigest()))
                    digest = hashlib.sha256()
                last = (conv_id, depth)
                digest.update(ids.encode())
            yield result(rows)
        yield result([(*last, digest.hexdigest())] if last else [])

    def result(rows):
        conv_ids, depths, digests = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(conv_ids, arrow_id), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
                                          names=[*node, "ends_sha256"])

    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type.simpleString()]
    pieces = T.StructType([members.schema["conv_id"], T.StructField("depth", T.LongType()), T.StructField("first", id_type), T.StructField("ids", T.StringType())])
    out = T.StructType([members.schema["conv_id"], T.StructField("depth", T.LongType()), T.StructField("ends_sha256", T.StringType())])
    ordered = members.select(*node, "member").repartitionByRange(*node, "member").sortWithinPartitions(*node, "member")
    joined = ordered.mapInArrow(join_ids, pieces)
    return joined.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(hash_pieces, out)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations (conv_id, turn, role, text), from the textless root on.

    Nodes are named by conv_id, their smallest member, and depth. Per node:
    parent_conv_id (null for the root), n_convs, n_children, n_leaves and
    saved_tokens over its subtree, and ends_sha256 over the members that end
    there. saved_tokens counts, per node, the UTF-8 bytes of its last text for
    every member but one.

    Turns follow each other by `turn`, nulls first, and by their content where
    that is equal; repeated rows are turns of their own. A null role or text is
    an empty one. Turns without a conv_id belong to no conversation.
    `conversations` lists ids (conv_id) that count even without a turn. Further
    columns are not read. No conversation at all gives no node. conv_id may be a
    string or an integer.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    steps = number_turns(hashed, "turn", "a", "b").drop("turn").withColumns(
        {"a": F.xxhash64("position", "a"), "b": F.xxhash64("b", "position")})
    steps = stored(steps, "steps")
    ids = steps.where("position = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast(steps.schema["conv_id"].dataType))).distinct()
    height = 1
    while height < (steps.agg(F.max("length")).first()[0] or 0):
        height *= 2

    named = name_prefixes(steps, height).withColumns({c: F.col(c).bitwiseXOR(F.col(f"above_{c}")) for c in "ab"})
    node = ["position", "a", "b"]
    found = named.groupBy(*node).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    paths = stored(named.join(found, node).select("conv_id", "position", "length", "node", "n_convs", "bytes"), "paths")

    own = paths.where("conv_id = node").select("conv_id", F.col("position").alias("depth"), "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    parents = paths.select("conv_id", (F.col("position") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    own = own.join(parents, ["conv_id", "depth"], "left").join(F.broadcast(root.select(F.col("conv_id").alias("_root"))), how="left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_root")).drop("_root")
    own = stored(own, "nodes")
    children = own.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    zero = F.lit(0).cast("long")
    nodes = own.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    totals = graft_totals(nodes, paths.select("conv_id", "position", "node"), height, ["n_leaves", "saved_tokens"])

    top = totals.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = root.join(F.broadcast(top)).withColumns({
        "depth": zero, "parent_conv_id": F.lit(None).cast(steps.schema["conv_id"].dataType),
        "n_leaves": F.greatest(F.coalesce("n_leaves", zero), F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", zero)})
    ends = paths.where("position = length").select(F.col("node").alias("conv_id"), F.col("position").alias("depth"), F.col("conv_id").alias("member"))
    turnless = ids.join(paths.where("position = 1").select("conv_id"), "conv_id", "left_anti").join(F.broadcast(root.select(F.col("conv_id").alias("_root"))))
    ends = ends.unionByName(turnless.select(F.col("_root").alias("conv_id"), zero.alias("depth"), F.col("conv_id").alias("member")))
    return (totals.unionByName(top.select(*totals.columns)).join(digest_members(ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
