"""Promotion windows: merges into the promotions table and savings in force.

Keys compare with plain equality, so a key with a NULL part matches nothing
and is always inserted. Inserted rows get ids above every stored id, derived
from their sheet row and the length of the files before theirs, so that a
recomputed task yields the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.functions.ordering import totals_before
from pricebook.operators.intervals import day_buckets, window_buckets

#: Column of rows to merge with the summed lengths of the files before theirs.
ROWS_BEFORE = "rows_before"


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _any_null(cols) -> Column:
    return ~_all_not_null(cols)


def next_id_base(target: DataFrame) -> Column:
    """Literal one above the largest stored id (1 for an empty table)."""
    top = target.agg(F.max("id")).first()[0]
    return F.lit((top or 0) + 1).cast("long")


def with_new_ids(rows: DataFrame, all_rows: DataFrame, base: Column) -> DataFrame:
    """rows with ``id``: base, plus the lengths of the files before theirs, plus the sheet row.

    A file's length is its last row number. Ids so grow by no more than the
    rows merged, whatever the workbook ids are. The lengths before a file come
    with the rows (ROWS_BEFORE) or are summed over ``all_rows``, the merge's rows.
    Rows with a ``file_seq`` but no ROWS_BEFORE get the ids that merging their
    files one at a time gives, each above the ids inserted before.
    """
    if ROWS_BEFORE not in rows.columns:
        one_by_one = "file_seq" in rows.columns
        file, length = ("file_seq", F.max("row_num") + 1) if one_by_one else ("workbook_id", F.max("row_num"))
        files = (rows if one_by_one else all_rows).groupBy(file).agg(length.cast("long").alias("_length"))
        rows = rows.join(totals_before(files, file, "_length", ROWS_BEFORE), file)
    return rows.withColumn("id", base + F.col(ROWS_BEFORE) + F.col("row_num"))


def file_order(columns: list[str]) -> Column:
    """A file's place in load order: file_seq when present, else (batch_id, arg_pos)."""
    if "file_seq" in columns:
        return F.col("file_seq").cast("long")
    return F.struct(F.col("batch_id"), F.col("arg_pos"))


def update_matched(target: DataFrame, rows: DataFrame, key=S.PROMO_KEY, values=S.PROMO_VALUES,
                   by_file: bool = False) -> DataFrame:
    """Update stored rows whose key equals a source key, all sources as one set.

    The deciding source row of a key is its last in load order; its non-NULL
    values replace and NULLs keep. Every stored row of that key is updated.

    With ``by_file``, each file of ``rows`` is a source of its own and updates
    what the files before it left. ``target`` then says by which file a row came
    (``since``, 0 if stored; the same for all rows of a key), and only later
    files update it. All states are returned: a row once per file that updates
    it, with that file (``since``) and the next one (``until``, NULL if none).
    """
    if by_file:
        return _updated_by_file(target, rows, key, values)
    order = F.struct(file_order(rows.columns), F.col("row_num"))
    src = (rows.filter(_all_not_null(key)).groupBy(*key)
           .agg(F.max_by(F.struct(*values), order).alias("_last")))
    joined = target.join(src, key, "left")
    return joined.select(
        "id", *key, *[F.coalesce(F.col(f"_last.{v}"), F.col(v)).alias(v) for v in values]
    ).select(target.columns)


def _updated_by_file(target: DataFrame, rows: DataFrame, key, values) -> DataFrame:
    keyed = target.filter(_all_not_null(key))
    sources = rows.filter(_all_not_null(key)).select(*key, F.col("file_seq").cast("long").alias("since"), F.col("row_num").cast("long").alias("row_num"), *values)
    # The file that a row came by decides nothing: a row without values stands behind all its others.
    start = keyed.select(*key, "since").distinct().select(
        *key, "since", F.lit(1 << 40).alias("row_num"), *[F.lit(None).cast(target.schema[v].dataType).alias(v) for v in values])
    last = sources.unionByName(start).groupBy(*key, "since").agg(F.max_by(F.struct(*values), F.col("row_num")).alias("_last"))
    in_order = Window.partitionBy(*key).orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = last.select(*key, "since", F.lead("since").over(in_order).alias("until"),
                         *[F.last(f"_last.{v}", ignorenulls=True).over(so_far).alias(f"{v}__p") for v in values])
    columns = [c for c in target.columns if c != "since"]
    updated = keyed.drop("since").join(states, key).withColumns({v: F.coalesce(F.col(f"{v}__p"), F.col(v)) for v in values})
    return updated.select(*columns, "since", "until").unionByName(
        target.filter(_any_null(key)).select(*columns, "since", F.lit(None).cast("long").alias("until")))


def insert_missing(target: DataFrame, rows: DataFrame, key=S.PROMO_KEY, values=S.PROMO_VALUES,
                   by_file: bool = False) -> DataFrame:
    """Add source rows whose key equals no stored key, duplicates included.

    With ``by_file``, each file of ``rows`` is a source of its own and finds the
    rows that the files before it inserted; ``since`` is the file that
    inserted a row, 0 for those of ``target``.
    """
    base = next_id_base(target)
    keyed = rows.filter(_all_not_null(key)).join(
        target.filter(_all_not_null(key)).select(*key).distinct(), key, "left_anti")
    if by_file:
        first = keyed.groupBy(*key).agg(F.min("file_seq").alias("_first"))
        keyed = keyed.join(first, key).filter(F.col("file_seq") == F.col("_first")).select(*rows.columns)
        rows = rows.withColumn("since", F.col("file_seq").cast("long"))
        keyed = keyed.withColumn("since", F.col("file_seq").cast("long"))
        target = target.withColumn("since", F.lit(0).cast("long"))
    fresh = keyed.unionByName(rows.filter(_any_null(key)))
    return target.unionByName(with_new_ids(fresh, rows, base).select(target.columns))


def upsert_promotions(target: DataFrame, rows: DataFrame, key=S.PROMO_KEY, values=S.PROMO_VALUES,
                      id_base: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply promotion files in (batch_id, arg_pos) order: update matches, then insert.

    Equals running, file by file, an update of every table row (stored, or
    inserted by an earlier file) from the file's last row per key, followed
    by an insert of the file's rows whose key matched nothing before the file.
    The sequence is folded into aggregations: a stored key takes, per value,
    the last non-NULL among the files' last rows; a new key is inserted from
    its first file (all its rows) and patched by the later files only.

    Returns (table, per-file counts of inserted and updated rows).
    """
    base = next_id_base(target) if id_base is None else id_base
    keyed = rows.filter(_all_not_null(key))
    null_rows = rows.filter(_any_null(key))

    # One row per key and file: that file's last row (largest row_num).
    per_file = (keyed.withColumn("_file", file_order(rows.columns))
                .groupBy(*key, "workbook_id", "_file")
                .agg(F.max_by(F.struct(*values), F.col("row_num")).alias("_last"),
                     F.count(F.lit(1)).alias("n_rows")))
    stored = (target.filter(_all_not_null(key)).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("n_stored")))

    aggs = [F.min("_file").alias("first_file"),
            F.min_by("n_rows", "_file").alias("n_first")]
    for v in values:
        has_v = F.col(f"_last.{v}").isNotNull()
        aggs.append(F.max_by(F.col(f"_last.{v}"), F.when(has_v, F.col("_file"))).alias(f"{v}__patch"))
        aggs.append(F.max(F.when(has_v, F.col("_file"))).alias(f"{v}__at"))
    info = per_file.groupBy(*key).agg(*aggs).join(stored, key, "left")
    is_stored = F.col("n_stored").isNotNull()
    # A new key's first file inserts; only later files patch its rows.
    patch = [F.when(is_stored | (F.col(f"{v}__at") > F.col("first_file")), F.col(f"{v}__patch")).alias(f"{v}__p")
             for v in values]
    info = info.select(*key, "first_file", "n_first", "n_stored", *patch)

    updated_stored = target.filter(_all_not_null(key)).join(
        info.filter(is_stored).select(*key, *[f"{v}__p" for v in values]), key, "left")
    updated_stored = updated_stored.select(
        "id", *key, *[F.coalesce(F.col(f"{v}__p"), F.col(v)).alias(v) for v in values])
    untouched = target.filter(_any_null(key)).select(target.columns)

    place = [c for c in ("workbook_id", "file_seq", "row_num", ROWS_BEFORE) if c in rows.columns]
    inserted = (keyed.withColumn("_file", file_order(rows.columns))
                .join(info.filter(~is_stored), key)
                .filter(F.col("_file") == F.col("first_file"))
                .select(*place, *key,
                        *[F.coalesce(F.col(f"{v}__p"), F.col(v)).alias(v) for v in values]))
    appended = null_rows.select(*place, *key, *values)

    table = (updated_stored.select(target.columns)
             .unionByName(untouched)
             .unionByName(with_new_ids(inserted.unionByName(appended), rows, base).select(target.columns)))

    # Counts per file. updated: table rows whose key the file carries, stored
    # or inserted by an earlier file; inserted: rows the file adds.
    counted = per_file.join(info, key).select(
        "workbook_id",
        F.when(F.col("n_stored").isNotNull(), F.col("n_stored"))
         .when(F.col("_file") > F.col("first_file"), F.col("n_first"))
         .otherwise(F.lit(0)).alias("upd"),
        F.when(F.col("n_stored").isNull() & (F.col("_file") == F.col("first_file")), F.col("n_rows"))
         .otherwise(F.lit(0)).alias("ins"))
    nulls = null_rows.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("ins")).withColumn("upd", F.lit(0))
    counts = (counted.unionByName(nulls).groupBy("workbook_id")
              .agg(F.sum("ins").cast("long").alias("inserted"), F.sum("upd").cast("long").alias("updated")))
    return table, counts


# --- savings in force ------------------------------------------------------

def winner_rank(full: bool = False) -> Column:
    """Ordering whose maximum is the winning window: latest date_from, then
    earliest date_to, then largest price_diff with NULLs last.

    With ``full``, windows tied on all of these are further ordered by the
    largest new_price (NULLs last), then the smallest id, so the choice does
    not depend on how rows are partitioned.
    """
    fields = [
        F.col("date_from"),
        (-F.unix_date(F.col("date_to"))).alias("neg_to"),
        F.col("price_diff").isNotNull().alias("has_diff"),
        F.col("price_diff"),
    ]
    if full:
        fields += [F.col("new_price").isNotNull().alias("has_price"), F.col("new_price"),
                   (-F.col("id")).alias("neg_id")]
    return F.struct(*fields)


def valid_windows(promotions: DataFrame, keys=("province", "cspcid")) -> DataFrame:
    """Windows that can match: key and both dates present, start not after end."""
    return promotions.filter(_all_not_null([*keys, "date_from", "date_to"])
                             & (F.col("date_from") <= F.col("date_to")))


def savings_on(promotions: DataFrame, day: Column) -> DataFrame:
    """The winning promotion per province and item on one day."""
    wins = valid_windows(promotions).filter((F.col("date_from") <= day) & (day <= F.col("date_to")))
    fields = ["id", "date_from", "date_to", "new_price", "price_diff"]
    best = wins.groupBy("province", "cspcid").agg(F.max_by(F.struct(*fields), winner_rank(True)).alias("w"))
    return best.select("w.id", "province", "cspcid", "w.date_from", "w.date_to", "w.new_price", "w.price_diff")


def windows_covering(points: DataFrame, promotions: DataFrame, keys=("province", "cspcid"),
                     day: str = "price_date") -> DataFrame:
    """Pairs of (point, promotion) where the window covers the point's day.

    A range join done as an equi-join on time buckets; the residual ``between``
    keeps true matches only. A hot item's windows spread over its buckets, so
    no single task compares every point with every window.
    """
    wins = valid_windows(promotions, keys).withColumn("_bucket", F.explode(window_buckets(F.col("date_from"), F.col("date_to"))))
    pts = points.withColumn("_bucket", F.explode(day_buckets(F.col(day))))
    p, w = (lambda c: F.col(f"_p.`{c}`")), (lambda c: F.col(f"_w.`{c}`"))
    cond = [p(k) == w(k) for k in (*keys, "_bucket")] + [p(day).between(w("date_from"), w("date_to"))]
    return pts.alias("_p").join(wins.alias("_w"), cond).select(
        *map(p, points.columns), *[w(c) for c in wins.columns if c not in keys and c != "_bucket"])


def winners_by_day(points: DataFrame, promotions: DataFrame, keys=("province", "cspcid"),
                   day: str = "price_date") -> DataFrame:
    """Winning window per distinct (keys, day) that some window covers."""
    distinct_points = points.filter(_all_not_null([*keys, day])).select(*keys, day).distinct()
    pairs = windows_covering(distinct_points, promotions, keys, day)
    return (pairs.groupBy(*keys, day)
            .agg(F.max_by(F.struct("id", "date_from", "date_to", "new_price", "price_diff"), winner_rank(True)).alias("w"),
                 F.count(F.lit(1)).alias("n_windows")))


def apply_promotions(catalog: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each catalog row with matched and lto set from the winning promotion.

    Winners are chosen once per distinct (province, cspcid, price_date), then
    joined back, so repeated catalog keys and NULL-key rows are each handled
    alone and the row count is the catalog's. Without a match lto is kept; a
    winning NULL price_diff sets lto to NULL.
    """
    wins = winners_by_day(catalog, promotions).select(
        "province", "cspcid", "price_date", F.col("w.price_diff").alias("_diff"), F.lit(True).alias("_hit"))
    out = catalog.join(wins, ["province", "cspcid", "price_date"], "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(matched, F.col("_diff")).otherwise(F.col("lto")).cast(S.MONEY).alias("lto")
            if c == "lto" else F.col(f"`{c}`") for c in catalog.columns]
    return out.select(*cols, matched.alias("matched"))


def apply_promotions_by_key(catalog: DataFrame, promotions: DataFrame, key=("cspcid", "pid")) -> DataFrame:
    """apply_promotions for a catalog whose ``key`` is unique and never NULL.

    Each catalog row is left-joined with the windows of its time buckets and
    the matches are reduced per key, so the catalog is read once and needs
    no second pass (no distinct points, no join back). The reduction is a
    partial aggregate, so a product with many windows is combined on the map
    side.
    """
    wins = valid_windows(promotions).select(
        F.col("province").alias("_w_province"), F.col("cspcid").alias("_w_cspcid"),
        "date_from", "date_to", "price_diff", "new_price", "id",
        F.explode(window_buckets(F.col("date_from"), F.col("date_to"))).alias("_w_bucket"))
    pts = catalog.withColumn("_bucket", F.explode(day_buckets(F.col("price_date"))))
    cond = ((pts["province"] == wins["_w_province"]) & (pts["cspcid"] == wins["_w_cspcid"])
            & (pts["_bucket"] == wins["_w_bucket"]) & pts["price_date"].between(wins["date_from"], wins["date_to"]))
    joined = pts.join(wins, cond, "left").withColumn("_hit", F.col("id").isNotNull())
    others = [c for c in catalog.columns if c not in key]
    best = joined.groupBy(*key).agg(
        *[F.any_value(F.col(f"`{c}`")).alias(c) for c in others],
        F.max("_hit").alias("matched"),
        F.max_by(F.col("price_diff"), F.when(F.col("_hit"), winner_rank(True))).alias("_diff"))
    cols = [F.when(F.col("matched"), F.col("_diff")).otherwise(F.col("lto")).cast(S.MONEY).alias("lto")
            if c == "lto" else F.col(f"`{c}`") for c in catalog.columns]
    return best.select(*cols, "matched")
