"""Jobs over stored promotions and their relation to the catalog.

Matching a catalog row to a promotion means equal province and item (NULL
equals nothing) and a price date inside the window, both ends included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.operators import promotions as P
from pricebook.operators import sheets as SH
from pricebook.sources.tables import read_tables



def apply_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    return P.apply_promotions(t.product_catalog, t.promotions)


def savings_in_force_on(spark: SparkSession, base_dir: str, on_date: str = "2024-06-15") -> DataFrame:
    """Winning promotion per (province, item) on one date."""
    return P.savings_on(read_tables(spark, base_dir).promotions, F.lit(date.fromisoformat(on_date)))


def history_with_savings(spark: SparkSession, base_dir: str, province: str = S.PROVINCE) -> DataFrame:
    """Every history row with the saving in force on its price date (read as province SK)."""
    t = read_tables(spark, base_dir)
    hist = t.price_history.withColumn("province", F.lit(province))
    wins = P.winners_by_day(hist, t.promotions).select(
        "cspcid", "price_date", F.col("w.price_diff").alias("lto"))
    out = hist.join(wins, ["cspcid", "price_date"], "left")
    return out.select(*[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS], F.col("lto").cast(S.MONEY))


def daily_savings_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item and day covered by a promotion, with that day's winner."""
    wins = P.valid_windows(read_tables(spark, base_dir).promotions)
    days = wins.withColumn("day", F.explode(F.sequence("date_from", "date_to")))
    best = days.groupBy("province", "cspcid", "day").agg(
        F.max_by(F.struct("price_diff", "new_price"), P.winner_rank(True)).alias("w"),
        F.count(F.lit(1)).alias("n_windows"))
    return best.select("province", "cspcid", "day", "w.price_diff", "w.new_price", "n_windows")


def promo_window_islands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each item's overlapping or touching windows into continuous periods.

    Windows are first reduced to one row per (item, start day) with the
    latest end and a count, so the ordered pass per item is bounded by the
    number of distinct start days, not by the number of windows.
    """
    wins = P.valid_windows(read_tables(spark, base_dir).promotions)
    starts = wins.groupBy("province", "cspcid", "date_from").agg(
        F.max("date_to").alias("end"), F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("province", "cspcid").orderBy("date_from")
    reach = F.max("end").over(item.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("_new", reach.isNull() | (F.date_add(reach, 1) < F.col("date_from")))
    starts = starts.withColumn("_island", F.sum(F.col("_new").cast("long")).over(
        item.rowsBetween(Window.unboundedPreceding, 0)))
    return (starts.groupBy("province", "cspcid", "_island")
            .agg(F.min("date_from").alias("island_from"), F.max("end").alias("island_to"),
                 F.sum("n").cast("long").alias("n_windows"))
            .drop("_island"))


def promo_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of windows of the same province and item that overlap."""
    return overlapping_windows(read_tables(spark, base_dir).promotions)


def overlapping_windows(promotions: DataFrame) -> DataFrame:
    """Each pair of overlapping windows once, with the days they share.

    Two windows overlap if the later start lies in the other window, so starts
    are joined with the windows that cover them, and only true pairs are formed.
    """
    wins = P.valid_windows(promotions).select("id", "province", "cspcid", "date_from", "date_to")
    later = wins.select("province", "cspcid", F.col("id").alias("_id"), F.col("date_from").alias("_start"), F.col("date_to").alias("_end"))
    pairs = P.windows_covering(later, wins, day="_start").filter(
        (F.col("date_from") < F.col("_start")) | (F.col("date_from") == F.col("_start")) & (F.col("id") < F.col("_id")))
    return pairs.select(F.least("id", "_id").alias("id_a"), F.greatest("id", "_id").alias("id_b"), "province", "cspcid",
                        F.col("_start").alias("overlap_from"), F.least("date_to", "_end").alias("overlap_to"))


def stale_lto_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows with a saving although no promotion is in force on their date."""
    t = read_tables(spark, base_dir)
    cat = t.product_catalog.filter(F.col("lto").isNotNull())
    covered = P.winners_by_day(cat, t.promotions).select("province", "cspcid", "price_date")
    return cat.join(covered, ["province", "cspcid", "price_date"], "left_anti").select(
        "cspcid", "pid", "province", "price_date", "lto")


def province_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows that miss a promotion only because the province code differs."""
    t = read_tables(spark, base_dir)
    cat = t.product_catalog
    points = cat.filter(F.col("cspcid").isNotNull() & F.col("price_date").isNotNull()) \
        .select("cspcid", "price_date").distinct()
    # Match on item and date only; the promotion's province is kept aside.
    promos = t.promotions.withColumnRenamed("province", "_prov")
    pairs = P.windows_covering(points, promos, keys=("cspcid",))
    per_prov = pairs.groupBy("cspcid", "price_date", "_prov").agg(F.count(F.lit(1)).alias("n"))
    agg = per_prov.groupBy("cspcid", "price_date").agg(F.sum("n").alias("n_missed"))
    same = per_prov.filter(F.col("_prov").isNotNull()).select(
        "cspcid", "price_date", F.col("_prov").alias("province"))
    rows = cat.join(agg, ["cspcid", "price_date"]).join(same, ["cspcid", "price_date", "province"], "left_anti")
    return rows.select("cspcid", "pid", "province", "price_date", F.col("n_missed").cast("long"))


def orphan_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    items = t.product_catalog.filter(F.col("cspcid").isNotNull()).select("cspcid").distinct()
    return (t.promotions.filter(F.col("cspcid").isNotNull())
            .join(items, "cspcid", "left_anti")
            .select("id", "province", "cspcid", "date_from", "date_to"))


def legacy_promotions_as_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy rows in the current layout; province stays NULL (no backfill)."""
    lp = read_tables(spark, base_dir).legacy_promotions
    return lp.select("id", F.lit(None).cast("string").alias("province"), "cspcid", "date_from", "date_to",
                     F.col("wholesale").alias("new_price"), F.col("lto").alias("price_diff"))


def legacy_promotions_unmigrated(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    key = S.LEGACY_PROMO_KEY
    current = t.promotions.select(*key).dropna().distinct()
    return (t.legacy_promotions.dropna(subset=key)
            .join(current, key, "left_anti")
            .select(*S.LEGACY_PROMO_COLUMNS))


def add_missing_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Add each named column as typed NULLs unless it already exists."""
    for name, dtype in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def add_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy table widened by the migration: date_from, date_to and province."""
    lp = read_tables(spark, base_dir).legacy_promotions
    return add_missing_columns(lp, {"date_from": "date", "date_to": "date", "province": "string"})


def delete_like(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows whose column matches LIKE 'prefix%'; NULLs survive."""
    return df.filter(~F.coalesce(F.col(column).like(prefix + "%"), F.lit(False)))


def prefix_delete(spark: SparkSession, base_dir: str, prefix: str = "10_0") -> DataFrame:
    return delete_like(read_tables(spark, base_dir).promotions, "cspcid", prefix)


def top_promoted_items(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k items with the most stored windows; ties by item code."""
    p = read_tables(spark, base_dir).promotions.filter(F.col("cspcid").isNotNull())
    counts = p.groupBy("cspcid").agg(F.count(F.lit(1)).alias("n_windows"),
                                     F.count_if(F.col("date_to").isNull()).alias("n_open"))
    top = counts.orderBy(F.desc("n_windows"), F.asc("cspcid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_windows"), F.asc("cspcid")))
    return top.select(rank.cast("int").alias("rank"), "cspcid", "n_windows", F.col("n_open").cast("long"))


def promo_repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full keys stored under two or more ids, and whether their values agree."""
    p = read_tables(spark, base_dir).promotions.dropna(subset=S.PROMO_KEY)
    return (p.groupBy(*S.PROMO_KEY)
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"),
                 (F.count_distinct(F.struct("new_price", "price_diff")) == 1).alias("same_values"))
            .filter(F.col("n") >= 2))


def promo_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values for the exact key of each incoming promotion."""
    t = read_tables(spark, base_dir)
    m = SH.file_manifest(t.workbooks, t.sheet_rows).cache()
    keys = (SH.promo_type_coercion(m, t.sheet_rows).filter("ok")
            .select(*S.PROMO_KEY).dropna().distinct())
    return keys.join(t.promotions, S.PROMO_KEY).select(*S.PROMO_COLUMNS)


def savings_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows whose saving a run of the savings step would change, with old and new lto."""
    t = read_tables(spark, base_dir)
    applied = P.apply_promotions(t.product_catalog.withColumn("old_lto", F.col("lto")), t.promotions)
    return applied.filter(~F.col("old_lto").eqNullSafe(F.col("lto"))).select(
        "cspcid", "pid", "province", "price_date", "old_lto", F.col("lto").alias("new_lto"))
