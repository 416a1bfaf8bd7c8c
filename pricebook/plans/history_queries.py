"""Jobs over the append-only price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.plans.loads import LoadInputs, append_history, history_rows
from pricebook.sources.tables import read_tables

_KEY = ["cspcid", "pid"]


def _keyed(history: DataFrame) -> DataFrame:
    return history.filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull())


def price_as_of(spark: SparkSession, base_dir: str, as_of: str = "2018-07-01") -> DataFrame:
    """Per product, the latest list date on or before as_of and its wholesale price.

    Two aggregations: per (key, date), then per key picking the latest date;
    both combine on the map side, so a product listed many times is cheap.
    """
    cutoff = F.lit(date.fromisoformat(as_of))
    h = _keyed(read_tables(spark, base_dir).price_history).filter(F.col("price_date") <= cutoff)
    per_day = h.groupBy(*_KEY, "price_date").agg(F.max("wholesale").alias("wholesale"),
                                                 F.count(F.lit(1)).alias("n_rows"))
    latest = per_day.groupBy(*_KEY).agg(
        F.max_by(F.struct("price_date", "wholesale", "n_rows"), "price_date").alias("d"))
    return latest.select(*_KEY, "d.price_date", "d.wholesale", "d.n_rows")


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a product's price between consecutive list dates in the history."""
    return changes_between_lists(read_tables(spark, base_dir).price_history)


def changes_between_lists(history: DataFrame) -> DataFrame:
    """Each change of a product's price between consecutive list dates.

    The day's price is the largest wholesale of that date; the ordered pass
    per product runs over its list dates (one row per date), so its size is
    bounded by the calendar, not by repeated rows.
    """
    h = _keyed(history).filter(F.col("wholesale").isNotNull())
    per_day = h.groupBy(*_KEY, "price_date").agg(F.max("wholesale").alias("new_price"))
    prev = F.lag("new_price").over(Window.partitionBy(*_KEY).orderBy("price_date"))
    changes = per_day.withColumn("old_price", prev).filter(
        F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    pct = F.when(F.col("old_price") != 0,
                 (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double") * 100)
    return changes.select(*_KEY, "price_date", F.col("old_price").cast(S.MONEY),
                          F.col("new_price").cast(S.MONEY), pct.alias("change_pct"))


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of every product's attributes, from the stored history and all accepted files."""
    t = read_tables(spark, base_dir)
    inputs = LoadInputs(spark, t.workbooks, t.sheet_rows)
    return versions_of_products(append_history(t.price_history, history_rows(inputs)))


def versions_of_products(history: DataFrame) -> DataFrame:
    """One row per product and period in which its listed attributes stayed the same.

    A list date's value of an attribute is the greatest of its rows that is
    neither NULL nor ''; without one the value of the product's previous date
    holds. valid_to is the day before the next version, NULL for the last one;
    last_listed is the version's last list date. Repeated rows and their order
    do not matter. Rows are combined per product and date first, so the ordered
    passes run over list dates, not over raw rows.
    """
    attributes = [c for c in S.HISTORY_COLUMNS if c not in ("price_date", *_KEY)]
    value = {c: F.when(F.col(f"`{c}`").cast("string") != "", F.col(f"`{c}`")) for c in attributes}
    listed = _keyed(history).groupBy(*_KEY, "price_date").agg(*[F.max(value[c]).alias(c) for c in attributes])
    by_date = Window.partitionBy(*_KEY).orderBy("price_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = listed.select(*_KEY, "price_date", F.struct(*[F.last(F.col(f"`{c}`"), ignorenulls=True).over(so_far).alias(c)
                                                           for c in attributes]).alias("state"))
    listed = listed.select("*", F.lag("price_date").over(by_date).alias("date_before"), F.lag("state").over(by_date).alias("state_before"),
                           F.max("price_date").over(Window.partitionBy(*_KEY)).alias("last_date"))
    starts = listed.filter(F.col("date_before").isNull() | ~F.col("state").eqNullSafe(F.col("state_before")))
    return starts.select(
        *_KEY, F.col("price_date").alias("valid_from"), F.date_sub(F.lead("price_date").over(by_date), 1).alias("valid_to"),
        F.coalesce(F.lead("date_before").over(by_date), "last_date").alias("last_listed"), "state.*")


def history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct history rows over all 13 columns (NULL equal to NULL), with their count."""
    h = read_tables(spark, base_dir).price_history
    return h.groupBy(*[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))


def approx_wholesale_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of wholesale per product group.

    percentile_approx keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    h = read_tables(spark, base_dir).price_history.filter(F.col("wholesale").isNotNull())
    q = F.percentile_approx(F.col("wholesale").cast("double"), [0.5, 0.9], accuracy)
    return (h.groupBy("group").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("group", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
