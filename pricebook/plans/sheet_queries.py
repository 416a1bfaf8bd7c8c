"""Jobs over the decoded workbooks: header, date, projection and typing steps,
and reports on the files themselves. Each takes (spark, base_dir), where
base_dir holds the stored tables as Parquet.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook import schemas as S
from pricebook.functions import text as X
from pricebook.operators import acceptance as A
from pricebook.operators import sheets as SH
from pricebook.plans.loads import LoadInputs
from pricebook.plans.versions import TableStore
from pricebook.session import scratch_path
from pricebook.sources.tables import read_tables


def _manifest(spark: SparkSession, base_dir: str):
    t = read_tables(spark, base_dir)
    return t, SH.file_manifest(t.workbooks, t.sheet_rows).cache()


def filename_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price date from the first eight consecutive digits of each file's base name."""
    wb = read_tables(spark, base_dir).workbooks
    return wb.select("workbook_id", "path", X.filename_date(F.col("path")).alias("price_date"))


def header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    return SH.header_check(t.workbooks, t.sheet_rows)


def multi_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir)
    return A.multi_file_load(t.workbooks, t.sheet_rows)


def price_blank_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.price_blank_filter(SH.bound_rows(m, t.sheet_rows, SH.PRICE)).select("workbook_id", "row_num")


def promo_blank_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.promo_blank_filter(SH.bound_rows(m, t.sheet_rows, SH.PROMO)).select("workbook_id", "row_num")


def price_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.price_projection(m, t.sheet_rows).drop("hierarchy")


def hierarchy_split(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.price_projection(m, t.sheet_rows).select("workbook_id", "row_num", "hierarchy", "group", "category")


def province_tag(spark: SparkSession, base_dir: str, province: str = S.PROVINCE) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.price_projection(m, t.sheet_rows).select(
        "workbook_id", "row_num", F.lit(province).alias("province"))


def promo_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.promo_projection(m, t.sheet_rows)


def promo_projection_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.promo_projection(m, t.sheet_rows, layout="legacy")


def type_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.type_coercion(m, t.sheet_rows)


def promo_type_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    t, m = _manifest(spark, base_dir)
    return SH.promo_type_coercion(m, t.sheet_rows)


def bad_row_quarantine(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every cell that fails its type, written as its own table and returned."""
    t, m = _manifest(spark, base_dir)
    store = store or TableStore(spark, scratch_path(spark, "bad_row_quarantine"))
    store.commit("quarantined_cells", SH.failed_cells(m, t.sheet_rows))
    return store.read("quarantined_cells")


def duplicate_keys_in_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item/UPC keys that occur more than once within one price workbook."""
    t, m = _manifest(spark, base_dir)
    rows = SH.price_projection(m, t.sheet_rows).filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull())
    return (rows.groupBy("workbook_id", "cspcid", "pid")
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_num").alias("first_row"), F.max("row_num").alias("last_row"))
            .filter(F.col("n") >= 2))


def header_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header rows per kind, how many files use each and whether it loads."""
    t, m = _manifest(spark, base_dir)
    return (m.filter("has_header").groupBy("kind", "headers")
            .agg(F.count(F.lit(1)).alias("n_files"), F.bool_and("headers_ok").alias("headers_ok"),
                 F.min("batch_id").alias("first_batch")))


def redelivered_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks delivered again under an earlier path, and whether the cells match.

    The content check is exact: the two files' rows are joined on row_num and
    compared cell list by cell list; only files that are redeliveries take
    part, so the join touches a fraction of the sheet rows.
    """
    t = read_tables(spark, base_dir)
    wb = t.workbooks
    first = Window.partitionBy("path").orderBy("batch_id", "arg_pos")
    ranked = wb.withColumn("_n", F.row_number().over(first)) \
        .withColumn("first_id", F.first("workbook_id").over(first))
    redelivered = ranked.filter(F.col("_n") > 1).select("workbook_id", "path", "first_id")

    has_rows = t.sheet_rows.filter("row_num = 1").select("workbook_id").distinct().withColumn("_rows", F.lit(True))
    pairs = (redelivered
             .join(wb.select(F.col("workbook_id").alias("first_id"), F.col("present").alias("_p1")), "first_id")
             .join(wb.select("workbook_id", F.col("present").alias("_p2")), "workbook_id")
             .join(has_rows.withColumnRenamed("_rows", "_r2"), "workbook_id", "left")
             .join(has_rows.withColumnRenamed("workbook_id", "first_id").withColumnRenamed("_rows", "_r1"),
                   "first_id", "left"))
    comparable = F.col("_p1") & F.col("_p2") & F.col("_r1").isNotNull() & F.col("_r2").isNotNull()

    pair_ids = pairs.filter(comparable).select("workbook_id", "first_id")
    mine = t.sheet_rows.join(pair_ids, "workbook_id").select("workbook_id", "row_num", F.col("cells").alias("c2"))
    theirs = (t.sheet_rows.withColumnRenamed("workbook_id", "first_id")
              .join(pair_ids, "first_id").select("workbook_id", "row_num", F.col("cells").alias("c1")))
    diff = (mine.join(theirs, ["workbook_id", "row_num"], "full_outer")
            .filter(~F.col("c1").eqNullSafe(F.col("c2")) | F.col("c1").isNull() | F.col("c2").isNull())
            .select("workbook_id").distinct().withColumn("_differs", F.lit(True)))
    out = pairs.join(diff, "workbook_id", "left")
    same = F.when(comparable, F.col("_differs").isNull())
    return out.select("workbook_id", "path", "first_id", same.alias("same_cells"))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted price files dated before a file applied earlier (the last load wins)."""
    t = read_tables(spark, base_dir)
    return late_files(LoadInputs(spark, t.workbooks, t.sheet_rows).verdicts)


def late_files(verdicts: DataFrame) -> DataFrame:
    """Accepted price files with an older date than one before them in load order.

    A file is compared with the earlier files of its run, and with the newest
    date of every earlier run.
    """
    files = verdicts.filter(F.col("accepted") & (F.col("kind") == SH.PRICE)) \
        .select("workbook_id", "path", "price_date", "batch_id", "arg_pos")
    runs = files.groupBy("batch_id").agg(F.max("price_date").alias("_newest"))
    earlier_runs = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("batch_id", F.max("_newest").over(earlier_runs).alias("_before"))
    earlier_files = Window.partitionBy("batch_id").orderBy("arg_pos").rowsBetween(Window.unboundedPreceding, -1)
    files = files.join(runs, "batch_id").withColumn("newer_date", F.greatest("_before", F.max("price_date").over(earlier_files)))
    return files.filter(F.col("price_date") < F.col("newer_date")).select(
        "workbook_id", "path", "price_date", "newer_date")


def upc_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPCs that appear under more than one item number, in the catalog or the sheets."""
    t, m = _manifest(spark, base_dir)
    pairs = (t.product_catalog.select("cspcid", "pid")
             .unionByName(SH.price_projection(m, t.sheet_rows).select("cspcid", "pid"))
             .filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull())
             .distinct())
    return (pairs.groupBy("pid")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sort_array(F.collect_list("cspcid")).alias("items"))
            .filter(F.col("n_items") >= 2))


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    """White space folded and Unicode case folding (str.casefold) applied."""
    return names.map(lambda s: None if s is None else " ".join(s.split()).casefold())


def supplier_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier names that differ only in case or white space.

    Names are first counted per raw spelling, so the folding runs once per
    distinct spelling, not once per row.
    """
    t, m = _manifest(spark, base_dir)
    names = (t.product_catalog.select("supplier")
             .unionByName(SH.price_projection(m, t.sheet_rows).select("supplier"))
             .filter(F.col("supplier").isNotNull())
             .groupBy("supplier").agg(F.count(F.lit(1)).alias("n")))
    keyed = names.withColumn("name_key", _name_key(F.col("supplier")))
    return (keyed.groupBy("name_key")
            .agg(F.sort_array(F.collect_list("supplier")).alias("variants"), F.sum("n").cast("long").alias("n_rows"))
            .filter(F.size("variants") >= 2))


def approx_items_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct items per month of accepted price sheets.

    Rows are first counted per month and item, a partial aggregation whose
    size is bounded by items x months, and both figures come from that. The
    count of items is exact, which also meets the approximate bound.
    """
    t = read_tables(spark, base_dir)
    inputs = LoadInputs(spark, t.workbooks, t.sheet_rows)
    per_item = (inputs.price_rows().groupBy(F.trunc("price_date", "month").alias("month"), "cspcid")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_item.groupBy("month").agg(F.sum("n").alias("n_rows"), F.count("cspcid").cast("double").alias("n_items"))


def load_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per load run: files named, files applied, where and why it stopped, rows applied.

    An audit of each run before its rows are merged, computed from the run
    verdicts (one row per file).
    """
    t = read_tables(spark, base_dir)
    v = LoadInputs(spark, t.workbooks, t.sheet_rows).verdicts
    faulty = F.col("reason").isNotNull() & (F.col("reason") != "after_failure")
    return (v.groupBy("batch_id")
            .agg(F.sort_array(F.collect_set("kind")).alias("kinds"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.count_if("accepted").alias("n_accepted"),
                 F.min(F.when(faulty, F.col("arg_pos"))).alias("stopped_at"),
                 F.max_by(F.col("reason"), F.when(faulty, -F.col("arg_pos"))).alias("stop_reason"),
                 F.sum(F.when(F.col("accepted"), F.col("parsed")).otherwise(0)).cast("long").alias("rows_applied"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))
