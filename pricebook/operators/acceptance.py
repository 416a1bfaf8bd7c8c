"""Which workbooks a load applies.

Each load run (``batch_id``) is assessed alone with its files in argument
order. A file's fault is the first of: missing_file, unreadable (no header
row), missing_headers, bad_file_date (price sheets), bad_cell (a kept row
whose cell does not fit its type). Files before the run's first faulty file
are accepted, the faulty file carries its fault and later files
'after_failure'. A file with only a header row is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.ordering import totals_before
from pricebook.operators import sheets as SH


def file_stats(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per file with bound headers: kept data rows (``parsed``) and whether any fails typing.

    One aggregation over the typed rows of every file; it combines on the map
    side before the shuffle, so a file holding most rows costs no hot task.
    """
    price = SH.type_price_rows(SH.price_projection(manifest, sheet_rows))
    promo = SH.type_promo_rows(SH.promo_projection(manifest, sheet_rows))
    return typing_stats(price, promo)


def typing_stats(price: DataFrame, promo: DataFrame) -> DataFrame:
    """Per file, over typed rows: their number, the last sheet row and whether a cell fails."""
    columns = ["workbook_id", "row_num", "ok"]
    return price.select(*columns).unionByName(promo.select(*columns)).groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("parsed"), F.max("row_num").cast("long").alias("last_row"), F.bool_or(~F.col("ok")).alias("bad_cell"))


def run_verdicts(manifest: DataFrame, stats: DataFrame) -> DataFrame:
    """Add parsed, fault, accepted, reason and file_seq to a file manifest (one row per file)."""
    m = manifest.join(stats, "workbook_id", "left").withColumn(
        "parsed", F.coalesce(F.col("parsed"), F.lit(0)).cast("long"))
    fault = (F.when(~F.col("present"), "missing_file")
             .when(~F.col("has_header"), "unreadable")
             .when(~F.col("headers_ok"), "missing_headers")
             .when((F.col("kind") == SH.PRICE) & F.col("price_date").isNull(), "bad_file_date")
             .when(F.coalesce(F.col("bad_cell"), F.lit(False)), "bad_cell"))
    m = m.withColumn("fault", fault)
    run = Window.partitionBy("batch_id")
    first_fault = F.min(F.when(F.col("fault").isNotNull(), F.col("arg_pos"))).over(run)
    m = m.withColumn("first_fault", first_fault)
    accepted = F.col("first_fault").isNull() | (F.col("arg_pos") < F.col("first_fault"))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(F.col("arg_pos") == F.col("first_fault"), F.col("fault"))
              .otherwise(F.lit("after_failure")))
    # Position of the file in load order across all runs: its place in its run, behind the files of earlier runs.
    runs = totals_before(manifest.groupBy("batch_id").agg(F.count_distinct("arg_pos").alias("_files")), "batch_id", "_files", "_earlier")
    place = F.dense_rank().over(Window.partitionBy("batch_id").orderBy("arg_pos"))
    m = m.withColumns({"accepted": accepted, "reason": reason, "_place": place}).join(F.broadcast(runs), "batch_id")
    return m.withColumn("file_seq", F.col("_earlier") + F.col("_place")).select(
        *manifest.columns, "parsed", "last_row", "fault", "accepted", "reason", "file_seq")


def acceptance(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """File manifest with the run verdicts: one row per workbooks row."""
    manifest = SH.file_manifest(workbooks, sheet_rows).cache()
    return run_verdicts(manifest, file_stats(manifest, sheet_rows))


def multi_file_load(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return acceptance(workbooks, sheet_rows).select(
        "workbook_id", "batch_id", "arg_pos", "kind", "accepted", "reason")
