"""Loads of many runs: few table versions on the way, and the state after every file. All rows are made up."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.operators import promotions as P
from pricebook.plans import loads
from pricebook.plans.versions import TableStore

ORDER = "workbook_id long, batch_id long, arg_pos int, file_seq long, row_num int"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_promotions_after_every_file(spark, tmp_path):
    days = (date(2024, 1, 1), date(2024, 1, 31))
    price = [None, Decimal("1.00000"), Decimal("2.00000"), Decimal("3.00000")]
    target = spark.createDataFrame([(1, "SK", "a", *days, price[1], price[1]), (2, "SK", "a", *days, price[2], None),
                                    (3, "SK", None, *days, price[1], None)], S.PROMO_SCHEMA)
    files = {1: [("b", 1, None), ("b", 2, 2), ("a", 0, 3)], 2: [("b", 3, 0), (None, 1, 1)],
             4: [("a", 3, 0), ("b", 0, 1), ("c", 1, 1), ("b", 0, 3)]}
    rows = spark.createDataFrame(
        [(f, 1, f, f, n + 2, "SK", item, *days, price[new], price[diff or 0])
         for f, cells in files.items() for n, (item, new, diff) in enumerate(cells)],
        f"{ORDER}, province string, cspcid string, date_from date, date_to date, new_price decimal(12,5), price_diff decimal(12,5)")
    store = TableStore(spark, str(tmp_path))
    states = P.update_matched(P.insert_missing(target, rows, by_file=True), rows, by_file=True)
    store.commit_states("promotions", states, [{"state": f} for f in files])
    current = target
    for version, f in enumerate(files, 1):
        own = rows.filter(f"file_seq = {f}")
        current = P.insert_missing(P.update_matched(current, own), own).localCheckpoint()
        assert _bag(store.read("promotions", version)) == _bag(current)
    ids = [r.id for r in store.read("promotions").collect()]
    assert len(ids) == len(set(ids))


def test_typed_rows_are_stored_once_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_FILE", 50)
    kinds = {1: ("price", S.PRICE_HEADERS), 2: ("promo", S.PROMO_HEADERS)}
    workbooks = spark.createDataFrame(
        [(i, 1, i, kind, f"{kind} 20260501.xlsx", True, datetime(2026, 5, 1)) for i, (kind, _) in kinds.items()], S.WORKBOOKS_SCHEMA)
    cells = [(i, 1, list(headers)) for i, (_, headers) in kinds.items()] + [
        (i, n, ["7" if h == headers[0] else None for h in headers]) for i, (_, headers) in kinds.items() for n in range(2, 202)]
    inputs = loads.LoadInputs(spark, workbooks, spark.createDataFrame(cells, S.SHEET_ROWS_SCHEMA).coalesce(1))
    for typed in (inputs.price_typed, inputs.promo_typed):
        per_file = [r["count"] for r in typed.groupBy(F.input_file_name().alias("file")).count().collect()]
        assert sum(per_file) == 200 and max(per_file) <= 50


def test_a_task_takes_under_a_million_stored_typed_rows(spark):
    # Spark deals out files until their bytes, with a cost for opening each, fill a partition.
    partition, opening = (int(spark.conf.get(f"spark.sql.files.{name}").rstrip("bB")) for name in ("maxPartitionBytes", "openCostInBytes"))
    assert loads.ROWS_PER_FILE * (partition // opening) < 1_000_000
