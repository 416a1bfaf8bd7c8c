from datetime import datetime

from pricebook import schemas as S
from pricebook.plans.loads import LoadInputs


def test_verdicts_on_few_files_lie_in_few_partitions(spark):
    # Made-up price list of one row.
    row = ["990001", "1.5"] + [None] * (len(S.PRICE_HEADERS) - 2)
    workbooks = spark.createDataFrame([(1, 1, 1, "price", "lists/20240102.xlsx", True, datetime(2024, 1, 3)),
                                       (2, 1, 2, "price", "lists/20240103.xlsx", False, datetime(2024, 1, 3))], S.WORKBOOKS_SCHEMA)
    sheet_rows = spark.createDataFrame([(1, 1, list(S.PRICE_HEADERS)), (1, 2, row)], S.SHEET_ROWS_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        verdicts = LoadInputs(spark, workbooks, sheet_rows).verdicts
        assert {r["workbook_id"]: r["reason"] for r in verdicts.collect()} == {1: None, 2: "missing_file"}
        assert verdicts.rdd.getNumPartitions() < 10
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
