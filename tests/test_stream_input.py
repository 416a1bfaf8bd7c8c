"""Which sheet rows a continuous load reads for the workbooks that arrived."""

from pricebook.streaming import workbook_streams as WS


def test_few_ranges_hold_all_ids_and_leave_out_the_widest_gaps():
    ids = [*range(10, 40, 7), *range(5000, 5050, 7), 900]
    ranges = WS.id_ranges(ids, 3)
    assert ranges == [(10, 38), (900, 900), (5000, 5049)]
    assert WS.id_ranges([]) == []
    assert len(WS.id_ranges(list(range(0, 1000, 2)))) <= WS.MOST_RANGES


def test_only_rows_of_the_arrived_workbooks_are_read_and_dealt_out_evenly(spark, tmp_path):
    # Made-up sheet rows of 100 workbooks, all in one file.
    columns = ["id div 50 AS workbook_id", "int(id % 50) AS row_num", "array(string(id)) AS cells"]
    spark.range(0, 5000, 1, 1).selectExpr(*columns).write.parquet(str(tmp_path / "rows"))
    sheet_rows = spark.read.parquet(str(tmp_path / "rows"))
    arrived = spark.createDataFrame([(3,), (4,), (97,), (None,)], "workbook_id long")
    rows = WS._rows_of(sheet_rows, arrived)
    assert sorted(tuple(r) for r in rows.select("workbook_id", "row_num").collect()) == [(w, r) for w in (3, 4, 97) for r in range(50)]
    assert WS._rows_of(sheet_rows, arrived.limit(0)).count() == 0
