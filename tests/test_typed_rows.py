from pricebook import schemas as S
from pricebook.operators import sheets as SH


def test_rows_are_judged_without_a_list_of_their_failures(spark):
    # Made-up cells: the second row's size and price are no numbers.
    cells = {c: "x" for c in ("cspcid", "pid", "description", "supplier", "sweetness", "hierarchy", "group", "category")}
    good = {**cells, "size_id": "750", "deposit": "0.1", "wholesale": "12.5", "alcohol": None, "multiple": "6.0"}
    bad = {**good, "size_id": "big", "wholesale": "?"}
    names = list(good)
    rows = spark.createDataFrame([(1, i, *[r[n] for n in names]) for i, r in enumerate((good, bad), 2)],
                                 "workbook_id long, row_num int, " + ", ".join(f"`{n}` string" for n in names))
    typed = SH.type_price_rows(rows.selectExpr("*", "date '2024-01-02' AS price_date"))
    assert {r["row_num"]: (r["ok"], [f["column"] for f in r["failed"]]) for r in typed.collect()} == {
        2: (True, []), 3: (False, ["size_id", "wholesale"])}
    without = typed.drop("failed")
    assert set(S.HISTORY_COLUMNS) < set(without.columns)
    assert "lambda" not in without._jdf.queryExecution().optimizedPlan().toString()
