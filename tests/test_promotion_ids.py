from pricebook import schemas as S
from pricebook.operators import promotions as P

ROWS = "workbook_id long, file_seq long, row_num int, province string, cspcid string, date_from date, date_to date, new_price decimal(12,5), price_diff decimal(12,5)"


def test_new_ids_stay_unique_and_close_to_the_stored_ones(spark):
    largest = 2**63 - 1000
    stored = spark.createDataFrame([(largest, "SK", "old", None, None, None, None)], S.PROMO_SCHEMA)
    rows = spark.createDataFrame([(2**62 + f, f, r, "SK", f"i{f}-{r}", None, None, None, None)
                                  for f in range(5) for r in range(2, 40)], ROWS)
    for table in (P.upsert_promotions(stored, rows)[0], P.insert_missing(stored, rows)):
        ids = [r["id"] for r in table.collect()]
        assert len(set(ids)) == len(ids) == 191 and min(ids) == largest and max(ids) < 2**63
