"""Properties of the merges on generated rows (odd rows included)."""

from collections import Counter
from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from pricebook import schemas as S
from pricebook.operators.promotions import apply_promotions, upsert_promotions

TEXT = st.sampled_from([None, "", " ", "a", "B", "é"])
KEY = st.sampled_from([("1", "A"), ("1", "B"), ("2", "A"), (None, "A"), ("1", None)])
MONEY = st.sampled_from([None, Decimal("0"), Decimal("1.5"), Decimal("10")])
DAY = st.sampled_from([date(2024, 1, d) for d in (1, 5, 10, 20, 31)])
ROW_SCHEMA = T.StructType(S.HISTORY_SCHEMA.fields + [
    T.StructField("province", T.StringType()), T.StructField("batch_id", T.LongType()),
    T.StructField("arg_pos", T.IntegerType()), T.StructField("row_num", T.IntegerType())])

price_row = st.builds(lambda k, d, t, m, day: {**{c: None for c in S.HISTORY_COLUMNS}, "cspcid": k[0], "pid": k[1],
                                               "description": d, "supplier": t, "wholesale": m, "price_date": day,
                                               "group": "", "category": "", "province": "SK"},
                      KEY, TEXT, TEXT, MONEY, DAY)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _rows_df(spark, rows):
    cols = S.HISTORY_COLUMNS + ["province", "batch_id", "arg_pos", "row_num"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ROW_SCHEMA)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


promo_row = st.tuples(st.sampled_from(["SK", None]), st.sampled_from(["1", "2"]), DAY, DAY, MONEY, MONEY)


@SETTINGS
@given(st.lists(promo_row, max_size=6), st.lists(st.lists(promo_row, max_size=5), max_size=3))
def test_promotion_merge_and_savings_keep_row_counts(spark, stored, files):
    target = spark.createDataFrame([(i, *r) for i, r in enumerate(stored)], S.PROMO_SCHEMA)
    rows = [(100 + f, 1, f + 1, f + 1, n + 2, *r) for f, fr in enumerate(files) for n, r in enumerate(fr)]
    schema = ("workbook_id long, batch_id long, arg_pos int, file_seq long, row_num int, province string, "
              "cspcid string, date_from date, date_to date, new_price decimal(12,5), price_diff decimal(12,5)")
    table, counts = upsert_promotions(target, spark.createDataFrame(rows, schema))
    inserted = sum(r.inserted for r in counts.collect())
    assert table.count() == len(stored) + inserted
    ids = [r.id for r in table.collect()]
    assert len(ids) == len(set(ids))
    base = {c: None for c in S.CATALOG_COLUMNS}
    catalog = spark.createDataFrame(
        [tuple({**base, "province": "SK", "cspcid": c, "pid": "x", "price_date": d}[k] for k in S.CATALOG_COLUMNS)
         for c in ("1", "2", None) for d in (date(2024, 1, 5), date(2024, 1, 31))], S.CATALOG_SCHEMA)
    assert apply_promotions(catalog, table).count() == catalog.count()
