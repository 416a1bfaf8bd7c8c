"""Load jobs against a file-by-file model and DuckDB statements, on the odd tables."""

from collections import Counter
from itertools import groupby

import duckdb
import pytest

from pricebook import schemas as S
from pricebook.plans import loads as L
from pricebook.plans import reference_sql
from pricebook.sources.tables import read_tables
from tests.models import promotions_file_by_file


def _promotions(spark, folder, layout):
    """Stored promotions and the rows of the accepted files, in load order."""
    t = read_tables(spark, folder)
    stored = t.promotions if layout == "current" else t.legacy_promotions
    rows = L.LoadInputs(spark, t.workbooks, t.sheet_rows).promo_rows(layout).collect()
    rows = sorted((r.asDict() for r in rows), key=lambda r: (r["batch_id"], r["arg_pos"], r["row_num"]))
    return [r.asDict() for r in stored.collect()], [list(f) for _, f in groupby(rows, lambda r: r["workbook_id"])]


def _bag(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("layout,jobs,key,values", [
    ("current", [L.promo_load, L.promo_upsert], S.PROMO_KEY, S.PROMO_VALUES),
    ("legacy", [L.promo_load_legacy, L.promo_upsert_legacy], S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES),
])
def test_promotion_loads_equal_applying_files_one_by_one(spark, odd_dir, layout, jobs, key, values):
    stored, files = _promotions(spark, odd_dir, layout)
    assert len(files) > 1
    expected = _bag(promotions_file_by_file(stored, files, key, values), [*key, *values])
    for job in jobs:
        assert _bag(job(spark, odd_dir).collect(), [*key, *values]) == expected


def test_single_promotion_steps_take_all_files_as_one_set(spark, odd_dir):
    stored, files = _promotions(spark, odd_dir, "current")
    columns = [*S.PROMO_KEY, *S.PROMO_VALUES]
    model = promotions_file_by_file(stored, [[r for f in files for r in f]], S.PROMO_KEY, S.PROMO_VALUES)
    updated, inserted = model[:len(stored)], model[len(stored):]
    assert _bag(L.promo_update_matched(spark, odd_dir).collect(), columns) == _bag(updated, columns)
    assert _bag(L.promo_insert_missing(spark, odd_dir).collect(), columns) == _bag(stored + inserted, columns)


def _sql(name, folder, **views):
    con = duckdb.connect()
    for t in ("workbooks", "sheet_rows", "product_catalog", "promotions", "legacy_promotions", "price_history"):
        con.execute(f"CREATE VIEW {t} AS {views.get(t) or f'''SELECT * FROM read_parquet('{folder}/{t}.parquet')'''}")
    return Counter(con.execute(reference_sql.statement(name)).fetchall())


def test_catalog_as_of_a_run_ignores_later_runs(spark, odd_dir):
    runs = sorted(r[0] for r in read_tables(spark, odd_dir).workbooks.select("batch_id").distinct().collect())
    cutoff = runs[len(runs) // 2]
    got = Counter(tuple(r) for r in L.catalog_as_of_run(spark, odd_dir, cutoff).collect())
    early = f"SELECT * FROM read_parquet('{odd_dir}/workbooks.parquet') WHERE batch_id <= {cutoff}"
    assert got == _sql("catalog_upsert", odd_dir, workbooks=early)
