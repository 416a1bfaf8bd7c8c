"""Jobs against DuckDB statements of what they return, on the stored tables."""

from collections import Counter

import duckdb
import pytest

from pricebook.plans import history_queries as H
from pricebook.plans import loads as L
from pricebook.plans import migration
from pricebook.plans import promo_queries as PQ
from pricebook.plans import reference_sql
from pricebook.plans import sheet_queries as SQ

TABLES = ["workbooks", "sheet_rows", "product_catalog", "promotions", "legacy_promotions", "price_history"]
JOBS = {
    "multi_file_load": SQ.multi_file_load,
    "catalog_load": L.catalog_load,
    "catalog_upsert": L.catalog_upsert,
    "catalog_diff": L.catalog_diff,
    "catalog_with_savings": L.catalog_with_savings,
    "header_check": SQ.header_check,
    "price_blank_filter": SQ.price_blank_filter,
    "promo_blank_filter": SQ.promo_blank_filter,
    "price_projection": SQ.price_projection,
    "hierarchy_split": SQ.hierarchy_split,
    "type_coercion": SQ.type_coercion,
    "promo_type_coercion": SQ.promo_type_coercion,
    "duplicate_keys_in_file": SQ.duplicate_keys_in_file,
    "upc_conflicts": SQ.upc_conflicts,
    "late_file_report": SQ.late_file_report,
    "header_layouts": SQ.header_layouts,
    "null_key_growth": L.null_key_growth,
    "filename_date": SQ.filename_date,
    "orphan_promotions": PQ.orphan_promotions,
    "legacy_promotions_as_current": PQ.legacy_promotions_as_current,
    "legacy_promotions_unmigrated": PQ.legacy_promotions_unmigrated,
    "prefix_delete": PQ.prefix_delete,
    "add_columns": PQ.add_columns,
    "top_promoted_items": PQ.top_promoted_items,
    "promo_repeated_keys": PQ.promo_repeated_keys,
    "history_dedup": H.history_dedup,
    "price_as_of": H.price_as_of,
    "price_changes": H.price_changes,
    "savings_in_force_on": PQ.savings_in_force_on,
    "apply_promotions": PQ.apply_promotions,
    "lto_populate": L.lto_populate,
    "stale_lto_audit": PQ.stale_lto_audit,
    "province_mismatch_audit": PQ.province_mismatch_audit,
    "history_with_savings": PQ.history_with_savings,
    "bad_row_quarantine": SQ.bad_row_quarantine,
    "promo_lookup": PQ.promo_lookup,
    "promo_projection": SQ.promo_projection,
    "promo_projection_legacy": SQ.promo_projection_legacy,
    "province_tag": SQ.province_tag,
    "promo_price_mismatches": L.promo_price_mismatches,
    "product_versions": H.product_versions,
    "catalog_provenance": L.catalog_provenance,
    "legacy_migration": migration.legacy_migration,
}
HEAVY = {"multi_file_load", "catalog_load", "catalog_upsert", "catalog_with_savings"}


def _duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


def test_every_statement_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(HEAVY))
def test_load_matches_sql_at_scale(spark, sf001, name):
    got = Counter(_norm(r) for r in JOBS[name](spark, sf001).collect())
    exp = Counter(_norm(r) for r in _duck(sf001).execute(reference_sql.statement(name)).fetchall())
    assert got == exp
