"""DuckDB SQL that states what some jobs return, over views named after the tables.

Used by the test suite to check the Spark jobs on real tables. Each
statement is assembled from the .sql files beside this module: the shared
steps of the loads, then the parts a job needs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"

_PARTS = {
    "multi_file_load": ["accepted_rows", "multi_file_load"],
    "catalog_load": ["accepted_rows", "catalog_fold", "catalog_load"],
    "catalog_upsert": ["accepted_rows", "catalog_fold", "catalog_load"],
    "catalog_diff": ["accepted_rows", "catalog_fold", "catalog_diff"],
    "catalog_with_savings": ["accepted_rows", "catalog_fold", "promotions_from_empty", "catalog_with_savings"],
}
# Statements built on the shared load steps.
for _name in ("header_check", "price_blank_filter", "promo_blank_filter", "price_projection", "hierarchy_split",
              "type_coercion", "promo_type_coercion", "duplicate_keys_in_file", "upc_conflicts",
              "late_file_report", "header_layouts", "null_key_growth", "bad_row_quarantine", "promo_lookup",
              "promo_projection", "promo_projection_legacy", "province_tag", "promo_price_mismatches",
              "product_versions", "catalog_provenance"):
    _PARTS[_name] = ["accepted_rows", _name]
# Statements over the stored tables alone.
for _name in ("filename_date", "orphan_promotions", "legacy_promotions_as_current", "legacy_promotions_unmigrated",
              "prefix_delete", "add_columns", "top_promoted_items", "promo_repeated_keys", "history_dedup",
              "price_as_of", "price_changes", "savings_in_force_on", "apply_promotions", "lto_populate",
              "stale_lto_audit", "province_mismatch_audit", "history_with_savings", "legacy_migration"):
    _PARTS[_name] = [_name]


def part(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    return "\n".join(part(p) for p in _PARTS[name])


def names() -> list[str]:
    return list(_PARTS)
