"""From decoded sheet cells to typed price and promotion rows.

`sheet_rows` holds one row per sheet row with its cells as a list of texts.
Row 1 is the header row. Columns are bound by exact header text, the
right-most equal cell wins, extra columns are ignored and cells past a row's
end are NULL. Every step is a Column expression over the rows; the only join
is with the per-workbook manifest (one row per file), which is broadcast when
its size is proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.functions import text as X
from pricebook.plans.guards import broadcast_if_small

PRICE = "price"
PROMO = "promo"


def _required_headers(kind: Column) -> Column:
    return (F.when(kind == PRICE, F.array(*[F.lit(h) for h in S.PRICE_HEADERS]))
             .when(kind == PROMO, F.array(*[F.lit(h) for h in S.PROMO_HEADERS])))


def _rightmost_position(cells: Column, header: Column) -> Column:
    """1-based position of the right-most cell equal to header, else NULL."""
    from_end = F.array_position(F.reverse(cells), header)
    return F.when(from_end > 0, F.size(cells) - from_end + 1).cast("int")


def header_rows(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Row 1 of every workbook: workbook_id, headers."""
    return (sheet_rows.filter(F.col("row_num") == 1)
            .select("workbook_id", F.col("cells").alias("headers")))


def file_manifest(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per workbooks row with what is known of the file before its data.

    Adds ``has_header`` (the file is present and has a row 1), ``headers``,
    ``bound`` (1-based column of each required header, NULL if missing),
    ``missing`` (required headers not found), ``headers_ok`` and, for price
    sheets, ``price_date`` from the file name.
    """
    rows1 = header_rows(workbooks, sheet_rows)
    m = workbooks.join(rows1, "workbook_id", "left")
    required = _required_headers(F.col("kind"))
    bound = F.transform(required, lambda h: _rightmost_position(F.col("headers"), h))
    has_header = F.col("present") & F.col("headers").isNotNull()
    m = m.select(
        *workbooks.columns,
        "headers",
        has_header.alias("has_header"),
        F.when(has_header, bound).alias("bound"),
        F.when(F.col("kind") == PRICE, X.filename_date(F.col("path"))).alias("price_date"),
    )
    missing = F.filter(
        F.arrays_zip(required.alias("h"), F.col("bound").alias("b")),
        lambda z: z["b"].isNull(),
    )
    return m.withColumn(
        "missing", F.when(F.col("has_header"), F.transform(missing, lambda z: z["h"]))
    ).withColumn("headers_ok", F.col("has_header") & (F.size("missing") == 0))


def header_check(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Where each required header binds, per present workbook with a header row."""
    return (file_manifest(workbooks, sheet_rows)
            .filter("has_header")
            .select("workbook_id", "kind", "missing", "bound", "headers_ok"))


def _bind(rows: DataFrame, headers: list[str], names: dict[str, str]) -> list[Column]:
    index = {h: i for i, h in enumerate(headers)}
    return [F.get(F.col("cells"), F.col("bound")[index[h]] - 1).alias(names[h]) for h in headers]


def bound_rows(manifest: DataFrame, sheet_rows: DataFrame, kind: str,
               extra: tuple[str, ...] = (), accepted_only: bool = False,
               manifest_rows: int | None = None) -> DataFrame:
    """Data rows (row_num >= 2) of files of one kind whose headers all bind.

    Cells come out under the column names of that kind's mapping, as raw
    text. ``extra`` names manifest columns to carry along; ``accepted_only``
    keeps files a load applies (the manifest then carries run verdicts).
    The manifest side (one row per file) is broadcast when proven small, so
    the sheet rows stream through without a shuffle; ``manifest_rows`` is the
    manifest's row count when already known.
    """
    cond = (F.col("kind") == kind) & F.col("headers_ok")
    if accepted_only:
        cond = cond & F.col("accepted")
    files = broadcast_if_small(manifest.filter(cond).select("workbook_id", "bound", *extra), rows=manifest_rows)
    data = sheet_rows.filter(F.col("row_num") >= 2).join(files, "workbook_id")
    if kind == PRICE:
        cells = _bind(data, S.PRICE_HEADERS, S.PRICE_HEADER_TO_COLUMN)
    else:
        cells = _bind(data, S.PROMO_HEADERS, S.PROMO_HEADER_TO_COLUMN)
    return data.select("workbook_id", "row_num", *extra, *cells)


def price_blank_filter(rows: DataFrame) -> DataFrame:
    """Keep price rows whose item, UPC or description cell is present ('' counts)."""
    return rows.dropna(how="all", subset=["cspcid", "pid", "description"])


def promo_blank_filter(rows: DataFrame) -> DataFrame:
    """Keep promotion rows with at least one of the five mapped cells present."""
    return rows.dropna(how="all", subset=[S.PROMO_HEADER_TO_COLUMN[h] for h in S.PROMO_HEADERS])


def price_projection(manifest: DataFrame, sheet_rows: DataFrame, extra: tuple[str, ...] = (),
                     accepted_only: bool = False, manifest_rows: int | None = None) -> DataFrame:
    """Kept price rows of dated files, cells as text plus group and category."""
    rows = price_blank_filter(bound_rows(manifest, sheet_rows, PRICE, ("price_date", *extra), accepted_only,
                                         manifest_rows))
    group, category = X.split_hierarchy(F.col("hierarchy"))
    return rows.filter(F.col("price_date").isNotNull()).select(
        "workbook_id", *extra, "row_num", "price_date", "cspcid", "pid", "description", "size_id",
        "deposit", "wholesale", "supplier", "sweetness", "alcohol", "multiple",
        "hierarchy", group.alias("group"), category.alias("category"),
    )


def promo_projection(manifest: DataFrame, sheet_rows: DataFrame, layout: str = "current",
                     province: str = S.PROVINCE, extra: tuple[str, ...] = (),
                     accepted_only: bool = False, manifest_rows: int | None = None) -> DataFrame:
    """Kept promotion rows as text, in the current or the legacy layout."""
    rows = promo_blank_filter(bound_rows(manifest, sheet_rows, PROMO, extra, accepted_only, manifest_rows))
    mapping = S.PROMO_HEADER_TO_COLUMN if layout == "current" else S.LEGACY_PROMO_HEADER_TO_COLUMN
    # Cells are bound under the current names; the legacy layout renames them.
    cols = [F.col(S.PROMO_HEADER_TO_COLUMN[h]).alias(c) for h, c in mapping.items()]
    if layout == "current":
        return rows.select("workbook_id", *extra, "row_num", F.lit(province).alias("province"), *cols)
    return rows.select("workbook_id", *extra, "row_num", *cols)


# Typed form of each text column: parser per output column.
PRICE_PARSERS = {
    "size_id": X.parse_int,
    "deposit": X.parse_money,
    "wholesale": X.parse_money,
    "alcohol": X.parse_money,
    "multiple": X.parse_int,
}
PROMO_PARSERS = {
    "cspcid": X.parse_code,
    "date_from": X.parse_iso_date,
    "date_to": X.parse_iso_date,
    "new_price": X.parse_money,
    "price_diff": X.parse_money,
    "lto": X.parse_money,
    "wholesale": X.parse_money,
}


def _typed(rows: DataFrame, parsers: dict, keep: list[str], order: list[str]) -> DataFrame:
    """Parse columns, adding ``ok`` and ``failed``: (column, raw cell) of each failing cell.

    ``ok`` does not depend on ``failed``, so readers that leave out the list do not build it.
    """
    values, fails, ok = {}, [], F.lit(True)
    for name in order:
        if name in parsers:
            v, bad = parsers[name](F.col(f"`{name}`"))
            values[name] = v
            ok = ok & ~bad
            fails.append(F.when(bad, F.struct(F.lit(name).alias("column"),
                                               F.col(f"`{name}`").alias("cell"))))
        else:
            values[name] = F.col(f"`{name}`")
    failed = F.filter(F.array(*fails), lambda x: x.isNotNull()) if fails else F.array()
    return rows.select(
        *keep, *[v.alias(n) for n, v in values.items()], failed.alias("failed"), ok.alias("ok"))


def type_price_rows(projected: DataFrame, keep: tuple[str, ...] = ("workbook_id", "row_num")) -> DataFrame:
    """Typed price rows with ok and the list of failing columns."""
    return _typed(projected, PRICE_PARSERS, list(keep), S.HISTORY_COLUMNS)


def type_promo_rows(projected: DataFrame, layout: str = "current",
                    keep: tuple[str, ...] = ("workbook_id", "row_num")) -> DataFrame:
    order = (S.PROMO_KEY + S.PROMO_VALUES) if layout == "current" else (S.LEGACY_PROMO_KEY + S.LEGACY_PROMO_VALUES)
    return _typed(projected, PROMO_PARSERS, list(keep), order)


def type_coercion(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    typed = type_price_rows(price_projection(manifest, sheet_rows))
    return typed.select("workbook_id", "row_num", "ok", *[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS])


def promo_type_coercion(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    typed = type_promo_rows(promo_projection(manifest, sheet_rows))
    return typed.select("workbook_id", "row_num", "ok", *S.PROMO_KEY, *S.PROMO_VALUES)


def failed_cells(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per price or promotion cell that does not fit its type.

    Gives workbook_id, row_num, column (the output column) and cell (the raw
    text), whatever the outcome of the file's run.
    """
    price = type_price_rows(price_projection(manifest, sheet_rows))
    promo = type_promo_rows(promo_projection(manifest, sheet_rows))
    cells = price.select("workbook_id", "row_num", "failed").unionByName(
        promo.select("workbook_id", "row_num", "failed"))
    return (cells.filter(F.size("failed") > 0)
            .select("workbook_id", "row_num", F.explode("failed").alias("f"))
            .select("workbook_id", "row_num", F.col("f.column").alias("column"),
                    F.col("f.cell").alias("cell")))
