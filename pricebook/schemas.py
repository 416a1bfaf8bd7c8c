"""Column names, sheet headers and Spark types of the price-list tables.

The header texts are the exact strings the supplier sheets carry in row 1;
they are matched byte for byte (case, spaces and Unicode count).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Province code attached to every loaded catalog and promotion row, and the
# code the older loader wrote.
PROVINCE = "SK"
OLD_PROVINCE = "SASK"

# Price-sheet headers, in sheet-specification order, with the column each feeds.
PRICE_HEADERS = [
    "Item",
    "UPC",
    "Item Description",
    "Size (mL)",
    "Refund Dep",
    "Wholesale Base Price",
    "Product Hierarchy",
    "Manufacturer Name",
    "Sweetness",
    "Alcohol Content (%)",
    "Units/Case",
]
PRICE_HEADER_TO_COLUMN = {
    "Item": "cspcid",
    "UPC": "pid",
    "Item Description": "description",
    "Size (mL)": "size_id",
    "Refund Dep": "deposit",
    "Wholesale Base Price": "wholesale",
    "Product Hierarchy": "hierarchy",
    "Manufacturer Name": "supplier",
    "Sweetness": "sweetness",
    "Alcohol Content (%)": "alcohol",
    "Units/Case": "multiple",
}
# Headers whose cells must not all be empty for a price row to be kept.

# Promotion-sheet headers, in sheet-specification order.
PROMO_HEADERS = [
    "SLGA Item No.",
    "WPP Start Date",
    "WPP End Date",
    "Wholesale Base Price",
    "WPP Savings",
]
# Current layout: the base price is kept as given and the saving is price_diff.
PROMO_HEADER_TO_COLUMN = {
    "SLGA Item No.": "cspcid",
    "WPP Start Date": "date_from",
    "WPP End Date": "date_to",
    "Wholesale Base Price": "new_price",
    "WPP Savings": "price_diff",
}
# Legacy layout: the saving is lto and the base price is wholesale.
LEGACY_PROMO_HEADER_TO_COLUMN = {
    "SLGA Item No.": "cspcid",
    "WPP Start Date": "date_from",
    "WPP End Date": "date_to",
    "WPP Savings": "lto",
    "Wholesale Base Price": "wholesale",
}

MONEY = T.DecimalType(12, 5)
CSPCID_MAX_LENGTH = 32

HISTORY_COLUMNS = [
    "price_date",
    "cspcid",
    "pid",
    "description",
    "size_id",
    "deposit",
    "wholesale",
    "category",
    "group",
    "supplier",
    "sweetness",
    "alcohol",
    "multiple",
]
CATALOG_KEY = ["cspcid", "pid"]
# Every catalog column the upsert writes, apart from the key.
CATALOG_UPSERT_COLUMNS = [
    "price_date",
    "description",
    "size_id",
    "deposit",
    "wholesale",
    "category",
    "group",
    "supplier",
    "sweetness",
    "alcohol",
    "multiple",
    "province",
]
CATALOG_COLUMNS = HISTORY_COLUMNS + ["province", "lto"]

PROMO_KEY = ["province", "cspcid", "date_from", "date_to"]
PROMO_VALUES = ["new_price", "price_diff"]
PROMO_COLUMNS = ["id"] + PROMO_KEY + PROMO_VALUES

LEGACY_PROMO_KEY = ["cspcid", "date_from", "date_to"]
LEGACY_PROMO_VALUES = ["lto", "wholesale"]
LEGACY_PROMO_COLUMNS = ["id"] + LEGACY_PROMO_KEY + LEGACY_PROMO_VALUES

HISTORY_TYPES = {
    "price_date": T.DateType(),
    "cspcid": T.StringType(),
    "pid": T.StringType(),
    "description": T.StringType(),
    "size_id": T.IntegerType(),
    "deposit": MONEY,
    "wholesale": MONEY,
    "category": T.StringType(),
    "group": T.StringType(),
    "supplier": T.StringType(),
    "sweetness": T.StringType(),
    "alcohol": MONEY,
    "multiple": T.IntegerType(),
}
CATALOG_TYPES = {**HISTORY_TYPES, "province": T.StringType(), "lto": MONEY}
PROMO_TYPES = {
    "id": T.LongType(),
    "province": T.StringType(),
    "cspcid": T.StringType(),
    "date_from": T.DateType(),
    "date_to": T.DateType(),
    "new_price": MONEY,
    "price_diff": MONEY,
}
LEGACY_PROMO_TYPES = {
    "id": T.LongType(),
    "cspcid": T.StringType(),
    "date_from": T.DateType(),
    "date_to": T.DateType(),
    "lto": MONEY,
    "wholesale": MONEY,
}


def struct_of(types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in types.items()])


HISTORY_SCHEMA = struct_of(HISTORY_TYPES)
CATALOG_SCHEMA = struct_of(CATALOG_TYPES)
PROMO_SCHEMA = struct_of(PROMO_TYPES)
LEGACY_PROMO_SCHEMA = struct_of(LEGACY_PROMO_TYPES)

WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arg_pos", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
