"""Scalar Column functions for sheet cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook import schemas as S

# The characters Python's str.strip() removes: Unicode White_Space (which
# includes the non-breaking space) plus U+001C..U+001F.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# Any run of Unicode white space, for folding names.
_SPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

_INT_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
_EIGHT_DIGITS = r"([0-9]{8})"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ' ')."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def fold_spaces(col: Column) -> Column:
    """Strip the ends and turn each inner run of white space into one ' '."""
    return F.regexp_replace(strip_space(col), _SPACE_RUN, " ")


def base_name(path: Column) -> Column:
    """Text after the last '/', taken literally (no URL decoding)."""
    return F.substring_index(path, "/", -1)


def filename_date(path: Column) -> Column:
    """First eight consecutive ASCII digits of the base name as yyyyMMdd.

    NULL when the name has no such run or the digits are not a real date.
    """
    digits = F.regexp_extract(base_name(path), _EIGHT_DIGITS, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def split_hierarchy(col: Column) -> tuple[Column, Column]:
    """Split 'Group - Category' once at the first ' - ' into (group, category).

    The value is stripped first and both parts after; a missing part is '',
    never NULL.
    """
    s = F.coalesce(strip_space(col), F.lit(""))
    pos = F.instr(s, " - ")
    group = F.when(pos > 0, strip_space(F.substring(s, F.lit(1), pos - 1))).otherwise(s)
    category = F.when(pos > 0, strip_space(s.substr(pos + 3, F.length(s)))).otherwise(F.lit(""))
    return group, category


def parse_int(col: Column) -> tuple[Column, Column]:
    """Whole number text (optionally '.000') to int: (value, failed)."""
    shaped = col.rlike(_INT_TEXT)
    value = F.when(shaped, F.regexp_replace(col, r"\.0+\z", "").try_cast("int"))
    return value, col.isNotNull() & value.isNull()


def parse_money(col: Column) -> tuple[Column, Column]:
    """Plain decimal text to decimal(12,5), rounded half away from zero."""
    shaped = col.rlike(_DECIMAL_TEXT)
    value = F.when(shaped, col.try_cast(S.MONEY))
    return value, col.isNotNull() & value.isNull()


def parse_iso_date(col: Column) -> tuple[Column, Column]:
    """'yyyy-MM-dd', optionally with a time of day that is cut off."""
    shaped = col.rlike(_DATE_TEXT)
    value = F.when(shaped, F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
    return value, col.isNotNull() & value.isNull()


def parse_code(col: Column, max_length: int = S.CSPCID_MAX_LENGTH) -> tuple[Column, Column]:
    """Text code that must fit a varchar(max_length)."""
    fits = F.length(col) <= max_length
    return F.when(fits, col), col.isNotNull() & ~F.coalesce(fits, F.lit(False))


def like_prefix(col: Column, prefix: str) -> Column:
    """SQL LIKE 'prefix%' ('_' is any one character); NULL when col is NULL."""
    return col.like(prefix + "%")
