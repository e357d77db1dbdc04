"""Text cleaning expressions.

All are native Column expressions, so they run inside whole-stage code
generation. Code matching follows the warehouse's string rule: codes compare
ignoring case and trailing spaces; unmatched values pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c: ColumnOrName) -> Column:
    """Comparison form of a code: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def trim_text(c: ColumnOrName) -> Column:
    """Strip outer spaces; NULL stays NULL."""
    return F.trim(_col(c))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str | None], trim: bool = False) -> Column:
    """Simple CASE from code to label.

    Codes match ignoring case and trailing spaces. Unknown codes and NULL pass
    through (trimmed first when ``trim``); a code may map to NULL.
    """
    value = trim_text(c) if trim else _col(c)
    key = code_key(value)
    expr = None
    for code, label in mapping.items():
        target = F.lit(label).cast("string")
        expr = F.when(key == code.upper(), target) if expr is None else expr.when(key == code.upper(), target)
    return value if expr is None else expr.otherwise(value)


def sentinel_to_null(c: ColumnOrName, sentinel: str) -> Column:
    """Trim, then turn the sentinel into NULL."""
    value = trim_text(c)
    return F.when(code_key(value) == sentinel.upper(), F.lit(None).cast("string")).otherwise(value)


def sentinel_to_label(c: ColumnOrName, sentinel: str, label: str) -> Column:
    """Replace the sentinel with a label; NULL stays NULL, other values unchanged."""
    value = _col(c)
    return F.when(code_key(value) == sentinel.upper(), F.lit(label)).otherwise(value)


def flag_to_int(c: ColumnOrName, true_value: str = "Y") -> Column:
    """1 for the true code, 0 for anything else, NULL included."""
    return F.when(code_key(c) == true_value.upper(), F.lit(1)).otherwise(F.lit(0))


# Prefix spellings published by the customer cleaning rule.
PREFIX_LABELS = {"MR.": "Mr.", "MRS.": "Mrs.", "MS.": "Ms."}
# Prefix given to a customer without one, by raw gender code.
PREFIX_BY_GENDER = {"M": "Mr.", "F": "Ms."}


def impute_prefix(prefix: ColumnOrName, gender: ColumnOrName) -> Column:
    """First match wins: a missing prefix is taken from the raw gender, known
    prefixes get their published spelling, anything else is unchanged."""
    p, g = _col(prefix), code_key(gender)
    expr = None
    for code, label in PREFIX_BY_GENDER.items():
        cond = p.isNull() & (g == code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for code, label in PREFIX_LABELS.items():
        expr = expr.when(code_key(p) == code, F.lit(label))
    return expr.otherwise(p)


def capitalize_name(c: ColumnOrName) -> Column:
    """Trim, upper-case the first character and lower-case the rest.

    Only the first character of the whole value changes case to upper, so
    'MARY ANN' becomes 'Mary ann' (not the word-wise 'Mary Ann').
    """
    t = trim_text(c)
    return F.concat(F.upper(t.substr(F.lit(1), F.lit(1))), F.lower(t.substr(F.lit(2), F.length(t))))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """first + ' ' + last, with a NULL part read as empty text; never NULL."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


# A signed decimal number: optional sign, digits with an optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_currency(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Drop '$', ',' and outer spaces and read a signed decimal number.

    The value rounds half away from zero to ``scale`` places; any other text,
    or a number too large for the type, gives NULL.
    """
    text = F.trim(F.translate(_col(c), "$,", ""))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))
