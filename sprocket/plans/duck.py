"""Helpers that write the warehouse's rules as DuckDB SQL text.

The library's DuckDB statements (the ``*_SQL`` constants beside each
model) are built from these, so each rule is stated once in SQL form.
"""

from __future__ import annotations


def duck_iso(expr: str) -> str:
    """Trimmed year-month-day text with a four-digit year as a date, else NULL."""
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def duck_us(expr: str) -> str:
    """Trimmed month/day/year text with a four-digit year as a date, else NULL."""
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)")


def duck_date(expr: str) -> str:
    """The date-text rule in DuckDB SQL: ISO first, then US, else NULL."""
    return f"coalesce({duck_iso(expr)}, {duck_us(expr)})"


def duck_key(expr: str) -> str:
    return f"upper(rtrim({expr}))"


def duck_decode(expr: str, mapping: dict, trim: bool = False) -> str:
    value = f"trim({expr})" if trim else expr
    whens = " ".join(
        f"WHEN {duck_key(value)} = '{code.upper()}' THEN "
        + ("CAST(NULL AS VARCHAR)" if label is None else f"'{label}'")
        for code, label in mapping.items()
    )
    return f"CASE {whens} ELSE {value} END"


def duck_capitalize(expr: str) -> str:
    t = f"trim({expr})"
    return f"upper(substring({t}, 1, 1)) || lower(substring({t}, 2))"


def duck_ratio(num: str, den: str, factor: int = 1, num_scale: int = 0, den_scale: int = 0) -> str:
    """factor x num / den rounded half away from zero to 2 places, exactly, as DECIMAL(38,2)."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** den_scale})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    h = f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return (f"(CASE WHEN {d} <> 0 THEN CAST({h} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)) END)")


def duck_week(expr: str) -> str:
    """Sunday-start week of year, week 1 holding 1 January."""
    return (f"CAST(floor((dayofyear({expr}) + dayofweek(date_trunc('year', {expr})) + 1 - 2) / 7) + 1 "
            f"AS INTEGER)")


def duck_date_key(expr: str) -> str:
    return f"CAST(strftime({expr}, '%Y%m%d') AS INTEGER)"
