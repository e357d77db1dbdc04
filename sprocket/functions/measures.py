"""Exact money measures and rounded ratios.

Ratios are computed on integers so that the result is the exact quotient
rounded half away from zero to two places. Dividing wide decimals directly
first rounds to six places (so 100 / 20001 would become 0.01 instead of
0.00) and floating point rounds ties unpredictably; scaling both sides to
integers avoids both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_integer(c: Column, scale: int) -> Column:
    """A value with ``scale`` decimal places as an exact integer decimal(38,0)."""
    if scale:
        c = c.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)
    return c.cast("decimal(38,0)")


def exact_ratio(num: ColumnOrName, den: ColumnOrName, factor: int = 1,
                num_scale: int = 0, den_scale: int = 0) -> Column:
    """factor x num / den, rounded half away from zero to 2 places, as decimal(38,2).

    ``num_scale`` and ``den_scale`` are the number of decimal places each input
    carries (2 for money, 0 for counts). A NULL input or a zero denominator
    gives NULL.
    """
    n = _as_integer(_col(num), num_scale) * F.lit(factor * 10 ** den_scale)
    d = _as_integer(_col(den), den_scale) * F.lit(10 ** num_scale)
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(F.nullif(d, F.lit(0)))
    # floor((200|n| + |d|) / 2|d|) as an exact integer: subtract the remainder
    # first, so the decimal division below has no fractional part to round.
    top = (an * F.lit(200) + ad).cast("decimal(38,0)")
    bottom = (ad * F.lit(2)).cast("decimal(38,0)")
    hundredths = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    value = (hundredths * sign).cast("decimal(38,0)") / F.lit(100)
    return F.when(d != 0, value.cast(WIDE_MONEY))


def round_money(c: ColumnOrName, type_: str = WIDE_MONEY) -> Column:
    """ROUND(x, 2) of a decimal, halves away from zero, as ``type_``."""
    return F.round(_col(c), 2).cast(type_)


def line_revenue(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """quantity x price as an exact decimal(29,2); NULL if either is NULL."""
    return (_col(qty).cast("decimal(10,0)") * _col(price).cast(MONEY)).cast("decimal(29,2)")


def line_profit(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    """revenue - cost as an exact decimal(30,2)."""
    return (_col(revenue) - _col(cost)).cast("decimal(30,2)")


def line_measures(qty: ColumnOrName, price: ColumnOrName, cost: ColumnOrName) -> dict[str, Column]:
    """Exact revenue, cost and profit of a line; NULL inputs give NULL."""
    revenue = line_revenue(qty, price)
    cost_ = line_revenue(qty, cost)
    return {"revenue": revenue, "cost": cost_, "profit": line_profit(revenue, cost_)}


def margin_pct(profit: ColumnOrName, revenue: ColumnOrName, type_: str = WIDE_MONEY) -> Column:
    """100 x profit / revenue to 2 places; NULL when revenue is 0 or NULL."""
    return exact_ratio(profit, revenue, factor=100, num_scale=2, den_scale=2).cast(type_)


def line_margin_pct(qty: ColumnOrName, price: ColumnOrName, cost: ColumnOrName,
                    type_: str = MONEY) -> Column:
    """100 x (qty x (price - cost)) / (qty x price) to 2 places, halves away from zero.

    The same value as ``margin_pct`` of the line's revenue and profit, but
    computed on 64-bit cents while the line is below a billion: exact there,
    since every intermediate stays under 2**53, and far cheaper per row than
    38-digit decimal arithmetic. Larger lines take the decimal path.
    """
    q, p, c = _col(qty), _col(price), _col(cost)
    small = (F.abs(q.cast("double") * p.cast("double")) < 1e9) & (F.abs(q.cast("double") * c.cast("double")) < 1e9)
    pc = F.round(p.cast("double") * 100).cast("long")
    cc = F.round(c.cast("double") * 100).cast("long")
    rev = q.cast("long") * pc
    prof = q.cast("long") * (pc - cc)
    x = (F.abs(prof) * 20000 + F.abs(rev)).cast("double")
    y = (F.abs(rev) * 2).cast("double")
    hundredths = ((x - x % y) / y) * F.when((prof < 0) != (rev < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    fast = (hundredths / 100).cast(type_)
    exact = margin_pct(line_profit(line_revenue(q, p), line_revenue(q, c)), line_revenue(q, p), type_)
    return F.when(rev.isNull() | (rev == 0), F.lit(None).cast(type_)).when(small, fast).otherwise(exact)


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / NULLIF(den, 0) (not rounded)."""
    return F.try_divide(_col(num), F.nullif(_col(den), F.lit(0)))


def count_ratio(num: ColumnOrName, den: ColumnOrName, factor: int = 1) -> Column:
    """factor x num / den of two counts, exact to 2 places; NULL on a zero denominator."""
    return exact_ratio(num, den, factor=factor)


def double_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Count ratio rounded to 2 places as a double; NULL on a zero denominator."""
    return exact_ratio(num, den).cast("double")
