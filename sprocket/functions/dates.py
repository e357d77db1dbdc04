"""Date expressions: tolerant parsing, integer date keys and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted date text shapes, both with a four-digit year.
ISO_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
US_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: ColumnOrName) -> Column:
    """Trimmed year-month-day text with a four-digit year as a real date, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_TEXT), t.try_cast("date"))


def parse_us_date(c: ColumnOrName) -> Column:
    """Trimmed month/day/year text with a four-digit year as a real date, else NULL."""
    t = F.trim(_col(c))
    month, day = F.substring_index(t, "/", 1), F.substring_index(F.substring_index(t, "/", 2), "/", -1)
    # a cast reads a date faster than a pattern does
    return F.when(t.rlike(US_TEXT), F.concat_ws("-", F.substring_index(t, "/", -1), month, day).try_cast("date"))


def parse_mixed_date(c: ColumnOrName) -> Column:
    """The warehouse's date-text rule: ISO first, then US; anything else NULL.

    Impossible dates, other shapes, two-digit years, empty text and NULL all
    give NULL; padded and unpadded months and days are both accepted.
    """
    return F.coalesce(parse_iso_date(c), parse_us_date(c))


def date_text_format(c: ColumnOrName) -> Column:
    """Class of a date text: 'iso', 'us', 'unparsable' or 'null'."""
    col = _col(c)
    return (
        F.when(parse_iso_date(col).isNotNull(), F.lit("iso"))
        .when(parse_us_date(col).isNotNull(), F.lit("us"))
        .when(col.isNotNull(), F.lit("unparsable"))
        .otherwise(F.lit("null"))
    )


def to_day(c: ColumnOrName) -> Column:
    """Drop the time of day from a timestamp (a date passes through)."""
    return _col(c).cast("date")


def date_key(c: ColumnOrName) -> Column:
    """Integer yyyymmdd key of a date; NULL stays NULL."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def week_of_year(c: ColumnOrName) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January.

    floor((day of year + weekday of 1 January - 2) / 7) + 1, Sunday = 1;
    ranges 1-54. Not the ISO week.
    """
    d = _col(c)
    jan1 = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def day_of_week(c: ColumnOrName) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(c))


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Calendar year, month number and quarter of a date."""
    d = _col(c)
    return {"year": F.year(d), "month_number": F.month(d), "quarter": F.quarter(d)}


def date_names(c: ColumnOrName) -> dict[str, Column]:
    """Full English month and weekday names ('July', 'Friday')."""
    d = _col(c)
    return {"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")}


def weekend_flag(c: ColumnOrName) -> Column:
    """1 on Saturday or Sunday, else 0 (a NULL date gives 0)."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from start to end; the same day gives 0."""
    return F.datediff(_col(end), _col(start))


def completed_years(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years from birth to on: yyyymmdd difference integer-divided by 10000.

    A birthday on the day itself counts; negative ages are possible.
    """
    diff = date_key(on) - date_key(birth)
    return F.floor(diff / 10000).cast("int")


def age_band(age: ColumnOrName, edges: tuple[int, ...] = (25, 35, 45, 55, 65)) -> Column:
    """Label of an age: 'under E0', 'Ei-(Ei+1 - 1)', ..., 'En+'; NULL gives 'unknown'."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit("unknown")).when(a < edges[0], F.lit(f"under {edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(a < hi, F.lit(f"{lo}-{hi - 1}"))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))
