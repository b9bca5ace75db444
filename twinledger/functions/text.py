"""Column expressions on text: calendar slices, prefix stripping, dates, cleaning.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A yyyyMMdd day: exactly eight ASCII digits and nothing else (\z, not $,
# so a trailing newline does not pass).
EIGHT_DIGITS = r"\A[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of_day(day: str | Column) -> Column:
    """Characters 1-4 of a yyyyMMdd text; shorter text gives shorter text."""
    return F.substring(_col(day), 1, 4)


def month_of_day(day: str | Column) -> Column:
    """Characters 5-6 of a yyyyMMdd text; empty when the text is shorter."""
    return F.substring(_col(day), 5, 2)


def strip_leading_prefix(
    text: str | Column, prefixes: Sequence[str], ignore_case: bool = False, loose_dash: bool = False
) -> Column:
    """Remove one of ``prefixes`` once, only at the very start of the text.

    ``ignore_case`` matches the prefixes in any letter case and ``loose_dash``
    also accepts white space of any Unicode kind around the trailing dash
    (``'POSTPAID -PLUS'``).
    A null stays null.
    """
    parts = []
    for p in prefixes:
        if loose_dash and p.endswith("-"):
            parts.append(re.escape(p[:-1]) + r"(?U:\s*-\s*)")
        else:
            parts.append(re.escape(p))
    pattern = r"\A(?:" + "|".join(parts) + ")"
    if ignore_case:
        pattern = "(?i)" + pattern
    return F.regexp_replace(_col(text), pattern, "")


def strict_date(day: str | Column, pattern: str = "yyyyMMdd") -> Column:
    """The date of an exactly-eight-digit ``yyyyMMdd`` text, else null (never an error)."""
    c = _col(day)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, pattern))


def display_date(day: str | Column, out_pattern: str = "dd/MM/yyyy") -> Column:
    """``20250107`` as ``07/01/2025``; null for anything that is not a real yyyyMMdd date."""
    return F.date_format(strict_date(day), out_pattern)


def _as_integer(text: str | Column) -> Column:
    """Text read as an integer (surrounding spaces allowed), else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def stored_month_key(year: str | Column, month: str | Column) -> Column:
    """Stored year and month read as integers, as ``yyyyMM`` text; null unless both are integers."""
    y, m = _as_integer(year), _as_integer(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d%02d", y, m))


def clean_text(text: str | Column) -> Column:
    """No-break spaces become spaces, then outer white space of any Unicode kind is trimmed."""
    c = F.regexp_replace(_col(text), "\u00a0", " ")
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def folded(text: str | Column) -> Column:
    """``clean_text`` in lower case, for comparisons that ignore case and blanks."""
    return F.lower(clean_text(text))


def digits_only_number(msisdn: str | Column, country_code: str, local_length: int) -> Column:
    """Keep only the digits of a subscriber number and add the country code to a local number."""
    digits = F.regexp_replace(_col(msisdn), r"[^0-9]", "")
    return F.when(F.length(digits) == local_length, F.concat(F.lit(country_code), digits)).otherwise(digits)
