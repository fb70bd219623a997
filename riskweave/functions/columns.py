"""Column expressions shared by the operators.

All are compositions of built-in functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.config import NAN_TEXT


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_prefix(column, depth: int) -> Column:
    """The first ``depth`` dot-separated parts of a text, joined by dots.

    A missing value becomes the text ``nan``; text with fewer parts is kept
    whole.  No trimming or validation.
    """
    return F.substring_index(F.coalesce(col(column).cast("string"), F.lit(NAN_TEXT)), ".", depth)


def ratio(numerator, denominator, eps: float | None = None) -> Column:
    """``a / (b + eps)`` on doubles; null for a null operand or a zero denominator."""
    den = col(denominator).cast("double")
    if eps:
        den = den + F.lit(float(eps))
    return F.try_divide(col(numerator).cast("double"), den)


def hour_start(seconds) -> Column:
    """Seconds rounded down to a multiple of 3600 (null stays null)."""
    return (F.floor(col(seconds) / F.lit(3600)) * F.lit(3600)).cast("long")


def utc_day(seconds) -> Column:
    """Seconds since 1970 as a UTC calendar date, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(seconds) / F.lit(86400)).cast("int"))


def _version_key(text: Column, width: Column) -> Column:
    """Sort key of a version text: leading digits of each dot part as
    integers, padded with zeros to ``width`` parts, then whether the text has
    no suffix after those digits (a suffix ranks lower)."""
    parts = F.split(text, r"\.", -1)
    numbers = F.transform(
        F.sequence(F.lit(1), width),
        lambda i: F.coalesce(
            F.regexp_extract(F.get(parts, i - 1), r"^([0-9]*)", 1).try_cast("decimal(38,0)"),
            F.lit(0).cast("decimal(38,0)"),
        ),
    )
    has_suffix = F.exists(parts, lambda p: p != F.regexp_extract(p, r"^([0-9]*)", 1))
    return F.struct(numbers.alias("n"), (~has_suffix).alias("plain"))


def version_direction(first, last) -> Column:
    """'up', 'down' or 'same': how ``last`` ranks against ``first`` in
    version order (numeric parts left to right, missing parts 0, a suffix
    such as ``-beta`` below the plain version)."""
    a, b = col(first), col(last)
    width = F.greatest(F.size(F.split(a, r"\.", -1)), F.size(F.split(b, r"\.", -1)))
    ka, kb = _version_key(a, width), _version_key(b, width)
    return F.when(kb > ka, "up").when(kb < ka, "down").otherwise("same")


def ipv4_reason(column) -> Column:
    """Why a text is not a dotted IPv4 address, or null when it is one.

    The first that applies of: 'space' (white space at either end), 'parts'
    (not exactly four dot-separated parts), 'digits' (a part empty, longer
    than 3 characters or not all ASCII digits), 'range' (a part above 255).
    """
    text = col(column)
    parts = F.split(text, r"\.", -1)
    return (
        F.when(text.rlike(r"^\s|\s$"), "space")
        .when(F.size(parts) != 4, "parts")
        .when(F.exists(parts, lambda p: ~p.rlike(r"^[0-9]{1,3}\z")), "digits")
        .when(F.exists(parts, lambda p: p.cast("int") > 255), "range")
    )


def all_zero_parts(column) -> Column:
    return F.forall(F.split(col(column), r"\.", -1), lambda p: p.cast("int") == 0)
