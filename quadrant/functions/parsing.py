"""Strict text-to-value parsing as native column expressions.

Spark's own casts accept more than the feeds allow (Java's double parser takes
``"4.5d"`` and hex floats, ANSI casts raise on bad input), so every field is
first matched against a pattern and only then cast with ``try_cast``.

The DataFrame-level helpers (``with_number_fields``, ``with_wall_clock_time``)
compute each intermediate value in its own projection.  Catalyst does not
merge a projection into the next one when that would copy an expensive
expression into several places, so every regex and cast runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: "4", "-0.5", ".5", "1e3".
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# The only accepted time layout, 'yyyy-MM-dd HH:mm:ss' on a 24-hour clock.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# White space removed at both ends of text fields: space, tab, new line, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, carriage returns, new lines) at both ends."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def folded_text(col: Column | str) -> Column:
    """``col`` in lower case, with each run of Unicode white space as one space and none at the ends.

    The UNICODE collation gives the full, language-neutral case mapping, whatever the machine's locale.
    """
    lower = F.collate(F.lower(F.collate(_c(col), "UNICODE")), "UTF8_BINARY")
    return F.trim(F.regexp_replace(lower, r"\p{IsWhite_Space}+", " "))


def number_or_null(text: Column | str) -> Column:
    """Double of ``text`` when it is written as a decimal number, else null (may be infinite)."""
    text = _c(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column | str) -> Column:
    value = _c(value)
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def finite_number(text: Column | str) -> Column:
    """Double value of ``text`` when it is a finite decimal number, else null.

    A single expression; prefer :func:`with_number_fields` when the value is
    used more than once.
    """
    return finite_or_null(number_or_null(text))


def whole_number(text: Column | str) -> Column:
    """Long value of ``text`` when it is a whole number that fits 64 bits, else null."""
    text = _c(text)
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("long"))


def _time_parts(text: Column) -> list[Column]:
    # the layout is validated first, so the parts sit at fixed offsets
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    return [F.substring(text, pos, length).try_cast("int") for pos, length in spans]


def wall_clock_time(text: Column | str) -> Column:
    """timestamp_ntz of a trimmed 'yyyy-MM-dd HH:mm:ss' text naming a real time, else null."""
    text = strip_space(text)
    parts = _time_parts(text)
    return F.when(text.rlike(TIME_PATTERN) & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def utc_time(text: Column | str) -> Column:
    """Like :func:`wall_clock_time`, but the wall time is read as UTC (a timestamp)."""
    text = strip_space(text)
    parts = _time_parts(text)
    return F.when(text.rlike(TIME_PATTERN) & (parts[5] < 60),
                  F.try_make_timestamp(*parts, timezone=F.lit("UTC")))


def with_wall_clock_time(df: DataFrame, source: str, name: str, utc: bool = False) -> DataFrame:
    """Add ``name``: the strict time parsed from text column ``source`` (see above)."""
    tmp = f"_{name}_text"
    staged = df.withColumn(tmp, strip_space(source))
    parts = _time_parts(F.col(tmp))
    valid = F.col(tmp).rlike(TIME_PATTERN) & (parts[5] < 60)
    made = (F.try_make_timestamp(*parts, timezone=F.lit("UTC")) if utc
            else F.try_make_timestamp_ntz(*parts))
    return staged.withColumn(name, F.when(valid, made)).drop(tmp)


def with_number_fields(df: DataFrame, source: str, names: list[str],
                       drop_parens: bool = False) -> DataFrame:
    """Add one double column per name: the first len(names) comma-separated fields of
    ``source`` as finite numbers (trimmed; null when missing or malformed).

    With ``drop_parens`` the characters '(' and ')' are removed first.
    """
    text = F.translate(F.col(source), "()", "") if drop_parens else F.col(source)
    fields = f"_{names[0]}_fields"
    staged = df.withColumn(fields, F.split(text, ","))
    raw = [f"_{n}_raw" for n in names]
    staged = staged.select("*", *[strip_space(F.get(F.col(fields), i)).alias(r) for i, r in enumerate(raw)])
    val = [f"_{n}_val" for n in names]
    staged = staged.select("*", *[number_or_null(r).alias(v) for r, v in zip(raw, val)])
    staged = staged.select("*", *[finite_or_null(v).alias(n) for v, n in zip(val, names)])
    return staged.drop(fields, *raw, *val)


def number_fields(text: Column | str, count: int, drop_parens: bool = False) -> list[Column]:
    """Column-expression form of :func:`with_number_fields` for single uses."""
    text = _c(text)
    if drop_parens:
        text = F.translate(text, "()", "")
    fields = F.split(text, ",")
    return [finite_number(strip_space(F.get(fields, i))) for i in range(count)]


def all_present(*cols: Column) -> Column:
    cond = cols[0].isNotNull()
    for col in cols[1:]:
        cond = cond & col.isNotNull()
    return cond
