"""Numeric expressions: numbers sent as text, guarded division, fixed-point rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a point followed by digits; \z does not overlook a final newline as $ does.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _stripped(text: Column) -> Column:
    # Only the space character is stripped; tabs or other blanks stay and fail validation.
    return F.trim(text)


def is_decimal_text(text: Column) -> Column:
    """True when the text is NULL, empty after stripping spaces, or a plain decimal number."""
    s = _stripped(text)
    return text.isNull() | (s == F.lit("")) | s.rlike(DECIMAL_TEXT_PATTERN)


def numeric_text(text: Column) -> Column:
    """The number held in validated text as DOUBLE; NULL and empty text give NULL.

    Junk text must be filtered with :func:`is_decimal_text` first: under ANSI
    mode a cast of junk fails the job, which is the wanted behaviour for data
    that skipped validation.
    """
    return F.nullif(_stripped(text), F.lit("")).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division with the semantics of the published rate metrics.

    A NULL operand or 0/0 gives NULL; x/0 gives infinity with the sign of x.
    NaN is never produced, so comparisons and ranks stay well defined.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0.0, F.when(num == 0.0, F.lit(None).cast("double")).otherwise(F.signum(num) * F.lit(float("inf"))))
        .otherwise(num / den)
    )


def micro_units(value: Column) -> Column:
    """A metric as whole millionths, rounded half up, so sums compare exactly."""
    return F.floor(value.cast("double") * F.lit(1_000_000.0) + F.lit(0.5)).cast("long")
