"""Typing raw text into numbers with JVM-side expressions.

A field's text, with leading and trailing spaces and tabs removed, denotes a
number when it is an optional sign, ASCII digits with at most one '.', and an
optional exponent.  Anything else (empty text, words, comma decimals, Java
suffixes such as ``1d``, non-ASCII digits) types to NULL.  Whole-number fields
keep a value only when it is whole, so ``55.0`` is 55 and ``55.5`` is NULL.
Decimal fields also accept ``inf``/``infinity`` with an optional sign in any
case, and turn ``nan`` into NULL.

Spark's own casts are too lenient here (they accept ``1d``, trim other
whitespace and, under ANSI mode, fail on junk), so every cast is gated by a
regular expression and done with ``try_cast``.  Typing typed text again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
# Digits with or without a point, as most decimal numbers are written.
_SHORT_DECIMAL = r"^[0-9]{1,9}(\.[0-9]{1,9})?\z"
# Whole numbers written plainly: sign and digits, then an optional zero fraction.
_PLAIN_WHOLE = r"^[ \t]*([+-]?[0-9]+)(?:\.0*)?[ \t]*\z"
_INFINITY = r"^[ \t]*[+-]?(?i:inf|infinity)[ \t]*\z"
# Sign, digits before and after the point, exponent.
_PARTS = r"^[ \t]*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[ \t]*\z"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(" \t"))


def numeric_text(text: Column) -> Column:
    """The trimmed numeric text when ``text`` denotes a number, else NULL."""
    return F.when(text.rlike(_NUMBER), _trimmed(text))


def _digits_and_power(text: Column) -> tuple[Column, Column]:
    """A number's digits without outer zeros, and the power of ten that scales them.

    The power is NULL when the written exponent is outside the INT range.
    """
    part = lambda i: F.regexp_extract(text, _PARTS, i)
    digits = F.ltrim(F.concat(part(2), part(3)), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int"))
    return kept, exponent.cast("bigint") - F.length(part(3)) + F.length(digits) - F.length(kept)


def _written_out(text: Column) -> Column:
    """BIGINT value of a number, written out from its digits and exponent.

    No digit is rounded away; NULL when one is left behind the point or the
    value is outside the BIGINT range.
    """
    kept, zeros = _digits_and_power(text)
    sign = F.regexp_extract(text, _PARTS, 1)
    return F.when(kept == "", F.lit("0")).when(
        zeros.between(0, 19), F.concat(sign, kept, F.repeat(F.lit("0"), zeros.cast("int")))
    ).try_cast("bigint")


def is_fractional(text: Column) -> Column:
    """TRUE when ``text`` denotes a number that is not whole, judged on the digits written."""
    kept, power = _digits_and_power(text)
    tiny = F.startswith(F.regexp_extract(text, _PARTS, 4), F.lit("-"))
    # Without a point or a minus sign a number is whole, which spares most texts the patterns.
    possible = F.contains(text, F.lit(".")) | F.contains(text, F.lit("-"))
    fractional = possible & text.rlike(_NUMBER) & (kept != "") & F.coalesce(power < 0, tiny)
    return F.coalesce(fractional, F.lit(False))


def _other_whole(text: Column) -> Column:
    """BIGINT value of a whole number that is padded, signed or not written as plain digits."""
    plain = F.nullif(F.regexp_extract(text, _PLAIN_WHOLE, 1), F.lit("")).try_cast("bigint")
    return F.coalesce(plain, F.when(text.rlike(_NUMBER), _written_out(text)))


def to_whole(text: Column) -> Column:
    """BIGINT value of ``text`` when it denotes a whole number, else NULL.

    Most cells are a few plain digits, which Spark's cast reads as they are and
    which are told without a regular expression.
    Only such texts are cast, because Spark raises and catches an error for
    each text that a cast cannot read.
    All other cells take the path of :func:`_other_whole`, which is the function
    of an array of one text.  That keeps it out of the generated code: with it,
    the code for a whole record passes the JVM's limit of 64 KB and the stage runs
    interpreted.
    """
    digits = F.length(text).between(1, 18) & (F.translate(text, "0123456789", "") == "")
    return F.when(digits, text.try_cast("bigint")).otherwise(F.transform(F.array(text), _other_whole)[0])


def _other_decimal(text: Column) -> Column:
    negative = F.startswith(_trimmed(text), F.lit("-"))
    infinity = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(text.rlike(_NUMBER), _trimmed(text).try_cast("double"))
        .when(text.rlike(_INFINITY), infinity)
    )


def to_decimal(text: Column) -> Column:
    """DOUBLE value of ``text``; infinities kept, NaN and junk NULL."""
    short = text.rlike(_SHORT_DECIMAL)
    return F.when(short, text.try_cast("double")).otherwise(F.transform(F.array(text), _other_decimal)[0])


def coerce(text: Column, kind: str) -> Column:
    """Type ``text`` by the field kind of a contract (``whole`` or ``decimal``)."""
    if kind == "whole":
        return to_whole(text)
    if kind == "decimal":
        return to_decimal(text)
    raise ValueError(f"unknown field kind {kind!r}")


def digits_only_int(text: Column, allow_fraction: bool = False) -> Column:
    """Strict fixed-schema cell typing: optional '-' and ASCII digits only.

    With ``allow_fraction`` a '.' and more digits may follow and the value is
    a DOUBLE; otherwise it is an INT.  Any other text is NULL.
    """
    if allow_fraction:
        return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))
