"""Small text expressions used by the file and lineage operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def drop_final_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def drop_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def base_name(path: Column) -> Column:
    """Text after the last '/', the whole text when there is none."""
    return F.substring_index(path, "/", -1)


def clean_name(name: Column) -> Column:
    """Strip outer white space, lower-case, and turn each space into '_'.

    Spaces are replaced one for one, so ``'Visit  Date'`` is ``'visit__date'``.
    The cleaning is idempotent.
    """
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


def clean_name_py(name: str) -> str:
    """Python twin of :func:`clean_name` for column names of a DataFrame."""
    return name.strip().lower().replace(" ", "_")


def count_char(text: Column, char: str) -> Column:
    """Occurrences of one character in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
