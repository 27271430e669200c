"""Column expressions for register text: normalised keys, trims and numbers.

All helpers return ``Column`` objects built from Spark's native functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (tabs and no-break spaces included).
WHITESPACE = r"(?U)\s+"
# The characters that pattern stands for. Trimming them needs no search through the text.
WHITE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Stands for a replaced character in spellings; normalised text holds no line breaks.
GAP = "\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE))


def norm(c: Column | str) -> Column:
    """Join-key form of free text: lower case, trimmed, inner white space collapsed; empty gives NULL."""
    collapsed = F.regexp_replace(F.lower(_col(c)), WHITESPACE, " ")
    return F.nullif(F.trim(collapsed), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The value itself, or NULL when it is empty or only white space."""
    c = _col(c)
    return F.when(strip(c) != "", c)


def is_present(c: Column | str) -> Column:
    """True when the cell holds a value that is not only white space; never NULL."""
    return F.coalesce(strip(c) != "", F.lit(False))


def year_int(c: Column | str) -> Column:
    """Integer of trimmed text when it is only ASCII digits, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{1,9}$"), t.cast("int"))


def first_digits(c: Column | str) -> Column:
    """First run of ASCII digits, or NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(c), r"([0-9]+)", 1), F.lit(""))


def pad_at_least(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters without ever cutting a longer value."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def column_letter(idx: Column) -> Column:
    """Spreadsheet column letters for a 1-based index (1 A, 26 Z, 27 AA), up to three letters."""
    n = idx.cast("int")
    first = F.floor((n - 1) / 26)
    second = F.floor((first - 1) / 26)
    last = F.char(F.lit(65) + (n - 1) % 26)
    mid = F.when(first > 0, F.char(F.lit(65) + (first - 1) % 26)).otherwise(F.lit(""))
    top = F.when(second > 0, F.char(F.lit(64) + second)).otherwise(F.lit(""))
    return F.when(n >= 1, F.concat(top, mid, last))


def whole_positive_number(c: Column | str) -> Column:
    """True when trimmed text reads as a number that is whole and greater than zero."""
    t = strip(c)
    numeric = t.rlike(r"^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    value = F.when(numeric, t.try_cast("double"))
    return F.coalesce((value > 0) & (value == F.floor(value)), F.lit(False))


def reads_as_number(c: Column | str) -> Column:
    """True when trimmed text reads as a decimal number (sign, fraction and exponent allowed)."""
    t = strip(c)
    return F.coalesce(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.lit(False))


def spellings(text: Column, gap: str) -> Column:
    """The distinct spellings of a text with one character replaced by ``gap``."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.lit(gap), F.substring(text, i + 1, F.char_length(text)))))
