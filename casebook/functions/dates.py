"""Column expressions that read register dates and ages.

Dates in the register mix spreadsheet serial numbers with hand-typed text in
several field orders. The parser here is a fixed, per-row rule so that results
never depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.text import strip

# Spreadsheet day zero and the serial threshold above which a number is a date.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN = 30000
# Text that is a spreadsheet serial: digits with an optional fraction.
SERIAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def _full_year(y: Column, digits: Column) -> Column:
    """Two-digit years 00-68 mean 20xx and 69-99 mean 19xx; longer years stay as typed."""
    return F.when(digits <= 2, F.when(y <= 68, y + 2000).otherwise(y + 1900)).otherwise(y)


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    """The date when the fields form a real calendar date (any year from 1 to 9999), else NULL."""
    zero = F.lit(0)
    # Fields out of range are told apart first: a failed conversion costs far more than a comparison.
    return F.when(y.between(1, 9999) & m.between(1, 12) & d.between(1, 31), F.try_make_timestamp_ntz(y, m, d, zero, zero, zero).cast("date"))


def _date_parts(t: Column) -> Column:
    """Digit runs of the text, the fields a text date is read from."""
    return F.regexp_extract_all(t, F.lit(r"([0-9]+)"), 1)


def _field(parts: Column, i: int) -> Column:
    p = F.try_element_at(parts, F.lit(i))
    # Fields longer than nine digits can never form a plausible date.
    return F.when(F.length(p) <= 9, p.cast("int"))


def _serial_date(t: Column, min_year: int, max_year: int) -> Column:
    serial = F.floor(t.try_cast("double"))
    latest = (dt.date(max_year, 12, 31) - dt.date.fromisoformat(SERIAL_EPOCH)).days
    d = F.when((serial > SERIAL_MIN) & (serial <= latest), F.date_add(F.lit(SERIAL_EPOCH).cast("date"),
                                                                           serial.cast("int")))
    return F.when(F.year(d).between(min_year, max_year), d)


def _text_date(parts: Column, n1: Column, n2: Column, n3: Column, y_last: Column, y_first: Column) -> Column:
    dmy = _calendar_date(y_last, n2, n1)
    mdy = _calendar_date(y_last, n1, n2)
    ymd = _calendar_date(y_first, n2, n3)
    # The first field order giving a real date wins; only then is its year checked.
    return F.when(F.size(parts) == 3, F.coalesce(dmy, mdy, ymd))


def parse_mixed_date(c: Column | str, min_year: int = presets.DATE_YEARS[0],
                     max_year: int = presets.DATE_YEARS[1]) -> Column:
    """Read a register date cell as one expression (for small tables; see ``with_parsed_dates``).

    A value of only digits, optionally with a fraction, above 30000 is a day count
    from 1899-12-30 (whole days). Other text must hold exactly three digit runs,
    tried as day-month-year, month-day-year, then year-month-day; the first real
    calendar date wins. Years outside [min_year, max_year] give NULL.
    """
    t = strip(c)
    parts = _date_parts(t)
    n1, n2, n3 = (_field(parts, i) for i in (1, 2, 3))
    p1, p3 = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(3))
    text = _text_date(parts, n1, n2, n3, _full_year(n3, F.length(p3)), _full_year(n1, F.length(p1)))
    return F.when(t.rlike(SERIAL_PATTERN), _serial_date(t, min_year, max_year)).otherwise(
        F.when(F.year(text).between(min_year, max_year), text))


def with_parsed_dates(df: DataFrame, mapping: dict[str, Column | str], min_year: int = presets.DATE_YEARS[0],
                      max_year: int = presets.DATE_YEARS[1]) -> DataFrame:
    """Add one parsed date column per ``{output: source}`` with the ``parse_mixed_date`` rules.

    The trimmed text, its digit runs and the numeric fields are named helper
    columns, so each is computed once per row however often the date rules
    refer to it; the helpers are dropped again.
    """
    helpers = []
    step1, step2, step3 = {}, {}, {}
    for out, src in mapping.items():
        src = F.col(src) if isinstance(src, str) else src
        t, p = f"_{out}_t", f"_{out}_p"
        step1[t] = strip(src)
        step2[p] = _date_parts(F.col(t))
        parts = F.col(p)
        step3.update({f"_{out}_n1": _field(parts, 1), f"_{out}_n2": _field(parts, 2), f"_{out}_n3": _field(parts, 3),
                      f"_{out}_l1": F.length(F.try_element_at(parts, F.lit(1))),
                      f"_{out}_l3": F.length(F.try_element_at(parts, F.lit(3)))})
        helpers += [t, p, f"_{out}_n1", f"_{out}_n2", f"_{out}_n3", f"_{out}_l1", f"_{out}_l3"]
    df = df.withColumns(step1).withColumns(step2).withColumns(step3)
    texts, final = {}, {}
    for out in mapping:
        n1, n2, n3, l1, l3 = (F.col(f"_{out}_{k}") for k in ("n1", "n2", "n3", "l1", "l3"))
        texts[f"_{out}_d"] = _text_date(F.col(f"_{out}_p"), n1, n2, n3, _full_year(n3, l3), _full_year(n1, l1))
        t, text = F.col(f"_{out}_t"), F.col(f"_{out}_d")
        final[out] = F.when(t.rlike(SERIAL_PATTERN), _serial_date(t, min_year, max_year)).otherwise(
            F.when(F.year(text).between(min_year, max_year), text))
    return df.withColumns(texts).withColumns(final).drop(*helpers, *texts)


def parse_age(c: Column | str) -> Column:
    """Age in whole years from register notations (case-sensitive, on trimmed text).

    Digits give that number; ``N/52`` gives 1; ``N/12`` and ``Nm...`` give
    ceil(N / 12); ``N+`` gives N; everything else gives NULL.
    """
    t = strip(c)
    lead = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("double")
    return (
        F.when(t.rlike(r"^[0-9]+$"), lead)
        .when(t.rlike(r"^[0-9]+\s*/\s*52$"), F.lit(1.0))
        .when(t.rlike(r"^[0-9]+\s*/\s*12$"), F.ceil(lead / 12).cast("double"))
        .when(t.rlike(r"^[0-9]+\s*m"), F.ceil(lead / 12).cast("double"))
        .when(t.rlike(r"^[0-9]+\+$"), lead)
    )
