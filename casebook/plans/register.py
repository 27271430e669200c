"""The clean register: raw register lines plus the cleaned and coded columns reports read.

The case table is one scan of the raw register with native per-row
expressions and joins with its lookups. Each caller names the groups of columns it needs, so a
report that only counts places and sexes does not plan the disease, category
or outcome coding at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from casebook import presets
from casebook.functions.text import year_int
from casebook.operators import cleaning, coding, geography
from casebook.sources.tables import Tables

# Column groups a case table can carry, beyond identity, year, sex and place.
ALL_PARTS = ("ages", "dates", "lab", "resistance", "disease", "category", "regimen", "outcome")


def with_places(df: DataFrame, t: Tables, address_codes: DataFrame | None = None) -> DataFrame:
    """Resolved island and villages with division, codes, hub flags, oi_st and council.

    Pass ``address_codes`` to code places by another address lookup than the folder's first one.
    """
    df = coding.with_place(df, t.address_codes if address_codes is None else address_codes, t.geo_codes)
    return geography.with_hierarchy(df, t.geo_codes)


def clean_register(t: Tables, parts: Iterable[str] = ALL_PARTS, raw: DataFrame | None = None,
                   address_codes: DataFrame | None = None, places: bool = True, packed: bool = False) -> DataFrame:
    """Every raw line (divider lines included) with the cleaned columns of the named groups.

    Always present: ``tb_id``, ``sex_clean``, ``reg_year_int`` and, unless
    ``places`` is false, places (see ``with_places``).
    Table-wide inputs, such as the oldest age for the ten-year bands, are taken
    over every line. Pass ``raw`` to clean a register other than the folder's.
    With ``packed`` lines travel as one value each, which is faster for callers that
    use most columns; without it Spark leaves out whatever a caller does not use.
    """
    parts = set(parts)
    raw = t.case_register if raw is None else raw
    cats, outs = (cleaning.present_columns(raw, cols) for cols in (presets.CATEGORY_COLUMNS, presets.OUTCOME_COLUMNS))
    steps: list[tuple[list[str], Callable[[DataFrame], DataFrame]]] = [
        (["reg_year", "tb_no", "sex"], lambda df: cleaning.with_sex(cleaning.with_record_ids(df)))]
    if "ages" in parts:
        steps.append((["age"], lambda df: cleaning.with_age_bands(cleaning.with_ages(df))))
    if "dates" in parts:
        steps.append((["date_registered", "date_started"], cleaning.with_clean_dates))
    if places:
        steps.append((list(presets.PLACE_COLUMNS), lambda df: with_places(df, t, address_codes)))
    if "lab" in parts:
        steps.append((["disease_site_bc_2017", "disease_site_cd_2017", *cleaning.lab_columns(raw)["all"]], cleaning.with_composite_confirmation))
    if "resistance" in parts:
        texts = cleaning.string_columns(raw)
        steps.append((texts, lambda df: cleaning.with_resistance_search(cleaning.with_resistance(df), texts)))
    if "disease" in parts:
        steps.append((list(presets.SITE_COLUMNS), lambda df: coding.with_disease_site(df, t.site_codes)))
    if "category" in parts:
        steps.append((cats + outs, lambda df: coding.with_category_consensus(cleaning.with_family_presence(df), t.term_codes)))
    if "regimen" in parts:
        steps.append((["regimen"], lambda df: coding.with_regimen(df, t.term_codes)))
    if "outcome" in parts:
        steps.append((outs, lambda df: coding.with_outcome(df, t.term_codes)))
    steps.append((["reg_year"], lambda df: df.withColumn("reg_year_int", year_int("reg_year"))))
    if packed:
        return cleaning.in_steps(raw, steps)
    return reduce(lambda df, step: step[1](df), steps, raw)


def notified_cases(t: Tables, parts: Iterable[str] = ALL_PARTS, raw: DataFrame | None = None,
                   address_codes: DataFrame | None = None, places: bool = True, packed: bool = False) -> DataFrame:
    """Valid register lines (no divider lines) with the cleaned columns: the table reports count."""
    return clean_register(t, parts, raw, address_codes, places, packed).filter(cleaning.valid_line())
