"""Cleaning and coding jobs over a folder of register tables.

Each job takes a session and the folder holding the tables, and returns one
DataFrame keyed by the register's source-row key (or by the coded value, for
audits). Per-line work is a single projection over the register scan; coding
joins it with lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook import presets
from casebook.functions.text import norm
from casebook.operators import cleaning, coding, geography, quality
from casebook.plans.register import notified_cases, with_places
from casebook.sources.storage import materialise, work_root, write_csv, write_parquet
from casebook.sources.tables import Tables


def normalise_text(spark: SparkSession, folder: str) -> DataFrame:
    """Join keys for address and treatment unit: trimmed, lower case, white space collapsed."""
    reg = Tables(spark, folder).case_register
    return reg.select("src_row", norm("address").alias("address_norm"), norm("treatment_unit").alias("unit_norm"))


def assign_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Case identifier '<year>_<register number padded to 4 digits>' for every register line."""
    reg = Tables(spark, folder).case_register.select("src_row", "reg_year", "tb_no")
    return cleaning.with_record_ids(reg).select("src_row", "tb_id")


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Registration and start dates read from spreadsheet serials or day/month/year text."""
    reg = Tables(spark, folder).case_register.select("src_row", "date_registered", "date_started")
    return cleaning.with_clean_dates(reg).select("src_row", "date_reg_clean", "date_start_clean")


def recode_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Sex coded 'male', 'female' or 'unclassified' (NULL when blank)."""
    reg = Tables(spark, folder).case_register
    return reg.select("src_row", cleaning.recode_sex("sex").alias("sex_clean"))


def clean_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Age in whole years from year, week and month notations."""
    reg = Tables(spark, folder).case_register.select("src_row", "age")
    return cleaning.with_ages(reg).select("src_row", "age_clean")


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year, WHO and project age bands; the ten-year top band follows the oldest age in the register."""
    reg = Tables(spark, folder).case_register.select("src_row", "age")
    bands = cleaning.with_age_bands(cleaning.with_ages(reg))
    return bands.select("src_row", "age_group_10yr", "age_group_who", "age_group_new")


def evidence_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Lab result cells joined into diagnosis, end-of-treatment and all-visit texts."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_evidence_blobs(reg).select("src_row", "bac_dx_blob", "bac_eot_blob", "bac_all_blob")


def classify_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """'pos', 'neg' or 'unclassified' for each of the three laboratory texts."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_lab_classes(reg).select("src_row", "bac_dx_cat", "bac_eot_cat", "bac_all_cat")


def reconcile_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """One register confirmation status from the hand-entered BC and CD marks."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_register_confirmation(reg).select("src_row", "bc_cd_reg", "bc_reg_bin")


def composite_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmation at diagnosis and over all visits from register marks and lab classes."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_composite_confirmation(reg).select("src_row", "bc_cd_dx_comp", "bc_cd_all_comp")


def classify_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Resistance status coded 'drtb', 'dstb', 'nr' or 'unclassified'."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_resistance(reg).select("src_row", "drtb_clean")


def resistance_search(spark: SparkSession, folder: str) -> DataFrame:
    """Resistance wording anywhere on the line, combined three-valued with the coded status."""
    reg = Tables(spark, folder).case_register
    out = cleaning.with_resistance_search(reg, cleaning.string_columns(reg))
    return out.select("src_row", "search_hit", "drtb_comp_bin")


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Register lines that are not dividers, with the year as an integer."""
    reg = Tables(spark, folder).case_register
    return cleaning.valid_records(reg).select("src_row", F.col("reg_year_int").alias("reg_year"))


def family_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether, and how many, category and outcome marks each line carries."""
    reg = Tables(spark, folder).case_register
    return cleaning.with_family_presence(reg).select(
        "src_row", "has_any_cat_data", "cat_n", "has_any_outcome_data", "outcome_n")


def melt_family(spark: SparkSession, folder: str) -> DataFrame:
    """Disease-site cells as long evidence rows with their source priority."""
    reg = Tables(spark, folder).case_register
    return coding.melt_family(reg, "src_row", presets.SITE_COLUMNS)


def resolve_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Island and villages per line from the best-priority coded place evidence."""
    t = Tables(spark, folder)
    reg = t.case_register.select("src_row", *presets.PLACE_COLUMNS)
    return coding.with_place(reg, t.address_codes, t.geo_codes).select("src_row", "island", "st_village", "nt_village")


def resolve_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Disease type ('ptb' over 'eptb' over 'unclassified') and the 22 type and site flags."""
    t = Tables(spark, folder)
    reg = t.case_register.select("src_row", *cleaning.present_columns(t.case_register, presets.SITE_COLUMNS))
    out = coding.with_disease_site(reg, t.site_codes)
    return out.select("src_row", "has_any_disease_data", "ptb_eptb", *presets.DISEASE_FLAGS)


def lookup_recode(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every present category mark through the category lookup."""
    t = Tables(spark, folder)
    return coding.category_marks(t.case_register, t.term_codes)


def resolve_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One registration category per line when its coded marks agree; a conflict gives NULL."""
    t = Tables(spark, folder)
    reg = t.case_register.select("src_row", *cleaning.present_columns(t.case_register, presets.CATEGORY_COLUMNS))
    out = coding.with_category_consensus(reg, t.term_codes)
    return out.select("src_row", "cat_clean", F.col("cat_conflict").alias("conflict"))


def regimen_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment regimen code and note through the value-keyed regimen lookup."""
    t = Tables(spark, folder)
    out = coding.with_regimen(t.case_register.select("src_row", "regimen"), t.term_codes)
    return out.select("src_row", "regimen_clean", "regimen_note")


def outcome_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical outcome key from the filled outcome cells."""
    reg = Tables(spark, folder).case_register
    return coding.with_outcome_key(reg).select("src_row", "outcome_key")


def outcome_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic outcome and date when exactly one outcome cell holds a date."""
    reg = Tables(spark, folder).case_register
    return coding.with_outcome_auto(reg).select("src_row", "outcome_n", "outcome_auto", "outcome_date_auto")


def outcome_review_queue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Outcome keys that need manual coding, with how many lines carry each; written as a review CSV."""
    queue = materialise(coding.outcome_review_queue(Tables(spark, folder).case_register))
    write_csv(queue, f"{work_root(spark, out)}/review/outcome_review_queue")
    return queue


def manual_override(spark: SparkSession, folder: str) -> DataFrame:
    """Final outcome and date: manual coding over the automatic result."""
    t = Tables(spark, folder)
    return coding.with_outcome(t.case_register, t.term_codes).select("src_row", "outcome_clean", "outcome_date")


def hierarchy_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Division, codes, hub flags, hub-versus-outer status and council for each line's place."""
    t = Tables(spark, folder)
    reg = t.case_register.select("src_row", *presets.PLACE_COLUMNS)
    return with_places(reg, t).select(
        "src_row", "island", "division", "division_code", "island_code", "oi_st", "st_village", "nt_village",
        "island_st_bin", "island_nt_bin", "council")


def load_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The coding lookup with normalised keys and codes checked against each vocabulary."""
    lk = coding.load_lookup(Tables(spark, folder).term_codes)
    return lk.select("code_id", "vocabulary", "original_column", "key", "code_valid")


def value_audit_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct place values per source column with counts and the first raw spelling."""
    reg = Tables(spark, folder).case_register
    return coding.value_audit_by_column(reg, presets.PLACE_COLUMNS).select(
        "original_column", "clean_value", "n", "raw_value")


def value_audit_global(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct laboratory values across all lab columns with counts and the columns they occur in."""
    reg = Tables(spark, folder).case_register
    return coding.value_audit_global(reg, cleaning.lab_columns(reg)["all"])


def audit_prefill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A fresh place audit carrying earlier manual coding; written as a review CSV."""
    t = Tables(spark, folder)
    audit = coding.value_audit_by_column(t.case_register, presets.PLACE_COLUMNS)
    filled = materialise(coding.audit_prefill(audit, t.address_codes))
    write_csv(filled, f"{work_root(spark, out)}/review/address_audit")
    return filled


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missingness, completeness, lengths, blank and distinct counts of every text column."""
    return quality.profile_columns(Tables(spark, folder).case_register)


def empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Register columns that hold no value at all."""
    return quality.empty_columns(Tables(spark, folder).case_register)


def missing_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, all lines and lines lacking a name or a number."""
    return quality.missing_anchors(Tables(spark, folder).case_register)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw (year, register number) pairs seen more than once."""
    return quality.duplicate_keys(Tables(spark, folder).case_register)


def error_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every valid line and validation rule whose raw value is present but whose clean value is not.

    The log is written as CSV for reviewers, and skipped when empty.
    """
    t = Tables(spark, folder)
    cases = notified_cases(t, packed=True)
    rules = [(r["rule_id"], r["raw"], r["clean"], r["msg"])
             for r in t.validation_rules.orderBy("rule_id").collect()]
    log = materialise(quality.error_log(cases, rules))
    write_csv(log, f"{work_root(spark, out)}/review/error_log", skip_empty=True)
    return log


def gazetteer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate islands and villages for every distinct address by literal synonym substring."""
    t = Tables(spark, folder)
    return geography.gazetteer_match(t.case_register, t.gazetteer)


def _reviewed_addresses(t: Tables) -> DataFrame:
    counts = t.case_register.select(norm("address").alias("address")).dropna().groupBy("address").agg(
        F.count(F.lit(1)).alias("n"))
    matches = geography.gazetteer_match(counts, t.gazetteer)
    resolved = geography.resolve_addresses(matches, t.address_codes, t.geo_codes)
    return counts.join(resolved, "address").select("address", "n", "island", "st_village", "nt_village")


def address_review(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Suggested island and villages for every distinct address; written as a review CSV."""
    review = materialise(_reviewed_addresses(Tables(spark, folder)))
    write_csv(review, f"{work_root(spark, out)}/review/address_lookup")
    return review


def unresolved_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that neither manual coding nor the synonym search places on an island, the most frequent first.

    ``unclassified`` marks those a reviewer has seen and could not place.
    """
    left = _reviewed_addresses(Tables(spark, folder)).where(F.coalesce("island", F.lit(presets.UNCLASSIFIED)) == presets.UNCLASSIFIED)
    left = left.select("address", "n", F.col("island").isNotNull().alias("unclassified"))
    # Ranks are worked out over the few distinct counts, not over all addresses at once.
    larger = left.groupBy("n").agg(F.count("*").alias("_same"))
    ranks = larger.select("n", (1 + F.sum("_same").over(Window.orderBy(F.desc("n"))) - F.col("_same")).alias("rank"))
    return left.join(ranks, "n").select("address", "n", "rank", "unclassified")


def synonym_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt place names in old and new addresses, as proposals for new synonyms."""
    t = Tables(spark, folder)
    return geography.synonym_suggestions(t.case_register.select("address").union(t.new_addresses.select("address")), t.gazetteer)


def lab_audit_templates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct smear, Xpert and culture results with earlier coding; one review CSV per test."""
    t = Tables(spark, folder)
    tests = {test: [c for c in t.case_register.columns if c.startswith(prefix)] for test, prefix in presets.LAB_TESTS.items()}
    audit = materialise(coding.lab_audit(t.case_register, tests, t.term_codes))
    for test in tests:
        write_csv(audit.where(F.col("test") == test).drop("test"), f"{work_root(spark, out)}/review/{test}_audit")
    return audit


def clean_register_profile(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Statistics of every cleaned and coded column over the valid lines; written as CSV."""
    cases = notified_cases(Tables(spark, folder), packed=True).withColumnRenamed("cat_conflict", "conflict")
    profile = materialise(quality.profile_by_kind(cases, presets.CODED_COLUMNS))
    write_csv(profile, f"{work_root(spark, out)}/review/clean_register_profile")
    return profile


def clean_register(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the clean register: every valid line with all cleaned and coded columns, by topic.

    The table is written once as Parquet partitioned by year under the work
    root (a committed attempt folder) and returned from there, so every
    report reading it skips the cleaning.
    """
    cases = cleaning.publish_columns(notified_cases(Tables(spark, folder), packed=True))
    path = write_parquet(cases, f"{work_root(spark, out)}/stages/clean_register", partition_by=["reg_year_int"])
    return spark.read.schema(cases.schema).parquet(path).select(*cases.columns)
