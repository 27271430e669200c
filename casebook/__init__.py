"""casebook: case-register analytics on Apache Spark.

Recovers register tables from workbook cells, cleans and codes free-text
records with reviewable lookups and an error log, models annual populations
across a geographic hierarchy, and reports notification rates, cohort
comparisons and time trends. Every job is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"
