"""tablecheck: rule-driven data-quality checks for tables and landed delimited files on Spark.

Checks are lazy DataFrame transformations built from Spark's own functions: null checks,
duplicate checks, allowed-value checks, referential integrity, typed null repair, threshold
verdicts, a rule suite with result, audit and error tables, and validation of delimited files
against a data dictionary.  See README.md for the module map.
"""

__version__ = "0.1.0"
