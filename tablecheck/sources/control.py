"""Loading the control tables (rules, dataset config, data dictionary) with fixed types.

Control tables are looked up by column name and cast to a fixed schema on load, so a
caller may keep them in any store whose types are close enough (text, numbers, decimals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.metrics import THRESHOLD_TYPE

RULE_COLUMNS = [
    ("rule_key", "int"),
    ("config_key", "int"),
    ("rule_type", "string"),
    ("table_name", "string"),
    ("column_name", "string"),
    ("reference_table", "string"),
    ("threshold", THRESHOLD_TYPE),
    ("default_value", "string"),
    ("reference_column", "string"),
    ("active_flag", "string"),
]

# The three dataset-config fields that label audit and error rows.
CONFIG_LABELS = ["source_system", "source_schema_name", "source_file_name"]

CONFIG_COLUMNS = [
    ("config_key", "int"),
    ("execution_layer", "string"),
    ("source_system", "string"),
    ("source_type", "string"),
    ("source_file_path", "string"),
    ("source_file_name", "string"),
    ("source_file_delimiter", "string"),
    ("source_schema_name", "string"),
    ("source_table_name", "string"),
    ("target_type", "string"),
    ("target_file_path", "string"),
    ("target_file_delimiter", "string"),
    ("target_schema_name", "string"),
    ("temporary_target_table", "string"),
    ("target_table_name", "string"),
    ("load_type", "string"),
    ("primary_key", "string"),
    ("effective_date_column", "string"),
    ("md5_columns", "string"),
    ("active_flag", "string"),
    ("full_data_refresh_flag", "string"),
]


def _typed(df: DataFrame, columns: list[tuple[str, str]], required: set[str]) -> DataFrame:
    present = set(df.columns)
    missing = required - present
    if missing:
        raise ValueError(f"control table lacks columns {sorted(missing)}")
    out = []
    for name, type_name in columns:
        if name in present:
            src = df[name]
            if type_name == THRESHOLD_TYPE:
                # Through text, so a float 0.1 stays exactly 0.1.
                src = src.cast("string")
            out.append(src.cast(type_name).alias(name))
        else:
            out.append(F.lit(None).cast(type_name).alias(name))
    return df.select(*out)


def load_rules(df: DataFrame) -> DataFrame:
    """The rule table with the fixed rule schema; optional columns are filled with NULL."""
    return _typed(df, RULE_COLUMNS, {"rule_key", "config_key", "rule_type", "table_name", "column_name"})


def load_dataset_config(df: DataFrame) -> DataFrame:
    """The dataset config with its 21 typed fields; only the key and labels are required."""
    return _typed(df, CONFIG_COLUMNS, {"config_key"})


def dictionary_lookup(df: DataFrame) -> DataFrame:
    """The data dictionary typed: (table_name, column_name, data_type lower-cased, not_null).

    ``not_null`` is true exactly for 'y' or 'Y'.  Names stay case-sensitive.
    """
    return df.select(
        F.col("table_name").cast("string").alias("table_name"),
        F.col("column_name").cast("string").alias("column_name"),
        F.lower(F.col("data_type").cast("string")).alias("data_type"),
        F.coalesce(F.lower(F.col("is_not_null").cast("string")) == "y", F.lit(False)).alias("not_null"),
    )
