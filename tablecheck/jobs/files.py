"""The landed-file job: structure, dictionary and existence checks of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.jobs.common import rules_of, source
from tablecheck.operators import files
from tablecheck.operators.file_rules import grade_files
from tablecheck.operators.load import load_files
from tablecheck.session import run_folder
from tablecheck.sources import landed
from tablecheck.sources.control import dictionary_lookup as typed_dictionary
from tablecheck.sources.delimited import files_below, lines_below


def _check(spark: SparkSession, data_dir: str) -> files.FileCheck:
    src = source(spark, data_dir)
    return files.FileCheck(src.read("file_arrivals"), src.read("file_lines"), src.read("data_dictionary"))


def _missing(spark: SparkSession, data_dir: str) -> DataFrame:
    src = source(spark, data_dir)
    return files.missing_expected_files(src.read("file_arrivals"), files.expected_file_names(src.read("dataset_config")))


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary typed: lower-cased type name and a NOT NULL flag."""
    return typed_dictionary(source(spark, data_dir).read("data_dictionary"))


def landed_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data cell of every landed file, bound to its own file's header."""
    src = source(spark, data_dir)
    return landed.cells(src.read("file_arrivals"), src.read("file_lines"))


def csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file: empty, header only, or structurally valid."""
    return _check(spark, data_dir).structure()


def column_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary columns missing from each valid file's header."""
    return _check(spark, data_dir).column_presence()


def column_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid file and numeric dictionary column: values that are not of the type."""
    return _check(spark, data_dir).column_types()


def not_null_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid file and NOT NULL dictionary column: rows with no value."""
    return _check(spark, data_dir).not_null_contract()


def dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid file: all dictionary findings and a valid flag."""
    return _check(spark, data_dir).dictionary_validation()


def missing_expected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files expected in each delivery folder that never arrived."""
    return _missing(spark, data_dir)


def landed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file job: first failing stage per expected or delivered file; all findings are
    appended to a findings table of the run as a side effect."""
    folder = run_folder(spark, "landed_file_check")
    return _checked(_check(spark, data_dir), _missing(spark, data_dir), folder)


def landed_file_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings of the file job as rows, appended once per run to a findings table."""
    folder = run_folder(spark, "landed_file_findings")
    _checked(_check(spark, data_dir), _missing(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/findings")


def _checked(check: files.FileCheck, missing: DataFrame, folder: str) -> DataFrame:
    """Store the report of all files and then their findings; the status follows from the report."""
    check.store(f"{folder}/report")
    status = files.landed_file_check(check, missing)
    files.landed_file_findings(check, status).write.mode("append").parquet(f"{folder}/findings")
    return status


def check_folder(
    spark: SparkSession, folder: str, delimiters: DataFrame, dictionary: DataFrame, dataset_config: DataFrame
) -> DataFrame:
    """The file job over the real files below ``folder``: (dir_path, file_name, byte_size, status,
    finding_count, valid) for each file found and each expected file absent from its folder.

    ``delimiters`` has the declared delimiter of each dir_path and file_name (else a comma).
    Lines end with newlines, and quotes never span lines.
    """
    found = files_below(spark, folder).join(delimiters, ["dir_path", "file_name"], "left")
    found = found.withColumn("delimiter", F.coalesce("delimiter", F.lit(","))).checkpoint()
    check = files.FileCheck(found, lines_below(spark, folder), dictionary)
    missing = files.missing_expected_files(found, files.expected_file_names(dataset_config))
    status = _checked(check, missing, run_folder(spark, "check_folder"))
    sizes = found.select("file_id", "byte_size")
    return status.join(sizes, "file_id", "left").select("dir_path", "file_name", "byte_size", "status", "finding_count", "valid")


def load_accepted(spark: SparkSession, data_dir: str, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append the rows of every accepted file named '<table>.csv' to the copy of ``table`` kept in
    ``folder``, none twice; returns the loaded table and the rejected rows."""
    src = source(spark, data_dir)
    wanted = src.read("file_arrivals").where(F.col("file_name") == f"{table}.csv")
    check = files.FileCheck(wanted, src.read("file_lines"), src.read("data_dictionary"))
    accepted = wanted.join(check.file_status().where("valid").select("file_id"), "file_id", "left_semi")
    return load_files(spark, accepted, src.read("file_lines"), src.read(table), folder)


def landed_loans_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loans table with the rows of all accepted loans files; rows with a start date that is
    no date are written aside."""
    folder = run_folder(spark, "landed_loans_load")
    loaded, rejected = load_accepted(spark, data_dir, "loans", folder)
    rejected.write.parquet(f"{folder}/rejected")
    return loaded


def landed_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file graded with the rules of its target table, before anything is loaded;
    the graded rows are appended to a result table once per run."""
    src = source(spark, data_dir)
    graded = grade_files(spark, src.read("file_arrivals"), src.read("file_lines"), rules_of(spark, data_dir), src)
    results = f"{run_folder(spark, 'landed_rule_suite')}/results"
    graded.write.mode("append").parquet(results)
    return spark.read.parquet(results)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table name: dictionary columns, files received and files that passed."""
    src = source(spark, data_dir)
    check = _check(spark, data_dir)
    status = check.file_status()
    return files.dictionary_coverage(status, src.read("file_arrivals"), src.read("data_dictionary"))


def daily_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: files delivered, passed and failed."""
    src = source(spark, data_dir)
    return files.daily_file_quality(_check(spark, data_dir).file_status(), src.read("file_arrivals"))


def draft_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A data dictionary drafted from all delivered files; also written in the dictionary's own form."""
    src, folder = source(spark, data_dir), run_folder(spark, "draft_data_dictionary")
    files.draft_dictionary(src.read("file_arrivals"), src.read("file_lines")).write.parquet(f"{folder}/draft")
    draft = spark.read.parquet(f"{folder}/draft")
    draft.select("table_name", "column_name", "data_type", "is_not_null").write.parquet(f"{folder}/data_dictionary")
    return draft


def file_header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table name: each distinct header among delivered files, with its file count and
    arrival span, to plan reading files whose senders changed their layout."""
    src = source(spark, data_dir)
    return files.header_groups(src.read("file_arrivals"), src.read("file_lines"))


def table_dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tables against the dictionary: missing columns, wrong types, NULLs in NOT NULL columns."""
    from tablecheck.operators.schema_check import validate_tables

    src = source(spark, data_dir)
    names = [t for t in ("branches", "loans", "account_holders") if src.exists(t)]
    return validate_tables(spark, {t: src.read(t) for t in names}, src.read("data_dictionary"))


# ------------------------------------------------------------------ reference SQL
# Independent formulations in plain SQL (DuckDB dialect), used by the tests.

DICTIONARY_LOOKUP_SQL = """
SELECT table_name, column_name, lower(data_type) AS data_type,
       coalesce(lower(is_not_null) = 'y', false) AS not_null
FROM data_dictionary
"""

CSV_STRUCTURE_CHECK_SQL = """
SELECT a.file_id, a.dir_path, a.file_name,
       CASE WHEN count(l.line_no) = 0 THEN 'empty_file' WHEN count(l.line_no) = 1 THEN 'no_data_rows' ELSE 'valid' END AS structure
FROM file_arrivals a LEFT JOIN file_lines l ON l.file_id = a.file_id
GROUP BY a.file_id, a.dir_path, a.file_name
"""

MISSING_EXPECTED_FILES_SQL = """
SELECT d.dir_path, c.source_file_name AS file_name, c.config_key
FROM (SELECT DISTINCT dir_path FROM file_arrivals) d, dataset_config c
WHERE c.source_type = 'file' AND c.source_file_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM file_arrivals a WHERE a.dir_path = d.dir_path AND a.file_name = c.source_file_name)
"""
