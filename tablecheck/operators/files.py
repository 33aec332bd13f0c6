"""Checks of landed delimited files against a data dictionary.

Stages, in the order a file job applies them:

1. existence - an expected file (a feed's file name in a delivery folder) that never arrived;
2. structure - ``empty_file`` (no lines), ``no_data_rows`` (one line: header only), ``valid``;
3. dictionary - ``no_dictionary_entry`` when the file's table has no dictionary rows, else
   per dictionary column: ``missing_column`` (not in the header, exact names),
   ``wrong_type`` (values that do not read as the declared integer/float) and
   ``null_in_required`` (NULL values in a NOT NULL column).

A file's table is its name without the last extension.  The header lines alone tell where each
file keeps its dictionary columns.  One scan of all lines then reads just those fields and
counts lines, wrong types and NULLs together, with one row per file and task leaving each map
task, so a huge file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.delimited import clean_field, parse_fields, split_fields
from tablecheck.functions.text import reads_as, reads_as_float, reads_as_integer, strip_last_extension
from tablecheck.sources.control import dictionary_lookup
from tablecheck.sources import landed

EMPTY = "empty_file"
NO_DATA = "no_data_rows"
VALID = "valid"
MISSING_FILE = "file_missing"
NO_DICTIONARY = "no_dictionary_entry"
INVALID_COLUMNS = "invalid_columns"
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"
NULL_IN_REQUIRED = "null_in_required"

NUMERIC_TYPES = ("integer", "float")


def with_table_name(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("table_name", strip_last_extension(F.col("file_name")))


def structure(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, dir_path, file_name, structure) for every delivered file."""
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = arrivals.join(counts, "file_id", "left")
    return joined.select("file_id", "dir_path", "file_name", structure_of(F.col("n_lines")).alias("structure"))


def structure_of(n_lines: Column) -> Column:
    n = F.coalesce(n_lines, F.lit(0))
    return F.when(n == 0, F.lit(EMPTY)).when(n == 1, F.lit(NO_DATA)).otherwise(F.lit(VALID))


def header_groups(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """(table_name, header_columns, columns, files, first_arrival, last_arrival): one row per
    table name and distinct header among delivered files with at least one line.

    The header is the parsed first line (names in file order, empty names NULL), so files
    that reorder, rename or add columns, or lack a header line, show up as their own groups.
    Only first lines are parsed (the line-number filter reaches the scan) and the grouping
    sees one row per file.
    """
    named = with_table_name(arrivals).select("file_id", "delimiter", "table_name", "arrived_at")
    first = lines.where(F.col("line_no") == landed.HEADER_LINE).join(named, "file_id")
    return (
        first.groupBy("table_name", parse_fields(F.col("line"), F.col("delimiter")).alias("header_columns"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select("table_name", "header_columns", F.size("header_columns").alias("columns"), "files", "first_arrival", "last_arrival")
    )


def dictionary_columns(dictionary: DataFrame) -> DataFrame:
    """Typed, de-duplicated dictionary rows."""
    return dictionary_lookup(dictionary).dropDuplicates(["table_name", "column_name"])


FINDING = "struct<finding:string,column_name:string,data_type:string,error_count:bigint>"


class FileCheck:
    """All findings of one batch of delivered files, from one scan of their lines."""

    def __init__(self, arrivals: DataFrame, lines: DataFrame, dictionary: DataFrame):
        self.arrivals = arrivals
        self.lines = lines
        self.dictionary = dictionary_columns(dictionary)
        self._report: DataFrame | None = None

    def structure(self) -> DataFrame:
        return structure(self.arrivals, self.lines)

    def _layouts(self) -> DataFrame:
        """Per delivered file: its delimiter, its table's dictionary columns, and ``places``, one
        for each field of its header that is a dictionary column (a repeated name has several)."""
        columns = self.dictionary.groupBy("table_name").agg(
            F.collect_list(F.struct("column_name", "data_type", "not_null")).alias("columns")
        )
        files = with_table_name(self.arrivals).select("file_id", "dir_path", "file_name", "table_name", "delimiter")
        first = self.lines.where(F.col("line_no") == landed.HEADER_LINE).select(F.col("file_id").alias("id"), "line")
        joined = files.join(first, F.col("file_id") == F.col("id"), "left").join(columns, "table_name", "left")
        header = F.coalesce(parse_fields(F.col("line"), F.col("delimiter")), F.array().cast("array<string>"))
        named = F.transform("header", lambda name, pos: F.struct(pos.alias("pos"), name.alias("name")))
        places = F.flatten(
            F.transform("columns", lambda c: F.transform(
                F.filter(named, lambda h: h["name"] == c["column_name"]),
                lambda h: F.struct(h["pos"].alias("pos"), c["column_name"].alias("column_name"), c["data_type"].alias("data_type"), c["not_null"].alias("not_null")),
            ))
        )
        return joined.withColumn("header", header).select(
            "file_id", "dir_path", "file_name", "table_name", "delimiter", "columns",
            F.coalesce(places, F.array().cast("array<struct<pos:int,column_name:string,data_type:string,not_null:boolean>>")).alias("places"),
        )

    def report(self) -> DataFrame:
        """(file_id, dir_path, file_name, table_name, structure, has_dictionary, findings): one row
        per delivered file, from which all other views follow.  Only structurally valid files
        have findings.  Scanned again by each action unless the caller stores it.

        The layouts have one row per file.  They are broadcast when they are few, so that a file
        holding a large share of all lines is never gathered into one task.
        """
        if self._report is not None:
            return self._report
        layouts = self._layouts().checkpoint()
        size = layouts.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("places")).alias("most")).first()
        slots = range(size["most"] or 0)
        own = layouts.select("file_id", "delimiter", "places")
        own = F.broadcast(own) if size["n"] <= landed.BROADCAST_MAX_FILES else own
        data = F.when(F.col("line_no") > landed.HEADER_LINE, split_fields(F.col("line"), F.col("delimiter")))
        split = self.lines.join(own, "file_id").select("file_id", "places", data.alias("fields"))
        aggs = [F.count(F.lit(1)).alias("n_lines")]
        for i in slots:
            place = F.get("places", F.lit(i))
            checked = F.col("fields").isNotNull() & place.isNotNull()
            value = clean_field(F.get("fields", place["pos"]))
            wrong = place["data_type"].isin(*NUMERIC_TYPES) & value.isNotNull() & ~reads_as(value, place["data_type"])
            aggs.append(F.count_if(checked & wrong).alias(f"wrong_{i}"))
            aggs.append(F.count_if(checked & place["not_null"] & value.isNull()).alias(f"nulls_{i}"))
        counts = split.groupBy("file_id").agg(*aggs)
        found = layouts.join(counts, "file_id", "left")

        def total(column: Column, kind: str) -> Column:
            """A dictionary column's faults, over all fields with its name."""
            same = [F.when(F.get("places", F.lit(i))["column_name"] == column["column_name"], F.col(f"{kind}_{i}")) for i in slots]
            return F.aggregate(F.array(*same), F.lit(0).cast("bigint"), lambda n, x: n + F.coalesce(x, F.lit(0))) if same else F.lit(0)

        def finding(kind: str, column: Column, count: Column) -> Column:
            return F.struct(F.lit(kind).alias("finding"), column["column_name"].alias("column_name"), column["data_type"].alias("data_type"), count.cast("bigint").alias("error_count"))

        def of(column: Column) -> Column:
            missing = ~F.exists("places", lambda p: p["column_name"] == column["column_name"])
            wrong, nulls = total(column, "wrong"), total(column, "nulls")
            return F.array_compact(F.array(
                F.when(missing, finding(MISSING_COLUMN, column, F.lit(None))),
                F.when(wrong > 0, finding(WRONG_TYPE, column, wrong)),
                F.when(nulls > 0, finding(NULL_IN_REQUIRED, column, nulls)),
            ))

        structured = structure_of(F.col("n_lines"))
        findings = F.when(structured == VALID, F.flatten(F.transform("columns", of)))
        self._report = found.select(
            "file_id", "dir_path", "file_name", "table_name", structured.alias("structure"),
            F.col("columns").isNotNull().alias("has_dictionary"),
            F.coalesce(findings, F.array().cast(f"array<{FINDING}>")).alias("findings"),
        )
        return self._report

    def store(self, path: str) -> None:
        """Write the report to ``path`` and take all further views from there."""
        self.report().write.mode("errorifexists").parquet(path)
        self._report = self.arrivals.sparkSession.read.parquet(path)

    def column_findings(self) -> DataFrame:
        """(file_id, table_name, finding, column_name, data_type, error_count) of all three column checks."""
        return self.report().select("file_id", "table_name", F.inline("findings"))

    def column_presence(self) -> DataFrame:
        """Dictionary columns missing from each valid file's header (exact names)."""
        return self.column_findings().where(F.col("finding") == MISSING_COLUMN).select("file_id", "table_name", "column_name")

    def column_types(self) -> DataFrame:
        """Per valid file and numeric dictionary column: values that do not read as the type."""
        found = self.column_findings().where(F.col("finding") == WRONG_TYPE)
        return found.select("file_id", "table_name", "column_name", "data_type", "error_count")

    def not_null_contract(self) -> DataFrame:
        """Per valid file and NOT NULL dictionary column: data rows where the value is NULL."""
        found = self.column_findings().where(F.col("finding") == NULL_IN_REQUIRED)
        return found.select("file_id", "table_name", "column_name", "error_count")

    def dictionary_validation(self) -> DataFrame:
        """Per valid file: sorted findings ('kind:column'), their count and a valid flag."""
        names = F.array_sort(F.transform("findings", lambda f: F.concat_ws(":", f["finding"], f["column_name"])))
        found = F.when(F.col("has_dictionary"), names).otherwise(F.array(F.lit(NO_DICTIONARY)))
        return self.report().where(F.col("structure") == VALID).select("file_id", "table_name", found.alias("findings")).select(
            "file_id", "table_name", "findings", F.size("findings").cast("int").alias("finding_count"), (F.size("findings") == 0).alias("valid")
        )

    def file_status(self) -> DataFrame:
        """(file_id, dir_path, file_name, status, finding_count, valid) per delivered file."""
        status = (
            F.when(F.col("structure") != VALID, F.col("structure"))
            .when(~F.col("has_dictionary"), F.lit(NO_DICTIONARY))
            .when(F.size("findings") > 0, F.lit(INVALID_COLUMNS))
            .otherwise(F.lit(VALID))
        )
        return self.report().select(
            "file_id", "dir_path", "file_name", status.alias("status"), F.size("findings").cast("int").alias("finding_count"), (status == VALID).alias("valid")
        )


#: A drafted type or NOT NULL may be broken by one value in so many.
DRAFT_ODD_ONE_IN = 20


def draft_dictionary(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """A data dictionary as the structurally valid files suggest it.

    Per table and header name: the type that all but a few values read as, 'Y' if hardly any
    value is missing, and the files, values and NULLs that this rests on.
    """
    valid = structure(arrivals, lines).where(F.col("structure") == VALID).select("file_id")
    named = with_table_name(arrivals.join(valid, "file_id", "left_semi")).checkpoint()
    tables = named.select("file_id", "table_name")
    tables = F.broadcast(tables) if landed.few_files(named) else tables
    cells = landed.cells(named, lines).where(F.col("column_name").isNotNull()).join(tables, "file_id")
    value = F.col("value")
    # One row per file and column first; files of one table are many, so this spreads the work.
    by_file = cells.groupBy("file_id", "table_name", "column_name").agg(
        F.count("value").alias("values"),
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(value.isNotNull() & ~reads_as_integer(value)).alias("no_integers"),
        F.count_if(value.isNotNull() & ~reads_as_float(value)).alias("no_floats"),
    )
    found = by_file.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("values").alias("value_count"), F.sum("nulls").alias("null_count"),
        F.sum("no_integers").alias("no_integers"), F.sum("no_floats").alias("no_floats"),
    )
    values, nulls = F.col("value_count"), F.col("null_count")
    kind = (
        F.when(values == 0, F.lit("string"))
        .when(F.col("no_integers") * DRAFT_ODD_ONE_IN <= values, F.lit("integer"))
        .when(F.col("no_floats") * DRAFT_ODD_ONE_IN <= values, F.lit("float"))
        .otherwise(F.lit("string"))
    )
    required = F.when(nulls * DRAFT_ODD_ONE_IN <= values + nulls, F.lit("Y")).otherwise(F.lit("N"))
    return found.select("table_name", "column_name", kind.alias("data_type"), required.alias("is_not_null"), "file_count", "value_count", "null_count")


def missing_expected_files(arrivals: DataFrame, expected: list[tuple[str, int]]) -> DataFrame:
    """(dir_path, file_name, config_key) for each expected name absent from a delivery folder.

    ``expected`` comes from the bounded feed-config control table; each folder is expanded
    with ``explode`` (a generator, not a join) and anti-joined with what arrived.
    """
    if not expected:
        return arrivals.sparkSession.createDataFrame([], "dir_path string, file_name string, config_key int")
    names = F.array(*[F.struct(F.lit(n).alias("file_name"), F.lit(k).cast("int").alias("config_key")) for n, k in expected])
    dirs = arrivals.select("dir_path").distinct()
    wanted = dirs.select("dir_path", F.inline(names))
    got = arrivals.select("dir_path", "file_name")
    return wanted.join(got, ["dir_path", "file_name"], "left_anti").select("dir_path", "file_name", "config_key")


def expected_file_names(dataset_config: DataFrame, max_feeds: int = 100_000) -> list[tuple[str, int]]:
    """(source_file_name, config_key) of every file feed in the dataset config (a control table)."""
    from tablecheck.sources.control import load_dataset_config

    cfg = load_dataset_config(dataset_config)
    rows = (
        cfg.where((F.col("source_type") == "file") & F.col("source_file_name").isNotNull())
        .select("source_file_name", "config_key")
        .distinct()
        .orderBy("config_key", "source_file_name")
        .limit(max_feeds + 1)
        .collect()
    )
    if len(rows) > max_feeds:
        raise ValueError(f"more than {max_feeds} file feeds")
    return [(r["source_file_name"], r["config_key"]) for r in rows]


def landed_file_check(check: FileCheck, missing: DataFrame) -> DataFrame:
    """(dir_path, file_name, file_id, status, finding_count, valid) for delivered and missing files."""
    delivered = check.file_status().select("dir_path", "file_name", "file_id", "status", "finding_count", "valid")
    absent = missing.select(
        "dir_path", "file_name", F.lit(None).cast(delivered.schema["file_id"].dataType).alias("file_id"), F.lit(MISSING_FILE).alias("status"),
        F.lit(0).cast("int").alias("finding_count"), F.lit(False).alias("valid"),
    )
    return delivered.unionByName(absent)


def landed_file_findings(check: FileCheck, status: DataFrame) -> DataFrame:
    """One row per file-level or column-level finding; valid files give none."""
    s = status.withColumn("table_name", F.when(F.col("file_id").isNotNull(), strip_last_extension(F.col("file_name"))))
    file_level = s.where(F.col("status").isin(MISSING_FILE, EMPTY, NO_DATA, NO_DICTIONARY)).select(
        "dir_path", "file_name", "file_id", "table_name", F.col("status").alias("finding"),
        F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("bigint").alias("error_count"),
    )
    invalid = s.where(F.col("status") == INVALID_COLUMNS).select("dir_path", "file_name", "file_id", "table_name")
    col_level = invalid.join(check.column_findings().drop("table_name"), "file_id").select(
        "dir_path", "file_name", "file_id", "table_name", "finding", "column_name", "error_count"
    )
    return file_level.unionByName(col_level)


def dictionary_coverage(status: DataFrame, arrivals: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per table name in the dictionary or among arrivals: dictionary columns, files, valid files."""
    d = dictionary_columns(dictionary).groupBy("table_name").agg(F.count(F.lit(1)).alias("dictionary_columns"))
    st = status.where(F.col("file_id").isNotNull()).select("file_id", "valid")
    files = with_table_name(arrivals).join(st, "file_id", "left").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_received"), F.count_if(F.col("valid")).alias("files_valid")
    )
    j = d.join(files, "table_name", "full")
    return j.select(
        "table_name",
        F.coalesce("dictionary_columns", F.lit(0)).cast("bigint").alias("dictionary_columns"),
        F.coalesce("files_received", F.lit(0)).cast("bigint").alias("files_received"),
        F.coalesce("files_valid", F.lit(0)).cast("bigint").alias("files_valid"),
    )


def daily_file_quality(status: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per arrival date: files received, valid and failed."""
    st = status.where(F.col("file_id").isNotNull()).select("file_id", "valid")
    j = arrivals.join(st, "file_id", "left").withColumn("arrival_date", F.to_date("arrived_at"))
    agg = j.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("files_received"), F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("files_valid")
    )
    return agg.select(
        "arrival_date",
        F.col("files_received").cast("bigint"),
        F.col("files_valid").cast("bigint"),
        (F.col("files_received") - F.col("files_valid")).cast("bigint").alias("files_failed"),
    )
