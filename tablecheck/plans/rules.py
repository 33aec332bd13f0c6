"""Rule catalog and pre-run checks.

The rule table is a control table of bounded size (``MAX_RULES``), so it is collected once
to plan the run.  Everything decided here uses table metadata only: no data is scanned
before a rule is known to be runnable.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import convert_text, last_name_part
from tablecheck.sources.control import load_dataset_config, load_rules
from tablecheck.sources.tables import TableSource

NULL_CHECK = "null_check"
NULL_REPAIR = "null_and_update_check"
DUPLICATE = "duplicate_check"
ALLOWED_VALUES = "check_list_values"
REFERENTIAL = "referential_integrity"
RULE_TYPES = (NULL_CHECK, NULL_REPAIR, DUPLICATE, ALLOWED_VALUES, REFERENTIAL)
REFERENCE_TYPES = (ALLOWED_VALUES, REFERENTIAL)

LIST_VALUE_COLUMN = "AttributeValue"
REPAIR_FALLBACK_DEFAULT = "default"

MAX_RULES = 100_000

CATALOG_COLUMNS = [
    "rule_key", "config_key", "rule_type", "table_name", "column_name", "check_column",
    "reference_table", "reference_column", "threshold", "default_value", "active_flag",
    "source_system", "source_schema_name", "source_file_name",
]


def rule_catalog(rules: DataFrame, dataset_config: DataFrame) -> DataFrame:
    """Typed rules, each with its check and reference column and its feed's labels.

    ``check_column``: the part after the last '.' for referential rules, else the column as
    written.  ``reference_column``: as given, else 'AttributeValue' for allowed-value rules,
    the check column for referential rules, NULL otherwise.  Labels come from the config row
    with the same key (NULL when there is none).
    """
    r = load_rules(rules)
    cfg = load_dataset_config(dataset_config).select("config_key", "source_system", "source_schema_name", "source_file_name")
    # config_key is unique in the config table; keep one row per key so the join cannot fan out.
    cfg = cfg.dropDuplicates(["config_key"])
    check_column = F.when(F.col("rule_type") == REFERENTIAL, last_name_part(F.col("column_name"))).otherwise(F.col("column_name"))
    reference_column = F.coalesce(
        F.col("reference_column"),
        F.when(F.col("rule_type") == ALLOWED_VALUES, F.lit(LIST_VALUE_COLUMN)).when(
            F.col("rule_type") == REFERENTIAL, check_column
        ),
    )
    catalog = r.withColumn("check_column", check_column).withColumn("reference_column", reference_column)
    out = catalog.join(cfg, "config_key", "left")
    return out.select(*[F.col(c) for c in CATALOG_COLUMNS]).withColumn(
        "threshold_exact", F.col("threshold")
    ).withColumn("threshold", F.col("threshold").cast("double"))


@dataclass
class Rule:
    """One catalogued rule, with its pre-run verdict."""

    rule_key: int
    config_key: int | None
    rule_type: str | None
    table_name: str | None
    column_name: str | None
    check_column: str | None
    reference_table: str | None
    reference_column: str | None
    threshold: Decimal | None
    default_value: str | None
    source_system: str | None = None
    source_schema_name: str | None = None
    source_file_name: str | None = None
    problem: str | None = None
    column_type: str | None = None
    fill_text: str | None = None
    labels: dict = field(default_factory=dict)

    @property
    def runnable(self) -> bool:
        return self.problem is None


def collect_rules(catalog: DataFrame) -> list[Rule]:
    """The catalogued rules in ascending rule_key, collected (bounded by ``MAX_RULES``)."""
    rows = catalog.orderBy("rule_key").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    out = []
    for row in rows:
        out.append(
            Rule(
                rule_key=row["rule_key"],
                config_key=row["config_key"],
                rule_type=row["rule_type"],
                table_name=row["table_name"],
                column_name=row["column_name"],
                check_column=row["check_column"],
                reference_table=row["reference_table"],
                reference_column=row["reference_column"],
                threshold=row["threshold_exact"],
                default_value=row["default_value"],
                source_system=row["source_system"],
                source_schema_name=row["source_schema_name"],
                source_file_name=row["source_file_name"],
            )
        )
    return out


def _schema(source: TableSource, name: str, cache: dict) -> dict[str, str]:
    if name not in cache:
        cache[name] = {f.name: f.dataType.simpleString() for f in source.read(name).schema.fields}
    return cache[name]


def precheck(spark: SparkSession, source: TableSource, rules: list[Rule]) -> list[Rule]:
    """Set ``problem`` on each rule: the first reason it cannot run, or None.

    Order: unknown_rule_type, bad_threshold, missing_table, missing_column,
    missing_reference_table, missing_reference_column, bad_default.  Only metadata is read.
    """
    schemas: dict[str, dict[str, str]] = {}
    exists: dict[str, bool] = {}

    def table_exists(name: str | None) -> bool:
        if name is None:
            return False
        if name not in exists:
            exists[name] = source.exists(name)
        return exists[name]

    repairs: list[Rule] = []
    for rule in rules:
        rule.problem = None
        if rule.rule_type not in RULE_TYPES:
            rule.problem = "unknown_rule_type"
        elif rule.threshold is None or rule.threshold < 0 or rule.threshold > 1:
            rule.problem = "bad_threshold"
        elif not table_exists(rule.table_name):
            rule.problem = "missing_table"
        elif rule.check_column not in _schema(source, rule.table_name, schemas):
            rule.problem = "missing_column"
        elif rule.rule_type in REFERENCE_TYPES and not table_exists(rule.reference_table):
            rule.problem = "missing_reference_table"
        elif rule.rule_type in REFERENCE_TYPES and rule.reference_column not in _schema(
            source, rule.reference_table, schemas
        ):
            rule.problem = "missing_reference_column"
        if rule.problem is None:
            rule.column_type = _schema(source, rule.table_name, schemas)[rule.check_column]
            if rule.rule_type == NULL_REPAIR:
                rule.fill_text = rule.default_value if rule.default_value is not None else REPAIR_FALLBACK_DEFAULT
                repairs.append(rule)
    if repairs:
        # One tiny job converts every default with Spark's own conversion rules.
        probe = spark.range(1).select(
            *[
                convert_text(F.lit(r.fill_text), r.column_type).isNotNull().alias(f"ok_{i}")
                for i, r in enumerate(repairs)
            ]
        ).first()
        for i, r in enumerate(repairs):
            if not probe[f"ok_{i}"]:
                r.problem = "bad_default"
    return rules


PRECHECK_SCHEMA = T.StructType(
    [
        T.StructField("rule_key", T.IntegerType()),
        T.StructField("problem", T.StringType()),
        T.StructField("runnable", T.BooleanType()),
    ]
)


def precheck_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([(r.rule_key, r.problem, r.problem is None) for r in rules], PRECHECK_SCHEMA)


def plan_rules(spark: SparkSession, source: TableSource, rules_df: DataFrame, config_df: DataFrame) -> list[Rule]:
    """Catalog, collect and precheck the rules, in run order."""
    return precheck(spark, source, collect_rules(rule_catalog(rules_df, config_df)))


def table_resolution(spark: SparkSession, source: TableSource, rules_df: DataFrame) -> DataFrame:
    """Each table name the rules mention: existence, row and column counts, and its roles."""
    r = load_rules(rules_df)
    names = (
        r.select(F.col("table_name").alias("name"), F.lit(True).alias("c"), F.lit(False).alias("f"))
        .unionByName(r.select(F.col("reference_table").alias("name"), F.lit(False).alias("c"), F.lit(True).alias("f")))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("c").alias("as_checked"), F.max("f").alias("as_reference"))
        .orderBy("name")
        .collect()
    )
    counts = []
    existing = [row["name"] for row in names if source.exists(row["name"])]
    if existing:
        # All row counts in one job: one single-row aggregate per table, unioned.
        parts = [source.read(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("name"), "n") for n in existing]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {row["name"]: row["n"] for row in union.collect()}
    else:
        counts = {}
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("table_exists", T.BooleanType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("column_count", T.IntegerType()),
            T.StructField("as_checked", T.BooleanType()),
            T.StructField("as_reference", T.BooleanType()),
        ]
    )
    out = []
    for row in names:
        n = row["name"]
        ok = n in counts
        out.append(
            (
                n,
                ok,
                counts.get(n),
                len(source.read(n).columns) if ok else None,
                bool(row["as_checked"]),
                bool(row["as_reference"]),
            )
        )
    return spark.createDataFrame(out, schema)
