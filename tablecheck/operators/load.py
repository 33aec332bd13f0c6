"""Loading accepted delivered files into their target table.

The loaded table lives in a folder of its own: the given rows first, then the rows of each
batch of files.  A row remembers its file, so a file that is there already is not loaded again,
and each batch is one write, so a stopped one leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.delimited import clean_field, parse_fields, split_fields
from tablecheck.functions.text import convert_text
from tablecheck.session import path_exists
from tablecheck.sources import landed

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def typed(value: Column, type_name: str) -> Column:
    """Text in a column's type, or NULL if it isn't written as that type."""
    converted = convert_text(value, type_name)
    return F.when(value.rlike(DATE_PATTERN), converted) if type_name == "date" else converted


def file_rows(arrivals: DataFrame, lines: DataFrame, target: DataFrame) -> DataFrame:
    """The data rows of delivered files in the columns of ``target``.

    Columns: file_id, row_no, ``values`` (a struct with the columns of ``target``), ``bad`` (names
    of columns whose value doesn't convert) and ``line``.  Fields go to the column of the same name,
    wherever the file has it; a column that the file lacks is NULL, and other fields are dropped.
    """
    first = lines.where(F.col("line_no") == landed.HEADER_LINE).join(arrivals.select("file_id", "delimiter"), "file_id")
    header = parse_fields(F.col("line"), F.col("delimiter"))
    # 1-based, and 0 for a column that the file lacks.
    places = F.array(*[F.coalesce(F.array_position(header, c), F.lit(0).cast("bigint")) for c in target.columns])
    layouts = first.select("file_id", "delimiter", places.alias("places"))
    if landed.few_files(arrivals):
        layouts = F.broadcast(layouts)
    data = lines.where(F.col("line_no") > landed.HEADER_LINE).join(layouts, "file_id")
    data = data.withColumn("fields", split_fields(F.col("line"), F.col("delimiter")))
    texts = []
    for i, c in enumerate(target.columns):
        place = F.get("places", F.lit(i)).cast("int")
        texts.append(F.when(place > 0, clean_field(F.get("fields", place - 1))).alias(f"t{i}"))
    data = data.select("file_id", (F.col("line_no") - landed.HEADER_LINE).cast("int").alias("row_no"), "line", *texts)
    values = [typed(F.col(f"t{i}"), f.dataType.simpleString()).alias(f.name) for i, f in enumerate(target.schema.fields)]
    bad = [F.when(F.col(f"t{i}").isNotNull() & v.isNull(), F.lit(c)) for i, (c, v) in enumerate(zip(target.columns, values))]
    return data.select("file_id", "row_no", F.struct(*values).alias("values"), F.array_compact(F.array(*bad)).alias("bad"), "line")


def load_files(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, target: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the delivered files into the table kept in ``folder``; returns it and the rejected rows.

    ``arrivals`` are the accepted files.  Those loaded by an earlier call are left out; the first
    call also copies the rows of ``target``.  A row with a value that doesn't convert is rejected:
    (file_id, row_no, bad, line).
    """
    rows = f"{folder}/rows"
    if not path_exists(spark, f"{rows}/_SUCCESS"):
        given = target.select(
            F.lit(None).cast(arrivals.schema["file_id"].dataType).alias("file_id"), F.lit(None).cast("int").alias("row_no"),
            F.struct(*[target[c] for c in target.columns]).alias("values"), F.array().cast("array<string>").alias("bad"), F.lit(None).cast("string").alias("line"),
        )
        given.write.mode("overwrite").parquet(rows)
    table = spark.read.parquet(rows)
    new = arrivals.join(table.where("file_id is not null").select("file_id").distinct(), "file_id", "left_anti").checkpoint()
    if not new.isEmpty():
        found = file_rows(new, lines, target)
        rejected = F.size("bad") > 0
        found.select("file_id", "row_no", "values", "bad", F.when(rejected, F.col("line")).alias("line")).write.mode("append").parquet(rows)
        table = spark.read.parquet(rows)
    return table.where(F.size("bad") == 0).select("values.*"), table.where(F.size("bad") > 0).select("file_id", "row_no", "bad", "line")
