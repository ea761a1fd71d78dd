"""Sales CSV files: the standard six-column layout with a header.

Writing keeps padding and tabs (Spark trims them by default when writing), doubles
quotes inside quoted fields and writes dates as ``yyyy-MM-dd``. Reading takes every field
as text, so typing and rejection happen in :mod:`tillroll.operators.ingest` with exact
rules, and checks the header against the standard one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.config import checkpoint_root

# Header of a sales file, in field order.
SALES_HEADER = ["Transaction_ID", "Customer_Name", "Product_Name", "Quantity", "Price", "Date"]
SALES_HEADER_LINE = ",".join(SALES_HEADER)

# Fact column each header field is loaded into, in the same order.
FACT_FIELDS = ["transaction_id", "customer_name", "product_name", "quantity", "price", "sale_date"]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_sales_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write sales rows as CSV files under ``path`` with the standard header.

    ``df`` has the fact columns of :data:`FACT_FIELDS`. Prices keep their two decimals.
    Every task writes its own part file with a header, so the write is fully parallel.
    By default the folder must not exist yet; pass ``mode="overwrite"`` to let Spark
    replace it. Failures propagate; nothing is swallowed.
    """
    out = df.select(
        *[F.col(fact).cast("string").alias(head) for fact, head in zip(FACT_FIELDS, SALES_HEADER)]
    )
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read sales CSV files as text fields named like the fact columns.

    The header must match the standard one by name and order (``enforceSchema=false``
    makes Spark check it). Quoted fields may span lines. Adds ``source_file`` from each
    row's file name.
    """
    schema = StructType([StructField(f, StringType()) for f in SALES_HEADER])
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[F.col(head).alias(fact) for head, fact in zip(SALES_HEADER, FACT_FIELDS)],
        F.col("_metadata.file_name").alias("source_file"),
    )


# A field that starts with a quote ends at the first comma after its closing quote; inner quotes are doubled.
_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
# One field behind its comma.
_FIELD = f",({_QUOTED}|[^,]*+)"
# Text whose quoted fields are all closed. A quote inside a field that doesn't start with one is plain text.
_CLOSED = rf'\A(?:(?:{_QUOTED}|(?!")[^,]*+)(?:,|\z))*+\z'


def _with_open(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add whether a quoted field is open before each row: _open0 if none is before the group's first row, else _open1.

    _after0 and _after1 say whether one is open after the row, if none or one was before it.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("_after0") & ~F.col("_after1")  # a row that opens what was closed and closes what was open
    settles = F.col("_after0") == F.col("_after1")
    rows = rows.withColumn("_turns", F.coalesce(F.sum(turns.cast("int")).over(before), F.lit(0)) % 2 == 1)
    # After a row that settles it, only the turns since then count.
    settled = F.last(F.when(settles, F.col("_after0") != F.col("_turns")), ignorenulls=True).over(before)
    rows = rows.withColumn("_settled", settled)
    return rows.select(
        "*",
        (F.coalesce("_settled", F.lit(False)) != F.col("_turns")).alias("_open0"),
        (F.coalesce("_settled", F.lit(True)) != F.col("_turns")).alias("_open1"),
    ).drop("_turns", "_settled")


def _placed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with the number of their record (``line_no``) and whether they start it, and the files that end inside a field.

    What is open is worked out within each piece for both states it can begin in, then over the pieces.
    """
    piece = ["source_file", "_piece"]
    in_piece = Window.partitionBy(*piece).orderBy("_pos")
    lines = _with_open(lines, piece, "_pos")
    earlier = Window.partitionBy("source_file").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)

    def after(state: str) -> Column:
        return F.max_by(F.when(F.col(state), F.col("_after1")).otherwise(F.col("_after0")), "_pos")

    pieces = lines.groupBy(*piece).agg(
        after("_open0").alias("_after0"), after("_open1").alias("_after1"),
        F.count_if(~F.col("_open0")).alias("_starts0"), F.count_if(~F.col("_open1")).alias("_starts1"),
    )
    pieces = _with_open(pieces, ["source_file"], "_piece").select(
        *piece,
        F.col("_open0").alias("_open"),
        F.when(F.col("_open0"), F.col("_after1")).otherwise(F.col("_after0")).alias("_ends_open"),
        F.when(F.col("_open0"), F.col("_starts1")).otherwise(F.col("_starts0")).alias("_starts"),
    )
    unclosed = pieces.groupBy("source_file").agg(F.max_by("_ends_open", "_piece").alias("_ends_open")).where("_ends_open")
    counted = pieces.select(*piece, "_open", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_records"))
    starts = ~F.when(F.col("_open"), F.col("_open1")).otherwise(F.col("_open0"))
    started = F.sum(starts.cast("bigint")).over(in_piece.rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.join(counted, piece).withColumns(
        {"line_no": (F.col("_records") + started).cast("int"), "_starts": starts}
    )
    return placed, unclosed.select("source_file")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``, whatever its number of fields.

    Columns: source_file (the file's name), landed_at (its modification time), line_no (the
    record's place in the file, the header being 1), text and fields. Large files are read in
    pieces by many tasks. A line break belongs to a field when a quoted field is open there.

    A quote that never closes would take in the rest of its file. The line that opens it is a record
    by itself then, with its whole text as the only field, and reading goes on with the next line.
    """
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
        (~F.col("value").rlike(_CLOSED)).alias("_after0"),
        (~F.concat(F.lit('"'), "value").rlike(_CLOSED)).alias("_after1"),
        F.lit(False).alias("_alone"),
    )
    place = ["source_file", "_piece", "_pos"]
    placed, unclosed = _placed(lines)
    while not unclosed.isEmpty():
        last = placed.where("_starts").join(unclosed, "source_file", "left_semi").groupBy("source_file")
        opening = last.agg(F.max(F.struct("_piece", "_pos")).alias("at")).select("source_file", "at.*", F.lit(True).alias("_opens")).checkpoint()
        lines = lines.join(opening, place, "left").withColumns({
            "_after0": F.col("_after0") & F.col("_opens").isNull(),
            "_after1": F.col("_after1") & F.col("_opens").isNull(),
            "_alone": F.col("_alone") | F.col("_opens").isNotNull(),
        }).drop("_opens")
        placed, unclosed = _placed(lines)

    key = ["source_file", "landed_at", "line_no"]
    whole = F.col("_starts") & ~F.col("_after0")
    parts = F.array_sort(F.collect_list(F.struct("_piece", "_pos", "value")))
    joined = placed.where(~whole).groupBy(*key).agg(F.array_join(parts["value"], "\n").alias("value"), F.lit(False).alias("_alone"))
    records = placed.where(whole).select(*key, "value", "_alone").unionByName(joined)
    text = F.regexp_replace("value", r"\r\z", "")
    records = records.select(*key, text.alias("text"), "_alone")

    def plain(field):
        quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_FIELD), F.lit(1))
    fields = F.when(F.col("_alone"), F.array("text")).otherwise(F.transform(fields, plain))
    return records.select(*key, "text", fields.alias("fields"))


def delivered_feed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of :func:`read_records` as feed lines and delivered files.

    Fields are named by position. A field that a line lacks is NULL; those past the sixth only count.
    """
    lines = records.where("line_no > 1").select(
        "source_file", "line_no", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(FACT_FIELDS)],
        F.size("fields").alias("field_count"),
    )
    files = records.where("line_no = 1").select(
        F.col("source_file").alias("file_name"), "landed_at", F.col("text").alias("header_line"),
        F.lit(None).cast("string").alias("producer"),
    )
    return lines, files
