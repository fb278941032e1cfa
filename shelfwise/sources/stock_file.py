"""Parsing and validating lines of the daily stock files.

A stock file is comma-separated text in the order ``inv_date_sk, inv_item_sk,
inv_quantity_on_hand, inv_warehouse_sk``, all integers, with an empty quantity meaning
unknown. Lines arrive as rows (``file_name``, ``line_no``, ``line``, ``landed_at``), so
every check is a column expression that runs inside the scan's code-generated stage:

* one trailing carriage return is dropped;
* blank lines and a repeated column header (case and spaces ignored) are skipped;
* a line must have exactly four fields, each trimmed of spaces and either empty or an
  optional minus sign with digits that fit a long, and the three keys must be non-empty.

The first failing rule names the rejection: ``field_count``, ``null_key``, ``not_integer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

INVENTORY_SCHEMA = StructType([
    StructField("inv_date_sk", LongType()),
    StructField("inv_item_sk", LongType()),
    StructField("inv_quantity_on_hand", LongType()),
    StructField("inv_warehouse_sk", LongType()),
])

HEADER = ",".join(f.name for f in INVENTORY_SCHEMA.fields)

QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"

_INTEGER = r"^-?[0-9]+\z"  # \z: end of text; Java's $ would also match before a final \r


def _field(i: int) -> Column:
    return F.trim(F.col("_fields")[i])


def _is_long(text: Column) -> Column:
    """Empty, or an optional minus sign with digits that fit a long."""
    return (text == "") | (text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull())


def classify(lines: DataFrame) -> DataFrame:
    """Add ``skip`` (blank or header line), ``reason`` (NULL when valid) and the four typed
    columns to stock-file lines."""
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    out = (lines.withColumn("_body", body)
           .withColumn("_fields", F.split(F.col("_body"), ",", -1))
           .withColumn("skip", (F.trim(F.col("_body")) == "")
                       | (F.lower(F.regexp_replace(F.col("_body"), " ", "")) == HEADER)))
    n = F.size("_fields")
    four = n == 4
    null_key = four & ((_field(0) == "") | (_field(1) == "") | (_field(3) == ""))
    ints = F.lit(True)
    for i in range(4):
        ints = ints & F.when(four, _is_long(_field(i))).otherwise(F.lit(True))
    reason = (F.when(~four, F.lit("field_count"))
              .when(null_key, F.lit("null_key"))
              .when(~ints, F.lit("not_integer")))
    typed = [F.when(four & (_field(i) != ""), _field(i).try_cast("bigint")).alias(f.name)
             for i, f in enumerate(INVENTORY_SCHEMA.fields)]
    return out.select("*", F.when(~F.col("skip"), reason).alias("reason"), *typed) \
        .drop("_body", "_fields")


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows of valid lines in the declared schema, repeated lines kept."""
    return (classified.where(~F.col("skip") & F.col("reason").isNull())
            .select(*[F.col(f.name).cast(f.dataType) for f in INVENTORY_SCHEMA.fields]))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the reason."""
    return (classified.where(~F.col("skip") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def files_newest_first(feed: DataFrame) -> DataFrame:
    """One row per file with its landing time and rank: 1 is the newest by landing time,
    ties broken by the greater file name. The window holds one row per file."""
    files = feed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    w = Window.orderBy(F.desc("landed_at"), F.desc("file_name"))
    return files.withColumn("recency", F.row_number().over(w))


def read_stock_csv(spark, path: str, header: bool = False) -> DataFrame:
    """Read stock CSV files with the declared four-column schema, failing on any line that
    does not parse (a trusted extract; use ``classify`` on raw lines to set bad lines
    aside instead). Executors read the files in place; nothing passes through the driver."""
    return (spark.read.schema(INVENTORY_SCHEMA).option("header", header).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .csv(path))


def load_stock_csv(store, path: str, header: bool = False) -> DataFrame:
    """Replace the raw stock table with a CSV extract. The file is parsed while the new
    version is written, so a malformed file fails the write and the previous table stays;
    rows with a missing key are refused the same way."""
    rows = read_stock_csv(store.spark, path, header)
    checked = rows.withColumn(
        "inv_date_sk",
        F.when(F.col("inv_date_sk").isNull() | F.col("inv_item_sk").isNull() | F.col("inv_warehouse_sk").isNull(),
               F.raise_error(F.lit("stock row with a missing key"))).otherwise(F.col("inv_date_sk")))
    return store.write("raw", "inventory", checked.select(*[f.name for f in INVENTORY_SCHEMA.fields]), tag="csv")
