"""Raw invoice lines as the exporter delivers them.

Each stored row carries four ingest columns and the eight CSV cells as
untrimmed, uncast text.  The schema is declared rather than inferred, so a
file with an odd first row cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ranking import with_positions

# The exporter's eight CSV headers, in file order.
CSV_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

INGEST_COLUMNS = ("line_id", "source_file", "file_line", "received_at")

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_line", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in CSV_COLUMNS]
)


# Checked lines as the load job stores them: typed columns, the reject reason
# (null when clean) and the status partition column.
CHECKED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_line", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("line_revenue", T.DecimalType(29, 4)),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table of ingested invoice lines with the declared all-text schema."""
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(path)


def read_sales_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multi_line: bool = False,
) -> DataFrame:
    """Read headed export CSV files as text cells, with the ingest columns filled in.

    source_file and file_line come from the scan itself (file name and the
    row's position in the file), so keep-first rules can follow file order.
    line_id follows arrival: files by modification time (received_at), then
    path, then rows.  Each delivered file is numbered on its own, so a second
    copy in another folder repeats the file_line values of the first.  Quoted fields use a doubled quote as escape.
    ``multi_line`` allows newlines inside quotes but stops file splitting.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    stripped = [c.strip() for c in raw.columns]
    raw = raw.toDF(*stripped)
    for name in CSV_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    meta = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_order"),
        *[F.col(name) for name in CSV_COLUMNS],
    )
    # file_line: 1-based row position inside each file, in scan order.
    numbered = with_positions(meta, ["received_at", "_path", "_block", "_scan_order"], "line_id")
    first = numbered.groupBy("_path").agg(F.min("line_id").alias("_first"))
    return (
        numbered.join(first, "_path")
        .select(
            F.col("line_id"),
            F.col("source_file"),
            (F.col("line_id") - F.col("_first") + 1).cast("int").alias("file_line"),
            F.col("received_at"),
            *[F.col(name) for name in CSV_COLUMNS],
        )
    )
