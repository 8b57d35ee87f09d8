"""CSV extracts for analysts.

Extracts are UTF-8 CSV with one header line, NULL as an empty field and
timestamps with milliseconds.  A sorted frame is written by range-partitioned
tasks, so the part files, taken in name order, hold the rows in report order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def write_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write ``df`` as CSV files with a header below ``path``, which must not
    exist yet."""
    out = df.orderBy(*order) if order else df
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files back with every column as text; empty fields are NULL.

    Each file is parsed as a stream of CSV records, so a quoted field that
    holds a line break stays one field.
    """
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(text_schema(columns))
        .csv(path)
    )


def read_csv_positions(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files back as text with ``position``, the 1-based record
    order over the part files in part-number order, then name order (header
    lines not counted).

    Each part file is parsed by one task, as it was written by one, and its
    records are numbered consecutively by the scan, so a record's index in
    its file is its id minus the file's first id.  A file's offset is the
    number of records in the files before it, computed over one row per
    file.
    """
    records = read_csv_text(spark, f"{path.rstrip('/')}/*.csv", columns).select(
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"), *columns
    )
    files = records.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Part numbers are zero-padded to five digits only, so they are compared
    # as numbers; the path breaks ties and orders files of other writers.
    digits = F.regexp_extract(F.col("_file"), r"part-(\d+)", 1)
    part = F.when(digits != "", digits.cast("long"))
    earlier = Window.orderBy(part.asc_nulls_last(), F.col("_file")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        F.col("_file").alias("_f"), "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = records.join(offsets, records["_file"] == offsets["_f"], "inner")
    return numbered.select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int").alias("position"), *columns
    )
