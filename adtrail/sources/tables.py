"""Validated readers for the input tables.

``read_table`` reads a Parquet table, checks it against the declared schema
and projects the declared columns in declared order.  Reading stays lazy:
Catalyst still prunes columns and pushes filters into the Parquet scan of
whatever report is built on top.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail.sources.schemas import SCHEMAS, check_schema


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` below ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


#: Parquet footers read at once.
FOOTER_READERS = 32


def file_layouts(spark: SparkSession, table: DataFrame) -> dict[str, str]:
    """The distinct column layouts among the Parquet files of ``table``, each with one file that has it.

    Only footers are read, by many threads of the driver, and none is kept.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def layout(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        return dict(pool.map(layout, table.inputFiles()))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    name: str = "table",
    every_file: bool = False,
) -> DataFrame:
    """Read Parquet at ``path`` and return it with exactly ``schema``'s columns.

    Raises ``SchemaMismatch`` when a column is missing, extra or of another
    type.  Spark takes a table's columns from one of its files; a column that
    another file lacks would silently be NULL there.  ``every_file`` therefore
    checks the columns of each file.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name)
    if every_file:
        layouts = file_layouts(spark, df)
        for file in layouts.values() if len(layouts) > 1 else ():
            check_schema(spark.read.parquet(file).schema, schema, f"{name}, file {file}")
    return df.select(*[f.name for f in schema.fields])


@dataclass(frozen=True)
class Inputs:
    """The input tables of one data folder; those not asked for are None."""

    sessions: DataFrame | None = None
    leads: DataFrame | None = None
    vk_ads: DataFrame | None = None
    ya_ads: DataFrame | None = None

    @property
    def ads(self) -> list[DataFrame]:
        """Spend frames, one per platform, in a fixed order (vk, ya)."""
        return [self.vk_ads, self.ya_ads]


def load_inputs(spark: SparkSession, data_dir: str, *tables: str, every_file: bool = False) -> Inputs:
    """Read and validate the named ``tables`` (default: all), see :func:`read_table`.

    ``ads`` stands for both spend tables.  Each read infers the table's schema
    from a Parquet footer in a small Spark job; the reads are submitted
    together so their jobs overlap instead of queueing one after another.
    """
    names = [name for name in SCHEMAS if not tables or name in tables or (name.endswith("_ads") and "ads" in tables)]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {
            name: pool.submit(read_table, spark, table_path(data_dir, name), SCHEMAS[name], name, every_file)
            for name in names
        }
        frames = {name: future.result() for name, future in futures.items()}
    return Inputs(**frames)
