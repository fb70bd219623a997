"""Table readers and writers.

``read_table`` reads one stored table under its declared schema.  Parquet
readers prune columns and push filters down on their own, so callers select
only what they use and Catalyst narrows the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskweave.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the stored data."""


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Raises ``MissingColumnError`` when a declared column is absent, instead of
    silently producing nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks declared column(s): {', '.join(missing)}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, what or path)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named table of a data folder under its declared schema."""
    return read_table(spark, table_path(root, name), SCHEMAS[name], name)


#: Fields that mean a missing value, quoted or not; all other text is kept as it is.
MISSING_TEXT = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                "NULL", "NaN", "n/a", "nan", "null"]


def union_batches(dfs: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _typed(name: str, kind: T.DataType) -> Column:
    """A text column under its declared type.  Text that doesn't fit the type
    fails the job, however the session treats casts; whole numbers may end in
    ``.0``, as files of columns with gaps often have them."""
    text = F.when(F.col(f"`{name}`").isin(MISSING_TEXT), None).otherwise(F.col(f"`{name}`"))
    if isinstance(kind, T.StringType):
        return text.alias(name)
    plain = F.regexp_replace(text, r"\.0+$", "") if isinstance(kind, T.IntegralType) else text
    value = plain.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"column {name} takes {kind.simpleString()}, not: "), text)).cast(kind)
    return F.when(value.isNull() & text.isNotNull(), wrong).otherwise(value).alias(name)


def csv_scan(spark: SparkSession, paths: dict[int, str], schema: T.StructType, header: bool = True,
             quoted_breaks: bool = True, line_end: str = "\n") -> DataFrame:
    """Read CSV files under ``schema`` and stack them by their batch number.

    ``paths`` maps each batch number to a file, or to a folder whose files
    follow each other by name.  With a header, columns are found by name and
    others are left out; without, fields take the declared columns in turn.
    Adds ``row_seq``, the record's position in the stack from 1, and
    ``batch``.

    Spark can't split a file whose quoted fields may hold line breaks, so such
    a delivery should come in many files.  ``quoted_breaks=False`` lets it
    split files that have none.
    """
    names, parts = [f.name for f in schema.fields], []
    options = {"header": header, "multiLine": quoted_breaks, "escape": '"', "lineSep": line_end, "mode": "FAILFAST", "enforceSchema": False}
    for batch, path in sorted(paths.items()):
        present = spark.read.options(**options).csv(path).columns if header else names
        if missing := [name for name in names if name not in present]:
            raise MissingColumnError(f"{path} lacks declared column(s): {', '.join(missing)}")
        text = spark.read.options(**options).schema(T.StructType([T.StructField(name, T.StringType()) for name in present])).csv(path)
        parts.append(text.select(F.lit(batch).cast("int").alias("batch"), F.col("_metadata.file_path").alias("_path"),
                                 F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at"),
                                 *[_typed(f.name, f.dataType) for f in schema.fields]))
    stacked = union_batches(parts)
    # Each task reads a stretch of a file from its start on, so positions only need the number of records in earlier stretches.
    stretch = ["batch", "_path", "_block"]
    sizes = stacked.groupBy(*stretch).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(*stretch).rowsBetween(Window.unboundedPreceding, -1)  # one row per stretch
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    position = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return stacked.join(F.broadcast(sizes), stretch).select(position.alias("row_seq"), "batch", *names)


def csv_scan_headerless(spark: SparkSession, path: str, schema: T.StructType, line_end: str = "\n") -> DataFrame:
    """Read a CSV file without a header under the declared columns, with ``row_seq`` from 1."""
    return csv_scan(spark, {1: path}, schema, header=False, line_end=line_end).drop("batch")


def csv_sink(df: DataFrame, path: str, cols: list[str], single_file: bool = False,
             mode: str = "overwrite") -> None:
    """Write ``cols`` as CSV without header or index.

    ``single_file`` coalesces to one output file, which is only sensible for
    small results such as a submission.
    """
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).option("header", False).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_stamps(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of every file under ``path``, without reading any."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))
