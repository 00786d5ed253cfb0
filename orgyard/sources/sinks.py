"""Text sinks for results and the matching reader for stored stages.

Results are written as headerless, unquoted, tab-separated text.  Writers use
``errorifexists`` so a job never overwrites an earlier run's output.  Ordered
results keep their order across part files: Spark writes one file per sorted
range, and file names sort in range order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = "null"

# Null in stages that are read again: ids are trimmed, so none is a lone blank.
STAGE_NULL = " "


def tsv_line(df: DataFrame, null_text: str = NULL_TEXT):
    """One unquoted tab-separated text line per row; null prints as ``null_text``."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(null_text))
                               for c in df.columns])


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists",
              null_text: str = NULL_TEXT) -> None:
    """Write ``df`` as tab-separated text lines under a new folder ``path``.

    Lines are built with ``concat_ws`` and written as plain text, so values
    are never quoted or escaped."""
    df.select(tsv_line(df, null_text).alias("value")).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stage written by :func:`write_tsv` with ``null_text=STAGE_NULL``
    back with ``schema``."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("nullValue", STAGE_NULL).option("header", "false")
            .option("mode", "FAILFAST")
            .csv(path))


def write_lines(df: DataFrame, path: str, column: str = "line",
                mode: str = "errorifexists") -> None:
    """Write one text line per row from string column ``column``."""
    df.select(column).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed rows as a Parquet table."""
    df.write.mode(mode).parquet(path)
