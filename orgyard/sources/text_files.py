"""Read raw landed text files into ``(path, line_no, line)`` rows.

Files are read with Spark's line reader, split only at ``\\n`` (so a trailing
carriage return stays on its line for the ingest rules to strip), and large
files are split into blocks read by separate tasks.  Exact 1-based line
numbers are rebuilt without bringing a file into one task:

* each row carries its file, the start offset of its block and a
  per-task increasing id (``monotonically_increasing_id``); rows of one block
  are read by one task in file order, so ids within a block are consecutive;
* per block: row count and first id (one small row per block);
* per file: blocks ordered by offset give each block's starting line
  (a window over the per-block rows of one file);
* ``line_no = block_start_line + (id - first_id_of_block) + 1``.

The per-block table has one row per file block, so its size follows the
number of blocks, not the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgyard.session import checkpoint_root


def read_text_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """All lines of the text files under ``path`` as ``(path, line_no, line)``."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
           .text(path)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_id")))
    # Both uses below must see the same ids, however files are split meanwhile.
    checkpoint_root(spark)
    raw = raw.checkpoint()
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = raw.join(blocks.select("_file", "_block", "_first", "_before"), ["_file", "_block"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return out.select(_local_path(F.col("_file")).alias("path"),
                      line_no.cast("bigint").alias("line_no"), "line")


def _local_path(uri):
    """File URIs as plain paths (``file:/a/b`` -> ``/a/b``); other schemes kept."""
    return F.regexp_replace(uri, "^file:(//)?", "")
