"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.session import checkpoint_root, new_work_dir
from orgyard.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` with the columns it has."""
    return spark.read.parquet(table_path(folder, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with the
    partitions and the order inside them that it had when it was computed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared
    checkpoint folder: smaller than a checkpoint, without order."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Tells rows apart that repeat a ``doc_id`` with another text."""
    return F.xxhash64("text")


def join_same(left: DataFrame, right: DataFrame, names: list[str], how: str = "left") -> DataFrame:
    """Join on the named columns, a null being equal to a null; they stay once."""
    other = right.withColumnsRenamed({n: f"_other_{n}" for n in names})
    equal = F.lit(True)
    for n in names:
        equal = equal & F.col(n).eqNullSafe(F.col(f"_other_{n}"))
    return left.join(other, equal, how).drop(*[f"_other_{n}" for n in names])
