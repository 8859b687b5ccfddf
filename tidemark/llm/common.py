"""Shared pieces: the word rule, table reading, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.workspace import new_run_folder

#: Words are what stands between these characters; `bytes.split()` splits at the same ones.
SPACES = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and a lost executor
    costs only the tasks it was running.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """(row, doc): each row of `docs` as a struct, under a number that no other row has.

    Ids can be null or repeated; the number tells such rows apart. It is stored with them,
    as it would change if the rows were computed again.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
