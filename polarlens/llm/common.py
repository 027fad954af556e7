"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def wide_hash(*cols: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes: equal pairs stand for equal values at any corpus size."""
    return F.xxhash64(*cols), F.xxhash64(F.lit("second"), *cols)
