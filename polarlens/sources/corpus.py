"""Reading the input tables with their declared schemas.

The corpus is five tables: posts (``tweets``), ``accounts``, ``hashtags``,
the ``tweet_hashtags`` bridge and the sentiment ``lexicon``.  A source is a
folder holding one ``<table>.parquet`` dataset per table (any Hadoop file
system URI), or a mapping from table name to an already loaded DataFrame.
Each table is checked against its declared columns and types before use;
a missing or mistyped column fails the job instead of producing rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOLEAN = T.BooleanType()
TIMESTAMP_NTZ = T.TimestampNTZType()

# Declared columns of each input table, in order.
DECLARED: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "tweets": (
        ("id", STRING),
        ("content", STRING),
        ("author_id", LONG),
        ("happened_at", TIMESTAMP_NTZ),
    ),
    "accounts": (("id", LONG), ("name", STRING), ("screen_name", STRING)),
    "hashtags": (("id", LONG), ("value", STRING)),
    "tweet_hashtags": (("tweet_id", STRING), ("hashtag_id", LONG)),
    "lexicon": (
        ("token", STRING),
        ("valence", DOUBLE),
        ("boost", DOUBLE),
        ("negates", BOOLEAN),
    ),
    # Later deliveries of posts; only jobs that merge them read this table.
    "new_posts": (
        ("seq", LONG),
        ("post_id", STRING),
        ("content", STRING),
        ("author_id", LONG),
        ("happened_at", TIMESTAMP_NTZ),
        ("hashtags", T.ArrayType(STRING)),
        ("removed", BOOLEAN),
    ),
}

# Columns some reports use when a table has them; they are checked the same
# way when present and are NULL when absent.
OPTIONAL: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "accounts": (
        ("description", STRING),
        ("followers_count", LONG),
        ("created_at", TIMESTAMP_NTZ),
    ),
}

TABLES = ("tweets", "accounts", "hashtags", "tweet_hashtags", "lexicon")


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or has it with another type."""


def _accepts(declared: T.DataType, actual: T.DataType) -> bool:
    if declared == actual:
        return True
    # A zoned timestamp is accepted for a wall-clock column; it is converted
    # with the session time zone, which the analysis pins to UTC.
    return declared == TIMESTAMP_NTZ and isinstance(actual, T.TimestampType)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, checking types."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for name, dtype in DECLARED[table]:
        if name not in fields:
            raise SchemaMismatch(f"{table} lacks column {name} ({dtype.simpleString()})")
        if not _accepts(dtype, fields[name]):
            raise SchemaMismatch(
                f"{table}.{name} is {fields[name].simpleString()}, "
                f"declared {dtype.simpleString()}"
            )
        columns.append(F.col(name).cast(dtype) if fields[name] != dtype else F.col(name))
    for name, dtype in OPTIONAL.get(table, ()):
        if name in fields:
            if not _accepts(dtype, fields[name]):
                raise SchemaMismatch(
                    f"{table}.{name} is {fields[name].simpleString()}, "
                    f"declared {dtype.simpleString()}"
                )
            columns.append(F.col(name).cast(dtype).alias(name))
        else:
            columns.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*columns)


@dataclass(frozen=True)
class Corpus:
    """The five input tables, each conformed to its declared schema."""

    tweets: DataFrame
    accounts: DataFrame
    hashtags: DataFrame
    tweet_hashtags: DataFrame
    lexicon: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_table(spark: SparkSession, source, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table from a folder or a mapping and conform it."""
    if isinstance(source, Mapping):
        df = source[table]
    else:
        df = spark.read.format(fmt).load(f"{str(source).rstrip('/')}/{table}.{fmt}")
    return conform(df, table)


def load_corpus(spark: SparkSession, source, fmt: str = "parquet") -> Corpus:
    """Read and check all five input tables.  Nothing is filtered or dropped."""
    return Corpus(**{t: read_table(spark, source, t, fmt) for t in TABLES})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one input table from a database over JDBC, in parallel slices.

    A numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` range queries so no single task reads the table.
    The database's JDBC driver must be on the cluster's class path.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), table)


def row_counts(corpus: Corpus) -> DataFrame:
    """One row per input table with the number of rows read, all kept."""
    parts = [
        corpus.table(t).groupBy().count().select(
            F.lit(t).alias("table_name"), F.col("count").cast("bigint").alias("row_count")
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
