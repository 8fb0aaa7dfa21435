"""Database tables through Spark's JDBC source: full extracts, replace and append.

Connections belong to Spark's JDBC data source; callers pass the URL and the
connection properties (user, password, driver) from their own secret store.
The keys of the attribution tables are text, so a parallel extract splits the
table with ``predicates`` (one query per range of the key) instead of a numeric
partition column. ``real`` columns arrive as 32-bit floats and are widened
through their text form, so a stored 0.846 reads as 0.846 and not as
0.8460000157.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpath import schemas


def key_range_predicates(column: str, bounds: list[str]) -> list[str]:
    """WHERE clauses that cover every value of a text key exactly once.

    ``bounds`` are sorted split points; values below the first, between each
    pair and from the last upwards form one range each, and null keys one more.
    """
    quoted = [b.replace("'", "''") for b in bounds]
    if not quoted:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    ranges = [f"{column} < '{quoted[0]}'"]
    ranges += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(quoted, quoted[1:])]
    ranges += [f"{column} >= '{quoted[-1]}'", f"{column} IS NULL"]
    return ranges


def _widen_floats(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, T.FloatType):
            c = c.cast("string").cast(field.dataType)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a whole input table with its declared schema, every row once.

    With ``predicates`` the table is read by one task per clause; the clauses
    must not overlap (see :func:`key_range_predicates`).
    """
    reader = spark.read
    if predicates:
        df = reader.jdbc(url, table, predicates=predicates, properties=properties)
    else:
        df = reader.jdbc(url, table, properties=properties)
    return _widen_floats(df, schemas.INPUTS[table][0])


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str], keep_definition: bool = True) -> None:
    """Replace all rows of a table. ``keep_definition`` truncates instead of dropping,
    so the table keeps its declared keys and column types."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true" if keep_definition else "false")
        .jdbc(url, table, properties=properties)
    )


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a table; the table's own keys reject repeated rows."""
    df.write.mode("append").jdbc(url, table, properties=properties)
