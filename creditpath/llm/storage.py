"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from creditpath.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    The copy outlives lost executors, and several readers do not compute it again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs`` unchanged; from now on, the session hands Python at most ``rows`` rows at once.

    Spark's default of 10,000 suits numbers; that many texts take a lot of memory twice,
    in the executor and in its Python worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return docs
