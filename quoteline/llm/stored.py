"""Small helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.session import fresh_work_path


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows does not compute ``df`` again, also
    after an executor is lost, and Spark knows the table's real size.
    """
    path = fresh_work_path(df.sparkSession, "corpus")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def hinted(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` (a stored table of narrow rows) with a broadcast hint if it is small; otherwise Spark shuffles it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
