"""Writing reports for download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, fmt: str = "parquet", header_names: dict | None = None) -> None:
    """Write a report for download, replacing earlier output at ``path``.

    ``csv`` writes a header row and quotes with '"'; ``header_names`` renames
    columns (for example to the display headers) just before writing.
    """
    out = df
    if header_names:
        out = out.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)
