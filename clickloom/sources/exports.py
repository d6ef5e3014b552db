"""Text exports for human readers and tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, folder: str) -> None:
    """Write RFC 4180 CSV part files, each with a header. Booleans are written as 1 and 0; whitespace is preserved."""
    boolean_casts = {
        name: F.col(name).cast("int") for name, dtype in df.dtypes if dtype == "boolean"
    }
    df.withColumns(boolean_casts).write.csv(
        folder,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
