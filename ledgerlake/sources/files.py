"""File sinks: CSV exports and development samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings


# Spark's CSV writer trims values unless told otherwise.
UNTOUCHED = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a small report as one CSV file with a header; return its rows as read back.

    Meant for bounded report tables (months x types); the single output file
    is what a user downloads.  NULL is written as an empty field, empty text in
    quotes; white space around values stays.
    """
    df.coalesce(1).write.mode("overwrite").options(**UNTOUCHED).csv(path)
    # With the default null value, a quoted empty field would be read as NULL too.
    return df.sparkSession.read.schema(df.schema).option("header", True).option("nullValue", "\0").csv(path)


def sample_extract(raw: DataFrame, path: str, max_step: int = 24) -> DataFrame:
    """Cut the rows of the first `max_step` hours into a CSV sample, values kept as text.

    Every row is kept, repeated rows included; the sample is read back as text.
    """
    cols = list(settings.SOURCE_COLUMNS)
    sample = raw.where(F.col("step").try_cast("int") <= F.lit(max_step)).select(*cols)
    sample.write.mode("overwrite").options(**UNTOUCHED).csv(path)
    schema = ", ".join(f"{c} string" for c in cols)
    back = raw.sparkSession.read.schema(schema).option("header", True).csv(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
