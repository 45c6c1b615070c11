"""Helpers for summary reports with a fixed set of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_summary_rows(df: DataFrame, *summaries: Column) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if ``df`` is empty."""
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
