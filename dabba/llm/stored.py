"""Intermediate tables, written to the shared work folder and read back.

A written table cuts a job's lineage: a lost executor costs a re-read, not a
re-run of everything before it, and steps that number or compare rows see the
same rows on every attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dabba.session import work_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the work folder in a new folder named after ``label`` and return it read back."""
    path = f"{work_root(df.sparkSession)}/dabba/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
