"""Column-level validation and cleaning used by the table readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require(condition: Column, value: Column, message: str) -> Column:
    """Return ``value`` where ``condition`` holds and fail the job with ``message`` elsewhere."""
    return F.when(condition, value).otherwise(F.raise_error(F.lit(message)))
