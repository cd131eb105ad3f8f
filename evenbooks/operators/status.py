"""Status values shared by all reconciliations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHED = "MATCHED"
VARIANCE = "VARIANCE"
GL_ONLY = "GL ONLY"
SL_ONLY = "SL ONLY"
STATEMENT_ONLY = "STATEMENT ONLY"


def matched_if(condition: Column) -> Column:
    return F.when(condition, MATCHED).otherwise(VARIANCE)


def is_exception() -> Column:
    """Return whether a reconciliation row is not matched and needs a controller's review."""
    return F.col("status") != MATCHED
