"""Aggregates whose result does not depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, rint, sort_array, when, xxhash64

MONEY_SCALE_FACTOR = 1000.0
MAX_EXACT_AMOUNT = 1e12


def money_sum(column: Column | str) -> Column:
    """Sum monetary amounts, returning null if all are null.

    Amounts have up to three decimal places. Scaled to integer thousandths, they sum exactly in a
    double, so reruns give bit-identical totals. Rounding residuals and amounts too large to scale
    exactly are summed separately rather than discarded.
    """
    amount = col(column) if isinstance(column, str) else column
    in_exact_range = F.abs(amount) < MAX_EXACT_AMOUNT
    scaled = when(in_exact_range, rint(amount * MONEY_SCALE_FACTOR)).otherwise(0.0)
    return F.sum(scaled) / MONEY_SCALE_FACTOR + F.sum(
        amount - scaled / MONEY_SCALE_FACTOR
    )


def collect_sorted_set(column: Column | str) -> Column:
    """Collect distinct non-null values in code-point order. Use only with bounded cardinality."""
    return sort_array(collect_set(column))


def checksum(*columns: str) -> Column:
    """Sum row hashes into a checksum that is sensitive to duplicate rows and null positions."""
    null_flags = [col(column).isNull() for column in columns]
    return F.sum(xxhash64(*columns, *null_flags).cast("decimal(28, 0)"))
