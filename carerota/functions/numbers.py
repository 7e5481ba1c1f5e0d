"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts and round half up to two decimal places. Return null if the denominator is zero.

    Decimal division keeps enough precision to round ties correctly, which a double would not.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return quotient.cast("decimal(20,2)")
