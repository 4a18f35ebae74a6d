"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Without this, an expression referenced inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""
    size = F.size(sorted_array)

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size + 1).cast("int"), lit(0), lit(-1)), lit(0), advance
    )
