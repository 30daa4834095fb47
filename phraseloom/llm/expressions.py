"""Column expressions shared by the training-data operators."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of a null-free array with an associative ``combine`` (addition by default).

    Each pass doubles the stride, so n elements take O(n log n) steps, compared with O(n^2) for
    repeatedly appending to an array.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        last_level = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return let(values, scan)
