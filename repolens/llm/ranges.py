"""Range partitioning by a short list of splitters, in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_table(values: list[int]) -> Column:
    """A constant array of longs. It is written as one string, so the plan stays
    short however many values there are."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """The number of the range that holds a long key: how many of the ascending
    splitters are at most the key. A binary search, so thousands of ranges cost
    a dozen comparisons a row. A null key is in range 0."""
    if not splitters:
        return F.lit(0)
    top = len(splitters).bit_length()
    table = long_table(splitters + [splitters[-1]] * ((1 << top) - 1 - len(splitters)))
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(top))])
    found = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: at + F.when(F.element_at(table, at + step) <= key, step).otherwise(0),
    )
    return F.least(found, F.lit(len(splitters)))
