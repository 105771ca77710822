"""Two things that SQL's array functions lack: local values and running totals."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each number with all before it; 0 must be neutral. The reach doubles in each pass over the array."""

    def reach_further(totals: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda own, place: combine(
                own, F.coalesce(F.get(totals, place - distance), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            reach_further,
        )

    return let(values, scan)
