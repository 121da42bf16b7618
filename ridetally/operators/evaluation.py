"""Prevent the optimiser from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a projection inlines the projected expression at every reference in the filter.
    A generator prevents this, because filters on its output columns are not pushed below it.
    """
    packed = rows.withColumn(
        "_once", F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return packed.select("*", F.inline(F.array("_once"))).drop("_once")
