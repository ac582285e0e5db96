"""Rows compared with whole-table statistics.

A whole-table statistic is evaluated as a scalar subquery (``DataFrame.scalar``)
or a tiny broadcast relation, never pulled into Python and never computed with
an unpartitioned window (which would move every row into one task). Spark
merges scalar subqueries over the same table into one aggregate job, and the
main scan applies the comparison as a filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.stats import exact_mean, scaled_sum


def whole(df: DataFrame, expr: Column) -> Column:
    """The value of an aggregate over all of ``df``, usable inside another plan."""
    return df.agg(expr).scalar()


def rows_above_means(df: DataFrame, columns: dict, condition: Column = None) -> DataFrame:
    """Rows whose value exceeds the whole-table mean for every given column.

    ``columns`` maps a column name to its number of decimal places, which the
    exact mean uses. ``condition`` is an extra row filter applied after the
    statistics are taken over all rows (it never narrows the statistic).
    """
    means = whole(
        df,
        F.struct(
            *[
                exact_mean(scaled_sum(name, decimals), F.count(name), decimals).alias(name)
                for name, decimals in columns.items()
            ]
        ),
    )
    predicate = F.lit(True) if condition is None else condition
    for name in columns:
        predicate = predicate & (F.col(name) > means.getField(name))
    return df.filter(predicate)


def rows_at_maxima(df: DataFrame, columns, condition: Column = None) -> DataFrame:
    """Rows equal to the whole-table maximum of each given column (ties kept)."""
    maxima = whole(df, F.struct(*[F.max(name).alias(name) for name in columns]))
    predicate = F.lit(True) if condition is None else condition
    for name in columns:
        predicate = predicate & (F.col(name) == maxima.getField(name))
    return df.filter(predicate)


def rows_at_extremes(df: DataFrame, column: str, condition: Column = None) -> DataFrame:
    """Rows at the maximum of ``column`` together with the rows at its minimum.

    This is the union of two filtered copies, so a row matching both (when the
    maximum equals the minimum) appears twice. It is computed as a join with a
    two-row relation holding (max, min); that relation's size is fixed, so it
    is broadcast and the table is scanned once (plus one aggregate pass).
    ``condition`` filters rows after the extremes are taken over all rows.
    """
    ends = df.agg(F.array(F.max(column), F.min(column)).alias("_ends")).select(
        F.explode("_ends").alias(column)
    ).filter(F.col(column).isNotNull())
    rows = df if condition is None else df.filter(condition)
    return rows.join(F.broadcast(ends), on=column, how="inner").select(*df.columns)
