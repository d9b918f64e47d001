"""Latest rows and running aggregates per key, without sorting all rows of a key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lead, struct, zeroifnull

from myolake.functions.times import utc_date


def preceding_rows_window(
    keys: Sequence[Column | str], *order_by: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows with the same `keys`, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by`, then by the other columns, nulls lowest.

    This is an aggregation, so each task shuffles one row per key and it also works on streams.
    `aggregates` are computed over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"), *aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped.selectExpr(*columns, *aggregates)


def with_running_aggregates(
    df: DataFrame,
    key: str,
    block: str,
    position: str,
    own: bool = True,
    **aggs: Sequence[str],
) -> DataFrame:
    """Add a running `sum` or `max` per key for each `name=(function, column)` in `aggs`.

    Rows are ordered by `block` and `position`; `own` controls whether the current row is included.
    Each block of a key is sorted separately and combined with the aggregate of earlier blocks.
    """
    agg_exprs = {
        name: F.expr(f"{func}({column})") for name, (func, column) in aggs.items()
    }
    block_aggs = df.groupBy(key, block).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    preceding_aggs = (
        F.expr(f"{func}({name})").over(preceding_rows_window([key], block)).alias(name)
        for name, (func, _) in aggs.items()
    )
    frame = (Window.unboundedPreceding, Window.currentRow if own else -1)
    block_window = Window.partitionBy(key, block).orderBy(position).rowsBetween(*frame)

    def combine_aggregates(name: str) -> Column:
        preceding = col(name)
        within_block = agg_exprs[name].over(block_window)
        if aggs[name][0] == "sum":
            return zeroifnull(preceding) + zeroifnull(within_block)
        return greatest(preceding, within_block)

    joined = df.join(block_aggs.select(key, block, *preceding_aggs), [key, block])
    return joined.withColumns({name: combine_aggregates(name) for name in aggs})


def with_preceding_max(
    df: DataFrame, output_col: str, value_col: str, key: str, time_col: str
) -> DataFrame:
    """Add `output_col`, the maximum of `value_col` over the key's earlier rows.

    Timestamps must be unique per key. Each day of a key is sorted separately and combined with
    the maximum of earlier days.
    """
    dated = df.withColumn("_day", utc_date(time_col))
    daily_max = dated.groupBy(key, "_day").agg(F.max(value_col).alias("_best"))
    preceding_max = daily_max.select(
        key,
        "_day",
        F.max("_best").over(preceding_rows_window([key], "_day")).alias("_carried"),
    )
    intraday_max = F.max(value_col).over(preceding_rows_window([key, "_day"], time_col))
    return (
        dated.join(preceding_max, [key, "_day"])
        .withColumn(output_col, greatest(intraday_max, "_carried"))
        .drop("_day", "_carried")
    )


def with_next_time(
    df: DataFrame, output_col: str, key: str, time_col: str
) -> DataFrame:
    """Add `output_col`, the timestamp of the key's next row, or null if there is none.

    Timestamps must be unique per key. Each day of a key is sorted separately; its last row takes
    the first timestamp of the next day that has rows.
    """
    dated = df.withColumn("_day", utc_date(time_col))
    daily_min = dated.groupBy(key, "_day").agg(F.min(time_col).alias("_first"))
    next_day_min = daily_min.select(
        key,
        "_day",
        lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later"),
    )
    intraday_next = lead(time_col).over(
        Window.partitionBy(key, "_day").orderBy(time_col)
    )
    return (
        dated.join(next_day_min, [key, "_day"])
        .withColumn(output_col, coalesce(intraday_next, "_later"))
        .drop("_day", "_later")
    )
