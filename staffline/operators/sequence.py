"""Previous-row values and positions within each key's ordered rows.

A plain window ``partitionBy(key).orderBy(...)`` sends all rows of a key to one
task.  One person can own a large share of a history, so keys are first
checked with :func:`~staffline.operators.skew.hot_keys`:

* Without hot keys this is exactly that plain window.
* Rows of hot keys take a way of their own.  They are windowed per ``(key,
  split)``, where ``split`` is the leading order column (a date), so a hot key is
  spread over as many tasks as it has distinct dates.  A summary of them (one
  row per hot key and date, so bounded by the calendar, not by the row count)
  gives each date the last row of the date before it and the row counts before
  and after it.  It is joined back on the partitioning the window already
  produced, so only the summary moves.

Either way the result equals ``lag``/``row_number`` over the whole key.  Windows
run from the last row backwards, so a filter on the first positions from the
end lets Spark drop the other rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.skew import MIN_HOT_ROWS, HotKeys, hot_keys


def ordered_neighbors(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    previous_prefix: str = "previous_",
    position: str | None = None,
    position_from_end: str | None = None,
    min_hot_rows: int = MIN_HOT_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` for each column in ``carry`` and optional 1-based positions.

    ``key`` names one column.  ``order`` must order a key's rows totally (ties
    make ``lag`` arbitrary); its first column must not be NULL, as it splits hot
    keys.  ``position`` counts from the first row, ``position_from_end`` from the
    last.  ``hot`` passes hot keys found earlier (for example on a cheaper
    source table); otherwise they are counted on ``df``.
    """
    (name,) = key
    split = order[0]
    backwards = [F.col(c).desc() for c in order]
    found = hot if hot is not None else hot_keys(df, key, min_hot_rows)
    names = {c: f"{previous_prefix}{c}" for c in carry}

    def in_one_window(rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(name).orderBy(*backwards)
        added = {names[c]: F.lead(c).over(latest_first) for c in carry}
        if position:
            added[position] = F.row_number().over(Window.partitionBy(name).orderBy(*order)).cast("bigint")
        if position_from_end:
            added[position_from_end] = F.row_number().over(latest_first).cast("bigint")
        return rows.withColumns(added)

    if found.table is None:
        return in_one_window(df)
    busy = F.coalesce(found.holds(name), F.lit(False))
    rows = found.spread(df if found.alone else df.where(busy), name, split)

    group = Window.partitionBy(name, split)
    latest_first = group.orderBy(*backwards)
    local = rows.withColumns(
        {"_from_end": F.row_number().over(latest_first)}
        | ({"_from_start": F.row_number().over(group.orderBy(*order))} if position else {})
        | {f"_lead_{c}": F.lead(c).over(latest_first) for c in carry}
    )

    dates = rows.groupBy(name, split).agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    by_date = Window.partitionBy(name).orderBy(split)
    rows_in = lambda start, end: F.coalesce(F.sum("_rows").over(by_date.rowsBetween(start, end)), F.lit(0))
    summary = dates.select(
        name,
        split,
        "_rows",
        F.lag("_last").over(by_date).alias("_previous"),
        rows_in(Window.unboundedPreceding, -1).alias("_before"),
        rows_in(1, Window.unboundedFollowing).alias("_after"),
    )
    joined = local.join(summary, [name, split])
    first_of_date = F.col("_from_end") == F.col("_rows")
    added = {
        names[c]: F.when(first_of_date, F.col("_previous")[c]).otherwise(F.col(f"_lead_{c}")) for c in carry
    }
    if position:
        added[position] = (F.col("_before") + F.col("_from_start")).cast("bigint")
    if position_from_end:
        added[position_from_end] = (F.col("_after") + F.col("_from_end")).cast("bigint")
    split_up = joined.withColumns(added).select(*df.columns, *added)
    return split_up if found.alone else in_one_window(df.where(~busy)).unionByName(split_up)
