"""Lasting shifts in the weekly sales of a market."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.plans.report_jobs import star_lines

BASELINE_WEEKS = 26
#: In standard deviations of the baseline: drift that is put down to noise, and the sum that makes a shift.
SLACK, THRESHOLD = 0.5, 5.0


def level_shifts(series: Sequence[float], baseline: int = BASELINE_WEEKS, slack: float = SLACK,
                 threshold: float = THRESHOLD) -> Iterator[tuple[int, str, float]]:
    """Position, direction and earlier level of each lasting shift in ``series``.

    Two cumulative sums collect how far the values after a baseline lie above or
    below its mean. A shift is where one of them passes the threshold, and starts
    the next baseline. After a constant baseline any other value is a shift.
    """
    values = np.asarray(series, dtype=float)
    start = 0
    while start + baseline < len(values):
        before = values[start:start + baseline]
        constant = before.min() == before.max()
        level, spread = (before[0], 0.0) if constant else (before.mean(), before.std())
        up = down = 0.0
        for place in range(start + baseline, len(values)):
            off = values[place] - level
            if constant:
                up, down = (np.inf if off > 0 else 0.0), (np.inf if off < 0 else 0.0)
            else:
                up, down = max(0.0, up + off / spread - slack), max(0.0, down - off / spread - slack)
            if max(up, down) > threshold:
                yield place, "up" if up > down else "down", float(level)
                start = place
                break
        else:
            return


def _shifts_of_market(weeks: pd.DataFrame) -> pd.DataFrame:
    first, last = pd.Timestamp(weeks["first_day"].iloc[0]), pd.Timestamp(weeks["last_day"].iloc[0])
    mondays = pd.date_range(first, last - pd.Timedelta(days=6), freq="W-MON")
    sales = pd.Series(weeks["sales"].to_numpy(), index=pd.to_datetime(weeks["week"])).reindex(mondays, fill_value=0.0)
    found = [(weeks["mercado"].iloc[0], mondays[place].date(), direction, level) for place, direction, level in level_shifts(sales)]
    return pd.DataFrame(found, columns=["mercado", "week", "direction", "level_before"])


def weekly_level_shifts(lines: DataFrame) -> DataFrame:
    """The weeks in which the sales level of a market shifted, over all whole
    weeks (Monday to Sunday) that ``lines`` span; weeks without sales count as 0.

    Lines are summed by market and week first, so a market has no more rows to
    walk through than the calendar has weeks.
    """
    dated = lines.where(F.col("mercado").isNotNull() & F.col("order_date").isNotNull())
    weeks = dated.groupBy("mercado", F.trunc("order_date", "week").alias("week")).agg(
        F.coalesce(F.sum("monto_ventas"), F.lit(0.0)).alias("sales"),
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    all_weeks = Window.partitionBy(F.lit(0))
    spanned = weeks.withColumns({"first_day": F.min("first_day").over(all_weeks), "last_day": F.max("last_day").over(all_weeks)})
    return spanned.groupBy("mercado").applyInPandas(
        _shifts_of_market, "mercado string, week date, direction string, level_before double")


def sales_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting shifts in the weekly sales of each market."""
    return weekly_level_shifts(star_lines(spark, source_dir))
