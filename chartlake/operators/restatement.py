"""How far figures moved after they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.current import apply_deliveries

#: A month is reported at 00:00 UTC on this day of the next one.
REPORT_DAY = 8
_DAY_MICROS = 86_400_000_000


def monthly_restatement(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Rows and streams of each (region, chart, month) as first reported and as they are now.

    The reported state is the stored rows with the deliveries applied that came before the
    month's report; stored rows count as loaded before every report.  A chart position's date
    is part of its key, so every delivery belongs to one month and one filter on its arrival
    gives the reported state of all months at once.  Rows without region, chart or date are
    left out; a month of which nothing had arrived has 0 reported rows and null streams.
    """
    month = F.trunc("date", "month")
    report = F.unix_date(F.date_add(F.add_months(month, 1), REPORT_DAY - 1)).cast("long") * _DAY_MICROS

    def state(deliveries: DataFrame, reported: bool) -> DataFrame:
        rows = apply_deliveries(stored, deliveries, columns=("region", "chart", "date", "streams"))
        return (rows.where(F.col("region").isNotNull() & F.col("chart").isNotNull() & F.col("date").isNotNull())
                .select("region", "chart", month.alias("month"), "streams", F.lit(reported).alias("reported")))

    both = state(log, False).unionByName(state(log.where(F.unix_micros("src_time") < report), True))
    then, now = F.col("reported"), ~F.col("reported")
    return both.groupBy("region", "chart", "month").agg(
        F.count_if(then).alias("reported_entries"), F.count_if(now).alias("present_entries"),
        F.sum(F.when(then, F.col("streams"))).alias("reported_streams"), F.sum(F.when(now, F.col("streams"))).alias("present_streams"))
