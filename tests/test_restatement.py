"""Reported and present figures of a month, on small rows and against one merge for each month."""

import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators.current import apply_deliveries
from chartlake.operators.restatement import monthly_restatement
from chartlake.plans import batch
from chartlake.schemas import BRONZE_SCHEMA, DELIVERY_SCHEMA
from chartlake.sources.lake import delivery_log, stored_bronze

UTC = dt.timezone.utc


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)


def test_late_deliveries_move_only_the_present(spark):
    def row(track, streams, day=5, sent=None, **more):
        return {"id": track, "track_id": track, "date": dt.date(2021, 1, day), "region": "Chile", "chart": "top200", "streams": streams,
                "src_file": "f", "src_time": sent, **more}

    before, at = dt.datetime(2021, 2, 7, 23, 59, 59, tzinfo=UTC), dt.datetime(2021, 2, 8, tzinfo=UTC)
    stored = rows(spark, BRONZE_SCHEMA, row("a", 10.0), row("b", 20.0), row("x", 1.0, region=None))
    log = rows(spark, DELIVERY_SCHEMA, row("a", 11.0, sent=before), row("a", 12.0, sent=at), row("c", 5.0, sent=before),
               row("d", 7.0, sent=at), row("e", None, sent=at, region="Peru"))
    found = {r.region: tuple(r)[2:] for r in monthly_restatement(stored, log).collect()}
    month = dt.date(2021, 1, 1)
    assert found == {"Chile": (month, 3, 4, 36.0, 44.0), "Peru": (month, 0, 1, None, None)}
    assert monthly_restatement(stored.limit(0), log.limit(0)).count() == 0


def test_equals_one_merge_for_each_month(spark, sf001):
    found = batch.monthly_restatement(spark, sf001).persist()
    assert found.where("reported_entries > present_entries").isEmpty() and not found.where("reported_entries < present_entries").isEmpty()
    log, stored = delivery_log(spark, sf001), stored_bronze(spark, sf001)
    for month, report in (("2021-01-01", "2021-02-08 00:00:00"), ("2021-06-01", "2021-07-08 00:00:00")):
        then = apply_deliveries(stored, log.where(F.col("src_time") < F.lit(report).cast("timestamp")))
        counts = (then.where((F.trunc("date", "month") == F.lit(month).cast("date")) & F.col("region").isNotNull() & F.col("chart").isNotNull())
                  .groupBy("region", "chart").count().collect())
        own = found.where((F.col("month") == F.lit(month).cast("date")) & (F.col("reported_entries") > 0)).collect()
        assert {(r.region, r.chart): r["count"] for r in counts} == {(r.region, r.chart): r.reported_entries for r in own}
    found.unpersist()
