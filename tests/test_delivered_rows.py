"""Jobs over the delivery log on a few made-up rows."""

import datetime
import os

from chartlake.operators.quality import delivery_duplicates
from chartlake.schemas import DELIVERY_SCHEMA

DAY = datetime.date(2021, 1, 1)


def rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def delivered(hour, track, region, **more):
    return {"src_file": f"f{hour}", "src_time": datetime.datetime(2021, 1, 2, hour), "id": "1", "date": DAY,
            "region": region, "chart": "top200", "track_id": track, **more}


def test_copies_agree_in_columns_that_are_not_shown(spark):
    log = rows(spark, DELIVERY_SCHEMA, [delivered(1, "a", "x", available_markets="US", streams=float("nan"))] * 2 + [
        delivered(1, "b", "x", available_markets="US"), delivered(1, "b", "x", available_markets="CA"), delivered(1, "b", "x")])
    found = delivery_duplicates(log)
    assert [(r.track_id, r.copies) for r in found.collect()] == [("a", 2)]
    dealt = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate" in line]
    assert dealt and not any("available_markets" in line for line in dealt)
