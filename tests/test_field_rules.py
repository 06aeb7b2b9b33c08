"""Landing field types, corrected totals, late steps and song versions on small made-up rows."""

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from chartlake.operators.reports import song_attribute_history
from chartlake.schemas import DELIVERY_SCHEMA, SILVER_SCHEMA
from chartlake.sources import tables


def _delivery(**values):
    row = dict.fromkeys(DELIVERY_SCHEMA.fieldNames()) | {"date": dt.date(2021, 1, 1), "region": "R", "chart": "top200"}
    return tuple((row | values).values())


def _arrow_schema():
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(DELIVERY_SCHEMA)


def test_a_late_step_does_not_replace_a_newer_one(spark):
    versions = spark.createDataFrame([("k", "new", 0, 5), ("k", "late", 1, 3), ("seeded", "old", -1, None)],
                                     f"k string, v string, {tables.BATCH_COL} int, {tables.STEP_COL} int")
    assert {r.v for r in tables.resolve_current(versions, ["k"]).collect()} == {"new", "old"}


def test_returning_attributes_are_a_new_version(spark):
    days = [("A", 1), ("A", 2), ("B", 3), ("A", 4)]
    rows = spark.createDataFrame([(album, dt.date(2021, 1, day)) for album, day in days], "album string, date date")
    silver = rows.select(*[F.col(f.name) if f.name in rows.columns else
                           F.lit("t" if f.name == "track_id" else None).cast(f.dataType).alias(f.name)
                           if f.dataType.simpleString() != "array<string>" else F.array(F.lit("x")).alias(f.name)
                           for f in SILVER_SCHEMA.fields])
    found = song_attribute_history(silver).orderBy("version").collect()
    assert [(r.album, r.valid_from.day, r.is_current) for r in found] == [("A", 1, False), ("B", 3, False), ("A", 4, True)]


def test_song_versions_take_one_shuffle_by_date_and_one_by_track(spark):
    silver = spark.createDataFrame([], SILVER_SCHEMA)
    plan = song_attribute_history(silver)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((\w+)#\d+(?:, (\w+)#\d+)?", plan) == [("track_id", ""), ("track_id", "date")]
