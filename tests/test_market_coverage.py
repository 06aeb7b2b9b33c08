"""Tracks for each market, on made-up rows."""

from chartlake.operators import reports


def test_tracks_count_once_in_each_market_of_any_of_their_texts(spark):
    rows = spark.createDataFrame([("a", "['DE', 'FR']"), ("a", "['FR', 'US']"), ("a", "['DE', 'FR']"), ("b", "['US', 'US']"),
                                  ("c", "[]"), ("d", None), (None, "['DE']")], "track_id string, available_markets string")
    found = reports.market_coverage(rows)
    assert {tuple(r) for r in found.collect()} == {("DE", 1), ("FR", 1), ("US", 2)}
    # Markets are listed only after a track's rows have met, so no row for each of them is shuffled there.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate [track_id")
