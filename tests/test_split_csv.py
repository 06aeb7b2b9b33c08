"""Large CSV files read by many tasks give the records of the same files read whole."""

import os
import random

import pytest

from chartlake.schemas import BRONZE_COLUMNS, CHART_KEY
from chartlake.sources import split_csv, tables


def write(path, records, end="\n", blank=False):
    lines = [",".join(BRONZE_COLUMNS), *records]
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write((end * 2 if blank else end).join(lines) + end)


def invented(rng, n):
    """Made-up records; some hold line breaks, quotes, and too few or too many fields."""
    for i in range(n):
        title = rng.choice(['plain', '"a, b"', '"two\nlines"', '"three\n\n""lines""\r\nhere"', '""', '"é\n' + 'x\n' * 60 + '"', ''])
        row = [str(i), title, str(rng.randint(1, 9)), f"2021-0{rng.randint(1, 3)}-01", '"A, B"', "u", rng.choice(["Global", ""]), "top200"]
        yield ",".join(row + rng.choice([[], ["MOVE_UP", "1.5", f"t{i % 7}"], ["x"] * 20, ["x"] * 21, ["x"] * 25]))


def test_history_load_keeps_the_last_record_of_each_position(spark, scratch, monkeypatch):
    monkeypatch.setattr(split_csv, "SMALL_SPLIT_BYTES", 1000)
    path, table = os.path.join(scratch, "history.csv"), os.path.join(scratch, "bronze")
    write(path, invented(random.Random(1), 2000))
    split_csv.load_history(spark, path, table)
    rows = split_csv.read_typed(spark, path).collect()
    last = {tuple(r[c] for c in CHART_KEY): r.record_no for r in sorted(rows, key=lambda r: r.record_no)}
    expected = {n for k, n in last.items() if None not in k} | {r.record_no for r in rows if None in [r[c] for c in CHART_KEY]}
    loaded = tables.read_current(spark, table, split_csv.HISTORY_SCHEMA, CHART_KEY)
    assert sorted(r.record_no for r in loaded.collect()) == sorted(expected)
    with pytest.raises(tables.NotATable):
        split_csv.load_history(spark, path, table)


def test_refuses_quotes_that_do_not_add_up(spark, scratch):
    path = os.path.join(scratch, "open.csv")
    write(path, ['1,"open,3'])
    with pytest.raises(split_csv.UnbalancedQuotes):
        split_csv.read_typed(spark, path)
