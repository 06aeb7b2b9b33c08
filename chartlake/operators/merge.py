"""Merge (Type 1 upsert) of an update batch into a table.

Semantics are those of SQL ``MERGE ... WHEN MATCHED UPDATE SET * WHEN NOT MATCHED
INSERT *`` with no delete clause:

* every stored row matched by an update becomes that update, whole row, nulls included;
* updates that match nothing are inserted, all of them;
* stored rows that match nothing stay;
* a null key never matches (equality, not null-safe equality);
* two different updates matching one stored row is an error.

Keyed merges run as one full outer join on the key.  Rows with a null key are split
off first: they can never match, and left in the join they would all hash to one
shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.latest import split_null_keys

UPDATED, INSERTED, KEPT = "updated", "inserted", "kept"


class AmbiguousMerge(RuntimeError):
    """Several different update rows match one stored row."""


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str],
                 with_action: bool = False) -> DataFrame:
    """Merge ``updates`` into ``existing`` on equality of ``keys``.

    ``updates`` must hold at most one row per complete key (reduce it with
    :func:`chartlake.operators.latest.latest_per_key` first); then no stored row can
    be matched twice.  Output has the columns of ``existing`` in its order, plus
    ``action`` (updated / inserted / kept) when ``with_action`` is set.
    """
    return merge_split(existing, *split_null_keys(updates, keys), keys, with_action)


def merge_split(existing: DataFrame, complete: DataFrame, partial: DataFrame, keys: Sequence[str],
                with_action: bool = False) -> DataFrame:
    """:func:`merge_by_key` for updates that come split: those with a complete key, and those
    with a null in it."""
    cols = existing.columns
    ex_full, ex_null = split_null_keys(existing, keys)
    up_full, up_null = complete.select(*cols), partial.select(*cols)
    others = [c for c in cols if c not in keys]

    e = ex_full.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in others], F.lit(True).alias("_e"))
    u = up_full.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in others], F.lit(True).alias("_u"))
    joined = e.join(u, on=list(keys), how="full")
    matched_update = F.col("_u").isNotNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        return F.when(matched_update, F.col(f"_u_{c}")).otherwise(F.col(f"_e_{c}")).alias(c)

    out = [pick(c) for c in cols]
    if with_action:
        action = (F.when(F.col("_e").isNotNull() & matched_update, F.lit(UPDATED))
                  .when(matched_update, F.lit(INSERTED))
                  .otherwise(F.lit(KEPT)))
        merged = joined.select(*out, action.alias("action"))
        return (merged
                .unionByName(ex_null.withColumn("action", F.lit(KEPT)))
                .unionByName(up_null.withColumn("action", F.lit(INSERTED))))
    return joined.select(*out).unionByName(ex_null).unionByName(up_null)


def merge_on_condition(existing: DataFrame, updates: DataFrame, condition: str | Column) -> DataFrame:
    """Merge with a caller-given predicate over the aliases ``existing`` and ``updates``.

    Equi-predicates are planned as hash or sort-merge joins; other predicates need a
    nested-loop join.  Stored rows are identified by their content: identical stored
    rows satisfy the predicate identically, so they are all matched or all kept.
    Raises :class:`AmbiguousMerge` when two different update rows match one stored
    row; the check runs before anything is returned.
    """
    cols = existing.columns
    cond = F.expr(condition) if isinstance(condition, str) else condition
    up = updates.select(*cols).distinct()
    ex_a, up_a = existing.alias("existing"), up.alias("updates")
    pairs = ex_a.join(up_a, cond, "inner")
    clash = (pairs.groupBy(F.struct(*[F.col(f"existing.{c}") for c in cols]).alias("_row"))
             .agg(F.count_distinct(F.struct(*[F.col(f"updates.{c}") for c in cols])).alias("n"))
             .where("n > 1").limit(1).count())
    if clash:
        raise AmbiguousMerge("several different update rows match one stored row")
    kept = ex_a.join(up_a, cond, "left_anti").select(*cols)
    updated = pairs.select(*[F.col(f"updates.{c}").alias(c) for c in cols])
    inserted = up_a.join(ex_a, cond, "left_anti").select(*cols)
    return kept.unionByName(updated).unionByName(inserted)


def merge_steps_by_key(existing: DataFrame, updates: DataFrame, keys: Sequence[str], step: str):
    """Apply ordered steps of updates (for example one delivered file per step) as
    consecutive merges on equality of ``keys``, in one pass.

    Each step is the merge of :func:`merge_on_condition` with the condition "all key
    columns equal" and exact repeats removed from the step.  Because the condition is
    an equality, the steps compose per key: once a key is stored it stays stored, and
    its copies are replaced by the single update of each later step.  A step in which
    two different rows update an already stored key is ambiguous; it and every later
    step are not applied.

    Returns ``(table, stop)``: the table after the applied steps (columns of
    ``existing``) and the ``step`` value of the first ambiguous step, or None.
    """
    cols = existing.columns
    keys = list(keys)
    up = updates.select(*cols, step).distinct()
    up_full, up_null = split_null_keys(up, keys)
    ex_full, ex_null = split_null_keys(existing, keys)

    stored = (ex_full.join(up_full.select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored")))
    per_step = (up_full.groupBy(*keys, step).agg(F.count(F.lit(1)).alias("_m"))
                .join(stored, keys, "left")
                .withColumn("_stored", F.coalesce("_stored", F.lit(0)))
                .withColumn("_first", F.row_number().over(Window.partitionBy(*keys).orderBy(step)) == 1))
    ambiguous = (F.col("_m") >= 2) & ((F.col("_stored") > 0) | ~F.col("_first"))
    stop = per_step.where(ambiguous).agg(F.min(step)).first()[0]

    applied = per_step if stop is None else per_step.where(F.col(step) < F.lit(stop))
    by_key = Window.partitionBy(*keys)
    last = (applied
            .withColumn("_last", F.max(step).over(by_key))
            .withColumn("_m1", F.max(F.when(F.col("_first"), F.col("_m"))).over(by_key))
            .where(F.col(step) == F.col("_last")))
    # Copies each key ends with: the stored count, or the rows its first step inserted.
    copies = F.when(F.col("_stored") > 0, F.col("_stored")).otherwise(F.col("_m1"))
    inserted_only = (F.col("_stored") == 0) & F.col("_first")
    rows = up_full.join(last.select(*keys, step, "_m", "_stored", "_first", copies.alias("_n")), [*keys, step])
    replaced = rows.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.when(inserted_only, 1).otherwise(F.col("_n")).cast("int"))))
    touched = last.select(*keys)
    null_rows = up_null if stop is None else up_null.where(F.col(step) < F.lit(stop))
    table = (ex_full.join(touched, keys, "left_anti").select(*cols)
             .unionByName(ex_null.select(*cols))
             .unionByName(replaced.select(*cols))
             .unionByName(null_rows.select(*cols)))
    return table, stop
