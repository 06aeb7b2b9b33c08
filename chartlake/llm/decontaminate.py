"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts are reduced to *templates*: lower-case words without punctuation, where numbers,
capitalised names inside a sentence and units after a number are typed placeholders.
Every window of template words is hashed and joined with the benchmark's.  Windows also match
by their original words, so verbatim copies are found whatever they consist of; those of which
half or more are placeholders match in no other way.  Where a matched item has placeholders,
its original values must map to the document's one to one: the same question with other values
does, a text that only shares its phrases does not.  Each occurrence of an item is judged by
itself, so a document may ask the same question many times with different values.

A document that holds half of an item's windows must hold one of those that fewest items
share.  Only these make a pair of document and item, so phrases that many items have in common
("which of the following is true") do not pair all of them with every document that uses them.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import checkpoint_root

WINDOW = 8
#: Items of fewer words must occur whole, those of fewer than ``WINDOW`` word for word.
PARTIAL = 11
#: Items of fewer words ("Yes", "How old is Tom?") count only where they are the whole text.
PHRASE = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Windows of at most this many rows are sent to every task (about 40 MB).
BROADCAST_ROWS = 1_000_000

_UNITS = ("km|cm|mm|m|miles?|feet|foot|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|lit(?:er|re)s?|s|ms|seconds?|minutes?|"
          "hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|usd|eur")
_NAME, _NUMBER, _UNIT = "\u0001", "\u0002", "\u0003"


def template_words(text):
    """Words of a text; a placeholder is its type's control character before the value."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "[\u0001-\u0003]", " ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", _NAME)
    text = F.regexp_replace(F.lower(text), rf"(?<![\p{{L}}\d.,])(\d[\d.,]*)(?: ?({_UNITS})\b)?", f" {_NUMBER}$1 {_UNIT}$2 ")
    words = F.split(F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", ""), r"[^\p{L}\p{M}\p{N}" + "\u0001-\u0003]+")
    return F.filter(words, lambda w: (w != "") & (w != _UNIT))


def _bound(value, function):
    """``function(value)`` with the value computed once, however often the function uses it."""
    return F.get(F.transform(F.array(value), function), 0)


def _word_hashes(words):
    """For each word, the hash of its value and that of its template word."""
    value = lambda w: F.when(w < "\u0004", F.substring(w, 2, 1 << 30)).otherwise(w)
    kind = lambda w: F.when(w < "\u0004", F.ascii(w).cast("long")).otherwise(F.xxhash64(w))
    return _bound(words, lambda ws: F.struct(F.transform(ws, lambda w: F.xxhash64(value(w))).alias("values"),
                                             F.transform(ws, kind).alias("template")))


def _windows(hashes, length):
    """Position and both hashes of every window over bound word hashes."""
    last = F.size(hashes["values"]) - length
    starts = F.when((last == 0) | ((last > 0) & (length >= PHRASE)), F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    window = lambda i, kind: F.xxhash64(F.slice(hashes[kind], i + 1, length)).alias(kind)
    return F.transform(starts, lambda i: F.struct(i.alias("at"), window(i, "values"), window(i, "template")))


def _hashes(values, template, templated=True):
    """A row for each hash of a window; without placeholders the two are equal."""
    return F.explode(F.when((values != template) & templated, F.array(values, template)).otherwise(F.array(values))).alias("hash")


def _literal_share(words):
    return F.size(F.filter(words, lambda w: w >= "\u0004")) * 2 > F.size(words)


def _occurrences(shift, size):
    """The groups of windows that may be one occurrence of an item of ``size`` words.

    ``shift`` is the distance of a window's places in document and item.  An occurrence has
    one shift, or close ones where words were added or left out: ranges of half the item's
    length, which overlap by half and never hold two whole copies.  The last group is the
    whole document, for items whose parts are far apart.
    """
    width = F.greatest(F.lit(WINDOW), F.floor(size / 2))
    groups = (shift, F.floor(shift / width), F.floor((shift + F.floor(width / 2)) / width), F.lit(0))
    return F.array(*(F.struct(F.lit(kind).alias("kind"), n.cast("long").alias("n")) for kind, n in enumerate(groups)))


def _item_windows(items: DataFrame) -> DataFrame:
    """The benchmark's windows; ``telling`` ones are those of which a document must hold at least one."""
    hashed = F.explode(_bound(_word_hashes(F.col("item_words")), lambda hashes: _windows(hashes, F.col("length")))).alias("w")
    templated = (F.col("length") >= WINDOW) & _literal_share(F.slice("item_words", F.col("w.at") + 1, F.col("length")))
    rows = (items.select("item", "windows", "length", "item_words", hashed)
            .select("item", "windows", F.col("w.at").alias("item_at"), F.col("w.values").alias("values"),
                    _hashes(F.col("w.values"), F.col("w.template"), templated))
            .withColumn("verbatim", F.col("hash") == F.col("values")).drop("values"))
    sharing = rows.groupBy("hash").agg(F.count_distinct("item").alias("sharing"))
    place = (rows.join(sharing, "hash").groupBy("item", "windows", "item_at").agg(F.max("sharing").alias("sharing"))
             .withColumn("nth", F.row_number().over(Window.partitionBy("item").orderBy("sharing", "item_at"))))
    spare = F.col("windows") - F.ceil(F.col("windows") * COVERAGE)
    return rows.join(place.select("item", "item_at", (F.col("nth") <= spare + 1).alias("telling")), ["item", "item_at"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The pairs of a document and a benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored, null texts are empty, and items without words match nothing.  Items
    of fewer than ``PARTIAL`` words must occur whole, of fewer than ``WINDOW`` word for word,
    and of fewer than ``PHRASE`` they must be the document's whole text.  Rows with equal ids
    and texts count once; of several texts of one item the best found counts.

    Output: ``doc_id``, ``row_key`` (a hash of id and text), ``item_id``, ``coverage``
    (share of the item's windows found, up to 1).
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    size = F.size("item_words")
    items = (benchmark.select("item_id", template_words(F.col("text")).alias("item_words")).where(size > 0)
             .select("item_id", "item_words", F.xxhash64("item_id", "item_words").alias("item"), size.alias("size"),
                     F.when(size >= PARTIAL, WINDOW).otherwise(size).alias("length"))
             .withColumn("windows", F.col("size") - F.col("length") + 1).dropDuplicates(["item"]).checkpoint())
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    wanted = _item_windows(items).checkpoint()
    small = wanted.count() <= BROADCAST_ROWS
    sent = lambda part: F.broadcast(part) if small else part

    every = _bound(_word_hashes(template_words(F.col("text"))), lambda hashes: F.concat(*(_windows(hashes, F.lit(n)) for n in lengths or [WINDOW])))
    matches = (texts.select("doc_id", "row_key", F.explode(every).alias("w"))
               .select("doc_id", "row_key", "w.at", _hashes(F.col("w.values"), F.col("w.template")))
               .join(sent(wanted.select("hash").distinct()), "hash", "left_semi").distinct().checkpoint())
    pair = ["row_key", "item"]
    candidates = matches.join(sent(wanted.where("telling").select("hash", "item").distinct()), "hash").select(*pair).distinct()
    hits = (candidates.join(sent(wanted), "item").join(matches, ["row_key", "hash"])
            .select("doc_id", *pair, "windows", "at", "item_at", "verbatim").checkpoint())
    share = lambda place: F.count_distinct(place) / F.max("windows")
    covered = (hits.groupBy("doc_id", *pair)
               .agg(share(F.col("item_at")).alias("coverage"), share(F.when(F.col("verbatim"), F.col("item_at"))).alias("verbatim"))
               .where(F.col("coverage") >= COVERAGE).checkpoint())

    def named(found: DataFrame) -> DataFrame:
        return (found.join(items.select("item", "item_id"), "item").groupBy("doc_id", "row_key", "item_id")
                .agg(F.max("coverage").alias("coverage")))

    # Items with placeholders that are not held word for word: compare the values behind them, for each occurrence by itself.
    slotted = items.where(F.exists("item_words", lambda w: w < "\u0004")).select("item", "item_words", "length")
    open_pairs = (hits.join(slotted, "item").join(covered.where(F.col("verbatim") < COVERAGE).select(*pair), pair)
                  .groupBy(*pair).agg(F.first("item_words").alias("item_words"), F.first("length").alias("length"), F.max("windows").alias("windows"),
                                      F.collect_set(F.struct("at", "item_at")).alias("places")).checkpoint())
    if open_pairs.isEmpty():
        return named(covered)
    occurrence = F.explode(_occurrences(F.col("shift"), F.col("size"))).alias("occurrence")
    whole = (open_pairs.select(*pair, "windows", F.size("item_words").alias("size"), F.explode("places").alias("p"))
             .select(*pair, "windows", "size", "p.item_at", (F.col("p.at") - F.col("p.item_at")).alias("shift"))
             .select(*pair, "windows", "item_at", occurrence).groupBy(*pair, "occurrence").agg(share(F.col("item_at")).alias("coverage"))
             .where(F.col("coverage") >= COVERAGE).select(*pair, "occurrence").checkpoint())
    values = (texts.join(open_pairs, "row_key")
              .select(*pair, "item_words", "length", template_words(F.col("text")).alias("words"), F.explode("places").alias("p"))
              .select(*pair, F.size("item_words").alias("size"), "p.at", "p.item_at", F.posexplode(F.arrays_zip(
                  F.slice("item_words", F.col("p.item_at") + 1, F.col("length")).alias("old"),
                  F.slice("words", F.col("p.at") + 1, F.col("length")).alias("new"))).alias("k", "v"))
              .where("v.old < '\u0004'")
              .select(*pair, "size", (F.col("at") - F.col("item_at")).alias("shift"), (F.col("item_at") + F.col("k")).alias("place"), "v.old", "v.new")
              .distinct())
    # A phrase that an item repeats matches at each of its places; the shift with most values tells the right one.
    best = lambda place: F.max("support").over(Window.partitionBy(*pair, "occurrence", place))
    values = (values.withColumn("support", F.count(F.lit(1)).over(Window.partitionBy(*pair, "shift")))
              .select(*pair, "support", "place", (F.col("place") + F.col("shift")).alias("at"), "old", "new", occurrence)
              .join(whole, [*pair, "occurrence"])
              .withColumn("best", F.greatest(best("place"), best("at"))).where(F.col("support") == F.col("best"))
              .select(*pair, "occurrence", "old", "new").distinct().checkpoint())
    clash = (values.groupBy(*pair, "occurrence", "old").count().where("count > 1").select(*pair, "occurrence")
             .unionByName(values.groupBy(*pair, "occurrence", "new").count().where("count > 1").select(*pair, "occurrence")))
    held = whole.join(clash, [*pair, "occurrence"], "left_anti").select(*pair)
    return named(covered.join(open_pairs.select(*pair).join(held, pair, "left_anti"), pair, "left_anti"))
