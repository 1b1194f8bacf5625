"""The statements behind log messages: which words are fixed and which vary.

Messages are first counted by their words, with ``<*>`` for each word that holds a digit. All further work is on these
patterns, which are few. Other varying words are found in two ways:

* Words that are much rarer than the others of their message, as names out of many are. They vary if enough patterns
  are alike in all but such words.
* Words in whose place enough other words are seen, or one with a digit, while the rest of the message stays
  the same. This is repeated until nothing changes, as every word found may reveal another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergflow.session import checkpoint_root

VARIES = "<*>"
VALUES = 5  # as many different words in a place make it a varying one
RARER = 10  # times rarer than the common words of its message


def _counted(patterns: DataFrame) -> DataFrame:
    """Patterns with their lines added up, and a number for each."""
    totals = patterns.groupBy("level", "words").agg(F.sum("lines").alias("lines"))
    return totals.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _without_rare_words(patterns: DataFrame) -> DataFrame:
    """Replace words that are rare for their message, where enough patterns differ in such words only."""
    cells = patterns.select("id", "level", F.size("words").alias("size"), "lines", F.posexplode("words").alias("place", "word"))
    place = ["level", "size", "place", "word"]
    support = cells.groupBy(*place).agg(F.sum("lines").alias("support"))
    rows = cells.join(support, place).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "word", "support"))).alias("cells"))
    fixed = F.filter("cells", lambda c: c["word"] != VARIES)
    common = F.get(F.sort_array(F.transform(fixed, lambda c: c["support"]), asc=False), F.floor(F.size(fixed) / 4).cast("int"))
    frame = F.transform("cells", lambda c: F.when(c["support"] * RARER < F.col("common"), VARIES).otherwise(c["word"]))
    framed = patterns.join(rows.withColumn("common", common).select("id", frame.alias("frame")), "id")
    known = F.max((F.col("frame") == F.col("words")).cast("int"))
    frames = framed.groupBy("level", "frame").agg(((F.count(F.lit(1)) >= VALUES) | (known == 1)).alias("accepted"))
    return framed.join(frames, ["level", "frame"]).select("level", F.when(F.col("accepted"), F.col("frame")).otherwise(F.col("words")).alias("words"), "lines")


def _varying_places(patterns: DataFrame) -> DataFrame:
    """``(id, places)``: the fixed words of each pattern in whose place others are seen."""

    def rest(place: Column) -> Column:
        return F.transform("words", lambda word, k: F.when(k == place, VARIES).otherwise(word))

    cells = patterns.select("id", "level", "words", F.posexplode("words").alias("place", "word"))
    cells = cells.select("id", "place", "word", F.xxhash64("level", "place", rest(F.col("place"))).alias("rest"))
    seen = cells.groupBy("rest").agg(F.count(F.lit(1)).alias("values"), F.max((F.col("word") == VARIES).cast("int")).alias("varies"))
    varying = seen.where((F.col("values") >= VALUES) | ((F.col("values") > 1) & (F.col("varies") == 1)))
    return cells.where(F.col("word") != VARIES).join(varying, "rest").groupBy("id").agg(F.collect_set("place").alias("places"))


def message_templates(messages: DataFrame) -> DataFrame:
    """``level, template, lines`` for ``messages(level, words)``, one row per logged message with its words as an array.

    Every message belongs to one template, of its level and number of words. Messages without words give an empty template.
    """
    checkpoint_root(messages.sparkSession)
    words = F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))
    masked = F.transform(words, lambda word: F.when(word.rlike(r"\p{Nd}"), VARIES).otherwise(word))
    patterns = _counted(messages.select("level", masked.alias("words"), F.lit(1).alias("lines")))
    patterns = _counted(_without_rare_words(patterns))
    while True:
        varying = _varying_places(patterns).checkpoint()
        if varying.isEmpty():
            break
        found = F.transform("words", lambda word, k: F.when(F.array_contains(F.coalesce("places", F.array().cast("array<int>")), k), VARIES).otherwise(word))
        patterns = _counted(patterns.join(varying, "id", "left").select("level", found.alias("words"), "lines"))
    return patterns.select("level", F.array_join("words", " ").alias("template"), "lines")
