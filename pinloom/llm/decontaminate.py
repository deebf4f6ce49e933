"""Benchmark questions in training documents, also with other numbers and names.

Numbers, names and units become typed placeholders. Windows of such words are joined by
hash between benchmark and documents; then the values in the placeholders are compared:
a question with new values still puts the same value wherever the old one stood.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinloom.llm.work import cut, small

#: Words in a window; how many of them must not be placeholders; and how many such windows
#: (or all, if the item has fewer) show that a document holds an item.
WINDOW, LEAST_PLAIN, LEAST_WINDOWS = 8, 4, 6

NUMBER, UNIT, NAME = 1, 2, 3
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "lb", "oz", "l", "ml", "s", "ms", "min", "h", "hours", "minutes",
         "seconds", "days", "weeks", "months", "years", "miles", "feet", "inches", "meters", "metres", "dollars",
         "euros", "cents", "pounds", "percent", "degrees")


def words(text: Column) -> Column:
    """The words of a text, without blanks and punctuation."""
    return F.split(text, r"[\s\p{Punct}]+")


def canonical(word: Column) -> Column:
    """1, 2 or 3 for a number, a unit or a capitalised word, else a hash of the word."""
    return (F.when((word >= "0") & (word < ":"), NUMBER).when(word.isin(*UNITS), UNIT)
            .when(F.lower(word) != word, NAME).otherwise(F.xxhash64(word)))


def _placeholder(word: Column) -> Column:
    return canonical(word).isin(NUMBER, UNIT, NAME)


def _windows(text: Column, size: int, form: Callable[[Column], Column] = canonical) -> Column:
    """The hash of each window of words, by default canonical ones, in order."""
    def hashed(found: Column) -> Column:
        out = F.transform(found, lambda word, i: F.xxhash64(word, *(F.get(found, i + j) for j in range(1, size))))
        return F.slice(out, F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(0)))

    return F.transform(F.array(F.transform(words(text), form)), hashed)[0]


def _find_literal(rows: DataFrame, items: DataFrame, window: int) -> DataFrame | None:
    """doc_id, text_key and item_id where a row (doc_id, text, text_key) has all words of an
    item (item_id, text, item_words) in order; None without items. Fewer than LEAST_PLAIN
    words stand in many texts by chance, so such an item must be the whole document."""
    n_words = F.size("item_words")
    items = items.withColumn("size", F.when(n_words < LEAST_PLAIN, 0).otherwise(F.least(n_words, F.lit(window))))
    found = None
    for row in items.select("size").distinct().collect():  # a row for each length up to a window
        if row["size"]:
            hashes = _windows(F.col("text"), row["size"], lambda word: word)
        else:
            hashes = F.array(F.xxhash64(F.array_remove(words(F.col("text")), "")))
        first = items.where(F.col("size") == row["size"]).select("item_id", "item_words", hashes[0].alias("hash"))
        hits = rows.select("doc_id", "text_key", F.posexplode(hashes).alias("at", "hash")).join(small(first), "hash")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return None
    # The hash covers a window; the words of longer items are compared.
    found = cut(found.distinct())
    long = found.where(n_words > window)
    texts = rows.join(small(long.select("text_key").distinct()), "text_key", "left_semi")
    texts = texts.select("text_key", words(F.col("text")).alias("doc_words")).distinct()
    long = long.join(texts, "text_key").where(F.slice("doc_words", F.col("at") + 1, n_words) == F.col("item_words"))
    return found.where(n_words <= window).unionByName(long.drop("doc_words")).select("doc_id", "text_key", "item_id").distinct()


def _find_in_any_case(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """doc_id, text_key, item_id, `windows` and `of` where a row (doc_id, text, text_key) has the
    words of an item (item_id, text), whatever their case. In capitals or small letters
    names can't be told from other words, so canonical windows don't find such copies."""
    lowered = _windows(F.col("text"), window, F.lower)
    parts = items.select("item_id", F.size(lowered).alias("of"), F.posexplode(lowered).alias("item_at", "hash"))
    hits = rows.select("doc_id", "text_key", F.explode(lowered).alias("hash")).join(small(cut(parts)), "hash")
    held = hits.groupBy("doc_id", "text_key", "item_id", "of").agg(F.countDistinct("item_at").alias("windows"))
    return held.where(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), F.col("of")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document of `docs` (doc_id, text) and item of `benchmark`
    (item_id, text) that it holds: doc_id, text_key (a digest of the document's text),
    item_id, `windows` (of the item, found in the document), `coverage` (their share) and
    `exact` (every value is the item's own).

    Only windows with enough plain words count. An item without any, because it is short or
    mostly placeholders, is found by its own words only and counts as one window; with fewer
    than LEAST_PLAIN words it must be the whole document. Other items are also found where only
    the case of letters differs, which isn't exact. Null and empty texts hold nothing.
    Equal rows give equal results once; other columns are ignored."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    items = items.withColumn("text", F.regexp_replace("text", r"^[\s\p{Punct}]+|[\s\p{Punct}]+$", "")).where("text != ''")
    parts = F.transform(_windows(F.col("text"), window), lambda hash, i: F.struct(
        i.alias("item_at"), hash.alias("hash"), F.slice("item_words", i + 1, window).alias("item_part")))
    plain = F.filter("parts", lambda part: F.size(F.filter(part["item_part"], lambda word: ~_placeholder(word))) >= LEAST_PLAIN)
    items = cut(items.withColumn("item_words", words(F.col("text"))).withColumn("parts", parts)
                .withColumn("all", F.size("parts")).withColumn("parts", plain).withColumn("of", F.size("parts")))
    texts_of = items.where("of > 0").select("item_id", "text")
    literal = items.where("of = 0").select("item_id", "text", "item_words")
    # Few windows out of many say little about an item, so all of its words are compared.
    sparse = (F.col("of") < LEAST_WINDOWS) & (F.col("of") * 2 < F.col("all"))
    items = items.select("item_id", "of", "item_words", sparse.alias("sparse"), F.inline("parts"))
    items = cut(items.select("item_id", "of", "item_at", "hash", F.when(F.col("sparse"), F.col("item_at")).otherwise(0).alias("back"),
                             F.when(F.col("sparse"), F.col("item_words")).otherwise(F.col("item_part")).alias("item_part")))

    rows = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    found = rows.select("doc_id", "text_key", F.posexplode(_windows(F.col("text"), window)).alias("at", "hash"))
    found = cut(found.join(small(items.select("hash", "item_id", "of", "item_at")), "hash").distinct())

    # The words themselves are read again, and only for documents with a window in common.
    keys = small(found.select("text_key").distinct())
    texts = rows.join(keys, "text_key", "left_semi").select("text_key", words(F.col("text")).alias("doc_words")).distinct()
    pairs = found.join(texts, "text_key").join(
        small(items.select("item_id", "item_at", "hash", "back", "item_part")), ["item_id", "item_at", "hash"])
    start = F.greatest(F.col("at") - F.col("back"), F.lit(0)) + 1
    pairs = pairs.withColumn("doc_part", F.slice("doc_words", start, F.size("item_part"))).drop("doc_words")
    pairs = pairs.where(F.transform("item_part", canonical) == F.transform("doc_part", canonical))
    same = F.col("item_part") == F.col("doc_part")
    slots = F.filter(F.arrays_zip(F.col("item_part").alias("old"), F.col("doc_part").alias("new")),
                     lambda slot: _placeholder(slot["old"]))
    # Windows that lie equally far apart in both texts belong to one copy of the item. Those
    # with other values count if the copy puts one new value wherever an old one stood.
    copies = pairs.groupBy("doc_id", "text_key", "item_id", "of", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(same, F.col("item_at"))).alias("same"), F.collect_set(F.when(~same, F.col("item_at"))).alias("other"),
        F.array_distinct(F.flatten(F.collect_set(F.when(~same, slots)))).alias("slots"))
    steady = F.size(F.array_distinct(F.col("slots.old"))) == F.size("slots")
    copies = copies.withColumn("places", F.when(steady, F.concat("same", "other")).otherwise(F.col("same")))
    held = copies.where(F.size("places") > 0).groupBy("doc_id", "text_key", "item_id", "of").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"),
        F.min(F.size("other") == 0).alias("exact"))
    held = held.where(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), F.col("of"))).select(
        "doc_id", "text_key", "item_id", "windows", (F.col("windows") / F.col("of")).alias("coverage"), "exact")
    # What both ways find is told by the first, which knows more of it.
    cased = _find_in_any_case(rows, texts_of, window).select(
        "doc_id", "text_key", "item_id", "windows", (F.col("windows") / F.col("of")).alias("coverage"), F.lit(None).cast("boolean").alias("exact"))
    rank = F.struct(F.col("exact").isNotNull().alias("known"), "windows", "coverage", "exact")
    held = held.unionByName(cased).groupBy("doc_id", "text_key", "item_id").agg(F.max(rank).alias("best")).select(
        "doc_id", "text_key", "item_id", F.col("best.windows").alias("windows"), F.col("best.coverage").alias("coverage"),
        F.coalesce("best.exact", F.lit(False)).alias("exact"))
    more = _find_literal(rows, literal, window)
    return held if more is None else held.unionByName(
        more.select("*", F.lit(1).alias("windows"), F.lit(1.0).alias("coverage"), F.lit(True).alias("exact")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text holds no item of the benchmark."""
    keys = find_leaks(docs, benchmark).select(F.col("text_key").alias("leaked_key")).distinct()
    return docs.join(keys, F.md5(docs["text"]) == keys["leaked_key"], "left_anti")
