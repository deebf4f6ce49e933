"""Winnowed fingerprints of texts, and how far they tell an edit from another text.

The hashes of all runs of `gram` words are cut into windows of `window` hashes. Each
window gives its least hash, the rightmost if several are equal. So two texts that share
`gram + window - 1` words in a row share a fingerprint, at known positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 2, 4
#: Documents are ordered in buckets of about so many rows, up to so many buckets.
BUCKET_ROWS, BUCKETS = 1000, 10_000
#: Low bits of a mark that hold the position, counted down so that the rightmost is least.
_POSITION_BITS = 31
_LAST = (1 << _POSITION_BITS) - 1


def marks(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of marks in order of position. A mark has
    the hash in its upper bits and the position in its lower ones. A text of fewer words
    is one run; an empty one has no marks."""

    def full(found: Column, width: int) -> Column:
        return F.slice(found, F.lit(1), F.greatest(F.size(found) - width + 1, F.lit(1)))

    def grams(words: Column) -> Column:
        def mark(word: Column, i: Column) -> Column:
            run = F.xxhash64(word, *(F.get(words, i + j) for j in range(1, gram)))
            return run.bitwiseAND(~_LAST).bitwiseOR(F.lit(_LAST) - i)

        return full(F.transform(words, mark), gram)

    def chosen(marked: Column) -> Column:
        def least(mark: Column, i: Column) -> Column:
            return F.least(mark, *(F.get(marked, i + j) for j in range(1, window)))

        return F.array_distinct(full(F.transform(marked, least), window))

    words = F.transform(F.split(text, r"\s+"), lambda word: F.xxhash64(word))
    # Arrays of one give the words and the grams a name, so that each is made once.
    found = F.transform(F.transform(F.array(words), grams), chosen)[0]
    return F.when(F.length(text) > 0, found).otherwise(F.array().cast("array<bigint>"))


def positions(marked: Column) -> Column:
    """The places, counted in words from 0, of the marks of a fingerprint."""
    return F.transform(marked, lambda m: (F.lit(_LAST) - m.bitwiseAND(_LAST)).cast("int"))


def hashes(marked: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(marked, lambda m: F.shiftright(m, _POSITION_BITS)))


def digest(marked: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), marked)), 16, "0") for seed in (1, 2))))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next(docs: DataFrame) -> DataFrame:
    """Key, doc_id, text and bucket of each row of `docs`, so that ordering each bucket
    puts every document before its successor by doc_id. The first row of each bucket is
    there again, as a guest, at the end of the bucket before; the first of all follows
    the last. Null ids come first; equal ids are ordered by text; a null text is empty."""
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"))
    n = min(rows.count() // BUCKET_ROWS + 1, BUCKETS)
    cuts = [i / n for i in range(1, n)]
    bounds = sorted(set((rows.agg(F.percentile_approx("key", cuts, 10 * BUCKETS)).first()[0] if cuts else None) or []))
    # Bounds in two steps, so that placing a row looks at few of them.
    wide = max(1, int(len(bounds) ** 0.5))
    parts = [bounds[i:i + wide] for i in range(0, len(bounds), wide)] or [[]]

    def bucket(key: Column) -> Column:
        if not bounds:
            return F.lit(0)
        part = F.size(F.filter(F.lit([p[0] for p in parts[1:]]).cast("array<bigint>"), lambda b: b <= key))
        nested = F.array(*(F.lit(p).cast("array<bigint>") for p in parts))
        return part * wide + F.size(F.filter(nested[part], lambda b: b <= key))

    rows = rows.withColumn("bucket", bucket(F.col("key")))
    first = [(r["key"], r["bucket"]) for r in rows.groupBy("bucket").agg(F.min("key").alias("key")).collect()]
    first.sort()
    guests = [(key, first[i - 1][1], i == 0) for i, (key, _) in enumerate(first)]
    guests = docs.sparkSession.createDataFrame(guests, "key bigint, guest_of int, wrapped boolean")
    own = F.struct("bucket", F.lit(False).alias("wrapped"), F.lit(False).alias("guest"))
    more = F.struct(F.col("guest_of").alias("bucket"), "wrapped", F.lit(True).alias("guest"))
    places = F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, more))
    return (rows.join(F.broadcast(guests), "key", "left")  # a row for each bucket at most
            .select("doc_id", "key", "text", F.explode(places).alias("place"))
            .select("doc_id", "key", "text", "place.*"))


def fingerprint_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint every text and an edited one, in which as many characters from the
    start of the next document (by doc_id; after the last comes the first) replace the
    last half of its characters.

    Returns one row per row of `docs` (doc_id, text): doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness of the text's
    fingerprint to the edited text's and to the next document's) and `marks`. Null texts
    are empty; other columns are ignored."""
    order = Window.partitionBy("bucket").orderBy("wrapped", "key", "guest", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = with_next(docs).withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
    rows = rows.select("doc_id", "bucket", "wrapped", "key", "guest", "text", F.length("text").cast("long").alias("n_chars"),
                       F.when(~F.col("guest"), F.concat(F.substr("text", F.lit(1), F.length("text") - half),
                                                        F.substr("next", F.lit(1), half))).alias("edited"))
    rows = rows.withColumns({"marks": marks(F.col("text"), gram, window), "edited_marks": marks(F.col("edited"), gram, window)})
    rows = rows.withColumn("next_marks", F.lead("marks").over(order)).where(~F.col("guest"))
    own = hashes(F.col("marks"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digest(F.col("marks")).alias("fingerprint"),
                       digest(F.col("edited_marks")).alias("edited_fingerprint"),
                       likeness(own, hashes(F.col("edited_marks"))).alias("near_edited"),
                       likeness(own, hashes(F.col("next_marks"))).alias("near_next"), "marks")
