"""Near copies by weighted MinHash on runs of five words.

BagMinHash: a run of words that a text has w times owns the points of a Poisson process
below weight w. Weights are cut into blocks that double in width, and a block's points are
made in order of time, only while they can still lower a signature. Each place of the
signature keeps its earliest point, so two signatures agree in a share of places that on
average is the overlap of the texts, counted with repetition. Bands of the signature
propose pairs, whose true overlap is then measured.

A band may hold very many texts. Each is first compared with one of them only, which links
most copies. Where a band still holds several components, a join on the rarest runs of the
texts finds every link between them that is left, without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom.llm import grams
from pinloom.llm.work import cut, small

RUN, SIMILARITY = 5, 0.8
#: Of two texts with a similarity of 0.8, 1 in 35,000 pairs shares no band.
BANDS, ROWS = 20, 4
#: Runs are counted in so many slots to tell rare ones; every task holds the counts.
SLOTS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a null doc_id, which comes after all others.
_LAST = (1 << 63) - 1


def runs_of(texts: pa.Array, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each run of words; a shorter text is one run."""
    words = grams.words_of(texts)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < run))
    whole = words.left() >= run
    owner, hashes = words.text_of()[whole], grams.runs(words, run)[whole]
    if len(short):
        own = [grams.mix(words.hash[words.first[i]:words.first[i + 1]] + np.arange(size[i], dtype=np.uint64)).sum() for i in short]
        owner, hashes = np.append(owner, short), np.append(hashes, np.array(own, np.uint64))
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
    return owner, hashes


def signatures(owner: np.ndarray, hashes: np.ndarray, count: int, places: int) -> np.ndarray:
    """A row of `places` times for each of `count` texts, from the hashes that they have."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    owner, hashes, weight = owner[at], hashes[at], np.diff(np.append(at, len(new)))
    out = np.full((count, places), np.inf)
    latest = np.full(count, np.inf)
    low, high = 0, 1
    while len(owner):
        doc, seed, most = owner, grams.mix(hashes ^ grams.mix(np.array([high], np.uint64))), weight
        time = np.zeros(len(doc))
        while len(doc):
            seed = seed + _STEP
            drawn = grams.mix(seed)
            time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / (high - low)
            alive = time < latest[doc]
            doc, seed, most, time = doc[alive], seed[alive], most[alive], time[alive]
            more = grams.mix(drawn[alive] ^ _STEP)
            # Where in the block the point lies; above the weight it isn't the text's.
            below = low + (more >> np.uint64(32)).astype(float) * 2.0 ** -32 * (high - low) < most
            place = (more[below] & np.uint64(0xFFFFFFFF)) % np.uint64(places)
            np.minimum.at(out, (doc[below], place.astype(np.int64)), time[below])
            latest = out.max(axis=1)
        above = weight > high
        owner, hashes, weight = owner[above], hashes[above], weight[above]
        low, high = high, high * 2
    return out


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two lists of hashes, counted with repetition."""
    if not len(a) and not len(b):
        return 1.0
    (x, nx), (y, ny) = (np.unique(side, return_counts=True) for side in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(nx[i], ny[j]).sum())
    return both / (len(a) + len(b) - both)


def _bands(texts: DataFrame) -> DataFrame:
    """The bands of each text (key, text): a row for each, none for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for begin, end in grams.blocks(batch.column("text")):
                owner, hashes = runs_of(batch.column("text").slice(begin, end - begin))
                has = np.unique(owner)
                signed = signatures(owner, hashes, end - begin, BANDS * ROWS)[has].view(np.uint64).reshape(len(has), BANDS, ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(has), 1))
                for row in range(ROWS):
                    band = grams.mix(band * _STEP + signed[:, :, row])
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys[begin:end][has], BANDS)), pa.array(band.ravel().view(np.int64))],
                                                 ["key", "band"])

    return texts.mapInArrow(sign, "key long, band long")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of keys whose texts overlap enough."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for begin, end in grams.blocks(batch.column("text_a"), grams.BLOCK_BYTES // 2):
                sides = []
                for name in ("text_a", "text_b"):
                    owner, hashes = runs_of(batch.column(name).slice(begin, end - begin))
                    sides.append(np.split(hashes, np.searchsorted(owner, np.arange(1, end - begin))))
                keep[begin:end] = [overlap(a, b) >= similarity for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sides = (texts.withColumnsRenamed({"key": side, "text": f"text_{side}"}) for side in "ab")
    rows = pairs.join(next(sides), "a").join(next(sides), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(measure, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest key (root) that each linked key reaches over `links` (a, b)."""
    links = cut(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = cut(links.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("root")))
    while True:
        near = links.join(roots, F.col("b") == F.col("key")).groupBy("a").agg(F.min("root").alias("near"))
        new = roots.join(near, F.col("key") == F.col("a")).select("key", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        # A root may have found a smaller one in the meantime.
        onward = roots.select(F.col("key").alias("root"), F.col("root").alias("next"))
        new = cut(new.join(onward, "root").select("key", "old", F.least("root", "next").alias("root")))
        done = new.where("root != old").isEmpty()
        roots = new.select("key", "root")
        if done:
            return roots


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each run of words; a repeated run has another hash each time."""
    owner, hashes = runs_of(texts)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    nth = np.arange(len(owner)) - np.repeat(at, np.diff(np.append(at, len(owner))))
    return owner, grams.mix(hashes + nth.astype(np.uint64) * _STEP)


def _rare(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest runs of each text (key, root, text): so many that two texts which overlap
    enough have one in common. `place` counts a text's runs from the rarest, `size` is their number."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for begin, end in grams.blocks(batch.column("text")):
                counts += np.bincount(_slots(elements(batch.column("text").slice(begin, end - begin))[1]), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = texts.select("text").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in grams.blocks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                owner, hashes = elements(part.column("text"))
                order = np.lexsort((hashes, sent.value[_slots(hashes)], owner))
                owner, hashes = owner[order], hashes[order]
                size = np.bincount(owner, minlength=end - begin)
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                # Texts that overlap enough differ in fewer of their runs than these.
                kept = place <= size[owner] * (1 - similarity) + 1e-6
                rows = pa.array(owner[kept])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(rows), part.column("root").take(rows), pa.array(hashes[kept].view(np.int64)),
                     pa.array(place[kept]), pa.array(size[owner[kept]])], ["key", "root", "run", "place", "size"])

    return texts.select("key", "root", "text").mapInArrow(rarest, "key long, root long, run long, place long, size long")


def _across(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of keys of texts (key, root, text) with different roots. No pair that
    overlaps enough is left out."""
    rare = cut(_rare(texts, similarity))
    # Most texts that share a run have one root, and needn't be paired with each other.
    main = (rare.groupBy("run", "root").count().groupBy("run")
            .agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("root").alias("roots")).where("roots > 1"))
    rare = cut(rare.join(main.drop("roots"), "run"))
    a, b = rare.where("root != main").alias("a"), rare.alias("b")
    # A pair's first common run leaves room for so many more; that one must pass.
    shared = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
    enough = shared >= (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    once = F.expr("a.root != b.root and (b.root = b.main or a.key < b.key)")
    pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & once & enough)
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def link_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between texts (key, text) that overlap enough. Not every such pair is
    listed, but linked texts are in one component."""
    bands = cut(_bands(texts).distinct())
    members = bands.join(bands.groupBy("band").count().where("count > 1"), "band")
    members = cut(members.join(members.groupBy("key").agg(F.sum("count").alias("reach")), "key").select("band", "key", "reach"))
    wanted = small(members.select("key").distinct())
    texts = cut(texts.join(wanted, "key", "left_semi").dropDuplicates(["key"]))

    # The text that meets most others is compared with all in its band.
    lead = members.groupBy("band").agg(F.max(F.struct("reach", "key"))["key"].alias("lead"))
    pairs = members.join(lead, "band").where("key != lead").select(F.least("key", "lead").alias("a"), F.greatest("key", "lead").alias("b"))
    links = cut(_alike(pairs.distinct(), texts, similarity))

    members = cut(members.join(components(links), "key", "left").select("band", "key", F.coalesce("root", "key").alias("root")))
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = members.join(split, "band", "left_semi").select("key", "root").distinct()
    rest = cut(texts.join(rest, "key"))
    return links.union(cut(_alike(_across(rest, similarity), texts, similarity)))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each row of `docs` (doc_id, text): doc_id, text_key (a hash of the
    text), class_key, class_id, links (found between its text and others), copies (rows
    with its id and text) and keep.

    Texts that overlap by `similarity` or more, in runs of five words counted with
    repetition, are in one class, and so are texts linked over others. Equal texts, null or
    empty ones too, are one class. `class_id` is its smallest doc_id, whose rows have
    `keep`; null ids come last. Other columns are ignored."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    links = link_texts(docs.select(F.xxhash64("text").alias("key"), "text").where("text is not null"), similarity)
    roots = components(links).withColumnsRenamed({"key": "text_key", "root": "class_key"})
    ends = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count(F.lit(1)).alias("links"))
    each = (rows.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
            .join(roots.join(ends, "text_key"), "text_key", "left")
            .withColumns({"class_key": F.coalesce("class_key", "text_key"), "links": F.coalesce("links", F.lit(0))}))
    each = cut(each)
    order = F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), "text_key")
    first = each.groupBy("class_key").agg(F.min(order).alias("first"))
    each = each.join(first, "class_key").select(
        "doc_id", "text_key", "class_key", F.when(F.col("first.id") != _LAST, F.col("first.id")).alias("class_id"),
        "links", "copies", (order == F.col("first")).alias("keep"))
    return each.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy")


def drop_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near copies in `docs`, with all its columns."""
    found = near_copies(docs, similarity).select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"), "copies", "keep")
    found = cut(found.where(~F.col("keep") | (F.col("copies") > 1)).distinct())
    same = docs["doc_id"].eqNullSafe(found["copy_id"]) & (F.xxhash64(docs["text"]) == found["copy_key"])
    repeated = docs.join(found.where("keep"), same, "left_semi")
    return docs.join(found, same, "left_anti").unionByName(repeated.dropDuplicates(["doc_id", "text"]))
