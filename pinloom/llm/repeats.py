"""Passages that stand earlier in the corpus, found by seed and extension.

Winnowing picks anchors, short runs of words, so that any passage of `window` words has one,
and equal passages have the same. Anchors that occur in several texts are joined; only
around those are passages extended to whole windows and compared. Windows that follow each
other make up the maximal repeats, which are cut out wherever they are not the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinloom.llm import grams

WINDOW, ANCHOR = 20, 5
#: Stands for a null doc_id, which comes after all others.
_LAST = (1 << 63) - 1
#: A key seen in one text of a batch, first of several there, or again in the same batch.
ONCE, FIRST, AGAIN = 0, 1, 2


def _hashes(texts: pa.Array, window: int) -> tuple[grams.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each whole window its start, its hash and that of its anchor."""
    words = grams.words_of(texts)
    at = np.flatnonzero(words.left() >= window)
    anchors = grams.least(grams.runs(words, ANCHOR), window - ANCHOR + 1)
    return words, at, grams.runs(words, window)[at].view(np.int64), anchors[at].view(np.int64)


def _distinct(keys: list[np.ndarray], docs: list[np.ndarray]) -> pa.RecordBatch:
    """Each key once for each document, with what is known of it from this batch."""
    key, doc = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, docs))
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new = new_key.copy()
    new[1:] |= doc[1:] != doc[:-1]
    key, doc, new_key = key[new], doc[new], new_key[new]
    again = np.append(~new_key[1:], False)
    seen = np.where(new_key, np.where(again, FIRST, ONCE), AGAIN).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(seen)], ["key", "doc", "seen"])


def _keys(rows: DataFrame, window: int, among: bool) -> DataFrame:
    """The anchors of texts (doc, text), or with `among` the windows whose anchors are in
    `anchors`: a row for each key and document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc").to_numpy(zero_copy_only=False)
            keys, docs = [], []
            for begin, end in grams.blocks(column):
                words, at, windows, anchors = _hashes(column.slice(begin, end - begin), window)
                doc = ids[begin + words.text_of()[at]]
                if among:
                    listed = batch.column("keys").slice(begin, end - begin)
                    wanted = np.unique(listed.flatten().to_numpy(zero_copy_only=False))
                    keep = np.isin(anchors, wanted)
                    windows, doc = windows[keep], doc[keep]
                keys.append(windows if among else anchors)
                docs.append(doc)
            yield _distinct(keys, docs)

    return rows.mapInArrow(find, "key long, doc long, seen int")


def _met(keys: DataFrame, later_only: bool) -> DataFrame:
    """By document, the keys that others have too; with `later_only`, that a document with
    a smaller id has. What a batch knows already doesn't meet the rest of its key, so the
    rows of a frequent key that meet are as many as batches have it."""
    known = F.col("seen") == AGAIN
    order = Window.partitionBy("known", "at").orderBy("doc")
    rows = keys.withColumns({"known": known, "at": F.when(known, F.xxhash64("key", "doc")).otherwise(F.col("key"))})
    rows = rows.withColumns({"before": F.lag("doc").over(order), "after": F.lead("doc").over(order)})
    met = known | (F.col("before") < F.col("doc"))
    if not later_only:
        met = met | F.col("before").isNotNull() | F.col("after").isNotNull() | (F.col("seen") == FIRST)
    return rows.where(met).groupBy("doc").agg(F.collect_list("key").alias("keys"))


def _cover(at: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a window that starts at one of `at`."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from every text the words in a run of `window` words that starts earlier too:
    in a document with a smaller id, or before in the same text.

    Returns one row per row of `docs` (doc_id, text): doc_id, n_words, n_removed, kept_text
    (the words left, with single spaces) and kept_sha256. All runs are judged on the texts
    as they came. Null texts have no words. Neither of two rows with one id is earlier; rows
    without an id come last. Other columns are ignored."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), "text")

    # Of equal texts only the first is searched: the others are repeats as a whole.
    texts = rows.groupBy(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    copies = texts.agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = (rows.select("doc", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")).join(copies, ["h1", "h2"])
              .where("doc > first").groupBy("doc").agg(F.collect_set("h1").alias("copied")))
    is_copy = F.coalesce(F.array_contains("copied", F.xxhash64("text")), F.lit(False))
    with_copies = rows.join(copies, "doc", "left").select("doc", "text", is_copy.alias("copy"))
    first = with_copies.where(~F.col("copy")).select("doc", "text")

    anchors = _met(_keys(first, window, False), later_only=False)
    repeats = _met(_keys(first.join(anchors, "doc"), window, True), later_only=True)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc").to_pylist()
            copy = batch.column("copy").to_numpy(zero_copy_only=False)
            for begin, end in grams.blocks(column):
                words, at, windows, _ = _hashes(column.slice(begin, end - begin), window)
                raw, out = words.data.tobytes(), []
                text_of = words.text_of()[at]
                edges = np.searchsorted(text_of, np.arange(end - begin + 1))
                for i in range(end - begin):
                    own, starts = windows[edges[i]:edges[i + 1]], at[edges[i]:edges[i + 1]]
                    first_word, size = words.first[i], words.first[i + 1] - words.first[i]
                    again = np.ones(len(own), bool)
                    if not copy[begin + i]:
                        again[np.unique(own, return_index=True)[1]] = False
                        if (earlier := batch.column("keys")[begin + i]).is_valid:
                            again |= np.isin(own, earlier.values.to_numpy(zero_copy_only=False))
                    gone = _cover(starts[again] - first_word, window, size)
                    kept = np.flatnonzero(~gone) + first_word
                    text = b" ".join([raw[s:e] for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist())])
                    doc = ids[begin + i]
                    out.append((None if doc == _LAST else doc, int(size), int(gone.sum()), text.decode(), hashlib.sha256(text).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), _KINDS)], list(_KEPT))

    marked = with_copies.join(repeats, "doc", "left")
    return marked.mapInArrow(cut_out, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


_KEPT = ("doc_id", "n_words", "n_removed", "kept_text", "kept_sha256")
_KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
