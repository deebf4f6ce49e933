"""Ranked search: the documents that match each of a set of queries best, by BM25 in whole
numbers.

Only words that stand in some query can add to a score. A document is thus reduced to its
bag: how often it holds each of these words, with a measure of its length. Documents with
equal bags form a class and get equal scores, so each class is scored once, against blocks
of queries, and at the end the best classes are replaced by their documents in the order of
their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinloom.llm.grams import blocks
from pinloom.llm.spans import Pieces, Texts, byte_set
from pinloom.llm.work import cut, small

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = byte_set("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Classes and queries that are scored at once.
CLASS_BLOCK, QUERY_BLOCK = 2048, 512


def words_of(column: pa.Array) -> Pieces:
    """The words of an Arrow string column, with A to Z in lower case."""
    texts = Texts.of(column)
    return Pieces.of(Texts(LOWER[texts.data], texts.offset), WORD)


def _bags(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """doc_id, the number of words, and the bag: pairs of 32-bit numbers (word, how often)
    by ascending word. Documents without words are left out."""
    for batch in batches:
        for begin, end in blocks(batch["text"]):
            part = batch.slice(begin, end - begin)
            words = words_of(part["text"])
            lengths = np.diff(words.first)
            ids = pc.index_in(words.values, vocabulary)
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            key, times = np.unique(words.text_of()[known] << 32 | ids.drop_null().to_numpy().astype(np.int64), return_counts=True)
            pairs = np.stack([key & 0xFFFFFFFF, times], 1).astype("<u4")
            limits = np.searchsorted(key >> 32, np.arange(len(part) + 1))
            bags = [pairs[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
            table = pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])
            yield table.filter(pa.array(lengths > 0))


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the documents hold each word."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")[::2])
        total, found = (found, total) if len(found) > len(total) else (total, found)
        total[:len(found)] += found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["word", "df"])


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The positions of the `most` largest scores above 0, equal ones by ascending id."""
    least = np.partition(scores, -most)[-most] if len(scores) > most else 1
    chosen = np.flatnonzero(scores >= max(least, 1))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:most]


class Scorer:
    """Scores classes against queries. Query q holds the words `words[first[q]:first[q + 1]]`,
    repeats included; `weight` has the weight of each word of the vocabulary."""

    def __init__(self, words: np.ndarray, first: np.ndarray, weight: np.ndarray, most: int):
        self.words, self.first, self.weight, self.most = words, first, weight, most

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best classes of each query among those of a task."""
        best = {}
        for batch in batches:
            for begin in range(0, len(batch), CLASS_BLOCK):
                self._add(batch.slice(begin, CLASS_BLOCK), best)
        for query, rows in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.shape[1], query), pa.int32()), *map(pa.array, rows)],
                                             ["query", "class_id", "mark", "score"])

    def _add(self, classes: pa.RecordBatch, best: dict) -> None:
        bags = classes["bag"].to_pylist()
        pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
        owner = np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags])
        m, ids, marks = (classes[c].to_numpy() for c in ("m", "class_id", "mark"))
        gain = self.weight[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 12 * m[owner]))
        for q in range(0, len(self.first) - 1, QUERY_BLOCK):
            first = self.first[q:q + QUERY_BLOCK + 1]
            words, column = np.unique(self.words[first[0]:first[-1]], return_inverse=True)
            place = np.searchsorted(words, pairs[:, 0])
            hit = place < len(words)
            hit[hit] = words[place[hit]] == pairs[hit, 0]
            # Whole numbers stay exact in doubles, whose products are much faster, up to 2^53.
            longest = int(np.diff(first).max(initial=0))
            kind = float if longest * int(self.weight.max(initial=0)) * 1_000_000 < 2 ** 53 else np.int64
            gains, times = np.zeros((len(bags), len(words)), kind), np.zeros((len(words), len(first) - 1), kind)
            gains[owner[hit], place[hit]] = gain[hit]
            np.add.at(times, (column, np.repeat(np.arange(len(first) - 1), np.diff(first))), 1)
            scores = (gains @ times).T.astype(np.int64)
            for i in np.flatnonzero(scores.max(1, initial=0) > 0):
                rows = np.stack([ids, marks, scores[i]])
                rows = np.concatenate([best[q + i], rows], 1) if q + i in best else rows
                best[q + i] = rows[:, _best(rows[2], rows[0], self.most)]


def search(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The `most` documents with the highest scores above 0 for each query: item_id, rank
    (from 1), doc_id and score, equal scores by ascending doc_id.

    `docs` has doc_id and text, `queries` item_id and text; other columns are ignored. Null
    and empty texts have no words: they don't count as documents, and find nothing as
    queries. Repeated rows are documents or queries of their own; rows without an id are
    left out. Each task holds the queries and their distinct words, but only one block of
    documents."""
    spark = docs.sparkSession
    asked = queries.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text")).toArrow()
    words = words_of(pa.concat_arrays(asked["text"].chunks) if asked.num_rows else pa.array([], pa.string()))
    numbers = words.values.dictionary_encode()
    vocabulary, word = numbers.dictionary, numbers.indices.to_numpy()

    schema = docs.select("doc_id").schema.add("n", "long").add("bag", "binary")
    bags = cut(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(lambda batches: _bags(batches, vocabulary), schema))
    count, length = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for r in bags.select("bag").mapInArrow(_holders, "word int, df long").groupBy("word").agg(F.sum("df").alias("df")).collect():
        holders[r["word"]] = r["df"]
    weight = np.floor(1000 * np.log((2 * count + 2) / (2 * holders + 1))).astype(np.int64)

    measure = F.expr(f"75 + 25 * cast(n as decimal(20)) * {count} div {max(length, 1)}")
    measured = bags.where(F.length("bag") > 0).withColumn("m", measure).withColumn("mark", F.xxhash64("bag", "m"))
    classes = measured.groupBy("mark", "m", "bag").agg(F.min("doc_id").alias("class_id"))
    scored = classes.mapInArrow(Scorer(word, words.first, weight, most), "query int, class_id long, mark long, score long")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "class_id")
    top = cut(scored.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= most).drop("place"))

    # A class is known by its least doc_id and its mark, which lead to its bag and so to all of its documents.
    key = ["class_id", "mark"]
    best = measured.withColumnRenamed("doc_id", "class_id").join(small(top.select(*key).distinct()), key).select(*key, "m", "bag").distinct()
    by_id = Window.partitionBy(*key).orderBy("doc_id")
    members = (measured.join(small(cut(best), 100_000), ["mark", "m", "bag"]).select(*key, "doc_id")
               .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= most).drop("place"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = asked.select(["item_id"]).append_column("query", pa.array(range(asked.num_rows), pa.int32()))
    return (top.join(members, key).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
            .join(small(spark.createDataFrame(names)), "query").select("item_id", "rank", "doc_id", "score"))
