"""Documents packed into training sequences with others that they share words with.

First, documents that share a rare word are brought together from the whole corpus: each
proposes a few of its words, the same ones that a similar document would, and goes where
the rarest of them leads that others have proposed too. Then each task packs its rows in
shards. A shard has an inverted index with BM25 weights. A seed document asks it for the
unused documents most like it, which fill the rest of its sequence; the last one is cut
where the sequence is full, and its rest stays in the index. What fills no sequence goes on
to the next shard.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom.llm.grams import blocks, words_of
from pinloom.llm.spans import Pieces, Texts, byte_set

LENGTH = 2048
#: The id after each document.
END = 1
SHARD_DOCS = 512
#: Texts are tokenised in blocks of about this many bytes.
BLOCK_BYTES = 8_000_000
#: Ids of so many distinct words are remembered in a task.
REMEMBERED = 300_000
K1, B = 1.2, 0.75
#: Words that a document proposes, and the slots in which proposals are counted. Different
#: words can share a slot; with very many words the counts say less, but still lead similar
#: documents to the same place.
PROPOSED, SLOTS = 8, 1 << 20
#: So many documents with the same word stay together; more are split into several groups.
TOGETHER = 1024
_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTER = byte_set("abcdefghijklmnopqrstuvwxyz")
#: Marks that the tokenizer always parts from letters. Apostrophes can belong to a word.
MARK = byte_set("!\"#$%&()*+,-./:;=?@[\\]^_`{}~")


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words in lower case. The tokenizer
    must drop case and white space and treat each word by itself."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.accented = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
        # Byte-level models write each byte as a character; those without a visible one
        # of their own follow from 256 on.
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = iter(range(256, 512))
        self.letters = {b: b if b in seen else next(hidden) for b in range(256)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isalpha() and (word.isascii() or self.accented.fullmatch(word)):
            written = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(self.letters)
            found = [token.id for token in self.model.tokenize(written)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = self[word] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def of(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text and the one that ends it. Each different word is looked up
        once; letters and marks side by side are different words."""
        texts = Texts.of(column)
        data = LOWER[texts.data]
        if (special := np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))).size:
            # Names of special tokens are told apart by case and hold marks: such texts stay as they are.
            for i in np.unique(np.searchsorted(texts.offset, special, "right") - 1):
                data[texts.offset[i]:texts.offset[i + 1]] = texts.data[texts.offset[i]:texts.offset[i + 1]]
        second = np.zeros(len(data), bool)  # of the two bytes of a letter from À to ÿ
        second[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        first = np.append(second[1:], False)
        letter, mark, cuts = LETTER[data], MARK[data], np.zeros(len(data), bool)
        cuts[1:] = ((letter | second)[:-1] & mark[1:]) | (mark[:-1] & (letter | first)[1:])
        if special.size:
            for i in np.unique(np.searchsorted(texts.offset, special, "right") - 1):
                cuts[texts.offset[i]:texts.offset[i + 1]] = False
        words = Pieces.of(Texts(data, texts.offset), ~byte_set(" \n"), cuts)
        coded = words.values.cast(pa.large_string()).dictionary_encode()
        found = [self[word] for word in coded.dictionary.to_pylist()]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat, at = np.frombuffer(b"".join(found), "<u4"), np.cumsum(size) - size
        number = coded.indices.to_numpy()
        length = size[number]
        ends = np.cumsum(length)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[number] - ends + length, length)]
        limits = np.append(0, ends)[words.first]
        return [np.append(ids[a:b], np.uint32(END)) for a, b in zip(limits[:-1], limits[1:])]


class Index:
    """An inverted index of some token lists with BM25 weights."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        size = np.array([len(doc) for doc in docs])
        owner = np.repeat(np.arange(len(docs)), size)
        pairs, count = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        term, self.doc = np.divmod(pairs, len(docs))
        _, number, held = np.unique(term, return_inverse=True, return_counts=True)
        # A word in most documents tells nothing about likeness and has no weight.
        weight = np.maximum(np.log((len(docs) - held + 0.5) / (held + 0.5)), 0)
        norm = K1 * (1 - B + B * size / size.mean())
        self.weight = weight[number] * count * (K1 + 1) / (count + norm[self.doc])
        ends = np.cumsum(held)
        self.first, self.last = (ends - held).tolist(), ends.tolist()
        useful = np.flatnonzero(weight[number] > 0)
        useful = useful[np.argsort(self.doc[useful], kind="stable")]
        self.terms = np.split(number[useful], np.searchsorted(self.doc[useful], np.arange(1, len(docs))))
        self.size = len(docs)

    def scores(self, doc: int) -> np.ndarray:
        """How like each document is to one of them."""
        parts = [slice(self.first[t], self.last[t]) for t in self.terms[doc].tolist()]
        if not parts:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.doc[p] for p in parts]), np.concatenate([self.weight[p] for p in parts]), self.size)


def pack(docs: list[np.ndarray], start: list[int], length: int = LENGTH) -> tuple[list, list]:
    """Full sequences of pieces (document, start, length) that hold the tokens of each document
    from its `start` on, each once, and the pieces that are left, too few for one more."""
    out, start = [], list(start)
    for i, doc in enumerate(docs):
        while len(doc) - start[i] >= length:
            out.append([(i, start[i], length)])
            start[i] += length
    left = np.array([len(doc) - s for doc, s in zip(docs, start)])
    index = Index([doc[s:] for doc, s in zip(docs, start)])
    used, piece = left == 0, []
    for seed in np.argsort(-left, kind="stable").tolist():
        if used[seed]:
            continue
        scores, room, pieces, best = None, length, [], seed
        while room and best is not None:
            n = int(min(room, left[best]))
            pieces.append((best, start[best], n))
            start[best] += n
            left[best] -= n
            room -= n
            used[best] = left[best] == 0
            if room:
                scores = index.scores(seed) if scores is None else scores
                scores[used] = -1
                best = int(np.argmax(scores))
                best = None if used[best] else best
        if room:
            piece = pieces
        else:
            out.append(pieces)
    return out, piece


def split(piece: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Pieces dealt out to sequences whose lengths are powers of two, the largest first."""
    out, piece = [], list(piece)
    rest = sum(n for *_, n in piece)
    while rest:
        room, pieces = 1 << (rest.bit_length() - 1), []
        rest -= room
        while room:
            doc, at, n = piece.pop(0)
            pieces.append((doc, at, min(n, room)))
            if n > room:
                piece.insert(0, (doc, at + room, n - room))
            room -= min(n, room)
        out.append(pieces)
    return out


def proposals(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and slot of each word that a text proposes: those of its words that come first
    in an order that is the same for all texts. In a long text they are sought in the first
    part of that order, where some 64 of its words lie."""
    words = words_of(column)
    owner, order = words.text_of(), words.hash >> np.uint64(1)
    part = np.minimum(1, 64 / np.maximum(np.diff(words.first), 1)) * 2.0 ** 63
    early = order <= part[owner]
    owner, order = owner[early], order[early]
    sorted_by = np.lexsort((order, owner))
    owner, order = owner[sorted_by], order[sorted_by]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (order[1:] != order[:-1])
    owner, order = owner[new], order[new]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    chosen = place < PROPOSED
    return owner[chosen], (order[chosen] % np.uint64(SLOTS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for begin, end in blocks(batch["text"]):
            total += np.bincount(proposals(batch["text"].slice(begin, end - begin))[1], minlength=SLOTS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "documents"])


def gather(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text), those that share a rare word side by side in one task.
    A word that very many share leads to several tasks."""
    spark = docs.sparkSession
    found = docs.select("text").mapInArrow(_count, "slot long, documents long").groupBy("slot").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["documents"].to_numpy()
    sent = spark.sparkContext.broadcast(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in batches:
            for begin, end in blocks(batch["text"]):
                part = batch.slice(begin, end - begin)
                owner, slot = proposals(part["text"])
                shared = counts[slot]
                rank = np.where(shared > 1, shared, np.iinfo(np.int64).max)
                best = np.lexsort((slot, rank, owner))
                first = best[np.unique(owner[best], return_index=True)[1]]
                word, groups = np.full(len(part), -1), np.full(len(part), 1 << 20)
                word[owner[first]], groups[owner[first]] = slot[first], shared[first] // TOGETHER + 1
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(word), pa.array(groups)], ["doc_id", "text", "word", "groups"])

    placed = docs.mapInArrow(place, "doc_id long, text string, word long, groups long")
    return (placed.withColumn("group", F.pmod(F.xxhash64("doc_id"), "groups")).repartition("word", "group")
            .sortWithinPartitions("word", "group", "doc_id").select("doc_id", "text"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = LENGTH,
                   shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Pack the rows of `docs` (doc_id, text) into sequences of `length` tokens.

    Returns a row for each piece of a document: doc_id, start (in the document's tokens),
    length, ids_crc32, doc_tokens, sequence_id and offset (in the sequence). A null text
    is empty and has only the end token. Repeated rows are packed each by itself. All
    sequences are full but for the last tokens of each task, which make sequences whose
    lengths are powers of two. The tokenizer is word_bpe_49k.json in $TOKENIZER_DIR by default."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = WordIds(sent.value), TaskContext.get().partitionId() << 40
        names, ids, rest = [], [], []

        def rows(sequences):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, at, n in pieces:
                    out.append((names[doc], at, n, zlib.crc32(ids[doc][at:at + n]), len(ids[doc]), sequence, offset))
                    offset += n
                sequence += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*out)] or [pa.array([], pa.int64())] * 7
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PIECE.split(", ")])

        for batch in batches:
            for begin, end in blocks(batch["text"], BLOCK_BYTES):
                block = batch.slice(begin, end - begin)
                block_names, block_ids = block["doc_id"].to_pylist(), words.of(block["text"])
                for at in range(0, block.num_rows, shard_docs):
                    # A document of which tokens were left over starts where the last full sequence ended.
                    open_docs = {doc: start for doc, start, _ in reversed(rest)}
                    names = [names[doc] for doc in open_docs] + block_names[at:at + shard_docs]
                    ids = [ids[doc] for doc in open_docs] + block_ids[at:at + shard_docs]
                    sequences, rest = pack(ids, [*open_docs.values()] + [0] * (len(ids) - len(open_docs)), length)
                    yield rows(sequences)
        yield rows(split(rest))

    return gather(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(packed, _PIECE)
