"""Word-piece lengths of texts, counted by an automaton that builds no pieces.

The greedy word-piece split of a word takes the longest piece of the vocabulary again and
again. A trie of the pieces finds it in one pass: where no branch goes on, the failure
link of the node leads to what is left after the pieces that are sure by then, and says
how many those are.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
#: Lengths of so many distinct words are remembered in a task.
REMEMBERED = 300_000


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model, without its control and byte tokens."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the pieces of the greedy longest-match split of a word. A character that
    starts no piece counts as one piece for each of its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]) -> None:
        pieces = set(pieces) - {""}
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.popped = [0], [0]
        ends = {}
        for piece in sorted(pieces | {c for piece in pieces for c in piece}):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends[node] = 1 if piece in pieces else len(piece.encode())
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.popped[node] = ends[node]
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while c not in self.next[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][c], count

    def count(self, word: str) -> int:
        node = total = 0
        for c in word:
            while c not in self.next[node]:
                if not node:
                    total += len(c.encode("utf-8", "surrogatepass"))
                    break
                total += self.popped[node]
                node = self.fail[node]
            else:
                node = self.next[node][c]
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """doc_id, n_words and n_tokens of each row of `docs` (doc_id, text). Words lie
    between white space and start with the word-start mark. A null or empty text has
    none. Other columns are ignored. The pieces go to every task, so they must fit there."""
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, n_tokens long")
    def lengths(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter, known = PieceCounter(sent.value), {}
        for batch in texts:
            rows = []
            for text in batch:
                words = Counter((text or "").split())
                total = 0
                for word, n in words.items():
                    size = known.get(word)
                    if size is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        size = known[word] = counter.count(WORD_START + word)
                    total += n * size
                rows.append((words.total(), total))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select("doc_id", lengths("text").alias("found")).select("doc_id", "found.*")


def default_vocabulary(folder: str | None = None) -> list[str]:
    """The pieces of piece_bpe_32k.model in `folder`, or else in $TOKENIZER_DIR."""
    return vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
