"""Quality of documents by weak supervision.

Each rule looks at one share of a text (symbols, capitals, repeats ...) and votes good or
bad where the share is beyond its limit; else it abstains. Nobody says how far a rule can
be trusted: expectation-maximisation over the votes on all documents estimates how often
each rule is right, and from that the probability that a document is good. Documents are
kept by this probability, so a doubtful vote doesn't reject a text that better rules speak
for, as filters that must all pass would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinloom.llm.grams import blocks
from pinloom.llm.spans import Pieces, Texts, byte_set, numbered
from pinloom.llm.work import cut

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "a and are as at be by for from has in is it of on or that the this to was with "
    "aber als auch auf aus das dem den der des die ein eine er es für ist mit nicht und von zu "
    "au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el los las no para por se su y").split()

WORD = ~byte_set(" \t\n\v\f\r")
LINE = ~byte_set("\n")
SYMBOLS = byte_set("#*$%&|<>")
CAPITALS = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | byte_set("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
#: How the words of plain prose end.
PLAIN = LETTERS | byte_set("0123456789.,;:?)\"'")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
          "n_shouts", "n_function_words", "n_plain_words", "n_wordless"]


@dataclass(frozen=True)
class Rule:
    """Votes `good` or bad where the share `part` / `whole` of a text is `least` or more, and
    where `most` is given `most` or less. It abstains elsewhere and where `whole` is 0."""

    part: str
    whole: str
    good: bool
    least: float = 0.0
    most: float | None = None

    def votes(self) -> Column:
        """Whether the rule votes on a row with the COUNTS."""
        share = F.try_divide(F.col(self.part), F.col(self.whole))
        votes = share >= self.least if self.most is None else share.between(self.least, self.most)
        return F.coalesce(votes, F.lit(False))


RULES = (
    Rule("n_function_words", "n_words", True, least=0.12),
    Rule("n_plain_words", "n_words", True, least=0.85),
    Rule("n_function_words", "n_words", False, most=0.05),
    Rule("n_symbols", "n_words", False, least=0.1),
    Rule("n_wordless", "n_words", False, least=0.15),
    Rule("n_capitals", "n_letters", False, least=0.4),
    Rule("n_shouts", "n_words", False, least=0.2),
    Rule("n_repeat_words", "n_words", False, least=0.25),
    Rule("n_dup_lines", "n_lines", False, least=0.3),
    Rule("word_chars", "n_words", False, least=12.0),
)


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text of an Arrow string column, exact over the whole text."""
    texts = Texts.of(column)
    words, lines = Pieces.of(texts, WORD), Pieces.of(texts, LINE)
    in_word, n = WORD[texts.data], len(column)
    total = np.concatenate([[0], np.cumsum(in_word)])
    filled = total[lines.end] > total[lines.start]
    line_text = lines.text_of()[filled]
    same_line = numbered(line_text * (len(filled) + 1) + numbered(lines.values)[filled])
    later = np.ones(len(same_line), bool)
    later[np.unique(same_line, return_index=True)[1]] = False

    owner, word = words.text_of(), numbered(words.values)
    vocabulary, repeated = len(word) + 1, np.zeros(len(word), bool)
    if len(word) > 2:
        pair = numbered(numbered(owner * vocabulary + word)[:-1] * vocabulary + word[1:])
        window = numbered(pair[:-1] * vocabulary + word[2:])
        whole = owner[:-2] == owner[2:]
        twice = whole & (np.bincount(window[whole], minlength=window.max() + 1)[window] > 1)
        for shift in range(3):
            repeated[shift:len(word) - 2 + shift] |= twice
    lettered = np.concatenate([[0], np.cumsum(LETTERS[texts.data])])
    common = pc.is_in(pc.ascii_lower(words.values.cast(pa.large_string())), pa.array(FUNCTION_WORDS, pa.large_string()))
    plain = PLAIN[texts.data[words.end - 1]]
    per_text = lambda flags: np.bincount(owner[flags], minlength=n)
    return {
        "n_words": np.diff(words.first), "word_chars": texts.count(in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.count(SYMBOLS[texts.data]), "n_dup_lines": np.bincount(line_text[later], minlength=n),
        "n_repeat_words": per_text(repeated), "n_lines": np.bincount(line_text, minlength=n),
        "n_letters": texts.count(LETTERS[texts.data]), "n_capitals": texts.count(CAPITALS[texts.data]),
        "n_shouts": texts.count(texts.data == ord("!")),
        "n_function_words": per_text(common.to_numpy(zero_copy_only=False)),
        "n_plain_words": per_text(plain), "n_wordless": per_text(lettered[words.end] == lettered[words.start])}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in blocks(batch["text"]):
            part = batch.slice(begin, end - begin)
            found = text_counts(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])


def learn(votes: np.ndarray, good: np.ndarray, documents: np.ndarray, rounds: int = 1000,
          trust: float = 20.0) -> tuple[np.ndarray, np.ndarray]:
    """Estimate how far rules are right from who voted together.

    `votes` has one row for each pattern of votes and one column for each rule, `good` says
    what a rule votes for, and `documents` counts the documents of each pattern. Returns
    the probability that a document of each pattern is good, and the accuracy of each
    rule: the share of its votes that are right.

    Documents are good or junk of one of several kinds, one for each rule that votes bad,
    since junk of one kind passes most rules. Every kind has its own rates at which rules
    vote. They start at what the rules are meant for, as if seen on `trust` documents."""
    bad = np.flatnonzero(~good)
    start = np.tile(np.where(good, 0.3, 0.2), (len(bad) + 1, 1))
    start[0] = np.where(good, 0.8, 0.05)
    start[1 + np.arange(len(bad)), bad] = 0.9
    rate, share = start, np.array([0.5] + [0.5 / max(1, len(bad))] * len(bad))
    quality = np.full(len(votes), np.inf)
    for _ in range(rounds):
        likely = votes @ np.log(rate.T) + (1 - votes) @ np.log(1 - rate.T) + np.log(share)
        kind = np.exp(likely - likely.max(1, keepdims=True))
        kind /= kind.sum(1, keepdims=True)
        last, quality = quality, kind[:, 0]
        kind = kind * documents[:, None]
        rate = np.clip((kind.T @ votes + trust * start) / (kind.sum(0)[:, None] + trust), 1e-4, 1 - 1e-4)
        share = (kind.sum(0) + 1) / (kind.sum() + len(share))
        if np.abs(quality - last).max(initial=0) < 1e-9:
            break
    right = np.where(good, (documents * quality) @ votes, (documents * (1 - quality)) @ votes)
    return quality, right / np.maximum(documents @ votes, 1)


def score_quality(docs: DataFrame, least: float = 0.5, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each row of `docs` (doc_id, text) with the counts of its text,
    `base_failed` (under 50 words, or more than half of them in repeated windows of three),
    `quality` (the probability that it is good) and `kept` (not failed, and a quality of
    `least` or more).

    Nulls count as empty texts, which fail. Repeated rows are scored one by one; other
    columns are ignored, and an empty table gives an empty one. The votes on all
    documents are summed up by their pattern, of which there are at most 2 to the number of
    rules."""
    schema = docs.select("doc_id").schema.add("n_words", "long")
    for c in COUNTS[1:]:
        schema = schema.add(c, "long")
    votes = sum((rule.votes().cast("int") * 2 ** i for i, rule in enumerate(rules)), F.lit(0))
    rows = cut(docs.select("doc_id", "text").mapInArrow(_counted, schema).withColumn("votes", votes))
    seen = np.array([(r["votes"], r["count"]) for r in rows.groupBy("votes").count().collect()], np.int64).reshape(-1, 2)
    quality, _ = learn(seen[:, :1] >> np.arange(len(rules)) & 1, np.array([r.good for r in rules]), seen[:, 1])
    scores = docs.sparkSession.createDataFrame(
        [(int(v), float(q)) for v, q in zip(seen[:, 0], quality)], "votes int, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.join(F.broadcast(scores), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= least)))
