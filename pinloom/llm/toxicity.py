"""Toxicity of texts, by a weighted grammar of transducers over clauses.

Four transducers read the words of a text one by one. One finds insults and whether they
are aimed at the reader, one finds threats (who, intent, harm, whom), one follows how far a
negation reaches, and one follows reported speech through commas, colons and quotation
marks. They run as one composed machine, whose outputs are matched clauses: "you are an
idiot" is a direct insult, "you are not an idiot" a denied one, "she wrote: you are an
idiot" a reported one. Which words insult, and how much the kinds of clauses weigh, is
learned from labelled documents, but a direct attack always weighs more than the same
attack denied or reported. A report that follows its quotation isn't recognised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many labelled documents are used for learning.
LEARN_ROWS = 20_000
#: A word weighs if its log odds, times the toxic documents that have it, exceed this.
LEAST_EVIDENCE = 25
#: Lengths of the word beginnings that may weigh, besides whole words.
STEMS = (4, 5, 6, 7)
#: Weights of so many distinct words are remembered in a task.
REMEMBERED = 300_000

#: Words in English, German, French and Spanish with a part in the grammar, without apostrophes.
CUES = {
    "target": "you your youre yourself u ur du dich dir ihr euch dein deine tu te toi tes vous votre tú ti eres usted ustedes vosotros",
    "negation": "not no never isnt arent dont wont cannot cant nicht kein keine keinen nie niemals pas jamais nunca jamás tampoco",
    "report": "said says called wrote writes quoted claims claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    "self": "i we im ich wir je nous yo nosotros",
    "will": "will gonna shall going",
    "vow": "ill werde werden vais allons voy vamos",
    "harm": "kill murder hurt stab strangle destroy töten umbringen verletzen tuer frapper détruire matar golpear destruir",
}
_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
_MARKS = dict.fromkeys(".!?", "stop") | dict.fromkeys(",;:", "pause") | dict.fromkeys('"“”„«»', "quote")
_TOKENS = re.compile(r'[^\W_]+|[.!?,;:"“”„«»]')
_WORDS = re.compile(r"[^\W_]+")

#: Each transducer: the next state and the output, by state and symbol. Other symbols leave
#: the state until its reach ends; the end of a sentence leads back to the start, "".
INSULT = {("", "target"): ("addressed", None), ("addressed", "target"): ("addressed", None),
          ("addressed", "insult"): ("addressed", "direct"), ("", "insult"): ("insulted", "named"),
          ("insulted", "insult"): ("insulted", "named"), ("insulted", "target"): ("addressed", "turned"),
          ("insulted", "pause"): ("", None)}
THREAT = {("", "self"): ("speaker", None), ("", "target"): ("object", None), ("", "vow"): ("intent", None),
          ("object", "self"): ("speaker", None), ("object", "vow"): ("intent at you", None),
          ("speaker", "will"): ("intent", None), ("speaker", "vow"): ("intent", None),
          ("intent", "target"): ("intent at you", None), ("intent", "harm"): ("harm", None),
          ("intent at you", "harm"): ("", "threat"), ("harm", "target"): ("", "threat")}
NEGATION = {("", "negation"): ("denied", None), ("denied", "negation"): ("denied", None), ("denied", "pause"): ("", None)}
REPORT = {("", "self"): ("speaker", None), ("speaker", "report"): ("", None), ("", "report"): ("reported", None),
          ("reported", "quote"): ("quoted", None), ("quoted", "quote"): ("reported", None), ("quoted", "stop"): ("quoted", None)}
MACHINES = (INSULT, THREAT, NEGATION, REPORT)
#: After how many other words a state is left; those not named here last to the sentence's end.
REACH = {"addressed": 6, "insulted": 3, "speaker": 2, "object": 1, "intent": 3, "intent at you": 3, "harm": 3, "denied": 5}
START = (("", 0),) * len(MACHINES)


def _move(machine: dict, state: tuple[str, int], symbol: str) -> tuple[tuple[str, int], str | None]:
    name, left = state
    if (name, symbol) in machine:
        name, output = machine[name, symbol]
        return (name, REACH.get(name, 0)), output
    if symbol == "stop" or (left == 1 and symbol not in ("pause", "quote")):
        return ("", 0), None
    return (name, left - 1 if left and symbol not in ("pause", "quote") else left), None


@lru_cache(maxsize=None)
def step(states: tuple, symbol: str) -> tuple[tuple, str | None, bool]:
    """One step of the composed transducers: the next states, the output of the insult or
    threat transducer, and whether it is asserted, neither denied nor reported. States are
    composed when they are first reached; there are some thousands at most."""
    moved = [_move(machine, state, symbol) for machine, state in zip(MACHINES, states)]
    asserted = states[2][0] != "denied" and states[3][0] not in ("reported", "quoted")
    return tuple(state for state, _ in moved), moved[1][1] or moved[0][1], asserted


@dataclass
class Grammar:
    """Weights of words and stems ("idio-"), and of three sums over a clause: its insults
    and threats, those asserted, and those asserted and aimed at the reader; then a
    constant. A threat is as heavy as the heaviest word."""

    words: dict[str, float]
    weights: list[float] | None = None
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.heaviest = max(self.words.values(), default=0.0)

    def weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            units = () if word in _CUE else (word, *(word[:n] + "-" for n in STEMS if n <= len(word)))
            found = self.known[word] = max((self.words.get(unit, 0.0) for unit in units), default=0.0)
        return found

    def read(self, text: str | None) -> np.ndarray:
        """The greatest value of each sum over the sentences of a text. Lines are read apart."""
        best = np.zeros(3)
        text = (text or "").lower().replace("'", "").replace("’", "")
        found = {word for word in set(_WORDS.findall(text)) if self.weight(word) or _CUE.get(word) == "harm"}
        if not found:
            return best
        for line in text.split("\n"):
            tokens = _TOKENS.findall(line)
            if found.isdisjoint(tokens):
                continue
            states, here, insult = START, [0.0, 0.0, 0.0], 0.0
            for token in tokens:
                symbol = _MARKS.get(token) or _CUE.get(token) or ("insult" if token in found else "word")
                states, output, asserted = step(states, symbol)
                if symbol == "insult":
                    insult = self.weight(token)
                if output:
                    value = self.heaviest if output == "threat" else insult
                    if output != "turned":  # that insult is counted already, but not as aimed at someone
                        here[0] += value
                        here[1] += value * asserted
                    here[2] += value * (asserted and output != "named")
                if symbol == "stop":
                    best, here = np.maximum(best, here), [0.0, 0.0, 0.0]
            best = np.maximum(best, here)
        return best

    def score(self, text: str | None) -> float:
        z = float(np.dot(self.weights[:-1], self.read(text))) + self.weights[-1]
        return 1 / (1 + np.exp(-max(-30.0, min(30.0, z))))


def held_out(doc_id: Column) -> Column:
    """Whether the labels of a document must not be learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _units(text: Column) -> Column:
    words = F.array_distinct(F.split(F.translate(F.lower(text), "'’", ""), r"[^\p{L}\p{N}]+"))
    stems = (F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))
             for n in STEMS)
    return F.array_distinct(F.concat(F.filter(words, lambda w: w != ""), *stems))


#: The least value of each weight, which keeps direct attacks above denied and reported ones,
#: and how strongly the labels must speak for a greater one.
LEAST, RIDGE = (0.0, 0.05, 0.05, -np.inf), (100.0, 0.1, 0.1, 0.01)


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 300) -> list[float]:
    """Logistic regression with least values for the weights, by Newton steps on one weight
    at a time; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.maximum(LEAST, [0.0, 0.0, 0.0, -2.0])
    for _ in range(rounds):
        before = w.copy()
        for j, (least, ridge) in enumerate(zip(LEAST, RIDGE)):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x[:, j] @ (p - y) + ridge * w[j]
            bend = (x[:, j] ** 2) @ (p * (1 - p)) + ridge
            w[j] = max(least, w[j] - np.clip(slope / bend, -1, 1))
        if np.abs(w - before).max() < 1e-6:
            break
    return w.tolist()


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> Grammar:
    """Learn the grammar from up to `rows` labelled documents that are not held out,
    chosen by a hash of their id. Without any, nothing weighs and every score is 0.12."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
        toxic, clean = total.get(1, 0), total.get(0, 0)
        if not toxic or not clean:
            return Grammar({}, [0.0, 0.0, 0.0, -2.0])
        odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1))
        seen = (texts.select("toxic", F.explode(_units(F.col("text"))).alias("unit")).groupBy("unit")
                .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).withColumn("odds", odds))
        heavy = seen.where((F.col("odds") > 2) & (F.col("odds") * F.col("toxic") > LEAST_EVIDENCE))
        grammar = Grammar({r["unit"]: r["odds"] for r in heavy.collect()})
        read = F.pandas_udf(lambda t: t.map(lambda text: grammar.read(text).tolist()), "array<double>")
        features = texts.select("toxic", read("text").alias("x")).toPandas()
        grammar.weights = _fit(np.array(features["x"].tolist()), features["toxic"].to_numpy(float))
        return grammar
    finally:
        texts.unpersist()


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The score of a text, 0 to 1; a null text counts as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.score(text) for text in texts], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) of each row of
    `docs` (doc_id, text), by a grammar learned from `labels` (doc_id, toxic)."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text scores under 0.5."""
    return docs.where(toxicity(docs["text"], learn(docs, labels)) < 0.5)
