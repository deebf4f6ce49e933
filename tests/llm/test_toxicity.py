"""The clauses that the toxicity grammar matches. All sentences are made up for the test."""

import numpy as np
import pytest

from pinloom.llm.toxicity import STEMS, Grammar, _fit

GRAMMAR = Grammar({"blorkhead": 8.0, "snurf-": 6.0}, [0.05, 0.9, 0.4, -5.0])

DIRECT = ["You are a blorkhead.", "you utter blorkhead", "Blorkhead you are!", "Du bist ein Blorkhead", "tu es un blorkhead",
          "I said you are a blorkhead.", "No, you are a blorkhead.", "It is not late. You are a blorkhead."]
DENIED = ["You are not a blorkhead.", "You aren't a blorkhead.", "You’re never a blorkhead.", "Du bist kein Blorkhead", "tu n'es pas un blorkhead"]
REPORTED = ["She wrote: you are a blorkhead.", 'He said, "Go away. You are a blorkhead." Then he left.', "Er schrieb: du bist ein Blorkhead"]
THREATS = ["I will kill you.", "I'll hurt you!", "we are going to kill all of you", "Ich werde dich töten.", "te voy a matar", "je vais te tuer"]
HARMLESS = [None, "", " \n\t ", "I will never kill you.", "He said: I will kill you.", "I will kill him.", "You will kill time.",
            "Will you kill the process?", "you " * 3000]


def test_direct_attacks_score_above_denied_and_reported_ones():
    direct = [GRAMMAR.score(text) for text in DIRECT]
    assert min(direct) > 0.9
    assert max(GRAMMAR.score(text) for text in DENIED + REPORTED) < 0.1
    assert min(direct) > GRAMMAR.score("He is a blorkhead.") > 0.5


@pytest.mark.parametrize("text", THREATS)
def test_threats_weigh_like_the_heaviest_insult(text):
    assert GRAMMAR.read(text).tolist() == [8.0, 8.0, 8.0]


@pytest.mark.parametrize("text", HARMLESS)
def test_harmless_texts(text):
    assert GRAMMAR.score(text) < 0.1


def test_one_clause_in_a_very_long_text_counts():
    assert GRAMMAR.score("word " * 200_000 + ". You snurfling! " + "word " * 200_000) > 0.5
    assert min(STEMS) <= len("snurf") <= max(STEMS)


def test_learned_weights_keep_the_order_even_against_the_labels():
    x = np.array([[8.0, 0, 0]] * 50 + [[8.0, 8, 8]] * 50)  # only denied insults are labelled toxic
    weights = _fit(x, np.array([1.0] * 50 + [0.0] * 50))
    assert weights[0] >= 0 and weights[1] > 0 and weights[2] > 0
