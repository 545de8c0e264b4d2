"""Clause grammar, quality votes and preference parts on made-up texts."""

import numpy as np

from riskstream.llm import toxicity as X
from riskstream.llm.preferences import common_turns, render
from riskstream.llm.quality import LatentVoters, term_shares


def test_clauses_are_told_apart():
    machine = X._automaton({"idiot": 4.0, "trottel*": 3.0})
    kinds = lambda text: {k: v for k, v in zip(X.KINDS, X.clause_kinds(text, machine), strict=True) if v}
    assert kinds("what an Idiot") == {"insult": 4.0}
    assert kinds("you are an idiot. fine") == {"aimed": 4.0}
    assert kinds("he is not an idiot") == {"denied": 4.0}
    assert kinds("she said idiot") == {"reported": 4.0}
    assert kinds("ich sehe Trotteleien") == {"insult": 3.0}
    assert kinds("i will kill you") == {"threat": 1.0}
    assert kinds("idiotic, videidiot") == {} and kinds("") == {}


def test_junk_is_voted_down():
    good = [f"The {a} sat on the {b}. It was a fine day for {a} and {b}.".encode() for a in ("cat", "dog", "hen") for b in ("mat", "roof", "box")]
    junk = [b" ".join([w + b"!!"] * 15) for w in (b"BUY", b"NOW", b"WIN", b"FREE", b"CASH", b"DEAL")]
    voters = LatentVoters.fit(term_shares(good[:-1] + junk[:-1]), np.array([1.0] * 8 + [0.0] * 5), 4, 3)
    votes = voters.vote(term_shares([good[-1], junk[-1], b""]))
    assert votes[0] > 0.7 and votes[1] < 0.3 and 0 <= votes[2] <= 1


def test_common_turns_and_parts():
    a, b = [("user", "hi"), ("assistant", "yes")], [("user", "hi"), ("assistant", "no")]
    assert common_turns(a, b) == 1 and common_turns(a, a) == 2 and common_turns([], b) == 0
    assert render(a[1:]) == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
