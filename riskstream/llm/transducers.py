"""Finite-state transducers over word classes, and their composition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Rules (state, symbol) -> (next state, output); state 0 is the start.

    The symbol "*" stands for all that have no rule of their own in a state.
    Output "=" repeats the symbol read. A missing rule copies the symbol and
    keeps the state.
    """

    rules: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        after, output = self.rules.get((state, symbol)) or self.rules.get((state, "*")) or (state, "=")
        return after, symbol if output == "=" else output

    def run(self, symbols: Iterable[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, output = self.step(state, symbol)
            out.append(output)
        return out


def compose(first: Transducer, second: Transducer, alphabet: Iterable[str]) -> Transducer:
    """The machine that gives each output of `first` to `second`, built over
    the pairs of states that can be reached."""
    alphabet = list(alphabet)
    numbers, todo, rules = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        pair = todo.pop()
        for symbol in alphabet:
            a, between = first.step(pair[0], symbol)
            b, output = second.step(pair[1], between)
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                todo.append((a, b))
            rules[numbers[pair], symbol] = (numbers[a, b], output)
    return Transducer(rules)
