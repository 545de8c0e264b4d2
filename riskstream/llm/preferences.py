"""Training rows from pairs of a chosen and a rejected conversation."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "<|end|>\n"


def render(turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
    """Parts of the text of some turns, and whether a model should learn them:
    what the assistant says, with the mark that ends its turn."""
    return [part for role, text in turns for part in ((f"<|{role}|>\n", False), (text + END, role == "assistant"))]


def common_turns(chosen: list, rejected: list) -> int:
    """Number of turns at the start that both conversations share."""
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    return n


def _turns(rows: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conv_id that both tables (conv_id, turn, role, text) hold:
    (conv_id, n_common, prompt, chosen, rejected, prompt_ids, chosen_ids,
    chosen_mask, rejected_ids, rejected_mask).

    The longest common start is rendered once as the prompt; the completions
    are the rest of each. A mask is 1 on ids to learn. Turns are in order of
    `turn`, nulls first, ties by role and text, repeated rows once; null roles
    and texts count as empty. Where one conversation is the start of the other,
    its completion is empty. `tokenizer` is a tokenizer file. Other columns are
    ignored.
    """
    fields = "conv_id long, n_common int, prompt string, chosen string, rejected string, prompt_ids array<int>"
    fields += "".join(f", {side}_ids array<int>, {side}_mask array<int>" for side in ("chosen", "rejected"))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True

        def encode(parts: list[tuple[str, bool]]) -> tuple[list[int], list[int]]:
            ids = [e.ids for e in encoder.encode_batch([text for text, _ in parts], add_special_tokens=False)]
            return sum(ids, []), [int(learn) for own, (_, learn) in zip(ids, parts, strict=True) for _ in own]

        for frame in frames:
            out = []
            for conv, *sides in frame.itertuples(index=False):
                sides = [[(t["role"], t["text"]) for t in side] for side in sides]
                n = common_turns(*sides)
                prompt, *rest = render(sides[0][:n]), *(render(side[n:]) for side in sides)
                texts = ["".join(text for text, _ in parts) for parts in (prompt, *rest)]
                out.append((conv, n, *texts, encode(prompt)[0], *(x for parts in rest for x in encode(parts))))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in fields.split(", ")])

    return _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id").select("conv_id", "a", "b").mapInPandas(build, fields)
