"""Token counts of texts by a byte-level BPE tokenizer compiled to a transducer.

Within one word of a text, the tokenizer is a deterministic finite-state
machine over bytes. Each transition carries the change of the number of tokens
it brings, so reading a word once gives its count without making its tokens.
States and transitions are compiled when a word first needs them.

Long texts are cut into chunks that are counted by different tasks. A chunk's
result is a map from the text left open before it to the text left open after
it and the tokens closed on the way; such maps compose in any grouping, so a
text's count is a parallel reduction over its chunks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 32_768  # code points of a text that one task counts at once
_MOST = 1_000_000  # words or transitions kept by one worker before it starts afresh

#: How a byte-level tokenizer cuts a text into words before merging bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No word crosses from a visible character to white space.
_FIRST_CUT, _LAST_CUT = regex.compile(r"(?<=\S)(?=\s)"), regex.compile(r"(?r)(?<=\S)(?=\s)")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeTransducer:
    """Counts the tokens of a word, given the tokenizer's ranked merges.

    The tokens of a word's beginning are the tokens of a shorter beginning and
    one more, which has to be a neighbour that merging leaves apart. So a state
    is the set of positions at which a token may still be open: the part of the
    vocabulary tree reached since, the last token before it, and how many fewer
    tokens there were. Equal states have equal futures.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tree: dict[tuple[int, int], int] = {}
        self.tokens: dict[int, bytes] = {}
        for token in [bytes([b]) for b in range(256)] + [a + b for a, b in merges]:
            node = 0
            for byte in token:
                node = self.tree.setdefault((node, byte), len(self.tree) + 1)
            self.tokens[node] = token
        self._restart()

    def _restart(self) -> None:
        start = ((0, b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[tuple[int, int], tuple[int, int]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two tokens gives just these two."""
        key = (left, right)
        if key not in self.apart:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.apart[key] = parts == [left, right]
        return self.apart[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of a state on a byte: (next state, added tokens)."""
        grown = [(self.tree.get((node, byte)), last, fewer) for node, last, fewer in self.states[state]]
        grown = [part for part in grown if part[0] is not None]
        last, added = next(
            (self.tokens[node], 1 - fewer)
            for node, before, fewer in grown
            if node in self.tokens and (not before or self._stay_apart(before, self.tokens[node]))
        )
        after = (*((node, before, fewer + added) for node, before, fewer in grown), (0, last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], added

    def count(self, word: bytes) -> int:
        if len(self.steps) > _MOST:
            self._restart()
        state = total = 0
        for byte in word:
            step = self.steps.get((state, byte))
            if step is None:
                step = self.steps[state, byte] = self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to a count. Text before its first certain cut (`head`)
    continues what was open before; text after its last (`tail`) stays open.
    A chunk without a certain cut is all head, and its tail is None."""

    head: str
    closed: int
    tail: str | None


class TokenCounter(dict):
    """Counts by a tokenizer file; remembers the counts of words it has met."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model, cutter = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
        special = [token["content"] for token in tokenizer["added_tokens"]]
        if model["type"] != "BPE" or cutter.get("type") != "ByteLevel" or cutter["add_prefix_space"] or tokenizer["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer file")
        if any(regex.search(r"\s", token) for token in special):
            raise ValueError("special tokens with white space are not supported")
        of = _byte_of_symbol()
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.machine = MergeTransducer([tuple(bytes(of[c] for c in part) for part in pair) for pair in merges])
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > _MOST:
            self.clear()
        count = self.machine.count(word.encode())
        if len(word) < 100:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own text is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(part))) for part in parts)

    def chunk_map(self, text: str) -> ChunkMap:
        first, last = _FIRST_CUT.search(text), _LAST_CUT.search(text)
        if not first:
            return ChunkMap(text, 0, None)
        return ChunkMap(text[: first.start()], self.count(text[first.start() : last.start()]), text[last.start() :])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.closed, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.closed, a.tail + b.head)
        return ChunkMap(a.head, a.closed + self.count(a.tail + b.head) + b.closed, b.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        """Tokens of a text from the maps of its chunks, joined in pairs."""
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.count(maps[0].head) + maps[0].closed + self.count(maps[0].tail or "")


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """One compiled tokenizer per worker process."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def token_counts(docs: DataFrame, tokenizer_path: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of `docs` (doc_id, text; other
    columns are not read), as encoding the text without added special tokens
    gives them. The file has to be readable on every executor.

    A null text counts as an empty one, which has no bytes and no tokens; a
    repeated row gives a repeated result; a null doc_id is kept. Texts of more
    than `chunk` code points are dealt over the tasks chunk by chunk.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {doc_id}, n_bytes long, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = counter(tokenizer_path)
        for batch in batches:
            counts = [found.count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = counter(tokenizer_path)
        for batch in batches:
            maps = [found.chunk_map(text.as_py()) for text in batch["text"]]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            yield pa.record_batch(
                [batch[name] for name in ("doc_id", "n_bytes", "row", "part")] + columns,
                ["doc_id", "n_bytes", "row", "part", *ChunkMap._fields],
            )

    def reduce(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").select(ChunkMap._fields).to_pylist()
        total = counter(tokenizer_path).total([ChunkMap(**row) for row in rows])
        return table.slice(0, 1).select(["doc_id", "n_bytes"]).append_column("n_tokens", pa.array([total], pa.int64()))

    is_long = F.length("text") > chunk
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    parts = F.posexplode(F.transform(starts, lambda i: F.substring("text", i * chunk + 1, F.lit(chunk)))).alias("part", "text")
    pieces = rows.where(is_long).withColumn("row", F.monotonically_increasing_id()).select("doc_id", "n_bytes", "row", parts)
    maps = pieces.repartition("row", "part").mapInArrow(
        summarise, f"doc_id {doc_id}, n_bytes long, row long, part int, head string, closed long, tail string"
    )
    return rows.where(~is_long).mapInArrow(count, result).union(maps.groupBy("row").applyInArrow(reduce, result))
