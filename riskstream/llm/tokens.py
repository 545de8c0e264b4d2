"""Token ids of many texts, with each different word of a batch encoded once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters and then ASCII characters that no token joins with them.
_PARTS = r"^(?P<letters>\pL*)(?P<rest>(?:[!-&(-@\[-`{-~][!-~]*)?)$"
_AT_ONCE = 1024  # words of letters that are encoded as one text


def _chosen(values: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of values that lie in a row, the chosen ones in a row and where
    each of them starts and the last one ends."""
    starts, sizes = np.cumsum(lengths) - lengths, lengths[runs]
    ends = np.append(0, np.cumsum(sizes))
    kind = np.int32 if max(len(values), ends[-1]) < 1 << 31 else np.int64
    places = np.repeat((starts[runs] - ends[:-1]).astype(kind), sizes)
    places += np.arange(ends[-1], dtype=kind)
    return values[places], ends


class WordEncoder:
    """Encodes texts as a tokenizer file of the word kind does.

    That kind drops white space and never lets a token cross it, and it cuts
    between letters and other characters. So a text's ids are those of its
    words in a row, and a word's those of its letters and of the rest. Ids come
    as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words in a row, and how many each word has."""
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters. Each is one unit of the tokenizer, which
        ends with the first end-of-word token; so they are encoded as one text."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_each(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        texts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = texts.flatten().dictionary_encode()
        names = words.dictionary
        parts = pc.extract_regex(names, _PARTS)
        # The lower-case form of this letter isn't one letter.
        simple = pc.and_(parts.is_valid(), pc.invert(pc.match_substring(names, "İ")))
        letters = pc.if_else(simple, pc.struct_field(parts, "letters"), "").dictionary_encode()
        rest = pc.if_else(simple, pc.struct_field(parts, "rest"), names).dictionary_encode()

        alike = letters.dictionary.to_pylist()
        empty = alike.index("") if "" in alike else -1
        if empty >= 0:
            alike[empty] = "a"  # stands in, so that each has an end
        found = [self._encode_letters(alike[k : k + _AT_ONCE]) for k in range(0, len(alike), _AT_ONCE)]
        found.append(self._encode_each(rest.dictionary.to_pylist()))
        ids, lengths = (np.concatenate(column) for column in zip(*found, strict=True))
        units = np.column_stack([letters.indices.to_numpy(), rest.indices.to_numpy() + len(alike)])
        if empty >= 0:
            none = len(lengths)  # a unit without ids
            lengths = np.append(lengths, 0)
            units[units[:, 0] == empty, 0] = none
        ids, ends = _chosen(ids, lengths, units.ravel())
        ids, ends = _chosen(ids, np.diff(ends[::2]), words.indices.to_numpy())
        raw, borders = ids.tobytes(), (ends[texts.offsets.to_numpy()] * 4).tolist()
        return [raw[a:b] for a, b in zip(borders, borders[1:])]


def slices(sizes: list[int], most: int = 3_000_000) -> Iterator[slice]:
    """Cuts texts of these sizes into parts of about `most` bytes, which keeps
    the memory of encoding a part small."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
