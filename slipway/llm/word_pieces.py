"""Tokenize texts through their distinct words.

For tokenizers that drop white space, no token spans a space, so the ids of a text are the
ids of its space-separated words one after another. :class:`WordPieces` cuts texts into
words with Arrow, runs the tokenizers library once per distinct word and looks the rest up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slipway.llm.ragged import Ragged

#: Texts with these are cut at white space alone: "<|" may open a special token, whose case
#: matters, and a combining mark may join the letter before it.
FRAGILE = "<\\||[̀-ͯ]"

#: Bytes of text that are cut into words at a time; bounds the memory of a task.
BLOCK_BYTES = 8_000_000


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer text has a slice of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(int(np.searchsorted(sizes, done + size, "right")), start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def cut_before_spaces(texts: pa.Array, more_cuts: tuple[tuple[str, str], ...] = ()) -> pa.ListArray:
    """Each text in pieces that start at a space after a visible character, where byte-level splits and piece models always part a text.

    ``more_cuts`` are further patterns, each with a replacement that puts a NUL where texts are
    cut too. A text that holds a NUL itself is one piece.
    """
    marked = pc.match_substring(texts, "\0")
    if pc.any(marked).as_py():
        parts = [[t] if m else cut_before_spaces(pa.array([t]), more_cuts)[0].as_py() for t, m in zip(texts.to_pylist(), marked.to_pylist())]
        return pa.array(parts, pa.list_(pa.string()))
    for pattern, cut in (("([!-~À-ɏ]) ", "\\1\0 "), *more_cuts):
        texts = pc.replace_substring_regex(texts, pattern, cut)
    return pc.split_pattern(texts, "\0")


class DistinctWords:
    """Remembers a number for each distinct word; subclasses keep what they learn under it.

    ``most_words`` bounds the words remembered; past it the memory starts afresh, which
    costs time and changes no result.
    """

    #: Words that are learned together.
    GROUP = 10_000

    def __init__(self, most_words: int = 1_000_000):
        self.most_words = most_words
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start an empty memory."""
        raise NotImplementedError

    def learn(self, words: list[str]) -> None:
        """Add what is to be kept of new words, in this order."""
        raise NotImplementedError

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """The words of each text."""
        raise NotImplementedError

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of all texts in order, and how many words each text has."""
        split = self.cut(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        numbers = self._numbers(words.dictionary.to_numpy(zero_copy_only=False))
        return numbers[words.indices.to_numpy()], pc.list_value_length(split).to_numpy()

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        numbers = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = words[numbers < 0]
        if len(new) and len(self.known) and len(self.known) + len(new) > self.most_words:
            self.known = {}
            self.forget()
            return self._numbers(words)
        for at in range(0, len(new), self.GROUP):
            group = new[at : at + self.GROUP].tolist()
            self.learn(group)
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
        if len(new):
            numbers[numbers < 0] = np.arange(len(self.known) - len(new), len(self.known))
        return numbers


class WordPieces(DistinctWords):
    """Token ids, or only token counts, of whole texts by a tokenizer of the tokenizers library."""

    def __init__(self, tokenizer_path: str, keep_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.keep_ids = keep_ids
        super().__init__()

    def forget(self) -> None:
        self.pieces = Ragged(np.uint32)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        if self.lower:
            tidy = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,;:!?])", "\\1 \\2")
            texts = pc.if_else(pc.match_substring_regex(texts, FRAGILE), texts, tidy)
        for space in "\n\t\r":
            texts = pc.replace_substring(texts, space, " ")
        return pc.split_pattern(texts, " ")

    def learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter((i for e in found for i in e.ids), np.uint32, int(sizes.sum())) if self.keep_ids else np.zeros(0, np.uint32)
        self.pieces.append(ids, sizes)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text (null: none)."""
        parts = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            words, per_text = self.entries(block)
            owner = np.repeat(np.arange(len(block)), per_text)
            parts.append(np.bincount(owner, self.pieces.sizes[words], len(block)).astype(np.int64))
        return np.concatenate(parts)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, in order (null: none)."""
        for block in blocks(texts):
            words, per_text = self.entries(block)
            ids, ends = self.pieces.take(words)
            yield from np.split(ids, np.concatenate([[0], ends])[np.cumsum(per_text)][:-1])


_held: dict[tuple, DistinctWords] = {}


def forget_words() -> None:
    """Free what :func:`shared` holds in this process, for tasks that need their memory for something else."""
    _held.clear()


def shared(kind: type[DistinctWords], *settings) -> DistinctWords:
    """The one memory of words of this process, shared by the tasks that a worker runs in turn.

    Another kind takes its place, so a worker that serves several jobs holds one at a time.
    """
    if (kind, settings) not in _held:
        _held.clear()
        _held[kind, settings] = kind(*settings)
    return _held[kind, settings]
