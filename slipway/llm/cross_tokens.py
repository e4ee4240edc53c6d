"""Align the tokens of two tokenizers and count which tokens they link.

Both tokenizers cut one text into byte ranges. Offsets where tokens of both end cut the text
into groups; tokens whose ranges overlap are linked. :func:`align` finds the groups by
skipping along diagonals: while tokens end together one by one, it compares the two arrays of
ends at the present index shift in stretches of doubling length; where they part, it steps to
the next common end and goes on at the new shift.

No token of either tokenizer spans a space that follows a visible character, so a text is
aligned through its distinct words. How many documents link two tokens is counted over the
whole corpus. Documents travel in blocks, and each block asks once for the count of each pair
that it holds, so neither frequent pairs nor the size of the table of pairs burden one task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slipway.llm.ragged import Ragged
from slipway.llm.word_pieces import DistinctWords, blocks, cut_before_spaces, shared
from slipway.session import fresh_dir

#: Links of the documents that travel as one block; bounds the memory of a task.
BLOCK_LINKS = 4_000_000


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups end: for each common end, the number of tokens up to it in A and in B.

    Both lists rise strictly and have the same last value.
    """
    to_a, to_b, a, b, n = [], [], 0, 0, len(ends_a)
    while a < n:
        step = 1
        while step:
            if ends_a[a : a + step] == ends_b[b : b + step]:
                step = min(step, n - a)
                to_a.extend(range(a + 1, a + step + 1))
                to_b.extend(range(b + 1, b + step + 1))
                a, b, step = a + step, b + step, 2 * step if a + step < n else 0
            else:
                step //= 2
        if a < n:
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            a, b = a + 1, b + 1
            to_a.append(a)
            to_b.append(b)
    return to_a, to_b


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in A and in B of all tokens that overlap: each stretch between neighbouring ends lies in one token of either."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    stretches = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(ends_a, stretches), np.searchsorted(ends_b, stretches)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, whose tokens write every byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab()
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(c in byte_of for c in token):
            found[number] = bytes(byte_of[c] for c in token)
    return found


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: its mark for a space is a space, and a byte piece is that byte."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", name)) else name.replace("▁", " ").encode() for name in names]


class AlignedWords(DistinctWords):
    """Groups and links of whole texts between a byte-level BPE (A) and a piece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.length_a, self.length_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.space_b = self.b.piece_to_id("▁")
        super().__init__(most_words=500_000)

    def forget(self) -> None:
        self.pairs, self.counts, self.listed = Ragged(np.int32), Ragged(np.int32), []

    def cut(self, texts: pa.Array) -> pa.ListArray:
        return cut_before_spaces(pc.binary_join_element_wise(" ", texts, ""))

    def learn(self, words: list[str]) -> None:
        """Align the words as one text. Words that a tokenizer doesn't give back unchanged are marked with -1 tokens."""
        found_a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        found_b = [ids or [self.space_b] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]
        unlike = np.zeros(len(words), bool)
        if not self._same("".join(words), chain.from_iterable(found_a), chain.from_iterable(found_b)):
            unlike = np.array([not self._same(*w) for w in zip(words, found_a, found_b)])
            found_a, found_b = ([[] if skip else ids for skip, ids in zip(unlike.tolist(), found)] for found in (found_a, found_b))

        size_a, size_b = (np.fromiter(map(len, found), np.int64, len(found)) for found in (found_a, found_b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(found), np.int64, size.sum()) for found, size in ((found_a, size_a), (found_b, size_b)))
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        to_a, to_b = (np.array([0, *to], np.int32) for to in align(ends_a.tolist(), ends_b.tolist()))
        in_a, in_b = links(ends_a, ends_b)

        # The groups and links of each word end where its tokens do.
        groups, linked = (np.searchsorted(ends, np.cumsum(size_a), "right") for ends in (to_a[1:], in_a + 1))
        n_groups, n_links = (np.diff(ends, prepend=0) for ends in (groups, linked))
        self.pairs.append((ids_a[in_a] * len(self.bytes_b) + ids_b[in_b]).astype(np.int32), n_links)
        counts = np.where(unlike[:, None], -1, np.column_stack([size_a, size_b, n_groups]))
        self.counts.append(counts.ravel().astype(np.int32), np.full(len(words), 3))
        sides = [pc.binary_join(pa.ListArray.from_arrays(pa.array(to), pa.array(ids).cast(pa.string())), ",") for to, ids in ((to_a, ids_a), (to_b, ids_b))]
        text = pc.binary_join_element_wise(pc.binary_join_element_wise(*sides, "|"), ";", "")
        by_word = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], groups]).astype(np.int32)), text)
        self.listed += pc.binary_join(by_word, "").cast(pa.binary()).to_pylist()

    def _same(self, text: str, ids_a: Iterable[int], ids_b: Iterable[int]) -> bool:
        """Whether the tokens of both give the text back."""
        return b"".join(map(self.bytes_a.__getitem__, ids_a)) == text.encode() == b"".join(map(self.bytes_b.__getitem__, ids_b))

    def documents(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
        """Per text: numbers of A tokens, B tokens and groups, the hash of its groups, and the pairs of ids it links (A id times B's size, plus B id)."""
        for block in blocks(texts):
            words, per_text = self.entries(block)
            pairs, pair_ends = self.pairs.take(words)
            counts = self.counts.values[: self.counts.n_values].reshape(-1, 3)[words]
            numbers, ends = words.tolist(), np.cumsum(per_text)
            empty = (pc.binary_length(block).fill_null(0).to_numpy(zero_copy_only=False) == 0).tolist()
            for i, end in enumerate(ends.tolist()):
                start = end - int(per_text[i])
                if empty[i] or (counts[start:end] < 0).any():
                    yield np.zeros(3, np.int64), "", pairs[:0]
                    continue
                digest = hashlib.sha256()
                for at in range(start, end, 100_000):
                    part = b"".join(map(self.listed.__getitem__, numbers[at : min(at + 100_000, end)]))
                    digest.update(part if at + 100_000 < end else part[:-1])
                yield counts[start:end].sum(0, dtype=np.int64), digest.hexdigest(), pairs[pair_ends[start - 1] if start else 0 : pair_ends[end - 1]]


def _store_alignments(docs: DataFrame, path_a: str, path_b: str, folder: str, block_links: int) -> None:
    """Write each document's figures with its distinct pairs of ids, their counts in it, and the number of its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = shared(AlignedWords, path_a, path_b)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = []
            for (n_a, n_b, n_groups), digest, found in words.documents(batch.column("text")):
                pairs, times = np.unique(found, return_counts=True)
                if held and held + len(pairs) > block_links:
                    block, held = block + 1, 0
                held += len(pairs)
                rows.append((block, n_a, n_b, n_groups, len(found), digest, pairs.tobytes(), times.astype(np.int32).tobytes()))
            if rows:
                block_of, n_a, n_b, n_groups, n_links, digests, pairs, times = zip(*rows)
                numbers = [pa.array(c, pa.int64()) for c in (block_of, n_a, n_b, n_groups, n_links)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *numbers, pa.array(digests), pa.array(pairs, pa.binary()), pa.array(times, pa.binary())],
                    ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    docs.select("doc_id", "text").mapInArrow(run, columns).write.option("compression", "zstd").parquet(folder)


def _pairs_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: how many of its documents link each pair. A block can come in several parts."""

    def counted(block: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n_docs = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n_docs)], ["block", "pair", "n_docs"])

    open_block, parts = None, []
    for batch in batches:
        for block, pairs in zip(batch.column("block").to_pylist(), batch.column("pairs").to_pylist()):
            if block != open_block and parts:
                yield counted(open_block, parts)
                parts = []
            open_block = block
            parts.append(np.frombuffer(pairs, np.int32))
    if parts:
        yield counted(open_block, parts)


def _look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document of a block: links whose pair is the A id's commonest, and the sum of all links' counts."""
    pairs = answers.column("pair").to_numpy()
    order = np.argsort(pairs)
    pairs, n_docs, best = pairs[order], answers.column("n_docs").to_numpy()[order], answers.column("best").to_numpy()[order]
    n_best, count_sum = [], []
    for held, times in zip(docs.column("pairs"), docs.column("times")):
        at = np.searchsorted(pairs, np.frombuffer(held.as_buffer(), np.int32))
        often = np.frombuffer(times.as_buffer(), np.int32).astype(np.int64)
        n_best.append(int(often[best[at]].sum()))
        count_sum.append(int(often @ n_docs[at]))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    kept = kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
    return kept.append_column("groups_sha256", docs.column("groups_sha256"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align a byte-level BPE of the tokenizers library (A) with a sentencepiece model (B) on each document.

    Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (token
    pairs that overlap), ``n_best`` (links whose pair of ids is linked in the most documents
    among the pairs of its A id, ties included), ``count_sum`` (over the links, how many
    documents link their pair) and ``groups_sha256`` (of the ids group by group).

    Texts are read with a space in front, and strings of special tokens in them are plain
    text. Null and empty texts, and those that the tokens of a tokenizer don't give back
    unchanged, have no tokens: zeros and an empty hash. Rows are counted one by one, so
    repeated rows count twice, and other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    folder = fresh_dir(spark, "aligned-tokens")
    _store_alignments(docs, path_a, path_b, folder, block_links)
    stored = spark.read.parquet(folder)
    asked = stored.select("block", "pairs").mapInArrow(_pairs_by_block, "block long, pair int, n_docs long")
    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    counts = asked.groupBy("pair").agg(F.sum("n_docs").alias("n_docs")).withColumn("a", F.expr(f"pair div {size_b}"))
    ranked = counts.select("pair", "n_docs", (F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))).alias("best"))
    answers = asked.select("block", "pair").join(ranked, "pair")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_look_up, columns)
