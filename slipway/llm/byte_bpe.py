"""Byte-level BPE encoding and decoding by recursive DuckDB queries.

Every task keeps a DuckDB connection in its own process. The tokens of each distinct word
stand in rows of (word, position, token) that are joined to the merge table; each step of
the recursion contracts the leftmost pair of the lowest rank of every word, until no pair
of a word can merge. An ordered aggregation over the final rows gives the ids of the word
and the text that they decode to. Documents are put together from their words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from slipway.llm.ragged import Ragged
from slipway.llm.word_pieces import DistinctWords, blocks, cut_before_spaces, shared

#: How the texts were split when the vocabularies of this family were made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"

#: Further places where SPLIT always parts a text: after letters, before a line break, and
#: after a single one. Words then come without the signs around them, so fewer are distinct.
CUTS = (("([!-~À-ɏ])\n", "\\1\0\n"), (f"([{LATIN}])([!-@\\[-`{{-~])", "\\1\0\\2"), (f"\\x00\n([{LATIN}])", "\0\n\0\\1"))

#: Words that SPLIT keeps in one piece.
ONE_PIECE = f"^ ?[{LATIN}]+$"

#: Pieces of more bytes use the query that contracts all equal pairs in one step.
LONG_PIECE = 64

#: Bytes of text that are put together at a time; each takes about thirty bytes of memory meanwhile.
DECODED_BYTES = 2_000_000

#: One pair of each piece per step: the leftmost of the lowest rank. A token's place is its
#: piece and its position in one number, so that one sort brings the neighbours together.
LEFTMOST = """
WITH RECURSIVE merging(done, place, tok) AS (
    SELECT false, piece::BIGINT << 32 | pos, tok FROM bytes
    UNION ALL (
    WITH neighbours AS (
        SELECT place, tok, lead(tok) OVER along AS next_tok, lead(place) OVER along AS next_place, lag(place) OVER along AS place_before
        FROM merging WHERE NOT done WINDOW along AS (ORDER BY place)),
    ranked AS (
        SELECT place, tok, place_before, merged FROM neighbours LEFT JOIN merges
        ON pair = CASE WHEN next_place >> 32 = place >> 32 THEN tok::BIGINT << 32 | next_tok END),
    chosen AS (
        SELECT place >> 32 AS piece, min(merged::BIGINT << 32 | (place & 4294967295)) AS lowest,
            piece << 32 | (lowest & 4294967295) AS pick
        FROM ranked GROUP BY place >> 32)
    SELECT pick IS NULL, place, CASE WHEN pick = place THEN merged ELSE tok END
    FROM ranked JOIN chosen ON piece = place >> 32
    WHERE pick IS NULL OR place_before IS DISTINCT FROM pick)
)
SELECT place >> 32 AS piece, list(tok ORDER BY place) AS ids, unhex(string_agg(hex(token), '' ORDER BY place)) AS decoded
FROM merging JOIN vocabulary ON id = tok
WHERE done GROUP BY place >> 32 ORDER BY piece
"""

#: The same result in fewer steps for long pieces: every pair of the lowest rank at once, and
#: in a run of overlapping ones every other, from the left.
ALL_LOWEST = """
WITH RECURSIVE merging(done, piece, pos, tok) AS (
    SELECT false, piece, pos, tok FROM bytes
    UNION ALL (
    WITH pairs AS (
        SELECT piece, pos, tok, lead(tok) OVER along AS next_tok, row_number() OVER along AS n
        FROM merging WHERE NOT done WINDOW along AS (PARTITION BY piece ORDER BY pos)),
    ranked AS (
        SELECT pairs.*, merged, min(merged) OVER (PARTITION BY piece) AS lowest
        FROM pairs LEFT JOIN merges ON pair = tok::BIGINT << 32 | next_tok),
    runs AS (
        SELECT *, n - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN n END) OVER (PARTITION BY piece ORDER BY n), 0) AS in_run
        FROM ranked),
    picked AS (SELECT *, lowest IS NOT NULL AND in_run % 2 = 1 AS pick FROM runs),
    kept AS (SELECT *, coalesce(lag(pick) OVER (PARTITION BY piece ORDER BY n), false) AS taken FROM picked)
    SELECT lowest IS NULL, piece, pos, CASE WHEN pick THEN merged ELSE tok END FROM kept WHERE NOT taken)
)
SELECT piece, list(tok ORDER BY pos) AS ids, unhex(string_agg(hex(token), '' ORDER BY pos)) AS decoded
FROM merging JOIN vocabulary ON id = tok
WHERE done GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line) and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(DistinctWords):
    """Ids and decoded bytes of whole texts."""

    #: Each step of the recursion reads the merge table once for all words of a group.
    GROUP = 40_000

    def __init__(self, ranks_path: str, split: str = SPLIT):
        ranks, self.split = read_ranks(ranks_path), regex.compile(split)
        self.tokens, self.token_ids = pa.array(ranks, pa.binary()), np.fromiter(ranks.values(), np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.con = duckdb.connect(config={"threads": 1})
        self._table("merges", pair=first << 32 | second, merged=merged.astype(np.int32))
        self._table("vocabulary", id=self.token_ids, token=self.tokens)
        super().__init__(most_words=600_000)

    def _table(self, table: str, **columns) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE TABLE {table} AS SELECT * FROM given")
        self.con.unregister("given")

    def forget(self) -> None:
        self.ids, self.decoded = Ragged(np.int32), Ragged(np.uint8)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        return cut_before_spaces(texts, CUTS if self.split.pattern == SPLIT else ())

    def learn(self, words: list[str]) -> None:
        single = pc.match_substring_regex(pa.array(words, pa.string()), ONE_PIECE).to_pylist() if self.split.pattern == SPLIT else [False] * len(words)
        pieces = [[w] if one else self.split.findall(w) for w, one in zip(words, single)]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = pa.array([p for found in pieces for p in found], pa.string()).cast(pa.binary())
        whole = pc.index_in(raw, self.tokens)
        known, new = whole.is_valid().to_numpy(zero_copy_only=False), raw.filter(whole.is_null()).dictionary_encode()
        # Ids and decoded bytes of pieces that are one token, of new short ones and of new long ones; then in the order of the words.
        single_ids = self.token_ids[whole.drop_null().to_numpy()]
        ids = [pa.ListArray.from_arrays(np.arange(len(single_ids) + 1, dtype=np.int32), pa.array(single_ids))]
        decoded = [raw.filter(whole.is_valid())]
        long = pc.binary_length(new.dictionary).to_numpy() > LONG_PIECE
        place, done = np.zeros(len(long), np.int64), len(single_ids)
        for query, group in ((LEFTMOST, np.flatnonzero(~long)), (ALL_LOWEST, np.flatnonzero(long))):
            if len(group):
                found = self._merge(query, new.dictionary.take(pa.array(group)).to_pylist())
                ids.append(found.column("ids").combine_chunks().cast(pa.list_(pa.int32())))
                decoded.append(found.column("decoded").combine_chunks().cast(pa.binary()))
                place[group] = np.arange(done, done + len(group))
                done += len(group)
        order = np.zeros(len(raw), np.int64)
        order[known], order[~known] = np.arange(len(single_ids)), place[new.indices.to_numpy()]
        ids, decoded = (pa.concat_arrays(parts).take(pa.array(order)) for parts in (ids, decoded))
        owner = np.repeat(np.arange(len(words)), counts)
        per_word = [np.bincount(owner, size.to_numpy(), len(words)).astype(np.int64) for size in (pc.list_value_length(ids), pc.binary_length(decoded))]
        self.ids.append(ids.flatten().to_numpy(), per_word[0])
        self.decoded.append(np.frombuffer(b"".join(decoded.to_pylist()), np.uint8), per_word[1])

    def _merge(self, query: str, pieces: list[bytes]) -> pa.Table:
        """``piece``, ``ids`` and ``decoded`` of each piece, in their order."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        pos = (np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        self.con.register("bytes", pa.table({"piece": piece, "pos": pos, "tok": self.of_byte[flat]}))
        found = self.con.sql(query).to_arrow_table()
        self.con.unregister("bytes")
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Lists of token ids and the texts decoded from them, for a block of texts at a time (null: empty)."""
        for block in blocks(texts, DECODED_BYTES):
            words, per_text = self.entries(block)
            ends = np.cumsum(per_text)
            ids, id_ends = self.ids.take(words)
            decoded, byte_ends = self.decoded.take(words)
            cuts = [np.concatenate([[0], e])[np.concatenate([[0], ends])].astype(np.int32) for e in (id_ends, byte_ends)]
            yield (
                pa.ListArray.from_arrays(pa.array(cuts[0]), pa.array(ids)),
                pa.StringArray.from_buffers(len(block), pa.py_buffer(cuts[1]), pa.py_buffer(decoded)),
            )


def encode_texts(docs: DataFrame, ranks_path: str, split: str = SPLIT) -> DataFrame:
    """``doc_id``, ``ids`` (the byte-level BPE ids of the whole text) and ``decoded`` (the text that those ids give).

    Special tokens in a text are ordinary text. Null and empty texts have no ids. Rows are
    encoded one by one, so repeated rows and null ids stay as they are, and other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared(BytePairs, ranks_path, split)
        for batch in batches:
            start = 0
            for ids, decoded in pairs.encode(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(ids)), ids, decoded], ["doc_id", "ids", "decoded"])
                start += len(ids)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
