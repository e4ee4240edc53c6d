"""Passages that repeat across documents, with small edits, by collinear chaining.

Documents share seeds: runs of ``SEED`` words whose hash is the smallest among ``SPREAD``
neighbouring runs, so that any exact repeat of ``SPREAD + SEED - 1`` words holds one. Every
seed is joined to its first document and to the one before its own, which keeps the matches
in proportion to the seeds however often a passage repeats. Seeds leave no word out between
them, so matches in a row prove an exact repeat. Where shared seeds lead to no such repeat of
full length, because their earlier holders hold only parts of it, every window of full length
is joined to its own first holder. Where texts part after half a window and meet again, the
windows around that place are also joined with one word left out, which finds the earlier text
that differs in that word. The ordered matches of two documents are chained under a
gap cost with a Fenwick tree, and the words of each chain are aligned to find where the
passage starts and ends and how alike both sides are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipway.llm.simhash import runs
from slipway.llm.word_pieces import blocks, forget_words
from slipway.operators.spread import with_key_aggregate
from slipway.session import ensure_checkpoint_dir, fresh_dir

#: Words of the shingles that the likeness of two passages is measured by.
SHINGLE = 5

#: Words of a seed. No fewer than SPREAD, so that neighbouring seeds touch.
SEED = 13

#: Neighbouring runs of words of which one becomes a seed. Two passages of 50 words with a
#: likeness of 0.8 share 24 words in a row at least, and those hold a seed.
SPREAD = 12

#: Holders of a seed among which the one before each is looked up; more are dealt into several groups.
HOLDERS = 1_000

#: Words of the pieces in which texts are fetched for alignment.
PIECE = 64

#: Bytes of text that are cut into words at a time. Their arrays take many times as much.
BLOCK_BYTES = 1_000_000

#: Side of the whole half of a window on which an edit stands; AGAIN is added if it says the last word of that side again.
BEHIND, AHEAD, AGAIN = 0, 1, 2

#: Score lost for each word that a chain leaves out on either side.
GAP_COST = 0.25

WORD = re.compile(r"[^ \n\t\r]+")


EMPTY = np.uint64(xxhash.xxh64_intdigest(""))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of the texts, and the number of words of each text; A-Z count as a-z.

    Each distinct word is hashed once per call and not remembered: hashing it anew is quick,
    while the words of a whole table would fill the memory of every worker.
    """
    texts = pc.ascii_lower(texts.fill_null(""))
    for space in "\n\t\r":
        texts = pc.replace_substring(texts, space, " ")
    split = pc.split_pattern(texts, " ")
    words = split.flatten().dictionary_encode()
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    hashes = distinct[words.indices.to_numpy()]
    real = hashes != EMPTY
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return hashes[real], np.bincount(owner[real], minlength=len(texts))


def shingle_hashes(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``width`` words."""
    n = max(len(words) - width + 1, 0)
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        mixed ^= mixed >> np.uint64(29)
    return mixed


class GappedHashes:
    """Hashes of runs of words without one in their middle, from sums over all words before each place."""

    def __init__(self, words: np.ndarray):
        factor = 0x9E3779B97F4A7C15
        power, self.back = (np.cumprod(np.full(len(words) + 1, f, np.uint64)) for f in (factor, pow(factor, -1, 2**64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:-1], dtype=np.uint64)])

    def at(self, starts: np.ndarray, size: int, before: int, more: int) -> np.ndarray:
        """A hash of ``size`` words from each start on, ``before`` of them ahead of the gap, which holds ``more`` words (0 or 1).

        The word in the gap does not count in the hash, so that runs with and without one meet.
        """
        gap, rest, end = starts + before, starts + before + more, starts + size + more
        left = (self.sums[gap] - self.sums[starts]) * self.back[starts]
        right = (self.sums[end] - self.sums[rest]) * self.back[rest]
        mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + right + np.uint64(size * 65_536 + before)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


def seed_places(words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of texts laid end to end: hash, text and word position in the text.

    A seed that a text holds several times also gets a hash for each further occurrence, so
    that in texts which repeat themselves the second matches the second.
    """
    hashes = shingle_hashes(words, SEED)
    ends = np.cumsum(per_text)
    text = np.repeat(np.arange(len(per_text)), per_text)[: len(hashes)]
    inside = np.arange(len(hashes)) + SEED <= ends[text]
    ranked = np.where(inside, hashes, np.iinfo(np.uint64).max)
    padded = np.concatenate([ranked, np.full(SPREAD - 1, np.iinfo(np.uint64).max)])
    least = np.lib.stride_tricks.sliding_window_view(padded, SPREAD).min(1) if len(ranked) else ranked
    chosen = np.zeros(len(ranked), bool)
    for i in range(min(SPREAD, len(ranked))):
        chosen[i:] |= ranked[i:] == least[: len(ranked) - i]
    at = np.flatnonzero(chosen & inside)
    found, text = hashes[at], text[at]
    order = np.lexsort((at, found, text))
    new = np.concatenate([[True], (found[order][1:] != found[order][:-1]) | (text[order][1:] != text[order][:-1])])[: len(at)]
    places = np.arange(len(at))
    nth = np.zeros(len(at), np.uint64)
    nth[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    again = np.flatnonzero(nth)
    numbered = (found[again] ^ nth[again]) * np.uint64(0x9E3779B97F4A7C15)
    at = at - (ends - per_text)[text]
    return np.concatenate([found, numbered]), np.concatenate([text, text[again]]), np.concatenate([at, at[again]])


def seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``doc_id`` and word position ``at`` of every seed of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text"), BLOCK_BYTES):
                found, text, at = seed_places(*word_hashes(texts))
                ids = batch.column("doc_id").slice(start, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), ids, pa.array(at.astype(np.int32))], ["seed", "doc_id", "at"])
                start += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "seed long, doc_id long, at int")


class PrefixMaximum:
    """Fenwick tree: the largest value stored at a place or before it, with its owner."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: float, owner: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, owner))
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        """The maximum over places ``0`` to ``place - 1``; owner -1 if nothing positive is there."""
        found = (0.0, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def anchors(at: np.ndarray, ref_at: np.ndarray) -> np.ndarray:
    """Matches that touch at equal distances as one anchor, an exact repeat: rows of start, end, start in the other text."""
    shift = ref_at - at
    order = np.lexsort((at, shift))
    at, shift = at[order], shift[order]
    new = np.flatnonzero((shift[1:] != shift[:-1]) | (at[1:] - at[:-1] > SEED)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(at)]]) - 1
    found = np.column_stack([at[first], at[last] + SEED, at[first] + shift[first]])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def without_echoes(found: np.ndarray) -> np.ndarray:
    """Anchors without those of one seed that lie in the middle of words said over and over.

    There a text matches one place of the other again every few words, and neither side of such a
    match can go on further than at the first or the last one. Full windows are searched anyway.
    """
    if len(found) < 3:
        return found
    order = np.lexsort((found[:, 0], found[:, 2]))
    start, end, ref = found[order].T
    single = end - start == SEED
    follows = np.zeros(len(found) + 1, bool)
    follows[1:-1] = single[1:] & single[:-1] & (ref[1:] == ref[:-1]) & (start[1:] - start[:-1] <= SEED)
    return found[np.sort(order[~(follows[1:] & follows[:-1])])]


def chains(found: np.ndarray) -> list[np.ndarray]:
    """Anchors that follow each other in both texts, joined where the words they add outweigh the gap. Best chains first, no anchor twice."""
    if len(found) == 1:
        return [found]
    start, end, ref = found.T
    ref_end = ref + end - start
    places = sorted(set(ref_end.tolist()))
    place_of = {value: i for i, value in enumerate(places)}
    tree, score, before = PrefixMaximum(len(places)), np.zeros(len(found)), np.full(len(found), -1)
    closing, closed = np.argsort(end, kind="stable"), 0
    for j in range(len(found)):
        while closed < len(found) and end[closing[closed]] <= start[j]:
            i = closing[closed]
            # The part of the gap cost that depends on the earlier anchor goes into the tree.
            tree.put(place_of[ref_end[i]], score[i] + GAP_COST * float(end[i] + ref_end[i]), int(i))
            closed += 1
        value, i = tree.upto(bisect_right(places, ref[j]))
        gain = value - GAP_COST * float(start[j] + ref[j])
        score[j] = end[j] - start[j]
        if i >= 0 and gain > 0:
            score[j] += gain
            before[j] = i
    used, result = np.zeros(len(found), bool), []
    for j in np.argsort(-score, kind="stable"):
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append(j)
            j = before[j]
        if chain:
            result.append(found[chain[::-1]])
    return result


def open_windows(at: np.ndarray, own: np.ndarray, exact: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` words start that may repeat, though no exact repeat found so far holds them: rows of first and last start.

    ``at`` has the places of shared seeds, ``own`` says which of them no earlier place holds.
    A window whose seeds are all its own is left out: later copies of it are led here by them.
    Windows of which only one half may be shared are among them, as one word may differ in the other.
    """
    places, group = np.unique(at, return_inverse=True)
    borrowed = np.bincount(group, ~own, len(places)) > 0
    length = int(places[-1]) + SEED + SPREAD
    new = np.flatnonzero(np.diff(places) > SPREAD) + 1
    first, last = places[np.concatenate([[0], new])], places[np.concatenate([new, [len(places)]]) - 1]
    # Changes of how many stretches of shared seeds, and how many exact repeats, hold the window from a place on.
    shared_by, held_by = np.zeros(length + 1, np.int64), np.zeros(length + 1, np.int64)
    start, stop = np.maximum(first - SPREAD + 1, 0), last + SEED + SPREAD - size
    np.add.at(shared_by, start[stop > start], 1)
    np.add.at(shared_by, stop[stop > start], -1)
    long = exact[exact[:, 1] - exact[:, 0] >= size]
    np.add.at(held_by, long[:, 0], 1)
    np.add.at(held_by, long[:, 1] - size + 1, -1)
    seeds_before = np.concatenate([[0], np.cumsum(np.bincount(places, borrowed, length))])
    starts = np.arange(length)
    any_borrowed = seeds_before[np.clip(starts + max(size - SEED + 1, 1), 0, length)] > seeds_before[starts]
    # A half without the changed word holds a seed among its first runs of words.
    second = max(size - 2 * SEED, 0)
    half_borrowed = np.zeros(length, bool)
    for low, high in ((0, SPREAD), (second, second + SPREAD + 1)):
        half_borrowed |= seeds_before[np.clip(starts + high, 0, length)] > seeds_before[np.clip(starts + low, 0, length)]
    wanted = (np.cumsum(held_by)[:-1] == 0) & ((np.cumsum(shared_by)[:-1] > 0) & any_borrowed | half_borrowed)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], wanted, [False]])))
    return np.column_stack([edges[::2], edges[1::2] - 1])


SPAN = pa.schema([("doc_id", pa.int64()), ("ref_id", pa.int64()), *((name, pa.int32()) for name in ("start", "end", "ref_start", "ref_end"))])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of ``size``; a batch for every few rows would cost more than finding them."""
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def chained(matches: DataFrame, least_words: int) -> DataFrame:
    """Chains between a document and earlier ones: the spans of both in words.

    Rows without ``ref_id`` tell where the windows of :func:`open_windows` start. A chain inside
    an exact repeat of full length that is already reported is left out. Texts that say the same
    words over and over match themselves at every distance, which makes many such chains.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group in runs(batches, ["doc_id"], least=1):
            doc, at, ref_at, refs = group["doc_id"][0], group["at"].astype(np.int64), group["ref_at"].astype(np.int64), group["ref_id"]
            exact = np.zeros((0, 3), np.int64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(refs)) + 1, [len(refs)]]).tolist()
            for a, b in zip(edges[:-1], edges[1:]):
                if refs[a] == doc:
                    continue
                for chain in chains(without_echoes(anchors(at[a:b], ref_at[a:b]))):
                    start, end, ref, ref_end = chain[0][0], chain[-1][1], chain[0][2], chain[-1][2] + chain[-1][1] - chain[-1][0]
                    if not ((exact[:, 0] <= start) & (exact[:, 1] >= end)).any():
                        yield doc, refs[a], start, end, ref, ref_end
                        repeats = chain[chain[:, 1] - chain[:, 0] >= least_words]
                        exact = np.concatenate([exact, repeats]) if len(repeats) else exact
            for start, end in open_windows(at, (refs == doc) & (at == ref_at), exact, least_words).tolist():
                yield doc, None, start, end, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(rows_of(batches), SPAN)

    columns = "doc_id long, ref_id long, start int, end int, ref_start int, ref_end int"
    return matches.repartition("doc_id").sortWithinPartitions("doc_id", "ref_id", "at").mapInArrow(run, columns)


def pieces(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Word hashes of the ``wanted`` (``doc_id``, ``piece``) parts of the texts, :data:`PIECE` words each.

    A wanted row with ``first`` and ``last`` asks for the windows of ``size`` words that start
    there. They come as rows without ``piece``: the words of ``starts`` windows in a row, the first ``at``, and one word more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text"), BLOCK_BYTES):
                words, per_text = word_hashes(texts)
                rows = []
                for i, (end, n) in enumerate(zip(np.cumsum(per_text).tolist(), per_text.tolist())):
                    raw = words[end - n : end]
                    rows += [(start + i, p, None, None, raw[p * PIECE : (p + 1) * PIECE].tobytes()) for p in batch.column("pieces")[start + i].as_py() if p * PIECE < n]
                    for w in batch.column("windows")[start + i].as_py():
                        rows.append((start + i, None, w["first"], w["last"] - w["first"] + 1, raw[w["first"] : w["last"] + size + 1].tobytes()))
                row, piece, at, starts, hashes = zip(*rows) if rows else ((), (), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(at, pa.int32()), pa.array(starts, pa.int32()), pa.array(hashes, pa.binary())],
                    ["doc_id", "piece", "at", "starts", "words"],
                )
                start += len(texts)

    window = F.when(F.col("first").isNotNull(), F.struct("first", "last"))
    lists = wanted.groupBy("doc_id").agg(F.collect_set("piece").alias("pieces"), F.collect_set(window).alias("windows"))
    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(run, "doc_id long, piece int, at int, starts int, words binary")


def of_several(placed: DataFrame, key: str, path: str, also: Column | None = None) -> DataFrame:
    """The rows of ``placed`` whose ``key`` stands in several documents, stored under ``path``; ``also`` is a further condition on all rows of a key.

    Most keys stand in one alone. They go before anything wider than a key and an id is shuffled.
    """
    several = F.min("doc_id") < F.max("doc_id")
    held = placed.groupBy(key).agg((several if also is None else several & also).alias("several")).where("several")
    return stored(placed.join(stored(held.select(key), f"{path}-keys"), key, "left_semi"), path)


def window_repeats(found: DataFrame, size: int, path: str) -> DataFrame:
    """Spans of the windows in ``found`` (``doc_id``, ``at``, ``starts``, ``words``) that an earlier document holds too, each with its first holder.

    Windows that several documents hold are stored under ``path`` on the way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                hashes = [shingle_hashes(np.frombuffer(w, np.uint64), size)[:n] for w, n in zip(some.column("words").to_pylist(), some.column("starts").to_pylist())]
                lengths = [len(h) for h in hashes]
                doc, at = (np.repeat(some.column(name).to_numpy(), lengths) for name in ("doc_id", "at"))
                at = at + np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(doc), pa.array(at)], ["window", "doc_id", "at"])

    placed = of_several(found.mapInArrow(run, "window long, doc_id long, at int"), "window", path)
    first = placed.groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    matches = placed.join(first, "window").where("doc_id > first.doc_id").select("doc_id", "at", F.col("first.doc_id").alias("ref_id"), (F.col("first.at") - F.col("at")).alias("shift"))
    side = ["doc_id", "ref_id", "shift"]
    # Windows that follow each other on both sides have the same distance to their number.
    row = F.col("at") - F.row_number().over(Window.partitionBy(*side).orderBy("at"))
    spans = matches.withColumn("row", row).groupBy(*side, "row").agg(F.min("at").alias("start"), (F.max("at") + size).alias("end"))
    return spans.select("doc_id", "ref_id", "start", "end", (F.col("start") + F.col("shift")).alias("ref_start"), (F.col("end") + F.col("shift")).alias("ref_end"))


def edited_repeats(found: DataFrame, exact: DataFrame, size: int, path: str) -> DataFrame:
    """Spans of the windows in ``found`` that an earlier document holds with one word changed, added or missing, each with its first such holder.

    Windows inside the ``exact`` repeats are left out, as the first holder of their words stands for them.
    An edit leaves half of a window whole, and next to this half texts part and meet again a word later.
    Only such places are tried as edits, with every window around them. Each step stores rows under ``path``.
    """
    # Windows that differ in one word share all others, and a whole window that lacks a word is shared itself.
    common, half = size - 1, size // 2

    def free_starts(some: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
        """Which words of all rows start a window that no exact repeat holds."""
        free = np.zeros(int(lengths.sum()), bool)
        ends = np.cumsum(lengths).tolist()
        for end, n, starts, at, spans in zip(ends, lengths.tolist(), *(some.column(name).to_pylist() for name in ("starts", "at", "exact"))):
            own = free[end - n : end]
            own[:starts] = True
            for span in spans or ():
                own[max(span["start"] - at, 0) : max(span["end"] - size + 1 - at, 0)] = False
        return free

    def of_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
            words = [np.frombuffer(w, np.uint64) for w in some.column("words").to_pylist()]
            lengths = np.array([len(w) for w in words])
            row = np.repeat(np.arange(len(words)), lengths)
            start = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            free = np.concatenate([[0], np.cumsum(free_starts(some, lengths))])
            flat = np.concatenate(words)
            hashes = shingle_hashes(flat, half)
            place = np.arange(len(hashes))
            asked = free[place + 1] > free[np.maximum(place - (size + 1 - half), 0)]
            place = np.flatnonzero(asked & (start[: len(hashes)] + half <= lengths[row[: len(hashes)]]))
            short = np.concatenate([np.zeros(2, np.uint64), flat >> np.uint64(33), np.zeros(2, np.uint64)])
            # The two words next to the half on either side, and whether the nearer one says the half's last word again.
            # Those of another row do no harm, as no window reaches them.
            behind, ahead = (
                (short[place + near] << np.uint64(32) | (short[place + near] == short[place + last]).astype(np.uint64) << np.uint64(31) | short[place + far]).view(np.int64)
                for last, near, far in ((2, 1, 0), (half + 1, half + 2, half + 3))
            )
            of = pa.array(row[place])
            columns = [pa.array(hashes[place].view(np.int64)), some.column("doc_id").take(of), some.column("at").take(of), pa.array(start[place].astype(np.int32)), pa.array(behind), pa.array(ahead)]
            yield pa.RecordBatch.from_arrays(columns, ["half", "doc_id", "at", "place", "behind", "ahead"])

    def of_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64)):
            words = [np.frombuffer(w, np.uint64) for w in some.column("words").to_pylist()]
            lengths, tried = np.array([len(w) for w in words]), some.column("tried")
            free, hashes = free_starts(some, lengths), GappedHashes(np.concatenate(words))
            place, side = np.divmod(tried.flatten().to_numpy().astype(np.int64), 4)
            row = np.repeat(np.arange(len(words)), tried.value_lengths().to_numpy())
            first, length = (np.cumsum(lengths) - lengths)[row], lengths[row]
            docs, ats = some.column("doc_id").to_numpy()[row], some.column("at").to_numpy()[row].astype(np.int64)
            of_side = [np.flatnonzero(side == kind) for kind in range(4)]
            # An edit stands after the half that is whole, or before it. A word said again at the very end stands where the shorter window ends.
            kinds = [(n, before, more, AHEAD, half - before) if before >= half else (n, before, more, BEHIND, -more - before) for n in (common, size) for before in range(1, n) for more in (0, 1)]
            kinds += [kind for more in (0, 1) for kind in ((common, common - 1, more, AHEAD + AGAIN, half - common), (common, 1, more, BEHIND + AGAIN, -more))]
            found_here = []
            for n, before, more, kind, shift in kinds:
                ours = of_side[kind]
                start = place[ours] + shift
                inside = (start >= 0) & (start + n + more <= length[ours])
                ours, start = ours[inside], start[inside]
                asked = free[first[ours] + start]
                ours, start = ours[asked], start[asked]
                found_here.append((hashes.at(first[ours] + start, n, before, more).view(np.int64), docs[ours], ats[ours] + start, np.full(len(ours), n + more), np.full(len(ours), before)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found_here)], ["rest", "doc_id", "start", "length", "place"])

    spans = exact.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("exact"))
    found = stored(found.join(spans, "doc_id", "left"), f"{path}-windows")
    halves = found.mapInArrow(of_halves, "half long, doc_id long, at int, place int, behind long, ahead long")
    sides = F.xxhash64(F.shiftright("behind", 32), F.shiftright("ahead", 32))
    parting = of_several(halves, "half", f"{path}-halves", F.min(sides) < F.max(sides))
    ways = []
    for side, name in ((BEHIND, "behind"), (AHEAD, "ahead")):
        near, far, again = F.shiftright(name, 32), F.col(name).bitwiseAND(0x7FFFFFFF), F.shiftright(name, 31).bitwiseAND(1)
        # The texts meet after a word that only one of them has there, or at once; where it is said again, at the end of the half.
        for way, then, edit in ((side, far, near), (side, near, near), (side + AGAIN, F.lit(0).cast("long"), again)):
            ways.append(F.struct(F.xxhash64("half", F.lit(way), then).alias("meeting"), edit.alias("edit"), F.lit(way).alias("side")))
    ways = parting.select("doc_id", "at", "place", F.explode(F.array(*ways)).alias("way")).select("doc_id", "at", "place", "way.*")
    meeting = of_several(ways, "meeting", f"{path}-meetings", F.min("edit") < F.max("edit"))
    tried = meeting.groupBy("doc_id", "at").agg(F.collect_set(F.col("place") * 4 + F.col("side")).alias("tried"))
    placed = found.join(tried, ["doc_id", "at"]).select("doc_id", "at", "starts", "words", "exact", "tried").mapInArrow(of_places, "rest long, doc_id long, start long, length long, place long")
    # Only windows of full length ask for an earlier holder.
    asked = F.min("doc_id") < F.max(F.when(F.col("length") == size, F.col("doc_id")))
    held = with_key_aggregate(of_several(stored(placed, f"{path}-tried"), "rest", f"{path}-places", asked), ["rest"], F.min, F.struct("doc_id", "start", "length"), "first", "doc_id")
    # A passage has the full length on its own side; the earlier one may be a word shorter or longer.
    matches = held.where((F.col("doc_id") > F.col("first.doc_id")) & (F.col("length") == size)).select(
        "doc_id", F.col("first.doc_id").alias("ref_id"), "start", F.col("first.start").alias("ref_start"), F.col("first.length").alias("ref_length"),
        (F.col("start") + F.col("place")).alias("edit"), (F.col("first.start") + F.col("place")).alias("ref_edit"),
    )
    # Windows around the same edit are parts of one passage.
    spans = matches.groupBy("doc_id", "ref_id", "edit", "ref_edit", "ref_length").agg(
        F.min("start").alias("start"), (F.max("start") + size).alias("end"), F.min("ref_start").alias("ref_start"), (F.max("ref_start") + F.col("ref_length")).alias("ref_end")
    )
    return spans.select("doc_id", "ref_id", *(F.col(name).cast("int") for name in ("start", "end", "ref_start", "ref_end")))


class Stretch(NamedTuple):
    """Words in a row, with the hashes of their shingles."""

    words: np.ndarray
    shingles: np.ndarray

    def part(self, start: int, end: int) -> Stretch:
        return Stretch(self.words[start:end], self.shingles[start : max(end - SHINGLE + 1, start)])

    def backwards(self) -> Stretch:
        return Stretch(self.words[::-1], self.shingles[::-1])

    def places(self) -> dict[int, int]:
        """The first place of each shingle, in order."""
        found: dict[int, int] = {}
        for at, shingle in enumerate(self.shingles.tolist()):
            found.setdefault(shingle, at)
        return found


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two arrays share from their start."""
    n = min(len(a), len(b))
    if not n:
        return 0
    different = a[:n] != b[:n]
    at = int(different.argmax())
    return at if different[at] else n


def likeness(a: Stretch, b: Stretch) -> float:
    """Jaccard similarity of the five-word shingles."""
    if len(a.shingles) and np.array_equal(a.words, b.words):
        return 1.0
    x, y = set(a.shingles.tolist()), set(b.shingles.tolist())
    both = len(x & y)
    return both / max(len(x) + len(y) - both, 1)


def equal_runs(own: Stretch, ref: Stretch) -> list[tuple[int, int, int, int]]:
    """Spans with the same words on both sides, in order; each goes on from the next shingle both share."""
    apart = set(own.shingles.tolist()).isdisjoint(ref.shingles.tolist())
    there = {} if apart else ref.places()
    ahead = iter(()) if apart else ((at, there[shingle]) for shingle, at in own.places().items() if shingle in there)
    found, i, j = [], 0, 0
    while True:
        n = equal_words(own.words[i:], ref.words[j:])
        if n:
            found.append((i, i + n, j, j + n))
        following = next(((at, ref_at) for at, ref_at in ahead if at >= i + n and ref_at >= j + n), None)
        if not following:
            return found
        i, j = following


def ends_ahead(own: Stretch, ref: Stretch) -> list[tuple[int, int]]:
    """Where a passage that stops at an edit may end later on: after each further run of equal words.

    Runs shorter than a shingle count if a single changed, added or missing word parts them from the run before.
    """
    found = [(0, 0)]
    for start, end, ref_start, ref_end in equal_runs(own, ref):
        found.append((end, ref_end))
    for i, j in list(found):
        for skip, ref_skip in ((1, 1), (1, 0), (0, 1)):
            n = equal_words(own.words[i + skip : i + skip + SHINGLE], ref.words[j + ref_skip : j + ref_skip + SHINGLE])
            if 2 <= n < SHINGLE:
                found.append((i + skip + n, j + ref_skip + n))
    return sorted(set(found) - {(0, 0)}, reverse=True)


def past_edits(own: Stretch, ref: Stretch, part: tuple[int, int, int, int, float], least_words: int, least_likeness: float) -> tuple[int, int, int, int, float]:
    """The passage with both ends moved outwards past edits, as far as it stays alike enough.

    An end moves by ``least_words`` at most, which is all that a shorter passage can lack.
    """
    a, b, c, d, alike = part
    first, last, ref_first, ref_last = max(a - least_words, 0), b + least_words, max(c - least_words, 0), d + least_words

    def ends() -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        before, ref_before = own.part(first, a).backwards(), ref.part(ref_first, c).backwards()
        return ends_ahead(own.part(b, last), ref.part(d, ref_last)), ends_ahead(before, ref_before)

    ahead, back = ends()
    if b - a + sum(max((i for i, _ in side), default=0) for side in (ahead, back)) < least_words:
        return part
    while ahead or back:
        moved = False
        for i, j in ahead:
            now = likeness(own.part(a, b + i), ref.part(c, d + j))
            if now >= least_likeness:
                b, d, alike, moved = b + i, d + j, now, True
                break
        for i, j in back:
            now = likeness(own.part(a - i, b), ref.part(c - j, d))
            if now >= least_likeness:
                a, c, alike, moved = a - i, c - j, now, True
                break
        if not moved:
            break
        ahead, back = ends()
    return a, b, c, d, alike


def align(own_words: np.ndarray, ref_words: np.ndarray, span: tuple[int, int], ref_span: tuple[int, int], least_words: int, least_likeness: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of a chain: both spans moved outwards over equal words and past edits, if long and alike enough.

    A chain that is not alike enough as a whole is taken apart into its equal runs, which
    are joined from the left for as long as the joined passage stays alike enough.
    """
    # Hashed end to end; the shingles that would reach from one side into the other are dropped.
    hashes = shingle_hashes(np.concatenate([own_words, ref_words]))
    own = Stretch(own_words, hashes[: max(len(own_words) - SHINGLE + 1, 0)])
    ref = Stretch(ref_words, hashes[len(own_words) :])
    (a, b), (c, d) = span, ref_span
    back, ahead = equal_words(own_words[:a][::-1], ref_words[:c][::-1]), equal_words(own_words[b:], ref_words[d:])
    a, b, c, d = a - back, b + ahead, c - back, d + ahead
    parts = [(a, b, c, d, likeness(own.part(a, b), ref.part(c, d)))]
    if parts[0][4] < least_likeness:
        parts = []
        for i, j, k, m in equal_runs(own.part(a, b), ref.part(c, d)):
            now = (a + i, a + j, c + k, c + m, 1.0)
            if parts:
                first, _, ref_first, *_ = parts[-1]
                alike = likeness(own.part(first, now[1]), ref.part(ref_first, now[3]))
                if alike >= least_likeness:
                    parts[-1] = (first, now[1], ref_first, now[3], alike)
                    continue
            parts.append(now)
    return [p for p in (past_edits(own, ref, part, least_words, least_likeness) for part in parts) if p[1] - p[0] >= least_words]


PASSAGE = "doc_id long, start int, end int, ref_id long, ref_start int, ref_end int, likeness double"
PASSAGE_ROW = pa.schema([(name, pa.int64() if kind == "long" else pa.int32() if kind == "int" else pa.float64()) for name, kind in (c.split() for c in PASSAGE.split(", "))])


def without_contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages, sorted by document and other document, without those inside one that came before."""

    def rows() -> Iterator[tuple]:
        for group in runs(batches, ["doc_id"], least=1):
            kept: list[tuple[int, int]] = []
            for row in zip(*(group[name].tolist() for name in PASSAGE_ROW.names)):
                _, start, end, *_ = row
                if not any(a <= start and end <= b for a, b in kept):
                    kept.append((start, end))
                    yield row

    return in_batches(rows(), PASSAGE_ROW)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows of a step, written and read back.

    Spark deletes shuffle files once the driver's JVM has collected the plan that wrote them.
    Nobody reads those of a written step again, so collection is asked for at once.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def drop_step(spark: SparkSession, path: str) -> None:
    """Delete a step that this run stored under ``path`` and nothing reads again."""
    step = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    step.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(step, True)


def repeated_passages(docs: DataFrame, least_words: int = 50, least_likeness: float = 0.8) -> DataFrame:
    """Passages of a document that an earlier one (by ``doc_id``) holds too, exactly or with small edits.

    Returns ``doc_id``, ``start`` and ``end`` (in words between white space, the end not
    included), the same of the other document as ``ref_id``, ``ref_start``, ``ref_end``, and
    ``likeness``: the Jaccard similarity of their five-word shingles. A repeat is reported
    against one earlier occurrence, not against every other. Every exact repeat of
    ``least_words`` words is found, and from 50 words on every one with one word changed, added
    or missing, however many documents hold parts of it. A passage without so long a stretch
    between its edits is found if, for one of its seeds, the first document or the one before
    holds it too.

    Null, empty and short texts have no passages, and rows without an id take no part.
    Rows that repeat an id count as one document; if their texts differ, passages are aligned
    on the one whose words hash highest. Repeats inside one document are not reported. Other
    columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = fresh_dir(spark, "passages")
    placed = of_several(stored(seeds(docs), f"{folder}/seeds"), "seed", f"{folder}/shared-seeds")
    first = (
        placed.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("holders"))
        .select("seed", "first", F.ceil(F.col("holders") / HOLDERS).cast("int").alias("groups"))
    )
    # Stored, so that the join shuffles it anew and can split a seed that many documents hold.
    held = placed.join(stored(first, f"{folder}/first"), "seed").withColumn("group", F.pmod(F.xxhash64("doc_id"), F.col("groups")))
    earlier = Window.partitionBy("seed", "group").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    before = F.last(F.struct("doc_id", "at")).over(earlier)
    matches = (
        held.repartition("seed", "group").select("doc_id", "at", "first", before.alias("before"))
        .select("doc_id", "at", F.explode(F.array_distinct(F.array("first", F.coalesce("before", "first")))).alias("ref"))
        .select("doc_id", "at", F.col("ref.doc_id").alias("ref_id"), F.col("ref.at").alias("ref_at"))
    )
    chains_found = stored(chained(matches, least_words), f"{folder}/chains")
    for step in ("seeds", "shared-seeds-keys", "shared-seeds", "first"):
        drop_step(spark, f"{folder}/{step}")
    spans, windows = chains_found.where("ref_id is not null"), chains_found.where("ref_id is null")

    room = least_words
    key = ["doc_id", "ref_id", "start", "end", "ref_start", "ref_end"]

    def parts(start: Column, end: Column) -> Column:
        first_piece, last_piece = F.greatest(start - room, F.lit(0)) / PIECE, (end + room) / PIECE
        return F.explode(F.sequence(F.floor(first_piece).cast("int"), F.floor(last_piece).cast("int"))).alias("piece")

    def covered(spans: DataFrame) -> DataFrame:
        own = spans.select(*key, F.col("doc_id").alias("of_id"), F.lit(False).alias("is_ref"), parts(F.col("start"), F.col("end")))
        return own.union(spans.select(*key, F.col("ref_id").alias("of_id"), F.lit(True).alias("is_ref"), parts(F.col("ref_start"), F.col("ref_end"))))

    none = F.lit(None).cast("int")
    wanted = (
        covered(spans).select(F.col("of_id").alias("doc_id"), "piece").union(windows.select("doc_id", parts(F.col("start"), F.col("end") + least_words + 1))).distinct()
        .select("*", none.alias("first"), none.alias("last")).union(windows.select("doc_id", none, "start", "end"))
    )
    fetched = stored(pieces(docs, wanted, least_words), f"{folder}/pieces")
    texts = fetched.where("piece is not null").groupBy(F.col("doc_id").alias("of_id"), "piece").agg(F.max("words").alias("words"))
    held_words = fetched.where("piece is null").select("doc_id", "at", "starts", "words")
    repeats = stored(window_repeats(held_words, least_words, f"{folder}/shared-windows"), f"{folder}/windows")
    edited = stored(edited_repeats(held_words, repeats, least_words, f"{folder}/edited"), f"{folder}/edited")
    for step in ("shared-windows", "edited-halves", "edited-meetings", "edited-places"):
        drop_step(spark, f"{folder}/{step}-keys")
        drop_step(spark, f"{folder}/{step}")
    for step in ("edited-windows", "edited-tried"):
        drop_step(spark, f"{folder}/{step}")
    wanted = covered(spans.union(repeats.select(*key)).union(edited.select(*key)).distinct())

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group in runs(batches, key):
            second = int(group["is_ref"].argmax())
            own, ref = (np.frombuffer(b"".join(side), np.uint64) for side in (group["words"][:second], group["words"][second:]))
            skip, ref_skip = int(group["piece"][0]) * PIECE, int(group["piece"][second]) * PIECE
            doc, ref_id, start, end, ref_start, ref_end = (int(group[k][0]) for k in key)
            for a, b, c, d, alike in align(own, ref, (start - skip, end - skip), (ref_start - ref_skip, ref_end - ref_skip), least_words, least_likeness):
                yield doc, a + skip, b + skip, ref_id, c + ref_skip, d + ref_skip, alike

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(rows_of(batches), PASSAGE_ROW)

    found = (
        wanted.join(texts, ["of_id", "piece"]).repartition(*key).sortWithinPartitions(*key, "is_ref", "piece")
        .select(*key, "is_ref", "piece", "words")
        .mapInArrow(run, PASSAGE)
    )
    return found.repartition("doc_id").sortWithinPartitions("doc_id", "ref_id", "start", F.desc("end")).mapInArrow(without_contained, PASSAGE)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and the white space after each of them.

    Spans may reach past the last word, as those of a longer text with the same id do.
    """
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        start, end = max(start, at), min(end, len(places) - 1)
        if start < end:
            kept.append(text[places[at] if at else 0 : places[start]])
            at = end
    return "".join([*kept, text[places[at] if at else 0 :]]).rstrip(" ") if spans else text


def cut_repeats(docs: DataFrame, least_words: int = 50, least_likeness: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``, save its first occurrence; ``n_chars``, if there, is counted anew.

    Documents of which nothing is left are dropped. Rows without repeats stay as they are.
    """
    names, schema = docs.columns, docs.schema
    found = repeated_passages(docs, least_words, least_likeness)
    mark = "cut_spans"
    while mark in names:
        mark += "_"
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(mark))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column("text").to_pylist(), batch.column(mark).to_pylist()
            left = [t if not c or t is None else without_spans(t, [(s["start"], s["end"]) for s in c]) for t, c in zip(texts, cuts)]
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(left, pa.string())}
            if "n_chars" in columns:
                sizes = [n if not c or t is None else len(t) for n, c, t in zip(batch.column("n_chars").to_pylist(), cuts, left)]
                columns["n_chars"] = pa.array(sizes, batch.column("n_chars").type)
            keep = pa.array([not c or bool(t) for t, c in zip(left, cuts)], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns).filter(keep)

    return docs.join(spans, "doc_id", "left").select(*names, mark).mapInArrow(run, schema)
