import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slipway.llm.cross_tokens import align, align_tokenizers, byte_level_tokens, links

# Made up for the test: spaces of all kinds, long runs, special strings, and marks that a tokenizer changes.
TEXTS = [
    "", None, " ", "  a  b\n\n c \t d ", "a\0b c", "x" * 3000 + " y", "日本語のテキスト" * 30, "the cat sat on the mat", "the cat sat on the mat",
    "unbelievably antidisestablishmentarian words, the end", "😀 😀😀 <|endoftext|> <s> </s><0x41>", "a ▁ mark", "É W̊   z", "the end of the",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, token):
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(token(i)), i))
        at = found[-1][1]
    return found


def by_hand(texts, paths):
    """Every pair of token ranges compared, without words, skips or blocks."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    table = byte_level_tokens(a)

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    rows, held = [], Counter()
    for text in texts:
        in_a = spans(a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: table[i])
        in_b = spans(b.encode(text or ""), piece)
        if not text or b"".join(piece(i) for *_, i in in_b) != (" " + text).encode():
            rows.append(None)
            continue
        common = sorted({e for _, e, _ in in_a} & {e for _, e, _ in in_b})
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (in_a, in_b)))
            start = end
        linked = [(x, y) for s, e, x in in_a for t, f, y in in_b if max(s, t) < min(e, f)]
        held.update(set(linked))
        rows.append((len(in_a), len(in_b), groups, linked))
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else
        (r[0], r[1], len(r[2]), len(r[3]), sum(held[p] == top[p[0]] for p in r[3]), sum(held[p] for p in r[3]), hashlib.sha256(";".join(r[2]).encode()).hexdigest())
        for r in rows
    ]


@pytest.mark.parametrize("block_links", [1, 10, 4_000_000])
def test_alignment_equals_comparing_all_tokens(spark, paths, block_links):
    rows = [(i, t, "kept out", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *paths, block_links).collect()}
    assert found == dict(enumerate(by_hand(TEXTS, paths)))


def test_empty_table(spark, paths):
    assert align_tokenizers(spark.createDataFrame([], "doc_id string, text string"), *paths).count() == 0


def test_groups_of_random_cuts():
    draw = random.Random(5)
    for size in [1, 2, 7, 60, 400] * 20:
        a, b = (sorted({*draw.sample(range(1, size), draw.randrange(size)), size}) for _ in range(2))
        b = sorted({*b, *a[: len(a) // 2]})
        to_a, to_b = align(a, b)
        assert [a[i - 1] for i in to_a] == [b[i - 1] for i in to_b] == sorted({*a} & {*b})
        starts = [[0, *ends] for ends in (a, b)]
        overlap = [(x, y) for x in range(len(a)) for y in range(len(b)) if max(starts[0][x], starts[1][y]) < min(a[x], b[y])]
        assert list(zip(*(i.tolist() for i in links(np.array(a), np.array(b))))) == overlap
