import random
import re
from itertools import product

import pytest

from slipway.llm import decontaminate
from slipway.llm.hilbert import curve_place, shard_rows


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 3), (3, 2), (4, 2)])
def test_curve_moves_one_cell_at_a_time(axes, bits):
    cells = sorted(product(range(1 << bits), repeat=axes), key=lambda c: curve_place(list(c), bits))
    assert [curve_place(list(c), bits) for c in cells] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_gapless_and_narrow(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(10_000), rng.choice(["hot", "hot", "a", "b", None]), "old") for i in range(1003)] + [(1, 5, "hot", "old"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, size long, source string, shard string")
    found = shard_rows(df, ["size", "source"], 7, tie=["id", "size"]).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert len(found) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    spans = [max(x) - min(x) for s in range(7) if (x := [r.size for r in found if r.shard == s and r.size is not None])]
    assert sum(spans) / len(spans) < 7_000
    assert shard_rows(df.limit(0), ["size", "source"], 7, tie=["id"]).count() == 0


def brute_force(docs, items, window):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    windows = {}
    for i, text in items:
        w = words(text)
        n = min(len(w), window)
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(i)
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= ids
        yield i, len(w), len(hit), tuple(sorted(found))


@pytest.mark.parametrize("block_rows", [200_000, 7])
def test_contamination_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(decontaminate, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    vocabulary = ["the", "the", "of", "Éa", "éa", "x1", "tion", "ha", "re", "on", "an", "st"]

    def text(n):
        return rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([1, 2, 3, 5, 14, 20]))) for i in range(15)] + [(90, None), (91, "!!"), (92, "the the the the the the"), (3, text(12))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(30)] + [(100 + i, f"{text(5)} {t} {text(5)}") for i, (_, t) in enumerate(items) if t] + [(200, None), (201, ""), (None, "the of")]
    docs += [docs[0]]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(*tables, window=6).collect()
    key = repr
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids))) for r in found), key=key) == sorted(brute_force(docs, items, 6), key=key)
    clean = [d[0] for d, r in zip(docs, brute_force(docs, items, 6)) if not r[2]]
    assert sorted(map(str, clean)) == sorted(str(r.doc_id) for r in decontaminate.drop_contaminated(*tables, window=6).collect())
    assert decontaminate.contamination(tables[0], tables[1].limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(tables[0].limit(0), tables[1]).count() == 0
