import random
import re
from collections import Counter

import pyarrow as pa

from slipway.llm.divergence import count_terms, group_terms, source_divergence


def by_hand(docs, least=10, top=10):
    """Every term of every pair of sources, with Python's whole numbers."""
    docs = [tuple(v or "" for v in d) for d in docs]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))) for text, lang, source in docs]
    rows = set()
    for lang in {d[1] for d in docs}:
        here = [(s, w) for x, s, w in words if x == lang]
        kept = sorted(t for t in {t for _, w in here for t in w} if sum(t in w for _, w in here) >= least)
        sources = {s for s, _ in here}

        def shares(chosen):
            counts = {t: sum(w.count(t) for s, w in here if s in chosen) for t in kept}
            total = sum(counts.values())
            return {t: 1 + 10**9 * (n + 2) // (total + 2 * len(kept)) for t, n in counts.items()}, counts

        share = {s: shares({s}) for s in sources}
        whole = shares(sources)[0]
        for s in sources:
            p, counts = share[s]
            f = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
            parts = {
                "pair": [(sum(f(share[o][0], t) for t in kept), o) for o in sources - {s}],
                "term": [(f(whole, t), t) for t in kept if counts[t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[: top if part == "term" else None]
                rows |= {(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked, 1)}
    return rows


def made_up(n):
    draw = random.Random(3)
    vocabulary = ["sea", "Sea", "été", "ÉTÉ", "don't", "x1y", "日本", "boat,boat", "-", "slip", "hull", "keel\tsail"]
    texts = [" ".join(draw.choices(vocabulary[: draw.randrange(3, 12)], k=draw.randrange(30))) for _ in range(n)]
    rows = [(t, draw.choice(["en", "en", "fr", None, ""]), draw.choice(["a", "b", "B", "ä", None])) for t in texts]
    return [*rows, (None, "en", "no text"), ("", "de", "one"), ("word", "de", "two"), ("one two", "it", "alone")]


def test_equals_exact_sums_over_all_terms(spark):
    rows = made_up(300)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    found = list(map(tuple, source_divergence(docs).collect()))
    assert len(found) == len(set(found)) and set(found) == by_hand(rows)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_splitting_in_parts_and_passing_on_early_changes_no_count():
    rows = [tuple(v or "" for v in r) for r in made_up(200)]
    assert all(count_terms(t.encode(), part) == count_terms(t.encode()) for t, *_ in rows for part in (1, 5))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["text", "lang", "source"])

    def added(most_terms):
        found = Counter()
        for part in group_terms(iter([batch.slice(i, 10) for i in range(0, len(rows), 10)]), most_terms):
            for r in part.to_pylist():
                found[r["lang"], r["source"], r["term"]] += complex(r["n"], r["n_docs"])
        return found

    assert added(3) == added(10**9)
