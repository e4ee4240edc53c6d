"""Copies and shared passages in invented word salad."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from slipway.llm import passages, simhash

SCHEMA = "doc_id long, text string, n_chars long, cut_spans string"


def salad(rng, n):
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "") for i, t in texts], SCHEMA).repartition(3)


def test_tree_finds_all_within_the_radius():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base] + [base ^ np.uint64(1 << int(b)) for b in rng.integers(0, 64, 20)]))
    found = set(zip(*map(np.ndarray.tolist, simhash.BKTree(values).within(values, 3))))
    assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if int(a ^ b).bit_count() <= 3}


@pytest.mark.parametrize("tree_size", [8_192, 3])
def test_groups_equal_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = salad(rng, 150)
        for copy in range(4):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "edited"
    texts += [None, "", " \n", "two words", "Two  WORDS", texts[0]]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    marks = [simhash.fingerprint(t) for _, t in rows]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        new = {i: min(group[j] for (j, _), b in zip(rows, marks) if (a ^ b).bit_count() <= 3) for (i, _), a in zip(rows, marks)}
        changed, group = new != group, new
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(table(spark, rows)).collect()}
    assert found == group
    kept = simhash.keep_one_of_each(table(spark, [*rows, (None, "no id")]))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(7)
    passage, edited = salad(rng, 80), None
    edited = [*passage[:40], "changed", *passage[41:]]
    plain = {i: salad(rng, 120) for i in range(6)}
    rows = [
        (0, plain[0] + passage + salad(rng, 9)), (1, plain[1] + passage), (2, passage + plain[2]), (3, plain[3][:60] + edited + plain[3][60:]),
        (4, plain[4]), (5, ["same"] * 200), (6, ["same"] * 200),
    ]
    docs = table(spark, [(i, " ".join(w)) for i, w in rows] + [(7, None), (8, ""), (None, " ".join(passage))])
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert {i: (r.start, r.end, r.ref_id) for i, r in found.items() if i < 5} == {1: (120, 200, 0), 2: (0, 80, 0), 3: (60, 140, 0)}
    assert found[1].likeness == 1.0 and 0.8 <= found[3].likeness < 1.0
    left = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    assert left[0].text == " ".join(rows[0][1]) and left[4].text == " ".join(plain[4])
    assert left[1].text == " ".join(plain[1]) and left[2].text == " ".join(plain[2]) and left[3].text == " ".join(plain[3])
    assert left[1].n_chars == len(left[1].text)
    assert {7, 8, None} <= set(left)


def test_exact_passage_whose_parts_have_earlier_holders(spark):
    rng = random.Random(11)
    passage = salad(rng, 60)
    rows = [(1, salad(rng, 40) + passage[:30] + salad(rng, 40)), (2, salad(rng, 40) + passage[30:] + salad(rng, 40)), (3, salad(rng, 40) + passage + salad(rng, 40)), (4, salad(rng, 70) + passage + salad(rng, 40))]
    # The last one differs by a word, so that no window of full length is the same.
    rows.append((5, salad(rng, 20) + passage[:28] + ["changed"] + passage[29:] + salad(rng, 40)))
    found = passages.repeated_passages(table(spark, [(i, " ".join(w)) for i, w in rows])).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == {(4, 70, 130), (5, 20, 80)}


@pytest.mark.parametrize("seed", range(3))
def test_every_repeated_window_is_covered(spark, seed):
    rng = random.Random(seed)
    source = salad(rng, 400)
    rows = []
    for i in range(60):
        words = salad(rng, 30)
        for _ in range(4):
            at = rng.randrange(380)
            words += source[at : at + rng.randint(14, 75)] + salad(rng, rng.randint(0, 8))
        rows.append((i, words))
    spans = {}
    for r in passages.repeated_passages(table(spark, [(i, " ".join(w)) for i, w in rows])).collect():
        spans.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    seen, missed, repeats = set(), [], 0
    for i, words in rows:
        own = {tuple(words[k : k + 50]): k for k in range(len(words) - 49)}
        for window, k in own.items():
            if window in seen:
                repeats += 1
                if not spans.get(i, set()).issuperset(range(k, k + 50)):
                    missed.append((i, k))
        seen |= set(own)
    assert repeats > 100 and not missed


def test_short_passages_with_an_edit_near_an_end(spark):
    rng = random.Random(13)
    rows, want = [], set()
    for n in (51, 52, 55):
        for edit in (3, 5, 10, 25, n - 11, n - 6, n - 4):
            passage = salad(rng, n)
            i = len(rows)
            rows += [(i, salad(rng, 30) + passage + salad(rng, 30)), (i + 1, salad(rng, 45) + passage[:edit] + ["changed"] + passage[edit + 1 :] + salad(rng, 30))]
            want.add((i + 1, 45, 45 + n))
    found = passages.repeated_passages(table(spark, [(i, " ".join(w)) for i, w in rows])).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == want


def test_edited_passages_that_many_earlier_texts_quote_in_parts(spark):
    rng = random.Random(17)
    rows, want = [], set()

    def quote(passage):
        for at in rng.sample(range(0, 24, 2), 6):
            rows.append(salad(rng, 20) + passage[at : at + 28] + salad(rng, 20))

    for edit in (3, 10, 20, 24, 25, 30, 40, 46):
        for kind in ("changed", "added", "missing"):
            own = salad(rng, 50)
            earlier = own[:edit] + {"changed": ["other"], "added": [], "missing": ["other", own[edit]]}[kind] + own[edit + 1 :]
            quote(own)
            rows.append(salad(rng, 30) + earlier + salad(rng, 30))
            quote(own)
            want.add((len(rows), 45, 95))
            rows.append(salad(rng, 45) + own + salad(rng, 30))
    found = passages.repeated_passages(table(spark, [(i, " ".join(w)) for i, w in enumerate(rows)])).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == want


def test_words_said_over_and_over_make_few_chains():
    # A word said 900 times, against a text that says it 40 times: made up for the test.
    own = np.column_stack([np.arange(900), np.full(900, 100)])
    found = passages.without_echoes(passages.anchors(own[:, 0], own[:, 1]))
    assert found.tolist() == [[0, 13, 100], [899, 912, 100]]


def test_words_are_hashed_without_being_remembered():
    hashes, per_text = passages.word_hashes(pa.array(["One  two\none", None, ""]))
    assert per_text.tolist() == [3, 0, 0] and hashes[0] == hashes[2] != hashes[1]
    tracemalloc.start()
    passages.word_hashes(pa.array([" ".join(f"word{i}" for i in range(50_000))]))
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left < 1_000_000


def test_empty_tables(spark):
    none = table(spark, [(0, "x")]).limit(0)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert passages.cut_repeats(none).count() == 0


def test_spans_of_a_longer_text_with_the_same_id():
    from slipway.llm.passages import without_spans

    assert without_spans("a b", [(5, 9)]) == "a b"
    assert without_spans("a b c", [(1, 9)]) == "a"
