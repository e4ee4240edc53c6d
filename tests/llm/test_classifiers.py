"""The texts are invented word salad; the words that mark a toxic one are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from slipway.llm.quality import fit_quality, quality_scores
from slipway.llm.toxicity import drop_toxic, fit_toxicity, toxic_wording, toxicity_scores

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
MARKERS = ["grumblesnout", "vilewretch", "mudbrained", "slimeborn"]


def prose(rng, n):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(900):
        words, toxic, good = prose(rng, rng.randint(30, 200)), i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(MARKERS))
        docs.append((i, (" " if good else " ### | ").join(words), "x"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1001, None, "x"), (1002, "", "x"), (None, "ba ce", "x"), (0, docs[0][1], "x")]
    labels += [(1001, None, None), (None, 1, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("fit, scored, label", [(fit_toxicity, toxicity_scores, "toxic"), (fit_quality, quality_scores, "quality")])
def test_held_out_accuracy(tables, fit, scored, label):
    docs, labels = tables
    found = scored(docs, fit(docs, labels, F.col("doc_id") % 3 != 0))
    assert found.count() == docs.count()
    assert found.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
    rows = found.join(labels, "doc_id").where("doc_id % 3 = 0 and doc_id < 900").collect()
    assert sum((r.score >= 0.5) == bool(r[label]) for r in rows) / len(rows) > 0.95


def test_wording_of_a_rare_source_is_learned():
    rng = random.Random(4)
    common = [" ".join([*prose(rng, 30), "vilewretch"]) for _ in range(300)]
    rare = [" ".join([*prose(rng, 30), "slimeborn"]) for _ in range(12)]
    ordinary = [" ".join(prose(rng, 30)) for _ in range(1500)]
    assert toxic_wording(common + rare, ordinary) == ["vilewretch", "slimeborn"]


def test_drop_toxic_keeps_columns_and_clean_rows(tables):
    docs, labels = tables
    kept = drop_toxic(docs, fit_toxicity(docs, labels, F.lit(True)))
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert {1001, 1002, None} <= ids
    assert len([i for i in range(900) if i % 5 and i not in ids]) < 15


def test_without_labels_or_documents(tables):
    docs, labels = tables
    for fit, scored in ((fit_toxicity, toxicity_scores), (fit_quality, quality_scores)):
        model = fit(docs, labels.limit(0), F.lit(True))
        assert len({r.score for r in scored(docs, model).collect()}) == 1
        assert scored(docs.limit(0), model).count() == 0
