"""Quality and toxicity classifiers: held-out accuracy, exact neighbours, and odd rows. The rude words are test data."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import jobs, quality, toxicity


def held_out_rates(spark, folder, job, label):
    found = job(spark, folder)
    assert found.count() == jobs.read_table(spark, folder, "documents").count()
    rows = found.join(jobs.read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    rate = lambda truth: np.mean([r.predicted for r in rows if r[label] == truth])
    assert all(0 <= r.score <= 1 for r in rows)
    return rate(1), rate(0)


def test_quality_on_held_out_documents(spark, data_dir):
    good, bad = held_out_rates(spark, f"{data_dir}/sf0.01", jobs.document_quality, "quality")
    assert good > 0.95 and bad < 0.1


def test_toxicity_on_held_out_documents(spark, data_dir):
    toxic, clean = held_out_rates(spark, f"{data_dir}/sf0.1", jobs.document_toxicity, "toxic")
    assert toxic > 0.8 and clean < 0.03


def test_class_prior_is_recovered():
    rng = np.random.default_rng(1)
    good, web = rng.normal(2, 1, 5000), np.concatenate([rng.normal(2, 1, 3500), rng.normal(-2, 1, 1500)])
    assert abs(quality.class_prior(good, web) - 0.7) < 0.05


def test_nearest_examples_are_exact():
    rng = random.Random(4)
    vectors = []
    for _ in range(700):
        # Some terms are frequent, most are not.
        raw = {t: rng.random() for t in {*rng.sample(range(12), rng.randint(0, 6)), *rng.sample(range(12, 2_000), rng.randint(1, 40))}}
        length = sum(w * w for w in raw.values()) ** 0.5
        vectors.append({t: w / length for t, w in raw.items()})
    vectors[5:9] = [vectors[4]] * 4  # ties
    held = [(i, t, w) for i, v in enumerate(vectors) for t, w in v.items()]
    index = toxicity.ExampleIndex(*map(np.array, zip(*held)), len(vectors), 2_000)
    for n, query in enumerate(vectors[:60]):
        cosines = [(sum(w * v.get(t, 0) for t, w in query.items()), i) for i, v in enumerate(vectors) if i != n]
        expected = sorted((-c, i) for c, i in cosines if c > 0)[:15]
        got = index.nearest(np.array(list(query)), np.array(list(query.values())), 15, without=n)
        np.testing.assert_allclose([c for c, _ in got], [-c for c, _ in expected])
        assert [i for c, i in got if c > got[-1][0] + 1e-9] == [i for c, i in expected if -c > got[-1][0] + 1e-9]


RUDE = [(before, w) for w in ("idiot", "moron") for before in "that some no one this any what your his the".split()]


def odd_rows(spark):
    clean = [(i, f"a calm text about topic {i} and more words", 0) for i in range(40)]
    rude = [(100 + i, f"on topic {i} {before} {w} said it", 1) for i, (before, w) in enumerate(RUDE)]
    rows = [*clean, *rude, (None, "idiot", 1), (300, None, 0), (301, "", 0), (302, "word " * 300_000, None), clean[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x, x) for i, _, x in rows], "doc_id long, toxic int, quality int")
    return docs, labels


def test_toxicity_of_odd_rows(spark):
    docs, labels = odd_rows(spark)
    model = toxicity.fit(docs, labels)
    got = docs.select("text", toxicity.toxicity(F.col("text"), model, spark).alias("t")).collect()
    assert len(got) == docs.count()
    for r in got:
        rude = r.text is not None and ("idiot" in r.text or "moron" in r.text)
        known = bool(r.text) and not r.text.startswith("word ")  # no example holds this word
        assert (r.t.score > 0.5) == rude and bool(r.t.evidence) == known


def test_toxic_examples_find_themselves(spark, data_dir):
    docs = jobs.read_table(spark, f"{data_dir}/sf0.01", "documents")
    labels = jobs.read_table(spark, f"{data_dir}/sf0.01", "labels")
    toxic = docs.join(labels.where("toxic = 1"), "doc_id").where("text rlike '[a-zA-Z]'")
    found = toxic.select("text", toxicity.toxicity(F.col("text"), toxicity.fit(docs, labels), spark).alias("t")).collect()
    assert found and all(abs(r.t.evidence[0].similarity - 1) < 1e-9 for r in found)


def test_terms_are_numbered():
    vocabulary = {"a": 0, "idio*": 1, "idiot": 2, "idiots": 3, "tree": 4}
    reader = toxicity.TermReader(vocabulary)
    for text in (None, "", "... ?", "A tree, a (tree) and idiots! Idiot a", "unknown words", "idiots idiots"):
        found, counts = reader.read(text)
        expected = {vocabulary[t]: n for t, n in toxicity.terms(text).items() if t in vocabulary}
        assert dict(zip(found.tolist(), counts.tolist())) == expected and sorted(found.tolist()) == found.tolist()


def test_quality_of_odd_rows(spark):
    docs, labels = odd_rows(spark)
    model = quality.fit(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_without_labels(spark):
    docs, labels = odd_rows(spark)
    none = labels.where("false")
    assert docs.select(quality.quality_score(F.col("text"), quality.fit(docs, none))).first()[0] == 0.5
    found = docs.select(toxicity.toxicity(F.col("text"), toxicity.fit(docs, none), spark).alias("t")).first().t
    assert found.score < 0.1 and found.evidence == []
