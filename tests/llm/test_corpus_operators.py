"""Operators that look at many documents together: classifiers, duplicates, mixing."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import mixing, quality_rules, simhash, subword_quality, toxicity
from tests.conftest import data_dir


def brute_groups(codes, ids, bits):
    labels = np.arange(len(codes))
    for i in range(len(codes)):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= bits)
        simhash.merge(labels, np.full(len(near), i), near)
    return {(i, min(ids[labels == labels[k]])) for k, i in enumerate(ids)}


@pytest.mark.parametrize("crowded", [4096, 20])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowded):
    """Chains and dense clusters, also when crowded blocks are dealt out again."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    codes = {0, 1, 3, (1 << 64) - 1}
    for _ in range(12):
        code = rng.getrandbits(64)
        for _ in range(60):
            codes.add(code)
            for _ in range(rng.randint(1, 3)):
                code ^= 1 << rng.randrange(64)
    codes = np.array(sorted(codes), np.uint64)
    signed = [int(c) for c in codes.view(np.int64)]
    distinct = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    links = simhash.near_fingerprints(distinct).collect()
    place = {c: i for i, c in enumerate(signed)}
    labels = np.arange(len(codes))
    for r in links:
        a, b = place[r["src"]], place[r["dst"]]
        simhash.merge(labels, np.array([a]), np.array([b]))
    ids = np.arange(len(codes))
    got = {(i, min(ids[labels == labels[i]])) for i in ids}
    assert got == brute_groups(codes, ids, 2)


def test_near_duplicate_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    data = [(9, text, "a"), (4, text.upper(), "b"), (7, text + " end", "c"), (3, None, "d"),
            (5, " \n", "e"), (6, "quite another text", "f"), (6, "quite another text", "f"),
            (None, "no id here at all", "g")]
    docs = spark.createDataFrame(data, "doc_id long, text string, fingerprint string")
    got = sorted((str(r["doc_id"]), r["component_id"])
                 for r in simhash.near_duplicate_groups(docs).collect())
    codes = np.array([simhash.fingerprint(t) for _, t, _ in data], np.int64).view(np.uint64)
    near = int(np.bitwise_count(codes[0] ^ codes[2])) <= 2
    assert got == sorted([("9", 4), ("4", 4), ("7", 4 if near else 7), ("3", 3), ("5", 3), ("6", 6),
                          ("6", 6), ("None", None)])


def test_fingerprint_bits_are_majorities_of_shingle_hashes(spark):
    text = "One two\tTHREE four five"
    shingles = ["one two three", "two three four", "three four five"]
    hashes = spark.createDataFrame([(s,) for s in shingles], "s string").select(
        F.xxhash64("s")).collect()
    want = sum(1 << b for b in range(64) if sum(h[0] >> b & 1 for h in hashes) >= 2)
    assert simhash.fingerprint(text) % (1 << 64) == want


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    data = [(i, "w " * rng.randint(0, 60), source) for i, source in enumerate(
        ["a"] * 5000 + ["b"] * 700 + ["c"] * 300 + [None] * 20)] + [(1, "x", "a"), (None, None, "a")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == len(data)
    assert mixed["copies"].between(0, 3).all()
    by = mixed.groupby("source", dropna=False)
    total = mixed["size"].sum()
    assert by["target"].first().sum() == pytest.approx(total)
    # The null source is too small for its weight of 5 and stops at three copies.
    sizes = [mixed.loc[mixed["source"] == s, "size"].sum() for s in "abc"]
    rest = total - 3 * (total - sum(sizes))
    for source, weight in zip("abc", (5, 2, 1)):
        own = mixed[mixed["source"] == source]
        assert own["target"].iloc[0] == pytest.approx(rest * weight / 8)
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 60
    assert (mixed.loc[mixed["source"].isna(), "copies"] == 3).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id", "size", "source", "copies"]
    pd.testing.assert_frame_equal(*(m[key].sort_values(key).reset_index(drop=True)
                                    for m in (mixed, again)))


def test_balance_keeps_number_and_total():
    rng = np.random.default_rng(0)
    size = rng.integers(1, 1000, 500)
    share = np.full(500, 0.3)
    out = mixing.balance(share, size, 1, land=False)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(150) and out @ size == pytest.approx(share @ size)


@pytest.fixture(scope="module")
def labelled(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()


@pytest.mark.parametrize("module,label,least", [
    (subword_quality, "quality", 0.97), (quality_rules, "quality", 0.97), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(labelled, module, label, least):
    rows = labelled[1].sample(frac=1, random_state=1)
    learn, held = rows[:2600], rows[2600:]
    model = module.train(learn["text"].tolist(), learn[label].to_numpy(int), np.ones(len(learn)))
    table = (model.rows(),) if module is toxicity else ()
    scores = model.probabilities(held["text"], *table)
    assert ((scores >= 0.5) == held[label]).mean() >= least


@pytest.mark.parametrize("module", [subword_quality, quality_rules, toxicity])
def test_training_without_rows_or_with_one_class(module):
    for texts, labels in (([], []), (["a b", None], [1, 1])):
        model = module.train(texts, np.array(labels, int), np.ones(len(labels)))
        table = (model.rows(),) if module is toxicity else ()
        assert np.isfinite(model.probabilities([None, "", "x" * 300_000], *table)).all()


def test_pipeline_on_rows_with_nulls_and_repeats(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.filter("copies between 1 and 3").count() == mixed.count() > 0


def test_rows_without_an_id_of_their_own_are_kept_by_group(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(40)]
    data = [(None, t) for t in texts[:30]] + [(7, t) for t in texts[30:]]
    copies = [(None, texts[0]), (5, texts[1]), (3, texts[1]), (7, texts[30]), (2, texts[31])]
    docs = spark.createDataFrame(data + copies, "doc_id long, text string").repartition(5)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    want = dict((t, i) for i, t in data) | {texts[1]: 3, texts[31]: 2}
    assert len(kept) == 40 and {r["text"]: r["doc_id"] for r in kept} == want


def test_mix_draws_rows_with_the_same_id_one_by_one(spark):
    data = [(None if i % 2 else 1, f"t{i} " + "w " * (i % 9), "ab"[i >= 300]) for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    want = {r["source"]: r["n"] for r in mixing.mix_sources(docs).groupBy("source").agg(
        F.sum("taken").alias("n")).collect()}
    mixed = corpus_pipeline.mix(spark, docs, "").toPandas()
    assert mixed["text"].is_unique
    taken = mixed["copies"] * mixed["text"].str.split().str.len()
    for source, words in taken.groupby(mixed["source"]).sum().items():
        assert abs(words - want[source]) <= 9


def test_pipeline_on_empty_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_stages_keep_columns_named_like_their_own(spark):
    folder = data_dir("sf0.001")
    names = ["toxicity", "Quality", "items", "row", "content", "code", "copies", "size", "_row"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES:
        mixed = stage(spark, docs, folder)
        kept = mixed.select([F.col(n) == F.concat(F.lit(n), F.col("doc_id")) for n in names])
        assert kept.distinct().collect() == [(True,) * len(names)]
    assert mixed.columns == [*docs.columns, "copies_"]
