"""Ranked search, resampling and near-duplicate vectors against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import embedding_duplicates, importance, lexical_search
from tallyhouse.llm.small_world import SmallWorld
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made up for the tests: nulls, empty texts, ties, repeated rows, one very long text and
# one very long word.
TEXTS = [
    (1, "The quick brown fox. The END"), (2, "the quick brown fox; the end"), (3, None), (4, ""),
    (5, "--- !!"), (6, "ÉTÉ été x_y x.y 42"), (6, "ÉTÉ été x_y x.y 42"),
    (7, " ".join(f"w{i % 97}" for i in range(60_000))), (8, "q" * 70_000 + " fox " + "z" * 300),
    (9, "fox " * 40), (None, "a fox without an id, of no use to any one but still a fox"),
    *((100 + i, " ".join(f"{chr(97 + (i * k) % 26)}{k % 7}" for k in range(15 + i)))
      for i in range(40))]
ITEMS = [(1, "Fox fox END"), (2, "w5 w6 nothing"), (3, None), (4, "?"), (5, "été 42 the"),
         (5, "été 42 the"), (6, " ".join(f"{chr(97 + k % 26)}{k % 7}" for k in range(200)))]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def ranked(docs, items, top):
    held = [(key, Counter(words(text))) for key, text in docs]
    held = [(key, terms, sum(terms.values())) for key, terms in held if terms]
    count, total = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, terms, _ in held for term in terms)
    rows = []
    for item, text in sorted(set(items), key=str):
        scores = []
        for key, terms, n in held:
            damping = 25 + 75 * n * count // total
            score = sum(
                often * math.floor(1000 * math.log((2 * count + 2) / (2 * df[term] + 1)))
                * (10 ** 9 * terms[term] // (1000 * terms[term] + 8 * damping))
                for term, often in Counter(words(text)).items() if term in terms)
            if score:
                scores.append((-score, key is None, key))
        rows += [(item, place, key, -score)
                 for place, (score, _, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("chars", [lexical_search.PASS_CHARS, 300])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, chars):
    monkeypatch.setattr(lexical_search, "PASS_CHARS", chars)
    monkeypatch.setattr(lexical_search, "BLOCK", 16)
    docs = spark.createDataFrame([(k, t, 0) for k, t in TEXTS], "doc_id long, text string, n int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = lexical_search.best_documents(docs, items, 4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(TEXTS, ITEMS, 4)


def test_search_of_given_tables(spark):
    folder = data_dir("odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in
                   ("documents", "benchmark"))
    want = ranked([tuple(r) for r in docs.select("doc_id", "text").collect()],
                  [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    got = lexical_search.benchmark_search(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == want


def test_search_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.best_documents(empty, items).count() == 0
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def features(text):
    held = words(text)
    return [" ".join(held[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(held) - n + 1)]


def test_feature_hashes_are_crc32():
    texts = [text for _, text in TEXTS]
    found = [[] for _ in texts]
    for _, owners, hashes in importance.feature_hashes(texts):
        for owner, value in zip(owners.tolist(), hashes.tolist()):
            found[owner].append(value)
    assert [sorted(h) for h in found] == [sorted(map(zlib.crc32, features(t))) for t in texts]


def test_resampling_draws_the_highest_noisy_weights(spark):
    def buckets(text):
        return [zlib.crc32(f) % 10_000 for f in features(text)]

    corpus = Counter(b for _, text in TEXTS for b in buckets(text))
    target = Counter(b for _, text in ITEMS for b in buckets(text))
    size, aim = sum(corpus.values()) + 10_000, sum(target.values()) + 10_000
    want = []
    for key, text in TEXTS:
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * size / ((corpus[b] + 1) * aim)))
                     for b in buckets(text))
        draw = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        want.append((key, len(features(text)), weight, weight + noise, len(words(text)) >= 20))
    able = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0]))
    place = {r[0]: i for i, r in enumerate(able[:len(able) * 30 // 100], 1)}
    docs = spark.createDataFrame([(k, t, 1.5) for k, t in TEXTS],
                                 "doc_id long, text string, importance double")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = importance.resample(docs, items, percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((*r[:4], place.get(r[0])) for r in want), key=str)
    assert importance.resample(docs.limit(0), items).count() == 0


def clusters(count=900, size=24):
    """Vectors at random, some with copies, near copies or a chain of neighbours."""
    rng = np.random.default_rng(3)
    rows = list(rng.normal(size=(count, size)))
    for spread, copies in ((0.0, 30), (0.1, 200), (0.2, 60)):
        rows += list(rng.normal(size=size) + spread * rng.normal(size=(copies, size)))
    step = rng.normal(size=size)
    for _ in range(40):
        step = step + 0.15 * rng.normal(size=size)
        rows.append(step * rng.uniform(0.01, 100))
    return np.array(rows)


def linked(vectors, ids):
    """Links and smallest reachable id of each vector, by comparing all pairs."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= embedding_duplicates.MIN_COSINE
    np.fill_diagonal(near, False)
    component = np.array(ids)
    while True:
        least = np.minimum(component, np.where(near, component, component.max()).min(axis=1))
        if (least == component).all():
            return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), component)}
        component = least


@pytest.mark.parametrize("shard", [16_384, 250])
def test_vector_links_equal_all_pairs(spark, shard):
    vectors = clusters().tolist()
    ids = list(range(5, 5 + len(vectors)))
    want = linked(np.array(vectors), ids)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24]
    want |= {-1 - k: (0, -1 - k, True) for k in range(len(odd))}
    want |= {-20: (1, -21, False), -21: (1, -21, True)}  # of another length
    rows = (list(zip(ids, vectors)) + [(-1 - k, v) for k, v in enumerate(odd)]
            + [(-20, [1.0, 2.0]), (-21, [2.0, 4.0])])
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "vec_id long, embedding array<double>, key string")
    got = embedding_duplicates.near_duplicate_vectors(table, shard=shard).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_repeated_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = [0.5, 0.25]
    table = spark.createDataFrame([(4, same), (4, same), (2, same), (None, same)], schema)
    got = embedding_duplicates.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 3, 2, True), (4, 3, 2, False),
                                                (4, 3, 2, False), (None, 3, 2, False)]
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_graph_search_finds_edge_cases():
    vectors = np.random.default_rng(1).normal(size=(5000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors)
    assert embedding_duplicates.audited_beam(graph) is not None
    again = SmallWorld.load(vectors, graph.dump())
    ids, _ = again.search(vectors[:300], 32)
    assert (ids[:, 0] == np.arange(300)).mean() > 0.99
