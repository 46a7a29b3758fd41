"""Prefix tries, whitened embeddings and SimHash duplicates against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ratebook.llm import jaccard_join, lookups, prefix_trie, simhash, whitening

MESSAGE = "conv_id long, turn long, role string, text string, node string, depth string"


def trie_by_hand(talks: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(list)
    for conversation, messages in talks.items():
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(conversation)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> tuple[int, int]:
        sums = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return (sum(x for x, _ in sums) or int(not sums)), own + sum(x for _, x in sums)

    def row(node: tuple) -> tuple:
        ends = sorted(x for x in members[node] if len(talks[x]) == len(node))
        above = min(members[node[:-1]]) if node else None
        return (min(members[node]), len(node), above, len(members[node]), len(children[node]), *below(node), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())

    return Counter(map(row, members))


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 50)  # many stretches and shelves
    monkeypatch.setattr(prefix_trie, "TURN_BITS", 2)
    monkeypatch.setattr(prefix_trie, "IDS", 3)
    r = random.Random(3)
    talks = {i: [(r.choice(["user", "assistant"]), r.choice(["", "hm", "é yes"])) for _ in range(r.randint(1, 5))] for i in range(60)}
    talks |= {100 + i: [("user", "a very common talk"), ("assistant", "indeed")] for i in range(40)}
    talks |= {200: [("user", str(i)) for i in range(30)], 201: [("user", str(i)) for i in range(25)], -5: [], 300: []}
    rows = [(i, turn - 3, role or None, text or None, "x", "y") for i, messages in talks.items() for turn, (role, text) in enumerate(messages)]
    r.shuffle(rows)
    every = spark.createDataFrame([(i,) for i in [*talks, 7, 7]], "conv_id long")
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, MESSAGE), every).collect()
    assert Counter(map(tuple, found)) == trie_by_hand(talks)


def test_trie_of_odd_rows(spark):
    rows = [(None, 1, "user", "lost", None, None), (1, None, "user", "first", None, None), (1, 5, None, "last", None, None), (1, 5, None, "last", None, None), (2, 0, "user", "first", None, None)]
    found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, MESSAGE)).collect()
    assert Counter(map(tuple, found)) == trie_by_hand({1: [("user", "first"), ("", "last"), ("", "last")], 2: [("user", "first")]})
    assert prefix_trie.shared_beginnings(spark.createDataFrame([], MESSAGE)).isEmpty()


def test_deep_tries_take_no_more_jobs_than_shallow_ones(spark):
    def jobs(depth: int) -> int:
        rows = [(i, turn, "user", str(turn if turn < i else -i), "x", "y") for i in range(1, depth, 3) for turn in range(depth)]
        spark.sparkContext.setJobGroup(f"trie of depth {depth}", "")
        found = prefix_trie.shared_beginnings(spark.createDataFrame(rows, MESSAGE)).collect()
        spark.sparkContext.setJobGroup("", "")
        assert max(row["depth"] for row in found) == depth
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trie of depth {depth}"))

    assert jobs(90) <= jobs(6) + 15


def whitened_by_hand(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, ways = np.linalg.eigh(centred.T @ centred / len(distinct))
    variances, ways = variances[::-1][:components], ways[:, ::-1][:, :components]
    return np.abs((vectors - distinct.mean(axis=0)) @ ways / np.sqrt(variances)), variances


@pytest.mark.parametrize("flat", [False, True])
def test_whitening_equals_an_eigendecomposition(spark, flat):
    r = np.random.default_rng(6)
    vectors = 1_000_000 + np.round(r.standard_normal((80, 6)) * (20 if flat else [90, 50, 30, 12, 5, 2])).astype(int)
    vectors[40:] = vectors[:40]
    vectors[1, 0] += 3
    odd = [(None, None), (901, None), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2]), (904, [])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, vector array<long>").repartition(3)
    found = {(row["vec_id"], row["component"]): row for row in whitening.whiten(rows, components=4).collect()}
    expected, variances = whitened_by_hand(vectors, 4)
    assert set(found) == {(i, k + 1) for i in range(80) for k in range(4)}
    distinct = np.unique(vectors, axis=0)
    for (i, k), row in found.items():
        assert abs(abs(row["whitened"]) - expected[i, k - 1]) < 1e-8
        assert (row["n"], row["deviation"]) == (len(distinct), int(((len(distinct) * vectors[i] - distinct.sum(axis=0)) ** 2).sum()))
        assert abs(row["explained"] - variances[k - 1] / distinct.var(axis=0).sum()) < 1e-10 and row["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, vector array<long>"
    line = spark.createDataFrame([(i, [i, 5, 2 * i]) for i in range(5)], schema)
    assert {row["component"] for row in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], schema)).isEmpty()
    assert whitening.whiten(spark.createDataFrame([], schema)).isEmpty()
    equal = spark.createDataFrame([(i, [x if k == i // 2 else 0 for k in range(4)]) for i in range(8) for x in [9 - 18 * (i % 2)]], schema)
    assert {(row["component"], round(row["explained"], 9)) for row in whitening.whiten(equal).collect()} == {(k, 0.25) for k in range(1, 5)}


def simhash_by_hand(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", "".join(x.lower() if x.isascii() else x for x in text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def classes_by_hand(prints: list[int]) -> list[int]:
    label = list(range(len(prints)))
    while True:
        new = [min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
        if new == label:
            return label
        label = new


def test_simhash_duplicates_equal_brute_force(spark):
    r = random.Random(7)
    words = lambda n: " ".join(r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(n))
    base = words(400)
    texts = [None, "", " \n", "One", "one\ttwo", "É é\x1cx y", base, base.upper(), words(4_000), *(base + f" end{i}" for i in range(30)), *(words(r.randint(1, 30)) for _ in range(40))]
    docs = spark.createDataFrame([(5 * i, text, "x", "y") for i, text in enumerate(texts)], "doc_id long, text string, fingerprint string, n string").repartition(3)
    prints = list(map(simhash_by_hand, texts))
    expected = {(5 * i, f"{x:016x}", 5 * label) for i, (x, label) in enumerate(zip(prints, classes_by_hand(prints), strict=True))}
    assert set(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    repeated = spark.createDataFrame([(1, base), (1, base), (None, base), (2, words(50))], "doc_id long, text string")
    assert Counter((row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(repeated).collect()) == {(1, 1): 2, (None, 1): 1, (2, 2): 1}
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def test_large_shards_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)
    monkeypatch.setattr(simhash, "PAIRS", 100)
    r = random.Random(1)
    prints = {0, 1 << 63 | 7} | {sum(1 << bit for bit in r.sample(range(64), 3)) for _ in range(150)} | {r.getrandbits(64) for _ in range(100)}
    prints |= {x ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for x in list(prints)[:80]}
    prints = sorted(prints)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    pairs = simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long").repartition(4)).collect()
    place = {x: i for i, x in enumerate(signed)}
    label = simhash.joined(len(prints), iter([tuple(np.array([[place[a], place[b]] for a, b in pairs]).T)]))
    assert label.tolist() == classes_by_hand(prints)


@pytest.fixture
def no_small_tables(spark):
    """Joins as they are between tables too large to be sent to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_documents_without_a_copy_stay_where_they_are(spark, no_small_tables):
    text = F.expr("concat_ws(' ', transform(sequence(1, 20), i -> concat('word', id % 190, 'x', i)))")
    docs = spark.range(200, numPartitions=8).select(F.col("id").alias("doc_id"), F.col("id").alias("row"), text.alias("text"), F.spark_partition_id().alias("before"))
    for kept in (jaccard_join.keep_first_of_similar(docs), jaccard_join.keep_one_row_of_similar(docs, "row")):
        rows = kept.withColumn("after", F.spark_partition_id()).collect()
        assert sorted(row["doc_id"] for row in rows) == list(range(190))
        assert sum(row["before"] == row["after"] for row in rows) >= 185


@pytest.mark.parametrize("bits", [64, 1 << 24])
def test_rows_are_left_out_by_key(spark, monkeypatch, bits):
    monkeypatch.setattr(lookups, "MARKS", bits)
    rows = spark.createDataFrame([(i % 100 if i % 7 else None, i) for i in range(300)], "key int, number long")
    keys = spark.createDataFrame([(i,) for i in [*range(0, 100, 3), 3, 500, None]], "key long")
    found = {row["number"] for row in lookups.leave_out(rows, keys, "key").collect()}
    assert found == {i for i in range(300) if not i % 7 or i % 100 % 3}
    near, far = lookups.split(rows, keys, "key")
    assert near.count() + far.count() == 300
    assert not [row for row in far.collect() if row["key"] is not None and row["key"] % 3 == 0]


def test_few_sets_are_held_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2 * jaccard_join.HELD + 5))})
    pieces = list(jaccard_join.parts(iter([batch, batch.slice(0, 0)])))
    assert max(map(len, pieces)) == jaccard_join.HELD
    assert [x for piece in pieces for x in piece.column(0).to_pylist()] == batch.column(0).to_pylist()
