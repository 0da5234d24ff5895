"""Periodic runs, source divergence and resharding against plain-Python versions, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from thermoflow.llm import periodic_runs, shards, source_divergence
from thermoflow.session import work_folder


def plain_runs(words):
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            size = i + p - start
            own = words[start:start + size]
            if size >= max(12, 2 * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((start, size, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(200):
        x = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(40))]
        longest = [max(j - i for j in range(i + 1, len(x) + 1) if all(x[i:j] < x[k:j] for k in range(i + 1, j))) for i in range(len(x))]
        assert periodic_runs.lyndon_lengths(np.array(x, np.int64)).tolist() == longest


def test_periodic_runs_match_all_periods(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "A a " * 6, "x\x00 y " * 9, "ä b " * 20, "w " * 5000]
    for _ in range(200):
        words = [rng.choice("abcde"[:rng.choice([2, 3, 5])]) for _ in range(rng.randrange(70))]
        texts.append(" ".join(words[:rng.randrange(1, 20)] * rng.randrange(1, 5) + words))
    rows = spark.createDataFrame([(None if i == 7 else i % 150, t, 1) for i, t in enumerate(texts)], "id long, body string, runs int")
    found = periodic_runs.periodic_runs(rows, "id", "body").collect()
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        again = {k for start, size, p in runs for k in range(start + p, start + size)}
        short = b" ".join(w for k, w in enumerate(words) if k not in again).decode()
        expected.append((None if i == 7 else i % 150, runs, short))
    assert sorted(((r["id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=str) == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(rows.limit(0), "id", "body").count() == 0


def test_source_divergence_matches_plain_counts(spark):
    rng = random.Random(6)
    words = ["Tree", "tree", "Haus", "straße", "ÉCOLE", "école", "river", "it's", "x2y", "日本"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "", None]),
             rng.choice([None, "", "1 2"] + 20 * [" ".join(rng.choices(words, range(1, 11), k=rng.randrange(30)))])) for _ in range(300)]
    rows += [("fr", "only", "rare words"), ("fr", "other", None), ("it", "alone", "nothing")]
    counts, docs = {}, {}
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    expected = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 20]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[r][t]) for t in kept), r) for r in sources if r != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 3)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                expected |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:top])}
    table = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, term int")
    found = source_divergence.source_divergence(table, documents=20, top=3).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts(spark):
    row = spark.createDataFrame([(7_000_000_000_001, 80_000_000_000_003, 1_000_003)], "n long, total long, terms long")
    found = row.select(source_divergence.share("n", "total", "terms")).first()[0]
    assert found == 1 + 10**9 * (7_000_000_000_001 + 5) // (80_000_000_000_003 + 5 * 1_000_003)


def test_cheapest_flow_matches_all_flows():
    rng = random.Random(9)
    for _ in range(60):
        supply = [rng.randrange(6) for _ in range(2)]
        room = [rng.randrange(6) for _ in range(3)]
        room[0] += max(0, sum(supply) - sum(room))
        cost = np.array([[rng.randrange(5) for _ in room] for _ in supply], float)
        flow = shards.cheapest_flow(supply, room, cost)
        assert flow.sum(1).tolist() == supply and (flow.sum(0) <= room).all() and (flow >= 0).all()
        splits = [[(a, b, n - a - b) for a in range(n + 1) for b in range(n - a + 1)] for n in supply]
        all_costs = [(np.array([x, y]) * cost).sum() for x in splits[0] for y in splits[1] if (np.add(x, y) <= room).all()]
        assert (flow * cost).sum() == min(all_costs)


def test_resharding_keeps_every_document_and_moves_little(spark):
    rng = random.Random(1)
    texts = [None, "", "é" * 300] + ["w" * rng.randrange(200) for _ in range(600)]
    rows = spark.createDataFrame([(i // 2, t, "old", 3) for i, t in enumerate(texts)], "doc_id long, text string, shard string, slot int").repartition(3)
    path = work_folder(spark, "shards")
    shards.write_shards(rows, path, 3)
    before = {r["doc"]: r["shard"] for r in shards.read_shards(spark, path).collect()}
    for target in (5, 2):
        flow = shards.reshard(spark, path, target)
        found = shards.read_shards(spark, path).collect()
        assert sorted((r["doc"] for r in found), key=str) == sorted(rows.collect(), key=str)
        sizes = Counter()
        for r in found:
            assert r["size"] == len((r["doc"]["text"] or "").encode()) + 1
            sizes[r["shard"]] += r["size"]
        for shard in range(target):
            slots = sorted(r["slot"] for r in found if r["shard"] == shard)
            assert slots == list(range(len(slots))) and slots
        assert max(sizes.values()) - min(sizes.values()) <= 600
        # Only what has to leave a shard moves: two fifths from three shards to five.
        moved = sum(r["size"] for r in found if before[r["doc"]] != r["shard"])
        if target == 5:
            assert abs(moved - 0.4 * sum(sizes.values())) < 2000 and flow.shape == (3, 5)
        before = {r["doc"]: r["shard"] for r in found}


def test_an_empty_table_has_empty_shards(spark):
    path = work_folder(spark, "shards")
    shards.write_shards(spark.createDataFrame([], "doc_id long, text string"), path, 4)
    assert shards.reshard(spark, path, 6).sum() == 0
    assert shards.read_shards(spark, path).count() == 0
