"""Text operators against plain-Python versions, on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from thermoflow.llm import (
    byte_bpe, components, decontamination, fingerprints, languages, licenses, near_duplicates, personal_data, token_store,
    toxicity, url_reputation,
)
from thermoflow.session import work_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n a", "one", "it's we'll 's ''s don't", "naïve café 日本語 ²³  x", "a" * 3000, "word " * 2000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def sentence(rng, words):
    return " ".join(rng.choice("river stone cloud paper green walks under seven bright house".split()) + str(rng.randrange(40)) for _ in range(words))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_bpe_matches_the_library_and_decodes(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab1 's t're ve'll'\n\t é.!") for _ in range(rng.randrange(80))) for _ in range(300)]
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    expected = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == expected.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    both = byte_bpe.encode(table(spark, texts), ranks, decoded=True).collect()
    assert sorted(both, key=str) == sorted(rows, key=str)


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    text = "it's  a long text, with 12 words\n\n and more " * 50
    whole = byte_bpe.PieceEncoder(byte_bpe.rank_merger(ranks)).encode([text, text])
    monkeypatch.setattr(byte_bpe, "STRETCH", 100)
    parts = byte_bpe.PieceEncoder(byte_bpe.rank_merger(ranks)).encode([text, text])
    assert np.array_equal(whole[0], parts[0]) and np.array_equal(whole[1], parts[1])


def test_token_store_keeps_order_and_finds_keys(spark, monkeypatch):
    texts = ODD + [f"text number {i}" for i in range(200)]
    keys = [(i * 7919) % 100003 for i in range(len(texts))]
    keys[3] = None
    keys[5] = keys[6]
    path = work_folder(spark, "store")
    rows = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string")
    token_store.write_store(rows, path, tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in found] == sorted(keys, key=lambda k: (k is not None, k))
    start = 0
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == start
        assert ids in [library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in zip(keys, texts) if k == row["key"]]
        start += len(ids)
    some = token_store.read_store(spark, path, [keys[20], keys[5], -4]).collect()
    assert sorted(r["key"] for r in some) == sorted([keys[20], keys[5], keys[5]])


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(-10**12, 10**12, 3000))
    seeds, slot = token_store.build_index(keys)
    assert sorted(slot.tolist()) == list(range(len(keys)))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(8)
    base = [sentence(rng, n) for n in (3, 4, 30, 60, 200)]
    texts = ODD + base + base + [base[0].upper()]
    for text in base[2:] * 25:
        words = text.split()
        for _ in range(rng.randrange(1, 1 + len(words) // 20 + 1)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


def test_groups_do_not_depend_on_the_number_of_partitions(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 200) for _ in range(40)]
    texts += [t.replace(t.split()[100], "changed", 1) for t in texts]
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i % 40 for i in range(80)}


def test_an_original_is_grouped_with_a_thousand_edited_copies(spark):
    rng = random.Random(12)
    original = sentence(rng, 404).split()
    texts = [" ".join(original)]
    for i in range(1000):
        # 48 of 400 shingles change: 0.79 like the original, less than 0.75 like each other.
        words = list(original)
        for at in rng.sample(range(4, 396, 7), 8):
            words[at:at + 2] = [f"edit{i}x{at}", f"more{i}x{at}"]
        texts.append(" ".join(words))
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_pairs_are_found_among_many_texts_that_share_a_template(spark):
    rng = random.Random(13)
    template = sentence(rng, 200)
    texts = []
    for _ in range(600):
        # Two texts of a pair are 0.77 alike, others 0.73.
        common = sentence(rng, 5)
        texts += [f"{template} {common} {sentence(rng, 31)}" for _ in range(2)]
    sets = [shingles(t) for t in texts[:4]]
    like = lambda a, b: len(a & b) / len(a | b)
    assert like(sets[0], sets[1]) >= 0.75 > like(sets[0], sets[2])
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    found = {r["vertex"]: r["component"] for r in components.components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (6, 20, 45, 120)] + ["two words", None, ""]
    texts = ODD + [sentence(rng, 3000) + " " + items[i % 4].upper() + "\n" + sentence(rng, 500) for i in range(12)] + ["two words", sentence(rng, 900)]
    sets = [shingles(t) for t in items]
    expected = {(d, i) for d, t in enumerate(texts) for i, s in enumerate(sets) if s and len(s & shingles(t)) >= 0.75 * len(s)}
    benchmark = table(spark, items, "item_id long, text string")
    found = decontamination.contaminated(table(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and len(expected) == 13
    assert decontamination.contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_toxicity_learns_insults_and_leaves_clean_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(4))
    say = lambda bad: f". {word()} you {rng.choice(['blorp', 'zanty']) if bad else word()} {word()}"
    rows = [(sentence(rng, 20) + say(i % 5 == 0), int(i % 5 == 0)) for i in range(800)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, label int"))
    assert set(model.insults) == {"blorp", "zanty"}
    assert model.score("what a Blorp!") > 0.5 > max(model.score(t) for t in [None, "", "blorping along", sentence(rng, 50)])
    empty = toxicity.learn(spark.createDataFrame([], "text string, label int"))
    assert not empty.insults and empty.score("anything") < 0.5


def test_grammar_tells_circumstances():
    found = dict(toxicity.Grammar().matches(["target", "negation", "insult", "report", "", "", "", "threat"]))
    assert found == {2: [0, 1, 2], 7: [4, 7]}


def test_languages_of_mixed_text(spark):
    words = {"aa": "kalima", "bb": "strüschtz", "cc": "игорьва"}
    rng = random.Random(2)
    make = lambda lang, n: " ".join("".join(rng.choice(words[lang]) for _ in range(6)) for _ in range(n))
    model = languages.learn(spark.createDataFrame([(make(x, 40), x) for x in words for _ in range(30)], "text string, label string"))
    texts = [make("aa", 30) + " " + make("bb", 50), make("cc", 3), make("bb", 900), None, "", "12 !!", "\u0301 12 \u0301\u0301"]
    rows = languages.language_spans(table(spark, texts), model).withColumn("main", languages.main_language("spans")).collect()
    found = {r["doc_id"]: (r["main"]["lang"], [s["lang"] for s in r["spans"]]) for r in rows}
    assert found == {0: ("bb", ["aa", "bb"]), 1: ("cc", ["cc"]), 2: ("bb", ["bb"]), 3: ("und", []), 4: ("und", []), 5: ("und", []), 6: ("und", [])}


def test_best_path_matches_a_plain_viterbi(monkeypatch):
    monkeypatch.setattr(languages, "PART", 7)
    rng = np.random.default_rng(1)
    first = np.array([0, 0, 5, 40, 41, 90])
    score = rng.normal(0, 9, (90, 3)).astype(np.float32)
    labels = languages.label_words(score, first)
    value = lambda own, path: own[np.arange(len(path)), path].sum() - languages.SWITCH * (path[1:] != path[:-1]).sum()
    for a, b in zip(first[:-1], first[1:]):
        best = np.zeros(3)
        for row in score[a:b]:
            best = np.maximum(best, best.max() - languages.SWITCH) + row
        assert a == b or value(score[a:b], labels[a:b].astype(int)) == pytest.approx(best.max(), abs=1e-2)


def test_personal_data_is_found_checked_and_masked(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@mail.example.com or call +1 (555) 555-0100. Card 4111 1111 1111 1111, not 4111 1111 1111 1112; é 10.0.0.256 10.0.0.25"
    row = table(spark, [text]).select(personal_data.personal_spans("text").alias("s"), personal_data.masked("text").alias("m")).first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["s"]] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (555) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")]
    assert row["m"].startswith("Mail <EMAIL> or call <PHONE>. Card <CARD>, not 4111")
    odd = table(spark, ODD).select("doc_id", personal_data.masked("text").alias("m")).collect()
    assert [r["m"] for r in sorted(odd)] == ODD
    assert personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32")[0].order == personal_data.KINDS.index("iban")


def test_licence_phrases_and_notices(spark):
    texts = ODD + ["The MIT-License; mit license, GNU General Public License", "mitKlicense apache licenses", "x Licensed under CC BY-NC 4.0."]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    words = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "") for t in texts]
    assert [rows[i]["n_words"] for i in range(len(texts))] == [len(w) for w in words]
    n = len(ODD)
    assert [(s["start"], s["label"]) for s in rows[n]["phrases"]] == [(1, "mit"), (3, "mit"), (6, "gpl")]
    assert not rows[n + 1]["phrases"] and [s["label"] for s in rows[n + 2]["notices"]] == ["cc-by-nc"]


def test_notices_are_told_apart_and_count_each_place_once(spark):
    notice = "under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    gpl = "You can redistribute it and/or modify it " + notice.format("")
    texts = [gpl, notice.format("Lesser "), notice.format("Affero "), "all rights all rights", "All rights reserved. All rights reserved.",
             gpl.replace("redistribute it", "redistribute this program")]
    rows = {r["doc_id"]: [(s["start"], s["label"]) for s in r["notices"]] for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert rows == {0: [(0, "gpl")], 1: [(0, "lgpl")], 2: [(0, "agpl")], 3: [], 4: [(0, "reserved"), (3, "reserved")], 5: [(0, "gpl")]}


def test_url_rules_and_reputation(spark):
    urls = ["https://a.Example.NET/en/1?x", "http://example.net", "http://b.com/de/", "ftp://bad.site.org/fr/1", "http://bad.site.org?q", None, "no scheme"]
    outcomes = spark.createDataFrame([("bad.site.org", 95.0, 100)] + [(f"h{i}.good.com", 0.0, 100) for i in range(9)], "host string, bad double, n long")
    pages = table(spark, urls, "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "", None, "allow"), 2: ("b.com", "/de/", None, "allow"),
        3: ("bad.site.org", "/fr/1", "org/fr/", "allow"), 4: ("bad.site.org", "", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_new_hosts_take_the_reputation_of_their_domain(spark):
    rows = [(f"h{i}.bad.org", 100.0, 100) for i in range(5)] + [(f"h{i}.good{i}.org", 0.0, 100) for i in range(9)]
    outcomes = spark.createDataFrame(rows, "host string, bad double, n long")
    pages = table(spark, ["http://new.bad.org/", "http://new.good1.org/", "http://other.org/", "http://a.com/"], "page_id long, url string")
    found = {r["page_id"]: r for r in url_reputation.judge_urls(pages, outcomes, {}).collect()}
    assert [found[i]["verdict"] for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert found[0]["rate"] > 0.9 and found[1]["rate"] < found[2]["rate"] < 0.5


def test_fingerprints_merge_and_find_short_texts_in_long_ones(spark):
    rng = random.Random(1)
    short, long = sentence(rng, 60), sentence(rng, 3000)
    texts = ODD + [short, long, long + " " + short, sentence(rng, 2000)]
    prints = table(spark, texts).select("doc_id", fingerprints.fingerprint("text").alias("p"))
    pairs = prints.alias("a").join(prints.alias("b"), how="cross").select(
        "a.doc_id", "b.doc_id", fingerprints.containment("a.p", "b.p"), fingerprints.merge("a.p", "b.p")["hashes"], "b.p.hashes")
    found = {(r[0], r[1]): r for r in pairs.collect()}
    n = len(ODD)
    assert all(found[i, i][2] == 1 for i in range(len(texts)))
    assert found[n, n + 2][2] > 0.9 and found[n, n + 3][2] == 0 and found[n + 1, n + 2][2] > 0.9
    assert set(found[n + 1, n][3]) <= set(found[n + 1, n + 2][4]) | set(found[n, n][4])
    assert zlib.crc32(repr(found[n, n][4]).encode()) == zlib.crc32(repr(found[n, n][3]).encode())


def test_a_text_full_of_notices_is_read_in_stretches(spark):
    notices = ["all rights reserved " * 4000, "all rights all rights reserved " * 300]
    found = {r["doc_id"]: [s["start"] for s in r["notices"]] for r in licenses.scan_licenses(table(spark, notices)).collect()}
    assert found == {0: list(range(0, 12000, 3)), 1: list(range(2, 1500, 5))}


def test_numeric_hosts_share_no_domain_and_ports_do_not_count(spark):
    outcomes = spark.createDataFrame(
        [("10.0.0.1", 100.0, 100), ("10.1.0.1", 0.0, 0), ("a.shop.co.uk:8080", 50.0, 100), ("me@b.shop.co.uk", 0.0, 0), ("[::1]:80", 0.0, 0)]
        + [(f"h{i}.good.com", 0.0, 100) for i in range(9)], "host string, bad double, n long")
    rows = {r["host"]: r for r in url_reputation.reputation(outcomes).collect()}
    levels = {h: (rows[h]["domain"], rows[h]["suffix"]) for h in rows if "good" not in h}
    assert levels == {"10.0.0.1": ("10.0.0.1", ""), "10.1.0.1": ("10.1.0.1", ""), "a.shop.co.uk:8080": ("shop.co.uk", "co.uk"),
                      "me@b.shop.co.uk": ("shop.co.uk", "co.uk"), "[::1]:80": ("[::1]", "")}


def test_texts_without_spaces_have_fingerprints_that_compare(spark):
    rng = random.Random(3)
    text = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(900))
    other = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(900))
    pairs = spark.createDataFrame([(text, text[:600] + other[:300]), (text, other)], "a string, b string")
    like = [r[0] for r in pairs.select(fingerprints.containment(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()]
    assert 0.4 < like[0] < 0.9 and like[1] == 0


def test_speech_after_a_colon_is_reported():
    model = toxicity.Model({"idiot": 1.0}, (0.0,) * (toxicity.FEATURES + 1))
    assert (model.features('She said: "you idiot"') == model.features("She said you idiot")).all()
    assert model.features("She said. You idiot")[3] == 0 < model.features("She said: you idiot")[3]
