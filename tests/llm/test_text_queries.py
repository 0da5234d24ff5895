"""Queries over a small folder of tables, against plain versions of what they report."""

import hashlib
import random
import re

import pytest

from thermoflow.llm import queries
from thermoflow.session import work_folder

# Made up for the test: personal data, licence phrases, insults and odd texts.
TEXTS = [None, "", " ", "Mail a.b@c.example or x@y, call +49 (30) 1234-5678 or +12", "10.0.0.1 and 999.1.1.1 and 1.2.3.4.5",
         "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "The MIT License. mit license; Apache-License", "é@b.c 日本 general PUBLIC license"]


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(4))
    texts = TEXTS + [f"{word()} {word()}. {word()} you {'blorp' if i % 4 == 0 else word()} {word()}" for i in range(400)]
    path = work_folder(spark, "text-tables")
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, 1, int("blorp" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


def test_licence_places(spark, folder):
    path, texts = folder
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in queries.license_scan(spark, path).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(found), ",".join(sorted({x for _, x in found})))
        assert (r["first_word"], r["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_digests(spark, folder):
    path, texts = folder
    digits = lambda t: re.sub(r"[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and _luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    for r in queries.personal_data_spans(spark, path).collect():
        spans = [(m.start(), n, m.end(), kind) for n, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, texts[r["doc_id"]] or "") if valid(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[3] == k for s in spans) for k in kinds]


def test_held_out_texts_are_told_apart(spark, folder):
    path, texts = folder
    rows = queries.toxicity_scores(spark, path).collect()
    assert len(rows) == len(texts) and 0.1 < sum(r["held_out"] for r in rows) / len(rows) < 0.3
    assert all(r["predicted"] == int("blorp" in (texts[r["doc_id"]] or "")) for r in rows if r["held_out"])
