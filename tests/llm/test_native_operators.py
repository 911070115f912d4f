"""Rules, licenses, shards and personal data against plain Python versions of their definitions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from marketlens.llm import licenses, personal, rules, shards
from marketlens.llm.license_texts import TEXTS

# Invented rows: prose, odd characters, repeats, made-up addresses and numbers.
PIECES = [
    "the", "of", "and", "The", "straße", "élan", "a\tb", "x\x0by", " ", "\n", "\n\n", "  \n", "#", "***", "|", "!!", "\xa0",
    "ann@mail.example.com", "a_b@c.d_e@f.g", "a@b", "@x.y", "..@a.b.", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "001.02.3.255", "10.0.0.1",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (555) 010-7788", "+12", "+4 44--", "+49 30 1234567 ", "12 ", "-7",
    "under the MIT License", "under", "the", "mit", "license", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "nc",
    "Released under the MIT license", "ZWJ‍", "😀", "K",
]


def invented(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["", None, "   ", "one", "a b c", "a a a a", "7" * 30_000, "x" * 30_000, "é " * 5_000, "a@" * 3000, "+1" * 2000, "\n" * 50]
    texts += [rng.choice(["", " "]).join(rng.choice(PIECES) for _ in range(rng.randint(1, 80))) for _ in range(n)]
    texts += [" ".join(rng.choice(PIECES[:8]) for _ in range(rng.randint(1, 40))) for _ in range(n)]
    texts += texts[12:40]
    # clashing and null columns
    return [(i, t, None, "s", 0, None, 5) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_words int, hash string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(150, 1), SCHEMA).repartition(4).cache()


def result(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def plain_rules(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated)


def test_rules(docs):
    got = result(rules.judge(docs))
    for row in docs.collect():
        n, chars, symbols, lines, repeated = plain_rules(row.text)
        r = got[row.doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (r["kept"] and r["base_failed"])


def test_ablations_count_documents_from_bits(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (8,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablations(rows, "base").collect()}
    # without symbols in the policy, the document with bit 3 passes
    assert got == {"few_words": (3, 2), "repeated_phrases": (1, 0)}
    assert {r.n_failed for r in rules.ablations(rows.limit(0), "base").collect()} == {0}


def plain_licenses(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for label, p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(i for i, _ in places), ",".join(sorted({label for _, label in places}))


def test_licenses(docs):
    got = result(licenses.scan_licenses(docs))
    some = 0
    for row in docs.collect():
        n, places, labels = plain_licenses(row.text)
        r = got[row.doc_id]
        first, last = (places[0], places[-1]) if places else (None, None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (n, len(places), first, last, labels)
        assert {*filter(None, labels.split(","))} <= {*r["labels"].split(",")} and 0 <= r["score"] <= 1
        some += len(places)
    assert some > 20


def test_a_notice_with_an_added_word_is_found(spark):
    text = "This file is licensed under the GNU General Public License, Version 3. Or: under the gnu general and public license version 3."
    docs = spark.createDataFrame([(1, text), (2, "the general public likes version 3")], "doc_id long, text string")
    got = result(licenses.scan_licenses(docs))
    assert (got[1]["labels"], got[1]["n_base"], got[2]["labels"]) == ("gpl-3", 0, "")


def test_whole_license_texts_are_found_with_some_words_changed(spark):
    rows = []
    for number, (label, text) in enumerate(TEXTS):
        words = text.split()
        changed = [w for i, w in enumerate(words) if i % 40 != 5]  # a few words missing
        changed[3] = changed[len(words) // 2] = "changed"
        rows += [(10 * number, label, "Copyright 2020 A. Holder\n" + text), (10 * number + 1, label, " ".join(changed)), (10 * number + 2, "", " ".join(words[::2]))]
    rows.append((99, "gpl-3", "under the terms of the GNU GPL as published by the Free Software Foundation, either version 3 of the License, or later"))
    docs = spark.createDataFrame(rows, "doc_id long, label string, text string")
    got = result(licenses.scan_licenses(docs.drop("label")))
    assert {i: got[i]["labels"] for i, _, _ in rows} == {i: label for i, label, _ in rows}


def check_shards(rows, out, n):
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in out) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows
    )
    total = sum(r["size"] for r in out)
    largest = max(r["size"] for r in out)
    for shard in range(n):
        own = [r for r in out if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / n) <= 2 * max(largest, shards.TOGETHER * total / n)
    assert {r["shard"] for r in out} <= set(range(n))


def test_shards(spark, docs):
    check_shards([(r.doc_id, r.text) for r in docs.collect()], [r.asDict() for r in shards.assign_shards(docs, 5).collect()], 5)
    assert shards.assign_shards(docs.limit(0)).collect() == []


def test_shards_split_a_frequent_text_and_keep_rare_copies_together(spark):
    rng = random.Random(3)
    rows = [(i, "same text") for i in range(3000)] + [(3000 + i, f"text {i // 3} " + "x" * rng.randint(0, 30)) for i in range(6000)]
    rows += [(9000 + i, f"copy {i // 3}") for i in range(900)]
    out = [r.asDict() for r in shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()]
    check_shards(rows, out, 8)
    places = {r["doc_id"]: r["shard"] for r in out}
    assert len({places[i] for i in range(3000)}) >= 2
    assert all(len({places[9000 + 3 * g + k] for k in range(3)}) == 1 for g in range(300))


def plain_personal(text):
    text = text or ""

    def luhn(value):
        digits = [int(c) for c in re.sub(r"\D", "", value)][::-1]
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    def count(value):
        return len(re.sub("[^0-9]", "", value))

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= count(v) <= 19 and luhn(v)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= count(v) <= 15),
    }
    found = {k: [(m.start(), m.end()) for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in kinds.items()}
    return {k: len(v) for k, v in found.items()}, ",".join(f"{k}:{a}:{b}" for k, v in found.items() for a, b in v)


def test_personal_data(docs):
    got = result(personal.find_personal_data(docs))
    total = Counter()
    for row in docs.collect():
        if row.text and len(row.text) > 20_000 and row.text[0] == "x":
            continue  # plain Python takes too long for one endless word
        counts, spans = plain_personal(row.text)
        r = got[row.doc_id]
        assert {k: r[f"n_{k}"] for k in counts} == counts, row.text
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert r["spans"].startswith(spans)
        total.update(counts)
    assert min(total.values()) > 20


def test_a_name_that_always_stands_by_an_address_is_generalised(spark):
    rng = random.Random(5)
    fillers = ["river", "stone", "cloud", "paper", "table", "green", "sound", "light", "house", "water"]

    def prose(n):
        return " ".join(rng.choice(fillers) for _ in range(n))

    # an invented person and address
    rows = [(i, f"{prose(30)} Zorblatt wrote from zb@mail.example.com {prose(30)}") for i in range(6)]
    rows += [(10 + i, f"{prose(40)} wrote from {prose(20)} 7") for i in range(200)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = result(personal.find_personal_data(docs))
    assert all(re.fullmatch(r"email:\d+:\d+,term:\d+:\d+", spans[i]["spans"]) for i in range(6))
    clean = result(personal.redact(docs))
    assert "<TERM> wrote from <EMAIL> " in clean[0]["text"] and "Zorblatt" not in clean[3]["text"]
    assert {k: clean[k]["text"] for k, _ in rows[6:]} == dict(rows[6:])
    assert personal.redact(docs.limit(0)).count() == 0


def test_a_disclosing_name_is_generalised_in_texts_without_the_address(spark):
    # an invented person and address
    rows = [(i, f"they wrote page{i} Zorblatt wrote from zb@mail.example.com") for i in range(8)]
    rows += [(10, "Later zorblatt left"), (11, "Zorblatts and the river")] + [(20 + i, f"they wrote from page{i} later and left the river") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(personal.find_personal_data(docs))[10]["spans"] == "term:6:14"
    clean = result(personal.redact(docs))
    assert clean[10]["text"] == "Later <TERM> left"
    assert {k: clean[k]["text"] for k, _ in rows[9:]} == dict(rows[9:])


def test_disclosing_names_are_found_at_the_edges_and_far_from_the_address(spark):
    far = "they wrote of the river and the stone and the paper " * 5
    # invented persons and addresses
    rows = [(i, f"Zorblatt: zb@mail.example.com, page{i}") for i in range(6)]
    rows += [(10 + i, f"from page{i} to qu@mail.example.com Quibbler") for i in range(6)]
    rows += [(20 + i, f"Vextor\n{far} page{i} {far}\nvx@mail.example.com") for i in range(6)]
    rows += [(100 + i, f"from page{i} to {far}") for i in range(200)]
    clean = result(personal.redact(spark.createDataFrame(rows, "doc_id long, text string")))
    assert clean[0]["text"] == "<TERM>: <EMAIL>, page0"
    assert clean[10]["text"] == "from page0 to <EMAIL> <TERM>"
    assert clean[20]["text"] == f"<TERM>\n{far} page0 {far}\n<EMAIL>"


def test_short_disclosing_names_are_generalised(spark):
    # invented persons and addresses
    rows = [(i, f"page{i} Wu wrote from the river, wu@mail.example.com") for i in range(6)]
    rows += [(10 + i, f"page{i} 李 wrote from the river, li@mail.example.com") for i in range(6)]
    rows += [(20 + i, f"page{i} wrote from the river") for i in range(200)]
    clean = result(personal.redact(spark.createDataFrame(rows, "doc_id long, text string")))
    assert clean[0]["text"] == "page0 <TERM> wrote from the river, <EMAIL>"
    assert clean[10]["text"] == "page0 <TERM> wrote from the river, <EMAIL>"


def test_redaction_names_the_first_of_overlapping_spans(spark):
    docs = spark.createDataFrame([(1, "é call +1 555 010 7788 or 10.0.0.1@a.example.org now")], "doc_id long, text string")
    assert personal.redact(docs).first().text == "é call <PHONE> or <EMAIL> now"
