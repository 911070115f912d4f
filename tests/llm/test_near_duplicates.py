"""Near duplicates and connected components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from marketlens.llm import near_duplicates as nd
from marketlens.llm.components import connected_components


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 501 + i) for i in range(300)] + [(900, 900), (5, 5)]
    links += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    rng.shuffle(links)
    real = [(a, b) for a, b in links if a != b]
    expected = components({n for link in real for n in link}, real)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_set(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def invented() -> list[tuple]:
    """Made-up texts: near and exact copies of many degrees, one large group, a shared passage."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioukrstlmn") for _ in range(rng.randint(2, 8))) for _ in range(3000)]

    def prose(n):
        return [rng.choice(words) for _ in range(n)]

    def changed(text, n):
        text = list(text)
        for _ in range(n):
            text[rng.randrange(len(text))] = rng.choice(words)
        return text

    texts = [prose(rng.randint(1, 150)) for _ in range(150)]
    for _ in range(60):
        base = prose(rng.randint(30, 200))
        texts += [base] + [changed(base, rng.randint(0, 6)) for _ in range(rng.randint(1, 4))]
    hot = prose(120)
    texts += [hot] * 60 + [changed(hot, rng.randint(1, 5)) for _ in range(80)]
    passage = prose(60)
    texts += [prose(rng.randint(10, 60)) + passage + prose(5) for _ in range(60)]
    rng.shuffle(texts)
    rows = [" ".join(t) for t in texts]
    rows = [t.upper().replace(" ", "\n\t") if i % 9 == 0 else t for i, t in enumerate(rows)]
    rows += [None, "", " \n", "one two", "One two", "é\x85a b c d", "É\x85a b c d", "a " * 20_000, "a " * 30]
    return [(i * 7 % 100_003, t, None, "x") for i, t in enumerate(rows)]


@pytest.mark.parametrize("block", [nd.BLOCK, 7])
def test_groups(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    monkeypatch.setattr(nd, "PARTNERS", 10 * block)
    rows = invented()
    sets = {i: plain_set(t) for i, t, *_ in rows}
    ids = sorted(sets)
    links = [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[n + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = components(ids, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id long, n string").repartition(5)
    got = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert nd.near_duplicates(docs.limit(0)).count() == 0
    got = sorted(nd.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(3, 3, True), (3, 3, True), (None, None, True)]
