"""Benchmark passages, the manifest and collocations against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from delaycast.llm.collocations import mine_phrases, top_phrases
from delaycast.llm.decontamination import mark_passages
from delaycast.llm.manifest import build_manifest, fold

ALPHABET = ["a", "bé", "C", "d1", "the", "of", "x" * 50]


def _texts(count: int, seed: int, size: int = 60, marks: str = "  \n\t,.-") -> list[str | None]:
    """Made-up texts over a few words, so that passages repeat; some are null, blank, repeated or longer."""
    r = random.Random(seed)
    out = ["".join(r.choice(ALPHABET) + r.choice(marks) for _ in range(r.randrange(size))) for _ in range(count)]
    return [*out, out[0], out[1], None, "", " \n ", "the " * 3_000]


def _passages(text: str | None, items: list[tuple]) -> tuple:
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    words, hit, found = split(text), set(), set()
    for item, content in items:
        window = split(content)
        size = min(10, len(window))
        for begin in range(len(window) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == window[begin:begin + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_benchmark_passages_equal_brute_force(spark):
    texts = _texts(60, 1)
    items = list(enumerate([t[:90] if t else t for t in _texts(12, 2, 20)]))
    items += [(None, " ".join(texts[3].split()[:12])), (100, texts[4]), (100, texts[5]), (7, "d1"), (8, "bé the"), (9, "-")]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = mark_passages(docs, table)
    assert got.columns == ["doc_id", "text", "n_words", "n_hit", "items"]
    rows = [(x.text, (x.n_words, x.n_hit, x.items)) for x in got.collect()]
    assert sorted(rows, key=str) == sorted([(t, _passages(t, items)) for t in texts], key=str)


def test_benchmark_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert mark_passages(docs, none).collect()[0][2:] == (2, 0, [])
    assert mark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_equals_plain_tree_and_every_proof_leads_to_its_root(spark):
    texts = _texts(20, 3)
    rows = [(i, source, texts[i % len(texts)]) for source, n in [("big", 800), (None, 4), ("", 1), ("é", 243), ("f", 244)] for i in range(n)]
    rows += [(None, "f", "x"), (5, "f", "x"), (5, "f", "x")]  # without an order, and repeated
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, source string, text string")
    docs = docs.withColumnRenamed("source", "tree")  # a column named like those used inside
    got = build_manifest(docs, ["doc_id", "tree", "text"], group="tree", keep=["tree", "text"])
    got = got.withColumn("folded", fold("leaf", "proof")).collect()

    def leaf(row):
        return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    subroots = {k: _root([x for _, x in sorted(v)]) for k, v in groups.items()}
    root = _root([subroots[k] for k in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(got) == len(rows)
    for x in got:
        assert (x.leaf, x.subroot, x.root, x.folded) == (leaf((x.doc_id, x.tree, x.text)), subroots[x.tree], root, root)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "s")], "doc_id long, source string")
    (row,) = build_manifest(docs, ["doc_id"]).collect()
    assert row.leaf == row.subroot == row.root == _hash("1:1") and row.proof == []
    assert build_manifest(docs.limit(0), ["doc_id"]).count() == 0


def _phrases(docs: list[tuple], frequent: int) -> set[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang] += len(words)
            counts.update((lang, words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    known = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= frequent}
    out = set()
    for (lang, words), a in known.items():
        parts = lambda x: [x[i:i + len(words)] for i in range(len(x) - len(words) + 1)]
        if any(b == lang and len(x) > len(words) and words in parts(x) and 100 * f >= 80 * a for (b, x), f in known.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
        out.add((lang, " ".join(words), a, left, right, sizes[lang], score))
    return out


def test_phrases_equal_brute_force(spark):
    texts = _texts(150, 4, marks="   \t\n,-")
    docs = [([None, "en", "d\ne", "", "und"][i % 5], t) for i, t in enumerate(texts)] + [("en", "New  york Is big. " * 9)] * 2
    got = mine_phrases(spark.createDataFrame(docs, "lang string, text string"), frequent=6)
    want = _phrases(docs, 6)
    assert len(want) > 100 and {tuple(x) for x in got.collect()} == want
    top = top_phrases(got, 5).filter("lang = 'en'").orderBy("rank").collect()
    order = sorted((x for x in want if x[0] == "en"), key=lambda x: (-x[6], -x[2], x[1].encode()))
    assert [x.phrase for x in top] == [x[1] for x in order[:5]]
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
