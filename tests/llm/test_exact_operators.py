"""Operators with one right answer, against brute force on small rows that are made up here."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaycast.llm import bpe, fingerprints, mixing, near_duplicates, perfect_hash, suffix_tree, token_files, top_k
from delaycast.llm.byte_level import ByteLevelTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, key string, size int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, short, blank, null and long texts, with columns that clash with the operators' own."""
    pick = random.Random(3)
    stock = ["the", "Of", "and", "río", "train's", "12", "late—", "x" * 70] + [f"w{i}" for i in range(90)]
    texts = [" ".join(pick.choices(stock, k=pick.randint(5, 60))) for _ in range(20)]
    for text in texts[:10]:
        parts = text.split()
        parts[pick.randrange(len(parts))] = "edited"
        texts += [text, text.upper(), " ".join(parts)]
    texts += [None, "", " \n\t ", "one two", "one two", "a<|endoftext|> b  \n", "word " * 3000, "'s 'll 　 \U0001f600"]
    return [(i, text, [None, "a", "b", "é"][i % 4], "k", 5) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_encoding_equals_the_library_and_decodes(spark, docs, rows):
    library, tokenizer = Tokenizer.from_file(TOKENIZER), ByteLevelTokenizer.from_file(TOKENIZER)
    lexicon = bpe.Lexicon.build(spark, tokenizer, bpe.piece_counts(docs, tokenizer), size=40)
    found = {x.doc_id: x for x in bpe.decode_ids(bpe.encode_texts(docs, lexicon), tokenizer).collect()}
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids
        assert found[key].decoded == (text or "")


def test_transducer_numbers_its_pieces():
    pieces = sorted({b"a", b"ab", b"cab", b"cb", b"dab", b"zzz"})
    automaton = bpe.compile_transducer(pieces)
    asked = [*pieces, b"", b"ca", b"zzzz", b"q"]
    assert bpe.look_up(automaton, pa.array(asked, pa.large_binary())).tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1, -1]


def test_token_files_are_found_by_key(spark, docs, rows, scratch):
    library = Tokenizer.from_file(TOKENIZER)
    token_files.write_token_files(docs, f"file://{scratch}", ByteLevelTokenizer.from_file(TOKENIZER))
    asked = spark.createDataFrame([(x[0],) for x in rows] + [(-5,), (10**12,), (None,)], "doc_id long")
    found = {x.doc_id: x for x in token_files.read_token_files(asked, f"file://{scratch}").collect()}
    assert len(found) == len(rows)
    start = 0
    for key, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[key].start, np.frombuffer(found[key].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    assert sorted(perfect_hash.number(perfect_hash.build(keys), keys)) == list(range(len(keys)))


def alike(rows: list[tuple]) -> dict[int, tuple]:
    """Shingles, component and choice of each document, by comparing all pairs."""
    sets = {}
    for key, text, *_ in rows:
        w = words(text)
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    near = [(a, b) for a in sets for b in sets if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = {x: x for x in sets}
    for _ in sets:
        for a, b in near:
            component[a] = component[b] = min(component[a], component[b])
    return {x: (len(sets[x]), component[x], component[x] == x) for x in sets}


def test_near_duplicates_equal_brute_force(docs, rows):
    found = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates.near_duplicates(docs).collect()}
    assert found == alike(rows)


def test_texts_with_a_shared_passage_meet_in_blocks(spark, monkeypatch):
    """No task gets all texts under a key, and near ones among them are still found."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"u{i}x{k}" for k in range(25)) for i in range(60)]
    texts += [f"{x} more" for x in texts[20:40]]
    rows, most, search = list(enumerate(texts)), [], near_duplicates._across_components

    def watched(index):
        most.append(index.groupBy("key").count().agg({"count": "max"}).first()[0] or 0)
        return search(index)

    monkeypatch.setattr(near_duplicates, "_across_components", watched)
    monkeypatch.setattr(near_duplicates, "CROWD", 6, raising=False)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2000, raising=False)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in found} == alike(rows)
    assert most[0] <= 6


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix_sources(docs, weights=(5, 2, 1), prefix="mix_").collect()
    assert len(found) == len(rows) and found[0].size == 5
    total = sum(x.mix_size for x in found)
    targets = {x.source: x.mix_target for x in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [x for x in found if x.source == source]
        assert all(0 <= x.mix_copies <= 2 and x.mix_size == len(words(x.text)) for x in own)
        longest = max(x.mix_size for x in own)
        assert abs(sum(x.mix_size * x.mix_copies for x in own) - target) <= longest / 2 + 1


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 60)
    monkeypatch.setattr(top_k, "BLOCK", 7)
    made = np.random.default_rng(2).integers(-9, 9, (300, 4))
    made[40:60] = made[0]
    rows = [(i, x.tolist()) for i, x in enumerate(made)] + [(900, None), (901, []), (902, [50])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(x.query_id, x.rank): (x.vec_id, x.score) for x in top_k.top_inner_products(vectors, "vec_id % 10 = 0", 5).collect()}
    full = {i: np.pad(np.array(x, int), (0, 4 - len(x))) for i, x in rows if x is not None}
    for query in (x for x in full if x % 10 == 0):
        best = sorted((-int(full[query] @ x), i) for i, x in full.items() if i != query)[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, -score) for score, i in best]


def test_rows_with_one_id_are_searched_apart(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 9)
    rows = [(i // 2, [i % 7 - 3, i % 5]) for i in range(40)]
    found = top_k.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 5 = 0", 3).collect()
    expected = []
    for at, (name, x) in enumerate(rows):
        if name % 5 == 0:
            best = sorted((-x[0] * y[0] - x[1] * y[1], i) for j, (i, y) in enumerate(rows) if j != at)[:3]
            expected += [(name, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert sorted(tuple(x) for x in found) == sorted(expected)


def test_word_counts_of_the_base_score_are_exact(docs, rows, monkeypatch):
    trained = [x for x in rows if x[0] % 3]
    count = Counter(w for x in trained for w in [*words(x[1]), "\n"])
    tokens, distinct = sum(count.values()), len(count)
    for held in (1 << 20, 5):  # words that tasks hold, and words that are joined
        monkeypatch.setattr(suffix_tree.held_words, "__defaults__", (held,))
        found = {x.doc_id: x for x in suffix_tree.score_texts(docs, docs.filter("doc_id % 3 != 0")).collect()}
        for key, text, *_ in rows:
            own = [*words(text), "\n"]
            base = sum(math.log10((count[w] + 1) / (tokens + distinct + 1)) for w in own)
            assert (found[key].n_tokens, found[key].n_known) == (len(own), sum(w in count for w in own))
            assert found[key].base_score == pytest.approx(base) and found[key].score < 0


def test_words_are_scored_in_context(spark):
    trained = spark.createDataFrame([(i, "red cars stop here" if i % 2 else "old boats sail away") for i in range(60)], "doc_id long, text string")
    texts = ["red cars stop here", "here stop cars red", "old cars sail here", "red cars stop newword"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: x for x in suffix_tree.score_texts(asked, trained).collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 2 and found[0].score > found[2].score + 2 and found[0].score > found[3].score


def test_contexts_are_judged_by_their_longest_kept_shorter_one(spark):
    """After "b" alone, "x" and "y" are as likely as anywhere; the word before "b" tells which one comes."""
    gram = "w0 long, w1 long, w2 long"
    trained = spark.createDataFrame([(10, 5, 6)] * 20 + [(11, 5, 7)] * 20, gram)
    asked = spark.createDataFrame([(10, 5, 6), (11, 5, 6), (10, 5, 8)], gram)
    alone = spark.createDataFrame([(10, 0.5), (11, 0.5)], "w0 long, chance double")
    found = {(x.w0, x.w1, x.w2): x.chance for x in suffix_tree.word_chances(trained, asked, alone).collect()}
    assert found[10, 5, 6] == pytest.approx(20.5 / 21) and found[11, 5, 6] == pytest.approx(0.5 / 21) and found[10, 5, 8] == 0.5


@pytest.mark.parametrize("places,spread,held", [(1 << 20, 1 << 20, 1 << 20), (50, 9, 1 << 20), (70, 9, 12)])
def test_whole_texts_get_the_chances_of_their_words(spark, monkeypatch, places, spread, held):
    """However places are grouped, a text's score is the sum over its words in context; the texts are made up."""
    pick = random.Random(5)
    stock = ["the"] * 9 + ["of"] * 5 + [f"w{i}" for i in range(30)]
    texts = [" ".join(pick.choices(stock, k=pick.randint(0, 40))) for _ in range(60)] + ["the " * 90, "new the newer of", None]
    docs = spark.createDataFrame([(i // 2, x) for i, x in enumerate(texts)], "doc_id long, text string").repartition(2)
    for name, value in {"PLACES": places, "SPREAD": spread, "GROUP_BYTES": 40 * places}.items():
        monkeypatch.setattr(suffix_tree, name, value)
    monkeypatch.setattr(suffix_tree.held_words, "__defaults__", (held,))
    found = suffix_tree.score_texts(docs, F.col("doc_id") % 3 != 0).collect()

    learned = [words(x) for i, x in enumerate(texts) if i // 2 % 3]
    count = Counter(w for x in learned for w in [*x, "\n"])
    total = sum(count.values()) + len(count)
    kinds = sorted({w for x in texts for w in words(x)} | {"\n"})
    made = [(i, bytearray(w.encode()), count[w]) for i, w in enumerate(kinds) if count[w] and w != "\n"]
    tree = suffix_tree.build_tree(spark.createDataFrame(made, "hash long, word binary, n long"), len(learned))
    spelt = dict(zip(kinds, (10 ** tree.words([w.encode() for w in kinds])).tolist())) | {"\n": len(learned) / sum(count.values())}
    gram = "w0 string, w1 string, w2 string"
    places_of = [[(w, *before) for w, *before in zip([*x, "\n"], ["", *x], ["", "", *x])] for x in map(words, texts)]
    alone = spark.createDataFrame([(w, (count[w] + len(count) * spelt[w]) / total) for w in kinds], "w0 string, chance double")
    trained, asked = (spark.createDataFrame([g for i, x in enumerate(places_of) if i // 2 % 3 or every for g in x], gram) for every in (0, 1))
    chance = {(x.w0, x.w1, x.w2): x.chance for x in suffix_tree.word_chances(trained, asked, alone).collect()}
    expected = sorted((i // 2, len(x), sum(count[g[0]] > 0 for g in x), sum(math.log10(chance[g]) for g in x)) for i, x in enumerate(places_of))
    for x, (key, size, known, score) in zip(sorted(found, key=lambda x: (x.doc_id, x.n_tokens, x.n_known, x.score)), expected, strict=True):
        assert (x.doc_id, x.n_tokens, x.n_known) == (key, size, known) and x.score == pytest.approx(score)


def test_a_run_of_texts_takes_little_memory(monkeypatch, scratch):
    """A task that deals out the words of texts holds one run of places, not many copies of it; the texts are made up."""
    pq.write_table(pa.table({"hash": [suffix_tree.STOP], "n": [9], "spelt": [-1.0]}), f"{scratch}/held.parquet")
    monkeypatch.setattr(suffix_tree, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [" ".join(f"w{(i * 7919 + k * k) % 5000}" for k in range(1000)) for i in range(1500)]
    yes = pa.array([True] * len(texts))
    rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts), yes, yes], ["key", "text", "trained", "asked"])
    groups = suffix_tree.ContextGroups(scratch, 1_500_000, 5000, 9, suffix_tree.SPREAD, suffix_tree.PLACES)
    places = sum(sum(x.column("size").to_pylist()[1:]) for x in groups._runs([rows]))
    tracemalloc.start()
    for _ in groups._runs([rows]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert places == 1001 * len(texts) and peak < 80 << 20


def test_letters_that_tell_only_together_are_kept(spark):
    """What follows "b" is about as frequent anywhere, but "ab" is followed by "x" alone."""
    made = [("abx", 2), ("cbe", 4), ("e" * 100 + "x" * 14, 1)]
    words = spark.createDataFrame([(i, bytearray(w.encode()), n) for i, (w, n) in enumerate(made)], "hash long, word binary, n long")
    states = {x.state for x in spark.read.parquet(suffix_tree.build_tree(words, 1).path).collect()}
    b, ab = (int(suffix_tree._state(np.array([x]), depth)[0]) | ord("x") for x, depth in ((0x62, 1), (0x6162, 2)))
    assert b not in states and ab in states


def test_prefix_hashes_compare_spans():
    a, b = fingerprints.PrefixHash("xxabcdéf\U0001f600gh" * 9), fingerprints.PrefixHash("abcdéf\U0001f600gX")
    assert a.common(b, 2, 0) == 8 and a.common(b) == 0 and a.common(a, 0, 11) == 88
    assert a.spans(2, 5)[0] == b.spans(0, 5)[0] != b.spans(1, 5)[0]


def test_equal_texts_have_equal_fingerprints(docs, rows):
    found = fingerprints.add_fingerprints(docs).collect()
    for x in found:
        for y in found:
            assert (x.fingerprint == y.fingerprint) == ((x.text or "") == (y.text or ""))


def test_empty_tables_give_empty_results(spark, docs, scratch):
    none = docs.limit(0)
    tokenizer = ByteLevelTokenizer.from_file(TOKENIZER)
    lexicon = bpe.Lexicon.build(spark, tokenizer, bpe.piece_counts(none, tokenizer))
    token_files.write_token_files(none, f"file://{scratch}", tokenizer)
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    for result in (
        bpe.encode_texts(none, lexicon), token_files.read_token_files(none, f"file://{scratch}"), mixing.mix_sources(none),
        near_duplicates.near_duplicates(none), top_k.top_inner_products(vectors, "true"), suffix_tree.score_texts(none, none),
    ):
        assert result.collect() == []
