"""Classifiers on labelled rows that are made up here: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from delaycast.llm import language, pages, quality, toxicity

STOCK = {"en": "the and of with that this from have".split(), "it": "il della che per con una sono degli".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two languages, some with an insult and some of repeated signs, and odd rows from id 1000 on."""
    pick = random.Random(5)
    rows = []
    for i in range(400):
        name = pick.choice(["en", "it"])
        text = pick.choices(STOCK[name], k=pick.randint(4, 40)) + [f"{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.randint(1, 99)}"]
        if i % 5 == 0:
            text.insert(pick.randrange(len(text)), pick.choice(["idiot", "idiots!"]))
        if i % 7 == 0:
            text = [text[0] + "!!!"] * len(text)
        rows.append((i, " ".join(text), name, f"s{i % 3}", int(i % 5 == 0 and i % 7 != 0), int(i % 7 != 0)))
    rows += [(1000, None, "en", None, None, None), (1001, "", None, "s1", None, 1), (1002, "12 !!", "it", "s1", 0, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int").repartition(3)


def test_language_is_told_on_held_out_texts(docs):
    model = language.fit_language_model(docs.filter("doc_id % 4 != 0"))
    found = {x.doc_id: x for x in language.identify_language(docs, model).collect()}
    held = [x for i, x in found.items() if i % 4 == 0 and i < 1000]
    assert sum(x.lang_pred == x.lang for x in held) >= 0.97 * len(held)
    assert {(found[i].lang_pred, found[i].score, found[i].accepted) for i in (1000, 1001, 1002)} == {("und", 0.0, False)}


def test_toxic_texts_are_told_on_held_out_texts(docs):
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs, labels.filter("doc_id % 4 != 0"))
    found = toxicity.score_toxicity(docs, model).filter("doc_id % 4 = 0 and doc_id < 1000").collect()
    assert sum((x.score >= 0.5) == x.toxic for x in found) >= 0.97 * len(found)


def test_good_texts_are_told(docs):
    found = quality.score_quality(docs, docs.select("doc_id", "quality").filter("doc_id % 4 != 0"), ["source", "lang"]).collect()
    assert len(found) == 403 and all(0 <= x.score <= 1 for x in found)
    held = [x for x in found if x.doc_id % 4 == 0 and x.doc_id < 1000]
    assert sum((x.score >= 0.5) == (x.doc_id % 7 != 0) for x in held) >= 0.95 * len(held)


def test_no_labels_and_no_rows(docs):
    none = docs.limit(0)
    assert {x.lang_pred for x in language.identify_language(docs, language.fit_language_model(none)).collect()} == {"und"}
    assert {x.score < 0.5 for x in toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, none)).collect()} == {True}
    assert quality.score_quality(docs, none, ["source"]).count() == 403
    assert quality.score_quality(none, none, ["source"]).collect() == []


def test_pages_lean_on_their_host_and_the_more_so_the_more_pages_it_has(spark, docs):
    pick = random.Random(8)
    rows = []
    for i in range(240):  # made-up pages: good and bad hosts, and hosts of one page
        good = i % 2 == 0
        text = " ".join(pick.choices(STOCK["en"], k=30)) if good else "buy!!! " * 20
        host = f"one{i}.example" if i >= 200 else "Good.example" if good else "bad.example"
        rows.append((i, f"https://{host}/en/{i}", f"<style>a{{}}</style><p class='x'>{text}</p><!-- !!! --><script>!!!</script>"))
    rows += [(900, None, None), (901, "no address", ""), (902, "https://good.example", "<p>&amp;lt;</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {x.page_id: x for x in pages.score_pages(table, docs, docs.select("doc_id", "quality")).collect()}
    assert len(found) == len(rows)
    assert all((found[i].score >= 0.5) == (i % 2 == 0) for i in range(240))
    assert (found[0].host, found[0].section, found[902].section, found[900].host) == ("good.example", "en", "", None)
    single = [found[i].site_share for i in range(200, 240)]
    assert found[1].site_share < min(single) and max(single) < found[0].site_share
    assert pages.score_pages(table.limit(0), docs, docs.select("doc_id", "quality")).collect() == []
    shown = table.filter("page_id = 902").select(pages.page_text(F.col("html")).alias("text")).first().text
    assert shown.strip() == "&lt;"
