"""Quality of web pages, judged by their text, their host and where on the host they lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.quality import score_quality

#: What a page doesn't show: scripts, styles, comments and tags.
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
#: Entities for signs that markup needs itself; the last one may begin another.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The text that a page shows."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    for entity, sign in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def score_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each of the ``pages`` (``page_id``, ``url``, ``html``) with ``host``, ``section`` and what ``score_quality`` adds.

    Pages have no labels.  What good texts are made of is learned from the labelled ``docs``
    (``doc_id``, ``text``, ``source``, ``lang``), which count as sites of their own, so a host with few
    pages leans on the share of good texts among all.  A url without a host, or null, belongs to
    the site null, and a page outside any folder to the section "".  Null html is an empty text.
    """
    url = F.col("url")
    section = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]+)/", 1)
    addressed = pages.select("page_id", F.lower(F.try_parse_url(url, F.lit("HOST"))).alias("host"), section.alias("section"), "html")

    def key(table: str, name: str) -> Column:
        return F.struct(F.lit(table).alias("table"), F.col(name).alias("id")).alias("key")

    texts = addressed.select(key("pages", "page_id"), "host", "section", page_text(F.col("html")).alias("text"))
    known = docs.select(key("documents", "doc_id"), F.col("source").alias("host"), F.col("lang").alias("section"), "text")
    found = score_quality(texts.union(known), labels.select(key("documents", "doc_id"), "quality"), ["host", "section"], key="key", with_levels=True)
    found = found.filter(F.col("key.table") == "pages")
    return found.select(F.col("key.id").alias("page_id"), "host", "section", "evidence", "site_share", "score")
