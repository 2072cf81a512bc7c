"""Phrases whose words keep together, mined from counts of word sequences.

A phrase is two to four words of one piece of a text (what lies between punctuation
marks or line breaks).  Phrases are counted one length after another: only those
whose two shorter parts are frequent can be.  The counts are then laid out in two
orders, by how phrases begin and by how they end, and merged with the counts of the
parts: each phrase meets the counts of its beginnings, its ends and its extensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.shared import bit_filter, passes, write_once
from delaycast.llm.text import Words, byte_table, gram_hashes, mix, split_words, text_slices

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST, FREQUENT = 4, 30

#: Spaces and tabs separate words; punctuation and line breaks (read as line feeds) end a piece.
_TABLE = byte_table({0x0A: b".,;:!?\n\v\f\r"})


def _language_values(langs: pa.Array) -> np.ndarray:
    """A number for each row's language, the same for equal ones anywhere."""
    coded = langs.dictionary_encode()
    values = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(values, np.uint64)[coded.indices.to_numpy()]


def _word_hashes(words: Words, langs: pa.Array) -> np.ndarray:
    """A hash of each word in its language."""
    return mix(words.hashes() + np.repeat(_language_values(langs), np.diff(words.bounds)))


def count_phrases(texts: DataFrame, size: int, shorter: np.ndarray | None) -> DataFrame:
    """How often each run of ``size`` words occurs: ``lang``, ``phrase`` and ``n``.

    ``texts`` has ``lang`` and ``text``.  Runs are left out if the filter ``shorter`` of
    frequent runs that are one word shorter stops one of their two.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), _TABLE)
            if len(words.starts) < size:
                continue
            text_of = words.text_of
            at = np.arange(len(words.starts) - size + 1)
            if size > 1:
                piece = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
                last = at + size - 1
                whole = (piece[at] == piece[last]) & (text_of[at] == text_of[last])
                known = passes(shorter, gram_hashes(_word_hashes(words, part.column("lang")), size - 1))
                at = at[whole & known[:-1] & known[1:]]
            language = part.column("lang").cast(pa.large_binary()).take(pa.array(text_of[at]))
            phrase = pc.binary_join_element_wise(*(words.take(at + k) for k in range(size)), pa.scalar(b" ", pa.large_binary()))
            # no phrase holds a line feed, so the last one ends the language
            found = pc.binary_join_element_wise(language, phrase, pa.scalar(b"\n", pa.large_binary())).value_counts()
            yield pa.record_batch([found.field(0).cast(pa.binary()).cast(pa.string()), found.field(1)], ["both", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "both string, n long").groupBy("both").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("both", "\n", -1)
    lang = F.substring(F.col("both"), F.lit(1), F.char_length("both") - F.char_length(phrase) - 1)
    return counts.select(lang.alias("lang"), phrase.alias("phrase"), "n")


def _phrase_hashes(phrases: DataFrame, size: int) -> DataFrame:
    """The hash of each phrase of ``size`` words, as ``count_phrases`` looks it up."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "phrase"):
            words = split_words(part.column("phrase"), _TABLE)
            grams = gram_hashes(_word_hashes(words, part.column("lang")), size)
            yield pa.record_batch([pa.array(grams[words.bounds[:-1]].view(np.int64))], ["hash"])

    return phrases.select("lang", "phrase").mapInArrow(found, "hash long")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_phrases(docs: DataFrame, frequent: int = FREQUENT, longest: int = LONGEST, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of each language that occur at least ``frequent`` times, but for mere parts of longer ones.

    ``score`` compares a phrase's count ``a`` with those of its beginning (``l``) and its rest
    (``r``), at the cut where it is lowest: 1,000,000 if they never occur apart.  ``n`` is the
    language's number of words.  A phrase goes if at least 80 % of its occurrences lie in
    one longer phrase.  Null and empty texts have no words; a null language is ``und``.
    Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = write_once(count_phrases(texts, 1, None), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = [words.filter(F.col("n") >= frequent)]
    for size in range(2, longest + 1):
        shorter = bit_filter(_phrase_hashes(known[-1], size - 1))
        known.append(write_once(count_phrases(texts, size, shorter).filter(F.col("n") >= frequent), "phrases"))
    counts = known[0]
    for more in known[1:]:
        counts = counts.unionByName(more)

    phrase = F.split("phrase", " ")
    grams = counts.select("lang", "phrase", F.col("n").alias("a"), phrase.alias("words")).filter(F.size("words") > 1)
    cuts = grams.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        _joined(F.slice("words", F.lit(1), F.col("k"))).alias("head"),
        _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(heads.hint("merge"), ["lang", "head"]).join(rests.hint("merge"), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")
    cuts = cuts.withColumn("score", score)
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # a part that is one word shorter holds every shorter part at least as often
    parts = F.array(_joined(F.slice("words", F.lit(1), F.size("words") - 1)), _joined(F.slice("words", F.lit(2), F.size("words") - 1)))
    longer = grams.filter(F.size("words") > 2).select("lang", F.explode(parts).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").filter("longer is null or 5 * cast(longer as decimal(20)) < 4 * cast(a as decimal(20))")
    return free.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(phrases: DataFrame, count: int = 2_000) -> DataFrame:
    """The ``count`` best phrases of each language with their ``rank``, from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
