"""Document quality by hierarchical empirical Bayes.

A naive Bayes classifier over a text's make-up gives each document its own evidence.
Sites and their sections then get posteriors for their share of good documents: each is
drawn to the share of the level above, the more so the fewer documents it has.  How
strongly follows from how much the groups of a level differ.  A document's score joins
its evidence with the posterior of its section.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.shared import write_once

#: Steps that each measure is cut into, and documents added to each step's counts.
STEPS, SMOOTHING = 24, 2.0
#: Documents that the share of the level above can be worth.
LEAST, MOST = 10.0, 10_000.0
#: Evidence of a single document is kept within these log odds.
LIMIT = 8.0


def _measures(text: Column) -> dict[str, Column]:
    """Measures of a text's make-up, each from 0 to 1."""
    length = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda x: x != "")
    count = F.greatest(F.size(words), F.lit(1))
    return {
        "distinct": F.size(F.array_distinct(words)) / count,
        "signs": F.least(F.lit(1.0), 4 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / length),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "word_length": F.least(F.lit(1.0), length / count / 16),
        "length": F.least(F.lit(1.0), F.log10(count) / 5),
    }


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _evidence(rows: DataFrame, known: DataFrame, names: list[str]) -> tuple[Column, float]:
    """Log likelihood ratio of good to bad for the steps of a row, and the share of good ones, from labelled rows."""
    steps = known.select("good", F.inline(F.array(*(F.struct(F.lit(i).alias("measure"), F.col(x).alias("step")) for i, x in enumerate(names)))))
    counts = steps.groupBy("measure", "step").agg(F.sum("good").alias("good"), F.count("*").alias("all")).collect()  # a row a step
    good = sum(x.good for x in counts if x.measure == 0)
    total = sum(x["all"] for x in counts if x.measure == 0)
    if not 0 < good < total:
        return F.lit(0.0), (good + 1) / (total + 2)
    tables = [[0.0] * (STEPS + 1) for _ in names]
    share = good / total
    for x in counts:
        tables[x.measure][x.step] = (
            ((x.good + SMOOTHING * share) / (x["all"] + SMOOTHING) / share) / ((x["all"] - x.good + SMOOTHING * (1 - share)) / (x["all"] + SMOOTHING) / (1 - share))
        )
    ratios = [F.element_at(F.array(*(F.lit(float(v or 1)) for v in table)), F.col(x) + 1) for table, x in zip(tables, names)]
    return F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), sum(map(F.log, ratios), F.lit(0.0)))), share


def score_quality(
    docs: DataFrame, labels: DataFrame, levels: list[str], key: str = "doc_id", text: str = "text", label: str = "quality",
    with_levels: bool = False,
) -> DataFrame:
    """Each document with ``evidence`` (log odds), ``site_share`` (of its innermost group) and ``score``, 0 to 1.

    ``levels`` names columns from the widest group to the narrowest; null is a group
    like any other.  ``labels`` has ``key`` and ``label`` (1 is good) for some documents;
    null labels are left out.  A null text counts as empty.  ``with_levels`` keeps the levels' columns.
    """
    measures = _measures(F.coalesce(text, F.lit("")))
    names = [f"measure_{x}" for x in measures]
    groups = {f"level_{i}": F.col(x) for i, x in enumerate(levels)}
    steps = {f"measure_{k}": F.floor(v * STEPS).cast("int") for k, v in measures.items()}
    rows = docs.select(key, *(v.alias(k) for k, v in (groups | steps).items()))
    rows = write_once(rows, "quality")
    known = rows.join(labels.select(key, F.col(label).alias("good")).filter(F.col(label).isNotNull()), key)
    evidence, share = _evidence(rows, known, names)
    rows = rows.select(key, *groups, evidence.alias("evidence"))
    chance = 1 / (1 + F.exp(-_log_odds(F.lit(share)) - F.col("evidence")))
    above, parents = F.lit(share), None
    for depth in range(1, len(groups) + 1):
        by = list(groups)[:depth]
        sums = rows.groupBy(*by).agg(F.sum(chance).alias("sum"), F.count("*").alias("n"))
        if parents is not None:
            sums = _join(sums, parents, by[:-1])
            above = F.col("share")
        mean = F.col("sum") / F.col("n")
        spread = sums.agg(  # one row: how far the groups are from their level above, beyond chance
            F.avg((mean - above) ** 2 - above * (1 - above) / F.col("n")).alias("between"), F.avg(above * (1 - above)).alias("within")
        ).first()
        worth = spread.within / spread.between - 1 if spread.between and spread.between > 0 else MOST
        worth = min(MOST, max(LEAST, worth))
        posterior = (F.col("sum") + worth * above) / (F.col("n") + worth)
        parents = write_once(sums.select(*by, posterior.alias("share")), "quality")
    if parents is not None:
        rows = _join(rows, parents, list(groups))
    site = F.col("share") if parents is not None else F.lit(share)
    score = 1 / (1 + F.exp(-_log_odds(site) - F.col("evidence")))
    kept = [F.col(k).alias(x) for k, x in zip(groups, levels)] if with_levels else []
    return rows.select(key, *kept, "evidence", site.alias("site_share"), score.alias("score"))


def _join(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Add each row's group, where null equals null."""
    same = reduce(lambda x, y: x & y, (F.col(f"row.{x}").eqNullSafe(F.col(f"group.{x}")) for x in by))
    return rows.alias("row").join(groups.alias("group"), same).select("row.*", "group.share")
