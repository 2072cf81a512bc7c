"""Mix sources to target weights by entropy balancing.

Each document gets a rate, how often the mix takes it.  Among all rates that give each
source its target of words, the ones nearest to 1 by (bounded) entropy are tilted
exponentially by the document's size: ``rate / (most - rate)`` is ``exp(tilt * size)``.
A source's tilt solves a convex dual problem; Newton steps find it, each a grouped
sum over the sizes of all sources.  Whole copies follow from running sums of the
rates, so that no document is further than one copy from its rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.shared import write_once

WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps at most, and the relative distance from the target at which they end.
STEPS, NEAR = 60, 1e-6
#: Phases tried when rates are rounded, and parts that rows of one size are ranked in.
PHASES, PARTS = 32, 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's weight, size and target of words, numbered by code point with null last.

    ``weights`` repeat over the sources.  Together the targets are ``share`` of all
    words.  A target stops at ``most`` times its source's size, and what is left goes
    to the others by weight: all targets are ``weight * level`` or at that limit.
    """
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy(F.col("limit") / F.col("weight"), "number")
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))  # few rows from here on
    numbered = sources.withColumn("number", F.row_number().over(by_name) - 1)
    weighted = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
    weighted = weighted.withColumn("limit", most * F.col("source_size"))
    everything = F.sum("source_size").over(Window.partitionBy())
    used = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy())
    return (
        weighted.withColumn("level", (share * everything - used) / left)
        .withColumn("target", F.least(F.col("limit"), F.col("weight") * level))
        .select("source", "number", "source_size", "target")
    )


def _rate(most: float):
    return most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))


def _solve(sizes: DataFrame, most: float) -> DataFrame:
    """The tilt of each source (``number``) whose rates take its target of words."""
    full = F.col("target") >= most * F.col("source_size")
    state = (
        sizes.groupBy("number", "target", "source_size")
        .agg((F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("mean"))
        .withColumn("mean", F.greatest("mean", F.lit(1.0)))
        .select("number", "target", "mean", F.when(full, 1e30).otherwise(0.0).alias("tilt"))
        .withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    )
    for _ in range(STEPS):
        words = F.col("rows") * F.col("size") * _rate(most)
        sums = (
            sizes.select("number", "size", "rows").join(state, "number").groupBy(*state.columns)
            .agg(F.sum(words).alias("words"), F.sum(words * (1 - _rate(most) / most) * F.col("size") / F.col("mean")).alias("bend"))
        )
        gap, tilt = F.col("words") - F.col("target"), F.col("tilt")
        close = F.abs(gap) <= NEAR * F.col("target")
        farthest = 1 + F.abs(tilt)
        step = F.greatest(-farthest, F.least(farthest, F.coalesce(F.try_divide(gap, F.col("bend")), F.signum(gap) * farthest)))
        within = (tilt - step > F.col("low")) & (tilt - step < F.col("high"))
        sums = sums.withColumns({
            "low": F.when(gap < 0, tilt).otherwise(F.col("low")), "high": F.when(gap > 0, tilt).otherwise(F.col("high")), "close": close,
        })
        moved = F.when(F.col("close"), tilt).when(within, tilt - step).otherwise((F.col("low") + F.col("high")) / 2)
        solved = write_once(sums.withColumn("tilt", moved).select(*state.columns, "close"), "mixing")
        state = solved.drop("close")
        if solved.filter(~F.col("close")).isEmpty():
            break
    return state.select("number", "tilt", "mean")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
    key: str = "doc_id", text: str = "text", source: str = "source", prefix: str = "",
) -> DataFrame:
    """All rows with ``size`` (words), ``source_size``, ``target`` (words) and ``copies``, how often the mix takes the row.

    ``prefix`` may precede the new names.  Null is a source like any other; a null or
    blank text has size 0.  ``key`` only settles which of equally long documents get
    one copy more: the same ones on each run.
    """
    new = {x: prefix + x for x in ("size", "number", "part", "rank", "source_size", "target", "copies")}
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    counts = docs.select(F.col(source).alias("source"), size.alias("size")).groupBy("source", "size").agg(F.count("*").alias("rows"))
    counts = write_once(counts, "mixing")
    targets = write_once(source_targets(counts, weights, share, most), "mixing")
    sizes = counts.join(targets, counts["source"].eqNullSafe(targets["source"])).drop(counts["source"])
    cells = sizes.join(_solve(sizes, most), "number").withColumn("rate", _rate(most))
    before = Window.partitionBy("number").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum(F.col("rows") * F.col("rate")).over(before), F.lit(0.0)))

    def taken(phase: int):
        """How far a source is from its target when its running sums are rounded from this phase on."""
        start = F.col("before") + phase / PHASES
        copies = F.floor(start + F.col("rows") * F.col("rate")) - F.floor(start)
        return F.struct(F.abs(F.sum(copies * F.col("size")) - F.first("target")).alias("off"), F.lit(phase / PHASES).alias("phase"))

    phases = cells.groupBy("number").agg(F.least(*map(taken, range(PHASES)))["phase"].alias("phase"))
    cells = write_once(cells.join(phases, "number").withColumn("before", F.col("before") + F.col("phase")), "mixing")

    # rows of one source and size are ranked in parts, so that a large group of them is no single task's
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS))
    where = [F.col(source).alias("source"), size.alias("size"), part.alias("part")]
    parts = docs.select(*where).groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    same = parts["source"].eqNullSafe(cells["source"]) & (parts["size"] == cells["size"])
    parts = parts.join(cells, same).select(parts["source"], parts["size"], "part", "earlier", "before", "rate", "source_size", "target")

    rows = docs.withColumns({new["size"]: size, new["part"]: part})
    within = Window.partitionBy(source, new["size"], new["part"]).orderBy(key)
    rows = rows.withColumn(new["rank"], F.row_number().over(within)).alias("row")
    same = (
        F.col(f"row.{source}").eqNullSafe(F.col("part.source")) & (F.col(f"row.{new['size']}") == F.col("part.size"))
        & (F.col(f"row.{new['part']}") == F.col("part.part"))
    )
    end = F.col("part.before") + (F.col("part.earlier") + F.col(f"row.{new['rank']}")) * F.col("part.rate")
    copies = F.floor(end) - F.floor(end - F.col("part.rate"))
    return rows.join(parts.alias("part"), same).select(
        *(F.col(f"row.`{x}`") for x in docs.columns),
        F.col(f"row.{new['size']}"),
        F.col("part.source_size").alias(new["source_size"]),
        F.col("part.target").alias(new["target"]),
        F.greatest(F.lit(0), F.least(F.lit(most), copies)).cast("int").alias(new["copies"]),
    )
