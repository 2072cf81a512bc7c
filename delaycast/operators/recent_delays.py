"""How late trains have just reached the station that a run leaves from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_recent_delay(runs: DataFrame, within: int = 3600) -> DataFrame:
    """Add ``recent_trains`` and ``recent``, the mean ``ritardoArr`` of trains that reached ``stazPart`` lately.

    These are the ``runs`` whose ``stazArr`` is that station and whose arrival (``due``, in seconds,
    plus the delay in minutes) is at most ``within`` seconds before ``departure``; 0 if there
    are none.  A null time counts nowhere.

    Time is cut into slots of that length.  The trains that count are those of the departure's own
    slot up to its place in it, and those of the slot before from that place on: two running
    sums for each station and slot, without pairing departures with arrivals.
    """
    at = F.col("due") + F.col("ritardoArr") * 60
    arrivals = runs.select(F.col("stazArr").alias("station"), at.alias("at"), "ritardoArr").dropna().groupBy("station", "at")
    arrivals = arrivals.agg(F.sum("ritardoArr").alias("late"), F.count("*").alias("trains"))
    slot, place = F.floor(F.col("at") / within), F.pmod("at", F.lit(within)).alias("place")
    counted = [F.struct((slot + int(before)).alias("slot"), F.lit(before).alias("before")) for before in (False, True)]
    arrivals = arrivals.select("station", place, "late", "trains", F.inline(F.array(*counted)))
    leaving = runs.withColumns({"station": F.col("stazPart"), "at": F.col("departure")})
    leaving = leaving.withColumns({"slot": slot, "place": place}).drop("at")

    by_slot = Window.partitionBy("station", "slot")
    up_to, from_on = by_slot.orderBy("place"), by_slot.orderBy(F.desc("place"))

    def total(what: str):
        sums = (F.sum(F.when(F.col("before") == before, F.col(what))).over(order) for before, order in ((False, up_to), (True, from_on)))
        return sum((F.coalesce(x, F.lit(0)) for x in sums), F.lit(0))

    both = leaving.unionByName(arrivals, allowMissingColumns=True)
    both = both.withColumns({"recent_late": total("late"), "recent_trains": total("trains")}).filter("before is null")
    mean = F.coalesce(F.try_divide("recent_late", "recent_trains"), F.lit(0.0))
    return both.select(*runs.columns, "recent_trains", mean.alias("recent"))
