"""Players whose record through the phases of an innings is most alike.

A player's profile is a point in twelve dimensions. To find the points nearest to
each, space is divided into cells around some of the players, and a player is only
compared with those in the cells closest to them. The work then grows with the number
of players, not with its square.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .marts import PHASES

#: Players in a cell, on average.
CELL = 500
#: Cells that are searched for each player; with no more of them than this, the search is exact.
PROBES = 32
#: Most cells, which bounds the table of their centres that every task gets (some 400 kB).
MOST_CELLS = 4096

PLAYER = ["list", "player_id"]
FOUND = "list string, player_id string, similar_id string, distance double"


def phase_profiles(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """The profile of every batter and bowler with at least ``min_balls`` balls, wides left out.

    It tells, for each phase, the balls, runs off the bat, fours and sixes, and bowler's
    wickets per ball of the player's whole record. Each number is standardised over the
    list; one that is equal for all becomes 0.
    """
    figures = {
        "balls": F.lit(1),
        "runs": F.col("runs_batter"),
        "boundaries": F.col("runs_batter").isin(4, 6).cast("int"),
        "wickets": F.col("is_bowler_wicket"),
    }
    fair = d.where(F.col("is_wide") == 0)
    sums = [F.sum(value).cast("double").alias(name) for name, value in figures.items()]
    sides = [
        fair.where(F.col(f"{role}_id").isNotNull()).groupBy(F.lit(f"{role}s").alias("list"), F.col(f"{role}_id").alias("player_id"), "phase").agg(*sums)
        for role in ("batter", "bowler")
    ]

    def in_phase(phase: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("phase") == phase, F.col(name))), F.lit(0.0)) / F.sum("balls")

    axes = {f"{phase}_{name}": in_phase(phase, name) for phase in PHASES for name in figures}
    shares = sides[0].unionByName(sides[1]).groupBy(*PLAYER).agg(F.sum("balls").alias("balls"), *[x.alias(n) for n, x in axes.items()])
    listed = shares.where(F.col("balls") >= min_balls)
    # One row for each of the two lists.
    spread = listed.groupBy("list").agg(
        *[F.struct(F.avg(n).alias("mean"), F.when(F.max(n) > F.min(n), F.stddev_pop(n)).alias("deviation")).alias(f"{n}_all") for n in axes]
    )
    scaled = [F.coalesce((F.col(n) - F.col(f"{n}_all.mean")) / F.col(f"{n}_all.deviation"), F.lit(0.0)) for n in axes]
    return listed.join(F.broadcast(spread), "list").select(*PLAYER, F.array(*scaled).alias("profile"))


def _centres(profiles: DataFrame, cell: int) -> dict[str, np.ndarray]:
    """Profiles of some players of each list, one for about ``cell`` players."""
    centres = {}
    for r in profiles.groupBy("list").count().collect():
        wanted = min(ceil(r["count"] / cell), MOST_CELLS)
        some = profiles.where(F.col("list") == r["list"]).orderBy(F.xxhash64("player_id"), "player_id").limit(wanted)
        centres[r["list"]] = np.array([p.profile for p in some.collect()])
    return centres


def nearest(profiles: DataFrame, k: int = 10, cell: int = CELL, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other players of the same list, with exact distances.

    ``profiles`` has ``list``, ``player_id`` (unique in its list) and ``profile``, an
    array of numbers; it is read several times. A neighbour outside the cells searched
    is missed, and the next nearest takes its place.
    """
    centres = _centres(profiles, cell)

    def placed(batches):
        for rows in batches:
            for name, players in rows.groupby("list"):
                centre = centres[name]
                points = np.stack(players["profile"].to_numpy())
                apart = (points**2).sum(1)[:, None] - 2 * points @ centre.T + (centre**2).sum(1)
                yield players.assign(cells=list(np.argsort(apart, axis=1, kind="stable")[:, :probes].astype(np.int32)))

    def compared(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(data) and len(asking):
            points, names = np.stack(data["profile"].to_numpy()), data["player_id"].to_numpy()
            step = max(1, 2_000_000 // points.size)
            for i in range(0, len(asking), step):
                some = asking.iloc[i : i + step]
                apart = np.sqrt(((np.stack(some["profile"].to_numpy())[:, None] - points) ** 2).sum(2))
                apart[some["player_id"].to_numpy()[:, None] == names] = np.inf
                best = np.argsort(apart, axis=1, kind="stable")[:, :k]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(apart, best, 1)))
                near = best[row, rank]
                found.append(pd.DataFrame({"list": some["list"].to_numpy()[row], "player_id": some["player_id"].to_numpy()[row], "similar_id": names[near], "distance": apart[row, near]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["list", "player_id", "similar_id", "distance"])

    cells = profiles.mapInPandas(placed, "list string, player_id string, profile array<double>, cells array<int>")
    data = cells.select(*PLAYER, "profile", F.get("cells", F.lit(0)).alias("cell")).groupBy("list", "cell")
    asking = cells.select(*PLAYER, "profile", F.explode("cells").alias("cell")).groupBy("list", "cell")
    pairs = data.cogroup(asking).applyInPandas(compared, FOUND)
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "similar_id"))), 1, k)
    return pairs.groupBy(*PLAYER).agg(best.alias("best")).select(*PLAYER, F.inline("best")).select(*PLAYER, "similar_id", "distance")
