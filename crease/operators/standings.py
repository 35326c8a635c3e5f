"""League tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ratios import exact_ratio

#: Legal balls that count for an innings in which all ten wickets fell.
FULL_INNINGS = 120


def season_standings(m: DataFrame, d: DataFrame) -> DataFrame:
    """Every team's season: matches, points, net run rate and position.

    A win brings two points and a match without a winner one. The net run rate is the
    runs a team made per six balls less those made against it, from season totals over
    matches with balls in both innings; a side that is all out is charged its full
    innings. It is rounded exactly, to 3 places, and is NULL if either side faced no
    ball. Teams level on points are placed by it; those level on both share a position.
    """
    sides = m.select("match_id", "season", "winner", F.explode(F.array_distinct(F.array_compact(F.array("team1", "team2")))).alias("team"))
    won = F.col("winner") == F.col("team")
    results = sides.groupBy("season", "team").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("won"),
        F.count_if(F.col("winner").isNull()).alias("no_winner"),
    )
    innings = d.where(F.col("innings").isin(1, 2)).groupBy("match_id", "innings", "batting_team").agg(
        F.sum("runs_total").alias("runs"), F.sum("is_legal").alias("legal"), F.sum("is_wicket").alias("wickets")
    )
    balls = F.when(F.col("wickets") >= 10, F.lit(FULL_INNINGS)).otherwise(F.col("legal"))
    made = F.struct("innings", "batting_team", "runs", balls.alias("balls"))
    both = innings.groupBy("match_id").agg(F.collect_list(made).alias("made")).where(F.size(F.array_distinct("made.innings")) == 2)
    batted = F.coalesce(F.col("batting_team") == F.col("team"), F.lit(False))
    totals = sides.join(both, "match_id").select("season", "team", F.inline("made")).groupBy("season", "team").agg(
        *[
            F.coalesce(F.sum(F.when(batted if side == "own" else ~batted, F.col(c))), F.lit(0)).cast("decimal(18,0)").alias(f"{side}_{c}")
            for side in ("own", "other")
            for c in ("runs", "balls")
        ]
    )
    ahead = 6 * (F.col("own_runs") * F.col("other_balls") - F.col("other_runs") * F.col("own_balls"))
    rate = exact_ratio(ahead, F.col("own_balls") * F.col("other_balls"), 3)
    points = 2 * F.col("won") + F.col("no_winner")
    table = results.join(totals, ["season", "team"], "left").select(
        "season", "team", "played", "won", (F.col("played") - F.col("won") - F.col("no_winner")).alias("lost"), "no_winner",
        points.alias("points"), rate.alias("net_run_rate"),
    )
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    return table.withColumn("position", F.rank().over(order))
