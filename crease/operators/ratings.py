"""Team strength by Elo ratings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, GAIN, SPREAD = 1500.0, 20.0, 400.0


def team_elo_ratings_by_season(m: DataFrame) -> DataFrame:
    """Ratings of every season's teams, all starting the season at 1500.

    Takes matches between two named teams that one of them won, in order of date
    and match id. The winner gains 20 points times the chance it was not given,
    and the loser loses as many. A rating depends on all matches before it, so a
    season is one task; seasons are rated side by side, from five narrow columns.
    """
    decided = m.where(
        (F.col("team1") != F.col("team2")) & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    )

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        teams: dict[str, list] = {}  # matches, wins, rating, peak
        for row in season.sort_values(["date", "match_id"]).itertuples():
            loser = row.team2 if row.winner == row.team1 else row.team1
            sides = [teams.setdefault(name, [0, 0, START, None]) for name in (row.winner, loser)]
            gain = GAIN * (1 - 1 / (1 + 10 ** ((sides[1][2] - sides[0][2]) / SPREAD)))
            for side, won in zip(sides, (1, 0)):
                side[0] += 1
                side[1] += won
                side[2] += gain if won else -gain
                side[3] = side[2] if side[3] is None else max(side[3], side[2])
        rows = [(season["season"].iloc[0], name, *values) for name, values in teams.items()]
        return pd.DataFrame(rows, columns=["season", "team", "matches", "wins", "rating", "peak_rating"])

    columns = decided.select("season", "date", "match_id", "team1", "team2", "winner")
    return columns.groupBy("season").applyInPandas(
        rate, "season int, team string, matches long, wins long, rating double, peak_rating double"
    )
