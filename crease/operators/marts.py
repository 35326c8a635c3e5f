"""Statistics marts over the match table ``m`` and the delivery table ``d``.

Rates are always computed from totals, never averaged, and rounded exactly
(``functions.ratios``). Shape of the plans:

* Marts that need a match attribute (season, venue) first aggregate deliveries
  per match and key; Spark's partial aggregation collapses the rows of a match on
  the map side, so only per-match partials are shuffled and joined to ``m``. The
  join to ``m`` is a plain equi-join: Spark broadcasts ``m`` when its measured size
  is under the broadcast threshold and sort-merges it otherwise.
* League-wide phase rates are defined over the per-bowler aggregate (Catalyst
  plans them as a second, column-pruned scan) and are broadcast: there is one
  row per phase.
* Display names are the least name seen for an id, so results are deterministic.
  A ``min`` over strings cannot use the hash aggregate, so the name joins the
  grouping key of the first (large) aggregation, which stays hash-based, and only
  the final aggregation over the much smaller partials takes the least name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where
from ..functions.ratios import exact_decimal, exact_ratio, round_half_away

# Distinct phases of a delivery; bounds the league-rate table that is broadcast.
PHASES = ("death", "middle", "powerplay")


def _faced() -> F.Column:
    return count_where(F.col("is_wide") == 0)


def _season_of(m: DataFrame) -> DataFrame:
    return m.select("match_id", "season")


# --- batting and bowling by season -------------------------------------------------


def batter_season(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per batter id and season: runs, balls faced (no-balls count), strike rate [2],
    sixes and fours (by run value alone). Deliveries without a match are left out."""
    per_match = d.groupBy("match_id", "batter_id", "batter").agg(
        F.sum("runs_batter").alias("runs"),
        _faced().alias("balls_faced"),
        count_where(F.col("runs_batter") == 6).alias("sixes"),
        count_where(F.col("runs_batter") == 4).alias("fours"),
    )
    return batter_season_totals(per_match.join(_season_of(m), "match_id"))


def batter_season_totals(parts: DataFrame) -> DataFrame:
    """The batting mart from partial sums by batter, name and season."""
    out = parts.groupBy("batter_id", "season").agg(
        F.min("batter").alias("batter"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls_faced").cast("long").alias("balls_faced"),
        F.sum("sixes").cast("long").alias("sixes"),
        F.sum("fours").cast("long").alias("fours"),
    )
    return out.select(
        "batter_id",
        "batter",
        "season",
        "runs",
        "balls_faced",
        exact_ratio(F.col("runs") * 100, "balls_faced", 2).alias("strike_rate"),
        "sixes",
        "fours",
    )


def bowler_season(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per bowler id and season: wickets credited to the bowler, legal balls, runs
    conceded (byes, leg-byes and runs off illegal balls included) and economy [2]."""
    per_match = d.groupBy("match_id", "bowler_id", "bowler").agg(
        F.sum("is_bowler_wicket").alias("wickets"),
        F.sum("is_legal").alias("legal_balls"),
        F.sum("runs_total").alias("runs_conceded"),
    )
    return bowler_season_totals(per_match.join(_season_of(m), "match_id"))


def bowler_season_totals(parts: DataFrame) -> DataFrame:
    """The bowling mart from partial sums by bowler, name and season."""
    out = parts.groupBy("bowler_id", "season").agg(
        F.min("bowler").alias("bowler"),
        F.sum("wickets").cast("long").alias("wickets"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("runs_conceded").cast("long").alias("runs_conceded"),
    )
    return out.select(
        "bowler_id",
        "bowler",
        "season",
        "wickets",
        "legal_balls",
        "runs_conceded",
        exact_ratio(F.col("runs_conceded") * 6, "legal_balls", 2).alias("economy"),
    )


# --- phases ------------------------------------------------------------------------


def _phase_partials(d: DataFrame, *keys: str) -> DataFrame:
    return d.groupBy(*keys, "phase").agg(
        F.sum("runs_total").alias("runs"),
        F.sum("is_legal").alias("legal_balls"),
        F.sum("is_wicket").alias("wickets"),
    )


def phase_stats(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per season and phase: runs, legal balls, wickets (retirements included), run rate [2]."""
    return phase_totals(_phase_partials(d, "match_id").join(_season_of(m), "match_id"))


def phase_totals(parts: DataFrame) -> DataFrame:
    """The phase mart from partial sums by season and phase."""
    out = parts.groupBy("season", "phase").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
    return out.withColumn("run_rate", exact_ratio(F.col("runs") * 6, "legal_balls", 2))


def phase_innings_stats(d: DataFrame) -> DataFrame:
    """Per innings number and phase over all deliveries: matches, runs, legal balls,
    run rate [2], wickets, balls per wicket [1]."""
    per_match = _phase_partials(d, "innings", "match_id")
    out = per_match.groupBy("innings", "phase").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
    return phase_innings_rates(out)


def phase_innings_rates(totals: DataFrame) -> DataFrame:
    """The phase-by-innings mart from its totals."""
    return totals.select(
        F.col("innings").cast("smallint"),
        "phase",
        F.col("matches").cast("long"),
        "runs",
        "legal_balls",
        exact_ratio(F.col("runs") * 6, "legal_balls", 2).alias("run_rate"),
        "wickets",
        exact_ratio("legal_balls", "wickets", 1).alias("balls_per_wicket"),
    )


def venue_phase_stats(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per venue (NULL is one group) and phase: matches, runs, legal balls, wickets, run rate [2]."""
    j = _phase_partials(d, "match_id").join(m.select("match_id", "venue"), "match_id")
    out = j.groupBy("venue", "phase").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
    return out.select(
        "venue",
        "phase",
        F.col("matches").cast("long"),
        "runs",
        "legal_balls",
        "wickets",
        exact_ratio(F.col("runs") * 6, "legal_balls", 2).alias("run_rate"),
    )


def batter_phase_stats(d: DataFrame) -> DataFrame:
    """Per batter id and phase over all deliveries: runs, balls faced, strike rate [2],
    fours and sixes."""
    named = d.groupBy("batter_id", "phase", "batter").agg(
        F.sum("runs_batter").alias("runs"),
        _faced().alias("balls_faced"),
        count_where(F.col("runs_batter") == 4).alias("fours"),
        count_where(F.col("runs_batter") == 6).alias("sixes"),
    )
    out = named.groupBy("batter_id", "phase").agg(
        F.min("batter").alias("batter"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls_faced").cast("long").alias("balls_faced"),
        F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"),
    )
    return out.select(
        "batter_id",
        "phase",
        "batter",
        "runs",
        "balls_faced",
        exact_ratio(F.col("runs") * 100, "balls_faced", 2).alias("strike_rate"),
        "fours",
        "sixes",
    )


# --- toss, venues, chases ------------------------------------------------------------


def toss_impact(m: DataFrame) -> DataFrame:
    """Per season, over matches with a winner: how often the toss winner won [1].
    A NULL toss winner never counts, so the count is 0 rather than NULL."""
    decided = m.where(F.col("winner").isNotNull())
    out = decided.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won"),
    )
    return toss_rates(out, "season")


def toss_rates(totals: DataFrame, *keys: str) -> DataFrame:
    """A toss mart from its matches and wins."""
    return totals.select(
        *keys,
        F.col("matches").cast("long"),
        F.col("toss_winner_won").cast("long"),
        exact_ratio(F.col("toss_winner_won") * 100, "matches", 1).alias("toss_win_pct"),
    )


def toss_stats(m: DataFrame) -> DataFrame:
    """Per season and toss decision (NULL is a group), over matches with a winner.
    Wins are a sum of 0/1 comparisons, so they are NULL when every comparison is."""
    decided = m.where(F.col("winner").isNotNull())
    out = decided.groupBy("season", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum((F.col("toss_winner") == F.col("winner")).cast("int")).alias("toss_winner_won"),
    )
    return toss_rates(out, "season", "toss_decision")


def innings_runs(d: DataFrame) -> DataFrame:
    """Total runs per (match_id, innings)."""
    return d.groupBy("match_id", "innings").agg(F.sum("runs_total").alias("runs"))


def venue_stats(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per venue (NULL is a group): matches with deliveries, mean first- and
    second-innings totals [1]. Matches without a winner count; higher innings
    numbers count in ``matches`` only."""
    j = innings_runs(d).join(m.select("match_id", "venue"), "match_id")
    first, second = F.col("innings") == 1, F.col("innings") == 2
    out = j.groupBy("venue").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum(F.when(first, F.col("runs"))).alias("r1"),
        count_where(first).alias("n1"),
        F.sum(F.when(second, F.col("runs"))).alias("r2"),
        count_where(second).alias("n2"),
    )
    return venue_rates(out)


def venue_rates(totals: DataFrame) -> DataFrame:
    """The venue mart from its matches and the runs and number of first and second innings."""
    return totals.select(
        "venue",
        F.col("matches").cast("long"),
        exact_ratio("r1", "n1", 1).alias("avg_1st_inns"),
        exact_ratio("r2", "n2", 1).alias("avg_2nd_inns"),
    )


def batting_first_side() -> F.Column:
    """The side batting first, inferred from the toss: the toss winner if it chose
    to bat, else team2 if team1 won the toss, else team1 (also when no toss)."""
    return (
        F.when(F.col("toss_decision") == "bat", F.col("toss_winner"))
        .when(F.col("toss_winner") == F.col("team1"), F.col("team2"))
        .otherwise(F.col("team1"))
    )


def chase_stats(m: DataFrame) -> DataFrame:
    """Per venue (NULL is a group), over matches with a winner: share won by the side
    batting first and by the chasing side [1]. Delivery data is not used."""
    decided = m.where(F.col("winner").isNotNull()).withColumn("bat_first", batting_first_side())
    out = decided.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum((F.col("winner") == F.col("bat_first")).cast("int")).alias("bf"),
        F.sum((F.col("winner") != F.col("bat_first")).cast("int")).alias("ch"),
    )
    return chase_rates(out)


def chase_rates(totals: DataFrame) -> DataFrame:
    """The chase mart from its matches, those won batting first and those won chasing."""
    return totals.select(
        "venue",
        F.col("matches").cast("long"),
        exact_ratio(F.col("bf") * 100, "matches", 1).alias("bat_first_win_pct"),
        exact_ratio(F.col("ch") * 100, "matches", 1).alias("chase_win_pct"),
    )


def head_to_head_results(m: DataFrame) -> DataFrame:
    """Per pair of teams that met (names in code-point order): matches, wins of each
    side, and matches without a winner of either."""
    met = m.where(
        F.col("team1").isNotNull() & F.col("team2").isNotNull() & (F.col("team1") != F.col("team2"))
    ).select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        "winner",
    )
    out = met.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
        count_where(F.col("winner") == F.col("team_b")).alias("team_b_wins"),
    )
    return out.select(
        "team_a",
        "team_b",
        F.col("matches").cast("long"),
        F.col("team_a_wins").cast("long"),
        F.col("team_b_wins").cast("long"),
        (F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins")).cast("long").alias("no_winner"),
    )


# --- matchups --------------------------------------------------------------------------


def matchups(d: DataFrame) -> DataFrame:
    """Per batter and bowler pair: balls faced, runs, dismissals (credited to the
    striker, whoever was out) and strike rate [1]; NULL with no ball faced."""
    named = d.groupBy("batter_id", "bowler_id", "batter", "bowler").agg(
        _faced().alias("balls"),
        F.sum("runs_batter").alias("runs"),
        F.sum("is_bowler_wicket").alias("dismissals"),
    )
    return matchup_totals(named)


def matchup_totals(parts: DataFrame) -> DataFrame:
    """The matchup mart from partial sums by pair and names."""
    out = parts.groupBy("batter_id", "bowler_id").agg(
        F.min("batter").alias("batter"),
        F.min("bowler").alias("bowler"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("dismissals").cast("long").alias("dismissals"),
    )
    return out.select(
        "batter_id",
        "batter",
        "bowler_id",
        "bowler",
        "balls",
        "runs",
        "dismissals",
        exact_ratio(F.col("runs") * 100, "balls", 1).alias("strike_rate"),
    )


def batter_overall(d: DataFrame) -> DataFrame:
    """Per batter id: unrounded strike rate and dismissals per ball faced."""
    out = d.groupBy("batter_id").agg(
        F.sum("runs_batter").alias("runs"),
        _faced().alias("faced"),
        F.sum("is_bowler_wicket").alias("dis"),
    )
    return batter_rates(out)


def batter_rates(totals: DataFrame) -> DataFrame:
    """The mart of batters' overall rates from their runs, balls faced and dismissals."""
    faced = F.nullif(F.col("faced").cast("double"), F.lit(0.0))
    return totals.select(
        "batter_id",
        (F.col("runs").cast("double") * 100.0 / faced).alias("overall_sr"),
        (F.col("dis").cast("double") / faced).alias("dis_per_ball"),
    )


def matchups_vs_baseline(d: DataFrame) -> DataFrame:
    """Each matchup against the batter's overall rates.

    The batter totals are window sums over the matchup rows of that batter, so the
    deliveries are scanned once. ``sr_diff`` subtracts the unrounded overall rate
    from the already rounded matchup rate; expected dismissals use the unrounded
    rate. All of it is exact integer arithmetic before the final rounding.
    """
    return against_baseline(matchups(d))


def against_baseline(matchups: DataFrame) -> DataFrame:
    """Add the batter's overall rates, and how a matchup departs from them, to the matchup mart."""
    mu = matchups.where(F.col("batter_id").isNotNull())
    w = Window.partitionBy("batter_id")
    b = mu.select(
        "*",
        F.sum("runs").over(w).alias("R"),
        F.sum("balls").over(w).alias("Fb"),
        F.sum("dismissals").over(w).alias("D"),
    )
    # Matchup strike rate in tenths, rounded half away from zero, as an integer.
    units = F.when(
        F.col("balls") != 0, F.round(F.col("strike_rate") * 10).cast("long")
    )
    return b.select(
        "batter",
        "bowler",
        "balls",
        "runs",
        "dismissals",
        "strike_rate",
        exact_ratio(F.col("R") * 100, "Fb", 1).alias("batter_overall_sr"),
        exact_ratio(units * F.col("Fb") - F.col("R") * 1000, F.col("Fb") * 10, 1).alias("sr_diff"),
        exact_ratio(F.col("balls") * F.col("D"), "Fb", 2).alias("expected_dismissals"),
        exact_ratio(F.col("dismissals") * F.col("Fb") - F.col("balls") * F.col("D"), "Fb", 2).alias(
            "dismissals_vs_expected"
        ),
    )


# --- bowlers against league phase rates ------------------------------------------------


def _bowler_phase(d: DataFrame) -> DataFrame:
    named = d.groupBy("bowler_id", "phase", "bowler").agg(
        F.sum("is_legal").alias("balls"),
        F.sum("is_bowler_wicket").alias("wkts"),
        F.sum("runs_total").alias("runs"),
    )
    return bowler_phase_totals(named)


def bowler_phase_totals(parts: DataFrame) -> DataFrame:
    """Balls, wickets and runs per bowler and phase from partial sums by bowler, name and phase."""
    return parts.groupBy("bowler_id", "phase").agg(
        F.min("bowler").alias("bowler"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("wkts").cast("long").alias("wkts"),
        F.sum("runs").cast("long").alias("runs"),
    )


def _league(per_bowler_phase: DataFrame) -> DataFrame:
    return per_bowler_phase.groupBy("phase").agg(
        F.sum("balls").alias("L"), F.sum("wkts").alias("W"), F.sum("runs").alias("R")
    )


def league_phase_rates(d: DataFrame) -> DataFrame:
    """League bowler-wicket and run rates per legal ball for each phase (unrounded)."""
    lg = _league(_bowler_phase(d))
    legal = F.nullif(F.col("L").cast("double"), F.lit(0.0))
    return lg.select(
        "phase",
        F.col("L").cast("long").alias("legal_balls"),
        F.col("W").cast("long").alias("bowler_wickets"),
        F.col("R").cast("long").alias("runs"),
        (F.col("W").cast("double") / legal).alias("wk_rate"),
        (F.col("R").cast("double") / legal).alias("runs_per_ball"),
    )


def _with_league(per_bowler_phase: DataFrame) -> DataFrame:
    # One row per phase: a proven-small broadcast side.
    return per_bowler_phase.join(F.broadcast(_league(per_bowler_phase)), "phase")


def bowler_phase_breakdown(d: DataFrame) -> DataFrame:
    """Per bowler id and phase: legal balls, wickets, runs, economy [2] and what a
    league-average bowler would give in those balls: expected wickets [2] and runs
    saved [1]. No threshold."""
    j = _with_league(_bowler_phase(d))
    return j.select(
        "bowler_id",
        "phase",
        "bowler",
        F.col("balls").alias("legal_balls"),
        F.col("wkts").alias("wickets"),
        "runs",
        exact_ratio(F.col("runs") * 6, "balls", 2).alias("economy"),
        exact_ratio(F.col("balls") * F.col("W"), "L", 2).alias("expected_wickets"),
        exact_ratio(F.col("balls") * F.col("R") - F.col("runs") * F.col("L"), "L", 1).alias("runs_saved"),
    )


def bowler_vs_expected(d: DataFrame, min_balls: int = 200) -> DataFrame:
    """Per bowler with at least ``min_balls`` legal balls: wickets and runs against
    the league rates of the phases the bowler bowled in. League rates use every
    bowler, whatever the threshold."""
    return against_league(_bowler_phase(d), min_balls)


def against_league(per_bowler_phase: DataFrame, min_balls: int = 200) -> DataFrame:
    """Bowlers against the league from their totals by phase."""
    j = _with_league(per_bowler_phase)
    exp_w = exact_decimal(F.col("balls") * F.col("W"), "L")
    exp_r = exact_decimal(F.col("balls") * F.col("R"), "L")
    per = j.groupBy("bowler_id").agg(
        F.min("bowler").alias("bowler"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("wkts").cast("long").alias("wickets"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum(exp_w).alias("exp_w"),
        F.sum(exp_r).alias("exp_r"),
    ).where(F.col("balls") >= min_balls)
    return per.select(
        "bowler_id",
        "bowler",
        "balls",
        "wickets",
        round_half_away("exp_w", 1).alias("expected_wickets"),
        round_half_away(F.col("wickets").cast("decimal(20,0)") - F.col("exp_w"), 1).alias(
            "wickets_above_expected"
        ),
        exact_ratio(F.col("runs") * 6, "balls", 2).alias("economy"),
        round_half_away(F.col("exp_r") - F.col("runs").cast("decimal(20,0)"), 1).alias("runs_saved"),
    )


# --- scorecards, seasons, players ------------------------------------------------------


def innings_totals(d: DataFrame) -> DataFrame:
    """Scorecard totals per match innings: runs, runs off the bat, extras, wickets,
    legal balls and deliveries."""
    out = d.groupBy("match_id", "innings").agg(
        F.min("batting_team").alias("batting_team"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.sum("runs_batter").cast("long").alias("bat_runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )
    return out.select(
        "match_id",
        F.col("innings").cast("smallint"),
        "batting_team",
        "runs",
        "bat_runs",
        (F.col("runs") - F.col("bat_runs")).alias("extras"),
        "wickets",
        "legal_balls",
        "deliveries",
    )


def season_summary(m: DataFrame, d: DataFrame) -> DataFrame:
    """Per season of ``m``: matches, matches with ball data, deliveries, runs,
    wickets, sixes, fours and run rate [2]. Sums over no rows are 0."""
    per_match = d.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("runs_total").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        count_where(F.col("runs_batter") == 6).alias("sixes"),
        count_where(F.col("runs_batter") == 4).alias("fours"),
        F.sum("is_legal").alias("legal"),
    )
    j = m.select("match_id", "season").join(per_match, "match_id", "left")

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    out = j.groupBy("season").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.count_distinct(F.when(F.col("n").isNotNull(), F.col("match_id"))).cast("long").alias(
            "matches_with_deliveries"
        ),
        total("n").alias("deliveries"),
        total("runs").alias("runs"),
        total("wickets").alias("wickets"),
        total("sixes").alias("sixes"),
        total("fours").alias("fours"),
        total("legal").alias("legal"),
    )
    return out.select(
        "season",
        "matches",
        "matches_with_deliveries",
        "deliveries",
        "runs",
        "wickets",
        "sixes",
        "fours",
        exact_ratio(F.col("runs") * 6, "legal", 2).alias("run_rate"),
    )


def player_career_summary(m: DataFrame, d: DataFrame) -> DataFrame:
    """One career line per player id seen as batter or bowler: batting and bowling
    totals, rates [2], and the seasons played in either role."""
    bat = d.where(F.col("batter_id").isNotNull()).groupBy(
        "match_id", F.col("batter_id").alias("player_id"), F.col("batter").alias("name")
    ).agg(
        F.sum("runs_batter").alias("runs"),
        _faced().alias("balls_faced"),
        F.lit(0).cast("long").alias("balls_bowled"),
        F.lit(0).cast("long").alias("wickets"),
        F.lit(0).cast("long").alias("runs_conceded"),
    )
    bowl = d.where(F.col("bowler_id").isNotNull()).groupBy(
        "match_id", F.col("bowler_id").alias("player_id"), F.col("bowler").alias("name")
    ).agg(
        F.lit(0).cast("long").alias("runs"),
        F.lit(0).cast("long").alias("balls_faced"),
        F.sum("is_legal").alias("balls_bowled"),
        F.sum("is_bowler_wicket").alias("wickets"),
        F.sum("runs_total").alias("runs_conceded"),
    )
    cols = ["match_id", "player_id", "name", "runs", "balls_faced", "balls_bowled", "wickets", "runs_conceded"]
    both = bat.select(*cols).unionByName(bowl.select(*cols))
    j = both.join(_season_of(m), "match_id")
    out = j.groupBy("player_id").agg(
        F.min("name").alias("player"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls_faced").cast("long").alias("balls_faced"),
        F.sum("balls_bowled").cast("long").alias("balls_bowled"),
        F.sum("wickets").cast("long").alias("wickets"),
        F.sum("runs_conceded").cast("long").alias("runs_conceded"),
        F.count_distinct("season").cast("long").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return out.select(
        "player_id",
        "player",
        "runs",
        "balls_faced",
        exact_ratio(F.col("runs") * 100, "balls_faced", 2).alias("strike_rate"),
        "balls_bowled",
        "wickets",
        "runs_conceded",
        exact_ratio(F.col("runs_conceded") * 6, "balls_bowled", 2).alias("economy"),
        "seasons",
        "first_season",
        "last_season",
    )


def player_name_history(m: DataFrame, d: DataFrame) -> DataFrame:
    """Player ids written under more than one name, with each name's seasons and
    number of uses. Names compare exactly."""
    uses = (
        d.select("match_id", F.col("batter_id").alias("player_id"), F.col("batter").alias("name"))
        .unionByName(d.select("match_id", F.col("bowler_id").alias("player_id"), F.col("bowler").alias("name")))
        .where(F.col("player_id").isNotNull() & F.col("name").isNotNull())
    )
    per_match = uses.groupBy("match_id", "player_id", "name").agg(F.count(F.lit(1)).alias("n"))
    j = per_match.join(_season_of(m), "match_id")
    per_name = j.groupBy("player_id", "name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("n").cast("long").alias("uses"),
    )
    names = per_name.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy("player_id")))
    return names.where(F.col("_names") >= 2).drop("_names")


def batter_season_rank(batting: DataFrame, k: int = 10) -> DataFrame:
    """Top run scorers of every season with competition ranks (ties share a rank,
    and every batter tied at the cut is kept). ``batting`` is ``batter_season``.

    ``rank() <= k`` lets Spark apply a per-partition group limit before the
    shuffle, so each season ships at most a few candidates per task.
    """
    w = Window.partitionBy("season").orderBy(F.col("runs").desc())
    ranked = batting.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "season", F.col("rank").cast("int"), "batter_id", "batter", "runs", "balls_faced", "strike_rate"
    )


def rolling_batter_form(m: DataFrame, d: DataFrame, window: int = 10, partitions: int | None = None) -> DataFrame:
    """After every innings a batter batted in: runs and balls over that innings and
    up to ``window - 1`` before it (ordered by date, match id, innings).

    Nothing here is keyed by the batter alone, so one prolific batter does not
    end up in one task:

    * each batter's innings are numbered by range-partitioning all innings on
      (batter, date, match, innings) - a hot batter's range is split across
      partitions - numbering within each partition, and adding per-batter offsets
      from a small table of counts per (partition, batter);
    * the trailing sums join every innings to the innings of its bucket of
      ``window`` numbers and the bucket before, keyed by (batter, bucket), so the
      work of one batter spreads over many buckets.
    """
    inns = d.groupBy("batter_id", "match_id", "innings", "batter").agg(
        F.sum("runs_batter").alias("runs"), _faced().alias("balls")
    )
    inns = inns.groupBy("batter_id", "match_id", "innings").agg(
        F.min("batter").alias("name"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls").cast("long").alias("balls"),
    )
    j = inns.join(m.select("match_id", "date"), "match_id")
    order = ["batter_id", "date", "match_id", "innings"]
    n = partitions or int(j.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partition ids must not change between the uses below, so the ranged rows are
    # checkpointed (a reliable checkpoint in the session's shared folder).
    ranged = j.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", "batter_id").orderBy(*order[1:]))
    )
    counts = ranged.groupBy("batter_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "batter_id",
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("batter_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = local.join(offsets, ["batter_id", "_part"]).withColumn(
        "_seq", (F.col("_offset") + F.col("_local")).cast("long")
    )
    numbered = numbered.withColumn("_bucket", F.floor(F.col("_seq") / window))
    names = numbered.groupBy("batter_id").agg(F.min("name").alias("batter"))
    earlier = numbered.select(
        "batter_id",
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
        F.col("_seq").alias("_seq_e"),
        F.col("runs").alias("_runs_e"),
        F.col("balls").alias("_balls_e"),
    )
    pairs = numbered.join(earlier, ["batter_id", "_bucket"]).where(
        (F.col("_seq_e") <= F.col("_seq")) & (F.col("_seq_e") > F.col("_seq") - window)
    )
    form = pairs.groupBy("batter_id", "match_id", "innings", "date", "runs", "balls").agg(
        F.sum("_runs_e").cast("long").alias("form_runs"),
        F.sum("_balls_e").cast("long").alias("form_balls"),
        F.count(F.lit(1)).cast("int").alias("innings_in_form"),
    )
    return form.join(names, "batter_id").select(
        "batter_id",
        "batter",
        "match_id",
        F.col("innings").cast("smallint"),
        "date",
        "runs",
        "balls",
        "form_runs",
        "form_balls",
        "innings_in_form",
    )


def bowler_spells(d: DataFrame) -> DataFrame:
    """Per match innings and bowler, every run of consecutive overs.

    Bowlers alternate between two ends, so overs at most two apart are one spell.
    An over that two bowlers share counts for both, each with their own balls. The
    windows stay within one innings.
    """
    overs = d.groupBy("match_id", "innings", "bowler_id", "over").agg(
        F.min("bowler").alias("bowler"),
        F.sum("is_legal").alias("legal_balls"),
        F.sum("runs_total").alias("runs"),
        F.sum("is_bowler_wicket").alias("wickets"),
    )
    by_over = Window.partitionBy("match_id", "innings", "bowler_id").orderBy("over")
    starts = F.coalesce(F.col("over") - F.lag("over").over(by_over) > 2, F.lit(True))
    numbered = overs.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(by_over).cast("int"))
    return numbered.groupBy("match_id", "innings", "bowler_id", "spell").agg(
        F.min("bowler").alias("bowler"),
        F.min("over").cast("smallint").alias("first_over"),
        F.max("over").cast("smallint").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
