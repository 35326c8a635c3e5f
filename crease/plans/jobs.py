"""Ready-to-run jobs over a folder of source tables.

Each job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``match_files`` (a listing of the published match documents with their
contents), ``ball_feed`` (the live per-delivery feed) and ``venue_aliases``.

Jobs over the match and delivery tables first make sure that the tables loaded from
the folder are up to date: when the input files have changed, a new version is
loaded, written under the session's shared work folder and published, and every
later job reads the stored tables. That is the production shape - load, then query
the loaded tables - and it cuts the lineage of every mart at the stored Parquet files.

A load sets documents that cannot be loaded aside (see ``reject_bad_match_files``)
and takes the rest. With ``on_bad="fail"`` the load jobs refuse a folder with any bad
document and leave the tables of the last load in place; ``stored_tables`` reads
those without loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import approx as AP
from ..operators import checks as Q
from ..operators import graph as GR
from ..operators import ingest as T
from ..operators import intervals as IV
from ..operators import marts as M
from ..operators import patterns as PT
from ..operators import players as PL
from ..operators import ratings as RT
from ..operators import reports as R
from ..operators import similar as SI
from ..operators import standings as ST
from ..operators import strengths as SG
from ..sources.files import read_listing_stream
from ..streaming import ingest as IN
from ..streaming import marts as SM
from . import chase as CH
from . import model as ER
from . import player_quality as PQ
from . import projection as PJ
from . import sql as SQ
from .load import LoadedTables, current_tables, document_files, in_seasons, load_tables, named_tables, published
from .refresh import refresh

MATCH_FOLDER = "league_json"


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _target(spark: SparkSession, folder: str, last_seasons: int | None) -> str:
    return f"{session.work_root(spark)}/crease/tables/{session.path_key(folder)}-{last_seasons or 'all'}"


def _source(spark: SparkSession, folder: str, on_bad: str) -> str:
    inputs = [f"{folder.rstrip('/')}/{t}.parquet" for t in ("match_files", "venue_aliases")]
    return session.fingerprint(spark, *inputs, extra=on_bad)


def loaded(
    spark: SparkSession, folder: str, last_seasons: int | None = None, on_bad: str = "quarantine"
) -> LoadedTables:
    """The stored tables of the folder's documents, loading them first if these have changed."""
    target, origin = _target(spark, folder, last_seasons), _source(spark, folder, on_bad)
    found = published(spark, target)
    if not found or found[1] != origin:
        files, aliases = source(spark, folder, "match_files"), source(spark, folder, "venue_aliases")
        load_tables(spark, files, aliases, target, MATCH_FOLDER, last_seasons, on_bad, source=origin)
    return current_tables(spark, target)


def stored_tables(spark: SparkSession, folder: str, last_seasons: int | None = None) -> LoadedTables:
    """The tables of the last load that succeeded, whatever has happened to the folder since."""
    return current_tables(spark, _target(spark, folder, last_seasons))


def tables(
    spark: SparkSession, folder: str, last_seasons: int | None = None, on_bad: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    t = loaded(spark, folder, last_seasons, on_bad)
    return t.matches, t.deliveries


# --- load ------------------------------------------------------------------------------


def load_matches(
    spark: SparkSession, folder: str, last_seasons: int | None = None, on_bad: str = "quarantine"
) -> DataFrame:
    """The match table loaded from the folder's clean match documents."""
    return tables(spark, folder, last_seasons, on_bad)[0]


def load_deliveries(
    spark: SparkSession, folder: str, last_seasons: int | None = None, on_bad: str = "quarantine"
) -> DataFrame:
    """The delivery table loaded from the folder's clean match documents."""
    return tables(spark, folder, last_seasons, on_bad)[1]


def load_summary(spark: SparkSession, folder: str, last_seasons: int | None = None) -> DataFrame:
    """Match and delivery counts and the season range of the load."""
    m, d = tables(spark, folder, last_seasons)
    return T.load_summary(m, d, last_seasons)


def weekly_refresh(
    spark: SparkSession, folder: str, on_bad: str = "quarantine", fail_on_check: bool = False
) -> DataFrame:
    """Reload both tables and all marts from the folder, then run the data checks.

    Returns how many rows every table and mart now has and whether all checks passed.
    """
    return refresh(
        spark,
        source(spark, folder, "match_files"),
        source(spark, folder, "venue_aliases"),
        _target(spark, folder, None),
        folder=MATCH_FOLDER,
        on_bad=on_bad,
        fail_on_check=fail_on_check,
        source=_source(spark, folder, on_bad),
    )


def reject_bad_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the match folder that cannot be loaded, with the reason."""
    return T.reject_bad_match_files(source(spark, folder, "match_files"))


def venue_alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Venue spellings of the clean documents and what the loader makes of them."""
    files = document_files(source(spark, folder, "match_files"), MATCH_FOLDER)
    docs = T.classify_documents(files)
    docs = docs.where(docs["reason"].isNull())
    return T.venue_alias_audit(docs, source(spark, folder, "venue_aliases"))


def player_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Names that missed the registry of their match, with the id that each should have."""
    docs = T.classify_documents(document_files(source(spark, folder, "match_files"), MATCH_FOLDER))
    return PL.player_id_repairs(docs.where(docs["reason"].isNull()))


# --- checks ----------------------------------------------------------------------------


def run_data_checks(spark: SparkSession, folder: str, raise_on_failure: bool = False) -> DataFrame:
    """Every data check with its value; with ``raise_on_failure`` the job fails if one does."""
    m, d = tables(spark, folder)
    return Q.run_data_checks(m, d, raise_on_failure)


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    m, d = tables(spark, folder)
    return Q.check_keys(m, d)


# --- marts -----------------------------------------------------------------------------


def batter_season(spark: SparkSession, folder: str) -> DataFrame:
    return M.batter_season(*tables(spark, folder))


def bowler_season(spark: SparkSession, folder: str) -> DataFrame:
    return M.bowler_season(*tables(spark, folder))


def phase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.phase_stats(*tables(spark, folder))


def phase_innings_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.phase_innings_stats(tables(spark, folder)[1])


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    return M.toss_impact(tables(spark, folder)[0])


def toss_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.toss_stats(tables(spark, folder)[0])


def venue_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.venue_stats(*tables(spark, folder))


def chase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.chase_stats(tables(spark, folder)[0])


def matchups(spark: SparkSession, folder: str) -> DataFrame:
    return M.matchups(tables(spark, folder)[1])


def batter_overall(spark: SparkSession, folder: str) -> DataFrame:
    return M.batter_overall(tables(spark, folder)[1])


def matchups_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return M.matchups_vs_baseline(tables(spark, folder)[1])


def bowler_vs_expected(spark: SparkSession, folder: str, min_balls: int = 200) -> DataFrame:
    return M.bowler_vs_expected(tables(spark, folder)[1], min_balls)


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.innings_totals(tables(spark, folder)[1])


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.season_summary(*tables(spark, folder))


def head_to_head_results(spark: SparkSession, folder: str) -> DataFrame:
    return M.head_to_head_results(tables(spark, folder)[0])


def venue_phase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.venue_phase_stats(*tables(spark, folder))


def batter_phase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.batter_phase_stats(tables(spark, folder)[1])


def league_phase_rates(spark: SparkSession, folder: str) -> DataFrame:
    return M.league_phase_rates(tables(spark, folder)[1])


def bowler_phase_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return M.bowler_phase_breakdown(tables(spark, folder)[1])


def player_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.player_career_summary(*tables(spark, folder))


def player_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return M.player_name_history(*tables(spark, folder))


def batter_season_rank(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return M.batter_season_rank(M.batter_season(*tables(spark, folder)), k)


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of consecutive overs of every bowler, with runs and wickets."""
    return M.bowler_spells(tables(spark, folder)[1])


def delivery_patterns(spark: SparkSession, folder: str, patterns: tuple[str, ...] = PT.PATTERNS) -> DataFrame:
    """Where the balls of an innings follow given patterns."""
    return PT.delivery_patterns(tables(spark, folder)[1], patterns)


def innings_turning_points(spark: SparkSession, folder: str, segments: int = 3, min_overs: int = 3) -> DataFrame:
    """Every innings cut where its scoring pace changed most."""
    return PT.innings_turning_points(tables(spark, folder)[1], segments, min_overs)


def matchup_strengths(spark: SparkSession, folder: str, shrink: float = 200.0) -> DataFrame:
    """Batters and bowlers rated together, each against the strength of those they met."""
    return SG.matchup_strengths(tables(spark, folder)[1], shrink)


def ranking_intervals(spark: SparkSession, folder: str, min_balls: int = 300) -> DataFrame:
    """Strike rates, economies and ranks with the range that chance alone could move them in."""
    return IV.ranking_intervals(tables(spark, folder)[1], min_balls)


def similar_players(spark: SparkSession, folder: str, min_balls: int = 200, k: int = 10) -> DataFrame:
    """The players most like each regular batter and bowler through the phases of an innings."""
    kept = f"{session.new_run_dir(spark, 'profiles')}/profiles"
    SI.phase_profiles(tables(spark, folder)[1], min_balls).write.parquet(kept)
    return SI.nearest(spark.read.parquet(kept), k)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The league table of every season."""
    return ST.season_standings(*tables(spark, folder))


def team_elo_ratings_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Elo ratings of the teams of every season, each season by itself."""
    return RT.team_elo_ratings_by_season(tables(spark, folder)[0])


def rolling_batter_form(spark: SparkSession, folder: str) -> DataFrame:
    return M.rolling_batter_form(*tables(spark, folder))


# --- reports ---------------------------------------------------------------------------


def list_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return R.list_seasons(tables(spark, folder)[0])


def phase_trend(
    spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    return R.phase_trend(M.phase_stats(*in_seasons(loaded(spark, folder), lo, hi)), lo, hi)


def phase_run_rate_pivot(
    spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    return R.phase_run_rate_pivot(M.phase_stats(*in_seasons(loaded(spark, folder), lo, hi)), lo, hi)


def phase_by_innings(spark: SparkSession, folder: str) -> DataFrame:
    return R.phase_by_innings(M.phase_innings_stats(tables(spark, folder)[1]))


def toss_trend(
    spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    return R.toss_trend(M.toss_impact(tables(spark, folder)[0]), lo, hi)


def toss_by_decision(
    spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    return R.toss_by_decision(M.toss_stats(tables(spark, folder)[0]), lo, hi)


def venue_report(spark: SparkSession, folder: str, min_matches: int = 10) -> DataFrame:
    m, d = tables(spark, folder)
    return R.venue_report(M.venue_stats(m, d), M.chase_stats(m), min_matches)


def top_run_scorers(
    spark: SparkSession,
    folder: str,
    lo: int | None = None,
    hi: int | None = None,
    min_balls: int = 300,
    k: int = 25,
    by_id: bool = False,
) -> DataFrame:
    return R.top_run_scorers(M.batter_season(*in_seasons(loaded(spark, folder), lo, hi)), lo, hi, min_balls, k, by_id)


def top_wicket_takers(
    spark: SparkSession,
    folder: str,
    lo: int | None = None,
    hi: int | None = None,
    min_balls: int = 300,
    k: int = 25,
    by_id: bool = False,
) -> DataFrame:
    return R.top_wicket_takers(M.bowler_season(*in_seasons(loaded(spark, folder), lo, hi)), lo, hi, min_balls, k, by_id)


def top_runs_saved(spark: SparkSession, folder: str, min_balls: int = 200, k: int = 25) -> DataFrame:
    return R.top_runs_saved(M.bowler_vs_expected(tables(spark, folder)[1], min_balls), k)


def search_matchups(
    spark: SparkSession, folder: str, min_balls: int = 20, name: str | None = None, k: int = 200
) -> DataFrame:
    return R.search_matchups(M.matchups_vs_baseline(tables(spark, folder)[1]), min_balls, name, k)


# --- expected-runs model ---------------------------------------------------------------


def materialized(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, writing ``build()`` there first if it is missing.

    Derived tables live beside the load version they come from, so they are
    rebuilt exactly when the loaded tables change, and reading them back cuts the
    lineage of everything downstream.
    """
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        try:
            build().write.parquet(path)
        except Exception:
            if not session.path_exists(spark, f"{path}/_SUCCESS"):
                raise
    return spark.read.parquet(path)


def _state(spark: SparkSession, folder: str) -> tuple[LoadedTables, DataFrame]:
    t = loaded(spark, folder)
    state = materialized(
        spark, f"{t.version}/derived/pre_ball_state", lambda: ER.pre_ball_state(t.matches, t.deliveries)
    )
    return t, state


def pre_ball_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every legal ball with the wickets down and legal balls bowled before it."""
    return _state(spark, folder)[1]


def constant_baseline(spark: SparkSession, folder: str, train_to: int = 2025, test: int = 2026) -> DataFrame:
    train, held_out = ER.season_split(_state(spark, folder)[1], train_to, test)
    return ER.constant_baseline(train, held_out)


def over_mean_baseline(spark: SparkSession, folder: str, train_to: int = 2025, test: int = 2026) -> DataFrame:
    train, held_out = ER.season_split(_state(spark, folder)[1], train_to, test)
    return ER.over_mean_baseline(train, held_out)


def _holdout_model(spark: SparkSession, folder: str, train_to: int, test: int):
    t, state = _state(spark, folder)
    train, held_out = ER.season_split(state, train_to, test)
    store = f"{t.version}/models/train_to={train_to}"
    model = ER.cached_model(spark, train, "runs_total", ER.BoostingParams(), store)
    return train, held_out, model


def expected_runs_model(spark: SparkSession, folder: str, train_to: int = 2025, test: int = 2026) -> DataFrame:
    """Boosted-tree predictions of runs per legal ball in the test season."""
    train, held_out, model = _holdout_model(spark, folder, train_to, test)
    return ER.expected_runs_model(train, held_out, model=model)


def evaluate_models(spark: SparkSession, folder: str, train_to: int = 2025, test: int = 2026) -> DataFrame:
    """RMSE and R² of the two baselines and the boosted trees on the test season."""
    train, held_out, model = _holdout_model(spark, folder, train_to, test)
    return ER.evaluate_models(train, ER.expected_runs_model(train, held_out, model=model))


def _scored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The scored balls and their states. Only the models are stored: to look a score up
    costs a ball less than to write it and read it back."""
    t, state = _state(spark, folder)
    params = ER.BoostingParams()
    store = f"{t.version}/models/all_seasons"
    total, bat = ER.fit_pair(
        lambda: ER.cached_model(spark, state, "runs_total", params, store),
        lambda: ER.cached_model(spark, state, "runs_batter", params, store),
    )
    return ER.score_expected_runs(state, params, total, bat), state


def score_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every legal ball with in-sample expected total runs and batter runs."""
    return _scored(spark, folder)[0]


def batter_runs_above_expected(spark: SparkSession, folder: str, min_balls: int = 200) -> DataFrame:
    scored, state = _scored(spark, folder)
    return ER.batter_runs_above_expected(scored, state, min_balls)


def bowler_runs_saved(spark: SparkSession, folder: str, min_balls: int = 200) -> DataFrame:
    scored, state = _scored(spark, folder)
    return ER.bowler_runs_saved(scored, state, min_balls)


def top_vs_expected(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    scored, state = _scored(spark, folder)
    return ER.top_vs_expected(
        ER.batter_runs_above_expected(scored, state), ER.bowler_runs_saved(scored, state), k
    )


def export_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write both rankings as CSV (under ``out``, default a fresh folder in the
    work area) and return the rows written per file."""
    scored, state = _scored(spark, folder)
    target = out or session.new_run_dir(spark, "exports")
    return ER.export_rankings(
        spark, ER.batter_runs_above_expected(scored, state), ER.bowler_runs_saved(scored, state), target
    )


def win_probability(spark: SparkSession, folder: str, train_to: int = 2025) -> DataFrame:
    """The chance of the side batting second before every legal ball of a chase."""
    return CH.win_probability(CH.chase_state(*tables(spark, folder)), train_to)


def innings_score_projection(spark: SparkSession, folder: str, train_to: int = 2025) -> DataFrame:
    """The total that a first innings will reach, with a likely range, before each of its legal balls."""
    return PJ.project_totals(PJ.first_innings(*tables(spark, folder)), train_to)


def player_quality_runs_model(spark: SparkSession, folder: str, train_to: int = 2025) -> DataFrame:
    """Expected runs per legal ball from the match state and what both players did on earlier days."""
    t, state = _state(spark, folder)
    path = f"{t.version}/derived/player_quality-{train_to}"
    return materialized(spark, path, lambda: PQ.player_quality_runs_model(state, t.matches, train_to))


# --- SQL, sketches, sampling, graph ----------------------------------------------------


def register_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Register the loaded tables and the twelve marts for SQL; list the names."""
    return SQ.register_marts(spark, named_tables(loaded(spark, folder)))


def run_sql_report(
    spark: SparkSession,
    folder: str,
    statement: str = SQ.BOUNDARY_REPORT,
    params: list | dict | None = None,
) -> DataFrame:
    """Run a parameterised statement over the registered marts (by default the
    share of boundaries by season, of batters with 50 balls or more)."""
    SQ.register_marts(spark, named_tables(loaded(spark, folder)))
    if params is None and statement == SQ.BOUNDARY_REPORT:
        params = [50]
    return SQ.run_sql_report(spark, statement, params)


def approx_distinct_batters_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_distinct_batters_by_season(*tables(spark, folder))


def approx_innings_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_innings_score_quantiles(*tables(spark, folder))


def approx_top_matchups(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return AP.top_matchups(tables(spark, folder)[1], k)


def sample_deliveries_by_season(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    return AP.sample_deliveries_by_season(*tables(spark, folder), fraction, seed)


def dismissal_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of players over the batter -> bowler dismissal graph."""
    t = loaded(spark, folder)
    tol = 1e-8
    return materialized(
        spark, f"{t.version}/derived/dismissal_rank-tol{tol:g}", lambda: GR.dismissal_graph_rank(t.deliveries, tol=tol)
    )


def incremental_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Matches kept by the incremental ingest stream over the folder's listing:
    per match id, the latest published version among loadable files."""
    path = f"{folder.rstrip('/')}/match_files.parquet"
    root = session.stream_root(spark, f"{session.work_root(spark)}/crease/ingest/{session.path_key(path)}", path)
    IN.run_match_ingest(
        read_listing_stream(spark, folder),
        source(spark, folder, "venue_aliases"),
        root,
        f"{root}/_checkpoint",
        folder=MATCH_FOLDER,
    )
    return IN.current_matches(spark, root)


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored marts up to date with the folder's new and revised documents.

    Returns the totals of batters, bowlers, phases and matchups; all twelve marts are stored.
    """
    path = f"{folder.rstrip('/')}/match_files.parquet"
    root = session.stream_root(spark, f"{session.work_root(spark)}/crease/marts/{session.path_key(path)}", path)
    aliases = source(spark, folder, "venue_aliases")
    SM.run_incremental_marts(read_listing_stream(spark, folder), aliases, root, f"{root}/_checkpoint", MATCH_FOLDER)
    return SM.player_totals(SM.current_marts(spark, root))
