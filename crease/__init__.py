"""crease: ball-by-ball cricket analytics on Apache Spark.

Loads published match documents into a match table and a delivery table, checks
their quality, builds batting, bowling, phase, toss, venue and matchup marts,
answers parameterised leaderboard reports, fits an expected-runs model, and
maintains live scorecards from a per-delivery feed - all as DataFrame jobs.
"""
