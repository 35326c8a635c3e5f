"""Schemas of the match documents, the two loaded tables and the live feed.

Match documents are decoded with an explicit schema: inferring one would turn
every player name in ``registry.people`` into a struct field, and a fixed schema
lets the JSON reader skip every field the jobs do not read.
"""

from __future__ import annotations

from pyspark.sql import types as T


_WICKET = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("player_out", T.StringType())]
)
_DELIVERY = T.StructType(
    [
        T.StructField("batter", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField(
            "runs",
            T.StructType(
                [T.StructField("batter", T.IntegerType()), T.StructField("total", T.IntegerType())]
            ),
        ),
        T.StructField("extras", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("wickets", T.ArrayType(_WICKET)),
    ]
)
_OVER = T.StructType(
    [T.StructField("over", T.IntegerType()), T.StructField("deliveries", T.ArrayType(_DELIVERY))]
)
_INNINGS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("super_over", T.BooleanType()),
        T.StructField("overs", T.ArrayType(_OVER)),
    ]
)
_INFO = T.StructType(
    [
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField("season", T.StringType()),
        T.StructField("teams", T.ArrayType(T.StringType())),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField(
            "toss",
            T.StructType(
                [T.StructField("winner", T.StringType()), T.StructField("decision", T.StringType())]
            ),
        ),
        T.StructField(
            "outcome",
            T.StructType(
                [T.StructField("winner", T.StringType()), T.StructField("result", T.StringType())]
            ),
        ),
        T.StructField(
            "registry",
            T.StructType([T.StructField("people", T.MapType(T.StringType(), T.StringType()))]),
        ),
    ]
)

# One match document.
DOCUMENT = T.StructType(
    [
        T.StructField("info", _INFO),
        T.StructField("innings", T.ArrayType(_INNINGS)),
    ]
)

# A folder listing with file contents: what ``binaryFile`` gives, decoded as UTF-8.
LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("winner", T.StringType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("innings", T.ShortType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("over", T.ShortType()),
        T.StructField("ball_in_over", T.ShortType()),
        T.StructField("phase", T.StringType()),
        T.StructField("batter_id", T.StringType()),
        T.StructField("batter", T.StringType()),
        T.StructField("bowler_id", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("runs_batter", T.ShortType()),
        T.StructField("runs_total", T.ShortType()),
        T.StructField("is_wide", T.ShortType()),
        T.StructField("is_noball", T.ShortType()),
        T.StructField("is_legal", T.ShortType()),
        T.StructField("is_wicket", T.ShortType()),
        T.StructField("is_bowler_wicket", T.ShortType()),
    ]
)

MATCH_COLUMNS = [f.name for f in MATCHES.fields]
DELIVERY_COLUMNS = [f.name for f in DELIVERIES.fields]

_EXTRAS = T.StructType(
    [
        T.StructField(name, T.ShortType())
        for name in ("wides", "noballs", "byes", "legbyes", "penalty")
    ]
)

# Live per-delivery feed messages.
FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("innings", T.ShortType()),
        T.StructField("super_over", T.BooleanType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("over", T.ShortType()),
        T.StructField("ball", T.ShortType()),
        T.StructField("batter", T.StringType()),
        T.StructField("batter_id", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("bowler_id", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("runs_batter", T.ShortType()),
        T.StructField("runs_extras", T.ShortType()),
        T.StructField("runs_total", T.ShortType()),
        T.StructField("extras", _EXTRAS),
        T.StructField("wickets", T.ArrayType(_WICKET)),
        T.StructField("revision", T.ShortType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VENUE_ALIASES = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("venue", T.StringType())]
)
