"""A hand-made league of four matches (all names invented for the tests).

The expected rows below were worked out by hand from the definitions of each
table and mart; they are not output of this library.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import LISTING

__all__ = ["LISTING"]

DOCUMENTS = {
    "1001": {
        "info": {
            "dates": ["2025-12-31", "2026-01-01"],
            "season": "2025/26",
            "teams": ["Ash", "Birch"],
            "venue": "North Park",
            "city": "Norton",
            "toss": {"winner": "Birch", "decision": "field"},
            "outcome": {"winner": "Ash"},
            "registry": {"people": {"A One": "a1", "A Two": "a2", "B One": "b1", "B Two": "b2"}},
        },
        "innings": [
            {
                "team": "Ash",
                "overs": [
                    {
                        "over": 0,
                        "deliveries": [
                            {"batter": "A One", "bowler": "B One", "runs": {"batter": 4, "total": 4}},
                            {"batter": "A One", "bowler": "B One", "runs": {"batter": 0, "total": 1}, "extras": {"wides": 1}},
                            {"batter": "A One", "bowler": "B One", "runs": {"batter": 6, "total": 7}, "extras": {"noballs": 1}},
                            {"batter": "A One", "bowler": "B One", "runs": {"batter": 0, "total": 1}, "extras": {"legbyes": 1}},
                        ],
                    },
                    {
                        "over": 5,
                        "deliveries": [
                            {"batter": "A Two", "bowler": "B One", "runs": {"batter": 1, "total": 1}, "wickets": [{"kind": "run out"}]}
                        ],
                    },
                    {
                        "over": 6,
                        "deliveries": [
                            {
                                "batter": "A One",
                                "bowler": "B Two",
                                "runs": {"batter": 0, "total": 1},
                                "extras": {"wides": 1},
                                "wickets": [{"kind": "stumped"}],
                            }
                        ],
                    },
                    {"over": 14, "deliveries": [{"batter": "Guest", "bowler": "B Two", "runs": {"batter": 2, "total": 2}}]},
                    {
                        "over": 15,
                        "deliveries": [
                            {
                                "batter": "Guest",
                                "bowler": "B Two",
                                "runs": {"batter": 0, "total": 0},
                                "wickets": [{"kind": "retired hurt"}, {"kind": "caught"}],
                            }
                        ],
                    },
                ],
            },
            {
                "team": "Birch",
                "overs": [
                    {
                        "over": 0,
                        "deliveries": [
                            {"batter": "B One", "bowler": "A Two", "runs": {"batter": 6, "total": 6}},
                            {"batter": "B One", "bowler": "A Two", "runs": {"batter": 0, "total": 0}, "wickets": [{"kind": "bowled"}]},
                        ],
                    }
                ],
            },
        ],
    },
    "1002": {
        "info": {
            "dates": ["2026-04-02"],
            "teams": ["Ash", "Birch"],
            "venue": "Lake Oval, Old Town",
            "toss": {"winner": "Ash", "decision": "bat"},
            "outcome": {"result": "tie"},
            "registry": {"people": {"A Uno": "a1", "A Two": "a2", "B One": "b1", "B Two": "b2"}},
        },
        "innings": [
            {"team": "Ash", "overs": [{"over": 0, "deliveries": [{"batter": "A Uno", "bowler": "B One", "runs": {"batter": 1, "total": 1}}]}]},
            {
                "team": "Birch",
                "overs": [
                    {"over": 0, "deliveries": [{"batter": "B Two", "bowler": "A Two", "runs": {"batter": 0, "total": 1}, "extras": {"wides": 1}}]}
                ],
            },
            {
                "team": "Birch",
                "super_over": True,
                "overs": [{"over": 0, "deliveries": [{"batter": "B One", "bowler": "A Two", "runs": {"batter": 6, "total": 6}}]}],
            },
        ],
    },
    "1003": {
        "info": {
            "dates": ["2026-04-03"],
            "teams": ["Ash", "Birch"],
            "venue": "North Park",
            "city": "Norton",
            "toss": {"winner": "Ash", "decision": "bat"},
            "outcome": {"winner": "Ash"},
        }
    },
    "1004": {
        "info": {
            "dates": ["2026-04-04"],
            "teams": ["Birch", "Ash"],
            "venue": "North Park",
            "city": "Norton",
            "toss": {"winner": "Birch", "decision": "field"},
            "outcome": {"winner": "Birch"},
            "registry": {"people": {"A Uno": "a1", "A Two": "a2", "B One": "b1"}},
        },
        "innings": [
            {"team": "Ash", "overs": [{"over": 0, "deliveries": [{"batter": "A Uno", "bowler": "B One", "runs": {"batter": 0, "total": 0}, "wickets": [{"kind": "retired hurt"}]}]}]},
            {"team": "Birch", "overs": [{"over": 0, "deliveries": [{"batter": "B One", "bowler": "A Two", "runs": {"batter": 4, "total": 4}}]}]},
        ],
    },
}

ALIASES = [("Lake Oval, Old Town", "Lake Oval")]

STAMP = datetime(2026, 6, 1, 12, 0, 0)


def listing_rows(documents: dict | None = None, extra: list[tuple[str, str]] | None = None) -> list[tuple]:
    documents = DOCUMENTS if documents is None else documents
    rows = []
    for mid, doc in documents.items():
        body = json.dumps(doc, ensure_ascii=False)
        rows.append((f"league_json/{mid}.json", STAMP, len(body.encode("utf-8")), body))
    for path, body in extra or []:
        rows.append((path, STAMP, len(body.encode("utf-8")), body))
    return rows


def listing(spark: SparkSession, documents: dict | None = None, extra: list[tuple[str, str]] | None = None) -> DataFrame:
    return spark.createDataFrame(listing_rows(documents, extra), LISTING)


def aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ALIASES, "alias string, venue string")


def _cell(text: str):
    if text == "":
        return None
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return float(text)
    except ValueError:
        pass
    if len(text) == 10 and text[4] == "-" and text[7] == "-":
        return date.fromisoformat(text)
    return text


def table(text: str) -> list[tuple]:
    return [tuple(_cell(c) for c in line.split(",")) for line in text.strip().splitlines()]


RAW_MATCHES = table("""
1001,2025,2025-12-31,North Park,Norton,Ash,Birch,Birch,field,Ash
1002,2026,2026-04-02,Lake Oval,,Ash,Birch,Ash,bat,
1003,2026,2026-04-03,North Park,Norton,Ash,Birch,Ash,bat,Ash
1004,2026,2026-04-04,North Park,Norton,Birch,Ash,Birch,field,Birch
""")

RAW_DELIVERIES = table("""
1001,1,Ash,0,1,powerplay,a1,A One,b1,B One,4,4,0,0,1,0,0
1001,1,Ash,0,2,powerplay,a1,A One,b1,B One,0,1,1,0,0,0,0
1001,1,Ash,0,3,powerplay,a1,A One,b1,B One,6,7,0,1,0,0,0
1001,1,Ash,0,4,powerplay,a1,A One,b1,B One,0,1,0,0,1,0,0
1001,1,Ash,5,1,powerplay,a2,A Two,b1,B One,1,1,0,0,1,1,0
1001,1,Ash,6,1,middle,a1,A One,b2,B Two,0,1,1,0,0,1,1
1001,1,Ash,14,1,middle,Guest,Guest,b2,B Two,2,2,0,0,1,0,0
1001,1,Ash,15,1,death,Guest,Guest,b2,B Two,0,0,0,0,1,1,1
1001,2,Birch,0,1,powerplay,b1,B One,a2,A Two,6,6,0,0,1,0,0
1001,2,Birch,0,2,powerplay,b1,B One,a2,A Two,0,0,0,0,1,1,1
1002,1,Ash,0,1,powerplay,a1,A Uno,b1,B One,1,1,0,0,1,0,0
1002,2,Birch,0,1,powerplay,b2,B Two,a2,A Two,0,1,1,0,0,0,0
1004,1,Ash,0,1,powerplay,a1,A Uno,b1,B One,0,0,0,0,1,1,0
1004,2,Birch,0,1,powerplay,b1,B One,a2,A Two,4,4,0,0,1,0,0
""")

EXPECTED = {
    "batter_season": table("""
a1,A One,2025,10,3,333.33,1,1
a2,A Two,2025,1,1,100.0,0,0
Guest,Guest,2025,2,2,100.0,0,0
b1,B One,2025,6,2,300.0,1,0
a1,A Uno,2026,1,2,50.0,0,0
b1,B One,2026,4,1,400.0,0,1
b2,B Two,2026,0,0,,0,0
"""),
    "bowler_season": table("""
b1,B One,2025,0,3,14,28.0
b2,B Two,2025,2,2,3,9.0
a2,A Two,2025,1,2,6,18.0
b1,B One,2026,0,2,1,3.0
a2,A Two,2026,0,1,5,30.0
"""),
    "phase_stats": table("""
2025,powerplay,20,5,2,24.0
2025,middle,3,1,1,18.0
2025,death,0,1,1,0.0
2026,powerplay,6,3,1,12.0
"""),
    "phase_innings_stats": table("""
1,powerplay,3,15,5,18.0,2,2.5
1,middle,1,3,1,18.0,1,1.0
1,death,1,0,1,0.0,1,1.0
2,powerplay,3,11,3,22.0,1,3.0
"""),
    "toss_impact": table("""
2025,1,0,0.0
2026,2,2,100.0
"""),
    "toss_stats": table("""
2025,field,1,0,0.0
2026,bat,1,1,100.0
2026,field,1,1,100.0
"""),
    "venue_stats": table("""
North Park,2,8.5,5.0
Lake Oval,1,1.0,1.0
"""),
    "chase_stats": table("""
North Park,3,66.7,33.3
"""),
    "matchups": table("""
a1,A One,b1,B One,5,11,0,220.0
a1,A One,b2,B Two,0,0,1,
a2,A Two,b1,B One,1,1,0,100.0
Guest,Guest,b2,B Two,2,2,1,100.0
b1,B One,a2,A Two,3,10,1,333.3
b2,B Two,a2,A Two,0,0,0,
"""),
    "matchups_vs_baseline": table("""
A One,B One,5,11,0,220.0,220.0,0.0,1.0,-1.0
A One,B Two,0,0,1,,220.0,,0.0,1.0
A Two,B One,1,1,0,100.0,100.0,0.0,0.0,0.0
Guest,B Two,2,2,1,100.0,100.0,0.0,1.0,0.0
B One,A Two,3,10,1,333.3,333.3,0.0,1.0,0.0
B Two,A Two,0,0,0,,,,,
"""),
    "bowler_vs_expected_min1": table("""
b1,B One,5,0,0.6,-0.6,18.0,1.3
a2,A Two,3,1,0.4,0.6,22.0,-1.3
b2,B Two,2,2,2.0,0.0,9.0,0.0
"""),
    "pre_ball_state": table("""
1001,1,0,1,0,0
1001,1,0,4,0,1
1001,1,5,1,0,2
1001,1,14,1,2,3
1001,1,15,1,2,4
1001,2,0,1,0,0
1001,2,0,2,0,1
1002,1,0,1,0,0
1004,1,0,1,0,0
1004,2,0,1,0,0
"""),
}

# Unrounded batter_overall, to 4 places.
BATTER_OVERALL = table("""
a1,220.0000,0.2000
a2,100.0000,0.0000
Guest,100.0000,0.5000
b1,333.3333,0.3333
b2,,
""")
