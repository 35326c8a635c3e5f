from __future__ import annotations

import itertools
import random
import re

import pytest

from crease.llm.license_scan import NAMES, Automaton, document_licenses, scan_licenses, split_words
from crease.llm.license_templates import TEMPLATES

from .rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))


def accepted(template: str) -> set[str]:
    """All texts of x, y and z that a template allows, as a regular expression sees it."""
    pattern = re.sub(r"\{(\d+)-(\d+)\}", r"(?:[xyz]){\1,\2}", template.replace("[", "(?:").replace("]", ")?"))
    pattern = re.sub(r"\{([a-z|]+)\}", r"(?:\1)", pattern).replace(" ", "")
    texts = ("".join(t) for n in range(1, 7) for t in itertools.product("xyz", repeat=n))
    return {t for t in texts if re.fullmatch(pattern, t)}


@pytest.mark.parametrize(
    "template", ["x y z", "x [y] z", "x [y [z] y] [x]", "x {0-2} y", "{x|y} {1-3} [z]", "x {y|z} {0-1} z", "x [{0-2} y] z"]
)
def test_an_automaton_accepts_what_its_template_allows(template):
    automaton = Automaton("made up", template)
    texts = accepted(template)
    assert texts
    for n in range(1, 7):
        for t in itertools.product("xyz", repeat=n):
            whole = next(automaton.find([c.encode() for c in t]), None) == (0, n - 1)
            assert whole == ("".join(t) in texts), t
            assert automaton.needed.decode().replace(" ", "") in "".join(t) or not whole


@pytest.mark.parametrize("template", ["[x] y", "{0-3} y", "x [y", "x ] y", "{0-0}"])
def test_templates_that_cannot_work_are_refused(template):
    if template == "[x] y":
        assert list(Automaton("made up", template).find([b"y"])) == [(0, 0)]
    else:
        with pytest.raises(ValueError):
            Automaton("made up", template)


def sample(template: str, rng: random.Random) -> str:
    """One text that a template allows."""
    template = re.sub(r"\{(\d+)-(\d+)\}", lambda m: " ".join(["Acme"] * rng.randint(int(m[1]), int(m[2]))), template)
    template = re.sub(r"\{([^}]*)\}", lambda m: rng.choice(m[1].split("|")), template)
    return re.sub(r"\[([^\]]*)\]", lambda m: m[1] * rng.randint(0, 1), template)


@pytest.mark.parametrize("label, template", TEMPLATES)
def test_mandatory_wording_has_to_be_exact(spark, label, template):
    rng = random.Random(label)
    text = f"About this work. {sample(template, rng)} And so on."
    words = plain_words(text)
    needed = Automaton(label, template).needed.decode()
    changed = " ".join(words).replace(needed, needed.rsplit(" ", 1)[0] + " otherwise")
    found = {r.doc_id: {f.label for f in r.found if not f.named} for r in scan_licenses(documents(spark, [(1, text), (2, changed)])).collect()}
    assert label in found[1] and label not in found[2]


def test_documents_against_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["MIT", "license", "License.", "cc", "by", "BY-NC", "4.0", "Apache", "gnu GENERAL public", "under", "the", "licensed", "Ünder", "\n"]
    texts = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    texts += [(300, None), (301, ""), (302, "?!"), (None, "mit license"), (5, "mit license mit license"), (303, "cc by " * 50_000)]
    documents(spark, texts).selectExpr("*", "1 as found", "2 as n_words").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in document_licenses(spark, str(tmp_path)).collect()}
    expected = set()
    for i, text in texts:
        words = plain_words(text or "")
        assert [w.decode() for w in split_words(text or "")] == words
        phrases = [(p.split(), label) for p, label in NAMES.items()]
        found = [(at, label) for at in range(len(words)) for p, label in phrases if words[at : at + len(p)] == p]
        places = [at for at, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        expected.add((i, len(words), len(found), min(places, default=None), max(places, default=None), labels))
    assert rows == expected


def test_labels_and_scores(spark, tmp_path):
    lines = ["This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "The MIT license is short."]
    documents(spark, list(enumerate(lines))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(document_licenses(spark, str(tmp_path)).collect())
    assert [r.labels for r in rows] == ["gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "mit", "apache,apache-2.0", "mit"]
    assert [round(r.score, 3) for r in rows] == [0.75, 1.0, 1.0, 1.0, 0.4]
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_licenses(spark, f"{tmp_path}/none").collect() == []
