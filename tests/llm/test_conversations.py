"""Cheapest repairs of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from reviewlens.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def searched(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair among all edits with up to two inserts in one place."""
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for turn in turns:
        broken = 3 * turn.isupper()
        kept = [] if turn == "-" else [("K", broken, turn.lower()), ("R", 3 + broken, "u"), ("R", 3 + broken, "a")]
        options.append([("D", 4, ""), *kept])
    best = (10**6, "")
    for edits in product(*options):
        for added in product(inserts, repeat=len(turns) + 1):
            roles = added[0] + "".join(edit[2] + more for edit, more in zip(edits, added[1:]))
            if SOUND.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(edit[0] + "I" * len(more) for edit, more in zip(edits, added[1:]))
                best = min(best, (sum(edit[1] for edit in edits) + 3 * sum(map(len, added)), audit))
    return best


def test_repairs_equal_a_search_through_all_edits():
    for turns in [*("".join(t) for n in (1, 2) for t in product("suaoUA-S", repeat=n)), *("".join(t) for t in product("suaA-", repeat=3))]:
        assert conversations.cheapest(turns) == searched(turns), turns


def test_blocks_do_not_change_the_repair(monkeypatch):
    chance = random.Random(3)
    samples = ["".join(chance.choices("suaoUA-", [1, 9, 9, 1, 2, 2, 2], k=chance.randint(1, 16))) for _ in range(150)]
    whole = [conversations.cheapest(turns) for turns in samples]
    monkeypatch.setattr(conversations, "BLOCK", 3)
    assert [conversations.cheapest(turns) for turns in samples] == whole


# Made-up turns.
TALK = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, None, None, "First!"), (2, 5, "user", None), (2, 5, "user", "What is "), (2, 9, "user", "What is "), (2, 9, "assistant", "A word.\n"),
    (None, 1, "assistant", "Yes.  "), (4, 1, "user", " \t"),
]


def test_reports(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame(TALK, schema).selectExpr("*", "1 as fault", "2 as edit", "3 as found_id")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,), (4,), (5,)], "conv_id long")
    got = {row["conv_id"]: tuple(row)[1:] for row in conversations.repaired(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        # In order: null role, blank, cut short, sound, repeated. The first one goes, as a new role and an insert cost more.
        2: (3, 1, 1, 1, 2, 15, "DDKKD", sha("user:What is \nassistant:A word.\n")),
        None: (0, 0, 0, 1, 0, 4, "D", sha("")),
        4: (0, 1, 0, 0, 0, 4, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert conversations.repaired(turns.limit(0), ids.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 1000 = 999, 'user', if(id % 2 = 0, 'user', 'assistant')) as role", "concat('Turn ', id, '.') as text"
    )
    edits = conversations.repair(turns)
    assert {r["edit"]: r["count"] for r in edits.groupBy("edit").count().collect()} == {"K": 59_940, "R": 60}
    assert conversations.reports(edits).first()["cost"] == 180


@pytest.mark.parametrize("length", [0, 1, 2, 5])
def test_target_strings_are_sound(length):
    ends = {roles: end for roles, end in conversations.targets(conversations.NOTHING, length)}
    assert all((end in conversations.COMPLETE) == bool(SOUND.fullmatch(roles)) for roles, end in ends.items())
