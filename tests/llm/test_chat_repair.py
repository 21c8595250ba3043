"""Conversation repair against trying every edit.  All turns are made up for the tests."""

import hashlib
import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from depotflow.llm import chat_repair

BLANK = " \t\n\x0b\x0c\r"


def conversations_of(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")


def faults_of(turns):
    out = []
    for i, (_, role, text) in enumerate(turns):
        written = text.strip(BLANK)
        copy = any((role, text) == t[1:] for t in turns[:i])
        out.append("blank" if not written else "duplicate" if copy else None if written[-1] in ".!?" else "truncated")
    return out


def cheapest(turns, most_inserts=2):
    """Smallest (cost, edits) and the repaired turns, from trying all edits of the turns and all places of a few inserts."""
    choices = []
    for (_, role, text), fault in zip(turns, faults_of(turns)):
        options = [(2, "D", None)]
        if fault in (None, "truncated"):
            extra = 5 if fault else 0
            options += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        choices.append(options)
    gaps = [g for g in product(range(most_inserts + 1), repeat=len(turns) + 1) if sum(g) <= most_inserts]
    best = None
    for gap in gaps:
        for roles in product(("user", "assistant"), repeat=sum(gap)):
            inserted = [(5, "I", (r, "")) for r in roles]
            for edits in product(*choices):
                steps, rest = [], list(inserted)
                for n, edit in zip(gap, [*edits, None]):
                    steps += rest[:n] + ([edit] if edit else [])
                    rest = rest[n:]
                kept = [t for _, _, t in steps if t]
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in kept)):
                    found = (sum(c for c, _, _ in steps), "".join(e for _, e, _ in steps), kept)
                    best = min(best or found, found, key=lambda f: f[:2])
    return best


def test_small_conversations_against_all_edits(spark):
    random = Random(4)
    rows, expected = [], {}
    for conv_id in range(150):
        turns = [(i, random.choice(["user", "user", "assistant", "assistant", "system", "tool"]),
                  random.choice(["One.", "Two!", "cut", " ", "Three? \n", "Four."])) for i in range(random.randint(1, 4))]
        rows += [(conv_id, *t) for t in turns]
        expected[conv_id] = cheapest(turns)
    got = {r.conv_id: r for r in chat_repair.repair_report(conversations_of(spark, rows)).collect()}
    for conv_id, (cost, audit, kept) in expected.items():
        text = "\n".join(f"{r}:{t}" for r, t in kept)
        assert (got[conv_id].cost, got[conv_id].audit) == (cost, audit), rows
        assert got[conv_id].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_counts_and_turns(spark):
    rows = [(1, 2, "system", "Be kind."), (1, 3, "user", "Hi?"), (1, 3, "user", "Hi?"), (1, 6, "user", "Well?"), (1, 7, "assistant", "Yes."),
            (1, None, "assistant", ""), (2, None, "user", None), (2, None, None, "Who?"), (3, 5, "user", "A."), (3, 4, "assistant", "B.")]
    table = conversations_of(spark, rows)
    report = {r.conv_id: tuple(r)[1:8] for r in chat_repair.repair_report(table).collect()}
    assert report[1] == (2, 1, 1, 0, 3, 6, "DKDDKK")
    assert report[2] == (0, 1, 0, 0, 1, 4, "DD")
    assert report[3] == (0, 0, 0, 0, 0, 2, "RR")
    turns = chat_repair.repair_conversations(table).where("conv_id = 1 and edit <> 'D'").orderBy("place")
    assert [(r.role, r.text) for r in turns.collect()] == [("system", "Be kind."), ("user", "Well?"), ("assistant", "Yes.")]
    assert chat_repair.repair_report(conversations_of(spark, [])).count() == 0


def test_long_conversation_is_decided_on_the_way():
    """However long a conversation is, only a few turns wait for their edits."""
    random, repair, read, most = Random(2), chat_repair.Repair(1), 0, 0
    for i in range(20000):
        role = ("user", "assistant")[i % 2] if random.random() < 0.9 else random.choice(["user", "system", "tool"])
        read += len(list(repair.read(i, role, f"{i}.", random.choice([None] * 8 + ["truncated", "blank"]))))
        most = max(most, len(repair.waiting))
    assert most < 100
    assert read + len(list(repair.end())) >= 20000


@pytest.mark.parametrize("text", ["word " * 300000 + "end.", "é" * 100000 + "."])
def test_very_long_texts(spark, text):
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, "user", text)]
    assert chat_repair.repair_report(conversations_of(spark, rows)).select("audit", F.col("cost")).first() == ("KKD", 2)
