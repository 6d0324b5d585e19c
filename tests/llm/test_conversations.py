"""Transcript repair against trying every edit.  All transcripts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from lendspark.llm.conversations import Repair, repair_summaries, repaired_turns

TEXTS = ["Yes.", "No!", "Well", "", " \n", "Is it?", "Well "]
ROLES = ["user", "assistant", "system", "tool", None]
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def cheapest(turns):
    """Cost, audit and repaired turns by trying all edits of at most two added turns in each gap."""
    faults, seen = [], set()
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated")
        seen.add((role, text))
    best = None
    added = [[(name,) for name in ("user", "assistant")] + [()] + [("user", "assistant"), ("assistant", "user")]] * (len(turns) + 1)
    for gaps in product(*added):
        if sum(map(len, gaps)) > 2:
            continue
        for edits in product(["K", "D", "user", "assistant"], repeat=len(turns)):
            cost, audit, out = 0, "", []
            for i, inserted in enumerate(gaps):
                audit += "I" * len(inserted)
                out += [(role, "") for role in inserted]
                cost += 5 * len(inserted)
                if i == len(turns):
                    break
                edit = edits[i] if edits[i] in "KD" else "R"
                if edit != "D" and faults[i] in ("blank", "duplicate"):
                    break
                audit += edit
                cost += COST[edit] + (5 if faults[i] == "truncated" and edit != "D" else 0)
                if edit != "D":
                    out.append((turns[i][0] if edit == "K" else edits[i], turns[i][1]))
            else:
                raise AssertionError
            if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out)):
                if best is None or (cost, audit) < best[:2]:
                    best = cost, audit, out
    return (*best, faults)


def test_repairs_equal_trying_every_edit(spark):
    rng = random.Random(5)
    talks = [[(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 5))] for _ in range(60)]
    rows = [(i, turn, role, text, "x") for i, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {row.conv_id: row for row in repair_summaries(repaired_turns(table)).collect()}
    assert len(found) == len(talks)
    for i, talk in enumerate(talks):
        talk = [(role or " ", text) for role, text in talk]
        cost, audit, out, faults = cheapest(talk)
        initials = [role[0] for role, _ in talk]
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert (found[i].blank, found[i].duplicate, found[i].truncated) == tuple(faults.count(name) for name in ("blank", "duplicate", "truncated"))
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[i].gaps == 0


def test_nulls_ties_gaps_and_text_ids(spark):
    rows = [
        ("a", None, "user", "Hi."), ("a", 5, "assistant", "Yes."), ("a", 9, "assistant", "Yes."), ("a", 9, "assistant", "Yes."),
        (None, 1, None, None), (None, 1, "user", "Who?"), ("é", None, "user", None),
    ]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {row.conv_id: row for row in repair_summaries(repaired_turns(table)).collect()}
    assert (found["a"].gaps, found["a"].duplicate, found["a"].audit, found["a"].cost) == (3, 2, "KKDD", 4)
    assert (found[None].blank, found[None].audit, found[None].cost) == (1, "DD", 4)
    assert (found["é"].gaps, found["é"].audit, found["é"].repaired_sha256) == (0, "D", hashlib.sha256().hexdigest())
    assert repair_summaries(repaired_turns(table.where("false"))).collect() == []


def test_repaired_turns_hold_roles_and_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "One."), (1, 2, "user", "Two."), (1, 3, "assistant", "Three.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [tuple(row) for row in repaired_turns(table).orderBy("place").select("edit", "old_role", "role", "text").collect()]
    assert found == [
        ("Rerole", "system", "user", "Be kind."),
        ("Keep", "assistant", "assistant", "One."),
        ("Keep", "user", "user", "Two."),
        ("Keep", "assistant", "assistant", "Three."),
    ]


def test_memory_holds_only_undecided_edits():
    repair, longest, done = Repair(), 0, 0
    rng = random.Random(1)
    for i in range(20_000):
        repair.add((i,), rng.choice(["user", "assistant", "assistant", "system"]), rng.choice([None, None, "truncated", "duplicate"]))
        done += len([edit for edit in repair.settled() if edit.row])
        longest = max(longest, i + 1 - done)
    done += len([edit for edit in repair.finish() if edit.row])
    assert done == 20_000 and longest < 200
