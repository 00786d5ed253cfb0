"""Repairs against an exhaustive search, in one block and in many."""

import hashlib
import re
from functools import lru_cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orgyard.llm import conversation_repair
from orgyard.llm.conversation_repair import FINISHED, costs_before, repair_report, walks

SPACE = " \t\n\r\f\v"


def plain_repair(turns):
    """Faults, cheapest letters and result for the ordered (role, text) of one conversation."""
    seen, faults = set(), []
    for role, text in turns:
        fault = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else \
            None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)

    @lru_cache(None)
    def best(i, done, added=0):
        """Least (cost, letters, result) for the turns from ``i``; ``done`` are the roles so far."""
        ways = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", done):
                ways.append((0, "", ()))
        else:
            (role, text), late = turns[i], faults[i] == "truncated"
            ways.append(add(3, "D", None, best(i + 1, done)))
            if faults[i] in (None, "truncated"):
                for letter, new in [("K", role), ("R", "user"), ("R", "assistant")]:
                    if new and re.fullmatch("(s?(ua)*u?)?", done + new[:1]):
                        ways.append(add(late + 2 * (letter == "R"), letter, f"{new}:{text}", best(i + 1, shorter(done + new[:1]))))
        if added < 2:
            for new in ("user", "assistant"):
                if re.fullmatch("(s?(ua)*u?)?", done + new[:1]):
                    ways.append(add(2, "I", f"{new}:", best(i, shorter(done + new[:1]), added + 1)))
        return min(w for w in ways if w) if any(ways) else None

    def shorter(done):
        return done.replace("uaua", "ua")

    def add(cost, letter, line, rest):
        return rest and (rest[0] + cost, letter + rest[1], ((line,) if line is not None else ()) + rest[2])
    cost, audit, lines = best(0, "")
    roles = [r[:1] for r, _ in turns]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@settings(max_examples=300, deadline=None)
@given(st.text("sua-SUA_x", max_size=12), st.integers(0, 12))
def test_blocks_join_on_to_each_other(turns, at):
    whole = walks(turns + ".", FINISHED)[0][1]
    end = turns[at:] + "."
    behind = tuple(costs_before(end, FINISHED))
    state, first = walks(turns[:at], behind)[0]
    assert whole.split(" ") == [*first.split(" ")[:len(turns[:at])], *walks(end, FINISHED)[state][1].split(" ")]


# Made-up turns with faults of every kind.
TURNS = [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello!"), ("assistant", "So"), ("user", " \t"), ("user", "Hi?"),
         ("tool", "42."), ("", "?"), ("assistant", "Fine. \n"), ("user", "ok"), (None, "x."), ("user", None), ("sam", "Yes!")]


def conversations():
    import random
    rng = random.Random(5)
    made = {i: [rng.choice(TURNS) for _ in range(rng.randint(1, 9))] for i in range(150)}
    made[900] = [rng.choice(TURNS[:4]) if rng.random() < 0.2 else ("ua"[j % 2] == "u" and "user" or "assistant", f"{j}.") for j in range(700)]
    return made


@pytest.mark.parametrize("block", [512, 3])
def test_equals_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair.in_blocks, "__defaults__", (block,))
    made = conversations()
    rows = [(c, 10 + 2 * n, r, t, 1, "a") for c, turns in made.items() for n, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, pos int, fault string")
    ids = spark.createDataFrame([(c,) for c in [*made, 5000, None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, ids).collect()}
    assert len(got) == len(made) + 2
    for conv, turns in made.items():
        clean = [(r or "", t or "") for r, t in turns]
        assert got[conv] == (len(turns) - 1, *plain_repair(clean)), (conv, clean)
    assert got[5000] == got[None] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_shared_and_missing_numbers(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "a."), (1, 5, "assistant", "a."), (1, 8, "user", "long " * 200_000 + "."),
            (None, None, "user", "b."), (None, None, "assistant", "c.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair_report(frame, frame).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (2, 1, "KKDKI", 5)
    assert (got[None].gaps, got[None].audit, got[None].cost) == (0, "IKKI", 4)


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(frame, frame).count() == 0
