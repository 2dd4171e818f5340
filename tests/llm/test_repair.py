import itertools
import random
import re
import time

from pluvia.llm import repair

# Roles and texts in this file are made up for the tests.

EDITS = "DIKR"


def brute(marks, most=3):
    """The cheapest, then least, of all strings of edits with up to ``most`` insertions in a row."""
    turns = [marks[i:i + 2] for i in range(0, len(marks), 2)]
    best = None

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if inserted < most:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if fault in "wt":
                more = 3 * (fault == "t")
                go(i + 1, roles + role, cost + more, audit + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + 3 + more, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_cheapest_edits_match_a_full_search():
    kinds = [a + b for a in "sua?" for b in "wtb"]
    cases = ["".join(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    rng = random.Random(3)
    cases += ["".join(rng.choice(kinds) for _ in range(rng.randint(3, 6))) for _ in range(250)]
    for marks in cases:
        assert repair.cheapest_edits(marks) == brute(marks), marks


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(4)
    seconds = []
    for n in (5_000, 40_000):
        marks = "".join(rng.choice(["uw", "aw", "aw", "ut", "sb"]) for _ in range(n))
        start = time.perf_counter()
        _, audit = repair.cheapest_edits(marks)
        seconds.append(time.perf_counter() - start)
        assert len(audit) - audit.count("I") == n
    assert seconds[1] < 8 * 3 * seconds[0]


SCHEMA = "conv_id long, turn int, role string, text string, turns string, cost string"


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", " \n"), (1, 5, "user", "Go on!"),
        (2, 3, "assistant", "Alone."), (3, None, None, None), (4, 0, "system", "Be kind."), (4, 1, "tool", "What. "), (4, 2, "assistant", "So"),
        (None, 0, "user", "A."), (None, 1, "assistant", "B."),
    ]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"],
                          [tuple(t) for t in r["turns"]]) for r in repair.repair_conversations(df).collect()}
    assert got == {
        1: (2, 1, 1, 0, 2, 11, "KKDDKI", [("user", "Hi."), ("assistant", "Yes?"), ("user", "Go on!"), ("assistant", "")]),
        2: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Alone.")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        4: (0, 0, 0, 1, 2, 6, "KRK", [("system", "Be kind."), ("user", "What. "), ("assistant", "So")]),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "A."), ("assistant", "B.")]),
    }


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
