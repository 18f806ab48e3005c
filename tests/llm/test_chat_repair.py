"""Repairs against a search through all edits, and comparisons of audits against strings."""

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from payrail.llm import chat_repair

# Made-up turns: sound, truncated, blank, and with roles that fit no pattern.
TURN = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", None]),
                 st.sampled_from(["One.", "Two?", "cut off", " ", "", None, "Three! \n"]))


def cheapest(turns):
    """(cost, audit, roles) from all edits of a short conversation."""
    seen, found = set(), []
    options = []
    for role, text in turns:
        text, role = text if text is not None else " ", role if role is not None else " "
        said = text.strip()
        removed = not said or (role, text) in seen
        seen.add((role, text))
        extra = int(said[-1:] not in (".", "!", "?"))
        options.append([(3, "D", "")] + ([] if removed else [
            (extra, "K", role[:1] or "-"), (2 + extra, "R", "u"), (2 + extra, "R", "a")]))
    inserted = [[(0, "", "")], [(2, "I", "u")], [(2, "I", "a")],
                [(4, "II", "ua")], [(4, "II", "au")]]
    between = [x[0] for x in inserted]
    for edits in product(between, *[x for option in options for x in (option, between)]):
        roles = "".join(x[2] for x in edits)
        if re.fullmatch("(s?(ua)+)?", roles):
            found.append((sum(x[0] for x in edits), "".join(x[1] for x in edits), roles))
    return min(found)


@settings(deadline=None, max_examples=150)
@given(st.lists(TURN, max_size=3))
def test_cheapest_edits(turns):
    rows = [{"turn": n, "role": role, "text": text} for n, (role, text) in enumerate(turns)]
    result = chat_repair.repair(rows)
    cost, audit, roles = cheapest(turns)
    assert (result["cost"], result["audit"]) == (cost, audit)
    assert "".join(x["role"][0] for x in result["turns"]) == roles
    assert "".join(x["text"] for x in result["turns"]) == "".join(
        text or "" for (_, text), edit in zip(turns, audit.replace("I", "")) if edit != "D")


@given(st.lists(st.text("DIKR", max_size=12), min_size=2, max_size=8), st.sampled_from([257, 0]))
def test_audits_compare_as_strings(audits, base):
    # A base of 0 makes all hashes of equal last letters collide.
    kept, chat_repair.HASH_BASE = chat_repair.HASH_BASE, base
    try:
        nodes = {"": chat_repair.Edits(None, "")}
        for audit in audits:
            for n in range(len(audit)):
                if audit[:n + 1] not in nodes:
                    nodes[audit[:n + 1]] = chat_repair.Edits(nodes[audit[:n]], audit[n])
        for a, b in product(audits, audits):
            assert nodes[a].audit() == a
            assert chat_repair.precedes(nodes[a], nodes[b]) == (a < b)
    finally:
        chat_repair.HASH_BASE = kept


def test_long_conversation():
    rows = [{"turn": n, "role": "user", "text": f"{n}."} for n in range(20_000)]
    result = chat_repair.repair(rows)
    assert result["cost"] == 20_000 and len(result["turns"]) >= 20_000
    assert result["illegal"] == 19_999 and result["gaps"] == 0


def test_conversations(spark):
    # Made-up turns.
    turns = [(1, 4, "assistant", "Fine."), (1, 1, "user", "Well?"), (2, None, None, None),
             (None, 1, "user", "Alone."), (3, 1, "user", "Same."), (3, 1, "user", "Same."),
             (3, 9, "assistant", "no end")]
    table = spark.createDataFrame([(*x, "own") for x in turns],
                                  "conv_id int, turn int, role string, text string, rows string")
    known = spark.createDataFrame([(1,), (8,), (8,)], "conv_id int")
    rows = {r.conv_id: r for r in chat_repair.repair_conversations(table, known).collect()}
    assert set(rows) == {1, 2, 3, 8, None}
    assert tuple(rows[1])[1:8] == (2, 0, 0, 0, 0, 0, "KK")
    assert tuple(rows[2])[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert tuple(rows[3])[1:8] == (7, 0, 1, 1, 1, 4, "KDK")
    assert tuple(rows[8])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert rows[None].audit == "KI"
    assert chat_repair.repair_conversations(table.limit(0)).count() == 0
