"""Conversation repair against every possible audit of small conversations.  All messages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from shopflow.llm import conversation_repair as repair


def all_audits(messages):
    """(cost, audit) of every repair with at most two insertions in a place."""
    for inserted in itertools.product(range(3), repeat=len(messages) + 1):
        for letters in itertools.product("DKR", repeat=len(messages)):
            cost, audit, roles = 5 * sum(inserted), "I" * inserted[0], ["ua"] * inserted[0]
            for letter, (initial, fault), more in zip(letters, messages, inserted[1:]):
                cost += {"D": 2, "K": 0, "R": 1}[letter] + 5 * (letter != "D" and fault == "truncated")
                cost += 1000 * (letter != "D" and fault in ("blank", "duplicate"))
                audit += letter + "I" * more
                roles += [] if letter == "D" else [initial or "-"] if letter == "K" else ["ua"]
                roles += ["ua"] * more
            if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in itertools.product(*roles)):
                yield cost, audit


def test_audits_are_the_cheapest_and_first_of_all():
    rng = random.Random(1)
    for _ in range(80):
        messages = [repair.Message(rng.choice("ssuuaat") if rng.random() < 0.95 else "",
                                   rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(4))]
        cost, edits = repair.cheapest_audit(messages)
        assert (cost, "".join(e.letter for e in edits)) == min(all_audits(messages)), messages


def test_audits_compare_like_their_texts_even_when_hashes_collide(monkeypatch):
    def chain(text):
        edit = None
        for letter in text:
            edit = repair.Edit(edit, letter, "")
        return edit

    rng = random.Random(2)
    texts = ["".join(rng.choice("DK") for _ in range(rng.randrange(12))) for _ in range(60)]
    for prime in (repair.HASH_PRIME, 3):
        monkeypatch.setattr(repair, "HASH_PRIME", prime)
        chains = [(text, chain(text)) for text in texts]
        for (a, x), (b, y) in itertools.product(chains, chains):
            assert repair.precedes(x, y) == (a < b)


def test_repaired_messages_faults_and_odd_rows(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hello. \n"), (1, 5, "user", "Bye."),
            (1, 5, "user", "Bye."), (1, None, None, None), (2, None, "tool", "x"), (None, 1, "assistant", "Yes."),
            (3, 1, "user", "A" * 100_000 + "."), (3, 2, "assistant", "B?")]
    turns = spark.createDataFrame([(*row, "old") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 0, 4)
    assert (first.cost, first.audit) == (7, "DKDKRD")
    assert [tuple(m) for m in first.messages] == [("system", "Be brief."), ("user", "Hello. \n"), ("assistant", "Bye.")]
    assert (got[2].cost, got[2].audit, got[2].messages, got[2].gaps) == (2, "D", [], 0)
    assert got[None].audit == "D"
    assert (got[3].audit, [m.text[:1] for m in got[3].messages]) == ("KK", ["A", "B"])
    assert repair.repair_conversations(turns.limit(0)).count() == 0
