"""Conversation repair against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from loomstat.llm import conversations

WHITE = "\x20\t\n\x0b\f\r"


def made_up_turns(n: int = 250, long: int = 60) -> list[tuple]:
    """Invented chat turns with wrong roles, repeats, gaps, blanks and cut-off texts."""
    rng = random.Random(4)
    rows = []
    for conv in range(n):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 8, long if conv % 50 == 0 else 4])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Hi.", "Hi!", "Why? ", "so", " \t\n", "", None, "Éa.\n", f"No {turn}."])
            rows += [(conv or None, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def least_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits by plain search; of equal cost the least audit."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, list(out)
        # what may follow depends on the last role alone
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(3, "I", at, role, role + ":") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((4, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps.append((more, "K", at + 1, role or " ", f"{role}:{text}"))
                steps += [(3 + more, "R", at + 1, new, f"{new}:{text}") for new in ("user", "assistant")]
        for price, edit, to, role, line in steps:
            now = roles + role[:1] if role else roles
            if re.fullmatch(r"s?(ua)*u?", now):
                heapq.heappush(heap, (cost + price, audit + edit, to, now[-1:] if now in ("", "s") else "ua"[:2 - (now[-1] == "u")],
                                      (*out, line) if line is not None else out))
    raise AssertionError


def plain_report(rows) -> dict:
    talks: dict = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn, role, text or ""))
    out = {}
    for conv, own in talks.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", hashlib.md5(r[2].encode()).hexdigest()))
        turns, said = [], set()
        for _, role, text in own:
            end = text.rstrip(WHITE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in said else "truncated" if end not in ".!?" else ""
            said.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for t, *_ in own if t is not None]
        initials = [(role or " ")[:1] for role, *_ in turns]
        cost, audit, lines = least_repair(turns)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                     *(sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                     cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("block", [3, 17, 4096])
def test_repairs_equal_plain_search_however_blocks_fall(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, talk string, rank int")
    got = {row["conv_id"]: tuple(row)[1:] for row in conversations.repair_report(turns.repartition(6)).collect()}
    assert got == plain_report(rows) and len(got) > 200


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(turns).collect() == []
