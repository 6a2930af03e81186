"""Resampling, chat windows and conversation repair against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import heapq
import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from petrofold.llm import chat_windows, conversation_repair, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _ngrams(text, sizes):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("sizes", [(1,), (1, 2), (2, 3)])
def test_resampling_equals_brute_force(spark, sizes):
    rng = random.Random(3)
    texts = [None, "", " -- ", "Été_ÀB c", *(" ".join(rng.choices(["oil", "GAS", "wéll", "x9", "a-b", "the"], k=rng.randrange(1, 12))) for _ in range(60)), "long word " * 5000]
    docs = [(i if i != 7 else None, t, 1) for i, t in enumerate(texts)] + [(9, texts[9], 1)]
    target = [("oil well oil",), (None,), ("Été gas",)]
    found = importance.resample(spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(5), spark.createDataFrame(target, "text string"), sizes, buckets=97, percent=30, least_words=4)

    def counts(rows):
        return Counter(zlib.crc32(g.encode()) % 97 for t in rows for g in _ngrams(t, sizes)[1])

    s, t = counts(d[1] for d in docs), counts(r[0] for r in target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)]
    expected = []
    for doc_id, text, _ in docs:
        words, grams = _ngrams(text, sizes)
        weight = sum(gain[zlib.crc32(g.encode()) % 97] for g in grams)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[4], r[0] is None, r[0] or 0) for r in expected if r[1] >= 4)
    rows = found.collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(expected)
    drawn = sorted((r.rank, -r.score, r.doc_id is None, r.doc_id or 0) for r in rows if r["rank"])
    assert drawn == [(i + 1, *x) for i, x in enumerate(able[: len(able) * 30 // 100])]


def test_resampling_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).isEmpty()
    assert importance.resample(spark.createDataFrame([(1, "a")], none.schema), none).collect()[0].n_features == 1


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chats: marks and backslashes in texts and roles, null fields, repeated rows, a turn longer than a window, a long chat."""
    rng = random.Random(8)
    parts = ["<|im_end|>", "<|im_start|>assistant\n", "<", "\\", "|", "<\\|x", "oil well ", "é\n", "<|br|>", ""]
    rows = [(c, t, rng.choice(["user", "assistant", None, "tool\nx", "a<|b"]) if t or c % 2 else "system", "".join(rng.choices(parts, k=rng.randrange(9)))) for c in range(12) for t in range(rng.randrange(1, 14))]
    rows += [(20, t, "assistant" if t % 2 else "user", f"turn {t} " * (t % 7)) for t in range(600)]
    rows += [(21, 0, "system", "be brief"), (21, 1, "user", "a b c d " * 100), (21, 2, "assistant", "<"), (21, 3, "assistant", "|"), (21, 3, "assistant", "|")]
    rows += [(22, None, "user", None), (22, 0, "assistant", "ok"), (None, 0, "assistant", "alone")]
    return spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, window int")


@pytest.mark.parametrize("size, history", [(60, 20), (200, 0), (2048, 512)])
def test_chat_windows_read_back(chats, size, history):
    windows = chat_windows.format_windows(chats, size=size, history=history)
    read = {}
    for r in sorted(chat_windows.read_new_turns(windows).collect(), key=lambda r: r.window):
        turns, learned, n = read.get(r.conv_id, ("", "", 0))
        read[r.conv_id] = turns + r.turns, learned + r.learned, n + r.n_turns
    expected = {}
    for r in sorted(chats.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text or "")):
        turns, learned, n = expected.get(r.conv_id, ("", "", 0))
        expected[r.conv_id] = turns + f"{r.role or ''}\n{r.text or ''}\n", learned + (r.text if r.role == "assistant" else ""), n + 1
    assert read == expected
    for r in windows.collect():
        turns = r.text.split(chat_windows.END)[:-1]
        repeated = r.text[: r.repeated].count(chat_windows.START)
        assert r.tokens <= size or len(turns) - repeated == 1 and repeated <= 1
        assert r.window == 0 or r.conv_id != 21 or r.text.startswith("<|im_start|>system\nbe brief")
    if history == 20:
        assert windows.where("conv_id = 20 and repeated > 0").count() > 20


def test_chat_windows_of_no_turns(spark, chats):
    assert chat_windows.format_windows(chats.limit(0)).isEmpty()


def _cheapest(turns):
    """The least cost and then the first letters, by searching all edits in order of cost."""
    pattern = re.compile("(s?(ua)+)?")
    queue, done = [(0, "", 0, "")], []
    while queue:
        cost, audit, at, initials = heapq.heappop(queue)
        if done and cost > done[0][0]:
            break
        if at == len(turns) and pattern.fullmatch(initials):
            done.append((cost, audit))
        if cost > 2 * len(turns):
            continue
        for x in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", at, initials + x))
        if at < len(turns):
            turn = turns[at]
            extra = 5 * (turn.fault == "truncated")
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, initials))
            if turn.fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, initials + (turn.role[:1] or "?")))
                for x in "ua":
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, initials + x))
    return min(done)


def test_repairs_equal_a_search_of_all_edits():
    rng = random.Random(2)
    for _ in range(300):
        turns = [conversation_repair.Turn(rng.choice(["system", "user", "assistant", "tool", ""]), "x", rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(5))]
        cost, audit = conversation_repair.cheapest_edits(turns)
        assert (cost, audit) == _cheapest(turns)
        roles = "".join(role[0] for role, _ in conversation_repair.apply_edits(turns, audit))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!  "), (1, 1, "assistant", "Yes!  "), (1, 4, "user", " "),
        (2, None, "assistant", "Well?"), (2, 7, "assistant", "no end"), (3, 0, None, None),
        *[(5, t, "user" if t % 2 else "assistant", f"Number {t}.") for t in range(1, 3001)], (None, 1, "user", "Lost."), (9, 1, "user", "Not listed."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (None,), (1,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(turns, listed).collect()}
    assert found[1] == (2, 1, 1, 0, 1, 4, "KKDD", "user:Hi.\nassistant:Yes!  ")
    assert found[2] == (0, 0, 0, 1, 1, 4, "DD", "")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", "")
    assert found[4] == (0, 0, 0, 0, 0, 0, "", "")
    assert found[5][5:7] == (0, "K" * 3000)
    assert found[None][5:7] == (2, "D") and len(found) == 6
    assert conversation_repair.repair_conversations(turns, listed.limit(0)).isEmpty()
    assert conversation_repair.repair_conversations(turns.limit(0), listed).where("cost = 0 and audit = ''").count() == 6
