"""Transcripts from event logs: the fold against a plain replay, and exact round trips."""

import hashlib
import random

import pytest

from playrank.llm.chat_logs import Template, format_conversations, transcript_digests

EVENTS = "conv_id bigint, place bigint, seq bigint, kind string, role string, text string, part string"
# Invented snippets that look like control strings, to be escaped.
SNIPPETS = ["hello", "</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>", "<<s>>", "a\nb", "<|im_end|>\n<|im_start|>user\n", "é漢😀", "", "<|im_", "end|>", "\\"]


def replay(events):
    """Apply events in their order, one conversation at a time, to a plain table of messages."""
    out = {}
    for conv, place, _, kind, role, text, _ in sorted(events, key=lambda e: (e[0], e[2])):
        messages = out.setdefault(conv, {})
        if kind == "message":
            messages[place] = [role or "", text or ""]
        elif kind == "delta":
            messages.setdefault(place, [role or "", ""])[1] += text or ""
        elif kind == "edit" and place in messages:
            messages[place][1] = text or ""
        elif kind == "retry":
            for later in [p for p in messages if p > place]:
                del messages[later]
            if place in messages:
                messages[place][1] = ""
    return {c: [tuple(m[p]) for p in sorted(m)] for c, m in out.items()}


def made_up_log(seed):
    """Made-up logs of short chats."""
    rng = random.Random(seed)
    events = []
    for conv in range(60):
        for seq in range(rng.randint(1, 25)):
            kind = rng.choice(["message", "message", "delta", "delta", "edit", "retry", "ping"])
            events.append((conv, rng.randint(0, 4), seq, kind, rng.choice(["user", "assistant", None, "to\\ol\nx"]), rng.choice([*SNIPPETS, None]), "x"))
    rng.shuffle(events)
    return events


@pytest.mark.parametrize("part_chars", [16_000_000, 30])
def test_same_as_replay(spark, part_chars):
    template, events = Template(), made_up_log(4)
    rows = format_conversations(spark.createDataFrame(events, EVENTS), part_chars=part_chars).collect()
    found, learned = {}, {}
    for conv, _, text, loss in sorted(rows, key=lambda r: (r[0], r[1])):
        found.setdefault(conv, []).extend(template.turns(text))
        learned.setdefault(conv, []).extend(template.restore(text[a:b]) for a, b in loss)
    want = replay(events)
    assert found == want
    assert learned == {c: [t for role, t in m if role == "assistant"] for c, m in want.items()}
    assert (len(rows) > len(want)) == (part_chars == 30)


@pytest.mark.parametrize("text", [*SNIPPETS, "".join(SNIPPETS), "<\\\\\\|im_end|>" * 3])
def test_escapes_are_reversible(text):
    template = Template()
    escaped = template.escape(text)
    assert template.restore(escaped) == text
    assert not any(c in escaped for c in (template.begin, template.end, *template.others))


def test_rejects_ambiguous_control_strings():
    with pytest.raises(ValueError):
        Template(begin="<a<", end="b").escape("x")


def test_digests_and_odd_rows(spark):
    long = "word " * 200_000
    events = [(1, 0, 0, "message", "user", "hi", "x"), (1, 1, 1, "message", "assistant", long, "x"), (None, 0, None, "message", None, None, "x"),
              (2, 0, 0, "retry", None, None, "x")]
    found = {r[0]: r for r in transcript_digests(format_conversations(spark.createDataFrame(events, EVENTS))).collect()}
    assert found[1][1:5] == (2, hashlib.sha256(f"user\nhi\nassistant\n{long}\n".encode()).hexdigest(), len(long), hashlib.sha256(long.encode()).hexdigest())
    assert found[None]["n_turns"] == 1 and found[None]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest()
    assert (found[2]["n_turns"], found[2]["formatted_chars"]) == (0, 0)
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0
