"""Chat formatting: spans, masks and reading back. All turns are made up here."""

import hashlib
import random

import pytest

from cityscope.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, place int, start string"
PIECES = ["\\", "<", "</turn>", "<turn user>\n", "turn", ">", "\n", "hello ", "ü", "### Assistant: ", "𝔘"]


def conversations():
    draw = random.Random(2)
    for conv_id in range(30):
        for turn in range(draw.choice([1, 2, 5, 60])):
            role = "assistant" if turn % 2 else draw.choice(["user", "system", "a>\\b"])
            yield conv_id, turn, role, "".join(draw.choices(PIECES, k=draw.randint(0, 9)))
    yield from [(77, None, None, None), (77, 1, "assistant", None), (78, 1, "user", "same"), (78, 1, "user", "same")]


def test_conversations_read_back_as_they_were(spark):
    rows = list(conversations())
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    texts = {}
    for r in sorted(formatted.collect(), key=lambda r: (r.conv_id, r.place)):
        assert r.start == len(texts.get(r.conv_id, ""))
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.formatted
    assert len(got) == len(texts) == 32
    for conv_id, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert chat.read_tagged(texts[conv_id]) == own and texts[conv_id] == chat.tagged(own)
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(own), len(learned), len(texts[conv_id]))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_any_template_that_only_adds():
    def bracketed(turns):
        return "<s>" + "".join(f"[{role}] {text} [/{i % 2}]" for i, (role, text) in enumerate(turns))

    formatter, whole = chat.Formatter(bracketed), ""
    turns = [("user", "a"), ("assistant", "b [/1]"), ("user", ""), ("assistant", "b")] * 9
    for role, text in turns:
        span, start, end = formatter.add(role, text)
        whole += span
        assert span[start:end] == text
    assert whole == bracketed(turns)


@pytest.mark.parametrize("template", [
    lambda turns: "".join(f"{role}: {text}\n" for role, text in turns[-2:]),  # drops old turns
    lambda turns: "".join(f"{role}: {text}\n" for role, text in turns) + "<end>",
    lambda turns: "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns)),  # numbers all turns
])
def test_templates_that_rewrite_history_are_refused(template):
    formatter = chat.Formatter(template)
    with pytest.raises(chat.RewrittenHistory):
        for i in range(40):
            formatter.add("user", f"text {i}")


def test_empty_table(spark):
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
