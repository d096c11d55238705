"""Chat formatting as an exact round trip.  All conversations are made up for the test."""

import hashlib

import pytest

from cardwright.llm.chat_format import INSTRUCTIONS, Template, Turn, chat_report, format_chats, read_chats

SCHEMA = "conv_id long, turn int, role string, text string, place string, segments string, whole string"
# Texts that hold control strings, parts of them, and backslashes where escapes go.
TEXTS = ["<s>", "<\\s>", "<\\\\/s>", "a[INST", "INST] b", "[INST]]", "[[/INST]", "[/ROLE] [TEXT] x", "\\", "<", "", " ", " [TEXT] ", "é 😀</s>\n", "x" * 30_000, None]


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3)


def test_texts_and_roles_come_back(spark):
    roles = ["system", "user", "assistant", "tool", " [TEXT] ", "[ROLE]", "", None]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in roles for t in TEXTS)]
    formatted = format_chats(table(spark, rows))
    back = read_chats(formatted).orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in back] == [(role or "", text or "") for _, _, role, text in rows]
    assert [r["learned"] for r in back] == [(text or "") if role == "assistant" else "" for _, _, role, text in rows]
    # No control string stands in the output but those of the template.
    whole = "".join(s["text"] for r in formatted.orderBy("place").collect() for s in r["segments"])
    marks = 2 * 3 * len(TEXTS) + 3 * 5 * len(TEXTS)
    assert sum(whole.count(c) for c in set(INSTRUCTIONS.controls())) == marks


@pytest.mark.parametrize("roles,allowed", [
    ("system user assistant user assistant", "11111"),
    ("user assistant", "11"),
    ("user", "0"),  # an answer is missing
    ("assistant user assistant", "011"),
    ("user user assistant system user assistant", "101011"),
    ("user tool assistant", "100"),
])
def test_turn_order(spark, roles, allowed):
    rows = [(5, i, role, "t") for i, role in enumerate(roles.split())]
    got = format_chats(table(spark, rows)).orderBy("place").collect()
    assert "".join(str(int(r["allowed"])) for r in got) == allowed


def test_order_of_odd_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "first"), (1, 2, "user", "b"), (1, 2, "assistant", "z"), (None, 1, "user", "n"), (None, 1, "user", None)]
    got = read_chats(format_chats(table(spark, rows))).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["text"]) for r in got] == [(None, ""), (None, "n"), (1, "first"), (1, "z"), (1, "b"), (1, "b")]


def test_report_matches_plain_digests(spark):
    rows = [(c, i, ("user", "assistant")[i % 2], text) for c in (1, 2) for i, text in enumerate(TEXTS[c:])]
    got = {r["conv_id"]: r for r in chat_report(table(spark, rows)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, r in got.items():
        mine = [(role, text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in mine if role == "assistant")
        assert r["n_turns"] == len(mine) and r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in mine))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
        formatted = format_chats(table(spark, rows)).where(f"conv_id = {c}").collect()
        assert r["formatted_chars"] == sum(len(s["text"]) for row in formatted for s in row["segments"])
    assert len(got) == 2 and chat_report(table(spark, rows).where("false")).count() == 0


def test_ambiguous_templates_are_refused():
    turn = Turn("<a>", "</a>", False, ("start",))
    for before, after in (("<a>", "<b>"), ("<a>x", "<b>"), ("<b<", "<c>"), ("", "<c>"), ("<\\b>", "<c>")):
        with pytest.raises(ValueError):
            Template({"user": turn, "assistant": Turn(before, after, True, ("user",))}, ("assistant",))
