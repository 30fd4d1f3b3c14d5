import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from submetrics.llm import chat

PARTS = st.sampled_from([*chat.CONTROLS, "~", "<", "<~", "<|", "|>", "[", "/INST]", "im_end|>", "a", "é", "\n", " "])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(PARTS, max_size=4), st.lists(PARTS, max_size=8)), max_size=4))
def test_any_text_survives_formatting(pieces):
    turns = [chat.Turn("".join(role), "".join(text)) for role, text in pieces]
    assert chat.parse("".join(map(chat.format_turn, turns))) == turns


def test_plain_text_is_left_alone_and_broken_grammar_is_refused():
    assert chat.format_turn(chat.Turn("user", "a < b")) == f"{chat.START}user{chat.SEPARATOR}a < b{chat.END}"
    assert "</s>" not in chat.format_turn(chat.Turn("user", chat.PROBE))
    for broken in ("text", chat.START, chat.START + "user" + chat.END, chat.END):
        with pytest.raises(ValueError):
            chat.parse(broken)


def test_conversations_read_back(spark):
    # Made-up turns; conversation 3 is long and 4 has missing values.
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", chat.PROBE), (2, 0, "system", "")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(3000)]
    rows += [(4, 0, None, None), (4, None, "assistant", "first")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(frame)).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        text = "".join(f"{role or ''}\n{said or ''}\n" for _, _, role, said in turns)
        learned = "".join(said or "" for _, _, role, said in turns if role == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.read_back(chat.format_turns(frame.limit(0))).collect() == []
