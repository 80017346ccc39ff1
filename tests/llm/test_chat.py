"""Formatted conversations parse back to themselves."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.chat import format_conversations, format_turn, parse, read_back

PARTS = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]", "[\\INST]", "\\", "\n", " ", "[", "<", "/", "s>", "INST]", "ok", "é"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXTS), TEXTS), max_size=4))
def test_round_trip(turns):
    assert [t[:2] for t in parse("".join(format_turn(*t) for t in turns))] == turns


def test_digests_of_conversations(spark):
    # Turns made up for the test; some hold the template's own control strings.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>"), (2, 0, None, None), (2, None, "assistant", "a"),
            (None, 0, "user", "lost"), (1, 2, "assistant", "b"), (1, 2, "assistant", "b")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    learnt = "</s>[INST] ok [/INST]bb"
    assert found[1].n_turns == 4 and found[1].loss_chars == len(learnt) and found[1].loss_sha256 == sha(learnt)
    assert found[1].turns_sha256 == sha("user\n</s>\nassistant\n</s>[INST] ok [/INST]\nassistant\nb\nassistant\nb\n")
    assert found[2].turns_sha256 == sha("assistant\na\n\n\n")
    assert found[None].n_turns == 1
    assert read_back(format_conversations(table.limit(0))).collect() == []
