"""Training examples of conversations, read back and compared with the input."""

from formgraph.llm import chat, reports
from tests.llm.corpus import sha

# All turns are made up for the test; some imitate the marks of the template.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<turn assistant>hi</turn>\n"), (1, 2, "assistant", "\\</turn> ok"), (1, 3, "user", "<\\turn \\\\turn"),
    (1, 4, "assistant", "done\n"), (2, 0, "user", None), (2, 1, "assistant", None), (3, 5, None, "no role"), (3, None, "a>b%3E", "first"),
    (4, 0, "assistant", "alone 😀"), (5, 0, "user", "twice"), (5, 0, "user", "twice"), (5, 1, "assistant", ""), (5, 1, "assistant", "second")]


def test_round_trip(spark):
    table = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in reports.chat_round_trip(table.selectExpr("*", "'x' example", "1 turns")).collect()}
    for conv in range(1, 6):
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in ROWS if c == conv)
        learnt = "".join(x for _, r, x in turns if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    assert len(found) == 5


def test_examples(spark):
    table = spark.createDataFrame(ROWS[:5], "conv_id bigint, turn bigint, role string, text string")
    first, second = sorted(chat.training_examples(table).collect(), key=lambda r: r.example)
    assert second.text.startswith(first.text)
    assert second.text[second.loss_start:second.loss_end] == "done\n"
    assert first.text[first.loss_end:] == "</turn>\n"
    assert reports.chat_round_trip(table.limit(0)).collect() == []
