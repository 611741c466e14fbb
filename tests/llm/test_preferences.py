"""Preference pairs of conversations made up for the tests."""

from shelfline.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, prompt string"


def test_shared_turns_become_the_prompt(spark):
    start = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi <|im_end|>", "x")]
    chosen = [*start, (1, 2, "assistant", "Hello!", "x"), (1, 3, "user", None, "x"), (1, 4, "assistant", "Bye 😀", "x"), (2, 0, None, "Only here", "x"), (None, 0, "user", "lost", "x")]
    rejected = [*start[::-1], (1, 2, "assistant", "Go away.", "x"), (3, 0, "user", "Same", "x")]
    rows = {r.conv_id: r for r in format_preferences(spark.createDataFrame(chosen + [(3, 0, "user", "Same", "x")], SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()}
    assert set(rows) == {1, 2, 3}
    first = rows[1]
    assert first.n_shared == 2
    assert first.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert [first.chosen[r.start : r.end] for r in first.chosen_trained] == ["Hello!<|im_end|>", "Bye 😀<|im_end|>"]
    assert [first.rejected[r.start : r.end] for r in first.rejected_trained] == ["Go away.<|im_end|>"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("", "<|im_start|>user\nOnly here<|im_end|>\n", "")
    assert (rows[3].n_shared, rows[3].chosen, rows[3].rejected) == (1, "", "")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert format_preferences(empty, empty).count() == 0
