"""Preference pairs render common turns once and mask exactly the assistant's texts."""

from benchlab.llm.preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, prompt int"


def test_pairs(spark):
    # All turns are made up for this test.
    chosen = [(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello <|im_end|>", 0), (1, 2, "user", "More", 0), (1, 3, "assistant", "Yes é", 0),
              (1, 3, "assistant", "Yes é", 0), (2, 0, "user", "Same", 0), (3, 0, "user", "a", 0), (None, 0, "user", "x", 0),
              (4, 5, None, "q", 0), (4, 9, "assistant", None, 0), (5, 0, None, None, 0), (6, 0, "user", "only here", 0)]
    rejected = [(1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello <|im_end|>", 0), (1, 2, "assistant", "No", 0), (2, 0, "user", "Same", 0),
                (3, 0, "user", "a", 0), (3, 1, "assistant", "b", 0), (4, 1, "user", "q", 0), (5, 0, "user", "z", 0)]
    got = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()}
    assert set(got) == {1, 3, 4}
    one = got[1]
    assert one.n_common == 2
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello <im_end><|im_end|>\n"
    assert one.chosen == "<|im_start|>user\nMore<|im_end|>\n<|im_start|>assistant\nYes é<|im_end|>\n"
    learned = [one.chosen[s.start:s.start + s.length] for s in one.chosen_mask]
    assert learned == ["Yes é<|im_end|>"]
    assert [one.rejected[s.start:s.start + s.length] for s in one.rejected_mask] == ["No<|im_end|>"]
    assert got[3].chosen == "" and got[3].chosen_mask == [] and got[3].n_common == 1
    assert got[4].rejected == "" and got[4].chosen == "<|im_start|>assistant\n<|im_end|>\n"


def test_empty_and_native(spark):
    none = spark.createDataFrame([], SCHEMA)
    pairs = preference_pairs(none, none)
    assert pairs.count() == 0
    assert "Python" not in pairs._jdf.queryExecution().executedPlan().toString()
