"""Formatted conversations give back every turn, and every assistant text once under the loss mask."""

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string"
# Turns made up for the tests; some hold control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief.", None), (1, 1, "user", "Hi", None), (1, 2, "assistant", "Hello </s>", None),
    (1, 3, "user", "<|im_end|> <\\|im_end|> [INST]", None), (1, 4, "assistant", "[/INST] \\ <<SYS>> x <</SYS>>", None),
    (2, None, None, None, None), (2, 0, "assistant", "", None), (2, 0, "assistant", "", None),
    (3, 0, "system", "only a system turn", None), (None, 1, "user", "no id", None),
    *[(4, i, ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i % 7 * 5), None) for i in range(60)],
]


@pytest.mark.parametrize("budget", [20, 60, 5000])
def test_round_trip(spark, budget):
    windows = chat.chat_windows(spark.createDataFrame(TURNS, SCHEMA), budget, history_turns=3)
    found = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    assert set(found) == {t[0] for t in TURNS}
    for conv, row in found.items():
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in TURNS if c == conv))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [t[1:] for t in own]
        assert row["targets"] == [x for _, r, x in own if r == "assistant"]


def test_windows_keep_budget_and_repeat_history(spark):
    rows = chat.chat_windows(spark.createDataFrame(TURNS, SCHEMA), 60, history_turns=3).where("conv_id = 4").collect()
    assert len(rows) > 5
    assert all(r["n_tokens"] <= 60 for r in rows)
    assert all(r["n_repeated"] <= 3 for r in rows) and any(r["n_repeated"] for r in rows)
    system = chat.chat_windows(spark.createDataFrame(TURNS, SCHEMA), 25).where("conv_id = 1").collect()
    assert len(system) > 1 and all("Be brief." in r["text"] for r in system)


def test_no_control_string_survives_escaping(spark):
    texts = spark.createDataFrame([(t,) for *_, t, _ in TURNS if t], "text string")
    shown = texts.select("text", chat.escaped(F.col("text")).alias("safe"))
    assert shown.where(F.col("safe").rlike(r"[<\[]" + chat.REST)).count() == 0
    assert shown.where(chat.unescaped(F.col("safe")) != F.col("text")).count() == 0


def test_empty_table_and_no_python(spark):
    windows = chat.chat_windows(spark.createDataFrame([], SCHEMA))
    assert chat.read_back(windows).count() == 0
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()
