"""Formatted conversations against plain Python."""

from itertools import groupby

from pyspark.sql import functions as F

from market_lake.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, turns string, segments int"
#: Made-up turns for the test: marks inside texts, repeated rows, ties, nulls and roles in a row.
ROWS = [
    (1, 2, "assistant", "b<|im_end|>"), (1, 1, "user", "hi <|im_start|>user<|im_sep|>x"), (1, 3, "assistant", "<\\|im_next|> <\\\\|<|"), (1, 3, "assistant", ""),
    (2, 1, "user", None), (2, None, None, "first"), (2, 1, "user", None), (3, 1, "assistant", "ends with <"), (3, 2, "system\nline", "|x"),
    (None, 5, "assistant", "no number"), (4, 1, "user", "x" * 100_000), (4, 1, "assistant", "é\n日本 😀"),
]  # made up for the test


def test_turns_and_trained_text_come_back(spark):
    chats = chat_format.format_chats(spark.createDataFrame([(*r, "clash", 1) for r in ROWS], SCHEMA))
    read = chats.select(
        "conv_id", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("turns"), chat_format.trained_text(F.col("segments")).alias("trained")
    )
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.trained) for r in read.collect()}
    expected = {}
    for number in {r[0] for r in ROWS}:
        turns = sorted(((t is not None, t or 0), role or "", text or "") for c, t, role, text in ROWS if c == number)
        expected[number] = [(role, text) for _, role, text in turns], "".join(text for _, role, text in turns if role == "assistant")
    assert got == expected


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    row = chat_format.format_chats(spark.createDataFrame([(*r, "", 1) for r in ROWS if r[0] == 1], SCHEMA)).select(chat_format.formatted_text(F.col("segments"))).first()
    roles = [role for role, _ in groupby(["user", "assistant", "assistant", "assistant"])]
    assert [m.split("<|im_sep|>")[0] for m in row[0].split("<|im_start|>")[1:]] == roles


def test_digests_count_code_points(spark):
    row = chat_format.chat_digests(chat_format.format_chats(spark.createDataFrame([(4, 1, "assistant", "é😀", "", 1)], SCHEMA))).first()
    assert (row.n_turns, row.loss_chars, row.formatted_chars) == (1, 2, 2 + len("<|im_start|>assistant<|im_sep|><|im_end|>"))


def test_no_conversations(spark):
    assert chat_format.chat_digests(chat_format.format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
