import random
import re
from itertools import chain

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_chats,
    extract_masked_texts,
)
from tests.llm.texts import (
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

# All conversations in these tests are synthetic.
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
# A trailing pipe in the text is ambiguous with this template's closing delimiters.
PIPE_TEMPLATE = ChatTemplate(
    "^", {"user": ("(u)", "||"), "assistant": ("(a)", "||")}, ("(r)", "::", "||")
)


def round_trip_turns(turns_df, template=INSTRUCTION_TEMPLATE):
    chats_df = format_chats(turns_df, template)
    parsed_df = chats_df.withColumns(
        {
            "turns": template.parse(chats_df.formatted),
            "trained": extract_masked_texts(
                chats_df.formatted, chats_df.loss_mask, template
            ),
        }
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_escapes_only_conflicting_sequences(spark):
    rows = [(1, 0, "user", "é < b & [c]"), (1, 1, "assistant", "a < b </s> &#60;")]
    chat = round_trip_turns(table(spark, rows, TURN_SCHEMA))[1]
    assert (
        chat.formatted
        == "<s>[INST]é < b & [c][/INST][REPLY]a < b &#60;/s> &#38;#60;</s>"
    )
    assert (chat.escaped_turns, chat.loss_mask, chat.trained) == (
        1,
        [(35, 24)],
        [rows[1][3]],
    )


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, PIPE_TEMPLATE], ids=["instructions", "bars"]
)
def test_round_trip_preserves_arbitrary_content(spark, template):
    delimiters = [template.begin, *template.other, *chain(*template.marks.values())]
    fragments = [
        *delimiters,
        *(delimiter[:-1] for delimiter in delimiters),
        "&",
        "&#38;",
        "&#60;",
        "#91;",
        "\n",
        "😀",
        "x",
    ]
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    chats = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(1 + n % 6)
        ]
        for n in range(400)
    ]
    rows = [
        (n, index, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    actual = round_trip_turns(
        table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA), template
    )
    for conv_id, chat in enumerate(chats):
        assert actual[conv_id].turns == chat
        assert actual[conv_id].trained == [
            text for role, text in chat if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    actual = round_trip_turns(
        with_conflicting_columns(
            table(spark, rows, TURN_SCHEMA), "parts start formatted"
        )
    )
    assert actual[1].turns == [
        *(("user", text) for text in "aab"),
        ("", ""),
        ("user", "last"),
    ]
    assert (actual[1].trained, actual[None].trained) == ([], [long_text])
    assert round_trip_turns(table(spark, [], TURN_SCHEMA)) == {}


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(250)], TURN_SCHEMA
    )
    parts_df = format_chats(turns_df, turns_per_part=100)
    actual = sorted(
        parts_df.select(
            "part", extract_masked_texts(parts_df.formatted, parts_df.loss_mask)
        ).collect()
    )
    assert [len(texts) for _, texts in actual] == [100, 100, 50]
    assert [int(text) for _, texts in actual for text in texts] == list(range(250))


def test_parser_returns_null_for_malformed_text(spark):
    texts = ["[INST]a[/INST]", "<s>[INST]a</s>", "<s>[INST]a[/INST]b", "<s>"]
    parsed_df = documents(spark, texts).select(INSTRUCTION_TEMPLATE.parse(col("text")))
    assert [row[0] for row in parsed_df.collect()] == [None, [None], [None], []]


def test_rejects_template_with_ambiguous_delimiters():
    with pytest.raises(ValueError, match="opens a turn"):
        ChatTemplate(
            "^", {"user": ("<u>", "$"), "assistant": ("<u>>", "$")}, ("(", ":", ")")
        )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, data_root):
    turns_df = spark.read.parquet(str(data_root / "sf0.001" / "conversations.parquet"))
    assert re.findall(
        "Exchange|Python|Arrow", get_executed_plan(format_chats(turns_df))
    ) == ["Exchange"]
