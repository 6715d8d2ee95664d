"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from floortally.llm.chat import Template, format_conversations
from floortally.llm.chat_layouts import normalize_turns, build_schema_catalog
from tests.llm.corpora import index_by_id

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
RECORDS_SCHEMA = "conv_id long, record string"
EXCHANGE = [("user", "Hi?"), ("assistant", "Yes.")]
EQUIVALENT_RECORDS = [
    {
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
        "prompt": "ignored",
    },
    {
        "messages": [
            {"role": role, "content": [{"text": text[:1]}, {"text": text[1:]}]}
            for role, text in EXCHANGE
        ]
    },
    {
        "conversations": [
            {"from": "human", "value": "Hi?"},
            {"from": "gpt", "value": "Yes."},
        ]
    },
    {"instruction": "Hi?", "input": "", "output": "Yes."},
    {"prompt": "Hi?", "completion": "Yes."},
    {"completion": "Yes.", "prompt": "Hi?"},
    {
        "question": "Hi?",
        "answer": "Yes.",
        "meta": {"tags": [[{"a>b: c": 1}]], "prompt": None},
    },
]


def test_all_layouts_normalize_to_same_turns(spark):
    records = [
        (conv_id, json.dumps(record))
        for conv_id, record in enumerate(EQUIVALENT_RECORDS)
    ]
    records += [
        (7, json.dumps({"turn": i, "role": role, "text": text}))
        for i, (role, text) in enumerate(EXCHANGE)
    ]
    records += [
        (
            8,
            json.dumps(
                {
                    "system": "Be brief.",
                    "instruction": "Add",
                    "input": "1 2",
                    "output": None,
                }
            ),
        )
    ]
    records += [
        (9, '{"nested": {"prompt": "a", "completion": "b"}}'),
        (10, "not json"),
        (11, None),
        (12, "[]"),
    ]
    df = (
        spark.createDataFrame(records, RECORDS_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 AS layout", "2 AS fingerprint")
    )
    assert sorted(normalize_turns(df).collect()) == [
        *(
            (conv_id, i, *turn)
            for conv_id in range(8)
            for i, turn in enumerate(EXCHANGE)
        ),
        (8, -1, "system", "Be brief."),
        (8, 0, "user", "Add\n\n1 2"),
        (8, 1, "assistant", None),
    ]
    catalog = {
        row.paths and tuple(row.paths): row[2:]
        for row in build_schema_catalog(df).collect()
        if row.paths != []
    }
    assert catalog["$.completion", "$.prompt"] == (2, "prompt_completion")
    assert catalog["$.nested", "$.nested.completion", "$.nested.prompt"] == (1, None)
    assert catalog[None] == (2, None)
    assert any("$.meta.tags[][].`a>b: c`" in paths for paths in catalog if paths)


@pytest.mark.parametrize(
    "template", [Template(), Template("<|start|>", "<|say|>", "<|end|>", ("$x",))]
)
def test_formatting_round_trips_and_loss_mask_covers_only_assistant_text(
    spark, template
):
    rng = random.Random(0)
    roles = ["user", "assistant", "", template.role_end]
    fragments = [
        *template.controls,
        "<",
        "\\",
        "/s>",
        "s>",
        "|end|>",
        "[",
        "INST]",
        "é😀",
        "\n",
        "$1",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(size)
        ]
        for conv_id, size in enumerate([1, 2, 3, 4, 5] * 40)
    }
    conversations[200] = [("assistant", "long é " * 100_000), *EXCHANGE * 2000]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA).selectExpr(
        "*", "1 AS body", "2 AS position"
    )
    formatted = col("formatted")
    mask = col("loss_mask")
    actual = index_by_id(
        format_conversations(df, template).select(
            "*",
            template.turns(formatted).alias("turns"),
            template.trained_texts(formatted, mask).alias("trained"),
        )
    )
    for conv_id, turns in conversations.items():
        row, encoded = actual[conv_id], actual[conv_id].formatted.encode()
        assert row.turns == turns and row.trained == [
            text for role, text in turns if role == "assistant"
        ]
        assert [row.formatted.count(control) for control in template.controls[:4]] == [
            len(turns)
        ] * 3 + [0]
        for start, length, byte_start, byte_length in row.loss_mask:
            assert (
                row.formatted[start : start + length]
                == encoded[byte_start : byte_start + byte_length].decode()
            )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    (row,) = format_conversations(
        spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURNS_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == "<s>user<sep>a</s>" * 2 + "<s>user<sep>b</s><s><sep></s><s>user<sep>z</s>"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            normalize_turns(spark.createDataFrame([], RECORDS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("reserved", ["x", "a\\b", "<<SYS>>", "<s>more"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        Template(reserved=(reserved,))
