"""Normalize JSON records with different layouts into canonical turns, without Python workers.

A record's schema fingerprint is a hash of its nested field paths, such as ``$.messages[].role``. Each
distinct fingerprint is matched once against the declared layouts to select the mapping for its records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from floortally.functions.formulas import named_exprs
from floortally.llm.frames import materialize_table
from floortally.operators.joins import broadcast_if_small

# Parse a type like OBJECT<a: ARRAY<OBJECT<b: STRING>>> from left to right, tracking open containers on a stack.
_FIELD_PATHS = r"""
    aggregate(
        regexp_extract_all(schema_of_variant(record), r'(?:`[^`]*+`)++(?=: )|\w++(?=: )|OBJECT<|ARRAY<|>', 0),
        named_struct('open', array_repeat('', 0), 'last', '$', 'paths', array_repeat('', 0)),
        (state, token) -> CASE token
            WHEN 'OBJECT<' THEN (array_prepend(state.open, state.last) AS open, state.last, state.paths)
            WHEN 'ARRAY<' THEN (array_prepend(state.open, '') AS open, state.last || '[]' AS last, state.paths)
            WHEN '>' THEN (slice(state.open, 2, size(state.open)) AS open, state.last, state.paths)
            ELSE (
                state.open,
                state.open[0] || '.' || token AS last,
                array_append(state.paths, state.open[0] || '.' || token) AS paths
            )
        END,
        state -> sort_array(state.paths)
    )
"""


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _turn_struct(position: Column, role: Column, text: Column) -> Column:
    return struct(
        position.cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )


@dataclass(frozen=True)
class MessageList:
    """Layout for a list of messages. If ``part`` is set, it names the text field in each message's content parts."""

    messages: str
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return [f"$.{self.messages}[].{name}" for name in (self.role, text_path)]

    def turns(self, record: Column) -> Column:
        return transform(
            _get_array(record, self.messages),
            lambda message, i: _turn_struct(
                i, self._role(message), self._said(message)
            ),
        )

    def _role(self, message: Column) -> Column:
        role = _get_string(message, self.role)
        return coalesce(
            *(
                when(role == source, canonical)
                for source, canonical in self.role_names.items()
            ),
            role,
        )

    def _said(self, message: Column) -> Column:
        if self.part is None:
            return _get_string(message, self.text)
        parts = transform(
            _get_array(message, self.text), lambda part: _get_string(part, self.part)
        )
        return coalesce(array_join(parts, ""), _get_string(message, self.text))


@dataclass(frozen=True)
class SingleExchange:
    """Layout for one request and its answer. Non-empty ``context`` fields are appended to the request as paragraphs."""

    request: str
    answer: str
    context: tuple[str, ...] = ()

    def required_paths(self) -> list[str]:
        return [f"$.{self.request}", f"$.{self.answer}"]

    def turns(self, record: Column) -> Column:
        paragraphs = [
            nullif(_get_string(record, name), lit(""))
            for name in (self.request, *self.context)
        ]
        return array(
            _turn_struct(lit(0), lit("user"), concat_ws("\n\n", *paragraphs)),
            _turn_struct(lit(1), lit("assistant"), _get_string(record, self.answer)),
        )


@dataclass(frozen=True)
class SingleTurn:
    """Layout for conversations stored as one numbered turn per record, as in a log."""

    position: str
    role: str
    text: str

    def required_paths(self) -> list[str]:
        return [f"$.{name}" for name in (self.position, self.role, self.text)]

    def turns(self, record: Column) -> Column:
        position = try_variant_get(record, f"$.{self.position}", "long")
        return array(
            _turn_struct(
                position, _get_string(record, self.role), _get_string(record, self.text)
            )
        )


Layout = MessageList | SingleExchange | SingleTurn

# Common instruction and chat data layouts. A record uses the first layout whose required paths are all present.
LAYOUTS: Mapping[str, Layout] = {
    "content_parts": MessageList("messages", "role", "content", part="text"),
    "messages": MessageList("messages", "role", "content"),
    "from_value": MessageList(
        "conversations",
        "from",
        "value",
        role_names={"human": "user", "gpt": "assistant"},
    ),
    "instruction_output": SingleExchange("instruction", "output", context=("input",)),
    "instruction_response": SingleExchange(
        "instruction", "response", context=("context",)
    ),
    "prompt_completion": SingleExchange("prompt", "completion"),
    "question_answer": SingleExchange("question", "answer", context=("context",)),
    "turn_log": SingleTurn("turn", "role", "text"),
}
SYSTEM_PROMPT_FIELDS = ("system", "system_prompt")


def build_schema_catalog(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` in the JSON column ``record`` with its ``paths``, ``n_records`` and ``layout``.

    Field order and values are ignored, and a null field counts as present. ``layout`` is null if no
    layout matches. Null and invalid JSON records are grouped into one row with null ``paths``.
    """
    layout_matches = [
        when(size(array_except(lit(layout.required_paths()), "paths")) == 0, name)
        for name, layout in layouts.items()
    ]
    return (
        _with_schema_fingerprint(records)
        .groupBy("fingerprint", "paths")
        .agg(*named_exprs(n_records="count(*)"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    system_fields: Sequence[str] = SYSTEM_PROMPT_FIELDS,
) -> DataFrame:
    """Explode rows of ``conv_id`` and JSON ``record`` into turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    A separate system prompt field becomes turn -1. Duplicate records produce duplicate turns, and nulls
    are preserved. Records with no matching layout are dropped; ``build_schema_catalog`` counts them.
    """
    catalog = materialize_table(
        build_schema_catalog(records, layouts).select("fingerprint", "layout").dropna(),
        "chat-schemas",
    )
    matched_df = _with_schema_fingerprint(records, "conv_id").join(
        broadcast_if_small(catalog, catalog.count()), "fingerprint"
    )

    record = col("record")
    turns = coalesce(
        *(
            when(col("layout") == name, layout.turns(record))
            for name, layout in layouts.items()
        )
    )
    prompt = coalesce(*(_get_string(record, name) for name in system_fields), lit(""))
    system_turn = array_compact(
        array(when(prompt != "", _turn_struct(lit(-1), lit("system"), prompt)))
    )
    return matched_df.select("conv_id", inline(concat(system_turn, turns)))


def _with_schema_fingerprint(records: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        records.select(*extra_cols, try_parse_json("record").alias("record"))
        .withColumn("paths", expr(_FIELD_PATHS))
        .withColumn("fingerprint", xxhash64("paths", isnull("paths")))
    )
