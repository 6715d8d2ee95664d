"""Format conversations as training text with a loss mask, and parse them back. Uses no Python workers."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    row_number,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from floortally.functions.formulas import named_exprs


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings are control strings. Inside a role or text, they are
    escaped by inserting a backslash after their first character. Already escaped occurrences get an
    additional backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters, none of them a backslash"
            )
        if any(
            other[0] in control[1:]
            for other in self.controls
            for control in self.controls
        ):
            raise ValueError(
                "the first character of a control string must not occur inside any of them"
            )
        if sum(
            control.startswith(other)
            for control in self.controls
            for other in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener_pattern(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener_pattern() + r"\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.turn_start, -1)
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""
        utf8_bytes = formatted.cast("binary")
        spans = transform(
            loss_mask,
            lambda span: substring(utf8_bytes, span.byte_start + 1, span.byte_length),
        )
        return transform(spans, lambda span: self.unescape(span.cast("string")))

    def _opener_pattern(self) -> str:
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Render each ``(conv_id, turn, role, text)`` row as a ``header``, an escaped ``body`` and a ``footer``.

    ``trained`` indicates whether the loss mask includes the body. A null role or text becomes an empty string.
    No shuffle is needed, so this also works for logs that are too long for a single training example.
    """
    filled_turns = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    return filled_turns.withColumns(
        {
            "header": concat(
                lit(template.turn_start),
                template.escape(col("role")),
                lit(template.role_end),
            ),
            "body": template.escape(col("text")),
            "footer": lit(template.turn_end),
            "trained": col("role").isin(*template.trained_roles),
        }
    )


def format_conversations(
    turns: DataFrame, template: Template = Template()
) -> DataFrame:
    """Build one training example per ``conv_id``, with ``formatted`` text and a ``loss_mask``.

    The mask has a span for each text of a trained role, regardless of length. A span holds a zero-based ``start``
    and a ``length`` in code points, plus their equivalents in UTF-8 bytes. Duplicate rows are kept as separate
    turns. Turns are ordered by ``turn`` (nulls last), then role and text. Rows with a null ``conv_id`` are dropped.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_body_span(length_func: str, prefix: str) -> list[Column]:
        header_len, body_len, footer_len = (
            call_function(length_func, col(part))
            for part in ("header", "body", "footer")
        )
        turn_offset = coalesce(
            F.sum(header_len + body_len + footer_len).over(preceding_window), lit(0)
        )
        return [
            (turn_offset + header_len).cast("int").alias(f"{prefix}start"),
            body_len.alias(f"{prefix}length"),
        ]

    turns_with_spans = format_turns(
        turns.filter("conv_id IS NOT NULL"), template
    ).select(
        "conv_id",
        row_number().over(turn_window).alias("position"),
        concat("header", "body", "footer").alias("piece"),
        when(
            col("trained"),
            struct(
                *build_body_span("length", ""),
                *build_body_span("octet_length", "byte_"),
            ),
        ).alias("span"),
    )
    return turns_with_spans.groupBy("conv_id").agg(
        *named_exprs(
            formatted="array_join(sort_array(collect_list(struct(position, piece))).piece, '')",
            loss_mask="sort_array(collect_list(span))",
        )
    )
