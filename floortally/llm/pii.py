"""Pseudonymize PII and secrets with surrogates that are consistent and unique across a corpus."""

from itertools import accumulate, compress, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    isnull,
    lit,
    row_number,
    when,
)

from floortally.functions.formulas import named_exprs
from floortally.llm.entities import LISTED_NAMES, PREFILTER_PATTERN, find_mentions
from floortally.llm.frames import Store, deduplicate_by_id, scratch, materialize_table
from floortally.llm.surrogates import generate_surrogate, match_mention_format

_ENTITY_KEYS = ["kind", "identity"]
_SPAN_DDL = "start: int, end: int, kind: string"
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]


def pseudonymize_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and its ``surrogates`` spans (``start``, ``end``, ``kind``).

    Replaces names, email and network addresses, phone, card, account and national ID numbers, and
    secrets. Each entity maps to the same unique surrogate in all documents, regardless of punctuation.
    No surrogate equals a real entity of the same kind, except for given names in ``LISTED_NAMES``,
    which are permuted within their script and gender. The output is deterministic for a given ``key``
    and corpus. Texts with no entities, including null and empty texts, are returned unchanged.

    Texts that do not match the prefilter are neither materialized nor shuffled. Intermediate tables
    contain real values and are deleted before this function returns.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = deduplicate_by_id(docs).select("doc_id", col("text").cast("string"))
    is_candidate = arrow_udf(_may_contain_pii, "boolean")("text")
    extract_udf = arrow_udf(
        _extract_mentions, f"array<struct<{_SPAN_DDL}, identity: string>>"
    )
    rewrite_udf = arrow_udf(
        _rewrite_texts, f"struct<text: string, surrogates: array<struct<{_SPAN_DDL}>>>"
    )

    with scratch(docs.sparkSession) as store:
        candidates = store(
            texts.filter(is_candidate).withColumn("mentions", extract_udf("text"))
        )
        mentions = candidates.select("doc_id", inline("mentions"))
        surrogates = assign_surrogates(
            store(mentions.select(*_ENTITY_KEYS).distinct()), key, store
        )
        edits = (
            mentions.join(surrogates, _ENTITY_KEYS)
            .groupBy("doc_id")
            .agg(
                *named_exprs(
                    edits="sort_array(collect_list(struct(start, end, kind, surrogate)))"
                )
            )
        )
        edited = candidates.join(edits, "doc_id", "left").select(
            "doc_id", rewrite_udf("text", "edits").alias("new")
        )
        rewritten = materialize_table(
            edited.select("doc_id", "new.*"), "surrogate-texts"
        )
    return (
        texts.filter(~is_candidate)
        .withColumn("surrogates", array())
        .unionByName(rewritten)
    )


def assign_surrogates(entities: DataFrame, key: bytes, store: Store) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``) pair.

    Each round generates a candidate for every unassigned entity. A candidate is rejected if it collides
    with a real value, an assigned surrogate or the candidate of a smaller identity; those entities are
    retried. Given names in ``LISTED_NAMES`` are reserved for each other, and their candidates never collide.
    """
    surrogate_keys = ["kind", "surrogate"]
    is_min_identity = (
        row_number().over(Window.partitionBy(*surrogate_keys).orderBy("identity")) == 1
    )
    is_reserved = (col("kind") == "given_name") & col("surrogate").isin(*LISTED_NAMES)
    is_accepted = when(is_reserved, col("identity").isin(*LISTED_NAMES)).otherwise(
        isnull("taken") & is_min_identity
    )
    real_values = entities.selectExpr("kind", "identity AS surrogate")
    pending = entities
    assigned = entities.limit(0).withColumn("surrogate", col("identity"))

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, identities: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), identities.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    for attempt in count():
        used_values = real_values.unionByName(
            assigned.select(*surrogate_keys)
        ).withColumn("taken", lit(True))
        candidates = store(
            pending.withColumn(
                "surrogate", generate_candidates(*_ENTITY_KEYS, lit(attempt))
            )
            .join(used_values, surrogate_keys, "left")
            .select(*_ENTITY_KEYS, "surrogate", is_accepted.alias("granted"))
        )
        assigned = assigned.unionByName(candidates.filter("granted").drop("granted"))
        pending = candidates.filter("NOT granted").select(*_ENTITY_KEYS)
        if pending.count() == 0:
            break
    return assigned


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)


def _extract_mentions(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_lengths = pc.utf8_length(lines.flatten()).to_pylist()
    is_candidate = _may_contain_pii(lines.flatten()).to_pylist()
    doc_offsets = lines.offsets.to_pylist()
    mentions = []
    for text, start, end in zip(texts, doc_offsets, doc_offsets[1:]):
        line_starts = list(
            accumulate((length + 1 for length in line_lengths[start:end]), initial=0)
        )
        mentions.append(
            find_mentions(
                text.as_py(),
                compress(zip(line_starts, line_starts[1:]), is_candidate[start:end]),
            )
        )
    return pa.array(
        mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("identity", pa.string())]))
    )


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    results = [
        _apply_edits(text.as_py(), doc_edits.as_py() or [])
        for text, doc_edits in zip(texts, edits)
    ]
    return pa.array(
        results,
        pa.struct(
            [("text", pa.string()), ("surrogates", pa.list_(pa.struct(_SPAN_FIELDS)))]
        ),
    )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    segments = []
    spans = []
    read_offset = 0
    write_offset = 0
    for edit in edits:
        replacement = match_mention_format(
            text[edit["start"] : edit["end"]], edit["kind"], edit["surrogate"]
        )
        segments += [text[read_offset : edit["start"]], replacement]
        write_offset += edit["start"] - read_offset + len(replacement)
        spans.append((write_offset - len(replacement), write_offset, edit["kind"]))
        read_offset = edit["end"]
    return "".join([*segments, text[read_offset:]]), spans
