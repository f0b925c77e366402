"""Render conversations for training, applying the minimum-cost repair that makes each role sequence valid.

Conversations are split into parts of bounded size, and nearly all fit in one. For longer conversations, each part
produces a small matrix of repair costs between all pairs of automaton states. These matrices determine the states at
the part boundaries, and the parts are then repaired in parallel and concatenated. The total repair cost is the same as
for the unsplit conversation.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.llm.expressions import typed_literal, null_to_empty
from fleettrail.llm.turn_repair import START, TurnAutomaton
from fleettrail.operators.ordering import Ordering, apply_ordered, sum_before, total
from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

PART_BYTES = 2**20
MAX_TEXT_BYTES = 2**31 - 2**16
"""Maximum size of a single Spark value."""

# Alternative role names found in chat logs.
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}
_BYTES_PER_TURN = 64
_TURN_ORDER = ("turn", "role", "digest")
_COUNT_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "repair_cost")
_RENDERED_SCHEMA = (
    "part bigint, text string, roles array<string>, loss_spans array<struct<start: bigint, end: bigint>>, "
    "n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost bigint"
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat template and role normalisation settings. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    escapes: Mapping[str, str] = field(default_factory={"<|im_": "<| im_"}.copy)
    """Replacements that prevent turn text from injecting template markers."""
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    trained_role: str = "assistant"


def render_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    chat_format: ChatFormat = ChatFormat(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into one row per conversation with its full ``text``.

    ``roles`` lists the role of each rendered turn, and ``loss_spans`` the code point ranges of the trained role's
    content. ``n_turns`` counts input turns, and ``repair_cost`` is the total cost of merges, relabels and insertions.

    Turns are sorted by number (nulls first), then by role and text hash. Exact duplicates are dropped, and null text is
    treated as empty. Roles are trimmed, lowercased and mapped through the format's aliases; null or unknown roles are
    assigned the best-fitting role. Turns with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input returns no rows. Text exceeding :data:`MAX_TEXT_BYTES` fails the job; use :func:`render_parts` instead.
    """
    short_df, long_df = _render_parts(turns, automaton, chat_format, part_bytes)
    return (
        short_df.drop("part")
        if long_df is None
        else short_df.drop("part").unionByName(_concat_parts(checkpoint(long_df)))
    )


def render_parts(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    chat_format: ChatFormat = ChatFormat(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Like :func:`render_conversations`, but return one row per ``part``, so no task must hold a whole conversation."""
    short_df, long_df = _render_parts(turns, automaton, chat_format, part_bytes)
    return short_df if long_df is None else short_df.union(long_df)


def _render_parts(
    turns: DataFrame, automaton: TurnAutomaton, chat_format: ChatFormat, part_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rendered single-part conversations and the rendered parts of longer ones (None if there are none)."""
    cleaned_df = _clean_turns(turns, chat_format.aliases)
    sizes = cleaned_df.groupBy("key").agg(F.sum("size").alias("size"))
    long_keys = checkpoint(sizes.where(F.col("size") > part_bytes).select("key"))
    short_conversations = (
        lookup(cleaned_df, long_keys, ["key"], "left_anti")
        .repartition("conv_id")
        .groupBy("conv_id")
    )
    parts = short_conversations.agg(
        F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text"))).alias("turns")
    )
    parts = parts.selectExpr(
        "*",
        "0L AS part",
        "true AS is_last",
        f"'{START}' AS entry",
        "string(NULL) AS leave",
    )

    schema = StructType(
        [parts.schema["conv_id"], *StructType.fromDDL(_RENDERED_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [
                _render_part(part, automaton, chat_format) for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, arrow_schema)

    if long_keys.isEmpty():
        return parts.mapInArrow(render_batches, schema), None
    long_parts = checkpoint(
        _split_into_parts(
            lookup(cleaned_df, long_keys, ["key"], "left_semi"), part_bytes
        )
    )
    parts_with_states = long_parts.join(
        _compute_boundary_states(long_parts, automaton), ["key", "part"]
    )
    return parts.mapInArrow(render_batches, schema), parts_with_states.mapInArrow(
        render_batches, schema
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each conversation's parts into one row. Offsets are computed from the part sizes alone."""
    window = Window.partitionBy("conv_id").orderBy("part")
    sizes = parts.select(
        "conv_id",
        "part",
        F.length("text").alias("chars"),
        F.octet_length("text").alias("bytes"),
    )
    size_error = F.raise_error(
        "A rendered conversation cannot exceed 2 GB. Use render_parts for such data."
    )
    offset = F.when(
        F.sum("bytes").over(window) <= MAX_TEXT_BYTES,
        F.sum("chars").over(window) - F.col("chars"),
    )
    parts_with_offsets = lookup(
        parts,
        sizes.select("conv_id", "part", offset.otherwise(size_error).alias("at")),
        ["conv_id", "part"],
    )
    spans = F.expr(
        "transform(loss_spans, span -> struct(span.start + at AS start, span.end + at AS end)) AS spans"
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "text", "roles", spans))
    ).alias("pieces")
    agg_df = parts_with_offsets.groupBy("conv_id").agg(
        sorted_parts, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    concat_exprs = (
        "array_join(pieces.text, '') AS text",
        "flatten(pieces.roles) AS roles",
    )
    return agg_df.selectExpr(
        "conv_id", *concat_exprs, "flatten(pieces.spans) AS loss_spans", *_COUNT_COLUMNS
    )


def _clean_turns(turns: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Normalise roles, fill null roles and text with empty strings, and add a ``size`` and a non-null join ``key``."""
    role = F.lower(F.trim(null_to_empty("role")))
    text = null_to_empty("text")
    return turns.select(
        F.to_json(F.struct("conv_id")).alias("key"),
        "conv_id",
        "turn",
        F.coalesce(
            F.try_element_at(typed_literal(dict(aliases), "map<string, string>"), role),
            role,
        ).alias("role"),
        text.alias("text"),
        F.xxhash64(text).alias("digest"),
        (F.octet_length(text).cast("bigint") + _BYTES_PER_TURN).alias("size"),
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations by size into one row per ``part``, with its sorted ``turns`` and an ``is_last`` flag."""

    def group_into_parts(df: DataFrame, ordering: Ordering) -> DataFrame:
        turns_with_offsets = ordering.annotate(
            df, before=sum_before(F.col("size")), whole=total(F.col("size"))
        )
        return turns_with_offsets.groupBy(
            "key", "conv_id", F.expr(f"before DIV {part_bytes}").alias("part")
        ).agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "text"))).alias("turns"),
            F.expr("max(before + size = whole) AS is_last"),
        )

    return apply_ordered(
        checkpoint(turns.distinct()), ["key"], _TURN_ORDER, group_into_parts
    )


def _compute_boundary_states(parts: DataFrame, automaton: TurnAutomaton) -> DataFrame:
    """Compute each part's start (``entry``) and end (``leave``) states in the minimum-cost repair."""

    def compute_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            map(automaton.costs, roles.to_pylist()), pa.list_(pa.list_(pa.float64()))
        )

    def compute_states(costs: pa.Array) -> pa.Array:
        return pa.array(
            ([START, *automaton.borders(matrices)] for matrices in costs.to_pylist()),
            pa.list_(pa.string()),
        )

    part_costs = parts.select(
        "key",
        "part",
        F.arrow_udf(compute_costs, "array<array<double>>")("turns.role").alias("costs"),
    )
    conv_costs = part_costs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts")
    )
    states = conv_costs.withColumn(
        "states", F.arrow_udf(compute_states, "array<string>")("parts.costs")
    )
    states_expr = "transform(parts, (own, place) -> struct(own.part, states[place] AS entry, states[place + 1] AS leave))"
    return states.selectExpr("key", f"inline({states_expr}) AS (part, entry, leave)")


def _render_part(part: dict, automaton: TurnAutomaton, chat_format: ChatFormat) -> dict:
    """Repair and render one part. A turn stays open until the next begins, so the following part can merge into it."""
    entry_state, input_roles = part["entry"], [turn["role"] for turn in part["turns"]]
    steps = automaton.repair(input_roles, entry_state, part["leave"])
    fragments, roles, loss_spans, length = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal length
        fragments.append(fragment)
        length += len(fragment)

    def open_turns(*new_roles: str) -> None:
        for role in new_roles:
            write(chat_format.closing if roles or entry_state != START else "")
            write(chat_format.opening.format(role=role))
            roles.append(role)

    for turn, step in zip(part["turns"], steps):
        if step.merged:
            write(chat_format.between_merged)
        else:
            open_turns(*step.inserted, step.role)
        text = turn["text"]
        for marker, replacement in chat_format.escapes.items():
            text = text.replace(marker, replacement)
        if text and step.role == chat_format.trained_role:
            loss_spans.append({"start": length, "end": length + len(text)})
        write(text)

    trailing_roles = automaton.ending(steps[-1].role) if part["is_last"] else ()
    open_turns(*trailing_roles)
    write(chat_format.closing if part["is_last"] else "")
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(fragments),
        "roles": roles,
        "loss_spans": loss_spans,
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(trailing_roles),
        "repair_cost": sum(step.cost for step in steps)
        + automaton.insert_cost * len(trailing_roles),
    }
