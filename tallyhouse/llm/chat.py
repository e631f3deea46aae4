"""Convert chat event logs into training text using only built-in SQL functions.

A log has one row per event: ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``.

==============  ==================================================================================
``message``     creates the message with the given text
``delta``       appends streamed text to the message
``edit``        replaces the message text
``regenerate``  replaces the message text and discards the messages that followed the old version
``delete``      removes the message until a later event replaces its text
==============  ==================================================================================
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import chunk_array, let, sanitize_text
from tallyhouse.operators.hot_keys import apply_with_skew_handling
from tallyhouse.sources.scratch import materialize

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_ESCAPE = "&#"
_CHUNK_LENGTH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Delimiters and ``reserved`` strings in a role or text are escaped by replacing their first
    character with a numeric character reference: ``</s>`` becomes ``&#60;/s>``. This prevents text
    from injecting a turn and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may treat as special tokens.
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        inner_chars = set("0123456789;").union(
            *(token[1:] for token in self._controls())
        )
        if not all(self._controls()) or inner_chars & set(self._initials()):
            raise ValueError(
                "a control string needs a first character that is inside no other"
            )

    def turn(self, role: Column, text: Column) -> tuple[Column, Column, Column]:
        """Return the header, escaped text and footer of a turn."""
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.role_end)
        )
        return header, self.escape(text), F.lit(self.turn_end)

    def escape(self, text: Column) -> Column:
        for token in self._controls():
            escaped = f"{_ESCAPE}{ord(token[0])};{token[1:]}"
            text = F.replace(text, F.lit(token), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in reversed(self._initials()):
            text = F.replace(
                text, F.lit(f"{_ESCAPE}{ord(first_char)};"), F.lit(first_char)
            )
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(turn: Column) -> Column:
            content = F.substring_index(turn, self.turn_end, 1)
            role, text = (
                F.substring_index(content, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, rf"\Q{self.turn_start}\E")
        return F.transform(F.filter(turns, lambda _, index: index > 0), parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""

        # Substring lookups scan from the start of the string, so extract spans one chunk at a time.
        def extract_spans(full_text: Column, spans: Column) -> Column:
            offset = spans[0]["start"]
            last_span = F.element_at(spans, -1)
            chunk_text = F.substr(
                full_text, offset + 1, last_span["start"] + last_span["length"] - offset
            )

            def extract_span(text: Column, span: Column) -> Column:
                return self.unescape(
                    F.substr(text, span["start"] - offset + 1, span["length"])
                )

            return let(
                chunk_text,
                lambda text: F.transform(spans, lambda span: extract_span(text, span)),
            )

        span_chunks = chunk_array(loss_spans, 64)
        texts = let(
            formatted,
            lambda text: F.transform(
                span_chunks, lambda spans: extract_spans(text, spans)
            ),
        )
        return F.array_join(F.flatten(texts), "")

    def _controls(self) -> list[str]:
        return [_ESCAPE, self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def _initials(self) -> list[str]:
        return list(dict.fromkeys(token[0] for token in self._controls()))


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return ``n_turns``, the ``formatted`` text and its ``loss_spans`` for each ``conv_id``.

    Each span covers the text of one turn whose role is in ``loss_roles``. Its 0-based ``start`` and
    its ``length`` are in code points. Conversations with no remaining messages are omitted. See
    ``reconstruct_messages`` for edge cases.

    A typical log is shuffled once, by conversation; very long logs are pre-aggregated in chunks.
    The final text is a single value, so it is assembled in one task. Use ``format_turns`` for
    conversations too large for one task.
    """

    def format_conversations(changes: DataFrame) -> DataFrame:
        turns = _render_turns(
            _resolve_messages(changes, cut_every=None),
            template,
            loss_roles,
            cut_every=None,
        )
        sorted_turns = F.sort_array(
            F.collect_list(F.struct("start", "formatted", "loss_span"))
        )
        chats = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
        return chats.select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.formatted", "").alias("formatted"),
            F.array_compact("turns.loss_span").alias("loss_spans"),
        )

    def format_skewed_conversations(changes: DataFrame) -> DataFrame:
        return format_conversations(
            _merge_changes_by_chunk(changes, _CHUNK_LENGTH).repartition("conv_id")
        )

    return apply_with_skew_handling(
        _events_to_changes(events),
        ["conv_id"],
        together=format_conversations,
        spread_out=format_skewed_conversations,
    )


def format_turns(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    stretch_length: int = _CHUNK_LENGTH,
) -> DataFrame:
    """Like ``format_chats``, but return ``start``, ``formatted`` and any ``loss_span`` per turn.

    A task needs at most one chunk, one message or one summary row per chunk of a conversation.
    """
    return _render_turns(
        reconstruct_messages(events, stretch_length),
        template,
        loss_roles,
        stretch_length,
    )


def reconstruct_messages(
    events: DataFrame, stretch_length: int = _CHUNK_LENGTH
) -> DataFrame:
    """Return the final messages: ``conv_id``, ``message_id``, ``opened``, ``role`` and ``text``.

    Each chunk of a conversation's log is pre-aggregated independently to one change per message.
    Only these partial results are merged, so a log can be far larger than one task could hold.

    Message order is defined by ``opened`` (the ``seq`` of the first event), then by ID. Each
    message takes its first non-null role. Events are deduplicated. A null ``seq`` sorts last; on
    ties, replacements sort before deltas, then by ascending text. Null roles and texts become empty
    strings, long texts are not truncated, and a null ID is treated as a regular key. Unknown event
    kinds and extra columns are ignored, and an empty log produces no messages.
    """
    return _resolve_messages(
        _merge_changes_by_chunk(_events_to_changes(events), stretch_length),
        stretch_length,
    )


def _render_turns(
    messages: DataFrame,
    template: ChatTemplate,
    loss_roles: Sequence[str],
    cut_every: int | None,
) -> DataFrame:
    header, body, footer = template.turn(F.col("role"), F.col("text"))
    turns = (
        messages.withColumns({"header": header, "body": body})
        .withColumn("size", F.length("header") + F.length("body") + F.length(footer))
        .drop("text")
    )
    start = F.coalesce("earlier", F.lit(0))
    span = F.struct(
        (start + F.length("header")).alias("start"),
        F.length("body").cast("long").alias("length"),
    )
    return _with_preceding_aggregate(turns, F.sum, "size", cut_every).select(
        "conv_id",
        start.alias("start"),
        F.concat("header", "body", footer).alias("formatted"),
        F.when(F.col("role").isin(*loss_roles), span).alias("loss_span"),
    )


def _events_to_changes(events: DataFrame) -> DataFrame:
    kind = F.col("kind")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(2**63 - 1))
    change = F.struct(
        seq.alias("seq"),
        (kind == "delta").alias("appends"),
        (kind == "delete").alias("deletes"),
        sanitize_text().alias("text"),
    )
    return events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        "message_id",
        change.alias("change"),
        F.when(F.col("role").isNotNull(), F.struct(seq, "role")).alias("named"),
        F.when(kind == "regenerate", seq).alias("regenerated"),
    )


def _merge_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge to one change per message and ``extra_keys``. The output can be merged again."""
    grouped = changes.groupBy("conv_id", "message_id", *extra_keys).agg(
        F.sort_array(F.collect_set("change")).alias("changes"),
        F.min("named").alias("named"),
        F.max("regenerated").alias("regenerated"),
    )
    return grouped.withColumn("change", _net_change(F.col("changes"))).drop("changes")


def _merge_changes_by_chunk(changes: DataFrame, stretch_length: int) -> DataFrame:
    chunked = changes.withColumn(
        "stretch", F.floor(F.col("change.seq") / stretch_length)
    )
    return _merge_changes(chunked.repartition("conv_id", "stretch"), "stretch")


def _resolve_messages(changes: DataFrame, cut_every: int | None) -> DataFrame:
    messages = _merge_changes(changes).select(
        "conv_id",
        "message_id",
        F.col("change.seq").alias("opened"),
        F.coalesce("named.role", F.lit("")).alias("role"),
        "change.text",
        "change.deletes",
        "regenerated",
    )
    is_superseded = F.coalesce(F.col("opened") < F.col("earlier"), F.lit(False))
    return (
        _with_preceding_aggregate(messages, F.max, "regenerated", cut_every)
        .filter(~is_superseded & ~F.col("deletes"))
        .drop("deletes", "regenerated", "earlier")
    )


def _net_change(changes: Column) -> Column:
    """Reduce sorted changes to one equivalent change: the last replacement plus later deltas."""
    tail_size = F.array_position(F.reverse(changes["appends"]), False).cast("int")
    effective_changes = F.when(
        tail_size > 0, F.slice(changes, -tail_size, tail_size)
    ).otherwise(changes)
    return let(
        effective_changes,
        lambda effective: F.struct(
            changes[0]["seq"].alias("seq"),
            effective[0]["appends"].alias("appends"),
            effective[0]["deletes"].alias("deletes"),
            F.array_join(effective["text"], "").alias("text"),
        ),
    )


def _with_preceding_aggregate(
    messages: DataFrame,
    agg_fn: Callable[..., Column],
    column: str,
    cut_every: int | None,
) -> DataFrame:
    """Add ``earlier``, the aggregate of ``column`` over the conversation's preceding messages."""
    frame = (Window.unboundedPreceding, -1)
    keys = ["conv_id"]
    df = messages
    if cut_every:
        keys = ["conv_id", "stretch"]
        df = materialize(
            messages.withColumn("stretch", F.floor(F.col("opened") / cut_every))
        )
        chunk_window = (
            Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(*frame)
        )
        # One row per chunk aggregates all preceding chunks. Its null ``opened`` sorts first.
        prefix_aggs = df.groupBy(keys).agg(
            agg_fn(agg_fn(column)).over(chunk_window).alias(column)
        )
        df = df.unionByName(prefix_aggs, allowMissingColumns=True)
    message_window = (
        Window.partitionBy(keys).orderBy("opened", "message_id").rowsBetween(*frame)
    )
    df = df.select(
        *messages.columns, agg_fn(column).over(message_window).alias("earlier")
    )
    return df.filter(F.col("opened").isNotNull())
