"""Apply a chat template to conversations for fine-tuning: role markers, escaped text and a loss mask.

The template also defines a finite-state machine whose state is the previous turn's role. Each turn is a
transition, and disallowed transitions are reported as validation errors. A turn therefore depends only on
the previous one, so a very long conversation can be formatted across many tasks.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice, product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    regexp_replace,
    replace,
    row_number,
    struct,
    when,
)

from spendspark.functions.columns import any_of, make_struct
from spendspark.functions.text import null_to_empty
from spendspark.llm.corpus import Batches, Columns, map_batches
from spendspark.operators.grouping import with_preceding_aggregates
from spendspark.scratch import materialize_for_join

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096

# The state carried over from the previous turn. Turns are sorted by these columns, then by text.
_STATE_COLUMNS = ("unnumbered", "turn", "role")


@dataclass(frozen=True)
class Role:
    """A chat role: its turn markers, the roles allowed to follow it, and whether it contributes to the loss."""

    name: str
    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the roles, which may appear ``first`` and ``last``, and the conversation start marker.

    A turn with an unknown role is rendered as its role name and text, delimited by the three ``other_markers``.
    With ``loss_on_closing``, the loss mask also covers a trained turn's closing marker, so the model learns to stop.

    Text is escaped by doubling backslashes and inserting one after the first character of every marker.
    This is reversible and prevents text from injecting a turn.
    """

    roles: tuple[Role, ...] = (
        Role("system", "<<SYS>>", "<</SYS>>", followed_by=("user",)),
        Role("user", "[INST]", "[/INST]", followed_by=("assistant",)),
        Role("assistant", "[REPLY]", "</s>", followed_by=("user", "tool"), loss=True),
        Role("tool", "[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    )
    first: tuple[str, ...] = ("system", "user")
    last: tuple[str, ...] = ("assistant",)
    start_marker: str = "<s>"
    other_markers: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    loss_on_closing: bool = False

    def __post_init__(self):
        openings = [
            self.start_marker,
            *self.other_markers[:2],
            *(role.opening for role in self.roles),
        ]
        if len(set(openings)) < len(openings) or set(openings) & self.closings:
            raise ValueError("every opening marker must differ from all other markers")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        for left, right in product(self.markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @cached_property
    def closings(self) -> set[str]:
        """The markers that end a turn."""
        return {self.other_markers[2], *(role.closing for role in self.roles)}

    @cached_property
    def markers(self) -> list[str]:
        """All marker strings, sorted."""
        return sorted(
            {
                self.start_marker,
                *self.other_markers,
                *self.closings,
                *(role.opening for role in self.roles),
            }
        )

    @cached_property
    def any_marker(self) -> str:
        """A regex that matches any marker, valid in both Python and Spark."""
        return "|".join(map(re.escape, self.markers))


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")),
        f"(?s)(?={template.any_marker})(.)",
        r"$1\\",
    )


def unescape_markers(text: str) -> str:
    """Reverse the template's escaping and return the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return make_struct(text=lit(text), loss=lit(loss))

    text, (before_name, before_text, after_text) = (
        _escape_markers(col("text"), template),
        template.other_markers,
    )
    turn = array(
        *map(
            make_segment,
            (
                before_name,
                _escape_markers(col("role"), template),
                before_text,
                text,
                after_text,
            ),
        )
    )
    for role in template.roles:
        closing = make_segment(role.closing, role.loss and template.loss_on_closing)
        role_segments = array(
            make_segment(role.opening), make_segment(text, role.loss), closing
        )
        turn = when(col("role") == role.name, role_segments).otherwise(turn)
    return concat(
        array_repeat(
            make_segment(template.start_marker), isnull("previous").cast("int")
        ),
        turn,
    )


def _turn_validation_error(template: ChatTemplate) -> Column:
    role = col("role")
    previous_role = col("previous.role")
    is_valid_transition = any_of(
        (previous_role == spec.name) & role.isin(*spec.followed_by)
        for spec in template.roles
    )
    is_allowed = when(isnull("previous"), role.isin(*template.first)).otherwise(
        is_valid_transition
    )
    return (
        when(~role.isin(*(spec.name for spec in template.roles)), "unknown_role")
        .when(isnull("turn"), "no_turn_number")
        .when(col("turn") == col("previous.turn"), "repeated_turn")
        .when(~is_allowed, "out_of_order")
    )


def _add_previous_state_windowed(turns: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*_STATE_COLUMNS, "text")
    position = row_number().over(window).cast("long") - 1
    previous = lag(struct(*_STATE_COLUMNS)).over(window)
    return turns.withColumns({"position": position, "previous": previous})


def _add_previous_state_sliced(turns: DataFrame) -> DataFrame:
    aggregates = {
        "position": (F.sum, lit(1)),
        "previous": (F.max, struct(*_STATE_COLUMNS)),
    }
    return with_preceding_aggregates(
        turns, ["conv_id"], [*_STATE_COLUMNS, "text"], aggregates
    ).fillna({"position": 0})


def _add_previous_state(turns: DataFrame, task_turns: int) -> DataFrame:
    """Add each turn's ``position`` and ``previous`` state. Only long conversations incur the slicing overhead."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = materialize_for_join(
        turn_counts.where(col("count") > task_turns).select("long_id")
    )
    if long_ids.isEmpty():
        return _add_previous_state_windowed(turns)
    short_df, long_df = (
        turns.join(long_ids, expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    return _add_previous_state_windowed(short_df).unionByName(
        _add_previous_state_sliced(long_df)
    )


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    task_turns: int = 4096,
) -> DataFrame:
    """Return each turn with its zero-based ``position``, ``problem`` if any, and (text, loss) ``segments``.

    ``conversations`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Concatenating a conversation's
    segments by position gives its formatted text. All rows are formatted, including duplicate and invalid ones.
    A null text or role is treated as empty, and rows with a null ``conv_id`` form a single conversation. Rows
    are ordered by turn, nulls last, with ties broken by role and then text.

    Conversations with more than ``task_turns`` rows are split across tasks, which does not affect the result.
    """
    id_columns = [col(name).cast("long") for name in ("conv_id", "turn")]
    turns = conversations.select(
        *id_columns, *(null_to_empty(name).alias(name) for name in ("role", "text"))
    )
    return _add_previous_state(
        turns.withColumn("unnumbered", isnull("turn")), task_turns
    ).select(
        "conv_id",
        "position",
        "turn",
        "role",
        _turn_validation_error(template).alias("problem"),
        _build_segments(template).alias("segments"),
    )


def summarize_validation(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each conversation's first ``problem``: a turn error, 'unfinished' for an invalid last role, or null."""
    first_problem = min_by("problem", when(isnotnull("problem"), col("position")))
    unfinished = when(~max_by("role", "position").isin(*template.last), "unfinished")
    return formatted.groupBy("conv_id").agg(
        coalesce(first_problem, unfinished).alias("problem")
    )


def validate_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run ``summarize_validation`` on unformatted conversations. Text cannot affect the result, so it is not read."""
    return summarize_validation(
        format_turns(conversations.withColumn("text", lit("")), template), template
    )


def parse_turns(
    text: str, template: ChatTemplate = ChatTemplate()
) -> Iterator[tuple[str, str]]:
    """Parse formatted text using only its markers, yielding each turn's role and original text."""
    parts = re.split(f"({template.any_marker})", text)
    roles = {role.opening: role.name for role in template.roles}
    current_role = None
    for content, marker in zip(parts[:-1:2], parts[1::2], strict=True):
        if marker in template.closings:
            yield current_role, unescape_markers(content)
        current_role = (
            unescape_markers(content)
            if marker == template.other_markers[1]
            else roles.get(marker)
        )


def _digest_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn in turns:
        text = "".join(segment["text"] for segment in turn["segments"])
        for role, content in parse_turns(text, template):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape_markers(segment["text"])
            for segment in turn["segments"]
            if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted turns and compute per-conversation digests for verifying that formatting is lossless.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. Partial SHA-256 hashes cannot be merged,
    so each conversation is streamed through a single task that holds one batch of turns in memory at a time.
    """
    column_names = [field.split()[0] for field in _DIGEST_SCHEMA.split(",")]

    def digest_partition(batches: Batches) -> Iterator[Columns]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation, template)
            for conversation in groupby(turns, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield dict(zip(column_names, zip(*chunk, strict=True), strict=True))

    partitioned = formatted.select("conv_id", "position", "segments").repartition(
        "conv_id"
    )
    return map_batches(
        partitioned.sortWithinPartitions("conv_id", "position"),
        digest_partition,
        _DIGEST_SCHEMA,
    )
