"""Chat formatting: a finite-state machine over roles validates turn order and emits text with loss flags.

Implemented entirely in Spark SQL. The state machine processes chunks of a conversation in parallel. It first
evaluates each chunk from every possible entry state, then composes those results and reruns each chunk from its
actual entry state. No task has to hold a whole conversation, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.corpus import sanitized_text

# Error state entered after a turn that the template does not allow. It has no outgoing transitions.
INVALID = "invalid"

TURNS_PER_CHUNK = 128

_ESCAPE = "\\"


@dataclass(frozen=True)
class RoleFormat:
    """The control strings around a turn's text, and whether the model learns to write the text and the closing."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Transition:
    """In `state`, a turn of `role` is allowed, leads to `target`, and is preceded by the control string `lead`."""

    state: str
    role: str
    target: str
    lead: str = ""


@dataclass(frozen=True)
class ChatTemplate:
    """A declarative chat format. Unknown roles use `other`, with the role name and `name_end` before the text."""

    formats: Mapping[str, RoleFormat]
    transitions: tuple[Transition, ...]
    start: str
    complete: tuple[str, ...]
    other: RoleFormat = RoleFormat("[ROLE]", "[/ROLE]")
    name_end: str = "[SAYS]"

    def __post_init__(self) -> None:
        openings = [fmt.opening for fmt in (*self.formats.values(), self.other)]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening of its own.")
        if len({(t.state, t.role) for t in self.transitions}) < len(self.transitions):
            raise ValueError("A state may have only one transition for a role.")
        for control in self.controls:
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(
                    f"The control string {control!r} needs two or more characters and no backslash."
                )
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            if any(
                other.startswith(suffixes) or other != control and other in control
                for other in self.controls
            ):
                raise ValueError(
                    f"The control string {control!r} overlaps one, so turns could not be read back."
                )

    @property
    def controls(self) -> list[str]:
        """All control strings that the template can emit."""
        delimiters = chain.from_iterable(
            (fmt.opening, fmt.closing) for fmt in (*self.formats.values(), self.other)
        )
        return sorted(
            {*delimiters, self.name_end, *(t.lead for t in self.transitions if t.lead)}
        )

    @property
    def states(self) -> list[str]:
        return sorted({self.start, INVALID, *(t.target for t in self.transitions)})


# An optional system turn, then alternating user and assistant turns. Each exchange is a separate sequence.
INSTRUCT = ChatTemplate(
    formats={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANS]", "</s>", learn_text=True),
    },
    transitions=(
        Transition("new", "system", "briefed", lead="<s>"),
        Transition("new", "user", "asked", lead="<s>"),
        Transition("briefed", "user", "asked"),
        Transition("asked", "assistant", "answered"),
        Transition("answered", "user", "asked", lead="<s>"),
    ),
    start="new",
    complete=("answered",),
)


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Double every backslash, and break every control string by a backslash after its first character."""
    patterns = (
        f"{_quote_regex(control[0])}(?={_quote_regex(control[1:])})"
        for control in template.controls
    )
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format each row of `conv_id`, `turn`, `role` and `text` as `segments`, each with a `text` and a `loss` flag.

    Also returns the turn's zero-based `position`, its resulting `state`, and whether the conversation has a `valid`
    turn order and ends in a `complete` state. No rows are dropped: out-of-order turns, null (treated as '') or unknown
    roles, and null or duplicate turn numbers invalidate the conversation but are still formatted. Turns are sorted by
    number, nulls last, then by role and text. Null text is treated as empty, and rows with a null `conv_id` form a
    single conversation.
    """
    turn_number = F.col("turn").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    slot = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        role.alias("role"),
    )
    df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        slot.alias("slot"),
        sanitized_text().alias("text"),
    )

    tie_offset = (
        F.row_number().over(Window.partitionBy("conversation", "slot").orderBy("text"))
        - 1
    )
    return df.join(
        _run_state_machine(df, template).hint("merge"), ["conversation", "slot"]
    ).select(
        "conversation.conv_id",
        (F.col("position") + tie_offset).alias("position"),
        "slot.role",
        _build_segments(
            F.col("before"), F.col("slot.role"), F.col("text"), template
        ).alias("segments"),
        "state",
        (F.col("final") != INVALID).alias("valid"),
        F.col("final").isin(*template.complete).alias("complete"),
    )


def render(formatted_df: DataFrame, turns_per_part: int = TURNS_PER_CHUNK) -> DataFrame:
    """Concatenate the segments from `format_turns` into `text` with `loss_spans` (`start` and `end` in code points).

    Conversations longer than `turns_per_part` turns are split across rows, indexed by a zero-based `part`.
    """

    def add_span(acc: Column, segment: Column) -> Column:
        end = acc["end"] + F.length(segment["text"])
        new_spans = F.array_append(
            acc["spans"], F.struct(acc["end"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("end"),
            F.when(segment["loss"], new_spans).otherwise(acc["spans"]).alias("spans"),
        )

    group_keys = (
        "conv_id",
        F.expr(f"position DIV {turns_per_part} AS part"),
        "valid",
        "complete",
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("position", "segments")))[
        "segments"
    ]
    parts_df = formatted_df.groupBy(*group_keys).agg(
        F.flatten(sorted_segments).alias("segments")
    )
    initial_acc = F.expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    spans = F.aggregate("segments", initial_acc, add_span)["spans"]
    return parts_df.withColumns(
        {"text": F.array_join("segments.text", ""), "loss_spans": spans}
    ).drop("segments")


def read_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse rendered text into an array of turns, each with its `role` and original `text`."""

    def extract_body(turn: Column, fmt: RoleFormat) -> Column:
        return F.substring_index(
            F.substr(turn, F.lit(len(fmt.opening) + 1)), fmt.closing, 1
        )

    def parse_turn(turn: Column) -> Column:
        name, content = (
            F.substring_index(extract_body(turn, template.other), template.name_end, n)
            for n in (1, -1)
        )
        expr = F.when(
            turn.startswith(template.other.opening),
            _turn_struct(unescape(name), unescape(content)),
        )
        for role, fmt in template.formats.items():
            expr = expr.when(
                turn.startswith(fmt.opening),
                _turn_struct(F.lit(role), unescape(extract_body(turn, fmt))),
            )
        return expr

    opening_pattern = "|".join(
        _quote_regex(fmt.opening)
        for fmt in (*template.formats.values(), template.other)
    )
    return F.array_compact(
        F.transform(F.split(text, f"(?={opening_pattern})"), parse_turn)
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the parts of a rendered text that are covered by `loss_spans`."""
    substrings = F.transform(
        loss_spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(F.array_join(substrings, ""))


def audit(rendered_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Parse the output of `render` and compute counts and SHA-256 digests for each conversation.

    `turns_sha256` hashes every turn's role and text, each followed by a newline, and `loss_sha256` hashes the text in
    the loss spans. The digests cannot be computed in parts, so unlike formatting, this requires each conversation to
    fit in one row.
    """
    text = F.col("text")
    loss_text = extract_loss_text(text, F.col("loss_spans"))
    part = F.struct(
        "part", read_turns(text, template).alias("turns"), loss_text.alias("learned")
    )
    grouped_df = rendered_df.groupBy("conv_id", "valid", "complete").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    flat_df = grouped_df.selectExpr(
        "*", "flatten(parts.turns) AS turns", "array_join(parts.learned, '') AS learned"
    )
    return flat_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "valid",
        "complete",
    )


def _run_state_machine(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each slot's `position`, the states `before` and after it, and the conversation's `final` state."""
    slots_df = turns_df.groupBy("conversation", "slot").agg(F.count("*").alias("rows"))
    chunks_df = slots_df.groupBy(
        "conversation", F.expr(f"slot.turn DIV {TURNS_PER_CHUNK} AS stretch")
    ).agg(F.sort_array(F.collect_list(F.struct("slot", "rows"))).alias("slots"))
    is_valid = "entry.rows = 1 AND NOT entry.slot.unnumbered AND NOT entry.slot.turn <=> get(slots, i - 1).slot.turn"
    steps_sql = f"transform(slots, (entry, i) -> struct(entry.slot AS slot, entry.rows AS rows, {is_valid} AS in_place))"
    chunks_df = chunks_df.selectExpr(
        "conversation", "slots[0].slot AS first_slot", f"{steps_sql} AS steps"
    )

    def apply_step(cursor: Column, step: Column) -> Column:
        target = _lookup_transition_field(
            cursor["state"], step["slot"]["role"], template, "target", INVALID
        )
        return _cursor(
            F.when(step["in_place"], target).otherwise(INVALID),
            cursor["position"] + step["rows"],
        )

    def apply_chunk(cursor: Column, chunk: Column) -> Column:
        outcome = chunk["outcomes"][cursor["state"]]
        return _cursor(outcome["state"], cursor["position"] + outcome["position"])

    states = F.array(*map(F.lit, template.states))
    outcomes = F.transform(
        states, lambda state: F.aggregate("steps", _cursor(state, F.lit(0)), apply_step)
    )
    chunk_outcomes = F.collect_list(
        F.struct("first_slot", F.map_from_arrays(states, outcomes).alias("outcomes"))
    )
    sorted_chunks = F.array_sort(
        chunk_outcomes,
        lambda a, b: F.when(a["first_slot"] < b["first_slot"], -1).otherwise(1),
    )
    paths_df = chunks_df.groupBy("conversation").agg(sorted_chunks.alias("stretches"))
    paths_df = paths_df.withColumn(
        "path",
        _scan("stretches", _cursor(F.lit(template.start), F.lit(0)), apply_chunk),
    )
    entry_states_df = paths_df.selectExpr(
        "conversation",
        "element_at(path, -1).state AS final",
        "inline(transform(stretches, (stretch, i) -> struct(stretch.first_slot AS first_slot, path[i] AS entry)))",
    )

    joined_df = chunks_df.join(
        entry_states_df.hint("merge"), ["conversation", "first_slot"]
    )
    fields_sql = "step.slot AS slot, path[i].position AS position, path[i].state AS before, path[i + 1].state AS state"
    return joined_df.withColumn(
        "path", _scan("steps", F.col("entry"), apply_step)
    ).selectExpr(
        "conversation",
        "final",
        f"inline(transform(steps, (step, i) -> struct({fields_sql})))",
    )


def _cursor(state: Column, position: Column) -> Column:
    return F.struct(state.alias("state"), position.cast("long").alias("position"))


def _scan(
    array_col: str, initial: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of `array_col`: `initial`, then the running result of `step_fn` after each element."""

    def append_next(acc: Column, item: Column) -> Column:
        return F.array_append(acc, step_fn(F.element_at(acc, -1), item))

    return F.aggregate(array_col, F.array(initial), append_next)


def _lookup_transition_field(
    state: Column, role: Column, template: ChatTemplate, field: str, default: str
) -> Column:
    cases = (
        F.when((state == t.state) & (role == t.role), getattr(t, field))
        for t in template.transitions
    )
    return F.coalesce(*cases, F.lit(default))


def _build_segments(
    state: Column, role: Column, text: Column, template: ChatTemplate
) -> Column:
    """Build a turn's segments: its opening control strings, escaped text and closing control string."""

    def get_role_field(field: str, default: Column) -> Column:
        cases = (
            F.when(role == name, getattr(fmt, field))
            for name, fmt in template.formats.items()
        )
        return F.coalesce(*cases, default)

    fallback = template.other
    fallback_opening = F.concat(
        F.lit(fallback.opening), escape(role, template), F.lit(template.name_end)
    )
    segments = [
        (
            F.concat(
                _lookup_transition_field(state, role, template, "lead", ""),
                get_role_field("opening", fallback_opening),
            ),
            F.lit(False),
        ),
        (
            escape(text, template),
            get_role_field("learn_text", F.lit(fallback.learn_text)),
        ),
        (
            get_role_field("closing", F.lit(fallback.closing)),
            get_role_field("learn_closing", F.lit(fallback.learn_closing)),
        ),
    ]
    return F.array(
        *(
            F.struct(segment_text.alias("text"), loss.alias("loss"))
            for segment_text, loss in segments
        )
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _quote_regex(text: str) -> str:
    """Return a Java regex that matches `text` literally. `text` must not contain a backslash."""
    return rf"\Q{text}\E"
