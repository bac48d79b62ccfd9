"""Spark expressions that format multimodal chats (text, images, audio, documents) for training.

A turn is a list of typed parts. A visitor renders each part as text or a placeholder, and the chat
template wraps the result in role markers. Text that could be mistaken for a marker or placeholder
is escaped, so the content round-trips exactly through ``parse_turns``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.documents import let

PART = "type string, text string, uri string, width int, height int, seconds double, pages int"
TURNS_PER_SEGMENT = 256
ATTACHMENT_TYPES = ("image", "audio", "document")
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role uses generic markers that include its name: [ROLE]tool[SAYS]...[/ROLE]
ROLE_OPENS = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_ENDS = "[/ROLE]"
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in (*ATTACHMENT_TYPES, "unknown")}
# A control string is escaped by replacing its first character. Ampersands must be escaped first.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPENS,
    ROLE_SAYS,
    ROLE_ENDS,
    *PLACEHOLDERS.values(),
    *ESCAPES.values(),
)


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part. Override a ``visit_`` method to support another model.

    An attachment's placeholder later expands to one token per image patch, or to a fixed number
    per second or page. A missing or invalid size counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as ``type``, ``text``, ``uri`` and ``n_tokens``. A null type means text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        rendered = F.when(part_type == "text", self.visit_text(part))
        for name in ATTACHMENT_TYPES:
            rendered = rendered.when(
                part_type == name, getattr(self, f"visit_{name}")(part)
            )
        return rendered.otherwise(self._placeholder("unknown", part, F.lit(1)))

    def visit_text(self, part: Column) -> Column:
        """Render a text part with its control strings escaped."""
        text = escape(F.coalesce(part["text"], F.lit("")))
        return self._rendered("text", text, F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        columns, rows = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder("image", part, columns * rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens by duration rounded up to whole seconds."""
        return self._placeholder(
            "audio", part, _ceil_or_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens per page."""
        return self._placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )

    def _placeholder(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        return self._rendered(
            part_type, F.lit(PLACEHOLDERS[part_type]), part["uri"], n_tokens
        )

    @staticmethod
    def _rendered(
        part_type: str, text: Column, uri: Column, n_tokens: Column
    ) -> Column:
        return _struct(
            type=F.lit(part_type),
            text=text,
            uri=uri.cast("string"),
            n_tokens=n_tokens.cast("long"),
        )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of parts."""
    return F.array(
        F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(f"struct<{PART}>")
    )


def turn_segment_index(turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return the ``segment`` index of each ``turn`` within its conversation."""
    return F.floor(F.col("turn") / turns_per_segment).alias("segment")


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts`` as an array of ``PART``).

    Returns one row per conversation and ``segment``, which is the turn number divided by
    ``turns_per_segment``: a typical conversation fits in one row, and a very long one is split.
    Each has ``n_turns``, the ``formatted`` string, the ``loss_spans`` (``start``, ``end``, in
    characters) of the assistant's texts, the ``attachments`` in the order of their placeholders
    (``turn``, ``type``, ``uri``, ``start``, ``n_tokens``), and their total ``attachment_tokens``.

    Null texts, parts and roles are treated as empty. Turns with a null number come last, in a null
    segment, and rows with a null ``conv_id`` form one conversation. Ties on turn number are broken
    by role and content, and duplicate rows are kept. Empty input produces no rows.
    """
    role = F.coalesce("role", F.lit(""))
    opening = F.concat(F.lit(ROLE_OPENS), escape(role), F.lit(ROLE_SAYS))
    closing = F.lit(ROLE_ENDS)
    for name, markers in ROLE_MARKERS.items():
        opening = F.when(role == name, markers[0]).otherwise(opening)
        closing = F.when(role == name, markers[1]).otherwise(closing)
    rendered_turns = turns.select(
        "conv_id",
        "turn",
        turn_segment_index(turns_per_segment),
        role.alias("role"),
        opening.alias("opening"),
        closing.alias("closing"),
        F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("parts"),
    )

    segment_keys = ["conv_id", "segment"]
    window = Window.partitionBy(segment_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    text = F.concat("opening", F.concat_ws("", F.col("parts")["text"]), "closing")
    end_offset = F.sum(F.length(text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered_turns.withColumn("end", end_offset).withColumn("text", text)
    parts = _with_start_offsets(
        F.col("parts"), F.col("end") - F.length("text") + F.length("opening")
    )
    with_offsets = with_offsets.withColumn("parts", parts)

    is_assistant = F.col("role") == "assistant"
    loss_spans = F.transform(
        F.filter("parts", lambda part: is_assistant & (part["type"] == "text")),
        lambda part: _struct(
            start=part["start"], end=part["start"] + F.length(part["text"])
        ),
    )
    attachments = F.transform(
        F.filter("parts", lambda part: part["type"] != "text"),
        lambda part: _struct(
            turn=F.col("turn"),
            **{name: part[name] for name in ("type", "uri", "start", "n_tokens")},
        ),
    )
    turn = _struct(
        end=F.col("end"), text=F.col("text"), loss=loss_spans, attached=attachments
    )
    segments = with_offsets.groupBy(segment_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("all")
    )
    segment_attachments = F.flatten("all.attached")
    return segments.select(
        "conv_id",
        "segment",
        F.size("all").cast("long").alias("n_turns"),
        F.concat_ws("", "all.text").alias("formatted"),
        F.flatten("all.loss").alias("loss_spans"),
        segment_attachments.alias("attachments"),
        _array_sum(segment_attachments["n_tokens"]).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted string into each turn's ``role`` and ``text``, preserving placeholders."""
    marker_pairs = (*ROLE_MARKERS.values(), (ROLE_OPENS, ROLE_ENDS))
    turn_pattern = "|".join(
        f"{re.escape(opening)}.*?{re.escape(closing)}"
        for opening, closing in marker_pairs
    )

    def parse_turn(turn: Column) -> Column:
        def strip_markers(opening: str, closing: str) -> Column:
            return F.substring(
                turn, len(opening) + 1, F.length(turn) - len(opening) - len(closing)
            )

        role_and_text = strip_markers(ROLE_OPENS, ROLE_ENDS)
        role, text = (
            F.substring_index(role_and_text, ROLE_SAYS, side) for side in (1, -1)
        )
        for name, markers in ROLE_MARKERS.items():
            role = F.when(turn.startswith(markers[0]), name).otherwise(role)
            text = F.when(
                turn.startswith(markers[0]), strip_markers(*markers)
            ).otherwise(text)
        return _struct(role=unescape(role), text=unescape(text))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(F.substring(formatted, start + 1, end - start))

    return F.concat_ws("", F.transform(loss_spans, extract_span))


def escape(text: Column) -> Column:
    """Escape only control strings, including a trailing prefix the next part could complete."""
    for char, replacement in ESCAPES.items():
        suffixes = [control[1:] for control in CONTROL_STRINGS if control[0] == char]
        truncated = sorted(
            {suffix[:size] for suffix in suffixes for size in range(len(suffix))}
        )
        full_pattern, partial_pattern = (
            "|".join(map(re.escape, group)) for group in (suffixes, truncated)
        )
        text = F.regexp_replace(
            text, rf"\{char}(?={full_pattern}|(?:{partial_pattern})\z)", replacement
        )
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for char, replacement in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(replacement), F.lit(char))
    return text


def _with_start_offsets(parts: Column, base_offset: Column) -> Column:
    """Add a ``start`` offset to each part, with the first part starting at ``base_offset``."""

    def add_offsets(sizes: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: part.withField(
                "start", base_offset + _array_sum(F.slice(sizes, 1, i))
            ),
        )

    return let(F.transform(parts, lambda part: F.length(part["text"])), add_offsets)


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), F.ceil(value)).otherwise(1)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
