"""Render conversations as training text that is verified to parse back into the same turns.

Only column expressions are used. Each turn is rendered, parsed and compared with its source, with
progressively stricter escaping until the round trip succeeds. Text that does not conflict with the
template is therefore left unchanged.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    get,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.corpus import let, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin``, then each turn's text between its role's delimiters in ``marks``.

    Roles missing from ``marks`` are written by name, using the delimiters in ``other``: before the
    role, between role and text, and after the text. Characters are escaped as ``&#<code point>;``.
    """

    begin: str
    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        delimiters = self._controls
        if any(not delim or delim[0] in "&#;0123456789" for delim in delimiters):
            raise ValueError(
                "A mark cannot be empty or start with a character used for escaping"
            )
        if any(
            sum(opener in delim for delim in delimiters) > 1 for opener in self._openers
        ):
            raise ValueError(
                "A mark that opens a turn cannot occur within another mark"
            )

    @property
    def _openers(self) -> list[str]:
        return [*(opener for opener, _ in self.marks.values()), self.other[0]]

    @property
    def _controls(self) -> list[str]:
        return [
            self.begin,
            *(delim for pair in self.marks.values() for delim in pair),
            *self.other,
        ]

    @property
    def _escapes(self) -> dict[str, str]:
        """Escape sequences for the ampersand, then for the first character of each delimiter."""
        return {delim[0]: f"&#{ord(delim[0])};" for delim in ["&", *self._controls]}

    def escape_conflicts(self, text: Column) -> Column:
        """Escape only the first character of each delimiter or escape sequence in the text."""
        for reserved in [*self._escapes.values(), *self._controls]:
            escaped = self._escapes[reserved[0]] + reserved[1:]
            text = replace(text, lit(reserved), lit(escaped))
        return text

    def escape_all(self, text: Column) -> Column:
        """Escape every character that could start a delimiter, even one completed by later text."""
        for character, escaped in self._escapes.items():
            text = replace(text, lit(character), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for character, escaped in reversed(self._escapes.items()):
            text = replace(text, lit(escaped), lit(character))
        return text

    def frame(self, role: Column, escaped_role: Column, body: Column) -> Column:
        """Render a turn as an array of three strings: prefix, body and suffix."""
        before, between, after = map(lit, self.other)
        role_cases = (
            when(role == name, array(lit(opener), body, lit(closer)))
            for name, (opener, closer) in self.marks.items()
        )
        return coalesce(
            *role_cases, array(concat(before, escaped_role, between), body, after)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into the unescaped ``role`` and ``text`` of each turn.

        A malformed turn is null, and so is the whole array if anything but ``begin`` precedes the
        first turn.
        """

        def parse_turns(segments: Column) -> Column:
            parsed = transform(F.slice(segments, 2, size(segments)), self._parse_turn)
            return when(segments[0] == self.begin, parsed)

        return let(
            split(formatted, f"(?={_build_alternation_pattern(self._openers)})"),
            parse_turns,
        )

    def _parse_turn(self, segment: Column) -> Column:
        def build_turn(role: Column, body: Column) -> Column:
            return struct(role.alias("role"), self.unescape(body).alias("text"))

        def parse_fields(fields: Column) -> Column:
            first, second = get(fields, 1), get(fields, 2)
            before, between, after = map(lit, self.other)
            role_cases = (
                when(
                    segment == concat(lit(start), first, lit(end)),
                    build_turn(lit(role), first),
                )
                for role, (start, end) in self.marks.items()
            )
            is_other_role = segment == concat(before, first, between, second, after)
            return coalesce(
                *role_cases,
                when(is_other_role, build_turn(self.unescape(first), second)),
            )

        return let(
            split(segment, _build_alternation_pattern(self._controls)), parse_fields
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    target_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``formatted``, ``escaped_turns`` and ``loss_mask``. The mask holds the
    zero-based ``start`` and the ``size``, in UTF-8 bytes, of each text from ``target_role``.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are all
    rendered. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Turns are rendered and validated before the single
    shuffle, which is only needed to concatenate them.

    Each conversation becomes one value, which must fit in a task's memory. For very long
    conversations, set ``turns_per_part``: each range of that many turn numbers then becomes a
    separate row, numbered by ``part``.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    source = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    )
    rendered = source.withColumn("parts", _render_round_trip_safe(template))
    body = col("parts")[1]
    compact = rendered.withColumn("text", nullif("text", body))

    group_keys = ["conv_id"]
    if turns_per_part:
        compact = compact.withColumn("part", floor(col("turn") / turns_per_part))
        group_keys.append("part")

    order = [asc_nulls_last("turn"), "role", coalesce("text", body)]
    window = (
        Window.partitionBy(group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_size, body_size, suffix_size = (
        octet_length(col("parts")[i]) for i in range(3)
    )
    end = F.sum(prefix_size + body_size + suffix_size).over(window) + len(
        template.begin.encode()
    )
    with_offsets = compact.withColumn("start", end - suffix_size - body_size)

    sorted_turns = sort_array(collect_list(struct("start", "parts")))
    loss_span = when(
        col("role") == target_role, struct("start", body_size.alias("size"))
    )
    return with_offsets.groupBy(group_keys).agg(
        concat_ws("", lit(template.begin), flatten(sorted_turns["parts"])).alias(
            "formatted"
        ),
        count("text").alias("escaped_turns"),
        sort_array(collect_list(loss_span)).alias("loss_mask"),
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the training targets: the unescaped text of each span in the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return template.unescape(
            substring(data, span["start"] + 1, span["size"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda data: transform(loss_mask, lambda span: extract_span(data, span)),
    )


def _render_round_trip_safe(template: ChatTemplate) -> Column:
    """Render a row's turn with the least escaping that parses back to exactly that turn."""
    role, text = col("role"), col("text")

    def keep_if_round_trips(parts: Column) -> Column:
        parsed = template.parse(concat_ws("", lit(template.begin), parts))
        return when(parsed == array(struct(role, text)), parts)

    candidates = [
        let(template.frame(role, escape(role), escape(text)), keep_if_round_trips)
        for escape in (lambda x: x, template.escape_conflicts, template.escape_all)
    ]
    return coalesce(*candidates, raise_error("The chat template's marks are ambiguous"))


def _build_alternation_pattern(delimiters: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(delimiters, key=len, reverse=True)))
