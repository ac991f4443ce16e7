"""Chat formatting for turns made of typed content parts, in built-in functions only.

A turn is written as ``<turn>role<body>content</turn>`` and a line break. An attachment leaves a numbered
placeholder such as ``<image_1>``. In roles and texts ``&`` becomes ``&amp;`` and ``<`` becomes ``&lt;``, so every
``<`` of the output starts a control string and no text can pose as one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from pulsefold.llm.expressions import let

TURN_START = "<turn>"
BODY_START = "<body>"
TURN_END = "</turn>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **fields: Column | str | float) -> Column:
    """A part of the given type, such as ``content_part("image", uri=..., width=..., height=...)``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"A content part has no {', '.join(sorted(unknown))}.")
    values = {"type": kind} | fields
    return struct(
        *(
            lit(values.get(name)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Make a text safe to put between control strings; null becomes empty."""
    return replace(
        replace(coalesce(text, lit("")), lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
    )


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each type of part into its text in the output and the number of tokens it expands to.

    Set the costs to those of your model, or override a ``visit_`` method. Text tokens are estimated from bytes.
    An attachment of unknown size counts as one tile, second or page, and one of an unknown type as one token.
    """

    bytes_per_token: int = 4
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column, number: Column) -> Column:
        """Dispatch on the part's type. ``number`` counts the conversation's attachments up to this one."""
        return (
            when(_is_text(part), self.visit_text(part))
            .when(part.type == "image", self.visit_image(part, number))
            .when(part.type == "audio", self.visit_audio(part, number))
            .when(part.type == "document", self.visit_document(part, number))
            .otherwise(_placeholder("attachment", number, lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """A text stands for itself, escaped."""
        return _flattened_part(
            escape(part.text),
            ceil(coalesce(octet_length(part.text), lit(0)) / self.bytes_per_token),
        )

    def visit_image(self, part: Column, number: Column) -> Column:
        """An image expands to the tiles that cover it."""
        tiles = _ceil_at_least_one(part.width / self.tile_pixels) * _ceil_at_least_one(
            part.height / self.tile_pixels
        )
        return _placeholder("image", number, tiles * self.tokens_per_tile)

    def visit_audio(self, part: Column, number: Column) -> Column:
        """A recording expands with every second begun."""
        return _placeholder(
            "audio", number, _ceil_at_least_one(part.seconds) * self.tokens_per_second
        )

    def visit_document(self, part: Column, number: Column) -> Column:
        """A document expands with every page."""
        return _placeholder(
            "document", number, _ceil_at_least_one(part.pages) * self.tokens_per_page
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    learned_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Write each conversation as one text, in one shuffle. Reads ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_mask`` (the ranges of the text parts of
    ``learned_role``), ``attachments`` (number, type, uri, range and tokens of each placeholder) and
    ``expanded_tokens``. Ranges are a ``start`` from 0 and a ``length``, in UTF-8 bytes. A row has to fit in memory:
    give ``turns_per_segment`` to divide endless conversations, by turn number, into rows that are formatted apart.

    Turns are ordered by number, null last, then by role and content; repeated rows are separate turns. A null
    role, text, part or list of parts is empty, a part without a type is text, and null ids form one conversation.
    """
    segment = (
        lit(0) if turns_per_segment is None else floor(col("turn") / turns_per_segment)
    )
    conversation = Window.partitionBy("conv_id", "segment")
    rank = row_number().over(
        conversation.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    ordered = turns.select(
        "conv_id", segment.cast("long").alias("segment"), "turn", "role", "parts"
    )
    ordered = ordered.withColumns({"rank": rank, "n_parts": size("parts")})
    parts = ordered.select("*", posexplode_outer("parts").alias("place", "part")).drop(
        "parts"
    )

    so_far = conversation.orderBy("rank", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part, place = col("part"), col("place")
    opens = place.isNull() | (place == 0)
    closes = place.isNull() | (place == col("n_parts") - 1)
    header = concat(lit(TURN_START), escape(col("role")), lit(BODY_START))
    flat = parts.withColumn(
        "number", count_if(~_is_text(part)).over(so_far)
    ).withColumns(
        {
            "before": when(opens, header).otherwise(""),
            "flat": visitor.visit(part, col("number")),
            "after": when(closes, TURN_END).otherwise(""),
            # A turn's three control strings and its role count one token each.
            "frame_tokens": 4 * opens.cast("int"),
        }
    )
    written = concat("before", "flat.text", "after")
    length = octet_length("flat.text").cast("long")
    start = F.sum(octet_length(written)).over(so_far) - octet_length("after") - length
    placed = flat.withColumns({"written": written, "start": start, "length": length})

    def in_order(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    reference = ("number", "part.type", "part.uri", "start", "length", "flat.tokens")
    return placed.groupBy("conv_id", "segment").agg(
        array_join(in_order(lit(True), "rank", "place", "written").written, "").alias(
            "formatted"
        ),
        in_order(
            _is_text(part) & (col("role") == learned_role), "start", "length"
        ).alias("loss_mask"),
        in_order(~_is_text(part), *reference).alias("attachments"),
        F.sum(col("flat.tokens") + col("frame_tokens")).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation, unescaped and without placeholders."""

    def read(sides: Column) -> Column:
        role, text = (
            unescape(regexp_replace(sides[side], "<[^>]*>", "")) for side in (0, 1)
        )
        return struct(role.alias("role"), text.alias("text"))

    turns = array_remove(split(formatted, TURN_END), "")
    return transform(turns, lambda turn: let(split(turn, BODY_START), read))


def extract_ranges(formatted: Column, ranges: Column) -> Column:
    """The unescaped text of each range of a formatted conversation, such as those of its loss mask."""

    def read(data: Column) -> Column:
        return transform(
            ranges,
            lambda span: unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        )

    return let(formatted.cast("binary"), read)


def _is_text(part: Column) -> Column:
    return coalesce(part.type, lit("text")) == "text"


def _ceil_at_least_one(amount: Column) -> Column:
    return greatest(ceil(amount).try_cast("int"), lit(1)).cast("long")


def _flattened_part(text: Column, tokens: Column) -> Column:
    return struct(text.alias("text"), tokens.cast("long").alias("tokens"))


def _placeholder(kind: str, number: Column, tokens: Column) -> Column:
    return _flattened_part(
        concat(lit(f"<{kind}_"), number.cast("string"), lit(">")), tokens
    )
