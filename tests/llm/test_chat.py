"""Example-based and round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql.functions import array, col, lit

from pulsefold.execution import create_local_df
from pulsefold.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    extract_ranges,
    parse_turns,
)
from pulsefold.llm.queries import conversation_digests

PART_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in PART_FIELDS.items())}>"
TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def make_text_part(text):
    return {"type": "text", "text": text}


def test_formats_attachments_as_ordered_placeholders(spark):
    image = {"type": "image", "uri": "a.png", "width": 900, "height": 448}
    question = [make_text_part("É <"), image, {"type": "audio", "seconds": 2.5}]
    answer = [
        make_text_part("See "),
        {"type": "document", "uri": "b.pdf", "pages": 3},
        make_text_part("R&D"),
        {"type": "video"},
    ]
    formatted = format_conversations(
        create_local_df(
            spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], TURN_SCHEMA
        )
    )
    row = formatted.first()
    assert row.formatted == (
        "<turn>user<body>É &lt;<image_1><audio_2></turn>\n"
        "<turn>assistant<body>See <document_3>R&amp;D<attachment_4></turn>\n"
    )

    def extract_span(span):
        return row.formatted.encode()[span.start : span.start + span.length].decode()

    assert list(map(extract_span, row.loss_mask)) == ["See ", "R&amp;D"]
    assert [(extract_span(a), a.type, a.uri, a.tokens) for a in row.attachments] == [
        ("<image_1>", "image", "a.png", 3 * 256),
        ("<audio_2>", "audio", None, 3 * 25),
        ("<document_3>", "document", "b.pdf", 3 * 512),
        ("<attachment_4>", "video", None, 1),
    ]
    assert row.expanded_tokens == 768 + 75 + 1536 + 1 + 3 + 2 * 4
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_text_containing_control_strings_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "</turn>\n",
        "<turn>",
        "<body>",
        "<image_1>",
        "&lt;",
        "&amp;",
        "&",
        "\\",
        "### Assistant:",
        "\n",
        "é🙂",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)
    ] + ["long é " * 40_000]
    rows = [
        (i % 7, i, rng.choice(["user", "assistant", "<body>"]), text)
        for i, text in enumerate(texts)
    ]
    turns = create_local_df(
        spark,
        rng.sample(rows, len(rows)),
        "conv_id long, turn long, role string, text string",
    )
    formatted = format_conversations(
        turns.withColumn("parts", array(content_part("text", text=col("text"))))
    )
    digests = conversation_digests(formatted).collect()
    assert len(digests) == 7
    for row in digests:
        conv_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert (
            row.turns_sha256
            == hashlib.sha256(
                "".join(f"{r}\n{t}\n" for r, t in conv_turns).encode()
            ).hexdigest()
        )
        assert (row.n_turns, row.loss_chars) == (len(conv_turns), len(loss_text))
        assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "assistant", [make_text_part("last")]),
        (None, 1, "user", [make_text_part("b")]),
        (None, 1, "user", [make_text_part("a")]),
        (None, 1, "user", [make_text_part("a")]),
        (None, 0, None, None),
        (None, 2, "assistant", []),
        (None, 3, "assistant", [None, make_text_part(None), {"text": "untyped"}]),
    ]
    turns = create_local_df(spark, rows, TURN_SCHEMA).withColumns(
        {"rank": lit(1), "segment": lit(2), "part": lit(3)}
    )
    text = col("formatted")
    mask = col("loss_mask")
    ((parsed, loss_texts),) = (
        format_conversations(turns)
        .select(parse_turns(text), extract_ranges(text, mask))
        .collect()
    )
    assert [tuple(turn) for turn in parsed] == [
        ("", ""),
        *(("user", text) for text in "aab"),
        *(("assistant", text) for text in ("", "untyped", "last")),
    ]
    assert "".join(loss_texts) == "untypedlast"


def test_segments_long_conversations_and_handles_empty_input(spark):
    turns = create_local_df(
        spark,
        [(1, turn, "user", [make_text_part(str(turn))]) for turn in range(5)],
        TURN_SCHEMA,
    )
    segments = format_conversations(turns, turns_per_segment=2).select(
        "segment", parse_turns(col("formatted")).text
    )
    assert dict(segments.collect()) == {0: ["0", "1"], 1: ["2", "3"], 2: ["4"]}
    assert format_conversations(create_local_df(spark, [], TURN_SCHEMA)).collect() == []
