"""All conversations written out here are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sitewatch.llm import chat
from sitewatch.llm.chat_template import ChatTemplate, ConversationFlattener, TokenCosts
from sitewatch.llm.queries import formatted_chat_digests, read_table
from tests.support.tables import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROUND_TRIP_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"

fragments = st.sampled_from(
    [*ChatTemplate().controls, "\\", "<", "[", "/s>", "INST]", "é𠀋", "\n"]
)
adversarial_texts = st.lists(fragments, max_size=6).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


@given(st.lists(st.tuples(roles, adversarial_texts, adversarial_texts), max_size=4))
@settings(deadline=None, max_examples=300, database=None)
def test_escaping_prevents_turn_injection_across_parts(turns):
    template = ChatTemplate()
    flattener = ConversationFlattener(template, TokenCosts(), frozenset(["assistant"]))
    for role, *texts in turns:
        flattener.visit_turn(role, [{"kind": "text", "text": text} for text in texts])
    formatted = "".join(flattener.pieces)
    assert list(template.read_turns(formatted)) == [
        (role, a + b) for role, a, b in turns
    ]
    assert formatted.count("</s>") == sum(role == "assistant" for role, *_ in turns)
    assert "<image_" not in formatted


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(begin="[INST")


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"kind": "text", "text": "what is <image_1>"},
        {"kind": "image", "uri": "cat.png", "width": 449, "height": 448},
        None,
        {"kind": "audio", "uri": "purr.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"kind": "text", "text": "see"},
        {"kind": "document", "uri": "cats.pdf", "pages": 3},
        {"kind": "hologram", "text": "ok"},
        {"kind": "audio", "seconds": float("nan")},
    ]
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "tool", None),
        ],
        f"conv_id long, turn long, role string, parts {chat.PARTS_SCHEMA}",
    )
    (segment,) = chat.format_conversations(turns).collect()
    assert segment.text == (
        r"<s>[INST]what is <\image_1><image_1><audio_2>[/INST]"
        "[REPLY]see<document_3>ok<audio_4></s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [segment.text[start:stop] for start, stop in segment.loss_spans] == [
        "see",
        "ok",
    ]
    expected_costs = [
        ("cat.png", 512),
        ("purr.wav", 51),
        ("cats.pdf", 1536),
        (None, 25),
    ]
    assert [
        (attachment.uri, attachment.tokens) for attachment in segment.attachments
    ] == expected_costs
    for attachment in segment.attachments:
        assert segment.text.startswith(
            f"<{attachment.kind}_{attachment.number}>", attachment.start
        )
    assert segment.n_tokens == 7 + 5 + 512 + 51 + 1536 + 25


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    assert_rows(
        formatted_chat_digests(turns).select(*ROUND_TRIP_COLUMNS),
        list(expected_digests(turns.collect())),
    )


def test_edge_case_and_long_conversations_round_trip_in_bounded_segments(spark):
    rows = [
        (1, n - 20, ("user", "assistant")[n % 2], f"turn {n} </s>\\")
        for n in range(300)
    ]
    rows += [(1, None, "assistant", "last"), (2, 0, "assistant", "𠀋" * 200_000)]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, None, None),
        (None, None, None, None),
    ]
    rows += [(3, 1, "assistant", "twice")] * 2
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"parts": chat.text_parts("text"), "block": lit("extra"), "piece": lit("extra")}
    )
    segments = chat.format_conversations(turns, block_turns=50, piece_chars=400)
    assert max(len(row.text) for row in segments.filter("conv_id = 1").collect()) < 450
    assert_rows(
        chat.digest_conversations(segments).select(*ROUND_TRIP_COLUMNS),
        list(expected_digests(rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert formatted_chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0


def test_invalid_bytes_become_replacement_characters(spark):
    # Synthetic row whose role and text both end in a truncated UTF-8 sequence.
    turns = spark.sql(
        "SELECT 1 conv_id, 0 turn, string(X'75C3') role, string(X'6869C3') text"
    )
    expected = expected_digests([(1, 0, "u\ufffd", "hi\ufffd")])
    assert_rows(
        formatted_chat_digests(turns).select(*ROUND_TRIP_COLUMNS), list(expected)
    )
