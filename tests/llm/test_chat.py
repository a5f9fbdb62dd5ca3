"""Round-trip tests for chat formatting and decoding. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.chat import (
    ChatTokenizer,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_sequences,
)
from slotwise.llm.frames import read_vocabulary_bytes
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.tables import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKERS = ChatTemplate().markers

fragments = st.sampled_from([*MARKERS, "\\", "<", "[", "/s>", "\n", " "]) | st.text(
    max_size=3
)
adversarial_texts = st.lists(fragments, max_size=12).map("".join)


@pytest.fixture(scope="module")
def assembler():
    return ChatTokenizer(
        ChatTemplate(), read_vocabulary_bytes(ChatTemplate().vocabulary)
    )


def expected_digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_content_round_trips_without_marker_injection(assembler, turns):
    token_ids, loss_mask = assembler.splice(
        [segment for turn in turns for segment in assembler.segments(*turn)]
    )
    decoded_turns, loss_text, formatted_text = assembler.read(token_ids, loss_mask)
    assert decoded_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert [formatted_text.count(marker) for marker in MARKERS] == [len(turns)] * 4
    assert not set(token_ids[loss_mask]) & set(assembler.reserved.values())


def test_train_on_end_includes_end_marker_in_loss_mask():
    tokenizer = ChatTokenizer(
        ChatTemplate(train_on_end=True),
        read_vocabulary_bytes(ChatTemplate().vocabulary),
    )
    token_ids, loss_mask = tokenizer.splice(
        [
            *tokenizer.segments("user", "Hi </s>"),
            *tokenizer.segments("assistant", "Hello"),
        ]
    )
    assert (
        tokenizer.read(token_ids, loss_mask)[2]
        == r"<s>[INST]user[/INST]Hi <\/s></s><s>[INST]assistant[/INST]Hello</s>"
    )
    assert tokenizer.encoding.decode(token_ids[loss_mask].tolist()) == "Hello</s>"


def test_handles_nulls_duplicate_turns_and_long_text(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", None),
        (1, -1, None, "first"),
        (None, 0, "assistant", long_text),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "assistant", "c"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, rows), "section", "input_ids"
        )
    )
    expected = [
        expected_digests(1, [("", "first"), ("assistant", ""), ("user", "last")]),
        expected_digests(
            2, [("assistant", "c"), ("assistant", "c"), ("user", "a"), ("user", "b")]
        ),
        expected_digests(None, [("assistant", long_text)]),
    ]
    assert_same_rows(
        compute_conversation_digests(decode_sequences(formatted_df)).drop(
            "formatted_chars"
        ),
        expected,
    )
    assert (
        compute_conversation_digests(
            decode_sequences(format_conversations(make_df(spark, TURNS_SCHEMA, [])))
        ).collect()
        == []
    )


def test_splits_long_conversation_into_bounded_rows_without_data_loss(spark):
    turns = [
        (("user", "assistant")[turn_no % 2], f"turn {turn_no}")
        for turn_no in range(3_000)
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(7, turn_no, *turn) for turn_no, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(turns_df, section_turns=500, part_tokens=1_000)
    num_sections, max_tokens = formatted_df.selectExpr(
        "count(distinct section)", "max(size(input_ids))"
    ).first()
    assert num_sections == 6
    assert max_tokens < 1_020
    assert_same_rows(
        compute_conversation_digests(decode_sequences(formatted_df)).drop(
            "formatted_chars"
        ),
        [expected_digests(7, turns)],
    )


def test_is_whole_is_set_only_for_single_row_conversations(spark):
    # Cases: single row; two sections; null or negative turn number; two parts; missing first section.
    turn_numbers = {
        1: [0, 3],
        2: [0, 4],
        3: [0, None],
        4: [-1, 0],
        5: [0, 1, 2],
        6: [4, 8],
        None: [0, 4],
    }
    conversations = {
        conv_id: [("assistant", f"turn {i}") for i in range(len(numbers))]
        for conv_id, numbers in turn_numbers.items()
    }
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id in turn_numbers
        for turn_no, turn in zip(turn_numbers[conv_id], conversations[conv_id])
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), section_turns=4, part_tokens=12
    )
    assert_same_rows(formatted_df.where("is_whole").select("conv_id"), [(1,)])
    decoded_df = decode_sequences(formatted_df.repartition(5))
    assert_same_rows(
        compute_conversation_digests(decoded_df).drop("formatted_chars"),
        [expected_digests(*conv) for conv in conversations.items()],
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(end="\n")
