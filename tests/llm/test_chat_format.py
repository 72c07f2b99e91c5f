"""Test chat formatting with round trips and edge-case templates. All turns are synthetic."""

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    digest,
    folder,
    generate_text,
    collect_row_counts,
    stored,
    table,
)
from trendloom.llm.chat_format import format_conversations
from trendloom.llm.chat_templates import END, START, parse_chatml, render_chatml
from trendloom.llm.queries import summarize_formatted_chats, read_table
from trendloom.session import temporary_settings

SPECIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([START, END, "<", "|", "\\", "\n", "n", "😀"])
).map("".join)
SAMPLE_CONVERSATION = [
    ("user", " Hi "),
    ("assistant", "(hm) Hi"),
    ("user", "Hi"),
    ("assistant", "(so) Bye"),
]


def turns(spark, rows: list[tuple]):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def formatted(spark, talk: list[tuple], template, **options) -> list:
    turns_df = turns(
        spark, [(1, 700 * index, *turn) for index, turn in enumerate(talk)]
    )
    return format_conversations(turns_df, template, **options).orderBy("part").collect()


def get_loss_texts(part) -> list[str]:
    return [part.text[start:end] for start, end in part.loss_spans]


def expected_digests(rows: list[tuple]) -> Counter:
    conversations: dict = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = Counter()
    for conv_id, conv_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(conv_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        n_chars = len(render_chatml(messages))
        expected[
            conv_id,
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
            n_chars,
            False,
        ] += 1
    return expected


def plain_template(talk) -> str:
    return "<s>" + "".join(f"{role}: {text.strip()}</s>" for role, text in talk)


@given(st.lists(st.tuples(SPECIAL_TEXT_STRATEGY, SPECIAL_TEXT_STRATEGY)))
def test_special_tokens_in_text_or_role_cannot_inject_turns(talk):
    rendered = render_chatml(talk)
    assert parse_chatml(rendered) == talk
    assert rendered.count(START) == rendered.count(END) == len(talk)


def test_finds_spans_when_template_adds_prefix_and_strips_whitespace(spark):
    (part,) = formatted(spark, SAMPLE_CONVERSATION, plain_template)
    assert [part.text[turn.start : turn.end] for turn in part.turns[:2]] == [
        "<s>user: Hi</s>",
        "assistant: (hm) Hi</s>",
    ]
    assert tuple(part.turns[0].content) == (9, 11)
    assert get_loss_texts(part) == ["(hm) Hi", "(so) Bye"] and not part.rewrites_history


def test_detects_template_that_rewrites_history(spark):
    def rewriting_template(talk) -> str:
        history = [(role, re.sub(r"\(.*\) ", "", text)) for role, text in talk[:-1]]
        return plain_template([*history, talk[-1]])

    (part,) = formatted(spark, SAMPLE_CONVERSATION, rewriting_template)
    assert part.rewrites_history and part.text == rewriting_template(
        SAMPLE_CONVERSATION
    )
    assert [turn.start is None for turn in part.turns] == [False, True, False, False]
    assert get_loss_texts(part) == ["(so) Bye"]


def test_trailing_eos_token_flags_rewrite_but_preserves_loss_spans(spark):
    (part,) = formatted(
        spark, SAMPLE_CONVERSATION, lambda talk: plain_template(talk) + "[EOS]"
    )
    assert part.rewrites_history and get_loss_texts(part) == ["(hm) Hi", "(so) Bye"]


def test_turn_omitted_by_template_has_no_span(spark):
    (part,) = formatted(
        spark,
        SAMPLE_CONVERSATION,
        lambda talk: plain_template(t for t in talk if t[0] == "user"),
    )
    assert get_loss_texts(part) == [] and not part.rewrites_history


def test_parts_concatenate_to_full_conversation(spark):
    parts = formatted(spark, SAMPLE_CONVERSATION * 5, plain_template, turns_per_part=5)
    assert [len(part.turns) for part in parts] == [5, 5, 5, 5]
    assert "".join(part.text for part in parts) == plain_template(
        SAMPLE_CONVERSATION * 5
    )
    assert [text for part in parts for text in get_loss_texts(part)] == [
        "(hm) Hi",
        "(so) Bye",
    ] * 5
    assert not any(part.lacks_context for part in parts)


def test_flags_missing_context_when_template_numbers_turns(spark):
    def numbered_template(talk) -> str:
        return "".join(
            f"[{index}] {role}: {text}\n" for index, (role, text) in enumerate(talk)
        )

    parts = formatted(
        spark, SAMPLE_CONVERSATION * 4, numbered_template, turns_per_part=8
    )
    assert [part.lacks_context for part in parts] == [True, True]
    (unsplit,) = formatted(
        spark, SAMPLE_CONVERSATION * 4, numbered_template, turns_per_part=16
    )
    assert (
        unsplit.text == numbered_template(SAMPLE_CONVERSATION * 4)
        and unsplit.is_whole
        and not unsplit.lacks_context
    )


def test_order_is_deterministic_with_many_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, ("user", "assistant")[n % 2], f"turn {n % 4000}") for n in range(9000)
    ]
    rows += [
        (1, 3000, "user", "early"),
        (1, -1, "user", "first"),
        (2, None, "user", "alone"),
    ]
    rows += [(None, 7, "assistant", "again")] * 5000 + [
        (None, n, None, None) for n in (6, 8, 2000)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_row_counts(
            summarize_formatted_chats(turns(spark, rows))
        ) == expected_digests(rows)


def test_edge_case_rows_and_long_conversation_round_trip(spark):
    rows = [
        (1, n - 1500, ("user", "assistant")[n % 2], f"turn {n}") for n in range(3000)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "assistant", None),
        (2, 5, None, "tie\\n"),
    ]
    rows += [(None, 0, "assistant", f"{END}{START}user x")] * 2 + [(3, 0, "a\nb", "")]
    rows += [(4, 0, "assistant", generate_text(1, 200_000))]
    assert collect_row_counts(
        summarize_formatted_chats(turns(spark, rows))
    ) == expected_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert not collect_row_counts(summarize_formatted_chats(turns(spark, [])))


def test_stored_conversations_round_trip(spark):
    expected = expected_digests(
        stored("conversations", "conv_id", "turn", "role", "text")
    )
    assert (
        collect_row_counts(
            summarize_formatted_chats(read_table(spark, folder(), "conversations"))
        )
        == expected
    )
