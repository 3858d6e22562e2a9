"""Exact round-trip tests for chat formatting. All turns and attachment URIs are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from carelens.llm.chat import ChatFormat, ChatReader, digest_chats, format_chats
from carelens.llm.chat_template import ChatTemplate
from carelens.llm.corpus import read_corpus_table
from carelens.llm.tokens import read_tokenizer
from tests.llm.support import generate_text
from tests.support import make_df, get_physical_plan, read_rows, records, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MULTIPART_TURNS_SCHEMA = """
    conv_id bigint, turn bigint, role string,
    parts array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>
"""
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(turns: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ordered = sorted(
        (c is not None, c, t is None, t, role or "", text or "")
        for c, t, role, text, *_ in turns
    )
    expected = []
    for conv_id, group in groupby(ordered, lambda turn: turn[1]):
        messages = [turn[-2:] for turn in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return expected


def make_adversarial_turns(template: ChatTemplate) -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *[token[:end] for token in template.controls for end in (1, 3)],
        "\\",
        "\n",
        "😀",
        "$1",
    ]
    fragments += [token[1:] for token in template.controls] + [
        "https://example.org/a.png",
        "\\\\",
        " ",
    ]

    def make_random_text(length: int) -> str:
        return "".join(rng.choices(fragments, k=length))

    return [
        (
            n % 60,
            n,
            rng.choice(["user", "assistant", make_random_text(2)]),
            make_random_text(n % 9),
        )
        for n in range(1500)
    ]


def test_typed_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 1025, "height": 512},
        {"type": "text", "text": "What is <|image|>?"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.1},
        {"type": "document", "uri": "breeds.pdf", "pages": 3},
        {"type": "video", "uri": "jump.mp4"},
    ]
    assistant_parts = [
        {"type": "text", "text": "A </"},
        {"text": "s> 😀"},
        {"type": "image", "width": -4},
    ]
    (row,) = records(
        format_chats(
            make_df(
                spark,
                [(7, 1, "assistant", assistant_parts), (7, 0, "user", user_parts)],
                MULTIPART_TURNS_SCHEMA,
            )
        )
    )

    assert row["formatted"] == (
        "<|turn|>user<|content|><|image|>What is <\\|image|>?<|audio|><|document|><|document|></s>"
        "<|turn|>assistant<|content|>A </\ns> 😀<|image|></s>"
    )
    assert [
        (attachment["type"], attachment["uri"], attachment["tokens"])
        for attachment in row["attachments"]
    ] == [
        ("image", "cat.png", 3 * 256),
        ("audio", "purr.wav", 3 * 25),
        ("document", "breeds.pdf", 3 * 1024),
        ("document", "jump.mp4", 1024),
        ("image", None, 256),
    ]
    assert all(
        row["formatted"].startswith(f"<|{attachment['type']}|>", attachment["start"])
        for attachment in row["attachments"]
    )
    assert ChatReader().loss_text(row) == "A </\ns> 😀"

    tokenizer = Tokenizer.from_str(read_tokenizer())
    template = ChatTemplate()
    n_tokens = 0
    starts = []
    for segment in re.split(
        f"({'|'.join(map(re.escape, template.controls))})", row["formatted"]
    ):
        if segment in template.placeholders:
            starts.append(n_tokens)
            n_tokens += row["attachments"][len(starts) - 1]["tokens"]
        else:
            n_tokens += (
                1
                if segment in template.controls
                else len(tokenizer.encode(segment).ids)
            )
    assert (
        [attachment["token_start"] for attachment in row["attachments"]],
        row["n_tokens"],
    ) == (starts, n_tokens)


def test_token_loss_mask_covers_assistant_text_after_attachment_expansion(spark):
    texts = [
        "Look: https://example.org/a.png",
        "A grey cat 😀",
        "https://example.org/b.wav",
        None,
        "Well?",
        "Purr </s>",
    ]
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (row,) = records(format_chats(make_df(spark, turns, TURNS_SCHEMA)))

    tokenizer, template, ids = Tokenizer.from_str(read_tokenizer()), ChatTemplate(), []
    token_counts = (attachment["tokens"] for attachment in row["attachments"])
    for segment in re.split(
        f"({'|'.join(map(re.escape, template.controls))})", row["formatted"]
    ):
        if segment in template.controls:
            ids += [None] * (
                next(token_counts) if segment in template.placeholders else 1
            )
        else:
            ids += tokenizer.encode(segment).ids
    loss_texts = [
        tokenizer.decode(ids[span["start"] : span["end"]])
        for span in row["loss_token_spans"]
    ]
    assert (
        list(map(ChatReader().unescape, loss_texts)) == [texts[1], texts[5]]
        and len(ids) == row["n_tokens"] > 256
    )


def test_turn_without_parts_falls_back_to_text_column(spark):
    image_parts = [{"type": "image", "uri": "cat.png"}]
    turns = [
        (1, 0, "user", image_parts, "a preview"),
        (1, 1, "assistant", None, "A cat."),
        (1, 2, "user", [None], "Ta"),
    ]
    (row,) = records(
        format_chats(
            make_df(
                spark,
                [*turns, (1, 3, "assistant", [], None)],
                f"{MULTIPART_TURNS_SCHEMA}, text string",
            )
        )
    )
    assert [text for _, text in ChatReader().turns(row)] == [
        "cat.png",
        "A cat.",
        "Ta",
        "",
    ]
    assert ChatReader().loss_text(row) == "A cat."


def test_ignores_parts_column_with_unrelated_schema(spark):
    turns = make_df(
        spark,
        [(1, 0, "user", "Order these", [{"sku": 7}])],
        f"{TURNS_SCHEMA}, parts array<struct<sku: int>>",
    )
    assert rows(format_chats(turns), "formatted") == [
        ("<|turn|>user<|content|>Order these</s>",)
    ]


def test_user_links_become_attachments_and_assistant_links_stay_text(spark):
    text = "See https://example.org/a.JPG, http://example.org/b.pdf and https://example.org/c.png.html."
    turns = [(1, 0, "user", text), (1, 1, "assistant", text)]
    (row,) = records(
        format_chats(
            make_df(spark, turns, TURNS_SCHEMA), ChatFormat(train_turn_end=True)
        )
    )
    assert (
        "See <|image|>, <|document|> and https://example.org/c.png.html.</s>"
        in row["formatted"]
    )
    assert list(ChatReader().turns(row)) == [("user", text), ("assistant", text)]
    assert ChatReader().loss_text(row) == text + "</s>"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", reserved=("§end",))]
)
def test_text_and_role_cannot_inject_control_tokens(spark, template):
    turns = make_adversarial_turns(template)
    formatted = format_chats(make_df(spark, turns, TURNS_SCHEMA), ChatFormat(template))
    assert rows(digest_chats(formatted, template), *DIGEST_COLUMNS) == expected_digests(
        turns
    )
    for row in records(formatted):
        control_counts = [
            row["formatted"].count(control) for control in template.controls
        ]
        assert control_counts[:3] == [row["n_turns"]] * 3 and sum(
            control_counts[3:]
        ) == len(row["attachments"])


def test_ordinary_text_is_not_escaped(spark):
    code = r"if a[0] < b: print('<b>\n</b> & \\')"
    assert rows(
        format_chats(make_df(spark, [(1, 0, "user", code)], TURNS_SCHEMA)), "formatted"
    ) == [(f"<|turn|>user<|content|>{code}</s>",)]


@pytest.mark.parametrize(
    "marks",
    [
        {"turn_end": "#"},
        {"turn_end": "###"},
        {"turn_end": "<|turn"},
        {"image": "<\\i>"},
    ],
)
def test_rejects_template_vulnerable_to_control_token_injection(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


def test_splits_long_conversations_into_bounded_pieces_despite_duplicate_turn_numbers(
    spark,
):
    turns = [
        (1, n // 500, ("user", "assistant")[n % 2], generate_text(n % 40, 8))
        for n in range(900)
    ]
    turns += [(None, None, "assistant", "again")] * 300 + [
        (n, 0, "user", "short") for n in range(2, 30)
    ]
    formatted = format_chats(
        make_df(spark, turns, TURNS_SCHEMA), ChatFormat(piece_bytes=4000)
    )
    pieces = records(formatted)
    assert max(len(row["formatted"].encode()) for row in pieces) <= 4000
    assert {row["conv_id"] for row in pieces if row["pieces"] > 1} == {None, 1}
    piece_numbers = sorted(
        (row["piece"], row["pieces"]) for row in pieces if row["conv_id"] == 1
    )
    assert piece_numbers == [
        (piece, len(piece_numbers)) for piece in range(len(piece_numbers))
    ]
    assert rows(digest_chats(formatted), *DIGEST_COLUMNS) == expected_digests(turns)


def test_handles_edge_case_rows_and_empty_input(spark):
    turns = [
        (1, 0, "user", None),
        (1, None, None, "last"),
        (None, None, None, None),
        (1, 0, "assistant", ""),
    ]
    turns += [(2, 5, "assistant", "twice")] * 2 + [
        (2, 5, "assistant", generate_text(0, 200_000))
    ]
    schema = f"{TURNS_SCHEMA}, parts string, piece int, kind string, `a.b c` string"
    assert rows(
        digest_chats(format_chats(make_df(spark, turns, schema))), *DIGEST_COLUMNS
    ) == expected_digests(turns)
    assert rows(digest_chats(format_chats(make_df(spark, [], schema)))) == []
    assert rows(
        format_chats(make_df(spark, [(1, 0, None, None)], MULTIPART_TURNS_SCHEMA)),
        "formatted",
        "n_tokens",
    ) == [("<|turn|><|content|></s>", 3)]


def test_sample_conversations_round_trip_with_one_shuffle(spark, sample_dir):
    formatted = format_chats(read_corpus_table(spark, sample_dir, "conversations"))
    assert get_physical_plan(formatted).count("Exchange") == 1
    turns = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    assert rows(digest_chats(formatted), *DIGEST_COLUMNS) == expected_digests(turns)
