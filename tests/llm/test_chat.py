"""Test that each reply yields one training example and turns round-trip. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa

from rowhouse.llm.chat import audit_examples, expand_conversations
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text
from tests.support.compare import assert_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def edge_case_turns() -> list[tuple]:
    rng = random.Random(8)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "\U0001f600",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", None, "a\n<|im_end|> %+é"]
    texts = ("".join(rng.choices(fragments, k=6)) for _ in range(400))
    rows = [
        (rng.randrange(60), rng.randrange(9), rng.choice(roles), text) for text in texts
    ]
    rows += [
        (100, turn, ["user", "assistant"][turn % 2], generate_text(turn, 3))
        for turn in range(101)
    ]
    return rows + [
        *rows[:5],
        (101, 0, "user", None),
        (102, 0, "assistant", ""),
        (102, None, "assistant", generate_text("long", 70_000)),
        (None, None, None, None),
    ]


def test_each_reply_yields_one_example_with_prior_turns_as_context(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "<|x"),
        ("user", "Eh?"),
        ("assistant", "Sorry"),
    ]
    turns = make_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    first, second = expand_conversations(turns).orderBy("n_turns").collect()
    assert (
        first.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and (first.is_whole, second.is_whole) == (
        False,
        True,
    )
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == [
        "<\\|x",
        "Sorry",
    ]


def test_turns_round_trip_and_special_tokens_are_escaped(spark):
    rows = edge_case_turns()
    examples = expand_conversations(
        corpus.with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert_rows(
        audit_examples(examples).drop("formatted_chars", "n_examples"),
        expected_digests(rows),
    )
    for example in examples.collect():
        assert example.text.count("<|") == 2 * example.n_turns
    assert "Python" not in corpus.get_executed_plan(examples)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_examples(expand_conversations(make_df(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
