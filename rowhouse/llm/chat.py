"""Format conversations as training examples: one per assistant turn, with all turns before it.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. So that no text can forge a turn, each
``<|`` in it gets a backslash in the middle, or one more if it already has some. Roles are
percent-encoded, which leaves the usual ones as they are. Only built-ins are used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.sql import let, quote
from rowhouse.llm.spans import running_sums
from rowhouse.operators.frames import summarize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# A conversation with more examples than this is expanded by several tasks.
EXAMPLES_PER_BATCH = 16

_TURN_PATTERN = quote(
    rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
)


def escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*+)\|', r'<\\$1|')"


def unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+)\|', r'<$1|')"


def expand_conversations(turns: DataFrame) -> DataFrame:
    """From ``conv_id, turn, role, text`` to ``conv_id, n_turns, text, loss_start, loss_end``.

    Each example holds the first ``n_turns`` turns of its conversation. Only the last reply's text
    is trainable: the code points from ``loss_start`` up to ``loss_end``. ``is_whole`` marks the
    example that holds all turns. If the assistant does not have the last word, that one has an
    empty loss span, so that no turn is lost; filter on ``loss_end > loss_start`` to train.

    Turns are ordered by ``turn``, null last, then by role and text. Repeated rows each are a turn.
    A null role or text is empty, and rows without a ``conv_id`` form one conversation. Further
    columns are ignored, and an empty table gives no rows. As one example holds all of it, a
    conversation must fit in a row.
    """
    turn = "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    conversations = summarize(
        turns, ["conv_id"], f"sort_array(collect_list({turn})) AS turns"
    )
    is_long = f"size(turns) > {EXAMPLES_PER_BATCH}"
    lot_starts = f"explode(sequence(1, size(targets), {EXAMPLES_PER_BATCH})) AS lot"
    lots = (
        _render_transcripts(conversations.where(is_long))
        .selectExpr("*", lot_starts)
        .withColumn("targets", F.expr(f"slice(targets, lot, {EXAMPLES_PER_BATCH})"))
        .withColumn(
            "transcript", F.expr("left(transcript, element_at(targets, -1).end)")
        )
        .repartition("conv_id", "lot")
        .drop("lot")
    )
    return (
        _render_transcripts(conversations.where(f"NOT {is_long}"))
        .unionByName(lots)
        .selectExpr("conv_id", "transcript", "inline(targets)")
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(transcript, end) AS text",
            f"end - {len(TURN_END)} - n_trained AS loss_start",
            f"end - {len(TURN_END)} AS loss_end",
            "is_whole",
        )
    )


def parse_turns(text: str) -> str:
    """An example's turns as an array of ``role, text``, just as they went in."""
    roles, texts = (
        f"regexp_extract_all({text}, {_TURN_PATTERN}, {group})" for group in (1, 2)
    )
    turn = f"struct(url_decode(who) AS role, {unescape('said')} AS text)"
    return f"zip_with({roles}, {texts}, (who, said) -> {turn})"


def audit_examples(examples: DataFrame) -> DataFrame:
    """Read the examples back into digests per conversation, to hold against their source.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text, both followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover all trainable text, unescaped and in order.
    ``formatted_chars`` and ``n_examples`` tell how much the expansion has made.
    """
    trained = unescape("substring(text, loss_start + 1, loss_end - loss_start)")
    plain = r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    digest = let(
        "turns",
        parse_turns("text"),
        f"struct(size(turns) n, sha2({plain}, 256) sha256)",
    )
    read = examples.selectExpr(
        "conv_id",
        f"if(is_whole, {digest}, NULL) AS turns",
        f"struct(n_turns, {trained} AS text) AS reply",
        "length(text) AS n_chars",
    )
    return summarize(
        read,
        ["conv_id"],
        "max(turns) AS turns",
        "array_join(sort_array(collect_list(reply)).text, '') AS trained",
        "sum(n_chars) AS formatted_chars",
        "count(*) AS n_examples",
    ).selectExpr(
        "conv_id",
        "bigint(turns.n) AS n_turns",
        "turns.sha256 AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def _render_transcripts(conversations: DataFrame) -> DataFrame:
    """The whole ``transcript``, and the ``targets``: the turns at whose ``end`` an example ends."""
    written = rf"concat({quote(TURN_START)}, url_encode(t.role), '\n', t.text, {quote(TURN_END)})"
    is_reply = f"t.role = {quote(TRAINED_ROLE)}"
    is_last = "i + 1 = size(safe)"
    n_trained = f"if({is_reply}, length(t.text), 0) AS n_trained"
    target = (
        f"struct(i + 1 AS n_turns, ends[i] AS end, {n_trained}, {is_last} AS is_whole)"
    )
    targets = f"transform(safe, (t, i) -> if({is_reply} OR {is_last}, {target}, NULL))"
    result = f"struct(array_join(pieces, '') AS transcript, array_compact({targets}) AS targets)"
    result = let(
        "ends", running_sums("transform(pieces, piece -> length(piece))"), result
    )
    result = let("pieces", f"transform(safe, t -> {written})", result)
    result = let(
        "safe",
        f"transform(turns, t -> struct(t.role, {escape('t.text')} text))",
        result,
    )
    return conversations.selectExpr("conv_id", f"inline(array({result}))")
