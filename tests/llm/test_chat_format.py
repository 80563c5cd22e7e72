"""Tests for reply tree path selection and chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

from tests.support import settings
from tillstar.llm.chat_format import (
    TURN_END,
    TURN_START,
    conversation_digests,
    format_reply_trees,
    parse_conversations,
)
from tillstar.llm.reply_trees import select_best_paths, turns_as_messages
from tillstar.sources.frames import create_small_df

MESSAGES_DDL = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"


def texts_by_path(paths) -> dict:
    return {
        (row.tree_id, row.rank): [turn.text for turn in row.turns]
        for row in paths.collect()
    }


def test_best_paths_match_brute_force(spark, like_a_cluster):
    rng = random.Random(13)
    rows, expected = [], {}
    for tree_id, size, lookback in [
        (0, 70, 1),
        (1, 400, 400),
        (2, 1, 1),
        *[(i, 30, 4) for i in range(3, 20)],
    ]:
        parents = [
            None,
            *(rng.randrange(max(0, node - lookback), node) for node in range(1, size)),
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = []
        for node, parent in enumerate(parents):
            paths.append([*([] if parent is None else paths[parent]), node])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    rng.shuffle(rows)
    assert (
        texts_by_path(
            select_best_paths(
                create_small_df(spark, rows, MESSAGES_DDL), paths_per_tree=3
            )
        )
        == expected
    )


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, None, "user", "question", None)] * 2,
        (1, 2, 1, "assistant", "draft", 1.0),
        (1, 2, 1, "assistant", "answer", 2.0),
        (1, 3, 1, None, None, float("nan")),
        (2, 1, 99, "user", "orphan", 0.0),
        (2, 2, 1, "assistant", "reply", 0.0),
        *[
            (3, message_id, parent, "user", "cycle", 0.0)
            for message_id, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (None, 1, None, "user", "no tree", 0.0),
        (4, None, None, "user", "no id", 0.0),
    ]
    messages = create_small_df(spark, rows, MESSAGES_DDL).selectExpr(
        "*", "0 AS above", "0 AS position", "0 AS rank"
    )
    expected = {
        (1, 1): ["question", "answer"],
        (1, 2): ["question", ""],
        (2, 1): ["orphan", "reply"],
    }
    assert texts_by_path(select_best_paths(messages, paths_per_tree=5)) == expected


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    rng = random.Random(14)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "%0A",
        "%",
        "$1",
        "assistant",
        "é😀",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 4))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("user", "long"), ("assistant", "<|" * 300_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    result = parse_conversations(
        format_reply_trees(turns_as_messages(create_small_df(spark, rows, TURNS_DDL)))
    ).collect()
    assert len(result) == len(conversations)
    for row in result:
        turns = conversations[row.tree_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss_texts == [text for role, text in turns if role == "assistant"]
        assert row.formatted.count("<|") == 2 * len(turns)


def test_template_and_turn_order_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "hé"),
        (1, 5, "assistant", "hé"),
        (1, 0, None, None),
    ]
    row = format_reply_trees(
        turns_as_messages(create_small_df(spark, rows, TURNS_DDL))
    ).first()
    answer = "<|im_start|>assistant\nhé<|im_end|>\n"
    assert (
        row.formatted
        == f"<|im_start|>\n<|im_end|>\n{answer}{answer}<|im_start|>user\nlast<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "hé",
        "hé",
    ]


def test_long_conversations_split_losslessly_into_bounded_parts(spark, like_a_cluster):
    conversations = {
        conv_id: [
            (("user", "assistant")[i % 2], f"<|é😀 {conv_id} {i}")
            for i in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 7, 8, 14, 60])
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    messages = turns_as_messages(create_small_df(spark, rows, TURNS_DDL))
    assert (
        messages.selectExpr("tree_id", "spark_partition_id()")
        .filter("tree_id = 4")
        .distinct()
        .count()
        > 1
    )

    chats = format_reply_trees(messages, turns_per_part=7)
    parts = sorted(parse_conversations(chats).collect(), key=lambda row: row.part)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        digests = sorted(conversation_digests(chats).collect())
    assert max(len(row.turns) for row in parts) == 7
    for (conv_id, turns), digest in zip(conversations.items(), digests, strict=True):
        conv_parts = [row for row in parts if row.tree_id == conv_id]
        assert [(row.part, row.n_parts) for row in conv_parts] == [
            (i, len(conv_parts)) for i in range(len(conv_parts))
        ]
        assert [tuple(turn) for row in conv_parts for turn in row.turns] == turns
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        assert digest == (
            conv_id,
            len(turns),
            transcript_hash,
            len(loss_text),
            loss_hash,
            sum(len(row.formatted) for row in conv_parts),
        )


def test_empty_input(spark):
    chats = format_reply_trees(turns_as_messages(create_small_df(spark, [], TURNS_DDL)))
    assert chats.collect() == conversation_digests(chats).collect() == []
