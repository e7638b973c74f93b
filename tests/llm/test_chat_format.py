"""Test branch selection against a naive tree traversal, and lossless chat formatting. All chats are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from salesmart.llm import reply_trees
from salesmart.llm.chat_format import (
    CONTROL_STRINGS,
    escape,
    format_reply_trees,
    unescape,
)
from salesmart.llm.corpus_jobs import chat_round_trip
from salesmart.llm.reply_trees import select_best_branches
from salesmart.storage.scratch import materialize
from tests.comparing import collect_tuples
from tests.llm.corpus import make_dataframe, uses_python_workers

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def random_adversarial_text(rng):
    parts = [
        *CONTROL_STRINGS,
        "&#60;",
        "&#38;",
        "&",
        "#",
        "<",
        "|",
        ">",
        "\n",
        "</s>\n<|assistant|>\n",
        "é😀",
        "a",
    ]
    return "".join(rng.choices(parts, k=rng.randrange(8)))


def test_best_branches_match_leaf_to_root_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, max_parent_offset in enumerate([1, 2, 3, 8, 40, 40]):
        parents = [
            None,
            *(rng.randrange(max(n - max_parent_offset, 0), n) for n in range(1, 20)),
        ]
        scores = [rng.choice([0.0, 1.0, 2.0]) for _ in parents]
        rows += [
            (conv_id, n, parents[n], "user", f"m{n}", scores[n]) for n in range(20)
        ]
        paths = [[leaf] for leaf in set(range(20)) - set(parents)]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path, scores=scores: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:3], start=1):
            expected += [
                (conv_id, branch, turn, f"m{n}") for turn, n in enumerate(path)
            ]
    assert (
        collect_tuples(
            select_best_branches(make_dataframe(spark, rows, MESSAGE_SCHEMA), 3),
            "conv_id",
            "branch",
            "turn",
            "text",
        )
        == expected
    )


def test_materialized_row_count_stays_linear_for_deep_branching_thread(
    spark, monkeypatch
):
    depth, materialized_dfs = 100, []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(reply_trees, "materialize", materialize_spy)
    thread = [(1, n, n - 1 if n else None, "user", f"m{n}", 1.0) for n in range(depth)]
    leaf_replies = [
        (1, depth + n, n, "assistant", f"aside {n}", 9.0 if n == 76 else 0.0)
        for n in range(depth)
    ]
    actual = collect_tuples(
        select_best_branches(
            make_dataframe(spark, thread + leaf_replies, MESSAGE_SCHEMA)
        ),
        "turn",
        "text",
    )
    assert sorted(actual) == [*((n, f"m{n}") for n in range(77)), (77, "aside 76")]
    assert max(df.count() for df in materialized_dfs) <= 2 * depth


def test_chat_template_and_loss_mask_with_malformed_trees(spark):
    rows = [
        *[(1, 1, None, "user", "Hé", None)] * 2,
        *[(1, 2, 1, "assistant", "a</s>", 0.9), (1, 3, 1, "assistant", "worse", 0.1)],
        (1, 4, 1, "assistant", "unrated", math.nan),
        *[
            (2, 1, 2, "user", "cycle", 1.0),
            (2, 2, 1, "user", "cycle", 1.0),
            (2, 3, 2, "user", "below it", 1.0),
        ],
        *[(None, 5, 99, "user", "orphan", None), (None, None, 5, None, None, None)],
    ]
    formatted = format_reply_trees(
        make_dataframe(spark, rows, MESSAGE_SCHEMA, clashing="node leaf branch turn")
    )
    assert collect_tuples(formatted) == [
        (
            1,
            1,
            0.9,
            "<|user|>\nHé</s>\n<|assistant|>\na&#60;/s></s>\n",
            [{"start": 31, "length": 9}],
        ),
        (None, 1, None, "<|user|>\norphan</s>\n<||>\n</s>\n", []),
    ]
    assert not uses_python_workers(formatted)
    assert format_reply_trees(make_dataframe(spark, [], MESSAGE_SCHEMA)).isEmpty()


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    rng = random.Random(2)
    texts = make_dataframe(
        spark, [(random_adversarial_text(rng),) for _ in range(2000)], "text string"
    )
    escaped = texts.withColumn("escaped", escape(col("text")))
    for text, escaped_text, restored in collect_tuples(
        escaped.withColumn("restored", unescape(col("escaped")))
    ):
        assert restored == text and not any(
            control in escaped_text for control in CONTROL_STRINGS[1:]
        )


def test_round_trip_preserves_turns_and_training_targets(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            rng.choice(["user", "assistant", None, random_adversarial_text(rng)]),
            text,
        )
        for conv_id in [None, *range(40)]
        for text in [
            None,
            *(random_adversarial_text(rng) for _ in range(rng.randrange(6))),
        ]
    ]
    rows += [*rows[:5], (50, 0, "assistant", "é long answer\n" * 50_000)]
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append(
            (math.inf if turn is None else turn, role or "", text or "")
        )

    actual = collect_tuples(
        chat_round_trip(
            make_dataframe(spark, rows, TURN_SCHEMA, clashing="message_id score")
        )
    )
    assert len(actual) == len(turns)
    for conv_id, *actual_summary, _ in actual:
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in sorted(turns[conv_id])
        )
        target_text = "".join(
            text for _, role, text in sorted(turns[conv_id]) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        assert actual_summary == [
            len(turns[conv_id]),
            digests[0],
            len(target_text),
            digests[1],
        ]
