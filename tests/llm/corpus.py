"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.storage.scratch import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

# Edge cases: null, whitespace, Unicode, special tokens, repeated lines and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "▁marker▁▁inside ▁",
    "Ünḯcöde İ ΣΑΣ 漢字 😀     \x00 \x1f ﬁ ａ",
    "<s> </s> <unk> <|endoftext|> it's 2024!",
    "line one\nline one\r\n\nline one\n",
    "x" * 3000,
]


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def random_sentence(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def edge_case_documents() -> list[tuple]:
    """Return documents covering the edge-case texts, a very long text, a duplicate row, a reused id and null ids."""
    long_text = "\n".join(random_sentence(seed % 300, 100) for seed in range(500))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(random_sentence(seed, 60) for seed in range(1000, 1030)),
    ]
    return [
        *enumerate(texts),
        (4, "one"),
        (5, "another text"),
        (None, "no id"),
        (None, None),
    ]


def make_dataframe(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENT_SCHEMA,
    clashing: str = "",
) -> DataFrame:
    """Create a multi-partition DataFrame, adding a string column per name in `clashing` to test name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.select(
        "*", *(lit("the caller's").alias(name) for name in clashing.split())
    )


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
