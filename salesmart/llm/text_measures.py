"""Per-text size and repetition metrics, computed with built-in functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from salesmart.llm.expressions import let, index_range

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3


def compute_text_metrics(text: Column) -> Column:
    """Return the text metrics as a struct of longs.

    Words are delimited by ASCII whitespace, and lengths are in code points.

    - `n_words`, `word_chars`: the number of words and their total length
    - `n_symbols`: characters that are typical of markup and spam
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence
    """
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            let(_repeated_window_starts(words), _count_covered_words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(TEXT_METRICS, values, strict=True)
            )
        )

    return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_metrics)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN))


def _repeated_window_starts(words: Column) -> Column:
    """Return the start indices of repeated n-grams in ascending order.

    Sorting by hash makes duplicates adjacent, which keeps the cost at O(n log n) for long texts.
    """

    def hash_ngram(start: Column) -> Column:
        return struct(
            xxhash64(*(words[start + i] for i in range(_WINDOW_SIZE))).alias("hash"),
            start.alias("at"),
        )

    def keep_duplicates(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            ),
        )

    sorted_ngrams = sort_array(
        transform(index_range(size(words) - _WINDOW_SIZE + 1), hash_ngram)
    )
    return sort_array(let(sorted_ngrams, keep_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlapping words once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_SIZE))
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
