"""Quality rules that remove lines repeated across a host's documents and reject documents with little other content.

Only built-in Spark functions are used. Lines are counted by hash, so document text is shuffled at most once, and
not at all if the caller doesn't read the cleaned text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count_distinct,
    exists,
    explode,
    first,
    get,
    greatest,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from salesmart.llm.expressions import (
    let,
    index_range,
    text_or_empty,
    unique_column_name,
    with_column_no_pushdown,
)
from salesmart.llm.text_measures import TEXT_METRICS, compute_text_metrics, word_count
from salesmart.operators.joins import broadcast_if_small, lookup_join
from salesmart.storage.scratch import materialize

_LINE_KEY_COLUMNS = ["host", "line"]
_SKETCH_SIZE = 64


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `line_documents` documents of a host, regardless of host size.
    Documents that share at least `near_copy_percent` of their word trigrams count once, which protects articles
    published in many versions on one host. Optionally, lines that appear in at most `line_percent_of_host` of a
    host's distinct texts are exempt. A document is rejected if it violates any of the word thresholds.
    """

    line_documents: int = 4
    line_percent_of_host: float = 0.0
    min_words: int = 50
    repeated_words_percent: int = 50
    removed_words_percent: int = 50
    near_copy_percent: int = 75


def evaluate_document_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row of `docs` with boilerplate lines removed from `text` and these columns added:

    - the metrics from `compute_text_metrics`, computed before any line is removed
    - `base_failed`: the text has too few words or too many repeated words
    - `kept`: the text is not `base_failed`, and boilerplate removal neither dropped too many words nor left too few
    - `n_removed_lines`, `n_removed_words`: the amount of boilerplate removed

    Lines are normalised to lower-case letters for comparison, so dates, counters and whitespace are ignored, and
    lines without letters are always kept. Exact and near-duplicate texts within a host count as one document, so
    they don't flag each other's lines as boilerplate, and exact duplicates get the same result. Null hosts are
    grouped as one host. Null text is treated as empty and therefore rejected. Long texts are not truncated. Empty
    input gives empty output. Other columns pass through, unless overwritten by an output column of the same name.
    """
    text = text_or_empty("text")
    host_hash = xxhash64(host_col)
    content_hash = unhex(md5(concat_ws(":", host_hash, text)))
    join_key, metrics_col, removed_col = (
        unique_column_name(docs, base_name)
        for base_name in ("_content", "_measures", "_removed")
    )

    lines_df = materialize(_hash_lines(docs, host_hash, content_hash, text), "lines")
    sketches_df = docs.select(
        content_hash.alias("content"), _minhash_sketch(text).alias("sketch")
    )
    boilerplate_df = _find_boilerplate_by_content(lines_df, sketches_df, limits).toDF(
        join_key, removed_col
    )
    metrics_df = with_column_no_pushdown(
        docs.withColumn(join_key, content_hash), metrics_col, compute_text_metrics(text)
    )

    metrics = col(metrics_col)
    removed = col(removed_col)
    removed_words = coalesce(removed["words"], lit(0))
    too_short = metrics["n_words"] < limits.min_words
    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > limits.repeated_words_percent * metrics["n_words"]
    )
    mostly_boilerplate = (
        100 * removed_words > limits.removed_words_percent * metrics["n_words"]
    )
    insufficient_content = mostly_boilerplate | (
        metrics["n_words"] - removed_words < limits.min_words
    )
    output_columns = {
        "text": when(removed.isNull(), text).otherwise(
            _remove_lines(text, removed["numbers"])
        ),
        **{name: metrics[name] for name in TEXT_METRICS},
        "base_failed": too_short | too_repetitive,
        "kept": ~(too_short | too_repetitive | insufficient_content),
        "n_removed_lines": coalesce(array_size(removed["numbers"]), lit(0)).cast(
            "long"
        ),
        "n_removed_words": removed_words,
    }
    return (
        lookup_join(metrics_df, boilerplate_df, [join_key])
        .withColumns(output_columns)
        .drop(join_key, metrics_col, removed_col)
    )


def _hash_lines(
    docs: DataFrame, host_hash: Column, content_hash: Column, text: Column
) -> DataFrame:
    """Return one narrow row per line that contains a letter.

    The columns are `host`, `content`, `number` (line number), `words` (word count) and `line` (line hash).
    """
    split_df = docs.select(
        host_hash.alias("host"),
        content_hash.alias("content"),
        split(text, "\n").alias("lines"),
    )
    lines_df = split_df.select(
        "host", "content", posexplode("lines").alias("number", "line")
    )
    normalised_line = lower(regexp_replace("line", r"\P{L}+", ""))
    return lines_df.filter(col("line").rlike(r"\p{L}")).select(
        "host",
        "content",
        "number",
        word_count(col("line")).alias("words"),
        xxhash64(normalised_line).alias("line"),
    )


def _minhash_sketch(text: Column) -> Column:
    """Return a bottom-k MinHash sketch of the text's word trigrams. Sketch overlap approximates trigram overlap."""

    def hash_trigrams(words: Column) -> Column:
        starts = index_range(greatest(size(words) - 2, lit(1)))
        return transform(
            starts,
            lambda i: md5(
                concat_ws(" ", *(get(words, i + offset) for offset in range(3)))
            ),
        )

    distinct_hashes = array_distinct(
        let(regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0), hash_trigrams)
    )
    min_hashes = F.slice(sort_array(distinct_hashes), 1, _SKETCH_SIZE)
    return array_distinct(
        transform(
            min_hashes, lambda digest: conv(digest.substr(1, 7), 16, 10).cast("int")
        )
    )


def _find_boilerplate_by_content(
    lines_df: DataFrame, sketches_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return a struct of boilerplate line `numbers` and total `words` for each `content` hash that has boilerplate."""
    repeated_df = materialize(_find_repeated_lines(lines_df, limits), "repeated")
    candidates_df = materialize(
        lookup_join(
            lines_df, broadcast_if_small(repeated_df), _LINE_KEY_COLUMNS, "left_semi"
        ).distinct(),
        "suspects",
    )
    doc_lines_df = candidates_df.groupBy("content").agg(
        first("host").alias("host"), collect_set("line").alias("lines")
    )
    doc_sketches_df = materialize(
        doc_lines_df.join(sketches_df.dropDuplicates(["content"]), "content").drop(
            "content"
        ),
        "sketches",
    )
    boilerplate_df = _find_lines_in_dissimilar_documents(
        doc_sketches_df.select("host", explode("lines").alias("line"), "sketch"), limits
    )
    removal_summary = struct(
        collect_list("number").alias("numbers"), F.sum("words").alias("words")
    )
    return (
        lookup_join(
            candidates_df,
            broadcast_if_small(boilerplate_df),
            _LINE_KEY_COLUMNS,
            "left_semi",
        )
        .groupBy("content")
        .agg(removal_summary)
    )


def _find_repeated_lines(lines_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the (`host`, `line`) pairs above the document frequency thresholds, counting near-duplicates separately.

    Distinct counts shuffle by content first and then sum partial counts, which avoids skew on any host or line.
    """
    counts_df = lines_df.groupBy(*_LINE_KEY_COLUMNS).agg(
        count_distinct("content").alias("documents")
    )
    repeated_df = counts_df.filter(col("documents") > limits.line_documents)
    if limits.line_percent_of_host:
        host_counts_df = lines_df.groupBy("host").agg(
            count_distinct("content").alias("host_documents")
        )
        is_frequent = 100 * col("documents") > limits.line_percent_of_host * col(
            "host_documents"
        )
        repeated_df = lookup_join(
            repeated_df, host_counts_df, ["host"], "inner"
        ).filter(is_frequent)
    return repeated_df.select(*_LINE_KEY_COLUMNS)


def _find_lines_in_dissimilar_documents(
    line_sketches_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (`host`, `line`) pairs found in more than `line_documents` mutually dissimilar documents.

    For every line, each iteration selects the smallest `sketch` that is not a near-duplicate of one already selected,
    and drops lines that have none. Every document is therefore compared, but only against the few selected sketches.
    """

    def is_near_duplicate(other_sketch: Column) -> Column:
        max_size = greatest(size("sketch"), size(other_sketch))
        return (
            100 * size(array_intersect("sketch", other_sketch))
            >= limits.near_copy_percent * max_size
        )

    selected_df = line_sketches_df.groupBy(*_LINE_KEY_COLUMNS).agg(
        array(F.min("sketch")).alias("picked")
    )
    for _ in range(limits.line_documents):
        joined_df = lookup_join(
            line_sketches_df,
            broadcast_if_small(materialize(selected_df, "picks")),
            _LINE_KEY_COLUMNS,
            "inner",
        )
        dissimilar_df = joined_df.filter(~exists("picked", is_near_duplicate))
        selected_df = dissimilar_df.groupBy(*_LINE_KEY_COLUMNS).agg(
            array_append(first("picked"), F.min("sketch")).alias("picked")
        )
    return materialize(selected_df.select(*_LINE_KEY_COLUMNS), "boilerplate")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), line_numbers), lambda i: lines[i]
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
