"""Detect licence notices and licence texts in documents, using built-in Spark functions and no shuffle.

Texts and templates are normalised to lower-case letters and digits and compared by the Dice coefficient of their
word bigram sets, 2 |A ∩ B| / (|A| + |B|). To reach a coefficient `t` against a template of `n` bigrams, a passage
needs between n t / (2 - t) and n (2 - t) / t bigrams, and must share at least the lower bound with the template.
These size bounds prune nearly every template for nearly every document before any passage is scored. For the
remaining templates, every passage within the bounds that starts and ends with a shared bigram is scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    overlay,
    regexp_extract_all,
    repeat,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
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
from salesmart.llm.licence_templates import TEMPLATES, Template
from salesmart.storage.scratch import create_local_dataframe

# Templates are embedded as a literal in the query plan, which is sent to every task.
_MAX_TEMPLATE_CHARS = 2_000_000
_ROUNDING_TOLERANCE = 1e-9


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Annotate each row of `docs` with the licences found anywhere in its `text`, including mid-line.

    `matches` lists each passage that scores at least `min_dice` against a template: the `licence`, the `dice`
    coefficient, and the passage's `first_word` (zero-based) and `n_words`. Matches are ranked by shared bigram
    count, descending; ties are broken by higher coefficient, earlier template, earlier passage, then longer passage.
    Each retained match suppresses lower-ranked matches that overlap it; suppressed matches don't suppress others.
    A licence that appears twice is listed twice. `licence` and `dice` come from the top match, or are null.

    Null and empty texts have no matches, and long texts are not truncated. Rows are processed independently, so
    ids and duplicate rows have no effect. Empty input gives empty output. Other columns pass through, unless
    overwritten by an output column of the same name.
    """
    if (
        not 0 < min_dice <= 1
        or sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"min_dice must be in (0, 1] and the templates within {_MAX_TEMPLATE_CHARS} characters"
        )
    catalogue = _build_template_catalogue(docs.sparkSession, templates, min_dice)
    matches = let(
        _hash_bigrams(text_or_empty("text")),
        lambda bigrams: _matches(bigrams, catalogue, min_dice),
    )
    matches_col = unique_column_name(docs, "_matches")
    best_match = get(matches_col, 0)
    output_columns = {
        "licence": best_match["licence"],
        "dice": best_match["dice"],
        "matches": col(matches_col),
    }
    return (
        with_column_no_pushdown(docs, matches_col, let(matches, _remove_overlaps))
        .withColumns(output_columns)
        .drop(matches_col)
    )


def _hash_bigrams(text: Column) -> Column:
    """Return the hashes of all word bigrams, in text order."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return let(
        words,
        lambda tokens: transform(
            index_range(F.size(tokens) - 1),
            lambda i: xxhash64(tokens[i], tokens[i + 1]),
        ),
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> Column:
    """Build a literal array of templates with their bigrams and size bounds, normalised the same way as documents."""
    indexed_templates = [(index, *template) for index, template in enumerate(templates)]
    templates_df = create_local_dataframe(
        spark,
        indexed_templates,
        "number int, licence string, text string, phrase string",
    )
    bigrams = array_distinct(_hash_bigrams(col("text")))
    min_size_ratio = min_dice / (2 - min_dice)
    entry = struct(
        "number",
        "licence",
        bigrams.alias("bigrams"),
        array_distinct(_hash_bigrams(col("phrase"))).alias("required"),
        greatest(
            ceil(F.size(bigrams) * min_size_ratio - _ROUNDING_TOLERANCE), lit(1)
        ).alias("fewest"),
        floor(F.size(bigrams) / min_size_ratio + _ROUNDING_TOLERANCE).alias("most"),
    )
    entries_df = templates_df.agg(collect_list(entry).alias("entries"))
    return from_json(
        lit(entries_df.select(to_json("entries")).first()[0]),
        entries_df.schema["entries"].dataType,
    )


def _matches(bigrams: Column, catalogue: Column, min_dice: float) -> Column:
    """Return all passages that score at least `min_dice` against a template, best match first."""

    def filter_candidate_templates(shared_bigrams: Column) -> Column:
        return F.filter(
            catalogue,
            lambda template: (F.size(shared_bigrams) >= template["fewest"])
            & (
                F.size(array_intersect(template["bigrams"], shared_bigrams))
                >= template["fewest"]
            )
            & _contains_required_phrase(shared_bigrams, template),
        )

    bigrams_in_catalogue = array_intersect(
        bigrams, array_distinct(flatten(catalogue["bigrams"]))
    )
    matches = transform(
        let(bigrams_in_catalogue, filter_candidate_templates),
        lambda template: _match_template(bigrams, template, min_dice),
    )
    return sort_array(flatten(matches), asc=False)


def _match_template(bigrams: Column, template: Column, min_dice: float) -> Column:
    """Return the matches for one template, trying every occurrence of a shared bigram as a start position."""

    def find_matches_at(start: Column) -> Column:
        return let(
            _get_candidate_window(bigrams, start, template["most"]),
            lambda window: _find_prefix_matches(window, start, template, min_dice),
        )

    starts = F.filter(
        index_range(F.size(bigrams)),
        lambda i: array_contains(template["bigrams"], bigrams[i]),
    )
    return flatten(array_compact(transform(starts, find_matches_at)))


def _get_candidate_window(
    bigrams: Column, start: Column, max_distinct: Column
) -> Column:
    """Return a window from `start`, doubled until it exceeds `max_distinct` distinct bigrams or the text ends.

    Repeated bigrams can make the window arbitrarily long.
    """

    def slice_window(doublings: Column) -> Column:
        return F.slice(
            bigrams,
            start + 1,
            least((max_distinct + 1) * F.pow(2, doublings), F.size(bigrams)).cast(
                "int"
            ),
        )

    def keep_first_over_limit(acc: Column, doublings: Column) -> Column:
        return coalesce(
            acc,
            when(
                F.size(array_distinct(slice_window(doublings))) > max_distinct,
                doublings,
            ),
        )

    max_doublings = greatest(
        floor(log2((F.size(bigrams) - start) / (max_distinct + 1))) + 1, lit(0)
    ).cast("int")
    return slice_window(
        coalesce(
            aggregate(
                index_range(max_doublings), lit(None).cast("int"), keep_first_over_limit
            ),
            max_doublings,
        )
    )


def _find_prefix_matches(
    window: Column, start: Column, template: Column, min_dice: float
) -> Column:
    """Return the matches that are prefixes of `window`, or null if it shares too few bigrams with the template.

    `array_distinct` keeps first-occurrence order, so a prefix's distinct bigrams are a prefix of the window's.
    """

    def score_prefixes(distinct_bigrams: Column) -> Column:
        max_size = least(F.size(distinct_bigrams), template["most"]).cast("int")
        sizes = sequence(template["fewest"].cast("int"), max_size)
        candidate_sizes = F.filter(
            sizes,
            lambda size: array_contains(
                template["bigrams"], distinct_bigrams[size - 1]
            ),
        )
        matches = transform(
            candidate_sizes,
            lambda size: _score(
                window, start, F.slice(distinct_bigrams, 1, size), template, min_dice
            ),
        )
        n_shared = F.size(
            array_intersect(F.slice(distinct_bigrams, 1, max_size), template["bigrams"])
        )
        return when(n_shared >= template["fewest"], flatten(array_compact(matches)))

    return let(array_distinct(window), score_prefixes)


def _score(
    window: Column,
    start: Column,
    prefix_bigrams: Column,
    template: Column,
    min_dice: float,
) -> Column:
    """Return the matching prefixes of `window` whose distinct bigrams are `prefix_bigrams`, or null.

    Struct fields are ordered by ranking priority. A licence may end with words it has already used, so each passage
    is returned both with and without those trailing repeats.
    """

    def build_matches(shared_bigrams: Column) -> Column:
        dice = (
            2
            * F.size(shared_bigrams)
            / (F.size(prefix_bigrams) + F.size(template["bigrams"]))
        )

        def get_match_lengths(min_length: Column) -> Column:
            suffix = F.slice(window, min_length + 1, F.size(window))
            n_repeats = coalesce(
                array_position(suffix, get(array_except(suffix, shared_bigrams), 0))
                - 1,
                F.size(suffix),
            )
            return array_distinct(array(min_length, min_length + n_repeats.cast("int")))

        def build_match_struct(length: Column) -> Column:
            return struct(
                F.size(shared_bigrams).alias("shared"),
                dice.alias("dice"),
                (-template["number"]).alias("precedence"),
                (-start).alias("earliness"),
                (length + 1).alias("n_words"),
                template["licence"].alias("licence"),
                start.alias("first_word"),
            )

        matches = transform(
            let(
                array_position(window, element_at(prefix_bigrams, -1)).cast("int"),
                get_match_lengths,
            ),
            build_match_struct,
        )
        return when(
            (dice >= min_dice - _ROUNDING_TOLERANCE)
            & _contains_required_phrase(prefix_bigrams, template),
            matches,
        )

    return let(array_intersect(prefix_bigrams, template["bigrams"]), build_matches)


def _contains_required_phrase(bigrams: Column, template: Column) -> Column:
    return F.size(array_except(template["required"], bigrams)) == 0


def _remove_overlaps(ranked: Column) -> Column:
    """Greedily select non-overlapping matches in rank order, tracking coverage in a mask of one byte per word."""

    def add_if_disjoint(acc: Column, rank: Column) -> Column:
        start = ranked[rank]["first_word"] + 1
        n_words = ranked[rank]["n_words"]
        has_overlap = acc["words"].substr(start, n_words).cast("string").contains("x")
        word_mask = overlay(
            acc["words"], repeat(lit("x"), n_words).cast("binary"), start, n_words
        )
        return when(has_overlap, acc).otherwise(
            build_state(word_mask, array_append(acc["ranks"], rank))
        )

    def build_state(word_mask: Column, ranks: Column) -> Column:
        return struct(word_mask.alias("words"), ranks.alias("ranks"))

    mask_length = array_max(
        transform(ranked, lambda match: match["first_word"] + match["n_words"])
    )
    initial_state = build_state(
        repeat(lit("-"), mask_length).cast("binary"), array().cast("array<int>")
    )
    selected_ranks = aggregate(
        index_range(F.size(ranked)), initial_state, add_if_disjoint
    )["ranks"]
    fields = ("licence", "dice", "first_word", "n_words")
    return transform(
        selected_ranks,
        lambda rank: struct(*(ranked[rank][name].alias(name) for name in fields)),
    )
