"""Column functions for tokenizing cleaned text and computing per-row term frequencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

# A token is a sequence of two or more Unicode letters or numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]{2,}"

# English words too common to be informative in a review.
STOP_WORDS = tuple(
    """a about after again an and are as at be but by for from had has have in is it its my never
    not of on or so than that the they this to very was we when with would""".split()
)


def extract_terms(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS, max_term_words: int = 2
) -> Column:
    """Return the non-stop-word tokens, followed by their n-grams of up to ``max_term_words`` words.

    N-grams are built after stop word removal, so "waste of money" yields "waste money".
    """
    tokens = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    filtered_tokens = F.filter(tokens, lambda token: ~token.isin(*stop_words))

    def build_ngrams(words: Column, length: int) -> Column:
        last_words = F.slice(words, length, array_size(words))
        return transform(
            last_words,
            lambda last, start: concat_ws(
                " ", *[words[start + i] for i in range(length - 1)], last
            ),
        )

    ngram_lengths = range(2, max_term_words + 1)
    return _bind_once(
        filtered_tokens,
        lambda words: concat(words, *[build_ngrams(words, n) for n in ngram_lengths]),
    )


def counted(terms: Column) -> Column:
    """Sort and run-length encode an array into one ``(term, term_count)`` per distinct term."""

    def run_length_encode(sorted_terms: Column) -> Column:
        indices = transform(sorted_terms, lambda _, i: i)
        run_ends = F.filter(
            indices, lambda i: ~sorted_terms[i].eqNullSafe(get(sorted_terms, i + 1))
        )
        return _bind_once(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    sorted_terms[end].alias("term"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("term_count"),
                ),
            ),
        )

    return _bind_once(sort_array(terms), run_length_encode)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so lambdas do not recompute it per element."""
    return transform(array(value), func)[0]
