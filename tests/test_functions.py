"""Compare column functions with plain Python on synthetic, deliberately malformed text."""

from __future__ import annotations

import string
import sys
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillscope.functions import terms, text, times
from tillscope.sources.tables import create_literal_table

TEXT_FRAGMENTS = [
    *"<>.'- \t\n\r\x1c\x85\xa07٣aİΣßž🙂",
    "http",
    "HTTP",
    "www.",
    "word",
    "\N{EM SPACE}",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=30, max_size=60
)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_literal_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def reference_clean_review(review: str) -> str:
    """Apply the cleaning rules character by character, without regular expressions."""
    remaining, without_tags = review.lower(), ""
    while remaining:
        tag_end = remaining.split("\n")[0].find(">") if remaining[0] == "<" else -1
        without_tags += " " if tag_end > 0 else remaining[0]
        remaining = remaining[max(tag_end, 0) + 1 :]
    words = []
    for word in without_tags.split():
        url_starts = [word[:-1].find(prefix) for prefix in ("http", "www.")]
        without_url = word[
            : min((start for start in url_starts if start >= 0), default=None)
        ]
        chars = [
            " " if c.isdecimal() else c
            for c in without_url
            if c not in string.punctuation
        ]
        words += "".join(chars).split()
    return " ".join(words)


def test_clean_text_examples(spark):
    examples = {
        "Great<br />MOVIE!!! 10/10": "great movie",
        "Don't<br />re-use abc123def": "dont reuse abc def",
        "see www.x.org/a now": "see now",
        "httpd rocks, http too": "rocks http too",
        "a<b\nc>d": "ab cd",
        "a<b\rc>d": "a d",
        "Ačiū „labai“ ٣": "ačiū „labai“",
        "123 !!!": "",
        None: "",
    }
    assert apply_column_function(spark, text.clean_text, examples) == list(
        examples.values()
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_clean_text_matches_reference_implementation(spark, reviews):
    assert apply_column_function(spark, text.clean_text, reviews) == [
        reference_clean_review(review) for review in reviews
    ]


def test_long_text_is_cleaned_and_counted_without_truncation(spark):
    review = "Fine, 1 fine. " * 100_000 + "End"

    def count_terms(column):
        return terms.counted(terms.extract_terms(text.clean_text(column)))

    assert dict(apply_column_function(spark, count_terms, [review])[0]) == {
        "end": 1,
        "fine": 200_000,
        "fine end": 1,
        "fine fine": 199_999,
    }


def test_review_whitespace_matches_python_isspace():
    assert set(text.REVIEW_WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_is_blank_and_word_count(spark):
    assert apply_column_function(spark, text.is_blank, [None, "", "\t\xa0", " a"]) == [
        True,
        True,
        True,
        False,
    ]
    assert apply_column_function(spark, text.word_count, ["", "one", "one two"]) == [
        0,
        1,
        2,
    ]


def test_slugify_transliterates_only_mapped_letters(spark):
    assert apply_column_function(spark, text.slugify, ["Žalių ąsočių", "É-\tx"]) == [
        "zalių_asocių",
        "é-\tx",
    ]


def test_image_url_uses_last_filename(spark):
    fields = ["a/1.svg,a/2.svg", "plain.svg ", "folder/", "", None]
    urls = apply_column_function(
        spark, lambda column: text.build_image_url(column, "u//"), fields
    )
    assert urls == ["u/2.svg", "u/plain.svg ", "u/", "u/", "u/"]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_ngrams_skip_stop_words_and_count_overlaps(spark, longest):
    tokens_by_text = {
        "waste of money": ["waste", "money"],
        "no no no x—ok": ["no", "no", "no", "ok"],
        "a": [],
    }

    def count_terms(column):
        return terms.counted(terms.extract_terms(column, max_term_words=longest))

    for actual, tokens in zip(
        apply_column_function(spark, count_terms, tokens_by_text),
        tokens_by_text.values(),
        strict=True,
    ):
        ngrams = [
            tokens[i : i + n]
            for n in range(1, longest + 1)
            for i in range(len(tokens) - n + 1)
        ]
        assert dict(actual) == Counter(map(" ".join, ngrams))


def test_extract_terms_with_empty_stop_word_list(spark):
    assert apply_column_function(
        spark, lambda column: terms.extract_terms(column, (), 1), ["of the"]
    ) == [["of", "the"]]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_values = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00",
        "２024-01-01 00:00:00",
    ]
    parsed = apply_column_function(
        spark, times.parse_time, ["2024-02-29 23:59:59", *invalid_values]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid_values)


def test_days_are_floored_and_ignore_daylight_saving(spark):
    # This timestamp falls in the daylight saving gap of the session time zone.
    start = times.time_literal(datetime(2024, 3, 31, 3, 30))
    ends = [
        datetime(2024, 4, 1, 3, 29),
        datetime(2024, 4, 1, 3, 30),
        datetime(2024, 3, 31, 2),
        None,
    ]
    days = apply_column_function(
        spark, lambda end: times.days_between(start, end), ends, "timestamp_ntz"
    )
    assert days == [0, 1, -1, None]
