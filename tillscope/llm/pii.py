"""PII detection and masking with a conditional random field (CRF) over word shapes."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tillscope.llm import crf
from tillscope.llm.batches import add_text_columns, iter_bounded_batches
from tillscope.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillscope.llm.recurrent import Adam

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# Words that signal PII. These are the only words used as lexical features.
CUE_WORDS = frozenset(
    "api_key call card dr host mail mr mrs ms password phone prof secret ssn tel token".split()
)
# Relative positions of the words whose features contribute to a word's label.
CONTEXT_OFFSETS = (-2, -1, 0, 1)
WORD_CACHE_SIZE = 500_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BOUNDARY_PUNCTUATION = (
    string.punctuation.replace("+", "").replace("(", "").replace(")", "")
)
_TRAILING_PUNCTUATION = ".,:"
_WORD_SHAPE_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)
_REPEATED_CHARS = re.compile(r"(.)\1+")


@dataclass(frozen=True)
class PiiTagger:
    """CRF weights, indexed by (context offset, feature, label) and by label pair. Label 0 is non-PII."""

    kinds: list[str | None]
    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray


def word_features(word: str) -> tuple[str, ...]:
    """Extract a word's features: shape, length, trailing punctuation, and cue or pattern matches."""
    stripped = word.strip(_BOUNDARY_PUNCTUATION) or word
    features = ["word", f"ends:{word[-1] if word[-1] in _TRAILING_PUNCTUATION else ''}"]
    if stripped.lower() in CUE_WORDS:
        features.append(f"cue:{stripped.lower()}")
    if stripped.isalpha():
        return (
            *features,
            (
                "upper"
                if stripped.isupper()
                else "title" if stripped.istitle() else "lower"
            ),
        )
    shape = stripped.translate(_WORD_SHAPE_TABLE)
    features += [
        f"shape:{shape[:20]}",
        "outline:" + _REPEATED_CHARS.sub(r"\1", shape)[:8],
    ]
    features += [
        f"holds:{''.join(sorted(set(shape)))[:8]}",
        f"length:{len(stripped).bit_length()}",
    ]
    return (
        *features,
        next(
            (f"valid:{span[0]}" for span in find_pattern_spans(stripped)), "unchecked"
        ),
    )


def fit_tagger(
    labelled_df: DataFrame,
    sample_rows: int = 5000,
    steps: int = 80,
    penalty: float = 0.05,
) -> PiiTagger:
    """Fit the CRF by maximum conditional likelihood on up to ``sample_rows`` hash-sampled sentences.

    ``labelled_df`` must have ``text`` and ``spans`` columns; nulls are treated as empty. A tagger
    trained without any spans tags nothing.
    """
    token_features, token_kinds, offsets = [], [], [0]
    sample = (
        labelled_df.select("text", "spans").orderBy(xxhash64("text")).take(sample_rows)
    )
    for text, spans in sample:
        for word in _WORD.finditer(text or ""):
            overlapping_kinds = (
                s.kind
                for s in spans or ()
                if s.start < word.end() and word.start() < s.end
            )
            token_features.append(word_features(word[0]))
            token_kinds.append(next(overlapping_kinds, None))
        offsets.append(len(token_features))
    kinds = [None, *sorted(set(token_kinds) - {None})]
    feature_index = {
        name: i
        for i, name in enumerate(
            sorted({f for features in token_features for f in features})
        )
    }
    weights = {
        "emissions": np.zeros((len(CONTEXT_OFFSETS), len(feature_index), len(kinds))),
        "transitions": np.zeros((len(kinds), len(kinds))),
    }
    labels = np.array([kinds.index(kind) for kind in token_kinds], int)
    offsets = np.array(offsets)
    design, token_rows = _build_design_matrix(token_features, feature_index)
    context_indices = _build_context_indices(token_rows, offsets)
    observed = np.zeros_like(weights["transitions"])
    non_initial = np.setdiff1d(range(len(labels)), offsets)
    np.add.at(
        observed,
        (labels[non_initial.astype(int) - 1], labels[non_initial.astype(int)]),
        1,
    )

    optimiser = Adam(weights)
    for _ in range(steps):
        scores = _compute_emission_scores(
            design @ weights["emissions"], context_indices
        )
        errors, expected = crf.forward_backward(scores, weights["transitions"], offsets)
        errors[np.arange(len(labels)), labels] -= 1
        row_errors = [
            [np.bincount(indices, e, len(design)) for e in errors.T]
            for indices in context_indices
        ]
        gradients = {
            "emissions": (np.array(row_errors) @ design).transpose(0, 2, 1),
            "transitions": expected - observed,
        }
        optimiser.step(
            {name: g + penalty * weights[name] for name, g in gradients.items()}, 0.2
        )
    return PiiTagger(
        kinds,
        feature_index,
        *(values.astype(np.float32) for values in weights.values()),
    )


def detect_pii(docs: DataFrame, tagger: PiiTagger, keep_text: bool = True) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    Spans use end-exclusive code point offsets and are sorted by kind and start. Texts are decoded
    without truncation; null and empty texts have no spans. Viterbi ties favour the non-PII label.
    Returns one row per input row, including duplicates. Existing output columns are overwritten.
    """
    cache = {}

    def detect_batch(texts):
        return list(zip(*_detect_spans(texts, tagger, cache)))

    return add_text_columns(
        docs,
        detect_batch,
        f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        keep_text,
    )


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder like ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null texts and other columns are unchanged.
    """
    cache = {}

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        batches = iter_bounded_batches([pa.record_batch({"text": texts})])
        detected = (
            spans
            for _, batch in batches
            for _, spans in _detect_spans(batch, tagger, cache)
        )
        return pa.array(
            (_mask_spans(text.as_py(), spans) for text, spans in zip(texts, detected)),
            pa.string(),
        )

    return docs.withColumn("text", mask_texts("text"))


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def _build_design_matrix(
    words: list[tuple], feature_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a multi-hot row per distinct feature set and each word's row index. Row 0 is padding."""
    row_index = {
        features: row for row, features in enumerate(dict.fromkeys([(), *words]))
    }
    design = np.zeros((len(row_index), len(feature_index)), np.float32)
    for features, row in row_index.items():
        design[
            row, [feature_index[name] for name in features if name in feature_index]
        ] = 1
    return design, np.fromiter(map(row_index.get, words), np.int32)


def _build_context_indices(
    token_rows: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the design matrix rows at ``CONTEXT_OFFSETS`` from each token, padded at text boundaries."""
    padding = max(map(abs, CONTEXT_OFFSETS))
    lengths = np.diff(offsets)
    positions = np.arange(len(token_rows)) + np.repeat(
        padding * np.arange(1, len(offsets)), lengths
    )
    padded = np.zeros(len(token_rows) + padding * len(offsets), np.int32)
    padded[positions] = token_rows
    return [padded[positions + shift] for shift in CONTEXT_OFFSETS]


def _compute_emission_scores(
    row_scores: np.ndarray, context_indices: list[np.ndarray]
) -> np.ndarray:
    return sum(
        table.take(indices, axis=0)
        for table, indices in zip(row_scores, context_indices)
    )


def _group_words_by_features(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Group words with identical features; return a representative per group and each word's group id.

    For alphabetic non-cue words, :func:`word_features` depends only on case and trailing punctuation.
    Every other word gets its own group.
    """
    stripped = pc.ascii_trim(words, _BOUNDARY_PUNCTUATION)
    is_alpha, *case_flags = _iter_case_flags(stripped)
    is_cue = np.array(pc.is_in(pc.utf8_lower(stripped), pa.array(CUE_WORDS)))
    flags = [
        *case_flags,
        *(np.array(pc.ends_with(words, suffix)) for suffix in _TRAILING_PUNCTUATION),
    ]
    shared_keys = len(words) + np.ravel_multi_index(flags, [2] * len(flags))
    keys = np.where(is_alpha & ~is_cue, shared_keys, np.arange(len(words)))
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return words.take(first_indices).to_pylist(), group_ids


def _iter_case_flags(words: pa.Array):
    """Yield the ``isalpha``, ``isupper`` and ``istitle`` masks for ``words``.

    Arrow kernels are used only for ASCII words, as Arrow's Unicode rules differ from Python's.
    """
    is_non_ascii = ~np.array(pc.string_is_ascii(words))
    non_ascii_words = words.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    for kernel, method in (
        (pc.ascii_is_alpha, str.isalpha),
        (pc.ascii_is_upper, str.isupper),
        (pc.ascii_is_title, str.istitle),
    ):
        flags = np.array(kernel(words))
        flags[is_non_ascii] = np.fromiter(
            map(method, non_ascii_words), bool, len(non_ascii_words)
        )
        yield flags


def _tag_words(texts: pa.Array, tagger: PiiTagger, cache: dict) -> list[np.ndarray]:
    """Predict a label for every word in each text."""

    def extract_and_cache(word):
        if len(cache) >= WORD_CACHE_SIZE:
            cache.clear()
        features = word_features(word) if word else ()
        if len(word) <= 64:
            cache[word] = cache.setdefault(features, features)
        return features

    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = tokens.flatten().dictionary_encode()
    offsets = tokens.offsets.to_numpy()
    examples, group_ids = _group_words_by_features(words.dictionary)
    design, group_rows = _build_design_matrix(
        [cache.get(w) or extract_and_cache(w) for w in examples], tagger.features
    )
    token_rows = group_rows[group_ids][words.indices.to_numpy()]
    scores = _compute_emission_scores(
        design @ tagger.emissions, _build_context_indices(token_rows, offsets)
    )
    return np.split(crf.viterbi(scores, tagger.transitions, offsets), offsets[1:-1])


def _detect_spans(texts: pa.Array, tagger: PiiTagger, cache: dict):
    """Yield (regex spans, combined regex and tagger spans) for each text."""
    kind_order = [*PATTERN_KINDS, *tagger.kinds]
    for text, labels in zip(texts.to_pylist(), _tag_words(texts, tagger, cache)):
        base_spans = find_pattern_spans(text)
        tagger_spans = (
            list(_labels_to_spans(text, labels, tagger.kinds, base_spans))
            if labels.any()
            else []
        )
        yield base_spans, sorted(
            base_spans + tagger_spans,
            key=lambda span: (kind_order.index(span[0]), *span[1:]),
        )


def _labels_to_spans(
    text: str, labels: np.ndarray, kinds: list, base_spans: list[Span]
):
    """Yield a punctuation-trimmed span for each run of a PII label, unless it overlaps ``base_spans``."""
    covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        covered[start:end] = True
    for label, run in groupby(
        zip(labels.tolist(), _WORD.finditer(text)), itemgetter(0)
    ):
        if label:
            words = [word for _, word in run]
            span_text = text[words[0].start() : words[-1].end()]
            start = words[-1].end() - len(span_text.lstrip(_BOUNDARY_PUNCTUATION))
            end = words[0].start() + len(span_text.rstrip(_BOUNDARY_PUNCTUATION))
            if start < end and not covered[start:end].any():
                yield kinds[label], start, end
