"""Test byte-pair encoding, PII detection and masking, HTML extraction and source mixing."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_physical_plan
from tillscope.llm import bpe, crf, pii
from tillscope.llm.html_extraction import extract_main_text, detect_site_templates
from tillscope.llm.mixing import mix_sources
from tillscope.llm.pii_examples import generate_training_examples
from tillscope.llm.pii_patterns import find_pattern_spans
from tillscope.llm.queries import load_multilingual_ranks
from tillscope.sources.tables import create_literal_table

RANKS = load_multilingual_ranks()
ENCODER = bpe.PieceEncoder(RANKS)
TIKTOKEN = tiktoken.Encoding(
    "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@given(st.text("aabet 'sé漢😀\n\t\x1c\x85\xa01!", max_size=60))
def test_bpe_merges_match_tiktoken(text):
    pieces = regex.findall(bpe.SPLIT_PATTERN, text)
    token_ids = [i for piece in pieces for i in bpe.merge_piece(piece.encode(), RANKS)]
    assert token_ids == TIKTOKEN.encode_ordinary(text)
    assert ENCODER.encode([pieces]) == [np.array(token_ids, "<u4").tobytes()]


def test_bpe_round_trips_edge_case_texts(odd_docs):
    rows = bpe.decode(bpe.encode(odd_docs, RANKS), RANKS).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        token_ids = TIKTOKEN.encode_ordinary(row.text or "")
        assert np.frombuffer(
            row.token_ids, "<u4"
        ).tolist() == token_ids and row.n_tokens == len(token_ids)
        assert row.decoded == (row.text or "").encode()
    assert bpe.round_trip(odd_docs, RANKS).collect() == rows
    assert not bpe.decode(bpe.encode(odd_docs.limit(0), RANKS), RANKS).collect()


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 9])
    emissions = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for sequence in np.split(emissions, offsets[1:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(sequence))]
        expected += max(
            paths,
            key=lambda p: sequence[range(len(p)), p].sum()
            + transitions[p[:-1], p[1:]].sum(),
        )
    assert crf.viterbi(emissions, transitions, offsets).tolist() == expected


@given(
    st.integers(0, 1000), st.lists(st.integers(0, 40), max_size=6), st.integers(0, 15)
)
def test_segmented_decoding_matches_full_sequence_decoding(seed, lengths, label_bias):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *lengths])
    # Use integer-valued scores so that many paths tie.
    emissions, transitions = (
        rng.integers(-3, 4, (n, 4)).astype(np.float32) for n in (offsets[-1], 4)
    )
    emissions[:, 0] += label_bias * (rng.random(len(emissions)) < 0.7)
    expected = crf._decode_best_paths(emissions.copy(), transitions, offsets)
    assert crf.viterbi(emissions, transitions, offsets).tolist() == expected.tolist()


def test_viterbi_steps_are_bounded_by_longest_segment(monkeypatch):
    segment_lengths, original_steps = [], crf._steps
    monkeypatch.setattr(
        crf,
        "_steps",
        lambda offsets: segment_lengths.extend(np.diff(offsets))
        or original_steps(offsets),
    )
    emissions = np.tile([9.0, 0.0], (10_000, 1))
    emissions[[70, 71, 9999]] = [0.0, 9.0]
    labels = crf.viterbi(emissions, np.eye(2), np.array([0, len(emissions)]))
    assert np.flatnonzero(labels).tolist() == [70, 71, 9999] and segment_lengths == [
        4,
        2,
    ]


@given(
    st.lists(st.sampled_from(["a@b.c", "_", "@", ".", "1.2", "300", "0", " "])).map(
        "".join
    )
)
def test_linear_time_patterns_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    expected = [("email", *m.span()) for m in emails]
    expected += [
        ("ip", *m.span()) for m in ips if max(map(int, m[0].split("."))) <= 255
    ]
    assert [span for span in find_pattern_spans(text) if span[0] != "card"] == expected


def test_grouped_words_have_identical_features():
    # Includes a title-case letter, cased symbols, uncased letters and the Kelvin sign.
    parts = [
        "",
        *"aZ.,:!(7_éÉßǅªʰİⅣ漢😀\x00",
        "dr",
        "MRS",
        "api_key",
        "to\u212aen",
        "MAİL",
    ]
    words = sorted({"".join(word) for word in product(parts, repeat=3)} - {""})
    representatives, group_ids = pii._group_words_by_features(pa.array(words))
    for word, group_id in zip(words, group_ids, strict=True):
        assert pii.word_features(representatives[group_id]) == pii.word_features(
            word
        ), word


def test_word_features_are_computed_once_per_group(monkeypatch):
    featurized_words = []
    original_word_features = pii.word_features
    monkeypatch.setattr(
        pii,
        "word_features",
        lambda word: featurized_words.append(word) or original_word_features(word),
    )
    words = ["".join(letters) for letters in product("abéжz", repeat=4)]
    texts = pa.array([" ".join(words), ", ".join(words).title(), "", " \n"])
    tagger = pii.PiiTagger(
        [None], {}, np.zeros((len(pii.CONTEXT_OFFSETS), 0, 1)), np.zeros((1, 1))
    )
    assert list(pii._detect_spans(texts, tagger, {})) == [([], [])] * 4
    assert sorted(featurized_words) == ["Aaaa,", "Zzzz", "aaaa"]


def test_masks_pii_and_preserves_clean_text(spark, odd_docs):
    # All names, numbers and credentials are synthetic.
    cases = {
        "😀 jo@example.org, 10.0.0.1 or 4111 1111 1111 1111": "😀 [EMAIL], [IP] or [CARD]",
        "ask Dr. Ann Smith on (555) 123-4567 today": "ask Dr. [NAME] on [PHONE] today",
        "ring +1 (555) 555-0100 about 078-05-1120.": "ring [PHONE] about [NATIONAL_ID].",
        'so token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" ok': 'so token = "[SECRET]" ok',
    }
    clean_texts = [
        "See version 3.1 of 2020-01-05. New York is big.",
        "no 4111111111111112",
        None,
        "",
    ]
    tagger = pii.fit_tagger(generate_training_examples(spark))
    masked_rows = sorted(
        pii.mask_pii(
            create_documents_df(spark, [*cases, *clean_texts]), tagger
        ).collect()
    )
    assert [row.text for row in masked_rows] == [*cases.values(), *clean_texts]

    rows = pii.detect_pii(odd_docs, tagger).collect()
    end = len(EDGE_CASE_TEXTS[7])
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    assert [tuple(span) for row in rows for span in row.spans] == [
        ("email", end - 14, end)
    ]
    untrained_tagger = pii.fit_tagger(generate_training_examples(spark, rows=0))
    assert (
        pii.detect_pii(odd_docs, untrained_tagger).filter("size(spans) > 0").count()
        == 1
    )
    assert pii.detect_pii(odd_docs.limit(0), tagger).isEmpty()


@pytest.mark.parametrize("broadcast_digests", [0, 1000])
def test_removes_templates_and_boilerplate(spark, broadcast_digests):
    template = "<div><p>Shop now</p></div><div>story {}</div>"
    cases = [
        (f"http://a.example/{i}", template.format(i), f"story {i}") for i in range(4)
    ]
    cases += [("http://b.example/", template.format(9), "Shop now\nstory 9")] * 5
    cases += [
        (None, None, ""),
        ("", "", ""),
        (
            None,
            "<script>'</p>'</script><p>a &amp;\n <b>b</b>c<br>1 < 2<!-- x --><p>e",
            "a & bc\n1 < 2\ne",
        ),
        (
            None,
            "<header>x</header>y<article><header>T</header><p id=comments>z</article>",
            "y\nT",
        ),
        (
            None,
            "<p title='>'>a <span class=ad><span>x</span>y</span>b<form>z</form>",
            "a b",
        ),
        ("//c.example", "<div>" * 20_000 + "deep", "deep"),
    ]
    rows = [(i, url, html, "x") for i, (url, html, _) in enumerate(cases)]
    pages_df = create_literal_table(
        spark, rows, "page_id long, url string, html string, site string"
    )
    actual = sorted(
        extract_main_text(
            pages_df, detect_site_templates(pages_df), broadcast_digests
        ).collect()
    )
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for *_, text in cases
    ]
    assert extract_main_text(
        pages_df.limit(0), detect_site_templates(pages_df.limit(0))
    ).isEmpty()


def extract_single_host_texts(spark, html_pages, broadcast_digests=1000):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(html_pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted_df = extract_main_text(
        pages_df, detect_site_templates(pages_df), broadcast_digests
    )
    return [row.text for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize("broadcast_digests", [0, 1000])
def test_removes_template_of_every_layout_on_large_host(spark, broadcast_digests):
    # Synthetic pages; no layout's boilerplate appears on 30% or more of them.
    page_counts_by_layout = {
        "<main><div class=a>Closed on Sundays</div><p>{}</p></main>": 280,
        "<div class=b><p>Start</p><p>Hilfe</p></div><div>{}</div><div class=c>Impressum</div>": 250,
        "<table><tr><td>Home | Products | Contact | About us<td>{}</table>": 50,
        "<div class=d>Accueil</div><div>{}</div>": 20,
        "<article><p>{}</p><div class=e>Thanks for reading</div></article>": 100,
        "<p>{}</p>": 300,
    }
    templates = [
        layout
        for layout, num_pages in page_counts_by_layout.items()
        for _ in range(num_pages)
    ]
    stories = [f"story {i}" for i in range(len(templates))]
    assert (
        extract_single_host_texts(
            spark, map(str.format, templates, stories), broadcast_digests
        )
        == stories
    )


def test_div_inside_main_uses_default_template_threshold(spark):
    banners = ["<div>Shop now</div>"] * 4 + [""] * 6
    html_pages = [
        f"<main><header>story {i}</header>{banner}</main>"
        for i, banner in enumerate(banners)
    ]
    assert extract_single_host_texts(spark, html_pages) == [
        f"story {i}" for i in range(10)
    ]


def test_preserves_reprints_quotations_and_table_values_on_large_host(spark):
    # Synthetic pages.
    report = " ".join(["One report, printed again and again."] * 5)
    page_specs = [
        (f"<article><p>day #</p><p>{report}</p></article>", f"day #\n{report}", 150),
        (
            "<article><p>story #</p><p>To be or not</p></article>",
            "story #\nTo be or not",
            99,
        ),
        ("<table><tr><td>part #</td><td>Yes</td></tr></table>", "part #\nYes", 50),
    ]
    cases = [
        (html.replace("#", str(i)), text.replace("#", str(i)))
        for html, text, num_pages in page_specs
        for i in range(num_pages)
    ]
    assert extract_single_host_texts(spark, [html for html, _ in cases]) == [
        text for _, text in cases
    ]


def test_preserves_text_outside_article_unless_repeated(spark):
    cases = {
        "<div><h1>T</h1><p>story</p></div><article>teaser</article>": "T\nstory\nteaser",
        "<h1>Headline</h1><p>Lead</p><article>body</article>": "Headline\nLead\nbody",
        "<main>first</main><p>second</p><nav>Back</nav>": "first\nsecond",
    }
    html_pages = [f"<div>Shop now</div>{html}" for html in cases]
    assert extract_single_host_texts(spark, html_pages) == list(cases.values())


def test_removes_repeated_teaser_but_preserves_duplicate_articles(spark):
    teaser_pages = [f"<div>story {i}</div><article>teaser</article>" for i in range(8)]
    assert extract_single_host_texts(spark, teaser_pages) == [
        f"story {i}" for i in range(8)
    ]
    report = "One report, fetched on eight different days."
    duplicate_pages = [
        f"<div>day {i}</div><article>{report}</article>" for i in range(8)
    ]
    assert extract_single_host_texts(spark, duplicate_pages) == [
        f"day {i}\n{report}" for i in range(8)
    ]


def test_mixing_reallocates_shortfall_to_siblings_before_ancestors(spark):
    doc_counts = {
        ("a", "scarce"): 5,
        ("a", "rich"): 200,
        ("b", None): 200,
        ("c", "dry"): 10,
    }
    paths = [path for path, num_docs in doc_counts.items() for _ in range(num_docs)]
    rows = [(i, "two words", *path) for i, path in enumerate(paths)]
    docs_df = create_literal_table(
        spark, rows, "doc_id long, text string, domain string, source string"
    )
    mixed_rows, repartitioned_rows = (
        sorted(
            mix_sources(df, ["domain", "source"], {("a",): 2}, 200 / 415, 2).collect()
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    sampled_counts = [
        sum((row.domain, row.source) == path for row in mixed_rows)
        for path in doc_counts
    ]
    assert sampled_counts == [10, 110, 60, 20] and mixed_rows == repartitioned_rows
    assert {row.source for row in mixed_rows if row.epoch == 1} == {"scarce", "dry"}


def test_mixing_with_full_budget_keeps_all_edge_case_rows(odd_docs):
    mixed_df = mix_sources(odd_docs, ["lang", "source"], {})
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS)), 3]
    )
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    assert mix_sources(odd_docs.limit(0), ["source"], {}).isEmpty()


def test_mixing_samples_plan_independent_prefix_without_shuffling_texts(spark):
    docs_df = create_documents_df(spark, ["word " * (1 + i % 7) for i in range(280)])
    half_budget_df = mix_sources(docs_df, ["source"], {}, 0.5)
    assert "Exchange hashpartitioning" not in get_physical_plan(half_budget_df)
    rows = set(half_budget_df.collect())
    for source in ("web", None):
        assert (
            280
            <= sum(len(row.text.split()) for row in rows if row.source == source)
            < 280 + 7
        )
    joined_df = mix_sources(
        docs_df, ["source"], {}, 0.5, range_bits=1, broadcast_bytes=0
    )
    assert set(joined_df.collect()) == rows
    assert set(mix_sources(docs_df, ["source"], {}, 0.25).collect()) < rows
