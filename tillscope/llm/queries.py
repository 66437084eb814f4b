"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, when

from tillscope.llm import (
    bpe,
    html_extraction,
    lm_scoring,
    mixing,
    neighbours,
    pii,
    quality,
)
from tillscope.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from tillscope.llm.language_id import fit_language_id, identify_language
from tillscope.llm.pii_examples import generate_training_examples
from tillscope.llm.pii_patterns import PATTERN_KINDS
from tillscope.llm.top_k import find_top_inner_products
from tillscope.scratch import materialize, ensure_min_partitions
from tillscope.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_FILTER = "vec_id % 100 = 0"

# Mixture settings: these sources form the curated domain and all others the web domain. Within each,
# English has four times the weight of any other language, and sources are weighted equally.
CURATED_SOURCES = ("src1", "src2", "src3", "src4", "src5")
MIXTURE_WEIGHTS = {("web",): 0.7, ("curated",): 0.3, ("*", "en"): 4.0}
MIXTURE_EPOCHS = 3


def get_mixture_levels() -> list[Column | str]:
    """Return the columns of the mixture hierarchy: domain, language and source."""
    domain = when(col("source").isin(*CURATED_SOURCES), "curated").otherwise("web")
    return [domain, "lang", "source"]


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 matches by integer inner product for every 100th vector."""
    vectors = read_table(spark, sf_dir, "embeddings", declared=False)
    return find_top_inner_products(vectors.filter(QUERY_FILTER), vectors)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood with language models trained on 6/7 of the corpus."""
    docs = _read_documents(spark, sf_dir)
    is_holdout = _is_holdout(7, 2)
    scores = lm_scoring.score_documents(
        docs, lm_scoring.fit_language_model(docs.filter(~is_holdout))
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    docs = _read_documents(spark, sf_dir)
    is_holdout = _is_holdout(3, 1)
    model = fit_language_id(docs.filter(~is_holdout))
    texts = docs.select("doc_id", is_holdout.alias("held_out"), "text")
    return identify_language(texts, model, keep_text=False)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a corpus-sized mixture, upsampling underrepresented sources for up to three epochs."""
    docs = read_table(spark, sf_dir, "documents", declared=False)
    return mixing.mix_sources(
        docs, get_mixture_levels(), MIXTURE_WEIGHTS, max_epochs=MIXTURE_EPOCHS
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, sf_dir), load_multilingual_ranks()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = ensure_min_partitions(
        read_table(spark, sf_dir, "pages", declared=False), "page_id"
    )
    return html_extraction.extract_main_text(
        pages, html_extraction.detect_site_templates(pages)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 2/3 of the labels."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    is_holdout = _is_holdout(3, 1)
    doc_stats = materialize(quality.with_document_statistics(docs, keep_text=False))
    labels = read_table(spark, sf_dir, "labels", declared=False).filter(~is_holdout)
    scored = quality.score_quality(doc_stats, quality.fit_quality(doc_stats, labels))
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th vector."""
    vectors = read_table(spark, sf_dir, "embeddings", declared=False)
    return neighbours.find_nearest_neighbours(
        vectors.filter(QUERY_FILTER), neighbours.build_graph(vectors)
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, sf_dir), SimilarityConfig(words=4, percent=85)
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 hash of the regex matches."""

    def format_spans(spans_col):
        return expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    detections = pii.detect_pii(
        docs, pii.fit_tagger(generate_training_examples(spark)), keep_text=False
    )
    count_exprs = [
        f"bigint(size(filter(base_spans, s -> s.kind = '{k}'))) AS n_{k}"
        for k in PATTERN_KINDS
    ]
    return detections.select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, sf_dir, "documents", declared=False), "doc_id"
    )


def _is_holdout(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
