"""Predefined reports that run each corpus operator on the tables in a directory. Each takes (spark, data_dir).

Reports return hashes instead of full texts and id lists, so that two runs or two corpora are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.llm import bpe
from windrow.llm.decontamination import find_contamination
from windrow.llm.language import train_language_model
from windrow.llm.learned_stems import learn_corpus_stems
from windrow.llm.licences import detect_licences, inherit_licences
from windrow.llm.line_dedup import drop_common_lines
from windrow.llm.lm_scoring import train_word_model
from windrow.llm.page_labels import label_pages
from windrow.llm.quality import RULES, score_quality, with_stem_rules
from windrow.llm.simhash import add_fingerprints, cluster_near_duplicates
from windrow.llm.suffix_dedup import remove_repeated_passages
from windrow.llm.tables import read_corpus_table
from windrow.llm.text_signals import add_text_signals
from windrow.llm.token_counts import count_tokens
from windrow.llm.tokenizer_files import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    get_tokenizer_path,
)
from windrow.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from windrow.operators.frames import derive

CONTEXT_TOKENS = 4096

URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document. A line of 20+ characters found in 3+ documents is kept in only one."""
    deduplicated = drop_common_lines(
        _read_document_texts(spark, data_dir), min_documents=3, min_length=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        _read_document_texts(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, quality probability, failed rules and whether it is kept.

    If the directory has a `labels` table, abusive stems learned from a bounded sample extend the built-in word lists.
    """
    docs = _read_document_texts(spark, data_dir)
    stems = learn_corpus_stems(spark, docs, data_dir)
    scored = score_quality(
        add_text_signals(docs, stems).drop("text"), with_stem_rules(RULES, stems)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing every passage of 400+ bytes that occurs more than once in the corpus.

    `n_shared_words` counts words in passages of over 50 words shared with another document, regardless of byte length.
    """
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_bytes=400, shared_words=51
    )
    removal_exprs = [
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    shared_exprs = ["n_shared_words", "n_shared_words > 0 AS shares_passage"]
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", *removal_exprs, *shared_exprs
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked `held_out` and excluded from training.

    Documents with a null id are neither held out nor used for training.
    """
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    docs = derive(docs, held_out="crc32(string(doc_id)) % 3 = 1")
    predictions = train_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions.selectExpr(
        "doc_id", "held_out IS TRUE AS held_out", "lang_pred", "score"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence detected in each document, falling back to that of the nearest parent directory with one.

    Each source is treated as a repository, with paths derived from the digits of the id: 1234 becomes `1/2/3/1234`.
    A document that declares a licence acts as the licence file for its directory.
    """
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "source")
    files = derive(
        docs,
        repository="source",
        path="regexp_replace(string(doc_id DIV 10), '.', '$0/') || doc_id",
    )
    detected = derive(
        detect_licences(files).drop("text"), is_licence_file="own_licence IS NOT NULL"
    )
    columns = [
        "doc_id",
        "repository",
        "path",
        "licence",
        "similarity",
        "inherited",
        "licence_path",
    ]
    return inherit_licences(detected).select(columns)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        10,
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, falling back to the labels of crawled pages with the same template."""
    pages = label_pages(
        read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    classified = filter_urls(pages, URL_RULES, pages.unwanted)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the hashes of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _read_document_texts(spark, data_dir), get_tokenizer_path(ENCODING_TOKENIZER)
    )
    hash_exprs = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return tokenized.selectExpr("doc_id", "n_tokens", *hash_exprs)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its near-duplicate cluster at Hamming radius 3."""
    clustered = cluster_near_duplicates(
        add_fingerprints(_read_document_texts(spark, data_dir), shingle_words=3).drop(
            "text"
        ),
        radius=3,
    )
    fingerprint_expr = "lower(lpad(hex(simhash), 16, '0')) AS fingerprint"
    return clustered.selectExpr(
        "doc_id", fingerprint_expr, "component_id", "component_size"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a unigram baseline and a maximum-entropy language model.

    One seventh of the documents are marked `held_out` and excluded from training both models. Documents with a null
    id are neither held out nor used for training.
    """
    docs = derive(
        _read_document_texts(spark, data_dir), held_out="crc32(string(doc_id)) % 7 = 2"
    )
    scored = train_word_model(docs.filter("NOT held_out")).score(docs)
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scored.selectExpr(
        "doc_id",
        "held_out IS TRUE AS held_out",
        *count_columns,
        "base_score",
        "score",
        "perplexity",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
