"""From raw documents to token ids: quality rules, line dedup, near-dedup, decontamination and byte-pair encoding.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Empty input produces empty output.
Texts are never truncated, so each text must fit in a single task's memory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from windrow.llm import bpe
from windrow.llm.decontamination import drop_contaminated
from windrow.llm.learned_stems import learn_corpus_stems
from windrow.llm.line_dedup import deduplicate_lines
from windrow.llm.quality import MIN_WORDS, filter_quality_documents
from windrow.llm.simhash import drop_near_duplicates
from windrow.llm.tables import read_corpus_table
from windrow.llm.tokenizer_files import ENCODING_TOKENIZER, get_tokenizer_path
from windrow.operators.frames import derive
from windrow.runtime import scratch_scope, new_shared_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, garbled and toxic documents, including null and empty ones.

    If `sf_dir` has a `labels` table, toxic stems learned from a bounded sample of it extend the built-in word lists.
    """
    return filter_quality_documents(docs, stems=learn_corpus_stems(spark, docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping them only in the last document.

    Documents that become too short for the quality rules are dropped. Unchanged ones are kept, including null texts.
    """
    return deduplicate_lines(
        docs, min_documents=3, min_length=20, min_words_left=MIN_WORDS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row by doc_id in each group of exact or near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed `token_ids`, the token count and a hash of the decoded text. Null texts have no tokens."""
    encoded_df = bpe.round_trip(docs, get_tokenizer_path(ENCODING_TOKENIZER))
    return derive(encoded_df, decoded_sha256="sha2(decoded, 256)").drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the output of the last stage.

    Each stage's output is written as Parquet to a new subdirectory of `output_dir`, which defaults to a path in the
    cluster's shared directory. A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
