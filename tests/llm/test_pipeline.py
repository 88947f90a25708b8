"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, collect_sorted_records, write_corpus
from windrow.llm.tokenizer_files import ENCODING_TOKENIZER, get_tokenizer_path


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    footer = "Subscribe to our weekly letter"
    benchmark_question = generate_text(100, 12)
    clean_docs = {i: generate_text(i, 80 + 10 * i) for i in range(30)}
    long_text = generate_text(200, 4000)
    rows = [
        *clean_docs.items(),
        *(
            (40, None),
            (41, "Too short."),
            (42, generate_text(42, 100).replace(" ", "*** ")),
        ),
        *((i, f"{generate_text(i, 100)}\n{footer}") for i in (50, 51, 52)),
        *(
            (48, f"{generate_text(48, 49)}\n{footer}"),
            (49, f"{generate_text(49, 50)}\n{footer}"),
        ),
        *((i, generate_text(55, 90)) for i in (55, 56, 57)),
        *((60, long_text), (61, long_text + " Amen."), (62, clean_docs[3])),
        (70, f"{generate_text(70, 100)} {benchmark_question.replace(' ', ', ')}"),
    ]
    actual = collect_sorted_records(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, rows, [(1, benchmark_question)])
        )
    )
    shortened_docs = {
        49: generate_text(49, 50),
        50: generate_text(50, 100),
        51: generate_text(51, 100),
    }
    expected = {
        **clean_docs,
        **shortened_docs,
        52: f"{generate_text(52, 100)}\n{footer}",
        57: generate_text(55, 90),
        60: long_text,
    }
    assert [(row["doc_id"], row["text"]) for row in actual] == list(expected.items())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    for row in actual:
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == token_ids
        assert (row["n_chars"], row["n_tokens"]) == (len(row["text"]), len(token_ids))
        assert (
            row["decoded_sha256"]
            == sha256(tokenizer.decode(token_ids).encode()).hexdigest()
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
