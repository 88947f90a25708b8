"""Locate tokenizer vocabulary files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file. The file only needs to exist on the machine that submits the job."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has over {MAX_FILE_BYTES} bytes, too many for a vocabulary"
        )
    return Path(path).read_bytes()


def broadcast_tokenizer_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the result of `read_tokenizer_file` to the executors."""
    return spark.sparkContext.broadcast(read_tokenizer_file(path))
