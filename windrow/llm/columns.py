"""SQL expressions on texts, and the handling of the columns that an operator only carries along."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tells rows apart even where ids are null or repeated. Rows that agree in both are copies and share their result.
ROW_KEY_EXPRS = {"id_hash": "xxhash64(doc_id)", "text_hash": "xxhash64(text)"}

# The type of a list of half-open ranges of bytes or words.
SPANS_TYPE = "array<struct<start: long, stop: long>>"


def ascii_lower(text: str) -> str:
    """Lower-case A to Z only. The much faster `lower` does the same on pure ASCII."""
    by_table = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {by_table})"


class PassthroughColumns:
    """Gives all but the `used` columns neutral names in `rows`, so that none can clash with a working column."""

    def __init__(self, table: DataFrame, *used: str):
        absent = [name for name in used if name not in table.columns]
        if absent:
            raise ValueError(f"the table lacks the columns {absent}")
        self._names = {
            name if name in used else f"carried_{i}": name
            for i, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def restore(self, rows: DataFrame, *results: str) -> DataFrame:
        """The input columns under their own names, followed by `results`, which replace any of the same name."""
        carried = [
            F.col(now).alias(name)
            for now, name in self._names.items()
            if name.lower() not in results
        ]
        return rows.select(*carried, *results)
