"""Licence scanning: determine the licence of each file in a collection of repositories.

Licence files, and legal passages anywhere in other files, are matched to templates by cosine similarity of sparse
TF-IDF vectors. A file without its own notice inherits from the licence file in the nearest enclosing folder. That
folder is found by joining each distinct folder's ancestors to the licensed folders, which avoids shuffling the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from windrow.llm.batches import with_arrow_columns
from windrow.llm.columns import PassthroughColumns
from windrow.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from windrow.operators.frames import derive, top_n_per_group
from windrow.operators.lookup import attach
from windrow.runtime import materialise, estimate_input_bytes

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 32 << 20

# Titles of related licences differ in one word, so a title must match almost exactly.
MIN_TITLE_SIMILARITY = 0.95

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_LICENCE_KEYWORD_PATTERN = r"(?i)licen[cs]e|rights reserved|permission|distribut|public domain|released under|\bcc[ -]?(by|0)"
_COPYRIGHT_PATTERN = re.compile(
    r"(?m)(copyright\s+(\(c\)|©|\d{4})|©).{0,120}?(?=all rights|licen[cs]ed|released|\.\s|$)"
)
_TITLE_PATTERN = re.compile(r"(?is)\s*(.{0,120}?\bversion\s+\d+(\.\d+)?|[^\n]*)")
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)?")


def read_templates(spark: SparkSession, template_dir: str) -> list[tuple[str, str]]:
    """Read the full licence texts in `template_dir` as templates named after their files, such as `GPL-3.0.txt`."""
    texts_df = spark.read.text(template_dir, wholetext=True)
    if estimate_input_bytes(texts_df) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"{template_dir} holds more than {MAX_TEMPLATE_CHARS} bytes")
    rows = texts_df.select("_metadata.file_name", "value").collect()
    return sorted((name.removesuffix(".txt"), text) for name, text in rows)


def detect_licences(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add `is_licence_file` (from `path`), `own_licence` (from `text`) and its cosine similarity `own_similarity`.

    `templates` are (identifier, text) pairs; use `read_templates` to extend the defaults with full texts. A licence
    file is matched on its full text, falling back to its title and then to `NOASSERTION`. Other files use the notice
    with the most matching text, and any licence takes precedence over "all rights reserved"; ties go to the earlier
    notice and template. With no notice, as for null and empty texts, both results are null. A null path is not a
    licence file. Texts are searched in full and must fit in task memory.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    index_bc = files_df.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def detect_batch(texts: pa.Array, is_licence_file: pa.Array) -> tuple[list, list]:
        licences = [
            UNRECOGNISED if is_licence else None
            for is_licence in is_licence_file.to_pylist()
        ]
        similarities: list[float | None] = [None] * len(texts)
        is_candidate = pc.or_(
            pc.match_substring_regex(texts, _LICENCE_KEYWORD_PATTERN), is_licence_file
        ).fill_null(False)
        # Most licence files are duplicates, so cache the results to score each distinct text once per batch.
        find_best_notice = cache(index_bc.value.best_notice)
        for row in np.flatnonzero(is_candidate):
            if match := find_best_notice(
                texts[row].as_py(), is_licence_file[row].as_py(), min_similarity
            ):
                licences[row], similarities[row] = match
        return licences, similarities

    passthrough = PassthroughColumns(files_df, "path", "text")
    df = derive(
        passthrough.rows,
        is_licence_file=f"(path RLIKE r'{_LICENCE_FILE_PATTERN}') IS TRUE",
    )
    df = with_arrow_columns(
        df,
        ["text", "is_licence_file"],
        detect_batch,
        "own_licence string, own_similarity double",
    )
    return passthrough.restore(df, "is_licence_file", "own_licence", "own_similarity")


def inherit_licences(detected_df: DataFrame) -> DataFrame:
    """Add each file's effective `licence`, its `similarity`, the `licence_path` that declares it, and `inherited`.

    `detected_df` is the output of `detect_licences` with a `repository` column. It is materialised once, so drop the
    text unless it is needed. An unrecognised licence file shadows those in ancestor folders. If a folder has several,
    the most similar is used, with ties broken by path. Files with a null repository or path neither inherit nor
    propagate a licence. Files without a licence get null `licence`, `similarity` and `licence_path`.
    """
    detection_cols = ["is_licence_file", "own_licence", "own_similarity"]
    passthrough = PassthroughColumns(detected_df, "repository", "path", *detection_cols)
    path_parts = "array_remove(array_remove(split(path, '/'), ''), '.')"
    folder_parts = f"slice({path_parts}, 1, greatest(size({path_parts}) - 1, 0))"
    df = materialise(
        derive(passthrough.rows, folder=f"array_join({folder_parts}, '/')")
    )
    folder_keys = ["repository", "folder"]
    valid_df = df.dropna(subset=folder_keys)
    licences_df = top_n_per_group(
        valid_df.filter("is_licence_file"),
        folder_keys,
        ["own_similarity DESC", "path", "own_licence"],
    )
    licences_df = licences_df.selectExpr(
        "repository",
        "folder AS ancestor",
        "struct(own_licence, own_similarity, path) AS above",
    )

    depth_expr = "explode(sequence(0, IF(folder = '', 0, size(split(folder, '/')))))"
    ancestors_df = derive(valid_df.select(folder_keys).distinct(), depth=depth_expr)
    ancestors_df = derive(ancestors_df, ancestor="substring_index(folder, '/', depth)")
    nearest_df = top_n_per_group(
        attach(ancestors_df, licences_df, ["repository", "ancestor"]),
        folder_keys,
        ["depth DESC"],
    )
    df = derive(
        attach(df, nearest_df.select(*folder_keys, "above"), folder_keys, "left"),
        licence="coalesce(own_licence, above.own_licence)",
        similarity="IF(own_licence IS NULL, above.own_similarity, own_similarity)",
        licence_path="IF(own_licence IS NULL, above.path, path)",
        inherited="own_licence IS NULL AND above IS NOT NULL",
    )
    return passthrough.restore(df, "licence", "similarity", "licence_path", "inherited")


class TemplateIndex:
    """An inverted index of the templates' L2-normalised TF-IDF vectors over word unigrams and bigrams.

    IDF is computed over the licences rather than the corpus, so a file's result doesn't depend on other files.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._licences = [licence for licence, _ in templates]
        doc_freqs = Counter(
            term
            for _, term in {
                (licence, term)
                for licence, text in templates
                for term in _extract_terms(text)
            }
        )
        self._rarest = math.log(1 + len(set(self._licences)))
        self._rarity = {
            term: math.log(1 + len(set(self._licences)) / n)
            for term, n in doc_freqs.items()
        }
        postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            vector = self.vector(text)
            norm = math.hypot(*vector.values())
            for term, weight in vector.items():
                postings[term].append((template_id, weight / norm))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def vector(self, text: str) -> dict[str, float]:
        """Return the TF-IDF weight of each term. Out-of-vocabulary terms get the maximum IDF."""
        counts = Counter(_extract_terms(text))
        return {
            term: (1 + math.log(n)) * self._rarity.get(term, self._rarest)
            for term, n in counts.items()
        }

    def closest(self, passage: str) -> tuple[str, float, float]:
        """Return the most similar template's licence, its cosine similarity, and the passage's projection onto it."""
        vector = self.vector(passage)
        dot_products = np.zeros(len(self._licences))
        for term, weight in vector.items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                dot_products[template_ids] += weight * weights
        best = dot_products.argmax()
        return (
            self._licences[best],
            min(dot_products[best] / (math.hypot(*vector.values()) or 1), 1.0),
            dot_products[best],
        )

    def best_notice(
        self, text: str, match_full_text: bool, min_similarity: float
    ) -> tuple[str, float] | None:
        """Return the best match as (licence, cosine similarity), or None if nothing is similar enough.

        With `match_full_text`, match the full text and fall back to its title. Otherwise use the top-scoring passage.
        """
        if match_full_text:
            full_match = self.closest(text)
            title_match = self.closest(_TITLE_PATTERN.match(text)[1])
            return (
                full_match[:2]
                if full_match[1] >= min_similarity
                else title_match[:2] if title_match[1] >= MIN_TITLE_SIMILARITY else None
            )
        passages = dict.fromkeys(self._legal_passages(text))
        matches = [
            match for match in map(self.closest, passages) if match[1] >= min_similarity
        ]
        best = max(
            matches,
            key=lambda match: (match[0] != ALL_RIGHTS_RESERVED, match[1] * match[2]),
            default=None,
        )
        return best and best[:2]

    def _legal_passages(self, text: str) -> Iterator[str]:
        """Yield lines and sentences with a licence keyword, and enclosing blocks that mostly use template words."""
        for is_legal, group in groupby(text.splitlines(), self._sounds_legal):
            lines = list(group)
            keyword_lines = [
                line for line in lines if re.search(_LICENCE_KEYWORD_PATTERN, line)
            ]
            if is_legal and keyword_lines:
                yield "\n".join(lines)
            for line in keyword_lines:
                yield line
                yield from (
                    sentence
                    for sentence in line.split(". ")
                    if re.search(_LICENCE_KEYWORD_PATTERN, sentence)
                )

    def _sounds_legal(self, line: str) -> bool:
        words = _words(line)
        return 4 * sum(word in self._rarity for word in words) >= 3 * len(words)


def _words(text: str) -> list[str]:
    """Split `text` into lower-cased words, stripping the years and names in copyright statements."""
    return _TOKEN_PATTERN.findall(
        _COPYRIGHT_PATTERN.sub(" ", text.lower().replace("licence", "license"))
    )


def _extract_terms(text: str) -> list[str]:
    words = [word for word in _words(text) if word not in ("a", "the")]
    return [*words, *map(" ".join, pairwise(words))]
