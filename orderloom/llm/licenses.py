"""Detect each file's licence from its own notices or from the nearest licence file."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import to_object_array
from orderloom.llm.corpus import broadcast_or_salted_join, stored, text_or_empty
from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.operators.skew import lookup_join
from orderloom.workspace import materialize

# A licence file that matches no template still overrides the licences of ancestor folders.
UNRECOGNISED = "NOASSERTION"

# Prefilter: every notice contains one of these keywords, so texts without any skip matching.
_LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]e|released under|rights reserved|permission|redistribut|public domain"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
# A line without letters or digits, such as an empty comment line, ends a paragraph.
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+(?=[A-Z])|\n")


class LicenseMatcher:
    """Match licence templates using an inverted index of unigram and bigram TF-IDF vectors."""

    def __init__(
        self, templates: Sequence[tuple[str, str]] = TEMPLATES, min_cosine: float = 0.6
    ):
        self._licenses = [name for name, _ in templates]
        self._min_cosine = min_cosine
        self._cue = re.compile(_LICENSE_KEYWORD_PATTERN, re.IGNORECASE)
        if not templates or not all(self._cue.search(text) for _, text in templates):
            raise ValueError(
                f"Templates are needed, and each must hold one of: {_LICENSE_KEYWORD_PATTERN}"
            )
        term_counts = [_count_terms(text) for _, text in templates]
        term_license_pairs = {
            (term, name)
            for name, counts in zip(self._licenses, term_counts)
            for term in counts
        }
        self._rarest = 1 + math.log(len(set(self._licenses)))
        doc_freqs = Counter(term for term, _ in term_license_pairs)
        self._idf = {term: self._rarest - math.log(n) for term, n in doc_freqs.items()}
        postings = defaultdict(list)
        for template_idx, counts in enumerate(term_counts):
            for term, weight in self._unit_vector(counts).items():
                postings[term].append((template_idx, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*p))) for term, p in postings.items()
        }

    def cosines(self, passage: str) -> np.ndarray:
        """Return the cosine similarity between a passage and each template."""
        similarity = np.zeros(len(self._licenses))
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            if term in self._postings:
                template_indices, weights = self._postings[term]
                similarity[template_indices] += weight * weights
        return similarity

    def best(self, text: str) -> tuple[str, float] | None:
        """Return the best (licence, similarity) over all passages, or None if below threshold."""
        candidates = []
        for passage in set(self._passages(text)):
            similarity = self.cosines(passage)
            name = self._licenses[similarity.argmax()]
            cosine = min(similarity.max(), 1.0)
            if cosine >= self._min_cosine:
                candidates.append(
                    (name == ALL_RIGHTS_RESERVED, -round(cosine, 9), name)
                )
        if not candidates:
            return None
        _, cosine, name = min(candidates)
        return name, -cosine

    def _passages(self, text: str) -> Iterator[str]:
        """Yield the full text, then each block, paragraph and sentence with a licence keyword."""
        yield text
        for block in filter(self._cue.search, re.split(r"\n\s*\n", text)):
            yield block
            for paragraph in filter(self._cue.search, _PARAGRAPH_BREAK.split(block)):
                yield paragraph
                yield from filter(self._cue.search, _SENTENCE_BREAK.split(paragraph))

    def _unit_vector(self, counts: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._rarest)
            for term, n in counts.items()
        }
        norm = math.sqrt(sum(weight**2 for weight in weights.values()))
        return {term: weight / norm for term, weight in weights.items()}


def _count_terms(text: str) -> Counter:
    words = _WORD.findall(text.lower().replace("licence", "license"))
    return Counter([*words, *map(" ".join, pairwise(words))])


@stored
def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Resolve the licence of each file, given ``doc_id``, ``path`` and ``text`` columns.

    A notice anywhere in the file's own text takes precedence. Otherwise the file inherits from
    the nearest enclosing folder with licence files (LICENSE, COPYING, etc.); multiple licences in
    one folder are joined with AND. Paths should start with the repository name.

    Returns one row per input row, including duplicates: ``doc_id``, ``path``, ``license``,
    ``similarity``, ``origin`` (license_file, notice or inherited) and ``license_folder``. The last
    four are null if no licence applies. Null and empty texts match no notice, and null or empty
    paths inherit no licence. Ties are broken by licence name. Other columns are ignored.
    """
    matcher = matcher or LicenseMatcher()

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [
            matcher.best(text) if text else None for text in to_object_array(texts)
        ]
        return pa.array(
            matches, pa.struct([("license", pa.string()), ("similarity", pa.float64())])
        )

    candidate_text = F.when(
        text_or_empty().rlike(f"(?i){_LICENSE_KEYWORD_PATTERN}"), text_or_empty()
    )
    path_parts = F.filter(
        F.split(F.col("path").cast("string"), "/"), lambda x: ~x.isin("", ".")
    )
    folder = F.array_join(F.slice("steps", 1, F.size("steps") - 1), "/")
    scanned = materialize(
        files.select(
            "doc_id",
            "path",
            path_parts.alias("steps"),
            F.arrow_udf(match_batch, "license string, similarity double")(
                candidate_text
            ).alias("own"),
        ).select(
            "doc_id",
            "path",
            "own",
            F.when(F.size("steps") > 0, folder).alias("folder"),
            F.try_element_at("steps", F.lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
        )
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own.license").isNotNull(), "notice")
        .when(F.col("nearest").isNotNull(), "inherited")
    )
    is_inherited = origin == "inherited"
    own_license = F.coalesce(
        "own.license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    return lookup_join(
        scanned, _resolve_license_folders(scanned), "folder", "left", ["path"]
    ).select(
        "doc_id",
        "path",
        F.coalesce(own_license, "nearest.license").alias("license"),
        F.coalesce(
            F.when(is_inherited, F.col("nearest.similarity")), "own.similarity"
        ).alias("similarity"),
        origin.alias("origin"),
        F.when(is_inherited, F.col("nearest.ancestor")).alias("license_folder"),
    )


def _resolve_license_folders(scanned: DataFrame) -> DataFrame:
    """Map each folder to its nearest ancestor, including itself, that contains licence files."""
    license_ids = F.sort_array(
        F.collect_set(F.coalesce("own.license", F.lit(UNRECOGNISED)))
    )
    folder_licenses = materialize(
        scanned.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.array_join(license_ids, " AND ").alias("license"),
            F.min("own.similarity").alias("similarity"),
        )
    )
    path_parts = F.array_remove(F.split("folder", "/"), "")
    ancestors = (
        materialize(scanned.select("folder").dropna().distinct())
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(path_parts))))
        .withColumn(
            "ancestor", F.array_join(F.slice(path_parts, 1, F.col("depth")), "/")
        )
    )
    # The join is skewed: every folder descends from the root, so top-level folders are hot keys.
    licensed_ancestors = broadcast_or_salted_join(
        ancestors, folder_licenses, "ancestor", spread_by="folder"
    )
    deepest = F.max(F.struct("depth", "ancestor", "license", "similarity"))
    return materialize(
        licensed_ancestors.groupBy("folder").agg(deepest.alias("nearest"))
    )
