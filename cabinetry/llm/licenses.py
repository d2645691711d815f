"""Detect license notices embedded in documents of any length.

Texts are compared by three-word *shingles*, ignoring case and punctuation. Each template is split
into chunks, and each document into sliding windows of twice the chunk size with 50% overlap, so
every chunk of a quoted notice is fully contained in some window. MinHash LSH matches windows to
chunks to retrieve a small set of candidate templates. Candidates are then verified exactly: a span
of the document matches if it contains enough of the template's shingles and its version numbers.

The template index is shipped to every task, so the scan is a single pass with no shuffle.
"""

import argparse
import bisect
import heapq
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_sort,
    arrow_udf,
    concat_ws,
    length,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from cabinetry.llm.words import (
    HashedWords,
    iter_chunk_slices,
    hash_words,
    mix64,
    span_hashes,
    windows,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
# Maximum length of a match relative to its template, to allow for inserted names and years.
MAX_SPAN_RATIO = 1.5
# A dotted number, or a number prefixed with "version" or "v". These must match exactly.
VERSION_NUMBER_PATTERN = re.compile(
    r"(?i)\d+(?:\.\d+)+|(?<=version )\d+|(?<=\bv\. )\d+|(?<=\bv)\d+"
)

# Chunk sizes in shingles. Each template uses the largest size that does not exceed its length.
CHUNK_SIZES = (1, 2, 4, 8, 16)
HASHES_PER_BAND = 2
MISS_PROBABILITY = 1e-4

# The index uses about 40 bytes per template character, and every task holds a copy in memory.
MAX_TEMPLATE_CHARACTERS = 4_000_000

# Standard notices for common licenses, as (SPDX identifier, text).
LICENSE_NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "The MIT License (MIT)"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. 3. Neither the name of the copyright holder nor the names "
        "of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-2.1", "Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("AGPL-3.0", "Affero General Public License, version 3"),
    *(
        (
            f"{identifier}-or-later",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.",
        )
        for identifier, name, version in [
            ("GPL-1.0", "General Public License", "1"),
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        ]
    ),
    *(
        (f"CC-{terms}-4.0", notice)
        for terms, name in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for notice in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]
# Source files may also declare their license with an SPDX tag.
LICENSE_NOTICES += [
    (name, f"SPDX-License-Identifier: {name}") for name in dict(LICENSE_NOTICES)
]

LICENSE_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("license", pa.string()),
            ("containment", pa.float64()),
        ]
    )
)


class LshBandIndex(NamedTuple):
    """LSH index for one chunk size: sorted band keys and the template id of each key.

    ``least_shared`` is the minimum overlap, in shingles, guaranteed for a match's best chunk.
    """

    piece_size: int
    least_shared: int
    n_bands: int
    shingles: np.ndarray
    keys: np.ndarray
    templates: np.ndarray


class LicenseTemplate(NamedTuple):
    """A notice's distinct shingles, those ending in a version number, and its maximum span."""

    shingles: np.ndarray
    required: frozenset[int]
    longest_stretch: float


def _compute_shingles(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and each text's offset into them."""
    starts, text_ids = windows(words.offsets, SHINGLE_WORDS)
    offsets = np.searchsorted(text_ids, np.arange(len(words.offsets)))
    return span_hashes(words.hashes, starts, starts + SHINGLE_WORDS), offsets


def compute_num_bands(chunk_size: int, min_overlap: int) -> int:
    """Return the band count for a chunk to collide with a window sharing ``min_overlap`` shingles.

    Their Jaccard similarity j is at least ``min_overlap / (3 * chunk_size - min_overlap)``, and
    b bands of r hashes all miss with probability ``(1 - j**r) ** b``.
    """
    similarity = min_overlap / (3 * chunk_size - min_overlap)
    return math.ceil(
        math.log(MISS_PROBABILITY) / math.log(1 - similarity**HASHES_PER_BAND)
    )


def compute_band_keys(shingles: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one key per band of the MinHash signature of a window or chunk."""
    seeds = mix64(np.arange(1, n_bands * HASHES_PER_BAND + 1))
    signature = mix64(shingles[:, None] ^ seeds).min(axis=0)
    return mix64(signature ^ seeds).reshape(n_bands, HASHES_PER_BAND).sum(axis=1)


def build_band_indexes(
    templates: list[np.ndarray], min_containment: float
) -> list[LshBandIndex]:
    """Build one LSH index per chunk size from templates given as shingle sequences."""
    indexes = []
    for size, next_size in itertools.pairwise([*CHUNK_SIZES, math.inf]):
        group = {
            i: seq for i, seq in enumerate(templates) if size <= len(seq) < next_size
        }
        if not group:
            continue
        # In the worst case, a match's missing shingles are spread evenly across its chunks.
        min_overlap = size - max(
            int(len(seq) * (1 - min_containment) + 1e-9) // (len(seq) // size)
            for seq in group.values()
        )
        n_bands = compute_num_bands(size, min_overlap)
        chunks = [
            (i, s)
            for i, seq in group.items()
            for s in range(0, len(seq) - size + 1, size)
        ]
        keys = np.concatenate(
            [compute_band_keys(group[i][s : s + size], n_bands) for i, s in chunks]
        )
        template_ids = np.repeat([i for i, _ in chunks], n_bands).astype(np.int32)
        order = np.argsort(keys)
        shingles = np.unique(np.concatenate(list(group.values())))
        indexes.append(
            LshBandIndex(
                size, min_overlap, n_bands, shingles, keys[order], template_ids[order]
            )
        )
    return indexes


def find_candidate_templates(
    shingles: np.ndarray, hit_positions: np.ndarray, index: LshBandIndex
) -> set[int]:
    """Return the ids of templates with a chunk that shares a band key with a document window.

    ``hit_positions`` are the positions of document shingles that occur in any template. Windows
    with too few hits cannot contain a match's best chunk, so their signatures are not computed.
    """
    lookup_idx = np.searchsorted(index.shingles, shingles[hit_positions]) % len(
        index.shingles
    )
    hit_positions = hit_positions[index.shingles[lookup_idx] == shingles[hit_positions]]
    if len(hit_positions) < index.least_shared:
        return set()

    hits_per_stride = np.append(np.bincount(hit_positions // index.piece_size), 0)
    candidate_ids = set()
    for window in np.flatnonzero(
        hits_per_stride[:-1] + hits_per_stride[1:] >= index.least_shared
    ):
        start = window * index.piece_size
        keys = compute_band_keys(
            shingles[start : start + 2 * index.piece_size], index.n_bands
        )
        lefts, rights = (
            np.searchsorted(index.keys, keys, side) for side in ("left", "right")
        )
        for left, right in zip(lefts[lefts < rights], rights[lefts < rights]):
            candidate_ids.update(index.templates[left:right].tolist())
    return candidate_ids


def _build_template(
    text: str, words: HashedWords, shingles: np.ndarray
) -> LicenseTemplate:
    """Build a template from a single notice's ``text`` and its ``words`` and ``shingles``."""
    in_version = np.zeros(len(words.starts), bool)
    for version in VERSION_NUMBER_PATTERN.finditer(text):
        in_version |= (words.starts < version.end()) & (words.ends > version.start())
    required = shingles[in_version[SHINGLE_WORDS - 1 :]]
    return LicenseTemplate(
        np.unique(shingles),
        frozenset(required.tolist()),
        MAX_SPAN_RATIO * len(shingles),
    )


def find_candidate_spans(
    positions: list[int],
    hashes: list[int],
    template: LicenseTemplate,
    min_containment: float,
) -> Iterator[tuple[int, int, int]]:
    """Yield (distinct shingle count, first index, last index) for each possible end of a match.

    ``positions`` and ``hashes`` describe the document shingles that occur in the template.
    """
    counts, first = Counter(), 0
    for last, (position, shingle) in enumerate(zip(positions, hashes)):
        counts[shingle] += 1
        while (
            position - positions[first] >= template.longest_stretch
            or counts[hashes[first]] > 1
        ):
            counts[hashes[first]] -= 1
            if not counts[hashes[first]]:
                del counts[hashes[first]]
            first += 1
        meets_threshold = len(counts) / len(template.shingles) >= min_containment
        if meets_threshold and counts.keys() >= template.required:
            yield len(counts), first, last


def select_non_overlapping_matches(
    shingles: np.ndarray,
    hit_positions: np.ndarray,
    templates: dict[int, LicenseTemplate],
    min_containment: float,
) -> list[tuple[int, int, int, float]]:
    """Return non-overlapping matches as (first position, last position, template id, containment).

    Spans are selected greedily by matched minus missing shingles, with ties broken by shortest
    span, lowest template id, then earliest position. A span that overlaps a selected match is
    trimmed to its non-overlapping suffix and rescored.
    """
    hits, queue = {}, []

    def enqueue(template_id: int, start: int, end: int, suffix_only: bool) -> None:
        (positions, hashes), size = hits[template_id], len(
            templates[template_id].shingles
        )
        spans = find_candidate_spans(
            positions[start:end],
            hashes[start:end],
            templates[template_id],
            min_containment,
        )
        for n_matched, first, last in spans:
            if not suffix_only or start + last == end - 1:
                span_length = positions[start + last] - positions[start + first]
                priority = size - 2 * n_matched, span_length, template_id, start + first
                heapq.heappush(queue, (*priority, start + last, n_matched / size))

    for template_id, template in templates.items():
        positions = hit_positions[np.isin(shingles[hit_positions], template.shingles)]
        hits[template_id] = positions.tolist(), shingles[positions].tolist()
        enqueue(template_id, 0, len(positions), suffix_only=False)

    matches, covered = [], bytearray(len(shingles))
    while queue:
        _, _, template_id, first, last, containment = heapq.heappop(queue)
        positions = hits[template_id][0]
        last_overlap = covered.rfind(1, positions[first], positions[last] + 1)
        if last_overlap < 0:
            covered[positions[first] : positions[last] + 1] = b"\1" * (
                positions[last] + 1 - positions[first]
            )
            matches.append(
                (positions[first], positions[last], template_id, containment)
            )
        elif last_overlap < positions[last]:
            enqueue(
                template_id,
                bisect.bisect(positions, last_overlap),
                last + 1,
                suffix_only=True,
            )
    return sorted(matches)


def scan_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] = LICENSE_NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add ``license_matches``, an array of (start, end, license, containment) per notice found.

    ``notices`` are (license, text) pairs; those shorter than three words never match. Offsets are
    in code points, with the end exclusive. Each occurrence of a notice is a separate match.
    Overlapping matches, such as variants of one notice, are resolved by
    `select_non_overlapping_matches`, with ties going to the earlier template.

    Null and empty texts have no matches, and long texts are never truncated. Rows are scanned
    independently, so duplicate rows get identical results. All rows are preserved, empty input
    produces empty output, and an existing ``license_matches`` column is overwritten.
    """
    notices = list(notices)
    if not 0.5 < min_containment <= 1:
        raise ValueError("min_containment must be above 0.5 and at most 1")
    if sum(len(text or "") for _, text in notices) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "The templates are too large to index at once; scan with a part at a time"
        )
    template_words = [hash_words(pa.array([text], pa.string())) for _, text in notices]
    template_shingles = [_compute_shingles(words)[0] for words in template_words]
    all_shingles = np.concatenate([np.zeros(0, np.uint64), *template_shingles])
    templates = list(
        map(
            _build_template,
            [text or "" for _, text in notices],
            template_words,
            template_shingles,
        )
    )
    indexes = build_band_indexes(template_shingles, min_containment)

    def match_document(shingles: np.ndarray, hit_positions: np.ndarray) -> list[tuple]:
        candidate_ids = set().union(
            *(
                find_candidate_templates(shingles, hit_positions, index)
                for index in indexes
            )
        )
        candidates = {
            template_id: templates[template_id] for template_id in candidate_ids
        }
        matches = select_non_overlapping_matches(
            shingles, hit_positions, candidates, min_containment
        )
        return [
            (first, last + SHINGLE_WORDS - 1, notices[i][0], containment)
            for first, last, i, containment in matches
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        shingles, offsets = _compute_shingles(words)
        hit_positions = np.flatnonzero(
            pc.is_in(shingles, value_set=pa.array(all_shingles))
        )
        hit_offsets = np.searchsorted(hit_positions, offsets)

        matches = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_shingles = shingles[offsets[row] : offsets[row + 1]]
            doc_hits = (
                hit_positions[hit_offsets[row] : hit_offsets[row + 1]] - offsets[row]
            )
            starts = words.starts[words.offsets[row] :]
            ends = words.ends[words.offsets[row] :]
            for first, last, *rest in match_document(doc_shingles, doc_hits):
                matches[row].append((starts[first], ends[last], *rest))
        return pa.array(matches, LICENSE_MATCHES_TYPE)

    @arrow_udf(from_arrow_type(LICENSE_MATCHES_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_batch(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return docs.withColumn("license_matches", find_notices("text"))


def collect_notices(templates_df: DataFrame) -> list[tuple[str, str]]:
    """Collect sorted, distinct (license, text) pairs to the driver after checking their size."""
    notices = templates_df.select("license", "text").dropna().distinct()
    total_chars = notices.agg(F.sum(length("license") + length("text"))).first()[0]
    if (total_chars or 0) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "The templates are too large to index at once; scan with a part at a time"
        )
    return sorted(map(tuple, notices.collect()))


def license_report(
    spark: SparkSession, input_dir: str, templates_path: str | None = None
) -> DataFrame:
    """Report the licenses detected in each document and the spans of their notices.

    A Parquet table of (license, text) at ``templates_path`` replaces the built-in notices.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    notices = (
        collect_notices(spark.read.parquet(templates_path))
        if templates_path
        else LICENSE_NOTICES
    )

    licenses = array_sort(array_distinct("license_matches.license"))
    spans = transform(
        "license_matches", lambda m: concat_ws(":", m["license"], m["start"], m["end"])
    )
    return scan_licenses(docs, notices).select(
        "doc_id",
        F.size(licenses).alias("n_licenses"),
        array_join(licenses, ",").alias("licenses"),
        array_min("license_matches.containment").alias("least_containment"),
        array_join(spans, ",").alias("spans"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Find license notices in documents.")
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the report")
    parser.add_argument(
        "--templates", help="Parquet table of other notices: license, text"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("license_report").getOrCreate()
    license_report(spark, args.input_dir, args.templates).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
