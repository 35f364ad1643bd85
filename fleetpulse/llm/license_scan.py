"""Finds license notices and complete licenses in texts.

Templates and texts are cut into runs of words, and winnowing keeps the
smallest hash of every few runs as a fingerprint.  An inverted index of the
templates' fingerprints proposes a template and a place in the text; a banded
alignment around that place then tells which part of the template is there,
and from where to where.  Complete licenses, which are long, are found by
chains of shared runs instead (see ``license_texts``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.license_texts import TextIndex, license_texts
from fleetpulse.llm.tables import documents
from fleetpulse.llm.words import run_hashes, word_hashes, word_spans

# Public license notices as they usually stand in files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
}
for _version in ("1.0", "1.1"):
    TEMPLATES[f"Apache-{_version}"] = f"Licensed under the Apache License, Version {_version}."
for _version in ("1.0", "1.1", "2.0"):
    TEMPLATES[f"MPL-{_version}"] = (
        f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {_version}."
    )
for _license, _kind, _version in (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
):
    _name = f"GNU {_kind}General Public License"
    _start = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    TEMPLATES[_license] = f"This work is licensed under the {_name}, version {_version}."
    TEMPLATES[f"{_license} header"] = (
        f"{_start} {_name} as published by the Free Software Foundation, either version {_version} of the License, "
        "or (at your option) any later version."
    )
    TEMPLATES[f"{_license} only header"] = f"{_start} {_name}, version {_version}, as published by the Free Software Foundation."
for _license in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    _name, _version = _license.removesuffix(".0").split("-")
    for _written in (f"{_name}v{_version}", f"{_name} v{_version}", f"{_name} version {_version}", _license):
        TEMPLATES[f"{_license} as {_written}"] = f"Licensed under the {_written}."
for _kind, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}."
        # The last versions are named in another way than those before.
        _full = f"{_name} {_version} International" if _version == "4.0" else f"{_name.replace('atives', 's')} {_version} Unported"
        TEMPLATES[f"CC-{_kind}-{_version} notice"] = f"licensed under a Creative Commons {_full} License."
TEMPLATES["BSL-1.0"] = "Distributed under the Boost Software License, Version 1.0."
# SPDX identifiers that files are tagged with.
_TAGS = """
0BSD AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0
GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT
MIT-0 MPL-1.1 MPL-2.0 OFL-1.1 PostgreSQL Unlicense WTFPL Zlib
"""
for _license in _TAGS.split():
    TEMPLATES[f"{_license} tag"] = f"SPDX-License-Identifier: {_license}"

# Words that tell licenses apart.  Where a notice has them, a text must have
# them too, with nothing between.
_TELLING = re.compile(
    r"SPDX-License-Identifier: \S+|\b[AL]?GPL(?: version |[- ]?v?)\d[\d.]*\b|"
    r"(?:GNU (?:\w+ )?General Public License|(?:Apache|Mozilla Public|MIT|Boost Software) License|CC BY[-A-Z]*|Creative Commons [-A-Z]+)"
    r"(?:,? (?:version |v\. )?\d[\d.]*\b)?|version \d[\d.]* of the License",
    re.IGNORECASE,
)
# The same for complete texts that others were made from with few changes.
TELLING_OF_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-3.0": '"This License" refers to version 3 of the GNU General Public License',
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "OFL-1.1": "SIL Open Font License Version 1.1",
}
# A notice that says under which license something is not available.
_NEGATED = re.compile(
    rb"(?:\b(?:not|never|no longer)|n't)\b(?:[^\w.!?;]+(?:be|been|being|is|was|yet|itself|currently))?"
    rb"[^\w.!?;]+(?:licen[sc]ed|released|distributed|published|available|subject|under)\b",
    re.IGNORECASE,
)
RUN_WORDS = 3
WINDOW_RUNS = 2
BAND = 4
MIN_COVERAGE = 0.8
# Bytes behind a notice in which its last telling words may end, and before it in
# which a negation may begin.
LONGEST_REST = 64

# Letters, digits and longer characters make words, A to Z in lower case.
_AS_WORDS = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if chr(byte).isalnum() and byte < 128 or byte >= 128 else 32 for byte in range(256)
)


def telling_pattern(phrase: str) -> re.Pattern[bytes]:
    """Matches a phrase in any case and punctuation.  "Version" may be written
    v or left out, and a number may have more zeros but no other digits.  An SPDX
    identifier must end where the phrase does."""
    parts = []
    for word in re.findall(r"\d[\d.]*\d|\w+", phrase.lower()):
        if word in ("version", "v"):
            parts.append(r"(?:(?:version|v)\b\W*|v(?=\d))?")
        elif word[0].isdigit():
            parts.append(re.escape(re.sub(r"(\.0)+$", "", word)) + r"(?:\.0)*(?!\.?\d)\b\W*")
        else:
            parts.append(word + r"\b\W*")
    whole = r"(?!-\w)" if parts[0].startswith("spdx") else ""
    return re.compile((r"\b" + "".join(parts).removesuffix(r"\W*") + whole).encode(), re.IGNORECASE)


def winnow(runs: np.ndarray, window: int = WINDOW_RUNS) -> np.ndarray:
    """Places of the smallest hash of every ``window`` runs in a row.  Texts
    that share this many runs in a row share a fingerprint."""
    if len(runs) <= window:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def align(template: list[int], words: list[int], offset: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment of a template with a text whose word ``offset`` may
    be the template's first.  Returns the number of words matched and the first
    and last-but-one word of the text; words may be left out, added or changed
    as long as the alignment stays within ``band`` words of the offset."""
    best, found = 0.0, (0, 0, 0)
    above: dict[int, tuple[float, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[float, int, int]] = {}
        for j in range(max(0, offset + i - band), min(len(words), offset + i + band + 1)):
            score, matched, start = above.get(j - 1, (0.0, 0, j))
            if words[j] == word:
                cell = (score + 1, matched + 1, start)
            else:
                cell = max((score - 0.5, matched, start), (0.0, 0, j + 1))
                for score, matched, start in (above.get(j, (0.0, 0, 0)), row.get(j - 1, (0.0, 0, 0))):
                    if score - 0.5 > cell[0]:
                        cell = (score - 0.5, matched, start)
            row[j] = cell
            if cell[0] > best:
                best, found = cell[0], (cell[1], cell[2], j + 1)
        above = row
    return found


class LicenseIndex:
    """Inverted index of the fingerprints of short notices and of the complete
    texts of licenses."""

    def __init__(self, templates: dict[str, str], texts: dict[str, str]):
        self.names = [*templates, *texts]
        self.words = [_words(text.encode())[0] for text in templates.values()]
        complete = [_words(text.encode())[0] for text in texts.values()]
        self.texts = TextIndex(complete, RUN_WORDS)
        phrases = [_TELLING.findall(text) for text in templates.values()]
        phrases += [[TELLING_OF_TEXTS[name]] if name in TELLING_OF_TEXTS else [] for name in texts]
        self.telling = [[telling_pattern(phrase) for phrase in of_one] for of_one in phrases]
        entries = []
        for number, words in enumerate(self.words):
            runs = run_hashes(words, min(RUN_WORDS, len(words)))
            # All runs of the short templates are indexed, so that any
            # fingerprint of a text can meet them.
            entries += [(int(run), number, place) for place, run in enumerate(runs)]
        entries.sort()
        self.runs = np.array([run for run, _, _ in entries], dtype=np.uint64)
        self.places = [(number, place) for _, number, place in entries]
        self.lengths = [len(words) for words in [*self.words, *complete]]

    def scan(self, text: str | None, least: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
        """Notices and licenses in a text: license, matched share of its words,
        and the characters from and to which it stands.  Of those that overlap,
        the one with most words stays."""
        data = (text or "").encode()
        words, starts, ends = _words(data)
        if len(words) < RUN_WORDS:
            return []
        runs = run_hashes(words, RUN_WORDS)
        prints = winnow(runs)
        at = np.searchsorted(self.runs, runs[prints])
        hits = np.flatnonzero(self.runs[np.minimum(at, len(self.runs) - 1)] == runs[prints])
        tried: set[tuple[int, int]] = set()
        found = []

        def told(number: int, first: int, last: int) -> int:
            """Last-but-one word of a notice with all its telling words, the
            last of which may be written in another way; 0 if one is missing."""
            begin, end = int(starts[first]), int(ends[last - 1])
            for pattern in self.telling[number]:
                place = pattern.search(data, begin, end + LONGEST_REST)
                if not place or place.start() >= end:
                    return 0
                last = max(last, int(np.searchsorted(starts, place.end())))
            return last

        def negated(first: int, last: int) -> bool:
            begin, end = int(starts[first]), int(ends[last - 1])
            return any(x.end() > begin for x in _NEGATED.finditer(data, max(0, begin - LONGEST_REST), end))

        for matched, number, first, last in self.texts.find(runs, prints, least):
            if last := told(len(self.words) + number, first, last):
                found.append((matched, len(self.words) + number, first, last))
        for place, k in zip(prints[hits].tolist(), at[hits].tolist()):
            while k < len(self.runs) and self.runs[k] == runs[place]:
                number, in_template = self.places[k]
                k += 1
                offset = place - in_template
                if any((number, near) in tried for near in range(offset - BAND // 2, offset + BAND // 2 + 1)):
                    continue
                tried.add((number, offset))
                template = self.words[number].tolist()
                low, high = max(0, offset - BAND), min(len(words), max(0, offset) + len(template) + BAND + 1)
                if not told(number, low, high):
                    continue
                matched, first, last = align(template, words[low:high].tolist(), offset - low)
                if matched < least * len(template) or not (last := told(number, low + first, low + last)):
                    continue
                if not negated(low + first, last):
                    found.append((matched, number, low + first, last))
        kept: list[tuple[int, int, int, int]] = []
        for notice in sorted(found, key=lambda x: (-x[0], -x[0] / self.lengths[x[1]], x[2], x[1])):
            if all(notice[3] <= other[2] or notice[2] >= other[3] for other in kept):
                kept.append(notice)
        return [
            (
                self.names[number],
                matched / self.lengths[number],
                len(data[: starts[first]].decode()),
                len(data[: ends[last - 1]].decode()),
            )
            for matched, number, first, last in sorted(kept, key=lambda x: x[2])
        ]


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    plain = data.translate(_AS_WORDS)
    spans = word_spans(plain)
    return word_hashes(plain, spans), *spans


@lru_cache(maxsize=2)
def _index(templates: tuple[tuple[str, str], ...], texts: tuple[tuple[str, str], ...]) -> LicenseIndex:
    return LicenseIndex(dict(templates), dict(texts))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, texts: dict[str, str] | None = None) -> DataFrame:
    """License notices and complete licenses of every document, one row each:
    doc_id, license, coverage (share of the notice's or license's words found),
    start and end (characters).  ``templates`` and ``texts`` replace the short
    notices and the complete texts that are looked for.  A notice that says "not
    released under" a license is none.  Of an SPDX expression, the first license counts.

    Documents without a notice, with null or empty text give no rows; rows of
    one id are scanned one by one; other columns are ignored.
    """
    known = tuple((templates or TEMPLATES).items())
    complete = tuple((license_texts() if texts is None else texts).items())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _index(known, complete)
        for batch in batches:
            rows = [
                (doc_id, *notice)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for notice in index.scan(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(documents(spark, tables_dir))
