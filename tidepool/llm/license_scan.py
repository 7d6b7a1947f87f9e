"""Find license notices in texts by conditional compression.

A passage compresses far better with the right license text as a dictionary
than without it, whatever was reflowed or changed.  Passages around words that
licenses use are compressed with each known notice as a zstandard raw-content
dictionary, the notices are ranked by the bytes they save, and those that save
any are confirmed by the exact words in which passage and notice differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import read_table

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:"""
_BSD_CLAUSES = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = "THIS SOFTWARE IS PROVIDED BY"
_BSD_2 = f"{_BSD_OPENING} {_BSD_CLAUSES} {_BSD_END}"
_BSD_3 = f"{_BSD_OPENING} {_BSD_CLAUSES} {_BSD_NAMES} {_BSD_END}"
_NUMBER = re.compile(r"\b[123]\. ")  # clauses may have bullets instead

#: The wording of common notices, by SPDX identifier; one license may have
#: several.  All BSD licenses open alike, so the opening alone names none of them.
NOTICES = (
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", _NUMBER.sub("", _BSD_2)),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _NUMBER.sub("", _BSD_3)),
    ("LicenseRef-BSD", _BSD_OPENING),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("LGPL-2.0-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the
GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
your option) any later version."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
your option) any later version."""),
    ("LGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

_MARKERS = re.compile(r"licen[cs]|redistribut|permission\s+is\s+hereby", re.I)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Versions and names that tell licenses with much the same wording apart.
_TELLING = re.compile(r"\bv(?:ersion)? ?([0-9]+(?:\.[0-9]+)*)|([0-9]+(?:\.[0-9]+)+)"
                      r"|\b(affero|lesser|library general|apache|mozilla|educational|noncommercial|sharealike|noderivatives)\b")


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved: float
    differences: int


def _words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = list(_WORD.finditer(text))
    return [m[0].lower() for m in found], [m.span() for m in found]


def _telling(words: list[str]) -> set[str]:
    """The versions (2.0 as 2) and license names among words."""
    return {re.sub(r"(\.0)+$", "", "".join(parts)) for parts in _TELLING.findall(" ".join(words))}


class LicenseScanner:
    """Finds notices; build one for each task."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES, tolerance: float = 0.05):
        self.tolerance = tolerance
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, notice in notices:
            dictionary = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            room = len(notice) + len(notice) // 4 + 20  # for wider spacing
            self.notices.append((name, _words(notice)[0], room, zstandard.ZstdCompressor(level=3, dict_data=dictionary)))

    def _confirm(self, passage: str, notice: list[str]) -> tuple[int, int, int] | None:
        """Where the notice stands in the passage and how many words differ;
        nothing if these are too many or name different versions or licenses."""
        words, spans = _words(passage)
        missing = (Counter(notice) - Counter(words)).total()
        if missing > self.tolerance * len(notice):  # at least these differ, whatever the order
            return None
        blocks = [b for b in SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks() if b.size]
        if not blocks:
            return None
        first, last = blocks[0].a, blocks[-1].a + blocks[-1].size
        around = words[max(0, first - blocks[0].b):last + len(notice) - blocks[-1].b - blocks[-1].size]
        if not _telling(words[first:last]) <= _telling(notice) <= _telling(around):
            return None
        same = sum(b.size for b in blocks)
        differences = max(last - first, len(notice)) - same + abs(last - first - len(notice))
        if differences > self.tolerance * len(notice):
            return None
        return spans[first][0], spans[last - 1][1], differences

    def scan(self, text: str | None) -> list[Finding]:
        """All notices in a text, in order and without overlap."""
        found: list[Finding] = []
        at = 0
        while text and (marker := _MARKERS.search(text, at)):
            ranked = []
            for i, (_, _, length, compressor) in enumerate(self.notices):
                low = max(found[-1].end if found else 0, marker.start() - length)
                passage = text[low:marker.end() + length]
                data = " ".join(passage.split()).encode("utf-8", "surrogatepass")
                ranked.append((1 - len(compressor.compress(data)) / len(self.plain.compress(data)), i, low, passage))
            best = None
            for share, i, low, passage in sorted(ranked, reverse=True):
                name, notice, _, _ = self.notices[i]
                if share > 0 and (place := self._confirm(passage, notice)):
                    size = (len(notice), -place[2])
                    if best is None or size > best[0]:
                        best = size, Finding(name, low + place[0], low + place[1], share, place[2])
            if best:
                found.append(best[1])
            at = max(marker.end(), best[1].end if best else 0)
        return found


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row for each license notice in ``text``: ``doc_id``, ``license``,
    ``start`` and ``end`` in characters, ``saved`` (the share of compressed
    bytes that the notice saves) and ``differences`` in words.  Null and empty
    texts have none."""
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("saved", pa.float64()), ("differences", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            rows = [(doc_id, *finding) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for finding in scanner.scan(text.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)],
                    schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, start long, end long, saved double, differences long")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, tables, "documents"))
