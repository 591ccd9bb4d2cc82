"""License notices in documents: winnowed fingerprints, then banded alignment.

Of every few neighbouring character windows, the one with the smallest hash
is a fingerprint.  An inverted index of the templates' fingerprints finds
where a notice may stand; aligning words inside a band around that place
tells how much of the template is there, and from where to where.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstream.llm.blocks import byte_codes, scatter

GRAM = 16
WINNOW = 8
# Words by which a notice may shift against its template.
BAND = 12
LEAST_COVERED = 0.8

# The conditions that all BSD licenses open with.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)

# Notices as they are commonly written in files and documents.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This product is released under the terms of the Apache License 2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "BSD-2-Clause": [BSD_CONDITIONS + "This software is provided by the copyright holders and contributors \"as is\""],
    "BSD-3-Clause": [
        BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ],
    "BSD-4-Clause": [
        BSD_CONDITIONS + "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    ],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "ISC": [
        "Released under the ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. The software is provided \"as is\"",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "This work is dedicated to the public domain under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}

# Words that a notice must have beside its general likeness, in lower case and without punctuation.  They tell versions
# and kin apart, which differ from each other in one or two words.
TELLING = {
    "Apache-2.0": "apache license (version )?2 0",
    "MIT": "mit license|associated documentation files the software to deal in",
    "GPL-3.0": "gnu general public license .*version 3",
    "GPL-2.0": "gnu general public license .*version 2",
    "LGPL-3.0": "gnu lesser general public license .*version 3",
    "LGPL-2.1": "gnu lesser general public license .*version 2 1",
    "AGPL-3.0": "gnu affero general public license .*version 3",
    "BSD-2-Clause": "with the distribution this software is provided",
    "BSD-3-Clause": "with the distribution ([3c] )?neither the name",
    "BSD-4-Clause": "with the distribution ([3c] )?all advertising materials",
    "MPL-2.0": "mozilla public license (v|version) 2 0",
    "MPL-1.1": "mozilla public license (v|version) 1 1",
    "EPL-2.0": "eclipse public license (v |version |v)?2 0",
    "EPL-1.0": "eclipse public license (v |version |v)?1 0",
    "ISC": "isc license|hereby granted provided that",
    "0BSD": "hereby granted the software is provided",
    "BSL-1.0": "boost software license",
    "Unlicense": "free and unencumbered software",
    "CC0-1.0": "cc0 1 0|waived all copyright",
}

for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _edition in {"4.0": "International", "3.0": "Unported"}.items():
        TEMPLATES[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}",
            f"This work is licensed under a Creative Commons {_long} {_version} {_edition} License",
        ]
        TELLING[f"CC-{_short}-{_version}"] = f"(cc {_short}|commons {_long}) {_version}".lower().replace("-", " ").replace(".", " ")

# Source files often name their license by its identifier alone.
for _name in TELLING:
    TEMPLATES[_name].append(f"SPDX-License-Identifier: {_name}")
    TELLING[_name] += "|identifier " + _name.lower().replace("-", " ").replace(".", " ") + "(?! 0)"


def normalised(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between words, and where each byte came from.

    Bytes of characters outside ASCII count as letters.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    letter = ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    kept = letter | np.append(False, letter[:-1])
    return np.where(letter, data, 32)[kept].astype(np.uint8), np.flatnonzero(kept)


def fingerprints(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the winnowed windows of a normalised text."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, width, power = byte_codes(5)[text], 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        hashes, width, power = hashes[:-width] * np.uint64(power) + hashes[width:], width * 2, power * power % (1 << 64)
    hashes = scatter(hashes)
    ranked = hashes >> np.uint64(24) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < WINNOW and len(ranked) > width:
        ranked, width = np.minimum(ranked[:-width], ranked[width:]), width * 2
    places = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.diff(places, prepend=-1) != 0]
    return hashes[places], places


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Matched words, and the first and last of ``words`` in the best alignment within the band around ``shift``.

    Of alignments with equally many matched words, a short one is best.
    """
    # Matched words, the first one's place and the last one's, negated: the larger, the better.
    nothing = (0, -1, 1)
    before = [nothing] * (2 * BAND + 2)
    for i, wanted in enumerate(template):
        row = [nothing] * (2 * BAND + 2)
        for k in range(2 * BAND + 1):
            at = i + shift + k - BAND
            best = max(row[k - 1] if k else nothing, before[k + 1])
            if 0 <= at < len(words) and words[at] == wanted:
                matched, first, _ = before[k]
                best = max(best, (matched + 1, first if matched else at, -at))
            row[k] = best
        before = row
    matched, first, last = max(before, key=lambda x: (x[0], x[1] + x[2]))
    return matched, first, -last


def notices(
    template: list[bytes], telling: re.Pattern[bytes], words: list[bytes], hits: set[tuple[int, int]]
) -> list[tuple[int, int, float]]:
    """First word, last word and covered share of every notice that follows a template.

    ``hits`` are words where a fingerprint of the template stands, each with
    the word where the template would begin.  Each is compared, unless it
    lies in a notice already found.  A notice must have the ``telling`` words.
    """
    found: list[tuple[int, int, float]] = []
    tried = set()
    for word, start in sorted(hits):
        while True:
            after = bisect(found, (word, len(words)))
            low = found[after - 1][1] + 1 if after else 0
            high = found[after][0] if after < len(found) else len(words)
            if word < low or (start, low, high) in tried:
                break
            tried.add((start, low, high))
            low = max(low, start - BAND)
            near = words[low : min(high, start + len(template) + BAND)]
            # No alignment matches more words than occur at all.
            present = set(near)
            if sum(w in present for w in template) < LEAST_COVERED * len(template) or not telling.search(b" ".join(near)):
                break
            matched, first, last = align(template, near, start - low)
            if matched < LEAST_COVERED * len(template) or not telling.search(b" ".join(near[first : last + 1])):
                break
            insort(found, (low + first, low + last, matched / len(template)))
    return found


class Scanner:
    """The inverted index of the templates, and the search in one joined text."""

    def __init__(self, templates: dict[str, list[str]], telling: dict[str, str] = TELLING) -> None:
        self.telling = {name: re.compile(rf"\b(?:{telling[name]})\b".encode() if name in telling else b"") for name in templates}
        self.templates = [(name, normalised(t.encode())[0].tobytes()) for name, texts in templates.items() for t in texts]
        # Only texts of this length always share a fingerprint; shorter ones are looked up as they are.
        self.short = [i for i, (_, t) in enumerate(self.templates) if len(t) < GRAM + WINNOW - 1]
        found = [(h, i, p) for i, (_, t) in enumerate(self.templates) if i not in self.short for h, p in zip(*fingerprints(np.frombuffer(t, np.uint8)), strict=True)]
        found.sort()
        self.hashes = np.array([h for h, _, _ in found], np.uint64)
        # The word in which the middle of the window lies.
        self.entries = [(i, self.templates[i][1].count(b" ", 0, int(p) + GRAM // 2 + 1)) for _, i, p in found]

    def search(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """License, covered share, start and end in bytes of every notice in a text."""
        plain, origin = normalised(text)
        hashes, places = fingerprints(plain)
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        hits = defaultdict(set)
        word_at = np.cumsum(plain == 32)
        for hit in np.flatnonzero(high > low).tolist():
            word = int(word_at[places[hit] + GRAM // 2])
            for template, at in self.entries[low[hit] : high[hit]]:
                hits[template].add((word, word - at))
        whole = plain.tobytes()
        for template in self.short:
            at = whole.find(self.templates[template][1])
            while at >= 0:
                word = int(word_at[at])
                hits[template].add((word, word))
                at = whole.find(self.templates[template][1], at + 1)
        if not hits:
            return []
        words = whole.split(b" ")
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        spans = []
        for template, own in hits.items():
            name, wanted = self.templates[template]
            for first, last, covered in notices(wanted.split(), self.telling[name], words, own):
                a, b = int(ends[first]) - len(words[first]), int(ends[last])
                spans.append((name, covered, int(origin[a]), int(origin[b - 1]) + 1))
        # A notice can follow several templates of its license; the best match counts.
        taken: dict[str, list[tuple[int, int, float]]] = defaultdict(list)
        for name, covered, a, b in sorted(spans, key=lambda s: (-s[1], s[2] - s[3])):
            after = bisect(taken[name], (a, b))
            if (not after or taken[name][after - 1][1] <= a) and (after == len(taken[name]) or b <= taken[name][after][0]):
                taken[name].insert(after, (a, b, covered))
        # A notice inside a longer one is a part of it, such as the first sentence that several licenses share.
        kept, reached = [], 0
        for a, end, name, covered in sorted((a, -b, name, covered) for name, own in taken.items() for a, b, covered in own):
            if -end > reached:
                kept.append((name, covered, a, -end))
                reached = -end
        return kept


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, telling: dict[str, str] | None = None) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``covered`` and ``start`` and ``end`` in bytes.

    ``templates`` lists the notices of each license, and ``telling`` a pattern
    of words that its notices must have; both default to common licenses.
    ``docs`` has ``doc_id`` and ``text``.  Repeated rows are each reported;
    null, empty and unlicensed texts give no rows.
    """
    wanted, required = templates or TEMPLATES, TELLING if telling is None else telling

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wanted, required)
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found += [(doc, *hit) for hit in scanner.search((text.as_py() or "").encode())]
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = {"doc_id": pa.int64(), "license": pa.string(), "covered": pa.float64(), "start": pa.int64(), "end": pa.int64()}
            yield pa.record_batch({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, covered double, start long, end long")
