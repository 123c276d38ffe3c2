"""Licence texts and notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, table, texts

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Between lines and sentences.
BREAK = re.compile(r"(?<=[.!?])\s+|\n+")

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
_GNU_ONLY = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License version {version} as published by the Free Software Foundation."""
_CC0 = """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
work."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:"""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:"""
_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""

#: (licence, kind, version, heading of the full text) of the GNU licences.
GNU = (
    ("GPL-2.0", "General", "2", "Version 2, June 1991"), ("GPL-3.0", "General", "3", "Version 3, 29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "Version 2, June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "Version 2.1, February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "Version 3, 29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "Version 3, 19 November 2007"),
)

#: (licence, text) of grants and short notices; a licence may have several.
TEMPLATES = (
    ("MIT", _PERMISSION), ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC), ("BSD", _BSD), ("BSD", "Licensed under the BSD 3-Clause License."),
    ("Apache-2.0", _APACHE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *((name, text.format(work=work, kind=kind, version=version)) for name, kind, version, _ in GNU
      for text in (_GNU, _GNU_ONLY) for work in ("program", "library")),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.")
      for name, kind, version, _ in GNU),
    *((name, f"GNU {kind} Public License {heading}") for name, kind, _, heading in GNU),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("CC0-1.0", _CC0), ("CC0-1.0", "Licensed under CC0 1.0."), ("Unlicense", _UNLICENSE),
    ("BSL-1.0", _BOOST), ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", _ZLIB), ("EPL-2.0", _EPL),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
    *((name, f"SPDX-License-Identifier: {tag}") for name, tags in (
        ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD-2-Clause BSD-3-Clause"), ("Apache-2.0", "Apache-2.0"),
        *((gnu[0], " ".join(f"{gnu[0]}{end}" for end in ("", "-only", "-or-later"))) for gnu in GNU),
        ("CC0-1.0", "CC0-1.0"), ("Unlicense", "Unlicense"), ("BSL-1.0", "BSL-1.0"), ("Zlib", "Zlib"), ("EPL-2.0", "EPL-2.0"),
        ("MPL-2.0", "MPL-2.0"), ("CC-BY-4.0", "CC-BY-4.0"), ("CC-BY-SA-4.0", "CC-BY-SA-4.0"), ("CC-BY-NC-4.0", "CC-BY-NC-4.0"),
    ) for tag in tags.split()),
)


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation; dots and hyphens within a word stay, as in version numbers."""
    return WORD.findall(text.lower())


class Scanner:
    """Finds templates in texts: blocks of neighbouring lines or sentences, and runs of words anywhere."""

    def __init__(self, templates: Iterable[tuple[str, str]] = TEMPLATES, threshold: float = 0.8):
        self.threshold = threshold
        worded = [(name, words_of(text)) for name, text in templates]
        self.templates = [(name, Counter(zip(w, w[1:]))) for name, w in worded]
        self.numbers = [{x for x in w if x.replace(".", "").isdigit()} for _, w in worded]
        self.sizes = [b.total() for _, b in self.templates]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for k, (_, bigrams) in enumerate(self.templates):
            for b in bigrams:
                self.holders.setdefault(b, []).append(k)

    def bounds(self, k: int) -> tuple[int, float]:
        """The fewest bigrams that a match shares with template k, and the most that it has.

        With t as threshold and n bigrams in the template these are n*t/(2-t) and n*(2-t)/t.
        """
        ratio = self.threshold / (2 - self.threshold)
        return max(1, math.ceil(self.sizes[k] * ratio - 1e-9)), self.sizes[k] / ratio + 1e-9

    def dense(self, words: list[str]) -> dict[int, tuple[list[int], list[int]]]:
        """Places of the bigrams shared with each template that could match, and those of them where a match could begin.

        From there on, within the greatest size, enough of the template's
        bigrams follow, each counted as often as the template has it.
        """
        places: dict[int, list[int]] = {}
        for i, b in enumerate(zip(words, words[1:])):
            if b in self.holders:
                for k in self.holders[b]:
                    places.setdefault(k, []).append(i)
        found = {}
        for k, at in places.items():
            (least, most), bigrams = self.bounds(k), self.templates[k][1]
            if len(at) < least:
                continue
            seen, shared, ahead, starts = Counter(), 0, 0, []
            for first in at:
                while ahead < len(at) and at[ahead] - first < most:
                    b = words[at[ahead]], words[at[ahead] + 1]
                    seen[b] += 1
                    shared += seen[b] <= bigrams[b]
                    ahead += 1
                if shared >= least:
                    starts.append(first)
                b = words[first], words[first + 1]
                shared -= seen[b] <= bigrams[b]
                seen[b] -= 1
            if starts:
                found[k] = at, starts
        return found

    def grown(self, k: int, words: list[str], first: int, stops: Iterable[int]) -> Iterator[tuple[float, int]]:
        """(dice, stop) of the run of words from ``first`` to each of the rising ``stops``, as long as its size allows a match."""
        most, bigrams = self.bounds(k)[1], self.templates[k][1]
        seen, shared, at = Counter(), 0, first
        for stop in stops:
            if stop - 1 - first > most:
                return
            for at in range(at, stop - 1):
                b = words[at], words[at + 1]
                if b in bigrams:
                    seen[b] += 1
                    shared += seen[b] <= bigrams[b]
            at = max(first, stop - 1)
            yield 2 * shared / (self.sizes[k] + max(0, stop - 1 - first)), stop

    def matches(self, text: str) -> Iterator[tuple]:
        """(-dice, kind, start, stop, licence) of the closest run from each place on, and of blocks of lines and sentences.

        A run inside a line or sentence must have the template's numbers, else it could end before another version.
        """
        if not self.dense(words_of(text)):
            return
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        dense = self.dense(words)
        breaks = [(0, 0), *(m.span() for m in BREAK.finditer(text)), (len(text), len(text))]
        parts = [(a, b) for (_, a), (b, _) in zip(breaks, breaks[1:])]
        begins = [a for a, _ in spans]
        cuts = [bisect_left(begins, a) for a, _ in parts] + [len(words)]
        for k, (at, starts) in dense.items():
            name, most = self.templates[k][0], self.bounds(k)[1]
            for first in starts:
                near = at[bisect_left(at, first):bisect_left(at, first + most)]
                dice, stop = max(self.grown(k, words, first, (p + 2 for p in near)))
                if dice >= self.threshold and self.numbers[k].issubset(words[first:stop]):
                    yield -dice, 1, spans[first][0], spans[stop - 1][1], name
            for i, (start, _) in enumerate(parts):
                first = bisect_left(starts, cuts[i])
                if first == len(starts) or starts[first] - cuts[i] >= most:
                    continue
                inside = bisect_left(at, cuts[i + 1] - 1) - bisect_left(at, cuts[i])
                if inside and 2 * inside >= cuts[i + 1] - cuts[i] - 1:
                    sized = self.grown(k, words, cuts[i], (cuts[j] for j in range(i + 1, len(cuts))))
                    for j, (dice, _) in enumerate(sized, i):
                        if dice >= self.threshold:
                            yield -dice, 0, start, parts[j][1], name

    def __call__(self, text: str) -> list[dict]:
        """The (license, start, length, dice) of each match; where matches overlap, the closest stays."""
        kept: list[tuple] = []
        for dice, _, start, stop, name in sorted(self.matches(text)):  # of equals, whole lines and sentences come first
            at = bisect_left(kept, (stop,))
            if not at or kept[at - 1][1] <= start:
                kept.insert(at, (start, stop, name, -dice))
        return [{"license": name, "start": start, "length": stop - start, "dice": dice} for start, stop, name, dice in kept]


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES,
                  threshold: float = 0.8) -> DataFrame:
    """(doc_id, license, start, length, dice) for each licence text or notice in a document.

    Texts are read whole, line by line and sentence by sentence.  Blocks of
    neighbouring ones are compared with the templates that their size allows:
    with t as threshold, a block of n bigrams can only match templates of
    n*t/(2-t) to n*(2-t)/t bigrams.  Runs of words inside longer sentences, or
    across lines, are compared in the same way.  Bigrams count as often as they occur.
    Documents without a match, missing and empty texts give no row; repeated
    rows are searched each.  Time grows with a text's length, whatever it repeats.
    """
    templates = tuple(templates)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(templates, threshold)
        for part in slices(batches):
            rows = [(doc_id, m["license"], m["start"], m["length"], m["dice"])
                    for doc_id, text in zip(part["doc_id"], part["text"]) for m in scan(text)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                  names=["doc_id", "license", "start", "length", "dice"])

    return texts(docs).mapInArrow(run, "doc_id bigint, license string, start bigint, length bigint, dice double")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return find_licenses(table(spark, base, "documents"))
