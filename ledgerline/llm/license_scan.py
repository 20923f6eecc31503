"""Finds license notices and whole licenses in documents, exact or slightly changed.

Winnowing picks fingerprints of each template: of every few neighbouring runs
of words the one with the smallest hash. An inverted index leads from these
runs to templates and positions. Where a document has such a run, a banded
alignment of the whole template tells how many of its words are there, and
where they begin and end. In whole licenses changes add up to more than a
band: there the longest chain of runs that document and template have in the
same order leads the band from run to run.

Of templates that fit one place, the best aligned is reported. The words that
name a license, its variant and version must be the template's own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import documents

#: Licenses by the names that notices use for them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": ["Unlicense"],
    "BSD": ["BSD License"],
    **{f"BSD-{n}-Clause": [f"BSD {n}-Clause License", f"{n}-Clause BSD License"] for n in (2, 3, 4)},
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"],
}
for _family, _name, _versions in (
    ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
):
    NAMES.setdefault(_family, []).extend([_name, _family])
    for _version in _versions:
        NAMES[f"{_family}-{_version}" + ".0" * ("." not in _version)] = [
            f"{_name}, version {_version}", f"version {_version} of the {_name}", f"{_family} version {_version}", f"{_family} {_version}"
        ]
for _code, _name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
        _names = {_name, _name.replace("ShareAlike", "Share Alike"), _name.replace("NoDerivatives", "NoDerivs")}
        NAMES[f"CC-{_code}-{_version}".rstrip("-")] = [
            f"CC {_code} {_version}", *(f"Creative Commons {n} {_version} {kind} License" for n in sorted(_names) for kind in ("", "International"))
        ]

_GNU_FILE = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
#: Notices and openings of short licenses, as their authors ask for them to be placed in works.
TEMPLATES = {
    "All-rights-reserved": "All rights reserved.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "BSD-3-Clause-text": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "Zlib-text": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "BSL-1.0-text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software"
    ),
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0-text": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at"
    ),
    "MPL-2.0-text": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-1.1-text": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
        "this file except in compliance with the License."
    ),
    "GPL-2.0-text": _GNU_FILE.format("program", "General Public License", "2"),
    "GPL-3.0-text": _GNU_FILE.format("program", "General Public License", "3"),
    "LGPL-2.0-text": _GNU_FILE.format("library", "Library General Public License", "2"),
    "LGPL-2.1-text": _GNU_FILE.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0-text": _GNU_FILE.format("program", "Lesser General Public License", "3"),
    "AGPL-3.0-text": _GNU_FILE.format("program", "Affero General Public License", "3"),
    "AGPL-3.0-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}
#: The text of whole licenses.
TEMPLATES |= {
    f.name.removesuffix(".txt") + "-full": f.read_text("utf-8")
    for f in sorted((files("ledgerline.llm") / "licenses").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")
}
for _license, _names in NAMES.items():
    TEMPLATES[_license] = [
        *(lead + n for n in _names for lead in ("Licensed under ", "This work is licensed under ")), f"SPDX-License-Identifier: {_license}"
    ]

WORD = re.compile(r"[^\W\d_]+|\d+")
#: Words that notices use for one another.
SAME = dict.fromkeys(("released", "distributed", "published", "available", "licenced"), "licensed") | {
    "licence": "license", "v": "version", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl", "mplv": "mpl"
}
#: Words that notices have or leave out.
SKIPPED = {"the", "a", "an", "of", "terms"}
PLAIN = {"license", "licensed", "version", "public", "gnu", "by", "creative", "commons", "software", "free", "international", "universal"}
RUN_WORDS = 3
WINDOW_RUNS = 2
#: Words by which a match may shift against the template.
BAND = 8
MIN_COVERAGE = 0.8
#: In templates of more words the band follows a chain of runs, once this share of their picked runs lies near one shift.
LONG_WORDS = 300
MIN_RUNS = 0.2
#: A whole license's name stands in its first words.
TITLE_WORDS = 8


def spelled(words: list[str]) -> list[str]:
    lowered = map(str.lower, words)
    return [SAME.get(w, w) for w in lowered]


NAMING = {w for names in NAMES.values() for n in names for w in spelled(WORD.findall(n))} - PLAIN - SKIPPED


def naming(words: list[str]) -> list[str]:
    """The words that tell licenses, their variants and versions apart."""
    return [w for w in words if w in NAMING or w.isdigit()]


def winnow(words: list[str]) -> dict[int, tuple[str, ...]]:
    """Runs of words with the smallest hash of each window, by position."""
    runs = list(zip(*(words[k:] for k in range(RUN_WORDS))))
    hashes = [xxhash.xxh64_intdigest(" ".join(r)) for r in runs]
    picked = {}
    for start in range(max(1, len(runs) - WINDOW_RUNS + 1)):
        window = range(start, min(start + WINDOW_RUNS, len(runs)))
        if window:
            at = min(window, key=lambda i: (hashes[i], -i))
            picked[at] = runs[at]
    return picked


class TemplateIndex:
    """Templates by the runs of words that winnowing picked."""

    def __init__(self, templates: Mapping[str, str | list[str]]):
        self.templates: list[tuple[str, list[str], list[str]]] = []
        self.runs: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        self.picked: list[int] = []
        for name, texts in templates.items():
            for text in [texts] if isinstance(texts, str) else texts:
                words = [w for w in spelled(WORD.findall(text)) if w not in SKIPPED]
                picked = winnow(words)
                for at, run in picked.items():
                    self.runs[run].append((len(self.templates), at))
                self.templates.append((name, words, naming(words[:TITLE_WORDS] if len(words) > LONG_WORDS else words)))
                self.picked.append(len(picked))

    def matches(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Template, matched share of its words, and the span of the match in code points; spans don't overlap."""
        every = spelled(WORD.findall(text))
        places = [i for i, w in enumerate(every) if w not in SKIPPED]
        words = [every[i] for i in places]
        hits = [(at, self.runs[run]) for at, run in enumerate(zip(*(words[k:] for k in range(RUN_WORDS)))) if run in self.runs]
        found = [*self.notices(words, hits), *self.licenses(words, hits)]
        if not found:
            return
        spans = [m.span() for m in WORD.finditer(text)]
        taken, best = bytearray(len(words)), []
        for _, begin, end, template, n in sorted(found, key=lambda f: (-f[0], f[1], f[3])):
            if not any(taken[begin : end + 1]):
                taken[begin : end + 1] = b"\1" * (end + 1 - begin)
                name, own, _ = self.templates[template]
                best.append((name, n / len(own), spans[places[begin]][0], spans[places[end]][1]))
        yield from sorted(best, key=lambda b: b[2])

    def notices(self, words: list[str], hits: list) -> Iterator[tuple[int, int, int, int, int]]:
        """Score, first and last word, template and matched words of each place where a short template fits."""
        done: dict[int, int] = defaultdict(int)
        for at, entries in hits:
            for template, place in entries:
                _, own, names = self.templates[template]
                if at < done[template] or len(own) > LONG_WORDS:
                    continue
                first = max(done[template], at - place - BAND)
                near = words[first : at - place + len(own) + BAND]
                if not set(names).issubset(near):
                    continue
                pairs = align(own, near, at - place - first)
                if len(pairs) >= MIN_COVERAGE * len(own) and naming(near[pairs[0][1] : pairs[-1][1] + 1]) == names:
                    begin, end = first + pairs[0][1], first + pairs[-1][1]
                    done[template] = end + 1
                    yield score(len(pairs), len(own), end + 1 - begin), begin, end, template, len(pairs)

    def licenses(self, words: list[str], hits: list) -> Iterator[tuple[int, int, int, int, int]]:
        """The same for whole licenses."""
        shifts: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for at, entries in hits:
            for template, place in entries:
                size = len(self.templates[template][1])
                if size > LONG_WORDS:
                    shifts[template][(at - place) // (size // 4)].append((place, at))
        for template, near in shifts.items():
            _, own, names = self.templates[template]
            done = 0
            for shift in sorted(near):
                runs = [r for r in near[shift] + near.get(shift + 1, []) if r[1] >= done]
                if len(runs) < MIN_RUNS * self.picked[template]:
                    continue
                pairs = align_along(own, words, chain(runs), done)
                if len(pairs) < MIN_COVERAGE * len(own):
                    continue
                begin, end = pairs[0][1], pairs[-1][1]
                title_end = max((at + 1 for place, at in pairs[:TITLE_WORDS] if place < TITLE_WORDS), default=0)
                if naming(words[max(0, begin - pairs[0][0]) : title_end]) == names:
                    done = end + 1
                    yield score(len(pairs), len(own), end + 1 - begin), begin, end, template, len(pairs)


def score(matched: int, template: int, span: int) -> int:
    """Matched words less those that only the template or only the document has."""
    return 3 * matched - template - span


def chain(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most pairs of places, in template and document, that go up in both."""
    runs = sorted(runs, key=lambda r: (r[1], -r[0]))
    ends: list[int] = []  # template place of the best last run of each length
    last: list[int] = []
    before: list[int] = []
    for k, (place, _) in enumerate(runs):
        n = bisect_left(ends, place)
        before.append(last[n - 1] if n else -1)
        ends[n : n + 1], last[n : n + 1] = [place], [k]
    found, k = [], last[-1] if last else -1
    while k >= 0:
        found.append(runs[k])
        k = before[k]
    return found[::-1]


def align_along(template: list[str], words: list[str], runs: list[tuple[int, int]], first: int = 0) -> list[tuple[int, int]]:
    """Matching places in ``template`` and in ``words`` from ``first`` on, through each of the chained ``runs``.

    Between two runs the band keeps to the shift of the one before up to some
    word, and from there on to the shift of the one after.
    """
    place, at = runs[0]
    start = max(first, at - place - BAND)
    head = words[start:at]
    pairs = [(i, start + j) for i, j in align(template[:place], head, len(head) - place)]
    for (place, at), (next_place, next_at) in zip(runs, [*runs[1:], (len(template), None)]):
        pairs.append((place, at))
        own = template[place + 1 : next_place]
        if not own:
            continue
        gap = words[at + 1 : at + 1 + len(own) + BAND if next_at is None else next_at]
        if own == gap[: len(own)]:
            found = [(i, i) for i in range(len(own))]
        else:
            found = align(own, gap, 0)
            if next_at is not None and len(gap) != len(own):
                found = joined(found, align(own, gap, len(gap) - len(own)))
        pairs += [(place + 1 + i, at + 1 + j) for i, j in found]
    return pairs


def joined(front: list[tuple[int, int]], back: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most pairs in order that begin as ``front`` and end as ``back``."""
    places, ats = [i for i, _ in back], [j for _, j in back]
    rest = [0, *(max(bisect_right(places, i), bisect_right(ats, j)) for i, j in front)]  # pairs of back passed by so many of front
    kept = max(range(len(rest)), key=lambda k: k - rest[k])
    return front[:kept] + back[rest[kept] :]


def align(template: list[str], words: list[str], shift: int) -> list[tuple[int, int]]:
    """Places in ``template`` and ``words`` of the most template words that occur in order.

    Template word ``i`` may only match within ``BAND`` of position ``i + shift``.
    """
    width = 2 * BAND + 2
    best = [[0] * (width + 1) for _ in range(len(template) + 1)]  # best[i][j]: of the words from i on, from position i + shift - BAND + j on
    for i in range(len(template) - 1, -1, -1):
        for j in range(width - 1, -1, -1):
            at = i + shift - BAND + j
            skip = max(best[i][j + 1], best[i + 1][j - 1] if j else best[i + 1][0])
            if j < width - 1 and 0 <= at < len(words) and words[at] == template[i]:
                skip = max(skip, 1 + best[i + 1][j])
            best[i][j] = skip
    pairs, i, j = [], 0, 0
    while i < len(template) and j < width:
        at = i + shift - BAND + j
        if j < width - 1 and 0 <= at < len(words) and words[at] == template[i] and best[i][j] == 1 + best[i + 1][j]:
            pairs.append((i, at))
            i += 1
        elif best[i][j] == best[i][j + 1]:
            j += 1
        else:
            i, j = i + 1, max(j - 1, 0)
    return pairs


def scan_licenses(docs: DataFrame, templates: Mapping[str, str | list[str]] = TEMPLATES) -> DataFrame:
    """License notices in whole texts: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``.

    A notice is reported if at least ``MIN_COVERAGE`` of its template's words
    are there, the best aligned one for each place. A template may have several
    wordings. Null and empty texts have none; repeated
    rows are reported one by one; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = [(i.as_py(), *m) for i, t in zip(batch.column(0), batch.column(1)) for m in index.matches(t.as_py() or "")]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "coverage", "start", "end"])

    slim = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return slim.mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(documents(spark, data_dir))
