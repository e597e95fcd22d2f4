"""License scans: which known license texts a document holds.

Texts are read as runs of five words. Every run of a document is looked up among
those of all templates; a bit table skips nearly all others. A template counts
if enough of its different runs stand close together. Every run is looked up, so
no place is missed, whatever its offset or the length of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cityscope.llm.ngram_join import ngrams, word_hashes
from cityscope.llm.tables import read_table

WORDS = 5
CONTAINED = 0.8
SPREAD = 3  # a template's runs may lie scattered over so many times its length
TABLE_BITS = 18
PUNCTUATION = str.maketrans("", "", ".,;:!?\"'()<>*/#")

# Notices and the telling passages of common licenses.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC BY-NC 4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC BY 4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC BY-SA 4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


def runs(text: str | None) -> np.ndarray:
    """Hash of every run of five words, in order; none for shorter texts."""
    words = word_hashes((text or "").translate(PUNCTUATION))
    return ngrams(words, WORDS) if len(words) >= WORDS else words[:0]


class TemplateIndex:
    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        whole = [runs(text) for text in templates.values()]
        self.lengths = [len(own) for own in whole]
        self.runs = [np.unique(own) for own in whole]
        self.holders: dict[int, list[int]] = {}
        for template, own in enumerate(self.runs):
            for run in own.tolist():
                self.holders.setdefault(run, []).append(template)
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self.slots(np.fromiter(self.holders, np.uint64, len(self.holders)))] = True

    @staticmethod
    def slots(own: np.ndarray) -> np.ndarray:
        return (own >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(name, share of the template found, first word, words) per template."""
        own = runs(text)
        places: dict[int, list[tuple[int, int]]] = {}
        for at in np.nonzero(self.maybe[self.slots(own)])[0].tolist():
            run = int(own[at])
            for template in self.holders.get(run, ()):
                places.setdefault(template, []).append((at, run))
        found = []
        for template in sorted(places):
            n, first, last = fullest_span(places[template], SPREAD * self.lengths[template])
            share = n / len(self.runs[template])
            if share >= CONTAINED:
                found.append((self.names[template], share, first, last - first + WORDS))
        return found


def fullest_span(places: list[tuple[int, int]], longest: int) -> tuple[int, int, int]:
    """Different runs, first and last position of the span of up to ``longest``
    positions that holds the most different runs; the shortest such span, then
    the first. ``places`` are (position, run) in order."""
    inside: Counter[int] = Counter()
    best, left = (0, 0, 0), 0
    for at, run in places:
        inside[run] += 1
        while places[left][0] <= at - longest or inside[places[left][1]] > 1:
            gone = places[left][1]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            left += 1
        first = places[left][0]
        if (len(inside), first - at) > (best[0], best[1] - best[2]):
            best = (len(inside), first, at)
    return best


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """doc_id, license, contained, first_word and n_words of every template
    found in ``docs`` (doc_id, text), at its best place in the whole text.

    Case and punctuation don't matter. Null, empty and short texts hold none;
    repeated rows are reported each; other columns are ignored. Templates need
    five words at least."""

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            index = TemplateIndex(templates)
            for batch in batches:
                yield pd.DataFrame(
                    [(d, *hit) for d, text in zip(batch["doc_id"], batch["text"]) for hit in index.find(text)],
                    columns=["doc_id", "license", "contained", "first_word", "n_words"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, license string, contained double, first_word int, n_words int"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every known license text found in the documents."""
    return scan_licenses(read_table(spark, root, "documents"))
