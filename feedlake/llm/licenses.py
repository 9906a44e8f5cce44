"""Licence notices in documents: a trained classifier of word windows, and comparison with names and sentences of each family."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Versions of the Creative Commons licences.  The name without a version also begins the names of other licences.
VERSIONS = ["4.0", "3.0", "2.5", "2.0"]
#: Names under which notices cite each licence family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL-3.0", "GNU AGPL", "AGPL", "AGPLv3"],
    "apache": ["Apache License", "Apache-2.0", "Apache 2.0 license"],
    "bsd": ["BSD 3-Clause", "BSD 2-Clause", "3-Clause BSD", "2-Clause BSD", "BSD license"],
    "cc-by": [n.format(v) for n in ("Creative Commons Attribution {}", "CC BY {}") for v in VERSIONS],
    "cc-by-nc": [n.format(v) for n in ("Creative Commons Attribution-NonCommercial {}", "CC BY-NC {}") for v in VERSIONS],
    "cc-by-sa": [n.format(v) for n in ("Creative Commons Attribution-ShareAlike {}", "CC BY-SA {}") for v in VERSIONS],
    "cc0": ["CC0 1.0", "CC0", "Creative Commons Zero"],
    "epl": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "gpl": ["GNU General Public License", "GPL-3.0", "GPL-2.0", "GNU GPL", "GPL", "GPLv3", "GPLv2"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "LGPL-3.0", "LGPL-2.1", "GNU LGPL", "LGPL", "LGPLv3"],
    "mit": ["MIT License", "MIT", "Expat license"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
}
#: Names that also stand for other things than a licence.
AMBIGUOUS = {"MIT", "ISC"}
#: Sentences that cite a name.
NOTICES = [
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "Distributed under the {}.", "Distributed under the terms of the {}.",
    "This software is available under the {}.", "License: {}", "SPDX-License-Identifier: {}",
]
#: Words between the names of two licences that apply together or by choice; a slash is no word.
JOINTS = ["or", "or the", "and", "and the", ""]
#: Sentences that tell a family without its name.
SENTENCES = {
    "apache": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "This work is dedicated to the public domain.",
                      "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved.", "No part of this publication may be reproduced without permission."],
}
WORD = re.compile(r"\w+")
SPACE_BITS = 16
#: Documents whose paragraphs stand for ordinary text, and how many of them are used.
SAMPLE_DOCUMENTS, SAMPLE_PARAGRAPHS = 2000, 12_000
EPOCHS, RATE = 6, 0.5
#: Share of ordinary held-back paragraphs that may pass as some licence before templates are compared.
FALSE_ALARMS = 0.001
#: Share of a sentence's word pairs that a window needs to confirm its family.
CONFIRMED = 0.8
#: Words in the windows that the classifier reads, and windows that it reads at once.
WIDTHS, BLOCK = (6, 12, 24), 1 << 15
UNKNOWN = "unknown"


def templates() -> dict[str, list[str]]:
    """All reference notices by family."""
    found = {family: [n.format(name) for n in ["{}", *NOTICES] for name in names if n != "{}" or " " in name] for family, names in NAMES.items()}
    for family, sentences in SENTENCES.items():
        found.setdefault(family, []).extend(sentences)
    return found


def phrases() -> list[tuple[str, str]]:
    """Family and words of everything that names a family by itself.

    A name of several words does.  A name of one word needs the end of a
    notice before it, a longer one if the name is ambiguous, or another
    licence's name beside it.
    """
    several = [(family, name) for family, names in NAMES.items() for name in names if len(WORD.findall(name)) > 1]
    found = list(several)
    for family, name in ((family, name) for family, names in NAMES.items() for name in names if len(WORD.findall(name)) == 1):
        needed = 4 if name in AMBIGUOUS else 3
        found += [(family, " ".join(WORD.findall(notice.format(name))[-needed:])) for notice in NOTICES]
        for other in (WORD.findall(n) for f, n in several if f != family):
            found += [(family, f"{name} {joint} {' '.join(other[:2])}") for joint in JOINTS]
            found += [(family, f"{' '.join(other[-2:])} {joint} {name}") for joint in JOINTS]
    return found


def word_hashes(text: str) -> np.ndarray:
    return np.array([zlib.crc32(w.encode("utf-8")) for w in WORD.findall(text.lower())], dtype=np.uint64)


NOT, UNDER = word_hashes("not under")


def _places(words: np.ndarray, salt: int) -> np.ndarray:
    return ((words + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPACE_BITS)).astype(np.int64)


def _pair_places(words: np.ndarray) -> np.ndarray:
    return _places(words[:-1] * np.uint64(31) + words[1:], 2)


def grams(words: np.ndarray) -> np.ndarray:
    """Places of words and word pairs in the hashed space."""
    return np.concatenate([_places(words, 1), _pair_places(words)])


@dataclass
class NoticeClassifier:
    """Softmax regression over the families and ordinary text, which comes first."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5

    def probabilities(self, places: np.ndarray) -> np.ndarray:
        total = self.weights[places].sum(axis=0) / max(1.0, len(places)) ** 0.5 + self.bias
        powers = np.exp(total - total.max())
        return powers / powers.sum()

    def windows(self, words: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and probability of a licence for all windows of the given widths.

        ``ends`` tells for each word where its paragraph ends.  No window
        reaches beyond; a paragraph shorter than a window is read whole.
        """
        if ends is None:
            ends = np.full(len(words), len(words))
        found = []
        for at in range(0, len(words), BLOCK):
            part = words[at:at + BLOCK + max(WIDTHS)]
            single = np.zeros((len(part) + 1, len(self.bias)))
            pair = single.copy()
            np.cumsum(self.weights[_places(part, 1)], axis=0, out=single[1:])
            np.cumsum(self.weights[_pair_places(part)], axis=0, out=pair[1:len(part)])
            start = np.arange(min(BLOCK, len(words) - at))
            limit = ends[at:at + len(start)] - at
            first = np.concatenate([[at == 0 or ends[at - 1] == at], limit[1:] != limit[:-1]])
            for width in WIDTHS:
                own = start[(start + width <= limit) | first]
                end = np.minimum(own + width, limit[own])
                total = (single[end] - single[own] + pair[end - 1] - pair[own]) / np.sqrt(2 * (end - own) - 1)[:, None] + self.bias
                powers = np.exp(total - total[:, :1])
                found.append((own + at, end + at, 1 - 1 / powers.sum(axis=1)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def train(ordinary: Sequence[str], seed: int = 11) -> NoticeClassifier:
    """Fit the classifier on varied templates and ordinary paragraphs, and calibrate when it says "a licence".

    Variants lose words and stand between ordinary words, as notices in
    running text do.  A fifth of the ordinary paragraphs is held back; the
    threshold lets one in a thousand of them pass, whichever window of a
    paragraph looks most like a licence.
    """
    rng = np.random.default_rng(seed)
    known = templates()
    plain = [w for w in (word_hashes(p) for p in ordinary) if len(w)]
    rng.shuffle(plain)
    held, plain = plain[:len(plain) // 5], plain[len(plain) // 5:]
    model = NoticeClassifier(sorted(known), np.zeros((1 << SPACE_BITS, len(known) + 1), np.float32), np.zeros(len(known) + 1, np.float32))
    rows = [(grams(w), 0) for w in plain] + [(np.empty(0, np.int64), 0)]
    for number, family in enumerate(model.families, 1):
        for words in map(word_hashes, known[family]):
            for variant in range(12):
                kept = words if variant < 4 or len(words) < 5 else words[rng.random(len(words)) > 0.1]
                around = plain[rng.integers(len(plain))][:variant] if plain and variant % 2 else words[:0]
                rows.append((grams(np.concatenate([around, kept])), number))
    squares = np.full(model.weights.shape, 1e-2, np.float32)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            places, wanted = rows[i]
            error = model.probabilities(places).astype(np.float32)
            error[wanted] -= 1
            slope = error / max(1.0, len(places)) ** 0.5
            places = np.unique(places)
            squares[places] += slope * slope
            model.weights[places] -= RATE * slope / np.sqrt(squares[places])
            model.bias -= 0.01 * error
    passing = [model.windows(w)[2].max() for w in held]
    model.threshold = float(np.clip(np.quantile(passing, 1 - FALSE_ALARMS), 0.5, 0.9)) if passing else 0.5
    return model


class NoticeScanner:
    """Finds notices in whole texts.

    The classifier proposes each family that it takes for likelier than
    ordinary text, and names and sentences confirm or reject it.  Lines up to
    the next one without a word form a paragraph, so a notice may be wrapped
    anywhere.  Names must stand there word for word: those of different
    families often differ in one word.  Sentences may lack some.
    """

    def __init__(self, model: NoticeClassifier):
        self.model = model
        self.pairs = {family: [self._pairs(word_hashes(t)) for t in texts] for family, texts in templates().items()}
        self.known = frozenset().union(*(pairs for texts in self.pairs.values() for pairs in texts))
        self.phrases = defaultdict(set)
        for family, phrase in phrases():
            words = word_hashes(phrase)
            self.phrases[tuple(words[:2].tolist())].add((family, tuple(words.tolist())))
        self.sentences = [(family, self._pairs(word_hashes(t))) for family, texts in SENTENCES.items() for t in texts]
        self.sought = frozenset(self.phrases).union(*(pairs for _, pairs in self.sentences))
        self.marks = np.zeros(1 << SPACE_BITS, dtype=bool)
        for pair in self.sought:
            self.marks[_pair_places(np.array(pair, dtype=np.uint64))] = True

    @staticmethod
    def _pairs(words: np.ndarray) -> frozenset:
        return frozenset(zip(words[:-1].tolist(), words[1:].tolist()))

    def similarity(self, words: np.ndarray, family: str) -> float:
        """The largest share of a template's word pairs that the words hold."""
        own = self._pairs(words) & self.known
        return max((len(own & t) / len(t) for t in self.pairs[family] if t and own), default=0.0)

    def confirmed(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Family, first word, end and match of every name and sentence."""
        at = np.flatnonzero(self.marks[_pair_places(words)])
        at = at[at + 1 < ends[at]]
        hits = [(i, pair) for i, pair in zip(at.tolist(), zip(words[at].tolist(), words[at + 1].tolist())) if pair in self.sought]
        found = []
        for i, pair in hits:
            for family, phrase in self.phrases.get(pair, ()):
                if i + len(phrase) <= ends[i] and tuple(words[i:i + len(phrase)].tolist()) == phrase and not self._denied(words, ends, i):
                    found.append((family, i, i + len(phrase), 1.0))
        held = {pair for _, pair in hits}
        for family, sentence in self.sentences:
            if len(held & sentence) >= CONFIRMED * len(sentence):
                found += [(family, *place) for place in self._places_of(sentence, [h for h in hits if h[1] in sentence], ends)]
        return found

    @staticmethod
    def _denied(words: np.ndarray, ends: np.ndarray, at: int) -> bool:
        """Whether the name at or after this word is that of a licence that does not hold, as in "not released under"."""
        before = [i for i in range(max(2, at - 3), min(at + 3, len(words))) if words[i] == UNDER]
        return any(words[i - 2] == NOT and ends[i - 2] == ends[at] for i in before)

    @staticmethod
    def _places_of(sentence: frozenset, hits: list[tuple[int, tuple]], ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """First word, end and match of the windows that hold enough of a sentence; words between may make them longer."""
        width, first = len(sentence) / CONFIRMED, 0
        while first < len(hits):
            start = hits[first][0]
            last = first
            while last < len(hits) and hits[last][0] < min(start + width, ends[start]):
                last += 1
            share = len({pair for _, pair in hits[first:last]}) / len(sentence)
            # A stray pair before the sentence must not start its window.
            if share >= CONFIRMED and len({pair for _, pair in hits[first + 1:last]}) < share * len(sentence):
                yield start, hits[last - 1][0] + 2, share
                first = last
            else:
                first += 1

    def scan(self, text: str | None) -> list[dict]:
        lines = (text or "").split("\n")
        hashes = [word_hashes(line) for line in lines]
        counts = np.array([len(h) for h in hashes])
        words = np.concatenate(hashes)
        if not len(words):
            return []
        line = np.repeat(np.arange(len(lines)), counts)
        paragraph = np.cumsum(counts == 0)[line]
        ends = np.searchsorted(paragraph, paragraph, side="right")
        starts = np.cumsum([0, *(len(x) + 1 for x in lines)])
        begin, end, chance = self.model.windows(words, ends)

        spans = {}
        for family, first, last, match in self.confirmed(words, ends):
            place = family, int(line[first]), int(line[last - 1])
            low, high, best = spans.get(place, (first, last, match))
            spans[place] = min(low, first), max(high, last), max(best, match)
        named = []
        for (family, _, _), (low, high, match) in spans.items():
            chances = self.model.probabilities(grams(words[low:high]))
            if chances[1 + self.model.families.index(family)] > chances[0]:
                named.append((family, low, high, float(1 - chances[0]), match))
        confirmed = len(named)

        passing = np.flatnonzero(chance >= self.model.threshold)
        passing = passing[np.argsort(begin[passing], kind="stable")]
        groups = []
        for i in passing.tolist():
            if groups and begin[i] < groups[-1][1]:
                low, high, best = groups[-1]
                groups[-1] = low, max(high, int(end[i])), max(best, i, key=lambda x: chance[x])
            else:
                groups.append((int(begin[i]), int(end[i]), i))
        for low, high, best in groups:
            if not any(first < high and low < last for _, first, last, _, _ in named[:confirmed]):
                own = words[begin[best]:end[best]]
                family = self.model.families[int(self.model.probabilities(grams(own))[1:].argmax())]
                named.append((UNKNOWN, int(begin[best]), int(end[best]), float(chance[best]), self.similarity(own, family)))
        return [{"family": family, "start": int(starts[line[low]]), "end": int(starts[line[high - 1] + 1] - 1), "probability": chance_, "match": match}
                for family, low, high, chance_, match in sorted(named, key=lambda n: (n[1], n[0]))]


NOTICE = pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64()), ("match", pa.float64())])


def scan_licenses(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, families, notices`` for every row of ``docs``.

    ``notices`` holds each licence notice: its ``family``, the place of its
    lines in the text in characters, the classifier's ``probability`` that it
    is one, and its ``match`` with the closest template.  Notices may be
    wrapped over lines, and a line that names several families has a notice
    for each.  Words that read like a notice but hold no family's name or
    sentence are ``unknown``.  ``families`` lists the confirmed families
    once, sorted.

    Ordinary text is learnt from about ``sample_documents`` documents,
    chosen by a hash of ``doc_id``; every document is scanned whole.  Null and
    empty texts have no notices; repeated rows each get a row; no rows give
    no rows.  Other columns are ignored.
    """
    known = max(1, docs.count())
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("licences")), 11) / F.lit(2.0 ** 53)
    sample = docs.where(draw < sample_documents / known).select("doc_id", "text").toPandas().sort_values("doc_id")
    compare = NoticeScanner(NoticeClassifier([], np.zeros((1, 1)), np.zeros(1)))
    lines = [line for text in sample["text"] if text for line in text.split("\n") if line.strip()]
    lines = [lines[i] for i in np.random.default_rng(2).permutation(len(lines))[:SAMPLE_PARAGRAPHS]]
    model = train([x for x in lines if max(compare.similarity(word_hashes(x), family) for family in compare.pairs) < 0.5])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(model)
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column("text")]
            families = [sorted({n["family"] for n in notices} - {UNKNOWN}) for notices in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(families, pa.list_(pa.string())), pa.array(found, pa.list_(NOTICE))],
                                             ["doc_id", "families", "notices"])

    schema = "doc_id bigint, families array<string>, notices array<struct<family:string,start:bigint,end:bigint,probability:double,match:double>>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scan, schema)
