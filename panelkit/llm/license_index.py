"""License scans with a positional index of rare words.

Every notice is indexed under its rarest words with their positions. A text's words
are looked up there; hits that agree on where the notice would start are intersected,
and a place counts once its key phrase stands there word for word. A text without
any rare licence word costs one set intersection.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.frames import map_chunks, pick

# Runs of letters, digits and characters beyond ASCII, once A to Z are in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
RARE_WORDS = 4  # of a notice, under which it is indexed

# Phrases that name a licence; each is a notice of its own, to be found whole.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

# Opening or telling sentences of common licence texts, with the key phrase that must stand in them.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge to any person obtaining a copy"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS", "required by applicable law or agreed to in writing"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "under the terms of the gnu general public license"),
    ("gpl", "This work is licensed under the GNU General Public License", "under the gnu general public license"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "under the terms of the gnu lesser general public license"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "under the terms of the gnu affero general public license"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "subject to the terms of the mozilla public license"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike", "creative commons attribution sharealike"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial", "creative commons attribution noncommercial"),
)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(LOWER))


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    key_at: int
    is_phrase: bool


class LicenseIndex:
    """Postings of each notice's rarest words: the notice and the word's position in it."""

    def __init__(self, notices: Sequence[tuple[str, str, str]], phrases: Sequence[tuple[str, str]]):
        self.notices = []
        for label, text, key in [*notices, *((label, phrase, phrase) for label, phrase in phrases)]:
            words, part = tuple(words_of(text)), tuple(words_of(key))
            at = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
            self.notices.append(Notice(label, words, part, at, text == key))
        holding = Counter(w for n in self.notices for w in set(n.words))
        self.rarity = {w: math.log((1 + len(self.notices)) / c) for w, c in holding.items()}
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, n in enumerate(self.notices):
            rare = sorted(set(n.key), key=lambda w: (-self.rarity[w], -len(w), w))[:RARE_WORDS]
            places = [i for i in range(n.key_at, n.key_at + len(n.key)) if n.words[i] in rare]
            self.needed.append(len(places))
            for i in places:
                self.postings[n.words[i]].append((k, i))
        self.rare = frozenset(self.postings)

    def scan(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Notice, first word of its key phrase and share of the notice's words found, for every place."""
        if self.rare.isdisjoint(words):
            return []
        starts: Counter = Counter()
        for at, word in enumerate(words):
            if word in self.rare:
                starts.update((k, at - i) for k, i in self.postings[word])
        found = []
        for (k, start), hits in starts.items():
            notice = self.notices[k]
            first = start + notice.key_at
            if hits == self.needed[k] and first >= 0 and tuple(words[first : first + len(notice.key)]) == notice.key:
                same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice.words))
                found.append((k, first, same / len(notice.words)))
        return sorted(found)


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Per row of ``docs``: n_words, the places of licence phrases, and the labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of the phrases
    alone; ``labels`` adds those of longer notices. ``score`` is the largest share of a
    notice's words found in their places, 0 if there is none. A null or empty text has no
    words and no labels, which is an empty string. Repeated rows get equal results.
    """
    index = LicenseIndex(notices, phrases)

    def work(batch: pa.RecordBatch, texts: list[str]) -> dict:
        rows = []
        for t in texts:
            words = words_of(t)
            found = index.scan(words)
            places = [at for k, at, _ in found if index.notices[k].is_phrase]
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted({index.notices[k].label for k, _, _ in found if index.notices[k].is_phrase})),
                         ",".join(sorted({index.notices[k].label for k, _, _ in found})), max((share for _, _, share in found), default=0.0)))
        kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return {"doc_id": batch.column("doc_id")} | {n: pa.array(c, k) for n, c, k in zip(names, zip(*rows, strict=True), kinds, strict=True)}

    kind = dict(docs.dtypes)["doc_id"]
    return map_chunks(pick(docs, doc_id="doc_id", text="text"), f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double", work)
