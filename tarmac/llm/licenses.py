"""Licence notices in whole texts, found through a positional index of rare words.

The index lists, for every word of the licence templates, where it stands in which template.  Each place in a text
where a template's word stands says where the template would begin.  Of the licence words that a text has, those that
fewest documents of the corpus have are looked up, so many that two of them agree on every place where enough of the
template stands.  The template is compared with the text at such places only, and a licence is only reported if its key
phrase stands there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import blocks, word_hash, words

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key phrase and text of the notices that are looked for.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 international license"),
]
#: Part of a template's words that must stand in place.
LEAST_MATCH = 0.6

_RESULT = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>, labels: array<string>, score: double>"


def _hashes(text: str) -> np.ndarray:
    return np.array([word_hash(w) for w in text.split()], np.uint64)


class LicenceIndex:
    """Licence words by number, and where they stand in the templates."""

    def __init__(self) -> None:
        self.templates = [(label, _hashes(key), _hashes(text)) for label, key, text in TEMPLATES]
        self.phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
        self.vocabulary = np.unique(np.concatenate([t[2] for t in self.templates] + [p[0] for p in self.phrases]))
        self.postings = [np.searchsorted(self.vocabulary, text) for _, _, text in self.templates]
        self.filter = np.zeros(1 << 16, bool)
        self.filter[self.vocabulary >> np.uint64(48)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where vocabulary words stand, and which ones."""
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(48)).view(np.int64)])
        word = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        real = self.vocabulary[word] == hashes[at]
        return at[real], word[real]

    def notices(self, text: np.ndarray, at: np.ndarray, word: np.ndarray, rarity: np.ndarray) -> dict[str, float]:
        """Labels of the notices in a text and how much of each template is there; ``at`` are its licence words."""
        present = np.zeros(len(self.vocabulary), bool)
        present[word] = True
        found: dict[str, float] = {}
        for (label, key, template), kinds in zip(self.templates, self.postings, strict=True):
            here = np.flatnonzero(present[kinds])
            least = int(np.ceil(LEAST_MATCH * len(template) - 1e-9))
            if len(here) < least:
                continue
            # the words left out are too few to make a match without two of those looked up
            rarest = here[np.argsort(-rarity[kinds[here]], kind="stable")][: len(here) - least + 2]
            begins, agreeing = np.unique(np.concatenate([at[word == kinds[q]] - q for q in rarest.tolist()]), return_counts=True)
            begins = begins[agreeing > 1]
            same = np.zeros(len(begins), np.int64)
            for q, w in enumerate(template if len(begins) else ()):
                place = begins + q
                same += (text[np.clip(place, 0, len(text) - 1)] == w) & (place >= 0) & (place < len(text))
            begins, same = begins[same >= least], same[same >= least]
            if len(begins):
                keys = np.append(phrase_places(text, key), len(text) + len(template))
                with_key = keys[np.searchsorted(keys, np.maximum(begins, 0))] + len(key) <= begins + len(template)
                match = float(same[with_key].max(initial=0)) / len(template)
                if match > found.get(label, 0.0):
                    found[label] = match
        return found


def phrase_places(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another."""
    n = len(hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(hashes[:n] == phrase[0])
    for i, w in enumerate(phrase[1:], 1):
        at = at[hashes[at + i] == w]
    return at


def _word_kinds(texts: pa.Array) -> pa.Array:
    """Numbers of the different licence words of each text."""
    index, lists = LicenceIndex(), []
    for _, block in blocks(texts):
        found = words(block)
        at, word = index.places(found.hashes)
        keys = np.unique((np.searchsorted(found.bounds, at, side="right") - 1) << 32 | word)
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(keys >> 32, np.arange(len(block) + 1)), pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32())))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def word_rarity(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of each licence word over all documents."""
    kinds = F.arrow_udf(_word_kinds, "array<int>")(F.col(text_col).cast("string"))
    counts = texts.select(F.explode(F.concat(kinds, F.array(F.lit(-1)))).alias("word")).groupBy("word").count().collect()  # a row per licence word
    n = {r["word"]: r["count"] for r in counts}
    return np.array([np.log((1 + n.get(-1, 0)) / (1 + n.get(w, 0))) for w in range(len(LicenceIndex().vocabulary))])


def find_licences(docs: DataFrame, text_col: str = "text") -> Column:
    """Column of the licence notices in the texts of ``docs``, as a struct.

    ``n_words``; ``n_base, first_word, last_word, base_labels``: places of the phrases that name a licence, the
    smallest and largest word (from 0) where one begins, and their labels; ``labels``: with those of the notices
    found through the index; ``score``: the largest part of a notice that is there, 1 for a naming phrase.  Labels
    are distinct and sorted.  Null and empty texts have no words and no labels.
    """
    rarity = word_rarity(docs, text_col)

    def scan(texts: pa.Array) -> pa.Array:
        index, rows = LicenceIndex(), []
        for _, block in blocks(texts):
            found = words(block)
            sizes = np.diff(found.bounds)
            at, word = index.places(found.hashes)
            cuts = np.searchsorted(at, found.bounds)
            for i, size in enumerate(sizes.tolist()):
                row = {"n_words": size, "n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "labels": [], "score": 0.0}
                rows.append(row)
                own, kind = at[cuts[i] : cuts[i + 1]] - found.bounds[i], word[cuts[i] : cuts[i + 1]]
                if len(own) < 2:
                    continue
                text = found.hashes[found.bounds[i] : found.bounds[i + 1]]
                base = [(phrase_places(text, p), label) for p, label in index.phrases]
                starts = np.concatenate([b for b, _ in base])
                if len(starts):
                    row |= {"n_base": len(starts), "first_word": int(starts.min()), "last_word": int(starts.max()), "base_labels": sorted({x for b, x in base if len(b)})}
                notices = index.notices(text, own, kind, rarity)
                row["labels"] = sorted({*row["base_labels"], *notices})
                row["score"] = 1.0 if len(starts) else max(notices.values(), default=0.0)
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])
        return pa.array(rows, kind)

    return F.arrow_udf(scan, _RESULT)(F.col(text_col).cast("string"))
