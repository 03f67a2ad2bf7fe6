"""Licence notices in texts, by a positional index of rare words.

Templates are word sequences with a label; some of their words form a phrase
that must be there.  How many documents hold each template word is counted over
the whole corpus.  Each template is indexed by its rarest words, with their
places.  Where such words stand in a text, each tells where the template would
start; starts that enough of them agree on are compared word by word.

Letters A to Z are lower-cased; words are runs of letters, digits and non-ASCII
characters.  Missing texts count as empty and have no notices.  Every row is a
document of its own.  An empty table gives an empty result.  Other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerowx.llm.hashing import LOWER, U, words

#: Bytes that separate words: ASCII other than letters and digits.
BREAKS = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])


@dataclass(frozen=True)
class Notice:
    """A template: its label, its words and the phrase that must be among them."""

    label: str
    text: str
    phrase: str = ""


#: Phrases that name a licence by themselves.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
#: Opening lines of common notices.
NOTICES = (
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to", "waived all copyright"),
    Notice("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("isc", "with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "notice and this permission notice appear in all copies"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    Notice("zlib", "this software is provided as is without any express or implied warranty", "without any express or implied warranty"),
)
#: Words of a template that are indexed, and the share of its words that must agree.
RARE, AGREE = 3, 0.8
RESULT = "doc_id long, n_words long, n_names long, first_word long, last_word long, name_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document: word count, places that name a licence, the labels found and the best agreement."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    vocabulary = sorted({w for n in (*names, *notices) for w in n.text.split()})
    counts = texts.mapInArrow(partial(_count, vocabulary=vocabulary), "word int, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    held = {vocabulary[r["word"]]: r["docs"] for r in counts.collect()}  # a row for each template word at most
    return texts.mapInArrow(partial(_scan, names=names, notices=notices, held=held), RESULT)


def _hash(text: str) -> np.ndarray:
    return words(np.frombuffer(text.encode() + b" ", np.uint8), BREAKS, LOWER)[2]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, word hashes and each text's first and last word, for a few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            texts = part["text"].fill_null("").cast(pa.binary()).to_pylist()
            begin, _, hashes = words(np.frombuffer(b"\n".join([*texts, b""]), np.uint8), BREAKS, LOWER)
            bounds = np.searchsorted(begin, np.cumsum([0, *(len(t) + 1 for t in texts)]))
            yield part["doc_id"], hashes, bounds[:-1], bounds[1:]


def _look_up(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes that are among sorted keys, and which key each one is."""
    maybe = np.zeros(1 << 16, bool)
    maybe[(keys >> U(48)).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(hashes >> U(48)).astype(np.int64)])
    which = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
    same = keys[which] == hashes[at]
    return at[same], which[same]


def _count(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    hashes = np.concatenate([_hash(w) for w in vocabulary])
    order = np.argsort(hashes)
    docs = np.zeros(len(order), np.int64)
    for _, found, first, _ in _read(batches):
        at, which = _look_up(found, hashes[order])
        text = np.searchsorted(first, at, "right") - 1
        docs += np.bincount(np.unique(text * len(order) + which) % len(order), minlength=len(order))
    yield pa.RecordBatch.from_arrays([pa.array(order.astype(np.int32)), pa.array(docs)], names=["word", "docs"])


def _scan(batches: Iterator[pa.RecordBatch], names: tuple[Notice, ...], notices: tuple[Notice, ...], held: dict[str, int]) -> Iterator[pa.RecordBatch]:
    templates = [*names, *notices]
    bodies = [_hash(t.text) for t in templates]
    postings = []
    for k, template in enumerate(templates):
        parts = template.text.split()
        rare = sorted(range(len(parts)), key=lambda i: (held.get(parts[i], 0), i))[: 1 if k < len(names) else RARE]
        postings += [(int(bodies[k][i]), k, i) for i in rare]
    keys = np.unique(np.array([p[0] for p in postings], U))
    for ids, hashes, first, last in _read(batches):
        at, which = _look_up(hashes, keys)
        places: list[np.ndarray] = []
        labels: list[set[str]] = [set() for _ in first]
        named: list[set[str]] = [set() for _ in first]
        score = np.zeros(len(first))
        for k, template in enumerate(templates):
            votes = [at[keys[which] == U(key)] - i for key, t, i in postings if t == k]
            starts, agreed = np.unique(np.concatenate(votes), return_counts=True)
            starts = starts[agreed >= min(2, len(votes))]
            text = np.searchsorted(first, starts, "right") - 1
            fits = (starts >= 0) & (starts + len(bodies[k]) <= last[text])
            starts, text = starts[fits], text[fits]
            same = hashes[starts[:, None] + np.arange(len(bodies[k]))] == bodies[k]
            agree = same.mean(axis=1)
            if k < len(names):
                good = agree == 1
                places.append(starts[good])
            else:
                lead = template.text.split(f"{template.phrase} ")[0].split() if not template.text.endswith(template.phrase) else template.text.removesuffix(template.phrase).split()
                good = (agree >= AGREE) & same[:, len(lead) : len(lead) + len(template.phrase.split())].all(axis=1)
            np.maximum.at(score, text[good], agree[good])
            for i in np.unique(text[good]):
                labels[i].add(template.label)
                if k < len(names):
                    named[i].add(template.label)
        found = np.sort(np.concatenate(places))
        low, high = np.searchsorted(found, first), np.searchsorted(found, last)
        none = low == high
        padded = np.append(found, 0)
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(last - first), pa.array(high - low), pa.array(padded[low] - first, mask=none), pa.array(padded[high - 1] - first, mask=none),
            pa.array([",".join(sorted(x)) for x in named]), pa.array([",".join(sorted(x)) for x in labels]), pa.array(score),
        ], names=[c.split()[0] for c in RESULT.split(", ")])
