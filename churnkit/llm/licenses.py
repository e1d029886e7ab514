"""Finding licence notices in a corpus through a positional index of their rare words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import LETTER_WORD, read_texts
from churnkit.plans.inputs import read_source

#: Short phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of public licence notices: label, notice, and the key phrases without which it doesn't count.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     ("permission is hereby granted free of charge", "without restriction")),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "http www apache org licenses license 2 0", ("in compliance with the license", "apache org licenses license 2 0")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ("redistribution and use in source and binary forms", "are permitted provided that")),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", ("gnu general public license",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license v 2 0",)),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     ("creative commons attribution 4 0 international",)),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
     ("creative commons attribution sharealike",)),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
     ("creative commons attribution noncommercial",)),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation", ("gnu lesser general public license",)),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
             "public license as published by the free software foundation", ("gnu affero general public license",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ("for any purpose with or without fee is hereby granted",)),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter "
             "it and redistribute it freely subject to the following restrictions", ("permission is granted to anyone to use this software",)),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
              "accompanying documentation covered by this license", ("any person or organization obtaining a copy",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
     ("eclipse public license",)),
)
#: Names by which a short grant, "licensed under the ...", or an SPDX line calls a licence.
NAMES = (
    ("gpl", "gnu general public license", "gpl"), ("lgpl", "gnu lesser general public license", "lgpl"),
    ("agpl", "gnu affero general public license", "agpl"), ("apache-2", "apache license 2 0", "apache 2 0"),
    ("mit", "mit license", "mit"), ("bsd", "bsd license", "bsd"), ("isc", "isc license", "isc"),
    ("mpl-2", "mozilla public license", "mpl 2 0"), ("epl-2", "eclipse public license", "epl 2 0"),
    ("boost", "boost software license", "bsl 1 0"), ("zlib", "zlib license", "zlib"), ("unlicense", "unlicense", "unlicense"),
)
GRANTS = tuple((label, f"licensed under the {name}", (f"under the {name}",)) for label, name, _ in NAMES) + tuple(
    (label, f"spdx license identifier {code}", (f"spdx license identifier {code}",)) for label, _, code in NAMES)
TEMPLATES = tuple((label, phrase, (phrase,)) for phrase, label in PHRASES.items()) + NOTICES + GRANTS
VOCABULARY = sorted({word for _, notice, _ in TEMPLATES for word in notice.split()})
WORD_NO = {word: k for k, word in enumerate(VOCABULARY)}
LOOKED_UP = 4
COVERED = 0.8
SHIFT = 3


def number_words(column: pa.Array) -> Iterator[tuple]:
    """For each chunk of texts: the chunk, each word's text, and its number in the licence vocabulary or -1."""
    known = next(read_texts(pa.array([" ".join(VOCABULARY)])))
    codes = known.hash_ranges(*known.word_ranges(LETTER_WORD[known.data]))
    order = np.argsort(codes)
    for texts in read_texts(column, lower=True):
        starts, ends = texts.word_ranges(LETTER_WORD[texts.data])
        hashes = texts.hash_ranges(starts, ends)
        at = order[np.minimum(np.searchsorted(codes, hashes, sorter=order), len(order) - 1)]
        yield texts, np.searchsorted(texts.offsets, starts, "right") - 1, np.where(codes[at] == hashes, at, -1)


def document_frequencies(docs: DataFrame) -> tuple[int, dict[int, int]]:
    """How many documents there are, and how many hold each word of the licence vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(len(VOCABULARY), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, owner, numbers in number_words(batch["text"]):
                held = np.unique(owner[numbers >= 0] * len(VOCABULARY) + numbers[numbers >= 0])
                found += np.bincount(held % len(VOCABULARY), minlength=len(VOCABULARY))
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(VOCABULARY))), pa.array([total, *found.tolist()])], names=["word", "docs"])

    counts = docs.select("text").mapInArrow(count, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs"))
    found = dict(counts.collect())
    return found.pop(-1, 0), found


def find_template(numbers: np.ndarray, owner: np.ndarray, template: np.ndarray, weights: np.ndarray,
                  exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the template stands in the word numbers, and how much of it.

    Its ``LOOKED_UP`` rarest words are looked up, and each place proposes a start
    at the same distance as in the template.  A phrase must stand there in full.
    Of a notice ``COVERED`` must, each word up to ``SHIFT`` places off, so that
    inserted or missing words don't lose the rest.
    """
    anchors = np.argsort(-weights[template], kind="stable")[: 1 if exact else LOOKED_UP]
    found = [np.flatnonzero(numbers == template[a]) for a in anchors]
    place, begin = np.concatenate(found), np.concatenate([f - a for f, a in zip(found, anchors)])
    if exact:
        begin = begin[(begin >= 0) & (begin + len(template) <= len(numbers))]
        begin = begin[owner[begin] == owner[begin + len(template) - 1]]
        begin = begin[(numbers[begin[:, None] + np.arange(len(template))] == template).all(axis=1)]
        return begin, np.ones(len(begin))
    there = np.zeros((len(begin), len(template)), bool)
    for shift in range(-SHIFT, SHIFT + 1) if len(begin) else ():
        at = begin[:, None] + np.arange(len(template)) + shift
        inside = (at >= 0) & (at < len(numbers))
        at = np.where(inside, at, 0)
        there |= inside & (numbers[at] == template) & (owner[at] == owner[place][:, None])
    share = there.mean(axis=1)
    return place[share >= COVERED], share[share >= COVERED]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of every row of ``docs`` (``doc_id``, ``text``), with where the short phrases stand.

    Word rarity is counted over all documents first.  A notice counts if its
    words keep their relative positions and all of its key phrases are in the
    document.  ``score`` is the best share of a phrase or notice found.  A
    missing text counts as empty; repeated rows are all returned.
    """
    total, found = document_frequencies(docs)
    weights = np.array([math.log((total + 1) / (found.get(k, 0) + 1)) for k in range(len(VOCABULARY))])
    as_numbers = lambda text: np.array([WORD_NO[word] for word in text.split()])
    templates = [(label, as_numbers(text), [as_numbers(key) for key in keys], text in PHRASES) for label, text, keys in TEMPLATES]
    schema = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, owner, numbers in number_words(batch["text"]):
                n = len(texts.offsets) - 1
                n_words = np.bincount(owner, minlength=n)
                first_at = np.cumsum(n_words) - n_words
                places, base, labels, score = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                for label, template, keys, is_phrase in templates:
                    begin, share = find_template(numbers, owner, template, weights, is_phrase)
                    if not is_phrase and len(begin):
                        held = [owner[find_template(numbers, owner, key, weights, True)[0]] for key in keys]
                        good = np.all([np.isin(owner[begin], h) for h in held], axis=0)
                        begin, share = begin[good], share[good]
                    for at, part in zip(begin.tolist(), share.tolist()):
                        text = int(owner[at])
                        labels[text].add(label)
                        score[text] = max(score[text], part)
                        if is_phrase:
                            places[text].append(at - int(first_at[text]))
                            base[text].add(label)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(texts.first, n), pa.array(n_words), pa.array([len(p) for p in places]),
                    pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]), pa.array(score),
                ], names=[column.split()[0] for column in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    return scan_licenses(read_source(spark, data_dir, "documents"))
