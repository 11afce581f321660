"""Find the licence of every file, from its own text or from a directory above it.

Notices in a file's text, and whole licence files, are compared with known templates by the cosine
of their TF-IDF vectors. Vectors are sparse: only words of the templates have a place in them, and
a text's other words count as one equally rare word each. Notices are looked for line by line and,
since many are wrapped over lines, in every stretch of words as long as a template. A file without a notice of its own takes
the licence file of its nearest directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.session import checkpoint


def _gnu_header(name: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version."
    )


def _gnu_title(name: str, version: str, date: str) -> str:
    return f"GNU {name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc."


# Usual notices, headers of source files and openings of licence texts, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, "
                     "are permitted provided that the following conditions are met."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", _gnu_header("General Public License", "2")),
    ("GPL-3.0", _gnu_header("General Public License", "3")),
    ("LGPL-2.1", _gnu_header("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _gnu_header("Lesser General Public License", "3")),
    ("AGPL-3.0", _gnu_header("Affero General Public License", "3")),
    ("GPL-2.0", _gnu_title("General Public License", "2", "June 1991")),
    ("GPL-3.0", _gnu_title("General Public License", "3", "29 June 2007")),
    ("LGPL-2.1", _gnu_title("Lesser General Public License", "2.1", "February 1999")),
    ("LGPL-3.0", _gnu_title("Lesser General Public License", "3", "29 June 2007")),
    ("AGPL-3.0", _gnu_title("Affero General Public License", "3", "19 November 2007")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
                   "Terms and conditions for use, reproduction, and distribution"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity"),
)

SIMILARITY = 0.7

# Template words that say little about licences. A notice holds at least one other template word.
COMMON_WORDS = frozenset(
    "a above and any are as associated at be by can charge code conditions copy date deal definitions documentation each "
    "either entity february files following for form free general http in inc individual is it january june later legal "
    "means met modify november obtaining of option or org person program provided published public released source subject "
    "software terms that the this to under use version with without work www you your".split()
)

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class TemplateIndex:
    """Templates as sparse unit vectors, listed by word."""

    def __init__(self, templates: list[tuple[str, str]], files_with: dict[str, int], n_files: int) -> None:
        self.unseen = math.log(1 + n_files) + 1
        self.idf = {
            w: math.log((1 + n_files) / (1 + files_with.get(w, 0))) + 1 for _, text in templates for w in words_of(text)
        }
        self.names = [name for name, _ in templates]
        self.by_word: dict[str, list[tuple[int, float]]] = {}
        for number, (_, text) in enumerate(templates):
            vector, norm = self._vector(text)
            for word, value in vector.items():
                self.by_word.setdefault(word, []).append((number, value / norm))
        telling = {w for w in self.idf if w not in COMMON_WORDS and not w.replace(".", "").isdigit()} or set(self.idf)
        self.telling = re.compile("|".join(rf"\b{re.escape(w)}\b" for w in sorted(telling)) or "(?!)", re.IGNORECASE)
        # Each template's weight of every known word, by the word's number; the last is for all others.
        self.numbers = {w: i for i, w in enumerate(self.idf)}
        self.lengths = [len(words_of(text)) for _, text in templates]
        self.weights = np.zeros((len(templates), len(self.idf) + 1))
        for word, places in self.by_word.items():
            for number, weight in places:
                self.weights[number, self.numbers[word]] = weight * self.idf[word]
        self.squares = np.array([*self.idf.values(), self.unseen]) ** 2

    def _vector(self, text: str) -> tuple[dict[str, float], float]:
        counts = Counter(words_of(text))
        known = {w: n * self.idf[w] for w, n in counts.items() if w in self.idf}
        others = sum((n * self.unseen) ** 2 for w, n in counts.items() if w not in self.idf)
        return known, math.sqrt(sum(v * v for v in known.values()) + others)

    def best(self, passage: str) -> tuple[float, str | None]:
        vector, norm = self._vector(passage)
        scores: dict[int, float] = {}
        for word, value in vector.items():
            for number, weight in self.by_word[word]:
                scores[number] = scores.get(number, 0.0) + value * weight / norm
        if not scores:
            return 0.0, None
        number = max(scores, key=lambda i: (scores[i], -i))
        return min(1.0, scores[number]), self.names[number]

    def stretches(self, text: str) -> set[str]:
        """The stretches of words that can be a notice, whatever lines they are on."""
        words = words_of(text)
        known = np.array([self.numbers.get(w, len(self.numbers)) for w in words], dtype=np.int64)
        squares = np.concatenate([[0], np.cumsum(self.squares[known])])
        found = set()
        for length, weights in zip(self.lengths, self.weights):
            size = min(length, len(words))
            if size:
                # A word that occurs twice makes a vector longer than this, so no cosine is above it.
                products = np.concatenate([[0], np.cumsum(weights[known])])
                most = (products[size:] - products[:-size]) / np.sqrt(squares[size:] - squares[:-size])
                places = np.flatnonzero(most >= SIMILARITY - 1e-6)
                found.update(" ".join(words[i:i + size]) for i in places.tolist())
        return found

    def scan(self, text: str, whole: bool) -> tuple[float, str | None]:
        """Best template over all lines and stretches that can be a notice, and over the whole text if asked."""
        found = {m.start() for m in self.telling.finditer(text)}
        lines = {(text.rfind("\n", 0, at) + 1, text.find("\n", at)) for at in found}
        passages = [text[a:b if b >= 0 else len(text)] for a, b in lines] + [text] * whole
        if found:
            passages += self.stretches(text)
        return max((self.best(p) for p in passages), key=lambda x: (x[0], x[1] or ""), default=(0.0, None))


def _directory(path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(path, "[^/]*$", ""), "/+$", "")


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Licence of every row of `files` (doc_id, repo, path, text).

    Returns doc_id, repo, path, license (null if unknown), similarity of its own notice, and basis:
    `own` for a notice in the file, `directory` for one taken from a licence file above it, else
    `none`. Of several licence files in a directory the most similar one counts, then the first by
    name of licence. Null and empty texts have no notice; a file without a repo or path takes none
    from a directory. Repeated rows each give a row; other columns are ignored.
    """
    files = files.select("doc_id", "repo", "path", "text")
    vocabulary = sorted({w for _, text in templates for w in words_of(text)})
    present = F.array_intersect(
        F.split(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\d)"), F.array(*map(F.lit, vocabulary))
    )
    counted = files.select(F.explode_outer(present).alias("word"), F.lit(1).alias("file"))
    # As many rows as the templates have words.
    files_with = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.count("file").alias("n")).collect()}
    n_files = files.count()
    index = files.sparkSession.sparkContext.broadcast(TemplateIndex(list(templates), files_with, n_files))

    @F.pandas_udf("similarity double, license string")
    def notice(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, whole in batches:
            found = [index.value.scan(t or "", bool(w)) for t, w in zip(texts, whole)]
            yield pd.DataFrame(found, columns=["similarity", "license"])

    is_license_file = F.coalesce(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE), F.lit(False))
    scanned = files.select(
        "doc_id", "repo", "path", _directory(F.col("path")).alias("directory"),
        is_license_file.alias("is_license_file"), notice("text", is_license_file).alias("notice"),
    )
    scanned = checkpoint(scanned)
    own = F.when(F.col("notice.similarity") >= SIMILARITY, F.col("notice.license"))

    licensed = scanned.where(F.col("is_license_file") & own.isNotNull()).groupBy("repo", "directory").agg(
        F.min(F.struct((-F.col("notice.similarity")).alias("order"), own.alias("license"))).alias("best")
    ).select("repo", F.col("directory").alias("above"), "best.license")
    # A directory and all those above it, up to the repository's root.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        scanned.select("repo", "directory").distinct()
        .select("repo", "directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, ["repo", "above"])
        .groupBy("repo", "directory").agg(F.max_by("license", F.length("above")).alias("inherited"))
    )
    return scanned.join(inherited, ["repo", "directory"], "left").select(
        "doc_id", "repo", "path", F.coalesce(own, "inherited").alias("license"),
        F.col("notice.similarity").alias("similarity"),
        F.when(own.isNotNull(), "own").when(F.col("inherited").isNotNull(), "directory").otherwise("none").alias("basis"),
    )
