"""Licence notices found by a trained paragraph classifier and confirmed against templates.

A sparse logistic regression on words and word pairs tells licence families and
ordinary text apart. It learns from the templates below, cut and thinned at
random, and from paragraphs of the corpus that share next to nothing with them.
A prediction counts when its calibrated probability is high enough and the
paragraph also repeats a run of words from one of the family's templates.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.sampling import lowest_hashes

# Notices by which works name their licence, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL-2.0": [
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
# Names that short notices give a licence.
SHORT_NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache-2.0", "Apache 2.0", "Apache License 2.0", "Apache"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "GNU GPL", "GNU General Public"],
    "LGPL": ["LGPL", "LGPLv2.1", "LGPLv3", "LGPL-2.1", "LGPL-3.0", "GNU LGPL", "GNU Lesser General Public"],
    "AGPL": ["AGPL", "AGPLv3", "AGPL-3.0", "GNU AGPL", "GNU Affero General Public"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD 2-Clause", "BSD 3-Clause"],
    "MPL-2.0": ["MPL", "MPL-2.0", "MPL 2.0", "Mozilla Public"],
    "ISC": ["ISC"],
    "CC0": ["CC0", "CC0-1.0", "CC0 1.0"],
    "CC-BY": ["CC BY", "CC-BY", "CC-BY-4.0"],
    "CC-BY-SA": ["CC BY-SA", "CC-BY-SA", "CC-BY-SA-4.0"],
    "CC-BY-NC": ["CC BY-NC", "CC-BY-NC", "CC-BY-NC-4.0"],
}
SHORT_FORMS = ("{} License", "{} licensed", "License: {}", "Licensed under {}", "Released under {}", "Distributed under the {}")
SHORT_TEMPLATES = {f: [form.format(name) for name in names for form in SHORT_FORMS] for f, names in SHORT_NAMES.items()}
# Words that name a licence.
NAME = re.compile(rb"mit|apache(?:-.*)?|gnu|[al]?gpl(?:v?[0-9.]*|-.*)|lesser|affero|bsd(?:-.*)?|mpl(?:-.*)?|mozilla|isc|cc0?(?:-.*)?")
UNKNOWN = "unknown"
# Ordinary sentences that use the same words.
LOOKALIKES = [
    "She got her driver license last year", "the pub lost its license to sell alcohol", "a general public meeting",
    "the software is free of charge", "copyright law protects public works", "he was licensed to practise medicine",
    "use the source and redistribute the load", "this work is under review", "version 2.0 of the program is out",
    "permission is needed to enter the building", "the terms of the contract are free", "the foundation published a report",
    "the Apache helicopter", "the MIT professors", "the GNU project", "the Mozilla browser", "an Apache server",
]
TOKEN = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")
# Words per window of a long paragraph; half of each window is shared with the next.
WINDOW = 60
# Up to as many words of a line; longer words than any prose has are cut.
PASSAGE = rf"(?:\S{{1,100}}+[^\S\n]*+){{1,{WINDOW}}}+"
# Words on either side of a licence's name that are also read by themselves in a long paragraph.
BESIDE = 5
# Word pairs that a match without a licence's name is measured against at least.
NAMELESS_PAIRS = 4
PROBABLE = 0.5
MIN_RUN = 0.5

NOTICES = "array<struct<start:bigint, end:bigint, family:string, probability:double, template_share:double>>"
NOTICES_ARROW = pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()),
    ("probability", pa.float64()), ("template_share", pa.float64()),
]))


def tokens(text: bytes) -> list[bytes]:
    return TOKEN.findall(text.lower())


def grams(words: list[bytes]) -> set:
    return {*words, *zip(words, words[1:])}


def _pairs(text: str) -> set:
    words = tokens(text.encode())
    return set(zip(words, words[1:]))


TEMPLATE_PAIRS = {f: [*map(_pairs, [*TEMPLATES[f], *SHORT_TEMPLATES[f]])] for f in TEMPLATES}


@dataclass(frozen=True)
class LicenceModel:
    """A row of weights per family for each known word or pair, and the temperature that calibrates them."""

    families: list[str]
    weights: dict
    pairs: frozenset
    bias: np.ndarray
    temperature: float
    held_out_accuracy: float

    def predict(self, words: list[bytes]) -> tuple[str, float]:
        known = [self.weights[g] for g in grams(words) if g in self.weights]
        score = (np.sum(known, 0) / np.sqrt(len(known)) + self.bias) / self.temperature if known else self.bias
        share = np.exp(score - score.max())
        best = int(share.argmax())
        return self.families[best], float(share[best] / share.sum())


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


def sampled_passages(docs: DataFrame, sample: int) -> list[str]:
    """Passages of at most ``WINDOW`` words, drawn by a hash from all places of all texts."""
    passages = F.posexplode(F.regexp_extract_all("text", F.lit(PASSAGE), F.lit(0))).alias("place", "passage")
    # As Arrow the sample is cut down on the workers; collect() would send one from every task to the driver.
    drawn = lowest_hashes(docs.select("doc_id", passages), ["doc_id", "place", "passage"], sample, docs.count())
    return drawn.select("passage").toArrow()["passage"].to_pylist()


def train_licences(docs: DataFrame, sample: int = 1000, seed: int = 5) -> LicenceModel:
    """Fit the classifier on the templates and on ``sample`` passages of the documents.

    Sampled passages only teach what ordinary text looks like, so those that
    hold a word pair of a template are left out. A quarter of the examples is
    held out to calibrate the probabilities.
    """
    rng = random.Random(seed)
    known_pairs = set().union(*(pairs for each in TEMPLATE_PAIRS.values() for pairs in each))
    examples = [(tokens(passage.encode()), UNKNOWN) for passage in sampled_passages(docs, sample)
                if not _pairs(passage) & known_pairs]
    for _ in range(8):
        for text in LOOKALIKES:
            examples.append((tokens(text.encode()), UNKNOWN))
    vocabulary = sorted({t for texts in TEMPLATES.values() for x in texts for t in tokens(x.encode())})
    for _ in range(300):
        examples.append((rng.sample(vocabulary, rng.randint(1, 12)), UNKNOWN))
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = tokens(text.encode())
            for _ in range(30):
                size = max(min(len(words), 6), int(len(words) * rng.uniform(0.6, 1)))
                first = rng.randint(0, len(words) - size) if len(words) > size else 0
                examples.append(([w for w in words[first:first + size] if rng.random() > 0.03], family))
        # Short notices are learnt whole, as each word counts.
        examples += [(tokens(text.encode()), family) for text in SHORT_TEMPLATES[family] for _ in range(4)]
    rng.shuffle(examples)
    families = [UNKNOWN, *TEMPLATES]
    places = {g: i for i, g in enumerate(sorted({
        g for known in (TEMPLATES, SHORT_TEMPLATES) for texts in known.values() for t in texts
        for g in grams(tokens(t.encode()))}, key=repr))}
    x = np.zeros((len(examples), len(places) + 1), np.float32)
    for row, (words, _) in zip(x, examples):
        row[[places[g] for g in grams(words) if g in places]] = 1
        row /= np.sqrt(max(1, row.sum()))
        row[-1] = 1
    wanted = np.array([[f == family for f in families] for _, family in examples], np.float32)
    held = np.arange(len(x)) % 4 == 3
    weight = np.zeros((x.shape[1], len(families)), np.float32)
    learnt, answers = x[~held], wanted[~held]
    for _ in range(1500):
        weight -= 2.0 * (learnt.T @ (_softmax(learnt @ weight) - answers) / len(learnt) + 1e-5 * weight)
    scores = x[held] @ weight
    loss = {t: -np.log((_softmax(scores / t) * wanted[held]).sum(1) + 1e-12).mean() for t in np.arange(0.5, 3.1, 0.1)}
    temperature = float(min(loss, key=loss.get))
    accuracy = float((scores.argmax(1) == wanted[held].argmax(1)).mean())
    weights = {g: weight[i] for g, i in places.items()}
    return LicenceModel(families, weights, frozenset(known_pairs), weight[-1], temperature, accuracy)


def template_share(words: list[bytes], family: str) -> float:
    """The largest part of a template's word pairs that the words repeat, or of their own pairs if they are fewer.

    A few common pairs say little, so a short match counts in full only if it holds a licence's name.
    """
    own, best = set(zip(words, words[1:])), 0.0
    for pairs in TEMPLATE_PAIRS[family]:
        if shared := own & pairs:
            size = min(len(pairs), len(own))
            if size < NAMELESS_PAIRS and not any(NAME.fullmatch(w) for pair in shared for w in pair):
                size = NAMELESS_PAIRS
            best = max(best, len(shared) / size)
    return best


def _windows(words: list[bytes]) -> list[tuple[int, int]]:
    """Overlapping windows of a paragraph's words, and in a long one the words around each licence's name."""
    windows = [(i, min(i + WINDOW, len(words))) for i in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)]
    if len(words) > 2 * BESIDE + 1:
        windows += [(max(0, i - BESIDE), min(i + BESIDE + 1, len(words))) for i, w in enumerate(words) if NAME.fullmatch(w)]
    return windows


def _line_notices(line: bytes, words: list[bytes], model: LicenceModel) -> list[dict]:
    """Confirmed windows of a line by start, in bytes; those of one family that overlap are one notice."""
    confirmed = []
    for first, last in _windows(words):
        part = words[first:last]
        # Without a pair from any template no prediction could be confirmed.
        if model.pairs.isdisjoint(zip(part, part[1:])):
            continue
        family, probability = model.predict(part)
        if family != UNKNOWN and probability >= PROBABLE and (share := template_share(part, family)) >= MIN_RUN:
            confirmed.append((first, last, family, probability, share))
    if not confirmed:
        return []
    places = [m.span() for m in TOKEN.finditer(line.lower())]
    merged: dict[str, list[list]] = {}
    for first, last, family, probability, share in sorted(confirmed):
        notices = merged.setdefault(family, [])
        if notices and first < notices[-1][1]:
            notice = notices[-1]
            notice[1] = max(notice[1], last)
            notice[2:] = max(notice[2:], [share, probability])
        else:
            notices.append([first, last, share, probability])
    return sorted(({
        "start": places[first][0] if first else 0, "end": places[last - 1][1] if last < len(words) else len(line),
        "family": family, "probability": probability, "template_share": share,
    } for family, notices in merged.items() for first, last, share, probability in notices), key=lambda n: (n["start"], n["family"]))


def find_notices(text: str | None, model: LicenceModel) -> list[dict]:
    """Notices of a text by paragraph, which is a line; long ones are read in windows that overlap."""
    found, start = [], 0
    for line in (text or "").split("\n"):
        raw = line.encode()
        words = tokens(raw)
        if not model.pairs.isdisjoint(zip(words, words[1:])):
            for notice in _line_notices(raw, words, model):
                places = {k: start + len(raw[:notice[k]].decode()) for k in ("start", "end")}
                found.append(notice | places)
        start += len(line) + 1
    return found


def licence_notices(text: Column, model: LicenceModel) -> Column:
    """Paragraphs of whole texts that name a licence; none for a null or empty text."""

    @F.arrow_udf(NOTICES)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices(x.as_py(), model) for x in texts], NOTICES_ARROW)

    return found(text)
