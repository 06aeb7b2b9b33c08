"""Find licence notices in texts by their word bigrams.

A text and the licence templates are reduced to words (ASCII punctuation separates, case is
ignored).  Every stretch of a text that is as long as a template and has most of its bigrams
is compared with it by the Dice coefficient: twice the shared bigrams over all bigrams.  Two
sets can reach a threshold only if their sizes are close, so templates that are too long for
a text are never tried on it.  Licences of one family differ in a few words of the same notice;
the likest template names the right one.  A notice that is part of longer ones counts only
where none of those is found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import textblocks as tb

DICE = 0.8

_FSF = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
         "version {} as published by the Free Software Foundation.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_CLAUSES = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
                "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")

#: Licence names and the notices that stand for them, as published with the licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _FSF.format("program", ":", "General Public License", ",", "3")),
    ("GPL-3.0", _ONLY.format("3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _FSF.format("program", ";", "General Public License", ";", "2")),
    ("GPL-2.0", _ONLY.format("2")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _FSF.format("library", ":", "Lesser General Public License", ",", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _FSF.format("library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-2.0", _FSF.format("library", ";", "Library General Public License", ";", "2")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _FSF.format("program", ":", "Affero General Public License", ",", "3")),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_CLAUSES + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", _BSD_CLAUSES + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("0BSD", _ISC),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
                "and transmit the Software, and to prepare derivative works of the Software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("All-Rights-Reserved", "All rights reserved."),
)


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next one, and each text's first word (plus the total)."""
    words, first = tb.word_hashes(tb.PLAIN[data], offsets)
    return tb.mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words, first


def _templates(templates) -> list[tuple[str, np.ndarray, bool]]:
    """Name and bigrams of each template, and whether it is no part of a longer one."""
    (_, data, offsets), = tb.chunks(pa.array([text for _, text in templates]), 1 << 40)
    grams, first = _bigrams(data, offsets)
    own = [grams[lo:hi - 1] for lo, hi in zip(first[:-1], first[1:], strict=True)]
    return [(name, a, not any(len(b) > len(a) and np.isin(a, b).all() for b in own)) for (name, _), a in zip(templates, own, strict=True)]


def _dice(a: np.ndarray, b: np.ndarray) -> float:
    """Dice coefficient of two bigram lists, repeats counted."""
    return 2 * (Counter(a.tolist()) & Counter(b.tolist())).total() / (len(a) + len(b))


def _scan(grams: np.ndarray, templates: list[tuple[str, np.ndarray, bool]], least: float) -> list[tuple[str, float, int, int]]:
    """Notices in one text: name, likeness, first word and number of words; the best of overlapping ones."""
    found = []
    for name, own, whole in templates:
        size = len(own)
        # With n bigrams the coefficient is at most 2n / (n + size).
        if 2 * min(len(grams), size) < least * (min(len(grams), size) + size):
            continue
        inside = np.concatenate([[0], np.cumsum(np.isin(grams, own))])
        span = min(size, len(grams))
        shared = inside[span:] - inside[:-span]
        for at in np.flatnonzero(2 * shared >= least * (span + size)).tolist():
            likeness = _dice(grams[at:at + span], own)
            if likeness >= least:
                found.append((whole, likeness, size, -at, name, span))
    out: list[tuple[str, float, int, int]] = []
    taken = np.zeros(len(grams) if found else 0, bool)
    for _, likeness, _, at, name, span in sorted(found, reverse=True):
        if not taken[-at:span - at].any():
            taken[-at:span - at] = True
            out.append((name, likeness, -at, span + 1))
    return sorted(out, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates=TEMPLATES, least: float = DICE) -> DataFrame:
    """The licence notices in each text, one row per notice.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts without a notice,
    null and empty ones included, give no row; repeated rows give repeated results.

    Output: ``doc_id``, ``license``, ``dice``, ``first_word`` (from 0) and ``n_words``.
    """
    known = _templates(templates)
    every = np.unique(np.concatenate([grams for _, grams, _ in known]))
    shortest = min(len(grams) for _, grams, _ in known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, data, offsets in tb.chunks(batch.column("text")):
                grams, first = _bigrams(data, offsets)
                hits = np.concatenate([[0], np.cumsum(every[np.minimum(np.searchsorted(every, grams), len(every) - 1)] == grams)])
                last = np.maximum(first[1:] - 1, first[:-1])
                enough = hits[last] - hits[first[:-1].clip(max=len(grams))] >= max(1, int(shortest * least * least))
                for i in np.flatnonzero(enough).tolist():
                    rows += [(at + i, *notice) for notice in _scan(grams[first[i]:last[i]], known, least)]
            at, name, dice, begin, words = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(name, pa.string()), pa.array(dice, pa.float64()),
                 pa.array(begin, pa.int64()), pa.array(words, pa.int64())], names=["doc_id", "license", "dice", "first_word", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, license string, dice double, first_word long, n_words long")
