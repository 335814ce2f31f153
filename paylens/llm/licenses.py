"""Licence notices in texts, by compression conditional on known notices.

The words around a cue are compared with those of every known notice. Each stretch that has a notice's wording is
compressed on its own and with that notice as a raw dictionary; the notice that saves most bytes is reported,
with its exact differences. A difference in a word or number that names a licence refuses the notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gnu_notices() -> list[tuple[str, str]]:
    """The short notice and the standard header of each GNU licence; headers speak of a program or a library."""
    found = []
    for name, kind, version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                                ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
        found.append((name, f"This work is licensed under the GNU {kind}General Public License, version {version}."))
        found += [(name, f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
                         f"Public License as published by the Free Software Foundation, either version {version} of the License")
                  for thing in ("program", "library")]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The short and the long notice of each Creative Commons licence."""
    found = []
    for short, long in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
        for version, place in [("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")]:
            found += [(f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
                      (f"CC-{short}-{version}", f"This work is licensed under the Creative Commons Attribution{long} {version} {place} License.")]
    return found


# Notices that texts carry, by SPDX identifier. Long licences are known by their opening or their standard notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *_gnu_notices(),
    *_creative_commons_notices(),
]
# Words that tell a licence from its relatives: a notice that differs in one of them is another licence's.
NAMES = {*"apache mit mozilla eclipse boost general public lesser library affero attribution sharealike share alike noncommercial "
          "commercial noderivatives noderivs derivatives by sa nc nd cc0".split()}
CUE = re.compile(r"[Ll]icen[sc]e|LICEN[SC]E|[Pp]ermission (?:is|to)\b|[Rr]edistribut|\bCC[ -]BY|unencumbered")
WORD = re.compile(r"[^\s.,;:()\"-]+(?:\.[0-9]+)*")
# The BSD licences open alike; their conditions tell them apart.
BSD_CONDITIONS = re.compile(r"binary\s+form\s+must\s+reproduce")
BSD_ENDORSEMENT = re.compile(r"endorse\s+or\s+promote")
BSD_LENGTH = 1500  # Characters that the conditions take, about.
LEVEL = 3
WORDING = 0.85  # Share of a notice's words that the block has in the same order.
GAP = 8  # Words put into a notice in one place; what lies beyond more of them is other text.


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    plain = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    known = []
    for _, notice in NOTICES:
        content = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        known.append(zstandard.ZstdCompressor(dict_data=content, **plain))
    return zstandard.ZstdCompressor(**plain), known


@lru_cache(maxsize=1)
def _wanted() -> list[tuple[list[str], Counter]]:
    """The words of every notice in lower case, in order and counted."""
    words = [WORD.findall(notice.lower()) for _, notice in NOTICES]
    return [(w, Counter(w)) for w in words]


def saving(k: int, block: str) -> tuple[int, float]:
    """Bytes, and share of the block's own compressed size, that the k-th notice saves as a dictionary."""
    alone, known = _compressors()
    data = block.encode("utf-8", "replace")
    size = len(alone.compress(data))
    saved = size - len(known[k].compress(data))
    return saved, saved / size


def _names_another(words: list[str]) -> bool:
    return any(w in NAMES for w in words)


def compare_wording(wanted: list[str], words: list[str]) -> tuple[float, str, int, int] | None:
    """How a notice's words appear among others: share in order, differences, and the first and last place (exclusive).

    A number that is missing refuses the notice, as it names another version, and so does any difference in ``NAMES``.
    """
    lower = [w.lower() for w in words]
    same = [b for b in SequenceMatcher(None, wanted, lower, autojunk=False).get_matching_blocks() if b.size]
    if not same:
        return None
    low = high = max(range(len(same)), key=lambda k: same[k].size)
    while low and same[low].b - same[low - 1].b - same[low - 1].size <= GAP:
        low -= 1
    while high + 1 < len(same) and same[high + 1].b - same[high].b - same[high].size <= GAP:
        high += 1
    same = same[low:high + 1]
    first, last = same[0].b, same[-1].b + same[-1].size
    differences, a, b = [], 0, first
    for block in [*same, None]:
        missing, added = (wanted[a:block.a], words[b:block.b]) if block else (wanted[a:], [])
        if any(re.search("[0-9]", w) for w in missing) or _names_another(missing) or _names_another([w.lower() for w in added]):
            return None
        if missing or added:
            differences.append(f"-{' '.join(missing)} +{' '.join(added)}")
        if block:
            a, b = block.a + block.size, block.b + block.size
    return sum(b.size for b in same) / len(wanted), "; ".join(differences), first, last


def find_notices(text: str | None) -> list[dict]:
    """All licence notices of a text, in order, with their spans (code points, end exclusive)."""
    text, found, at, free = text or "", [], 0, 0
    reach = lambda length: length + length // 2 + 40
    longest = reach(max(len(n) for _, n in NOTICES))
    while cue := CUE.search(text, at):
        at = cue.end()
        begin = max(free, text.rfind("\n\n", 0, cue.start()) + 1, cue.start() - longest)
        stop = text.find("\n\n", cue.end(), cue.start() + longest)
        places = [*WORD.finditer(text, begin, stop if stop >= 0 else min(len(text), cue.start() + longest))]
        held, best = Counter(m[0].lower() for m in places), None
        for k, (wanted, counts) in enumerate(_wanted()):
            # No order of the words can match more of them than there are.
            if sum(min(n, held[w]) for w, n in counts.items()) < WORDING * len(wanted):
                continue
            near = [m for m in places if abs(m.start() - cue.start()) <= reach(len(NOTICES[k][1]))]
            wording = compare_wording(wanted, [m[0] for m in near])
            if wording and wording[0] >= WORDING:
                share, differences, first, last = wording
                start, end = near[first].start(), near[last - 1].end()
                saved, gain = saving(k, text[start:end])
                if best is None or (saved, share) > best[0]:
                    best = (saved, share), {"license": NOTICES[k][0], "start": start, "end": end, "saved": gain,
                                            "wording": share, "differences": differences}
        if best:
            notice = best[1]
            if notice["license"] == "BSD-3-Clause":
                conditions = text[notice["end"]:notice["end"] + BSD_LENGTH]
                if BSD_CONDITIONS.search(conditions) and not BSD_ENDORSEMENT.search(conditions):
                    notice["license"] = "BSD-2-Clause"
            found.append(notice)
            free = notice["end"]
            at = max(at, free)
    return found


FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("saved", T.DoubleType()), T.StructField("wording", T.DoubleType()), T.StructField("differences", T.StringType())]))


def license_notices() -> Callable[[Column | str], Column]:
    """A function of a text column that gives its licence notices; null and empty texts have none."""
    arrow = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()),
                                ("wording", pa.float64()), ("differences", pa.string())]))
    return F.arrow_udf(lambda texts: pa.array([find_notices(t.as_py()) for t in texts], arrow), FOUND)
