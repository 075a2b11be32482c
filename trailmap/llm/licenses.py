"""Licences of files, from notices in their text or from the nearest licence file above.

Passages of lines that read like a notice are compared with licence templates by the cosine
of sparse TF-IDF vectors. Term weights come from all texts. Names and versions decide between
templates with like wording. SPDX tags and reserved rights are read as they stand.
A file without a notice of its own takes the licence of the licence file in the nearest
directory above it, found by joining directories with their ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmap.llm.tables import stored

_GNU = {
    "GPL": ("General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(short: str, title: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {title}, version {version}",
        f"GNU {title} version {version}",
        f"Licensed under the {short} {version}",
        f"Licensed under the {short}v{version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"as published by the Free Software Foundation, either version {version} of the License",
    )


def _creative_commons_notices(short: str, title: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} {version}",
        f"This work is licensed under a Creative Commons {title} {version} International License",
    )


#: Short statements, titles and file headers by which works name their licence. A name without
#: a version stands for notices that state none, or one that is not listed.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1", "Apache Software License Version 1.1"),
    "Apache": ("Licensed under the Apache License",),
    "MIT": (
        "Released under the MIT License",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "ISC": (
        "Released under the ISC License",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",),
    "BSD": ("Licensed under the BSD License",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 1.1",
    ),
    "EPL-2.0": ("Licensed under the Eclipse Public License 2.0", "Eclipse Public License v 2.0"),
    "EPL-1.0": ("Licensed under the Eclipse Public License 1.0", "Eclipse Public License v 1.0"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License Version 1.0"),
    "Artistic-2.0": ("Licensed under the Artistic License 2.0", "The Artistic License 2.0"),
    "Artistic-1.0": (
        "Licensed under the Artistic License 1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    "Artistic": ("Licensed under the Artistic License", "The Artistic License"),
    **{
        f"GFDL-{version}": (
            f"GNU Free Documentation License Version {version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version}",
        )
        for version in ("1.1", "1.2", "1.3")
    },
    "GFDL": ("This work is licensed under the GNU Free Documentation License",),
    "Apache-2.0 OR MIT": (
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option",
        "Dual licensed under the MIT and Apache 2.0 licenses",
        "Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0) "
        "MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT)",
    ),
    "GPL-2.0 OR MIT": ("Dual licensed under the MIT or GPL Version 2 licenses",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": ("Licensed under CC0 1.0", "Creative Commons CC0 1.0 Universal"),
    **{
        f"{short}-{version}": _gnu_notices(short, title, version)
        for short, (title, versions) in _GNU.items()
        for version in versions
    },
    # Version 2.0 of the Lesser licence had another title.
    "LGPL-2.0": _gnu_notices("LGPL", "Lesser General Public License", "2.0")
    + _gnu_notices("LGPL", "Library General Public License", "2.0"),
    **{
        short: (f"This work is licensed under the GNU {title}", f"Licensed under the {short}")
        for short, (title, _) in _GNU.items()
    },
    **{
        f"CC-{short}-{version}": _creative_commons_notices(short, title, version)
        for short, title in _CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
    },
}

#: Terms that tell licences with like notices apart, beside all numbers. A passage matches a
#: template only if it holds all such terms of the template.
DECIDING = frozenset(
    "affero agpl agplv apache artistic boost bsd cc commons eclipse gnu gpl gplv hereby isc lesser lgpl lgplv mit mozilla nc nd "
    "noncommercial noderivatives redistribution sa sharealike unencumbered".split()
)

#: The name for works that grant no licence; any licence in the same text goes before it.
RESERVED = "All-Rights-Reserved"

LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying)(?:\.[a-z]+)?$"

_TERM = re.compile(r"(?<!\.)\d+(?:\.[1-9]\d*)?|[^\W\d_]+")
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([\w.+() \t-]+)", re.IGNORECASE)
_RESERVED = re.compile(
    r"all\s+rights\s+(?:are\s+)?reserved|tous\s+droits\s+réservés|alle\s+rechte\s+vorbehalten"
    r"|(?:todos|reservados\s+todos)\s+los\s+derechos(?:\s+reservados)?\b"
)
_FOUND = "license string, similarity double"


def terms(text: str) -> list[str]:
    """Words and numbers, without a final ``.0``, so that versions 3 and 3.0 are equal."""
    return _TERM.findall(text.lower())


def document_frequencies(texts: DataFrame, vocabulary: frozenset[str]) -> tuple[int, dict[str, int]]:
    """The number of texts, and how many hold each term of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Counter({"": batch.num_rows})
            for text in batch[0]:
                held.update(vocabulary.intersection(terms(text.as_py() or "")))
            yield pa.record_batch([pa.array(list(held)), pa.array(list(held.values()), pa.int64())], ["term", "n"])

    rows = texts.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in rows.collect()}
    return counts.pop("", 0), counts


def tagged_license(text: str, names: dict[str, str]) -> str | None:
    """The licence expression of the first SPDX tag, with ``names`` (by lower case) as written there."""
    found = _TAG.search(text)
    if not found:
        return None
    parts = re.findall(r"[()]|[^\s()]+", found[1])
    plain = [re.sub(r"(?i)(?<=\d)(?:-only|-or-later|\+)$", "", part) for part in parts]
    parts = [names.get(part.lower(), part) for part in plain]
    expression = " ".join(parts).replace("( ", "(").replace(" )", ")")
    return None if expression.upper() in ("", "NONE", "NOASSERTION") else expression


class NoticeFinder:
    """Compares passages with the templates; terms outside them weigh like unseen ones."""

    def __init__(
        self, templates: dict[str, tuple[str, ...]], total: int, counts: dict[str, int], least_cosine: float
    ):
        self.weight = {
            term: math.log((total + 2) / (counts.get(term, 0) + 1))
            for notices in templates.values()
            for notice in notices
            for term in terms(notice)
        }
        self.other = math.log(total + 2)
        self.least = least_cosine
        self.deciding = {t for t in self.weight if t in DECIDING or t[0].isdigit()}
        self.lists: dict[str, list[tuple[int, float]]] = {}
        self.names: list[str] = []
        self.longest = max(len(terms(notice)) for notices in templates.values() for notice in notices)
        self.needed: list[set[str]] = []
        self.tags = {name.lower(): name for name in templates}
        self.vague = {name for name in templates if any(other.startswith(f"{name}-") for other in templates)}
        cues: set[str] = set()
        for name, notices in templates.items():
            for notice in notices:
                vector = self.vector(terms(notice))
                for term, value in vector.items():
                    self.lists.setdefault(term, []).append((len(self.names), value))
                self.names.append(name)
                self.needed.append(self.deciding & vector.keys())
                named = [t for t in self.needed[-1] if t in DECIDING]
                if named:
                    cues.add(max(named, key=lambda t: (len(t), t)))
                    continue
                left = 1.0
                for term in sorted(vector, key=vector.__getitem__, reverse=True):
                    if left < least_cosine**2 - 1e-9:
                        break
                    cues.add(term)
                    left -= vector[term] ** 2
        self.cues = re.compile("|".join(map(re.escape, sorted(cues))))

    def vector(self, found: list[str]) -> dict[str, float]:
        raw = {t: n * self.weight.get(t, self.other) for t, n in Counter(found).items()}
        length = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {t: v / length for t, v in raw.items()}

    def matches(self, found: list[str]) -> Iterator[tuple[float, int]]:
        """Cosine and number of the templates that a passage reaches and whose deciding terms it has."""
        if self.deciding.isdisjoint(found) and all(self.needed):
            return
        sums: dict[int, float] = {}
        vector = self.vector(found)
        for term, value in vector.items():
            for i, other in self.lists.get(term, ()):
                sums[i] = sums.get(i, 0.0) + value * other
        for i, cosine in sums.items():
            if cosine >= self.least and self.needed[i] <= vector.keys():
                yield cosine, i

    def closest(self, lines: list[list[str]]) -> tuple[float, str | None]:
        """The template that leaves the fewest deciding terms of ``lines`` open, then the closest.

        From each line on, passages grow to twice the length of the longest notice, however
        short the lines are.
        """
        told = self.deciding.intersection(t for line in lines for t in line)
        best: tuple[tuple[int, float], str | None] = ((-len(told) - 1, 0.0), None)
        for first in range(len(lines)):
            passage: list[str] = []
            for line in lines[first : first + 2 * self.longest]:
                if passage and len(passage) + len(line) > 2 * self.longest:
                    break
                passage += line
                for cosine, i in self.matches(passage):
                    best = max(best, ((-len(told - self.needed[i]), cosine), self.names[i]), key=lambda x: x[0])
        return best[0][1], best[1]

    def best(self, text: str) -> tuple[float, str | None]:
        """The licence that a text names, with the cosine of its notice; 1 for tags and reserved rights.

        An SPDX tag decides. Otherwise the first run of notice-like lines with a licence does,
        for later ones may quote others; runs that leave the version open come after those
        that tell it. Texts without a cue hold no deciding term of any template.
        """
        tag = tagged_license(text, self.tags)
        if tag:
            return 1.0, tag
        text = text.lower()
        vague: tuple[float, str | None] = (0.0, None)
        if self.cues.search(text):
            run: list[list[str]] = []
            for line in [*text.splitlines(), ""]:
                found = terms(line)
                if found and 2 * sum(t in self.weight for t in found) >= len(found):
                    run.append(found)
                elif run:
                    cosine, name = self.closest(run)
                    if name == "BSD-2-Clause" and "endorse" in text:
                        name = "BSD-4-Clause" if "advertising" in text else "BSD-3-Clause"
                    if name and name not in self.vague:
                        return cosine, name
                    vague = vague if vague[1] else (cosine, name)
                    run = []
        if not vague[1] and _RESERVED.search(text):
            return 1.0, RESERVED
        return vague


def own_licenses(
    files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, least_cosine: float = 0.7
) -> DataFrame:
    """``files`` with ``license`` and ``similarity`` of the notice in each text.

    Both are null where no notice reaches ``least_cosine``, as in null and empty texts.
    Reserved rights count as a notice, so such files inherit no licence.
    """
    vocabulary = frozenset(t for notices in templates.values() for notice in notices for t in terms(notice))
    finder = NoticeFinder(templates, *document_frequencies(files, vocabulary), least_cosine)

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [finder.best(t or "") for t in texts]
        found = [(name, score) if name else (None, None) for score, name in found]
        return pd.DataFrame(found, columns=["license", "similarity"]).astype({"similarity": float})

    files = files.drop("license", "similarity")
    return files.withColumn("_found", scan("text")).select(*files.columns, "_found.*")


def directory(path: Column) -> Column:
    """The directory of a path, empty for one at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, **options) -> DataFrame:
    """``path``, ``license``, ``similarity`` and ``inherited_from`` of every row of ``files``.

    ``files`` has ``path`` (parts between slashes) and ``text``. ``inherited_from`` is the
    directory whose licence file decides for a file without a notice; it is null for a
    notice of the file's own and where no directory above has a licence. Of several
    licence files in a directory, the first path with a licence counts.
    """
    own = stored(own_licenses(files.select("path", "text"), **options).drop("text"))
    own = own.withColumn("_directory", directory(F.col("path")))
    given = (
        own.where("license is not null")
        .where(F.rlike("path", F.lit(LICENSE_FILE)))
        .groupBy(F.col("_directory").alias("above"))
        .agg(F.min_by("license", "path").alias("given"))
    )
    parts = F.split("_directory", "/")
    above = F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")
    ancestors = own.select("_directory").distinct().withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts))))
    inherited = (
        ancestors.withColumn("above", above)
        .join(stored(given), "above")
        .groupBy("_directory")
        .agg(F.max_by(F.struct("above", "given"), "depth").alias("from"))
    )
    missing = F.col("license").isNull()
    return own.join(stored(inherited), "_directory", "left").select(
        "path",
        F.coalesce("license", "from.given").alias("license"),
        "similarity",
        F.when(missing, F.col("from.above")).alias("inherited_from"),
    )
