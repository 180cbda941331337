"""Licence scans: known licence sentences, then ordered rules over their sequence.

A text is normalised to lower-case words, and every known licence sentence in them
becomes its identifier, however its lines are wrapped, punctuated or marked as comments.
A licence is found where its rule's identifiers follow each other in the document's
sequence. A rule uses up the sentences it matches, so a text is not also taken for a
licence whose wording is part of its own. Everything is one projection of built-in
functions, so nothing is shuffled.

Defined results: null and empty texts hold no licence; repeated rows get equal results;
a sentence repeated in a row counts once in the sequence; where one known sentence
begins another, the longer one counts. Extra columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.common import let

# Sentences of public licences and notices, as they are commonly written.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-notice-later": "This work is licensed under the GNU General Public License, version 3 or later",
    "gpl-free": "free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version",
    "gpl3-free": "free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, version 3",
    "gpl2-free": "free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation; either version 2 of the "
                 "License, or (at your option) any later version",
    "lgpl21-free": "free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation; either version 2.1 "
                   "of the License, or (at your option) any later version",
    "lgpl3-free": "free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                  "the License, or (at your option) any later version",
    "agpl3-free": "free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "Affero General Public License as published by the Free Software Foundation, either version 3 of "
                  "the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "gpl-hope": "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-endorse": "nor the names of its contributors may be used to endorse or promote products derived from this "
                   "software without specific prior written permission",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-name": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-name": "Creative Commons Attribution 4.0 International License",
    "cc-by-sa-name": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related rights to this work",
    "cc0-waived": "has waived all copyright and related or neighboring rights to",
    "cc0-dedicated": "dedicated all copyright and related and neighboring rights to this software to the public domain",
    "reserved": "All rights reserved",
}

# Licence and the sentences that must follow each other; the first rules are the most specific.
RULES = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("Apache-2.0", ("apache-notice", "apache-use")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-only", ("gpl3-free",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-or-later", ("gpl3-notice-later",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("AGPL-3.0-or-later", ("agpl3-free",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    ("CC0-1.0", ("cc0",)),
    ("CC0-1.0", ("cc0-waived",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("proprietary", ("reserved",)),
)
# What a text is only taken for when no licence is found in it.
WITHOUT_LICENSE = "proprietary"


def normalised(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def sentence_ids(text: Column, sentences=None) -> Column:
    """Identifiers of the known sentences of a text, in order, without immediate repeats."""
    known = {normalised(v): k for k, v in (sentences or SENTENCES).items()}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    longest_first = "|".join(sorted(known, key=len, reverse=True))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    found = F.regexp_extract_all(words, F.lit(f" ({longest_first})(?= )"), F.lit(1))
    return let(F.transform(found, lambda x: names[x]),
               lambda ids: F.filter(ids, lambda x, i: ~x.eqNullSafe(F.get(ids, i - 1))))


def _matched(ids: Column, rules) -> Column:
    """Licences of the rules that match, in order; each takes its sentences out of the sequence."""
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {' '.join(own)} ").alias("ids")) for name, own in rules])
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))
    apply = lambda state, rule: F.when(state["left"].contains(rule["ids"]), F.struct(
        F.replace(state["left"], rule["ids"], F.lit(" - ")).alias("left"),
        F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state)
    return F.when(F.size(ids) > 0, F.aggregate(table, start, apply, lambda state: F.array_distinct(state["found"]))).otherwise(start["found"])


def scan_licenses(docs: DataFrame, sentences=None, rules=RULES) -> DataFrame:
    """One row per document: doc_id, licenses (most specific rule first) and the sentence identifiers."""
    found = let(_matched(F.col("sentence_ids"), rules),
                lambda x: F.when(F.size(x) > 1, F.array_remove(x, WITHOUT_LICENSE)).otherwise(x))
    return docs.select("doc_id", sentence_ids(F.col("text"), sentences).alias("sentence_ids")).select(
        "doc_id", found.alias("licenses"), "sentence_ids")
