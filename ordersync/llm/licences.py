"""Licence recognition from sequences of known licence sentences."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licence sentences by identifier, in normalised form: lower case, letters, digits and single spaces.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-name-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is-software": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-name": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "gpl3-name": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl21-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "mpl2-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit-project": "this project is licensed under the mit license",
    "mit-project-file": "this project is licensed under the mit license see the license file for details",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
}

#: Ordered rules: a licence and the sentences that name it, one after the other.
RULES = (
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-2",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice", "as-is-software")),
    ("Apache-2.0", ("apache-name",)),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-warranty")),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("MPL-2.0", ("mpl2-form",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-project",)),
    ("MIT", ("mit-project-file",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC0-1.0", ("cc0",)),
)

#: Each licence is also named by its line `SPDX-License-Identifier: <name>`.
_NAMES = sorted({licence for licence, _ in RULES} | {"GPL-2.0-only"})
SENTENCES |= {f"spdx-{name}": f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', name.lower())}" for name in _NAMES}
RULES += tuple((name, (f"spdx-{name}",)) for name in _NAMES)

#: All of `SENTENCES` hold one of these; texts without them are passed over, unless a caller's sentences do without.
HINT = "(?i)licen[sc]e|copyright|permission|warranty|redistribut"

#: What stands before a list item, such as `a)` or `(2)`; `2.` is a piece of its own.
LIST_MARK = r"^[^\p{L}\p{N}]*(?:\p{N}{1,3}|\p{L})\)\s+"


def normalised(sentence: Column) -> Column:
    """Lower case, with one space for every run of other characters than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """One row for each licence found in a text: doc_id, licence, first_sentence, last_sentence, matched.

    Texts are cut after `.`, `;`, `:`, `!` or `?` before white space, and at line breaks.
    A known sentence is found where the words of one piece, or of several that
    follow one another, are its own: so it may be wrapped, stand in a comment or
    after a list mark.  A rule matches where its sentences follow one another with
    no other licence sentence between them.  A match inside a longer one is left
    out.  Sentence numbers count all of a text's pieces from 0.

    NULL, empty and licence-free texts give no rows; repeated rows give theirs
    each.  Other columns are ignored.  Everything is a column expression on its
    row: there is no shuffle.
    """
    longest_first = sorted(sentences.items(), key=lambda x: -len(x[1]))
    sought = F.array(*(F.struct(F.lit(i).alias("id"), F.lit(s).alias("words"), F.lit(len(s.split())).alias("n")) for i, s in longest_first))
    parts = F.transform(F.split("text", r"(?<=[.;:!?])\s+|\n+"), lambda s, i: F.struct(i.alias("at"), normalised(F.regexp_replace(s, LIST_MARK, "")).alias("words")))
    hinted = docs.where(F.col("text").rlike(HINT)) if all(re.search(HINT, s) for s in sentences.values()) else docs
    hinted = hinted.select("doc_id", F.filter(parts, lambda x: x["words"] != "").alias("parts"))

    def named(part: Column, i: Column) -> Column:
        """The longest known sentence that begins with this piece, and the piece that ends it."""
        begun = F.filter(sought, lambda k: F.startswith(k["words"], part["words"]))
        length = lambda k: F.get(F.filter(F.sequence(F.lit(1), k["n"]), lambda m: F.array_join(F.slice("parts.words", i + 1, m), " ") == k["words"]), F.lit(0))
        ended = F.transform(begun, lambda k: F.struct(part["at"].alias("at"), F.get("parts.at", i + length(k) - 1).alias("end"), k["id"].alias("id")))
        return F.get(F.filter(ended, lambda x: x["end"].isNotNull()), F.lit(0))

    found = hinted.select("doc_id", F.filter(F.transform("parts", named), lambda x: x.isNotNull()).alias("known"))

    def matches(licence: str, ids: tuple[str, ...]) -> Column:
        n, sought = len(ids), F.array(*map(F.lit, ids))
        places = F.filter(F.transform("known", lambda _, i: i + 1), lambda i: F.slice(F.col("known.id"), i, n) == sought)
        return F.transform(
            places,
            lambda i: F.struct(
                F.lit(licence).alias("licence"),
                F.element_at("known", i)["at"].alias("first_sentence"),
                F.element_at("known", i + n - 1)["end"].alias("last_sentence"),
                sought.alias("matched"),
            ),
        )

    found = found.select("doc_id", reduce(F.concat, [matches(*r) for r in rules]).alias("all"))
    longer = lambda x: F.exists(
        "all",
        lambda y: (y["first_sentence"] <= x["first_sentence"]) & (y["last_sentence"] >= x["last_sentence"]) & (F.size(y["matched"]) > F.size(x["matched"])),
    )
    return found.select("doc_id", F.explode(F.filter("all", lambda x: ~longer(x))).alias("m")).select("doc_id", "m.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in all `documents`."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
