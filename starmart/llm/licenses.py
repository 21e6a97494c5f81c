"""Licence statements in text, by recognising sentences and then sequences of them.

Sentences are normalised and known licence sentences looked up in them.  A known
sentence may run over several lines, but starts and ends where a sentence or a
line that starts with a capital does, so that headings do not hide it.  The
identifiers found in a text, in order, are matched against rules: the first
rule that applies names a licence and uses up its sentences, so a general rule
never claims what a more specific one has explained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences in normal form: lower case, with single spaces for everything but letters and digits.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied": "as-is",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement": "as-is",
    "this work is licensed under the gnu general public license version 3": "gpl3",
    "licensed under the gnu general public license version 3": "gpl3",
    "licensed under the gnu general public license version 2": "gpl2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation "
    "either version 3 of the license or at your option any later version": "gpl3-terms-later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation "
    "either version 2 of the license or at your option any later version": "gpl2-terms-later",
    "either version 3 of the license or at your option any later version": "gpl3-later",
    "either version 2 of the license or at your option any later version": "gpl2-later",
    "licensed under cc by nc 4 0": "cc-by-nc4",
    "licensed under cc by 4 0": "cc-by4",
    "licensed under cc by sa 4 0": "cc-by-sa4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by4",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache2-text",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission": "bsd-names",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
}
# A word that starts like one of these is in every known sentence.
SIGNS = r"(?i)licen[sc]|permission|provided\W+as\b|redistribut|version [23]"
# (licence, sequence of sentences), the more specific ones first.
RULES = (
    ("GPL-3.0-or-later", ("gpl-terms", "gpl3-later")),
    ("GPL-3.0-or-later", ("gpl3-terms-later",)),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl2-later")),
    ("GPL-2.0-or-later", ("gpl2-terms-later",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache2-text",)),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit",)),
    ("GPL-3.0-only", ("gpl3",)),
    ("GPL-2.0-only", ("gpl2",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4",)),
    ("CC-BY-4.0", ("cc-by4",)),
)
# Licences by the identifiers that a line like "SPDX-License-Identifier: MIT" names.
IDENTIFIERS = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
               "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
               "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib")
STATED = r"SPDX-License-Identifier:[^\n]*?(?<![\w.-])(" + "|".join(x.replace(".", r"\.") for x in IDENTIFIERS) + r")(?![\w-]|\.\w)"


# A known sentence in normal form; new lines in it do not matter.
KNOWN = r"(?:^|\|) ?(" + "|".join(s.replace(" ", "[ |]++") for s in SENTENCES) + r")(?= ?(?:\||$| see ))"


def normal(sentence: Column) -> Column:
    """A sentence in lower case, with | before lines that start with a capital and single spaces for all but letters and digits."""
    marked = F.regexp_replace(sentence, r"\n[^\p{L}\p{N}\n]*+(?=\p{Lu})", "|")
    return F.trim(F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]++", " "))


def sentences(text: Column) -> Column:
    """The sentences of a text: what full stops and the like, or lines without letters and digits, end."""
    return F.split(text, r"[.;:!?]++(?=\s|$)|\n[^\p{L}\p{N}\n]*+(?=\n|$)")


def known_sentences(sentence: Column) -> Column:
    """The known sentences in a sentence, in order, as SENTENCES has them."""
    return F.transform(F.regexp_extract_all(normal(sentence), F.lit(KNOWN), F.lit(1)), lambda s: F.regexp_replace(s, r"[ |]++", " "))


def scan(documents: DataFrame) -> DataFrame:
    """Add ``licenses`` and ``license_sentences`` to documents (text, ...).

    ``license_sentences`` holds the identifiers of all known sentences in
    order, repeated ones too, and ``licenses`` the different licences that the
    rules find in it, in the order of the rules, and after them one that an
    SPDX line names.  Both are empty for null or empty text.  All rows and other columns are kept; columns of these names are
    replaced.
    """
    known = F.create_map(*(F.lit(x) for item in SENTENCES.items() for x in item))
    none = F.array().cast("array<string>")
    found = F.when(F.col("text").rlike(SIGNS), F.transform(F.flatten(F.transform(
        F.filter(sentences(F.col("text")), lambda s: s.rlike(SIGNS)), known_sentences)), lambda s: F.element_at(known, s)))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{x}>" for x in ids)).alias("ids")) for name, ids in RULES))
    sequence = F.concat(F.lit("<"), F.array_join("license_sentences", "><"), F.lit(">"))
    matched = F.aggregate(rules, F.struct(sequence.alias("left"), none.alias("found")), lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]), F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.concat(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state), lambda state: F.array_distinct(state["found"]))
    columns = [c for c in documents.columns if c not in ("licenses", "license_sentences")]
    return (documents.select(*columns, F.coalesce(found, none).alias("license_sentences"))
            .withColumn("licenses", F.array_union(F.when(F.size("license_sentences") > 0, matched).otherwise(none), F.when(
                F.contains("text", F.lit("SPDX-License-Identifier:")), F.regexp_extract_all("text", F.lit(STATED), F.lit(1))).otherwise(none))))
