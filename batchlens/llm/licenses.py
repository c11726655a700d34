"""Licence scans by sentences.

A text with a licence sentence is cut into sentences.  Each sentence is normalised and
mapped to the identifier of the licence sentence it is, and the identifiers, in text
order, are matched against ordered licence rules.  A rule takes the sentences it
matches, so that a full licence text is not also reported as a short notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.quality_rules import let

#: Between two sentences.  A licence's name stays with what introduces it and with its version number.
BREAKS = r"(?i)(?<=[.!?])(?<!\bv\.)\s++|(?<=[:;])(?<!(?:licen[sc]e|identifier|under):)\s++"

#: Starts a line that names licences by their identifiers, joined by OR and AND.
TAG = "SPDX-License-Identifier:"

#: Licence sentences, normalised to lower-case words with single spaces, by identifier.  The first that occurs in a sentence names it.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose",
    "as-is": r"(software|work) is provided (by the .* )?as is",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-endorse": r"neither the names? of .* may be used to endorse or promote products",
    "apache-2.0-link": r"you may obtain a copy of the license at",
    "apache-2.0": r"apache license,? version 2(\.0)?|apache 2(\.0)? license|(license|under|identifier)( the)? apache 2(\.0)?\b",
    "agpl-3.0": r"gnu affero general public license.*(version|v) ?3|\bagpl ?v?3",
    "lgpl-3.0": r"gnu lesser general public license.*(version|v) ?3|\blgpl ?v?3",
    "lgpl-2.1": r"gnu lesser general public license.*(version|v) ?2\.1|\blgpl ?v?2\.1",
    "gpl-3.0": r"gnu general public license.*(version|v) ?3|\bgpl ?v?3",
    "gpl-2.0": r"gnu general public license.*(version|v) ?2|\bgpl ?v?2",
    "gpl": r"gnu general public license",
    "mpl-2.0": r"mozilla public license.*(version|v)? ?2\.0|\bmpl ?v?2\.0",
    "cc-by-nc-nd-4.0": r"cc by nc nd 4\.0|creative commons attribution noncommercial noderivatives 4\.0",
    "cc-by-nc-sa-4.0": r"cc by nc sa 4\.0|creative commons attribution noncommercial sharealike 4\.0",
    "cc-by-nc-4.0": r"cc by nc 4\.0|creative commons attribution noncommercial 4\.0",
    "cc-by-nd-4.0": r"cc by nd 4\.0|creative commons attribution noderivatives 4\.0",
    "cc-by-sa-4.0": r"cc by sa 4\.0|creative commons attribution sharealike 4\.0",
    "cc-by-4.0": r"cc by 4\.0|creative commons attribution 4\.0",
    "cc0-1.0": r"cc0 1\.0|dedicated to the public domain",
    "agpl": r"gnu affero general public license",
    "lgpl": r"gnu lesser general public license",
    "mit": r"\bmit license|(licen[sc]ed|released|distributed|available) under (the )?mit\b|(licen[sc]e|identifier) mit\b",
    "isc": r"\bisc license|(under|identifier)( the)? isc\b",
    "bsd-3-clause": r"bsd 3 clause|3 clause bsd",
    "bsd-2-clause": r"bsd 2 clause|2 clause bsd",
    "bsd": r"\bbsd (style )?license",
    "spdx": r"spdx license identifier",
    "licence-word": r"licen[sc]ed? under|(released|distributed|available) under (the |an? )?([a-z0-9.]+ ){0,4}(licen[sc]e|terms)\b|terms of the ([a-z0-9.]+ ){0,6}licen[sc]e|all rights reserved",
}

#: Sentences that only say something after a licence's name.
VERSIONS = {
    "version-3": r"^(either )?(version|v) ?3\b",
    "version-2.1": r"^(either )?(version|v) ?2\.1\b",
    "version-2": r"^(either )?(version|v) ?2\b",
}

#: Any licence sentence, in a normalised text.
ANY_SENTENCE = "|".join(SENTENCES.values())

#: Every licence sentence has one of these before it is normalised, so other texts need no closer look.
KEYWORDS = r"(?i)licen[sc]e|permission|provided|redistribut|endorse|apache|gpl|mpl|cc0|cc[^a-z0-9]+by|commons|dedicated|released|distributed|available|reserved|identifier|bsd|[^a-z0-9]isc"

#: Licences by the sentences that make them up, in text order; an earlier rule takes its sentences first.
RULES = (
    ("MIT", "mit-grant,(mit-notice,)?(as-is,)?"),
    ("ISC", "isc-grant,(as-is,)?"),
    ("BSD-3-Clause", "bsd-grant,bsd-source,bsd-binary,bsd-endorse,(as-is,)?"),
    ("BSD-2-Clause", "bsd-grant,bsd-source,bsd-binary,(as-is,)?"),
    ("Apache-2.0", "apache-2.0,(apache-2.0-link,)?(as-is,)?"),
    ("AGPL-3.0", "(agpl-3.0|agpl,version-3),(agpl,)?"),
    ("LGPL-3.0", "(lgpl-3.0|lgpl,version-3),(lgpl,)?"),
    ("LGPL-2.1", "(lgpl-2.1|lgpl,version-2.1),(lgpl,)?"),
    ("GPL-3.0", "(gpl-3.0|gpl,version-3),(gpl,)?"),
    ("GPL-2.0", "(gpl-2.0|gpl,version-2),(gpl,)?"),
    ("AGPL", "agpl,"),
    ("LGPL", "lgpl,"),
    ("GPL", "gpl,"),
    ("MPL-2.0", "mpl-2.0,"),
    ("CC-BY-NC-ND-4.0", "cc-by-nc-nd-4.0,"),
    ("CC-BY-NC-SA-4.0", "cc-by-nc-sa-4.0,"),
    ("CC-BY-NC-4.0", "cc-by-nc-4.0,"),
    ("CC-BY-ND-4.0", "cc-by-nd-4.0,"),
    ("CC-BY-SA-4.0", "cc-by-sa-4.0,"),
    ("CC-BY-4.0", "cc-by-4.0,"),
    ("CC0-1.0", "cc0-1.0,"),
    ("MIT", "mit,"),
    ("ISC", "isc,"),
    ("BSD-3-Clause", "bsd-3-clause,"),
    ("BSD-2-Clause", "bsd-2-clause,"),
    ("BSD", "bsd,"),
    ("unknown", "(?!version)[a-z][^,]*,"),
)


def normalised(text: Column) -> Column:
    """Lower-case words with single spaces; line breaks, comment marks and points outside numbers count as spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), r"\.(?![0-9])", " "), "[^a-z0-9.]+", " "))


def sentences(text: Column) -> Column:
    """The sentences of a text, normalised; a tag with several licences gives one for each."""

    def parts(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        names = F.transform(F.split(line, r"\s(?:OR|AND)\s"), lambda name, i: F.when(i > 0, F.concat(F.lit(TAG + " "), name)).otherwise(name))
        rest = F.split(F.substr(piece, F.length(line) + 1), BREAKS)
        return F.when(F.lower(F.left(piece, F.lit(len(TAG)))) == TAG.lower(), F.concat(names, rest)).otherwise(F.split(piece, BREAKS))

    return F.transform(F.flatten(F.transform(F.split(text, f"(?i)(?={TAG})"), parts)), normalised)


def sentence_id(sentence: Column) -> Column:
    """The identifier of a normalised sentence, or null."""
    found = F.lit(None).cast("string")
    for name, pattern in reversed([*SENTENCES.items(), *VERSIONS.items()]):
        found = F.when(sentence.rlike(pattern), name).otherwise(found)
    return found


def licenses_of(ids: Column) -> Column:
    """The distinct licences that a sequence of sentence identifiers spells, by rule order."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("(?<=,)" + pattern).alias("pattern")) for name, pattern in RULES))
    once = F.filter(ids, lambda name, i: (i == 0) | (name != F.get(ids, i - 1)))
    start = F.struct(F.concat(F.lit(","), F.array_join(once, ","), F.lit(",")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        # what a rule takes leaves a mark, so that sentences around it don't become neighbours
        return F.when(
            F.regexp_like(state["left"], rule["pattern"]),
            F.struct(F.regexp_replace(state["left"], rule["pattern"], F.lit("-,")).alias("left"), F.array_append(state["found"], rule["name"]).alias("found")),
        ).otherwise(state)

    return F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, licenses and sentence_ids, both empty arrays where there is none.

    ``unknown`` stands for a licence sentence that no rule explains.  A null text holds
    no licence; repeated rows are scanned each; other columns are ignored.
    """
    none = F.array().cast("array<string>")
    text = F.col("text")
    found = F.when(text.rlike(KEYWORDS) & normalised(text).rlike(ANY_SENTENCE), let(sentences(text), lambda s: F.array_compact(F.transform(s, sentence_id)))).otherwise(none)
    scanned = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select("doc_id", let(found, lambda ids: F.struct(F.when(F.size(ids) > 0, licenses_of(ids)).otherwise(none).alias("licenses"), ids.alias("sentence_ids"))).alias("scan"))
    return scanned.select("doc_id", "scan.*")
