"""Find the licences that a text declares, by its licence sentences.

A text is cut into sentences. Sentences that speak of licensing are
normalised and mapped to identifiers of known licence sentences; the ordered
identifiers of a text are then matched against licence rules, which are
sequences of identifiers. A rule uses up the sentences that it matches, so a
specific rule placed early keeps a general one from matching as well.
Everything happens within a row: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm.tables import corpus_table, let

#: What may stand between two words: quotes, marks and white space, which are one space in normalised text.
_GAP = "[\"'`*#“”‘’\\s]+"

#: Words without which a sentence says nothing about licensing; every known sentence has some of them.
LICENSING_WORDS = (
    r"(?i)\b(licen[cs]e|copyright|warrant(y|ies)|permission|redistribution|public domain|liable|cc by|creative commons"
    r"|all rights reserved|endorse or promote|(?<!#)cc ?0(?![0-9a-z]))"
).replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)

#: A sentence that denies a licence grants none.
DENIAL = r"(\bnot|n t|\bnever) (\w+ )?(released|licensed|available|distributed) under"

#: Identifier and pattern of known licence sentences, matched on normalised text (lower case, single spaces, no quotes).
LICENSE_SENTENCES = [
    ("ApacheLic2", r"licensed under the apache licen[cs]e,? version 2(\.0)?|spdx-license-identifier: apache-2\.0"),
    ("ApacheCopyAt", r"you may obtain a copy of the licen[cs]e at"),
    ("ApacheNoUse", r"you may not use this file except in compliance with the licen[cs]e"),
    ("ApacheAsIs", r"distributed under the licen[cs]e is distributed on an as is basis"),
    ("ApacheSeeLic", r"see the licen[cs]e for the specific language governing permissions"),
    ("MITName", r"(released|licensed|available|distributed) under (the )?(terms of the )?mit licen[cs]e|spdx-license-identifier: mit\b"),
    ("MITPermission", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MITNotice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("MITAsIs", r"the software is provided as is ?, without warranty of any kind"),
    ("MITLiability", r"in no event shall the authors or copyright holders be liable"),
    ("ISCPermission", r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("BSDName2", r"(released|licensed|available|distributed) under (the )?(simplified|2-clause|two-clause) bsd licen[cs]e"),
    ("BSDName3", r"(released|licensed|available|distributed) under (the )?(new |modified |3-clause |three-clause )?bsd(-style)? licen[cs]e"),
    ("BSDPermission", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSDSource", r"redistributions of source code must retain the above copyright notice"),
    ("BSDBinary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("BSDEndorse", r"may be used to endorse or promote products derived from this software"),
    ("BSDAsIs", r"this software is provided by .* as is and any express or implied warranties"),
    ("BSDLiability", r"in no event shall .* be liable for any direct, indirect, incidental"),
    ("AGPL3", r"gnu affero general public licen[cs]e"),
    ("LGPL3Later", r"gnu lesser general public licen[cs]e.*version 3.*any later version"),
    ("LGPL3", r"gnu lesser general public licen[cs]e.*version 3"),
    ("LGPL21Later", r"gnu lesser general public licen[cs]e.*version 2\.1.*any later version"),
    ("LGPL21", r"gnu lesser general public licen[cs]e.*version 2\.1"),
    ("GPL3Later", r"gnu general public licen[cs]e.*version 3.*any later version|\bgpl[- ]?v?3(\.0)?(\+|[- ]or[- ](any )?later)"),
    ("GPL3", r"gnu general public licen[cs]e,? (as published by the free software foundation,? )?(either )?v(ersion )?3|\bgpl[- ]?v?3"),
    ("GPL2Later", r"gnu general public licen[cs]e.*version 2.*any later version|\bgpl[- ]?v?2(\.0)?(\+|[- ]or[- ](any )?later)"),
    ("GPL2", r"gnu general public licen[cs]e,? (as published by the free software foundation,? )?(either )?v(ersion )?2|\bgpl[- ]?v?2"),
    ("GPLNoWarranty", r"without any warranty; without even the implied warranty of merchantability"),
    ("GPLCopy", r"you should have received a copy of the gnu (lesser |affero )?general public licen[cs]e"),
    ("MPL2", r"subject to the terms of the mozilla public licen[cs]e,? v(\.|ersion)? ?2\.0"),
    ("CCBYNCSA", r"(cc by-nc-sa|creative commons attribution-noncommercial-sharealike)( \d\.\d)?"),
    ("CCBYNCND", r"(cc by-nc-nd|creative commons attribution-noncommercial-noderiv\w*)( \d\.\d)?"),
    ("CCBYNC", r"(cc by-nc|creative commons attribution-noncommercial)( \d\.\d)?"),
    ("CCBYSA", r"(cc by-sa|creative commons attribution-sharealike)( \d\.\d)?"),
    ("CCBY", r"(cc by|creative commons attribution)( \d\.\d)?"),
    ("CC0", r"(\bcc ?0(?![0-9a-z])|creative commons zero)"),
    ("Unlicense", r"this is free and unencumbered software released into the public domain"),
    ("AllRights", r"all rights reserved"),
]

#: Licence and the sequence of sentence identifiers that declares it, in order of precedence.
LICENSE_RULES = [
    ("Apache-2.0", ["ApacheLic2", "ApacheNoUse", "ApacheCopyAt", "ApacheAsIs", "ApacheSeeLic"]),
    ("Apache-2.0", ["ApacheLic2", "ApacheCopyAt"]),
    ("Apache-2.0", ["ApacheLic2"]),
    ("MIT", ["MITPermission", "MITNotice", "MITAsIs", "MITLiability"]),
    ("MIT", ["MITPermission", "MITNotice"]),
    ("MIT", ["MITPermission"]),
    ("MIT", ["MITName"]),
    ("ISC", ["ISCPermission"]),
    ("BSD-3-Clause", ["BSDPermission", "BSDSource", "BSDBinary", "BSDEndorse", "BSDAsIs", "BSDLiability"]),
    ("BSD-3-Clause", ["BSDPermission", "BSDSource", "BSDBinary", "BSDEndorse"]),
    ("BSD-2-Clause", ["BSDPermission", "BSDSource", "BSDBinary", "BSDAsIs", "BSDLiability"]),
    ("BSD-2-Clause", ["BSDPermission", "BSDSource", "BSDBinary"]),
    ("BSD-2-Clause", ["BSDName2"]),
    ("BSD-3-Clause", ["BSDName3"]),
    ("AGPL-3.0", ["AGPL3"]),
    ("LGPL-3.0-or-later", ["LGPL3Later"]),
    ("LGPL-3.0-only", ["LGPL3"]),
    ("LGPL-2.1-or-later", ["LGPL21Later"]),
    ("LGPL-2.1-only", ["LGPL21"]),
    ("GPL-3.0-or-later", ["GPL3Later"]),
    ("GPL-3.0-only", ["GPL3"]),
    ("GPL-2.0-or-later", ["GPL2Later"]),
    ("GPL-2.0-only", ["GPL2"]),
    ("MPL-2.0", ["MPL2"]),
    ("CC-BY-NC-SA", ["CCBYNCSA"]),
    ("CC-BY-NC-ND", ["CCBYNCND"]),
    ("CC-BY-NC", ["CCBYNC"]),
    ("CC-BY-SA", ["CCBYSA"]),
    ("CC-BY", ["CCBY"]),
    ("CC0-1.0", ["CC0"]),
    ("Unlicense", ["Unlicense"]),
    # a notice rather than a licence: it is reported beside the licences that a text grants
    ("All-Rights-Reserved", ["AllRights"]),
]

#: The point of "v. 2.0" ends no sentence.
_SENTENCE_ENDS = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n|\n(?=\s*(?i:licensed|released|copyright|this (?:work|file|program|software|source)) )"


def _normalised(sentence: Column) -> Column:
    plain = F.regexp_replace(F.lower(sentence), _GAP, " ")
    return F.regexp_replace(F.trim(plain), r"[.!?\s]+$", "")


def _sentence_id(sentence: Column) -> Column:
    """Identifier of a normalised sentence; `Unknown` if no known sentence is in it."""
    found = F.when(sentence.rlike(DENIAL), "Unknown")
    for name, pattern in LICENSE_SENTENCES:
        found = found.when(sentence.rlike(pattern), name)
    return found.otherwise("Unknown")


def license_sentences(text: Column) -> Column:
    """Identifiers of a text's licensing sentences, in order; empty for null."""
    spoken = F.filter(F.split(text, _SENTENCE_ENDS), lambda s: s.rlike(LICENSING_WORDS))
    ids = F.transform(F.transform(spoken, _normalised), lambda s: let(s, _sentence_id))
    return F.when(text.rlike(LICENSING_WORDS), ids).otherwise(F.array().cast("array<string>"))


def match_rules(sentence_ids: Column) -> Column:
    """Licences whose rules match, in order of precedence, and how many sentences no rule used."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("," + ",,".join(ids) + ",").alias("ids"))
                      for name, ids in LICENSE_RULES))
    # doubled commas keep neighbours apart, so that a rule's text never runs into the next sentence's
    start = F.struct(F.concat(F.lit(","), F.array_join(sentence_ids, ",,"), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    done = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit(",;,")).alias("left"),
                 F.array_union(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state))
    left = F.filter(F.split(done["left"], ","), lambda s: (s != "") & (s != ";"))
    return F.struct(done["found"].alias("licenses"), F.size(left).alias("unmatched_sentences"))


def declared_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, licences found, sentence identifiers in order, and sentences no rule used.

    A text that is null, empty or silent on licensing has empty lists and 0.
    Repeated documents each keep their row; further columns are not used.
    """
    found = documents.select(F.col(id_col), license_sentences(F.col(text_col)).alias("sentence_ids"))
    none = F.struct(F.array().cast("array<string>").alias("licenses"), F.lit(0).alias("unmatched_sentences"))
    return found.withColumn("match", F.when(F.size("sentence_ids") > 0, match_rules(F.col("sentence_ids"))).otherwise(none)
                            ).select(id_col, "match.licenses", "sentence_ids", "match.unmatched_sentences")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document of the corpus declares."""
    return declared_licenses(corpus_table(spark, base_dir, "documents"))
