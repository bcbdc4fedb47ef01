"""Licence recognition: known sentences of licence texts, then rules over their order.

A text is cut into sentences, each normalised (lower case, letters, digits and dots only,
single blanks) and mapped to the identifiers of all known licence sentences that it matches,
each with the versions that it names. The identifiers, in the text's order, are then matched
against ordered rules: each rule is a sequence of identifiers that may have other known
sentences between them, and a more specific rule stands before the ones that it contains and
uses up its sentences. "Or any later version" is part of a licence's version, and a licence
that a sentence says does not apply is passed over. A text has every licence that a rule finds; only a name without a
version or variant says nothing more beside one of the same family that has it.

Everything is built-in column expressions on each row by itself: no shuffle, no state.
Texts without a known sentence, null and empty ones among them, have no licence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of which every text with a known sentence has one; a text without any is passed over at once.
HINTS = r"(?i)licen[cs]e|copyright|permission is hereby|redistribution|warranty|public domain|as is"

#: Words of known sentences that have none of the above.
MORE_HINTS = r"(?i)redistributions|endorse|later version|in compliance|all rights|misrepresented|altered source|what the fuck"

#: Ends of sentences: a stop before a blank (but a colon or semicolon may have the licence's name or version after
#: it), an empty line, and a line break before a capital that does not go on with a licence's name.
BREAKS = (r"(?<=[.!?])\s+|(?<=[;:])(?<!(?i:identifier):)\s++(?!(?:either\s+)?version )|\n\s*\n"
          r"|\n(?=[A-Z])(?!(?i:licen[cs]e|version|public|general|lesser|library|affero|gnu|software|foundation)\b)")

#: Verbs before the name of a licence that applies.
VERB = r"(?:released|licen[cs]ed|distributed|available|provided|covered)"

#: What stands before the name of a licence, which may be a later one of several: a verb, or the label of an identifier.
APPLIES = rf"(?:{VERB} under (?:.* (?:and|or) )?(?:either )?(?:of )?(?:a |the )?(?:terms of )?(?:the )?|licen[cs]e identifier (?:.* )?)"

#: Known sentences of licence texts after normalisation: identifier and pattern.
SENTENCES = {
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice shall be included in all copies",
    "MitName": rf"{APPLIES}(?:mit|expat)\b|^(?:the )?mit licen[cs]e(?: mit)?$",
    "IscGrant": r"permission to use copy modify and or distribute this software for any purpose",
    "IscName": rf"{APPLIES}isc\b|^(?:the )?isc licen[cs]e$",
    "ApacheName": rf"{APPLIES}apache\b|apache licen[cs]e version",
    "ApacheCompliance": r"you may not use this (file|work|software) except in compliance with the licen[cs]e",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdEndorse": r"neither the name of .* may be used to endorse or promote",
    "BsdName": rf"{APPLIES}.{{0,20}}\bbsd\b",
    "AgplName": rf"gnu affero general public licen[cs]e|{APPLIES}(?:gnu )?agpl\b",
    "LgplName": rf"gnu (lesser|library) general public licen[cs]e|{APPLIES}(?:gnu )?lgpl\b",
    "GplName": rf"gnu general public licen[cs]e|{APPLIES}(?:gnu )?gpl\b",
    "GplLater": r"[0-9] or later\b",
    "MplName": rf"mozilla public licen[cs]e|{APPLIES}mpl\b",
    "EplName": rf"eclipse public licen[cs]e|{APPLIES}epl\b",
    "EuplName": rf"european union public licen[cs]e|{APPLIES}eupl\b",
    "CddlName": rf"common development and distribution licen[cs]e|{APPLIES}cddl\b",
    "CcName": rf"{APPLIES}(?:cc by|cc ?0|creative commons)",
    "BoostName": rf"boost software licen[cs]e|{APPLIES}bsl\b",
    "ArtisticName": rf"{APPLIES}artistic\b|^the artistic licen[cs]e",
    "FontName": rf"sil open font licen[cs]e|{APPLIES}ofl\b",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked as such",
    "ZlibName": rf"{APPLIES}zlib\b",
    "WtfplName": rf"do what the fuck you want to public licen[cs]e|{APPLIES}wtfpl\b",
    "Unlicense": rf"free and unencumbered software released into the public domain|{APPLIES}unlicense\b",
    "NoWarranty": r"(is|are) provided .{0,40}as is",
    "AllRights": r"all rights reserved",
}

#: Licence of each rule and the sentences that make it up, in order; specific rules first.
RULES = [
    ("MIT", ["MitGrant", "MitNotice"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("ISC", ["IscGrant"]),
    ("ISC", ["IscName"]),
    ("MIT", ["MitName"]),
    ("BSD", ["BsdName"]),
    ("Apache", ["ApacheName", "ApacheCompliance"]),
    ("Apache", ["ApacheName"]),
    ("AGPL", ["AgplName"]),
    ("LGPL", ["LgplName"]),
    ("GPL", ["GplName"]),
    ("MPL", ["MplName"]),
    ("EPL", ["EplName"]),
    ("EUPL", ["EuplName"]),
    ("CDDL", ["CddlName"]),
    ("CC", ["CcName"]),
    ("BSL", ["BoostName"]),
    ("Artistic", ["ArtisticName"]),
    ("OFL", ["FontName"]),
    ("Zlib", ["ZlibOrigin", "ZlibAltered"]),
    ("Zlib", ["ZlibName"]),
    ("WTFPL", ["WtfplName"]),
    ("Unlicense", ["Unlicense"]),
]

#: Between a licence's name and its version; later versions may be allowed too.
VERSION = r"(?:as published by the free software foundation )?(?:either )?(?:version )?v?([0-9]+(?:\.[0-9]+)?(?: or later\b)?)"

#: Known sentences that name a version or variant of their licence, and where it stands.
VARIANTS = {
    "ApacheName": rf"\bapache (?:licen[cs]e )?{VERSION}",
    "BsdName": r"((?<=bsd )[0-4] clause|[0-4] clause(?= bsd))",
    "AgplName": rf"(?:affero general public licen[cs]e|\bagpl) {VERSION}",
    "LgplName": rf"(?:(?:lesser|library) general public licen[cs]e|\blgpl) {VERSION}",
    "GplName": rf"(?:gnu general public licen[cs]e|\bgpl) {VERSION}",
    "MplName": rf"(?:mozilla public licen[cs]e|\bmpl) {VERSION}",
    "EplName": rf"(?:eclipse public licen[cs]e|\bepl) {VERSION}",
    "EuplName": rf"(?:european union public licen[cs]e|\beupl) {VERSION}",
    "CddlName": rf"(?:common development and distribution licen[cs]e|\bcddl) {VERSION}",
    "CcName": r"(?:cc|creative commons) ?((?:by|0)(?: nc)?(?: nd)?(?: sa)?(?: [0-9]+(?:\.[0-9]+)?)?)",
    "BoostName": rf"(?:boost software licen[cs]e|\bbsl) {VERSION}",
    "ArtisticName": rf"\bartistic (?:licen[cs]e )?{VERSION}",
    "FontName": rf"(?:open font licen[cs]e|\bofl) {VERSION}",
}

#: Licences whose version 2.0 is also called version 2.
SHORT_VERSIONS = {"GPL", "LGPL", "AGPL"}

#: Rewritings of a normalised sentence, in order: different spellings of one statement become the same.
SPELLINGS = [
    (r"\b([al]?gpl)v?(?=[0-9])", "$1 "),
    (r"(?<=[0-9]) (?:of the licen[cs]e )?or (?:at your option )?any later version", " or later"),
    # A licence that does not apply is left out, up to the one that does.
    (rf"\b(?:not|never|no longer) (?:\w+ly )?({VERB}) under (?:(?!but ).)*(?:but )?(?:instead )?", "$1 "),
]


def _normalised(sentence: Column) -> Column:
    later = F.regexp_replace(F.lower(sentence), r"(?<=[0-9])\+", " or later")
    plain = F.regexp_replace(later, r"[^\p{L}\p{N}.]+|\.(?![0-9])", " ")
    plain = F.trim(F.regexp_replace(plain, " +", " "))
    for pattern, spelling in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return plain


def _identifiers(sentence: Column) -> Column:
    """All known sentences that a sentence matches, each as ``name=`` and the variants that it names, parted by commas."""
    found = []
    for name, pattern in SENTENCES.items():
        variants = F.lit("")
        if name in VARIANTS:
            variants = F.replace(F.array_join(F.regexp_extract_all(sentence, F.lit(VARIANTS[name]), F.lit(1)), ","), F.lit(" "), F.lit("-"))
        found.append(F.when(sentence.rlike(pattern), F.concat(F.lit(f"{name}="), variants)))
    return F.array_compact(F.array(*found))


def _with_variant(licence: str) -> Callable[[Column], Column]:
    def name(variant: Column) -> Column:
        shown = F.replace(F.replace(F.upper(variant), F.lit("CLAUSE"), F.lit("Clause")), F.lit("OR-LATER"), F.lit("or-later"))
        if licence in SHORT_VERSIONS:
            shown = F.replace(shown, F.lit(".0"), F.lit(""))
        return F.when(variant == "", F.lit(licence)).otherwise(F.concat(F.lit(f"{licence}-"), shown))
    return name


def find_licences(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``licence_sentences`` (identifiers in the text's order) and ``licences`` (those that rules recognise).

    Input columns of these names are left out. Every row is judged by itself, repeated ones
    too; an empty table gives no rows.
    """
    new = ("licence_sentences", "licences")
    kept = [F.col(f"`{c}`") for c in (documents.columns if keep is None else keep) if c.lower() not in new]
    sentences = F.when(F.col(text).rlike(HINTS), F.split(F.col(text), BREAKS)).otherwise(F.array().cast("array<string>"))
    hinted = F.filter(sentences, lambda s: s.rlike(HINTS) | s.rlike(MORE_HINTS))
    plain = documents.select(*kept, F.transform(hinted, _normalised).alias("_plain"))
    known = plain.select(*kept, F.flatten(F.transform("_plain", _identifiers)).alias("_known"))
    ordered = known.withColumn("_order", F.concat(F.array_join("_known", " "), F.lit(" ")))
    claims, order = [], F.col("_order")
    for licence, sequence in RULES:
        pattern = "(.*?)".join(rf"\b{name}=\S* " for name in sequence)
        claim = F.array(F.lit(licence))
        if sequence[0] in VARIANTS:
            named = F.regexp_extract_all(order, F.lit(rf"\b{sequence[0]}=(\S*) "), F.lit(1))
            claim = F.transform(F.split(F.array_join(named, ","), ","), _with_variant(licence))
        claims.append(F.when(order.rlike(pattern), claim).otherwise(F.array().cast("array<string>")))
        if len(sequence) > 1:
            order = F.regexp_replace(order, pattern, "".join(f"${k}" for k in range(1, len(sequence))))
    found = ordered.withColumn("_found", F.array_distinct(F.flatten(F.array(*claims))))
    bare = F.transform(F.filter("_found", lambda x: x.contains("-")), lambda x: F.substring_index(x, "-", 1))
    names = F.transform("_known", lambda x: F.substring_index(x, "=", 1))
    return found.select(*kept, names.alias("licence_sentences"), F.array_except("_found", bare).alias("licences"))
