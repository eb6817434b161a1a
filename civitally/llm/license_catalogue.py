"""Patterns for known licence sentences, and the rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Keyword prefilter: a sentence with none of these is irrelevant to licensing. Every known sentence contains one.
CUE_PATTERN = (
    "licen[cs]|copyright|permission|distribut|warrant|liable|rights|domain|under|advertis|misrepresent|evil|terms|cc0"
    "|attribution"
)

UNKNOWN, GAP = "UNKNOWN", "..."


class LicenseRule(NamedTuple):
    """Maps a ``sequence`` of consecutive sentence ids to a licence. ``GAP`` in the sequence is a non-greedy wildcard.

    If ``only_beside`` is set, the rule matches only if the text has no sentence ids beyond those and ``sequence``.
    """

    license: str
    category: str
    sequence: str
    only_beside: str | None = None


# Normalisation rewrites tags such as "License: MIT" and phrases such as "MIT licensed" to "licensed under mit".
_GRANT_PHRASE_PATTERN = (
    r"(?:licensed|released|distributed|available|published|provided|modify it|licenses .{1,60}?) under"
    r"|under(?= the terms)|(?:governed by|covered by|subject to|bound by)(?=.{0,120}(?:licens|gpl))"
)
_GRANT_PATTERN = (
    rf"\b(?={_GRANT_PHRASE_PATTERN})(?<!\b(?:not|never|longer) (?:\w{{1,12}} )?(?:\w{{1,12}} )?)(?:{_GRANT_PHRASE_PATTERN})"
    r"(?: .{1,60}? (?:or|and))?(?: the terms(?: and conditions)? of| either| osi approved)?(?: the| an?| this)?"
)
_CREATIVE_COMMONS_PATTERN = rf"(?:{_GRANT_PATTERN} (?:cc by|creative commons attribution)|^attribution(?=.{{0,30}} 3\.0 unported))"
_NONCOMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"
_GNU_PATTERN = r"\b(?:[al]?gpl|general public license)\b\D{0,80}?"

# Patterns for normalised licence text, keyed by sentence id. Each pattern may match anywhere in a sentence.
SENTENCE_PATTERNS = {
    "MIT_NOTICE": rf"{_GRANT_PATTERN} mit\b(?! 0\b)",
    "MIT_TITLE": "^(?:the )?mit license(?: mit)?(?:$| copyright)",
    "MIT0_NOTICE": rf"{_GRANT_PATTERN} mit 0\b",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": "the above copyright notice and this permission notice.{0,40} shall be included",
    "JSON_CONDITION": "the software shall be used for good not evil",
    "JSON_NOTICE": rf"{_GRANT_PATTERN} json(?: license|$)",
    "ISC_NOTICE": rf"{_GRANT_PATTERN} isc\b",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ISC_CONDITION": "provided that the above copyright notice and this permission notice appear in all copies",
    "BSD2_NOTICE": rf"{_GRANT_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD3_NOTICE": rf"{_GRANT_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD4_NOTICE": rf"{_GRANT_PATTERN} (?:bsd 4 clause|4 clause bsd|original bsd)",
    "BSD0_NOTICE": rf"{_GRANT_PATTERN} (?:0bsd|bsd zero clause)",
    "BSD_NOTICE": rf"{_GRANT_PATTERN} bsd\b(?! (?:[234]|zero) clause)",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from .{1,60} written permission",
    "ZLIB_NOTICE": rf"{_GRANT_PATTERN} zlib\b",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such and must not be misrepresented",
    "ZLIB_KEEP": "this notice may not be removed or altered from any source distribution",
    "BOOST_NOTICE": rf"{_GRANT_PATTERN} (?:boost software license|bsl 1\.0)",
    "BOOST_TITLE": r"boost software license version 1\.0 august 17th 2003",
    "APACHE2_TITLE": r"apache license version 2\.0 january 2004",
    "APACHE2_NOTICE": rf"{_GRANT_PATTERN} apache (?:software )?(?:license )?(?:version )?2\b",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_TERMS": "see the license for the specific language governing permissions",
    "MPL11_NOTICE": rf"(?:{_GRANT_PATTERN} |^(?=.*\d$))(?:mozilla public license|mpl) (?:version )?1\.1\b",
    "MPL2_NOTICE": rf"(?:{_GRANT_PATTERN} |^(?=.*\d$))(?:mozilla public license|mpl) (?:version )?2\b",
    "EPL1_NOTICE": rf"(?:{_GRANT_PATTERN} |^(?=.*\d$))(?:eclipse public license|epl) (?:version )?1\b",
    "EPL2_NOTICE": rf"(?:{_GRANT_PATTERN} |^(?=.*\d$))(?:eclipse public license|epl) (?:version )?2\b",
    "AGPL_V3_TITLE": "gnu affero general public license version 3 19 november 2007",
    "LGPL_V2_TITLE": "gnu library general public license version 2 june 1991",
    "LGPL_V21_TITLE": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL_V3_TITLE": "gnu lesser general public license version 3 29 june 2007",
    "GPL_V1_TITLE": "gnu general public license version 1 february 1989",
    "GPL_V2_TITLE": "gnu general public license version 2 june 1991",
    "GPL_V3_TITLE": "gnu general public license version 3 29 june 2007",
    "TERMS_END": "end of terms and conditions|permanent authorization for you to choose that version for the library",
    "GNU_HOW_TO": "how to apply these terms to your new",
    "AGPL_NOTICE": rf"{_GRANT_PATTERN} (?:gnu )?(?:agpl|affero general public license)",
    "LGPL_NOTICE": rf"{_GRANT_PATTERN} (?:gnu )?(?:lgpl|(?:lesser|library) general public license)",
    "GPL_NOTICE": rf"{_GRANT_PATTERN} (?:gnu )?(?:gpl|general public license)",
    "GNU_V1": rf"{_GNU_PATTERN} 1(?:\.0)?(?![\w.])",
    "GNU_V2": rf"{_GNU_PATTERN} 2(?:\.0)?(?![\w.])",
    "GNU_V21": rf"{_GNU_PATTERN} 2\.1\b",
    "GNU_V3": rf"{_GNU_PATTERN} 3(?:\.0)?(?![\w.])",
    "GNU_LATER": rf"{_GNU_PATTERN}\d[\d.]*(?:\+|.{{0,40}} (?:any|or) later\b)",
    "GNU_COPY": "you should have received a copy of the gnu .{0,30}license",
    "CC_BY_NC_SA": rf"{_CREATIVE_COMMONS_PATTERN} {_NONCOMMERCIAL} {_SHARE_ALIKE}\b",
    "CC_BY_NC_ND": rf"{_CREATIVE_COMMONS_PATTERN} {_NONCOMMERCIAL} {_NO_DERIVATIVES}\b",
    "CC_BY_NC": rf"{_CREATIVE_COMMONS_PATTERN} {_NONCOMMERCIAL}\b(?! (?:{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "CC_BY_SA": rf"{_CREATIVE_COMMONS_PATTERN} {_SHARE_ALIKE}\b",
    "CC_BY_ND": rf"{_CREATIVE_COMMONS_PATTERN} {_NO_DERIVATIVES}\b",
    "CC_BY": rf"{_CREATIVE_COMMONS_PATTERN}\b(?! (?:{_NONCOMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "CC_V3": rf"{_CREATIVE_COMMONS_PATTERN}.{{0,40}} 3\.0",
    "CC_V4": rf"{_CREATIVE_COMMONS_PATTERN}.{{0,40}} 4\.0",
    "CC0_NOTICE": rf"{_GRANT_PATTERN} (?:cc0|creative commons zero)|^cc0 1\.0 universal$",
    "UNLICENSE": rf"this is free and unencumbered software released into the public domain|{_GRANT_PATTERN} unlicense\b",
    "PUBLIC_DOMAIN": r"(?<!\bnot )\b(?:dedicated to|placed in(?:to)?|is released into) the public domain",
    "NO_SELLING": "the license does not grant to you the right to sell the software",
    "NO_WARRANTY": "as is.{0,40} (?:without|express or implied) warrant|without any warranty|disclaims all warranties",
    "NO_LIABILITY": "in no event shall .{1,80} be liable",
    "COPYRIGHT": r"\bcopyright (?:c )?\d{4}",
    "RIGHTS_RESERVED": "all rights reserved",
}

# A sentence that matches this but no known pattern is labelled ``UNKNOWN``, which interrupts a rule's sequence.
LICENSE_MENTION_PATTERN = (
    r"\blicens(?:e|es|ed|ing)\b|\bredistribut|permission is (?:hereby )?granted"
)


# Category and versions of each GNU licence family.
_GNU_FAMILIES = {
    "AGPL": ("copyleft", {"3.0": "V3"}),
    "LGPL": ("weak-copyleft", {"2.0": "V2", "2.1": "V21", "3.0": "V3"}),
    "GPL": ("copyleft", {"1.0": "V1", "2.0": "V2", "3.0": "V3"}),
}


def _gnu_rules() -> list[LicenseRule]:
    """Build the GNU licence rules.

    Full-text rules come first so that they consume the appendix's sample notice and any mentions of other licences.
    """
    full_text_rules, notice_rules = [], []
    for family, (category, versions) in _GNU_FAMILIES.items():
        for version, code in versions.items():
            only_id, terms = (
                f"{family}-{version}-only",
                f"{family}_{code}_TITLE ... TERMS_END",
            )
            full_text_rules += [
                LicenseRule(only_id, category, sequence)
                for sequence in (f"{terms} GNU_HOW_TO ... GNU_COPY", terms)
            ]
            notice_rules.append(
                LicenseRule(
                    f"{family}-{version}-or-later",
                    category,
                    f"{family}_NOTICE GNU_{code} GNU_LATER",
                )
            )
            notice_rules.append(
                LicenseRule(only_id, category, f"{family}_NOTICE GNU_{code}")
            )
            notice_rules.append(
                LicenseRule(only_id, category, f"{family}_{code}_TITLE")
            )
        notice_rules.append(LicenseRule(family, category, f"{family}_NOTICE"))
    return full_text_rules + notice_rules


def _creative_commons_rules(name: str, category: str) -> list[LicenseRule]:
    sentence_id = name.replace("-", "_")
    versioned_rules = [
        LicenseRule(f"{name}-{version}.0", category, f"{sentence_id} CC_V{version}")
        for version in (3, 4)
    ]
    return [*versioned_rules, LicenseRule(name, category, f"{sentence_id}")]


# Licences are named by SPDX identifier. A rule consumes the sentences it matches, so more specific rules come first.
RULES = [
    *_gnu_rules(),
    LicenseRule("JSON", "restricted", "MIT_GRANT MIT_CONDITION JSON_CONDITION"),
    LicenseRule("JSON", "restricted", "JSON_NOTICE"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_CONDITION"),
    LicenseRule("MIT", "permissive", "MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("MIT-0", "permissive", "MIT0_NOTICE"),
    LicenseRule("ISC", "permissive", "ISC_GRANT ISC_CONDITION"),
    LicenseRule("ISC", "permissive", "ISC_NOTICE"),
    LicenseRule("0BSD", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule("0BSD", "permissive", "BSD0_NOTICE"),
    LicenseRule("BSD-4-Clause", "permissive", "BSD4_NOTICE"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "BSD3_NOTICE"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD2_NOTICE"),
    LicenseRule("BSD", "permissive", "BSD_NOTICE"),
    LicenseRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_KEEP"),
    LicenseRule("Zlib", "permissive", "ZLIB_NOTICE"),
    LicenseRule("BSL-1.0", "permissive", "BOOST_NOTICE"),
    LicenseRule("BSL-1.0", "permissive", "BOOST_TITLE"),
    LicenseRule("Apache-2.0", "permissive", "APACHE2_NOTICE"),
    LicenseRule("Apache-2.0", "permissive", "APACHE2_TITLE"),
    LicenseRule("MPL-1.1", "weak-copyleft", "MPL11_NOTICE"),
    LicenseRule("MPL-2.0", "weak-copyleft", "MPL2_NOTICE"),
    LicenseRule("EPL-1.0", "weak-copyleft", "EPL1_NOTICE"),
    LicenseRule("EPL-2.0", "weak-copyleft", "EPL2_NOTICE"),
    *_creative_commons_rules("CC-BY-NC-SA", "restricted"),
    *_creative_commons_rules("CC-BY-NC-ND", "restricted"),
    *_creative_commons_rules("CC-BY-NC", "restricted"),
    *_creative_commons_rules("CC-BY-ND", "restricted"),
    *_creative_commons_rules("CC-BY-SA", "copyleft"),
    *_creative_commons_rules("CC-BY", "permissive"),
    LicenseRule("CC0-1.0", "public-domain", "CC0_NOTICE"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE"),
    LicenseRule("Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("Commons-Clause", "restricted", "NO_SELLING"),
    # Variants of the MIT licence keep its title, so the title only counts when there is no licence body.
    LicenseRule(
        "MIT", "permissive", "MIT_TITLE", only_beside="COPYRIGHT RIGHTS_RESERVED"
    ),
    # Many open-source notices say "all rights reserved" alongside a grant, so the phrase itself is weak evidence.
    LicenseRule(
        "All-Rights-Reserved",
        "proprietary",
        "RIGHTS_RESERVED",
        only_beside="COPYRIGHT NO_WARRANTY NO_LIABILITY",
    ),
]
