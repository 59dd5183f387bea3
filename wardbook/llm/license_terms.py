"""Reference data for license detection: equivalent phrases, sentence patterns and matching rules.

Sentence patterns are matched against lowercase words separated by single spaces, after equivalent
phrases have been normalised. Licenses are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: a sentence is matched only if it contains every stem of an entry here or in
# `EVERYDAY_STEMS`, so each pattern needs an entry. Stems are searched for individually because
# punctuation may separate them.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "liable",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc attribution",
    "acknowledg",
)

# Prefilter entries for legal sentences that contain only common words.
EVERYDAY_STEMS = (
    "released under",
    "distributed under",
    "published under",
    "provided under",
    "available under",
    "modify under",
    "subject terms",
    "published foundation",
    "advertising materials",
    "endorse promote",
    "provided as is",
    "distributed as is",
    "obtain copy",
    "received copy",
    "see the lic",
)

# An unrecognised sentence is reported as UNKNOWN if it matches this pattern, and skipped otherwise.
LEGAL_WORDING = (
    r"licens|copyright|redistribut|warrant(y|ies)|\b[al]?gpl|\bcc by|rights reserved"
)

# (pattern, canonical replacement) pairs, applied in order.
EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"\bunder the terms (and conditions )?of\b", "under"),
    (
        r"\b(released|distributed|published|provided|available|modify it) under\b",
        "licensed under",
    ),
    (
        r"\bspdx license identifier\b|^license\b|\bis subject to the terms of\b",
        "licensed under",
    ),
    (r"\blicensed under (the|an?)\b", "licensed under"),
    (r"\b(gnu )?affero general public license\b|\bgnu agpl", "agpl"),
    (r"\b(gnu )?(lesser|library) general public license\b|\bgnu lgpl", "lgpl"),
    (r"\b(gnu )?general public license\b|\bgnu gpl", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r" as published by the free software foundation( either)?", ""),
    (r"( license)?( version | v ?|(?<=gpl)v)(?=\d)| license (?=\d)", " "),
    (r"( of the license)? or (at your option )?(any )?later( version)?", " or later"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(ative)?s\b", "nd"),
)

# Ordered from least to most restrictive.
CLASSES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseGrant(NamedTuple):
    """A license that can be granted by name in a single sentence."""

    license: str
    license_class: str
    name_pattern: str


# Order matters: if one name is a prefix of another, the longer name must come first.
GRANTS = (
    LicenseGrant(
        "MIT OR Apache-2.0", "permissive", r"mit or apache 2 0|apache 2 0 or mit"
    ),
    LicenseGrant("MIT-0", "permissive", r"mit 0"),
    LicenseGrant("MIT", "permissive", r"mit( license)?+"),
    LicenseGrant("Apache-2.0", "permissive", r"apache 2( 0)?+"),
    LicenseGrant(
        "BSD-3-Clause", "permissive", r"(bsd 3 clause|3 clause bsd)( license)?+"
    ),
    LicenseGrant(
        "BSD-2-Clause", "permissive", r"(bsd 2 clause|2 clause bsd)( license)?+"
    ),
    LicenseGrant("ISC", "permissive", r"isc( license)?+"),
    LicenseGrant("MPL-2.0", "copyleft", r"mpl 2( 0)?+"),
    LicenseGrant("AGPL-3.0-or-later", "copyleft", r"agpl 3( 0)? or later"),
    LicenseGrant("AGPL-3.0-only", "copyleft", r"agpl 3( 0)?+"),
    LicenseGrant("LGPL-3.0-or-later", "copyleft", r"lgpl 3( 0)? or later"),
    LicenseGrant("LGPL-3.0-only", "copyleft", r"lgpl 3( 0)?+"),
    LicenseGrant("LGPL-2.1-or-later", "copyleft", r"lgpl 2 1 or later"),
    LicenseGrant("LGPL-2.1-only", "copyleft", r"lgpl 2 1"),
    LicenseGrant("GPL-3.0-or-later", "copyleft", r"gpl 3( 0)? or later"),
    LicenseGrant("GPL-3.0-only", "copyleft", r"gpl 3( 0)?+"),
    LicenseGrant("GPL-2.0-or-later", "copyleft", r"gpl 2( 0)? or later"),
    LicenseGrant("GPL-2.0-only", "copyleft", r"gpl 2( 0)?+"),
    LicenseGrant("CC-BY-NC-SA-4.0", "restricted", r"cc by nc sa 4 0"),
    LicenseGrant("CC-BY-NC-ND-4.0", "restricted", r"cc by nc nd 4 0"),
    LicenseGrant("CC-BY-NC-4.0", "restricted", r"cc by nc 4 0"),
    LicenseGrant("CC-BY-ND-4.0", "restricted", r"cc by nd 4 0"),
    LicenseGrant("CC-BY-SA-4.0", "copyleft", r"cc by sa 4 0"),
    LicenseGrant("CC-BY-SA-3.0", "copyleft", r"cc by sa 3 0"),
    LicenseGrant("CC-BY-4.0", "permissive", r"cc by 4 0"),
    LicenseGrant("CC-BY-3.0", "permissive", r"cc by 3 0"),
    LicenseGrant("CC0-1.0", "public_domain", r"(cc )?cc0( 1 0)?+"),
)

# These distinguish "released under the WTFPL" from "released under pressure". The second is
# matched against the original sentence, before normalisation.
KNOWN_NAME_PATTERN = (
    rf"\blicensed under ({'|'.join(grant.name_pattern for grant in GRANTS)})\b"
)
PROPER_NAME_PATTERN = r"\b(?i:under|terms\W+of|conditions\W+of)\W+((the|an?)\W+)?\p{Lu}"


def _get_grant_identifier(grant: LicenseGrant) -> str:
    return "UNDER_" + "".join(c if c.isalnum() else "_" for c in grant.license.upper())


_NEGATION_WORDS = r"not|never|no|none|nothing|neither|nor|cannot|\w{2,5}n t"
_RESTRICTION_WORDS = r"only|solely|unless|except|excluding|if|until|but|formerly|previously|commercial|nc"


def _build_wildcard_pattern(stop_pattern: str = "$") -> str:
    """Build a regex for free text, such as a title or an author's name, up to `stop_pattern`.

    Negation and restriction words are not matched.
    """
    return (
        rf"(?:(?!(?:{_NEGATION_WORDS}|{_RESTRICTION_WORDS})\b|{stop_pattern})\S++ ?+)*+"
    )


# Suffixes and clauses that may follow a grant without changing its meaning.
_LICENSE_NAME_SUFFIX = (
    r"( only)?( international| unported| universal)?( (public )?license)?"
)
_ATTRIBUTION_CLAUSE = rf"(and )?((maintained|written|created|developed|published) )?by {_build_wildcard_pattern('(with|for) ')}"
_REFERENCE_CLAUSE = rf"(see|(which|that) can be found|a copy of which|available at|https?) {_build_wildcard_pattern()}"
_COMPLIANCE_CLAUSE = (
    r"(the license )?you may not use this file except in compliance with the license"
)


def _build_grant_pattern(verb: str, name_pattern: str) -> str:
    """Build a whole-sentence grant regex, since extra words could negate or restrict the grant."""
    return rf"^{_build_wildcard_pattern(verb)}{verb} ({name_pattern}){_LICENSE_NAME_SUFFIX}( ({_ATTRIBUTION_CLAUSE}|{_REFERENCE_CLAUSE}|{_COMPLIANCE_CLAUSE}))?$"


# Maps each sentence identifier to its pattern. The first matching pattern takes precedence.
SENTENCE_PATTERNS = {
    "DENIAL": rf"\b({_NEGATION_WORDS})\b.{{0,120}}\blicensed under\b",
    **{
        _get_grant_identifier(grant): _build_grant_pattern(
            "licensed under", grant.name_pattern
        )
        for grant in GRANTS
    },
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included",
    "ISC_GRANT": r"permission to use copy modify and (or )?distribute this software for any",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "UNLICENSE_GRANT": r"free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": _build_grant_pattern(
        "is (hereby )?(dedicated to|released into|placed in|in) the", "public domain"
    ),
    "NO_WARRANTY": r"\b(provided|distributed) .{0,80}\bas is\b|useful but without any warranty",
    "NO_LIABILITY": r"\bin no event shall .{0,120} be liable\b",
    "LICENSE_POINTER": r"you (may obtain|should have received) a copy of the|^see the (\w?gpl|lic)",
    "RIGHTS_RESERVED": r"\ball rights reserved\b",
    "COPYRIGHT": r"\bcopyright (c )?\d{4}\b",
}


class LicenseRule(NamedTuple):
    """A license and the sequence of consecutive sentence identifiers that matches it."""

    license: str
    license_class: str
    sentences: str


# In order of precedence. A rule consumes the sentences it matches, so longer rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT NO_WARRANTY",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT NO_WARRANTY",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY NO_WARRANTY"
    ),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    *[
        LicenseRule(grant.license, grant.license_class, _get_grant_identifier(grant))
        for grant in GRANTS
    ],
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
)

# Open-source licenses often start with this sentence too, so it applies only if no rule matched.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"
)
