"""Sentence patterns for well-known licence notices, and rules that identify licences from them.

Sentence patterns are regular expressions over normalised sentences: lower case, American spelling,
and single spaces in place of all punctuation, so that "v2.0" becomes "v2 0". Licences are named by
their SPDX identifiers, without a version if the notice does not specify one.
"""

from typing import NamedTuple

# A sentence containing one of these stems counts as legal text, even if no pattern matches it.
LEGAL_STEMS = (
    "licen[cs]",
    "copyright",
    "©",
    r"rights\W+reserved",
    r"public\W+domain",
    "permission",
    "redistribut",
    "warrant",
    r"advertising\W+materials",
    r"creative\W+commons",
)

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Phrases that can introduce a licence name in a sentence with no legal stem.
LINKING_WORDS = ("under", "subject to", "governed by")

_LINKING_PATTERN = rf"\b(?:{'|'.join(LINKING_WORDS)})"
# Explicit grant phrases, after which any licence name is unambiguous.
_GRANT_PATTERN = (
    r"(?:\b(?:(?:re)?licensed|released|(?:re)?distributed|available|provided)(?: \w+){0,3} under"
    rf"|{_LINKING_PATTERN} the terms(?: and conditions)? of|^licenses?|\bspdx license identifier)"
)
# Allow for dual licensing within one sentence: "under the MIT or Apache licenses".
_CHOICE_PATTERN = r"(?: either)?(?: the| an?)?(?:(?: \w+){1,8}? (?:or|and)(?: the)?)? "
# These names have other meanings, so after a bare "under" they need a version or "license".
_AMBIGUOUS_NAME_PATTERN = (
    r"(?:apache|boost|bsd|bsl|eclipse|epl|expat|general public|isc|mit|mpl)\b"
    r"(?!(?: \w+){0,3} licenses?\b| (?:v|version )?\d (?:\d|clause)\b| (?:v|version )\d)"
)
_OFFER_PATTERN = f"(?:{_GRANT_PATTERN}{_CHOICE_PATTERN}|{_LINKING_PATTERN}{_CHOICE_PATTERN}(?!{_AMBIGUOUS_NAME_PATTERN}))"
# The name may also come first, as in "MIT licensed", unless it refers to the licensor.
_LICENSED_SUFFIX_PATTERN = r" licensed\b(?! (?:an?|it|its|the|their|them|this)\b)"
_CREATIVE_COMMONS = "(?:cc|creative commons) (?:by|attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w+(?: works)?)"
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


class LicenseFamily(NamedTuple):
    """A licence that a single sentence can grant by name."""

    name: str
    category: str
    wording: str
    versions: tuple[str, ...] = ()


# When names share a prefix, the more specific one is listed first.
LICENSE_FAMILIES = (
    LicenseFamily(
        "AGPL", "copyleft", "(?:gnu )?(?:affero (?:general public|gpl)|agpl)", ("3.0",)
    ),
    LicenseFamily(
        "LGPL",
        "weak_copyleft",
        "(?:gnu )?(?:(?:lesser|library) (?:general public|gpl)|lgpl)",
        ("3.0", "2.1", "2.0"),
    ),
    LicenseFamily("GPL", "copyleft", "(?:gnu )?(?:general public|gpl)", ("3.0", "2.0")),
    LicenseFamily(
        "GFDL", "copyleft", "(?:gnu free documentation|gfdl)", ("1.3", "1.2")
    ),
    LicenseFamily("MPL", "weak_copyleft", "(?:mozilla public|mpl)", ("2.0", "1.1")),
    LicenseFamily("EPL", "weak_copyleft", "(?:eclipse public|epl)", ("2.0", "1.0")),
    LicenseFamily("Apache", "permissive", "apache(?: software)?", ("2.0", "1.1")),
    LicenseFamily("BSL", "permissive", "(?:boost software|bsl)", ("1.0",)),
    LicenseFamily(
        "BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"
    ),
    LicenseFamily(
        "BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"
    ),
    LicenseFamily("BSD", "permissive", "bsd(?! [23] clause)"),
    LicenseFamily("MIT", "permissive", "(?:mit|expat)"),
    LicenseFamily("ISC", "permissive", "isc"),
    LicenseFamily(
        "CC-BY-NC-SA", "non_commercial", _CREATIVE_COMMONS + _NC + _SA, _CC_VERSIONS
    ),
    LicenseFamily(
        "CC-BY-NC-ND", "non_commercial", _CREATIVE_COMMONS + _NC + _ND, _CC_VERSIONS
    ),
    LicenseFamily(
        "CC-BY-NC",
        "non_commercial",
        f"{_CREATIVE_COMMONS}{_NC}(?!{_SA}|{_ND})",
        _CC_VERSIONS,
    ),
    LicenseFamily("CC-BY-ND", "no_derivatives", _CREATIVE_COMMONS + _ND, _CC_VERSIONS),
    LicenseFamily("CC-BY-SA", "copyleft", _CREATIVE_COMMONS + _SA, _CC_VERSIONS),
    LicenseFamily(
        "CC-BY", "permissive", f"{_CREATIVE_COMMONS}(?!{_NC}|{_SA}|{_ND})", _CC_VERSIONS
    ),
    LicenseFamily("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    LicenseFamily("Unlicense", "public_domain", "unlicense"),
)

# Matches possible licence grants that contain no legal stem.
LICENSE_MENTION_PATTERN = rf"{_LINKING_PATTERN} (?:\w+ ){{0,16}}?(?:{'|'.join(family.wording for family in LICENSE_FAMILIES)})"

# Matches negated clauses such as "not licensed under ...", which ``NEGATION_MARKER`` replaces.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|[a-z]+n t) (?:(?!except|unless)\w+ ){0,2}"
    rf"(?:{_LINKING_PATTERN}|licensed(?! under))\b.*?(?= but\b| (?!n?or )\w+ under\b|$)"
)
NEGATION_MARKER = "!"

# Clauses from standard licence texts, which identify a licence only when matched in sequence.
CLAUSE_PATTERNS = {
    "Denial": NEGATION_MARKER,
    "Copyright": r"\bcopyright (?:c|\d{4})\b|^c \d{4}\b|^copyright (?!notice|holder|owner|law)",
    "AllRightsReserved": r"\ball rights reserved\b",
    "MitGrant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MitNotice": r"\bcopyright notice and this permission notice .{0,40}shall be included\b",
    "IscGrant": r"\bpermission to use copy modify and (?:or )?distribute .{0,50}without fee",
    "BsdGrant": r"\bredistribution and use in source and binary forms .{0,40}are permitted\b",
    "BsdSource": r"\bredistributions of source code must retain\b",
    "BsdBinary": r"\bredistributions in binary form must reproduce\b",
    "BsdAdvertising": r"\ball advertising materials mentioning features\b",
    "BsdEndorsement": r"\bbe used to endorse or promote products\b",
    "OrLater": r"\b(?:any later version|or later)\b",
    "Unencumbered": r"\bfree and unencumbered software released into the public domain\b",
    "PublicDomain": r"\b(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain\b",
    "AsIs": r"\b(?:provided|distributed)\b.{0,60}\bas is\b|\bwithout any warranty\b",
}


class LicenseRule(NamedTuple):
    """Maps consecutive sentence identifiers to a licence; ``Name?`` marks one as optional."""

    license: str
    category: str
    sentences: str


def _build_grants() -> dict[str, tuple[str, str]]:
    """Map each versioned and unversioned licence name to its category and grant pattern."""
    version_prefix = (
        "(?: license)?(?: [a-z]{3,4})?(?: as published by the free software foundation)?"
        "(?: either)?(?: version| ?v)? ?"
    )

    def build_grant_pattern(name_pattern: str) -> str:
        return rf"{_OFFER_PATTERN}{name_pattern}|\b{name_pattern}(?: 0)?{_LICENSED_SUFFIX_PATTERN}"

    grants = {}
    for name, category, family_pattern, versions in LICENSE_FAMILIES:
        version_patterns = [
            version.replace(".0", r"(?! [1-9]\b)").replace(".", " ") + r"\b"
            for version in versions
        ]
        for version, pattern in zip(versions, version_patterns, strict=True):
            grants[f"{name}-{version}"] = (
                category,
                build_grant_pattern(family_pattern + version_prefix + pattern),
            )
        unversioned = "".join(
            f"(?!{version_prefix}{pattern})" for pattern in version_patterns
        )
        grants[name] = (
            category,
            build_grant_pattern(rf"{family_pattern}\b{unversioned}"),
        )
    return grants


_GRANTS = _build_grants()

SENTENCE_PATTERNS = {
    f"Under{name}": pattern for name, (_, pattern) in _GRANTS.items()
} | CLAUSE_PATTERNS

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenseRule("ISC", "permissive", "IscGrant"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    *(
        LicenseRule(f"{name}-or-later", category, f"Under{name} OrLater")
        for name, (category, _) in _GRANTS.items()
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, category, f"Under{name}")
        for name, (category, _) in _GRANTS.items()
    ),
    LicenseRule("LicenseRef-PublicDomain", "public_domain", "PublicDomain"),
    LicenseRule("LicenseRef-AllRightsReserved", "proprietary", "AllRightsReserved"),
)

# "All rights reserved" is only boilerplate when directly between a copyright line and a licence.
PREAMBLE = "Copyright AllRightsReserved"
# Any number of additional copyright holders may follow the preamble.
NEXT_HOLDER = "Copyright AllRightsReserved?"
