"""Sentence patterns for licence detection, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, single spaces, the American spelling
"license", and no punctuation except dots in version numbers. Licences use SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# Document prefilter: every licence below contains one of these, so other texts skip sentence splitting.
KEYWORDS = ("licen", "right", "permission", "redistribut", "domain", "under")
# Sentence prefilter: every sentence below contains one of these, so others skip normalisation and matching.
SENTENCE_KEYWORDS = (
    *KEYWORDS,
    "software",
    "source",
    "advertising",
    "endorse",
    "terms",
    "gpl",
    "©",
)


class Rule(NamedTuple):
    """A licence, its category and the ordered sentence IDs that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Standard clauses of licences that are usually quoted in full.
_CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "above copyright notice and this permission notice .{0,40}shall be included",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use",
    "bsd-endorsement": "be used to endorse or promote products",
    "isc-grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without",
    "isc-notice": "above copyright notice and this permission notice appear in all copies",
    "isc-disclaimer": "disclaims all warranties with regard to this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked",
    "unlicense": "free and unencumbered software released into the public domain",
}

# Match a licence name only in a grant, not in a passing mention or a negated statement.
_NOT_NEGATED = r"(?<!\b(not|never|no longer|isn t|aren t)( be| been| yet)? )"
_GRANT = (
    rf"({_NOT_NEGATED}(licensed|released|distributed|published|available|provided|modify it) under"
    r"|subject to the terms of|spdx license identifier|^license)( (?!not\b)\S+){0,12}? "
)


def _version_pattern(number: str) -> str:
    number_pattern = number.replace(".0", "(.0)?").replace(".", r"\.")
    filler_pattern = "license|international|as published by the free software foundation|either|[al]?gpl"
    return rf"( ({filler_pattern})){{0,4}}( version| v)? ?v?{number_pattern}(?![.\d])"


_GNU_NAMES = {
    "AGPL": ("(affero general public license|agpl)", ["3.0"]),
    "LGPL": ("((lesser|library) general public license|lgpl)", ["2.0", "2.1", "3.0"]),
    "GPL": (
        "((?<!(affero|lesser|library) )general public license|gpl)",
        ["2.0", "3.0"],
    ),
    "GFDL": ("(free documentation license|gfdl)", ["1.2", "1.3"]),
}

_CC_TERMS = {
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv[a-z]*( works)?)",
    "SA": "(sa|share ?alike)",
}
_CC_CATEGORIES = {
    ("NC", "ND"): "non_commercial",
    ("NC", "SA"): "non_commercial",
    ("NC",): "non_commercial",
    ("ND",): "no_derivatives",
    ("SA",): "copyleft",
    (): "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _expand_versions(
    license_id: str, category: str, pattern: str, versions
) -> list[tuple[str, str, str]]:
    """Return one entry per licence version, plus an unversioned fallback for when none of them matches."""
    any_version = "|".join(map(_version_pattern, versions))
    return [
        *(
            (f"{license_id}-{version}", category, pattern + _version_pattern(version))
            for version in versions
        ),
        (license_id, category, f"{pattern}(?!{any_version})"),
    ]


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return ``(license_id, category, pattern)`` for each licence that is detected by name."""
    entries = [
        ("Apache-2.0", "permissive", "apache( software)?" + _version_pattern("2.0")),
        ("MIT", "permissive", "mit"),
        ("ISC", "permissive", "isc"),
        ("BSD-2-Clause", "permissive", "(bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD-3-Clause", "permissive", "(bsd 3 clause|3 clause bsd|new bsd)"),
        (
            "MPL-2.0",
            "copyleft",
            "(mozilla public license|mpl)" + _version_pattern("2.0"),
        ),
        (
            "EPL-2.0",
            "copyleft",
            "(eclipse public license|epl)" + _version_pattern("2.0"),
        ),
        ("CC0-1.0", "public_domain", "(cc0|cc zero|creative commons zero)"),
    ]
    for family, (pattern, versions) in _GNU_NAMES.items():
        entries += _expand_versions(family, "copyleft", pattern, versions)
    no_more_terms = rf"(?! ({'|'.join(_CC_TERMS.values())})\b)"
    for terms, category in _CC_CATEGORIES.items():
        pattern = " ".join(
            ["(cc|creative commons) (by|attribution)", *map(_CC_TERMS.get, terms)]
        )
        entries += _expand_versions(
            "-".join(["CC-BY", *terms]),
            category,
            f"(?>{pattern}){no_more_terms}",
            _CC_VERSIONS,
        )
    return entries


def _rules_for_name(license_id: str, category: str) -> list[Rule]:
    grant_id = f"grant-{license_id.lower()}"
    if license_id.rpartition("-")[0] not in _GNU_NAMES:
        return [Rule(license_id, category, (grant_id,))]
    return [
        Rule(f"{license_id}-or-later", category, (grant_id, "or-later")),
        Rule(f"{license_id}-only", category, (grant_id,)),
    ]


_NAMED_LICENSES = _named_licenses()

# Copyright header sentences. Directly before a licence, they count as part of it, not as a proprietary notice.
HEADER = {
    "copyright": r"copyright (c )?\d{4}",
    "rights-reserved": "all rights reserved",
}

# Each sentence is tagged with the ID of every pattern it matches, in this order.
SENTENCES = {
    **HEADER,
    **_CLAUSES,
    **{
        f"grant-{license_id.lower()}": _GRANT + pattern
        for license_id, _, pattern in _NAMED_LICENSES
    },
    "or-later": r"(license|[al]?gpl|gfdl).{0,80} or (at your option )?(any )?later",
    "public-domain": rf"{_NOT_NEGATED}(released into|dedicated to|placed in(to)?|work is in) the public domain",
    "other-grant": rf"{_NOT_NEGATED}licensed under",
}

# Rules are applied in order and consume the sentences they match, so more specific rules must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    Rule("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    Rule("MIT", "permissive", ("mit-grant", "mit-notice")),
    Rule("ISC", "permissive", ("isc-grant", "isc-notice")),
    Rule("0BSD", "permissive", ("isc-grant", "isc-disclaimer")),
    Rule("Zlib", "permissive", ("zlib-grant", "zlib-origin", "zlib-altered")),
    Rule("Unlicense", "public_domain", ("unlicense", "public-domain")),
    *(
        rule
        for license_id, category, _ in _NAMED_LICENSES
        for rule in _rules_for_name(license_id, category)
    ),
    Rule("LicenseRef-Public-Domain", "public_domain", ("public-domain",)),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
