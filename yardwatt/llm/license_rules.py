"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower case, "license" spelt with an s, and single spaces in
place of all punctuation except the dots inside version numbers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain permissive copyleft no_derivatives non_commercial reserved".split()
)

# Word boundaries for sentences that have not been normalised yet.
_START = r"(?<![\p{L}0-9])"
_END = r"(?![\p{L}0-9])"

# Every known sentence contains one of these keywords, ignoring case. "mit" is also a common German
# word, so it only matches after a grant keyword.
KEYWORD_PATTERN = (
    "licen[sc]|lizenz|copyright|©|rights|rechte|droits|derechos|warrant|redistribut|permission|"
    r"liable|advertising|domain|commons|gpl|bsd|apache|mpl[\W_]|cc0|cc[\W_]++by|misrepresent|"
    f"{_START}(?:isc|epl|bsl|zlib){_END}|"
    f"(?s:^(?>.*?{_START}(?:under|subject|governed|covered){_END}).*?{_START}mit{_END})"
)

# Phrases that introduce a licence grant. A licence name alone does not count as a grant.
GRANT_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|offered|"
    "(?:modify|redistribute) (?:it|them)) under|subject to|governed by|covered by|"
    "spdx license identifier|^license|lizenziert unter|sous license|bajo (?:la )?licencia"
)
GRANT_FILLER_PATTERN = "(?:(?:the terms (?:and conditions )?of|the|an?|either|der) )*+"
NEGATION_PATTERN = "(?:not|never|no longer|isn t|aren t)(?: be| been)?"

# Licence sentence patterns, keyed by sentence id. Earlier patterns take precedence on overlap.
SENTENCE_PATTERNS = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}?shall be included",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features",
    "BSD_ENDORSEMENT": "to endorse or promote products derived from .{1,60}? permission",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "NO_WARRANTY": "(?:without(?: any)?|disclaims all|any express or implied) warrant(?:y|ies)",
    "NO_LIABILITY": "in no event (?:shall|will) .{1,120}? liable",
    "COPYRIGHT": "copyright (?:c )?[0-9]{4}",
    "RESERVED": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés|"
        "todos los derechos reservados"
    ),
}

# Name pattern and versions of each GNU licence family.
_GNU_LICENSES = {
    "AGPL": ("(?:gnu )?(?:affero general public license|agpl)", "3.0"),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        "3.0 2.1 2.0",
    ),
    "GPL": ("(?:gnu )?(?:general public license|gpl)", "3.0 2.0 1.0"),
}
_PUBLISHER_PATTERN = "(?: as published by the free software foundation)?"
_OR_LATER_PATTERN = (
    f"(?: of the license)?{_PUBLISHER_PATTERN} or (?:at your option )?(?:any )?later"
)

# Creative Commons licences: the pattern for the conditions after "attribution", and the category.
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (" (?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*)", "non_commercial"),
    "CC-BY-NC-SA": (" (?:nc|non ?commercial) (?:sa|share ?alike)", "non_commercial"),
    "CC-BY-NC": (" (?:nc|non ?commercial)", "non_commercial"),
    "CC-BY-ND": (" (?:nd|no ?deriv[a-z]*)", "no_derivatives"),
    "CC-BY-SA": (" (?:sa|share ?alike)", "copyleft"),
    "CC-BY": ("", "permissive"),
}


def _version_pattern(version: str) -> str:
    return "(?:version |v ?)?" + version.replace(".", r"\.").replace(
        r"\.0", r"(?:\.0)?"
    )


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence granted by name to its category and name pattern, most specific first."""
    licenses = {}
    for family, (name, versions) in _GNU_LICENSES.items():
        prefix = f"{name}(?: [al]?gpl)?{_PUBLISHER_PATTERN}(?: either)? ?"
        for version in versions.split():
            licenses[f"{family}-{version}-or-later"] = (
                "copyleft",
                prefix + _version_pattern(version) + _OR_LATER_PATTERN,
            )
            licenses[f"{family}-{version}"] = "copyleft", prefix + _version_pattern(
                version
            )
        licenses[family] = "copyleft", name
    for family, (conditions, category) in _CREATIVE_COMMONS.items():
        name = f"(?:cc by|creative commons (?:by|attribution)){conditions}"
        for version in ("4.0", "3.0", "2.0"):
            licenses[f"{family}-{version}"] = (
                category,
                f"{name}(?: license)? {_version_pattern(version)}",
            )
        licenses[family] = category, name
    return licenses | {
        "Apache-2.0": (
            "permissive",
            f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
        ),
        "MPL-2.0": (
            "copyleft",
            f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
        ),
        "EPL-2.0": (
            "copyleft",
            f"(?:eclipse public license|epl) {_version_pattern('2.0')}",
        ),
        "EPL-1.0": (
            "copyleft",
            f"(?:eclipse public license|epl) {_version_pattern('1.0')}",
        ),
        "BSL-1.0": ("permissive", r"boost software license|bsl 1\.0"),
        "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD": ("permissive", "bsd"),
        "MIT": ("permissive", "mit"),
        "ISC": ("permissive", "isc"),
        "Zlib": ("permissive", "zlib"),
        "CC0-1.0": ("public_domain", "cc0|creative commons (?:cc0|zero)"),
        "Unlicense": ("public_domain", "unlicense"),
    }


NAMED_LICENSES = _build_named_licenses()


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence ids that identify it."""

    license: str
    category: str
    sentences: str


_BSD_BASE_CLAUSES = "BSD_GRANT BSD_SOURCE BSD_BINARY"

# Applied in order. A match consumes its sentences, so shorter rules it contains do not also match.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_CLAUSES} BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_CLAUSES} BSD_ENDORSEMENT"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    *(
        LicenseRule(name, category, f"UNDER_{name.upper()}")
        for name, (category, _) in NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "reserved", "RESERVED"),
)
