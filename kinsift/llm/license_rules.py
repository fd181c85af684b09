"""Sentence patterns for common public license notices, and the rules that map sentence sequences to licenses."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRules:
    """Patterns and rules used by the license scanner.

    * `cues`: lowercase stems that mark a sentence as license-related even if it matches no pattern.
    * `synonyms`: (regex, replacement) pairs, applied in order to a sentence reduced to lowercase words and numbers.
    * `sentences`: maps identifiers to regexes. A sentence is labeled with the identifier of the first matching regex.
    * `rules`: (license, sequence) pairs. A sequence lists identifiers that must appear consecutively, with a `?` suffix
      on optional ones. If several rules match, the first takes precedence.
    * `keywords`: groups of lowercase stems, used only as a prefilter for performance. Every sentence that matches a
      pattern must contain a cue or all stems of at least one group. By default no sentences are filtered out.
    """

    cues: Sequence[str]
    synonyms: Sequence[tuple[str, str]]
    sentences: Mapping[str, str]
    rules: Sequence[tuple[str, str]]
    keywords: Sequence[Sequence[str]] = ((),)


_CUE_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "advertising materials",
)

_SYNONYMS = (
    (r"licenc", "licens"),
    (r" (?:version|ver|v) ?(?=\d)", " "),
    (r"gplv?(?=\d)", "gpl "),
    (r" (?:gnu )?affero (?:general public license|gpl)", " agpl"),
    (r" (?:gnu )?(?:lesser|library) (?:general public license|gpl)", " lgpl"),
    (r" (?:gnu )?general public license", " gpl"),
    (
        r" gnu (?=[al]?gpl)| as published by the free software foundation(?: either)?",
        " ",
    ),
    (r" mozilla public license", " mpl"),
    (r" eclipse public license", " epl"),
    (r" boost software license", " bsl"),
    (r" creative commons attribution", " cc by"),
    (
        r" (?:https? )?(?:www )?creativecommons org licenses| creative commons(?: cc)?(?= by )",
        " cc",
    ),
    (r" non ?commercial", " nc"),
    (r" share ?alike", " sa"),
    (r" no ?deriv(?:s|atives|ative works)", " nd"),
    (r" (?:software )?license(?= +\d)", ""),
    (r" +", " "),
)

# SPDX families and published versions of the licenses that a notice can grant by name.
_GNU_VERSIONS = {
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.1", "2.0", "3.0"),
    "AGPL": ("3.0",),
}
_CC_TERMS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_VERSIONS = {
    "Apache": ("1.1", "2.0"),
    "MPL": ("1.1", "2.0"),
    "EPL": ("1.0", "2.0"),
    "BSL": ("1.0",),
    "CC0": ("1.0",),
    **{f"CC-{terms}": ("2.5", "2.0", "3.0", "4.0") for terms in _CC_TERMS},
}
_UNVERSIONED = (
    "MIT",
    "ISC",
    "Zlib",
    "Unlicense",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD-4-Clause",
)

_GRANT_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "modify it",
    "subject",
)
# "Available to MIT" refers to an institution, so after "to" these names require a version or the word "license".
_RECIPIENT_PATTERN = (
    r" (?:the |an? )?(?:mit|isc|zlib|apache|bsd|mpl|epl|bsl) (?!license|\d)"
)

# Matches the phrase that precedes the license name in a grant sentence.
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    rf"(?:{'|'.join(_GRANT_VERBS)}) (?:to you )?(?:under|(?<=licensed )to|to(?!{_RECIPIENT_PATTERN}))"
    r"|(?<=^ )license|spdx license identifier) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

# Distinctive phrases from the full MIT, ISC, BSD and Unlicense texts and from common file headers.
_TEXT_SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "this permission notice (?:including the next paragraph )?shall be included in all copies",
    "isc-grant": "distribute this software for any purpose with or without fee is hereby granted provided",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "advertising materials mentioning features or use of this software",
    "bsd-endorsement": "to endorse or promote products derived from this software",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:released into|placed in|dedicated to|work is in|file is in) the public domain",
    "no-warranty": "as is .{0,60}warrant(?:y|ies)|without any warranty",
    "no-liability": "in no event shall .{0,120} be liable",
    "where-to-read": "(?:obtain|have received) a copy of the|see the (?:license|[al]?gpl) for",
    "all-rights-reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}

_TEXT_RULES = (
    ("MIT", "mit-grant mit-notice no-warranty? no-liability?"),
    ("MIT-0", "mit-grant no-warranty no-liability"),
    ("ISC", "isc-grant no-warranty? no-liability?"),
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement no-warranty? no-liability?",
    ),
    (
        "BSD-3-Clause",
        "bsd-grant bsd-source bsd-binary bsd-endorsement no-warranty? no-liability?",
    ),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary no-warranty? no-liability?"),
    ("Unlicense", "unlicense-grant"),
    ("LicenseRef-Public-Domain", "public-domain"),
)


def _name_to_pattern(name: str) -> str:
    """Build a regex that matches a license name in a normalized sentence. A trailing ".0" is optional."""
    normalized = name.lower().replace("-", " ").replace(".", " ")
    return (
        normalized.removesuffix(" 0") + r"(?: 0|(?! \d ))"
        if name.endswith(".0")
        else normalized
    )


def _build_license_name_patterns() -> dict[str, str]:
    """Map each license to the regex for its name, ordered from most to least specific."""
    patterns = {}
    for family, versions in _GNU_VERSIONS.items():
        for name in (f"{family}-{version}" for version in versions):
            patterns[f"{name}-or-later"] = (
                _name_to_pattern(name) + " (?:plus|(?:of the license )?or .{0,20}later)"
            )
            patterns[f"{name}-only"] = _name_to_pattern(name)
    versioned = (
        f"{family}-{version}"
        for family, versions in _VERSIONS.items()
        for version in versions
    )
    families = sorted((*_GNU_VERSIONS, *_VERSIONS, "BSD"), key=len, reverse=True)
    return patterns | {
        name: _name_to_pattern(name) for name in (*versioned, *_UNVERSIONED, *families)
    }


def _extract_keywords(pattern: str) -> list[list[str]]:
    """Return the literal stems of each regex alternative, longest first, ignoring groups and optional parts."""
    while (
        simplified := re.sub(
            r"\\.|\[[^]]*]|\([^()]*\)|[a-z ](?:[?*]|{[^}]*})", " ", pattern
        )
    ) != pattern:
        pattern = simplified
    return [
        sorted(re.findall("[a-z]+", alternative), key=len, reverse=True)
        for alternative in pattern.split("|")
    ]


def build_default_rules() -> LicenseRules:
    """Build rules for common software and Creative Commons licenses. Unversioned grants use the family name.

    "All rights reserved" is reported only when no grant follows it, since many grants begin with that phrase.
    """
    name_patterns = _build_license_name_patterns()
    grant_rules = (*_TEXT_RULES, *((name, f"grants-{name}") for name in name_patterns))
    phrases = (
        *(f"{verb} under|{verb} to" for verb in _GRANT_VERBS),
        *_TEXT_SENTENCES.values(),
    )
    return LicenseRules(
        (*_CUE_STEMS, *(f"{verb} under" for verb in _GRANT_VERBS)),
        _SYNONYMS,
        {
            f"grants-{name}": _GRANT_PATTERN + pattern
            for name, pattern in name_patterns.items()
        }
        | _TEXT_SENTENCES,
        (
            *(
                (name, f"copyright? all-rights-reserved? {sequence}")
                for name, sequence in grant_rules
            ),
            ("LicenseRef-All-Rights-Reserved", "copyright? all-rights-reserved"),
        ),
        [stems for phrase in phrases for stems in _extract_keywords(phrase)],
    )
