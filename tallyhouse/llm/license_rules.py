"""Known license sentence patterns and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercased, with American spelling and punctuation replaced by
single spaces. The wording comes from the public license texts, and license names follow SPDX.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    WEAK_COPYLEFT,
    COPYLEFT,
    RESTRICTED,
    PROPRIETARY,
) = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
# Prefilter: every recognizable sentence contains one of these, so all others can be skipped.
LICENSE_KEYWORDS = (
    *("licen", "under", "rights", "permission", "redistribution", "software"),
    *("liable", "domain", "endorse", "advertising", "altered"),
)

# Sentences from full license texts, each matched by a distinctive phrase. The first match wins.
CLAUSES = {
    "BOOST_GRANT": "free of charge to any person or organization obtaining a copy of the software",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice .{0,40}shall be included in all",
    "GOOD_NOT_EVIL": "the software shall be used for good not evil",
    "MIT_WARRANTY": "software is provided as is without warranty of any kind",
    "LIABILITY": "in no event (?:shall|will) .{0,120}be (?:held )?liable",
    "X11_NAME": "shall not be used in advertising or otherwise to promote",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the",
    "BSD_BINARY": "redistributions in binary form must reproduce the",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ISC_GRANT": "software for any purpose with or without fee .{0,20}provided that",
    "ZERO_BSD_GRANT": "software for any purpose with or without fee is hereby granted",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "APACHE_TITLE": r"apache license version 2\.0 january 2004",
    "ARTISTIC_INTENT": "is to state the conditions under which a package may be copied",
    "PSF_GRANT": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "GPL_1_TITLE": "gnu general public license version 1 february 1989",
    "GPL_2_TITLE": "gnu general public license version 2 june 1991",
    "GPL_3_TITLE": "gnu general public license version 3 29 june 2007",
    "LIBRARY_GPL_TITLE": "gnu library general public license version 2 june 1991",
    "LGPL_2_TITLE": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL_3_TITLE": "gnu lesser general public license version 3 29 june 2007",
    "AGPL_3_TITLE": "gnu affero general public license version 3 19 november 2007",
    "DEDICATION": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "RESERVED": "all rights reserved",
}

# A license name only counts in a grant sentence that is not negated and does not refer to a
# previous license or to other software.
GRANT_PATTERN = (
    r"\b(?:(?:re)?licensed|released|distributed|published|available|provided|shared|covered) "
    r"(?:\w+ ){0,3}under\b|\bunder the terms of\b|\bspdx license identifier\b|^licensed?\b"
    r"|\b(?:governed by|subject to the(?: terms of)?) .{0,40}license"
)
# This wording indicates a license grant even when the license name is not recognized.
EXPLICIT_GRANT_PATTERN = (
    r"\blicensed (?:\w+ ){0,3}under\b|\bunder .{0,80}\blicense\b|\bspdx license\b"
)
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t|cannot) (?:\w+ ){0,2}under\b"
    r"|\b(?:that was previously|with other software that is) \w+ under\b"
)


class LicenseRule(NamedTuple):
    """A rule that identifies a ``license`` by a sequence of consecutive ``sentences``.

    ``A|B`` matches either sentence. A ``?`` suffix makes a step optional; ``*`` means zero or more.
    """

    license: str
    category: str
    sentences: str


def _version(version: str) -> str:
    major, minor = version.split(".")
    return rf"(?:version |v ?)?{major}" + (
        r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    )


def _build_gnu_patterns() -> dict[str, tuple[str, str]]:
    families = {
        "AGPL": ("affero general public license|affero gpl|agpl", COPYLEFT, ["3.0"]),
        "LGPL": (
            "(?:lesser|library) general public license|lesser gpl|lgpl",
            WEAK_COPYLEFT,
            ["2.1", "2.0", "3.0"],
        ),
        "GPL": ("general public license|gpl", COPYLEFT, ["1.0", "2.0", "3.0"]),
    }
    publisher = (
        "(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?"
    )
    or_later = " (?:of the license )?or (?:at your option )?(?:any )?later"
    patterns = {}
    for family, (name, category, versions) in families.items():
        for version_number in versions:
            version = _version(version_number)
            versioned = f"(?:(?:{name}) ?{publisher}{version}|{version} of the (?:gnu )?(?:{name}))"
            patterns[f"{family}-{version_number}-or-later"] = (
                category,
                versioned + or_later,
            )
            patterns[f"{family}-{version_number}-only"] = category, versioned
        patterns[family] = category, name
    return patterns


def _build_creative_commons_patterns() -> dict[str, tuple[str, str]]:
    terms = {
        "NC": "nc|non ?commercial",
        "SA": "sa|share ?alike",
        "ND": "nd|no ?deriv(?:ative)?s",
    }
    variants = dict.fromkeys(["BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-ND"], RESTRICTED)
    patterns = {}
    for variant, category in (variants | {"BY-SA": COPYLEFT, "BY": PERMISSIVE}).items():
        conditions = "".join(f" (?:{terms[term]})" for term in variant.split("-")[1:])
        name = f"(?:cc|creative commons) (?:by|attribution){conditions}"
        for version in "2.0", "2.5", "3.0", "4.0":
            patterns[f"CC-{variant}-{version}"] = (
                category,
                f"{name} {_version(version)}",
            )
        patterns[f"CC-{variant}"] = category, name
    return patterns


# Licenses that a single sentence can grant by name, as (category, regex). Longer names come first.
LICENSE_NAME_PATTERNS = {
    "MIT-0": (PERMISSIVE, "mit 0|mit no attribution"),
    # Require context, because "mit" on its own is a common German word.
    "MIT": (
        PERMISSIVE,
        "(?:the|under|identifier|license|or|and) mit(?! 0| no attr)|mit license",
    ),
    "Apache-2.0": (PERMISSIVE, f"apache (?:software )?(?:license )?{_version('2.0')}"),
    "Apache-1.1": (PERMISSIVE, f"apache (?:software )?(?:license )?{_version('1.1')}"),
    "Apache": (PERMISSIVE, "apache (?:software )?license"),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified|revised) bsd"),
    "0BSD": (PERMISSIVE, "0bsd|zero clause bsd"),
    "BSD": (PERMISSIVE, "bsd"),
    "ISC": (PERMISSIVE, "isc"),
    "Zlib": (PERMISSIVE, "zlib"),
    "BSL-1.0": (PERMISSIVE, r"boost software license|bsl 1\.0"),
    "PSF-2.0": (PERMISSIVE, r"python software foundation license|psf (?:license|2\.0)"),
    "NCSA": (PERMISSIVE, "ncsa"),
    "Artistic-2.0": (WEAK_COPYLEFT, f"artistic (?:license )?{_version('2.0')}"),
    "Artistic": (WEAK_COPYLEFT, "artistic license"),
    "CDDL": (WEAK_COPYLEFT, "common development and distribution license|cddl"),
    "MPL-2.0": (WEAK_COPYLEFT, f"(?:mozilla public license|mpl) {_version('2.0')}"),
    "MPL-1.1": (WEAK_COPYLEFT, f"(?:mozilla public license|mpl) {_version('1.1')}"),
    "EPL-2.0": (WEAK_COPYLEFT, f"(?:eclipse public license|epl) {_version('2.0')}"),
    "EPL-1.0": (WEAK_COPYLEFT, f"(?:eclipse public license|epl) {_version('1.0')}"),
    "GFDL": (COPYLEFT, "gnu free documentation license|gfdl"),
    "EUPL": (COPYLEFT, "european union public license|eupl"),
    "SSPL-1.0": (RESTRICTED, "server side public license|sspl"),
    "BUSL-1.1": (RESTRICTED, "business source license|busl"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    "CC0-1.0": (PUBLIC_DOMAIN, "cc0|creative commons zero"),
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# The first matching rule consumes its sentences, so longer rules come before their prefixes.
# Full-text rules also consume the license names and rights-reserved notices within those texts.
RULES = (
    LicenseRule("JSON", RESTRICTED, "MIT_GRANT MIT_NOTICE GOOD_NOT_EVIL"),
    LicenseRule(
        "X11", PERMISSIVE, "MIT_GRANT MIT_NOTICE MIT_WARRANTY? LIABILITY? X11_NAME"
    ),
    LicenseRule("MIT", PERMISSIVE, "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", PERMISSIVE, "MIT_GRANT MIT_WARRANTY"),
    LicenseRule("NCSA", PERMISSIVE, "MIT_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"),
    LicenseRule(
        "BSD-4-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING"
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("ISC", PERMISSIVE, "ISC_GRANT"),
    LicenseRule("0BSD", PERMISSIVE, "ZERO_BSD_GRANT"),
    LicenseRule("Zlib", PERMISSIVE, "LIABILITY? ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED"),
    LicenseRule("BSL-1.0", PERMISSIVE, "BOOST_GRANT"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE_GRANT"),
    LicenseRule("Apache-2.0", PERMISSIVE, "APACHE_TITLE"),
    LicenseRule("PSF-2.0", PERMISSIVE, "PSF_GRANT RESERVED*"),
    LicenseRule("Artistic-1.0", WEAK_COPYLEFT, "ARTISTIC_INTENT"),
    LicenseRule("MPL-1.1", WEAK_COPYLEFT, "MPL-1.1 RESERVED"),
    LicenseRule("GPL-1.0-only", COPYLEFT, "GPL_1_TITLE GPL* GPL-1.0-or-later?"),
    LicenseRule("GPL-2.0-only", COPYLEFT, "GPL_2_TITLE GPL* GPL-2.0-or-later?"),
    LicenseRule(
        "GPL-3.0-only", COPYLEFT, "GPL_3_TITLE AGPL-3.0-only? GPL-3.0-or-later?"
    ),
    LicenseRule(
        "LGPL-2.0-only", WEAK_COPYLEFT, "LIBRARY_GPL_TITLE LGPL|GPL* LGPL-2.0-or-later?"
    ),
    LicenseRule(
        "LGPL-2.1-only", WEAK_COPYLEFT, "LGPL_2_TITLE LGPL|GPL* LGPL-2.1-or-later?"
    ),
    LicenseRule("LGPL-3.0-only", WEAK_COPYLEFT, "LGPL_3_TITLE GPL-3.0-only? GPL?"),
    LicenseRule(
        "AGPL-3.0-only", COPYLEFT, "AGPL_3_TITLE GPL-3.0-only? AGPL-3.0-or-later?"
    ),
    *(
        LicenseRule(name, category, name)
        for name, (category, _) in LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "DEDICATION"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "RESERVED"),
)
