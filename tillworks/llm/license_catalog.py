"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions over normalised sentences: lower case, with single
spaces in place of all punctuation (so "2.0" is "2 0"), and "licence" spelled "license".
"""

from typing import NamedTuple

_GRANT = (
    r"(?:licensed|released|distributed|published|available|provided|offered|shared)"
)
_GNU_KINDS = {
    "AGPL": r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
    "GFDL": r"(?:gnu )?(?:free documentation license(?: gfdl)?|gfdl)",
    "GPL": r"(?:gnu )?(?:general public license(?: gpl)?|gpl)",
}
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1", "2.0"),
    "GFDL": ("1.3", "1.2"),
    "GPL": ("3.0", "2.0"),
}
_CC_BY = r"(?:cc by|creative commons (?:attribution|by))"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv[a-z]*)"
_SA = r"(?:sa|share ?alike)"
_CC_KINDS = {
    "CC-BY-NC-ND": f"{_CC_BY} {_NC} {_ND}",
    "CC-BY-NC-SA": f"{_CC_BY} {_NC} {_SA}",
    "CC-BY-NC": f"{_CC_BY} {_NC}",
    "CC-BY-ND": f"{_CC_BY} {_ND}",
    "CC-BY-SA": f"{_CC_BY} {_SA}",
    "CC-BY": _CC_BY,
}

# Prefilter: every known sentence contains one of these once normalised, so other text can skip
# the regex matching.
SENTENCE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "commons",
    "domain",
    "redistribution",
    "permission",
    "gpl",
    "gfdl",
    "cc by",
    "cc0",
    "apache",
    "bsd",
    "bsl",
    "under",
    "ed by",
    "available by",
    "advertising",
    "software",
    "as is",
    "later",
    "newer",
    "pl ",
)

# (identifier, pattern) for each known sentence. Order matters: each match consumes its text, so
# later patterns cannot match it. `$1` in an identifier is the pattern's first capture group.
SENTENCE_PATTERNS = (
    (
        "DENIAL",
        rf"(?:not|never|no longer|isn t) (?:be )?(?:{_GRANT}|covered) (?:under|by)"
        rf"(?: (?!but |instead )[a-z0-9]+){{1,10}}",
    ),
    # Clauses from the full texts of short licences.
    (
        "MIT-GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT-NOTICE",
        r"copyright notice and this permission notice (?:\w+ ){0,5}shall be included",
    ),
    (
        "ISC-GRANT",
        r"permission to use copy modify and (?:or )?distribute this software for any "
        r"purpose with or without fee is hereby granted",
    ),
    ("ISC-NOTICE", r"copyright notice and this permission notice appear in all copies"),
    ("BSD-GRANT", r"redistribution and use in source and binary forms"),
    ("BSD-SOURCE", r"redistributions? of source code must retain"),
    ("BSD-BINARY", r"redistributions? in binary form must reproduce"),
    ("BSD-ADVERTISING", r"all advertising materials mentioning features"),
    (
        "BSD-ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZLIB-GRANT",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("ZLIB-ORIGIN", r"the origin of this software must not be misrepresented"),
    ("AS-IS", r"(?:software|work|program) is provided (?:by (?:\w+ ){1,12})?as is"),
    # Sentences that name a licence.
    (
        "NAMES:Unlicense",
        r"unencumbered software released into the public domain"
        r"|(?:the|identifier) unlicense",
    ),
    ("NAMES:BSL-1.0", r"boost software license|identifier bsl 1 0"),
    (
        "NAMES:Apache-2.0",
        r"apache (?:software )?license (?:version |v ?)?2(?: 0)?"
        r"|apache v?2(?: 0)? license|(?:under(?: the)?|license|identifier|or) "
        r"apache v?2(?: 0)?",
    ),
    ("NAMES:Apache", r"apache (?:software )?license"),
    (
        "NAMES:MIT",
        r"(?:mit|expat) licensed?|(?:license(?: identifier)?|" + _GRANT + r" under"
        r"(?: the)?) mit",
    ),
    ("NAMES:ISC", r"isc license|license(?: identifier)? isc"),
    ("NAMES:Zlib", r"zlib (?:libpng )?license|license(?: identifier)? zlib"),
    ("NAMES:BSD-$1-Clause", r"bsd ([234]) clause"),
    ("NAMES:BSD-$1-Clause", r"([234]) clause bsd"),
    ("NAMES:BSD", r"bsd (?:style )?licensed?"),
    (
        "NAMES:MPL-$1.$2",
        r"(?:mozilla public license|mpl) (?:version |v ?)?([12]) ([01])",
    ),
    ("NAMES:EPL-$1.0", r"(?:eclipse public license|epl) (?:version |v ?)?([12]) 0"),
    *(
        (
            f"GNU:{kind}-{version}",
            rf"{pattern}(?: as published by the free software foundation)?"
            rf"(?: either)? ?(?:version |v ?)?"
            + version.replace(".0", "(?: 0)?").replace(".", " "),
        )
        for kind, pattern in _GNU_KINDS.items()
        for version in _GNU_VERSIONS[kind]
    ),
    ("OR-LATER", r"or (?:at your option )?any later version|or (?:later|newer)"),
    (
        "GNU-POINTER",
        r"(?:see|received a copy of) the gnu (?:\w+ )?general public license",
    ),
    *(
        (f"NAMES:{kind}", rf"(?:under|license) (?:the terms of )?(?:the )?{pattern}")
        for kind, pattern in _GNU_KINDS.items()
    ),
    ("NAMES:CC0-1.0", r"cc0|creative commons zero"),
    *(
        entry
        for kind, pattern in _CC_KINDS.items()
        for entry in (
            (
                f"NAMES:{kind}-$1.$2",
                rf"{pattern} (?:license )?(?:version |v ?)?([1-4]) ([05])",
            ),
            (
                f"NAMES:{kind}",
                rf"{pattern} license|(?:under|license) (?:an? |the )?{pattern}",
            ),
        )
    ),
    (
        "NAMES:Public-Domain",
        r"(?:released|placed|dedicated|work is) (?:in|into|to) the public " r"domain",
    ),
    ("RESERVED", r"all rights reserved"),
    (
        "OTHER-GRANT",
        rf"licensed under|{_GRANT} under (?:\w+ ){{1,8}}license|license identifier",
    ),
    ("COPYRIGHT", r"copyright (?:c |copyright )?\d{4}"),
)


class LicenseRule(NamedTuple):
    """A regex over a sequence of sentence identifiers, and the licence it identifies, if any."""

    sequence: str
    license: str | None


_UNKNOWN = "(?:<OTHER>){0,2}"

# Order matters: each rule consumes the sentences it matches. `$1` is the first capture group.
RULES = (
    LicenseRule(
        f"(?:<NAMES:MIT>(?:<COPYRIGHT>)?)?<MIT-GRANT>{_UNKNOWN}<MIT-NOTICE>", "MIT"
    ),
    LicenseRule("<MIT-GRANT><AS-IS>", "MIT-0"),
    LicenseRule("<MIT-GRANT>", "MIT"),
    LicenseRule("<ISC-GRANT><ISC-NOTICE>", "ISC"),
    LicenseRule("<ISC-GRANT><AS-IS>", "0BSD"),
    LicenseRule(
        f"<BSD-GRANT><BSD-SOURCE><BSD-BINARY><BSD-ADVERTISING>{_UNKNOWN}<BSD-ENDORSEMENT>",
        "BSD-4-Clause",
    ),
    LicenseRule(
        f"<BSD-GRANT><BSD-SOURCE><BSD-BINARY>{_UNKNOWN}<BSD-ENDORSEMENT>",
        "BSD-3-Clause",
    ),
    LicenseRule("<BSD-GRANT><BSD-SOURCE><BSD-BINARY>", "BSD-2-Clause"),
    LicenseRule("<ZLIB-GRANT><ZLIB-ORIGIN>", "Zlib"),
    LicenseRule("(?:<OTHER-GRANT>)?<GNU:([^>]+)><OR-LATER>", "$1-or-later"),
    LicenseRule("(?:<OTHER-GRANT>)?<GNU:([^>]+)>", "$1-only"),
    LicenseRule("(?:<OTHER-GRANT>)?<NAMES:([^>]+)>", "$1"),
    LicenseRule("<(?:OTHER|ISC|BSD|ZLIB)-GRANT>", "Unknown"),
    # Ignore "all rights reserved" just before a licence, where it is part of the copyright line.
    LicenseRule(r"<RESERVED>(?=(?:<COPYRIGHT>|<RESERVED>){0,8}\[)", None),
    LicenseRule("<RESERVED>", "All-Rights-Reserved"),
)

# Licence name pattern for each category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "All-Rights-Reserved",
    "non-commercial": "-NC",
    "no-derivatives": "-ND",
    "unknown": "Unknown",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": "MIT|ISC|BSD|Zlib|BSL|Apache|CC-BY",
    "public-domain": "CC0|Unlicense|Public-Domain",
}
