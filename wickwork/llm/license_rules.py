"""Sentence patterns for licence texts and notices, and the rules that combine them."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence name, its family, and the sequence of sentence identifiers that matches it.

    Parentheses, `?` and `{m,n}` work as in a regular expression. `...` matches the body of a long
    licence, where other licences may be mentioned without being granted.
    """

    name: str
    family: str
    sentences: str


# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# An unmatched sentence still counts as licence-related if its lowercase form contains one of these.
LEGAL_STEMS = (
    "advertising",
    "commons",
    "copyright",
    "distribut",
    "domain",
    "endorse",
    "gpl",
    "liab",
    "licen",
    "permission",
    "released",
    "reserved",
    "warrant",
    "cc by",
    "cc-by",
    "cc0",
)
# Every match of `GRANT` or of a `FIXED_SENTENCES` pattern contains a legal stem or one of these.
PATTERN_WORDS = (
    "under",
    "subject",
    "governed",
    "granted",
    "conditions",
    "applicable",
    "notice",
)

_CC = "(?:cc|creative commons)(?: license)? (?:by|attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv[a-z]*(?: works)?)"
_GPL = "general public license"

# Licences that a single sentence can grant by name, as (identifier, family, name pattern).
# Longer names must precede the shorter names they contain.
NAMED_LICENSES = (
    ("AGPL", "copyleft", f"affero (?:{_GPL}|gpl)|agpl"),
    ("LGPL", "weak_copyleft", f"(?:lesser|library) (?:{_GPL}|gpl)|lgpl"),
    ("GPL", "copyleft", f"{_GPL}|gpl"),
    ("GFDL", "copyleft", "free documentation license|gfdl"),
    ("MPL", "weak_copyleft", "mozilla public license|mpl"),
    ("EPL", "weak_copyleft", "eclipse public license|epl"),
    ("Apache", "permissive", "apache"),
    ("BSL", "permissive", "boost software license"),
    ("BSD-3-Clause", "permissive", "bsd 3|3 clause bsd|new bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2|2 clause bsd|simplified bsd"),
    ("BSD", "permissive", "bsd"),
    ("ISC", "permissive", "isc"),
    ("MIT", "permissive", "mit"),
    ("Zlib", "permissive", "zlib"),
    ("CC-BY-NC-ND", "non_commercial", _CC + _NC + _ND),
    ("CC-BY-NC-SA", "non_commercial", _CC + _NC + _SA),
    ("CC-BY-NC", "non_commercial", _CC + _NC),
    ("CC-BY-ND", "no_derivatives", _CC + _ND),
    ("CC-BY-SA", "copyleft", _CC + _SA),
    ("CC-BY", "permissive", _CC),
    ("CC0", "public_domain", "cc0|creative commons zero"),
    ("Unlicense", "public_domain", "unlicense"),
)

_OFFERED = "(?:licensed|released|distributed|available|published|provided|shared)"
# Patterns for licence grants and their negations.
GRANT = (
    rf"\b(?:{_OFFERED}(?: [a-z]+){{0,3}} under|(?:it|file) under|under the terms|"
    "subject to the terms|governed by|spdx license identifier)|^license"
)
DENIAL = rf"\b(?:not|never|no longer)(?: be)? {_OFFERED} under"

# GNU licences, as (identifier, family, title of the full text).
_GNU_TITLES = (
    ("GPL-1.0", "copyleft", f"{_GPL} version 1 february 1989"),
    ("GPL-2.0", "copyleft", f"{_GPL} version 2 june 1991"),
    ("GPL-3.0", "copyleft", f"{_GPL} version 3 29 june 2007"),
    ("LGPL-2.0", "weak_copyleft", f"library {_GPL} version 2 june 1991"),
    ("LGPL-2.1", "weak_copyleft", f"lesser {_GPL} version 2.1 february 1999"),
    ("LGPL-3.0", "weak_copyleft", f"lesser {_GPL} version 3 29 june 2007"),
    ("AGPL-3.0", "copyleft", f"affero {_GPL} version 3 19 november 2007"),
    ("GFDL-1.2", "copyleft", "free documentation license version 1.2 november 2002"),
    ("GFDL-1.3", "copyleft", "free documentation license version 1.3 3 november 2008"),
)

# Maps identifiers of sentences in full licence texts to a distinctive pattern in normalised text.
FIXED_SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice .{0,40}shall be included",
    "zero_bsd_grant": "this software for any purpose with or without fee is hereby granted$",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning",
    "bsd_endorsement": "used to endorse or promote products",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "boost_grant": "granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "apache_scope": "use reproduction and distribution as defined by sections 1 through 9",
    "apache_grant": "worldwide non exclusive no charge royalty free irrevocable copyright",
    "artistic_intent": "state the conditions under which a package may be copied",
    "psf_grant": "psf hereby grants licensee a nonexclusive",
    "cnri_grant": "cnri hereby grants licensee a nonexclusive",
    "title_MPL-1.1": "^mozilla public license version 1.1$",
    "title_MPL-2.0": "^mozilla public license version 2.0$",
    "mpl_grant": "contributor hereby grants you a world wide royalty free non exclusive license",
    "mpl_notice": "contents of this file are subject to the mozilla public license version 1.1",
    **{f"title_{name}": f"gnu {title}" for name, _, title in _GNU_TITLES},
    "gnu_verbatim": "permitted to copy and distribute verbatim copies of this license document",
    "gnu_liability": "in no event unless required by applicable law or agreed to in writing will",
    "gnu_appendix": "line and a pointer to where the full notice|notices just after the title page",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "reserved": "all rights reserved",
}

_COPYRIGHT_HOLDERS = "(reserved unknown?){0,9}"
_BSD = f"{_COPYRIGHT_HOLDERS} bsd_grant bsd_source bsd_binary"
# The notice in the appendix is a template for authors, so it is not an "or later" grant.
_GNU_SAMPLE_NOTICE = "... gnu_appendix ... (under_GPL|under_LGPL|under_AGPL|under_GFDL)"
_GNU = f"unknown{{0,3}} gnu_verbatim (... gnu_liability)? ({_GNU_SAMPLE_NOTICE})?"
_MPL_NOTICE = "mpl_notice (unknown{0,9} reserved)?"

# Rules consume the sentences they match, so longer rules must precede those they contain.
# "All rights reserved" directly before a grant is part of the copyright line, not a licence.
RULES = (
    *(
        LicenseRule(name, family, f"title_{name} {_GNU}")
        for name, family, _ in _GNU_TITLES
    ),
    LicenseRule("MPL-2.0", "weak_copyleft", "title_MPL-2.0 ... mpl_grant"),
    LicenseRule(
        "MPL-1.1", "weak_copyleft", f"title_MPL-1.1 ... mpl_grant (... {_MPL_NOTICE})?"
    ),
    LicenseRule("MPL-1.1", "weak_copyleft", _MPL_NOTICE),
    LicenseRule("Apache-2.0", "permissive", "apache_scope ... apache_grant"),
    LicenseRule("Artistic-1.0", "weak_copyleft", "artistic_intent ... bsd_endorsement"),
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising unknown? bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", f"{_COPYRIGHT_HOLDERS} mit_grant mit_notice"),
    LicenseRule(
        "BSL-1.0", "permissive", f"{_COPYRIGHT_HOLDERS} boost_grant boost_notice"
    ),
    LicenseRule(
        "Zlib", "permissive", "(reserved unknown{0,2})? zlib_grant zlib_notice"
    ),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_HOLDERS} isc_grant"),
    LicenseRule("0BSD", "permissive", f"{_COPYRIGHT_HOLDERS} zero_bsd_grant"),
    LicenseRule("PSF-2.0", "permissive", "psf_grant"),
    LicenseRule("CNRI", "permissive", "cnri_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    *(
        LicenseRule(name, family, f"reserved? under_{name}")
        for name, family, _ in NAMED_LICENSES
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "reserved"),
)
