"""Sentence patterns for the licence scan, and rules that map sentence sequences to licences.

Sentence patterns are regular expressions over *normalised* text: lower case, "license" in its
American spelling, "(c)" and the copyright sign as "copyright", and single spaces in place of all
punctuation. For example, "Licence, Version 2.0" becomes ``license version 2 0``. Finally,
``EQUIVALENT_PHRASES`` rewrites the different wordings of a licence grant to a canonical form.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Identifier for a sentence that contains one of ``LEGAL_WORDS`` but matches no sentence pattern.
UNKNOWN = "unknown"

# Word prefixes that flag a sentence as legal text, whether or not it matches a sentence pattern.
LEGAL_WORDS = (
    "licenc",
    "licens",
    "sublicens",
    "unlicens",
    "copyright",
    "©",
    "(c)",
    "rights",
    "permission",
    "redistribut",
    "warranty",
    "warranties",
    "liable",
    "liabilit",
    "public domain",
    "creative commons",
    "cc0",
    "cc by",
    "cc-by",
    "gpl",
    "agpl",
    "lgpl",
    "gfdl",
    "acknowledgement",
    "acknowledgment",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "creativecommons",
)

# Common words that count only within a known sentence (e.g. not in "subject to change"). Every
# variant of a known sentence must contain one of these or ``LEGAL_WORDS``, or it is skipped.
CUE_WORDS = (
    "subject to",
    "governed by",
    "covered by",
    "provided",
    "advertising",
    "endorse",
    "gnu",
    "evil",
    "prohibited",
)

# Regex patterns and their replacements, applied in order. ``$1`` is the first capture group.
EQUIVALENT_PHRASES = {
    r"\blicenses this (?:\w+ ){1,2}to you under\b": "licensed under",
    r"\b(licensed|provided) to you under\b": "$1 under",
    r"\b(?:is|are) ((?:\w+ ){1,6})licensed\b(?! under\b)": "licensed under $1license",
    r"\bterms and conditions of\b": "terms of",
    r"\bversion (\d(?: \d)?) of the ((?:\w+ ){1,4}license)\b": "the $2 version $1",
    # Package metadata fields and classifiers.
    r"\blicense osi approved |^license ": "licensed under ",
    # Licence URLs.
    r"\bopensource org licenses ": "licensed under ",
    r"\bcreativecommons org licenses by\b": "licensed under cc by",
    r"\bcreativecommons org publicdomain zero\b": "licensed under cc0",
}

# SPDX exceptions that allow linking other code without making it subject to the copyleft.
LINKING_EXCEPTIONS = (
    "Autoconf-exception-3.0",
    "Bison-exception-2.2",
    "Classpath-exception-2.0",
    "Font-exception-2.0",
    "GCC-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
)

# Additional SPDX identifiers and their categories. They are recognised in tags, but not in prose.
TAG_ONLY_LICENCES = {
    "PDDL-1.0": "public-domain",
    **dict.fromkeys(("Apache-1.1", "NCSA", "Python-2.0", "X11"), "permissive"),
    **dict.fromkeys(
        ("Artistic-2.0", "CDDL-1.0", "CDDL-1.1", "MS-RL", "OFL-1.1"), "weak-copyleft"
    ),
    **dict.fromkeys(
        ("EUPL-1.1", "EUPL-1.2", "ODbL-1.0", "OSL-3.0", "SSPL-1.0"), "copyleft"
    ),
    "PolyForm-Noncommercial-1.0.0": "non-commercial",
    **dict.fromkeys(("BUSL-1.1", "Elastic-2.0"), "proprietary"),
}


@dataclass(frozen=True)
class LicenceRule:
    """A rule that maps a sequence of consecutive sentences to an SPDX licence identifier.

    ``sentences`` is a space-separated list of sentence ids; a trailing ``?`` makes an id optional.
    """

    licence: str
    category: str
    sentences: str
    yields: bool = False
    """Whether this is a fallback rule, applied only to notices with no other licence statement."""


_VERSION = "(?:license )?(?:version |v ?)?"
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"
_GPL = "(?:general public license|gpl) ?"
_LGPL = "(?:(?:lesser|library) general public license|lgpl) ?"
_AGPL = "(?:affero general public license|agpl) ?"
_GFDL = "(?:free documentation license|gfdl) ?"

# Context required after a short name, to avoid false positives such as "under MIT supervision".
_LICENCE_CONTEXT_LOOKAHEAD = (
    r"(?=$| (?:licenses?|style|x11|or|and|copyright|see|https?|php|html)\b)"
)
_UNVERSIONED = r"(?! ?(?:license )?v? ?\d| ?instead|.{0,60}version \d)"

# Creative Commons licences: (identifier, category, name pattern).
_CC_LICENCES = (
    ("CC-BY-NC-ND", "non-commercial", f"{_CC} {_NC} {_ND}"),
    ("CC-BY-NC-SA", "non-commercial", f"{_CC} {_NC} {_SA}"),
    ("CC-BY-NC", "non-commercial", f"{_CC} {_NC}"),
    ("CC-BY-ND", "no-derivatives", f"{_CC} {_ND}"),
    ("CC-BY-SA", "copyleft", f"{_CC} {_SA}"),
    ("CC-BY", "permissive", _CC),
)

# GNU licences: (identifier, category, name pattern, version pattern, date in the licence heading).
_GNU_LICENCES = (
    ("AGPL-3.0", "copyleft", _AGPL, "3", "19 november 2007"),
    ("LGPL-3.0", "weak-copyleft", _LGPL, "3", "29 june 2007"),
    ("LGPL-2.1", "weak-copyleft", _LGPL, "2 1", "february 1999"),
    ("LGPL-2.0", "weak-copyleft", _LGPL, r"2(?! 1\b)", "june 1991"),
    ("GPL-3.0", "copyleft", _GPL, "3", "29 june 2007"),
    ("GPL-2.0", "copyleft", _GPL, "2", "june 1991"),
    ("GPL-1.0", "copyleft", _GPL, "1", "february 1989"),
    ("GFDL-1.3", "copyleft", _GFDL, "1 3", "3 november 2008"),
    ("GFDL-1.2", "copyleft", _GFDL, "1 2", "november 2002"),
)

# Licences that a single sentence can grant by name: (identifier, category, name pattern).
_NAMED_LICENCES = (
    ("MIT", "permissive", f"mit{_LICENCE_CONTEXT_LOOKAHEAD}"),
    ("ISC", "permissive", f"isc{_LICENCE_CONTEXT_LOOKAHEAD}"),
    ("Zlib", "permissive", "zlib (?:libpng )?license"),
    ("Apache-2.0", "permissive", f"apache (?:software )?{_VERSION}2"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("LicenseRef-BSD-style", "permissive", f"bsd{_LICENCE_CONTEXT_LOOKAHEAD}"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
    ("MPL-2.0", "weak-copyleft", f"(?:mozilla public|mpl) {_VERSION}2"),
    ("MPL-1.1", "weak-copyleft", f"(?:mozilla public|mpl) {_VERSION}1 1"),
    ("EPL-2.0", "weak-copyleft", f"(?:eclipse public|epl) {_VERSION}2"),
    ("EPL-1.0", "weak-copyleft", f"(?:eclipse public|epl) {_VERSION}1"),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons (?:cc0|zero))"),
    ("Unlicense", "public-domain", "unlicense"),
    *(
        (spdx, category, f"(?:gnu )?{name}{_VERSION}{version}")
        for spdx, category, name, version, _ in _GNU_LICENCES
    ),
    # A GNU licence granted without a version allows any version to be used.
    ("GPL-1.0-or-later", "copyleft", f"(?:gnu )?{_GPL}{_UNVERSIONED}"),
    ("LGPL-2.0-or-later", "weak-copyleft", f"(?:gnu )?{_LGPL}{_UNVERSIONED}"),
    *(
        (f"{spdx}-{version}", category, f"{name} {_VERSION}{version_pattern}")
        for spdx, category, name in _CC_LICENCES
        for version, version_pattern in (
            ("4.0", "4"),
            ("3.0", "3"),
            ("2.5", "2 5"),
            ("2.0", r"2(?! 5\b)"),
        )
    ),
    *(
        (f"LicenseRef-{cc}", category, name + _LICENCE_CONTEXT_LOOKAHEAD + _UNVERSIONED)
        for cc, category, name in _CC_LICENCES
    ),
)

_ARTICLE = "(?:the terms of )?(?:either (?:of )?|both )?(?:the |an? )?"
_GRANT = (
    "(?<!not )(?<!never )(?<!longer )(?:(?:licensed|released|distributed|published|available"
    f"|provided) under|subject to|governed by|covered by) {_ARTICLE}"
)
_GNU_GRANT_PREFIX = "modify (?:it|this document) under the terms of the (?:gnu )?"

# Additional licences in the same grant, as in "under the MIT License or the GPL, version 2".
ADDITIONAL_LICENCE_PATTERNS = {
    f"{conjunction.upper()}-{spdx}": f"{conjunction} (?:at your option )?(?:under )?{_ARTICLE}{name}"
    for conjunction in ("and", "or")
    for spdx, _, name in _NAMED_LICENCES
}

# Regex for the distinguishing phrase of each known sentence, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:copyright )?\d{4}",
    "reserved": "all rights reserved",
    "as-is": "provided (?:by .{1,80} )?as is",
    "no-liability": "in no event shall .{1,120} be liable",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "mit-unconditional": "permission is hereby granted .{1,600} furnished to do so$",
    "json-purpose": "the software shall be used for good not evil",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-unconditional": "permission to use copy .{1,80} with or without fee is hereby granted$",
    "postgres-grant": "permission to use .{1,120} without fee and without a written agreement",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "boost-notice": "the copyright notices in the software and this entire statement",
    "psf-parties": "this license agreement is between the python software foundation",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "no-selling": "the license does not grant to you the right to sell the software",
    "no-copying": "unauthori[sz]ed (?:copying|reproduction|distribution) .{0,120}prohibited",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "gnu-no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu-see": "see the gnu .{0,10}general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "apache-heading": "apache license version 2 0 january 2004",
    "mpl-2-heading": "^mozilla public license version 2 0$",
    "mpl-1-heading": "^mozilla public license version 1 1$",
    "epl-2-heading": "^eclipse public license v 2 0$",
    "epl-1-heading": "^eclipse public license v 1 0$",
    "artistic-heading": "^the artistic license$",
    "artistic-intent": "the copyright holder maintains some semblance of artistic control",
    "cc-heading": "^creative commons legal code",
    "cc0-heading": "cc0 1 0 universal",
    **{
        f"heading-{spdx}": f"gnu {name}version {version} {date}"
        for spdx, _, name, version, date in _GNU_LICENCES
    },
    **{
        f"free-under-{spdx}": f"{_GNU_GRANT_PREFIX}{name}.{{0,60}}version {version}"
        for spdx, _, name, version, _ in _GNU_LICENCES
    },
    **{f"under-{spdx}": _GRANT + name for spdx, _, name in _NAMED_LICENCES},
}

_DISCLAIMER = "as-is no-liability?"
_BSD = "bsd-grant bsd-source bsd-binary"
_GNU_END = "gnu-no-warranty? gnu-see? gnu-copy?"

# Rules run in order and consume their matches, so longer sequences must precede their subsequences.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd-advertising bsd-endorsement {_DISCLAIMER}",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement {_DISCLAIMER}"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD} {_DISCLAIMER}"),
    LicenceRule("MIT", "permissive", f"mit-grant mit-notice {_DISCLAIMER}"),
    LicenceRule("MIT-0", "permissive", f"mit-grant mit-unconditional {_DISCLAIMER}"),
    LicenceRule("JSON", "unknown", f"mit-grant mit-notice json-purpose {_DISCLAIMER}"),
    LicenceRule("ISC", "permissive", f"isc-grant {_DISCLAIMER}"),
    LicenceRule("0BSD", "permissive", f"isc-grant isc-unconditional {_DISCLAIMER}"),
    LicenceRule("BSL-1.0", "permissive", f"boost-grant boost-notice {_DISCLAIMER}"),
    LicenceRule("PostgreSQL", "permissive", "postgres-grant"),
    LicenceRule("Zlib", "permissive", "zlib-grant"),
    LicenceRule("PSF-2.0", "permissive", "psf-parties"),
    LicenceRule("Unlicense", "public-domain", "unlicense-grant dedication"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        "under-Apache-2.0 apache-copy apache-as-is apache-see?",
    ),
    LicenceRule("Apache-2.0", "permissive", "apache-heading"),
    LicenceRule("MPL-2.0", "weak-copyleft", "mpl-2-heading"),
    LicenceRule("MPL-1.1", "weak-copyleft", "mpl-1-heading"),
    LicenceRule("EPL-2.0", "weak-copyleft", "epl-2-heading"),
    LicenceRule("EPL-1.0", "weak-copyleft", "epl-1-heading"),
    LicenceRule(
        "Artistic-1.0-Perl", "weak-copyleft", "artistic-heading artistic-intent"
    ),
    LicenceRule("CC0-1.0", "public-domain", "cc-heading cc0-heading"),
    *(
        LicenceRule(spdx, category, f"heading-{spdx} copyright? gnu-verbatim")
        for spdx, category, *_ in _GNU_LICENCES
    ),
    *(
        LicenceRule(spdx, category, f"free-under-{spdx} {_GNU_END}")
        for spdx, category, *_ in _GNU_LICENCES
    ),
    *(
        LicenceRule(spdx, category, f"under-{spdx}")
        for spdx, category, _ in _NAMED_LICENCES
    ),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", "dedication"),
    LicenceRule("LicenseRef-Commons-Clause", "non-commercial", "no-selling"),
    LicenceRule("LicenseRef-No-Copying", "proprietary", "no-copying"),
    LicenceRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", "reserved", yields=True
    ),
)
