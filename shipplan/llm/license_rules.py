"""Signatures of software and content licenses.

A rule is ``(label, priority, keyword, pattern)``. Patterns run over the words of a
text in lower case, joined by single blanks and without punctuation ("Version 2.0"
reads ``version 2 0``); a match starts and ends at word boundaries. A rule is only
tried on texts that hold its keyword. Where one match lies within another, the one
with the higher priority number stays, and of equal priorities the longer one: a full
notice outranks a name, and a name with a version outranks the bare name.
"""

from __future__ import annotations

NAME, VERSION, OR_LATER, NOTICE = 1, 2, 3, 4

# What stands between a name and its version, as in "gpl version 3", "gpl v3", "gpl 3" and "gplv3".
_V = r"(?: version | ?v ?| )"

# Names, headers and typical sentences, one signature each.
SIGNATURES = [
    ("mit", NAME, "mit", r"mit licen[sc]ed?"),
    ("mit", NAME, "expat", r"expat licen[sc]e"),
    ("mit", VERSION, "mit", r"(?:licen[sc]ed|released|distributed|available) under (?:the )?(?:terms of the )?mit licen[sc]e"),
    ("mit", NOTICE, "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", NOTICE, "noninfringement", r"merchantability fitness for a particular purpose and noninfringement in no event shall the authors"),
    ("mit-0", VERSION, "attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("isc", NAME, "isc", r"isc licen[sc]e"),
    ("isc", NOTICE, "modify", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", VERSION, "0bsd", r"0bsd(?: licen[sc]e)?"),
    ("bsd", NAME, "bsd", r"bsd(?: style)? licen[sc]e"),
    ("bsd-2-clause", VERSION, "bsd", r"(?:(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause)(?: licen[sc]e)?"),
    ("bsd-3-clause", VERSION, "bsd", r"(?:(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause)(?: licen[sc]e)?"),
    ("bsd-4-clause", VERSION, "bsd", r"(?:(?:original|4 clause|four clause) bsd|bsd 4 clause)(?: licen[sc]e)?"),
    ("bsd", NOTICE, "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", NOTICE, "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", NOTICE, "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache", NAME, "apache", r"apache(?: software)? licen[sc]e"),
    ("apache", NOTICE, "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("gpl", NAME, "public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl", NAME, "gpl", r"gnu gpl|gpl licen[sc]ed?"),
    ("gpl", NOTICE, "redistribute", r"free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", VERSION, "public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("agpl", VERSION, "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("gfdl", NAME, "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gfdl", NOTICE, "invariant", r"with no invariant sections no front cover texts and no back cover texts"),
    ("mpl", NAME, "mozilla", r"mozilla public licen[sc]e"),
    ("mpl", NOTICE, "subject", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("epl", NAME, "eclipse", r"eclipse public licen[sc]e"),
    ("edl", NAME, "eclipse", r"eclipse distribution licen[sc]e"),
    ("eupl", NAME, "european", r"european union public licen[sc]e"),
    ("cddl", NAME, "common", r"common development and distribution licen[sc]e"),
    ("cpl", NAME, "common", r"common public licen[sc]e"),
    ("ipl", NAME, "ibm", r"ibm public licen[sc]e"),
    ("artistic", NAME, "artistic", r"artistic licen[sc]e"),
    ("zlib", NAME, "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zlib", NOTICE, "misrepresented", r"the origin of this software must not be misrepresented"),
    ("boost", NAME, "boost", r"boost software licen[sc]e"),
    ("unlicense", NAME, "unlicense", r"(?:the )?unlicense"),
    ("unlicense", NOTICE, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", NAME, "wtfpl", r"wtfpl"),
    ("public-domain", NAME, "domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("ofl", NAME, "font", r"(?:sil )?open font licen[sc]e"),
    ("python", NAME, "python", r"python(?: software foundation)? licen[sc]e"),
    ("php", NAME, "php", r"php licen[sc]e"),
    ("ruby", NAME, "ruby", r"ruby licen[sc]e"),
    ("openssl", NAME, "openssl", r"openssl licen[sc]e"),
    ("postgresql", NAME, "postgresql", r"postgresql licen[sc]e"),
    ("x11", NAME, "x11", r"x11 licen[sc]e"),
    ("ncsa", NAME, "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("ms-pl", NAME, "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", NAME, "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("osl", NAME, "open", r"open software licen[sc]e"),
    ("afl", NAME, "academic", r"academic free licen[sc]e"),
    ("upl", NAME, "universal", r"universal permissive licen[sc]e"),
    ("blueoak", NAME, "oak", r"blue oak model licen[sc]e"),
    ("mulan", NAME, "mulan", r"mulan (?:permissive|public) software licen[sc]e|mulan psl"),
    ("odbl", NAME, "database", r"open (?:data commons )?(?:open )?database licen[sc]e"),
    ("pddl", NAME, "dedication", r"public domain dedication and licen[sc]e"),
    ("sspl", NAME, "server", r"server side public licen[sc]e"),
    ("busl", NAME, "business", r"business source licen[sc]e"),
    ("elastic", NAME, "elastic", r"elastic licen[sc]e"),
    ("openrail", NAME, "open", r"(?:creative ml |bigscience )?open ?rail(?: m| \+\+ m)?(?: licen[sc]e)?"),
    ("cc0", VERSION, "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc", NAME, "creative", r"creative commons(?: public)? licen[sc]e"),
    ("proprietary", NAME, "proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", NAME, "rights", r"all rights reserved"),
]

# Licenses known by name and version: label, keyword, name pattern, versions.
VERSIONED = [
    ("apache", "apache", r"apache(?: software)? licen[sc]e", ["1.0", "1.1", "2.0"]),
    ("gpl", "public", r"(?:gnu )?general public licen[sc]e", ["1", "2", "3"]),
    ("gpl", "gpl", r"(?:gnu )?gpl", ["1", "2", "3"]),
    ("lgpl", "public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", ["2", "2.1", "3"]),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", ["2", "2.1", "3"]),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ["1", "3"]),
    ("agpl", "agpl", r"(?:gnu )?agpl", ["1", "3"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", ["1.1", "1.2", "1.3"]),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", r"mpl", ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ["1.0", "2.0"]),
    ("eupl", "european", r"european union public licen[sc]e", ["1.0", "1.1", "1.2"]),
    ("cddl", "common", r"common development and distribution licen[sc]e", ["1.0", "1.1"]),
    ("artistic", "artistic", r"artistic licen[sc]e", ["1.0", "2.0"]),
    ("boost", "boost", r"boost software licen[sc]e", ["1.0"]),
    ("osl", "open", r"open software licen[sc]e", ["1.0", "2.0", "2.1", "3.0"]),
    ("afl", "academic", r"academic free licen[sc]e", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e", ["1.0", "1.1"]),
]

# The six content licenses by their elements, each in five versions.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def rules() -> list[tuple[str, int, str, str]]:
    """All rules: the signatures as they stand, and one rule per name and version."""
    out = list(SIGNATURES)
    for label, keyword, name, versions in VERSIONED:
        for v in versions:
            number = v.removesuffix(".0").replace(".", " ")
            if "." not in v or v.endswith(".0"):
                number += "(?: 0)?"
            out.append((f"{label}-{v}", VERSION, keyword, f"{name}{_V}{number}"))
            out.append((f"{label}-{v}-or-later", OR_LATER, "later", f"{name}{_V}{number} or (?:any |at your option any )?later(?: version)?"))
    for elements, words in CREATIVE_COMMONS.items():
        for v in CREATIVE_COMMONS_VERSIONS:
            number = v.replace(".", " ")
            short = elements.replace("-", " ")
            out.append((f"cc-{elements}-{v}", VERSION, "cc", f"cc {short} {number}"))
            out.append((f"cc-{elements}-{v}", VERSION, "attribution", f"(?:creative commons )?{words} {number}"))
    return out
