"""Sentence patterns for public licences and their notices, and the sequence rules that identify each licence."""

_GRANT = (
    r"(?:licensed|released|distributed|published|available|provided|shared|offered|covered|governed)"
    r" (?:to you )?(?:under|by) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_NAMED = rf"(?:{_GRANT}|^license )"
_VERSION = r"(?:version |v ?)?"
_MIT_OR = (
    rf"(?:{_NAMED}mit (?:license )?or|dual {_GRANT}mit (?:license )?and) (?:the )?"
)
_GNU = r"(?:gnu )?(?:(?P<scope>lesser|library|affero) )?general public license"
_LATER = r"(?P<later>\+| or (?:at your option )?(?:any )?(?:later|newer))?"

# (identifier, regex) pairs, matched against lowercased sentences without punctuation. A pattern may match
# anywhere in a sentence; if two overlap, the one listed first wins. Named groups populate the licence name.
SENTENCE_PATTERNS = (
    (
        "mit_grant",
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit_notice",
        r"the above copyright notice and this permission notice (?:.{0,40} )?shall be included in all",
    ),
    (
        "boost_grant",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "boost_notice",
        r"the copyright notices in the software and this entire statement",
    ),
    (
        "isc_grant",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "isc_notice",
        r"provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd_grant",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd_source",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "bsd_binary",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "bsd_advertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd_endorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "zlib_grant",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("zlib_origin", r"the origin of this software must not be misrepresented"),
    (
        "unlicense_grant",
        r"this is free and unencumbered software released into the public domain",
    ),
    ("mit_or_apache", rf"{_MIT_OR}apache (?:license )?{_VERSION}2(?:\.0)?"),
    (
        "mit_or_gnu",
        rf"{_MIT_OR}(?:gnu )?gpl(?: ?{_VERSION}(?P<version>[123](?:\.0)?){_LATER})?",
    ),
    (
        "apache_named",
        rf"{_NAMED}apache (?:software )?(?:license )?{_VERSION}(?P<version>1\.[01]|2(?:\.0)?)",
    ),
    ("apache_named", r"apache license version (?P<version>2\.0) january 2004"),
    (
        "apache_compliance",
        r"you may not use this file except in compliance with the license",
    ),
    ("apache_copy", r"you may obtain a copy of the license at"),
    (
        "apache_permissions",
        r"see the license for the specific language governing permissions",
    ),
    (
        "gnu_named",
        rf"(?:{_NAMED}|modify it under the terms of the ){_GNU} (?:[al]?gpl )?"
        rf"(?:as published by the free software foundation )?(?:either )?{_VERSION}(?P<version>[123](?:\.[01])?)"
        rf"(?: of the license)?{_LATER}",
    ),
    (
        "gnu_named",
        rf"{_NAMED}(?:gnu )?(?P<scope>[al])?gpl ?{_VERSION}(?P<version>[123](?:\.[01])?){_LATER}",
    ),
    (
        "gnu_named",
        rf"^{_GNU} version (?P<version>[123](?:\.1)?) (?:\d+ )?(?:february|june|november) \d+",
    ),
    ("gnu_named", rf"(?:{_NAMED}|modify it under the terms of the ){_GNU}"),
    ("gnu_named", rf"{_NAMED}(?:gnu )?(?P<scope>[al])?gpl"),
    ("gnu_details", rf"see the {_GNU} for more details"),
    ("gnu_copy", rf"you should have received a copy of the {_GNU}"),
    (
        "gfdl_named",
        rf"under the (?:terms of the )?gnu free documentation license {_VERSION}(?P<version>1\.\d){_LATER}",
    ),
    (
        "mozilla_named",
        rf"(?:{_NAMED}|subject to the terms of the )(?:mozilla public license|mpl) {_VERSION}(?P<version>[12]\.[01])",
    ),
    (
        "eclipse_named",
        rf"{_NAMED}(?:eclipse public license|epl) {_VERSION}(?P<version>[12]\.0)",
    ),
    (
        "mit_named",
        rf"{_GRANT}(?:mit|expat) license|^(?:the )?mit license(?= mit| copyright|$)|^license mit|under mit$",
    ),
    ("mit_named", rf"{_GRANT}mit style license"),
    ("isc_named", rf"{_GRANT}isc license|^license isc"),
    ("bsd_named", rf"{_NAMED}bsd (?P<clauses>[234]) clause"),
    ("bsd_named", rf"{_NAMED}(?P<clauses>[234]) clause bsd"),
    ("bsd_revised", rf"{_NAMED}(?:new|modified|revised) bsd"),
    ("bsd_simplified", rf"{_NAMED}simplified bsd"),
    ("bsd_unnumbered", rf"{_GRANT}bsd (?:style )?license|^license bsd"),
    ("zlib_named", rf"{_GRANT}zlib (?:libpng )?license|^license zlib"),
    ("unlicense_named", rf"{_NAMED}unlicense"),
    (
        "artistic_named",
        rf"{_NAMED}artistic license(?: {_VERSION}(?P<version>[12](?:\.0)?))?",
    ),
    ("boost_named", rf"{_NAMED}boost software license"),
    (
        "cc0_named",
        rf"{_NAMED}(?:creative commons )?(?:cc0|cc zero)|{_NAMED}creative commons zero",
    ),
    (
        "cc_named",
        rf"{_NAMED}(?:cc by|creative commons (?:attribution|cc by|by))"
        r"(?P<terms>(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s|share ?alike))*)"
        rf"(?: (?:license )?{_VERSION}(?P<version>[1-4]\.[05]))?",
    ),
    (
        "public_domain",
        r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "no_warranty",
        r"(?:is provided|is distributed on an) (?:by .{1,80}? )?as is|without any warranty",
    ),
    ("no_liability", r"in no event (?:shall|will) .{1,120}? be (?:held )?liable"),
    (
        "rights_reserved",
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés",
    ),
    ("rights_reserved", r"todos los derechos reservados"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d"),
)

# Keyword prefilter: every known sentence contains one of these, so sentences without a match are skipped.
LEGAL_WORDS = (
    r"licen[sc]|copyright|rights\W+reserved|permission|warrant|liable|redistribut|endorse|misrepresented"
    r"|advertising\W+materials|public\W+domain|as\W+is[\x22\x27”]|creative\W+commons|\bcc\W{0,3}(?:by|0|zero)\b"
    r"|gpl|\b(?:apache|bsd|mpl|epl)\b|under\W+mit\b|vorbehalten|réservés|reservados"
)

# (licence name, ordered sentence identifiers) pairs; "?" marks an optional sentence. The first matching rule
# wins, so a rule must precede any rule that is a prefix of it. Names are SPDX identifiers where one exists.
RULES = (
    ("{expression}", "spdx_tag"),
    ("MIT", "mit_named? copyright? rights_reserved? mit_grant mit_notice"),
    ("MIT-0", "mit_grant no_warranty"),
    ("MIT", "mit_named"),
    ("MIT OR Apache-2.0", "mit_or_apache"),
    ("MIT OR GPL{version}{later}", "mit_or_gnu"),
    ("BSL-1.0", "boost_grant boost_notice"),
    ("BSL-1.0", "boost_named"),
    ("ISC", "isc_grant isc_notice"),
    ("0BSD", "isc_grant no_warranty"),
    ("ISC", "isc_named"),
    (
        "BSD-4-Clause",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    (
        "BSD-3-Clause",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    ("BSD-2-Clause", "rights_reserved? bsd_grant bsd_source bsd_binary no_warranty"),
    ("BSD-{clauses}-Clause", "bsd_named"),
    ("BSD-3-Clause", "bsd_revised"),
    ("BSD-2-Clause", "bsd_simplified"),
    ("LicenseRef-BSD-Style", "rights_reserved? bsd_unnumbered"),
    ("Zlib", "zlib_grant zlib_origin"),
    ("Zlib", "zlib_named"),
    ("Unlicense", "unlicense_grant"),
    ("Unlicense", "unlicense_named"),
    ("Artistic{version}", "artistic_named"),
    ("Apache{version}", "copyright rights_reserved apache_named"),
    (
        "Apache{version}",
        "apache_named apache_compliance? apache_copy? no_warranty? apache_permissions?",
    ),
    ("{scope}GPL{version}{later}", "gnu_named no_warranty? gnu_details? gnu_copy?"),
    ("GFDL{version}{later}", "gfdl_named"),
    ("MPL{version}", "mozilla_named"),
    ("EPL{version}", "eclipse_named"),
    ("CC0-1.0", "cc0_named"),
    ("CC-BY{terms}{version}", "cc_named"),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "rights_reserved"),
)
