"""Regex signatures for licenses and other terms of use, in descending order of confidence.

Patterns match whole words in normalized text, where A-Z is lowercased and each run of ASCII punctuation and whitespace
is collapsed to one space: ``CC BY-SA 4.0`` becomes ``cc by sa 4 0``. Texts are prefiltered by a signature's keywords, so
every possible match must contain one of them. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keywords: str
    pattern: str
    priority: int
    confidence: float


PHRASE, FAMILY, NAME, ADDRESS, WORDING = range(5)

_CONFIDENCE_BY_TIER = {
    PHRASE: 0.5,
    FAMILY: 0.7,
    NAME: 0.85,
    ADDRESS: 0.95,
    WORDING: 0.99,
}

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_VERSION_SEPARATOR = "(?: |(?=v?[123]))"
_OR_LATER = "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_AS_PUBLISHED = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"(?:(?:gnu )?general public {_LICENSE} (?:gpl )?{_AS_PUBLISHED}|(?:gnu )?gpl{_VERSION_SEPARATOR}){_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:(?:lesser|library) general public {_LICENSE} (?:lgpl )?{_AS_PUBLISHED}|lgpl{_VERSION_SEPARATOR}){_VERSION_PREFIX}"
_AGPL = f"(?:(?:gnu )?affero (?:general public {_LICENSE}|gpl) (?:agpl )?{_AS_PUBLISHED}|(?:gnu )?agpl{_VERSION_SEPARATOR}){_VERSION_PREFIX}"
_GFDL = f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}"
_BY = "(?:cc by|creative commons (?:by|attribution))"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:s|atives?)(?: works)?)"
_BY_NC_FRENCH = "(?:attribution|paternité) pas d(?: |’)utilisation commerciale"
_BY_SPANISH = "(?:atribución|reconocimiento)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft)(?: old licenses)?"


def _word_gap_pattern(max_words: int) -> str:
    return f"(?: [^ ]+){{0,{max_words}}}?"


_BSD_GRANT = "redistribution and use in source and binary forms with or without modification are permitted"
_MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_ISC_GRANT = "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"

# Distinctive sentences from the license texts.
_LICENSE_TEXT_RULES = [
    ("mit", "hereby", _MIT_GRANT),
    (
        "mit-0",
        "hereby",
        f"{_MIT_GRANT}{_word_gap_pattern(70)} furnished to do so the software is provided",
    ),
    (
        "x11",
        "consortium",
        f"{_MIT_GRANT}{_word_gap_pattern(200)} the name of the x consortium shall not be used",
    ),
    (
        "json",
        "evil",
        f"(?:{_MIT_GRANT}{_word_gap_pattern(100)} )?the software shall be used for good not evil",
    ),
    (
        "ncsa",
        "hereby",
        f"{_MIT_GRANT}{_word_gap_pattern(10)} to deal with the software without restriction",
    ),
    (
        "bsd-4-clause",
        "advertising",
        f"{_BSD_GRANT}{_word_gap_pattern(90)} all advertising materials(?:{_word_gap_pattern(70)} endorse)?",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"{_BSD_GRANT}{_word_gap_pattern(110)} used to endorse",
    ),
    (
        "bsd-2-clause",
        "redistributions",
        f"{_BSD_GRANT}{_word_gap_pattern(50)} redistributions in binary form must reproduce",
    ),
    ("bsd", "redistribution", _BSD_GRANT),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("isc", "fee", f"{_ISC_GRANT} is hereby granted provided that"),
    ("0bsd", "fee", f"{_ISC_GRANT} is hereby granted the software is provided"),
    (
        "hpnd",
        "fee",
        "distribute this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented you must not claim",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE}",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu general public {_LICENSE} is a free copyleft {_LICENSE} for software",
    ),
    (
        "gpl-2.0",
        "contrast",
        f"by contrast the gnu general public {_LICENSE} is intended to guarantee your freedom",
    ),
    (
        "agpl-3.0",
        "affero",
        f"the gnu affero general public {_LICENSE} is a free copyleft {_LICENSE}",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "artistic-perl",
        "perl",
        "under the same terms as (?:the )?perl (?:5 programming language system )?itself",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "medium",
        f"permits{_word_gap_pattern(1)} {_NC} (?:re ?)?use distribution and reproduction in any medium",
    ),
]

# URLs where licenses are published.
_URL_RULES = [
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl-3.0", "gnu", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("lgpl-3.0", "gnu", f"{_GNU_SITE} lgpl 3 0"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE} lgpl 2 1"),
    ("gpl-3.0", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("gpl-2.0", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gfdl", "gnu", f"{_GNU_SITE} fdl"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?: license)?"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (?:2 clause|license)"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Names that identify a specific license, usually with a version.
_NAME_RULES = [
    ("agpl-3.0-or-later", "affero agpl agplv3 agpl3", f"{_AGPL}3(?: 0)? {_OR_LATER}"),
    ("agpl-3.0", "affero agpl agplv3 agpl3", f"{_AGPL}3(?: 0)?"),
    ("agpl-1.0", "affero agpl agplv1 agpl1", f"{_AGPL}1(?: 0)?"),
    ("lgpl-3.0-or-later", "general lgpl lgplv3 lgpl3", f"{_LGPL}3(?: 0)? {_OR_LATER}"),
    ("lgpl-3.0", "general lgpl lgplv3 lgpl3", f"{_LGPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "general lgpl lgplv2 lgpl2", f"{_LGPL}2 1 {_OR_LATER}"),
    ("lgpl-2.1", "general lgpl lgplv2 lgpl2", f"{_LGPL}2 1"),
    ("lgpl-2.0-or-later", "general lgpl lgplv2 lgpl2", f"{_LGPL}2(?: 0)? {_OR_LATER}"),
    ("lgpl-2.0", "general lgpl lgplv2 lgpl2", f"{_LGPL}2(?: 0)?"),
    ("gpl-3.0-or-later", "general gpl gplv3 gpl3", f"{_GPL}3(?: 0)? {_OR_LATER}"),
    (
        "gpl-3.0",
        "general gpl gplv3 gpl3",
        f"{_GPL}3(?: 0)?|version 3 of the gnu general public {_LICENSE}",
    ),
    ("gpl-2.0-or-later", "general gpl gplv2 gpl2", f"{_GPL}2(?: 0)? {_OR_LATER}"),
    (
        "gpl-2.0",
        "general gpl gplv2 gpl2",
        f"{_GPL}2(?: 0)?|version 2 of the gnu general public {_LICENSE}",
    ),
    ("gpl-1.0-or-later", "general gpl gplv1 gpl1", f"{_GPL}1(?: 0)? {_OR_LATER}"),
    ("gpl-1.0", "general gpl gplv1 gpl1", f"{_GPL}1(?: 0)?"),
    ("gfdl-1.3", "documentation gfdl", f"{_GFDL}1 3"),
    ("gfdl-1.2", "documentation gfdl", f"{_GFDL}1 2"),
    ("gfdl-1.1", "documentation gfdl", f"{_GFDL}1 1"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("cc-by-nc-nd", "cc commons", f"{_BY} (?:{_NC} {_ND}|{_ND} {_NC})"),
    ("cc-by-nc-sa", "cc commons", f"{_BY} (?:{_NC} {_SA}|{_SA} {_NC})"),
    ("cc-by-nc", "cc commons", f"{_BY} {_NC}"),
    ("cc-by-nd", "cc commons", f"{_BY} {_ND}"),
    ("cc-by-sa", "cc commons", f"{_BY} {_SA}"),
    ("cc-by", "cc commons", f"{_BY} (?:{_LICENSE} )?{_VERSION_PREFIX}[1-4] [05]"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc-nd", "commerciale", f"{_BY_NC_FRENCH} pas de modifications?"),
    ("cc-by-nc-sa", "commerciale", f"{_BY_NC_FRENCH} partage dans les mêmes"),
    ("cc-by-nc", "commerciale", f"{_BY_NC_FRENCH}"),
    (
        "cc-by-nd",
        "attribution paternité",
        "(?:attribution|paternité) pas de modifications?",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc-nd",
        "atribución reconocimiento",
        f"{_BY_SPANISH} no ?comercial sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc-sa",
        "atribución reconocimiento",
        f"{_BY_SPANISH} no ?comercial compartir ?igual",
    ),
    ("cc-by-nc", "atribución reconocimiento", f"{_BY_SPANISH} no ?comercial"),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        f"{_BY_SPANISH} sin ?(?:obra ?)?derivadas?",
    ),
    ("cc-by-sa", "atribución reconocimiento", f"{_BY_SPANISH} compartir ?igual"),
    (
        "cc0-1.0",
        "cc0 zero",
        "(?:cc0|(?:cc|creative commons) zero)(?: 1 0)?(?: universal)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?|apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
    ),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}(?: identifier)?|under(?: the)?) apache 2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|{_LICENSE}(?: identifier)? mit 0",
    ),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) {_LICENSE}d?|{_LICENSE}(?: identifier|d under(?: the)?)? mit",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE}(?: identifier)? isc"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?|original bsd {_LICENSE}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("0bsd", "bsd 0bsd", f"0bsd|(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {_LICENSE}|(?:sil )?ofl) {_VERSION_PREFIX}1 1",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl) {_VERSION_PREFIX}2 0",
    ),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan ?psl|mulan permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("bsl-1.0", "boost bsl", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {_LICENSE}|sspl {_VERSION_PREFIX}1",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    ("upl-1.0", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("cpl-1.0", "common cpl", f"common public {_LICENSE}|cpl 1 0"),
    ("cpal-1.0", "attribution cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("qpl-1.0", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl {_LICENSE}"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {_LICENSE}|ms rl {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("unlicense", "unlicense", f"(?:the|under|{_LICENSE}(?: identifier)?) unlicense"),
    ("wtfpl", "wtfpl want", f"wtfpl|do what the [^ ]+ you want to public {_LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    (
        "commons-clause",
        "clause",
        f"commons clause (?:{_LICENSE} condition|restriction)|with (?:the )?commons clause",
    ),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", "open data commons attribution|odc by"),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication (?:and )?{_LICENSE}|odc pddl|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    (
        "ogl-canada",
        "canada",
        f"open government {_LICENSE} canada|licence du gouvernement ouvert canada",
    ),
    (
        "ogl-uk",
        "government ogl",
        f"open government {_LICENSE} {_VERSION_PREFIX}[123] 0|ogl uk",
    ),
    (
        "etalab",
        "ouverte etalab",
        f"licence ouverte (?:open licence|etalab|{_VERSION_PREFIX}[12] 0)|etalab 2 0",
    ),
    ("dl-de-by", "datenlizenz dl", "datenlizenz deutschland namensnennung|dl de by"),
    ("dl-de-zero", "datenlizenz dl", "datenlizenz deutschland zero|dl de zero"),
    (
        "nlod",
        "norwegian nlod",
        f"norwegian {_LICENSE} for open government data|nlod [12] 0",
    ),
    (
        "iodl",
        "italian iodl",
        f"italian open data {_LICENSE}|iodl {_VERSION_PREFIX}[12] 0",
    ),
    ("openrail", "openrail rail", f"openrail|open rail (?:m|{_LICENSE})"),
]

# Unversioned license families and free-form statements that grant or restrict rights.
_FAMILY_RULES = [
    ("agpl", "affero agpl", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)|agpl"),
    (
        "lgpl",
        "general lgpl",
        f"(?:gnu )?(?:lesser|library) (?:gnu )?general public {_LICENSE}|lgpl",
    ),
    (
        "gpl",
        "gnu gpl",
        f"gnu (?:(?:general )?public {_LICENSE}|gpl)|gpl {_LICENSE}d?|under (?:the )?gpl(?! {_VERSION_PREFIX}\\d)",
    ),
    ("gfdl", "documentation gfdl", f"(?:gnu )?free documentation {_LICENSE}|gfdl"),
    ("cc-by", "commons", "creative commons (?:attribution|by)"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|(?:{_LICENSE}|licencia) creative commons",
    ),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl {_LICENSE}d?",
    ),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font ofl", f"(?:sil )?open font {_LICENSE}|sil ofl"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE}",
    ),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("open-government", "government", f"open government {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "(?:work|file|text|image|code|software) is in the public domain|public domain mark",
    ),
    ("public-domain", "known", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "no-copying",
        "reproduced",
        f"no part of this{_word_gap_pattern(4)} may be reproduced",
    ),
    (
        "no-copying",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){_word_gap_pattern(10)} prohibited",
    ),
    ("no-copying", "redistributed", f"may not be{_word_gap_pattern(6)} redistributed"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "research-only",
        "research",
        "for (?:academic |non ?commercial )?research (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        f"not be used (?:to train|for training){_word_gap_pattern(2)} (?:ai|models?)",
    ),
    (
        "no-ai-training",
        "mining",
        "reserved including (?:those |rights )?for text and data mining",
    ),
]

# Generic phrases worth flagging in any context.
_PHRASE_RULES = [
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
]

_RULES_BY_TIER = {
    WORDING: _LICENSE_TEXT_RULES,
    ADDRESS: _URL_RULES,
    NAME: _NAME_RULES,
    FAMILY: _FAMILY_RULES,
    PHRASE: _PHRASE_RULES,
}

SIGNATURES = tuple(
    Signature(*rule, tier, _CONFIDENCE_BY_TIER[tier])
    for tier, rules in _RULES_BY_TIER.items()
    for rule in rules
)
