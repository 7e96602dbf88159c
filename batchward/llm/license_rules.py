"""Pattern rules for licence detection.

A pattern is matched against whole lower-cased words joined by single spaces, so "GPL-2.0+" becomes
``gpl 2 0``. Its keyword is a word that every match contains. Labels follow lower-cased SPDX
identifiers where available.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A licence detection rule. Its ``confidence``, from 0 to 1, also sets its priority."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def _build_rules(
    confidence: float, *signatures: tuple[str, str, str]
) -> tuple[Rule, ...]:
    return tuple(Rule(*signature, confidence) for signature in signatures)


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_WORD_GAP = "(?:[^ ]+ ){0,12}?"
_USE_COPY = "permission to use copy modify"

# Generic names of the four most common licence families.
FAMILY_NAMES = _build_rules(
    0.6,
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

# Phrases unique to the text of a single licence.
_LICENSE_TEXTS = _build_rules(
    0.98,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "modify",
        f"{_USE_COPY} and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "hpnd",
        "supporting",
        "and this permission notice appear in supporting documentation",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {_WORD_GAP}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "appendix",
        f"appendix how to apply the apache {_LICENSE} to your work",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu {_GPL} is a free copyleft {_LICENSE} for software",
    ),
    (
        "gpl-2.0",
        "gnu",
        f"the gnu {_GPL} is intended to guarantee your freedom to share and change",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"this {_LICENSE} the lesser {_GPL} applies to some specially designated",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl (?:5 )?(?:[a-z]+ ){0,3}itself",
    ),
    ("php", "php", "this product includes php software freely available from"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
)

# URLs where licences are published.
_LICENSE_URLS = _build_rules(
    0.95,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
)

# Names that identify both the licence and its version.
_VERSIONED_NAMES = _build_rules(
    0.9,
    ("gpl-1.0", "general", f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?(?: only)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {_OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {_OR_LATER}"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 1)?(?: {_OR_LATER})?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
    ),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 0"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl) {_FSF}{_VERSION_PREFIX}3(?: 0)?(?: {_OR_LATER})?",
    ),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}(?: identifier)?|under(?: the)?) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"(?:{_LICENSE}|identifier|under the) epl 1 0"),
    ("epl-2.0", "epl", f"(?:{_LICENSE}|identifier|under the) epl 2 0"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("mit", "spdx", "spdx license identifier mit(?! 0 )"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|(?:{_LICENSE}|identifier) mit 0|mit 0 {_LICENSE}",
    ),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}(?: {_VERSION_PREFIX}1)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("odbl-1.0", "database", f"(?:open data commons )?open database {_LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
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
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence )?{_VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland[ –]+namensnennung[ –]+{_VERSION_PREFIX}2 0",
    ),
)

# Unversioned licence and family names.
_NAMES = _build_rules(
    0.7,
    ("gpl", "gnu", f"gnu (?:gpl|public {_LICENSE}|general public licence)"),
    ("gpl", "gpl", f"under (?:the )?(?:terms of the )?gpl|gpl {_LICENSE}d?"),
    ("gpl", "publique", "licence publique g[ée]n[ée]rale gnu"),
    ("gpl", "licencia", "licencia p[úu]blica general (?:de )?gnu"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|lizenz)|licen(?:ce|cia) apache",
    ),
    (
        "mit",
        "mit",
        f"mit (?:licence|{_LICENSE}d|(?:style|x11) {_LICENSE})|licen(?:[sc]e|cia) mit",
    ),
    ("mit", "lizenz", "(?:der|die) mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    (
        "bsd",
        "bsd",
        f"bsd (?:style |like )?(?:{_LICENSE}d?|lizenz)|licen(?:[sc]e|cia) bsd",
    ),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "union", f"european union public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("artistic", "artistic", f"(?:under the|perl|clarified) artistic {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    ("ruby", "ruby", f"the ruby {_LICENSE}"),
    ("vim", "vim", f"the vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", f"(?:the|identifier|{_LICENSE}) unlicense"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|perimeter)",
    ),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
)

# Rights statements that do not name a specific licence.
_STATEMENTS = _build_rules(
    0.5,
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "reproduced", f"no part of this {_WORD_GAP}may be reproduced"),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|use) {_WORD_GAP}prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial",
        "for (?:personal )?non commercial (?:use|purposes) only",
    ),
    (
        "no-training",
        "train",
        "may not be used to train (?:ai|artificial intelligence|machine)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software) is in the public domain",
    ),
    (
        "creative-commons",
        "commons",
        f"creative commons {_LICENSE}|licen(?:ce|cia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
)

# Creative Commons condition codes and the patterns for their full names.
_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = " no ?deriv(?:s|atives|ative works)"
_CONDITIONS = {
    "by": "",
    "by sa": _SHARE_ALIKE,
    "by nd": _NO_DERIVATIVES,
    "by nc": _NON_COMMERCIAL,
    "by nc sa": _NON_COMMERCIAL + _SHARE_ALIKE,
    "by nc nd": _NON_COMMERCIAL + _NO_DERIVATIVES,
}


def _build_creative_commons_rules(code: str, version: str | None) -> tuple[Rule, ...]:
    label = "-".join(filter(None, ["cc", *code.split(), version]))
    version_suffix = f" {_VERSION_PREFIX}{version.replace('.', ' ')}" if version else ""
    name_pattern = (
        f"(?:creative commons attribution{_CONDITIONS[code]}|creative commons {code})"
    )
    signatures = [
        (label, "commons", f"{name_pattern}(?: {_LICENSE})?{version_suffix}"),
        (
            label,
            "creativecommons",
            f"creativecommons org licenses {code}{version_suffix}",
        ),
    ]
    if label != "cc-by":
        signatures.append((label, "cc", f"cc {code}{version_suffix}"))
    return _build_rules(0.9 if version else 0.7, *signatures)


_CREATIVE_COMMONS = tuple(
    rule
    for code in _CONDITIONS
    for version in (None, "2.0", "2.5", "3.0", "4.0")
    for rule in _build_creative_commons_rules(code, version)
)

RULES = (
    *_LICENSE_TEXTS,
    *_LICENSE_URLS,
    *_VERSIONED_NAMES,
    *_CREATIVE_COMMONS,
    *_NAMES,
    *FAMILY_NAMES,
    *_STATEMENTS,
)
