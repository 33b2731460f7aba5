"""Regex signatures for detecting licences and terms of use.

Patterns are matched against normalised text: lowercase words joined by single spaces, so "CC BY-SA
4.0" becomes "cc by sa 4 0". A signature's keyword is a word that every match must contain.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern that indicates ``label``. When matches overlap, the higher ``priority`` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int


# Match priorities, also used as confidence percentages.
IDENTIFIED = 100
QUOTED = 90
NAMED = 80
MENTIONED = 60
HINTED = 40

_VERSION_PATTERN = r"(?:version |ver |v ?)?"
_LICENSE_PATTERN = r"licen[cs]e"
_PUBLISHED_BY_PATTERN = (
    r"(?:as published by the free software foundation )?(?:either )?"
)
_CC_VERSION_PATTERN = r"(?: [1-4] [05])?"

# Licences identified by version or variant. Each rule is (label, keyword, pattern).
_IDENTIFIER_RULES = [
    (
        "agpl-3.0",
        "affero",
        rf"(?:gnu )?affero general public {_LICENSE_PATTERN} {_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}3",
    ),
    ("agpl-3.0", "agpl", rf"agpl {_VERSION_PATTERN}3(?: 0)?"),
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("agpl-1.0", "agpl", rf"agpl {_VERSION_PATTERN}1(?: 0)?"),
    (
        "lgpl-3.0",
        "lesser",
        rf"(?:gnu )?lesser general public {_LICENSE_PATTERN} {_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}3",
    ),
    (
        "lgpl-2.1",
        "lesser",
        rf"(?:gnu )?lesser general public {_LICENSE_PATTERN} {_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}2 1",
    ),
    (
        "lgpl-2.0",
        "library",
        rf"(?:gnu )?library general public {_LICENSE_PATTERN} {_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}2",
    ),
    ("lgpl-3.0", "lgpl", rf"lgpl {_VERSION_PATTERN}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"lgpl {_VERSION_PATTERN}2 1"),
    ("lgpl-2.0", "lgpl", rf"lgpl {_VERSION_PATTERN}2(?: 0)?"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-2.0", "lgplv2", r"lgplv2"),
    (
        "gpl-3.0",
        "gnu",
        rf"gnu general public {_LICENSE_PATTERN} (?:gpl )?{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}3",
    ),
    (
        "gpl-2.0",
        "gnu",
        rf"gnu general public {_LICENSE_PATTERN} (?:gpl )?{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}2",
    ),
    (
        "gpl-1.0",
        "gnu",
        rf"gnu general public {_LICENSE_PATTERN} (?:gpl )?{_PUBLISHED_BY_PATTERN}{_VERSION_PATTERN}1",
    ),
    ("gpl-3.0", "gnu", rf"version 3 of the gnu general public {_LICENSE_PATTERN}"),
    ("gpl-2.0", "gnu", rf"version 2 of the gnu general public {_LICENSE_PATTERN}"),
    ("gpl-3.0", "gpl", rf"gpl {_VERSION_PATTERN}3(?: 0)?"),
    ("gpl-2.0", "gpl", rf"gpl {_VERSION_PATTERN}2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    (
        "gfdl-1.3",
        "gnu",
        rf"gnu free documentation {_LICENSE_PATTERN} {_VERSION_PATTERN}1 3",
    ),
    (
        "gfdl-1.2",
        "gnu",
        rf"gnu free documentation {_LICENSE_PATTERN} {_VERSION_PATTERN}1 2",
    ),
    ("gfdl-1.3", "gfdl", rf"gfdl {_VERSION_PATTERN}1 3"),
    ("gfdl-1.2", "gfdl", rf"gfdl {_VERSION_PATTERN}1 2"),
    (
        "apache-2.0",
        "apache",
        rf"apache (?:software )?{_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
    ),
    (
        "apache-1.1",
        "apache",
        rf"apache (?:software )?{_LICENSE_PATTERN} {_VERSION_PATTERN}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        rf"apache {_VERSION_PATTERN}2(?: 0)? {_LICENSE_PATTERN}d?",
    ),
    ("apache-2.0", "apache", rf"(?:{_LICENSE_PATTERN}|identifier|under) apache 2 0"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("mit", "spdx", r"spdx license identifier mit"),
    ("mit", "opensource", r"opensource org licenses? mit"),
    ("mit-0", "spdx", r"spdx license identifier mit 0"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", r"bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-2-clause", "bsd", rf"simplified bsd {_LICENSE_PATTERN}"),
    ("bsd-3-clause", "bsd", rf"(?:new|modified|revised) bsd {_LICENSE_PATTERN}"),
    ("bsd-4-clause", "bsd", rf"(?:original|old) bsd {_LICENSE_PATTERN}"),
    ("bsd-2-clause", "freebsd", rf"freebsd {_LICENSE_PATTERN}"),
    ("0bsd", "bsd", r"bsd zero clause|zero clause bsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
    (
        "mpl-2.0",
        "mozilla",
        rf"mozilla public {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla", rf"mozilla public {_LICENSE_PATTERN} {_VERSION_PATTERN}1 1"),
    ("mpl-2.0", "mpl", rf"mpl {_VERSION_PATTERN}2(?: 0)?"),
    ("mpl-1.1", "mpl", rf"mpl {_VERSION_PATTERN}1 1"),
    (
        "epl-2.0",
        "eclipse",
        rf"eclipse public {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse",
        rf"eclipse public {_LICENSE_PATTERN} {_VERSION_PATTERN}1(?: 0)?",
    ),
    ("epl-2.0", "epl", rf"epl {_VERSION_PATTERN}2 0"),
    ("epl-1.0", "epl", rf"epl (?:{_VERSION_PATTERN}1 0|v10)"),
    ("cddl-1.0", "cddl", rf"cddl {_VERSION_PATTERN}1 0"),
    ("cddl-1.1", "cddl", rf"cddl {_VERSION_PATTERN}1 1"),
    ("eupl-1.2", "eupl", rf"eupl {_VERSION_PATTERN}1 2"),
    ("eupl-1.1", "eupl", rf"eupl {_VERSION_PATTERN}1 1"),
    (
        "artistic-2.0",
        "artistic",
        rf"artistic (?:{_LICENSE_PATTERN} )?{_VERSION_PATTERN}2 0",
    ),
    (
        "artistic-1.0",
        "artistic",
        rf"artistic (?:{_LICENSE_PATTERN} )?{_VERSION_PATTERN}1 0",
    ),
    (
        "bsl-1.0",
        "boost",
        rf"boost software {_LICENSE_PATTERN}(?: {_VERSION_PATTERN}1 0)?",
    ),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("afl-3.0", "afl", rf"afl {_VERSION_PATTERN}3 0"),
    ("osl-3.0", "osl", rf"osl {_VERSION_PATTERN}3 0"),
    ("ofl-1.1", "ofl", rf"ofl {_VERSION_PATTERN}1 1"),
    (
        "ofl-1.1",
        "font",
        rf"(?:sil )?open font {_LICENSE_PATTERN} {_VERSION_PATTERN}1 1",
    ),
    ("lppl-1.3", "lppl", rf"lppl {_VERSION_PATTERN}1 3[abc]?"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("cecill-2.1", "cecill", rf"cecill {_VERSION_PATTERN}2 1"),
    (
        "elastic-2.0",
        "elastic",
        rf"elastic {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
    ),
    ("cc-by-nc-nd", "cc", rf"cc by nc nd{_CC_VERSION_PATTERN}"),
    ("cc-by-nc-sa", "cc", rf"cc by nc sa{_CC_VERSION_PATTERN}"),
    ("cc-by-nc", "cc", rf"cc by nc{_CC_VERSION_PATTERN}"),
    ("cc-by-nd", "cc", rf"cc by nd{_CC_VERSION_PATTERN}"),
    ("cc-by-sa", "cc", rf"cc by sa{_CC_VERSION_PATTERN}"),
    ("cc-by", "cc", r"cc by [1-4] [05]"),
    (
        "cc-by-nc-nd",
        "attribution",
        r"attribution non ?commercial no ?deriv(?:s|atives?)",
    ),
    ("cc-by-nc-sa", "attribution", r"attribution non ?commercial share ?alike"),
    ("cc-by-nc", "attribution", r"attribution non ?commercial"),
    ("cc-by-nd", "attribution", r"attribution no ?deriv(?:s|atives?)"),
    ("cc-by-sa", "attribution", r"attribution share ?alike"),
    (
        "cc-by",
        "attribution",
        r"attribution [1-4] [05] (?:international|unported|generic)",
    ),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    (
        "cc-by-sa",
        "namensnennung",
        r"namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        r"namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    ("cc-by-nd", "namensnennung", r"namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "partage", r"attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", r"attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", "modification", r"attribution pas de modification"),
    ("cc-by-sa", "atribución", r"atribución compartir ?igual"),
    ("cc-by-nc", "atribución", r"atribución no ?comercial"),
    ("cc-by-nd", "atribución", r"atribución sin ?derivadas"),
]

# Excerpts from the licence texts.
_QUOTATION_RULES = [
    (
        "mit",
        "hereby",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        r"notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        r"hereby granted free of charge to any person or organization obtaining",
    ),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,16}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        r"all advertising materials mentioning features or use of",
    ),
    (
        "isc",
        "fee",
        r"distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "zlib",
        "misrepresented",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "apache-2.0",
        "apache",
        r"licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        r"terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("gfdl", "invariant", r"with no invariant sections(?: with)? no front cover texts"),
    (
        "gpl-3.0",
        "copyleft",
        r"is a free copyleft license for software and other kinds of works",
    ),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", r"has waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", r"you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", r"the software shall be used for good not evil"),
    (
        "postgresql",
        "fee",
        r"for any purpose without fee and without a written agreement",
    ),
    ("blessing", "blessing", r"in place of a legal notice here is a blessing"),
    ("artistic", "perl", r"under the same terms as perl(?: 5)? itself"),
    ("ofl", "font", r"with reserved font names?"),
    (
        "fsfap",
        "royalty",
        r"are permitted in any medium without royalty provided the copyright",
    ),
]

# Licence names, regardless of version.
_NAME_RULES = [
    ("agpl", "affero", rf"(?:gnu )?affero (?:general public {_LICENSE_PATTERN}|gpl)"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lesser", rf"(?:gnu )?lesser (?:general public {_LICENSE_PATTERN}|gpl)"),
    ("lgpl", "library", rf"(?:gnu )?library general public {_LICENSE_PATTERN}"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "gnu", r"gnu (?:general public licence|public licen[cs]e|gpl)"),
    ("gpl", "gpl", rf"under (?:the )?gpl|gpl {_LICENSE_PATTERN}d?"),
    ("gpl", "gnu", r"licence publique générale gnu"),
    ("gpl", "gnu", r"licencia pública general (?:de )?gnu"),
    ("gpl", "gnu", r"allgemeinen? öffentlichen? gnu lizenz"),
    ("gfdl", "gnu", rf"gnu (?:free documentation {_LICENSE_PATTERN}|fdl)"),
    ("gfdl", "gfdl", r"gfdl"),
    ("classpath-exception", "classpath", r"classpath exception"),
    ("llvm-exception", "llvm", r"llvm exceptions?"),
    ("gcc-exception", "gcc", r"gcc runtime library exception"),
    ("apache", "apache", rf"apache (?:software {_LICENSE_PATTERN}|licence|lizenz)"),
    ("mit", "licence", r"mit licence|licence mit"),
    ("mit", "licensed", r"mit licensed|licensed under mit"),
    ("mit", "lizenz", r"unter der mit lizenz"),
    ("mit", "licencia", r"licencia mit"),
    ("mit", "expat", rf"expat {_LICENSE_PATTERN}"),
    ("x11", "x11", rf"x11 {_LICENSE_PATTERN}"),
    ("bsd", "bsd", rf"bsd (?:style |like )?{_LICENSE_PATTERN}d?"),
    ("isc", "isc", rf"isc {_LICENSE_PATTERN}d?"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{_LICENSE_PATTERN}"),
    ("mpl", "mozilla", rf"mozilla public {_LICENSE_PATTERN}"),
    ("npl", "netscape", rf"netscape public {_LICENSE_PATTERN}"),
    ("epl", "eclipse", rf"eclipse public {_LICENSE_PATTERN}"),
    ("edl", "eclipse", rf"eclipse distribution {_LICENSE_PATTERN}"),
    ("cpl", "common", rf"common public {_LICENSE_PATTERN}"),
    ("cpal", "attribution", rf"common public attribution {_LICENSE_PATTERN}"),
    (
        "cddl",
        "distribution",
        rf"common development and distribution {_LICENSE_PATTERN}",
    ),
    ("eupl", "european", rf"european union public {_LICENSE_PATTERN}"),
    ("cecill", "cecill", r"cecill"),
    ("artistic", "artistic", rf"(?:perl|under the) artistic {_LICENSE_PATTERN}"),
    ("afl", "academic", rf"academic free {_LICENSE_PATTERN}"),
    ("osl", "software", rf"open software {_LICENSE_PATTERN}"),
    ("ecl", "educational", rf"educational community {_LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", rf"microsoft (?:public|permissive) {_LICENSE_PATTERN}"),
    ("ms-rl", "microsoft", rf"microsoft reciprocal {_LICENSE_PATTERN}"),
    ("apsl", "apple", rf"apple public source {_LICENSE_PATTERN}"),
    ("ipl", "ibm", rf"ibm public {_LICENSE_PATTERN}"),
    ("spl", "sun", rf"sun public {_LICENSE_PATTERN}"),
    ("lpl", "lucent", rf"lucent public {_LICENSE_PATTERN}"),
    ("qpl", "q", rf"q public {_LICENSE_PATTERN}"),
    ("rpl", "reciprocal", rf"reciprocal public {_LICENSE_PATTERN}"),
    ("zpl", "zope", rf"zope public {_LICENSE_PATTERN}"),
    ("erlpl", "erlang", rf"erlang public {_LICENSE_PATTERN}"),
    ("upl", "permissive", rf"universal permissive {_LICENSE_PATTERN}"),
    ("ncsa", "ncsa", rf"ncsa open source {_LICENSE_PATTERN}"),
    ("nasa", "nasa", r"nasa open source agreement"),
    ("psf", "python", rf"python software foundation {_LICENSE_PATTERN}"),
    ("psf", "psf", rf"psf {_LICENSE_PATTERN}"),
    ("php", "php", rf"the php {_LICENSE_PATTERN}"),
    ("ruby", "ruby", rf"the ruby {_LICENSE_PATTERN}"),
    ("vim", "vim", rf"vim {_LICENSE_PATTERN}"),
    ("curl", "curl", rf"curl {_LICENSE_PATTERN}"),
    ("postgresql", "postgresql", rf"postgresql {_LICENSE_PATTERN}"),
    ("openssl", "openssl", rf"openssl {_LICENSE_PATTERN}"),
    ("openldap", "openldap", rf"openldap public {_LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", rf"sleepycat (?:public )?{_LICENSE_PATTERN}"),
    ("freetype", "freetype", rf"freetype (?:project )?{_LICENSE_PATTERN}"),
    ("wxwindows", "wxwindows", rf"wxwindows (?:library )?{_LICENSE_PATTERN}"),
    ("unicode", "unicode", rf"unicode (?:inc )?{_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        rf"w3c (?:software|document)(?: notice and| and document)? {_LICENSE_PATTERN}",
    ),
    ("lppl", "latex", rf"latex project public {_LICENSE_PATTERN}"),
    ("ofl", "font", rf"(?:sil )?open font {_LICENSE_PATTERN}"),
    ("ufl", "ubuntu", rf"ubuntu font {_LICENSE_PATTERN}"),
    ("mulan-psl", "mulan", rf"mulan (?:psl|permissive software {_LICENSE_PATTERN})"),
    ("blue-oak", "oak", rf"blue oak model {_LICENSE_PATTERN}"),
    ("cern-ohl", "cern", rf"cern (?:ohl|open hardware {_LICENSE_PATTERN})"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beerware", r"beerware"),
    ("sspl", "server", rf"server side public {_LICENSE_PATTERN}"),
    ("busl", "business", rf"business source {_LICENSE_PATTERN}"),
    ("fsl", "functional", rf"functional source {_LICENSE_PATTERN}"),
    ("elastic", "elastic", rf"elastic {_LICENSE_PATTERN}"),
    ("commons-clause", "clause", r"commons clause"),
    (
        "polyform",
        "polyform",
        r"polyform (?:noncommercial|small business|shield|strict|perimeter)",
    ),
    ("prosperity", "prosperity", rf"prosperity public {_LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", rf"hippocratic {_LICENSE_PATTERN}"),
    ("openrail", "openrail", r"openrail(?: m)?"),
    ("openrail", "responsible", rf"responsible ai {_LICENSE_PATTERN}"),
    ("odbl", "database", rf"open database {_LICENSE_PATTERN}"),
    ("odbl", "odbl", r"odbl"),
    ("odc-by", "commons", rf"open data commons attribution {_LICENSE_PATTERN}"),
    ("odc-by", "odc", r"odc by"),
    ("pddl", "dedication", rf"public domain dedication and {_LICENSE_PATTERN}"),
    ("cdla", "community", rf"community data {_LICENSE_PATTERN} agreement"),
    ("cdla", "cdla", r"cdla (?:permissive|sharing)"),
    ("ogl", "government", rf"open government {_LICENSE_PATTERN}"),
    ("opl-uk", "parliament", rf"open parliament {_LICENSE_PATTERN}"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("nlod", "norwegian", rf"norwegian {_LICENSE_PATTERN} for open government data"),
    ("free-art", "art", rf"free art {_LICENSE_PATTERN}|licence art libre"),
    ("open-publication", "publication", rf"open publication {_LICENSE_PATTERN}"),
    ("open-game", "game", rf"open game {_LICENSE_PATTERN}"),
    ("gutenberg", "gutenberg", rf"project gutenberg (?:tm )?{_LICENSE_PATTERN}"),
    ("cc-by", "commons", r"creative commons (?:attribution|namensnennung|atribución)"),
    ("cc0", "zero", r"(?:creative commons|cc) zero"),
    ("public-domain", "domain", r"public domain (?:mark|dedication)"),
]

# Literal phrases that are counted at every occurrence, even inside a more specific match.
_BASE_PHRASE_RULES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
]

# Rights statements that do not name a specific licence.
_HINT_RULES = [
    ("all-rights-reserved", "reserved", r"all rights (?:are )?reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        r"alle rechte (?:sind |bleiben )?vorbehalten",
    ),
    (
        "all-rights-reserved",
        "droits",
        r"tous (?:les )?droits (?:sont )?r[éeÉ]serv[éeÉ]s",
    ),
    ("all-rights-reserved", "derechos", r"todos los derechos (?:están )?reservados"),
    ("all-rights-reserved", "diritti", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("creative-commons", "commons", r"creative commons"),
    ("creative-commons", "reserved", r"some rights reserved"),
    (
        "public-domain",
        "domain",
        r"(?:is in|placed in|released into|dedicated to) the public domain",
    ),
    ("public-domain", "domaine", r"dans le domaine public"),
    ("public-domain", "dominio", r"(?:es de|en el) dominio público"),
    ("public-domain", "gemeinfrei", r"gemeinfrei"),
    ("public-domain", "restrictions", r"no known copyright restrictions"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
    ("copyright", "crown", r"crown copyright"),
    ("copyright", "urheberrechtlich", r"urheberrechtlich geschützt"),
    (
        "proprietary",
        "proprietary",
        r"proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", rf"end user {_LICENSE_PATTERN} agreement"),
    (
        "no-redistribution",
        "prohibited",
        r"(?:copying|reproduction) (?:\S+ ){0,8}prohibited",
    ),
    ("no-redistribution", "reproduced", r"no part of this \S+ may be reproduced"),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,6}redistributed"),
    ("no-redistribution", "interdite", r"reproduction (?:\S+ ){0,6}interdite"),
    ("no-redistribution", "prohibida", r"prohibida (?:su|la) reproducción"),
    ("no-redistribution", "nachdruck", r"nachdruck (?:\S+ ){0,4}verboten"),
    (
        "non-commercial",
        "commercial",
        r"non commercial (?:use|purposes) only|not for commercial use",
    ),
    (
        "non-commercial",
        "only",
        r"for (?:personal|research|educational) (?:use|purposes) only",
    ),
    ("no-training", "train", r"(?:may|must) not be used to train"),
    (
        "no-training",
        "mining",
        r"text and data mining (?:\S+ ){0,6}(?:reserved|prohibited)",
    ),
]

BASE_SIGNATURES = tuple(Signature(*rule, MENTIONED) for rule in _BASE_PHRASE_RULES)

# Order matters: when priority and match length are tied, the earlier signature wins.
SIGNATURES = (
    *(Signature(*rule, IDENTIFIED) for rule in _IDENTIFIER_RULES),
    *(Signature(*rule, QUOTED) for rule in _QUOTATION_RULES),
    *(Signature(*rule, NAMED) for rule in _NAME_RULES),
    *BASE_SIGNATURES,
    *(Signature(*rule, HINTED) for rule in _HINT_RULES),
)
