"""Signatures of software and content licenses: one row for each license, from which the rules are made.

All patterns are matched against a text's words in lower case, joined by single spaces, so punctuation never
matters: "GPL-2.0-or-later" reads "gpl 2 0 or later".
"""

from __future__ import annotations

import re
from typing import NamedTuple


class License(NamedTuple):
    """How a license shows in texts; an empty pattern stands for none."""

    label: str
    #: A word that every one of the patterns contains.
    keyword: str
    #: The license's full name, with its version if it has several.
    name: str
    #: Its address on the web, without `http` and `www`.
    address: str = ""
    #: A sentence that only its text or its standard notice has.
    wording: str = ""


class Signature(NamedTuple):
    """One pattern; matches of a smaller rank win over others that lie inside them."""

    label: str
    keyword: str
    pattern: str
    rank: int


#: Ranks, best first, with how sure a match of each makes its label.
WORDING, ADDRESS, NAME, MENTION = range(4)
SURENESS = (1.0, 0.9, 0.8, 0.5)

V1, V2, V3, V4 = (rf"(?:version |v |v)?{n}(?: 0)?" for n in "1234")
LICENSE = "licen[cs]e"

LICENSES = (
    License("mit", "mit", f"(?:the )?mit(?: x11| expat)? {LICENSE}", f"opensource org {LICENSE}s mit(?: {LICENSE})?"),
    License("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
            wording="the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    License("mit-0", "mit", f"mit no attribution(?: {LICENSE})?", "github com aws mit 0"),
    License("isc", "isc", f"isc {LICENSE}", f"opensource org {LICENSE}s isc"),
    License("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    License("0bsd", "bsd", f"(?:zero clause|0 clause) bsd(?: {LICENSE})?"),
    License("bsd-2-clause", "bsd", f"(?:2 clause|two clause|simplified|freebsd) bsd {LICENSE}|bsd 2 clause(?: {LICENSE})?", f"opensource org {LICENSE}s bsd 2 clause"),
    License("bsd-2-clause", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    License("bsd-3-clause", "bsd", f"(?:3 clause|three clause|new|revised|modified) bsd {LICENSE}|bsd 3 clause(?: {LICENSE})?", f"opensource org {LICENSE}s bsd 3 clause"),
    License("bsd-3-clause", "endorse", "neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software"),
    License("bsd-4-clause", "bsd", f"(?:4 clause|four clause|original) bsd {LICENSE}|bsd 4 clause(?: {LICENSE})?"),
    License("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledg?ement"),
    License("apache-1.1", "apache", f"apache software {LICENSE} {V1} 1|apache {LICENSE} (?:version |v )?1 1", f"apache org {LICENSE}s {LICENSE} 1 1"),
    License("apache-2.0", "apache", f"apache(?: software)? {LICENSE} {V2}|apache {V2}", f"apache org {LICENSE}s {LICENSE} 2 0(?: txt| html)?",
            f"licensed under the apache {LICENSE} version 2 0"),
    License("gpl-1.0", "general", f"(?:gnu )?general public {LICENSE} {V1}"),
    License("gpl-2.0", "general", f"(?:gnu )?general public {LICENSE} {V2}",
            wording=f"gnu general public {LICENSE} as published by the free software foundation (?:either )?version 2(?: of the {LICENSE})?"),
    License("gpl-2.0", "gpl", f"gnu gpl {V2}|gpl {V2}(?: only| or later)?", f"gnu org {LICENSE}s (?:old {LICENSE}s )?gpl 2 0(?: html| txt)?"),
    License("gpl-3.0", "general", f"(?:gnu )?general public {LICENSE} {V3}",
            wording=f"gnu general public {LICENSE} as published by the free software foundation (?:either )?version 3(?: of the {LICENSE})?"),
    License("gpl-3.0", "gpl", f"gnu gpl {V3}|gpl {V3}(?: only| or later)?", f"gnu org {LICENSE}s gpl 3 0(?: html| txt)?"),
    License("gpl-2.0", "gplv2", "gplv2"),
    License("gpl-3.0", "gplv3", "gplv3"),
    License("lgpl-2.0", "library", f"gnu library general public {LICENSE}(?: {V2})?"),
    License("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public {LICENSE} (?:version |v )?2 1"),
    License("lgpl-2.1", "lgpl", "lgpl (?:version |v )?2 1(?: only| or later)?", f"gnu org {LICENSE}s (?:old {LICENSE}s )?lgpl 2 1(?: html| txt)?"),
    License("lgpl-3.0", "lesser", f"(?:gnu )?lesser general public {LICENSE} {V3}"),
    License("lgpl-3.0", "lgpl", f"lgpl {V3}(?: only| or later)?", f"gnu org {LICENSE}s lgpl 3 0(?: html| txt)?"),
    License("agpl-3.0", "affero", f"(?:gnu )?affero general public {LICENSE}(?: {V3})?"),
    License("agpl-3.0", "agpl", f"(?:gnu )?agpl {V3}(?: only| or later)?", f"gnu org {LICENSE}s agpl 3 0(?: html| txt)?"),
    License("gfdl-1.3", "documentation", f"gnu free documentation {LICENSE}(?: (?:version |v )?1 [123])?"),
    License("mpl-1.1", "mozilla", f"mozilla public {LICENSE} (?:version |v )?1 1", "mozilla org mpl mpl 1 1(?: html| txt)?"),
    License("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {V2}|(?:the )?mozilla public {LICENSE} v 2 0", "mozilla org (?:en us )?mpl 2 0(?: txt)?",
            f"this source code form is subject to the terms of the mozilla public {LICENSE} v 2 0"),
    License("epl-1.0", "eclipse", f"eclipse public {LICENSE} {V1}", "eclipse org legal epl v10(?: html)?"),
    License("epl-2.0", "eclipse", f"eclipse public {LICENSE} {V2}", "eclipse org legal epl (?:v20|2 0)(?: html)?"),
    License("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}(?: {V1})?", "eclipse org org documents edl v10(?: php| html)?"),
    License("cddl-1.0", "development", f"common development and distribution {LICENSE} {V1}"),
    License("cddl-1.1", "development", f"common development and distribution {LICENSE} (?:version |v )?1 1"),
    License("cpl-1.0", "common", f"common public {LICENSE}(?: {V1})?"),
    License("ipl-1.0", "ibm", f"ibm public {LICENSE}(?: {V1})?"),
    License("eupl-1.1", "european", f"european union public {LICENSE} (?:version |v )?1 1"),
    License("eupl-1.2", "european", f"european union public {LICENSE} (?:version |v )?1 2"),
    License("osl-3.0", "open", f"open software {LICENSE} {V3}"),
    License("afl-3.0", "academic", f"academic free {LICENSE} {V3}"),
    License("artistic-1.0", "artistic", f"(?:the )?artistic {LICENSE} {V1}"),
    License("artistic-2.0", "artistic", f"(?:the )?artistic {LICENSE} {V2}", f"opensource org {LICENSE}s artistic {LICENSE} 2 0"),
    License("bsl-1.0", "boost", f"boost software {LICENSE}(?: {V1})?", f"boost org {LICENSE} 1 0 txt", f"distributed under the boost software {LICENSE} version 1 0"),
    License("busl-1.1", "business", f"business source {LICENSE}(?: (?:version |v )?1 1)?", wording=f"use of this software is governed by the business source {LICENSE}"),
    License("busl-1.1", "bsl11", "", "mariadb com bsl11"),
    License("elastic-2.0", "elastic", f"elastic {LICENSE} {V2}", f"elastic co licensing elastic {LICENSE}"),
    License("sspl-1.0", "server", f"server side public {LICENSE}(?: {V1})?"),
    License("unlicense", "unlicense", "(?:the )?unlicense", "unlicense org"),
    License("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    License("wtfpl", "wtfpl", "(?:the )?wtfpl(?: v2| version 2)?", "wtfpl net"),
    License("zlib", "zlib", f"zlib(?: libpng)? {LICENSE}", f"zlib net zlib {LICENSE} html"),
    License("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    License("libpng", "libpng", f"libpng {LICENSE}(?: version 2)?", f"libpng org pub png src libpng {LICENSE} txt"),
    License("ofl-1.1", "sil", f"sil open font {LICENSE}(?: (?:version |v )?1 1)?", "scripts sil org ofl", f"licensed under the sil open font {LICENSE} version 1 1"),
    License("psf-2.0", "python", f"python software foundation {LICENSE}(?: {V2})?", f"docs python org 3 {LICENSE} html"),
    License("ruby", "ruby", f"ruby {LICENSE}|ruby s {LICENSE}", f"ruby lang org en about {LICENSE} txt"),
    License("php-3.01", "php", f"php {LICENSE}(?: (?:version |v )?3 01)?", f"php net {LICENSE} 3 01 txt", f"subject to version 3 01 of the php {LICENSE}"),
    License("postgresql", "postgresql", f"postgresql {LICENSE}", f"postgresql org about {LICENSE}"),
    License("openssl", "openssl", f"openssl {LICENSE}", f"openssl org source {LICENSE} html", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    License("curl", "curl", f"curl {LICENSE}", "curl se docs copyright html"),
    License("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {LICENSE}|ncsa {LICENSE}", f"opensource org {LICENSE}s ncsa"),
    License("w3c", "w3c", f"w3c software(?: and document)?(?: notice and)? {LICENSE}"),
    License("ms-pl", "microsoft", f"microsoft public {LICENSE}(?: ms pl)?"),
    License("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}(?: ms rl)?"),
    License("apsl-2.0", "apple", f"apple public source {LICENSE}(?: {V2})?", "opensource apple com apsl"),
    License("upl-1.0", "universal", f"universal permissive {LICENSE}(?: {V1})?"),
    License("cecill-2.1", "cecill", f"cecill(?: free software)? {LICENSE}(?: agreement)?(?: (?:version |v )?2 1)?|{LICENSE} cecill", "cecill info"),
    License("mulan-2.0", "mulan", f"mulan (?:permissive software|psl) {LICENSE}(?: {V2})?|mulan psl v2"),
    License("mulan-2.0", "mulanpsl2", "", f"{LICENSE} coscl org cn mulanpsl2"),
    License("vim", "vim", f"vim {LICENSE}"),
    License("tcl", "tcl", f"tcl tk {LICENSE}|tcl {LICENSE}", f"tcl tk software tcltk {LICENSE} html"),
    License("x11", "x11", f"x11 {LICENSE}"),
    License("json", "evil", "the software shall be used for good not evil"),
    License("beerware", "beerware", f"beerware(?: {LICENSE})?"),
    License("beerware", "beer", f"beer ware {LICENSE}"),
    License("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    License("cc0-1.0", "zero", "creative commons zero(?: v1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0"),
    License("cc-by-4.0", "attribution", f"creative commons attribution {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-4.0", "cc", "cc by 4 0"),
    License("cc-by-4.0", "creativecommons", f"creativecommons org {LICENSE}s by 4 0"),
    License("cc-by-3.0", "attribution", f"creative commons attribution {V3}(?: unported)?(?: {LICENSE})?"),
    License("cc-by-3.0", "cc", "cc by 3 0"),
    License("cc-by-3.0", "creativecommons", f"creativecommons org {LICENSE}s by 3 0"),
    License("cc-by-sa-4.0", "sharealike", f"creative commons attribution sharealike {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    License("cc-by-sa-4.0", "creativecommons", f"creativecommons org {LICENSE}s by sa 4 0"),
    License("cc-by-sa-3.0", "sharealike", f"creative commons attribution sharealike {V3}(?: unported)?(?: {LICENSE})?"),
    License("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    License("cc-by-sa-3.0", "creativecommons", f"creativecommons org {LICENSE}s by sa 3 0"),
    License("cc-by-nc-4.0", "noncommercial", f"creative commons attribution noncommercial {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    License("cc-by-nc-4.0", "creativecommons", f"creativecommons org {LICENSE}s by nc 4 0"),
    License("cc-by-nc-3.0", "cc", "cc by nc 3 0"),
    License("cc-by-nc-sa-4.0", "noncommercial", f"creative commons attribution noncommercial sharealike {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    License("cc-by-nc-sa-4.0", "creativecommons", f"creativecommons org {LICENSE}s by nc sa 4 0"),
    License("cc-by-nc-nd-4.0", "noderivatives", f"creative commons attribution noncommercial noderivatives {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    License("cc-by-nc-nd-4.0", "creativecommons", f"creativecommons org {LICENSE}s by nc nd 4 0"),
    License("cc-by-nd-4.0", "noderivatives", f"creative commons attribution noderivatives {V4}(?: international)?(?: public)?(?: {LICENSE})?"),
    License("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    License("cc-by-nd-4.0", "creativecommons", f"creativecommons org {LICENSE}s by nd 4 0"),
    License("odbl-1.0", "database", f"open (?:data commons open )?database {LICENSE}(?: {V1})?|odc open database {LICENSE}"),
    License("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}(?: {V1})?"),
    License("pddl-1.0", "dedication", f"(?:open data commons )?public domain dedication and {LICENSE}"),
    License("ogl-3.0", "government", f"open government {LICENSE}(?: {V3})?"),
    License("openrail", "openrail", f"(?:bigscience |creativeml )?openrail(?: m)?(?: {LICENSE})?"),
    License("llama", "llama", f"llama(?: [234])?(?: [123])? community {LICENSE}(?: agreement)?"),
    License("proprietary", "reserved", "all rights reserved"),
    License("proprietary", "confidential", "confidential and proprietary|proprietary and confidential"),
    License("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
)

#: Phrases that name a license but not its version; they are reported wherever they stand.
PHRASES = (
    Signature("mit", "mit", "mit license", MENTION),
    Signature("apache", "apache", "apache license", MENTION),
    Signature("gpl", "general", "general public license", MENTION),
)


def signatures() -> tuple[Signature, ...]:
    """All patterns in order; of equal matches the earlier one wins. Every label also has its SPDX identifier line."""
    labels = dict.fromkeys(row.label for row in LICENSES)
    tags = [Signature(label, "spdx", f"spdx {LICENSE} identifier {' '.join(re.findall('[a-z0-9]+', label))}(?: only| or later)?", WORDING) for label in labels]
    parts = [(row, rank, pattern) for row in LICENSES for rank, pattern in ((WORDING, row.wording), (ADDRESS, row.address), (NAME, row.name))]
    return (*tags, *(Signature(row.label, row.keyword, pattern, rank) for row, rank, pattern in parts if pattern), *PHRASES)
