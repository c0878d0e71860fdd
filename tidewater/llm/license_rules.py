"""Signatures of software and content licences, written for text in lower case whose words are joined by single spaces.

Each line holds a label, a keyword and a regular expression. A rule is only
tried on texts that hold its keyword as a word. Punctuation has become a space,
so that version 2.0 reads ``2 0`` and a web address reads as its words.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A smaller ``priority`` is stronger. ``confidence`` says how surely a match means this licence."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


#: Common names, which always count.
COMMON_NAMES = """
mit|mit|mit license
apache|apache|apache license
gpl|general|general public license
"""

#: Machine-readable tags and addresses of licence texts.
REFERENCES = """
apache-2.0|spdx|spdx license identifier apache 2 0
apache-1.1|spdx|spdx license identifier apache 1 1
mit|spdx|spdx license identifier mit
mit-0|spdx|spdx license identifier mit 0
bsd-2-clause|spdx|spdx license identifier bsd 2 clause
bsd-3-clause|spdx|spdx license identifier bsd 3 clause
bsd-4-clause|spdx|spdx license identifier bsd 4 clause
0bsd|spdx|spdx license identifier 0bsd
gpl-2.0-only|spdx|spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later|spdx|spdx license identifier gpl 2 0 or later
gpl-3.0-only|spdx|spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later|spdx|spdx license identifier gpl 3 0 or later
lgpl-2.1-only|spdx|spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later|spdx|spdx license identifier lgpl 2 1 or later
lgpl-3.0-only|spdx|spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later|spdx|spdx license identifier lgpl 3 0 or later
agpl-3.0-only|spdx|spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later|spdx|spdx license identifier agpl 3 0 or later
mpl-1.1|spdx|spdx license identifier mpl 1 1
mpl-2.0|spdx|spdx license identifier mpl 2 0
epl-1.0|spdx|spdx license identifier epl 1 0
epl-2.0|spdx|spdx license identifier epl 2 0
cddl-1.0|spdx|spdx license identifier cddl 1 0
isc|spdx|spdx license identifier isc
zlib|spdx|spdx license identifier zlib
bsl-1.0|spdx|spdx license identifier bsl 1 0
unlicense|spdx|spdx license identifier unlicense
cc0-1.0|spdx|spdx license identifier cc0 1 0
wtfpl|spdx|spdx license identifier wtfpl
artistic-2.0|spdx|spdx license identifier artistic 2 0
postgresql|spdx|spdx license identifier postgresql
psf-2.0|spdx|spdx license identifier psf 2 0
eupl-1.2|spdx|spdx license identifier eupl 1 2
ofl-1.1|spdx|spdx license identifier ofl 1 1
bsl-1.1|spdx|spdx license identifier busl 1 1
apache-2.0|apache|apache org licenses license 2 0(?: txt| html)?
apache-1.1|apache|apache org licenses license 1 1
mit|opensource|opensource org licenses mit(?: license(?: php| html)?)?
bsd-2-clause|opensource|opensource org licenses bsd 2 clause
bsd-3-clause|opensource|opensource org licenses bsd 3 clause
isc|opensource|opensource org licenses isc
artistic-2.0|opensource|opensource org licenses artistic(?: license)? 2 0
gpl-2.0|gnu|gnu org licenses(?: old licenses)? gpl 2 0
gpl-3.0|gnu|gnu org licenses gpl 3 0
lgpl-2.1|gnu|gnu org licenses(?: old licenses)? lgpl 2 1
lgpl-3.0|gnu|gnu org licenses lgpl 3 0
agpl-3.0|gnu|gnu org licenses agpl 3 0
gfdl|gnu|gnu org licenses fdl(?: 1 [123])?
gpl|gnu|gnu org licenses gpl(?: txt| html)?
lgpl|gnu|gnu org licenses lgpl(?: txt| html)?
mpl-1.1|mozilla|mozilla org mpl mpl 1 1
mpl-2.0|mozilla|mozilla org (?:en us )?mpl 2 0
epl-1.0|eclipse|eclipse org legal epl v10
epl-2.0|eclipse|eclipse org legal epl (?:v20|2 0)
bsl-1.0|boost|boost org license 1 0
unlicense|unlicense|unlicense org
wtfpl|wtfpl|wtfpl net
ofl-1.1|ofl|scripts sil org ofl
cc0-1.0|creativecommons|creativecommons org publicdomain zero 1 0
public-domain|creativecommons|creativecommons org publicdomain mark 1 0
cc-by-4.0|creativecommons|creativecommons org licenses by 4 0
cc-by-3.0|creativecommons|creativecommons org licenses by 3 0
cc-by-2.0|creativecommons|creativecommons org licenses by 2 0
cc-by-sa-4.0|creativecommons|creativecommons org licenses by sa 4 0
cc-by-sa-3.0|creativecommons|creativecommons org licenses by sa 3 0
cc-by-nd-4.0|creativecommons|creativecommons org licenses by nd 4 0
cc-by-nc-4.0|creativecommons|creativecommons org licenses by nc 4 0
cc-by-nc-3.0|creativecommons|creativecommons org licenses by nc 3 0
cc-by-nc-sa-4.0|creativecommons|creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0|creativecommons|creativecommons org licenses by nc nd 4 0
"""

#: Full and short names, with their versions where they are given.
NAMES = """
apache-2.0|apache|apache(?: software)?(?: foundation)? licen[cs]e (?:version |v )?2(?: 0)?
apache-2.0|apache|apache (?:version |v )?2(?: 0)?(?: licen[cs]e)?
apache-1.1|apache|apache(?: software)? licen[cs]e (?:version |v )?1 1
apache-1.0|apache|apache(?: software)? licen[cs]e (?:version |v )?1 0
mit|mit|(?:under|with|by) (?:the )?(?:terms of the )?mit licen[cs]e
mit|expat|expat licen[cs]e
mit|x11|(?:mit )?x11 licen[cs]e
mit-0|attribution|mit no attribution(?: licen[cs]e)?
bsd-2-clause|bsd|bsd 2 clause(?: simplified)?(?: licen[cs]e)?
bsd-2-clause|bsd|(?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause|bsd|simplified bsd licen[cs]e
bsd-2-clause|freebsd|freebsd licen[cs]e
bsd-3-clause|bsd|bsd 3 clause(?: new| revised)?(?: licen[cs]e)?
bsd-3-clause|bsd|(?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause|bsd|(?:new|revised|modified) bsd licen[cs]e
bsd-4-clause|bsd|bsd 4 clause(?: licen[cs]e)?
bsd-4-clause|bsd|(?:original|old) bsd licen[cs]e
0bsd|bsd|(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?
bsd|bsd|bsd(?: style)? licen[cs]e
isc|isc|isc licen[cs]e
gpl-1.0|gnu|gnu general public licen[cs]e (?:version |v )?1(?: 0)?
gpl-2.0-or-later|gnu|gnu general public licen[cs]e (?:version |v )?2(?: 0)? or (?:any )?later
gpl-2.0|gnu|gnu general public licen[cs]e (?:version |v )?2(?: 0)?
gpl-3.0-or-later|gnu|gnu general public licen[cs]e (?:version |v )?3(?: 0)? or (?:any )?later
gpl-3.0|gnu|gnu general public licen[cs]e (?:version |v )?3(?: 0)?
gpl|gnu|gnu general public licen[cs]e
gpl-2.0-or-later|gplv2|gplv2 or later
gpl-2.0|gplv2|gplv2
gpl-3.0-or-later|gplv3|gplv3 or later
gpl-3.0|gplv3|gplv3
gpl-2.0|gpl|(?:gnu )?gpl (?:version |v )?2(?: 0)?
gpl-3.0|gpl|(?:gnu )?gpl (?:version |v )?3(?: 0)?
gpl|gpl|(?:gnu gpl|gpl licen[cs]ed?)
lgpl-2.0|library|gnu library general public licen[cs]e(?: (?:version |v )?2(?: 0)?)?
lgpl-2.1|lesser|(?:gnu )?lesser general public licen[cs]e (?:version |v )?2 1
lgpl-3.0|lesser|(?:gnu )?lesser general public licen[cs]e (?:version |v )?3(?: 0)?
lgpl|lesser|(?:gnu )?lesser general public licen[cs]e
lgpl-2.1|lgpl|lgpl (?:version |v )?2 1
lgpl-3.0|lgpl|lgpl (?:version |v )?3(?: 0)?
lgpl-2.1|lgplv2|lgplv2(?: 1)?
lgpl-3.0|lgplv3|lgplv3
lgpl|lgpl|(?:gnu lgpl|lgpl licen[cs]ed?)
agpl-3.0|affero|(?:gnu )?affero general public licen[cs]e(?: (?:version |v )?3(?: 0)?)?
agpl-3.0|agpl|(?:gnu )?agpl (?:version |v )?3(?: 0)?
agpl-3.0|agplv3|agplv3
agpl|agpl|(?:gnu agpl|agpl licen[cs]ed?)
gfdl-1.3|documentation|gnu free documentation licen[cs]e (?:version |v )?1 3
gfdl-1.2|documentation|gnu free documentation licen[cs]e (?:version |v )?1 2
gfdl|documentation|gnu free documentation licen[cs]e
gfdl|gfdl|gfdl
mpl-1.0|mozilla|mozilla public licen[cs]e (?:version |v )?1 0
mpl-1.1|mozilla|mozilla public licen[cs]e (?:version |v )?1 1
mpl-2.0|mozilla|mozilla public licen[cs]e (?:version |v )?2(?: 0)?
mpl|mozilla|mozilla public licen[cs]e
mpl-2.0|mpl|mpl (?:version |v )?2(?: 0)?
mpl-1.1|mpl|mpl (?:version |v )?1 1
epl-1.0|eclipse|eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl-2.0|eclipse|eclipse public licen[cs]e (?:version |v )?2(?: 0)?
epl|eclipse|eclipse public licen[cs]e
edl-1.0|eclipse|eclipse distribution licen[cs]e(?: (?:version |v )?1 0)?
cddl-1.1|cddl|cddl (?:version |v )?1 1
cddl-1.0|cddl|cddl (?:version |v )?1 0
cddl|distribution|common development and distribution licen[cs]e
cpl-1.0|common|common public licen[cs]e(?: (?:version |v )?1 0)?
cpal-1.0|common|common public attribution licen[cs]e(?: (?:version |v )?1 0)?
ipl-1.0|ibm|ibm public licen[cs]e(?: (?:version |v )?1 0)?
zlib|zlib|zlib(?: libpng)? licen[cs]e
libpng|libpng|libpng licen[cs]e(?: (?:version |v )?2)?
bsl-1.0|boost|boost software licen[cs]e(?: (?:version |v )?1 0)?
busl-1.1|business|business source licen[cs]e(?: (?:version |v )?1 1)?
sspl-1.0|server|server side public licen[cs]e(?: (?:version |v )?1)?
elastic-2.0|elastic|elastic licen[cs]e(?: (?:version |v )?2(?: 0)?)?
unlicense|unlicense|(?:the|under) unlicense
wtfpl|fuck|do what the fuck you want to public licen[cs]e
wtfpl|wtfpl|wtfpl(?: (?:version |v )?2)?
beerware|beerware|beerware(?: licen[cs]e)?
beerware|beer|beer ware licen[cs]e
artistic-1.0|artistic|artistic licen[cs]e (?:version |v )?1 0
artistic-2.0|artistic|artistic licen[cs]e (?:version |v )?2(?: 0)?
artistic|artistic|artistic licen[cs]e
perl|perl|same terms as perl(?: itself)?
python-2.0|python|python licen[cs]e(?: (?:version |v )?2(?: 0)?)?
psf-2.0|python|python software foundation licen[cs]e(?: (?:version |v )?2)?
php-3.01|php|php licen[cs]e(?: (?:version |v )?3 01)?
ruby|ruby|ruby licen[cs]e
postgresql|postgresql|postgresql licen[cs]e
openssl|openssl|openssl licen[cs]e
openldap|openldap|openldap public licen[cs]e(?: (?:version |v )?2 8)?
curl|curl|curl licen[cs]e
vim|vim|vim licen[cs]e
tcl|tcl|tcl(?: tk)? licen[cs]e
icu|icu|icu licen[cs]e
unicode|unicode|unicode licen[cs]e agreement(?: data files and software)?
ncsa|ncsa|(?:university of illinois )?ncsa(?: open source)? licen[cs]e
w3c|w3c|w3c software(?: notice and| and document)? licen[cs]e
afl-3.0|academic|academic free licen[cs]e(?: (?:version |v )?3 0)?
ecl-2.0|educational|educational community licen[cs]e(?: (?:version |v )?2 0)?
osl-3.0|open|open software licen[cs]e(?: (?:version |v )?3 0)?
rpl-1.5|reciprocal|reciprocal public licen[cs]e(?: (?:version |v )?1 5)?
ms-pl|microsoft|microsoft public licen[cs]e
ms-rl|microsoft|microsoft reciprocal licen[cs]e
apsl-2.0|apple|apple public source licen[cs]e(?: (?:version |v )?2 0)?
qpl-1.0|q|q public licen[cs]e(?: (?:version |v )?1 0)?
sleepycat|sleepycat|sleepycat licen[cs]e
eupl-1.2|european|european union public licen[cs]e (?:version |v )?1 2
eupl|european|european union public licen[cs]e
cecill-2.1|cecill|cecill(?: free software)? licen[cs]e(?: agreement)?(?: (?:version |v )?2 1)?
mulanpsl-2.0|mulan|mulan permissive software licen[cs]e(?: (?:version |v )?2)?
upl-1.0|universal|universal permissive licen[cs]e(?: (?:version |v )?1 0)?
ofl-1.1|sil|sil open font licen[cs]e(?: (?:version |v )?1 1)?
ubuntu-font|ubuntu|ubuntu font licen[cs]e(?: (?:version |v )?1 0)?
odbl-1.0|database|open (?:data commons open )?database licen[cs]e(?: (?:version |v )?1 0)?
odc-by-1.0|commons|open data commons attribution licen[cs]e(?: (?:version |v )?1 0)?
pddl-1.0|dedication|public domain dedication and licen[cs]e
cdla-permissive|community|community data licen[cs]e agreement permissive(?: (?:version |v )?[12] 0)?
ogl-3.0|government|open government licen[cs]e(?: (?:version |v )?3 0)?
openrail|openrail|(?:creativeml |bigscience )?openrail(?: [ms])?(?: licen[cs]e)?
cc0-1.0|cc0|cc0(?: 1 0)?(?: universal)?
cc-by-4.0|cc|cc by 4 0
cc-by-3.0|cc|cc by 3 0
cc-by-sa-4.0|cc|cc by sa 4 0
cc-by-sa-3.0|cc|cc by sa 3 0
cc-by-nd-4.0|cc|cc by nd 4 0
cc-by-nc-4.0|cc|cc by nc 4 0
cc-by-nc-3.0|cc|cc by nc 3 0
cc-by-nc-sa-4.0|cc|cc by nc sa 4 0
cc-by-nc-sa-3.0|cc|cc by nc sa 3 0
cc-by-nc-nd-4.0|cc|cc by nc nd 4 0
cc-by-nc-nd-3.0|cc|cc by nc nd 3 0
cc-by-4.0|creative|creative commons attribution 4 0(?: international)?(?: licen[cs]e)?
cc-by-sa-4.0|creative|creative commons attribution share ?alike 4 0(?: international)?(?: licen[cs]e)?
cc-by-sa-3.0|creative|creative commons attribution share ?alike 3 0(?: unported)?(?: licen[cs]e)?
cc-by-nc-4.0|creative|creative commons attribution non ?commercial 4 0(?: international)?(?: licen[cs]e)?
cc-by-nc-sa-4.0|creative|creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: licen[cs]e)?
cc-by-nc-nd-4.0|creative|creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?(?: licen[cs]e)?
cc|creative|creative commons(?: attribution)? licen[cs]e
"""

#: Sentences that only one licence, or one family, is made of.
SENTENCES = """
mit|permission|permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit|merchantability|the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit|noninfringement|fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable
isc|permission|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc|author|the software is provided as is and the author disclaims all warranties with regard to this software
bsd|redistribution|redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd|redistributions|redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause|endorse|neither the name of (?:[^ ]+ ){1,12}(?:nor the names of its contributors )?may be used to endorse or promote products
bsd-4-clause|advertising|all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0|compliance|you may not use this file except in compliance with the license
apache-2.0|unless|unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0|perpetual|each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl|redistribute|this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0-or-later|version|either version 2 of the license or at your option any later version
gpl-3.0-or-later|version|either version 3 of the license or at your option any later version
lgpl-2.1-or-later|version|either version 2 1 of the license or at your option any later version
gpl|useful|this program is distributed in the hope that it will be useful but without any warranty
lgpl|library|this library is free software you can redistribute it and or modify it
gpl|freedom|the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0|copyleft|the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0|network|your modified version must prominently offer all users interacting with it remotely through a computer network
mpl-2.0|mozilla|this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1|mozilla|the contents of this file are subject to the mozilla public license version 1 1
epl|accompanying|this program and the accompanying materials are made available under the terms of the eclipse public license
cddl|distribution|the contents of this file are subject to the terms of the common development and distribution license
zlib|misrepresented|the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib|altered|altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0|boost|distributed under the boost software license version 1 0
unlicense|unencumbered|this is free and unencumbered software released into the public domain
unlicense|compile|anyone is free to copy modify publish use compile sell or distribute this software
wtfpl|fuck|you just do what the fuck you want to
beerware|beer|if we meet some day and you think this stuff is worth it you can buy me a beer
artistic|verbatim|you may copy and distribute verbatim copies of (?:the standard version|this package)
postgresql|documentation|permission to use copy modify and distribute this software and its documentation for any purpose without fee
openssl|openssl|this product includes software developed by the openssl project for use in the openssl toolkit
ofl-1.1|font|this font software is licensed under the sil open font license
cc0-1.0|waived|to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright and related or neighboring rights
cc-by|attribution|this work is licensed under a creative commons attribution
public-domain|domain|(?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain|domain|this (?:work|file|code) is in the public domain
proprietary|reserved|all rights reserved (?:unauthori[sz]ed copying|no part of this) (?:of this file|publication|software)
proprietary|confidential|proprietary and confidential
proprietary|disclosed|may not be (?:copied|reproduced|disclosed) (?:[^ ]+ ){0,8}without (?:the )?(?:prior|express) written (?:permission|consent)
"""


def _table(lines: str, priority: int, confidence: float) -> list[Rule]:
    return [Rule(*line.split("|", 2), priority, confidence) for line in lines.strip().splitlines()]


RULES = (*_table(COMMON_NAMES, 0, 0.8), *_table(REFERENCES, 1, 1.0), *_table(NAMES, 2, 0.9), *_table(SENTENCES, 3, 0.95))
