"""Signatures of licences in running text, in order of priority.

Each line holds the label, a word that every match contains, and a regular expression over the
words of a text in lower case, joined by single spaces; punctuation separates words, so "GPL-2.0"
reads "gpl 2 0". Where one match lies inside another, the one of the earlier line stands.
A match has at most LONGEST_MATCH words.
"""

from __future__ import annotations

from typing import NamedTuple

LONGEST_MATCH = 64


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str


# Phrases that are always reported, whatever other match they lie in.
BASE = """
mit    | mit     | mit license
apache | apache  | apache license
gpl    | general | general public license
"""

SIGNATURES = r"""
agpl-3.0-or-later | affero | (gnu )?affero general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)? or( at your option)? any later version
agpl-3.0-only     | affero | (gnu )?affero general public licen[cs]e( as published by the free software foundation)? (version|v) ?3( 0)? only
agpl-3.0          | affero | (gnu )?affero general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?
agpl-1.0          | affero | affero general public licen[cs]e (version|v) ?1( 0)?
agpl              | affero | (gnu )?affero (general public licen[cs]e|gpl)
agpl-3.0-or-later | agpl   | (gnu )?agpl (v|version )?3 0 or later
agpl-3.0-only     | agpl   | (gnu )?agpl (v|version )?3 0 only
agpl-3.0          | agpl   | (gnu )?agpl (v|version )?3( 0)?
agpl-3.0          | agplv3 | (gnu )?agplv3( 0)?
agpl-3.0          | agpl3  | agpl3
agpl              | agpl   | (gnu )?agpl( licen[cs]e)?
agpl-3.0          | network | if your software can interact with users remotely through a computer network
lgpl-3.0-or-later | lesser | (gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)? or( at your option)? any later version
lgpl-2.1-or-later | lesser | (gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2 1( of the licen[cs]e)? or( at your option)? any later version
lgpl-3.0          | lesser | (gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?
lgpl-2.1          | lesser | (gnu )?lesser general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2 1
lgpl              | lesser | (gnu )?lesser general public licen[cs]e
lgpl-2.0-or-later | library | (gnu )?library general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?( of the licen[cs]e)? or( at your option)? any later version
lgpl-2.0          | library | (gnu )?library general public licen[cs]e( (version|v) ?2( 0)?)?
lgpl-3.0-or-later | lgpl   | (gnu )?lgpl (v|version )?3 0 or later
lgpl-3.0-only     | lgpl   | (gnu )?lgpl (v|version )?3 0 only
lgpl-2.1-or-later | lgpl   | (gnu )?lgpl (v|version )?2 1 or later
lgpl-2.1-only     | lgpl   | (gnu )?lgpl (v|version )?2 1 only
lgpl-3.0          | lgpl   | (gnu )?lgpl (v|version )?3( 0)?
lgpl-2.1          | lgpl   | (gnu )?lgpl (v|version )?2 1
lgpl-2.0          | lgpl   | (gnu )?lgpl (v|version )?2( 0)?
lgpl-3.0          | lgplv3 | (gnu )?lgplv3( 0)?
lgpl-2.1          | lgplv2 | (gnu )?lgplv2 1
lgpl-2.0          | lgplv2 | (gnu )?lgplv2( 0)?
lgpl              | lgpl   | (gnu )?lgpl( licen[cs]e)?
gpl-2.0-with-classpath-exception | classpath | (gnu )?(gpl|general public licen[cs]e) (v|version )?2( 0)? with( the)?( gnu)? classpath exception
classpath-exception | classpath | as a special exception( [^ ]+){0,20} classpath exception
gcc-exception       | gcc    | gcc runtime library exception
gpl-3.0-or-later  | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?( of the licen[cs]e)? or( at your option)? any later version
gpl-2.0-or-later  | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?( of the licen[cs]e)? or( at your option)? any later version
gpl-1.0-or-later  | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?1( 0)?( of the licen[cs]e)? or( at your option)? any later version
gpl-3.0-only      | general | (gnu )?general public licen[cs]e (version|v) ?3( 0)? only
gpl-2.0-only      | general | (gnu )?general public licen[cs]e (version|v) ?2( 0)? only
gpl-3.0           | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?3( 0)?
gpl-2.0           | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?2( 0)?
gpl-1.0           | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version|v) ?1( 0)?
gpl               | general | gnu general public licen[cs]e
gpl-3.0-or-later  | gpl    | (gnu )?gpl (v|version )?3( 0)? or later
gpl-2.0-or-later  | gpl    | (gnu )?gpl (v|version )?2( 0)? or later
gpl-3.0-only      | gpl    | (gnu )?gpl (v|version )?3( 0)? only
gpl-2.0-only      | gpl    | (gnu )?gpl (v|version )?2( 0)? only
gpl-3.0           | gpl    | (gnu )?gpl (v|version )?3( 0)?
gpl-2.0           | gpl    | (gnu )?gpl (v|version )?2( 0)?
gpl-3.0-or-later  | gplv3  | (gnu )?gplv3( 0)? or later
gpl-2.0-or-later  | gplv2  | (gnu )?gplv2( 0)? or later
gpl-3.0           | gplv3  | (gnu )?gplv3( 0)?
gpl-2.0           | gplv2  | (gnu )?gplv2( 0)?
gpl-3.0           | gpl3   | gpl3
gpl-2.0           | gpl2   | gpl2
gpl               | gpl    | gnu gpl( licen[cs]e)?
gpl               | gpl    | gpl licen[cs]ed?
gpl-2.0           | franklin | write to the free software foundation inc 51 franklin street( fifth floor)? boston ma 02110 1301
gpl-2.0           | temple | write to the free software foundation inc 59 temple place( suite 330)? boston ma 02111 1307
gpl               | redistribute | this program is free software you can redistribute it and or modify it
gfdl-1.3          | documentation | (gnu )?free documentation licen[cs]e (version|v) ?1 3( or any later version( published by the free software foundation)?)?
gfdl-1.2          | documentation | (gnu )?free documentation licen[cs]e (version|v) ?1 2( or any later version( published by the free software foundation)?)?
gfdl-1.1          | documentation | (gnu )?free documentation licen[cs]e (version|v) ?1 1( or any later version( published by the free software foundation)?)?
gfdl              | documentation | (gnu )?free documentation licen[cs]e
gfdl              | gfdl   | (gnu )?gfdl( 1 [123])?
gfdl              | invariant | with no invariant sections( with)? no front cover texts and( with)? no back cover texts
apache-2.0        | apache | licen[cs]ed under the apache licen[cs]e (version|v) ?2( 0)?( the licen[cs]e)?
apache-1.1        | apache | (the )?apache software licen[cs]e (version|v) ?1 1
apache-1.0        | apache | (the )?apache (software )?licen[cs]e (version|v) ?1 0
apache-2.0        | apache | (the )?apache (software )?licen[cs]e ((version|v) ?)?2( 0)?
apache-2.0        | apache | apache (v|version )?2( 0)?( licen[cs]ed?)?
apache-2.0        | apache | https? www apache org licenses license 2 0
apache-1.1        | apache | this product includes software developed by the apache software foundation
apache            | apache | apache software licen[cs]e
apache-2.0        | asl    | asl (v|version )?2( 0)?
apache-2.0        | compliance | you may not use this file except in compliance with the licen[cs]e
apache-2.0        | irrevocable | perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
mit-0             | mit    | mit no attribution( licen[cs]e)?
mit-0             | mit    | mit 0 licen[cs]e
mit-modern        | mit    | modern mit licen[cs]e
mit               | mit    | (released|distributed|licen[cs]ed|available|published|provided) under (the )?(terms of the )?mit( x11)?( open source)? licen[cs]e
mit               | mit    | (the )?mit( x11| expat)? licen[cs]ed?
mit               | expat  | expat licen[cs]e
mit               | opensource | https? (www )?opensource org licenses mit( license)?( php| html)?
mit               | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit               | substantial | the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software
mit               | merge  | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
x11               | x11    | x11 licen[cs]e
x11               | consortium | except as contained in this notice the name of the x consortium shall not be used
isc               | isc    | (the )?isc licen[cs]e
isc               | internet | (the )?internet (systems|software) consortium licen[cs]e
isc               | purpose | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
0bsd              | 0bsd   | 0bsd( licen[cs]e)?
0bsd              | zero   | (bsd zero clause|zero clause bsd) licen[cs]e
bsd-4-clause      | bsd    | (bsd 4 clause|4 clause bsd|four clause bsd|original bsd|old bsd)( licen[cs]e)?
bsd-3-clause-clear | bsd   | (clear bsd|bsd 3 clause clear)( licen[cs]e)?
bsd-3-clause      | bsd    | (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-2-clause-patent | bsd  | (bsd 2 clause plus patent|bsd 2 clause patent|bsd patent)( licen[cs]e)?
bsd-2-clause      | bsd    | (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)( licen[cs]e)?
bsd-2-clause      | freebsd | freebsd licen[cs]e
bsd               | bsd    | (under (a|the) )?bsd( style| like)? licen[cs]ed?
bsd-4-clause      | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause      | endorse | neither the names? of( the)?( [^ ]+){1,12} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission
bsd               | binary | redistributions? in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
bsd               | source | redistributions? of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd               | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
mpl-2.0-no-copyleft-exception | incompatible | this source code form is incompatible with secondary licenses as defined by the mozilla public licen[cs]e (v|version) ?2 0
mpl-2.0           | mozilla | (this source code form is )?subject to the terms of the mozilla public licen[cs]e (v|version) ?2 0
mpl-2.0           | mozilla | mozilla public licen[cs]e (v|version )?2( 0)?
mpl-1.1           | mozilla | mozilla public licen[cs]e (v|version )?1 1
mpl-1.0           | mozilla | mozilla public licen[cs]e (v|version )?1 0
mpl               | mozilla | mozilla public licen[cs]e
mpl-2.0           | mpl    | mpl (v|version )?2( 0)?
mpl-1.1           | mpl    | mpl (v|version )?1 1
mpl-2.0           | mplv2  | mplv2( 0)?
epl-2.0           | eclipse | eclipse public licen[cs]e (v|version )?2( 0)?
epl-1.0           | eclipse | eclipse public licen[cs]e (v|version )?1( 0)?
edl-1.0           | eclipse | eclipse distribution licen[cs]e( (v|version )?1( 0)?)?
epl               | eclipse | eclipse public licen[cs]e
epl-2.0           | epl    | epl (v|version )?2( 0)?
epl-1.0           | epl    | epl (v|version )?1( 0)?
cddl-1.1          | cddl   | cddl (v|version )?1 1
cddl-1.0          | cddl   | cddl (v|version )?1 0
cddl              | cddl   | cddl( licen[cs]e)?
cddl-1.0          | development | common development and distribution licen[cs]e( cddl)?( (v|version) ?1 0)?
cpl-1.0           | common | common public licen[cs]e( (v|version )?1 0)?
cpal-1.0          | attribution | common public attribution licen[cs]e( (v|version )?1 0)?
ipl-1.0           | ibm    | ibm public licen[cs]e( (v|version )?1 0)?
eupl-1.2          | european | european union public licen[cs]e (v|version )?1 2
eupl-1.1          | european | european union public licen[cs]e (v|version )?1 1
eupl              | european | european union public licen[cs]e
eupl-1.2          | eupl   | eupl (v|version )?1 2
eupl              | eupl   | eupl( 1 [01])?
cecill-b          | cecill | cecill b( licen[cs]e)?
cecill-c          | cecill | cecill c( licen[cs]e)?
cecill-2.1        | cecill | cecill (free software licen[cs]e )?(v|version )?2 1
cecill            | cecill | cecill( free software)?( licen[cs]e)?
osl-3.0           | open   | open software licen[cs]e (v|version )?3 0
osl               | open   | open software licen[cs]e( [12] [01])?
afl-3.0           | academic | academic free licen[cs]e (v|version )?3 0
afl               | academic | academic free licen[cs]e( [12] [012])?
artistic-2.0      | artistic | (the )?artistic licen[cs]e (v|version )?2( 0)?
artistic-1.0      | artistic | (the )?artistic licen[cs]e( (v|version )?1( 0)?)?
perl              | perl   | (under )?the same terms as perl( 5)?( itself)?
bsl-1.0           | boost  | boost software licen[cs]e( (v|version )?1 0)?
bsl-1.0           | boost  | https? www boost org license 1 0 txt
busl-1.1          | business | business source licen[cs]e( (v|version )?1 1)?
busl-1.1          | busl   | busl 1 1
sspl-1.0          | server | server side public licen[cs]e( (v|version )?1)?
sspl-1.0          | sspl   | sspl( 1 0| v1)?
elastic-2.0       | elastic | elastic licen[cs]e (v|version )?2( 0)?
elastic           | elastic | elastic licen[cs]e
commons-clause    | clause | commons clause( licen[cs]e)?( condition)?( v1 0)?
polyform-noncommercial | polyform | polyform noncommercial licen[cs]e( 1 0 0)?
polyform-small-business | polyform | polyform small business licen[cs]e( 1 0 0)?
polyform-strict   | polyform | polyform strict licen[cs]e( 1 0 0)?
polyform-shield   | polyform | polyform shield licen[cs]e( 1 0 0)?
polyform          | polyform | polyform( [^ ]+){1,2} licen[cs]e
zlib              | zlib   | zlib( libpng)? licen[cs]e
zlib              | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng            | libpng | libpng licen[cs]e( (v|version )?2)?
unlicense         | unlicense | (the )?unlicense
unlicense         | unencumbered | this is free and unencumbered software released into the public domain
wtfpl             | wtfpl  | wtfpl( (v|version )?2)?
wtfpl             | fuck   | do what the fuck you want to public licen[cs]e
beerware          | beer   | beer ware licen[cs]e
beerware          | beerware | beerware( licen[cs]e)?
postgresql        | postgresql | (the )?postgresql licen[cs]e
openssl           | openssl | openssl licen[cs]e
openssl           | toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay            | ssleay | ssleay licen[cs]e
python-2.0        | python | python (software foundation )?licen[cs]e( (v|version )?2( 0)?)?
python-2.0        | psf    | psf licen[cs]e( agreement)?( 2)?
php-3.01          | php    | (the )?php licen[cs]e (v|version )?3 01
php               | php    | (the )?php licen[cs]e( 3 0)?
ruby              | ruby   | (the )?ruby licen[cs]e
ruby              | ruby   | (under )?the same terms as ruby( itself)?
vim               | vim    | vim licen[cs]e
curl              | curl   | curl licen[cs]e
icu               | icu    | icu licen[cs]e
unicode           | unicode | unicode( inc)? licen[cs]e( agreement)?( data files and software)?( v3)?
w3c               | w3c    | w3c( software)?( notice and)?( document)? licen[cs]e
json              | evil   | the software shall be used for good not evil
json              | json   | json licen[cs]e
ncsa              | ncsa   | (university of illinois )?ncsa( open source)? licen[cs]e
upl-1.0           | universal | universal permissive licen[cs]e( (v|version )?1 0)?
ms-pl             | microsoft | microsoft public licen[cs]e
ms-rl             | microsoft | microsoft reciprocal licen[cs]e
ms-pl             | ms     | ms pl
ms-rl             | ms     | ms rl
mulan-psl-2.0     | mulan  | mulan (psl|permissive software licen[cs]e)( (v|version )?2( 0)?)?
blueoak-1.0.0     | blue   | blue oak model licen[cs]e( 1 0 0)?
ofl-1.1           | sil    | sil open font licen[cs]e( (v|version )?1 1)?
ofl-1.1           | ofl    | ofl( (v|version )?1 1)
ofl               | font   | open font licen[cs]e
ubuntu-font-1.0   | ubuntu | ubuntu font licen[cs]e( 1 0)?
cc0-1.0           | cc0    | (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0           | zero   | creative commons zero( v?1 0)?( universal)?
cc0-1.0           | waived | to the extent possible under law( [^ ]+){1,10} waived all copyright and related( or neighboring)? rights
cc-by-nc-nd-4.0   | nd     | (creative commons|cc) by nc nd 4 0( international)?
cc-by-nc-nd       | nd     | (creative commons|cc) by nc nd( [123] [05])?
cc-by-nc-sa-4.0   | sa     | (creative commons|cc) by nc sa 4 0( international)?
cc-by-nc-sa       | sa     | (creative commons|cc) by nc sa( [123] [05])?
cc-by-nc-4.0      | nc     | (creative commons|cc) by nc 4 0( international)?
cc-by-nc          | nc     | (creative commons|cc) by nc( [123] [05])?
cc-by-nd-4.0      | nd     | (creative commons|cc) by nd 4 0( international)?
cc-by-nd          | nd     | (creative commons|cc) by nd( [123] [05])?
cc-by-sa-4.0      | sa     | (creative commons|cc) by sa 4 0( international)?
cc-by-sa          | sa     | (creative commons|cc) by sa( [123] [05])?
cc-by-4.0         | cc     | cc by 4 0( international)?
cc-by             | cc     | cc by( [123] [05])?
cc-by-nc-nd       | noderivatives | (creative commons )?attribution non ?commercial noderivatives( 4 0)?( international)?( public)?( licen[cs]e)?
cc-by-nd          | noderivatives | (creative commons )?attribution noderivatives( 4 0)?( international)?( public)?( licen[cs]e)?
cc-by-nc-sa       | sharealike | (creative commons )?attribution non ?commercial sharealike( 4 0)?( international)?( public)?( licen[cs]e)?
cc-by-sa          | sharealike | (creative commons )?attribution sharealike( 4 0)?( international)?( public)?( licen[cs]e)?
cc-by-nc          | noncommercial | (creative commons )?attribution noncommercial( 4 0)?( international)?( public)?( licen[cs]e)?
cc-by-4.0         | attribution | creative commons attribution 4 0( international)?( public)?( licen[cs]e)?
cc-by             | attribution | creative commons attribution( [123] [05])?( unported| generic)?( licen[cs]e)?
cc-by-nc-nd       | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa       | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc          | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd          | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-sa          | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by             | creativecommons | creativecommons org licenses by [1-4] [05]
cc0-1.0           | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0        | creativecommons | creativecommons org publicdomain mark 1 0
creative-commons  | creative | (a )?creative commons licen[cs]e
odbl-1.0          | database | open (data commons open )?database licen[cs]e( (v|version )?1 0)?
odbl-1.0          | odbl   | odbl( 1 0| v1 0)?
odc-by-1.0        | commons | open data commons attribution licen[cs]e( v?1 0)?
pddl-1.0          | dedication | (open data commons )?public domain dedication and licen[cs]e( v?1 0)?
cdla-permissive   | community | community data licen[cs]e agreement permissive( (v|version )?[12] 0)?
cdla-sharing      | community | community data licen[cs]e agreement sharing( (v|version )?1 0)?
ogl-uk            | government | open government licen[cs]e( (v|version )?[123]( 0)?)?
openrail-m        | openrail | (creativeml |bigscience )?openrail( m| [^ ]+ m)?( licen[cs]e)?
openrail          | rail   | (bigscience )?(bloom )?rail( 1 0| licen[cs]e)
llama-community   | llama  | llama [23]( [0-9])? community licen[cs]e( agreement)?
gemma-terms       | gemma  | gemma terms of use
public-domain     | public | (released|placed|dedicated|is|are) (in|into|to) the public domain
public-domain     | domain | public domain( mark)?( work)?
proprietary       | proprietary | (confidential and proprietary|proprietary and confidential)( information)?
proprietary       | unauthorized | unauthorized (copying|reproduction|distribution)( [^ ]+){0,12} (is )?strictly prohibited
proprietary       | eula   | end user licen[cs]e agreement eula
proprietary       | agreement | end user licen[cs]e agreement
all-rights-reserved | reserved | copyright( c)?( [^ ]+){0,12} all rights reserved
all-rights-reserved | reserved | all rights reserved
non-commercial    | commercial | (for )?(non commercial|personal and non commercial) use only
no-warranty       | warranty | the software is provided as is without warranty of any kind express or implied
no-warranty       | merchantability | without even the implied warranty of merchantability or fitness for a particular purpose
spdx-tag          | spdx   | spdx licen[cs]e identifier [^ ]+
"""


def rules(lines: str) -> list[Rule]:
    """The rules of a table of lines, in order."""
    return [Rule(*(cell.strip() for cell in line.split("|", 2))) for line in lines.strip().splitlines()]
