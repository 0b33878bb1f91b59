"""Signatures of licence statements, in order of precedence.

A rule is ``label | keyword | expression``.  The expression runs on the
lower-cased words of a text, one space apart (``2.0`` reads ``2 0``); it is only
tried on texts that contain the keyword.  Earlier sections are stronger
evidence and give a higher score.
"""

NOTICES = r"""
apache-2 | apache | licensed under the apache license version 2 0(?: the license)?
apache-2 | apache | you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
apache-1.1 | apache | this product includes software developed by the apache software foundation
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software .{0,400}to do so the software is provided as is
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3 | endorse | neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote products
bsd-4 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
gpl-3 | gnu | it under the terms of the gnu general public license as published by the free software foundation either version 3
gpl-2 | gnu | it under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-2-only | gnu | it under the terms of the gnu general public license version 2 as published by the free software foundation
lgpl-3 | gnu | it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.1 | gnu | it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2 | gnu | it under the terms of the gnu library general public license as published by the free software foundation either version 2
agpl-3 | gnu | it under the terms of the gnu affero general public license as published by the free software foundation either version 3
gfdl | gnu | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
epl-2 | eclipse | made available under the terms of the eclipse public license v(?:ersion)? ?2 0
epl-1 | eclipse | made available under the terms of the eclipse public license v(?:ersion)? ?1 0
cddl-1 | cddl | subject to the terms of the common development and distribution license .{0,20}(?:the license|cddl)
bsl-1 | boost | distributed under the boost software license version 1 0
unlicense | public domain | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | everyone is permitted to copy and distribute verbatim or modified copies of this license document
zlib | acknowledg | this software is provided as is without any express or implied warranty in no event will the authors be held liable .{0,400}acknowledge?ment
cc0-1 | waive | has waived all copyright and related or neighbou?ring rights to
cc-by | creative | this work is licensed under (?:a|the) creative commons attribution (?:[1-4] \d )?(?:international )?license
cc-by-sa | creative | this work is licensed under (?:a|the) creative commons attribution sharealike
cc-by-nd | creative | this work is licensed under (?:a|the) creative commons attribution noderiv(?:ative)?s
cc-by-nc-sa | creative | this work is licensed under (?:a|the) creative commons attribution noncommercial sharealike
cc-by-nc-nd | creative | this work is licensed under (?:a|the) creative commons attribution noncommercial noderiv(?:ative)?s
cc-by-nc | creative | this work is licensed under (?:a|the) creative commons attribution noncommercial
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
artistic-2 | artistic | under the terms of the (?:the )?artistic license (?:version )?2 0
python-2 | python | python software foundation license version 2
openssl | openssl | this product includes software developed by the openssl project
eupl-1.2 | eupl | licensed under the eupl(?: version)? (?:v )?1 2
ms-pl | microsoft | this license governs use of the accompanying software if you use the software you accept this license
proprietary | confidential | this (?:document|software|material) (?:is|contains) (?:strictly )?(?:proprietary and confidential|confidential and proprietary)
proprietary | permission | no part of this (?:publication|document|book|work) may be reproduced
"""

TAGS = r"""
apache-2 | spdx | spdx license identifier apache 2 0
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
isc | spdx | spdx license identifier isc
0bsd | spdx | spdx license identifier 0bsd
bsd-2 | spdx | spdx license identifier bsd 2 clause
bsd-3 | spdx | spdx license identifier bsd 3 clause
gpl-2-only | spdx | spdx license identifier gpl 2 0 only
gpl-2 | spdx | spdx license identifier gpl 2 0
gpl-3-only | spdx | spdx license identifier gpl 3 0 only
gpl-3 | spdx | spdx license identifier gpl 3 0
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1
lgpl-3 | spdx | spdx license identifier lgpl 3 0
agpl-3 | spdx | spdx license identifier agpl 3 0
mpl-2 | spdx | spdx license identifier mpl 2 0
epl-2 | spdx | spdx license identifier epl 2 0
bsl-1 | spdx | spdx license identifier bsl 1 0
cc0-1 | spdx | spdx license identifier cc0 1 0
unlicense | spdx | spdx license identifier unlicense
apache-2 | apache org | (?:https? )?(?:www )?apache org licenses license 2 0(?: txt| html)?
mit | opensource | (?:https? )?(?:www )?opensource org licenses? mit(?: license)?
bsd-3 | opensource | (?:https? )?(?:www )?opensource org licenses? bsd 3 clause
bsd-2 | opensource | (?:https? )?(?:www )?opensource org licenses? bsd 2 clause
isc | opensource | (?:https? )?(?:www )?opensource org licenses? isc
mpl-2 | mozilla | (?:https? )?(?:www )?mozilla org mpl 2 0
gpl-3 | gnu | (?:https? )?(?:www )?gnu org licenses gpl 3 0
gpl-2 | gnu | (?:https? )?(?:www )?gnu org licenses (?:old licenses )?gpl 2 0
lgpl-3 | gnu | (?:https? )?(?:www )?gnu org licenses lgpl 3 0
lgpl-2.1 | gnu | (?:https? )?(?:www )?gnu org licenses (?:old licenses )?lgpl 2 1
agpl-3 | gnu | (?:https? )?(?:www )?gnu org licenses agpl 3 0
gpl | gnu | (?:https? )?(?:www )?gnu org licenses
cc0-1 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] \d)?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1-4] \d)?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] \d)?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] \d)?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] \d)?
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] \d)?
wtfpl | wtfpl | (?:www )?wtfpl net
ofl-1.1 | sil | scripts sil org ofl
"""

NAMES = r"""
apache-2 | apache | apache (?:software )?licen[cs]e(?: version)? (?:v )?2(?: 0)?
apache-2 | apache | apache 2(?: 0)? licen[cs]e
apache-1.1 | apache | apache (?:software )?licen[cs]e(?: version)? 1 1
apache-1 | apache | apache (?:software )?licen[cs]e(?: version)? 1 0
mit | licen | (?:under|with|by) (?:the |an )?mit(?: x11| expat)? licen[cs]e
mit | licen | mit licen[cs]ed?
mit | licen | (?:x11|expat) licen[cs]e
isc | licen | isc licen[cs]e
bsd-2 | bsd | (?:2 clause|simplified|freebsd) bsd licen[cs]e
bsd-3 | bsd | (?:3 clause|new|revised|modified) bsd licen[cs]e
bsd-4 | bsd | (?:4 clause|original|old) bsd licen[cs]e
bsd-2 | bsd | bsd 2 clause(?: licen[cs]e)?
bsd-3 | bsd | bsd 3 clause(?: licen[cs]e)?
bsd | bsd | bsd (?:style )?licen[cs]ed?
agpl-3 | affero | gnu affero general public licen[cs]e(?: version| v)? ?3(?: 0)?
agpl | affero | (?:gnu )?affero general public licen[cs]e
lgpl-3 | lesser | gnu lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e(?: version| v)? ?2 1
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-2 | library | gnu library general public licen[cs]e
gpl-3 | general public | gnu general public licen[cs]e(?: version| v)? ?3(?: 0)?
gpl-2 | general public | gnu general public licen[cs]e(?: version| v)? ?2(?: 0)?
gpl-1 | general public | gnu general public licen[cs]e(?: version| v)? ?1(?: 0)?
gpl | general public | gnu general public licen[cs]e
gfdl | free documentation | gnu free documentation licen[cs]e
agpl-3 | agpl | (?:gnu )?agpl ?v? ?3(?: 0)?
lgpl-3 | lgpl | (?:gnu )?lgpl ?v? ?3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v? ?2 1
gpl-3 | gpl | (?:gnu )?gpl ?v? ?3(?: 0)?
gpl-2 | gpl | (?:gnu )?gpl ?v? ?2(?: 0)?
mpl-2 | mozilla | mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: version| v)? ?1 1
mpl | mozilla | mozilla public licen[cs]e
epl-2 | eclipse | eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?
epl-1 | eclipse | eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1 | eclipse | eclipse distribution licen[cs]e
cpl-1 | common public | common public licen[cs]e
ipl-1 | ibm | ibm public licen[cs]e
cddl-1 | common development | common development and distribution licen[cs]e
bsl-1 | boost | boost software licen[cs]e
busl-1.1 | business source | business source licen[cs]e
sspl-1 | server side | server side public licen[cs]e
elastic-2 | elastic | elastic licen[cs]e(?: version| v)? ?2(?: 0)?
wtfpl | fuck | do what the fuck you want to public licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
unlicense | unlicense | (?:under )?the unlicense
artistic-2 | artistic | artistic licen[cs]e(?: version| v)? ?2(?: 0)?
artistic-1 | artistic | artistic licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e
eupl-1.2 | european | european union public licen[cs]e
cecill-2 | cecill | cecill (?:free software )?licen[cs]e
osl-3 | open software | open software licen[cs]e
afl-3 | academic | academic free licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
python-2 | python | (?:python software foundation|psf) licen[cs]e
ruby | ruby | ruby s? ?licen[cs]e
php-3 | php | php licen[cs]e
vim | vim | vim licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
curl | curl | curl licen[cs]e
w3c | w3c | w3c (?:software )?(?:notice and )?licen[cs]e
odbl-1 | database | open (?:data commons open )?database licen[cs]e
odc-by-1 | open data commons | open data commons attribution licen[cs]e
pddl-1 | public domain | public domain dedication and licen[cs]e
ogl-3 | open government | open government licen[cs]e
cdla-permissive | community data | community data licen[cs]e agreement permissive
cdla-sharing | community data | community data licen[cs]e agreement sharing
openrail | rail | (?:bigscience |creativeml )?open ?rail(?: m)?(?: licen[cs]e)?
llama | llama | llama [1-4]?(?: \d)? ?community licen[cs]e
cc0-1 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1 | creative | creative commons (?:cc0|zero)
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] \d)?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] \d)?
cc-by-nc | cc | cc by nc(?: [1-4] \d)?
cc-by-sa | cc | cc by sa(?: [1-4] \d)?
cc-by-nd | cc | cc by nd(?: [1-4] \d)?
cc-by | cc | cc by(?: [1-4] \d)?
cc-by-nc-sa | creative | creative commons (?:attribution|by) non ?commercial share ?alike
cc-by-nc-nd | creative | creative commons (?:attribution|by) non ?commercial no ?deriv(?:ative)?s
cc-by-nc | creative | creative commons (?:attribution|by) non ?commercial
cc-by-sa | creative | creative commons (?:attribution|by) share ?alike
cc-by-nd | creative | creative commons (?:attribution|by) no ?deriv(?:ative)?s
cc-by | creative | creative commons attribution
"""

HINTS = r"""
apache | apache | apache licen[cs]ed?
creative-commons | creative | creative commons(?: licen[cs]e)?
gpl | gpl | (?:gnu )?gpl(?:ed)?
lgpl | lgpl | (?:gnu )?lgpl
agpl | agpl | (?:gnu )?agpl
public-domain | public domain | (?:in|into|to) the public domain
proprietary | rights reserved | all rights reserved
proprietary | rights reserved | some rights reserved
proprietary | licen | proprietary licen[cs]e
proprietary | permission | (?:used|reprinted|reproduced) (?:with|by) permission
non-commercial | commercial | (?:for )?non ?commercial use only
non-commercial | personal | for personal use only
research-only | research | for research (?:purposes|use) only
open-source | open source | (?:released|available|licensed) (?:as|under an) open source(?: licen[cs]e)?
copyright | copyright | copyright (?:c )?(?:19|20)\d\d
see-license | licen | see (?:the )?licen[cs]e(?: file| txt| md)?
"""

SECTIONS = [(1.0, NOTICES), (0.9, TAGS), (0.8, NAMES), (0.4, HINTS)]

#: phrases whose every occurrence is reported, whatever else covers it
PHRASES = [("mit", "licen", "under the mit license"), ("apache-2", "apache", "apache license version 2"), ("cc-by-nc", "cc", "cc by nc")]
