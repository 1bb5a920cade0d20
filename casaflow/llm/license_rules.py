"""Signatures of licenses, in order of how much they say.

All patterns are for text in lower case whose words are separated by one space
each, without punctuation: "Apache License, Version 2.0" is
"apache license version 2 0". A signature applies where its keyword, one or
more whole words, occurs.
"""

from __future__ import annotations

import re

#: Identifiers of the SPDX license list that are searched for in "SPDX-License-Identifier" tags.
SPDX_IDENTIFIERS = """
0BSD AFL-3.0 AGPL-1.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0
Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0
BUSL-1.1 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CC-BY-ND-4.0
CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CPAL-1.0 CPL-1.0 curl ECL-2.0
EFL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only
GPL-3.0-or-later HPND ICU IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only
LGPL-3.0-or-later Libpng LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1
OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim
W3C WTFPL X11 Zend-2.0 Zlib ZPL-2.1
"""

#: Addresses of licenses: label, keyword, pattern.
ADDRESSES = r"""
agpl-3.0 | agpl | gnu org licenses agpl( 3 0)?
apache-2.0 | apache org | apache org licenses license 2 0
apache-1.1 | apache org | apache org licenses license 1 1
artistic-2.0 | perlfoundation | perlfoundation org artistic license 2 0
bsd-2-clause | opensource org | opensource org licenses bsd 2 clause
bsd-3-clause | opensource org | opensource org licenses bsd 3 clause
bsl-1.0 | boost org | boost org license 1 0
cc-by | creativecommons org | creativecommons org licenses by( [1-4] [05])?
cc-by-nc | creativecommons org | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nd | creativecommons org | creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa | creativecommons org | creativecommons org licenses by sa( [1-4] [05])?
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero( 1 0)?
epl-2.0 | eclipse org | eclipse org legal epl (2 0|v20)
eupl-1.2 | joinup ec | joinup ec europa eu [a-z ]{0,40}eupl
gfdl | gnu org | gnu org licenses fdl( 1 [123])?
gpl | gnu org | gnu org licenses( gpl)?( [23] 0)?
isc | opensource org | opensource org licenses isc
lgpl | gnu org | gnu org licenses lgpl( [23] [01])?
mit | opensource org | opensource org licenses mit( license)?
mpl-2.0 | mozilla org | mozilla org (mpl|en us mpl) 2 0
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl( 1 0)?
ofl-1.1 | scripts sil org | scripts sil org ofl
unlicense | unlicense org | unlicense org
wtfpl | wtfpl net | wtfpl net
"""

#: Sentences that stand in the texts of licenses.
SENTENCES = r"""
agpl-3.0 | interacting with it remotely | users interacting with it remotely through a computer network
apache-2.0 | this file except in compliance | you may not use this file except in compliance with the license
apache-2.0 | as is basis | distributed on an as is basis without warranties or conditions of any kind
artistic | semblance of artistic | copyright holder maintains some semblance of artistic control
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause | binary form must reproduce | redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsl-1.0 | machine executable object code | solely in the form of machine executable object code
cc-by | creative commons attribution | this work is licensed under (a|the) creative commons attribution( [1-4] [05])?( international| unported)?( license)?
cc-by | give appropriate credit | you must give appropriate credit
cc-by-nc | commercial purposes | you may not use the material for commercial purposes
cc-by-nd | modified material | if you remix transform or build upon the material you may not distribute the modified material
cc-by-sa | your contributions under the same | you must distribute your contributions under the same license as the original
cc0-1.0 | dedicated the work | has dedicated the work to the public domain
epl | eclipse public license | accompanying materials are made available under the terms of the eclipse public license
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gpl | free software foundation | terms of the gnu general public license as published by the free software foundation
gpl | hope that it will be useful | distributed in the hope that it will be useful but without any warranty
gpl-2.0+ | version 2 of the license | either version 2 of the license or at your option any later version
gpl-3.0+ | version 3 of the license | either version 3 of the license or at your option any later version
gpl | copy of the gnu general public | you should have received a copy of the gnu general public license
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
json | good not evil | the software shall be used for good not evil
lgpl | copy of the gnu lesser | you should have received a copy of the gnu lesser general public license
lgpl | copy of the gnu library | you should have received a copy of the gnu library general public license
mit | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | all copies or substantial | shall be included in all copies or substantial portions of the software
mit | provided as is | the software is provided as is without warranty of any kind express or implied
mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
ms-pl | contributor grants you | each contributor grants you a non exclusive worldwide royalty free copyright license
ofl-1.1 | font software | this font software is licensed under the sil open font license
proprietary | confidential and proprietary | (is|are|contains) confidential and proprietary( information)?
proprietary | prior written | may (not )?be reproduced [a-z ]{0,80}without( the)? prior written (permission|consent)
proprietary | unauthorized | unauthorized (copying|use|reproduction|distribution) [a-z ]{0,60}(is )?(strictly )?prohibited
public-domain | public domain | (released|placed|dedicated|is) (in|into|to) the public domain
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
wtfpl | what the fuck | do what the fuck you want to
zlib | origin of this software | the origin of this software must not be misrepresented
zlib | altered source versions | altered source versions must be plainly marked as such
"""

#: Names of licenses, with their versions.
NAMES = r"""
agpl | affero | (gnu )?affero general public license
agpl-3.0 | affero | (gnu )?affero general public license( v| version)? ?3( 0)?
agpl | agpl | (gnu )?agpl( v?3( 0)?)?
agpl-3.0 | agplv3 | (gnu )?agplv3( 0)?
apache | apache | apache (software )?licen[cs]e
apache-1.1 | apache | apache (software )?licen[cs]e( version| v)? ?1 1
apache-2.0 | apache | apache (software )?licen[cs]e( version| v)? ?2( 0)?
apache-2.0 | apache 2 | apache 2( 0)?( licen[cs]e)?
artistic | artistic | (perl )?artistic licen[cs]e
artistic-2.0 | artistic | (perl )?artistic licen[cs]e( version| v)? ?2( 0)?
bsd | bsd | bsd( style)? licen[cs]e
bsd-2-clause | bsd | (simplified|freebsd|2 clause|two clause) (bsd )?licen[cs]e
bsd-2-clause | bsd | bsd 2 clause( licen[cs]e)?
bsd-3-clause | bsd | (new|modified|revised|3 clause|three clause) bsd( licen[cs]e)?
bsd-3-clause | bsd | bsd 3 clause( licen[cs]e)?
bsd-4-clause | bsd | (original|4 clause|four clause) bsd licen[cs]e
bsl-1.0 | boost | boost software licen[cs]e( version| v)?( 1 0)?
busl | business source | business source licen[cs]e( 1 1)?
cc-by | creative commons | creative commons attribution( [1-4] [05])?( international| unported| generic)?( licen[cs]e)?
cc-by-nc | noncommercial | (creative commons )?attribution noncommercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc | non commercial | (creative commons )?attribution non commercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc-sa | noncommercial sharealike | (creative commons )?attribution noncommercial sharealike( [1-4] [05])?( international| unported)?
cc-by-nd | noderivs | (creative commons )?attribution noderivs( [1-4] [05])?( international| unported)?
cc-by-nd | noderivatives | (creative commons )?attribution noderivatives( [1-4] [05])?( international| unported)?
cc-by-sa | sharealike | (creative commons )?attribution sharealike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-sa | share alike | (creative commons )?attribution share alike( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | commons zero | creative commons zero
cddl | common development | common development and distribution licen[cs]e( version| v)?( 1 [01])?
cecill | cecill | cecill( b| c)?( licen[cs]e)?
cpl-1.0 | common public license | common public license
epl | eclipse | eclipse public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e( version| v)? ?1( 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e( version| v)? ?2( 0)?
eupl | european union | european union public licen[cs]e( version| v)?( 1 [12])?
gfdl | free documentation | (gnu )?free documentation licen[cs]e( version| v)?( 1 [123])?
gpl-2.0 | general public | (gnu )?general public licen[cs]e( version| v)? ?2( 0)?
gpl-3.0 | general public | (gnu )?general public licen[cs]e( version| v)? ?3( 0)?
gpl | gpl | (gnu )?gpl
gpl-2.0 | gpl | (gnu )?gpl v?2( 0)?
gpl-2.0 | gplv2 | (gnu )?gplv2( 0)?
gpl-3.0 | gpl | (gnu )?gpl v?3( 0)?
gpl-3.0 | gplv3 | (gnu )?gplv3( 0)?
isc | isc | isc licen[cs]e
lgpl | lesser | (gnu )?lesser general public licen[cs]e
lgpl | library general | (gnu )?library general public licen[cs]e
lgpl-2.1 | lesser | (gnu )?lesser general public licen[cs]e( version| v)? ?2 1
lgpl-3.0 | lesser | (gnu )?lesser general public licen[cs]e( version| v)? ?3( 0)?
lgpl | lgpl | (gnu )?lgpl( v?[23]( [01])?)?
lgpl-2.1 | lgplv2 | (gnu )?lgplv2 1
lgpl-3.0 | lgplv3 | (gnu )?lgplv3( 0)?
lppl | latex project | latex project public licen[cs]e( version| v)?( 1 [0-3]c?)?
mit | mit | (the )?mit( x11| expat| style)? licen[cs]e
mit | expat | expat licen[cs]e
mit-0 | mit no attribution | mit no attribution
mpl | mozilla | mozilla public licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e( version| v)? ?1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e( version| v)? ?2( 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa open source licen[cs]e
odbl-1.0 | open database | open database licen[cs]e( v1 0| version 1 0)?
odc-by | open data commons | open data commons attribution licen[cs]e
ofl-1.1 | open font | (sil )?open font licen[cs]e( version| v)?( 1 1)?
osl-3.0 | open software license | open software license( version| v)?( 3 0)?
php | php | php licen[cs]e( version| v)?( 3 0?1?)?
postgresql | postgresql | postgresql licen[cs]e
psf | python software | python software foundation licen[cs]e( version| v)?( 2)?
sspl | server side | server side public licen[cs]e( version| v)?( 1)?
unlicense | unlicense | (the )?unlicense
upl-1.0 | universal permissive | universal permissive licen[cs]e( version| v)?( 1 0)?
wtfpl | wtfpl | wtfpl
x11 | x11 | x11 licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
zpl | zope | zope public licen[cs]e( version| v)?( 2 [01])?
"""

#: Notices that name no license.
NOTICES = r"""
copyright | copyright | copyright( c)? (19|20)[0-9]{2}( (19|20)[0-9]{2})?
copyright | copyright | copyright( c)? by
licensed | licensed | (is|are|and) licensed under
licensed | licensed | licensed under the terms of
proprietary | proprietary | proprietary licen[cs]e
proprietary | end user | end user licen[cs]e agreement
reserved | rights reserved | (some|no) rights reserved
terms-of-use | terms of | (subject to|governed by|under) (the|our) terms of (use|service)
"""

#: Signatures by decreasing priority, each kind with how sure a detection is.
KINDS = ((ADDRESSES, 0.95), (SENTENCES, 0.9), (NAMES, 0.8), (NOTICES, 0.4))


def license_rules() -> list[tuple[int, str, str, str, float]]:
    """All signatures in order: priority (0 is the highest), label, keyword, pattern and certainty."""
    rules = []
    for name in SPDX_IDENTIFIERS.split():
        words = re.sub("[^a-z0-9]+", " ", name.lower())
        rules.append((0, name.lower(), "spdx license", f"spdx license identifier {words}", 1.0))
    for priority, (table, certainty) in enumerate(KINDS, start=1):
        for line in table.strip().splitlines():
            label, keyword, pattern = (part.strip() for part in line.split(" | "))
            rules.append((priority, label, keyword, pattern, certainty))
    return rules
