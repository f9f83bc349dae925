"""Signatures of common licenses.

One license per line of ``LICENSES``: its SPDX id, then two signatures, each keywords
(parted by slashes) and a regular expression, of which every match holds one of the
keywords.  The first finds the license by name, the second by its own text or a notice.
Where a license repeats another one's text, its expression spans that text, and
it stands before the other.  ``SHORT_FORMS`` are usual abbreviations: SPDX id, keywords, expression.
Expressions ignore case, and a space in them stands for any white space and comment marks.
"""

LICENSES = r"""
AGPL-3.0-or-later | affero | gnu affero general public license,? (?:version 3|v3)(?:\.0)? or (?:any )?later | affero | affero general public license[^.]{0,200}version 3[^.]{0,80}any later version
AGPL-3.0-only | affero | gnu affero general public license,? (?:version 3|v3)(?:\.0)? only | affero | gnu affero general public license version 3, 19 november 2007(?:[\s\S]{0,40000}?for more information on this, and how to apply and follow the gnu agpl)?
AGPL-1.0 | affero | affero general public license,? (?:version 1|v1)(?:\.0)? | affero | affero inc\.[^.]{0,80}version 1, march 2002
LGPL-3.0-or-later | lesser | gnu lesser general public license,? (?:version 3|v3)(?:\.0)? or (?:any )?later | lesser | lesser general public license[^.]{0,200}version 3[^.]{0,80}any later version
LGPL-3.0-only | lesser | (?:gnu )?lesser general public license,? (?:version 3|v3)(?:\.0)? | lesser | incorporates the terms and conditions of version 3 of the gnu general public license[^.]{0,200}lesser
LGPL-2.1-or-later | lesser | gnu lesser general public license,? (?:version 2\.1|v2\.1) or (?:any )?later | lesser | lesser general public license[^.]{0,200}version 2\.1[^.]{0,80}any later version
LGPL-2.1-only | lesser | (?:gnu )?lesser general public license,? (?:version 2\.1|v2\.1) | lesser | gnu lesser general public license version 2\.1, february 1999(?:[\s\S]{0,30000}?that.s all there is to it)?
LGPL-2.0-only | library | (?:gnu )?library general public license,? (?:version 2|v2)(?:\.0)? | library | gnu library general public license version 2, june 1991
GPL-3.0-or-later | gnu | gnu general public license,? (?:version 3|v3)(?:\.0)? or (?:any )?later | gnu | gnu general public license[^.]{0,200}version 3 of the license, or[^.]{0,40}any later version
GPL-3.0-only | gnu | gnu (?:gpl|general public license),? (?:version 3|v3)(?:\.0)? | gnu | gnu general public license version 3, 29 june 2007(?:[\s\S]{0,40000}?why-not-lgpl)?
GPL-2.0-or-later | gnu | gnu general public license,? (?:version 2|v2)(?:\.0)? or (?:any )?later | gnu | gnu general public license[^.]{0,200}version 2 of the license, or[^.]{0,40}any later version
GPL-2.0-only | gnu | gnu (?:gpl|general public license),? (?:version 2|v2)(?:\.0)? | gnu | gnu general public license version 2, june 1991(?:[\s\S]{0,20000}?general public license instead of this license)?
GPL-1.0-only | gnu | gnu general public license,? (?:version 1|v1)(?:\.0)? | gnu | gnu general public license version 1, february 1989
GFDL-1.3 | gnu | gnu free documentation license,? (?:version 1\.3|v1\.3) | gnu | gnu free documentation license version 1\.3, 3 november 2008
GFDL-1.2 | gnu | gnu free documentation license,? (?:version 1\.2|v1\.2) | gnu | gnu free documentation license version 1\.2, november 2002
Apache-2.0 | apache | apache (?:software )?license,? (?:version 2|v2|2)(?:\.0)? | apache | apache\.org/licenses/license-2\.0
Apache-1.1 | apache | apache software license,? (?:version )?1\.1 | apache | redistribution and use in source and binary forms[\s\S]{0,2500}?products derived from this software may not be called .?apache
Apache-1.0 | apache | apache (?:software )?license,? (?:version )?1\.0 | apache | developed by the apache group for use in the apache http server project
X11 | x11 | (?:the )?x11 license | consortium | permission is hereby granted, free of charge, to any person obtaining a copy of this software[\s\S]{0,1800}?the name of the x consortium shall not be used in advertising
NCSA | ncsa | (?:university of illinois/)?ncsa open source license | illinois | permission is hereby granted, free of charge, to any person obtaining a copy of this software[\s\S]{0,1800}?neither the names of[^.]{0,120}university of illinois
MIT-0 | attribution | mit no attribution | permission | permission is hereby granted, free of charge, to any person obtaining a copy of this software[\s\S]{0,500}?furnished to do so\.
MIT-Modern-Variant | modern | mit license modern variant | permission | permission is hereby granted, without written agreement and without license or royalty fees
MIT | mit | (?:the )?mit license(?: \(mit\))? | permission | permission is hereby granted, free of charge, to any person obtaining a copy of this software
curl | curl | (?:the )?curl license | stenberg | daniel stenberg[\s\S]{0,300}?with or without fee is hereby granted, provided
ISC | isc | (?:the )?isc license | permission | permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided
0BSD | bsd | (?:bsd zero[- ]clause|zero[- ]clause bsd|0-clause bsd) license | fee | modify, and/or distribute this software for any purpose with or without fee is hereby granted\.
PHP-3.01 | php | php license,? (?:version |v)?3\.01 | php | redistribution and use in source and binary forms[\s\S]{0,2500}?this product includes php software, freely available
BSD-4-Clause | bsd | (?:bsd[- ]4[- ]clause|4[- ]clause bsd|original bsd) license | advertising | redistribution and use in source and binary forms[\s\S]{0,1500}?all advertising materials mentioning features or use of this software must display(?:[\s\S]{0,800}?used to endorse or promote products derived from this software without specific prior written permission)?
BSD-3-Clause-Clear | clear | (?:bsd[- ]3[- ]clause clear|clear bsd) license | patent | redistribution and use in source and binary forms[\s\S]{0,2000}?no express or implied licenses to any party's patent rights are granted by this license
BSD-3-Clause | bsd | (?:bsd[- ]3[- ]clause|3[- ]clause bsd|new bsd|modified bsd) license | endorse | redistribution and use in source and binary forms[\s\S]{0,1500}?used to endorse or promote products derived from this software
BSD-2-Clause | bsd | (?:bsd[- ]2[- ]clause|2[- ]clause bsd|simplified bsd|freebsd) license | redistribution | redistribution and use in source and binary forms, with or without modification, are permitted
MPL-2.0 | mozilla | mozilla public license,? (?:version |v)?2\.0 | mozilla | subject to the terms of the mozilla public license, v\. 2\.0
MPL-1.1 | mozilla | mozilla public license,? (?:version |v)?1\.1 | mozilla | subject to the mozilla public license version 1\.1
MPL-1.0 | mozilla | mozilla public license,? (?:version |v)?1\.0 | mozilla | subject to the mozilla public license version 1\.0
EPL-2.0 | eclipse | eclipse public license,? (?:- )?(?:version |v)?2\.0 | eclipse | eclipse\.org/legal/epl-2\.0
EPL-1.0 | eclipse | eclipse public license,? (?:- )?(?:version |v)?1\.0 | eclipse | eclipse\.org/legal/epl-v10
EDL-1.0 | eclipse | eclipse distribution license,? (?:- )?(?:version |v)?1\.0 | eclipse | eclipse\.org/org/documents/edl-v10
CDDL-1.1 | cddl | cddl,? (?:version |v)?1\.1 | distribution | common development and distribution license \(?cddl\)? version 1\.1
CDDL-1.0 | cddl | cddl,? (?:version |v)?1\.0 | distribution | common development and distribution license \(?cddl\)? version 1\.0
CPL-1.0 | common | common public license,? (?:version |v)?1\.0 | common | accompanying program is provided under the terms of this common public license
IPL-1.0 | ibm | ibm public license,? (?:version |v)?1\.0 | ibm | accompanying program is provided under the terms of this ibm public license
EUPL-1.2 | eupl/european | (?:eupl|european union public licen[cs]e),? (?:version |v\.? ?)?1\.2 | european | european union public licen[cs]e v\. ?1\.2
EUPL-1.1 | eupl/european | (?:eupl|european union public licen[cs]e),? (?:version |v\.? ?)?1\.1 | european | european union public licen[cs]e v\. ?1\.1
CC0-1.0 | cc0 | cc0 1\.0(?: universal)? | creativecommons | creativecommons\.org/publicdomain/zero/1\.0
CC-BY-NC-SA-4.0 | creative | creative commons attribution[- ]noncommercial[- ]sharealike 4\.0 | creativecommons | creativecommons\.org/licenses/by-nc-sa/4\.0
CC-BY-NC-ND-4.0 | creative | creative commons attribution[- ]noncommercial[- ]noderivatives 4\.0 | creativecommons | creativecommons\.org/licenses/by-nc-nd/4\.0
CC-BY-NC-4.0 | creative | creative commons attribution[- ]noncommercial 4\.0 | creativecommons | creativecommons\.org/licenses/by-nc/4\.0
CC-BY-ND-4.0 | creative | creative commons attribution[- ]noderivatives 4\.0 | creativecommons | creativecommons\.org/licenses/by-nd/4\.0
CC-BY-SA-4.0 | creative | creative commons attribution[- ]sharealike 4\.0 | creativecommons | creativecommons\.org/licenses/by-sa/4\.0
CC-BY-SA-3.0 | creative | creative commons attribution[- ]sharealike 3\.0 | creativecommons | creativecommons\.org/licenses/by-sa/3\.0
CC-BY-4.0 | creative | creative commons attribution 4\.0 | creativecommons | creativecommons\.org/licenses/by/4\.0
CC-BY-3.0 | creative | creative commons attribution 3\.0 | creativecommons | creativecommons\.org/licenses/by/3\.0
Unlicense | unlicense | (?:the )?unlicense | unencumbered | this is free and unencumbered software released into the public domain
WTFPL | wtfpl | wtfpl(?: version 2)? | fuck | do what the fuck you want to public license
Zlib | zlib | (?:the )?zlib(?:/libpng)? license | misrepresented | the origin of this software must not be misrepresented
libpng-2.0 | png | png reference library license version 2 | libpng | libpng is supplied as is\. the contributing authors
BSL-1.0 | boost | boost software license,? (?:- )?(?:version |v)?1\.0 | boost | boost\.org/license_1_0
PSF-2.0 | python/psf | (?:python software foundation|psf) license,? (?:version |v)?2 | python | agreement is between the python software foundation
Artistic-2.0 | artistic | (?:the )?artistic license,? (?:version |v)?2\.0 | artistic | this artistic license[^.]{0,80}standard version
Artistic-1.0 | artistic | (?:the )?artistic license,? (?:version |v)?1\.0 | artistic | state the conditions under which a package may be copied[^.]{0,200}artistic
OFL-1.1 | ofl/font | (?:sil )?(?:ofl|open font license),? (?:version |v)?1\.1 | font | licensed under the sil open font license, version 1\.1
PostgreSQL | postgresql | postgresql licen[cs]e | postgresql | postgresql database management system \(formerly known as postgres
Ruby | ruby | (?:the )?ruby license | ruby | ruby is copyrighted free software by yukihiro matsumoto
Vim | vim | (?:the )?vim license | vim | no restrictions on distributing unmodified copies of vim
OpenSSL | openssl | openssl license | openssl | developed by the openssl project for use in the openssl toolkit
AFL-3.0 | academic | academic free license,? (?:version |v\.? ?)?3\.0 | academic | licensed under the academic free license version 3\.0
OSL-3.0 | osl/software | (?:osl|open software license),? (?:version |v\.? ?)?3\.0 | open | licensed under the open software license version 3\.0
MS-PL | microsoft | microsoft public license(?: \(ms-pl\))? | ms | ms-pl license
MS-RL | microsoft | microsoft reciprocal license(?: \(ms-rl\))? | ms | ms-rl license
Unicode-3.0 | unicode | unicode license (?:version |v)?3 | unicode | unicode data files and any associated documentation
W3C | w3c | w3c software (?:notice and )?license | w3c | distributed under the w3c software license
BUSL-1.1 | business | business source license,? (?:version |v)?1\.1 | change | change license[^.]{0,200}business source license
SSPL-1.0 | sspl | sspl,? (?:version |v)?1 | server | server side public license,? (?:version |v)?1
Elastic-2.0 | elastic | elastic license,? (?:version |v)?2(?:\.0)? | elastic | provide the software to third parties as a hosted or managed service[^.]{0,300}elastic
Commons-Clause | commons | commons clause license condition(?: v1\.0)? | sell | the license does not grant to you, the right to sell the software
ODbL-1.0 | odbl | odbl,? (?:version |v)?1\.0 | database | open (?:data commons open )?database license
ODC-By-1.0 | odc | odc-by,? (?:version |v)?1\.0 | data | open data commons attribution license
PDDL-1.0 | pddl | pddl,? (?:version |v)?1\.0 | data | open data commons public domain dedication
"""

SHORT_FORMS = r"""
AGPL-3.0-or-later | agpl | agpl(?:[- ])?v?3(?:\.0)?(?:\+| or later)
AGPL-3.0-only | agpl | agpl(?:[- ])?v?3(?:\.0)?
LGPL-3.0-or-later | lgpl | lgpl(?:[- ])?v?3(?:\.0)?(?:\+| or later)
LGPL-3.0-only | lgpl | lgpl(?:[- ])?v?3(?:\.0)?
LGPL-2.1-or-later | lgpl | lgpl(?:[- ])?v?2\.1(?:\+| or later)
LGPL-2.1-only | lgpl | lgpl(?:[- ])?v?2\.1
GPL-3.0-or-later | gpl | gpl(?:[- ])?v?3(?:\.0)?(?:\+| or later)
GPL-3.0-only | gpl | gpl(?:[- ])?v?3(?:\.0)?
GPL-2.0-or-later | gpl | gpl(?:[- ])?v?2(?:\.0)?(?:\+| or later)
GPL-2.0-only | gpl | gpl(?:[- ])?v?2(?:\.0)?
Apache-2.0 | apache | apache[- ]2\.0
BSD-4-Clause | bsd | (?:bsd[- ]4[- ]clause|4[- ]clause bsd)
BSD-3-Clause | bsd | (?:bsd[- ]3[- ]clause|3[- ]clause bsd)
BSD-2-Clause | bsd | (?:bsd[- ]2[- ]clause|2[- ]clause bsd)
MPL-2.0 | mpl | mpl[- ]v?2\.0
EPL-2.0 | epl | epl[- ]v?2\.0
EPL-1.0 | epl | epl[- ]v?1\.0
CC-BY-NC-SA-4.0 | cc | cc[- ]by[- ]nc[- ]sa[- ]4\.0
CC-BY-NC-ND-4.0 | cc | cc[- ]by[- ]nc[- ]nd[- ]4\.0
CC-BY-NC-4.0 | cc | cc[- ]by[- ]nc[- ]4\.0
CC-BY-ND-4.0 | cc | cc[- ]by[- ]nd[- ]4\.0
CC-BY-SA-4.0 | cc | cc[- ]by[- ]sa[- ]4\.0
CC-BY-SA-3.0 | cc | cc[- ]by[- ]sa[- ]3\.0
CC-BY-4.0 | cc | cc[- ]by[- ]4\.0
CC-BY-3.0 | cc | cc[- ]by[- ]3\.0
"""
