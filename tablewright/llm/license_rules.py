"""Rules that detect licences and rights notices by name, abbreviation or distinctive phrase.

Each pattern is a Java regular expression matched against whole lower-case words separated by
single spaces; "CC BY-NC 4.0" is normalised to ``cc by nc 4 0``. Every match of a pattern must
contain the rule's keyword. Earlier rules have priority.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def _parse_rules(confidence: float, table: str) -> list[Rule]:
    """Parse one rule from each ``label keyword pattern`` line."""
    return [
        Rule(*line.split(maxsplit=2), confidence) for line in table.strip().splitlines()
    ]


_NEGATIONS = """
not-licensed not not (?:licen[sc]ed|released|available|distributed) under (?:the |an? )?(?:gnu )?[al]?gpl
not-licensed not not (?:licen[sc]ed|released|distributed) under (?:the |an? )?(?:mit|bsd|apache)(?: licen[sc]e)?
not-licensed not not (?:licen[sc]ed|released|available) under (?:an? |any )?creative commons
not-licensed domain not (?:in|part of) the public domain
"""

_LICENSE_TEXTS = """
mit hereby permission is hereby granted free of charge to any person obtaining a copy of this software
mit substantial shall be included in all copies or substantial portions of the software
bsl-1.0 organization permission is hereby granted free of charge to any person or organization
ofl-1.1 font obtaining a copy of the font software
ofl-1.1 font with reserved font names?
unicode unicode obtaining a copy of the unicode data files
x11 consortium the name of the x consortium shall not be used in advertising
isc hereby distribute this software for any purpose with or without fee is hereby granted
hpnd hereby its documentation for any purpose and without fee is hereby granted
postgresql hereby without fee and without a written agreement is hereby granted
bsd-4-clause advertising all advertising materials mentioning features or use of this software
bsd-3-clause endorse be used to endorse or promote products derived from this software
bsd redistribution redistribution and use in source and binary forms
bsd redistributions redistributions of source code must retain the above copyright notice
bsd redistributions redistributions in binary form must reproduce the above copyright notice
zlib misrepresented the origin of this software must not be misrepresented
zlib plainly altered source versions must be plainly marked as such
unlicense unencumbered free and unencumbered software released into the public domain
apache-2.0 apache licensed to the apache software foundation(?: asf)? under one or more
apache-2.0 reproduction terms and conditions for use reproduction and distribution
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
mpl-2.0 incompatible this source code form is incompatible with secondary licenses
openssl openssl this product includes software developed by the openssl project
json evil the software shall be used for good not evil
beerware beer you can buy me a beer in return
fsf-all-permissive royalty permitted in any medium without royalty provided the copyright notice
fsf-unlimited unlimited gives unlimited permission to copy(?: and or)? distribute
gfdl invariant with no invariant sections(?: with)? no front cover texts
cc0 waived has waived all copyright and related or neighbou?ring rights
blessing blessing in place of a legal notice here is a blessing
classpath-exception classpath classpath exception
llvm-exception llvm with llvm exceptions?
gcc-exception gcc gcc runtime library exception
"""

_URLS = """
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by creativecommons creativecommons org licenses by
cc0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
apache-2.0 apache apache org licenses license 2 0
agpl gnu gnu org licenses agpl
lgpl gnu gnu org licenses(?: old licenses)? lgpl
gfdl gnu gnu org (?:licenses|copyleft) fdl
gpl gnu gnu org (?:licenses(?: old licenses)?|copyleft) gpl
mit opensource opensource org licenses? mit
bsd-3-clause opensource opensource org licenses? bsd 3 clause
bsd-2-clause opensource opensource org licenses? bsd 2 clause
isc opensource opensource org licenses? isc
mpl-2.0 mozilla mozilla org mpl 2 0
epl-2.0 eclipse eclipse org legal epl (?:2 0|v20)
epl-1.0 eclipse eclipse org legal epl v10
bsl-1.0 boost boost org license 1 0
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
pddl opendatacommons opendatacommons org licenses pddl
ofl-1.1 ofl scripts sil org ofl
unlicense unlicense unlicense org
"""

_VERSIONED_NAMES = """
agpl-3.0 affero affero general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)3
lgpl-3.0 lesser lesser general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)3
lgpl-2.1 lesser lesser general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)2 1
lgpl-2.0 general library general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)2
gpl-3.0 general general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)3
gpl-2.0 general general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)2
gpl-1.0 general general public licen[sc]e(?: as published by the free software foundation)?(?: either)? (?:version |v ?)1
gpl-3.0 gnu version 3 of the gnu general public licen[sc]e
gpl-2.0 gnu version 2 of the gnu general public licen[sc]e
agpl-3.0 agpl agpl (?:version |v ?)?3
agpl-3.0 agplv3 agplv3
lgpl-3.0 lgpl lgpl (?:version |v ?)?3
lgpl-3.0 lgplv3 lgplv3
lgpl-2.1 lgpl lgpl (?:version |v ?)?2 1
lgpl-2.1 lgplv2 lgplv2 1
lgpl-2.0 lgpl lgpl (?:version |v ?)?2
gpl-3.0 gpl gpl (?:version |v ?)?3
gpl-3.0 gplv3 gplv3
gpl-2.0 gpl gpl (?:version |v ?)?2
gpl-2.0 gplv2 gplv2
gfdl-1.3 documentation free documentation licen[sc]e (?:version |v ?)1 3
gfdl-1.2 documentation free documentation licen[sc]e (?:version |v ?)1 2
apache-2.0 apache apache(?: software)?(?: licen[sc]e)? (?:version |v ?)?2 0
apache-2.0 apache apache (?:licen[sc]e (?:version |v ?)?2|v?2 licen[sc]ed?)
apache-1.1 apache apache(?: software)? licen[sc]e (?:version |v ?)?1 1
mpl-2.0 mozilla mozilla public licen[sc]e (?:version |v ?)?2
mpl-1.1 mozilla mozilla public licen[sc]e (?:version |v ?)?1 1
mpl-2.0 mpl mpl (?:version |v ?)?2
mpl-1.1 mpl mpl (?:version |v ?)?1 1
epl-2.0 eclipse eclipse public licen[sc]e (?:version |v ?)?2
epl-1.0 eclipse eclipse public licen[sc]e (?:version |v ?)?1
epl-2.0 epl epl (?:v ?)?2 0
epl-1.0 epl epl (?:v ?)?1 0
eupl-1.2 eupl eupl (?:version |v ?)?1 2
eupl-1.1 eupl eupl (?:version |v ?)?1 1
cddl-1.1 cddl cddl (?:version |v ?)?1 1
cddl-1.0 cddl cddl (?:version |v ?)?1 0
artistic-2.0 artistic artistic(?: licen[sc]e)? (?:version |v ?)?2 0
afl-3.0 academic academic free licen[sc]e (?:version |v ?)?3
osl-3.0 osl osl (?:v ?)?3 0
bsl-1.0 bsl bsl 1 0
busl-1.1 busl busl 1 1
ofl-1.1 ofl ofl (?:v ?)?1 1
bsd-4-clause bsd bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[sc]e
bsd-3-clause bsd bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e
bsd-2-clause bsd bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd licen[sc]e
bsd-2-clause freebsd freebsd licen[sc]e
0bsd bsd bsd zero clause|zero clause bsd
0bsd 0bsd 0bsd
mit-0 mit mit no attribution|identifier mit 0
cc-by-nc-nd cc cc by nc nd
cc-by-nc-sa cc cc by nc sa
cc-by-nc cc cc by nc
cc-by-nd cc cc by nd
cc-by-sa cc cc by sa
cc-by cc cc by [1-4] [05]
cc0 cc0 cc0
cc0 cc cc zero
cc0 commons creative commons (?:zero|public domain dedication)
cc-by-nc-nd attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc attribution (?:creative commons )?attribution non ?commercial
cc-by-nd attribution (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa attribution (?:creative commons )?attribution share ?alike
cc-by-nc-nd namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc namensnennung namensnennung nicht ?kommerziell
cc-by-nd namensnennung namensnennung keine ?bearbeitung(?:en)?
cc-by-sa namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd commerciale attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa commerciale attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc commerciale attribution pas d[ ’]utilisation commerciale
cc-by-nd attribution attribution pas de modification
cc-by-sa attribution attribution partage dans les mêmes conditions
cc-by-nc-nd nocomercial (?:atribución|reconocimiento) nocomercial sin(?:obra)?derivadas?
cc-by-nc-sa nocomercial (?:atribución|reconocimiento) nocomercial compartirigual
cc-by-nc nocomercial (?:atribución|reconocimiento) nocomercial
cc-by-nd sinderivadas (?:atribución|reconocimiento) sinderivadas
cc-by-sa compartirigual (?:atribución|reconocimiento) compartirigual
cc-by commons creative commons (?:attribution|namensnennung|atribución|reconocimiento)
"""

_NAMES = """
agpl affero affero (?:general public licen[sc]e|gpl)
lgpl general (?:lesser|library) general public licen[sc]e
lgpl lesser lesser gpl
gpl gnu gnu (?:(?:general )?public licen[sc]e|gpl)
gpl générale licence publique générale
gpl licencia licencia pública general
gfdl gnu gnu (?:free documentation licen[sc]e|fdl)
apache apache apache(?: software)? licen[sc]ed?
mit mit mit licen[sc]ed?|licen[sc]e(?: identifier)? mit|licen[sc]ed under(?: the)? mit
mit expat expat licen[sc]e
x11 x11 x11 licen[sc]e
bsd bsd bsd(?: style)? licen[sc]ed?
isc isc isc licen[sc]e|licen[sc]e(?: identifier)? isc
zlib zlib zlib(?: libpng)? licen[sc]e|licen[sc]e(?: identifier)? zlib
mpl mozilla mozilla public licen[sc]e
npl netscape netscape public licen[sc]e
epl eclipse eclipse public licen[sc]e
edl eclipse eclipse distribution licen[sc]e
cpl license common public license
cpal attribution common public attribution licen[sc]e
cddl distribution common development and distribution licen[sc]e
ipl ibm ibm public licen[sc]e
eupl european european union public licen[sc]e
cecill-b cecill cecill b
cecill-c cecill cecill c
artistic artistic artistic licen[sc]e (?:version|v ?[12]|[12])|under the(?: terms of the)? artistic licen[sc]e
artistic perl under the same terms as perl(?: 5)? itself
afl academic academic free licen[sc]e
osl license open software license
ecl educational educational community licen[sc]e
bsl-1.0 boost boost software licen[sc]e
psf python python software foundation licen[sc]e
php php php licen[sc]e
ruby ruby ruby licen[sc]e
postgresql postgresql postgresql licen[sc]e
openssl openssl openssl licen[sc]e
openldap openldap openldap public licen[sc]e
sleepycat sleepycat sleepycat(?: public)? licen[sc]e
ncsa ncsa ncsa open source licen[sc]e
nasa nasa nasa open source agreement
apsl apple apple public source licen[sc]e
ms-pl microsoft microsoft public licen[sc]e
ms-rl reciprocal microsoft reciprocal licen[sc]e
rpl reciprocal reciprocal public licen[sc]e
qpl license q public license
upl permissive universal permissive licen[sc]e
mulanpsl mulan mulan (?:permissive software licen[sc]e|psl)
blueoak oak blue oak model licen[sc]e
zpl zope zope public licen[sc]e
lppl latex latex project public licen[sc]e
w3c w3c w3c (?:software|document)(?: and document)?(?: notice and)? licen[sc]e
unicode unicode unicode(?: inc)? licen[sc]e
vim vim vim licen[sc]e
ofl-1.1 font open font licen[sc]e
ufl ubuntu ubuntu font licen[sc]e
cern-ohl cern cern (?:open hardware licen[sc]e|ohl)
odbl database open database licen[sc]e
odc-by commons open data commons attribution licen[sc]e
pddl dedication public domain dedication and licen[sc]e
cdla-permissive permissive (?:community data licen[sc]e agreement|cdla) permissive
cdla-sharing sharing (?:community data licen[sc]e agreement|cdla) sharing
ogl government open government licen[sc]e
etalab ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
opl publication open publication licen[sc]e
open-game license open game license
free-art license free art license
free-art libre licence art libre
sspl server server side public licen[sc]e
busl-1.1 license business source license
elastic elastic elastic licen[sc]e
fsl functional functional source licen[sc]e
commons-clause commons commons clause
polyform-noncommercial polyform polyform non ?commercial
polyform-shield polyform polyform shield
hippocratic hippocratic hippocratic licen[sc]e
rail responsible responsible ai licen[sc]e
unlicense unlicense the unlicense|licen[sc]e(?: identifier)? unlicense
beerware beerware beerware
"""

_NOTICES = """
no-ai-training train may not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)
no-ai-training mining (?:all rights (?:are )?reserved )?including (?:those|rights) for text and data mining
no-ai-training noai noai
reserved reserved all rights reserved
reserved reserved all rights are reserved
reserved vorbehalten alle rechte vorbehalten
reserved réservés tous droits réservés
reserved reservados todos (?:los derechos|os direitos) reservados|reservados todos los derechos
reserved riservati tutti i diritti(?: sono)? riservati
reserved voorbehouden alle rechten voorbehouden
reserved zastrzeżone wszelkie prawa zastrzeżone
reserved защищены [Вв]се права защищены
reserved reproduced no part of this (?:publication|book|work|document|website) may be reproduced
reserved rewritten may not be published broadcast rewritten or redistributed
some-rights-reserved reserved some rights reserved
proprietary proprietary proprietary and confidential|confidential and proprietary
proprietary prohibited unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} prohibited
proprietary agreement end user licen[sc]e agreement
non-commercial only for (?:personal(?: and)? )?non ?commercial (?:use|purposes) only
research-only research for (?:academic |non ?commercial )?research (?:use|purposes) only
public-domain domain (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain this (?:work|file|code|software|image|text) is in the public domain
public-domain domain public domain mark
public-domain gemeinfrei ist gemeinfrei
us-government-work government work of the (?:united states|u s|us)(?: federal)? government
crown-copyright crown crown copyright
"""

_MENTIONS = """
gpl general general public license
cc-by cc cc by
agpl agpl agpl
lgpl lgpl lgpl
gpl gpl gpl
gfdl gfdl gfdl
eupl eupl eupl
cddl cddl cddl
cecill cecill cecill
lppl lppl lppl
odbl odbl odbl
sspl sspl sspl
wtfpl wtfpl wtfpl
rail openrail openrail
creative-commons commons creative commons
copyright copyright copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright © © (?:19|20)[0-9]{2}
"""

RULES = [
    *_parse_rules(0.9, _NEGATIONS),
    *_parse_rules(0.99, _LICENSE_TEXTS),
    *_parse_rules(0.97, _URLS),
    *_parse_rules(0.95, _VERSIONED_NAMES),
    *_parse_rules(0.85, _NAMES),
    *_parse_rules(0.8, _NOTICES),
    *_parse_rules(0.5, _MENTIONS),
]
