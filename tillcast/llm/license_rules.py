"""Licence detection rules that match licence names, notices and distinctive sentences from licence texts.

A pattern is a regular expression over whole lower-case words separated by single spaces. Punctuation is only a word
delimiter, so "GPL-2.0+" becomes "gpl 2 0". ``\\S+`` matches any word. Spaces are not allowed in character classes.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A pattern evaluated only on texts containing one of its keywords. Every match must contain one as a whole word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<cc>": "creative commons (?:licen[sc]e )?attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}


def _parse_rules(
    priority: int, confidence: float, rules_text: str
) -> tuple[LicenseRule, ...]:
    """Expand macros and parse one rule per line: a label, comma-separated keywords and a pattern."""
    for macro, expansion in _PATTERN_MACROS.items():
        rules_text = rules_text.replace(macro, expansion)
    fields = (line.split(maxsplit=2) for line in rules_text.strip().splitlines())
    return tuple(
        LicenseRule(label, tuple(keywords.split(",")), pattern, priority, confidence)
        for label, keywords, pattern in fields
    )


# Excerpts from the licence texts.
LICENSE_TEXTS = _parse_rules(
    4,
    0.99,
    r"""
mit           hereby           is hereby granted free of charge to any person obtaining a copy of this software
mit           substantial      this permission notice shall be included in all copies or substantial portions
x11           consortium       the name of the x consortium shall not be used in advertising
bsd           redistribution   redistribution and use in source and binary forms with or without modification
bsd-3-clause  endorse          be used to endorse or promote products derived from this software without specific prior
bsd-4-clause  mentioning       all advertising materials mentioning features or use of this software must display
isc           hereby           for any purpose with or without fee is hereby granted provided that the above copyright
0bsd          hereby           for any purpose with or without fee is hereby granted the software is provided
hpnd          hereby           and its documentation for any purpose and without fee is hereby granted
postgresql    hereby           for any purpose without fee and without a written agreement is hereby granted
zlib          misrepresented   the origin of this software must not be misrepresented
zlib          plainly          altered source versions must be plainly marked as such
bsl-1.0       hereby           permission is hereby granted free of charge to any person or organization obtaining
ncsa          restriction      to deal with the software without restriction
apache-2.0    apache           licensed to the apache software foundation asf under one or more contributor
apache-2.0    reproduction     terms and conditions for use reproduction and distribution
apache-1.1    apache           this product includes software developed by the apache software foundation
openssl       openssl          this product includes software developed by the openssl project
php           php              this product includes php software freely available from
gpl-3.0       copyleft         the gnu general public license is a free copyleft license for software
gpl-2.0       guarantee        general public license is intended to guarantee your freedom to share and change free
agpl-3.0      affero           the gnu affero general public license is a free copyleft license
lgpl-3.0      lesser           this version of the gnu lesser general public license incorporates the terms
lgpl-2.1      lesser           this license the lesser general public license applies to some specially designated
gfdl          invariant        with no invariant sections no front cover texts and no back cover texts
mpl-2.0       mpl              if a copy of the mpl was not distributed with this file
mpl-2.0       incompatible     this source code form is incompatible with secondary licenses
epl           eclipse          the accompanying program is provided under the terms of this eclipse public license
artistic      semblance        the copyright holder maintains some semblance of artistic control
ofl           font             neither the font software nor any of its individual components
unlicense     unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0       waived           has waived all copyright and related or neighbou?ring rights
beerware      beer             and you think this stuff is worth it you can buy me a beer in return
json          evil             the software shall be used for good not evil
blessing      blessing         in place of a legal notice here is a blessing
fsfap         royalty          are permitted in any medium without royalty provided the copyright notice
fsful         unlimited        gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it
unicode       unicode          obtaining a copy of the unicode data files and any associated documentation
elastic-2.0   hosted           you may not provide the software to third parties as a hosted or managed service
commons-clause  sell           the license does not grant to you the right to sell the software
""",
)

# Names that identify a specific version or variant.
EXACT_NAMES = _parse_rules(
    3,
    0.95,
    r"""
agpl-3.0      affero           (?:gnu )?affero general public <license> <fsf><v>3(?: 0)?
agpl-1.0      affero           affero general public <license> <v>1(?: 0)?
agpl-3.0      agpl,agpl3,agplv3  (?:gnu )?agpl(?: version | ?v?)3(?: 0)?
lgpl-3.0      lesser           (?:gnu )?lesser general public <license> <fsf><v>3(?: 0)?
lgpl-2.1      lesser           (?:gnu )?lesser general public <license> <fsf><v>2 1
lgpl-2.0      library          (?:gnu )?library general public <license> <fsf><v>2(?: 0)?
lgpl-3.0      lgpl,lgpl3,lgplv3  (?:gnu )?lgpl(?: version | ?v?)3(?: 0)?
lgpl-2.1      lgpl,lgpl2,lgplv2  (?:gnu )?lgpl(?: version | ?v?)2 1
lgpl-2.0      lgpl,lgpl2,lgplv2  (?:gnu )?lgpl(?: version | ?v?)2(?: 0)?
gpl-3.0       general          (?:gnu )?general public <license> <fsf><v>3(?: 0)?
gpl-2.0       general          (?:gnu )?general public <license> <fsf><v>2(?: 0)?
gpl-1.0       general          (?:gnu )?general public <license> <fsf><v>1(?: 0)?
gpl-3.0       gnu              version 3 of the gnu general public <license>
gpl-2.0       gnu              version 2 of the gnu general public <license>
gpl-3.0       gpl,gpl3,gplv3   (?:gnu )?gpl(?: version | ?v?)3(?: 0)?
gpl-2.0       gpl,gpl2,gplv2   (?:gnu )?gpl(?: version | ?v?)2(?: 0)?
gfdl-1.3      documentation    (?:gnu )?free documentation <license> <v>1 3
gfdl-1.2      documentation    (?:gnu )?free documentation <license> <v>1 2
gfdl-1.1      documentation    (?:gnu )?free documentation <license> <v>1 1
gfdl-1.3      gfdl             gfdl <v>1 3
apache-2.0    apache           apache (?:software )?(?:<license> )?<v>2(?: 0)?
apache-1.1    apache           apache (?:software )?<license> <v>1 1
apache-1.0    apache           apache (?:software )?<license> <v>1 0
apache-2.0    apache           apache org licenses license 2 0
mpl-2.0       mozilla          mozilla public <license> <v>2(?: 0)?
mpl-1.1       mozilla          mozilla public <license> <v>1 1
mpl-1.0       mozilla          mozilla public <license> <v>1 0
mpl-2.0       mpl              mpl <v>2 0
mpl-1.1       mpl              mpl <v>1 1
epl-2.0       eclipse          eclipse public <license> <v>2(?: 0)?
epl-1.0       eclipse          eclipse public <license> <v>1(?: 0)?
epl-2.0       epl              epl (?:<v>2 0|v20)
epl-1.0       epl              epl (?:<v>1 0|v10)
cddl-1.1      distribution     common development and distribution <license> (?:cddl )?<v>1 1
cddl-1.0      distribution     common development and distribution <license> (?:cddl )?<v>1 0
cddl-1.1      cddl             cddl <v>1 1
cddl-1.0      cddl             cddl <v>1 0
eupl-1.2      eupl,european    (?:eupl|european union public <license>) <v>1 2
eupl-1.1      eupl,european    (?:eupl|european union public <license>) <v>1 1
artistic-2.0  artistic         artistic (?:<license> )?<v>2 0
artistic-1.0  artistic         artistic (?:<license> )?<v>1 0
afl-3.0       afl,academic     (?:afl|academic free <license>) <v>3 0
afl-2.1       afl,academic     (?:afl|academic free <license>) <v>2 1
osl-3.0       osl,software     (?:osl|open software <license>) <v>3 0
osl-2.1       osl,software     (?:osl|open software <license>) <v>2 1
ecl-2.0       ecl,educational  (?:ecl|educational community <license>) <v>2 0
lppl-1.3      lppl,latex       (?:lppl|latex project public <license>) (?:either )?<v>1 3[abc]?
ofl-1.1       ofl,font         (?:sil )?(?:ofl|open font <license>) <v>1 1
zpl-2.1       zpl,zope         (?:zpl|zope public <license>) <v>2 1
apsl-2.0      apsl,apple       (?:apsl|apple public source <license>) <v>2 0
cecill-2.1    cecill           cecill (?:<license> )?<v>2 1
cecill-b      cecill           cecill b
cecill-c      cecill           cecill c
bsl-1.0       boost            boost software <license>(?: <v>1 0)?
bsl-1.0       bsl              bsl 1 0
busl-1.1      busl,business    (?:busl|business source <license>) <v>1 1
elastic-2.0   elastic          elastic <license> <v>2(?: 0)?
php-3.01      php              php <license> <v>3 01
python-2.0    psf,python       (?:psf|python software foundation) <license> <v>2(?: 0)?
bsd-4-clause  bsd              bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <license>
bsd-3-clause  bsd              bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause  bsd              (?:new|modified|revised) bsd <license>
bsd-2-clause  bsd              bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause  bsd,freebsd      (?:simplified bsd|freebsd) <license>
bsd-3-clause-clear  bsd        bsd 3 clause clear|clear bsd <license>
bsd-2-clause-patent  bsd       bsd 2 clause (?:plus )?patent
0bsd          0bsd,bsd         0bsd|bsd zero clause|zero clause bsd
mit-0         mit              mit no attribution|mit 0 <license>
mit           mit              (?:spdx license identifier|opensource org licenses?) mit
isc           isc              (?:spdx license identifier|opensource org licenses?) isc
cc-by-nc-nd   cc               cc by nc nd
cc-by-nc-sa   cc               cc by nc sa
cc-by-nc      cc               cc by nc
cc-by-nd      cc               cc by nd
cc-by-sa      cc               cc by sa
cc-by         cc               cc by [1-4] [05]
cc-by-nc-nd   commons          <cc> <nc> <nd>
cc-by-nc-sa   commons          <cc> <nc> <sa>
cc-by-nc      commons          <cc> <nc>
cc-by-nd      commons          <cc> <nd>
cc-by-sa      commons          <cc> <sa>
cc-by         commons          <cc>
cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by         creativecommons  creativecommons org licenses by
cc-by-sa      namensnennung    namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung    namensnennung nicht ?kommerziell
cc-by-nd      namensnennung    namensnennung keine bearbeitung(?:en)?
cc-by-sa      partage          attribution partage dans les mêmes conditions
cc-by-nc      commerciale      attribution pas d(?: |’)utilisation commerciale
cc-by-nd      modification     attribution pas de modification
cc-by-sa      atribución,reconocimiento  (?:atribución|reconocimiento) compartir ?igual
cc-by-nc      atribución,reconocimiento  (?:atribución|reconocimiento) no ?comercial
cc-by-nd      atribución,reconocimiento  (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc0-1.0       cc0              cc0(?: 1 0)?(?: universal)?
cc0-1.0       commons          creative commons zero
cc0-1.0       creativecommons  creativecommons org publicdomain zero
cc-pdm-1.0    creativecommons  creativecommons org publicdomain mark
odbl-1.0      odbl,database    (?:odbl|open database <license>) <v>1 0
odc-by-1.0    odc,commons      odc by|open data commons attribution <license>
pddl-1.0      dedication       public domain dedication (?:and )?<license>
cdla-permissive  cdla,community  (?:cdla|community data <license> agreement) permissive
cdla-sharing  cdla,community   (?:cdla|community data <license> agreement) sharing
ogl-uk-3.0    government       open government <license> <v>3(?: 0)?
ogl-canada    government       open government <license> canada
dl-de-by-2.0  datenlizenz      datenlizenz deutschland (?:– )?namensnennung
dl-de-zero-2.0  datenlizenz    datenlizenz deutschland (?:– )?zero
cern-ohl-s    cern             cern ohl s
cern-ohl-w    cern             cern ohl w
cern-ohl-p    cern             cern ohl p
polyform-noncommercial  polyform  polyform <nc>
polyform-small-business  polyform  polyform small business
mulanpsl-2.0  mulan,mulanpsl   mulan ?psl <v>2(?: 0)?
""",
)

# These three phrases are counted in every report, even when a more specific rule overlaps them.
COMMON_PHRASES = _parse_rules(
    2,
    0.8,
    r"""
cc-by         cc               cc by
gpl           general          general public license
reserved      reserved         all rights reserved
""",
)

# Licence and licence family names, and all-rights-reserved notices.
FAMILY_NAMES = _parse_rules(
    2,
    0.8,
    r"""
agpl          affero           (?:gnu )?affero (?:general public <license>|gpl)
lgpl          lesser,library   (?:gnu )?(?:lesser|library) (?:general public <license>|gpl)
gpl           gnu              gnu (?:(?:general )?public <license>|gpl)
gpl           publique         licence publique générale gnu
gpl           pública          licencia pública general (?:de )?gnu
agpl          agpl             (?:gnu )?agpl
lgpl          lgpl             (?:gnu )?lgpl
gpl           gpl              under (?:the )?gpl|gpl <license>d?
gfdl          gfdl,documentation  gfdl|(?:gnu )?free documentation <license>
mit           mit              mit (?:style |x11 |expat )?<license>d?
mit           mit              (?:licensed|released|distributed) under (?:the )?mit
mit           expat            expat <license>
x11           x11              x11 <license>
bsd           bsd              bsd (?:style |like )?<license>d?
isc           isc              isc <license>d?
zlib          zlib             zlib (?:libpng )?<license>
apache        apache           apache (?:software )?<license>d?
mpl           mozilla          mozilla public <license>
npl           netscape         netscape public <license>
epl           eclipse          eclipse public <license>
edl           eclipse          eclipse distribution <license>
cpl           common           common public <license>
cpal          attribution      common public attribution <license>
ipl           ibm              ibm public <license>
cddl          distribution     common development and distribution <license>
spl           sun              sun public <license>
sissl         sun              sun industry standards source <license>
eupl          eupl,european    eupl|european union public <license>
cecill        cecill           cecill
artistic      artistic         (?:perl|clarified|under the|terms of the) artistic <license>
afl           academic         academic free <license>
osl           software         open software <license>
ecl           educational      educational community <license>
efl           eiffel           eiffel forum <license>
erlpl         erlang           erlang public <license>
lppl          latex            latex project public <license>
lpl           lucent           lucent public <license>
ms-pl         microsoft        microsoft public <license>
ms-rl         microsoft        microsoft reciprocal <license>
rpl           reciprocal       reciprocal public <license>
qpl           q                q public <license>
upl           permissive       universal permissive <license>
sspl          sspl,server      sspl|server side public <license>
busl          business         business source <license>
fsl           functional       functional source <license>
commons-clause  commons        commons clause
ofl           font             (?:sil )?open font <license>
ufl           ubuntu           ubuntu font <license>
ipa           ipa              ipa font <license>
zpl           zope             zope public <license>
apsl          apple            apple public source <license>
nasa          nasa             nasa open source agreement
ncsa          ncsa             ncsa (?:open source )?<license>
python        psf,python       (?:psf|python software foundation) <license>
php           php              php <license>
ruby          ruby             ruby (?:s )?<license>
vim           vim              vim <license>
postgresql    postgresql       postgresql <license>
openssl       openssl,ssleay   (?:openssl|ssleay) <license>
openldap      openldap         openldap public <license>
sleepycat     sleepycat        sleepycat (?:public )?<license>
w3c           w3c              w3c (?:software (?:notice and |and document )?|document )?<license>
unicode       unicode          unicode (?:inc )?<license>
wxwindows     wxwindows        wxwindows (?:library )?<license>
blueoak       oak              blue oak model <license>
hippocratic   hippocratic      hippocratic <license>
unlicense     unlicense        unlicense
wtfpl         wtfpl            wtfpl
beerware      beer,beerware    beer ?ware <license>
odbl          odbl,database    odbl|open database <license>
ogl           government       open government <license>
etalab        ouverte          licence ouverte
opl           publication      open publication <license>
free-art      art              free art <license>|licence art libre
cern-ohl      cern             cern (?:ohl|open hardware <license>)
openrail      openrail,rail    (?:creativeml|bigscience|bigcode) open ?rail
reserved      vorbehalten      alle rechte vorbehalten
reserved      réservés         tous droits réservés
reserved      reservados       todos (?:los derechos|os direitos) reservados
reserved      riservati        tutti i diritti (?:sono )?riservati
reserved      voorbehouden     alle rechten voorbehouden
reserved      zastrzeżone      wszelkie prawa zastrzeżone
""",
)

# Phrases that restrict or permit use without naming a licence.
HINTS = _parse_rules(
    1,
    0.5,
    r"""
cc            commons          creative commons
cc            reserved         some rights reserved
public-domain  domain          (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain  domain          this (?:work|file|code|text|software|image) is in the public domain
proprietary   proprietary      proprietary and confidential|confidential and proprietary
proprietary   prohibited       unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){1,10}?prohibited
proprietary   reproduced       no part of this \S+ may be reproduced
proprietary   redistributed    may not be published broadcast rewritten or redistributed
eula          agreement        end user <license> agreement
noncommercial  commercial,noncommercial  for (?:personal (?:and )?)?<nc> (?:use|purposes) only
research-only  research        for (?:academic )?research (?:use|purposes) only
""",
)

LICENSE_RULES = (*LICENSE_TEXTS, *EXACT_NAMES, *COMMON_PHRASES, *FAMILY_NAMES, *HINTS)
