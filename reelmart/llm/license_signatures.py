"""Regex signatures for detecting license statements.

Patterns match normalised text: lowercase words joined by single spaces, so "GPL-2.0" becomes
``gpl 2 0``. A match starts and ends on a word boundary and always contains one of the signature's
keywords as a whole word. In patterns and keywords, ``license`` also matches ``licence``.

Each rule below has a label, keywords and a pattern. Earlier rules take precedence, so the tables
are ordered from most to least specific.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. ``confidence`` is how strongly a match implies that the license applies."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


# Phrases from a license's text or its required notice.
_LICENSE_TEXT_RULES = r"""
agpl            affero          terms of the gnu affero general public license as published by
lgpl            lesser,library  terms of the gnu (lesser|library) general public license as published by
gpl             gnu             terms of the gnu general public license as published by
gpl             copyleft        the gnu general public license is a free copyleft license
gfdl            invariant       with no invariant sections no front cover texts
apache-2.0      apache          apache license version 2 0 the license you may not use this file
apache-2.0      asf             licensed to the apache software foundation asf under one or more
mpl-2.0         mozilla         source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0         incompatible    source code form is incompatible with secondary licenses
mpl-1.1         mozilla         contents of this file are subject to the mozilla public license version 1 1
bsl-1.0         organization    permission is hereby granted free of charge to any person or organization obtaining
ofl             font            permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode         unicode         permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ncsa            deal            to deal with the software without restriction
mit             hereby          permission is hereby granted free of charge to any person obtaining a copy
mit             substantial     this permission notice shall be included in all copies or substantial portions
isc             fee             distribute this software for any purpose with or without fee is hereby granted provided that
0bsd            fee             distribute this software for any purpose with or without fee is hereby granted
postgresql      agreement       for any purpose without fee and without a written agreement is hereby granted
hpnd            fee             and its documentation for any purpose and without fee is hereby granted
bsd-4-clause    advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause    endorse         may (not )?be used to endorse or promote products derived from this software
bsd             redistribution  redistribution and use in source and binary forms with or without modification are permitted
zlib            misrepresented  the origin of this software must not be misrepresented
zlib            plainly         altered source versions must be plainly marked as such
unlicense       unencumbered    this is free and unencumbered software released into the public domain
cc0             waived          has waived all copyright and related or neighbou?ring rights
cc0             dedicated       dedicated all copyright and related and neighbou?ring rights to this software to the public domain
beerware        beer            you can buy me a beer in return
json            evil            the software shall be used for good not evil
fsfap           royalty         are permitted in any medium without royalty provided the copyright notice
fsful           unlimited       gives unlimited permission to copy( and or)? distribute
artistic        perl            under the same terms as (the )?perl( 5)?( programming language system)? itself
ruby            ruby            under the same terms as ruby( itself)?
blessing        blessing        in place of a legal notice here is a blessing
ogl-uk          sector          contains public sector information licensed under the open government license
us-government   government      (is )?a work of the (united states|u s|us)( federal)? government( and is in the public domain)?
proprietary     retrieval       no part of this (publication|book|work|document) may be reproduced stored in a retrieval system
proprietary     prohibited      unauthori[sz]ed (copying|reproduction|distribution|use)( of this \w+)?( via any medium)? is( strictly)? prohibited
proprietary     rewritten       may not be published broadcast rewritten or redistributed
"""

# URLs where licenses are published.
_URL_RULES = r"""
cc-by-nc-nd     creativecommons creativecommons org licenses by (nc nd|nd nc)( \d \d)?
cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa( \d \d)?
cc-by-nc        creativecommons creativecommons org licenses by nc( \d \d)?
cc-by-nd        creativecommons creativecommons org licenses by nd( \d \d)?
cc-by-sa        creativecommons creativecommons org licenses by sa( \d \d)?
cc-by           creativecommons creativecommons org licenses by( \d \d)?
cc0             creativecommons creativecommons org publicdomain zero( 1 0)?
public-domain   creativecommons creativecommons org (publicdomain mark|licenses publicdomain)
apache-2.0      apache          apache org licenses license 2 0
agpl            agpl            gnu org licenses agpl
lgpl            lgpl,lesser     gnu org (licenses( old licenses)? lgpl|copyleft lesser)
gpl             gpl             gnu org (licenses( old licenses)?|copyleft) gpl
gfdl            fdl             gnu org (licenses|copyleft) fdl
mpl-2.0         mozilla         mozilla org( en us)? mpl 2 0
epl-2.0         eclipse         eclipse org legal epl (2 0|v20)
epl-1.0         eclipse         eclipse org legal epl v10
mit             opensource      opensource org licenses? mit( license)?
mit             mit             mit license org
bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
isc             opensource      opensource org licenses? isc
bsl-1.0         boost           boost org license 1 0
unlicense       unlicense       unlicense org
wtfpl           wtfpl           wtfpl net
odbl            opendatacommons opendatacommons org licenses odbl
odc-by          opendatacommons opendatacommons org licenses by
pddl            opendatacommons opendatacommons org licenses pddl
ofl             sil             scripts sil org ofl
lppl            latex           latex project org lppl
ogl-uk          nationalarchives nationalarchives gov uk doc open government license
"""

# Names and identifiers that specify a version or variant.
_EXACT_NAME_RULES = r"""
agpl-3.0        affero          (gnu )?affero (general public license|gpl)( agpl)? (version |v ?)?3( 0)?
agpl-3.0        agpl,agpl3,agplv3   (gnu )?agpl( version | v ?| |v)?3( 0)?
lgpl-3.0        lesser          (gnu )?lesser (general public license|gpl)( lgpl)? (version |v ?)?3( 0)?
lgpl-2.1        lesser          (gnu )?lesser (general public license|gpl)( lgpl)? (version |v ?)?2 1
lgpl-2.0        library         (gnu )?library general public license( lgpl)? (version |v ?)?2( 0)?
lgpl-3.0        lgpl,lgpl3,lgplv3   (gnu )?lgpl( version | v ?| |v)?3( 0)?
lgpl-2.1        lgpl,lgpl2,lgplv2   (gnu )?lgpl( version | v ?| |v)?2 1
lgpl-2.0        lgpl,lgpl2,lgplv2   (gnu )?lgpl( version | v ?| |v)?2( 0)?
gpl-3.0         general         (gnu )?general public license( gpl)? (version |v ?)?3( 0)?
gpl-2.0         general         (gnu )?general public license( gpl)? (version |v ?)?2( 0)?
gpl-1.0         general         (gnu )?general public license( gpl)? (version |v ?)1( 0)?
gpl-3.0         gnu             version 3 of the gnu (general public license|gpl)
gpl-2.0         gnu             version 2 of the gnu (general public license|gpl)
gpl-3.0         gpl,gpl3,gplv3  (gnu )?gpl( version | v ?| |v)?3( 0)?
gpl-2.0         gpl,gpl2,gplv2  (gnu )?gpl( version | v ?| |v)?2( 0)?
gfdl-1.3        documentation,gfdl  (gnu free documentation license|gfdl) (version |v ?)?1 3
gfdl-1.2        documentation,gfdl  (gnu free documentation license|gfdl) (version |v ?)?1 2
apache-2.0      apache          apache( software)? license (version |v ?)?2( 0)?
apache-2.0      apache          apache (v ?)?2 0( license)?
apache-2.0      apache,apache2  apache( v ?| )?2 licensed?
apache-1.1      apache          apache( software)? license (version |v ?)?1 1
mpl-2.0         mozilla,mpl     (mozilla public license|mpl) (version |v ?)?2( 0)?
mpl-1.1         mozilla,mpl     (mozilla public license|mpl) (version |v ?)?1 1
epl-2.0         eclipse,epl     (eclipse public license|epl) (version |v ?)?2 0
epl-1.0         eclipse,epl     (eclipse public license|epl) (version |v ?)?1 0
eupl-1.2        union,eupl      (european union public license|eupl) (version |v ?)?1 2
eupl-1.1        union,eupl      (european union public license|eupl) (version |v ?)?1 1
cddl-1.1        cddl            cddl (version |v ?)?1 1
cddl-1.0        cddl            cddl (version |v ?)?1 0
artistic-2.0    artistic        artistic( license)? (version |v ?)?2 0
artistic-1.0    artistic        artistic( license)? (version |v ?)?1 0
bsd-4-clause    bsd             (bsd (4|four) clause|(4|four) clause bsd)( license)?
bsd-3-clause    bsd             (bsd (3|three) clause|(3|three) clause bsd)( license)?
bsd-2-clause    bsd             (bsd (2|two) clause|(2|two) clause bsd)( license)?
0bsd            bsd,0bsd        (0bsd|bsd (0|zero) clause|(0|zero) clause bsd)( license)?
bsd-4-clause    bsd             (original|old) bsd license
bsd-3-clause    bsd             (new|modified|revised) bsd license
bsd-2-clause    bsd,freebsd     (simplified bsd|freebsd) license
mit-0           mit             mit (no attribution( license)?|0 license)
cc-by-nc-nd     cc              cc by (nc nd|nd nc)( \d \d)?
cc-by-nc-sa     cc              cc by (nc sa|sa nc)( \d \d)?
cc-by-nc        cc              cc by nc( \d \d)?
cc-by-nd        cc              cc by nd( \d \d)?
cc-by-sa        cc              cc by sa( \d \d)?
cc-by           cc              cc by \d \d
cc-by-nc-nd     attribution     (creative commons |cc )?attribution non ?commercial no ?deriv(s|atives?)( works)?
cc-by-nc-sa     attribution     (creative commons |cc )?attribution non ?commercial share ?alike
cc-by-nc        attribution     (creative commons |cc )?attribution non ?commercial
cc-by-nd        attribution     (creative commons |cc )?attribution no ?deriv(s|atives?)( works)?
cc-by-sa        attribution     (creative commons |cc )?attribution share ?alike
cc-by-nc-nd     commons         creative commons by nc nd
cc-by-nc-sa     commons         creative commons by nc sa
cc-by-nc        commons         creative commons by nc
cc-by-nd        commons         creative commons by nd
cc-by-sa        commons         creative commons by sa
cc-by-nc-nd     namensnennung   (creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa     namensnennung   (creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc        namensnennung   (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd        namensnennung   (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-sa        namensnennung   (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd     commerciale     (creative commons )?attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa     commerciale     (creative commons )?attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc        commerciale     (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd        modification    (creative commons )?attribution pas de modification
cc-by-sa        partage         (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc-nd     atribución,reconocimiento   (creative commons )?(atribución|reconocimiento) no ?comercial sin ?(obra ?)?derivadas?
cc-by-nc-sa     atribución,reconocimiento   (creative commons )?(atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc        atribución,reconocimiento   (creative commons )?(atribución|reconocimiento) no ?comercial
cc-by-nd        atribución,reconocimiento   (creative commons )?(atribución|reconocimiento) sin ?(obra ?)?derivadas?
cc-by-sa        atribución,reconocimiento   (creative commons )?(atribución|reconocimiento) compartir ?igual
cc-by           commons         creative commons (attribution|namensnennung|atribución|reconocimiento)
cc-by           attribution     attribution \d \d (international|unported|generic)
cc0             cc0             (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
cc0             zero            (creative commons|cc) zero( v?1 0)?( universal)?
"""

# Generic names of licenses and license families.
_GENERIC_NAME_RULES = r"""
agpl            affero          (gnu )?affero (general public license|gpl)
lgpl            lesser,library  (gnu )?(lesser|library) (general public license|gpl)
ngpl            nethack         nethack general public license
gpl             general         (gnu )?general public license
gpl             gnu             gnu (gpl|public license)
gpl             générale        license publique générale( gnu)?
gpl             pública         licencia pública general( de gnu)?
gfdl            gnu             gnu (free documentation license|fdl)
apache          apache          apache( software)? licensed?
mit             mit             mit( x11| expat| style)? licensed?
mit             expat           expat license
x11             x11             x11 license
isc             isc             isc licensed?
bsd             bsd             bsd( style| like)? licensed?
mpl             mozilla         mozilla public license
npl             netscape        netscape public license
epl             eclipse         eclipse public license
edl             eclipse         eclipse distribution license
cpal            common          common public attribution license
cpl             common          common public license
cddl            development     common development and distribution license
ipl             ibm             ibm public license
eupl            union           european union public license
cecill-b        cecill          cecill b
cecill-c        cecill          cecill c
cecill          cecill          (license )?cecill( license)?
artistic        artistic        (perl|clarified) artistic license
artistic        artistic        under the( terms of the)? artistic license
afl             academic        academic free license
osl             software        open software license
ecl             educational     educational community license
ms-pl           microsoft       microsoft public license
ms-rl           microsoft       microsoft reciprocal license
apsl            apple           apple public source license
upl             permissive      universal permissive license
bsl-1.0         boost           boost software license
busl            business        business source license
sspl            side            server side public license
elastic         elastic         elastic license
commons-clause  clause          commons clause( license condition)?
polyform        polyform        polyform (noncommercial|shield|strict|perimeter|small business)( license)?
fsl             functional      functional source license
zlib            zlib            zlib( libpng)? license
libpng          libpng          libpng license
openssl         openssl         openssl license
openldap        openldap        openldap public license
curl            curl            curl license
postgresql      postgresql      postgresql license
psf             python,psf      (python software foundation|psf) license
php             php             php license
ruby            ruby            ruby license
vim             vim             vim license
zpl             zope            zope public license
qpl             q               q public license
sleepycat       sleepycat       sleepycat( public)? license
ncsa            ncsa            (university of illinois )?ncsa( open source)? license
nosa            nasa            nasa open source agreement
lppl            latex           latex project public license
w3c             w3c             w3c (software|document)( and document)?( notice and)? license
unicode         unicode         unicode( data files and software)? license
ofl             font            (sil )?open font license
ubuntu-font     ubuntu          ubuntu font license
mulanpsl        mulan           mulan (permissive software license|psl)
blueoak         oak             blue oak model license
hippocratic     hippocratic     hippocratic license
cern-ohl        cern            cern (open hardware license|ohl)
tapr-ohl        tapr            tapr open hardware license
solderpad       solderpad       solderpad( hardware)? license
wtfpl           wtfpl           wtfpl
beerware        beerware,ware   beer ?ware license
unlicense       unlicense       the unlicense
odbl            database        (open data commons )?open database license
odc-by          commons         open data commons attribution license
pddl            dedication      (open data commons )?public domain dedication and license
cdla            community       community data license agreement
ogl-canada      canada          open government license canada
ogl-uk          government      open government license
etalab          ouverte         license ouverte( open license)?
dl-de           datenlizenz     datenlizenz deutschland
fal             art             (free art license|license art libre)
opl             publication     open publication license
open-game       game            open game license
openrail        openrail,rail   (creativeml |bigscience )?(openrail|open rail [ms])
public-domain   mark            public domain mark
public-domain   domain          (released|placed|dedicated|put) (in|into|to) the public domain
public-domain   domain          (work|file|image|text|code|software|book) is in the public domain
public-domain   gemeinfrei      (ist|sind) gemeinfrei
public-domain   domaine         (est|sont|placée?) dans le domaine public
public-domain   dominio         (está en el|es de) dominio público
eula            agreement       end user license agreement
proprietary     proprietary     (proprietary and confidential|confidential and proprietary)
"""

# Rights statements that do not name a license, and bare abbreviations.
_HINT_RULES = r"""
reserved        reserved        all rights reserved
reserved        vorbehalten     alle rechte vorbehalten
reserved        droits          tous (les )?droits r[ée]serv[ée]s
reserved        derechos        (todos los derechos reservados|reservados todos los derechos)
reserved        direitos        todos os direitos reservados
reserved        diritti         tutti i diritti( sono)? riservati
reserved        voorbehouden    alle rechten voorbehouden
reserved        prawa           wszelkie prawa zastrzeżone
reserved        защищены        [Вв]се права защищены
creative-commons commons        creative commons( license)?
creative-commons reserved       some rights reserved
public-domain   reserved        no rights reserved
public-domain   restrictions    no known copyright restrictions
non-commercial  commercial,noncommercial    for( personal( and)?)? non ?commercial (use|purposes) only
non-commercial  commercial      (not for commercial use|commercial use is (prohibited|not permitted))
research-only   research        for (academic |non commercial )?research (use|purposes) only
no-ai-training  train,training  (may|must) not be used (to train|for training) (ai|artificial intelligence|machine learning)
no-ai-training  mining          rights for text and data mining
no-redistribution   redistribute    (do|may|must) not( copy or)? redistribute
no-redistribution   reproduced  (may|must) not be reproduced( \w+){0,8} without( \w+){0,4} (permission|consent)
agpl            agpl            agpl
lgpl            lgpl            lgpl
gpl             gpl             (under( the)? gpl(?! v?\d| version)|gpl licensed?)
gfdl            gfdl            gfdl
eupl            eupl            eupl
cddl            cddl            cddl
odbl            odbl            odbl
sspl            sspl            sspl
mit             mit             (license( identifier)?|licensed under) mit(?! license)
isc             isc             (license( identifier)?|licensed under) isc(?! license)
unlicense       unlicense       license( identifier)? unlicense
"""


def parse_signatures(table: str, confidence: float) -> list[Signature]:
    """Parse a rule table with a label, comma-separated keywords and a pattern on each line."""
    signatures = []
    for label, keywords, pattern in (
        line.split(None, 2) for line in table.strip().splitlines()
    ):
        keyword_variants = {
            *keywords.split(","),
            *keywords.replace("license", "licence").split(","),
        }
        pattern = pattern.replace("license", "licen[sc]e")
        signatures.append(
            Signature(label, tuple(sorted(keyword_variants)), pattern, confidence)
        )
    return signatures


SIGNATURES = (
    *parse_signatures(_LICENSE_TEXT_RULES, 1.0),
    *parse_signatures(_URL_RULES, 0.9),
    *parse_signatures(_EXACT_NAME_RULES, 0.9),
    *parse_signatures(_GENERIC_NAME_RULES, 0.8),
    *parse_signatures(_HINT_RULES, 0.6),
)
