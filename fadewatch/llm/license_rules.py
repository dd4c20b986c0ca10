"""Signatures of software and content licenses, in order of priority.

Each line is a label and a regular expression over a text's words: lower case, no punctuation, one space
between words. An expression starts with a plain word. "-" in place of a label marks words that only look
like a license. The headings say how sure a match is. For every label there is one more rule, made of the
words of its machine-readable tag.
"""

TAG_SCORE = 1.0

SIGNATURES = {
    # licensing sentences and the opening words of license texts
    1.0: r"""
-: mit license plates?
-: apache license plates?
-: bsd license (server|plates?)
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
mit: licensed under the( terms of the)? mit license
mit: released under the( terms of the)? mit license
mit: distributed under the( terms of the)? mit license
isc: permission to use copy modify and or distribute this software for any purpose with or without fee
0bsd: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1: permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode-dfs-2016: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
apache-2.0: licensed under the apache license version 2( 0)?
apache-2.0: released under the apache license version 2( 0)?
apache-2.0: licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0: compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
apache-1.1: software developed by the apache software foundation
bsd-3-clause: neither the names? of .{1,80} nor the names of (its|their) contributors may be used
bsd-4-clause: advertising materials mentioning features or use of this software must display
bsd-2-clause: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
gpl-3.0: licensed under the( terms of the)? gnu general public license( as published by the free software foundation)?( either)? version 3
gpl-2.0: licensed under the( terms of the)? gnu general public license( as published by the free software foundation)?( either)? version 2
gpl-3.0: redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
gpl-2.0: redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
lgpl-3.0: redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
lgpl-2.1: redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2( 1)?
agpl-3.0: redistribute it and or modify it under the terms of the gnu affero general public license
gfdl-1.3: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
gfdl-1.2: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
mpl-2.0: subject to the terms of the mozilla public license v 2 0
mpl-1.1: subject to the mozilla public license version 1 1
epl-2.0: accompanying materials are made available under the terms of the eclipse public license (v )?2 0
epl-1.0: accompanying materials are made available under the terms of the eclipse public license v1 0
cddl-1.0: subject to the terms of the common development and distribution license
unlicense: unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
artistic-2.0: everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
cc0-1.0: waived all copyright and related( or|and)? neighboring rights
cc-by-4.0: licensed under a creative commons attribution 4 0( international)? license
cc-by-sa-4.0: licensed under a creative commons attribution sharealike 4 0( international)? license
cc-by-sa-3.0: licensed under a creative commons attribution sharealike 3 0( unported)? license
cc-by-nc-4.0: licensed under a creative commons attribution noncommercial 4 0( international)? license
cc-by-nc-sa-4.0: licensed under a creative commons attribution noncommercial sharealike 4 0( international)? license
cc-by-nc-nd-4.0: licensed under a creative commons attribution noncommercial noderivatives 4 0( international)? license
cc-by-nc-4.0: licensed under cc by nc 4 0
cc-by-sa-4.0: licensed under cc by sa 4 0
cc-by-4.0: licensed under cc by 4 0
busl-1.1: governed by the business source license
proprietary: confidential and proprietary information of
""",
    # addresses of license texts
    0.95: r"""
apache-2.0: apache org licenses license 2 0
apache-1.1: apache org licenses license 1 1
gpl-3.0: gnu org licenses gpl 3 0
gpl-2.0: gnu org licenses (old licenses )?gpl 2 0
lgpl-3.0: gnu org licenses lgpl 3 0
lgpl-2.1: gnu org licenses (old licenses )?lgpl 2 1
agpl-3.0: gnu org licenses agpl 3 0
gfdl-1.3: gnu org licenses fdl 1 3
gpl: gnu org licenses gpl
mit: opensource org licenses? mit
isc: opensource org licenses? isc
bsd-2-clause: opensource org licenses? bsd 2 clause
bsd-3-clause: opensource org licenses? bsd 3 clause
apache-2.0: opensource org licenses? apache 2 0
artistic-2.0: opensource org licenses? artistic 2 0
mpl-2.0: mozilla org (en us )?mpl 2 0
mpl-1.1: mozilla org (en us )?mpl 1 1
epl-2.0: eclipse org legal epl 2 0
epl-1.0: eclipse org legal epl v10
unlicense: unlicense org
bsl-1.0: boost org license 1 0
cc-by-4.0: creativecommons org licenses by 4 0
cc-by-3.0: creativecommons org licenses by 3 0
cc-by-2.0: creativecommons org licenses by 2 0
cc-by-sa-4.0: creativecommons org licenses by sa 4 0
cc-by-sa-3.0: creativecommons org licenses by sa 3 0
cc-by-nc-4.0: creativecommons org licenses by nc 4 0
cc-by-nc-3.0: creativecommons org licenses by nc 3 0
cc-by-nd-4.0: creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0: creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0: creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0: creativecommons org licenses by nc nd 4 0
cc0-1.0: creativecommons org publicdomain zero 1 0
odbl-1.0: opendatacommons org licenses odbl
odc-by-1.0: opendatacommons org licenses by
pddl-1.0: opendatacommons org licenses pddl
""",
    # names with a version
    0.8: r"""
gpl-3.0: gnu general public license( gpl)?( version)? v?3( 0)?
gpl-2.0: gnu general public license( gpl)?( version)? v?2( 0)?
gpl-1.0: gnu general public license( gpl)?( version)? v?1( 0)?
gpl-3.0: gnu gpl( version)? v?3( 0)?
gpl-2.0: gnu gpl( version)? v?2( 0)?
gpl-3.0: gplv3
gpl-2.0: gplv2
gpl-3.0: gpl( version)? v?3( 0)?
gpl-2.0: gpl( version)? v?2( 0)?
lgpl-3.0: gnu lesser general public license( lgpl)?( version)? v?3( 0)?
lgpl-2.1: gnu lesser general public license( lgpl)?( version)? v?2 1
lgpl-2.0: gnu library general public license( lgpl)?( version)? v?2( 0)?
lgpl-3.0: lgplv3
lgpl-2.1: lgplv2( 1)?
lgpl-3.0: lgpl( version)? v?3( 0)?
lgpl-2.1: lgpl( version)? v?2 1
agpl-3.0: gnu affero general public license( agpl)?( version)? v?3( 0)?
agpl-3.0: agplv3
agpl-3.0: agpl( version)? v?3( 0)?
gfdl-1.3: gnu free documentation license( version)? v?1 3
gfdl-1.2: gnu free documentation license( version)? v?1 2
apache-2.0: apache license( version)? v?2( 0)?
apache-2.0: apache 2( 0)? license
apache-2.0: apache software license( version)? v?2( 0)?
apache-1.1: apache (software )?license( version)? v?1 1
apache-1.0: apache (software )?license( version)? v?1 0
bsd-2-clause: bsd 2 clause( license)?
bsd-3-clause: bsd 3 clause( license)?
bsd-4-clause: bsd 4 clause( license)?
bsd-2-clause: simplified bsd license
bsd-2-clause: freebsd license
bsd-3-clause: new bsd license
bsd-3-clause: modified bsd license
bsd-3-clause: revised bsd license
bsd-4-clause: original bsd license
0bsd: zero clause bsd( license)?
mpl-2.0: mozilla public license( mpl)?( version)?( v)? ?v?2( 0)?
mpl-1.1: mozilla public license( mpl)?( version)?( v)? ?v?1 1
epl-2.0: eclipse public license( epl)?( version)?( v)? ?v?2( 0)?
epl-1.0: eclipse public license( epl)?( version)?( v)? ?v?1( 0)?
edl-1.0: eclipse distribution license( version)?( v)? ?v?1( 0)?
eupl-1.2: european union public licence( eupl)?( version)?( v)? ?v?1 2
eupl-1.1: european union public licence( eupl)?( version)?( v)? ?v?1 1
cddl-1.1: common development and distribution license( cddl)?( version)? v?1 1
cddl-1.0: common development and distribution license( cddl)?( version)? v?1( 0)?
cpl-1.0: common public license( version)? v?1( 0)?
osl-3.0: open software license( version)? v?3( 0)?
afl-3.0: academic free license( version)? v?3( 0)?
artistic-2.0: artistic license( version)? 2( 0)?
artistic-1.0: artistic license( version)? 1( 0)?
bsl-1.0: boost software license( version)? 1( 0)?
busl-1.1: business source license( version)? 1 1
sspl-1.0: server side public license( version)?( v)? ?v?1
elastic-2.0: elastic license( version)? v?2( 0)?
ofl-1.1: sil open font license( version)? v?1 1
python-2.0: python software foundation license( version)? v?2
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
openrail: open rail m( license)?
cc0-1.0: cc0( 1 0)?
cc-by-4.0: cc by 4 0
cc-by-3.0: cc by 3 0
cc-by-2.0: cc by 2 0
cc-by-sa-4.0: cc by sa 4 0
cc-by-sa-3.0: cc by sa 3 0
cc-by-sa-2.0: cc by sa 2 0
cc-by-nc-4.0: cc by nc 4 0
cc-by-nc-3.0: cc by nc 3 0
cc-by-nd-4.0: cc by nd 4 0
cc-by-nc-sa-4.0: cc by nc sa 4 0
cc-by-nc-sa-3.0: cc by nc sa 3 0
cc-by-nc-nd-4.0: cc by nc nd 4 0
cc-by-4.0: creative commons attribution 4 0
cc-by-3.0: creative commons attribution 3 0
cc-by-sa-4.0: creative commons attribution share ?alike 4 0
cc-by-sa-3.0: creative commons attribution share ?alike 3 0
cc-by-nc-4.0: creative commons attribution non ?commercial 4 0
cc-by-nd-4.0: creative commons attribution no ?deriv(ative)?s 4 0
odbl-1.0: open database license( odbl)?( version)?( v)? ?v?1 0
""",
    # names without a version
    0.6: r"""
agpl: gnu affero general public license
lgpl: gnu lesser general public license
lgpl: gnu library general public license
gfdl: gnu free documentation license
gpl: gnu gpl
apache: apache software license
bsd: bsd (style )?licen[cs]e
isc: isc licen[cs]e
mit: mit licen[cs]e
mit: expat license
x11: x11 license
mpl: mozilla public license
epl: eclipse public license
cddl: common development and distribution license
eupl: european union public licence
artistic: artistic license
bsl-1.0: boost software license
zlib: zlib (libpng )?license
postgresql: postgresql license
ofl: open font license
odbl: open database license
cc-by-sa: cc by sa
cc-by-nc: cc by nc
cc-by-nd: cc by nd
cc-by-nc-sa: cc by nc sa
cc-by-nc-nd: cc by nc nd
cc-by-sa: creative commons attribution share ?alike
cc-by-nc: creative commons attribution non ?commercial
cc-by: creative commons attribution
""",
    # words that point to some license
    0.3: r"""
proprietary: proprietary and confidential
proprietary: rights reserved
public-domain: released into the public domain
creative-commons: creative commons license
""",
}
