"""Wordings by which documents state their licence.

Short licences are given in full. Every copy of a long one holds its title or
opening sentence, which stands for the whole text.
"""

from __future__ import annotations

from itertools import product

_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""


def _under(*names: str) -> list[str]:
    """Statements that something is under a licence with one of these names."""
    return [lead + name for lead, name in product(("under ", "under the ", "terms of the "), names)]


def _gnu(kind: str, short: str, version: str) -> list[str]:
    name = f"GNU {kind} Public License"
    published = f"under the terms of the {name} as published by the Free Software Foundation"
    return [
        *_under(f"{name} version {version}", f"{name} v{version}", f"{name} {version}"),
        *_under(f"GNU {short} version {version}", f"GNU {short} v{version}", f"GNU {short}v{version}"),
        *_under(f"{short} version {version}", f"{short} v{version}", f"{short}v{version}", f"{short} {version}"),
        f"terms of version {version} of the {name}",
        f"{published}, either version {version}",
        f"{published}; version {version}",
        f"SPDX-License-Identifier: {short}-{version}",
    ]


def _creative_commons(terms: str, name: str, version: str) -> list[str]:
    full = f"Creative Commons {name} {version}"
    return [
        *_under(f"CC {terms} {version}", full),
        f"under a {full}",
        f"under a CC {terms} {version}",
        f"SPDX-License-Identifier: CC-{terms}-{version}",
    ]


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Wordings of each licence.
NOTICES = {
    "Apache-2.0": [
        *_under("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License v2.0", "Apache 2 License"),
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [*_under("MIT License"), "licensed under MIT", "SPDX-License-Identifier: MIT", _MIT],
    "GPL-3.0": [
        *_gnu("General", "GPL", "3"),
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ],
    "GPL-2.0": [*_gnu("General", "GPL", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-1.0": [*_gnu("General", "GPL", "1"), "GNU General Public License Version 1, February 1989"],
    "LGPL-3.0": [
        *_gnu("Lesser General", "LGPL", "3"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
    ],
    "LGPL-2.1": [*_gnu("Lesser General", "LGPL", "2.1"), "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-2.0": [*_under("GNU Library General Public License"), "GNU Library General Public License Version 2, June 1991"],
    "AGPL-3.0": [
        *_gnu("Affero General", "AGPL", "3"),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    ],
    "GFDL": [*_under("GNU Free Documentation License"), "GNU Free Documentation License Version 1"],
    "MPL-2.0": [
        *_under("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
        "Mozilla Public License Version 2.0 1. Definitions",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "BSD": [
        *_under("BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Simplified BSD License"),
        "governed by a BSD-style license",
        "under a BSD-style license",
        "SPDX-License-Identifier: BSD",
        _BSD + _WARRANTY,
        _BSD + _BSD_NAMES + _WARRANTY,
    ],
    "ISC": [*_under("ISC License"), "SPDX-License-Identifier: ISC", _ISC],
    "Zlib": [*_under("zlib License"), "SPDX-License-Identifier: Zlib", _ZLIB],
    "Artistic": [*_under("Artistic License"), "The intent of this document is to state the conditions under which a Package may be copied"],
    "BSL-1.0": [*_under("Boost Software License"), "Boost Software License - Version 1.0 - August 17th, 2003"],
    "Unlicense": [
        *_under("Unlicense"),
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
    **{
        f"CC-{terms}-{version}": _creative_commons(terms, name, version)
        for (terms, name), version in product(_CREATIVE_COMMONS.items(), ("4.0", "3.0"))
    },
    "CC0-1.0": [
        *_under("CC0", "Creative Commons Zero"),
        "To the extent possible under law, the author has waived all copyright to this work.",
        "has waived all copyright and related or neighboring rights",
        "the person associating CC0 with a Work",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "All-Rights-Reserved": ["All rights reserved."],
}
