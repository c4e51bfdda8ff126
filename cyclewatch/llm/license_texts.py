"""Text templates for common licenses, by SPDX identifier: short texts, standard headers and one-line notices."""

PROPRIETARY = "LicenseRef-Proprietary"

# Names commonly used to refer to each license.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": [
        "the BSD 2-Clause License",
        "the 2-clause BSD license",
        "the Simplified BSD License",
    ],
    "BSD-3-Clause": [
        "the BSD 3-Clause License",
        "the 3-clause BSD license",
        "the New BSD License",
    ],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License v. 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under
the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the
{0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version."""
_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more
details. You should have received a copy of the {0} along with this program."""
# The title, version and date of each GNU license.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in license templates as (SPDX identifier, text) pairs."""
    templates = [
        ("Apache-2.0", "Apache License Version 2.0, January 2004"),
        ("Apache-2.0", _APACHE_GRANT),
        ("Apache-2.0", f"{_APACHE_GRANT} {_APACHE_DISCLAIMER}"),
        ("BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
        ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
        ("ISC", _ISC),
        ("MIT", _MIT_GRANT),
        ("MIT", f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
        ("MPL-1.1", "Mozilla Public License Version 1.1"),
        ("MPL-2.0", "Mozilla Public License Version 2.0"),
        ("MPL-2.0", _MPL),
        ("PSF-2.0", "Python Software Foundation License Version 2"),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        (PROPRIETARY, "All rights reserved."),
    ]
    for spdx_id, metadata in _GNU_LICENSES.items():
        gnu_templates = (
            "{0} Version {1}, {2}",
            _GNU_GRANT,
            f"{_GNU_GRANT} {_GNU_DISCLAIMER}",
        )
        templates += [
            (spdx_id, template.format(*metadata)) for template in gnu_templates
        ]
    for spdx_id, names in _LICENSE_NAMES.items():
        templates += [
            (spdx_id, notice.format(name))
            for name in (*names, spdx_id)
            for notice in _NOTICE_TEMPLATES
        ]
        templates += [
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}"),
            (spdx_id, f"License: {spdx_id}"),
        ]
    return templates
