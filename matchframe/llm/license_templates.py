"""Default templates for the licence scanner, labelled with SPDX identifiers where available."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class Template(NamedTuple):
    """One ``wording`` of a ``license``. If ``names`` is set, a matching passage must contain one of them exactly."""

    license: str
    wording: str
    names: tuple[str, ...] = ()


# Licences whose full text is bundled in license_texts, mapped to the phrases that identify each text.
LONG_LICENSES = {
    "Apache-2.0": (
        "Apache License Version 2.0",
        "as defined by Sections 1 through 9 of this document",
    ),
    "Artistic-1.0-Perl": ("The Artistic License Preamble",),
    "CC0-1.0": ("CC0 1.0",),
    "GFDL-1.2": ("Free Documentation License Version 1.2",),
    "GFDL-1.3": ("Free Documentation License Version 1.3",),
    "GPL-1.0": ("GNU General Public License Version 1",),
    "GPL-2.0": ("GNU General Public License Version 2",),
    "GPL-3.0": (
        "GNU General Public License Version 3",
        "refers to version 3 of the GNU General Public License",
    ),
    "LGPL-2.0": ("Library General Public License Version 2",),
    "LGPL-2.1": ("Lesser General Public License Version 2.1",),
    "LGPL-3.0": (
        "Lesser General Public License Version 3",
        "refers to version 3 of the GNU Lesser",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0"),
}
# The text after this marker is an appendix, which copies often omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The published texts of short licences, and the standard file headers of long ones.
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
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# The GNU licences: identifier, name and version.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "under the terms of",
]


def _license_aliases() -> Iterator[tuple[str, str]]:
    """Yield (identifier, alias) pairs for the licence names used in notices."""
    yield "MIT", "the MIT License"
    yield "ISC", "the ISC License"
    yield "BSD-2-Clause", "the BSD 2-Clause License"
    yield "BSD-3-Clause", "the BSD 3-Clause License"
    yield "Apache-2.0", "the Apache License, Version 2.0"
    yield "Apache-2.0", "the Apache License 2.0"
    yield "MPL-2.0", "the Mozilla Public License 2.0"
    yield "CC0-1.0", "CC0 1.0"
    for identifier, name, version in _GNU:
        yield identifier, f"the {name}, version {version}"
    for conditions, version in product(_CC_LICENSES, _CC_VERSIONS):
        full_name = "-".join(_CC_CONDITIONS[code] for code in conditions.split("-"))
        yield f"CC-{conditions}-{version}", f"CC {conditions} {version}"
        yield f"CC-{conditions}-{version}", f"a Creative Commons {full_name} {version}"


def load_license_text(identifier: str) -> str:
    """Load the bundled full text of a licence in LONG_LICENSES."""
    return (
        files(__package__)
        .joinpath("license_texts", f"{identifier}.txt")
        .read_text(encoding="utf-8")
    )


def _long_templates() -> Iterator[Template]:
    for identifier, name, version in _GNU:
        grant_clause = f"{name} as published by the Free Software Foundation"
        names = (
            f"{grant_clause}, either version {version}",
            f"{grant_clause}, version {version}",
        )
        yield Template(
            identifier, _GNU_HEADER.format(name=name, version=version), names
        )
    for identifier, names in LONG_LICENSES.items():
        text = load_license_text(identifier)
        for wording in dict.fromkeys([text, text.partition(_END_OF_TERMS)[0]]):
            yield Template(identifier, wording, names)


def default_templates() -> list[Template]:
    """Return templates for full texts (with and without appendix), file headers, short notices and SPDX tags."""
    aliases = list(_license_aliases())
    return [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD.format(third_clause="")),
        Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        Template("Apache-2.0", _APACHE_HEADER, ("Apache License, Version 2.0",)),
        Template("MPL-2.0", _MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)),
        Template(
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
        *_long_templates(),
        *[
            Template(identifier, f"{prefix} {name}", (name,))
            for identifier, name in aliases
            for prefix in _NOTICE_PREFIXES
        ],
        *[
            Template(
                identifier, f"SPDX-License-Identifier: {identifier}", (identifier,)
            )
            for identifier in dict(aliases)
        ],
    ]
