"""Templates for common licences and their one-line notices."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
SPDX_TAG = "SPDX-License-Identifier:"


class Template(NamedTuple):
    """Reference text for a licence: its full text, a file header or a notice."""

    license: str
    category: str
    text: str
    name: str = ""
    """Phrase that a match must contain, since the rest of a short notice is common to all licences."""


# Maps each SPDX identifier to its category, followed by the aliases used in notices.
LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL v3",
        "AGPL-3.0",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "Artistic-1.0-Perl": ("permissive", "the Perl Artistic License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0",
        "the CC0 1.0 Universal Public Domain Dedication",
    ),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, Version 1.3"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1", "GPL-1.0"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
        "GPL-2.0",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
        "GPL-3.0",
    ),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-2.0": (
        "copyleft",
        "the GNU Library General Public License, version 2",
        "LGPL-2.0",
    ),
    "LGPL-2.1": (
        "copyleft",
        "the GNU Lesser General Public License, version 2.1",
        "LGPL-2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "the GNU Lesser General Public License, version 3",
        "LGPL-3.0",
    ),
    "MIT": ("permissive", "the MIT License"),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, version 1.1", "MPL-1.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0", "MPL-2.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
}
# The category of each combination of Creative Commons elements, and the full name of each element.
CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{family} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {family}
Public License for more details."""
GNU_FAMILIES = {"AGPL": "Affero General", "GPL": "General", "LGPL": "Lesser General"}
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def standard_templates() -> Iterator[Template]:
    """Yield the full texts of common licences, file headers for the long ones, and one-line notices for all."""
    categories = {spdx_id: category for spdx_id, (category, *_) in LICENSES.items()}
    yield from read_templates(files(__package__) / "license_texts", categories)
    texts = {
        "Apache-2.0": APACHE_HEADER,
        "BSD-2-Clause": BSD.format(third_clause=""),
        "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
        "ISC": ISC,
        "MIT": MIT,
        "MPL-2.0": MOZILLA_HEADER,
        "Unlicense": UNLICENSE,
    }
    for spdx_id, (category, *aliases) in (
        LICENSES | dict(_generate_cc_licenses())
    ).items():
        family, _, version = spdx_id.partition("-")
        if family in GNU_FAMILIES:
            family_name = (
                "Library General" if spdx_id == "LGPL-2.0" else GNU_FAMILIES[family]
            )
            yield Template(
                spdx_id,
                category,
                GNU_HEADER.format(
                    family=family_name, version=version.removesuffix(".0")
                ),
            )
        if spdx_id in texts:
            yield Template(spdx_id, category, texts[spdx_id])
        for alias in aliases:
            yield from (
                Template(spdx_id, category, f"{prefix} {alias}", alias)
                for prefix in NOTICE_PREFIXES
            )
        yield Template(spdx_id, category, f"{SPDX_TAG} {spdx_id}", spdx_id)
    yield Template("All-Rights-Reserved", "proprietary", "All rights reserved")


def read_templates(
    directory: Traversable, categories: Mapping[str, str]
) -> Iterator[Template]:
    """Read full licence texts from a directory of ``<identifier>.txt`` files. The category defaults to restricted."""
    for file in sorted(directory.iterdir(), key=lambda file: file.name):
        if (identifier := file.name.removesuffix(".txt")) != file.name:
            yield Template(
                identifier,
                categories.get(identifier, "restricted"),
                file.read_text("utf-8").strip(),
            )


def _generate_cc_licenses() -> Iterator[tuple[str, tuple[str, ...]]]:
    for elements, category in CC_CATEGORIES.items():
        element_names = "-".join(
            CC_ELEMENTS[element] for element in elements.split("-")
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            long_name = (
                f"a Creative Commons {element_names} {version} {jurisdiction} License"
            )
            yield f"CC-{elements}-{version}", (
                category,
                f"CC {elements} {version}",
                long_name,
            )
