"""Default templates for the licence scan: standard notices and the texts of short licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice, with its SPDX identifier (`license`) and usage `category`."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to its category and the names used for it in notices.
LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC0-1.0": ("public domain", ["CC0 1.0"]),
    "Unlicense": ("public domain", ["the Unlicense"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": ("restricted", ["CC BY-ND 4.0"]),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": ("restricted", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("restricted", ["CC BY-NC-ND 4.0"]),
    "LicenseRef-All-Rights-Reserved": ("restricted", []),
}

# Common phrases that precede a licence name in a notice.
CITATIONS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# The texts below are quoted from the licences.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

LICENSE_TEXTS = {
    "MIT": [MIT_GRANT, f"{MIT_GRANT} {MIT_TERMS}"],
    "ISC": [ISC_GRANT],
    "BSD-2-Clause": [BSD_TWO_CLAUSES, f"{BSD_TWO_CLAUSES} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        BSD_THIRD_CLAUSE,
        f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}",
        f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE} {BSD_DISCLAIMER}",
    ],
    "Apache-2.0": [APACHE_HEADER],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "MPL-2.0": [MOZILLA_HEADER],
    "GPL-2.0": [GNU_HEADER.format("General", "2")],
    "GPL-3.0": [GNU_HEADER.format("General", "3")],
    "LGPL-2.1": [GNU_HEADER.format("Lesser General", "2.1")],
    "LGPL-3.0": [GNU_HEADER.format("Lesser General", "3")],
    "AGPL-3.0": [GNU_HEADER.format("Affero General", "3")],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

STANDARD_TEMPLATES = tuple(
    LicenseTemplate(spdx_id, category, text)
    for spdx_id, (category, names) in LICENSES.items()
    for text in (
        f"SPDX-License-Identifier: {spdx_id}",
        *(f"{citation} {name}" for citation in CITATIONS for name in names),
        *LICENSE_TEXTS.get(spdx_id, []),
    )
)
