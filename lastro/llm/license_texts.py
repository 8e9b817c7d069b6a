"""Built-in licence texts and notices, keyed by SPDX identifier.

Long licences are represented by their standard headers and the digests of their full texts.
"""

from collections.abc import Iterator
from itertools import product

# Digests of the full texts of long licences, computed by ``licenses.build_catalogue``. A second
# digest covers the text without its optional appendix. Regenerate them if the canonical form changes.
KNOWN_DIGESTS = {
    "Apache-2.0": (
        "cf108b0a0f2751a3c5bb432c2aa140d0d22b55a606069cb11c0cc7ffde233edf",
        "5cd39004e42b7a18e252bf488cb0f8e17582a43f99e8941ce758e96f13fd88d0",
    ),
    "Artistic-1.0-Perl": (
        "53288531496509d4b1e3f5a4eb76e27a0240cda9c3fb79335e8533ffaa86f1d9",
    ),
    "CC0-1.0": ("17b6e33dd5ad115791e02f150c36ba5c3a290c6729c1931650fa480dae0537b2",),
    "GFDL-1.2-only": (
        "e292cfc96eef3878e976eecdb791f1ed4bb3de44c509f397e22f7b824ed5607d",
    ),
    "GFDL-1.3-only": (
        "506b1b2e7124ce92b1dc072937687eeba5989fb9f0b0b24e7cda08a94e78a5e8",
    ),
    "GPL-1.0-only": (
        "7e8d8f55284be3f2855a329c8c1805e69d13afe282cfd2cbd1a9eed4c42a5351",
        "b867f37d680019e1cad25454cdc2360f68691bf8025dd004ad18cf6c77e017a0",
    ),
    "GPL-2.0-only": (
        "fca0d38c89ccef84f9417efc8e9413aecfcde415db2772ded1923e11eecdcc15",
        "39a49d0b3026792ab94dfc40647f630f343daf3270b18193a9d7c1a883015959",
    ),
    "GPL-3.0-only": (
        "c74fad93e7c81275f9cbf5946c2a1886f56029812958e58a4ba6dde5be8dc599",
        "6f8c2e21245a2e2bf47a4ca7d6f097f82ef237944e344786071a6214fc415a73",
    ),
    "LGPL-2.0-only": (
        "df6e016914067049ad4a41fb606eedee9e34fd1945eaeb5610737becb54f532e",
        "2537422c5f2f39b2a3c0ae5d4b1c29f2f0b958026f2d3e162d6c17f4b4c13d2c",
    ),
    "LGPL-2.1-only": (
        "84dad706d88e1746a609abed20836db6dea7b4163ee78ddb0897307798a3280d",
        "2dfb50ce2ac7db01281c3c457f65533639adbbdaa6df9da58a88d7c800b4a756",
    ),
    "LGPL-3.0-only": (
        "b1d0c43480ab9443ff2f06a1d4a57f1f9f33236c9639a15578c9a7c2d0347aa8",
    ),
    "MPL-1.1": ("2c2281463ab0f698f6f6c9d6b710eff087ad46cccb4f8aa5d97f28548dfb2587",),
    "MPL-2.0": ("bccdc1eee8209df5db42f18553d73dc693d64442e91ab10e384a371bd177bb60",),
}

# The conditions and the disclaimer of the BSD licences.
_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:"""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# The first paragraph of the GNU licence headers.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# Full licence texts and standard headers.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
        DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_HEADER.format("General", 2),
    "GPL-3.0-or-later": _GNU_HEADER.format("General", 3),
    "LGPL-3.0-or-later": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_HEADER.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# The names used for each licence in notices. The first is also the title of the licence text.
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        'Apache License, Version 2.0 (the "License")',
        "Apache License 2.0",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}

# A one-line notice consists of a subject, a verb, an article and the licence's name or identifier.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NOTICE_ARTICLES = ("", "the", "a")


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for every variant of the built-in licences and notices."""
    for identifier, text in (*_LICENSE_TEXTS.items(), *_iter_bsd_texts()):
        yield identifier, text
        for title in _LICENSE_NAMES.get(identifier, ())[:1]:
            for heading in (title, f"The {title}", f"The {title} ({identifier})"):
                yield identifier, f"{heading}\n{text}"
    for identifier in {**_LICENSE_TEXTS, **_LICENSE_NAMES}:
        yield identifier, f"SPDX-License-Identifier: {identifier}"
    for identifier, names in _LICENSE_NAMES.items():
        for words in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, (identifier, *names)
        ):
            yield identifier, " ".join(words)


def _iter_bsd_texts() -> Iterator[tuple[str, str]]:
    """Yield the 2-clause and 3-clause BSD licences, each in numbered and bulleted form."""
    for clause_count, marker in product((2, 3), ("{}.", "*")):
        clauses = (
            f"{marker.format(n)} {text}"
            for n, text in enumerate(_BSD_CLAUSES[:clause_count], 1)
        )
        yield f"BSD-{clause_count}-Clause", "\n".join(
            [_BSD_OPENING, *clauses, _BSD_DISCLAIMER]
        )
