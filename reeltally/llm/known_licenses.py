"""Built-in licence texts and notices for the default catalogue, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib.resources import files

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_NOTICE_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind}General Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full licence texts, and the standard headers of licences too long to embed in source files.
TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GPL_GRANT.format(kind="Affero ", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_NO_ENDORSEMENT),
    "GPL-2.0-or-later": _GPL_GRANT.format(kind="", version=2),
    "GPL-3.0-or-later": _GPL_GRANT.format(kind="", version=3),
    "ISC": _ISC.format(condition=_NOTICE_CONDITION),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Aliases used in titles and one-line notices, in addition to the SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License"],
    "BSD-3-Clause": ["New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

# Components of the prefix that precedes the licence name in a one-line notice.
SUBJECTS = ("", "This work is", "This software is", "This project is", "This file is")
VERBS = ("licensed", "released", "distributed")
ARTICLES = ("", "the", "a")

# Copies of a long licence often end at this line, omitting the appendix on how to apply it.
_END_OF_TERMS = re.compile(
    r"^ *END OF TERMS AND CONDITIONS$|^(?=ADDENDUM:)", re.MULTILINE
)


def load_long_texts() -> Iterator[tuple[str, str]]:
    """Yield each licence in ``license_texts``, both in full and truncated at the end of its terms.

    A GNU licence text alone does not grant later versions, so it uses the ``-only`` identifier.
    """
    for file in files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            text = file.read_text(encoding="utf-8")
            end_match = _END_OF_TERMS.search(text)
            for end in {len(text), *(end_match.span() if end_match else ())}:
                yield file.name.removesuffix(".txt"), text[:end]


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for every variant: untitled, titled and one-line notice."""
    yield from TEXTS.items()
    yield from load_long_texts()
    for identifier, aliases in NAMES.items():
        for name in (identifier, f"{identifier} License", *aliases):
            for article in ARTICLES:
                if identifier in TEXTS:
                    yield identifier, f"{article} {name}\n{TEXTS[identifier]}"
                prefixes = (
                    f"{subject} {verb} under" for subject in SUBJECTS for verb in VERBS
                )
                yield from (
                    (identifier, f"{prefix} {article} {name}") for prefix in prefixes
                )
