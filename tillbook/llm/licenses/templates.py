"""Templates for common license notices and short licenses, labeled with their SPDX identifiers.

Words in braces distinguish a license from similar ones, so a match must contain all of them.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, {provided} that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# GNU licenses as (SPDX identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _gnu_notices() -> Iterator[Template]:
    for identifier, name, version in _GNU_LICENSES:
        yield Template(
            identifier,
            f"licensed under the {{GNU {name}}} Public License, version {{{version}}}",
        )
        yield Template(
            identifier,
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{{GNU {name}}} Public License as published by the Free Software Foundation, "
            f"either version {{{version}}} of the License, or (at your option) any later version.",
        )


def _creative_commons_notices() -> Iterator[Template]:
    for code in _CC_VARIANTS:
        name = "-".join(map(_CC_CONDITIONS.get, code.split("-")))
        yield Template(f"CC-{code}-4.0", f"Licensed under {{CC {code} 4.0}}")
        yield Template(
            f"CC-{code}-4.0",
            f"licensed under a {{Creative Commons {name} 4.0}} International License",
        )


_NOTICE_TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "Released under the {MIT License}"),
    Template("MIT", "Licensed under the {MIT License}"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template(
        "Unlicense",
        "This is free and {unencumbered} software released into the {public domain}",
    ),
    Template(
        "CC0-1.0",
        "has {waived} all copyright and related or neighboring rights to this work",
    ),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        Template(name, f"{{SPDX}}-License-Identifier: {{{name}}}")
        for name in dict(_NOTICE_TEMPLATES)
    ),
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
)
