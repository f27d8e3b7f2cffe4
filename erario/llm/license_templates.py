"""Default templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Labelled licence text. ``exact`` templates must match in full; others tolerate edits."""

    label: str
    text: str
    exact: bool = False


# Generic phrases for a licence family, reported even when a more specific phrase also matches.
BASE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence names and SPDX identifiers.
_LICENSE_NAME_LABELS = {
    "apache license version 2.0": "apache-2.0",
    "spdx-license-identifier: apache-2.0": "apache-2.0",
    "mit license": "mit",
    "spdx-license-identifier: mit": "mit",
    "bsd 2-clause": "bsd-2-clause",
    "bsd 3-clause": "bsd-3-clause",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "creative-commons",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc0 1.0": "cc0-1.0",
}

# The published texts of short licences, and the standard notices of long ones.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    *(
        Template(label, text, exact=True)
        for text, label in (BASE_PHRASE_LABELS | _LICENSE_NAME_LABELS).items()
    ),
    Template("apache-2.0", _APACHE),
    Template("mit", _MIT),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("isc", _ISC),
    Template("gpl-2.0", _GPL.format(version=2)),
    Template("gpl-3.0", _GPL.format(version=3)),
    Template("lgpl", _GPL.format(version=3).replace("GNU", "GNU Lesser")),
    Template("agpl", _GPL.format(version=3).replace("GNU", "GNU Affero")),
    Template("mpl", _MPL),
    Template("unlicense", _UNLICENSE),
)
