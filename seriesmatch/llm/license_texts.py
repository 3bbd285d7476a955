"""Wordings by which works state their license, by SPDX identifier.

``[[`` and ``]]`` enclose the words that tell a license from its relatives: they must
follow one another in a text too. Full license texts are in the folder ``licenses``.
"""

from __future__ import annotations

from importlib import resources

# Name, abbreviation and versions of the licenses that share one form of notice.
GNU_LICENSES = [
    ("GNU General Public License", "GPL", ["2.0", "3.0"]),
    ("GNU Lesser General Public License", "LGPL", ["2.1", "3.0"]),
    ("GNU Affero General Public License", "AGPL", ["3.0"]),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
NOTICES = [
    ("Apache-2.0", "Licensed under the [[Apache License, Version 2.0]]."),
    ("Apache-2.0", "Licensed under the [[Apache License 2.0]]."),
    ("Apache-2.0", """Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License."""),
    ("MIT", "Released under the [[MIT License]]."),
    ("MIT", "under the [[MIT License]]"),
    ("ISC", "under the [[ISC License]]"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", "under the [[BSD 2-Clause]] License"),
    ("BSD-3-Clause", "under the [[BSD 3-Clause]] License"),
    # The common start of both, where the clauses themselves are missing.
    ("BSD", "[[Redistribution and use in source and binary forms]], with or without modification, are permitted provided that the following conditions are met"),
]
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the [[{name}]] as published by
    the Free Software Foundation, either [[version {number}]] of the License, or (at your option) any later version. This program is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""
GNU_SENTENCE = """you can redistribute it and/or modify it under the terms of the [[{name}]] as published by
    the Free Software Foundation, either [[version {number}]] of the License"""


def license_wordings() -> list[tuple[str, str]]:
    """All known wordings as pairs of identifier and text."""
    found = list(NOTICES)
    for name, short, versions in GNU_LICENSES:
        for version in versions:
            number = version.removesuffix(".0")
            found += [(f"{short}-{version}", text) for text in (
                GNU_NOTICE.format(name=name, number=number), GNU_SENTENCE.format(name=name, number=number),
                f"This work is licensed under the [[{name}, version {number}]]", f"licensed under the [[{name} v{number}]]",
                f"under the terms of [[version {number} of the {name}]]",
                f"licensed under the [[{short} version {number}]]", f"licensed under the [[{short} v{number}]]", f"licensed under the [[{short}v{number}]]")]
    for short, name in CREATIVE_COMMONS.items():
        for version, area in CREATIVE_COMMONS_VERSIONS.items():
            found += [(f"CC-{short}-{version}", text) for text in (
                f"This work is licensed under a Creative Commons [[{name} {version}]] {area} License.",
                f"licensed under the Creative Commons [[{name} {version}]] License", f"Licensed under [[CC {short} {version}]].")]
    for text in resources.files(__package__).joinpath("licenses").iterdir():
        if text.name.endswith(".txt"):
            found.append((text.name.removesuffix(".txt"), text.read_text(encoding="utf-8")))
    names = sorted({name for name, _ in found} - {"BSD"})
    return found + [(name, f"[[SPDX-License-Identifier: {name.removesuffix('.0') if 'GPL' in name else name}]]") for name in names]
