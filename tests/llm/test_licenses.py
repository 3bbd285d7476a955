import re


from seriesmatch.llm.license_scan import scan_licenses
from seriesmatch.llm.license_texts import license_wordings
from tests.llm.corpus import documents, prose

FULL = {name: text for name, text in license_wordings() if len(text) > 500 and "Source Code Form" not in text}
GNU = """{program} is free software; you can redistribute it and/or
 * modify it under the terms of the {name}
 * as published by the Free Software Foundation; either version {version}
 * of the License, or (at your option) any later version."""
COMMONS = "This photo is licensed under the Creative Commons {} License. To view a copy, visit creativecommons.org."
# Notices as works word them, with names and comment marks of their own.
STATED = [
    ("GPL-2.0", GNU.format(program="Foo", name="GNU General Public License", version=2)),
    ("GPL-3.0", GNU.format(program="Foo", name="GNU General Public License", version=3)),
    ("LGPL-2.1", GNU.format(program="This library", name="GNU Lesser General Public License", version="2.1")),
    ("AGPL-3.0", GNU.format(program="Foo", name="GNU Affero General Public License", version=3)),
    ("GPL-2.0", "The kernel module is licensed under the GPLv2."),
    ("CC-BY-4.0", COMMONS.format("Attribution 4.0 International")),
    ("CC-BY-SA-4.0", COMMONS.format("Attribution-ShareAlike 4.0 International")),
    ("CC-BY-SA-3.0", COMMONS.format("Attribution-ShareAlike 3.0 Unported")),
    ("CC-BY-NC-ND-4.0", COMMONS.format("Attribution-NonCommercial-NoDerivatives 4.0 International")),
    ("CC-BY-NC-4.0", "Text: licensed under CC BY-NC 4.0"),
    ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
]


def named(spark, texts):
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    return [[notice["license"] for notice in row.licenses] for row in rows]


def test_stated_licenses_are_told_apart(spark):
    assert named(spark, [f"{prose(k, 30)} {text} {prose(k + 50, 30)}" for k, (_, text) in enumerate(STATED)]) == [[name] for name, _ in STATED]


def test_full_texts_with_changed_words_are_one_notice(spark):
    names = [*FULL]
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "Apache-2.0"} <= {*names}
    plain = [re.sub(r"\[\[|\]\]", "", FULL[name]) for name in names]
    changed = [text.replace("copyright holder", "University of Somewhere").replace("AUTHORS", "WRITERS") for text in plain]
    assert named(spark, [f"Copyright 2020 Someone. {text} {prose(3, 50)}" for text in changed]) == [[name] for name in names]


def test_two_licenses_in_one_sentence_and_repeated_notices(spark):
    many = "Released under the MIT License. " * 3000
    assert named(spark, ["Licensed under the Apache License, Version 2.0 or under the MIT license", many]) == [["Apache-2.0", "MIT"], ["MIT"] * 3000]


def test_texts_about_licenses_state_none(spark):
    texts = ["The MIT campus needs a license for public events under the general terms.", "Which version of the GNU General Public License is best?", "Creative Commons offers several licenses, ShareAlike among them."]
    assert named(spark, texts) == [[], [], []]


def test_own_wordings(spark):
    rows = scan_licenses(documents(spark, ["All code here is free for cats.", "All code here is free for dogs."]), [("CAT-1.0", "All code here is free [[for cats]]")]).collect()
    assert sorted((row.doc_id, len(row.licenses)) for row in rows) == [(1, 1), (2, 0)]
