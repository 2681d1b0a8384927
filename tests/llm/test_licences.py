from clinicflow.llm.licences import NOTICES, NoticeMatcher, file_licences


def test_own_notices_and_nearest_licence_files(spark):
    mit, apache = NOTICES["MIT"][1], "/* Licensed under the Apache License,\n * Version 2.0. */"
    rows = [
        ("LICENSE", mit),
        ("a/b/c.py", "print()"),
        ("a/d/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        ("a/d/e/f.txt", None),
        ("a/d/own.py", apache + "\ncode\n"),
        ("a/dx/g.txt", "Mit.\nA license was mentioned here."),
        ("top.txt", ""),
        ("top.txt", ""),
        (None, "text"),
        (None, mit),
    ]
    found = sorted(map(tuple, file_licences(spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, licence string")).drop("similarity").collect()), key=str)
    assert found == sorted(
        [
            ("LICENSE", "MIT", "LICENSE"),
            ("a/b/c.py", "MIT", "LICENSE"),
            ("a/d/COPYING.txt", "CC-BY-NC-4.0", "a/d/COPYING.txt"),
            ("a/d/e/f.txt", "CC-BY-NC-4.0", "a/d/COPYING.txt"),
            ("a/d/own.py", "Apache-2.0", "a/d/own.py"),
            ("a/dx/g.txt", "MIT", "LICENSE"),
            ("top.txt", "MIT", "LICENSE"),
            ("top.txt", "MIT", "LICENSE"),
            (None, None, None),
            (None, "MIT", None),
        ],
        key=str,
    )
    assert file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_each_notice_is_most_like_itself():
    matcher = NoticeMatcher(NOTICES)
    assert all(matcher.scan(f"x\n{text}\ny")[0] == licence for licence, texts in NOTICES.items() for text in texts)
    assert matcher.scan("the use of this and that is in the file with the name of the author")[0] is None


def test_notices_are_found_inside_longer_passages():
    scan = NoticeMatcher(NOTICES).scan
    code = "\n".join(f"value{i} = compute(value{i - 1})" for i in range(60))
    assert scan("Our tool sorts photos by day. Licensed under the Apache License, Version 2.0. Please report faults to the team.")[0] == "Apache-2.0"
    assert scan(f"{code}\nReleased under the\nMIT License.\n{code}")[0] == "MIT"
    assert scan(code)[0] is None


BSD_2 = """Copyright (c) 2020, A. Writer

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
CLAUSE_3 = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""


def test_similar_licences_are_told_apart():
    scan = NoticeMatcher(NOTICES).scan
    assert scan(BSD_2 + DISCLAIMER)[0] == "BSD-2-Clause"
    assert scan(BSD_2 + CLAUSE_3 + DISCLAIMER)[0] == "BSD-3-Clause"
    headers = {"GPL-2.0": ("General", 2), "GPL-3.0": ("General", 3), "LGPL-2.1": ("Lesser General", 2.1), "AGPL-3.0": ("Affero General", 3)}
    assert {licence: scan(GNU_HEADER.format(*of))[0] for licence, of in headers.items()} == {licence: licence for licence in headers}


def test_short_notices_count_when_whole():
    scan = NoticeMatcher(NOTICES).scan
    lines = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD-2-Clause", "GPL-2.0-or-later": "GPL-2.0", "GPL-3.0-only": "GPL-3.0"}
    assert {name: scan(f"# SPDX-License-Identifier: {name}\nimport os\n")[0] for name in lines} == lines
    assert scan("Licensed under MIT.")[0] == "MIT"
    assert [scan(text)[0] for text in ("mit", "Kaffee mit Milch", "SPDX-License-Identifier: Zlib", "under mit")] == [None] * 4


def test_other_versions_and_variants_are_other_licences(spark):
    scan = NoticeMatcher(NOTICES).scan
    for text in ("Licensed under CC BY 3.0.", "Licensed under CC BY-ND 4.0.", "Licensed under the Apache License, Version 1.1."):
        assert scan(text)[0] is None
    names = ["CC-BY-3.0", "CC-BY-ND-4.0", "Apache-1.1", "MIT-0", "EPL-2.0", "Zlib", "BSL-1.0", "MIT"]
    rows = [(None if i == 0 else -i, f"d/{i}.c", f"// SPDX-License-Identifier: {name}\nint x;") for i, name in enumerate(names)]
    rows += [(20, "d/LICENSE", NOTICES["ISC"][0]), (21, "d/plain.c", "int x;")]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"), carried=("doc_id",)).collect()
    assert {r.doc_id: r.licence for r in found} == dict.fromkeys([None, *range(-6, 0)]) | {-7: "MIT", 20: "ISC", 21: "ISC"}
