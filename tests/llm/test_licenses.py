"""Licence texts, headers and names as files have them."""

from importlib.resources import files as resources

import pytest

from eventide.llm import licenses

APACHE_HEADER = """#!/bin/sh
# Copyright 2020 The Example Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
echo done
"""
GPL_HEADER = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */
int main;
"""


def test_whole_files_headers_and_names(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources("eventide.llm") / "license_texts").iterdir()}
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Example Person\n\n{text}", name) for name, text in texts.items()]
    rows += [("mit/LICENSE", f"MIT License\n\nCopyright (c) 2020 Example Person\n\n{texts['MIT']}", "MIT"), ("mit/src/a.c", "int a;", "MIT")]
    rows += [("h/a.sh", APACHE_HEADER, "Apache-2.0"), ("h/b.c", GPL_HEADER, "GPL-2.0"), ("h/c.c", f"/*\n{texts['BSD-2-Clause']}*/\nint c;", "BSD-2-Clause")]
    rows += [("h/d.py", "# SPDX-License-Identifier: MIT OR Apache-2.0\nx = 1", "MIT OR Apache-2.0"), ("h/e.c", "/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0-only")]
    rows += [("h/README", "Words.\nThis project is licensed under the MIT License\nWords.", "MIT"), ("h/t", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n", "GPL-3.0")]
    rows += [("h/z", "This software is released under the Zlib License", None), ("h/cc", "Licensed under CC BY-SA 3.0", None), ("h/n", "no permission to enter", None)]
    found = licenses.scan(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {r[0]: r[2] for r in rows}


def test_scores_depend_on_shares_not_on_the_number_of_files(spark):
    header = "Everything here is licensed under the Apache License, Version 2.0"

    def score(copies: int) -> float:
        rows = [(f"{i}/a", header if i % 10 == 0 else "everything here is plain") for i in range(10 * copies)]
        return licenses.scan(spark.createDataFrame(rows, "path string, text string"), min_cosine=0.1).where("license is not null").first().score

    assert score(400) == pytest.approx(score(20), abs=0.02)
