"""Licence of every file in a tree of sources.

Whole licence files, comment blocks, paragraphs and single lines are compared
with licence texts, usual headers and licence names by the cosine of sparse
TF-IDF vectors; an SPDX tag names the licence itself. A licence file speaks for
its folder, and a file without a header of its own takes the licence of the
nearest folder at or above it that has one. Built from DataFrame functions only.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import staged

#: Sentences by which texts declare a licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Names and titles of licences; words such as "released under the" around them don't count.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3 license"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause New or Revised License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU General Public License Version 2, June 1991", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License Version 3, 29 June 2007", "GPLv3 license"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0"],
}
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_END = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have "
    "received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU_HEADERS = {
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
}
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_END = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
#: Words that declare a licence without telling which.
FILLERS = (
    "a an and are as by code distributed file in is it library licensed of package program project released "
    "software source terms the this to under work"
).split()
#: Every template has one of these; passages without them speak of no licence.
SPEAKS = "(?i)licen[cs]|permission|redistribut|\\bCC BY"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
#: Holders differ from file to file, so their lines don't count.
HOLDERS = r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|[0-9\[<{]|the )|©|\(c\)|all rights reserved).*$"
LICENSE_FILE = "^(LICEN[CS]E|COPYING)"
#: Rarer terms, such as names, weigh as if one file in so many had them.
RAREST = 1000.0


@cache
def default_templates() -> tuple[tuple[str, str, bool], ...]:
    """``(license, text, exact)`` of all known templates; the numbers of an exact one, a name with its version, must all occur."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (resources("eventide.llm") / "license_texts").iterdir()}
    found = [(license, text, False) for license, text in texts.items()]
    found += [("MIT", texts["MIT"].split("\n\n")[0], False), ("ISC", texts["ISC"].split("\n\n")[0], False)]
    found += [("Apache-2.0", _APACHE, True), ("Apache-2.0", _APACHE + _APACHE_END, True), ("MPL-2.0", _MPL, True)]
    for license, parts in _GNU_HEADERS.items():
        found += [(license, _GNU.format(*parts), True), (license, (_GNU + _GNU_END).format(*parts), True)]
    found += [(license, sentence, True) for license, sentence in TEMPLATES.items()]
    return tuple(sorted(found + [(license, name, True) for license, names in NAMES.items() for name in names]))


def _terms(text: Column) -> Column:
    """Distinct terms of a text, without fillers."""
    return F.array_except(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0)), F.lit(FILLERS))


def _passages(files: DataFrame) -> DataFrame:
    """``path``, ``scope``, ``terms`` and their hash ``passage`` for all passages that speak of a licence, widest scope highest."""
    text = F.regexp_replace("text", HOLDERS, "")
    whole = F.when(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    blocks = F.concat(
        F.split(text, r"\n[ \t\r]*\n"),
        F.split(text, r"\n(?![ \t]*(?:#|//|\*|--|;|%))"),
        F.regexp_extract_all(text, F.lit(r"(?s)/\*.*?\*/|<!--.*?-->"), F.lit(0)),
    )

    def speaking(scope: int, passages: Column) -> Column:
        kept = F.filter(passages, lambda p: p.rlike(SPEAKS))
        return F.transform(kept, lambda p: F.struct(F.lit(scope).alias("scope"), p.alias("text")))

    several = F.filter(blocks, lambda b: b.contains("\n"))
    found = F.concat(speaking(3, whole), speaking(2, several), speaking(1, F.split(text, "\n")))
    rows = files.where(F.col("text").rlike(SPEAKS)).select("path", F.explode(found).alias("p"))
    rows = rows.select("path", "p.scope", F.array_sort(_terms(F.col("p.text"))).alias("terms"))
    return rows.where("size(terms) > 0").withColumn("passage", F.unhex(F.sha2(F.array_join("terms", " "), 256)))


def license_passages(files: DataFrame, templates: tuple[tuple[str, str, bool], ...], min_cosine: float) -> DataFrame:
    """The best template (``license``, ``score``) of each file ``path`` with a passage close enough to one.

    An SPDX tag comes first, then the widest passage that matches. A term
    counts once per passage and weighs its inverse document frequency over all
    files, so scores depend on the shares of files that have the terms, not on
    how many files there are.
    """
    rows = [(i, *t) for i, t in enumerate(templates)]
    known = files.sparkSession.createDataFrame(rows, "template int, license string, text string, exact boolean")
    known = known.withColumn("terms", _terms(F.col("text")))
    numbers = F.when(F.col("exact"), F.filter("terms", lambda t: t.rlike("^v?[0-9]+$"))).otherwise(F.array().cast("array<string>"))
    known = staged(known.select("template", "license", "terms", numbers.alias("numbers")), "templates")
    passages = staged(_passages(files), "passages")
    # Files repeat each other's headers; each is compared once.
    distinct = staged(passages.select("passage", "terms").dropDuplicates(["passage"]), "distinct-passages")
    words = distinct.select("passage", F.explode("terms").alias("term"))
    vectors = known.select("template", F.explode("terms").alias("term"))

    in_files = files.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    wanted = words.select("term").unionByName(vectors.select("term")).distinct()
    rarity = F.log(F.lit(files.count() + 1.0) / (F.coalesce("n", F.lit(0)) + 1))
    weights = wanted.join(in_files, "term", "left").select("term", (F.least(rarity, F.log(F.lit(RAREST))) + 1).alias("weight"))
    weights = staged(weights.select("term", (F.col("weight") ** 2).alias("square")), "weights")

    weighted = vectors.join(weights, "term")
    lengths = weighted.groupBy("template").agg(F.sum("square").alias("template_square")).join(known.drop("terms"), "template")
    squares = words.join(weights, "term").groupBy("passage").agg(F.sum("square").alias("passage_square"))
    products = words.join(weighted, "term").groupBy("passage", "template").agg(F.sum("square").alias("product"))
    cosine = F.col("product") / F.sqrt(F.col("passage_square") * F.col("template_square"))
    scored = products.join(squares, "passage").join(lengths, "template").withColumn("score", cosine)
    same_version = F.size(F.array_except("numbers", "terms")) == 0
    best = scored.where(F.col("score") >= min_cosine).join(distinct, "passage").where(same_version).groupBy("passage").agg(
        F.max(F.struct("score", "license")).alias("best")
    )
    tag = F.regexp_extract("text", SPDX, 1)
    tagged = files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        "path", F.lit(4).alias("scope"), F.lit(1.0).alias("score"), tag.alias("license")
    )
    found = passages.join(best, "passage").select("path", "scope", "best.score", "best.license")
    return found.unionByName(tagged.where("license != ''")).groupBy("path").agg(
        F.max(F.struct("scope", "score", "license")).alias("best")
    ).select("path", "best.license", "best.score")


def scan(files: DataFrame, templates: tuple[tuple[str, str, bool], ...] | None = None, min_cosine: float = 0.8) -> DataFrame:
    """``path``, ``license``, ``score``, ``basis`` and ``license_folder`` for every row of ``files`` (path, text).

    ``basis`` is ``header`` for a licence found in the file itself, ``folder``
    for one taken from the licence file (``LICENSE*``, ``LICENCE*`` or ``COPYING*``) of the
    nearest folder, and null where there is none. Of several licence files in a
    folder the closest match counts, then the later identifier. Null texts have
    no header; a null path has no folder; repeated rows are kept. ``templates``
    are :func:`default_templates` unless given.
    """
    name = F.regexp_extract("path", "[^/]*$", 0)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    found = staged(license_passages(files, templates or default_templates(), min_cosine), "licenses")
    licensed = found.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("license_folder")).agg(
        F.max_by("license", F.struct("score", "license")).alias("folder_license"), F.max("score").alias("folder_score")
    )
    # Each folder and those above it; the deepest with a licence wins.
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = folders.select("folder", F.explode(depths).alias("depth")).withColumn(
        "license_folder", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")
    )
    nearest = above.join(licensed, "license_folder").groupBy("folder").agg(
        F.max_by(F.struct("license_folder", "folder_license", "folder_score"), "depth").alias("near")
    )
    own = files.select("path", folder.alias("folder")).join(found, "path", "left").join(nearest, "folder", "left")
    basis = F.when(F.col("license").isNotNull(), "header").when(F.col("near").isNotNull(), "folder")
    return own.select(
        "path",
        F.coalesce("license", "near.folder_license").alias("license"),
        F.coalesce("score", "near.folder_score").alias("score"),
        basis.alias("basis"),
        F.when(F.col("license").isNull(), F.col("near.license_folder")).alias("license_folder"),
    )
