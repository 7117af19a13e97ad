"""Find the licence of each file of a tree from its own notices or from the nearest licence file above it.

A notice is a line that speaks of a licence. Distinct notices are compared with short templates by the cosine
of their TF-IDF vectors, through a join on their terms. Whole licence files and comment blocks that hold a notice
are compared in the same way with full licence texts and usual headers. A file without a licence of its own takes
that of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage

#: Usual notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-clause license"),
    ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
#: Usual headers of files whose licence text is elsewhere; {} stands for the licence's name and version.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
              "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. "
              "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
              "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
              "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
HEADERS = (
    ("GPL-2.0-or-later", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0-or-later", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1-or-later", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
                   "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
                   "for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
#: Licences whose terms are those of another text but for a name: (licence, other licence, its name, the name instead).
VARIANTS = (
    ("AGPL-3.0-only", "GPL-3.0-only", "General Public License", "Affero General Public License"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "ShareAlike", ""),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "ShareAlike", "NonCommercial"),
)
#: Comments between signs, or lines in a row that begin with one.
BLOCK = r'''(?ms)/\*.*?\*/|"{3}.*?"{3}|<!--.*?-->|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*\n?)++'''
NOTICE = r"(?i)licen[cs]|copyright|public domain|permission is hereby"
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([.-].*)?$"


def license_texts() -> tuple[tuple[str, str], ...]:
    """Full licence texts and usual headers, by SPDX identifier."""
    folder = resources.files("arflow.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    variants = tuple((name, texts[like].replace(old, new)) for name, like, old, new in VARIANTS)
    return (*sorted(texts.items()), *variants, *HEADERS)


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def close_comments(text: Column) -> Column:
    """``text`` with the signs that open a comment taken out where none closes it.

    The search for comments would otherwise read on to the end of the text from each of them.
    """
    for sign, end in (("/*", "*/"), ("<!--", "-->")):
        rest = F.substring_index(text, end, -1)
        text = F.when(F.contains(rest, F.lit(sign)), F.concat(
            F.left(text, F.length(text) - F.length(rest)), F.replace(rest, F.lit(sign), F.lit(sign[0] + " ")))).otherwise(text)
    return text


def score_notices(notices: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = 0.6) -> DataFrame:
    """``notice``, ``license`` and ``score`` of each distinct notice that is similar enough to a template."""
    spark = notices.sparkSession
    known = spark.createDataFrame([(str(i), *t) for i, t in enumerate(templates)], "id string, license string, notice string")
    lines = notices.select("notice").distinct().select(F.sha2("notice", 256).alias("id"), "notice")
    words = cut_lineage(
        lines.select("id", F.lit(None).cast("string").alias("license"), F.explode(terms(F.col("notice"))).alias("term"))
        .unionAll(known.select("id", "license", F.explode(terms(F.col("notice"))).alias("term")))
        .groupBy("id", "license", "term").agg(F.count("*").alias("tf")))
    total = words.agg(F.count_distinct("id")).first()[0]
    idf = words.groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    weights = words.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    weights = weights.join(norms, "id").select("id", "license", "term", (F.col("w") / F.col("norm")).alias("w"))
    weights = cut_lineage(weights)
    ours = weights.where("license is not null").select(
        F.col("id").alias("template"), F.col("license").alias("found"), "term", F.col("w").alias("v"))
    close = (weights.where("license is null").join(F.broadcast(ours), "term")  # as many rows as the templates have terms
             .groupBy("id", "template", "found").agg(F.sum(F.col("w") * F.col("v")).alias("score"))
             .where(F.col("score") >= least))
    best = close.groupBy("id").agg(F.max(F.struct("score", "found")).alias("best"))
    return lines.join(best, "id").select("notice", F.col("best.found").alias("license"), "best.score")


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.6,
                  keep: tuple[str, ...] = (), path: str = "path", text: str = "text", least_whole: float = 0.85) -> DataFrame:
    """The ``keep`` columns and path of every file with license, score, and ``found_in``, the path that names it.

    A licence file as a whole, or a comment block, that is similar by ``least_whole`` to a full text or header counts
    before single lines. Of several notices in a file the most similar counts, then the last licence by name.
    A licence file that matches nothing leaves the files below it without a licence, as its terms hold there and
    not those of a farther one. Files without a path have only their own notices, and null texts have none.
    Files that share a path share their licence. Without a licence all three columns are null.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    rows = files.select(*(files[c] for c in keep), files[path].alias("path"), files[text].alias("_text"),
                        F.xxhash64(files[path], files[text]).alias("_row"))
    lines = F.explode(F.filter(F.split("_text", "\n"), lambda x: x.rlike(NOTICE)))
    notices = cut_lineage(rows.select("path", "_row", lines.alias("line")).select("path", "_row", F.trim("line").alias("notice")))
    blocks = F.filter(F.regexp_extract_all(close_comments(F.col("_text")), F.lit(BLOCK), F.lit(0)), lambda x: x.rlike(NOTICE))
    wholes = F.explode(F.when(name.rlike(LICENCE_FILE), F.array("_text")).otherwise(blocks)).alias("notice")
    wholes = cut_lineage(rows.where(F.col("_text").rlike(NOTICE)).select("path", "_row", wholes))
    scored = cut_lineage(score_notices(notices, templates, least))
    scored_wholes = cut_lineage(score_notices(wholes, license_texts(), least_whole))
    matches = notices.join(scored, "notice").withColumn("whole", F.lit(False)).unionByName(
        wholes.join(scored_wholes, "notice").withColumn("whole", F.lit(True)))
    own = cut_lineage(matches.groupBy("_row").agg(F.max(F.struct("whole", "score", "license")).alias("own")))

    parent = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    named = rows.where(name.rlike(LICENCE_FILE)).select("path", "_row").join(own, "_row", "left")
    given = named.groupBy(parent.alias("above")).agg(
        F.max(F.when(F.col("own").isNotNull(), F.struct("own.whole", "own.score", "own.license", "path"))).alias("given"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    directories = rows.where("path is not null").select(parent.alias("directory")).distinct()
    nearest = (directories.select("directory", F.posexplode(above).alias("depth", "above")).join(given, "above")
               .groupBy("directory").agg(F.max(F.struct("depth", "given")).alias("nearest")))
    nearest = cut_lineage(nearest.select("directory", "nearest.given"))

    found = (rows.drop("_text").withColumn("_directory", parent)
             .join(own.select("_row", "own"), "_row", "left")
             .join(nearest, F.col("_directory") == nearest["directory"], "left"))
    mine = F.col("own").isNotNull()
    return found.select(
        *keep, "path", F.when(mine, F.col("own.license")).otherwise(F.col("given.license")).alias("license"),
        F.when(mine, F.col("own.score")).otherwise(F.col("given.score")).alias("score"),
        F.when(mine, F.col("path")).otherwise(F.col("given.path")).alias("found_in"))
