"""Detect the licences of documents from notices in them and licence files above them.

Whole texts, comment blocks, paragraphs and lines with licence vocabulary are compared to
template texts by the cosine of their TF-IDF vectors.  Templates are full licence texts,
the standard headers of source files and one-sentence notices.  Vectors are tables of words
and weights, so comparing is an equality join on words; only words of the templates can match.
A document whose whole text is close to a template counts as its directory's licence file.
Documents without a notice of their own inherit the licence of the nearest directory
above them that has one.  Everything is DataFrame operations.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, stored

#: What GNU licences ask to put at the start of a source file.
GNU_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_HEADER = GNU_TERMS + (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
    "You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
#: Licence names by SPDX identifier, each with the wording of its usual notices and headers.
#: The full texts are in the folder ``licence_texts``.
TEMPLATES = (
    *((spdx, form.format(name=name, version=version)) for spdx, name, version in GNU_LICENSES for form in (GNU_TERMS, GNU_HEADER)),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 3-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright. Creative Commons CC0 1.0 Universal public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Unlicense."),
)
#: The line that names a source file's licence by its identifier, with the endings that GNU licences add.
IDENTIFIER_LINE = "SPDX-License-Identifier: "
GNU_ENDINGS = ("", "-only", "-or-later", "+")
#: Only files with such names pass their licence on to what lies beside and below them.
LICENSE_FILE = r"(?i)(?:^|/)(?:un)?(?:licen[sc]e|copying|copyright)(?:[._-][^/]*)?$"
#: A piece of text is compared if it has one of these; all templates do.
VOCABULARY = "(?i)licen[sc]e|permission (?:is hereby|to use)|redistribution|public domain|source code form"
MIN_COSINE = 0.6
#: Cosine of a whole text from which it is a licence file.
FILE_COSINE = 0.8
#: Successive lines that start with a comment mark.
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%)[^\n]*+(?:\n|\z))++"
#: Lines without words between two paragraphs, in comments too.
PARAGRAPH_BREAK = r"\n(?:[ \t\r#/*;%-]*+\n)++"
#: Lines that name the holders of a copyright; they differ in every copy of a licence.
HOLDERS = r"(?m)^[^\p{L}\n]*+copyright\s+(?:\(c\)|©|[0-9<])[^\n]*+"


def words_in(text: Column) -> Column:
    """Lower-case words and version numbers, without the full stop of a sentence.

    A version and its number are one word, since numbers alone stand in every licence.
    Lines naming copyright holders are left out.
    """
    versions = F.regexp_replace(F.regexp_replace(F.lower(text), HOLDERS, ""), r"\bv(?:ersion|\.)?\s*(?=[0-9])", "version")
    return F.regexp_extract_all(versions, F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), 0)


def templates() -> list[tuple[str, str]]:
    """``license, text`` of all notices, headers, identifier lines and full licence texts."""
    folder = package_files("ledgerloom.llm") / "licence_texts"
    full = sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt"))
    gnu = {name for name, _, _ in GNU_LICENSES}
    lines = [(name, f"{IDENTIFIER_LINE}{name}{ending}") for name in sorted({name for name, _ in TEMPLATES}) for ending in (GNU_ENDINGS if name in gnu else ("",))]
    return [*TEMPLATES, *lines, *full]


def template_vectors(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``template, license, word, weight, idf`` with weights of length 1 for each template."""
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "template int, license string, notice string")
    counts = rows.select("template", "license", F.explode(words_in(F.col("notice"))).alias("word")).groupBy("template", "license", "word").count()
    idf = F.log(F.lit(1.0 + len(texts)) / F.count(F.lit(1)).over(Window.partitionBy("word")))
    weighted = counts.withColumn("idf", idf).withColumn("raw", F.col("count") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("template")))
    return weighted.select("template", "license", "word", (F.col("raw") / length).alias("weight"), "idf")


def notices(files: DataFrame) -> DataFrame:
    """``path, whole, license, cosine, matched``: the best template of every piece of text that reads like a licence notice.

    Pieces are the whole text, its comment blocks, paragraphs and lines.  ``matched`` grows
    with the licence text in a piece, so a full header outweighs a line of it.
    Words that no template has are as rare as a word can be, so they lengthen a piece's vector
    and lower its cosine.  Equal pieces are compared once.
    """
    texts = templates()
    vectors = stored(template_vectors(files.sparkSession, texts), "licence-templates")
    text = F.col("text")
    cut = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0), F.split(text, PARAGRAPH_BREAK), F.split(text, "\n"))
    pieces = files.where(text.rlike(VOCABULARY)).select("path", F.posexplode(cut).alias("at", "piece")).where(F.col("piece").rlike(VOCABULARY))
    pieces = stored(pieces.select("path", (F.col("at") == 0).alias("whole"), F.sha2("piece", 256).alias("key"), "piece"), "notice-pieces")
    distinct = pieces.select("key", "piece").dropDuplicates(["key"])
    words = distinct.select("key", F.explode(words_in(F.col("piece"))).alias("word")).groupBy("key", "word").count()
    idf = vectors.select("word", "idf").distinct()
    unknown = F.lit(1.0 + len(texts))
    weights = stored(words.join(idf, "word", "left").select("key", "word", (F.col("count") * F.coalesce("idf", F.log(unknown))).alias("raw")), "notice-words")
    lengths = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    dots = weights.join(vectors.drop("idf"), "word").groupBy("key", "template", "license").agg(F.sum(F.col("raw") * F.col("weight")).alias("matched"))
    scored = dots.join(lengths, "key").withColumn("cosine", F.col("matched") / F.col("length")).where(F.col("cosine") >= MIN_COSINE)
    top = F.max_by(F.struct("license", "cosine", "matched"), F.struct("cosine", -F.col("template")))
    best = stored(scored.groupBy("key").agg(top.alias("top")).select("key", "top.*"), "notices")
    return pieces.select("path", "whole", "key").join(best, "key").drop("key")


def ancestors(directory: Column) -> Column:
    """A directory and all above it, as ``depth, directory``; the top is the empty path."""
    parts = F.split(directory, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("directory"))
    )


def scan_licenses(files: DataFrame) -> DataFrame:
    """``path, license, cosine, inherited_from`` for every row of ``files`` (``path, text``).

    ``license`` is that of the notice with the most licence text in the file; without one, that of the nearest
    directory above with a file named and worded like a licence, which ``inherited_from`` names; else null.
    Null and empty texts have no notice.  Rows with a null path keep a row without
    licence; rows with equal paths share their findings.  Of several licence files in a directory the one with
    the best cosine counts.  An empty table gives no rows.  Other columns are not read.
    """
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    found = stored(notices(files.where("path is not null")), "found-notices")
    most = F.max_by(F.struct("license", "cosine"), F.struct(F.round("matched", 6), "cosine", "license"))
    own = stored(found.groupBy("path").agg(most.alias("most")).select("path", F.col("most.license").alias("own"), "most.cosine"), "own-licences")
    licence_files = found.where(F.col("whole") & (F.col("cosine") >= FILE_COSINE) & F.col("path").rlike(LICENSE_FILE))
    by_directory = licence_files.groupBy(directory.alias("directory")).agg(F.max_by("license", F.struct("cosine", "license")).alias("given"))
    directories = files.select(directory.alias("directory")).where("directory is not null").distinct()
    above = directories.select(F.col("directory").alias("below"), F.inline(ancestors(F.col("directory"))))
    nearest = stored(
        above.join(by_directory, "directory").groupBy("below").agg(F.max(F.struct("depth", "directory", "given")).alias("nearest")), "directory-licences"
    )
    rows = files.select("path", directory.alias("below")).join(own, "path", "left").join(nearest, "below", "left")
    return rows.select(
        "path",
        F.coalesce("own", "nearest.given").alias("license"),
        "cosine",
        F.when(F.col("own").isNull(), F.col("nearest.directory")).alias("inherited_from"),
    )


def document_paths(source: Column, lang: Column, doc_id: Column) -> Column:
    """A path of its own for every document, below its source; it ends with the document's id.

    A source can be the path or address of a file.  If that is a licence file, the document keeps its name
    and directory (``acme/tool/LICENSE.en.7``), so that it covers all sources in and below ``acme/tool``.
    A source without a directory is the name of a collection, never a licence file.
    """
    mark = F.when(source.rlike("[^/]/") & source.rlike(LICENSE_FILE), ".").otherwise("/")
    return F.concat(F.coalesce(source, F.lit("unknown")), mark, F.coalesce(lang, F.lit("unknown")), mark, doc_id.cast("string"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence of every document: its own, or that of the nearest licence file above it where sources are paths of files."""
    path = document_paths(F.col("source"), F.col("lang"), F.col("doc_id"))
    scanned = scan_licenses(documents(spark, tables).select(path.alias("path"), "text"))
    return scanned.select(F.regexp_extract("path", "[^/.]*$", 0).cast("bigint").alias("doc_id"), "license", "cosine", "inherited_from")
