"""Licence scan by canonical digests.

Entire texts are normalised (case, punctuation, copyright lines, equivalent
spellings and line breaks make no difference), hashed, and joined with the
digests of known licence texts.  Both a whole document and each of its lines
count as an entire text, so licence files and one-line notices are found alike.

Defined cases: null texts and texts that normalise to nothing match nothing.
Repeated documents are all reported.  Known texts that normalise alike are
reported under the first name.  Other columns may have any name.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pairs of equivalent spellings, after lower-casing: pattern and what it becomes.
SPELLINGS = (
    (r"licence", "license"), (r"sub-license", "sublicense"), (r"https?://", ""), (r"&", " and "),
    (r"non-commercial", "noncommercial"), (r"\bv(?:ersion|er\.|\.)?\s?(?=\d)", "version "),
    (r"organisation", "organization"), (r"merchantibility", "merchantability"), (r"(\d)\.0\b", "$1"),
)
#: A line that only names the holder of a copyright.
COPYRIGHT_LINE = r"^\W*(?:copyright|©|\(c\)).*\d{4}.*$|^\W*all rights reserved\W*$"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{0}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE {holder} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
{liable} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_HOLDERS = (("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT HOLDER OR CONTRIBUTORS"),
                ("COPYRIGHT HOLDERS AND CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS"),
                ("AUTHOR AND CONTRIBUTORS", "AUTHOR OR CONTRIBUTORS"),
                ("REGENTS AND CONTRIBUTORS", "REGENTS OR CONTRIBUTORS"))
_BSD_NAMES = ("the copyright holder", "the University", "the author")
_FAMILIES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
             "AGPL": "GNU Affero General Public License", "GFDL": "GNU Free Documentation License",
             "MPL": "Mozilla Public License", "Apache": "Apache License", "EPL": "Eclipse Public License"}
_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",), "GFDL": ("1.2", "1.3"),
             "MPL": ("1.1", "2.0"), "Apache": ("2.0",), "EPL": ("1.0", "2.0")}
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NOTICES = tuple(f"{subject}{verb} under {article}{{}}" for subject in ("", "This work is ", "This software is ", "This project is ")
                 for verb in ("licensed", "released", "distributed", "available") for article in ("", "the ", "a "))


def _names() -> list[tuple[str, str]]:
    """Licences and the names that notices give them."""
    names = [("MIT", "MIT License"), ("MIT", "MIT"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD", "BSD"),
             ("CC0-1.0", "CC0"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0 1.0 Universal"), ("Unlicense", "Unlicense")]
    for n, word in ((2, "Simplified"), (3, "New"), (3, "Modified")):
        names += [(f"BSD-{n}-Clause", x) for x in (f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word} BSD License")]
    for short, versions in _VERSIONS.items():
        for version in versions:
            names += [(f"{short}-{version}", f"{name}{x}{v}{end}")
                      for name in (short, _FAMILIES[short]) for x in (" ", ", version ", "v", " v")
                      for v in {version, version.removesuffix(".0")} for end in ("", " License", " or later")]
    for short, name in _CREATIVE.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names += [(f"CC-{short}-{version}", x) for x in (
                f"CC {short} {version}", f"CC {short} {version} License", f"Creative Commons {name} {version}",
                f"Creative Commons {name} {version} License", f"Creative Commons {name} {version} International License")]
        names += [(f"CC-{short}", x) for x in (f"CC {short}", f"Creative Commons {name} License")]
    return names


def _full_texts() -> list[tuple[str, str]]:
    """Whole licences, with and without the title or the advice at the end that copies leave out."""
    texts = [(name, title + body) for name, body, titles in (
        ("MIT", MIT, ("", "MIT License\n", "The MIT License (MIT)\n", "The MIT License\n")),
        ("ISC", ISC, ("", "ISC License\n"))) for title in titles]
    for marks in (("", "", ""), ("1. ", "2. ", "3. ")):
        for holder, liable in _BSD_HOLDERS:
            body = lambda clause: BSD.format(*marks, clause=clause, holder=holder, liable=liable)
            texts += [("BSD-2-Clause", title + body("")) for title in ("", "BSD 2-Clause License\n")]
            texts += [("BSD-3-Clause", title + body(
                f"{marks[2]}Neither the name of {name} nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission."))
                for name in _BSD_NAMES for title in ("", "BSD 3-Clause License\n")]
    for file in sorted(files("arribo.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [(name, x) for x in dict.fromkeys((text, terms + end, terms))]
    return texts


def _known() -> list[tuple[str, str]]:
    """Known texts by licence: full licences and the notices that name one."""
    names = _names()
    ids = sorted({name for name, _ in names})
    return [*_full_texts(), *((name, notice.format(x)) for name, x in names for notice in _NOTICES),
            *((name, f"SPDX-License-Identifier: {name}{end}") for name in ids for end in ("", "-only", "-or-later"))]


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts as ``(licence, text)``; add rows to scan for more."""
    return spark.createDataFrame(_known(), "licence string, text string")


def _normal_lines(text: Column) -> Column:
    """The lines of a text in canonical form; copyright and empty lines become empty."""

    def normal(line: Column) -> Column:
        line = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, "")
        for pattern, plain in SPELLINGS:
            line = F.regexp_replace(line, pattern, plain)
        return F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))

    return F.transform(F.split(text, r"\r\n?|\n"), normal)


def digests(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` once for each entire text in them: ``line`` (from 1; 0 is the
    whole document) and ``digest``."""
    lines = docs.withColumn("__lines", _normal_lines(F.col(text))).drop(text)
    whole = F.array_join(F.filter("__lines", lambda x: x != ""), " ")
    parts = F.concat(F.array(whole), F.when(F.size("__lines") > 1, F.col("__lines")).otherwise(
        F.array().cast("array<string>")))
    return (lines.select("*", F.posexplode(parts).alias("line", "__part")).where("__part != ''")
            .withColumn("digest", F.unhex(F.md5("__part"))).drop("__lines", "__part"))


def scan(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each licence text found: ``doc_id``, ``line`` (0: the whole document), ``licence``."""
    wanted = (digests(known.select("licence", "text"), "text").where("line = 0")
              .groupBy("digest").agg(F.min("licence").alias("licence")))
    found = digests(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    return found.join(wanted, "digest").select("doc_id", "line", "licence")
