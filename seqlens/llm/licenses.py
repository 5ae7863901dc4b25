"""Known licence texts and notices in documents, found by digests of their canonical form.

Two texts with equal canonical form say the same: case, punctuation, line
breaks, copyright lines, short titles and variant spellings do not count.

Full texts are known of MIT, ISC and the licences in ``license_texts``, in the
wording given there.  Other licences and wordings are found only by a one-line notice.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub-license": "sublicense",
    "organisation": "organization",
    "non-infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "http://": "https://",
}

#: Licence notices by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
)


#: A line that only says who holds the copyright, or names a licence whose text itself has no title.
COPYRIGHT_OR_TITLE_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|(?<=\()c\)|(?<=©))[^\n]*(?:\d{4}|[\[<{](?:yyyy|year)[\]>}])[^\n]*"
    r"|all rights reserved[^\p{L}\p{N}\n]*"
    r"|(?:the )?(?:mit|isc|(?:new |modified |simplified )?bsd(?:[ -][23][ -]clause)?|[23]-clause bsd) license"
    r"(?: \((?:mit|isc|bsd)\))?[^\p{L}\p{N}\n]*)$"
)

#: The clause of the BSD licence in which projects put their own name.
NAMED_HOLDER = r"neither\s+the\s+name\s+of\s[^.]{1,200}?\snor\s+the\s+names\s+of"


def full_texts() -> list[tuple[str, str]]:
    """Licence texts by SPDX identifier, also without their appendix and with bullets for numbers."""
    found = []
    for file in sorted(files("seqlens.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        variants = {text, terms, terms + end if end in text else text, re.sub(r"(?m)^\d\. ", "* ", text)}
        found += [(file.name.removesuffix(".txt"), variant) for variant in sorted(variants)]
    return found


def canonical(text: Column) -> Column:
    """Canonical words of a text; lines that have any stay apart."""
    text = F.lower(text)
    for variant, word in EQUIVALENT_WORDS.items():
        text = F.replace(text, F.lit(variant), F.lit(word))
    text = F.regexp_replace(text, COPYRIGHT_OR_TITLE_LINE, "")
    text = F.regexp_replace(text, NAMED_HOLDER, "neither the name of the copyright holder nor the names of")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n ]+| {2,}", " ")
    text = F.regexp_replace(text, " {2,}", " ")
    return F.btrim(F.regexp_replace(text, r" ?\n[\n ]*", "\n"), F.lit(" \n"))


def pieces(canonical_text: Column) -> Column:
    """The whole text as one line (first) and each of its lines."""
    whole = F.replace(canonical_text, F.lit("\n"), F.lit(" "))
    return F.concat(F.array(whole), F.split(canonical_text, "\n"))


def notice_catalog(spark: SparkSession, notices=None) -> DataFrame:
    """``license_id`` and ``digest`` of whole notices; by default of all known notices and full texts."""
    rows = spark.createDataFrame([*NOTICES, *full_texts()] if notices is None else list(notices), "license_id string, text string")
    return rows.select("license_id", F.sha2(pieces(canonical(F.col("text")))[0], 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, catalog: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that are, or hold as a line, a text of the catalog.

    Returns ``doc_id``, ``license_id``, ``whole_text`` (the entire document is
    that text) and ``n_lines`` (lines that are).  Null and empty texts match
    nothing.  The catalog is a short list and is sent to every task.
    """
    texts = docs.where(F.length(text) > 0).select(docs[doc_id].alias("doc_id"), canonical(docs[text]).alias("words"))
    # The outer form keeps the optimizer from adding a filter that would compute the canonical text again.
    parts = texts.select("doc_id", F.posexplode_outer(pieces(F.col("words"))).alias("at", "part"))
    found = parts.withColumn("digest", F.sha2("part", 256)).join(F.broadcast(catalog), "digest")
    return found.groupBy("doc_id", "license_id").agg(
        F.max(F.col("at") == 0).alias("whole_text"), F.count_if(F.col("at") > 0).alias("n_lines")
    )
