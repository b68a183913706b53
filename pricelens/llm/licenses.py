"""Licences found by the digest of their canonical wording.

Texts are brought to one form: lower case, letters and digits only, one spelling, no
copyright lines and no owner's name in the places that licences leave for it.  Runs
of whole lines then match a known licence or notice by an equi-join on the digest,
however the text is wrapped and whatever stands around it.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import let, whole

#: Spellings that mean the same word.  Wrapping may part two words, so the last two hold in any place.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("https", "http"),
    ("ver", "version"),
    ("v2", "version 2"),
    ("v3", "version 3"),
    ("gpl", "general public license"),
    ("2 0", "2"),
    ("3 0", "3"),
)

#: A line that names an owner.  Wrapped licences also have lines that begin with the
#: word copyright or with the list mark (c); the words after it tell them apart.
OWNER_LINE = (
    r"(?im)^[^\w\n]*(?:copyright\b(?!\W*(?:notices?|holders?|owners?|ownership|licen[cs]es?|statements?|patent|laws?"
    r"|interests?|disclaimer|permission|doctrines|treaty|line|like"
    r"|including|resulting|and|or|on|also|if|are|those|the (?:software|library))\b)"
    r"|\(c\)(?!\W*(?:you|under)\b)|©)[^\n]*$"
)


def owner_field() -> str:
    """Pattern of an owner's name within a licence, between the words that surround it.

    The name may run over four lines; groups 2 to 4 of each place hold its line breaks.
    """
    places = (
        ("neither the names? of", "nor the names|may be used"),
        ("provided by", "as is"),
        ("in no event shall", "be liable"),
        ("as is and", "disclaims?"),
    )
    gap, part = r"[ \n]+", r"(?: +[^ \n]+){0,15}?"
    name = part + rf"(?:((?: +\n)+){part})?" * 3
    return "|".join(
        rf"( {before.replace(' ', gap)}){name}(?={gap}(?:{after.replace(' ', gap)}) )" for before, after in places
    )


#: Known texts are looked up by this many first letters or digits, or fewer if one is shorter.
OPENING = 12

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Entire legal texts, without title and appendix, and standard file headers (``.notice``).
STORED_TEXTS = tuple(
    (f.name.removesuffix(".txt").removesuffix(".notice"), f.read_text("utf-8"))
    for f in sorted((files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
)

#: SPDX identifier and entire text of licences and of the notices that stand for them.
KNOWN_TEXTS = (
    ("MIT", MIT),
    ("ISC", ISC),
    *STORED_TEXTS,
    # The conditions of BSD licences are often bullets instead of numbers.
    *((name, re.sub(r"(?m)^\d\. ", "* ", text)) for name, text in STORED_TEXTS if name.startswith("BSD")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


def canonical(text: Column) -> Column:
    """The text's letters and digits in their usual spelling; line breaks stay."""
    no_owner = F.regexp_replace(text, OWNER_LINE, "")
    spaced = F.regexp_replace(F.lower(no_owner), r"[^\p{L}\p{N}\n]+", " ")
    spaced = F.concat(F.lit(" "), F.replace(spaced, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, usual in SPELLINGS:
        spaced = F.replace(spaced, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    no_name = F.regexp_replace(spaced, owner_field(), "".join(f"${i}" for i in range(1, 17)))
    return F.replace(no_name, F.lit(" "), F.lit(""))


def known_runs(lines: Column, sizes: dict[str, list[int]], opening: int) -> Column:
    """Digests of the runs of lines that begin and end as a known text may.

    ``lines`` are canonical; ``sizes`` has the lengths of known texts by their first
    ``opening`` characters.
    """
    by_opening = F.create_map(*(x for o, s in sizes.items() for x in (F.lit(o), F.array(*map(F.lit, s)))))

    def length(run: Column, limit: int | Column) -> Column:
        """Length of the first lines of ``run`` that together have ``limit`` characters or more."""
        return F.aggregate(run, F.lit(0), lambda n, x: F.when(n < limit, n + F.length(x["text"])).otherwise(n))

    def joined(run: Column) -> Column:
        return F.array_join(F.transform(run, lambda x: x["text"]), "")

    def starts(filled: Column) -> Column:
        # Each line has a character or more, so so many lines are enough.
        begins = F.transform(
            filled,
            lambda x, i: F.struct(
                i.alias("at"),
                F.when(F.length(x["text"]) >= opening, F.left(x["text"], F.lit(opening)))
                .otherwise(F.left(joined(F.slice(filled, i + 1, opening)), F.lit(opening)))
                .alias("opening"),
            ),
        )
        return F.filter(begins, lambda b: b["opening"].isin(*sizes))

    def run(filled: Column, at: Column, size: Column) -> Column:
        first = F.get(filled, at)
        lines_of_run = F.slice(filled, at + 1, size)
        return F.when(
            length(lines_of_run, size) == size,
            F.struct(
                F.sha2(F.left(joined(lines_of_run), size), 256).alias("digest"),
                first["line"].alias("line"),
                (F.length(first["text"]) == size).alias("one_line"),
                ((at == 0) & (length(filled, size + 1) == size)).alias("all_lines"),
            ),
        )

    def runs(filled: Column) -> Column:
        return F.flatten(
            F.transform(
                starts(filled),
                lambda b: F.filter(
                    F.transform(by_opening[b["opening"]], lambda size: run(filled, b["at"], size)),
                    lambda r: r.isNotNull(),
                ),
            )
        )

    numbered = F.transform(lines, lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    return let(F.filter(numbered, lambda x: x["text"] != ""), runs)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``doc_id, license_id, line``: every known text that fills a document, a line or a run of lines.

    ``line`` is the first line of the text, from 0, and null where a text fills a
    document of several lines; if it stands on one of them, that line has a row too.
    ``known`` (license_id, text) defaults to KNOWN_TEXTS.  Missing and empty texts match
    nothing.  Documents are not shuffled as long as the known digests are few enough
    for Spark to send to all tasks; copies are matched each on its own.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    wording = F.replace(canonical(F.col("text")), F.lit("\n"), F.lit(""))
    known = known.select("license_id", wording.alias("text")).where("text != ''")
    digests = known.select("license_id", F.sha2("text", 256).alias("digest")).distinct()
    # Two short values for each known text.
    heads = known.select(F.left("text", F.lit(OPENING)).alias("head"), F.length("text").alias("size"))
    heads = heads.distinct().collect()
    if not heads:
        return docs.select("doc_id", F.lit("").alias("license_id"), F.lit(0).alias("line")).limit(0)
    opening = min(len(r.head) for r in heads)
    sizes: dict[str, list[int]] = {}
    for r in heads:
        of_head = sizes.setdefault(r.head[:opening], [])
        if r.size not in of_head:
            of_head.append(r.size)
    body = whole(text)
    runs = known_runs(F.split(canonical(body), "\n"), sizes, opening)
    found = docs.select("doc_id", body.contains("\n").alias("wrapped"), F.explode(runs).alias("run")).select(
        "doc_id", "wrapped", "run.*"
    )
    entire = F.col("all_lines") & F.col("wrapped")
    places = F.concat(
        F.when(F.col("one_line") | ~entire, F.array("line")).otherwise(F.array().cast("array<int>")),
        F.when(entire, F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>")),
    )
    return found.join(digests, "digest").select("doc_id", "license_id", F.explode(places).alias("line"))
