"""License notices and texts by their sentences.

A text is cut into sentences; each is normalised to lower-case words and
looked up among the sentences of known licenses, which are cut in the same way.
The known sentences found, in order, are matched against the rules, each an
ordered run of sentences that proves a license.  Of rules that begin at the same
sentence the longest counts.

Short notices are brought to the form "under <license>" first, whatever they say
is licensed, released or distributed, and know each license by several names.
SPDX identifiers are taken as they stand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.tables import read_table

BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
         "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
         "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
         "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
         "distribution. ")
BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: ")
BSD_NAMES = ("Neither the name of the holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
GNU_GRANT = "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation{} "
OR_LATER = "either version {} of the License, or (at your option) any later version."

#: Licenses of the GNU family: identifier, names, version, and the date in the title of the license's text.
GNU = [
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], "2", "June 1991"),
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], "3", "29 June 2007"),
    ("LGPL", ["GNU Library General Public License", "GNU Lesser General Public License", "GNU LGPL", "LGPL"], "2", "June 1991"),
    ("LGPL", ["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "2.1", "February 1999"),
    ("LGPL", ["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "3", "29 June 2007"),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], "3", "19 November 2007"),
]

#: Names by which a notice may call a license, without "the" before and "license" after them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0",
                   "Apache Version 2.0", "Apache v2", "Apache 2", "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "MIT": ["MIT", "Expat", "MIT/Expat"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\"", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD 3-Clause \"New\" or \"Revised\""],
    "ISC": ["ISC"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0", "MPLv2"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
    **{f"{short}-{version}": [f"{name}{between}{version}" for name in names for between in (" ", " v", " v. ", ", Version ", " - v ")]
       for short, names, version in (("BSL", ["Boost Software License", "Boost"], "1.0"), ("EPL", ["Eclipse Public License", "EPL"], "1.0"),
                                     ("EPL", ["Eclipse Public License", "EPL"], "2.0"))},
    **{f"CC-{short.replace(' ', '-')}-{version}": [
        f"{name} {version}{place}" for name in (f"CC {short}", f"Creative Commons {short}", f"Creative Commons {full}")
        for place in ("", " International", " Unported")] + [f"Creative Commons {full} {version} International License ({short} {version})"]
       for version in ("2.0", "2.5", "3.0", "4.0") for short, full in (
           ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
    **{f"{short}-{version if '.' in version else version + '.0'}{ending}": [
        f"{name}{between}{number}{later}" for name in names for number in {version, version if "." in version else version + ".0"}
        for between in (" ", " v", ", version ", "v") for later in laters]
       for short, names, version, _ in GNU
       for ending, laters in (("", [""]), ("-only", [" only"]), ("-or-later", [" or later", " or any later version", " or (at your option) any later version", "+"]))},
}

#: License, kind of evidence, and the wording that proves it.
RULES = [
    *((f"{short}-{version if '.' in version else version + '.0'}-or-later", "header", GNU_GRANT.format(names[i], mark) + OR_LATER.format(version))
      for short, names, version, _ in GNU for i in range(len(names)) if names[i].endswith("License") for mark in ",;"),
    *((f"{short}-{version if '.' in version else version + '.0'}", "text", f"{names[0]}\nVersion {version}, {date}")
      for short, names, version, date in GNU),
    ("GPL-2.0-only", "header", GNU_GRANT.format("GNU General Public License version 2", ".")),
    ("Apache-2.0", "text", "Apache License\nVersion 2.0, January 2004"),
    ("MPL-2.0", "text", "Mozilla Public License Version 2.0\n"),
    ("MPL-2.0", "header", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "header", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"),
    ("CC0-1.0", "text", "CC0 1.0 Universal\n"),
    *(("ISC", "text", f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
                      "granted, provided that the above copyright notice and this permission notice appear in all copies.")
      for both in ("and/or", "and")),
    ("Apache-2.0", "header", "Licensed under the Apache License, Version 2.0 (the \"License\"); "
                             "you may not use this file except in compliance with the License."),
    ("Apache-2.0", "header", "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); "
                             "you may not use this file except in compliance with the License."),
    ("Unlicense", "text", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "text", "Boost Software License - Version 1.0 - August 17th, 2003\n"),
    ("EPL-1.0", "text", "Eclipse Public License - v 1.0\n"),
    ("EPL-2.0", "text", "Eclipse Public License - v 2.0\n"),
    ("MIT", "text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
                    "the following conditions: The above copyright notice and this permission notice shall be included in all "
                    "copies or substantial portions of the Software."),
    ("BSD-2-Clause", "text", BSD_2),
    ("BSD-3-Clause", "text", BSD_2 + BSD_NAMES),
    ("BSD-4-Clause", "text", BSD_2 + BSD_ADVERTISING + BSD_NAMES),
]

SENTENCE_END = r"(?<=[.:!?;])\s+"
LINE_OR_SENTENCE_END = rf"\n|{SENTENCE_END}"


#: What comes before "under" in a notice, and what else may stand around the license's name.
NOTICE_LEAD = (r"^(?!(?:no|not|none|nothing|neither) )(?:.*? (?:is|are) )?(?:(?:now|also|hereby|made|free software|open source|and) )*"
               r"(?:licensed|licenced|released|distributed|published|provided|available|shared) under (?:the terms (?:and conditions )?of )?(?:the |an? )?")
NOTICE_TAIL = r"(?: licen[sc]e)?(?: (?:see|which is available|which accompanies) .*)?$"
#: What stands around and between the licenses of a notice that names several.
CHOICE = r"^either (?:of )?(?:the )?| at your option$"
BETWEEN = r" (?:or|and) (?!later|any|at|revised)(?:the )?"
#: A line that gives the license as a field, as package descriptions do.
FIELD = r"(?im)^[ \t#*/;\"'-]*licen[sc]e[\"']?[ \t]*:[ \t]*([^\n]+)$"
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"


def _words(sentence: str) -> str:
    """A sentence in lower-case words; a plus sign is "or later"."""
    return re.sub(r"[^a-z0-9]+", " ", re.sub(r"(?<=\d)\+", " or later", sentence.lower())).strip()


def _sentences(wording: str) -> list[str]:
    """The sentences of a rule's wording, as those of a text are cut and normalised."""
    return [s for s in map(_words, re.split(LINE_OR_SENTENCE_END, wording)) if s]


#: A mark for each known sentence and each license that notices name, and what runs of marks prove.
MARKS = {s: f"<{i}>" for i, s in enumerate(dict.fromkeys(s for _, _, wording in RULES for s in _sentences(wording)))}
NOTICES = {re.sub(NOTICE_TAIL, "", _words(name)): f"<{license}>" for license, names in NAMES.items() for name in names}
RUNS = ({"".join(MARKS[s] for s in _sentences(wording)): (name, kind) for name, kind, wording in RULES}
        | {f"<{license}>": (license, "notice") for license in NAMES})


def _normal(sentence: Column) -> Column:
    """A sentence in lower-case words; whoever holds the rights is "the holder"."""
    words = F.trim(F.regexp_replace(F.regexp_replace(sentence, r"(?<=\d)\+", " or later"), r"[^\p{L}\p{N}]+", " "))
    return F.when(words.startswith("neither the name of "), F.regexp_replace(
        words, "^neither the name of .+? nor the names of (?:its|their|any) ", "neither the name of the holder nor the names of its ")).otherwise(words)


def _lookup(marks: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in marks.items() for x in pair))


def notice_marks(names: Column) -> Column:
    """Marks of the licenses that normalised words name, one or several."""
    each = F.split(F.regexp_replace(F.regexp_replace(names, NOTICE_TAIL, ""), CHOICE, ""), BETWEEN)
    return F.array_join(F.transform(each, lambda name: F.try_element_at(_lookup(NOTICES), F.regexp_replace(name, NOTICE_TAIL, ""))), "")


def sentence_marks(text: Column, sentence_end: str) -> Column:
    """Marks of the known sentences and notices of a text, in order."""
    known = _lookup(MARKS)
    named = lambda s: notice_marks(F.regexp_replace(s, NOTICE_LEAD, ""))
    sentences = F.transform(F.split(F.lower(text), sentence_end), _normal)
    return F.array_join(F.transform(sentences, lambda s: F.coalesce(
        F.try_element_at(known, s), F.when(s.contains("under ") & s.rlike(NOTICE_LEAD), named(s)))), "")


def field_marks(text: Column) -> Column:
    """Marks of the licenses that lines like "License: MIT" give."""
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(FIELD), F.lit(1)), lambda s: notice_marks(_normal(F.lower(s)))), "")


def spdx_licenses(text: Column) -> Column:
    """Licenses that the SPDX expressions of a text name, without exceptions to them."""
    plain = lambda found: F.regexp_replace(F.regexp_replace(found, r"\s+WITH\s+[^\s()]+", ""), r"[()]", "")
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda found: F.split(plain(found), r"\s+(?:AND|OR)\s+")))


def license_matches(text: str | Column) -> Column:
    """Distinct ``(license, evidence)`` pairs that a text proves.

    Sentences may be wrapped over lines or stand on lines of their own without
    a full stop, so the text is cut both ways.  Other sentences may stand
    between those of a rule, known ones may not.  A null text proves nothing.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    proofs = F.create_map(*(x for run, (name, kind) in RUNS.items() for x in (
        F.lit(run), F.struct(F.lit(name).alias("license"), F.lit(kind).alias("evidence")))))
    longest_first = F.lit("|".join(sorted(RUNS, key=len, reverse=True)))
    runs = F.flatten(F.array(*(F.regexp_extract_all(sentence_marks(text, end), longest_first, F.lit(0))
                               for end in (SENTENCE_END, LINE_OR_SENTENCE_END)),
                             F.regexp_extract_all(field_marks(text), longest_first, F.lit(0))))
    spdx = F.transform(spdx_licenses(text), lambda name: F.struct(name.alias("license"), F.lit("spdx").alias("evidence")))
    return F.array_distinct(F.concat(F.transform(runs, lambda run: F.element_at(proofs, run)), spdx))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and license that its text proves."""
    return (read_table(spark, folder, "documents")
            .select("doc_id", F.explode(license_matches("text")).alias("found")).select("doc_id", "found.*"))
