"""License notices in texts, recognised by conditional compression.

Texts are read as words, so neither line breaks nor comment marks matter.  A
passage that repeats a known notice compresses to almost nothing when the
compressor has the notice as its dictionary.  Blocks of a text that shrink with
all templates as one dictionary are candidates; they are compressed with each
template alone, and those that save most are looked at first.  The wording has
to confirm them: close relatives such as two versions of one license differ in a
word only, and sentences that put something under a license are told apart by
its name, version and qualifiers.  Where several templates are confirmed, the
one that saves most on the passage is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import sha256
from itertools import chain
from pathlib import Path

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import per_process, table

#: Short notices by license name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "proprietary": "All rights reserved.",
}
#: Folders with the standard file headers and the whole texts of licenses.
TEXTS = Path(__file__).with_name("license_texts")
#: Words of which every known notice holds at least one.
CUES = (
    r"licen[sc]e|copyright|permission|warrant|redistribut|rights\W+reserved|gpl|apache|mozilla|creative\W+commons"
    r"|\bcc\W?(?:by|0)|\bunder\W+(?:the\W+)?(?:(?:terms|conditions)\W+of\W+)?(?:the\W+)?(?:mit|isc|mpl|(?:\w+\W+clause\W+)?bsd)\b"
)
#: Words in a candidate block; the next one begins in its middle.
BLOCK = 16
#: Bytes that a dictionary has to save on a block. Notices saved 3 or more, 95 % of other blocks less.
LEAST_SAVED = 3
#: Templates with fewer words may save less, so they are always looked for, after the others.
RANKED_WORDS = 4
#: How sentences and tags name licenses; their wording tells which one is meant.
STATEMENTS = (
    "Licensed under the Apache License, Version 2.0",
    "Released under the MIT License (Expat)",
    "Released under the ISC License",
    "Released under the BSD 3-Clause License",
    "Distributed under the terms of the GNU General Public License (GPL), version 3",
    "Distributed under the terms of the GNU Lesser General Public License (LGPL), version 3",
    "Distributed under the terms of the GNU Affero General Public License (AGPL), version 3",
    "Available under the Mozilla Public License (MPL), version 2.0",
    "Licensed under CC BY-NC-SA 4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "Published under CC0 1.0, Creative Commons Zero",
    "Released under GPLv3, LGPLv3 or AGPLv3",
    "SPDX-License-Identifier: GPL-2.0-or-later",
)
#: Share of a template's words that may differ.
MAY_DIFFER = 0.1
#: Words in a row that are looked up. With one difference in ten words, some run of five stays whole.
RUN = 5
#: Templates with fewer words are notices, in which a number or a name makes another license.
WHOLE_TEXT = 150
TELLING = re.compile(
    r"v?\d+|version|apache|mit|bsd|gnu|l?gpl|agpl|lesser|library|affero|mozilla|mpl|cc|by|nc|sa|nd"
    r"|attribution|noncommercial|sharealike|noderivatives"
)

_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?(?P<major>\d)(?: (?P<minor>\d))?\b"
_GNU = rf"(?:version (?P<before>\d)(?: (?P<then>\d))? (?:only )?of the )?(?:gnu )?{{}}(?:{_VERSION})?"
_BY = r"(?:by|attribution)(?P<terms>(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:ative)?s))*)"
#: How licenses are named, in lower-case words.
NAMES = {
    "Apache": rf"apache(?: software)?(?: licen[sc]e)?(?:{_VERSION})?",
    "MIT": r"(?:mit|expat)\b(?: licen[sc]e)?",
    "ISC": r"isc\b(?: licen[sc]e)?",
    "BSD": r"(?:(?P<clauses>[234]|two|three|four|simplified|new|revised|modified) (?:clause )?)?bsd\b(?: (?P<number>[234]) clause)?(?: licen[sc]e)?",
    "GPL": _GNU.format(r"(?:general public licen[sc]e(?: gpl)?|gpl)(?=v?\d|\b)"),
    "LGPL": _GNU.format(r"(?:(?:lesser|library) general public licen[sc]e(?: lgpl)?|lgpl)(?=v?\d|\b)"),
    "AGPL": _GNU.format(r"(?:affero general public licen[sc]e(?: agpl)?|agpl)(?=v?\d|\b)"),
    "MPL": rf"(?:mozilla public licen[sc]e(?: mpl)?|mpl)\b(?:{_VERSION})?",
    "CC": rf"(?:cc|creative commons)(?: licen[sc]e)? {_BY}(?: (?:international|unported|public|licen[sc]e))*(?:{_VERSION})?",
    "CC0": rf"(?:cc0|creative commons zero)\b(?:{_VERSION})?",
}
_NAMES = {family: re.compile(known) for family, known in NAMES.items()}
#: What puts a work under the license named next, and what names one more.
_UNDER = re.compile(
    r"\b(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared) )?under"
    r"(?: (?:the|a|an|terms|and|conditions|provisions|of|both|either|open|source|free|permissive))* "
)
_ALSO = re.compile(r"(?: licen[sc]es?)? (?:and|or)(?: the)? ")
_CLAUSES = {"two": "2", "simplified": "2", "three": "3", "new": "3", "revised": "3", "modified": "3", "four": "4"}
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*([(\w][\w.+()-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(\w][\w.+()-]*)*)")
# A sentence or a paragraph ends between two words.
_STOP = re.compile(r"[.!?][\"')\]]*\s|\n\W*\n")

# Marks of comments that are words themselves are left out.
_WORD = re.compile(r"^[ \t]*(?:dnl|REM)\b|(\w+)", re.MULTILINE)
_CLOSING = re.compile(r"[.!?;)\"']*")


def words_of(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text in lower case, and their spans."""
    found = [m for m in _WORD.finditer(text) if m[1]]
    return [m[1].lower() for m in found], [m.span(1) for m in found]


def known_texts() -> dict[str, list[str]]:
    """Short notices, standard headers and whole texts by license name."""
    texts = {name: [notice] for name, notice in NOTICES.items()}
    for path in sorted(TEXTS.glob("*/*.txt")):
        text = path.read_text(encoding="utf-8")
        # Many copies leave out how to apply the license.
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts.setdefault(path.stem, []).extend({terms + end, text})
    return texts


def license_name(family: str, named: re.Match) -> str:
    """The usual short name of a license that a match of ``NAMES`` found."""
    parts = {k: v for k, v in named.groupdict().items() if v}
    if family == "BSD":
        clauses = parts.get("clauses") or parts.get("number")
        return f"BSD-{_CLAUSES.get(clauses, clauses)}-Clause" if clauses else "BSD"
    if family == "CC":
        terms = parts.get("terms", "").replace(" ", "")
        marks = [m for m, known in (("NC", "nc|noncom"), ("ND", "nd|noderiv"), ("SA", "sa|sharealike")) if re.search(known, terms)]
        family = "-".join(["CC-BY", *marks])
    major = parts.get("major") or parts.get("before")
    return f"{family}-{major}.{parts.get('minor') or parts.get('then') or 0}" if major else family


class Template:
    """The text of a license or a notice, ready to be compared and to prime a compressor."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, words_of(text)[0]
        self.slack = int(MAY_DIFFER * len(self.words))
        self.run = min(RUN, len(self.words))
        #: Each difference breaks as many runs as a run has words; the others are found.
        self.least_runs = max(1, len(self.words) - self.run + 1 - self.run * self.slack)
        self.matcher = SequenceMatcher(None, autojunk=len(self.words) > 1000)
        self.matcher.set_seq2(self.words)
        self.primed = None

    def size_of(self, data: bytes) -> int:
        """The compressed size of ``data`` for a reader who has the template."""
        if self.primed is None:
            known = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=19)
            self.primed = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)
        return len(self.primed.compress(data))

    def align(self, words: list[str]) -> tuple[int, int, list[str], list[str]]:
        """Where the template's wording begins and ends in ``words``, what is missing there and what is extra."""
        self.matcher.set_seq1(words)
        same = [m for m in self.matcher.get_matching_blocks() if m.size]
        # Words beside the passage that happen to be in the template too.
        while len(same) > 1 and same[1].a - same[0].a - same[0].size > same[0].size:
            del same[0]
        while len(same) > 1 and same[-1].a - same[-2].a - same[-2].size > same[-1].size:
            del same[-1]
        if not same:
            return 0, 0, self.words, []
        first, last = same[0].a, same[-1].a + same[-1].size
        in_words = {i for m in same for i in range(m.a, m.a + m.size)}
        in_template = {i for m in same for i in range(m.b, m.b + m.size)}
        missing = [w for i, w in enumerate(self.words) if i not in in_template]
        extra = [words[i] for i in range(first, last) if i not in in_words]
        return first, last, missing, extra

    def compare(self, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """As ``align``, if the wording is that of the template."""
        first, last, missing, extra = self.align(words)
        if len(missing) + len(extra) > self.slack:
            return None
        if len(self.words) < WHOLE_TEXT and any(TELLING.fullmatch(w) for w in missing + extra):
            return None
        return first, last, missing, extra


class LicenseScanner:
    """Finds the notices of ``templates`` (texts by license name) in whole texts."""

    def __init__(self, templates: dict[str, list[str]]):
        self.templates = [t for name, texts in templates.items() for text in texts if (t := Template(name, text)).words]
        #: What statements are compared with.
        self.notices: dict[str, Template] = {}
        self.statements = [Template("", text) for text in STATEMENTS]
        everything = sorted((" ".join(t.words) for t in [*self.templates, *self.statements]), key=len, reverse=True)
        self.all = Template("", "\n".join(everything))
        self.plain = zstandard.ZstdCompressor(level=19, write_content_size=False)
        #: By length, the runs of words in templates: the template's number and the place in it.
        self.runs: dict[int, dict[tuple[str, ...], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, template in enumerate(self.templates):
            for at, run in enumerate(_runs(template.words, template.run)):
                self.runs[template.run][run].append((number, at))

    def blocks(self, words: list[str]) -> Iterator[bytes]:
        """The parts of a text that shrink when all templates are known; what overlaps is one block."""
        begun, ended = 0, 0
        for at in range(0, max(1, len(words) - BLOCK // 2), BLOCK // 2):
            data = _as_bytes(words[at : at + BLOCK])
            if len(self.plain.compress(data)) - self.all.size_of(data) < LEAST_SAVED:
                continue
            if at > ended:
                yield _as_bytes(words[begun:ended])
                begun = at
            ended = at + BLOCK
        yield _as_bytes(words[begun:ended])

    def ranked(self, words: list[str]) -> list[Template]:
        """The templates that save enough on some block, by what they save on all of them, and the shortest ones."""
        saved: Counter[Template] = Counter()
        for block in filter(None, self.blocks(words)):
            plain = len(self.plain.compress(block))
            for template in chain(self.templates, self.statements):
                less = plain - template.size_of(block)
                if less >= LEAST_SAVED:
                    saved[template] += less
        short = (t for t in self.templates if len(t.words) < RANKED_WORDS and t not in saved)
        return [*(template for template, _ in saved.most_common()), *short]

    def scan(self, text: str) -> Iterator[dict]:
        """The notices of a text in order; of overlapping ones that whose template saves most."""
        words, spans = words_of(text)
        found, sizes = [], {}
        likely = self.ranked(words)
        confirmed = self.repeated(words, [t for t in likely if t.name])
        if any(not t.name for t in likely):
            confirmed = chain(confirmed, self.stated(text, words, spans))
        for template, first, last, missing, extra in confirmed:
            passage = _as_bytes(words[first:last])
            if (passage, template) not in sizes:
                sizes[passage, template] = len(self.plain.compress(passage)), template.size_of(passage)
            plain, primed = sizes[passage, template]
            notice = {"license": template.name, "saved": 1 - primed / plain, "missing": missing, "extra": extra}
            found.append((primed - plain, len(missing) + len(extra), first, last, notice))
        taken, chosen = bytearray(len(words)), []
        for *_, first, last, notice in sorted(found, key=lambda f: (*f[:4], f[4]["license"])):
            if not any(taken[first:last]):
                taken[first:last] = b"\1" * (last - first)
                chosen.append((spans[first][0], _CLOSING.match(text, spans[last - 1][1]).end(), notice))
        for start, end, notice in sorted(chosen, key=lambda c: c[0]):
            yield {"start": start, "end": end, **notice}

    def repeated(self, words: list[str], likely: list[Template]) -> Iterator[tuple[Template, int, int, list[str], list[str]]]:
        """Passages with the wording of one of the ``likely`` templates, in their order."""
        starts: dict[Template, Counter[int]] = defaultdict(Counter)
        for length in {template.run for template in likely}:
            known = self.runs[length]
            for at, run in enumerate(_runs(words, length)):
                for number, place in known.get(run, ()):
                    starts[self.templates[number]][at - place] += 1
        for template in likely:
            counts = starts[template]
            if counts.total() < template.least_runs:
                continue
            # Differences shift the rest of a passage, by the slack at most.
            order, slack, tried = sorted(counts), template.slack, set()
            for start, _ in counts.most_common():
                if start in tried:
                    continue
                near = order[bisect_left(order, start - slack) : bisect_left(order, start + slack + 1)]
                if sum(counts[s] for s in near) < template.least_runs:
                    continue
                # Wide enough for whatever begins near.
                tried.update(near)
                low = max(0, start - 2 * slack)
                if same := template.compare(words[low : max(0, start + len(template.words) + 2 * slack)]):
                    first, last, missing, extra = same
                    yield template, low + first, low + last, missing, extra

    def stated(self, text: str, words: list[str], spans: list[tuple[int, int]]) -> Iterator[tuple[Template, int, int, list[str], list[str]]]:
        """Sentences and SPDX lines that name a license."""
        parts, starts, at = [], [], 0
        for k, word in enumerate(words):
            if k and words[k - 1] != "v" and _STOP.search(text, spans[k - 1][1], spans[k][0]):
                parts.append(".")
                at += 2
            parts.append(word)
            starts.append(at)
            at += len(word) + 1
        line = " ".join(parts)
        named = []
        for under in _UNDER.finditer(line):
            start, end = under.span()
            while known := max(((m.end(), f, m) for f, n in _NAMES.items() if (m := n.match(line, end))), default=None, key=lambda k: k[0]):
                first, last = bisect_left(starts, start), bisect_left(starts, known[0])
                said = text[spans[first][0] : spans[last - 1][1]]
                # "mit" is a word of other languages, and Apache has other meanings.
                if known[1] == "MIT" and not re.search("MIT|[Ee]xpat", said) or known[2][0] == "apache":
                    break
                named.append((license_name(*known[1:]), first, last))
                if not (also := _ALSO.match(line, known[0])):
                    break
                start = end = also.end()
        begins = [start for start, _ in spans]
        for found in _IDENTIFIER.finditer(text):
            name = re.sub(r"(?<=\d)(?:-only|-or-later|\+)", "", found[1].rstrip("."))
            named.append((name, bisect_left(begins, found.start()), bisect_left(begins, found.end())))
        for name, first, last in named:
            if name not in self.notices:
                self.notices[name] = Template(name, NOTICES.get(name, f"Licensed under the {name} license."))
            said = words[first:last]
            start, end, missing, extra = self.notices[name].align(said)
            yield self.notices[name], first, last, missing, said[:start] + extra + said[end:]


def _as_bytes(words: list[str]) -> bytes:
    return " ".join(words).encode("utf-8", "replace")


def _runs(words: list[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[k:] for k in range(length)))


def license_notices(documents: DataFrame, templates: dict[str, str | list[str]] | None = None) -> DataFrame:
    """One row for each notice in ``text``, with the other columns of its document.

    ``notice`` has the span (``start``, ``end``, in characters), the ``license``,
    the share of compressed size ``saved``, and the words ``missing`` and
    ``extra``.  Null and empty texts have no notices; repeated rows have theirs
    each.  An input column named ``notice`` is replaced.  ``templates`` has one or
    more texts for each license name, in place of ``known_texts()``.  Sentences
    that name a well-known license are found in any case.
    """
    texts_by_name = {name: [known] if isinstance(known, str) else list(known) for name, known in (templates or known_texts()).items()}
    key = "licenses", sha256(repr(texts_by_name).encode()).digest()
    shared = documents.sparkSession.sparkContext.broadcast(texts_by_name)

    @F.pandas_udf(
        "array<struct<start:long,end:long,license:string,saved:double,missing:array<string>,extra:array<string>>>"
    )
    def scan(texts: pd.Series) -> pd.Series:
        scanner = per_process(key, lambda: LicenseScanner(shared.value))
        return texts.map(lambda t: list(scanner.scan(t)))

    likely = documents.drop("notice").filter(F.col("text").isNotNull())
    if all(re.search(CUES, text, re.IGNORECASE) for texts in texts_by_name.values() for text in texts):
        # Texts without any cue can't hold a template and never leave the JVM.
        likely = likely.filter(F.col("text").rlike(f"(?i){CUES}"))
    return likely.withColumn("notice", F.explode(scan("text")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All license notices in all documents."""
    return license_notices(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "notice.*")
