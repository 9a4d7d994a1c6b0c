"""License notices in texts, matched against templates with optional and replaceable parts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import packed

#: Phrases that mention a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _gnu(name: str, version: str) -> str:
    """The one-line notices, and the notice that the license itself proposes, which its full text holds as well."""
    title = f"GNU {name} General Public License"
    return " || ".join((
        f"licensed under the {title} [[version]] [[v]] {version}",
        f"licensed under the {title} [[version]] v{version}",
        f"terms of the {title} as published by the Free Software Foundation, [[either]] version {version}",
        f"terms of the {title} [[version]] [[v]] {version}",
        f"terms of the {title} [[version]] v{version}"))


_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: {{1}} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {{1}} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. """
_BSD_NAMES = """{{1}} Neither the name of {{12}} nor the names of {{4}} contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY {{12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {{12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
    BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
    (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

#: Notices and complete license texts by label. ``[[...]]`` may be missing; ``{{n}}`` stands for up to n words of any
#: kind; ``||`` parts alternatives. All other words must stand in the text exactly, in this order.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License[[, Version]] 2.0",
    "gpl-2.0": _gnu("", "2"),
    "gpl-3.0": _gnu("", "3"),
    "lgpl-2.0": _gnu("Library", "2"),
    "lgpl-2.1": _gnu("Lesser", "2.1"),
    "lgpl-3.0": _gnu("Lesser", "3"),
    "agpl-3.0": _gnu("Affero", "3"),
    "mpl-2.0": """subject to the terms of the Mozilla Public License[[, version]] [[v.]] 2.0
        || licensed under the Mozilla Public License[[, version]] [[v.]] 2.0""",
    "bsd": _BSD_CLAUSES + f"[[{_BSD_NAMES}]]" + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER,
    "cc-by-4.0": "licensed under [[a]] [[the]] CC BY 4.0 || licensed under [[a]] [[the]] Creative Commons Attribution 4.0",
    "cc-by-nc-4.0": """licensed under [[a]] [[the]] CC BY-NC 4.0
        || licensed under [[a]] [[the]] Creative Commons Attribution-NonCommercial 4.0""",
    "cc-by-sa-4.0": """licensed under [[a]] [[the]] CC BY-SA 4.0
        || licensed under [[a]] [[the]] Creative Commons Attribution-ShareAlike 4.0""",
    "mit-notice": "Released under the [[terms of the]] MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of {{12}}
        and associated documentation files (the {{2}}), to deal in the {{2}} without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the {{2}}, and to permit persons to whom the {{2}} is furnished to do so, subject to
        the following conditions: The above copyright notice and this permission notice [[(including the next
        paragraph)]] shall be included in all copies or substantial portions of the {{2}}
        THE {{2}} IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{12}} BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE {{2}} OR THE USE OR OTHER DEALINGS IN THE {{2}}""",
    "isc-text": """Permission to use, copy, modify, [[and]] [[and/or]] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {{12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE""",
}

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Runs of a-z, 0-9 and non-ASCII characters, with A-Z as a-z."""
    return (text or "").encode().translate(_WORDS).split()


class Automaton:
    """Accepts token sequences that a template allows.

    State i stands before part i. A part is a word, or a gap of up to n words; ``skips`` leads from the
    start of an optional region past its end.
    """

    def __init__(self, template: str):
        self.parts: list[bytes | int] = []
        self.skips: dict[int, int] = {}
        begun = None
        for piece in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
            if piece == "[[":
                begun = len(self.parts)
            elif piece == "]]":
                self.skips[begun] = len(self.parts)
            elif piece.startswith("{{"):
                self.parts.append(int(piece[2:-2]))
            else:
                self.parts += tokens(piece)
        self.first = self.parts[0]

    def _reach(self, state: tuple[int, int]) -> Iterator[tuple[int, int]]:
        """``state`` and all that follow without reading a word; a state has the words left in its gap."""
        at, left = state
        yield state
        if at in self.skips and self.skips[at] != at:
            yield from self._reach(self._enter(self.skips[at]))
        if at < len(self.parts) and isinstance(self.parts[at], int):
            yield from self._reach(self._enter(at + 1))

    def _enter(self, at: int) -> tuple[int, int]:
        return at, self.parts[at] if at < len(self.parts) and isinstance(self.parts[at], int) else 0

    def end(self, words: list[bytes], start: int) -> int | None:
        """Where the shortest accepted sequence from ``start`` ends, or None."""
        states = set(self._reach(self._enter(0)))
        for i in range(start, len(words) + 1):
            if any(at == len(self.parts) for at, _ in states):
                return i
            if i == len(words) or not states:
                return None
            after = set()
            for at, left in states:
                if isinstance(self.parts[at], int):
                    if left:
                        after.update(self._reach((at, left - 1)))
                elif self.parts[at] == words[i]:
                    after.update(self._reach(self._enter(at + 1)))
            states = after
        return None


_BASE = [(label, Automaton(text)) for text, label in PHRASES.items()]
_NOTICES = [(label, Automaton(text)) for label, texts in TEMPLATES.items() for text in texts.split("||")]
_STARTS = {a.first for _, a in _BASE + _NOTICES}


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of a text, see ``license_mentions``."""
    words = tokens(text)
    places, notices = [], []
    for i in [i for i, w in enumerate(words) if w in _STARTS]:
        places += [(i, label) for label, a in _BASE if a.first == words[i] and a.end(words, i)]
        notices += [(i, end, label) for label, a in _NOTICES if a.first == words[i] and (end := a.end(words, i))]
    at = [i for i, _ in places]
    base = {label for _, label in places}
    inside = sum(any(a <= i < b for a, b, _ in notices) for i in at)
    score = 0.5 * bool(at) + 0.5 * (inside / len(at)) if at else float(bool(notices))
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {label for _, _, label in notices})), score)


SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_mentions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Where each text mentions a license, and which notices it holds word for word.

    ``row`` has the other columns of ``docs``. n_base counts the places of ``PHRASES``, first_word and last_word
    are the least and greatest of them (null without any), labels adds the accepted ``TEMPLATES``. The score is 0
    without a license, 0.5 if it is only mentioned, and rises to 1 with the share of mentions inside a full notice.
    Null and empty texts have no words. Repeated rows each return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(scan(t.as_py()) for t in batch.column(1)), strict=True) if batch.num_rows else [[]] * 7
            yield pa.record_batch([batch.column(0), *(pa.array(x, t) for x, t in zip(found, types, strict=True))], names)

    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["row", *(x.split()[0] for x in SCAN.split(", "))]
    rows = docs.select(packed(docs.drop(text_col)).alias("row"), docs[text_col].alias("text"))
    schema = rows.select("row", F.from_json(F.lit("{}"), SCAN).alias("x")).select("row", "x.*").schema
    return rows.mapInArrow(run, schema)
