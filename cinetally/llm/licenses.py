"""Licence notices found by matching marked-up templates with token automata.

A template is the wording of a notice with two kinds of markup:

* ``[some words]``      an optional region, present as a whole or absent;
* ``{name:low-high}``   a replaceable region of ``low`` to ``high`` words of any
  kind, such as a name, a year or a version.

All other wording is mandatory and has to match word for word. Each template
is compiled once into an automaton over words; a text is read once, and the
automata run only from words that can begin a notice.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z
lower-cased, so case, punctuation and line breaks never matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that always count, with their labels.
BASE_TEMPLATES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}

_LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def notice_words(text: str | None) -> list[bytes]:
    """The words of a text as the templates see them; none for NULL."""
    return (text or "").encode().translate(_LOWER_WORDS).split()


def whole_terms(name: str) -> str:
    """The terms of a long licence, all of them mandatory wording."""
    return b" ".join(notice_words(files("cinetally.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8"))).decode()


_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met {number:0-1} redistributions of source code must retain the above copyright notice "
    "this list of conditions and the following disclaimer {number:0-1} redistributions in binary form must reproduce "
    "the above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution "
)
_BSD_NAMES = (
    "{number:0-1} neither the name of {holder:1-15} nor the names of {whose:0-2} contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by {holder:1-15} as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "{holder:1-15} be liable for any direct indirect incidental special exemplary or consequential damages including but "
    "not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or "
    "otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

#: Notices that name one licence, and the whole wording of common licences.
NOTICE_TEMPLATES = {
    "apache-2.0": ["under the apache license [version] 2 0", whole_terms("apache-2.0")],
    "bsd": ["under [the terms of] [the] [a] bsd [style] license"],
    "bsd-2-clause": [
        "under [the terms of] [the] [a] bsd 2 clause license", "under [the terms of] [the] [a] 2 clause bsd license",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "bsd-3-clause": [
        "under [the terms of] [the] [a] bsd 3 clause license", "under [the terms of] [the] [a] 3 clause bsd license",
        _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    ],
    "cc-by-4.0": ["[licensed] under [a] [the] cc by 4 0", "creative commons attribution 4 0 [international] [license]"],
    "cc-by-nc-4.0": ["[licensed] under [a] [the] cc by nc 4 0", "creative commons attribution noncommercial 4 0 [international] [license]"],
    "cc-by-sa-4.0": ["[licensed] under [a] [the] cc by sa 4 0", "creative commons attribution sharealike 4 0 [international] [license]"],
    "cc0-1.0": ["under [the] [creative commons] cc0 [license]", "cc0 1 0 [universal]", whole_terms("cc0-1.0")],
    "copyright": ["copyright [c] {years:1-3} {holder:1-8} all rights reserved"],
    "gpl-2.0": [
        "gnu general public license [as published by the free software foundation] [either] version 2", whole_terms("gpl-2.0"),
    ],
    "gpl-3.0": [
        "gnu general public license [as published by the free software foundation] [either] version 3", whole_terms("gpl-3.0"),
    ],
    "isc": [
        "under [the terms of] the isc license",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
        "provided as is and {holder:1-15} disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness in no event shall {holder:1-15} be liable for any special direct "
        "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in "
        "an action of contract negligence or other tortious action arising out of or in connection with the use or "
        "performance of this software",
    ],
    "mit": [
        "under [the terms of] the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this {work:1-3} and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
        "of the software the software is provided as is without warranty of any kind express or implied including but not "
        "limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event "
        "shall {holder:1-15} be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ],
    "mpl-2.0": [
        "under the [terms of the] mozilla public license [v] [version] 2 0",
        "subject to the terms of the mozilla public license v 2 0", whole_terms("mpl-2.0"),
    ],
}


class TokenAutomaton:
    """A template compiled into states joined by words.

    ``steps[state]`` maps a word to the next state, ``anything[state]`` is the
    next state for any word at all, and ``skips[state]`` lists states reached
    without reading a word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.anything: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        opened = None
        for part in re.findall(r"\[|\]|\{[^}]*\}|[^\s\[\]{}]+", template):
            end = len(self.steps) - 1
            if part == "[":
                if opened is not None:
                    raise ValueError(f"optional regions cannot be nested: {template}")
                opened = end
            elif part == "]":
                if opened is None:
                    raise ValueError(f"] without [: {template}")
                self.skips[opened].append(end)
                opened = None
            elif part[0] == "{":
                low, high = map(int, part[1:-1].rpartition(":")[2].split("-"))
                for source in range(end, end + high):
                    self.anything[source] = self._new_state()
                for state in range(end + low, end + high):
                    self.skips[state].append(end + high)
            else:
                for word in notice_words(part):
                    source = len(self.steps) - 1
                    self.steps[source][word] = self._new_state()
        if opened is not None:
            raise ValueError(f"[ without ]: {template}")
        self.accepting = len(self.steps) - 1
        if self.accepting in self._reached({0}):
            raise ValueError(f"a template needs mandatory wording: {template}")
        if any(self.anything[state] is not None for state in self._reached({0})):
            raise ValueError(f"a template cannot begin with a replaceable region: {template}")

    def _new_state(self) -> int:
        self.steps.append({})
        self.anything.append(None)
        self.skips.append([])
        return len(self.steps) - 1

    def _reached(self, states: set[int]) -> set[int]:
        found, open_states = set(states), list(states)
        while open_states:
            for state in self.skips[open_states.pop()]:
                if state not in found:
                    found.add(state)
                    open_states.append(state)
        return found

    def first_words(self) -> set[bytes]:
        """The words a match can begin with."""
        return {word for state in self._reached({0}) for word in self.steps[state]}

    def match_end(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest match that begins at word ``start``, if any."""
        states, end = self._reached({0}), None
        for position in range(start, len(words)):
            word = words[position]
            following = {self.steps[s][word] for s in states if word in self.steps[s]}
            following |= {self.anything[s] for s in states if self.anything[s] is not None}
            if not following:
                break
            states = self._reached(following)
            if self.accepting in states:
                end = position + 1
        return end


class NoticeScanner:
    """All templates, indexed by the words that can begin them."""

    def __init__(self, base: dict[str, list[str]], notices: dict[str, list[str]]):
        self.starting: dict[bytes, list[tuple[str, bool, TokenAutomaton]]] = {}
        for is_base, group in ((True, base), (False, notices)):
            for label, templates in group.items():
                for automaton in map(TokenAutomaton, templates):
                    for word in automaton.first_words():
                        self.starting.setdefault(word, []).append((label, is_base, automaton))

    def scan(self, text: str | None) -> tuple:
        """The values of :data:`RESULT_SCHEMA` for one text."""
        words = notice_words(text)
        starts: list[int] = []
        base_labels, labels, covered = set(), set(), set()
        for position, word in enumerate(words):
            if word in self.starting:
                for label, is_base, automaton in self.starting[word]:
                    end = automaton.match_end(words, position)
                    if end is not None:
                        labels.add(label)
                        covered.update(range(position, end))
                        if is_base:
                            base_labels.add(label)
                            starts.append(position)
        return (
            len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), len(covered) / len(words) if words else 0.0,
        )


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: dict[str, list[str]] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Licence notices in every whole text, one row per input row.

    Returns ``id_column``, ``n_words``; ``n_base``, the places where a base
    phrase stands, with the first and last such word position (from 0; NULL if
    there is none); ``base_labels`` and ``labels``, distinct, sorted and
    comma-joined, the second with the labels of ``notices`` too; and
    ``score``, the share of the text's words that belong to a notice.

    A NULL or empty text has no words, empty labels and score 0. Repeated rows
    are scanned and returned each. Other columns are ignored.
    """
    scanner = NoticeScanner(BASE_TEMPLATES, notices)
    selected = docs.select(id_column, text_column)
    schema = f"`{id_column}` {selected.dtypes[0][1]}, {RESULT_SCHEMA}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(text.as_py()) for text in batch.column(1)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)] if found else [
                pa.array([], kind) for kind in kinds
            ]
            names = [id_column, *(field.split()[0] for field in RESULT_SCHEMA.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return selected.mapInArrow(scan, schema)
