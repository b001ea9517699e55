"""Find license notices in texts by template matching.

Templates are license wordings with markup: ``<<opt>>...<<end>>`` encloses
words that may be missing, ``<<any N>>`` stands for up to N arbitrary words.
Everything else is mandatory and must be there word for word. A template is
compiled into an automaton over words, and a text is accepted if some stretch
of it leads through the automaton.

Besides templates, short phrases that name a license are counted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import binary_values

#: Phrases that name a license, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT_OPENING = ("Permission is hereby granted, free of charge, to any person obtaining a copy of <<any 8>> to deal in "
                "<<any 4>> without restriction")
_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, "
                "are permitted provided that the following conditions are met")
_ISC_OPENING = ("Permission to use, copy, modify, and <<opt>>or<<end>> distribute this software for any purpose with or "
                "without fee is hereby granted")
_BSD_COPIES = (" <<opt>>1<<end>> <<opt>>a<<end>> Redistributions of source code must retain the above copyright notice, this list of "
               "conditions and the following disclaimer. <<opt>>2<<end>> <<opt>>b<<end>> Redistributions in binary form must "
               "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
               "and <<opt>>or<<end>> other materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of <<any 16>> may be used to endorse or promote products derived from this software without "
              "specific prior written permission. ")
_BSD_WARRANTY = (
    "This software is provided by <<any 12>> as is and any express or implied warranties, including, but not limited to, the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <<any 12>> be "
    "liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on "
    "any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any "
    "way out of the use of this software, even if advised of the possibility of such damage")

#: How license texts begin, with labels of their own: what follows may differ from the license.
OPENINGS = {
    "mit-opening": _MIT_OPENING, "bsd-opening": _BSD_OPENING, "isc-opening": _ISC_OPENING,
    "apache-2.0-opening": "Apache License Version 2.0, January 2004 <<opt>>http://www.apache.org/licenses/<<end>> "
                          "<<opt>>https://www.apache.org/licenses/<<end>> Terms and conditions for use, reproduction, and distribution",
    "gpl-2.0-opening": "GNU General Public License Version 2, June 1991",
    "gpl-3.0-opening": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-opening": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3.0-opening": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl-2.0-opening": "Mozilla Public License Version 2.0 1. Definitions",
}

#: License identifiers of source files, as they follow ``SPDX-License-Identifier:``.
IDENTIFIERS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "GPL-2.0", "GPL-3.0", "ISC",
               "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")

_OF_GNU = " <<opt>>as published<<end>> <<opt>>by the Free Software Foundation<<end>> <<opt>>either<<end>> "
_COMMONS = "licensed under <<opt>>a<<end>> <<opt>>the<<end>> Creative Commons "

#: Whole license texts, and notices as licensors word them, with the labels they give.
TEMPLATES = {
    "mit-notice": "<<opt>>released<<end>> <<opt>>licensed<<end>> under the <<opt>>terms of the<<end>> MIT License",
    "apache-2.0": "licensed under the Apache License <<opt>>Version<<end>> 2.0",
    "gpl-2.0": f"under the <<opt>>terms of the<<end>> GNU General Public License{_OF_GNU}version 2",
    "gpl-3.0": f"under the <<opt>>terms of the<<end>> GNU General Public License{_OF_GNU}version 3",
    "lgpl-2.1": f"under the <<opt>>terms of the<<end>> GNU Lesser General Public License{_OF_GNU}version 2.1",
    "lgpl-3.0": f"under the <<opt>>terms of the<<end>> GNU Lesser General Public License{_OF_GNU}version 3",
    "mpl-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "mit-text": _MIT_OPENING + " including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                "sublicense, and <<opt>>or<<end>> sell copies of the Software, and to permit persons to whom the Software is "
                "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
                "<<opt>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the "
                "Software. The Software is provided as is, without warranty of any kind, express or implied, including but not "
                "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event "
                "shall <<any 12>> be liable for any claim, damages or other liability, whether in an action of contract, tort or "
                "otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software",
    "bsd-2-clause-text": _BSD_OPENING + _BSD_COPIES + _BSD_WARRANTY,
    "bsd-3-clause-text": _BSD_OPENING + _BSD_COPIES + "<<opt>>3<<end>> <<opt>>c<<end>> " + _BSD_NAMES + _BSD_WARRANTY,
    "bsd-4-clause-text": _BSD_OPENING + _BSD_COPIES + "<<opt>>3<<end>> <<opt>>c<<end>> All advertising materials mentioning "
                         "features or use of this software must display the following acknowledgement: This product includes "
                         "software developed by <<any 24>> <<opt>>4<<end>> <<opt>>d<<end>> " + _BSD_NAMES + _BSD_WARRANTY,
    "isc-text": _ISC_OPENING + ", provided that the above copyright notice and this permission notice appear in all copies. The "
                "software is provided as is and <<any 8>> disclaims all warranties with regard to this software including all "
                "implied warranties of merchantability and fitness. In no event shall <<any 8>> be liable for any special, direct, "
                "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether "
                "in an action of contract, negligence or other tortious action, arising out of or in connection with the use or "
                "performance of this software",
    "cc-by-4.0": "licensed under <<opt>>a<<end>> CC BY 4.0",
    "cc-by-sa-4.0": "licensed under <<opt>>a<<end>> CC BY-SA 4.0",
    "cc-by-nc-4.0": "licensed under <<opt>>a<<end>> CC BY-NC 4.0",
    "cc-by-4.0-name": _COMMONS + "Attribution 4.0",
    "cc-by-sa-4.0-name": _COMMONS + "Attribution-ShareAlike 4.0",
    "cc-by-nc-4.0-name": _COMMONS + "Attribution-NonCommercial 4.0",
    **{f"spdx-{name.lower()}": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS},
}

#: Letters of ASCII, digits and every byte of other characters make up words.
_TO_WORDS = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))


def license_words(data: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A-Z in lower case."""
    return data.lower().translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Automaton:
    """``steps[state]`` lists (word or None for any word, next state); ``skips[state]`` the states reached for free."""

    steps: tuple[tuple[tuple[bytes | None, int], ...], ...]
    skips: tuple[tuple[int, ...], ...]
    anchor: bytes

    def _open(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def accepts(self, words: list[bytes]) -> bool:
        """Whether some stretch of the words leads from the first state to the last."""
        start, last = self._open({0}), len(self.steps) - 1
        states = set(start)
        for word in words:
            states = self._open({to for state in states for wanted, to in self.steps[state]
                                 if wanted is None or wanted == word})
            if last in states:
                return True
            states |= start
        return False


def compile_template(template: str) -> Automaton:
    """Turn a template with markup into an automaton. Optional regions don't nest."""
    steps: list[list] = [[]]
    skips: list[list] = [[]]
    literal, best, opened = [], [], None

    def step(word: bytes | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append([])

    for part in re.split(r"(<<.*?>>)", template):
        if part == "<<opt>>":
            opened, best, literal = len(steps) - 1, max(best, literal, key=len), []
        elif part == "<<end>>":
            skips[opened].append(len(steps) - 1)
            opened = None
        elif part.startswith("<<any"):
            first = len(steps) - 1
            for _ in range(int(part[5:-2])):
                step(None)
            for state in range(first, len(steps) - 1):
                skips[state].append(len(steps) - 1)
            best, literal = max(best, literal, key=len), []
        else:
            for word in license_words(part.encode()):
                step(word)
                if opened is None:
                    literal.append(word)
    anchor = b" ".join(max(best, literal, key=len))
    return Automaton(tuple(map(tuple, steps)), tuple(map(tuple, skips)), b" " + anchor + b" ")


def scan(data: bytes, phrases: list[tuple[bytes, str]], templates: list[tuple[str, Automaton]],
         openings: list[tuple[str, Automaton]] = ()) -> dict:
    words = license_words(data)
    line = b" " + b" ".join(words) + b" "
    places, labels = [], set()
    for phrase, label in phrases:
        at = line.find(phrase)
        while at >= 0:
            places.append(at)
            labels.add(label)
            at = line.find(phrase, at + 1)
    # Only texts with the longest mandatory wording are run through the automaton.
    accepted, begun = ({label for label, automaton in some if automaton.anchor in line and automaton.accepts(words)}
                       for some in (templates, openings))
    return {"n_words": len(words), "n_base": len(places),
            "first_word": line.count(b" ", 0, min(places)) if places else None,
            "last_word": line.count(b" ", 0, max(places)) if places else None,
            "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | accepted | begun)),
            "score": 1.0 if accepted else 0.75 if begun else 0.5 if labels else 0.0}


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every document.

    One row per input row: the id, ``n_words``, ``n_base`` (places where a
    phrase stands), ``first_word`` and ``last_word`` (the first and last of
    them, in words from 0, else null), ``base_labels``, ``labels`` (those of
    templates too; both sorted and joined by commas, empty if none) and
    ``score``: 1 for a full notice or license text, 0.75 for the opening of a
    license text, 0.5 for a mere phrase, else 0. Openings are looked for
    unless other templates are given. Null texts count as empty; columns other
    than id and text are ignored.
    """
    named = [(b" " + b" ".join(license_words(phrase.encode())) + b" ", label)
             for phrase, label in (PHRASES if phrases is None else phrases).items()]
    compiled = [(label, compile_template(template))
                for label, template in (TEMPLATES if templates is None else templates).items()]
    begun = [(label, compile_template(opening)) for label, opening in OPENINGS.items()] if templates is None else []
    return docs.select(F.col(id_col), _scan_column(named, compiled, begun)(text_col).alias("found")).select(id_col, "found.*")


def _scan_column(phrases, templates, openings):
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                      ("score", pa.float64())])

    @F.arrow_udf("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, "
                 "labels: string, score: double>")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([scan(data, phrases, templates, openings) for data in binary_values(column)], kind)

    return of
