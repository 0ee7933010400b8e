"""License statements found by templates with optional and replaceable wording.

A template is a line of words with two kinds of markup: ``[these words]`` may
be left out, and ``<n>`` stands for one to n words of any kind, such as a
name or a year. Each template is compiled into an automaton over words. A
text holds the license if the automaton accepts a run of its words, so that
every word outside the markup stands there, in order, with nothing else
between. Fixed phrases are templates without markup.

License texts are whole templates, so one that only begins like another isn't
taken for it. An opening sentence that no known text follows has a label of
its own (``mit-like``) and the certainty of a phrase.

Words are runs of letters and digits (ASCII letters in lower case), so case,
punctuation and line breaks don't matter. NULL, empty or wordless texts match
nothing. Equal rows give equal results. All places are reported, also where
templates overlap; of matches that begin at one word, the longest counts.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.llm.blocks import LOWER, NOT_ALNUM, Block, by_block, span_hashes, words

#: Phrases that point at a license without naming it exactly.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Opening sentences that several licenses share.
OPENINGS = {
    "mit-like": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "bsd-like": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "isc-like": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted",
}
_MIT_TERMS = (
    OPENINGS["mit-like"] + " the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell"
    " copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the software"
)
_MIT_DISCLAIMER = (
    " the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose"
    " and [noninfringement] [non infringement] in no event shall <12> be liable for any claim damages or other liability whether in an action of contract tort or otherwise"
    " arising from out of or in connection with the software or the use or other dealings in the software"
)
_BSD_TERMS = (
    OPENINGS["bsd-like"] + " the following conditions are met"
    " [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    " [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
    " [[3] all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by <16>]"
    " [[3] [4] neither the name of <16> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission]"
)
_BSD_DISCLAIMER = (
    " this software is provided by <16> as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"
    " in no event shall <16> be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
    " loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such damage"
)
_ISC_DISCLAIMER = (
    " the software is provided as is and <12> disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"
    " in no event shall <12> be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits"
    " whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software"
)

#: Statements by which works name their license, and whole license texts.
TEMPLATES = {
    "apache-2.0": "licensed under [the terms of] the apache license version 2 0 [the license]",
    "mit": "[is] [released] [licensed] [distributed] under the [terms of the] mit license",
    "mit-text": _MIT_TERMS + _MIT_DISCLAIMER,
    "json-text": _MIT_TERMS + " the software shall be used for good not evil" + _MIT_DISCLAIMER,
    "bsd": "[released] [licensed] [distributed] under the [terms of the] [<2> clause] bsd license",
    "bsd-text": _BSD_TERMS + _BSD_DISCLAIMER,
    "isc-text": OPENINGS["isc-like"] + " provided that the above copyright notice and this permission notice appear in all copies" + _ISC_DISCLAIMER,
    "0bsd-text": OPENINGS["isc-like"] + _ISC_DISCLAIMER,
    "gpl-2.0": "gnu general public license [as published by the free software foundation either] version 2",
    "gpl-3.0": "gnu general public license [as published by the free software foundation either] version 3",
    "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license",
    "mpl-2.0": "subject to the terms of the mozilla public license [v] [version] 2 0",
    "cc-by-4.0": "licensed under [a] [the] [creative commons] cc by 4 0",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] cc by sa 4 0",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] cc by nc 4 0",
    "cc-by-nc-nd-4.0": "licensed under [a] [the] [creative commons] cc by nc nd 4 0",
    "copyright": "copyright [c] <8> all rights reserved",
    "public-domain": "dedicated to the public domain",
}
ANY = 0


@dataclass
class Automaton:
    """``steps[state]``: (word or ANY, next state) pairs; ``skips[state]``: states reached without a word."""

    label: str
    steps: list[list[tuple[str | int, int]]]
    skips: list[list[int]]

    def closed(self, states: set[int]) -> set[int]:
        """With all states that are reached without a word."""
        todo, seen = list(states), set(states)
        while todo:
            new = set(self.skips[todo.pop()]) - seen
            seen |= new
            todo += new
        return seen


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template; state 0 begins it and the last state accepts."""
    steps, skips, opened = [[]], [[]], []

    def add(word: str | int, state: int) -> None:
        steps[state].append((word, len(steps)))
        steps.append([])
        skips.append([])

    for part in re.findall(r"\[|\]|<\d+>|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.lower()):
        if part == "[":
            opened.append(len(steps) - 1)
        elif part == "]":
            skips[opened.pop()].append(len(steps) - 1)
        elif part[0] == "<":
            first = len(steps)
            for _ in range(int(part[1:-1])):
                add(ANY, len(steps) - 1)
            for state in range(first, len(steps) - 1):
                skips[state].append(len(steps) - 1)
        else:
            add(part, len(steps) - 1)
    if opened:
        raise ValueError(f"{label}: an optional part isn't closed")
    return Automaton(label, steps, skips)


class Matcher:
    """Phrases and templates together, over numbered words (0: a word that none of them has)."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], shared: dict[str, str]):
        self.phrases = [(label, phrase.split()) for label, phrase in phrases.items()]
        self.automata = [compile_template(label, template) for label, template in [*templates.items(), *shared.items()]]
        self.shared = set(shared)
        known = {w for _, p in self.phrases for w in p} | {w for a in self.automata for step in a.steps for w, _ in step if w}
        spelled = sorted(known)
        data = np.frombuffer("".join(spelled).encode(), np.uint8)
        ends = np.cumsum([len(w.encode()) for w in spelled])
        hashes = span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 1
        number = {w: k + 1 for k, w in enumerate(spelled)}
        self.phrases = [(label, [number[w] for w in phrase]) for label, phrase in self.phrases]
        for a in self.automata:
            a.steps = [[(number[w] if w else ANY, to) for w, to in step] for step in a.steps]
        #: For the first two words of a match: which automata may begin there.
        self.openings: dict[tuple[int, int], list[Automaton]] = {}
        for a in self.automata:
            for first, to in [s for state in a.closed({0}) for s in a.steps[state]]:
                for second, _ in [s for state in a.closed({to}) for s in a.steps[state]] or [(ANY, 0)]:
                    self.openings.setdefault((first, second), []).append(a)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word."""
        at = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[at] == hashes, self.numbers[at], 0)

    def places(self, code: np.ndarray, firsts: np.ndarray) -> list[tuple[int, str, int, int, float]]:
        """(text, label, first word, end, certainty) of every match; ``firsts``: where texts begin among the words."""
        found = []
        known = np.flatnonzero(code)
        texts = np.searchsorted(firsts, known, side="right") - 1
        ends = firsts[texts + 1]
        padded = np.concatenate([code, np.zeros(max(len(p) for _, p in self.phrases), code.dtype)])
        for label, phrase in self.phrases:
            hit = known + len(phrase) <= ends
            for k, word in enumerate(phrase):
                hit &= padded[known + k] == word
            found += [(t, label, w - firsts[t], w - firsts[t] + len(phrase), 0.5) for t, w in zip(texts[hit], known[hit])]
        follows = padded[known + 1]
        pairs = known[0:0]
        if len(known):
            size = len(self.hashes) + 1
            opening = np.zeros(size * size, bool)
            for first, second in self.openings:
                opening[first * size : (first + 1) * size] |= second == ANY
                opening[first * size + second] = True
            pairs = np.flatnonzero(opening[padded[known] * size + follows])
        for k in pairs:
            text, first = texts[k], known[k]
            own = []
            for a in {id(a): a for key in ((padded[first], padded[first + 1]), (padded[first], ANY)) for a in self.openings.get(key, ())}.values():
                end, exact = self.accepts(a, code, first, ends[k])
                if end > first:
                    own.append((text, a.label, first - firsts[text], end - firsts[text], 0.5 if a.label in self.shared else exact))
            longest = max((m[3] for m in own), default=0)
            found += [m for m in own if m[1] not in self.shared or m[3] == longest]
        return found

    def accepts(self, automaton: Automaton, code: np.ndarray, first: int, last: int) -> tuple[int, float]:
        """End of the longest accepted run from ``first`` (or ``first`` if none), and the share of its words that the template names."""
        states, end, exact = {s: 0 for s in automaton.closed({0})}, first, 0.0
        at, final = first, len(automaton.steps) - 1
        while states and at < last:
            after: dict[int, int] = {}
            for state, named in states.items():
                for word, to in automaton.steps[state]:
                    if word == ANY or word == code[at]:
                        for s in automaton.closed({to}):
                            after[s] = max(after.get(s, 0), named + (word != ANY))
            states, at = after, at + 1
            if final in states:
                end, exact = at, states[final] / (at - first)
        return end, exact


@functools.cache
def _matcher(phrases: tuple, templates: tuple, shared: tuple) -> Matcher:
    return Matcher(dict(phrases), dict(templates), dict(shared))


FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("certainty", pa.float64())])))])


def match_block(block: Block, matcher: Matcher) -> pa.Array:
    """``FOUND`` for each text of a block."""
    starts, ends, firsts = words(block, NOT_ALNUM)
    code = matcher.number(span_hashes(LOWER[block.data], starts, ends))
    found = sorted(matcher.places(code, firsts), key=lambda m: m[0])
    edges = np.searchsorted([m[0] for m in found], np.arange(len(block) + 1))
    matches = pa.array([dict(zip(("label", "first", "end", "certainty"), m[1:])) for m in found], FOUND.field("matches").type.value_type)
    return pa.StructArray.from_arrays([pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), matches)], fields=list(FOUND))


def license_matches(text: Column, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None, openings: dict[str, str] | None = None) -> Column:
    """``struct(n_words, matches)``: every phrase or template found, with its first word (from 0), its end, and a certainty.

    The certainty is the share of the matched words that a template names
    (1: no word was free), or 0.5 for a phrase or a lone opening.
    """
    chosen = tuple(tuple((usual if given is None else given).items()) for given, usual in ((phrases, PHRASES), (templates, TEMPLATES), (openings, OPENINGS)))

    def body(texts: pa.Array) -> pa.Array:
        return by_block(lambda block: match_block(block, _matcher(*chosen)), FOUND)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = "n_words bigint, matches array<struct<label string, first bigint, end bigint, certainty double>>"
    return F.arrow_udf(body, kind).asNondeterministic()(text)
