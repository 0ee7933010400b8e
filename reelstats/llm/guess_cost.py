"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Three patterns find assigned values, access keys and long hexadecimal runs.
Beyond them, a value that stands behind the name of a credential is judged by
how many guesses it would take: it is cut into dictionary words, dates,
repeats, keyboard walks and plain characters in the way that makes the whole
cheapest, found by dynamic programming over its ends. ``password: changeme``
is cheap and no secret; a random value of the same length isn't.

Spans count code points from 0, end exclusive. NULL and empty texts have
none. Equal rows give equal results. Texts and values are read whole.
"""

from __future__ import annotations

import base64
import functools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.llm.blocks import LOWER, Block, by_block, words

KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Where a short name begins: behind no letter, at a change of case as in ``smtpPass`` or ``DBPass``, or behind a common prefix.
BEGINS = r"(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))|" + "|".join(f"(?<={prefix})" for prefix in "pg db my sql smtp ftp ssh user root admin mail ldap".split()) + ")"
#: Names of credentials, with what may stand between name and value, and the value. Long names may end any other
#: (``PGPASSWORD``, ``userToken``), and ``pass`` any but the ordinary words compass, bypass, trespass, surpass, overpass and underpass.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|client|secret|signing|encryption)[ _-]?(?:key|token|secret)"""
    rf"""|(?<!com)(?<!by)(?<!tres)(?<!sur)(?<!over)(?<!under)pass|{BEGINS}(?:pass|pin))"""
    r"""["'`]?[\x20\t]*(?:=>|:=|[:=])[\x20\t]*(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|([^\s"'`<>,;]+))""",
    re.ASCII | re.IGNORECASE,
)
#: A text without any of these has no assigned or credential value.
HINTS = [b"pass", b"pwd", b"pin", b"secret", b"token", b"credential", b"key"]

#: Guesses (as a power of ten) from which a value counts as a secret.
HARD_TO_GUESS = 10.0
#: Passwords and stand-ins that are tried first, most common first.
COMMON = "password 123456 qwerty admin changeme secret letmein welcome example test default your enter insert here redacted none null undefined true false abc123 master login root guest user token key dummy sample placeholder hunter monkey dragon sunshine princess football".split()
KEY_ROWS = ["`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./"]
LONGEST_WORD = 24
#: Longest part that is sought again right behind itself.
LONGEST_UNIT = 12
#: A word of a sentence, with the marks around it.
PLAIN_WORD = re.compile(r"""[("'\[]*[^\W\d_]?[^\W\d_A-Z]*(?:['’-][^\W\d_A-Z]+)*[.,;:!?)"'\]]*|[^\W\d_a-z]+[.,;:!?]*""")
#: A part of a path or dotted name, and the guesses (as a power of ten) for each of its letters up to which it counts as made of words.
NAME, KNOWN_WORDS = re.compile(r"[A-Za-z_-]{1,40}[0-9]{0,4}"), 1.25
YEARS = range(1900, 2051)


@functools.cache
def _neighbours() -> dict[str, str]:
    """Keys next to each key, along rows and between them."""
    place = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
    near = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
    return {a: "".join(b for b, at in place.items() if (at[0] - row, at[1] - column) in near) for a, (row, column) in place.items()}


@functools.cache
def dictionary(ranks_path: str | None) -> dict[str, int]:
    """Lower-case words and the number of guesses until each is tried.

    The rank file of a tokenizer, if given, serves as a list of frequent
    words: its tokens of three or more letters, most frequent first.
    """
    found = {word: rank + 1 for rank, word in enumerate(COMMON)}
    if ranks_path:
        with open(ranks_path, "rb") as lines:
            for line in lines:
                word = base64.b64decode(line.split()[0]).decode(errors="ignore").strip().lower()
                if len(word) >= 3 and word.isalpha():
                    found.setdefault(word, len(found) + 1)
    return found


def _runs(value: str) -> tuple[list[int], list[int], list[int]]:
    """For each end: length of the repeated character, of the keyboard walk, and of the rising or falling sequence up to there."""
    near = _neighbours()
    same, walk, steps = [1] * len(value), [1] * len(value), [1] * len(value)
    slope = 0
    for i in range(1, len(value)):
        a, b = value[i - 1], value[i]
        same[i] = same[i - 1] + 1 if a == b else 1
        walk[i] = walk[i - 1] + 1 if b in near.get(a, "") else 1
        step = ord(b) - ord(a)
        steps[i] = (steps[i - 1] if step == slope else 1) + 1 if abs(step) == 1 else 1
        slope = step
    return same, walk, steps


def guess_cost(value: str, words: dict[str, int], enough: float = math.inf) -> float:
    """The fewest guesses for ``value`` over all ways to cut it, as a power of ten; or, once it can't stay below ``enough``, any such number."""
    lower = value.lower()
    same, walk, steps = _runs(lower)
    kinds = 10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value) + 26 * any(c.isupper() for c in value)
    single = math.log10(kinds + 33 * any(not c.isalnum() for c in value))
    best, again = [0.0], [0] * (LONGEST_UNIT + 1)
    for end in range(1, len(value) + 1):
        cost = best[-1] + single
        for length in range(3, min(end, LONGEST_WORD) + 1):
            rank = words.get(lower[end - length : end])
            if rank:
                shape = value[end - length : end]
                cost = min(cost, best[end - length] + math.log10(rank * (1 if shape.islower() else 2 if shape.istitle() or shape.isupper() else 2**length)) + 0.3)
        for length in (4, 6, 8, 10):
            if length <= end and _is_date(value[end - length : end]):
                cost = min(cost, best[end - length] + math.log10(len(YEARS) * (1 if length == 4 else 366 * 4)))
        for run, start in ((same[end - 1], single), (walk[end - 1], math.log10(47 * 4)), (steps[end - 1], 1.5)):
            if run >= 3:
                cost = min(cost, best[end - run] + start + math.log10(run))
        for unit in range(2, min(end - 1, LONGEST_UNIT) + 1):  # a part that comes again costs no more than its number of copies
            again[unit] = again[unit] + 1 if lower[end - 1] == lower[end - 1 - unit] else 0
            if again[unit] >= unit:
                cost = min(cost, best[end - again[unit]] + math.log10(again[unit] / unit + 1))
        best.append(cost)
        if cost >= enough:
            starts = [end - run for run in (same[end - 1], walk[end - 1], steps[end - 1], *again)]
            if min(*best[-LONGEST_WORD - 1 :], *(best[start] for start in starts)) >= enough:
                break
    return best[-1]


def is_secret(value: str, words: dict[str, int]) -> bool:
    """Whether a credential's value is hard to guess and not a sentence, a path or a reference in code.

    Words with blanks between them are judged apart, and plain words not at
    all. In paths and dotted names each part must be made of known words.
    """
    parts = value.split()
    if len(parts) > 1:
        return any(not PLAIN_WORD.fullmatch(part) and is_secret(part, words) for part in parts)
    if guess_cost(value, words, HARD_TO_GUESS) < HARD_TO_GUESS:
        return False
    names = [name for name in re.split(r"""[/\\.:${}()\[\]"'`]+""", value) if name]
    known = lambda name: NAME.fullmatch(name) and guess_cost(name, words) < KNOWN_WORDS * len(name) + 1
    return len(names) < 2 and value[0] not in "/$" or not all(map(known, names))


def _is_date(part: str) -> bool:
    """Whether it is a year, or a day, month and year in some order."""
    digits = re.sub(r"[-/.]", "", part) if len(part) > 6 else part
    if not (digits.isascii() and digits.isdigit()):
        return False
    if len(part) == 4:
        return int(part) in YEARS
    a, b, c = int(digits[:2]), int(digits[2:4]), int(digits[4:6])
    day = lambda x, y: 1 <= x <= 31 and 1 <= y <= 12 or 1 <= y <= 31 and 1 <= x <= 12
    if len(digits) == 6:
        return day(a, b) or day(b, c)
    return len(digits) == 8 and (int(digits[4:]) in YEARS and day(a, b) or int(digits[:4]) in YEARS and day(c, int(digits[6:])))


def secrets(text: str, words: dict[str, int]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in one text, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CREDENTIAL.finditer(text):
        if is_secret(m[m.lastindex], words):
            found.append(("value", *m.span(m.lastindex)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_NOT_HEX = np.array([chr(b) not in "0123456789abcdef" for b in range(256)])


def _suspects(block: Block) -> list[int]:
    """Texts that hold a key name, an access key's first letters, or a long hexadecimal run."""
    starts, ends, _ = words(block, _NOT_HEX)
    places = [starts[ends - starts >= 24]]
    plain, lower = block.data.tobytes(), LOWER[block.data].tobytes()
    for data, hint in [(plain, b"AKIA"), *((lower, h) for h in HINTS)]:
        places.append(np.array([m.start() for m in re.finditer(re.escape(hint), data)], np.int64))
    return np.unique(np.searchsorted(block.offsets, np.concatenate(places), side="right") - 1).tolist()


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_in_block(block: Block, dictionary_path: str | None) -> pa.Array:
    found: list[list[dict]] = [[] for _ in range(len(block))]
    for row in _suspects(block):
        text = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().decode()
        found[row] = [dict(zip(("kind", "start", "end"), span)) for span in secrets(text, dictionary(dictionary_path))]
    return pa.array(found, SPANS)


def find_secrets(text: Column, dictionary_path: str | None = None) -> Column:
    """``array<struct(kind, start, end)>``: every secret of a text."""

    def body(texts: pa.Array) -> pa.Array:
        return by_block(lambda block: find_in_block(block, dictionary_path), SPANS)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "array<struct<kind string, start bigint, end bigint>>").asNondeterministic()(text)


def mask_secrets(text: Column, dictionary_path: str | None = None, mask: str = "[secret]") -> Column:
    """The text with every secret, and what it overlaps, replaced by ``mask``. NULL stays NULL."""

    def masked(text: str, spans: list[dict]) -> str:
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                parts += [text[at : span["start"]], mask]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    def block_masked(block: Block) -> pa.Array:
        texts = [block.data[a:b].tobytes().decode() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        return pa.array([masked(t, s) if s else t for t, s in zip(texts, find_in_block(block, dictionary_path).to_pylist())], pa.string())

    def body(texts: pa.Array) -> pa.Array:
        return by_block(block_masked, pa.string())(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.when(text.isNotNull(), F.arrow_udf(body, "string").asNondeterministic()(text))
