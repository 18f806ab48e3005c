"""Made-up credentials and harmless strings that look like them, to learn the difference from.

None of them is real: each key is random characters in a well-known shape. They stand in short
texts, as keys do in configuration files, code, addresses and messages.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
LETTERS = LOWER + UPPER

Maker = Callable[[random.Random], str]


def _some(make: random.Random, characters: str, least: int, most: int) -> str:
    return "".join(make.choices(characters, k=make.randint(least, most)))


def _word(make: random.Random) -> str:
    return "".join(make.choice("bcdfglmnprst") + make.choice("aeiou") for _ in range(make.randint(1, 4)))


KEYS: dict[str, Maker] = {
    "letters and digits": lambda m: _some(m, LETTERS + DIGITS, 20, 64),
    "base64": lambda m: _some(m, LETTERS + DIGITS + "+/", 30, 86) + "=" * m.randint(0, 2),
    "url-safe": lambda m: _some(m, LETTERS + DIGITS + "-_", 22, 64),
    "prefixed": lambda m: f"{_some(m, LOWER, 2, 4)}_{_word(m)}_{_some(m, LETTERS + DIGITS, 20, 40)}",
    "capitals": lambda m: _some(m, UPPER + DIGITS, 20, 40),
    "lower case": lambda m: _some(m, LOWER + DIGITS, 24, 48),
    "three parts": lambda m: ".".join(_some(m, LETTERS + DIGITS + "-_", 20, 40) for _ in range(3)),
}

HARMLESS: dict[str, Maker] = {
    "dated file": lambda m: f"{_word(m)}-{_word(m)}-20{_some(m, DIGITS, 2, 2)}-{_some(m, DIGITS, 2, 2)}.pdf",
    "address": lambda m: f"www.{_word(m)}{_word(m)}.org/{_word(m)}/{_some(m, DIGITS, 1, 5)}/{_word(m)}",
    "host": lambda m: f"{_word(m)}{m.randint(0, 99)}.{_word(m)}{_word(m)}.{m.choice(['com', 'org', 'net'])}",
    "path": lambda m: "/".join([_word(m) for _ in range(m.randint(3, 6))] + [f"part{m.randint(0, 99)}"]),
    "time": lambda m: f"20{m.randint(10, 29)}-0{m.randint(1, 9)}-{m.randint(10, 28)}T{m.randint(10, 23)}",
    "version": lambda m: f"{_word(m)}-{_word(m)}-{m.randint(0, 20)}.{m.randint(0, 9)}.{m.randint(0, 9)}-beta",
    "number": lambda m: f"{_word(m)}_{_some(m, DIGITS, 12, 20)}",
    "long name": lambda m: "_".join(_word(m) for _ in range(5)) + str(m.randint(0, 99)),
    "dashes": lambda m: _some(m, "-=_.", 16, 40) + _some(m, DIGITS, 1, 1),
}

AROUND = [("", ""), ("key = '", "'"), ("Bearer ", "\n"), ('"id": "', '",'), ("see ", " for more"),
          ("https://host/?sig=", "&x=1"), ("(", ")"), ("export VALUE=", "\n"), ("- ", ""), ("the ", ".")]


def examples(number: int, kinds: Sequence[str] = (*KEYS, *HARMLESS), seed: int = 0
             ) -> list[tuple[str, int, int, bool]]:
    """``number`` short texts, each with the span of a string in it, and whether that is a key."""
    make, found = random.Random(seed), []
    for at in range(number):
        kind = kinds[at % len(kinds)]
        before, after = make.choice(AROUND)
        value = (KEYS.get(kind) or HARMLESS[kind])(make)
        before = f"{_word(make)} {_word(make)} {before}"
        found.append((f"{before}{value}{after} {_word(make)} {_word(make)}", len(before),
                      len(before) + len(value), kind in KEYS))
    return found
