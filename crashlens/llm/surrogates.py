"""Replacing personal data with made-up values of the same kind."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS, HEX = "0123456789", "0123456789abcdef"
# Letters are exchanged within their row only, so script, case and sound stay.
ALPHABETS = [
    DIGITS, "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäéèêëíîïóôöúùûü", "çñß",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
# Forms of address, the gender they tell, and common given names by gender and script.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Señor": "m", "Señora": "f",
    "Monsieur": "m", "Madame": "f", "господин": "m", "госпожа": "f",
}
GIVEN_NAMES = [
    {"m": ["Adam", "Carlos", "David", "Emil", "Felix", "Hugo", "James", "John", "Karl", "Louis", "Mark", "Oscar", "Paul", "Peter", "Robert", "Thomas"],
     "f": ["Alice", "Anna", "Clara", "Diana", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Mary", "Nina", "Paula", "Sarah", "Sofia", "Vera"]},
    {"m": ["Алексей", "Борис", "Иван", "Игорь", "Олег", "Павел", "Пётр", "Сергей"],
     "f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Татьяна"]},
]

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"(?i)\b\w{0,30}(?:password|passwd|secret|token|api_?key)\s{0,3}([=:])\s{0,3}[\"']?([^\s\"']{6,})")
ACCESS_KEY = re.compile(r"\bAKIA([0-9A-Z]{16})\b")
NUMBERS = re.compile(r"[+(\d][\d ().-]{6,}+")
NAMED = re.compile(r"\b(" + "|".join(TITLES) + r")\.? ([^\W\d_a-z][^\W\d_]+)(?: ([^\W\d_a-z][^\W\d_]+))?")
ADDRESS = re.compile(r"(?:\d{1,3}\.){3}\d{1,3}(?!\w)")
NUMBERED = re.compile(r"(?i)(?:chapter|section|version|release|build|part|article|clause|rule) $")
# Ten digits in a row, which may be a time stamp, are no phone number.
PHONE = re.compile(
    r"(?!\d{10})(?:\+1[ .-]?|1[ .-])?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)|\+(?!1)\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,4}(?!\w)")
CARD = re.compile(r"(?:(?!1\d{12}(?!\d))\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)")
ID_NUMBER = re.compile(r"\d{3}-\d{2}-\d{4}(?!\w)")


def _luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """Names after a form of address, and wherever else they stand in the text."""
    kinds = {}
    for m in NAMED.finditer(text):
        kinds.setdefault(m[2], "given_" + TITLES[m[1]] if m[3] else "family")
        if m[3]:
            kinds.setdefault(m[3], "family")
    if kinds:
        # Scripts without upper case may write words without blanks between them.
        written = [rf"\b{name}\b" if name.lower() != name.upper() else name for name in sorted(kinds, key=len, reverse=True)]
        yield from ((*m.span(), kinds[m[0]]) for m in re.finditer("|".join(written), text))


@cache
def _neighbours(block: int, lower: bool) -> str:
    """The letters of one case among 64 characters, for scripts without an alphabet above."""
    letters = [chr(c) for c in range(64 * block, 64 * block + 64) if chr(c).isalpha() and chr(c).islower() == lower]
    return "".join(c for c in letters if c.upper().lower() == c)


def _alphabet(letter: str, alphabets: list[str]) -> str | None:
    found = next((a for a in alphabets if letter in a), None)
    if found or alphabets is not ALPHABETS or not letter.isalpha():
        return found
    near = _neighbours(ord(letter) // 64, letter.islower())
    return near if letter in near else None


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal data and secrets in a text, which may overlap."""
    if "@" in text:
        yield from ((*m.span(), "email") for m in EMAIL.finditer(text))
    if "=" in text or ":" in text:
        # After a colon, letters alone are an ordinary word.
        yield from ((*m.span(2), "secret") for m in SECRET.finditer(text) if m[1] == "=" or not m[2].strip(".,;!?").isalpha())
    if "AKIA" in text:
        yield from ((*m.span(1), "secret") for m in ACCESS_KEY.finditer(text))
    if any(title in text for title in TITLES):
        yield from _names(text)
    for run in NUMBERS.finditer(text):
        at = run.start()
        while at < run.end():
            for kind, pattern in (("ip", ADDRESS), ("card", CARD), ("phone", PHONE), ("id_number", ID_NUMBER)):
                m = None if at and (text[at - 1].isalnum() or text[at - 1] in "._") else pattern.match(text, at)
                if m and kind == "ip" and (max(map(int, m[0].split("."))) > 255 or NUMBERED.search(text, max(0, at - 12), at)):
                    at = m.end() - 1
                    break
                if m:
                    yield *m.span(), kind
                    at = m.end() - 1
                    break
            at += 1


def _abroad(phone: str) -> bool:
    """Whether a phone number starts with a country code other than 1."""
    return phone.startswith("+") and not phone.startswith("+1")


class Surrogates:
    """Keyed one-to-one replacements.

    Each character moves within its own alphabet by an amount that the key and
    the other characters decide, in rounds that can be undone. Values of one
    form thus never share a surrogate, and a value has the same one everywhere.
    """

    ROUNDS = 6

    def __init__(self, key: bytes, tweak: int = 0):
        self.key, self.tweak = hashlib.blake2b(key).digest(), tweak

    def _moved(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        values = list(values)
        for turn in range(self.ROUNDS):
            still, moving = values[turn % 2 :: 2], range(1 - turn % 2, len(values), 2)
            seed = f"{self.tweak} {kind} {turn} {sizes} {still}".encode()
            stream = b"".join(hashlib.blake2b(seed + b" %d" % part, key=self.key).digest() for part in range(1 + len(values) // 16))
            for n, i in enumerate(moving):
                values[i] = (values[i] + int.from_bytes(stream[4 * n : 4 * n + 4])) % sizes[i]
        return values

    def _until(self, fits: Callable, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Moved until the result fits if the value does, and does not if it does not, which keeps it one-to-one."""
        wanted, values = fits(values), self._moved(kind, values, sizes)
        while fits(values) != wanted:
            values = self._moved(kind, values, sizes)
        return values

    def letters(self, kind: str, text: str, alphabets: list[str] = ALPHABETS) -> str:
        """Digits and letters replaced within their alphabets, case and all else kept."""
        low = text.lower() if len(text.lower()) == len(text) else text
        places = [(i, _alphabet(c, alphabets)) for i, c in enumerate(low)]
        places = [(i, a) for i, a in places if a]
        moved = self._moved(kind, [a.index(low[i]) for i, a in places], [len(a) for _, a in places])
        result = list(text)
        for (i, a), value in zip(places, moved, strict=True):
            result[i] = a[value].upper().replace("SS", "ẞ") if text[i].isupper() else a[value]
        return "".join(result)

    def _given(self, kind: str, name: str) -> str:
        for names in GIVEN_NAMES:
            known = names[kind[-1]]
            if name in known:
                order = sorted(known, key=lambda n: hashlib.blake2b(f"{self.tweak} {kind} {n}".encode(), key=self.key).digest())
                return order[(order.index(name) + 1) % len(order)]
        moved = self.letters(kind, name)
        while any(moved in names[kind[-1]] for names in GIVEN_NAMES):
            moved = self.letters(kind, moved)
        return moved

    def of(self, kind: str, value: str) -> str:
        """The surrogate of a value found as ``kind``."""
        if kind.startswith("given"):
            return self._given(kind, value)
        if kind == "email":
            name, _, suffix = value.rpartition(".")
            return f"{self.letters(kind, name)}.{suffix}"
        if kind == "ip":
            usable = lambda v: 0 < v[0] < 224
            return ".".join(map(str, self._until(usable, kind, [int(part) for part in value.split(".")], [256] * 4)))
        if kind in ("phone", "card", "id_number"):
            digits = re.sub(r"\D", "", value)
            if kind == "phone" and _abroad(value):
                new = digits[:2] + "".join(map(str, self._moved("abroad", [*map(int, digits[2:])], [10] * (len(digits) - 2))))
            elif kind == "phone":
                ahead, own = digits[:-10], digits[-10:]
                moved = self._until(lambda v: v[0] > 1 and v[3] > 1, kind, [*map(int, own)], [10] * 10)
                new = ahead + "".join(map(str, moved))
            elif kind == "card" and _luhn(digits[:-1]) == int(digits[-1]):
                new = digits[0] + "".join(map(str, self._moved("checked", [*map(int, digits[1:-1])], [10] * (len(digits) - 2))))
                new += str(_luhn(new))
            elif kind == "card":
                checked = lambda v: _luhn("".join(map(str, v[:-1]))) == v[-1]
                new = "".join(map(str, self._until(checked, kind, [*map(int, digits)], [10] * len(digits))))
            else:
                new = "".join(map(str, self._moved(kind, [*map(int, digits)], [10] * len(digits))))
            fresh = iter(new)
            return re.sub(r"\d", lambda _: next(fresh), value)
        if kind == "secret" and set(value) <= set(HEX):
            return self.letters("hex", value, [HEX])
        moved = self.letters(kind, value)
        while kind == "secret" and set(moved) <= set(HEX):
            moved = self.letters(kind, moved)
        return moved

    def replaced(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """A text with surrogates, and ``(kind, value, surrogate)`` for each entity; of overlapping ones the first and longest counts."""
        parts, pairs, at = [], [], 0
        for start, end, kind in sorted(set(entities(text)), key=lambda e: (e[0], -e[1])):
            if start >= at:
                value = text[start:end]
                pairs.append((kind, value, self.of(kind, value)))
                parts += [text[at:start], pairs[-1][2]]
                at = end
        return "".join([*parts, text[at:]]), pairs


def shared_surrogates(docs: DataFrame, surrogates: Surrogates, text_col: str = "text") -> DataFrame:
    """``(kind, surrogate, values)``: surrogates in ``docs`` that stand for more than one value.

    Numbers and addresses written in other ways, such as with leading zeros in an address, are one value.
    """

    def plain(kind: str, value: str) -> str:
        if kind == "ip":
            return ".".join(str(int(part)) for part in value.split("."))
        if kind in ("phone", "card", "id_number"):
            sign = "+" if kind == "phone" and _abroad(value) else ""
            return sign + "".join(str(int(digit)) for digit in re.sub(r"\D", "", value))
        return value.lower() if kind == "email" else value

    @F.pandas_udf("array<struct<kind: string, value: string, surrogate: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": plain(k, v), "surrogate": plain(k, s)} for k, v, s in surrogates.replaced(t or "")[1]] for t in texts])

    pairs = docs.select(F.explode(found(text_col)).alias("pair")).select("pair.*").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("values")).where("values > 1")


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced``.

    E-mail and network addresses, phone, card and identity numbers, passwords,
    tokens and keys, and names that stand after a form of address anywhere in
    the text get replacements that ``key`` decides: the same kind, script, gender, case and format, the same
    one wherever the value occurs, and never one for two values. All distinct
    values are checked for that; if two shared a surrogate, all would be drawn anew.

    Other text stays as it is. A null text stays null with nothing replaced.
    """
    surrogates = Surrogates(key)
    while shared_surrogates(docs, surrogates, text_col).take(1):
        surrogates = Surrogates(key, surrogates.tweak + 1)

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        results = [(None, []) if text is None else surrogates.replaced(text) for text in texts]
        return pd.DataFrame({"text": [text for text, _ in results], "n_replaced": [len(pairs) for _, pairs in results]})

    others = [c for c in docs.columns if c not in (text_col, "n_replaced")]
    result = docs.select(*others, replaced(text_col).alias("_new"))
    return result.select(*others, F.col("_new.text").alias(text_col), "_new.n_replaced")
