"""Replace personal data in texts by pseudonyms of the same format.

Every value is read as a number: its place among all values of its format.
A keyed Feistel network permutes these numbers, and the result is written in
the same format.  Equal values thus get equal pseudonyms in every document,
different values never share one, and a card number stays a valid card
number.  Only the key's owner can tell which value a pseudonym stands for.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import shake_256

from pyspark.sql import DataFrame

from riskweave.llm.batches import map_batches

ROUNDS = 8


class Permutation:
    """A keyed permutation of 0 .. n-1 for any n.

    A balanced Feistel network permutes the next even number of bits; numbers
    that leave the range go through it again until they are back.
    """

    def __init__(self, key: bytes):
        self.key = len(key).to_bytes(4, "big") + key

    def __call__(self, value: int, n: int, use: str = "") -> int:
        half = max(1, ((n - 1).bit_length() + 1) // 2)
        width, mask = (half + 7) // 8, (1 << half) - 1
        start = self.key + f"{use}/{n}/".encode()
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                mixed = shake_256(start + bytes([turn]) + right.to_bytes(width, "big")).digest(width)
                left, right = right, left ^ int.from_bytes(mixed, "big") & mask
            value = left << half | right
            if value < n:
                return value


LATIN_LOWER = "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
LATIN_UPPER = "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7)
ALPHABETS = [string.digits, string.ascii_lowercase, string.ascii_uppercase, LATIN_LOWER, LATIN_UPPER]
HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]


def permute_characters(permute: Permutation, text: str, use: str, alphabets: list[str] = ALPHABETS) -> str:
    """``text`` with each character replaced within its alphabet, all of them as one number.

    Characters outside the alphabets stay.
    """
    kinds = {c: alphabet for alphabet in alphabets for c in alphabet}
    found = [kinds.get(c) for c in text]
    value, n = 0, 1
    for c, alphabet in zip(text, found, strict=True):
        if alphabet:
            value, n = value * len(alphabet) + alphabet.index(c), n * len(alphabet)
    if n == 1:
        return text
    # The format is part of the key, so that formats of equal size differ.
    value, out = permute(value, n, use + "".join("-" if a is None else a[0] for a in found)), []
    for c, alphabet in zip(reversed(text), reversed(found), strict=True):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in turn."""
    source = iter(digits)
    return "".join(next(source) if c in string.digits else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def luhn_digit(body: str) -> str:
    """The check digit of a card number without its last digit."""
    total = sum(sum(divmod(int(c) * (2 - k % 2), 10)) for k, c in enumerate(reversed(body)))
    return str(-total % 10)


def card(permute: Permutation, found: str) -> str | None:
    digits = _digits(found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_characters(permute, digits[:-1], "card")
    return _refill(found, body + luhn_digit(body))


def phone(permute: Permutation, found: str) -> str | None:
    """Keeps the country code of a +1 number, and the first digits of area and exchange valid."""
    digits = _digits(found)
    if not 10 <= len(digits) <= 15:
        return None
    lead, rest = (digits[:-10], digits[-10:]) if len(digits) <= 11 else (digits[:2], digits[2:])
    if lead in ("", "1") and rest[0] in "23456789" and rest[3] in "23456789":
        area, line = int(rest[0]) - 2, int(rest[3]) - 2
        value = permute(((area * 100 + int(rest[1:3])) * 8 + line) * 10**6 + int(rest[4:]), 64 * 10**8, "phone")
        value, end = divmod(value, 10**6)
        value, line = divmod(value, 8)
        area, middle = divmod(value, 100)
        return _refill(found, f"{lead}{area + 2}{middle:02d}{line + 2}{end:06d}")
    return _refill(found, lead + permute_characters(permute, rest, "phone"))


def social_number(permute: Permutation, found: str) -> str | None:
    """Nine digits as 3-2-4; areas 000, 666 and 9xx, group 00 and serial 0000 are never given out."""
    area, pair, serial = map(int, found.split("-"))
    if area in (0, 666) or area >= 900 or not pair or not serial:
        return None
    value = permute(((area - 1 - (area > 666)) * 99 + pair - 1) * 9999 + serial - 1, 898 * 99 * 9999, "social")
    value, serial = divmod(value, 9999)
    area, pair = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{pair + 1:02d}-{serial + 1:04d}"


def _iban_rest(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def bank_account(permute: Permutation, found: str) -> str | None:
    plain = found.replace(" ", "")
    if not 15 <= len(plain) <= 34 or 98 - _iban_rest(plain[:2], plain[4:]) != int(plain[2:4]):
        return None
    account = permute_characters(permute, plain[4:], f"bank/{plain[:2]}")
    source = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2], account):02d}{account}")
    return "".join(c if c == " " else next(source) for c in found)


def address(permute: Permutation, found: str) -> str | None:
    """An IPv4 address; its parts have no leading zeros."""
    parts = found.split(".")
    if any(int(p) > 255 or str(int(p)) != p for p in parts):
        return None
    value = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


FIRST_DAY, DAYS = date(1900, 1, 1), 73049  # up to the end of 2099


def day(permute: Permutation, found: str) -> str | None:
    """A calendar date as year-month-day, or day and month in either order before the year.

    The order is the first that gives a date; the pseudonym reads in the same one.
    """
    first, second, third = re.findall(r"\d+", found)
    orders = ((0, 1, 2),) if len(first) == 4 else ((2, 1, 0), (2, 0, 1))
    widths = (len(first), len(second), len(third))

    def read(values: tuple[int, ...]) -> tuple[int, int] | None:
        for k, order in enumerate(orders):
            try:
                at = (date(*(values[i] for i in order)) - FIRST_DAY).days
            except ValueError:
                continue
            if 0 <= at < DAYS:
                return k, at
        return None

    known = read((int(first), int(second), int(third)))
    if known is None:
        return None
    order, at = known
    while True:
        at = permute(at, DAYS, "day")
        when = FIRST_DAY + timedelta(at)
        values = [0, 0, 0]
        for i, value in zip(orders[order], (when.year, when.month, when.day), strict=True):
            values[i] = value
        texts = [f"{v:0{w}d}" for v, w in zip(values, widths, strict=True)]
        # Go on while the result would read in another order or doesn't fit the format.
        if read(tuple(values)) == (order, at) and tuple(map(len, texts)) == widths:
            marks = re.split(r"\d+", found)
            return texts[0] + marks[1] + texts[1] + marks[2] + texts[2]


def mail(permute: Permutation, found: str) -> str | None:
    """Permutes the name; with fewer than 4 characters there, the host as well."""
    name, host = found.rsplit("@", 1)
    if sum(c.isalnum() for c in name) >= 4:
        return f"{permute_characters(permute, name, 'mail')}@{host}"
    rest, top = host.rsplit(".", 1)
    return f"{permute_characters(permute, f'{name}@{rest}', 'mail')}.{top}"


def secret(permute: Permutation, found: str) -> str | None:
    only_hex = all(c in string.hexdigits for c in found)
    return permute_characters(permute, found, "secret", HEX_ALPHABETS if only_hex else ALPHABETS)


KINDS: dict[str, tuple[str, Callable[[Permutation, str], str | None]]] = {
    "secret": (r"(?<!\w)(?:AKIA|ASIA)(?P<access_key>[A-Z0-9]{16})(?!\w)"
               r"|(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
               r"(?P<secret_value>[\w+/.~-]{6,})", secret),
    "mail": (r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", mail),
    "bank": (r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?!\w)", bank_account),
    "day": (r"(?<![\w./-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![\w/-]|\.[0-9])", day),
    "address": (r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])", address),
    "social": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", social_number),
    "card": (r"(?<![\w+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])", card),
    "phone": (r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)"
              r"|(?<!\w)\+[0-9]{10,15}(?!\w)", phone),
}


#: Length of a bank account number by country.
BANK_LENGTHS = {country: int(size) for size, *countries in map(str.split, """15 NO
16 BE
18 DK FI FK FO GL NL SD
19 MK SI
20 AT BA EE KZ LT LU MN XK
21 CH HR LI LV
22 BG BH CR DE GB GE IE ME RS VA
23 AE GI IL IQ OM SO TL
24 AD CZ ES MD PK RO SA SE SK TN VG
25 LY PT ST
26 IS TR
27 BI DJ FR GR IT MC MR SM
28 AL AZ BY CY DO GT HN HU LB NI PL SV
29 BR EG PS QA UA
30 JO KW MU YE
31 MT SC
32 LC
33 RU""".splitlines()) for country in countries}


_CARD_FORM = re.compile(r"[2-6](?:[0-9]{12,18}|[0-9]{3}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?P<long>\1[0-9]{3})?"
                        r"|[0-9]{6}\1[0-9]{4,5}|[0-9]{3}\1[0-9]{3}\1[0-9]{3}))")


def card_form(found: str) -> int | None:
    """A security code after the number looks like the end of a longer one, so that comes second."""
    match = _CARD_FORM.fullmatch(found)
    return match and int(match["long"] is not None)


def bank_form(found: str) -> int | None:
    size = len(found.replace(" ", ""))
    return 0 if size == BANK_LENGTHS.get(found[:2], size) else None


#: Kinds whose values may run on into what stands beside them, such as a
#: card's security code.  Parts of a match must have one of the usual forms,
#: or columns of numbers would hold many values by chance; the function gives
#: a form's turn, or None.
RUNNING_ON: dict[str, Callable[[str], int | None]] = {"bank": bank_form, "card": card_form, "phone": lambda found: 0}
LONGEST = 80  # characters; no value of these kinds is longer
_BREAK = re.compile("[ .-]+")


def parts(pattern: re.Pattern, text: str, start: int, end: int, form: Callable[[str], int | None]) -> list[tuple[int, int]]:
    """Where a value may stand in the match from ``start`` to ``end``, the likeliest first.

    It starts and ends at separators, and may end after the match.
    """
    found = []
    for a in [start, *(m.end() for m in _BREAK.finditer(text, start, end))]:
        near = text[a:a + LONGEST]
        if match := pattern.match(near):
            for b in [match.end(), *(m.start() for m in reversed(list(_BREAK.finditer(match[0]))))]:
                turn = form(near[:b])
                if turn is not None and pattern.fullmatch(near[:b]):
                    found.append((turn, a, a + b))
    return [(a, b) for _, a, b in sorted(found, key=lambda part: part[0])] + [(start, end)]


class Pseudonymizer:
    """Replaces the personal data of one text after another under one key."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)
        self.patterns = [(re.compile(pattern), replace) for pattern, replace in KINDS.values()]

    def __call__(self, text: str | None) -> tuple[str | None, int]:
        """The new text and the number of values replaced."""
        if not text:
            return text, 0
        # Kinds in order; what one has claimed is closed to those after it.
        taken: list[tuple[int, int, str]] = []
        has_digit, has_at = re.search("[0-9]", text), "@" in text
        for kind, (pattern, replace) in zip(KINDS, self.patterns, strict=True):
            if kind == "mail" and not has_at or kind not in ("mail", "secret") and not has_digit:
                continue
            at = 0
            while match := pattern.search(text, at):
                at = match.end()
                span = match.span(match.lastgroup or 0)  # a named group is the part to replace
                for start, end in parts(pattern, text, *span, RUNNING_ON[kind]) if kind in RUNNING_ON else [span]:
                    if any(start < b and a < end for a, b, _ in taken):
                        continue
                    new = replace(self.permute, text[start:end])
                    if new is not None:
                        taken.append((start, end, new))
                        at = max(end, match.start() + 1) if kind in RUNNING_ON else at
                        break
        out, done = [], 0
        for start, end, new in sorted(taken):
            out += text[done:start], new
            done = end
        return "".join(out) + text[done:], len(taken)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of values.

    Covers card, bank, phone and social security numbers, IPv4 addresses,
    dates, mail addresses and secrets such as passwords and access keys.
    Numbers of which no part passes its format's checks stay as they are.  Null and
    empty texts stay; all other columns are untouched.
    """
    replace = Pseudonymizer(key)

    def convert(columns: dict[str, list]) -> dict[str, list]:
        found = [replace(text) for text in columns["text"]]
        return columns | {"text": [text for text, _ in found], "n_replaced": [n for _, n in found]}

    fields = [f for f in docs.schema.fields if f.name != "n_replaced"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return map_batches(docs.select(*[f"`{f.name}`" for f in fields]), f"{schema}, n_replaced long", convert)
