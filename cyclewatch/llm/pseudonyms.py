"""Personal data replaced by pseudonyms of the same format.

Card numbers, phone numbers, IBANs, social security numbers, IP addresses,
e-mail addresses, dates and credentials are found by pattern and checked
(checksum, ranges, calendar). A keyed Feistel permutation then maps each value
to another valid one of its kind. One key maps equal values to equal
pseudonyms, so records about one person stay linked across documents, and
different values never collide.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

ROUNDS = 8
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099

_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?[ \t]*[=:]"

_KEY_PREFIX = r"(?:gh[opsu]_|sk[-_]|xox[abps]-|AIza)(?:(?:live|test|proj)[-_])?"
_HEX4 = "[0-9A-Fa-f]{1,4}"

_PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "credential": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
                  rf"|{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}"
                  rf"|{_SECRET_NAME}[ \t]*[\"']?[A-Za-z0-9/+_-]{{6,}})",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w)",
    "ip6": rf"(?<![\w:.])(?:{_HEX4}(?::{_HEX4}){{7}}|{_HEX4}(?::{_HEX4}){{0,5}}::(?:{_HEX4}(?::{_HEX4}){{0,5}})?)(?![\w:])",
    "phone": r"(?<![\w+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?!\w)"
             r"|(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
             r"|(?<![\w.-])\(?0[0-9]{2,4}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w-])",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?P<mark>[./-])[0-9]{2}(?P=mark)[0-9]{4})"
            r"(?!(?!T[0-9]{2}:)[\w/-]|\.\w)",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_USUAL_CARD = r"[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{1,4}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
_MAY_HOLD = rf"[0-9@]|::|{_KEY_PREFIX}|{_SECRET_NAME}"


def permute(value: int, size: int, key: bytes, kind: str,
            valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``.

    A Feistel network permutes the next even power of two; steps that leave
    the valid numbers are repeated, which keeps the map one-to-one.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            seen = b"%d|%s|%s|%d|%s" % (len(key), key, kind.encode(), step, right.to_bytes(width, "big"))
            mixed = int.from_bytes(hashlib.shake_128(seen).digest(width), "big") & mask
            left, right = right, left ^ mixed
        value = left << half | right
        if value < size and valid(value):
            return value


def _characters(text: str, key: bytes, kind: str,
                valid: Callable[[str], bool] = lambda _: True, letters: int = 26) -> str:
    """Permute digits and the first ``letters`` letters among their own classes; the rest stays."""
    classes = [(10, 48) if c in "0123456789" else (letters, 97) if "a" <= c <= "z" else (letters, 65)
               if "A" <= c <= "Z" else (1, ord(c)) for c in text]
    size, value = 1, 0
    for (radix, zero), c in zip(classes, text):
        size, value = size * radix, value * radix + ord(c) - zero

    def spelled(x: int) -> str:
        out = []
        for radix, zero in reversed(classes):
            x, digit = divmod(x, radix)
            out.append(chr(zero + digit))
        return "".join(reversed(out))

    return spelled(permute(value, size, key, kind, lambda x: valid(spelled(x))))


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order, separators kept."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), shape)


def luhn_valid(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not luhn_valid(digits) or len(set(digits)) == 1:
        return None
    new = _characters(digits[1:], key, "card",
                      lambda x: luhn_valid(digits[0] + x) and len(set(digits[0] + x)) > 1)
    return _refill(text, digits[0] + new)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    code = re.match(r"\+([0-9]{1,3})(?![0-9])|\+(1)|\+([0-9]{2})|", text)
    code = next(filter(None, code.groups()), "")
    rest = digits[len(code):]
    if not 8 <= len(digits) <= 15 or len(rest) < 6:
        return None
    return _refill(text, code + _characters(
        rest, key, "phone", lambda x: (x[0] == "0") == (rest[0] == "0")))


def _ssn(text: str, key: bytes) -> str | None:
    def valid(x: str) -> bool:
        return x[:3] not in ("000", "666") and x[0] != "9" and x[3:5] != "00" and x[5:] != "0000"

    digits = text.replace("-", "")
    return _refill(text, _characters(digits, key, "ssn", valid)) if valid(digits) else None


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
        return None
    account = _characters(plain[4:], key, "iban")
    check = 98 - _iban_rest(plain[:2] + "00" + account)
    rest = iter(f"{plain[:2]}{check:02}{account}")
    return "".join(c if c == " " else next(rest) for c in text)


def _ip(text: str, key: bytes) -> str | None:
    def reserved(x: int) -> bool:
        return x >> 24 in (0, 127) or x >> 24 >= 224

    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    value = int.from_bytes(bytes(octets), "big")
    new = permute(value, 1 << 32, key, "ip", lambda x: reserved(x) == reserved(value))
    return ".".join(map(str, new.to_bytes(4, "big")))


def _ip6(text: str, key: bytes) -> str | None:
    if not any(c in "0123456789" for c in text) or text.count(":") < 3 and not text.startswith(("fe80", "FE80")):
        return None  # more likely a name in a program
    return _characters(text, key, "ip6", letters=6)


def _date(text: str, key: bytes) -> str | None:
    mark = re.search(r"[^0-9]", text)[0]
    parts = [int(x) for x in text.split(mark)]
    year_first = parts[0] > 31
    orders = [(0, 1, 2)] if year_first else [(2, 1, 0), (2, 0, 1)]
    for y, m, d in orders:
        try:
            day = datetime.date(parts[y], parts[m], parts[d]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            new = datetime.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date"))
            out = {y: f"{new.year:04}", m: f"{new.month:02}", d: f"{new.day:02}"}
            return mark.join(out[i] for i in range(3))
    return None


def _email(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    host, _, last = host.rpartition(".")  # the domain's ending stays
    return f"{_characters(name, key, 'email')}@{_characters(host, key, 'host')}.{last}"


def _credential(text: str, key: bytes) -> str:
    def hexadecimal(x: str) -> bool:
        return re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", x) is not None

    name = re.match(rf"AKIA|{_KEY_PREFIX}|{_SECRET_NAME}[ \t]*[\"']?", text)[0]
    value = text[len(name):]
    if hexadecimal(value):
        return name + _characters(value, key, "credential", letters=6)
    return name + _characters(value, key, "credential", lambda x: not hexadecimal(x))


_RULES = {"email": _email, "credential": _credential, "iban": _iban, "ip": _ip, "ip6": _ip6, "phone": _phone,
          "date": _date, "ssn": _ssn, "card": _card}


@lru_cache(maxsize=100_000)
def _pseudonym(kind: str, text: str, key: bytes) -> str | None:
    return _RULES[kind](text, key)


def _starts_other(text: str, at: int, key: bytes) -> bool:
    """Does an address, a date or a card number start at ``at``?"""
    for kind in ("ip", "date", "card"):
        match = re.compile(_PATTERNS[kind]).match(text, at)
        if match and _value(text, at, match.end(), kind, key):
            return True
    return False


def _value(text: str, start: int, end: int, kind: str, key: bytes,
           usual: bool = False) -> tuple[int, str] | None:
    """Where the value at ``start`` ends, and its pseudonym; None if no value passes its check.

    The patterns of cards, phone numbers and IBANs can run on into what follows a value, so
    it may also end before any separator up to ``end``. Card numbers cut out that way, or all if
    ``usual``, need the usual grouping: a row of small numbers often has a valid checksum somewhere.
    """
    cuts = [i for i in range(end - 1, start, -1) if text[i] in " .-"] if kind in ("card", "phone", "iban") else []

    def likely(stop: int) -> bool:
        digits = sum(c.isdigit() for c in text[start:stop])
        if kind == "card":
            return digits == 16
        return kind == "phone" and (digits == 11 if text.startswith("+1", start) else
                                    stop < end and _starts_other(text, stop + 1, key))

    for stop in sorted([end, *cuts], key=lambda x: not likely(x)) if cuts else [end]:
        piece = text[start:stop]
        if stop < end and not re.fullmatch(_PATTERNS[kind], piece):
            continue
        if kind == "card" and (usual or stop < end) and not re.fullmatch(_USUAL_CARD, piece):
            continue
        new = _pseudonym(kind, piece, key)
        if new is not None:
            return stop, new
    return None


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal data replaced, and how many values were replaced."""
    parts, done, at, failed = [], 0, 0, 0
    while match := _ANY.search(text, at):
        start, end = match.span()
        kind = next(k for k in _RULES if match[k] is not None)
        found = _value(text, start, end, kind, key, usual=start < failed)
        if found is None:  # a value may still start inside the match
            at, failed = start + 1, max(failed, end)
            continue
        parts += text[done:start], found[1]
        done = at = found[0]
    return "".join([*parts, text[done:]]), len(parts) // 2


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text",
                 count_col: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text_col`` of every row.

    The other columns stay as they are, and ``count_col``, which replaces any column of that
    name, tells how many values were replaced. NULL texts stay NULL. Texts that hold nothing of the
    kind come back unchanged, as do numbers that fail their check.
    """
    docs = docs.drop(count_col)
    schema = StructType([*docs.schema.fields]).add(count_col, LongType())
    at, secret = docs.columns.index(text_col), key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            counts = [0] * batch.num_rows
            hit = pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False)
            if pc.any(hit).as_py():
                changed = texts.to_pylist()
                for i in pc.indices_nonzero(hit).to_pylist():
                    changed[i], counts[i] = pseudonymise_text(changed[i], secret)
                texts = pa.array(changed, texts.type)
            columns = [texts if i == at else batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                             [*batch.schema.names, count_col])

    return docs.mapInArrow(run, schema)
