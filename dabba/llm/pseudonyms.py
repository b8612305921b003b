"""Replace personal data in texts with format-preserving pseudonyms.

Values that pass their format's checks are permuted with a key within that
format (``dabba.llm.feistel``): a card number becomes another card number of the
same length with a valid check digit, a date another date.  Layout such as
blanks, dashes and letter case stays.  Equal values get equal pseudonyms in
every document and every layout, so records stay linked, and the key's owner
can undo the replacement.

| kind | accepted |
| --- | --- |
| email | an address with a dotted domain; all but the top-level domain is permuted |
| card | 13 to 19 digits with a valid Luhn check digit |
| iban | a valid ISO 7064 remainder; country kept, check digits renewed |
| phone | North American numbers, also without separators, or + and 8 to 15 digits |
| ssn | area, group and serial in the issued ranges |
| ip | four numbers up to 255 |
| date | day, month and year of a real date from 1900 to 2099, also in a timestamp |
| secret | access keys, and values named password or token, up to a blank or quote |

Defined cases: a null text stays null; a text without such values is returned
unchanged; repeated rows are treated alike; all other columns are kept.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.feistel import permuted

KEY_SETTING = "dabba.pseudonym.key"
SECRET_PART = 128

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9-])")
_DIGIT = re.compile(r"\d")
_SECRET = re.compile(r"\b(?:AKIA|ASIA)(?P<id>[A-Z0-9]{16})\b|\b(?:password|passwd|token|secret|api_key)\s{0,3}[=:]\s{0,3}[\"']?(?P<value>[^\s\"']{8,})")
_NUMBER = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))"
    r"|(?P<date>\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?:(?=T\d\d:)|(?![\w/-]|\.\d))"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w@]|\.\d)"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ().-]{0,2}\d){7,14}|[2-9]\d\d[2-9]\d{6}(?![ -]?\d))(?!\w)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r")")
_GAP = re.compile(r"[ -]")
_LATER_GROUP = re.compile(r"(?<=[ -])\d{4}")


def _mixed(text: str, key: bytes, kind: str) -> str:
    """Permute all letters and digits of ``text`` among letters and digits; case and other characters stay."""
    places = [(i, _DIGITS if c.isdigit() else _LOWER) for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
    if size == 1:
        return text
    value = permuted(value, size, key, f"{kind} {len(places)}".encode())
    out = list(text)
    for i, alphabet in reversed(places):
        value, digit = divmod(value, len(alphabet))
        out[i] = alphabet[digit].upper() if text[i].isupper() else alphabet[digit]
    return "".join(out)


def _relaid(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in text)


def luhn_digit(digits: str) -> int:
    """The check digit that makes ``digits`` plus itself a valid card number."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn_digit(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    n = len(digits) - 2
    fresh = digits[0] + str(permuted(int(digits[1:-1]), 10 ** n, key, b"card " + digits[0].encode())).zfill(n)
    return _relaid(text, fresh + str(luhn_digit(fresh)))


def iban_remainder(iban: str) -> int:
    """1 for a valid account number, by ISO 7064."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_remainder(plain) != 1:
        return None
    account = _mixed(plain[4:], key, "iban " + plain[:2] + "".join("9" if c.isdigit() else "A" for c in plain[4:]))
    fresh = iter(plain[:2] + f"{98 - iban_remainder(plain[:2] + '00' + account):02d}" + account)
    return "".join(c if c == " " else next(fresh) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    local = digits[-10:]
    if len(digits) == 10 or (len(digits) == 11 and digits[0] == "1"):
        return _relaid(text, digits[:-10] + str(permuted(int(local), 10 ** 10, key, b"phone")).zfill(10))
    if not text.startswith("+") or not 8 <= len(digits) <= 15:
        return None
    n = len(digits) - 2
    return _relaid(text, digits[:2] + str(permuted(int(digits[2:]), 10 ** n, key, b"phone " + digits[:2].encode())).zfill(n))


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not 1 <= area <= 899 or area == 666 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permuted(value, len(areas) * 99 * 9999, key, b"ssn"), 9999)
    return f"{areas[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, b"ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    if len(parts[0]) == 4:
        order = (0, 1, 2)
    elif mark == "/" and int(parts[0]) <= 12:  # read as month/day/year where that is possible
        order = (2, 0, 1)
    else:
        order = (2, 1, 0)
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    fresh = dt.date.fromordinal(_FIRST_DAY + permuted(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, b"date"))
    out = [""] * 3
    for i, number in zip(order, (fresh.year, fresh.month, fresh.day)):
        out[i] = str(number).zfill(len(parts[i]))
    return mark.join(out)


_CHECKED = {"iban": _iban, "date": _date, "ip": _ip, "ssn": _ssn, "phone": _phone, "card": _card}


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The pseudonym of ``value``, or ``value`` itself if it fails the checks of its kind."""
    if kind == "email":
        name, _, top = value.rpartition(".")
        return f"{_mixed(name, key, 'email')}.{top}"
    if kind in ("id", "value"):
        # Long values are permuted in parts, as the work grows with the square of a part's length.
        return "".join(_mixed(value[at:at + SECRET_PART], key, f"secret {at}" if at else "secret") for at in range(0, len(value), SECRET_PART))
    return _CHECKED[kind](value, key) or value


def _numbers_replaced(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with the values of ``_NUMBER`` replaced, and their number.

    Cards and account numbers may run into the next word or number.  If one fails
    its checks, its shorter parts up to a separator are tried, the longest first,
    and then the search goes on at its next group of four digits.
    """
    parts, done, at = [], 0, 0
    while match := _NUMBER.search(text, at):
        kind, start, at = match.lastgroup, match.start(), match.end()
        grouped = kind in ("card", "iban")
        ends = [at]
        if kind == "iban" or grouped and text[start:start + 4].isdigit():
            ends += [gap.start() for gap in _GAP.finditer(text, start, at)][::-1]
        for end in ends:
            new = pseudonym(kind, text[start:end], key)
            if new != text[start:end]:
                parts += [text[done:start], new]
                done = at = end
                break
        else:
            later = _LATER_GROUP.search(text, start + 1, at) if grouped else None
            at = later.start() if later else at
    return "".join(parts) + text[done:], len(parts) // 2


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal data replaced, and the number of values replaced."""
    found = 0

    def swap(match: re.Match) -> str:
        nonlocal found
        kind = match.lastgroup or "email"
        old = match[match.lastgroup or 0]
        new = pseudonym(kind, old, key)
        found += new != old
        start = match.start(match.lastgroup or 0) - match.start()
        return match[0][:start] + new + match[0][start + len(old):]

    if "@" in text:
        text = _EMAIL.sub(swap, text)
    text = _SECRET.sub(swap, text)
    if _DIGIT.search(text):
        text, numbers = _numbers_replaced(text, key)
        found += numbers
    return text, found


def replace_personal_data(docs: DataFrame, key: bytes, *, text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; ``count_col`` adds the number of values replaced."""

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else pseudonymised(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "n"])

    done = "_pseudonymised"
    while done in docs.columns:
        done += "_"
    out = docs.withColumn(done, replace(F.col(text_col)))
    columns = [F.col(done)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return out.select(*columns, *([F.col(done)["n"].alias(count_col)] if count_col else []))


def session_key(spark: SparkSession) -> bytes:
    """The key in the session setting ``dabba.pseudonym.key`` (hexadecimal).

    Without the setting a fresh key is drawn and kept for the session: values
    stay linked within it, and nobody can undo the replacement later.
    """
    known = spark.conf.get(KEY_SETTING, None)
    if not known:
        known = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, known)
    return bytes.fromhex(known)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` with personal data replaced, and the number of values replaced in each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, session_key(spark), count_col="n_replaced")
