"""Finds personal data in texts by expanding anchors.

One pass of an Aho-Corasick automaton finds the places worth a closer look:
at-signs, plus signs, digits, URL schemes and words that announce an account.
At each of them a small parser reads outwards, as far as the kind of data can
reach, and checks what it read: octets, check digits, digit counts. Nothing
else of the text is examined.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans that begin at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
ACCOUNT_WORDS = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")
SPANS = "kind array<string>, start array<int>, end array<int>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIGITS = re.compile(r"[0-9]++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/?#@\"'<>]++@[^\s\"'<>]++")
ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ ]?[:=#]?[ ]?((?:[A-Z]{2}[0-9]{2})?(?:[ -]?[A-Z0-9]){5,30})(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, "0" if mark.isdigit() else mark)
    found.add_word("://", "://")
    for word in ACCOUNT_WORDS:
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, "account")
    found.make_automaton()
    return found


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end()) if start < at and domain else None


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _login(text: str, at: int, free: int) -> tuple[int, int] | None:
    """A URL that names its user, such as scheme://user:secret@host/path."""
    start = at
    while start > free and text[start - 1] in LETTERS:
        start -= 1
    rest = USER_INFO.match(text, at + 3)
    return (start, rest.end()) if start < at and rest else None


def _account(text: str, after: int) -> tuple[int, int] | None:
    """An account number behind its cue: at least six digits, and for an
    international one (two letters and two digits first) the right check digits."""
    number = ACCOUNT.match(text, after)
    if not number:
        return None
    plain = re.sub(r"[ -]", "", number[1])
    if sum(c.isdigit() for c in plain) < 6:
        return None
    if re.match(r"[A-Z]{2}[0-9]{2}", plain) and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 != 1:
        return None
    return number.end(1) - len(number[1].lstrip(" -")), number.end(1)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of all personal data, in order.

    Spans of one kind never overlap: each search goes on behind the last
    candidate, whether it passed its check or not.
    """
    spans, free = [], dict.fromkeys(KINDS, 0)

    def add(kind: str, span: tuple[int, int] | None, valid: bool = True) -> None:
        if span:
            free[kind] = span[1]
            if valid:
                spans.append((span[0], KINDS.index(kind), span[1]))

    for end, anchor in _anchors().iter(text):
        if anchor == "0":
            if end >= free["ip"]:
                address = ADDRESS.match(text, end)
                if address:
                    add("ip", address.span(), all(map(_is_octet, address.groups())))
                else:
                    free["ip"] = DIGITS.match(text, end).end()
            if end >= free["card"]:
                card = GROUPED_DIGITS.match(text, end)
                if card:
                    digits = re.sub("[ -]", "", card[0])
                    add("card", card.span(), 14 <= len(digits) <= 19 and _passes_luhn(digits))
        elif anchor == "@":
            add("email", _email(text, end, free["email"]))
        elif anchor == "+":
            phone = PHONE.match(text, end)
            if phone:
                add("phone", phone.span(), 10 <= sum(c.isdigit() for c in phone[0]) <= 15)
        elif anchor == "://":
            add("login", _login(text, end - 2, free["login"]))
        elif end >= free["account"]:
            add("account", _account(text, end + 1))
    return sorted(spans)


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "personal") -> DataFrame:
    """``docs`` with a struct column ``out`` of three arrays, one entry per
    span in order of its start: ``kind``, ``start`` and ``end`` (in characters,
    end exclusive). Null and empty texts have none."""

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text) if text else []
            rows.append(([KINDS[k] for _, k, _ in spans], [s for s, _, _ in spans], [e for _, _, e in spans]))
        return pd.DataFrame(rows, columns=["kind", "start", "end"])

    return docs.withColumn(out, found(F.col(text_col)))


def span_list(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of the given kinds as text: ``kind:start:end``, comma-joined."""
    wanted = F.filter(F.arrays_zip(f"{spans}.kind", f"{spans}.start", f"{spans}.end"), lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(f"{spans}.kind", lambda k: k == kind)).cast("long")
