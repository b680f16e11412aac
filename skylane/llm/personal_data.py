"""Find personal data in texts: patterns propose spans, checks confirm them.

E-mail addresses, IP addresses, payment cards and international phone numbers must pass their
format checks (part ranges, digit counts, the Luhn sum). Further kinds are scored: a valid IBAN
check sum (mod 97) is proof enough, while shorter cards, national phone and identity numbers also need
a telling word shortly before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from skylane.llm.texts import map_texts

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Repeats that never give back what they took keep long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
#: Groups of digits that may hold a card number among others.
GROUPS = re.compile(r"[0-9]++(?:[\x20.-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
#: Characters of an IBAN by its country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
NUMBER = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[\x20./-]?[0-9]{2,5}){1,4}(?![0-9A-Za-z])")

#: Words that make a number before which they stand likely to be of a kind, per kind.
CONTEXT = {
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|carte|tarjeta|karte)\b", re.I),
    "id": re.compile(r"\b(?:ssn|social security|passport|national id|tax id|steuernummer|dni|insee)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono|handy)\b", re.I),
}
CONTEXT_CHARS = 40
#: Score from which a proposed span counts: pattern alone 0.3, right check sum 0.3, context word 0.4.
#: A short card number needs all three.
ENOUGH = {"card": 0.9, "id": 0.6, "phone": 0.6}


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_valid(code: str) -> bool:
    """Whether an IBAN's check digits are right: its rearranged number leaves 1 when divided by 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost valid IBANs. A match may run on into the words behind an IBAN, which then ends where its country's do.

    Without a known country, the longest end at a space with a right check sum counts.
    """
    at = 0
    while m := IBAN.search(text, at):
        start, at = m.start(), m.start() + 1
        size = IBAN_SIZES.get(m[0][:2])
        ends = [start + i for i, c in enumerate(m[0]) if c == " "]
        if size:
            ends = [*(end for end in ends if len(text[start:end].replace(" ", "")) == size), m.end()]
        else:
            ends = [m.end(), *reversed(ends)]
        for end in ends:
            if iban_valid(text[start:end]):
                yield start, end
                at = end
                break


def _cards(text: str) -> Iterator[tuple[int, int]]:
    """Groups of digits with a word for cards before them whose first 16 to 19 digits pass the Luhn check.

    Other digits may stand around them, such as the month in which a card ends.
    """
    for run in GROUPS.finditer(text):
        if len(run[0]) < 16:
            continue
        groups, done = [*re.finditer("[0-9]+", run[0])], 0
        for i, first in enumerate(groups):
            start = run.start() + first.start()
            if start < done or not CONTEXT["card"].search(text, max(0, start - CONTEXT_CHARS), start):
                continue
            digits = ""
            for group in groups[i:]:
                digits += group[0] if len(group[0]) < 20 else "0" * 20
                if len(digits) > 19:
                    break
                if len(digits) >= 16 and luhn(digits):
                    done = run.start() + group.end()
                    yield start, done
                    break


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, each found from its @ sign, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the four base kinds, by kind and start; matches that fail their check are dropped."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if re.search("[0-9]", text) is None:
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def scored_spans(text: str, taken: list[Span]) -> list[Span]:
    """Further spans outside ``taken``, by kind and start: iban, and numbers that context explains."""
    found = []
    if re.search("[0-9]{2}", text) is None:
        return found
    used = bytearray(len(text))  # marks the characters of known spans

    def claim(kind: str, a: int, b: int) -> bool:
        if any(used[a:b]):
            return False
        used[a:b] = b"\1" * (b - a)
        found.append((kind, a, b))
        return True

    for _, a, b in taken:
        used[a:b] = b"\1" * (b - a)
    for a, b in _ibans(text):
        claim("iban", a, b)
    for a, b in _cards(text):
        claim("card_in_context", a, b)
    for m in NUMBER.finditer(text):
        digits, before = _digits(m[0]), text[max(0, m.start() - CONTEXT_CHARS) : m.start()]
        for kind, sizes, check in (("card", range(13, 16), luhn), ("id", range(8, 13), None), ("phone", range(7, 13), None)):
            score = 0.3 + 0.3 * bool(check and check(digits)) + 0.4 * bool(CONTEXT[kind].search(before))
            if len(digits) in sizes and score >= ENOUGH[kind] and claim(f"{kind}_in_context", *m.span()):
                break
    return sorted(found)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined; offsets count code points and the end is exclusive."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def personal_data(docs: DataFrame, keep: list[str], text_col: str = "text", with_masked: bool = False) -> DataFrame:
    """Columns ``keep`` and the personal data of every whole text: counts per base kind, and spans.

    Adds n_email, n_ip, n_card, n_phone, base_spans, spans (base ones first) and, if asked for,
    masked_text. A null or empty text has none. Equal rows give equal results, and an empty table an
    empty one.
    """
    def worker():
        def derive(texts: list[str]) -> list[list]:
            base = [base_spans(t) for t in texts]
            every = [b + scored_spans(t, b) for t, b in zip(texts, base, strict=True)]
            counts = [[sum(k == kind for k, _, _ in b) for b in base] for kind in BASE_KINDS]
            new = [[masked(t, s) for t, s in zip(texts, every, strict=True)]] if with_masked else []
            return [*counts, [*map(written, base)], [*map(written, every)], *new]

        return derive

    fields = [*((f"n_{k}", "bigint") for k in BASE_KINDS), ("base_spans", "string"), ("spans", "string")]
    return map_texts(docs, text_col, keep, fields + [("masked_text", "string")] * with_masked, worker)
