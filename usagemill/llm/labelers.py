"""PII candidate detection and the weak supervision labeling functions that vote on candidates.

A labeling function returns 1 for PII, -1 for non-PII and 0 to abstain.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

_CONTEXT_CHARS = 32

# Gazetteers: short lists of common values, matched against lowercased text.
_MAIL_DOMAINS = "com org net edu gov io de fr es uk it nl ch ca au".split()
_DIAL_CODES = "1 31 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
_CARD_ISSUERS = "4 34 35 37 51 52 53 54 55 62 65 6011".split()
_IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se".split()
_KEY_PREFIXES = "akia ghp_ gho_ sk- sk_live_ xoxb- xoxp-".split()
_STREET_WORDS = "street avenue road lane drive boulevard court place way".split()
_GIVEN_NAMES = """
    ana anna antonio carlos carmen claire daniel david elizabeth emily emma hans james javier jean
    jennifer john jose juan julia klaus laura linda lucia lukas maria marie mary michael michel
    patricia paul peter pierre robert sarah sophie susan thomas ursula william wolfgang
""".split()
_ORGANISATION_WORDS = (
    "bank college company foundation general institute license public".split()
)
_ROLE_MAILBOXES = "admin@ info@ no-reply@ noreply@ sales@ support@".split()
_RESERVED_IP_PREFIXES = "0. 10. 127. 169.254. 192.168. 255. fe80:".split()
_PLACEHOLDERS = "changeme example placeholder required undefined xxxx your".split()

# Context keywords indicating that the following number or name is not PII.
_NON_PII_KEYWORDS = (
    "build invoice isbn order release section serial sku tracking version".split()
)

# Only lines that match this pattern (RE2 syntax) can contain a candidate.
PREFILTER_PATTERN = r"[0-9@:=_]|[\[(]at[\])]|[A-Z][a-z]+ [A-Z][a-z]|AKIA|sk-|xox[bp]-"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in `value` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_valid_iban_checksum(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(secret: str) -> bool:
    return len(set(secret)) >= 6 and bool(_extract_digits(secret))


def _build_alternation_pattern(
    words: list[str], prefix: str = "", suffix: str = ""
) -> str:
    return f"{prefix}(?:{'|'.join(map(re.escape, words))}){suffix}"


def _with_number_boundaries(pattern: str) -> str:
    return f"(?<![0-9])(?<![0-9][0-9][.-])({pattern})(?![.-]?[0-9])"


@dataclass(frozen=True)
class Detector:
    """A regex whose first group captures a PII candidate, plus rules for the labeling functions.

    Matches of a `certain` detector that pass its `check` are treated as PII regardless of votes.
    """

    kind: str
    pattern: str
    cues: str
    check: Callable[[str], bool] | None = None
    layout: str | None = None
    listed: str | None = None
    harmless: str | None = None
    n_digits: range | None = None
    certain: bool = False


_EMAIL_KEYWORDS = "e-?mail|contact|write|courriel|correo"
_PHONE_KEYWORDS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_IP_KEYWORDS = "ip|address|host|client|login"

DETECTORS = (
    Detector(
        "email",
        # The second alternative consumes non-email tokens, which keeps matching linear-time.
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        _EMAIL_KEYWORDS,
        layout=r"[^@]{1,64}@.+\.[A-Za-z]{2,}",
        listed=_build_alternation_pattern(_MAIL_DOMAINS, r"\.", "$"),
        harmless=_build_alternation_pattern(_ROLE_MAILBOXES, "^"),
        certain=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)",
        _IP_KEYWORDS,
        check=_has_valid_octets,
        layout=r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.|$)){4}",
        harmless=_build_alternation_pattern(_RESERVED_IP_PREFIXES, "^"),
        certain=True,
    ),
    Detector(
        "card",
        r"([0-9](?:[ -]?[0-9])+)",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        check=passes_luhn,
        layout=r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5}",
        listed=_build_alternation_pattern(_CARD_ISSUERS, "^"),
        n_digits=range(13, 20),
        certain=True,
    ),
    Detector(
        "phone",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        _PHONE_KEYWORDS,
        check=lambda value: 9 <= len(_extract_digits(value)) <= 15,
        layout=r"\+\d{1,3}+(?:[ .-]?(?:\(\d{1,4}\)|\d{1,8}+)){1,6}",
        listed=_build_alternation_pattern(_DIAL_CODES, r"^\+"),
        n_digits=range(9, 16),
        certain=True,
    ),
    Detector(
        "email",
        r"\b([\w.]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+)",
        _EMAIL_KEYWORDS,
        layout=r".*[^A-Za-z][A-Za-z]{2,}",
        listed=_build_alternation_pattern(_MAIL_DOMAINS, r"\b", "$"),
    ),
    Detector(
        "ip",
        r"\b((?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4})\b",
        _IP_KEYWORDS,
        layout=r"[23]\w{3}:.*",
        harmless=_build_alternation_pattern(_RESERVED_IP_PREFIXES, "^"),
    ),
    Detector(
        "phone",
        _with_number_boundaries(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        _PHONE_KEYWORDS,
        check=lambda value: _extract_digits(value)[0] > "1"
        and _extract_digits(value)[3] > "1",
        layout=r"\(\d+\) \d+-\d+|\d+([.-])\d+\1\d+",
    ),
    Detector(
        "national_id",
        _with_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "ssn|social|security|taxpayer",
        check=_is_valid_ssn,
    ),
    Detector(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        "iban|account|konto|compte|cuenta",
        check=_has_valid_iban_checksum,
        listed=_build_alternation_pattern(_IBAN_COUNTRIES, "^"),
    ),
    Detector(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?([^\s"',;]{8,})""",
        "password|passwd|secret|token|key|apikey",
        check=_looks_random,
        layout=r"[\w+/=!@#$%^&*.-]+",
        listed=_build_alternation_pattern(_KEY_PREFIXES, "^"),
        harmless=_build_alternation_pattern(_PLACEHOLDERS),
    ),
    Detector(
        "secret",
        r"\b((?:AKIA|gh[op]_|sk-|sk_live_|xox[bp]-)[A-Za-z0-9_-]{16,})",
        "secret|token|key|bearer",
        check=_looks_random,
        listed=_build_alternation_pattern(_KEY_PREFIXES, "^"),
        harmless=_build_alternation_pattern(_PLACEHOLDERS),
    ),
    Detector(
        "address",
        r"\b([0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4})\b",
        "lives?|address|resides?|ship|deliver",
        listed=_build_alternation_pattern(_STREET_WORDS, " ", r"\b"),
        harmless=_build_alternation_pattern(_ORGANISATION_WORDS, r"\b", r"\b"),
    ),
    Detector(
        "name",
        r"\b(?=([A-Z][a-z]{1,20} [A-Z][a-z]{1,20})\b)",
        r"(?:mr|mrs|ms|dr|herr|frau|mme|sra?|dear|name is)(?=\W*$)",
        listed=_build_alternation_pattern(_GIVEN_NAMES, "^", " "),
        harmless=_build_alternation_pattern(
            _ORGANISATION_WORDS + _STREET_WORDS, r"\b", r"\b"
        ),
    ),
)

ENTITY_TYPES = list(dict.fromkeys(detector.kind for detector in DETECTORS))


class Candidate(NamedTuple):
    """A detector match within a line, with its left and right context."""

    detector: Detector
    start: int
    value: str
    before: str
    after: str

    @property
    def is_certain(self) -> bool:
        """Whether the candidate is treated as PII regardless of votes."""
        return self.detector.certain and by_check(self) >= 0


def candidates(line: str) -> Iterator[Candidate]:
    """Yield the leftmost, non-overlapping matches of each detector."""
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, line):
            value, (start, end) = match[1], match.span(1)
            if value and (
                not detector.n_digits
                or len(_extract_digits(value)) in detector.n_digits
            ):
                left_context = line[max(start - _CONTEXT_CHARS, 0) : start].lower()
                yield Candidate(
                    detector, start, value, left_context, line[end : end + 2]
                )


def by_layout(candidate: Candidate) -> int:
    """Vote on whether the value matches the usual format for its entity type."""
    pattern = candidate.detector.layout
    return 0 if pattern is None else 1 if re.fullmatch(pattern, candidate.value) else -1


def by_check(candidate: Candidate) -> int:
    """Vote on whether the value passes validation, such as a checksum or range check."""
    validator = candidate.detector.check
    return 0 if validator is None else 1 if validator(candidate.value) else -1


def by_gazetteer(candidate: Candidate) -> int:
    """Vote by gazetteer lookup. A non-PII match takes precedence over a PII match."""
    detector = candidate.detector
    value = candidate.value.lower()
    if detector.harmless and re.search(detector.harmless, value):
        return -1
    return int(bool(detector.listed and re.search(detector.listed, value)))


def by_cue_words(candidate: Candidate) -> int:
    """Vote on whether keywords in the left context indicate this entity type or non-PII."""
    for keywords, vote in (
        (candidate.detector.cues, 1),
        (_build_alternation_pattern(_NON_PII_KEYWORDS), -1),
    ):
        if re.search(f"(?<![^\\W_])(?:{keywords})(?![^\\W_])", candidate.before):
            return vote
    return 0


def by_neighbours(candidate: Candidate) -> int:
    """Vote non-PII if the match is part of a longer identifier, path or number, else abstain."""
    prefix_match = re.search(r"(?:\w|\w[/-]|\d[.,])$", candidate.before)
    return -int(bool(prefix_match or re.match(r"\w|[/-]\w|[.,]\d", candidate.after)))


LABELING_FUNCTIONS = (by_layout, by_check, by_gazetteer, by_cue_words, by_neighbours)
