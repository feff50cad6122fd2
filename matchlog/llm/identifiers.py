"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and match validator for each identifier kind. To keep matching linear on long runs of
# letters or digits, the email pattern also consumes runs without a domain, and the IP pattern
# never starts inside a number.
_IDENTIFIER_PATTERNS: dict[str, tuple[str, Callable[[re.Match], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda match: match[1] is not None,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIER_PATTERNS)


def find_identifiers(texts: pa.Array, names: Collection[str] = ()) -> pa.ListArray:
    """Return each text's identifier spans, in ``IDENTIFIER_KINDS`` order and then by start.

    Offsets are in code points. Matches of one kind are leftmost and non-overlapping, and a match
    that fails validation is dropped without a retry. Spans of different kinds may overlap. Any
    ``names`` are matched case-insensitively as whole words and listed last with kind ``name``.
    """
    patterns = dict(_IDENTIFIER_PATTERNS)
    prefilter = "[0-9@]"
    if names_regex := "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    ):
        patterns["name"], prefilter = (
            rf"(?i)(?<!\w)(?:{names_regex})(?!\w)",
            bool,
        ), "."
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
        text = texts[row].as_py()
        spans[row] = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in patterns.items()
            for match in re.finditer(pattern, text)
            if is_valid(match)
        ]
    return pa.array(spans, SPANS_ARROW_TYPE)
