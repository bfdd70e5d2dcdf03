"""Detection, validation and format-preserving pseudonymization of personal identifiers (PII).

Each regex checks only the format, which pseudonyms preserve. Its paired function returns a valid pseudonym, or None if
the value is invalid.
"""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterable, Sequence
from datetime import date

from tillwise.llm.kernels.feistel import Permutation

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_DIGITS = string.digits
# Email characters are replaced by characters of the same class within an aligned page of this many code points.
_UNICODE_PAGE_SIZE = 128
_alphabet_cache: dict[str, str] = {}
# Scripts written without spaces: Thai, Lao, kana and CJK ideographs.
_UNSPACED_SCRIPTS = (
    "\u0e00-\u0eff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
)
# Accents and vowel signs, which regexes do not treat as word characters.
_COMBINING_MARKS = "".join(
    char for char in map(chr, range(0xFE00)) if unicodedata.category(char)[0] == "M"
)
# One- and two-digit country calling codes; all others have three digits.
_COUNTRY_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)
# Country codes by IBAN length, used to find where a space-separated IBAN ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# First octets of unspecified addresses, loopback addresses and netmasks, none of which are PII.
_RESERVED_OCTETS = (0, 127, 255)
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Two-digit years are interpreted within this range.
_TWO_DIGIT_YEAR_RANGE = range(1950, 2050)
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join(
    f"{name[:3]}(?:{name[3:]})?" for name in [*_MONTHS, *map(str.upper, _MONTHS)]
)
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


def _permute_email(address: str, permute: Permutation) -> str | None:
    """Permute the letters, marks and digits before the top-level domain, in any script.

    The permutation is case-insensitive, and the original case is preserved by position.
    """
    chars = list(address)
    prefix = address[: address.rindex(".")]
    folded_chars = {
        i: _fold_case(char)
        for i, char in enumerate(prefix)
        if unicodedata.category(char)[0] in "LMN"
    }
    if not folded_chars:
        return None
    for i, char in zip(
        folded_chars,
        permute.symbols(
            [*folded_chars.values()],
            [*map(_get_alphabet, folded_chars.values())],
            "email",
        ),
    ):
        chars[i] = char if folded_chars[i] == address[i] else char.upper()
    return None if chars == list(address) else "".join(chars)


def _fold_case(sign: str) -> str:
    """Lowercase a character only if the conversion round-trips."""
    return (
        sign.lower()
        if len(sign.lower()) == 1 and sign.lower().upper() == sign
        else sign
    )


def _get_alphabet(sign: str) -> str:
    """Return the possible replacements for a case-folded character.

    They share its Unicode page and category (letter, mark or digit), and have an uppercase form if and only if it does.
    """

    def classify(char: str) -> tuple:
        has_uppercase = char.upper() != char and _fold_case(char.upper()) == char
        return unicodedata.category(char)[0], _fold_case(char) == char, has_uppercase

    if sign not in _alphabet_cache:
        page = (
            chr(ord(sign) // _UNICODE_PAGE_SIZE * _UNICODE_PAGE_SIZE + i)
            for i in range(_UNICODE_PAGE_SIZE)
        )
        _alphabet_cache[sign] = "".join(
            char for char in page if classify(char) == classify(sign)
        )
    return _alphabet_cache[sign]


def _permute_iban(account: str, permute: Permutation) -> str | None:
    """Permute an IBAN's digits, preserving its letters and recomputing the check digits."""

    def compute_check_digits(iban: str) -> str:
        rotated = iban[4:].replace(" ", "") + iban[:2] + "00"
        return f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02d}"

    body = _extract_digits(account[4:])
    if not body or compute_check_digits(account) != account[2:4]:
        return None
    permuted = account[:4] + _replace_digits(
        account[4:], permute.symbols(body, [_DIGITS] * len(body), f"iban {account[:2]}")
    )
    return permuted[:2] + compute_check_digits(permuted) + permuted[4:]


def _permute_card(number: str, permute: Permutation) -> str | None:
    """Permute a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def compute_luhn_digit(digits: Sequence[str]) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))
        )
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    network, *body, check_digit = _extract_digits(number)
    if network not in "23456" or compute_luhn_digit([network, *body]) != check_digit:
        return None
    permuted = [
        network,
        *permute.symbols(body, [_DIGITS] * len(body), f"card {network}"),
    ]
    return _replace_digits(number, [*permuted, compute_luhn_digit(permuted)])


def _permute_ssn(number: str, permute: Permutation) -> str | None:
    fields = [int(field) for field in re.split("[ -]", number)]
    if not all(
        field in valid_values for field, valid_values in zip(fields, _SSN_FIELDS)
    ):
        return None
    return _replace_digits(
        number,
        "{:03d}{:02d}{:04d}".format(*permute.symbols(fields, _SSN_FIELDS, "ssn")),
    )


def _permute_phone(number: str, permute: Permutation) -> str | None:
    """Permute a phone number, preserving the country code.

    Numbers without a plus sign use the UK numbering plan if they start with 0, and the North American plan otherwise.
    """
    digits = _extract_digits(number)
    if len(digits) == 11 and number.startswith("0"):
        return _replace_digits(
            number, "0" + _permute_phone(f"+44{digits[1:]}", permute)[3:]
        )
    country = _COUNTRY_CODE.match(digits)[0] if number.startswith("+") else digits[:-10]
    national = digits[len(country) :]
    alphabets = [_DIGITS] * len(national)
    if country in ("", "1") and len(national) == 10:
        for i in (0, 3):
            alphabets[i] = _DIGITS[2:] if national[i] >= "2" else _DIGITS[:2]
    elif country == "44":
        alphabets[0] = "0" if national[0] == "0" else _DIGITS[1:]
    violates_numbering_plan = not number.startswith("+") and _DIGITS[:2] in alphabets
    if violates_numbering_plan or country.startswith("0") or not 8 <= len(digits) <= 15:
        return None
    return _replace_digits(
        number,
        [*country, *permute.symbols(national, alphabets, f"phone {country or 1}")],
    )


def _permute_ipv4(address: str, permute: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = address.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS_BY_LENGTH[len(part)] for part in parts]
    alphabets[0] = [octet for octet in alphabets[0] if octet not in _RESERVED_OCTETS]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permute.symbols(octets, alphabets, "ipv4")))


def _permute_ipv6(address: str, permute: Permutation) -> str | None:
    """Permute an IPv6 address.

    The first group and all leading zeros are preserved, so the compressed and expanded forms remain equivalent.
    """
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None
    chars, alphabets = list(address), {}
    for group in re.finditer(r":0*(\w*)", address):
        for i in range(*group.span(1)):
            digits = _DIGITS[1:] if i == group.start(1) else _DIGITS
            alphabets[i] = next(
                alphabet
                for alphabet in (digits, "abcdef", "ABCDEF")
                if address[i] in alphabet
            )
    if not alphabets:
        return None
    for i, char in zip(
        alphabets,
        permute.symbols([address[i] for i in alphabets], [*alphabets.values()], "ipv6"),
    ):
        chars[i] = char
    return "".join(chars)


def _permute_date(written: str, permute: Permutation) -> str | None:
    """Map a date between 1900 and 2099 to another in that range, consistently across date formats.

    Dates with slashes or dashes are parsed month-first where possible. To ensure the pseudonym parses in the same field
    order, its day is above 12 if and only if the original day is. Likewise, its year is in the two-digit year range if
    and only if the original year is.
    """
    parts = re.split(r"(\W+)", written)
    fields = parts[::2]
    is_numeric = all(field.isdigit() for field in fields)
    month_abbrs = [name[:3] for name in _MONTHS]
    values = [
        int(_extract_digits(field) or month_abbrs.index(field[:3].title()) + 1)
        for field in fields
    ]
    if is_numeric and len(fields[0]) == 4:
        order = ("year", "month", "day")
    elif fields[0].isalpha() or (is_numeric and parts[1] != "." and values[0] <= 12):
        order = ("month", "day", "year")
    else:
        order = ("day", "month", "year")
    has_two_digit_year = max(map(len, fields)) == 2
    if has_two_digit_year:
        values[2] = _TWO_DIGIT_YEAR_RANGE[(values[2] - _TWO_DIGIT_YEAR_RANGE[0]) % 100]
    try:
        original = date(**dict(zip(order, values)))
        day_index = _DAYS.index(original.toordinal())
    except ValueError:
        return None
    while True:
        day_index = permute.number(day_index, len(_DAYS), "date")
        permuted = date.fromordinal(_DAYS[day_index])
        if (
            len(
                {
                    (day.day > 12, day.year in _TWO_DIGIT_YEAR_RANGE)
                    for day in (original, permuted)
                }
            )
            == 1
        ):
            break

    is_padded = any(field.startswith("0") for field in fields) or (
        " " not in written and min(map(len, fields)) > 1
    )

    def format_field(field: str, value: int) -> str:
        if field.isalpha():
            name = (
                _MONTHS if field.title() in _MONTHS and parts[1] == " " else month_abbrs
            )[value - 1]
            return name.upper() if field.isupper() else name
        suffix = "" if field.isdigit() else _ORDINAL_SUFFIXES.get(value, "th")
        return (f"{value:02d}" if is_padded else str(value)) + suffix

    parts[::2] = [
        format_field(field, getattr(permuted, unit))
        for field, unit in zip(fields, order)
    ]
    if has_two_digit_year:
        parts[-1] = parts[-1][2:]
    return "".join(parts)


def _number(*patterns: str) -> str:
    """Build an ASCII-mode regex that matches any of `patterns`, except inside a longer word or dotted number."""
    return rf"(?a:(?<!\w)(?<!\d\.)(?:{'|'.join(patterns)})(?!\.\d)(?:(?!\w)|(?=T\d)))"


_KNOWN_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{size - 4}}}"
    for size, countries in _IBAN_COUNTRIES.items()
)
# When text in an unspaced script directly precedes a local part in another script, match from the script boundary.
_SPACED_CHAR = rf"(?![{_UNSPACED_SCRIPTS}])[\w.+%{_COMBINING_MARKS}-]"
_UNSPACED_CHAR = rf"(?=[{_UNSPACED_SCRIPTS}0-9_.+%-])[\w.+%{_COMBINING_MARKS}-]"
_EMAIL_LOCAL_PART = "|".join(
    f"(?<!{char})(?:{char}){{1,128}}" for char in (_SPACED_CHAR, _UNSPACED_CHAR)
)
FORMATS = {
    "email": (
        rf"(?:{_EMAIL_LOCAL_PART})@(?:[\w{_COMBINING_MARKS}-]{{1,63}}\.){{1,8}}(?:[^\W\d_]|[{_COMBINING_MARKS}]){{2,24}}",
        _permute_email,
    ),
    "iban": (
        _number(
            _KNOWN_IBAN,
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?",
        ),
        _permute_iban,
    ),
    "card": (
        _number(r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"),
        _permute_card,
    ),
    "ssn": (
        _number(r"\d{3}-\d\d-\d{4}", r"(?<!\d )\d{3} \d\d \d{4}(?! \d)"),
        _permute_ssn,
    ),
    "ipv4": (_number(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    "ipv6": (_number(r"[23][\da-fA-F]{3}(?:::?[\da-fA-F]{1,4}){2,7}"), _permute_ipv6),
    "phone": (
        _number(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
            r"(?<!\d )\d{3} \d{3} \d{4}(?! \d)",
            r"(?<!\d )0[1-9]\d(?: \d{4} \d{4}|\d \d{3} \d{4}|\d\d \d{6})(?! \d)",
            r"\+\d(?:[ -]?\(?\d\)?){6,13}\d",
            r"\+\d{1,3}(?:\.\d{1,4}){3,6}",
        ),
        _permute_phone,
    ),
    "date": (
        _number(
            r"\d{4}-\d\d-\d\d",
            r"\d{4}/\d\d/\d\d",
            r"\d\d?/\d\d?/\d{4}",
            r"(?<!/)\d\d/\d\d/\d\d(?!/)",
            r"\d\d?\.\d\d?\.\d{4}",
            r"\d\d?-\d\d?-\d{4}",
            rf"\d\d?-(?:{_MONTH})-\d{{4}}",
            rf"{_DAY} (?:{_MONTH})[.,]? \d{{4}}",
            rf"(?:{_MONTH})\.? {_DAY},? \d{{4}}",
        ),
        _permute_date,
    ),
}
# Start condition shared by all formats. Checking it first skips the full patterns at most positions in a text.
_IDENTIFIER_START = rf"(?a:(?<!\w))(?=[A-Z\d+(]|[\w.+%{_COMBINING_MARKS}-]{{1,128}}@)"
_NAMED_FORMATS = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in FORMATS.items()
)
_ANY_FORMAT = re.compile(f"{_IDENTIFIER_START}(?:{_NAMED_FORMATS})")


def replace_identifiers(
    text: str, permute: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Pseudonymize valid identifiers, returning the new text and the `(kind, start, end)` of each pseudonym in it."""
    parts, spans = [], []
    last_end = pos = output_length = 0
    while match := _ANY_FORMAT.search(text, pos):
        pseudonym = FORMATS[match.lastgroup][1](match[0], permute)
        if pseudonym is None:
            pos = match.start() + 1
            continue
        start = output_length + match.start() - last_end
        parts += [text[last_end : match.start()], pseudonym]
        last_end = pos = match.end()
        output_length = start + len(pseudonym)
        spans.append((match.lastgroup, start, output_length))
    return "".join([*parts, text[last_end:]]), spans


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _replace_digits(written: str, digits: Iterable[str]) -> str:
    """Replace the digits in `written` with `digits`, preserving all other characters."""
    replacements = iter(digits)
    return "".join(next(replacements) if char in _DIGITS else char for char in written)
