"""PII formats: the regex pattern, validation and format-preserving permutation for each kind.

A permute function returns None for a match that fails validation. Separators and letter case are preserved and
excluded from the permutation, so differently formatted versions of a value get the same pseudonym.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tillbook.llm.pii.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MONTH_NAME_PATTERN = f"(?P<name>{'|'.join(MONTHS)})"
_DATE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<month>\d\d)-(?P<day>\d\d)-(?P<year>\d{4})",
        r"(?P<day>\d\d?)[./](?P<month>\d\d?)[./](?P<year>\d{4})",
        rf"{_MONTH_NAME_PATTERN} (?P<plain_day>\d\d?), (?P<year>\d{{4}})",
        rf"(?P<plain_day>\d\d?) {_MONTH_NAME_PATTERN} (?P<year>\d{{4}})",
    )
]


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in digits]


def _replace_digits(value: str, replacements: Iterable[int | str]) -> str:
    replacement_iter = iter(replacements)
    return "".join(
        str(next(replacement_iter)) if character in digits else character
        for character in value
    )


def _permute_characters(
    value: str, alphabets: Iterable[str], cipher: FeistelCipher, tweak: str
) -> str:
    """Replace each character with one from the same alphabet. Characters outside all alphabets are unchanged."""
    alphabet_by_char = {
        character: alphabet for alphabet in alphabets for character in alphabet
    }
    slots = [
        (pos, alphabet_by_char[character])
        for pos, character in enumerate(value)
        if character in alphabet_by_char
    ]
    indexes = [alphabet.index(value[pos]) for pos, alphabet in slots]
    permuted = cipher.permute_digits(
        indexes, [len(alphabet) for _, alphabet in slots], tweak
    )
    characters = list(value)
    for (pos, alphabet), index in zip(slots, permuted):
        characters[pos] = alphabet[index]
    return "".join(characters)


def _luhn_check_digit(payload: list[int]) -> int:
    return (
        -(
            sum(sum(divmod(2 * digit, 10)) for digit in payload[::-2])
            + sum(payload[-2::-2])
        )
        % 10
    )


def _permute_card_number(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""
    network, *account, check_digit = _extract_digits(value)
    if _luhn_check_digit([network, *account]) != check_digit:
        return None
    payload = [
        network,
        *cipher.permute_digits(account, [10] * len(account), f"card {network}"),
    ]
    return _replace_digits(value, [*payload, _luhn_check_digit(payload)])


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02d}"


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(
        account, (digits, ascii_uppercase), cipher, f"iban {country}"
    )
    return country + _iban_check_digits(country, account) + account


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    """Permute among valid SSNs: no part is zero, and area numbers 666 and 900-999 are never issued."""
    area, group, serial = map(int, value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    ranks = [area - 1 - (area > 666), group - 1, serial - 1]
    area, group, serial = (
        rank + 1 for rank in cipher.permute_digits(ranks, [898, 99, 9999], "ssn")
    )
    return f"{area + (area >= 666):03d}-{group:02d}-{serial:04d}"


def _permute_north_american_phone(value: str, cipher: FeistelCipher) -> str:
    """Permute a phone number. Area and exchange codes with a valid first digit (2-9) keep a valid first digit."""
    phone_digits = _extract_digits(value)
    prefix = phone_digits[:-10]
    number = phone_digits[-10:]
    domains = [range(10)] * 10
    for pos in (0, 3):
        domains[pos] = range(2, 10) if number[pos] >= 2 else range(2)
    ranks = [domain.index(digit) for domain, digit in zip(domains, number)]
    permuted = cipher.permute_digits(ranks, list(map(len, domains)), "phone")
    return _replace_digits(
        value, prefix + [domain[rank] for domain, rank in zip(domains, permuted)]
    )


def _permute_international_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving the first two digits, which identify the country or region."""
    phone_digits = _extract_digits(value)
    if not 8 <= len(phone_digits) <= 15:
        return None
    region = phone_digits[:2]
    number = phone_digits[2:]
    return _replace_digits(
        value,
        region + cipher.permute_digits(number, [10] * len(number), f"phone {region}"),
    )


def _permute_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    domains = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(int(octet) not in domain for octet, domain in zip(octets, domains)):
        return None
    ranks = [domain.index(int(octet)) for octet, domain in zip(octets, domains)]
    permuted = cipher.permute_digits(ranks, list(map(len, domains)), "ip")
    return ".".join(str(domain[rank]) for domain, rank in zip(domains, permuted))


def _parse_date_fields(fields: dict[str, str]) -> date | None:
    month = (
        MONTHS.index(fields["name"]) + 1 if "name" in fields else int(fields["month"])
    )
    try:
        day = date(
            int(fields["year"]), month, int(fields.get("day") or fields["plain_day"])
        )
    except ValueError:
        return None
    return day if FIRST_DAY <= day <= LAST_DAY else None


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date. Slash-separated dates are parsed month first if valid; all-numeric output is zero-padded."""
    for pattern in _DATE_PATTERNS:
        if (match := pattern.fullmatch(value)) and (
            day := _parse_date_fields(match.groupdict())
        ):
            rank = cipher.permute(
                (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
            )
            day = date.fromordinal(FIRST_DAY.toordinal() + rank)
            replacements = {"year": day.year, "month": f"{day:%m}", "day": f"{day:%d}"}
            replacements |= {"name": MONTHS[day.month - 1], "plain_day": day.day}
            for field in sorted(match.groupdict(), key=match.start, reverse=True):
                value = f"{value[: match.start(field)]}{replacements[field]}{value[match.end(field) :]}"
            return value
    return None


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving the TLD. Addresses that share a domain still share one afterwards."""
    mailbox, domain = value.lower().split("@")
    host, tld = domain.rsplit(".", 1)
    alphabets = (digits, ascii_lowercase)
    permuted_host = _permute_characters(host, alphabets, cipher, "host")
    # Use a per-domain tweak for the mailbox. Sorting the hosts gives the same tweak for encryption and decryption.
    tweak = f"mailbox {sorted([host, permuted_host])}"
    address = f"{_permute_characters(mailbox, alphabets, cipher, tweak)}@{permuted_host}.{tld}"
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, address)
    )


def _permute_access_key(value: str, cipher: FeistelCipher) -> str:
    return value[:4] + _permute_characters(
        value[4:], (ascii_uppercase + "234567", "0189"), cipher, "access key"
    )


def _permute_credential(value: str, cipher: FeistelCipher) -> str:
    """Permute a credential, preserving its label. Hexadecimal values stay hexadecimal."""
    label = re.match(r"[^=:]*.", value)[0]
    alphabets = (
        digits,
        ascii_lowercase[:6],
        ascii_lowercase[6:],
        ascii_uppercase[:6],
        ascii_uppercase[6:],
    )
    return label + _permute_characters(
        value[len(label) :], alphabets, cipher, "credential"
    )


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    permute: Callable[[str, FeistelCipher], str | None]


_ANY_DATE_PATTERN = "|".join(
    re.sub(r"\?P<\w+>", "?:", regex.pattern) for regex in _DATE_PATTERNS
)
_CREDENTIAL_LABEL_PATTERN = r"(?i:password|passwd|secret|token|api[_-]?key)"

# Order matters: if several formats match at the same position, the first that passes validation is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "credential",
        _CREDENTIAL_LABEL_PATTERN + r"""(?:=|["']? ?[=:] ?["'])[\w+/-]{6,1024}""",
        _permute_credential,
    ),
    PiiFormat(
        "credential",
        _CREDENTIAL_LABEL_PATTERN + r" ?[=:] ?(?=[A-Za-z_+/-]{0,64}\d)[\w+/-]{6,1024}",
        _permute_credential,
    ),
    PiiFormat("credential", r"A[KS]IA[A-Z0-9]{16}", _permute_access_key),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _permute_iban,
    ),
    PiiFormat(
        "iban", r"[A-Z]{2}\d\d [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?", _permute_iban
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _permute_card_number,
    ),
    # National card networks issue 16-digit numbers that start with 8 or 9.
    PiiFormat("card", r"[89]\d{15}|[89]\d{3}(?:[ -]\d{4}){3}", _permute_card_number),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+1 ?\d{3} ?\d{3}[ -]?\d{4}|[2-9]\d\d [2-9]\d\d[ -]\d{4}",
        _permute_north_american_phone,
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _permute_international_phone),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiFormat(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ip_address
    ),
    PiiFormat("date", _ANY_DATE_PATTERN, _permute_date),
)
