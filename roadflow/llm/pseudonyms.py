"""Replace PII with format-preserving pseudonyms, using only native Spark expressions.

Each value that passes validation is mapped through a keyed permutation of its format's valid
values. A card number maps to a card number with a correct check digit, and a date maps to a date.
The mapping is deterministic and one-to-one across all documents, and needs no lookup table or
shuffle. Anyone with the key can restore the original text.

Names and street addresses have no fixed format and are not detected.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.feistel import Cipher, bind


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# Adds accented Latin and Cyrillic letters. Letters from other scripts are left unchanged.
_EMAIL_ALPHABETS = (*_ALPHANUMERIC, *map(_letters_in_range, "ßÀаА", "ÿÞяЯ"))
# Keep a-f separate from the other letters so that hexadecimal values stay hexadecimal.
_SECRET_ALPHABETS = (string.digits, *map(_letters_in_range, "agAG", "fzFZ"))

_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
    r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?"""
)
# Documented prefixes of widely used access keys.
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\.\d)"
_FIRST_DAY, _LAST_DAY = "1900-01-01", "2099-12-31"
# Factors of 73,049, the number of days from _FIRST_DAY to _LAST_DAY inclusive.
_DAY_RADICES = (17, 4297)


def _make_keep_prefix_rule(
    prefix: str, alphabets: tuple[str, ...]
) -> Callable[[Column, Cipher], Column]:
    """Build a rule that preserves the leading match of the regex `prefix` and encrypts the rest."""

    def replace(value: Column, cipher: Cipher) -> Column:
        suffix = cipher.scramble(F.regexp_replace(value, f"^{prefix}", ""), alphabets)
        return F.concat(F.regexp_extract(value, f"^{prefix}", 0), suffix)

    return replace


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _restore_separators(value: Column, compact: Column) -> Column:
    """Insert the spaces and punctuation of `value` into `compact` at their original positions."""

    def apply_format(symbols: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            symbol = F.substring(
                symbols, F.length(_strip_separators(F.left(value, index + 1))), 1
            )
            return F.when(char.rlike("[0-9A-Z]"), symbol).otherwise(char)

        return F.array_join(F.transform(F.split(value, ""), replace_char), "")

    return bind(compact, apply_format)


def _pseudonymise_labelled_secret(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a secret containing `=` or a digit. A plain word after a colon counts as prose."""
    return F.when(
        value.rlike(r"[=\d]"),
        _make_keep_prefix_rule(_SECRET_LABEL, _SECRET_ALPHABETS)(value, cipher),
    )


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an email address, keeping its TLD. Addresses that share a domain still do."""
    local_part, host, tld = (
        F.regexp_extract(value, r"(.+)(@.+)(\..+)", group) for group in (1, 2, 3)
    )
    host_cipher = cipher.tweaked(F.lit("host"))
    return F.concat(
        cipher.scramble(local_part, _EMAIL_ALPHABETS),
        host_cipher.scramble(host, _EMAIL_ALPHABETS),
        tld,
    )


def _luhn_check_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 0, F.translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    weighted = F.transform(F.split(F.reverse(payload), ""), apply_weight)
    total = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit.cast("int"))
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a card number, keeping the network digit and recomputing the Luhn check digit."""
    network, account, check_digit = (
        F.regexp_extract(_strip_separators(value), r"(\d)(\d+)(\d)", group)
        for group in (1, 2, 3)
    )
    payload = F.concat(network, cipher.tweaked(network).scramble(account, _DIGITS))
    card_number = bind(
        payload, lambda digits: F.concat(digits, _luhn_check_digit(digits))
    )
    return F.when(
        _luhn_check_digit(F.concat(network, account)) == check_digit,
        _restore_separators(value, card_number),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        appended = F.concat(remainder.cast("string"), F.conv(char, 36, 10))
        return appended.cast("int") % 97

    chars = F.split(F.concat(account, country, F.lit("00")), "")
    return F.format_string("%02d", 98 - F.aggregate(chars, F.lit(0), update_remainder))


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IBAN, keeping the country code and recomputing the two mod-97 check digits."""
    country, check_digits, account = (
        F.regexp_extract(_strip_separators(value), "(..)(..)(.+)", group)
        for group in (1, 2, 3)
    )
    encrypted = cipher.tweaked(country).scramble(account, _ALPHANUMERIC)
    iban = bind(
        encrypted,
        lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
    )
    return F.when(
        _iban_check_digits(country, account) == check_digits,
        _restore_separators(value, iban),
    )


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a valid SSN: area 001-899 excluding 666, with a non-zero group and serial."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, bind(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
    octets = F.split(value, r"\.")
    min_by_length = F.lit([0, 0, 10, 100])
    radix_by_length = F.lit([0, 10, 90, 156])
    digits = F.transform(
        octets, lambda octet: octet.cast("int") - min_by_length[F.length(octet)]
    )
    permuted = cipher.permute(
        digits, F.transform(octets, lambda octet: radix_by_length[F.length(octet)])
    )
    new_octets = F.zip_with(
        permuted, octets, lambda digit, octet: digit + min_by_length[F.length(octet)]
    )
    return F.array_join(new_octets.cast("array<string>"), ".")


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a phone number, keeping the first digit after `+`, which gives the world region."""
    region = F.regexp_extract(value, r"^\+(\d)", 1)
    number = cipher.scramble(
        _strip_separators(F.regexp_replace(value, r"^\+\d", "")), _DIGITS
    )
    return _restore_separators(value, F.concat(region, number))


def _make_date_rule(to_iso: str, from_iso: str) -> Callable[[Column, Cipher], Column]:
    """Build a rule for one date format. A date maps to the same pseudonym in every format."""
    date_pattern = r"(\d+)\D(\d+)\D(\d+)"

    def replace(value: Column, cipher: Cipher) -> Column:
        min_date = F.lit(_FIRST_DAY).cast("date")
        max_date = F.lit(_LAST_DAY).cast("date")
        date = F.regexp_replace(value, date_pattern, to_iso).try_cast("date")
        day_offset = F.datediff(date, min_date)
        radix = _DAY_RADICES[1]
        digits = cipher.permute(
            F.array(F.floor(day_offset / radix), day_offset % radix),
            F.lit([*_DAY_RADICES]),
        )
        new_date = bind(
            digits,
            lambda pair: F.date_add(min_date, (pair[0] * radix + pair[1]).cast("int")),
        )
        formatted = F.regexp_replace(new_date.cast("string"), date_pattern, from_iso)
        return F.when(date.between(min_date, max_date), formatted)

    return replace


class PiiFormat(NamedTuple):
    """The regex for a `kind` of PII and its replacement rule, which returns null if invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]


# When two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "secret",
        rf"{_SECRET_LABEL}[\w+/~.-]{{5,}}[\w+/~-](?![\w.+-]*@)",
        _pseudonymise_labelled_secret,
    ),
    PiiFormat(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,}}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        rf"{_KEY_PREFIX}[A-Za-z0-9-]{{16,}}",
        _make_keep_prefix_rule(_KEY_PREFIX, _SECRET_ALPHABETS),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _pseudonymise_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymise_ip_address
    ),
    PiiFormat(
        "phone", f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}", _pseudonymise_phone
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_rule("$1-$2-$3", "$1-$2-$3")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_rule("$3-$1-$2", "$2/$3/$1")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_rule("$3-$2-$1", "$3.$2.$1")),
)

# A match must not be part of a longer word or number, but an ISO timestamp's time may follow it.
_BEFORE = r"(?<![A-Za-z\d])"
_AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"
_PII_PATTERN = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)}){_AFTER}"


def _build_replacement(value: Column, cipher: Cipher) -> Column:
    """Return a struct of the matched value's `kind` and `pseudonym`."""
    branches = []
    for kind, pattern, replace in PII_FORMATS:
        pseudonym = replace(value, cipher.tweaked(F.lit(kind)))
        replacement = F.struct(F.lit(kind).alias("kind"), pseudonym.alias("pseudonym"))
        branches.append(F.when(value.rlike(f"^(?:{pattern})$"), replacement))
    return F.coalesce(*branches)


def _replace_pii(text: Column, cipher: Cipher) -> Column:
    """Return a struct of the rewritten `text` and the `kinds` of the replaced values."""

    def build_result(matches: Column, replacements: Column) -> Column:
        new_values = F.zip_with(
            replacements, matches, lambda new, old: F.coalesce(new.pseudonym, old)
        )
        interleaved = F.zip_with(
            F.split(text, _PII_PATTERN), new_values, lambda a, b: F.concat_ws("", a, b)
        )
        return F.struct(
            F.when(F.size(matches) > 0, F.array_join(interleaved, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda new: new.pseudonym.isNotNull()).kind.alias(
                "kinds"
            ),
        )

    def replace_all(matches: Column) -> Column:
        replacements = F.transform(
            matches, lambda value: _build_replacement(value, cipher)
        )
        return bind(replacements, lambda bound: build_result(matches, bound))

    return bind(F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0), replace_all)


def _make_cipher(key: str, inverse: bool = False) -> Cipher:
    if not key:
        raise ValueError("the key must not be empty")
    return Cipher(F.lit(key), inverse)


def pseudonymise_text(column: str, key: str) -> Column:
    """Replace the PII in a text column with pseudonyms.

    Character counts are preserved. Values that fail validation and null or empty texts are left
    unchanged. The key appears in the query plan, so treat Spark's logs as being equally sensitive.
    """
    return _replace_pii(F.col(column), _make_cipher(key)).text


def depseudonymise_text(column: str, key: str) -> Column:
    """Restore the original text from the output of `pseudonymise_text`, given the same key."""
    return _replace_pii(F.col(column), _make_cipher(key, inverse=True)).text


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymise `text` and list the kind of each replaced value in `pii_kinds`.

    Rows are processed independently, so duplicates are kept and empty input gives empty output. A
    null text gets an empty `pii_kinds`. Other columns pass through, but an existing `pii_kinds`
    column is overwritten.
    """
    replaced_df = documents.withColumn(
        "pii_kinds", _replace_pii(F.col("text"), _make_cipher(key))
    )
    kinds = F.coalesce("pii_kinds.kinds", F.array())
    return replaced_df.withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": kinds}
    )
