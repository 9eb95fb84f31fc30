"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each kind of PII is parsed into a few bounded integers, which are permuted by a keyed Feistel network. A pseudonym is
therefore a valid value of the same kind and format, equal values map to the same pseudonym across documents, and
distinct values never collide. No lookup table or shuffle is needed.
"""

import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.feistel import bind_once, permute

_DIGITS = (string.digits,)
_ALPHANUMERIC = (string.digits, string.ascii_lowercase)
# Lowercase Latin-1, Latin Extended-A, Greek and Cyrillic letters that round-trip through uppercase.
_FURTHER_LETTERS = tuple(
    "".join(
        letter
        for letter in map(chr, code_points)
        if letter.upper() != letter == letter.upper().lower()
    )
    for code_points in (
        range(0xE0, 0xFF),
        range(0x100, 0x180),
        range(0x3AC, 0x3CF),
        range(0x430, 0x460),
    )
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_MAILBOX_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
# Prefixes that precede the secret in common access keys and in password settings.
_KEY_PREFIX_PATTERN = (
    "(?:A[KS]IA(?=[0-9A-Z]{16})|AIza|gh[pousr]_|[rs]k_(?:live|test)_|xox[abps]-)"
)
_PASSWORD_LABEL_PATTERN = """(?i:password|passwd|pwd) ?= ?["']?"""
# Every kind of PII contains one of these, so text without a match can skip the full regex search.
_PII_PREFILTER_PATTERN = f"[0-9@=]|{_KEY_PREFIX_PATTERN}"

# Date formats in order of precedence: 03/04/2020 is parsed as March 4.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_FACTORS = (17, 4297)
_YEAR_PATTERN = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class _PiiFormat:
    """The detection regex for one kind of PII and its keyed pseudonym function, which returns null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, str], Column]


def pseudonymize_text(
    text: Column, key: str, kinds: Collection[str] | None = None
) -> Column:
    """Return a struct of the pseudonymized ``text`` and ``replaced``, an array of ``kind, pseudonym`` structs.

    ``kinds`` selects from ``PII_KINDS`` and defaults to all of them. Pseudonyms can be reversed by anyone who has
    ``key`` or can read the query plan, which contains keys derived from it.
    """
    if not key or (kinds is not None and (not kinds or set(kinds) - set(PII_KINDS))):
        raise ValueError(f"give a key, and kinds among {', '.join(PII_KINDS)}")
    formats = {
        kind: fmt
        for kind, fmt in _PII_FORMATS.items()
        if kinds is None or kind in kinds
    }
    alternation = "|".join(fmt.pattern for fmt in formats.values())
    pattern = rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{alternation})(?![0-9A-Za-z])(?!\.\d)"

    def build_replacement(value: Column) -> Column:
        attempts = []
        for kind, fmt in formats.items():
            derived_key = hashlib.sha256(f"{kind}|{key}".encode()).hexdigest()
            pseudonym = F.when(
                value.rlike(f"^(?:{fmt.pattern})$"), fmt.pseudonym(value, derived_key)
            )
            attempts.append(
                F.struct(F.lit(kind).alias("kind"), pseudonym.alias("pseudonym"))
            )
        return F.get(
            F.filter(F.array(*attempts), lambda attempt: attempt.pseudonym.isNotNull()),
            0,
        )

    def apply_replacements(values: Column, replacements: Column) -> Column:
        output_values = F.zip_with(
            values,
            replacements,
            lambda value, replacement: F.coalesce(replacement.pseudonym, value),
        )
        parts = F.zip_with(
            F.split(text, pattern),
            output_values,
            lambda prefix, value: F.concat_ws("", prefix, value),
        )
        result = F.when(F.size(values) > 0, F.array_join(parts, "")).otherwise(text)
        return F.struct(
            result.alias("text"),
            F.filter(replacements, lambda replacement: replacement.isNotNull()).alias(
                "replaced"
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    candidates = F.when(text.rlike(_PII_PREFILTER_PATTERN), matches).otherwise(
        F.array()
    )
    return bind_once(
        candidates,
        lambda values: bind_once(
            F.transform(values, build_replacement),
            lambda replacements: apply_replacements(values, replacements),
        ),
    )


def pseudonymize(
    docs_df: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Pseudonymize each document and return ``doc_id, text, replaced``; see ``pseudonymize_text``.

    Null text stays null. Text of any length with no valid PII, including empty text, is unchanged, and duplicate rows
    get identical results. If several kinds match at the same position, the first in ``PII_KINDS`` takes precedence.
    """
    result = pseudonymize_text(F.col("text"), key, kinds)
    return docs_df.select("doc_id", F.inline(F.array(result)))


def _extract_integers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _permute_within_alphabets(
    value: Column, alphabets: Sequence[str], key: str
) -> Column:
    """Permute each character within its own alphabet, preserving case and any characters outside ``alphabets``."""
    alphabet_array = F.lit(list(alphabets))
    char_pattern = f"[{''.join(alphabets)}{''.join(alphabets).upper()}]"

    def attach_alphabet(character: Column) -> Column:
        alphabet = F.filter(
            alphabet_array, lambda letters: F.contains(letters, F.lower(character))
        )[0]
        return F.struct(character.alias("character"), alphabet.alias("alphabet"))

    def decode_character(symbol: Column, index: Column) -> Column:
        new_char = F.substring(symbol.alphabet, index.cast("int") + 1, 1)
        return F.when(
            symbol.character == F.lower(symbol.character), new_char
        ).otherwise(F.upper(new_char))

    def replace_characters(symbols: Column) -> Column:
        fields = F.transform(
            symbols,
            lambda symbol: F.position(F.lower(symbol.character), symbol.alphabet) - 1,
        )
        radices = F.transform(symbols, lambda symbol: F.length(symbol.alphabet))
        new_chars = F.zip_with(symbols, permute(fields, radices, key), decode_character)
        return F.array_join(
            F.zip_with(
                F.split(value, char_pattern),
                new_chars,
                lambda prefix, char: F.concat_ws("", prefix, char),
            ),
            "",
        )

    return bind_once(
        F.transform(
            F.regexp_extract_all(value, F.lit(char_pattern), 0), attach_alphabet
        ),
        replace_characters,
    )


def _luhn_remainder(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(_extract_integers(value, r"\d")), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _permute_preserving_luhn(value: Column, key: str) -> Column:
    """Permute the middle digits, keeping the first (card network) and setting the last to preserve the checksum."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_remainder(value) - _luhn_remainder(F.concat(payload, F.lit("0"))),
            F.lit(10),
        )
        return F.concat(payload, check_digit.cast("string"))

    middle_digits = _permute_within_alphabets(
        F.substring(value, 2, F.length(value) - 2), _DIGITS, key
    )
    return bind_once(
        F.concat(F.substring(value, 1, 1), middle_digits), append_check_digit
    )


def _pseudonymize_card(value: Column, key: str) -> Column:
    return F.when(_luhn_remainder(value) == 0, _permute_preserving_luhn(value, key))


def _pseudonymize_account(value: Column, key: str) -> Column:
    """Pseudonymize a 16-digit value that fails the Luhn check: an account number or a mistyped card number."""
    return F.when(_luhn_remainder(value) != 0, _permute_preserving_luhn(value, key))


def _iban_remainder(account: Column, country: Column, check_digits: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        return (
            acc * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    return F.aggregate(
        F.regexp_extract_all(F.concat(account, country, check_digits), F.lit(r"\w"), 0),
        F.lit(0),
        update_remainder,
    )


def _pseudonymize_iban(value: Column, key: str) -> Column:
    country = F.substring(value, 1, 2)
    check_digits = F.substring(value, 3, 2)
    account = F.substr(value, F.lit(5))

    def format_iban(new_account: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country,
            98 - _iban_remainder(new_account, country, F.lit("00")),
            new_account,
        )

    is_valid = (
        _iban_remainder(account, country, check_digits) == 1
    ) & check_digits.between("02", "98")
    return F.when(
        is_valid,
        bind_once(_permute_within_alphabets(account, _ALPHANUMERIC, key), format_iban),
    )


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (
        F.substring(value, start, length).cast("int")
        for start, length in ((1, 3), (5, 2), (8, 4))
    )

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    fields = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(
        is_valid, bind_once(permute(fields, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """Permute the last ten digits, never the one after ``+``, so pseudonyms match with or without a country code."""
    national_number = F.regexp_extract(value, r"(?<!\+)(?:\d\D*){1,10}$", 0)
    return F.concat(
        F.left(value, F.length(value) - F.length(national_number)),
        _permute_within_alphabets(national_number, _DIGITS, key),
    )


def _pseudonymize_ip_address(value: Column, key: str) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    fields = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    new_octets = F.zip_with(
        permute(fields, radices, key),
        lower_bounds,
        lambda field, low: (field + low).cast("string"),
    )
    return F.array_join(new_octets, ".")


def _pseudonymize_date(value: Column, key: str) -> Column:
    """Map a valid date in 1900-2099 to another date in that range, consistently across date formats."""

    def permute_date(parsed_dates: Column) -> Column:
        format_index = (
            F.array_position(
                F.transform(parsed_dates, lambda parsed: parsed.isNotNull()), True
            ).cast("int")
            - 1
        )
        day_offset = F.datediff(parsed_dates[format_index], F.lit(_FIRST_DAY))
        fields = F.array(
            F.floor(day_offset / _DAY_FACTORS[1]), day_offset % _DAY_FACTORS[1]
        )

        def format_date(permuted: Column) -> Column:
            new_date = F.date_add(
                F.lit(_FIRST_DAY),
                (permuted[0] * _DAY_FACTORS[1] + permuted[1]).cast("int"),
            )
            return F.array(*(F.date_format(new_date, fmt) for fmt in _DATE_FORMATS))[
                format_index
            ]

        return F.when(
            format_index >= 0,
            bind_once(permute(fields, F.lit(list(_DAY_FACTORS)), key), format_date),
        )

    return bind_once(
        F.array(*(F.try_to_date(value, fmt) for fmt in _DATE_FORMATS)), permute_date
    )


def _pseudonymize_email(value: Column, key: str) -> Column:
    """Permute the local part. The domain and letters outside the Latin, Greek and Cyrillic alphabets are unchanged."""
    local_part = _permute_within_alphabets(
        F.substring_index(value, "@", 1), (*_ALPHANUMERIC, *_FURTHER_LETTERS), key
    )
    return F.concat(local_part, F.lit("@"), F.substring_index(value, "@", -1))


def _pseudonymize_hex_secret(value: Column, key: str) -> Column:
    is_uppercase = value != F.lower(value)
    permuted = _permute_within_alphabets(F.lower(value), ("0123456789abcdef",), key)
    return bind_once(
        permuted, lambda digits: F.when(is_uppercase, F.upper(digits)).otherwise(digits)
    )


def _build_secret_format(prefix_pattern: str, secret_pattern: str) -> _PiiFormat:
    """Build the format for a secret identified by its prefix. The prefix is left unchanged."""

    def pseudonymize_secret(value: Column, key: str) -> Column:
        prefix, secret = (
            F.regexp_extract(value, f"(?s)^({prefix_pattern})(.*)", group)
            for group in (1, 2)
        )
        return F.concat(prefix, _permute_within_alphabets(secret, _ALPHANUMERIC, key))

    return _PiiFormat(prefix_pattern + secret_pattern, pseudonymize_secret)


_PII_FORMATS = {
    "password": _build_secret_format(
        _PASSWORD_LABEL_PATTERN, r"""[^\s"']{3,}[0-9A-Za-z]"""
    ),
    "access_key": _build_secret_format(_KEY_PREFIX_PATTERN, r"[\w-]{16,}+"),
    "email": _PiiFormat(
        rf"(?<!{_MAILBOX_CHAR_PATTERN}){_MAILBOX_CHAR_PATTERN}++@(?:[\p{{L}}\p{{N}}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,63}}",
        _pseudonymize_email,
    ),
    "hex_secret": _PiiFormat(
        r"(?=[a-fA-F]{0,127}\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})",
        _pseudonymize_hex_secret,
    ),
    "iban": _PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?(?<![A-Z]{2}))",
        _pseudonymize_iban,
    ),
    "card": _PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "account": _PiiFormat(r"\d{16}", _pseudonymize_account),
    "social_security": _PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": _PiiFormat(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymize_ip_address
    ),
    "phone": _PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ -]?\d){10}|\+[2-9](?:[ ().-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "date": _PiiFormat(
        rf"{_YEAR_PATTERN}[-/]\d\d[-/]\d\d|\d\d?[./]\d\d?[./]{_YEAR_PATTERN}|{_MONTH_PATTERN} \d\d?, {_YEAR_PATTERN}|\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}",
        _pseudonymize_date,
    ),
}
PII_KINDS = tuple(_PII_FORMATS)
