"""PII formats: how each is detected, validated, encoded as symbols and formatted back into text."""

from __future__ import annotations

import datetime
import functools
import itertools
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate ``separators[0], values[0], separators[1], ...`` into one string."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("bigint").alias("value"), F.lit(radix).cast("bigint").alias("radix")
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, r"\d"), digits)


def _to_decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _symbol(digit, 10))


@dataclass(frozen=True)
class PiiFormat:
    """A text format for PII. Values must contain a digit or ``@``. Formats of the same ``kind`` share pseudonyms."""

    kind: str
    pattern: str

    def accepts(self, value: Column) -> Column:
        return F.when(value.rlike(f"^(?:{self.pattern})$"), self.is_valid(value))

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def symbols(self, value: Column) -> Column:
        """Encode the part to permute as ``array<struct<value, radix>>``.

        Every symbol list that passes :meth:`admits` must format to a valid value.
        """
        raise NotImplementedError

    def admits(self, symbol_values: Column) -> Column | None:
        """Check that these symbols round-trip through formatting and parsing. Return None if all symbols do."""
        return None

    def spell(self, value: Column, symbol_values: Column) -> Column:
        """Return ``value`` with its symbols replaced by ``symbol_values``."""
        raise NotImplementedError


class CardNumber(PiiFormat):
    """Preserves the first digit, which identifies the card network, and recomputes the Luhn check digit."""

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_numbers(value)) % 10 == 0

    def symbols(self, value: Column) -> Column:
        return let(
            _extract_numbers(value),
            lambda digits: _to_decimal_symbols(F.slice(digits, 2, F.size(digits) - 2)),
        )

    def spell(self, value: Column, symbol_values: Column) -> Column:
        payload = F.concat(F.slice(_extract_numbers(value), 1, 1), symbol_values)
        check_digit = F.pmod(-self._luhn_sum(F.concat(payload, F.array(F.lit(0)))), 10)
        return _replace_digits(value, F.concat(payload, F.array(check_digit)))

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        terms = F.transform(
            F.reverse(digits),
            lambda d, i: F.when((i % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d),
        )
        return F.aggregate(
            terms, F.lit(0).cast("bigint"), lambda total, term: total + term
        )


class BankAccount(PiiFormat):
    """An IBAN. Preserves the country code and all letters, and recomputes the check digits."""

    def is_valid(self, value: Column) -> Column:
        return self._check_digits(value) == F.substring(value, 3, 2)

    def symbols(self, value: Column) -> Column:
        return _to_decimal_symbols(_extract_numbers(F.substr(value, F.lit(5))))

    def spell(self, value: Column, symbol_values: Column) -> Column:
        zeroed_checksum_iban = _replace_digits(
            value, F.concat(F.array(F.lit(0), F.lit(0)), symbol_values)
        )
        return let(
            zeroed_checksum_iban,
            lambda iban: F.overlay(iban, self._check_digits(iban), 3),
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rearranged = F.concat(
            F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00")
        )
        remainder = F.aggregate(
            F.regexp_extract_all(rearranged, F.lit(r"\w"), 0),
            F.lit(0),
            lambda acc, char: F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast(
                "int"
            )
            % 97,
        )
        return F.format_string("%02d", 98 - remainder)


class PhoneNumber(PiiFormat):
    """Permutes the last ten digits, so a number maps to the same digits with or without its country code."""

    def symbols(self, value: Column) -> Column:
        return _to_decimal_symbols(
            F.slice(_extract_numbers(value), self._n_kept(value) + 1, 10)
        )

    def spell(self, value: Column, symbol_values: Column) -> Column:
        return _replace_digits(
            value,
            F.concat(
                F.slice(_extract_numbers(value), 1, self._n_kept(value)), symbol_values
            ),
        )

    @staticmethod
    def _n_kept(value: Column) -> Column:
        return F.greatest(
            F.size(_extract_numbers(value)) - 10, value.startswith("+").cast("int")
        )


class SocialSecurityNumber(PiiFormat):
    """Permutes within the valid SSN range: areas 001 to 899 except 666, and no all-zero component."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    def symbols(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
        area -= (area > 666).cast("int")
        return F.array(
            _symbol(area - 1, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
        )

    def spell(self, value: Column, symbol_values: Column) -> Column:
        area = symbol_values[0] + 1 + (symbol_values[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, symbol_values[1] + 1, symbol_values[2] + 1
        )


class NetworkAddress(PiiFormat):
    """An IPv4 address. Each octet keeps its number of digits."""

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_extract_numbers(value, r"\d+")) <= 255

    def symbols(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            return _symbol(
                octet - self._least(octet),
                F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
            )

        return F.transform(_extract_numbers(value, r"\d+"), encode_octet)

    def spell(self, value: Column, symbol_values: Column) -> Column:
        def decode_octet(original: Column, offset: Column) -> Column:
            return F.lpad(
                (self._least(original.cast("int")) + offset).cast("string"),
                F.length(original),
                "0",
            )

        return F.array_join(
            F.zip_with(F.split(value, r"\."), symbol_values, decode_octet), "."
        )

    @staticmethod
    def _least(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


class EmailAddress(PiiFormat):
    """Permutes the letters and digits of the local part, each within its own alphabet. Preserves the domain."""

    PERMUTED = r"[\p{L}\p{Nd}]"

    def symbols(self, value: Column) -> Column:
        def encode_char(char: Column) -> Column:
            return let(
                _alphabet_bounds(char),
                lambda bounds: _symbol(
                    F.ascii(char) - bounds[0], bounds[1] - bounds[0]
                ),
            )

        return F.transform(self._characters(value), encode_char)

    def spell(self, value: Column, symbol_values: Column) -> Column:
        def decode_char(original: Column, offset: Column) -> Column:
            return F.format_string(
                "%c", (_alphabet_bounds(original)[0] + offset).cast("int")
            )

        separators = F.split(F.substring_index(value, "@", 1), self.PERMUTED)
        local_part = interleave(
            separators, F.zip_with(self._characters(value), symbol_values, decode_char)
        )
        return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))

    def _characters(self, value: Column) -> Column:
        return F.regexp_extract_all(
            F.substring_index(value, "@", 1), F.lit(self.PERMUTED), 0
        )


@functools.cache
def alphabet_bounds() -> list[int]:
    """Return the code point ranges of all alphabets as a flat list of ``[start, end)`` pairs.

    An alphabet is a contiguous run of digits, of same-case letters, or of letters with alternating case. The
    ranges are pinned to Unicode 3.2 so that pseudonyms stay stable across Unicode updates.
    """
    categories = map(unicodedata.ucd_3_2_0.category, map(chr, range(0x30000)))
    runs = [(cat, len(list(run))) for cat, run in itertools.groupby(categories)]
    labelled_runs = (
        (cat in ("Lu", "Ll", "Lo", "Nd") and (cat if n > 1 else "alternating"), n)
        for cat, n in runs
    )
    bounds, start = [], 0
    for label, group in itertools.groupby(labelled_runs, lambda run: run[0]):
        end = start + sum(n for _, n in group)
        bounds += [start, end] if label else []
        start = end
    return bounds


def _alphabet_bounds(char: Column) -> Column:
    """Return the ``[start, end)`` range of a character's alphabet, or a single-character range if it has none."""

    def find_range(bounds: list[int]) -> Column:
        table = F.expr(f"array({', '.join(map(str, bounds))})")
        index = F.size(F.filter(table, lambda bound: bound <= code))
        return let(
            index,
            lambda n: F.when(n % 2 == 1, F.slice(table, n, 2)).otherwise(
                F.array(code, code + 1)
            ),
        )

    code = F.ascii(char)
    return F.when(code < 128, find_range(alphabet_bounds()[:6])).otherwise(
        find_range(alphabet_bounds())
    )


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """A valid date from 1900 to 2099, parsed and formatted with the first matching pattern in ``layouts``.

    With ``is_fallback``, another format handles the dates that also parse with day and month swapped. This
    one then only receives, and only produces, dates after the 12th of a month.
    """

    layouts: tuple[str, ...] = ()
    is_fallback: bool = False

    FIRST_DAY = datetime.date(1900, 1, 1)
    # The radices multiply to 73,049, the number of days from 1900 through 2099.
    RADICES = (17, 4297)

    def is_valid(self, value: Column) -> Column:
        return self._day_number(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        high, low = self.RADICES
        return let(
            self._day_number(value),
            lambda n: F.array(_symbol(F.floor(n / low), high), _symbol(n % low, low)),
        )

    def admits(self, symbol_values: Column) -> Column | None:
        return F.dayofmonth(self._day(symbol_values)) > 12 if self.is_fallback else None

    def spell(self, value: Column, symbol_values: Column) -> Column:
        date = self._day(symbol_values)
        formatted = (
            F.when(self._read(value, fmt).isNotNull(), F.date_format(date, fmt))
            for fmt in self.layouts
        )
        return F.coalesce(*formatted)

    def _day(self, symbol_values: Column) -> Column:
        return F.date_add(
            F.lit(self.FIRST_DAY),
            (symbol_values[0] * self.RADICES[1] + symbol_values[1]).cast("int"),
        )

    def _day_number(self, value: Column) -> Column:
        return F.datediff(
            F.coalesce(*(self._read(value, fmt) for fmt in self.layouts)),
            F.lit(self.FIRST_DAY),
        )

    @staticmethod
    def _read(value: Column, fmt: str) -> Column:
        return F.try_to_timestamp(value, F.lit(fmt)).cast("date")


_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_EMAIL_LOCAL_CHAR = r"[\w\p{L}\p{M}\p{Nd}.%+-]"
_DOMAIN_LABEL = r"[A-Za-z0-9\p{L}\p{M}-]++"

# Country codes by IBAN length. IBANs from other countries are matched by a generic pattern.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN = "|".join(
    rf"(?:{'|'.join(codes.split())})(?: ?[A-Z0-9]){{{n - 2}}}"
    for n, codes in IBAN_COUNTRIES.items()
)


def build_standard_formats(day_first: bool = False) -> tuple[PiiFormat, ...]:
    """Build the standard PII formats in match priority order. ``day_first`` controls how 05/01/1980 is parsed.

    Slash dates that only parse in the opposite day/month order are permuted among themselves. This prevents
    collisions, but two in five of them get a pseudonym inconsistent with other formats of the same date.
    """
    slash_date = rf"\d\d?/\d\d?/{_YEAR}"
    slash_layouts = [("MM/dd/yyyy", "M/d/yyyy"), ("dd/MM/yyyy", "d/M/yyyy")]
    generic_iban = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    return (
        EmailAddress(
            "email",
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}",
        ),
        BankAccount("iban", rf"(?=[A-Z][A-Z]\d\d)(?:{_IBAN}|{generic_iban})"),
        CardNumber(
            "card", r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
        NetworkAddress("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}"),
        PhoneNumber(
            "phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        PhoneNumber("phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![-/]\d)"),
        CalendarDate(
            "date",
            rf"{_YEAR}-\d\d-\d\d|\d\d?(?:\.\d\d?\.| {_MONTH} ){_YEAR}|(?=[A-S]){_MONTH} \d\d?, {_YEAR}",
            ("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "d MMMM yyyy", "MMMM d, yyyy"),
        ),
        CalendarDate("date", slash_date, slash_layouts[day_first]),
        CalendarDate(
            "date", slash_date, slash_layouts[not day_first], is_fallback=True
        ),
    )


FORMATS = build_standard_formats()
