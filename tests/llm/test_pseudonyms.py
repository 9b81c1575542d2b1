import datetime
import hashlib
import ipaddress
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fogtrail.llm.personal_formats import build_standard_formats
from fogtrail.llm.pseudonyms import pseudonymize, pseudonymize_column
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    random_text,
)

# Synthetic values or published examples; none belongs to a real person.
PII_SAMPLES = {
    "card": "4111111111111111",
    "spaced card": "4111 1111 1111 1111",
    "short card": "3782-822463-10005",
    "phone": "+1 (415) 555-0132",
    "local phone": "415.555.0132",
    "foreign phone": "+44 20 7946 0958",
    "ssn": "123-45-6789",
    "address": "192.0.2.44",
    "email": "Jane.doe_42@example.com",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "date": "1987-03-05",
    "slashed date": "03/05/1987",
    "dotted date": "05.03.1987",
    "spelled date": "March 5, 1987",
}
NON_PII_TEXT = "4111111111111112, 666-45-6789, 192.0.2.256, 1987-02-30, GB83WEST12345698765432, v1.2.3.4.5, 3.14, a@b"


def pseudonymize_texts(spark, texts, key="key", undo=False):
    result_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", pseudonymize_column(F.col("text"), key, undo=undo)
    )
    return [text for _, text in sorted(result_df.collect())]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def feistel_encrypt(values, radices, pii_type, key="key"):
    values = list(values)
    for round_number in range(1, 11):
        seed = hashlib.sha256(
            f"{key}|{pii_type}|{round_number}|{radices}|{values[1 - round_number % 2 :: 2]}".encode()
        ).hexdigest()
        for position in range(round_number % 2, len(values), 2):
            shift = int(
                hashlib.sha256(f"{seed}|{position}".encode()).hexdigest()[:15], 16
            )
            values[position] = (values[position] + shift) % radices[position]
    return values


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def reference_encrypt_card(number):
    payload = number[0] + "".join(
        map(
            str,
            feistel_encrypt(map(int, number[1:-1]), [10] * (len(number) - 2), "card"),
        )
    )
    return next(
        payload + check_digit
        for check_digit in "0123456789"
        if passes_luhn(payload + check_digit)
    )


def reference_encrypt_date(date):
    epoch = datetime.datetime(1900, 1, 1)
    high, low = feistel_encrypt(divmod((date - epoch).days, 4297), [17, 4297], "date")
    return epoch + datetime.timedelta(high * 4297 + low)


def reference_encrypt_word(word):
    for date_format, min_day in (("%Y-%m-%d", 1), ("%m/%d/%Y", 1), ("%d/%m/%Y", 13)):
        try:
            date = reference_encrypt_date(datetime.datetime.strptime(word, date_format))
        except ValueError:
            continue
        while date.day < min_day:
            date = reference_encrypt_date(date)
        return date.strftime(date_format)
    local_part, at_sign, domain = word.partition("@")
    letters = (
        feistel_encrypt(
            (ord(letter) - ord("a") for letter in local_part),
            [26] * len(local_part),
            "email",
        )
        if at_sign
        else None
    )
    return (
        "".join(chr(ord("a") + letter) for letter in letters) + at_sign + domain
        if at_sign
        else word
    )


def reference_pseudonymize(words):
    """Pseudonymize card numbers in four-digit groups, dates and lowercase emails word by word, without regexes."""
    while words:
        number = "".join(words[:4])
        if (
            list(map(len, words[:4])) == [4] * 4
            and number.isdigit()
            and passes_luhn(number)
        ):
            yield from (
                reference_encrypt_card(number)[i : i + 4] for i in range(0, 16, 4)
            )
            words = words[4:]
        else:
            yield reference_encrypt_word(words[0])
            words = words[1:]


def test_pseudonyms_match_reference_implementation(spark):
    def make_random_phrase(randrange=random.Random(0).randrange):
        digit_groups = " ".join(
            str(randrange(1000, 10_000)) for _ in range(randrange(3, 12))
        )
        dates = (
            f"{randrange(1, 33):02d}/{randrange(1, 15):02d}/{randrange(1900, 2100)}",
            f"{randrange(1900, 2100)}-02-{randrange(20, 32)}",
        )
        return [digit_groups, *dates, f"{'anne'[: randrange(1, 5)]}@example.org"][
            randrange(4)
        ]

    texts = [
        " or ".join(make_random_phrase() for _ in range(n_phrases))
        for n_phrases in (1, 2, 3, 50, 500)
    ]
    assert pseudonymize_texts(spark, texts) == [
        " ".join(reference_pseudonymize(text.split())) for text in texts
    ]


def test_detects_pii_next_to_other_numbers_and_in_non_ascii_text(spark):
    card = PII_SAMPLES["spaced card"]
    iban = "BE68 5390 0754 7034"
    phone = "415-555-0132"
    emails = [
        "ann@müller.de",
        "Иван@example.com",
        "łucja.王伟@example.com",
        f"{'a1' * 8000}@example.com",
    ]
    texts = [
        card,
        iban,
        phone,
        f"order 2024 {card}, {iban} 100 EUR, tel_{phone}",
        *emails,
    ]
    actual = pseudonymize_texts(spark, texts)
    assert all(map(str.__ne__, actual, texts)) and list(map(len, actual)) == list(
        map(len, texts)
    )
    assert actual[3] == f"order 2024 {actual[0]}, {actual[1]} 100 EUR, tel_{actual[2]}"
    assert re.fullmatch("[a-z]{3}@müller.de", actual[4]) and re.fullmatch(
        "[Ѐ-Я][а-џ]{3}@example.com", actual[5]
    )
    assert pseudonymize_texts(spark, actual[4:], undo=True) == emails


def test_slash_dates_round_trip_without_collisions_in_either_day_month_order(spark):
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(n) for n in range(0, 73_049, 29)
    ]
    dates = sorted(
        {f"{day:%d/%m/%Y}" for day in days} | {f"{day:%m/%d/%Y}" for day in days}
    )
    for day_first in (False, True):
        formats = build_standard_formats(day_first)
        docs_df = create_documents_df(spark, [(1, " ".join(dates))])
        pseudonymized_df = docs_df.select(
            pseudonymize_column(F.col("text"), "k", formats).alias("new")
        )
        pseudonymized, restored = pseudonymized_df.select(
            "new", pseudonymize_column(F.col("new"), "k", formats, undo=True)
        ).first()
        assert (
            len(set(pseudonymized.split())) == len(dates) and restored.split() == dates
        )


def test_pseudonyms_change_values_but_preserve_format_validity_and_linkability(spark):
    pseudonyms = dict(zip(PII_SAMPLES, pseudonymize_texts(spark, PII_SAMPLES.values())))
    assert all(pseudonyms[name] != original for name, original in PII_SAMPLES.items())
    assert all(
        shape(pseudonyms[name]) == shape(original)
        for name, original in PII_SAMPLES.items()
        if name != "spelled date"
    )
    for card in (pseudonyms["card"], pseudonyms["short card"]):
        assert (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(card)[::-1])
            )
            % 10
            == 0
        )
    iban = pseudonyms["iban"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(pseudonyms["address"]) and pseudonyms["email"].endswith(
        "@example.com"
    )
    assert extract_digits(pseudonyms["spaced card"]) == pseudonyms[
        "card"
    ] and extract_digits(pseudonyms["phone"]) == "1" + extract_digits(
        pseudonyms["local phone"]
    )
    date = datetime.date.fromisoformat(pseudonyms["date"])
    expected_dates = [
        f"{date:%m/%d/%Y}",
        f"{date:%d.%m.%Y}",
        f"{date:%B} {date.day}, {date.year}",
    ]
    assert [
        pseudonyms[f"{name} date"] for name in ("slashed", "dotted", "spelled")
    ] == expected_dates


def test_pseudonymization_is_reversible_only_with_correct_key(spark):
    text = (
        f"{random_text(1, 20_000)} ({'; '.join(PII_SAMPLES.values())}). {NON_PII_TEXT}"
    )
    (pseudonymized,) = pseudonymize_texts(spark, [text])
    assert pseudonymized.endswith(NON_PII_TEXT) and not any(
        value in pseudonymized for value in PII_SAMPLES.values()
    )
    assert (
        pseudonymize_texts(spark, [pseudonymized], undo=True)
        == [text]
        != pseudonymize_texts(spark, [pseudonymized], "other key", undo=True)
    )


def test_timestamp_date_gets_same_pseudonym_as_plain_date(spark):
    date, timestamp, non_date = pseudonymize_texts(
        spark, ["1987-03-05", "1987-03-05T08:30:00Z", "1987-03-05TX"]
    )
    assert (
        date != "1987-03-05"
        and timestamp == f"{date}T08:30:00Z"
        and non_date == "1987-03-05TX"
    )


def test_pseudonymization_permutes_single_digit_ip_addresses(spark):
    ip_addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    permuted = pseudonymize_texts(spark, [" ".join(ip_addresses)])[0].split()
    assert (
        sorted(permuted) == ip_addresses
        and sum(map(str.__eq__, permuted, ip_addresses)) < 10
    )


def test_adjacent_values_are_pseudonymized_independently(spark):
    pairs = [(a, b) for a in PII_SAMPLES.values() for b in PII_SAMPLES.values()]
    pseudonyms = dict(
        zip(PII_SAMPLES.values(), pseudonymize_texts(spark, PII_SAMPLES.values()))
    )
    assert pseudonymize_texts(spark, map(" ".join, pairs)) == [
        f"{pseudonyms[a]} {pseudonyms[b]}" for a, b in pairs
    ]


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, capsys):
    result_df = pseudonymize(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, f"{PII_SAMPLES['ssn']}, {NON_PII_TEXT}")]
        ),
        "key",
    )
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows if not row.n_replaced) == Counter(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(rows)
    assert [row.n_replaced for row in rows if row.doc_id == 1] == [1]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
