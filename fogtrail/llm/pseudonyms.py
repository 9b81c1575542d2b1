"""Keyed, format-preserving pseudonymization of personal numbers, dates and addresses using only Spark built-ins.

Each value is encoded as a list of mixed-radix symbols and permuted by a Feistel network whose round function
is SHA-256 with a secret key. The permutation needs no lookup table and no shuffle: equal values get equal
pseudonyms in every document and every run, and distinct values of the same kind never collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.frames import unique_column_name
from fogtrail.llm.personal_formats import FORMATS, PiiFormat, let

FEISTEL_ROUNDS = 10

# If a format allows over half of all symbol lists, the probability of needing more steps is below 2 ** -128.
MAX_CYCLE_WALK_STEPS = 128

# Build the output text in parts of this size so that each append does not copy all previous output.
PART_BYTES = 4096


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add ``n_replaced``, the number of values replaced.

    A match that fails validation, such as a card number with a wrong check digit or 30 February, is left unchanged
    and does not hide a valid value that starts inside it. When valid values overlap, the first is replaced.

    Null and empty texts are unchanged, with ``n_replaced`` 0. Texts and values may be of any length. Rows are
    processed independently, so duplicate rows and null ids need no special handling. Other columns pass through;
    an existing ``n_replaced`` column is overwritten.

    The key appears as a literal in the query plan. Treat plans and event logs as secrets, or redact the key
    with ``spark.sql.redaction.string.regex``.
    """
    result_col = unique_column_name(documents, "rewritten")
    rewritten_df = documents.withColumn(
        result_col, _replace_pii(F.col("text"), key, formats, undo=False)
    )
    return rewritten_df.withColumns(
        {name: F.col(result_col)[name] for name in ("text", "n_replaced")}
    ).drop(result_col)


def pseudonymize_column(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS, undo: bool = False
) -> Column:
    """Pseudonymize each valid PII value in ``text``, or restore the originals if ``undo`` is set.

    A pseudonym may happen to form a valid card number with the preceding digits. If so, undo it in isolation.
    """
    return _replace_pii(text, key, formats, undo)["text"]


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], undo: bool
) -> Column:
    """Split the text before each candidate match and fold the segments into a ``text, n_replaced`` struct."""
    if not key:
        raise ValueError("pseudonyms need a key")

    def make_state(
        parts: Column, buffer: Column, n_covered: Column, n_replaced: Column
    ) -> Column:
        fields = dict(
            parts=parts, recent=buffer, n_covered=n_covered, n_replaced=n_replaced
        )
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def merge(acc: Column, candidate: Column) -> Column:
        def append_segment(replacement: Column) -> Column:
            n_covered = F.when(replacement.isNotNull(), F.length(value)).otherwise(
                acc["n_covered"]
            )
            is_full = F.octet_length(acc["recent"]) > PART_BYTES
            return make_state(
                F.when(
                    is_full, F.concat(acc["parts"], F.array(acc["recent"]))
                ).otherwise(acc["parts"]),
                F.concat_ws(
                    "",
                    F.when(~is_full, acc["recent"]),
                    replacement,
                    F.substr(segment, n_covered + 1),
                ),
                F.greatest(n_covered - F.length(segment), F.lit(0)),
                acc["n_replaced"] + replacement.isNotNull().cast("int"),
            )

        segment = candidate["piece"]
        value = candidate["value"]
        replacement = F.coalesce(
            *(
                F.when(fmt.accepts(value), _pseudonymize_value(value, fmt, key, undo))
                for fmt in formats
            )
        )
        return let(F.when(acc["n_covered"] == 0, replacement), append_segment)

    def finish(acc: Column) -> Column:
        joined = F.substr(F.concat_ws("", acc["parts"], acc["recent"]), F.lit(2))
        return F.struct(joined.alias("text"), acc["n_replaced"].alias("n_replaced"))

    # Prepend a space so that the first segment never starts with a match.
    lookahead = _build_lookahead_regex(formats)
    values = F.concat(
        F.array(F.lit("")), F.regexp_extract_all(text, F.lit(lookahead), 1)
    )
    candidates = F.arrays_zip(
        F.split(F.concat(F.lit(" "), text), lookahead).alias("piece"),
        values.alias("value"),
    )
    rewritten = F.aggregate(
        candidates,
        make_state(F.array(F.lit("")), F.lit(""), F.lit(0), F.lit(0)),
        merge,
        finish,
    )
    unchanged = F.struct(text.alias("text"), F.lit(0).alias("n_replaced"))
    return let(
        text.rlike("[0-9@]"),
        lambda may_contain_pii: F.when(may_contain_pii, rewritten).otherwise(unchanged),
    )


def _pseudonymize_value(value: Column, fmt: PiiFormat, key: str, undo: bool) -> Column:
    """Permute one value, cycle walking to the next allowed symbol list if the format allows only some."""
    secret = f"{key}|{fmt.kind}"
    symbols = _feistel_permute(fmt.symbols(value), secret, undo)
    if fmt.admits(symbols["value"]) is not None:
        symbols = F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)),
            symbols,
            lambda acc, _: F.when(fmt.admits(acc["value"]), acc).otherwise(
                _feistel_permute(acc, secret, undo)
            ),
        )
    return let(symbols["value"], lambda symbol_values: fmt.spell(value, symbol_values))


def _feistel_permute(symbols: Column, secret: str, undo: bool) -> Column:
    """Permute the symbols with a Feistel network whose rounds alternately update the odd and even positions."""

    def apply_round(state: Column, round_num: Column) -> Column:
        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            value = F.pmod(
                symbol["value"] + (-shift if undo else shift), symbol["radix"]
            )
            return F.when(
                index % 2 == round_num % 2, symbol.withField("value", value)
            ).otherwise(symbol)

        fixed_half = F.filter(
            state["value"], lambda _, index: index % 2 != round_num % 2
        )
        message = F.concat_ws(
            "|",
            F.lit(secret),
            round_num,
            state["radix"].cast("string"),
            fixed_half.cast("string"),
        )
        return let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    rounds = (
        F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1))
        if undo
        else F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
    )
    return F.aggregate(rounds, symbols, apply_round)


def _build_lookahead_regex(formats: Sequence[PiiFormat]) -> str:
    """Build a lookahead that captures any of the formats, except inside a longer word or decimal number.

    The ``T`` separator in a timestamp counts as a word boundary.
    """
    any_format = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?=({any_format})(?!(?!T\d\d:\d\d)[A-Za-z0-9]|\.\d))"
