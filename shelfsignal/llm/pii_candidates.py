"""Spans that may be personal data, and their format and context features, in SQL alone.

The patterns are possessive and do not restart inside a word, so they take linear time and no stack
on texts of any length.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from shelfsignal.llm.boosting import MAX_FEATURE_VALUE

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


def luhn_sum(digits: str) -> str:
    """SQL for the Luhn sum of a string of digits: a multiple of 10 for a valid card number."""
    counted = "int(if(at % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
    terms = f"transform(split(reverse({digits}), ''), (digit, at) -> {counted})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _is_card_sql(least_digits: int) -> str:
    return f"if(length(digits) BETWEEN {least_digits} AND 19, {luhn_sum('digits')} % 10 = 0, false)"


class _Recognizer(NamedTuple):
    """A pattern that is tried on the texts that meet a cheap ``hint``.

    A match that meets ``certain`` is personal data whatever a model says.
    """

    kind: str
    hint: str
    pattern: str
    certain: str = "false"


_RECOGNIZERS = (
    _Recognizer(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    _Recognizer(
        "email",
        "contains(text, '[at]') OR contains(text, '(at)')",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    _Recognizer(
        "ip",
        "has_digit",
        r"\d(?<!\d\d)\d*+(?:\.\d++){3}",
        "forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    _Recognizer(
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}\b",
    ),
    _Recognizer("card", "has_digit", r"\d(?:[ -]?\d){12,}+", _is_card_sql(16)),
    _Recognizer(
        "card",
        "has_digit",
        r"\d(?<!\d\d)\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!\d)",
    ),
    _Recognizer(
        "phone",
        "contains(text, '+')",
        r"\+\d[ ().0-9-]+\d",
        "length(digits) BETWEEN 8 AND 15",
    ),
    _Recognizer(
        "phone",
        "has_digit",
        r"(?=[\d+(])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)"
        r"\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    _Recognizer("ssn", "has_digit", r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)"),
    _Recognizer(
        "iban", "has_digit", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b"
    ),
    _Recognizer("secret", "has_digit", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{16,}+"),
    _Recognizer("secret", "contains(text, 'AKIA')", r"AKIA[A-Z\d]{16}"),
    _Recognizer(
        "secret",
        "contains(text, '=') OR contains(text, ':')",
        r"""(?<=[=:] ?["']?)(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)"""
        r"""[^\s"',;]{6,}+""",
    ),
)

# Words that announce a value of each kind, and words that announce a harmless number or code.
_CONTEXT_PATTERNS = {
    "email": "e-?mail|contact|write",
    "ip": "ip|host|address|client",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|telephone|call|mobile|cell|fax",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|transfer",
    "secret": "password|passwd|pwd|secret|token|key|bearer",
}
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|sku|part|serial|ticket|version|build|commit|sha|checksum|total"
)


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """The matches of all generators in ``texts`` (``doc_id``, ``text``), which may overlap.

    Returns ``doc_id``, ``kind``, ``start`` and exclusive ``end`` in code points, ``is_certain``
    and ``features``. Each generator's own matches are leftmost and do not overlap.
    """
    numbered = list(enumerate(_RECOGNIZERS))
    matched = texts.withColumn("has_digit", col("text").rlike(r"\d")).withColumns(
        {
            f"values_{n}": when(expr(hint), regexp_extract_all("text", lit(pattern), 0))
            for n, (_, hint, pattern, _) in numbered
        }
    )
    cut_up = [
        when(
            size(f"values_{n}") > 0,
            struct(
                col(f"values_{n}").alias("value"), split("text", pattern).alias("gap")
            ),
        )
        for n, (_, _, pattern, _) in numbered
    ]
    pieces = (
        matched.select("doc_id", posexplode(array(*cut_up)).alias("generator", "cut"))
        .filter("cut IS NOT NULL")
        .selectExpr(
            "doc_id", "generator", "cut.*", "slice(cut.gap, 2, size(cut.value)) AS next"
        )
        .selectExpr("*", "posexplode(arrays_zip(value, gap, next)) AS (at, piece)")
        .filter("piece.value IS NOT NULL")
        .selectExpr(
            *("doc_id", "generator", "at", "piece.value"),
            "length(piece.gap) + length(piece.value) AS step",
            f"right(piece.gap, {_CONTEXT_CHARS}) AS before",
            f"left(piece.next, {_CONTEXT_CHARS}) AS after",
        )
    )
    certain = " ".join(
        f"WHEN {n} THEN {generator.certain}" for n, generator in numbered
    )
    located = pieces.withColumns(
        {
            "end": F.sum("step").over(
                Window.partitionBy("doc_id", "generator").orderBy("at")
            ),
            "kind": lit([generator.kind for generator in _RECOGNIZERS])[
                col("generator")
            ],
            "digits": regexp_replace("value", r"\D+", ""),
        }
    )
    features = [
        least(value.cast("int"), lit(MAX_FEATURE_VALUE)) for value in _feature_columns()
    ]
    return located.select(
        "doc_id",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        expr(f"CASE generator {certain} END").alias("is_certain"),
        array(*features).alias("features"),
    )


def _feature_columns() -> list[Column]:
    kind, value, before, after = map(col, ("kind", "value", "before", "after"))

    def announced(cues: str) -> Column:
        return before.rlike(rf"(?i)(?<![a-z])(?:{cues})(?![a-z])\W*(?:\w+\W+){{0,2}}$")

    own_cue = coalesce(
        *(
            when(kind == name, announced(cues))
            for name, cues in _CONTEXT_PATTERNS.items()
        )
    )
    counted = (r"\d", "[a-z]", "[A-Z]", "[g-zG-Z]", " ", "-", r"\.", ":", r"\(")
    return [
        *(kind == name for name in PII_KINDS),
        *(regexp_count(value, lit(characters)) for characters in counted),
        length(value),
        expr(_is_card_sql(13)),
        coalesce(left("digits", lit(1)).try_cast("int"), lit(0)),
        value.startswith("+"),
        value.rlike("^(?:AKIA|gh[pousr]_|sk[-_]|xox[abp]-)"),
        value.rlike(r"(?i)x{4}|\*{4}|your|example|changeme|^[<$]"),
        own_cue,
        announced(_NON_PII_CONTEXT_PATTERN),
        before.rlike(r"(?:\w|\w[-.])\z"),
        after.rlike(r"^(?:\w|[-.]\w)"),
    ]
