"""Labeled training sentences for corpora that do not yet have PII annotations.

All values are synthetic, randomly generated from the formats below.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, size

from shelfsignal.llm.pii_candidates import luhn_sum

# Character set for each format placeholder. A trailing % is the Luhn check digit.
_PLACEHOLDERS = {
    "#": "0123456789",
    "^": "23456789",
    "~": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
    "!": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "?": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
}

_NEUTRAL_PREFIXES = ("", "and then ", "as in the ", "It was ")
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no. ",
    "SKU: ",
    "serial number ",
    "ticket #",
    "part ",
)
_PHONE_PREFIXES = ("call ", "Tel: ", "my mobile is ", "Fax ")
_CARD_PREFIXES = ("card ", "Visa: ", "credit card number ")
_SSN_PREFIXES = ("SSN ", "social security number: ")
_SECRET_PREFIXES = (
    'token = "',
    "password=",
    "api_key: ",
    "SECRET='",
    "Authorization: Bearer ",
)
_SUFFIXES = ("", " and so on", ". Next", ", or not", " 1200345 times")

# Each entry is (PII kind or None for a hard negative, value formats, possible prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("*****.****@******.example", "****** [at] ***** [dot] example"),
        _NEUTRAL_PREFIXES,
    ),
    ("email", ("****##(at)*******.example",), (*_NEUTRAL_PREFIXES, "write to ")),
    (
        "ip",
        ("1#.1##.^#.#", "2001:db8:~~~~::~~~~", "2001:db8" + ":~~~~" * 6),
        (*_NEUTRAL_PREFIXES, "host "),
    ),
    (
        None,
        ("1#:3#:2#", "#:##:##", "***::add", "^.#.9##.####", "9##.8##.###.###"),
        _NEUTRAL_PREFIXES,
    ),
    (
        "card",
        ("4##############%", "5### #### #### ###%", "4###-####-####-###%"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (
        "card",
        ("37## ###### ####%", "34############%", "6##############%"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (
        None,
        ("^###############", "978##########", "1############"),
        (*_NEUTRAL_PREFIXES, "ISBN ", "order "),
    ),
    (
        None,
        ("19## 19## 20## 20##", "## ## ## ## ## ## ##", "20##-0#-1# 20##-0#-2#"),
        _NEUTRAL_PREFIXES,
    ),
    (
        "phone",
        ("+1 (^##) ^##-####", "+^# ^# #### ####", "(^##) ^##-####"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    (
        "phone",
        ("^##-^##-####", "^##.^##.####", "0## #### ####"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    ("phone", ("^#########", "0##########"), _PHONE_PREFIXES),
    (
        None,
        ("^#######", "^########", "^#########"),
        _NEUTRAL_PREFIXES + _NON_PII_PREFIXES,
    ),
    (None, ("^## ### ###", "^#.###.###"), _NEUTRAL_PREFIXES + _NON_PII_PREFIXES),
    (
        None,
        ("^##-^##-####", "^##-##-####", "!!##!!!!####!!!!", "4##############%"),
        _NON_PII_PREFIXES,
    ),
    ("ssn", ("###-##-####",), _NEUTRAL_PREFIXES + _SSN_PREFIXES),
    ("ssn", ("#########", "### ## ####"), _SSN_PREFIXES),
    (
        "iban",
        ("DE## #### #### #### #### ##", "GB##!!!!##############"),
        (*_NEUTRAL_PREFIXES, "IBAN: "),
    ),
    ("secret", ("~" * 40, "~" * 18, "?" * 32, "!*****##", "*" * 10), _SECRET_PREFIXES),
    (
        "secret",
        ("AKIA" + "&" * 16, "ghp_" + "?" * 36, "sk-" + "?" * 40),
        _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
    ),
    (
        None,
        ("YOUR_KEY_HERE", "xxxxxxxx", "<********>", "${!!!!!!}", "changeme"),
        _SECRET_PREFIXES,
    ),
    (
        None,
        ("~" * 40, "~" * 32, "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~"),
        (*_NEUTRAL_PREFIXES, "commit "),
    ),
    (None, ("****-*****-20##-******", "!****_!*****_v#_****"), _NEUTRAL_PREFIXES),
)


def generate_labeled_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate sentences (``doc_id``, ``text``), each with one value from ``start`` to ``end``.

    ``kind`` is null for hard negatives, whose values only resemble PII.
    """
    templates = [
        {"kind": kind, "form": value_format, "leads": prefixes}
        for kind, value_formats, prefixes in _EXAMPLE_TEMPLATES
        for value_format in value_formats
    ]
    templates = from_json(
        lit(json.dumps(templates)),
        "array<struct<kind string, form string, leads array<string>>>",
    )
    charsets = from_json(lit(json.dumps(_PLACEHOLDERS)), "map<string, string>")
    random_char_sql = (
        "substr(choices[c], int(pmod(xxhash64(id, at), length(choices[c]))) + 1, 1)"
    )
    filled_format_sql = f"array_join(transform(split(form, ''), (c, at) -> coalesce({random_char_sql}, c)), '')"
    check_digit_sql = (
        f"""string(pmod(-{luhn_sum("translate(filled, '% -', '0')")}, 10))"""
    )
    value_sql = (
        f"if(endswith(filled, '%'), replace(filled, '%', {check_digit_sql}), filled)"
    )
    return (
        spark.range(num_examples)
        .select(
            "id",
            templates[col("id") % size(templates)].alias("case"),
            charsets.alias("choices"),
        )
        .select("id", "case.*", "choices")
        .selectExpr(
            "id AS doc_id",
            "kind",
            "leads[pmod(xxhash64(id), size(leads))] AS lead",
            f"array{_SUFFIXES}[pmod(xxhash64(id, -1), {len(_SUFFIXES)})] AS tail",
            f"{filled_format_sql} AS filled",
        )
        .withColumn("value", expr(value_sql))
        .selectExpr(
            "doc_id",
            "concat(lead, value, tail) AS text",
            "kind",
            "length(lead) AS start",
            "length(lead) + length(value) AS end",
        )
    )
