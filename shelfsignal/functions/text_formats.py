"""Number and date formats accepted in the sales feeds.

Spark's casts are lenient: they parse ``1e3`` as a decimal and ``2024-1`` as a date. Here a value is
valid only if it matches its format's pattern, ignoring surrounding spaces. Null and blank strings
are treated as missing values, not errors.

The expressions are SQL strings so that DataFrames and catalog views can share one definition.
"""

from dataclasses import dataclass

from shelfsignal.functions.text import sql_string_literal


@dataclass(frozen=True)
class TextFormat:
    """A validation regex and the SQL type that matching values are cast to.

    ``before_match`` and ``before_cast`` are SQL templates that preprocess the text for each step.
    """

    pattern: str
    sql_type: str
    before_match: str = "{0}"
    before_cast: str = "{0}"

    def is_readable(self, column: str) -> str:
        """Return a SQL predicate that is true for missing or well-formed values. Never null."""
        text = self.before_match.format(column)
        anchored_pattern = sql_string_literal(rf"\A *+(?:{self.pattern})? *+\z")
        condition = f"{text} RLIKE {anchored_pattern}"
        if self.sql_type == "DATE":
            condition += f" AND ({self.cast(column)} IS NOT NULL OR trim({text}) = '')"
        return f"({column} IS NULL OR {condition})"

    def cast(self, column: str) -> str:
        """Return SQL that casts an already validated column to the target type."""
        text = f"trim({self.before_match.format(column)})"
        value = f"try_cast({self.before_cast.format(text)} AS {self.sql_type})"
        return f"CASE WHEN {text} <> '' THEN {value} END"

    def cast_if_readable(self, column: str) -> str:
        """Return SQL that casts valid values and yields null for malformed ones."""
        return f"CASE WHEN {self.is_readable(column)} THEN {self.cast(column)} END"


UPC = TextFormat("[0-9]{1,18}", "BIGINT")
UNITS = TextFormat("-?[0-9]{1,9}", "BIGINT")
MONEY = TextFormat(r"-?[0-9]{1,12}(?:\.[0-9]{1,4})?", "DECIMAL(16, 4)")
CURRENCY = TextFormat(
    MONEY.pattern, MONEY.sql_type, before_match="replace(replace({0}, '$'), ',')"
)
ISO_DATE = TextFormat("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
MONTH_FIRST_DATE = TextFormat(
    "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
    "DATE",
    before_cast=(
        "concat(substring_index({0}, '/', -1), '-', "
        "replace(substring_index({0}, '/', 2), '/', '-'))"
    ),
)
