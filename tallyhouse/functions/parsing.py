"""Strict parsers for the id, amount and timestamp formats in the source data.

A plain cast is too permissive: it trims whitespace and accepts signs, exponents, time zones and
partial dates. Each format therefore requires a full regex match before casting.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

from tallyhouse.functions.numbers import MONEY


@dataclass(frozen=True)
class TextFormat:
    """A regex that valid strings must match, and the data type to cast them to.

    ``always_converts`` means every match casts successfully, so validation saves a cast per row.
    """

    pattern: str
    data_type: str
    always_converts: bool = False

    def accepts(self, text: Column) -> Column:
        """Return whether the string is valid, or null for null input."""
        if self.always_converts:
            return self._matches(text)
        return self._matches(text) & (text.isNull() | self.convert(text).isNotNull())

    def convert(self, text: Column) -> Column:
        """Cast a string that has already been validated."""
        return text.try_cast(self.data_type)

    def parse(self, text: Column) -> Column:
        """Validate and cast a string, returning null if it is invalid."""
        return when(self._matches(text), self.convert(text))

    def _matches(self, text: Column) -> Column:
        return text.rlike(rf"\A(?:{self.pattern})\z")


USER_ID = TextFormat(r"\d{1,18}", "bigint", always_converts=True)
AMOUNT = TextFormat(r"-?\d{1,9}(?:\.\d{1,3})?", MONEY, always_converts=True)
TIMESTAMP = TextFormat(r"(?:19|20)\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?", "timestamp_ntz")
BIGINT = TextFormat(r"-?\d+", "bigint")
INT = TextFormat(r"-?\d+", "int")
DATE = TextFormat(r"(?!0000)\d{4}-\d\d-\d\d", "date")


def lenient_integer(text: Column) -> Column:
    """Parse the integer part of a decimal string, defaulting to 0 for null or malformed input."""
    is_numeric = text.rlike(r"\A-?\d{1,18}(?:\.\d+)?\z")
    return when(is_numeric, substring_index(text, ".", 1).try_cast("bigint")).otherwise(
        0
    )


def is_blank(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
