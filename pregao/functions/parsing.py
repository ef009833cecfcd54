"""Parsing of the exchange's text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/m/yy, day and month of one or two digits, no spaces.
_HEADER_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def header_date(text: Column) -> Column:
    """Parse a portfolio header date ``d/m/yy`` into a DATE, null if invalid.

    Two-digit years 69-99 mean 19xx and 00-68 mean 20xx, as C's ``strptime``
    reads them; impossible dates such as 31/02 are invalid.
    """
    ok = text.rlike(_HEADER_DATE)
    d = F.regexp_extract(text, _HEADER_DATE, 1).cast("int")
    m = F.regexp_extract(text, _HEADER_DATE, 2).cast("int")
    yy = F.regexp_extract(text, _HEADER_DATE, 3).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, m, d)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


_BR_DECIMAL = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?\z|^[+-]?[0-9]+(,[0-9]+)?\z"
_BR_WHOLE = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})*\z|^[+-]?[0-9]+\z"


def br_decimal(text: Column) -> Column:
    """Brazilian-format number: '.' groups thousands, ',' marks decimals."""
    plain = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".")
    return F.when(F.trim(text).rlike(_BR_DECIMAL), F.trim(plain).try_cast("double"))


def br_whole(text: Column) -> Column:
    """Brazilian-format whole number such as '1.014.935.143'."""
    plain = F.regexp_replace(text, r"\.", "")
    return F.when(F.trim(text).rlike(_BR_WHOLE), F.trim(plain).try_cast("bigint"))


def is_json(text: Column) -> Column:
    """True when the whole text is one well-formed JSON document of any kind; a
    repeated key does not make it invalid.

    The parser stops at the end of a document. So the text is parsed as the
    first of two items of a list, with a checksum of it as the second: text after
    the document would have to hold its own checksum to go unnoticed.
    """
    mark = F.xxhash64(text).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == mark), F.lit(False))
