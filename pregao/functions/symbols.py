"""Ticker and feed-symbol conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_SUFFIX = ".SA"
# The sentinel symbol whose daily bar tells that a trading day's data is out.
SENTINEL = "QXPR4.SA"
# Four upper-case letters, a one- or two-digit class, the exchange suffix,
# as the whole text (\z, unlike $, does not accept a final line break).
CANONICAL_SYMBOL = r"^[A-Z]{4}[0-9]{1,2}\.SA\z"


def vendor_symbol(ticker: Column, suffix: str = FEED_SUFFIX) -> Column:
    return F.concat(ticker, F.lit(suffix))


def ticker_of_symbol(symbol: Column, suffix: str = FEED_SUFFIX) -> Column:
    """Symbol text before the exchange suffix, kept as is; null without it."""
    return F.when(symbol.endswith(suffix), symbol.substr(F.lit(1), F.length(symbol) - len(suffix)))


def canonical_symbol(symbol: Column) -> Column:
    """Symbol with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
