"""Raw-zone locations: decoding, lineage and the manifest of expected files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TICKER = "UNKNOWN_TICKER"
REFINED_DIR = "refined/ibov_cleaned/"


def decode_path(path: Column) -> Column:
    """Percent-decode a location once as UTF-8.

    ``%3D`` becomes ``=``; a ``+`` and a ``%`` that does not start a two-digit
    hex escape stay as they are. ``url_decode`` alone would turn ``+`` into a
    space and reject a stray ``%``, so both are escaped first.
    """
    escaped = F.regexp_replace(path, r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.url_decode(escaped)


def decode_key(key: Column) -> Column:
    """Decode an object key as notifications send it: '+' is a space, then
    percent-escapes are UTF-8. A '%' that starts no escape stays as it is, so
    no notification is lost to it."""
    return F.try_url_decode(F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25"))


def path_bucket(decoded: Column) -> Column:
    """Segment 2 of ``s3://bucket/...`` split on '/'."""
    return F.get(F.split(decoded, "/"), F.lit(2))


def refined_root(bucket: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/" + REFINED_DIR))


def below_root(decoded: Column, root: str) -> Column:
    """A file's location as if the lake's ``root`` were a bucket, whatever the
    depth of the folder that holds the lake."""
    folder = root.split(":", 1)[-1].strip("/")
    return F.concat(F.lit("s3://lake/"), F.substring_index(decoded, f"{folder}/", -1))


def path_ticker(decoded: Column) -> Column:
    """Ticker directory of a raw file: segment 5 (``s3:``, empty, bucket, raw,
    zone, TICKER, ...) without a leading ``codigo_acao=``.

    A missing segment, a segment that is the file name itself, or one that still
    holds '=' (a date directory) gives ``UNKNOWN_TICKER``.
    """
    parts = F.split(decoded, "/")
    segment = F.get(parts, F.lit(5))
    ticker = F.regexp_replace(segment, r"^codigo_acao=", "")
    unknown = segment.isNull() | (F.size(parts) == 6) | ticker.contains("=")
    return F.when(unknown, F.lit(UNKNOWN_TICKER)).otherwise(ticker)


def path_date(decoded: Column) -> Column:
    """Date named by the ``ano=``, ``mes=`` and ``dia=`` directories, or null."""

    def part(name: str) -> Column:
        return F.regexp_extract(decoded, rf"(?:^|/){name}=([0-9]+)/", 1)

    y, m, d = part("ano"), part("mes"), part("dia")
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    present = (y != "") & (m != "") & (d != "")
    return F.when(present, F.try_to_date(text, "yyyy-MM-dd"))


def raw_path(bucket: str, ticker: Column, day: Column, keyed: bool = False) -> Column:
    """Location of a ticker-day's raw file, unencoded, with padded month and day.

    ``keyed`` names the ticker directory ``codigo_acao=TICKER`` so that a
    partition-aware reader recovers the ticker as a column.
    """
    ticker_dir = F.concat(F.lit("codigo_acao="), ticker) if keyed else ticker
    return F.concat(
        F.lit(f"s3://{bucket}/raw/ibov/"),
        ticker_dir,
        F.lit("/ano="),
        F.date_format(day, "yyyy"),
        F.lit("/mes="),
        F.date_format(day, "MM"),
        F.lit("/dia="),
        F.date_format(day, "dd"),
        F.lit("/data.parquet"),
    )
