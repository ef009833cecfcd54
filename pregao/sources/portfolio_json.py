"""Portfolio page bodies: JSON text to typed page, header and results fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao import schemas
from pregao.functions.parsing import is_json


#: A number as the value of a constituent's text field.
_BARE_NUMBER = r'"(segment|cod|asset|type|part|partAcum|theoricalQty)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def parse_body(body: Column) -> Column:
    """The typed fields of a page body. A number in a text field is quoted
    first, since the parser would write ``1.50`` as ``1.5``."""
    return F.from_json(F.regexp_replace(body, _BARE_NUMBER, '"$1"$2"$3"'), schemas.PAGE_BODY)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``valid``, ``total_pages``, ``total_records``, ``header_date`` and
    ``results`` to landed page fetches.

    A body is valid when it is a JSON object holding a ``page`` object; field
    names are case-sensitive and other fields are ignored. Parsed columns of an
    invalid body are null.
    """
    parsed = parse_body(F.col("body"))
    valid = F.coalesce(is_json(F.col("body")) & parsed.getField("page").isNotNull(), F.lit(False))
    out = pages.withColumn("_parsed", parsed).withColumn("valid", valid)

    def keep(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    p = F.col("_parsed")
    return out.select(
        *pages.columns,
        "valid",
        keep(p["page"]["totalPages"]).alias("total_pages"),
        keep(p["page"]["totalRecords"]).alias("total_records"),
        keep(p["header"]["date"]).alias("header_date"),
        keep(p["results"]).alias("results"),
    )


def usable(pages: DataFrame) -> Column:
    """A usable attempt: HTTP 200 and a valid body (see ``parse_pages``)."""
    return (F.col("http_status") == 200) & F.col("valid")


def counted_pages(pages: DataFrame) -> DataFrame:
    """One row per (snapshot_id, page_number): its usable attempt with the latest
    ``fetched_at``, then the larger ``fetch_id``, with parsed fields.

    The choice is made on a narrow projection (keys, times and a validity
    flag), so page bodies are not carried through the aggregate; only the
    chosen attempts are joined back and parsed for their fields.
    """
    body_ok = is_json(F.col("body")) & parse_body(F.col("body"))["page"].isNotNull()
    candidates = pages.where((F.col("http_status") == 200) & F.coalesce(body_ok, F.lit(False)))
    chosen = candidates.groupBy("snapshot_id", "page_number").agg(
        F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")
    )
    best = pages.join(chosen.select("fetch_id"), "fetch_id", "left_semi")
    return parse_pages(best).drop("body")
