"""Index-portfolio pages: requests, fetch outcomes, parsing and the dated
constituent tables built from them.

Landed fetches carry one row per attempt of one page. Attempts of a page are
few (a handful of retries), so every per-page choice is a keyed aggregate with
a small group; constituents are flattened with ``posexplode`` and never
gathered per collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.parsing import br_decimal, br_whole, header_date
from pregao.functions.symbols import vendor_symbol
from pregao.session import materialize
from pregao.sources.portfolio_json import counted_pages, is_json, parse_body, parse_pages

MAX_ATTEMPTS = 5
CONSTITUENT_FIELDS = ["cod", "asset", "type", "part", "theoricalQty"]


def page_requests(pages: DataFrame, indexes: DataFrame) -> DataFrame:
    """Request parameters of pages 1..max(totalPages, 1) of every collection
    whose page 1 landed, for indexes that are known.

    ``encoded`` is base64 (no line breaks) of the request JSON, written with
    ``", "`` and ``": "`` separators in the exchange's key order.
    """
    first = counted_pages(pages).where(F.col("page_number") == 1)
    # The published index list is a short fixed table.
    first = first.join(F.broadcast(indexes.select("index_code", "language", "segment")), "index_code")
    n = F.greatest(F.coalesce(F.col("total_pages"), F.lit(1)), F.lit(1))
    rows = first.select(
        "snapshot_id",
        F.explode(F.sequence(F.lit(1), n)).alias("page_number"),
        "index_code",
        "page_size",
        "language",
        "segment",
    )
    text = F.format_string(
        '{"language": "%s", "pageNumber": %d, "pageSize": %d, "index": "%s", "segment": "%s"}',
        "language",
        "page_number",
        "page_size",
        "index_code",
        "segment",
    )
    encoded = F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
    return rows.select(
        "snapshot_id",
        F.col("page_number").cast("int").alias("page_number"),
        "index_code",
        "page_size",
        encoded.alias("encoded"),
    )


def fetch_outcome(pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome of each page under the rule of ``max_attempts`` attempts.

    Attempts are numbered per page in fetch order and only the first
    ``max_attempts`` are kept; the rank filter lets Spark cut every group to
    that many rows before the shuffle, however many attempts a page has.
    """
    ok = F.coalesce((F.col("http_status") == 200) & is_json(F.col("body")), F.lit(False))
    order = Window.partitionBy("snapshot_id", "page_number").orderBy("fetched_at", "fetch_id")
    counted = (
        pages.select("snapshot_id", "page_number", "fetch_id", "http_status", ok.alias("ok"), "fetched_at")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= max_attempts)
    )
    attempt = F.struct("http_status", "fetch_id")
    decided = counted.groupBy("snapshot_id", "page_number").agg(
        F.min(F.when(F.col("ok"), F.col("n"))).alias("_first_ok"),
        F.max("n").alias("_last"),
        F.min_by(attempt, F.when(F.col("ok"), F.col("n"))).alias("_ok_attempt"),
        F.max_by(attempt, "n").alias("_last_attempt"),
    )
    succeeded = F.col("_first_ok").isNotNull()
    chosen = F.when(succeeded, F.col("_ok_attempt")).otherwise(F.col("_last_attempt"))
    return decided.select(
        "snapshot_id",
        "page_number",
        succeeded.alias("succeeded"),
        F.coalesce("_first_ok", "_last").cast("int").alias("attempts"),
        chosen["http_status"].alias("final_status"),
        F.when(succeeded, chosen["fetch_id"]).alias("success_fetch_id"),
    )


def json_scan(pages: DataFrame) -> DataFrame:
    """Typed page fields of every HTTP 200 fetch, with ``valid`` flagging
    bodies that are not a JSON object holding a page object."""
    return parse_pages(pages.where(F.col("http_status") == 200)).select(
        "fetch_id",
        "snapshot_id",
        "page_number",
        "valid",
        "total_pages",
        "total_records",
        "header_date",
        "results",
    )


def flatten(counted: DataFrame) -> DataFrame:
    """One row per results element of counted pages, with its position."""
    return counted.select(
        "snapshot_id",
        "index_code",
        "page_number",
        F.posexplode("results").alias("pos", "_r"),
    ).select(
        "snapshot_id",
        "index_code",
        "page_number",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_r")[f].alias(f) for f in CONSTITUENT_FIELDS],
    )


def _page_one(counted: DataFrame) -> DataFrame:
    return counted.where(F.col("page_number") == 1)


def date_parse(counted: DataFrame) -> DataFrame:
    """Page 1 header date of every collection, parsed, with a validity flag."""
    parsed = header_date(F.col("header_date"))
    return _page_one(counted).select(
        "snapshot_id",
        "header_date",
        parsed.alias("data"),
        parsed.isNotNull().alias("valid"),
    )


def date_conflicts(counted: DataFrame) -> DataFrame:
    """Counted later pages whose header date text differs from page 1's."""
    first = _page_one(counted).select("snapshot_id", F.col("header_date").alias("page1_date"))
    later = counted.where(F.col("page_number") > 1).select(
        "snapshot_id", "page_number", F.col("header_date").alias("page_date")
    )
    return later.join(first, "snapshot_id").where(~F.col("page1_date").eqNullSafe(F.col("page_date"))).select(
        "snapshot_id", "page_number", "page1_date", "page_date"
    )


def completeness(pages: DataFrame, counted: DataFrame) -> DataFrame:
    """Per collection: pages landed, pages missing, rows arrived and whether the
    counts agree with page 1's header."""
    snapshots = pages.groupBy("snapshot_id").agg(F.min("index_code").alias("index_code"))
    first = _page_one(counted).select(
        "snapshot_id",
        "total_pages",
        "total_records",
        F.greatest(F.coalesce(F.col("total_pages"), F.lit(1)), F.lit(1)).alias("expected_pages"),
    )
    per_page = counted.select("snapshot_id", "page_number", F.coalesce(F.size("results"), F.lit(0)).alias("_n"))
    with_first = per_page.join(first, "snapshot_id")
    in_range = with_first.where(F.col("page_number").between(1, F.col("expected_pages")))
    landed = in_range.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).cast("int").alias("usable_pages"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.collect_list("page_number").alias("_landed"),
    )
    out = snapshots.join(first, "snapshot_id", "left").join(landed, "snapshot_id", "left")
    has_first = F.col("expected_pages").isNotNull()
    missing = F.when(
        has_first,
        F.array_except(F.sequence(F.lit(1), F.col("expected_pages")), F.coalesce("_landed", F.array().cast("array<int>"))),
    ).otherwise(F.array().cast("array<int>"))
    complete = has_first & (F.size(missing) == 0)
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select(
        "snapshot_id",
        "index_code",
        "total_pages",
        "total_records",
        "expected_pages",
        F.coalesce("usable_pages", F.lit(0)).cast("int").alias("usable_pages"),
        missing.alias("missing_pages"),
        rows.alias("rows"),
        complete.alias("complete"),
        (complete & F.coalesce(rows == F.col("total_records"), F.lit(False))).alias("count_matches"),
    )


def snapshot_status(pages: DataFrame, counted: DataFrame) -> DataFrame:
    """Full collections (no ingest run) with their page 1 date and whether they
    are complete and validly dated; incomplete or badly dated ones are kept so
    they can be reported."""
    full = pages.groupBy("snapshot_id").agg(F.count("run_id").alias("_runs")).where(F.col("_runs") == 0)
    comp = completeness(pages, counted).select("snapshot_id", "index_code", "complete", "missing_pages")
    dates = date_parse(counted).select("snapshot_id", "header_date", "data", F.col("valid").alias("date_valid"))
    out = full.join(comp, "snapshot_id").join(dates, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        "index_code",
        "complete",
        "missing_pages",
        "header_date",
        "data",
        F.coalesce("date_valid", F.lit(False)).alias("date_valid"),
        (F.col("complete") & F.coalesce("date_valid", F.lit(False))).alias("accepted"),
    )


def snapshot(pages: DataFrame, counted: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Dated constituent rows of every accepted full collection; the date is
    page 1's whatever later pages say."""
    status = status if status is not None else snapshot_status(pages, counted)
    accepted = status.where("accepted").select("snapshot_id", "data")
    first = _page_one(counted).select("snapshot_id", F.col("total_pages").alias("_tp"))
    within = counted.join(first, "snapshot_id").where(
        F.col("page_number").between(1, F.greatest(F.coalesce("_tp", F.lit(1)), F.lit(1)))
    )
    rows = flatten(within.join(accepted, "snapshot_id", "left_semi"))
    return rows.join(accepted, "snapshot_id").select(
        "snapshot_id", "index_code", "page_number", "pos", *CONSTITUENT_FIELDS, "data"
    )


def weight_history(snapshot_rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Numeric weight and quantity per (index, date, ticker) from the counted
    collection of each index-date: the one whose page 1 was fetched last, ties
    to the larger snapshot_id. A ticker counts once, at its first position."""
    fetched = _page_one(counted).select("snapshot_id", F.col("fetched_at").alias("_page1_at"))
    per_snapshot = snapshot_rows.select("snapshot_id", "index_code", "data").distinct().join(fetched, "snapshot_id")
    chosen = per_snapshot.groupBy("index_code", "data").agg(
        F.max(F.struct("_page1_at", "snapshot_id"))["snapshot_id"].alias("snapshot_id")
    )
    rows = snapshot_rows.join(chosen.select("snapshot_id"), "snapshot_id", "left_semi")
    first = rows.groupBy("index_code", "data", "cod").agg(
        F.min(F.struct("page_number", "pos", "part", "theoricalQty", "snapshot_id")).alias("_f")
    )
    return first.select(
        "index_code",
        "data",
        "cod",
        br_decimal(F.col("_f.part")).alias("weight"),
        br_whole(F.col("_f.theoricalQty")).alias("qty"),
        F.col("_f.snapshot_id").alias("snapshot_id"),
    )


def security_master(snapshot_rows: DataFrame, counted: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per ticker that a portfolio held or that has sound bars.

    Name and class come from the ticker's latest portfolio row, ``indexes`` from
    the latest portfolio of each index. ``spans`` holds the trading span by
    ``codigo_acao``.
    """
    fetched = _page_one(counted).select("snapshot_id", F.col("fetched_at").alias("_page1_at"))
    held = snapshot_rows.where("cod IS NOT NULL").join(fetched, "snapshot_id")
    newest = F.struct("data", "_page1_at", "snapshot_id", -F.col("page_number"), -F.col("pos"))
    named = held.groupBy(F.col("cod").alias("codigo_acao")).agg(F.max_by(F.struct("asset", "type"), newest).alias("_n"))

    members = weight_history(snapshot_rows, counted).where("cod IS NOT NULL")
    last = snapshot_rows.groupBy("index_code").agg(F.max("data").alias("data"))
    current = members.join(last, ["index_code", "data"], "left_semi").groupBy(F.col("cod").alias("codigo_acao"))
    indexes = current.agg(F.array_sort(F.collect_set("index_code")).alias("indexes"))

    return named.join(indexes, "codigo_acao", "left").join(spans, "codigo_acao", "full_outer").select(
        "codigo_acao",
        "_n.asset",
        "_n.type",
        F.coalesce("indexes", F.array().cast("array<string>")).alias("indexes"),
        "first_session",
        "last_session",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
    )


def _index_dates(members: DataFrame) -> DataFrame:
    """Each index date with the index's previous and next dates.

    The window holds one row per index date, so it is as long as the index's
    history, however many tickers it has.
    """
    w = Window.partitionBy("index_code").orderBy("data")
    return (
        members.select("index_code", "data")
        .distinct()
        .select(
            "index_code",
            "data",
            F.lag("data").over(w).alias("prev_data"),
            F.lead("data").over(w).alias("next_data"),
            F.row_number().over(w).alias("date_no"),
            F.max("data").over(Window.partitionBy("index_code")).alias("last_data"),
        )
    )


def changes(members: DataFrame) -> DataFrame:
    """Tickers that entered and left each index between consecutive dates.

    Memberships are matched to those of the previous date by an equi-join on
    (index, date, ticker), so no date's list is compared with another's in
    one task.
    """
    dates = _index_dates(members)
    m = members.select("index_code", "data", "cod")
    now = m.join(dates.select("index_code", "data", "prev_data"), ["index_code", "data"])
    before = m.join(dates.select("index_code", "data", "next_data"), ["index_code", "data"]).select(
        "index_code", F.col("next_data").alias("data"), "cod", F.lit(True).alias("_before")
    ).where(F.col("data").isNotNull())
    both = now.withColumn("_now", F.lit(True)).join(before, ["index_code", "data", "cod"], "full_outer")
    diff = both.groupBy("index_code", "data").agg(
        F.collect_list(F.when(F.col("_before").isNull(), F.col("cod"))).alias("added"),
        F.collect_list(F.when(F.col("_now").isNull(), F.col("cod"))).alias("removed"),
    )
    pairs = dates.where(F.col("prev_data").isNotNull()).select("index_code", "data", "prev_data")
    empty = F.array().cast("array<string>")
    return pairs.join(diff, ["index_code", "data"], "left").select(
        "index_code",
        "data",
        "prev_data",
        F.array_sort(F.coalesce("added", empty)).alias("added"),
        F.array_sort(F.coalesce("removed", empty)).alias("removed"),
    )


def membership_spells(members: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive index dates on which a ticker is a member.

    A spell is the classic gaps-and-islands key: the index date's ordinal minus
    the ticker's own ordinal is constant along a run.
    """
    dates = _index_dates(members).select("index_code", "data", "date_no", "last_data")
    m = members.select("index_code", "data", "cod").join(dates, ["index_code", "data"])
    own = F.row_number().over(Window.partitionBy("index_code", "cod").orderBy("data"))
    spells = m.withColumn("_island", F.col("date_no") - own)
    return (
        spells.groupBy("index_code", "cod", "_island")
        .agg(
            F.min("data").alias("start_date"),
            F.max("data").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("dates"),
            F.max("last_data").alias("_last"),
        )
        .select(
            "index_code",
            "cod",
            "start_date",
            "end_date",
            "dates",
            (F.col("end_date") == F.col("_last")).alias("open_ended"),
        )
    )


def market_value(members: DataFrame, daily: DataFrame) -> DataFrame:
    """Quantity times the day's close, summed per index portfolio."""
    closes = daily.where(F.col("close").isNotNull()).select(
        "symbol", F.col("trade_date").alias("data"), "close"
    )
    priced = members.withColumn("symbol", vendor_symbol(F.col("cod"))).join(closes, ["symbol", "data"], "left")
    is_priced = F.col("qty").isNotNull() & F.col("close").isNotNull()
    return priced.groupBy("index_code", "data").agg(
        F.count(F.lit(1)).cast("int").alias("constituents"),
        F.count_if(is_priced).cast("int").alias("priced"),
        F.sum(F.when(is_priced, F.col("qty") * F.col("close"))).alias("market_value"),
    )


def constituent_bars(snapshot_rows: DataFrame, hourly_latest: DataFrame) -> DataFrame:
    """Every constituent row with its hourly bars on the portfolio date.

    Bars are keyed by (symbol, trade date), so the sentinel, present in every
    portfolio, meets only its own few bars of each date.
    """
    bars = hourly_latest.select(
        "symbol",
        F.col("trade_date").alias("data"),
        F.col("Datetime").alias("bar_time"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
    )
    rows = snapshot_rows.withColumn("symbol", vendor_symbol(F.col("cod")))
    return rows.join(bars, ["symbol", "data"]).select(
        "snapshot_id", "page_number", "pos", "cod", "data", "bar_time", "close", "volume"
    )


def bar_coverage(accepted: DataFrame, snapshot_rows: DataFrame, hourly_days: DataFrame) -> DataFrame:
    """Share of each collection's distinct tickers with hourly bars on its date.

    ``accepted`` holds the collections (``snapshot_id, index_code, data``), empty
    portfolios included; ``hourly_days`` distinct (symbol, trade_date) of hourly bars.
    """
    cods = snapshot_rows.select("snapshot_id", "data", "cod").distinct()
    days = hourly_days.select("symbol", F.col("trade_date").alias("data"), F.lit(True).alias("_has"))
    marked = cods.withColumn("symbol", vendor_symbol(F.col("cod"))).join(days, ["symbol", "data"], "left")
    counts = marked.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).cast("int").alias("constituents"), F.count("_has").cast("int").alias("with_bars")
    )
    return accepted.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "index_code",
        "data",
        F.coalesce("constituents", F.lit(0)).alias("constituents"),
        F.coalesce("with_bars", F.lit(0)).alias("with_bars"),
        (F.col("with_bars") / F.col("constituents")).alias("coverage"),
    )


def _spread(members: DataFrame, last: Column) -> DataFrame:
    """Each index date's portfolio on every day until the index's next one, up to
    the day ``last``: ``index_code, data, day``."""
    spans = _index_dates(members).where(F.col("data") <= last)
    until = F.least(F.coalesce(F.date_sub("next_data", 1), last), last)
    return spans.select("index_code", "data", F.explode(F.sequence("data", until)).alias("day"))


def days_held(members: DataFrame, last: Column) -> DataFrame:
    """Distinct ``codigo_acao, day`` on which some index held the ticker."""
    cods = members.select("index_code", "data", F.col("cod").alias("codigo_acao"))
    return _spread(members, last).join(cods, ["index_code", "data"]).select("codigo_acao", "day").distinct()


def held_prices(members: DataFrame, closes: DataFrame, trade_dates: DataFrame) -> DataFrame:
    """Every index's portfolio in force on each trade date, with prices.

    The portfolio in force is the latest dated that day or earlier. ``price`` is a
    ticker's last known close on the trade date, and ``price_before`` that on the
    trade date before. ``closes`` holds ``symbol, trade_date, close`` without nulls.
    Each portfolio is spread over the days until the next one, and each
    ticker's closes over the days it is held, so nothing is matched by range.
    """
    last = trade_dates.select(F.max("trade_date")).scalar()
    days = _spread(members, last).withColumnRenamed("day", "trade_date")
    held = days.join(trade_dates, "trade_date").join(
        members.select("index_code", "data", "cod", vendor_symbol(F.col("cod")).alias("symbol"), "qty"), ["index_code", "data"]
    )
    asked = held.select("symbol", "trade_date", F.lit(None).cast("double").alias("close"))
    known = asked.union(closes.select("symbol", "trade_date", "close")).groupBy("symbol", "trade_date").agg(F.max("close").alias("close"))
    line = Window.partitionBy("symbol").orderBy("trade_date")
    prices = known.select(
        "symbol",
        "trade_date",
        F.last("close", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("price"),
        F.last("close", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("price_before"),
    )
    return held.join(prices, ["symbol", "trade_date"])


def _is_priced() -> Column:
    return F.col("qty").isNotNull() & F.col("price_before").isNotNull()


def value_series(held: DataFrame) -> DataFrame:
    """Value of each index's portfolio in force per trade date, and a level that
    chains its changes. Both values of a date are those of the same portfolio, so
    a change of portfolio does not move the level. ``held`` is from ``held_prices``."""

    def worth(price: str) -> Column:
        return F.sum(F.when(_is_priced(), F.col("qty") * F.col(price)))

    values = held.groupBy("index_code", "trade_date", "data").agg(
        F.count(F.lit(1)).cast("int").alias("constituents"),
        F.count_if(_is_priced()).cast("int").alias("priced"),
        worth("price").alias("value"),
        worth("price_before").alias("prev_value"),
    )
    change = F.when(F.col("prev_value") != 0, F.col("value") / F.col("prev_value")).otherwise(F.lit(1.0))
    so_far = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return values.withColumn("_change", change).select("*", F.product("_change").over(so_far).alias("level")).drop("_change")


def return_contributions(held: DataFrame) -> DataFrame:
    """How much each priced constituent moved its index on each trade date.

    ``weight`` is its share of the value before, ``ret`` its own return and
    ``contribution`` its part of the index's return.
    """
    before = F.col("qty") * F.col("price_before")
    total = F.sum(before).over(Window.partitionBy("index_code", "trade_date"))
    rows = held.where(_is_priced()).withColumn("_total", total).where(F.col("_total") != 0)
    return rows.select(
        "index_code",
        "trade_date",
        "cod",
        (before / F.col("_total")).alias("weight"),
        F.when(F.col("price_before") != 0, F.col("price") / F.col("price_before") - 1).alias("ret"),
        (F.col("qty") * (F.col("price") - F.col("price_before")) / F.col("_total")).alias("contribution"),
    )


def return_series_correlation(members: DataFrame, returns: DataFrame, min_common: int = 20) -> DataFrame:
    """Pearson correlation of daily returns of every pair of member symbols.

    Each member's returns become one row holding a dense array over the
    calendar days between the first and last return date (null where the
    symbol has no return), so a pair's common dates are found by zipping two
    arrays position by position. The per-member table (as long as the index,
    not the data) is checkpointed, and the sorted member list and the date
    bounds are scalar subqueries over it; the arrays hold one slot per day
    of the span, so their size is set by the calendar. Every member row emits its
    partners above it, and the pair rows are joined by key to the partner's
    array, so pairs spread over all tasks. Nothing emits one row per pair and
    date, and all arithmetic is built-in higher-order functions in the JVM.
    """
    symbols = members.select(vendor_symbol(F.col("cod")).alias("symbol")).distinct()
    rets = returns.where(F.col("ret").isNotNull()).join(symbols, "symbol", "left_semi").select(
        "symbol", "trade_date", "ret"
    )
    per_symbol = materialize(
        rets.groupBy("symbol").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    )
    member_list = per_symbol.select(F.array_sort(F.collect_list("symbol"))).scalar()
    first_day = per_symbol.select(F.min("_first")).scalar()
    last_day = per_symbol.select(F.max("_last")).scalar()
    # One row per member and calendar day, joined by key to its returns, then
    # gathered in date order: a dense array without any per-element lookup.
    axis = per_symbol.select("symbol", F.explode(F.sequence(first_day, last_day)).alias("trade_date"))
    dense = axis.join(rets, ["symbol", "trade_date"], "left")
    series = (
        dense.groupBy("symbol")
        .agg(F.array_sort(F.collect_list(F.struct("trade_date", "ret"))).alias("_s"))
        .withColumn("_members", member_list)
        .select("symbol", "_members", F.transform("_s", lambda e: e["ret"]).alias("series"))
    )
    a = series.select(
        F.col("symbol").alias("symbol_a"),
        F.col("series").alias("sa"),
        F.explode(F.filter("_members", lambda m: m > F.col("symbol"))).alias("symbol_b"),
    )
    b = series.select(F.col("symbol").alias("symbol_b"), F.col("series").alias("sb"))
    pairs = a.join(b, "symbol_b")
    both = F.filter(
        F.zip_with("sa", "sb", lambda x, y: F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))),
        lambda p: p.isNotNull(),
    )
    with_xy = pairs.select("symbol_a", "symbol_b", both.alias("xy"))
    with_mean = (
        with_xy.withColumn("n", F.size("xy").cast("int"))
        .where(F.col("n") >= min_common)
        .withColumn("mx", _array_sum(F.transform("xy", lambda p: p["x"])) / F.col("n"))
        .withColumn("my", _array_sum(F.transform("xy", lambda p: p["y"])) / F.col("n"))
    )

    def dx(p: Column) -> Column:
        return p["x"] - F.col("mx")

    def dy(p: Column) -> Column:
        return p["y"] - F.col("my")

    sxy = _array_sum(F.transform("xy", lambda p: dx(p) * dy(p)))
    sxx = _array_sum(F.transform("xy", lambda p: dx(p) * dx(p)))
    syy = _array_sum(F.transform("xy", lambda p: dy(p) * dy(p)))
    stats = with_mean.select("symbol_a", "symbol_b", "n", sxy.alias("sxy"), sxx.alias("sxx"), syy.alias("syy"))
    corr = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return stats.select("symbol_a", "symbol_b", "n", corr.alias("corr"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def run_page_one(pages: DataFrame) -> DataFrame:
    """Page 1 of each ingest run: its latest HTTP 200 attempt with a JSON body."""
    ok = (F.col("http_status") == 200) & is_json(F.col("body"))
    attempts = pages.where(F.col("run_id").isNotNull() & (F.col("page_number") == 1) & ok)
    best = attempts.groupBy("run_id").agg(
        F.max_by(F.struct("fetch_id", "snapshot_id", "body"), F.struct("fetched_at", "fetch_id")).alias("_b")
    )
    results = parse_body(F.col("_b.body"))["results"]
    return best.select("run_id", "_b.snapshot_id", "_b.fetch_id", results.alias("results"))


def run_universe(runs: DataFrame, page_one: DataFrame) -> DataFrame:
    """Selected tickers of every run: page 1 constituents in feed order, cut to
    the run's ticker limit (all when null)."""
    entries = page_one.select("run_id", F.posexplode("results").alias("ordinal", "_r")).select(
        "run_id", F.col("ordinal").cast("int").alias("ordinal"), F.col("_r.cod").alias("cod")
    )
    limits = runs.select("run_id", "ticker_limit")
    kept = entries.join(limits, "run_id").where(
        F.col("ticker_limit").isNull() | (F.col("ordinal") < F.col("ticker_limit"))
    )
    return kept.select("run_id", "ordinal", "cod", vendor_symbol(F.col("cod")).alias("symbol"))
