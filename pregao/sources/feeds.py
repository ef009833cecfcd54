"""Fetching portfolio pages from the exchange, distributed over executors.

Every request row is fetched by the task that holds it, with up to five
attempts a few seconds apart; the number of partitions of the request table
caps how many requests run at once. The transport is supplied by the caller,
so the same job runs against the live endpoint, a mirror, or a recorded
replay; it must be importable on executors and free of side effects, since a
retried task repeats its requests.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# A transport takes the request row (as a dict) and the 1-based attempt
# number, and returns (http_status or None, body text or None).
Transport = Callable[[dict, int], tuple]

#: Pages that a task holds before it hands them over.
AT_ONCE = 100
FETCH_RESULT = [
    StructField("attempts", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
]


class FetchError(RuntimeError):
    """A page kept failing after every attempt."""


def http_transport(base_url: str, timeout: float = 30.0) -> Transport:
    """A transport that GETs ``base_url`` followed by the request's
    ``encoded`` parameters."""

    def get(row: dict, attempt: int) -> tuple:
        request = urllib.request.Request(base_url + row["encoded"], headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return get


def _is_json(body: str | None) -> bool:
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return True


def _fetch_one(row: dict, transport: Transport, attempts: int, wait_seconds: float, fail: bool) -> tuple:
    status, body = None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(row, attempt)
        except (OSError, http.client.HTTPException):
            status, body = None, None
        if status == 200 and _is_json(body):
            return attempt, status, body
        if attempt < attempts and wait_seconds > 0:
            time.sleep(wait_seconds)
    if fail:
        raise FetchError(f"page request failed after {attempts} attempts: {row}")
    return attempts, status, body


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    attempts: int = 5,
    wait_seconds: float = 5.0,
    concurrency: int | None = None,
    fail_on_exhaustion: bool = True,
) -> DataFrame:
    """Fetch every request row; adds ``attempts``, ``http_status`` and ``body``.

    A request that fails ``attempts`` times raises (failing the job), unless
    ``fail_on_exhaustion`` is false, in which case its last answer is kept.
    Land the result before using it twice, so the pages are fetched once.
    """
    schema = StructType(requests.schema.fields + FETCH_RESULT)
    if concurrency:
        requests = requests.repartition(concurrency)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i : i + AT_ONCE] for b in batches for i in range(0, len(b), AT_ONCE)):
            rows = batch.to_dict("records")
            results = [_fetch_one(r, transport, attempts, wait_seconds, fail_on_exhaustion) for r in rows]
            out = batch.copy()
            out["attempts"] = [r[0] for r in results]
            out["http_status"] = pd.array([r[1] for r in results], dtype="Int32")
            out["body"] = [r[2] for r in results]
            yield out

    return requests.mapInPandas(run, schema)
