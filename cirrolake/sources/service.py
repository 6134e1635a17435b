"""Call the weather API from the executors, with one request per location and date range."""

import hashlib
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlencode

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cirrolake.functions.dates import utc_now
from cirrolake.schemas import METRICS, RESPONSE_SCHEMA
from cirrolake.sources.responses import HTTP_OK

Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, or ``(None, None)`` if no complete response arrives in time."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """Weather API configuration: endpoint, requested metrics, timeout and retry policy."""

    url: str
    metrics: Sequence[str] = METRICS
    timeout_seconds: float = 30.0
    retries: int = 2
    retry_delay_seconds: float = 5.0
    transport: Transport = http_get


def fetch_responses(
    windows_df: DataFrame, service: Service, callers: int | None = None
) -> DataFrame:
    """Fetch each window that is not ``up_to_date`` and return one response row per attempt.

    ``callers`` limits the number of concurrent requests and defaults to one per core. Every evaluation
    of the result calls the API again, so write it once and read it back.
    """
    num_tasks = callers or windows_df.sparkSession.sparkContext.defaultParallelism
    pending_df = windows_df.where("NOT up_to_date").repartition(num_tasks, "location")
    return pending_df.mapInArrow(partial(_fetch_batches, service), RESPONSE_SCHEMA)


def _fetch_batches(
    service: Service, batches: Iterator[pyarrow.RecordBatch]
) -> Iterator[pyarrow.RecordBatch]:
    schema = to_arrow_schema(RESPONSE_SCHEMA)
    for batch in batches:
        for window in batch.to_pylist():
            yield pyarrow.RecordBatch.from_pylist(
                list(_fetch_with_retries(service, window)), schema
            )


def _fetch_with_retries(service: Service, window: dict) -> Iterator[dict]:
    window_params = {
        name: window[name]
        for name in ("latitude", "longitude", "start_date", "end_date")
    }
    query = urlencode(
        window_params | {"daily": ",".join(service.metrics), "timezone": "UTC"}
    )
    for attempt in range(service.retries + 1):
        time.sleep(attempt * service.retry_delay_seconds)
        fetched_at = utc_now()
        status, body = service.transport(
            f"{service.url}?{query}", service.timeout_seconds
        )
        digest = hashlib.blake2b(
            f"{fetched_at} {attempt} {window['location']}".encode(), digest_size=8
        )
        yield window | {
            "response_id": int.from_bytes(digest.digest(), signed=True),
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }
        if status == HTTP_OK:
            return
