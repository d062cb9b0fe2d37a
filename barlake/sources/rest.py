"""Price-service source: one HTTP GET per planned request, run on executors.

Requests (from :func:`barlake.sources.jobs.request_plan`) are spread over
``concurrency`` partitions and each partition calls the service for its rows
in an Arrow-batched ``mapInPandas``; the partition count caps how many calls
run at once. The HTTP call itself is a small injectable ``transport``
callable, so tests and replays need no network.

Every evaluation of the result calls the service again, so write the answers
to the archive once (:func:`barlake.sources.archive.archive_responses`) and
read them back from there. A retried task can repeat a call; the archive
keeps each answer under its own ``response_id`` and loads are idempotent.

The service token is read on the executor from the environment variable named
by ``token_env`` and never enters a column, the archive or an error text.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.schema import RESPONSE_SCHEMA

#: Parameters a request may send, in order.
PARAMS = ["symbols", "interval", "date_from", "date_to"]

#: ``transport(params) -> (http_status, body, transport_error)``; ``params`` holds only sent parameters.
Transport = Callable[[dict], tuple]


def http_transport(url: str, token_env: str | None = None, timeout: float = 30.0) -> Transport:
    """A transport that GETs ``url`` with the request's parameters as the query string."""

    def call(params: dict) -> tuple:
        query = dict(params)
        if token_env and os.environ.get(token_env):
            query["api_token"] = os.environ[token_env]
        full = f"{url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            try:
                return err.code, err.read().decode("utf-8", errors="replace"), None
            except (http.client.HTTPException, OSError) as cut_off:
                return err.code, None, type(cut_off).__name__
        except (http.client.HTTPException, OSError) as err:  # also an answer that is cut off
            return None, None, type(err).__name__

    return call


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for req in batch.itertuples(index=False):
                params = {k: getattr(req, k) for k in PARAMS if getattr(req, k) is not None}
                status, body, error = transport(params)
                fetched = dt.datetime.now(dt.timezone.utc)
                rows.append({
                    "response_id": uuid.uuid4().int >> 65,
                    "run_id": req.run_id, "request_seq": req.request_seq,
                    **{k: getattr(req, k) for k in PARAMS},
                    "fetched_at": pd.Timestamp(fetched),
                    "http_status": status, "body": body, "transport_error": error,
                })
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
    return fetch


def fetch_responses(requests: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """Call the service once per request row; rows shaped like the answer log.

    Each answer gets a random 63-bit ``response_id``.

    ``requests`` has ``run_id``, ``request_seq`` and the sent parameters
    (null when omitted). Archive the result before using it more than once.
    """
    spread = requests.select("run_id", "request_seq", *PARAMS).repartition(concurrency, "run_id", "request_seq")
    answers = spread.mapInPandas(_fetch_partition(transport), RESPONSE_SCHEMA)
    return answers.withColumn("request_seq", F.col("request_seq").cast("int"))
