"""Running user code on every record, on the executors.

Handlers run inside ``mapInPandas`` tasks with a bounded thread pool per task,
so slow handlers overlap without unbounded concurrency. Task retries may call
a handler again for the same record (at-least-once), so handlers must be
idempotent; receipts are one row per input row regardless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame


@contextmanager
def prompt_pool(max_concurrency: int) -> Iterator[ThreadPoolExecutor]:
    """A thread pool that is left without waiting for calls that hang."""
    pool = ThreadPoolExecutor(max_workers=max_concurrency)
    try:
        yield pool
    finally:
        pool.shutdown(wait=False, cancel_futures=True)


def dispatch_to_handler(df: DataFrame, handler: Callable[..., object],
                        columns: list[str] | None = None, max_concurrency: int = 4,
                        timeout_s: float | None = 60.0) -> DataFrame:
    """Call ``handler(*row)`` for every row of ``df`` on the executors.

    Returns ``df`` itself as receipts once each call has returned. A handler
    exception (or a call exceeding ``timeout_s``) fails the task and so the
    batch.
    """
    cols = columns or df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with prompt_pool(max_concurrency) as pool:
            for pdf in batches:
                rows = pdf[cols].itertuples(index=False, name=None)
                futures = [pool.submit(handler, *row) for row in rows]
                for fut in futures:
                    fut.result(timeout=timeout_s)
                yield pdf

    return df.mapInPandas(run, schema=df.schema)


def call_provider(df: DataFrame, provider_factory: Callable[[], Callable[[str], object]],
                  on: str, out_schema: str, max_concurrency: int = 8,
                  timeout_s: float | None = 30.0) -> DataFrame:
    """Ask an external provider per row, concurrently within each task.

    ``provider_factory`` is called once per task to open a client; the client
    is called with the value of column ``on`` and returns ``(payload, hit)``.
    Rows with a null ``on`` make no call. Answers come back in input order.
    A call failing or exceeding ``timeout_s`` fails the task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = provider_factory()
        try:
            with prompt_pool(max_concurrency) as pool:
                for pdf in batches:
                    keys = pdf[on].tolist()
                    futures = [None if k is None else pool.submit(client, k) for k in keys]
                    answers = [(None, False) if f is None else f.result(timeout=timeout_s) for f in futures]
                    out = pdf.copy()
                    out["payload"] = [a[0] for a in answers]
                    out["provider_hit"] = [bool(a[1]) for a in answers]
                    yield out
        finally:
            close = getattr(client, "close", None)
            if callable(close):
                close()

    return df.mapInPandas(run, schema=out_schema)
