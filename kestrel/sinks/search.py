"""Search-index sink: bulk requests of one document per row, sent from each partition."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterable

from pyspark.sql import DataFrame


def bulk_body(index: str, docs: Iterable[dict]) -> bytes:
    """An NDJSON bulk request body: an ``index`` action (no document id) then the document."""
    lines = []
    for doc in docs:
        lines.append(json.dumps({"index": {"_index": index}}))
        lines.append(json.dumps(doc, ensure_ascii=False))
    return ("\n".join(lines) + "\n").encode("utf-8")


def send_bulk(df: DataFrame, doc_col: str, hosts: list[str], index: str, per_request: int = 1000,
              timeout_s: float = 30.0) -> None:
    """Index every row's ``doc_col`` map, ``per_request`` documents per bulk request.

    Requests go out from the executors, one partition at a time; a failed
    request raises, so Spark retries the task (at-least-once delivery).
    """
    urls = [h.rstrip("/") + "/_bulk" for h in hosts]

    def send(rows):
        batch, n = [], 0
        for row in rows:
            batch.append(dict(row[doc_col]))
            if len(batch) >= per_request:
                _post(urls[n % len(urls)], bulk_body(index, batch), timeout_s)
                batch, n = [], n + 1
        if batch:
            _post(urls[n % len(urls)], bulk_body(index, batch), timeout_s)

    df.select(doc_col).foreachPartition(send)


def _post(url: str, body: bytes, timeout_s: float) -> None:
    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(req, timeout=timeout_s) as resp:
        reply = json.loads(resp.read() or b"{}")
    if reply.get("errors"):
        raise RuntimeError(f"bulk request to {url} reported errors")
