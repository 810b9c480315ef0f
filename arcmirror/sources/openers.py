"""Openers answer URL requests inside executor tasks.

An opener has two halves:

* ``prepare(requests)`` runs on the driver while the plan is built.  It may
  attach columns to the request rows (a replay host joins its recorded
  answers here, so the data reaches executors through Spark itself).
* ``client()`` returns a small picklable object whose ``request(row, n,
  timeout)`` runs on executors and returns an ``Answer`` or raises
  ``NoAnswer``.  ``n`` is the 1-based number of this request to the URL.

``UrlOpener`` performs real requests with ``urllib`` (http, https, file).
``ReplayPages`` and ``ReplayFiles`` answer from stored tables: the crawl
store's latest fetch of each URL, and a table of hosted files with the
faults each URL shows on its first requests.  They let a whole mirror run be
replayed deterministically, without network access.
"""

from __future__ import annotations

import http.client
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
NOT_FOUND_PAGE = "<html><head><title>404 Not Found</title></head><body><h1>Not Found</h1></body></html>"


class NoAnswer(IOError):
    """The request got no response: connection error or timeout."""


@dataclass
class Answer:
    status: int
    chunks: Iterator[bytes] | None = None
    length: int | None = None
    text: str | None = None
    charset: str | None = None


def chunked(data: bytes, size: int = CHUNK) -> Iterator[bytes]:
    for start in range(0, len(data), size):
        yield data[start:start + size]


# --- real requests -----------------------------------------------------------

def encoded_url(url: str) -> str:
    """The URL as it goes over the wire: spaces and letters outside ASCII
    percent-encoded (host names in IDNA); what is encoded already stays so."""
    parts = urllib.parse.urlsplit(url)
    host = parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode()
    return urllib.parse.urlunsplit(parts._replace(netloc=host, **{
        name: urllib.parse.quote(getattr(parts, name), safe="%/:?@!$&'()*+,;=[]~") for name in ("path", "query", "fragment")}))


class _UrlClient:
    def request(self, row: dict, n: int, timeout: float) -> Answer:
        url = row["url"] if "url" in row else row["file_url"]
        if url.startswith("file://") and url.endswith("/"):
            url = url + "index.html"
        try:
            req = urllib.request.Request(encoded_url(url), headers={"Accept-Encoding": "identity"})
            resp = urllib.request.urlopen(req, timeout=timeout)
        except urllib.error.HTTPError as err:
            charset = err.headers.get_content_charset() if err.headers else None
            return Answer(err.code, _read_chunks(err), _length(err.headers), charset=charset)
        except (OSError, ValueError, http.client.HTTPException) as err:
            raise NoAnswer(f"no_response: {err}") from err
        status = getattr(resp, "status", None) or 200
        return Answer(status, _read_chunks(resp), _length(resp.headers),
                      charset=resp.headers.get_content_charset() if resp.headers else None)


def _length(headers) -> int | None:
    value = headers.get("Content-Length") if headers else None
    return int(value) if value and value.isdigit() else None


def _read_chunks(resp) -> Iterator[bytes]:
    with resp:
        while True:
            chunk = resp.read(CHUNK)
            if not chunk:
                return
            yield chunk


class UrlOpener:
    """Real requests through ``urllib``; a file:// URL ending in '/' serves
    the folder's index.html."""

    def prepare(self, requests: DataFrame, url_col: str = "url") -> DataFrame:
        return requests

    def client(self) -> _UrlClient:
        return _UrlClient()


# --- replay of stored answers -------------------------------------------------

class _PagesClient:
    def request(self, row: dict, n: int, timeout: float) -> Answer:
        if not row.get("host_known"):
            return Answer(404, text=NOT_FOUND_PAGE)
        if row.get("host_status") is None:
            raise NoAnswer(row.get("host_error") or "no_response: no answer")
        return Answer(row["host_status"], text=row.get("host_html"))


class ReplayPages:
    """Answers each URL with its latest stored fetch (greatest fetched_at,
    then page_id): that fetch's status and body, or no answer when it got
    none.  Other URLs answer 404."""

    def __init__(self, pages: DataFrame):
        self.pages = pages
        self._answers: DataFrame | None = None

    def answers(self) -> DataFrame:
        """One row per URL with its recorded answer, computed once per host
        and stored in the shared folder (a crawl asks twice)."""
        if self._answers is None:
            from ..operators.snapshots import latest_fetches
            from ..session import stored
            latest = latest_fetches(self.pages)
            answers = latest.select(
                "url", F.col("http_status").alias("host_status"), F.col("html").alias("host_html"),
                F.col("fetch_error").alias("host_error"), F.lit(True).alias("host_known"))
            self._answers = stored(answers, self.pages.sparkSession, "recorded-answers")
        return self._answers

    def prepare(self, requests: DataFrame, url_col: str = "url") -> DataFrame:
        return requests.join(self.answers().withColumnRenamed("url", url_col), url_col, "left")

    def client(self) -> _PagesClient:
        return _PagesClient()


_HTTP_FAULT = re.compile(r"^http_(\d{3})$")


class _FilesClient:
    def request(self, row: dict, n: int, timeout: float) -> Answer:
        if not row.get("host_known"):
            return Answer(404, iter([b"not found"]))
        faults = row.get("host_faults") or []
        payload = row.get("host_payload")
        length = row.get("host_length")
        if n <= len(faults):
            return self._fault(faults[n - 1], payload, length)
        if payload is None:
            return Answer(404, iter([b"not found"]))
        return Answer(200, chunked(payload), length)

    @staticmethod
    def _fault(fault: str, payload: bytes | None, length: int | None) -> Answer:
        code = _HTTP_FAULT.match(fault or "")
        if code:
            return Answer(int(code.group(1)), iter([b"error"]))
        body = payload or b""
        announced = length if length is not None else len(body)
        if fault == "reset":
            return Answer(200, _broken(body[: len(body) // 2]), announced)
        if fault == "short_body":
            return Answer(200, chunked(body[: max(announced - 1, 0) // 2]), max(announced, 1))
        raise NoAnswer(f"{fault}: no answer" if fault == "timeout" else f"{fault}: request failed")


def _broken(head: bytes) -> Iterator[bytes]:
    if head:
        yield head
    raise ConnectionResetError("reset: connection reset by peer")


class ReplayFiles:
    """Answers file URLs from a table of hosted files (file_url,
    content_length, payload, faults): the n-th request of a URL shows
    faults[n] while n is within the list, then the file is served normally
    -- 404 when the payload is null, and a short body when content_length
    differs from the payload length.  Unknown URLs answer 404."""

    def __init__(self, served: DataFrame):
        self.served = served

    def prepare(self, requests: DataFrame, url_col: str = "file_url") -> DataFrame:
        answers = self.served.select(
            F.col("file_url").alias(url_col), F.col("content_length").alias("host_length"),
            F.col("payload").alias("host_payload"), F.col("faults").alias("host_faults"),
            F.lit(True).alias("host_known"))
        return requests.join(answers, url_col, "left")

    def client(self) -> _FilesClient:
        return _FilesClient()
