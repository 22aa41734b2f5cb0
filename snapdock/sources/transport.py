"""Answers of a snapshot server as byte streams, over HTTP(S) or from a folder.

:func:`answer` opens one document. Its address is empty for the table listing, or a table
name and ``schema``, ``metadata`` or ``read``. A ``file://`` base URL finds the same documents
in a folder::

    <root>/tables.json
    <root>/tables/<encoded name>/schema.json
    <root>/tables/<encoded name>/metadata.json
    <root>/tables/<encoded name>/read.arrows      (may be zero bytes)

The token only ever goes to the server that the options name: redirects are reported, not
followed, and errors never hold it.
"""

from __future__ import annotations

import http.client
import json
import ssl
import urllib.parse
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import BinaryIO, NamedTuple

ARROW_STREAM = "application/vnd.apache.arrow.stream"

# Spellings of verify_ssl (trimmed, any case) that turn certificate checks off.
VERIFY_OFF = ("false", "0", "no", "off", "")


class SnapshotSourceError(RuntimeError):
    """A request failed, was answered with an error, or with something unreadable.

    ``status`` and the whole ``body`` are those of the answer, None without one.
    """

    def __init__(self, message: str, status: int | None = None, body: bytes | None = None):
        super().__init__(message)
        self.status, self.body = status, body


class Server(NamedTuple):
    """Where documents come from; timeouts are in seconds."""
    base_url: str
    token: str
    verify_ssl: bool = True
    api_path: str = "/api/serving/tables"
    connect_timeout: float = 30.0
    read_timeout: float = 600.0


def server(options: Mapping) -> Server:
    """The server that data source options describe.

    ``base_url`` and ``token`` are required; ``verify_ssl`` is on unless clearly off, and
    ``api_path``, ``connect_timeout`` and ``read_timeout`` have defaults.
    """
    given = {k: options.get(k) for k in Server._fields if options.get(k) is not None}
    for name in ("base_url", "token"):
        if not str(given.get(name, "")).strip():
            raise ValueError(f"option '{name}' is required")
    given["base_url"] = str(given["base_url"]).rstrip("/")
    if "verify_ssl" in given:
        given["verify_ssl"] = str(given["verify_ssl"]).strip().lower() not in VERIFY_OFF
    for name in ("connect_timeout", "read_timeout"):
        if name in given:
            given[name] = float(given[name])
    return Server(**given)


@contextmanager
def answer(where: Server, *address: str) -> Iterator[BinaryIO]:
    """The body of one document as a stream that can be peeked at."""
    encoded = [urllib.parse.quote(part, safe="") for part in address]
    url = urllib.parse.urlsplit(where.base_url)
    if url.scheme == "file":
        names = ["tables", *encoded] if encoded else ["tables"]
        path = "/".join([url.path, *names]) + (".arrows" if address[1:] == ("read",) else ".json")
        try:
            body = open(path, "rb")
        except FileNotFoundError:
            raise _refused(where, 404, b"") from None
        with body:
            yield body
        return
    if url.scheme == "https":
        trust = ssl.create_default_context()
        if not where.verify_ssl:
            trust.check_hostname, trust.verify_mode = False, ssl.CERT_NONE
        link = http.client.HTTPSConnection(url.netloc, timeout=where.connect_timeout, context=trust)
    else:
        link = http.client.HTTPConnection(url.netloc, timeout=where.connect_timeout)
    with closing(link):
        try:
            link.connect()
            link.sock.settimeout(where.read_timeout)
            link.request("GET", "/".join([url.path + where.api_path, *encoded]), headers={
                "Authorization": f"Bearer {where.token}",
                "Accept": ARROW_STREAM if address[1:] == ("read",) else "application/json"})
            reply = link.getresponse()
            if reply.status != 200:
                raise _refused(where, reply.status, reply.read())
            yield reply
            if reply.length:
                raise SnapshotSourceError(f"the answer of {where.base_url} ended {reply.length} bytes early")
        except (OSError, http.client.HTTPException) as e:
            raise SnapshotSourceError(f"request to {where.base_url} failed: {e!r}") from None


def _refused(where: Server, status: int, body: bytes) -> SnapshotSourceError:
    why = {404: ": no such table, or a token that is invalid or revoked (servers report both as not found)",
           301: ": a redirect, which is not followed", 302: ": a redirect, which is not followed"}
    return SnapshotSourceError(f"{where.base_url} answered {status}{why.get(status, '')}", status, body)


def document(where: Server, *address: str):
    """One JSON document, parsed."""
    with answer(where, *address) as body:
        try:
            return json.loads(body.read())
        except ValueError:
            raise SnapshotSourceError("the answer is not JSON") from None
