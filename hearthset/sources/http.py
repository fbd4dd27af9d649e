"""HTTP transport used by the download tasks."""

import math
import os
import re
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from email.utils import mktime_tz, parsedate_tz
from functools import cached_property
from http.client import IncompleteRead
from typing import NamedTuple
from urllib.parse import quote, quote_plus, urlsplit

from hearthset import __version__

# Maps each API to its API key query parameter and the executor environment variable that holds
# the key. Spark redacts settings with "secret" in their name from its logs.
API_KEYS = {
    "unsplash": ("client_id", "HEARTHSET_UNSPLASH_SECRET"),
    "flickr": ("api_key", "HEARTHSET_FLICKR_SECRET"),
}

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class Response(NamedTuple):
    """An HTTP response.

    ``retry_after`` is the delay in seconds requested by the server, and ``final_url`` is the URL after
    redirects, if there were any. ``error`` explains why ``content`` is missing.
    """

    status: int
    content_type: str | None
    content: bytes | None
    retry_after: float = 0
    final_url: str | None = None
    error: str | None = None


class RequestNotSentError(Exception):
    """Raised when no request can be sent to a host. The message is safe to store."""


Transport = Callable[[str, float], Response]


class WebTransport:
    """Sends GET requests. HTTP error statuses are returned as responses, not raised.

    Body size is unlimited by default. A body larger than ``max_bytes`` is dropped and ``error`` is set.
    """

    def __init__(self, max_bytes: float = math.inf):
        self._max_bytes = max_bytes

    def __call__(self, url: str, timeout: float) -> Response:
        encoded_url = quote(url.strip(), safe="%/:=&?#+!$,;'@()*[]")
        if urlsplit(encoded_url).scheme not in ("http", "https"):
            raise ValueError("not a web address")
        request = urllib.request.Request(encoded_url)
        deadline = time.monotonic() + timeout
        try:
            response = self._opener.open(request, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        except urllib.error.URLError as error:
            # A DNS failure after a redirect fails only this URL, not the original host.
            if isinstance(error.reason, socket.gaierror) and not hasattr(
                request, "redirect_dict"
            ):
                raise RequestNotSentError("unknown host") from None
            raise
        with response:
            content = _read_body(response, deadline, self._max_bytes)
            return Response(
                response.status,
                response.headers["Content-Type"],
                content,
                _parse_retry_after(response.headers.get("Retry-After", "")),
                final_url=None if response.url == encoded_url else response.url,
                error=f"more than {self._max_bytes} bytes" if content is None else None,
            )

    def __reduce__(self):
        """Pickle without the opener, whose TLS context is not serializable. Each task builds its own."""
        return type(self), (self._max_bytes,)

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        """An opener restricted to HTTP and HTTPS, so redirects cannot reach other URL schemes."""
        opener = urllib.request.OpenerDirector()
        for handler in (
            urllib.request.ProxyHandler,
            urllib.request.HTTPHandler,
            urllib.request.HTTPSHandler,
            urllib.request.HTTPRedirectHandler,
            urllib.request.HTTPErrorProcessor,
            urllib.request.HTTPDefaultErrorHandler,
            urllib.request.UnknownHandler,
        ):
            opener.add_handler(handler())
        opener.addheaders = [("User-Agent", f"hearthset/{__version__}")]
        return opener


http_get = WebTransport()


def get_with_key(
    transport: Transport, source: str, url: str, timeout: float
) -> Response:
    """Send an authenticated API request without exposing the API key to the caller.

    Error responses may echo the key, so it is redacted from the body.
    """
    query_param, env_var = API_KEYS[source]
    api_key = os.environ.get(env_var)
    if not api_key:
        raise RequestNotSentError(f"{env_var} is not set")
    response = transport(f"{url}&{query_param}={quote_plus(api_key)}", timeout)
    content = response.content
    for key_variant in (api_key, quote_plus(api_key)):
        content = content and content.replace(key_variant.encode(), b"***")
    return response._replace(content=content, final_url=None)


def get_page(transport: Transport, url: str, timeout: float) -> Response:
    """Fetch a page and transcode it to UTF-8 if its Content-Type or first 1024 bytes declare a charset."""
    response = transport(url, timeout)
    charset_match = _CHARSET.search(
        f"{response.content_type} {(response.content or b'')[:1024].decode('latin-1')}"
    )
    if not (charset_match and response.content):
        return response
    try:
        return response._replace(
            content=response.content.decode(charset_match[1], "replace").encode()
        )
    except (LookupError, UnicodeError):
        return response


def _parse_retry_after(retry_after: str) -> float:
    """Convert a Retry-After header, given as seconds or an HTTP date, to a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(0, mktime_tz(date) - time.time()) if date else 0


def _read_body(response, deadline: float, max_bytes: float) -> bytes | None:
    """Read the body in chunks, since a socket timeout alone would let a slow server block a task indefinitely."""
    content = bytearray()
    while chunk := response.read1(2**16):
        content += chunk
        if len(content) > max_bytes:
            return None
        if time.monotonic() > deadline:
            raise TimeoutError
    if response.length:
        raise IncompleteRead(bytes(content), response.length)
    return bytes(content)
