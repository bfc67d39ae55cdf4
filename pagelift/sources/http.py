"""The HTTP client for all API calls. It runs in Spark's Python workers and returns response bodies unchanged."""

import json
import os
import re
import sys
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark import cloudpickle

# Pickle this module by value, so the workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The API key header, and the JSON paths that may hold a response's item list, in order of precedence.
API_KEY_HEADER = "x-api-key"
LIST_PATHS = ((), ("data",), ("value",), ("value", "data"))

# An offset past the end of any collection that still fits in a 32-bit integer after adding a page size.
_FAR_SKIP = 2**31 - 2**20
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


@dataclass(frozen=True)
class Request:
    """An HTTP request. ``payload`` is the query parameters of a GET, or the JSON body of a POST."""

    method: str
    url: str
    payload: Mapping[str, Any]
    timeout: float
    headers: Mapping[str, str] = field(repr=False)


class Response(NamedTuple):
    """An HTTP response. If unusable, ``status`` is None and ``body`` holds the error. ``retry_after`` is in seconds."""

    status: int | None
    body: str | None
    retry_after: float = 0


class Page(NamedTuple):
    """A response with its parsed items (empty on failure), which tell a task when to stop paginating."""

    status: int | None
    is_json: bool
    body: str | None
    items: list


Transport = Callable[[Request], Response]


def open_http() -> Transport:
    """Create a transport backed by a single keep-alive session."""
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "Fetching from a live API needs the 'requests' package on the workers."
        ) from error

    class Session(requests.Session):
        def rebuild_auth(self, prepared_request, response):
            """Strip the API key, as well as the bearer token, when redirected to another host."""
            if self.should_strip_auth(response.request.url, prepared_request.url):
                prepared_request.headers.pop(API_KEY_HEADER, None)
            super().rebuild_auth(prepared_request, response)

    session = Session()

    def send(request: Request) -> Response:
        payload_kwargs = {
            "params" if request.method == "GET" else "json": request.payload
        }
        try:
            response = session.request(
                request.method,
                request.url,
                headers=request.headers,
                timeout=request.timeout,
                **payload_kwargs,
            )
        except (requests.RequestException, ValueError) as error:
            return Response(None, _format_cause_chain(error))
        declares_charset = "charset" in response.headers.get("Content-Type", "").lower()
        body = (
            response.text
            if declares_charset
            else response.content.decode("utf-8-sig", "replace")
        )
        return Response(
            response.status_code,
            body,
            _parse_retry_after(response.headers.get("Retry-After", "")),
        )

    return send


@dataclass(frozen=True)
class Client:
    """An API client with authentication, timeout and retry settings.

    ``api_key_env`` and ``token_env`` name environment variables on the workers, which keeps secrets out of query plans
    and logs; ``{account_id}`` in a name is substituted. Connection errors, 429 and 5xx are retried up to ``retries``
    times, with exponential backoff from ``backoff`` seconds, or after ``Retry-After`` if that is longer. The request
    fails if ``Retry-After`` exceeds ``max_pause``. ``open_transport`` is called once per task.
    """

    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    max_pause: float = 900.0
    api_key_env: str = "PAGELIFT_API_KEY_{account_id}"
    token_env: str = "PAGELIFT_TOKEN_{account_id}"
    open_transport: Callable[[], Transport] = open_http

    def credentials(
        self,
        account_id: int | None = None,
        api_key: str | None = None,
        token: str | None = None,
    ) -> dict[str, str]:
        """Return the authentication headers, empty if no credential is set. The environment overrides the arguments."""
        api_key = (
            os.environ.get(self.api_key_env.format(account_id=account_id)) or api_key
        )
        token = os.environ.get(self.token_env.format(account_id=account_id)) or token
        headers = {
            API_KEY_HEADER: api_key,
            "Authorization": token and f"Bearer {token}",
        }
        return {name: value for name, value in headers.items() if value}

    def send(
        self,
        transport: Transport,
        method: str,
        url: str,
        payload: Mapping[str, Any],
        credentials: Mapping[str, str],
    ) -> Response:
        """Send a request with retries. If every attempt fails, return the last response."""
        headers = {
            "Accept": "application/json",
            "User-Agent": "pagelift",
            **credentials,
        }
        request = Request(method, url, payload, self.timeout, headers)
        response = transport(request)
        for retry in range(self.retries):
            is_final = (
                response.status is not None
                and response.status != 429
                and response.status < 500
            )
            if is_final or response.retry_after > self.max_pause:
                break
            time.sleep(max(self.backoff * 2**retry, response.retry_after))
            response = transport(request)
        return response

    def fetch_page(
        self,
        transport: Transport,
        method: str,
        url: str,
        payload: Mapping[str, Any],
        credentials: Mapping[str, str],
        previous_page: Page | None = None,
    ) -> Page:
        """Fetch one page. Return a failed page if the server ignores ``skip``, since pagination would never end.

        A page can legitimately have the same items as ``previous_page``, so it fails only if a probe far past the end
        of the collection also returns those items.
        """
        page = parse_page(self.send(transport, method, url, payload, credentials))
        if previous_page and _has_same_items(previous_page, page):
            probe_payload = {**payload, "skip": max(_FAR_SKIP, 2 * payload["skip"])}
            if _has_same_items(
                page,
                parse_page(
                    self.send(transport, method, url, probe_payload, credentials)
                ),
            ):
                return Page(
                    None, False, "the server ignores skip and repeats one page", []
                )
        return page


def parse_json(
    text: str | None,
    parse_int: Callable[[str], Any] = int,
    parse_float: Callable[[str], Any] = float,
) -> tuple[bool, Any]:
    """Parse strict JSON of any nesting depth, and return ``(is_valid, value)``.

    Python refuses to convert integers with thousands of digits, so pass ``str`` or ``float`` for untrusted input.
    """

    def reject_constant(constant: str) -> None:
        raise json.JSONDecodeError("Not a number", constant, 0)

    decoder = json.JSONDecoder(
        parse_constant=reject_constant, parse_int=parse_int, parse_float=parse_float
    )
    try:
        try:
            return True, decoder.decode(text or "")
        except RecursionError:
            return True, _decode_without_recursion(decoder, text)
    except json.JSONDecodeError:
        return False, None


def parse_page(response: Response) -> Page:
    """Parse a response and extract its item list."""
    is_json, body = parse_json(response.body, parse_int=str)
    has_failed = response.status is None or response.status >= 400
    for path in () if has_failed else LIST_PATHS:
        node = body
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        if isinstance(node, list):
            return Page(response.status, is_json, response.body, node)
    return Page(response.status, is_json, response.body, [])


def redact_secrets(text: str | None, credentials: Mapping[str, str]) -> str | None:
    """Replace credentials echoed in a response with ``***``, whether plain, JSON-escaped or URL-encoded."""
    secrets = [value.removeprefix("Bearer ") for value in credentials.values()]
    escaped = [json.dumps(secret)[1:-1] for secret in secrets]
    variants = {
        *secrets,
        *escaped,
        *(s.replace("/", r"\/") for s in escaped),
        *(quote(s, safe="") for s in secrets),
    }
    pattern = "|".join(
        map(re.escape, sorted(filter(None, variants), key=len, reverse=True))
    )
    return re.sub(pattern, "***", text) if text and pattern else text


def _decode_without_recursion(decoder: json.JSONDecoder, text: str) -> Any:
    """Decode JSON with an explicit stack of open containers, using ``decoder`` only for scalars."""
    pos, stack = 0, [[]]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched
        return matched

    def expect(token: str) -> None:
        if not consume(token):
            raise json.JSONDecodeError(f"Expecting {token}", text, pos)

    while True:
        parent, key = stack[-1], None
        if isinstance(parent, dict):
            expect('"')
            key, pos = decoder.raw_decode(text, pos - 1)
            expect(":")
        value, pos = (
            ([], pos)
            if consume("[")
            else ({}, pos) if consume("{") else decoder.raw_decode(text, pos)
        )
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
        if isinstance(value, (list, dict)) and not consume(_closing_bracket(value)):
            stack.append(value)
            continue
        while len(stack) > 1 and not consume(","):
            expect(_closing_bracket(stack.pop()))
        if len(stack) == 1:
            if not _WHITESPACE_PATTERN.fullmatch(text, pos):
                raise json.JSONDecodeError("Extra data", text, pos)
            return stack[0][0]


def _closing_bracket(container: list | dict) -> str:
    return "]" if isinstance(container, list) else "}"


def _has_same_items(left: Page, right: Page) -> bool:
    try:
        return bool(left.items) and left.items == right.items
    except RecursionError:
        return left.body == right.body


def _format_cause_chain(error: BaseException | None) -> str:
    """Format the exception types in the cause chain. Messages are omitted because they may contain credentials."""
    type_names = {}
    while error and id(error) not in type_names:
        type_names[id(error)] = type(error).__name__
        error = error.__cause__ or error.__context__
    return ", from ".join(dict.fromkeys(type_names.values()))


def _parse_retry_after(retry_after: str) -> float:
    """Convert a ``Retry-After`` header, given as seconds or an HTTP date, to a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(mktime_tz(date) - time.time(), 0) if date else 0
