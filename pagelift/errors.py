"""Custom exceptions raised by the jobs."""


class ApiError(RuntimeError):
    """The request for a page required by an export failed. ``status`` is None on a connection failure."""

    def __init__(self, status: int | None, url: str, body_start: str | None):
        status_text = "no response" if status is None else f"status {status}"
        super().__init__(f"{status_text} from {url}: {body_start or ''}")
        self.status = status
        self.url = url
        self.body_start = body_start


class RequestMismatchError(ValueError):
    """An export cannot resume because the landing directory holds pages from a different request."""

    def __init__(self, landing_dir: str, previous_request: str, current_request: str):
        super().__init__(
            f"The pages in {landing_dir} were landed for {previous_request}, not for {current_request}"
        )
        self.earlier = previous_request
        self.asked = current_request


class RowCountMismatchError(RuntimeError):
    """The number of lines written differs from the expected count for one or more exports."""

    def __init__(self, planned: int, written: int):
        detail = (
            "not to the exports that they belong to"
            if planned == written
            else f"{planned} were due"
        )
        super().__init__(f"{written} lines were written, but {detail}")
        self.planned, self.written = planned, written
