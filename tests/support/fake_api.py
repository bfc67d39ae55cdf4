"""A file-backed fake API that opens no port. Its base URL is a directory holding the records and a request log."""

import json
import uuid
from pathlib import Path

from pagelift.sources.http import Request, Response, Transport

TRANSPORT = f"{__name__}:open_transport"


class FakeApi:
    def __init__(self, folder: Path, records: list, **options):
        self.folder = folder
        self.url = str(folder)
        (folder / "log").mkdir(parents=True)
        self.serve(records, **options)

    def serve(
        self,
        records: list,
        page_limit: int | None = None,
        ignores_skip: bool = False,
        answers: dict | None = None,
    ):
        """Configure the responses. ``answers`` maps a ``skip`` offset to a (status, body) that overrides its page."""
        config = {
            "records": records,
            "page_limit": page_limit,
            "ignores_skip": ignores_skip,
            "answers": answers or {},
        }
        (self.folder / "setup.json").write_text(json.dumps(config))

    def requests(self) -> list[dict]:
        logged_requests = [
            json.loads(path.read_text()) for path in (self.folder / "log").iterdir()
        ]
        return sorted(logged_requests, key=lambda request: request["payload"]["skip"])

    def paging(self) -> list[tuple[int, int]]:
        return [
            (request["payload"]["skip"], request["payload"]["take"])
            for request in self.requests()
        ]


def make_records(count: int) -> list[dict]:
    return [{"id": record_id} for record_id in range(count)]


def open_transport() -> Transport:
    def send(request: Request) -> Response:
        folder = Path(request.url.partition("/api/")[0])
        config = json.loads((folder / "setup.json").read_text())
        (folder / "log" / uuid.uuid4().hex).write_text(json.dumps(vars(request)))
        if str(request.payload["skip"]) in config["answers"]:
            return Response(*config["answers"][str(request.payload["skip"])])
        since = request.payload.get("lastUpdate")
        records = [
            record
            for record in config["records"]
            if not since or record["lastUpdate"] >= since
        ]
        skip = 0 if config["ignores_skip"] else request.payload["skip"]
        return Response(
            200,
            json.dumps(
                {
                    "data": records[skip:][: request.payload["take"]][
                        : config["page_limit"]
                    ]
                }
            ),
        )

    return send
