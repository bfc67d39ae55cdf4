"""Jobs with exact expected results."""

from pagelift.plans import (
    pages,
    records,
)
from pagelift.streaming import pages as page_streams
from pagelift.streaming import records as record_streams

STREAM_INPUTS = {
    page_streams.stream_pages_to_records: "api_pages",
    page_streams.stream_run_progress: "api_pages",
    page_streams.stream_failure_windows: "api_pages",
    record_streams.stream_upsert_records: "landed_records",
    record_streams.stream_header_keys: "landed_records",
    record_streams.stream_export_folder: "export_files",
}
