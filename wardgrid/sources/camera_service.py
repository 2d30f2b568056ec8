"""Reader for the camera inventory, served by a paginated JSON API.

Example page: {"page_cnt": 12, "cameras": [{"camera_id": "a", "lo": 126.1, "la": 36.2}]}.
"""

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = "cameras array<struct<camera_id: string, lo: double, la: double>>"


@dataclass(frozen=True)
class CameraService:
    """Client for the camera inventory API.

    `url` contains a 1-based `{page}` placeholder. `connections` limits concurrent requests.
    """

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    timeout_seconds: float = 60.0

    def pages(self, spark: SparkSession) -> DataFrame:
        """Fetch each page's `body` on the executors. Fails if any page exhausts its retries."""

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page_number in batch["id"].to_pylist():
                    yield pa.record_batch({"body": [self._page(page_number)]})

        page_count = int(json.loads(self._page(1))["page_cnt"])
        num_partitions = max(1, min(page_count, self.connections))
        return spark.range(1, page_count + 1, numPartitions=num_partitions).mapInArrow(
            fetch_pages, "body string"
        )

    def _page(self, page_number: int) -> str:
        request = Request(
            self.url.replace("{page}", str(page_number)), headers=dict(self.headers)
        )
        for attempt in range(self.attempts - 1):
            try:
                return self._get(request)
            except OSError:
                time.sleep(self.pause_seconds * 2**attempt)
        return self._get(request)

    def _get(self, request: Request) -> str:
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def parse_camera_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per listed camera. A malformed page fails the read to avoid undercounting."""
    parsed_page = F.from_json("body", PAGE_SCHEMA, {"mode": "FAILFAST"})
    cameras = F.coalesce(parsed_page.cameras, F.raise_error("A page lists no cameras"))
    return pages_df.select(F.inline(cameras))
