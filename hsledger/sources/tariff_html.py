"""Extraction of table rows from landed tariff-schedule pages.

Pages are stored as cp932 HTML bytes. Spark's own decoders either reject the
cp932 charset name or fail on its vendor characters, so decoding and parsing
run in Python on the executors, one Arrow batch of pages at a time
(``mapInArrow``). Each page yields one output row per ``tr`` element; every
later step (row skipping, caption removal, repairs, flattening) is native
Spark over those rows.

The parser follows the usual HTML tree semantics: rows are all ``tr``
elements in document order across all tables, a row's cells are the ``td``
elements below it (``th`` is ignored), and a cell's text is all text below it
with character references decoded and Unicode white space trimmed at both
ends. A new cell closes an unclosed one in the same row, and a new row closes
an unclosed row of the same table.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charset of the landed pages.
PAGE_ENCODING = "cp932"

ROW_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class _RowCollector(HTMLParser):
    """Collects the text of ``td`` cells per ``tr`` element, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[list[str]]] = []
        # Open elements that matter: ("table", None), ("tr", row_index), ("td"/"th", cell parts or None).
        self.stack: list[tuple[str, object]] = []

    def _close_until(self, names: tuple[str, ...], stop: tuple[str, ...]) -> None:
        """Pop open elements down to and including the innermost one named in ``names``, not crossing ``stop``."""
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in stop:
                return
            if tag in names:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.stack.append(("table", None))
        elif tag == "tr":
            self._close_until(("tr",), stop=("table",))
            self.rows.append([])
            self.stack.append(("tr", len(self.rows) - 1))
        elif tag in ("td", "th"):
            self._close_until(("td", "th"), stop=("tr", "table"))
            parts = None
            if tag == "td":
                parts = []
                for name, ref in self.stack:
                    if name == "tr":
                        self.rows[ref].append(parts)
            self.stack.append((tag, parts))

    def handle_endtag(self, tag):
        if tag == "table":
            self._close_until(("table",), stop=())
        elif tag == "tr":
            self._close_until(("tr",), stop=("table",))
        elif tag in ("td", "th"):
            self._close_until((tag,), stop=("tr", "table"))

    def handle_data(self, data):
        # The content of these elements is not text of the page.
        if self.cdata_elem in ("script", "style"):
            return
        for name, parts in self.stack:
            if name == "td":
                parts.append(data)


def page_rows(content: bytes) -> list[list[str]]:
    """The cell texts of every ``tr`` of one page."""
    collector = _RowCollector()
    collector.feed(content.decode(PAGE_ENCODING, errors="replace"))
    collector.close()
    return [["".join(parts).strip() for parts in row] for row in collector.rows]


def _extract_batches(batches):
    for batch in batches:
        for url, content in zip(batch.column("url"), batch.column("content")):
            if not content.is_valid:
                continue
            cells = page_rows(content.as_py())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([url.as_py()] * len(cells), pa.string()),
                    pa.array(range(len(cells)), pa.int32()),
                    pa.array(cells, pa.list_(pa.string())),
                ],
                names=["url", "row_pos", "cells"],
            )


def html_table_rows(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``tr`` of every page: ``url``, ``row_pos`` (from 0) and the ``cells`` texts.

    Only ``url`` and ``content`` are sent to Python; the caller selects which
    fetch of each page to parse before calling this. Pages are spread over
    ``partitions`` tasks (default: twice the cluster's cores) so that parsing
    runs on every core even when the pages sit in a few large files.
    """
    spark = pages.sparkSession
    n = partitions or 2 * spark.sparkContext.defaultParallelism
    spread = pages.select("url", "content").repartition(n, "url")
    return spread.mapInArrow(_extract_batches, ROW_SCHEMA)


def latest_good_pages(pages: DataFrame) -> DataFrame:
    """Per URL, the status-200 fetch with the greatest ``fetched_at``.

    The choice is made on (url, fetched_at) alone; that small table is joined
    back to the page bodies, so page contents are never shuffled for it and the
    join becomes a broadcast once its size is known at run time.
    """
    good = pages.where(F.col("status") == 200)
    latest = good.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return good.join(latest, ["url", "fetched_at"], "left_semi")
