"""Extracts the main text of web pages by removing the lines they share with the pages at the nearest URLs.

Pages on the same host with similar paths share a template. All pages are therefore sorted by host and path,
each page's lines are aligned with those of its nearest neighbours (its partners), and shared lines are removed.
Pages are range-partitioned into roughly equal sizes, which splits up large hosts, and the text is shuffled once.

Duplicates reveal nothing about the template, so a partner can be any number of pages or ranges away. Partners are
selected by content signature (the `outline` column), which holds the hashes of a page's content lines. Partners
in other ranges are replicated to the ranges that need them as guest rows.
"""

from __future__ import annotations

import pickle
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tidemill.llm.documents import text_or_empty, to_utf8_bytes
from tidemill.llm.html_lines import ARTICLE, FURNITURE, Line, extract_lines
from tidemill.llm.workers import arrow_schema, broadcast_with_code, to_batches, to_rows
from tidemill.operators.joins import broadcast_if_small
from tidemill.runtime import materialize
from tidemill.session import task_count

TEXT_SCHEMA = "page_id bigint, url string, text string, partner_id bigint, n_lines bigint, n_shared_lines bigint"
_SIGNATURE_SCHEMA = "url_range int, address binary, outline binary"
_PARSED_SCHEMA = (
    f"{_SIGNATURE_SCHEMA}, is_guest boolean, page_id bigint, url string, lines binary"
)
_REQUEST_SCHEMA = f"{_SIGNATURE_SCHEMA}, asker int, request binary"
_RESPONSE_SCHEMA = "asker int, request binary, ranges_away int, step int, address binary, outline binary"
_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#\x00]*)([^#\x00]*)"
# Above this size, a host's buffered pages spill to the task's local disk during partner selection.
_SPOOL_BYTES = 32 << 20


class _Page(NamedTuple):
    """A parsed page. `is_guest` marks a page replicated from another range only to serve as a partner."""

    is_guest: bool
    page_id: int | None
    url: str | None
    lines: list[Line]


def extract_main_text(
    pages: DataFrame, partners: int = 2, min_range_pages: int = 200
) -> DataFrame:
    """Return the main `text` (one line per block) and extraction metadata for each `page_id`, `url`, `html` row.

    A line is removed if it aligns with a line in each of the `partners` nearest pages; `partner_id` identifies the
    first. Using more than one partner preserves sentences that two articles share by chance. A neighbour that
    contains all of the page's content is skipped as a duplicate, with no limit on how many are skipped. Neighbours
    with identical content count once, and distance ties go to the earlier page.

    Markup resolves cases that differencing cannot. Paragraphs in an <article> are kept even if shared, while
    marked-up boilerplate such as adverts and comments is removed even though it varies between pages. A page with
    no host or no neighbour is therefore filtered by markup alone. Null HTML yields empty text. Duplicate rows and
    rows with null ids each produce their own output row.
    """
    spark = pages.sparkSession
    url = F.make_valid_utf8(F.col("url").cast("string"))
    html = to_utf8_bytes(F.col("html"))
    keyed_pages = pages.select(
        _page_sort_key(url, html),
        F.col("page_id").cast("long"),
        url.alias("url"),
        html.alias("html"),
    )
    n_ranges = min(task_count(spark), 1 + pages.count() // min_range_pages)
    salted = keyed_pages.select("address", F.rand(0).alias("salt")).repartitionByRange(
        n_ranges, "address", "salt"
    )
    range_starts = (
        salted.groupBy(F.spark_partition_id()).agg(F.min("address")).collect()
    )
    layout = broadcast_with_code(
        spark, _RangeLayout(start for _, start in range_starts)
    )

    def parse_and_route(rows: Iterator[dict]) -> Iterator[dict]:
        # Distribute duplicate rows round-robin across their ranges. Only the first is also replicated as a guest.
        seen_counts = Counter()
        for page in rows:
            lines = _parse_lines(page.pop("html"))
            sort_key = page["address"]
            page |= {
                "outline": _content_signature(lines),
                "lines": zlib.compress(pickle.dumps(list(map(tuple, lines))), 1),
            }
            key_ranges = layout.value.ranges_of(sort_key)
            occurrence = seen_counts[sort_key]
            owner_range = key_ranges[occurrence % len(key_ranges)]
            target_ranges = {*key_ranges, *(page["guest_of"] or ())}
            if len(target_ranges) > 1:
                seen_counts[sort_key] += 1
            for range_id in [owner_range] if occurrence else target_ranges:
                yield {
                    **page,
                    "url_range": range_id,
                    "is_guest": range_id != owner_range,
                }

    def diff_host_pages(host: bytes, rows: Iterator[dict]) -> Iterator[dict]:
        paired = (
            _with_partners(rows, partners)
            if host
            else ((_deserialize_page(row), []) for row in rows)
        )
        return (
            _remove_shared_lines(page, partner_pages) for page, partner_pages in paired
        )

    remote_partners = _find_cross_range_partners(
        keyed_pages, layout, n_ranges, partners
    )
    routed = keyed_pages.join(
        broadcast_if_small(remote_partners, remote_partners.count()), "address", "left"
    )
    return _map_hosts(
        _map_rows(routed, parse_and_route, _PARSED_SCHEMA),
        n_ranges,
        diff_host_pages,
        TEXT_SCHEMA,
    )


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    right_lines = set(right)
    codes = {line: code for code, line in enumerate(left) if line in right_lines}
    left_indices = [index for index, line in enumerate(left) if line in codes]
    encoded = (
        np.array([codes[line] for line in side if line in codes], np.int32)
        for side in (left, right)
    )
    return [left_indices[index] for index in _hirschberg_align(*encoded)]


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) == 1 or not len(right):
        return [0] if left[0] in right else []
    mid = len(left) // 2
    split = np.argmax(
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + index for index in _hirschberg_align(left[mid:], right[split:])
    ]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == code)), out=lengths[1:]
        )
    return lengths


def _page_sort_key(url: Column, html: Column) -> Column:
    """Build a binary key that sorts by host, then path and query, then page id. Only duplicate rows share a key."""
    host, path = (
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, group) for group in (1, 2)
    )
    parts = (
        F.lower(host),
        path,
        text_or_empty(F.col("page_id")),
        F.hex(F.xxhash64(url, html)),
    )
    return F.concat_ws("\0", *parts).cast("binary").alias("address")


def _get_host(row: dict) -> bytes:
    return row["address"].partition(b"\0")[0]


def _parse_lines(html: bytes) -> list[Line]:
    return extract_lines(html.decode(errors="replace"))


def _get_content_lines(lines: Sequence[Line]) -> list[str]:
    return [line.text for line in lines if line.zone != FURNITURE]


def _content_signature(lines: Sequence[Line]) -> bytes:
    return b"".join(xxh3_64_digest(text.encode()) for text in _get_content_lines(lines))


def _contains_subsequence(signature: bytes, subsequence: bytes) -> bool:
    remaining = iter(array("Q", signature))
    return all(line_hash in remaining for line_hash in array("Q", subsequence))


def _deserialize_page(row: dict) -> _Page:
    lines = list(map(Line._make, pickle.loads(zlib.decompress(row["lines"]))))
    return _Page(row["is_guest"], row["page_id"], row["url"], lines)


class _RangeLayout:
    """Range partition boundaries, built from the first sort key of each range."""

    def __init__(self, range_starts: Iterable[bytes]):
        self._cuts = sorted(map(bytes, range_starts))[1:]

    def ranges_of(self, sort_key: bytes) -> range:
        """Return the range containing the key or, for a heavily duplicated key, all ranges that start with it."""
        last = bisect_right(self._cuts, sort_key)
        return range(min(bisect_left(self._cuts, sort_key) + 1, last), last + 1)

    def span_of(self, host: bytes) -> range:
        """Return the ranges that may contain pages from `host`."""
        return range(
            bisect_left(self._cuts, host + b"\0"),
            bisect_left(self._cuts, host + b"\1") + 1,
        )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(func(to_rows(batches)), schema)

    return df.mapInArrow(map_batches, ddl)


def _map_hosts(
    df: DataFrame,
    n_ranges: int,
    func: Callable[[bytes, Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each host's rows within each range, sorted by `address`."""
    sorted_df = df.repartitionById(n_ranges, "url_range").sortWithinPartitions(
        "address"
    )
    return _map_rows(
        sorted_df,
        lambda rows: chain.from_iterable(
            func(*group) for group in groupby(rows, _get_host)
        ),
        ddl,
    )


def _find_cross_range_partners(
    keyed_pages: DataFrame, layout: Broadcast, n_ranges: int, partners: int
) -> DataFrame:
    """Return the `address` of each cross-range partner, with the ranges that need it in `guest_of`.

    A range with too few local partners on one side sends one request per signature to all of the host's ranges on
    that side, and keeps the nearest responses. Pages are parsed separately for this step to avoid storing text.
    """

    def compute_signatures(rows: Iterator[dict]) -> Iterator[dict]:
        replicated_keys = set()
        for page in rows:
            host, sort_key = _get_host(page), page["address"]
            if (
                host
                and len(layout.value.span_of(host)) > 1
                and sort_key not in replicated_keys
            ):
                if len(key_ranges := layout.value.ranges_of(sort_key)) > 1:
                    replicated_keys.add(sort_key)
                page["outline"] = _content_signature(_parse_lines(page.pop("html")))
                yield from ({**page, "url_range": range_id} for range_id in key_ranges)

    def build_requests(host: bytes, rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows)
        host_ranges = layout.value.span_of(host)
        local_range = first_row["url_range"]
        local_signatures = [row["outline"] for row in chain([first_row], rows)]
        unresolved = dict.fromkeys(
            (signature, target_ranges)
            for ordered, target_ranges in (
                (local_signatures, range(host_ranges.start, local_range)),
                (local_signatures[::-1], range(local_range + 1, host_ranges.stop)),
            )
            for signature, matches in zip(
                ordered, _find_nearest_preceding(ordered, partners), strict=True
            )
            if signature and len(matches) < partners
        )
        for request_index, (signature, target_ranges) in enumerate(unresolved):
            request = {
                **first_row,
                "outline": signature,
                "asker": local_range,
                "request": b"%b %d" % (host, request_index),
            }
            yield from (
                {**request, "url_range": range_id} for range_id in target_ranges
            )

    signatures = materialize(
        _map_rows(
            keyed_pages.select("address", "html"), compute_signatures, _SIGNATURE_SCHEMA
        ),
        "outlines",
    )
    requests_and_signatures = _map_hosts(
        signatures, n_ranges, build_requests, _REQUEST_SCHEMA
    ).unionByName(signatures, allowMissingColumns=True)
    responses = _map_hosts(
        requests_and_signatures,
        n_ranges,
        lambda _, rows: _answer_partner_requests(rows, partners),
        _RESPONSE_SCHEMA,
    )
    nearest = (
        responses.repartition("asker", "request")
        .groupBy("asker", "request", "outline")
        .agg(F.min(F.struct("ranges_away", "step", "address")).alias("offer"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("asker", "request").orderBy("offer")
            ),
        )
        .where(F.col("place") <= partners)
        .select("asker", "offer.address")
    )
    return materialize(
        nearest.groupBy("address").agg(F.collect_set("asker").alias("guest_of")),
        "guests",
    )


def _answer_partner_requests(rows: Iterable[dict], partners: int) -> Iterator[dict]:
    """For each request among a host's rows, yield the candidate partners nearest to the requesting range."""
    first_keys = {}
    last_keys = OrderedDict()
    requests = defaultdict(list)
    for row in rows:
        if row["asker"] is None:
            first_keys.setdefault(row["outline"], row["address"])
            last_keys[row["outline"]] = row["address"]
            last_keys.move_to_end(row["outline"], last=False)
        else:
            requests[row["outline"], row["asker"] < row["url_range"]].append(row)
    for (query_signature, from_earlier_range), request_rows in requests.items():
        candidates = (
            page
            for page in (first_keys if from_earlier_range else last_keys).items()
            if not _contains_subsequence(page[0], query_signature)
        )
        for rank, (signature, sort_key) in enumerate(islice(candidates, partners)):
            for row in request_rows:
                range_distance = abs(row["url_range"] - row["asker"])
                yield {
                    **row,
                    "ranges_away": range_distance,
                    "step": rank,
                    "address": sort_key,
                    "outline": signature,
                }


def _find_nearest_preceding(
    signatures: Sequence[bytes], count: int
) -> Iterator[list[int]]:
    """For each signature, yield the indices of the `count` nearest distinct preceding ones that do not contain it.

    Only the latest occurrence of each signature is tracked. A search that reaches a duplicate reuses its result.
    """
    latest: OrderedDict[bytes, tuple[int, list[int]]] = OrderedDict()
    for index, signature in enumerate(signatures):
        matches = {}
        for candidate, (candidate_index, cached_matches) in reversed(latest.items()):
            if not signature or len(matches) == count:
                break
            if candidate == signature:
                for cached_index in cached_matches:
                    matches.setdefault(signatures[cached_index], cached_index)
                break
            if not _contains_subsequence(candidate, signature):
                matches[candidate] = candidate_index
        nearest = list(matches.values())[:count]
        latest[signature] = index, nearest
        latest.move_to_end(signature)
        yield nearest


def _with_partners(
    rows: Iterable[dict], partners: int
) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each of a host's non-guest pages in a range with its partners, ranked by longest common path prefix."""
    with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
        sort_keys = []
        signatures = []
        offsets = array("Q")
        for row in rows:
            sort_keys.append(row.pop("address"))
            signatures.append(row.pop("outline"))
            offsets.append(spool.tell())
            pickle.dump(row, spool)

        @lru_cache(4 * partners)
        def load_page(index: int) -> _Page:
            spool.seek(offsets[index])
            return _deserialize_page(pickle.load(spool))

        reverse_matches = list(_find_nearest_preceding(signatures[::-1], partners))
        for index, preceding in enumerate(
            _find_nearest_preceding(signatures, partners)
        ):
            following = [
                len(signatures) - 1 - other_index
                for other_index in reverse_matches.pop()
            ]
            if (page := load_page(index)).is_guest:
                continue
            candidates = sorted(
                (
                    -len(commonprefix([sort_keys[index], sort_keys[other_index]])),
                    rank,
                    other_index,
                )
                for rank, other_index in chain(
                    enumerate(preceding), enumerate(following)
                )
            )
            index_by_signature = {}
            for *_, other_index in candidates:
                index_by_signature.setdefault(signatures[other_index], other_index)
            yield page, list(
                map(load_page, islice(index_by_signature.values(), partners))
            )


def _remove_shared_lines(page: _Page, partner_pages: Sequence[_Page]) -> dict:
    texts = [line.text for line in page.lines]
    content_indices = {
        index for index, line in enumerate(page.lines) if line.zone != FURNITURE
    }

    def find_shared_indices(partner: _Page) -> set[int]:
        common_indices = set(
            longest_common_subsequence(texts, [line.text for line in partner.lines])
        )
        # A partner's menu or teaser may quote a short page's entire content, which must not leave the page empty.
        return (
            common_indices
            if content_indices - common_indices
            else set(
                longest_common_subsequence(texts, _get_content_lines(partner.lines))
            )
        )

    shared_indices = (
        set.intersection(*map(find_shared_indices, partner_pages))
        if partner_pages
        else set()
    )
    retained_indices = [
        index
        for index in sorted(content_indices)
        if index not in shared_indices or page.lines[index].zone == ARTICLE
    ]
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": "\n".join(
            texts[index]
            for index in _narrow_to_headline_element(page.lines, retained_indices)
        ),
        "partner_id": partner_pages[0].page_id if partner_pages else None,
        "n_lines": len(texts),
        "n_shared_lines": len(shared_indices),
    }


def _narrow_to_headline_element(lines: Sequence[Line], indices: list[int]) -> list[int]:
    """If there is no <article>, restrict `indices` to the smallest element containing the headline and main body.

    This removes unmarked teasers and adverts, which vary between pages.
    """
    headline_indices = [index for index in indices if lines[index].is_headline]
    if (
        not headline_indices
        or headline_indices == indices
        or any(lines[index].zone == ARTICLE for index in indices)
    ):
        return indices
    chars_by_container = Counter()
    for index in set(indices) - set(headline_indices):
        chars_by_container[lines[index].container] += len(lines[index].text)
    main_container = max(sorted(chars_by_container), key=chars_by_container.get)
    body_indices = [
        index for index in indices if lines[index].container == main_container
    ]
    headline_index = headline_indices[
        max(0, bisect_right(headline_indices, body_indices[0]) - 1)
    ]
    first, last = min(headline_index, body_indices[0]), max(
        headline_index, body_indices[-1]
    )
    depth = min(
        [
            lines[body_indices[0]].depth,
            *(line.shared_depth for line in lines[first + 1 : last + 1]),
        ]
    )
    while first > 0 and lines[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].shared_depth >= depth:
        last += 1
    return [index for index in indices if first <= index <= last]
