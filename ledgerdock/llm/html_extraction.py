"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

1. Tokenize each page into tags and words, and hash each host's pages into bounded partitions.
2. Build a suffix array over each partition's concatenated token streams to count the distinct pages
   containing each token n-gram (the ``stretches`` column).
3. Use short anchor hashes to prune most n-grams that occur in no other partition. Counts of all
   candidate repeats are summed by host and n-gram, so they are exact regardless of partitioning.
   Totals for repeated n-grams are sent back only to the partitions that contain them.
4. Drop the text blocks covered by repeated n-grams, and keep the unique runs that form the article.

Repetition cannot detect user comments, one-off ads or the menu of a single-page host. Those blocks
are also dropped when the markup identifies them as boilerplate or they contain only links.
"""

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from ledgerdock.llm.columns import sanitize_text
from ledgerdock.llm.copies import deduplicate_with_counts
from ledgerdock.llm.html_blocks import Block, parse_blocks
from ledgerdock.llm.stretch_screen import (
    ANCHORS_DDL,
    anchor_keys,
    pack_anchor_keys,
    unpack_anchor_keys,
    shared_anchors,
)
from ledgerdock.llm.suffix_array import PageTokenStreams, pages_in, encode_page_tallies
from ledgerdock.llm.url_filter import url_host
from ledgerdock.operators.skew import broadcast_if_small
from ledgerdock.runtime.workspace import materialize

# Fraction of a block's words that repeated n-grams must cover for the block to count as repeated.
_MIN_COVERAGE = 2 / 3
# When locating the body, repeated text is down-weighted by its page count, clamped to these bounds.
_LEAST_DISCOUNT, _MOST_DISCOUNT = 4, 20
_PARTITION_KEYS = ("host", "part")
_PAGE_METADATA_COLUMNS = ["page_id", "url", "copies"]
_COUNTS_DDL = "host string, part long, bucket long, stretches binary, tallies binary"
_PRIMER_PAGES = 128
_PRIMER_PAGE_CHARS = 1 << 16
_PRIMER_BYTES = 512 << 10
_COMPRESSION_LEVEL = 9


@dataclass(frozen=True)
class RepeatRules:
    """Thresholds for treating a sequence of at least ``min_tokens`` tags and words as boilerplate.

    Outside the article, the sequence must be *repeated*: present on at least ``repeat_pages`` of
    the host's pages. Articles may quote each other, so inside one it must belong to a *template*:
    present on at least ``template_pages`` pages, and either on exactly the same pages as a block
    outside the article (regardless of host size) or on ``template_share`` of the host's pages.
    Identical pages count once. ``part_pages`` and ``part_bytes`` bound the work per task and do not
    affect the result.
    """

    min_tokens: int = 8
    repeat_pages: int = 2
    template_share: float = 0.6
    template_pages: int = 4
    part_pages: int = 200
    part_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``repeated_chars`` for every row.

    ``text`` holds the blocks retained from the full ``html``, one per line in page order.
    ``repeated_chars`` counts the removed characters that are repeated within the host. A null or
    empty page yields empty text. Pages without a host are not compared with other pages. Duplicate
    rows count as one page, but each produces an output row. If containers tie for the article body,
    the first is used. Other columns are ignored, and empty input yields empty output. Parsed blocks
    and some n-gram hashes are shuffled; raw HTML is shuffled only for rows that share an id and URL.
    """
    with_host = pages.select(
        "page_id",
        "url",
        url_host(col("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
    deduped = deduplicate_with_counts(with_host, "page_id", "url")
    versioned = deduped.rows.withColumn("version", xxhash64("html"))
    versions = materialize(_distinct_page_versions(versioned), "versions")
    host_stats = materialize(_compute_host_stats(versions, rules), "hosts")
    zstd_dict = _build_dictionary_content(with_host)
    row_hash = xxhash64("page_id", "url", "html")
    blocks = _compress_blocks(col("html"), zstd_dict)
    partitioned = (
        _flag_representative_rows(versioned, versions)
        .withColumns({"draw": row_hash, "blocks": blocks})
        .join(broadcast_if_small(host_stats), "host")
        .withColumn("part", pmod("draw", "parts"))
        .drop("html", "draw")
        .repartition(*_PARTITION_KEYS)
    )
    anchors = partitioned.groupBy(*_PARTITION_KEYS).applyInArrow(
        lambda part: _emit_anchors(part, rules, zstd_dict), ANCHORS_DDL
    )
    shared = anchors.groupBy("host", "bucket").applyInArrow(shared_anchors, ANCHORS_DDL)
    with_shared = partitioned.groupBy(*_PARTITION_KEYS).cogroup(
        shared.groupBy(*_PARTITION_KEYS)
    )
    counts = with_shared.applyInArrow(
        lambda part, matches: _count_stretches(part, matches, rules, zstd_dict),
        _COUNTS_DDL,
    )
    repeats = counts.groupBy("host", "bucket").applyInArrow(
        lambda bucket: _find_repeats(bucket, rules), _COUNTS_DDL
    )
    schema_df = deduped.rows.selectExpr(
        *_PAGE_METADATA_COLUMNS, "'' AS text", "0L n_chars", "0L repeated_chars"
    )
    with_repeats = partitioned.groupBy(*_PARTITION_KEYS).cogroup(
        repeats.groupBy(*_PARTITION_KEYS)
    )
    cleaned = with_repeats.applyInArrow(
        lambda part, matches: _clean(part, matches, rules, zstd_dict),
        schema_df.schema.toNullable(),
    )
    return deduped.unfold(cleaned).drop("copy_no")


def _distinct_page_versions(versioned: DataFrame) -> DataFrame:
    """Return the row count, total bytes and minimum row hash for each distinct page of a host."""
    return versioned.groupBy("host", "version").agg(
        count("*").alias("pages"),
        F.sum(octet_length("html")).alias("bytes"),
        F.min(xxhash64("page_id", "url")).alias("first_row"),
    )


def _flag_representative_rows(versioned: DataFrame, versions: DataFrame) -> DataFrame:
    """Flag one row per distinct page of a host. Only flagged rows contribute to repeat counts."""
    duplicates = versions.filter("pages > 1").select("host", "version", "first_row")
    is_first = coalesce(col("first_row") == xxhash64("page_id", "url"), lit(True))
    return (
        versioned.join(broadcast_if_small(duplicates), ["host", "version"], "left")
        .withColumn("is_witness", is_first & (col("host") != ""))
        .drop("first_row")
    )


def _compute_host_stats(versions: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return each host's distinct page count and the number of partitions for its rows."""
    n_parts = greatest(
        F.sum("pages") / rules.part_pages, F.sum("bytes") / rules.part_bytes
    )
    return versions.groupBy("host").agg(
        count("*").alias("host_pages"), ceil(n_parts).alias("parts")
    )


def _build_dictionary_content(pages: DataFrame) -> bytes:
    """Sample pages for a zstd dictionary. It improves compression and does not affect results."""
    sample = pages.select(substring("html", 1, _PRIMER_PAGE_CHARS)).take(_PRIMER_PAGES)
    return b"".join(_serialize_blocks(page) for (page,) in sample)[:_PRIMER_BYTES]


def _load_zstd_dictionary(primer: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )


def _serialize_blocks(page: str) -> bytes:
    return json.dumps(
        parse_blocks(page), ensure_ascii=False, separators=(",", ":")
    ).encode()


def _compress_blocks(html: Column, primer: bytes) -> Column:
    """Parse a page and compress its blocks, because they are shuffled and then read three times."""

    @arrow_udf("binary")
    def parse(pages: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, _load_zstd_dictionary(primer)
        ).compress
        return pa.array(
            [compress(_serialize_blocks(page.as_py())) for page in pages], pa.binary()
        )

    return parse(html)


def _decompress_blocks(part: pa.Table, primer: bytes) -> list[list[Block]]:
    decompress = zstandard.ZstdDecompressor(_load_zstd_dictionary(primer)).decompress
    serialized = map(decompress, part["blocks"].to_pylist())
    return [[Block(*block) for block in json.loads(blocks)] for blocks in serialized]


def _emit_anchors(part: pa.Table, rules: RepeatRules, primer: bytes) -> pa.Table:
    """Return the anchors to match against the host's other partitions, if there are any."""
    host, part_id, n_parts = (
        part[name][0].as_py() for name in (*_PARTITION_KEYS, "parts")
    )
    streams = PageTokenStreams(
        _decompress_blocks(part, primer) if n_parts > 1 else [], rules.min_tokens
    )
    return pack_anchor_keys(host, part_id, anchor_keys(streams.anchors(), n_parts))


def _count_stretches(
    part: pa.Table, shared: pa.Table, rules: RepeatRules, primer: bytes
) -> pa.Table:
    """Count a partition's candidate repeats, hashed into as many buckets as its host has partitions.

    This avoids skew: each bucket receives about as much data as one partition emits, and at most
    one count per partition even for an n-gram that appears on every page.
    """
    host, part_id, n_parts = (
        part[name][0].as_py() for name in (*_PARTITION_KEYS, "parts")
    )
    streams = PageTokenStreams(_decompress_blocks(part, primer), rules.min_tokens)
    page_tallies = (
        encode_page_tallies(part["version"].to_numpy()) * part["is_witness"].to_numpy()
    )
    ngrams, anchors, tallies = streams.stretch_tallies(page_tallies)
    has_shared_anchor = pd.Index(anchor_keys(anchors, n_parts)).isin(
        unpack_anchor_keys(shared)
    )
    is_candidate = has_shared_anchor | (pages_in(tallies) >= rules.repeat_pages)
    ngrams, tallies = ngrams[is_candidate], tallies[is_candidate]
    buckets = (ngrams >> 32) % n_parts
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return _pack_counts(
        (host, part_id, bucket, ngrams[indices], tallies[indices])
        for bucket, indices in zip(bucket_ids.tolist(), np.split(order, starts[1:]))
    )


def _find_repeats(bucket: pa.Table, rules: RepeatRules) -> pa.Table:
    """Sum a bucket's counts by n-gram and return the totals for each partition's repeats."""
    ngrams, tallies = _unpack_counts(bucket)
    group_ids = pd.factorize(ngrams)[0]
    sums = np.zeros_like(tallies)
    np.add.at(sums, group_ids, tallies)
    totals = sums[group_ids]
    repeats = np.flatnonzero(pages_in(totals) >= rules.repeat_pages)
    ends = np.cumsum(
        pc.binary_length(bucket["stretches"]).to_numpy() // ngrams.itemsize
    )
    source_keys = zip(
        *(bucket[name].to_pylist() for name in (*_PARTITION_KEYS, "bucket"))
    )
    return _pack_counts(
        (*key, ngrams[indices], totals[indices])
        for key, indices in zip(
            source_keys, np.split(repeats, np.searchsorted(repeats, ends))
        )
        if len(indices)
    )


def _pack_counts(
    rows: Iterable[tuple[str, int, int, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Pack many counts into each row, since nearly every word of every page has an n-gram."""
    compress = zstandard.ZstdCompressor().compress
    packed = [
        (*key, ngrams.tobytes(), compress(tally.tobytes()))
        for *key, ngrams, tally in rows
    ]
    key_fields = {"host": pa.string(), "part": pa.int64(), "bucket": pa.int64()}
    row_type = pa.struct(
        key_fields | {"stretches": pa.binary(), "tallies": pa.binary()}
    )
    return pa.Table.from_struct_array(pa.array(packed, row_type))


def _unpack_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams = counts["stretches"].to_pylist()
    tallies = map(
        zstandard.ZstdDecompressor().decompress, counts["tallies"].to_pylist()
    )
    return np.frombuffer(b"".join(ngrams), np.int64), np.frombuffer(
        b"".join(tallies), np.int64
    )


def _clean(
    part: pa.Table, repeats: pa.Table, rules: RepeatRules, primer: bytes
) -> pa.Table:
    pages = _decompress_blocks(part, primer)
    streams = PageTokenStreams(pages, rules.min_tokens)
    tallies = streams.block_tallies(*_unpack_counts(repeats), _MIN_COVERAGE).tolist()
    host_pages = part["host_pages"][0].as_py()
    texts, repeated_chars = [], []
    for blocks, (start, end) in zip(
        pages, pairwise(accumulate(map(len, pages), initial=0))
    ):
        block_tallies = tallies[start:end]
        selected = _select_main_blocks(blocks, block_tallies, host_pages, rules)
        texts.append("\n".join(blocks[i].text for i in selected))
        dropped = set(range(len(blocks))).difference(selected)
        repeated_chars.append(
            sum(len(blocks[i].text) for i in dropped if block_tallies[i])
        )
    return (
        part.select(_PAGE_METADATA_COLUMNS)
        .append_column("text", pa.array(texts, pa.string()))
        .append_column("n_chars", pa.array(map(len, texts), pa.int64()))
        .append_column("repeated_chars", pa.array(repeated_chars, pa.int64()))
    )


def _select_main_blocks(
    blocks: list[Block], tallies: list[int], host_pages: int, rules: RepeatRules
) -> list[int]:
    """Return the indices of a page's main text blocks, including any page-specific title."""

    def count_chars(indices: Iterable[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    doc_freq = list(map(pages_in, tallies))
    threshold = max(rules.template_pages, rules.template_share * host_pages)
    content = [i for i, block in enumerate(blocks) if not block.is_furniture]
    candidates = [
        i
        for i in content
        if not (doc_freq[i] >= threshold or doc_freq[i] and blocks[i].is_links)
    ]
    if article := [i for i in content if blocks[i].in_article]:
        body = [i for i in candidates if blocks[i].in_article]
        # Treat an article with almost no page-specific text as widely duplicated, not as a template.
        body = body if 20 * count_chars(body) > count_chars(article) else article
    else:
        body = _find_unique_text_runs(
            blocks, doc_freq, [i for i in candidates if blocks[i].in_main] or candidates
        )
    template = _find_template_blocks(blocks, tallies, body, rules)
    # Pages that share most of their body are versions of one article, not a templated site section.
    if 2 * count_chars(template) < count_chars(body):
        body, candidates = (
            [i for i in indices if i not in template] for indices in (body, candidates)
        )
    if not body or any(blocks[i].is_title for i in body):
        return body
    return [i for i in candidates if i < body[0] and blocks[i].is_title][-1:] + body


def _find_template_blocks(
    blocks: list[Block], tallies: list[int], body: list[int], rules: RepeatRules
) -> set[int]:
    """Find body blocks that occur on exactly the same pages as a layout block outside the body.

    Blocks shorter than ``min_tokens`` words may repeat by chance, and excerpts of the body repeat
    because the body does, so neither counts as layout. A single layout block can co-occur with a
    line on a few pages by chance, so it needs twice ``template_pages``.
    """
    outside = [
        i
        for i in set(range(len(blocks))).difference(body)
        if pages_in(tallies[i]) >= rules.template_pages
        and len(blocks[i].text.split()) >= rules.min_tokens
    ]
    template = set()
    for tally in {tallies[i] for i in outside}.intersection(tallies[i] for i in body):
        inside = [i for i in body if tallies[i] == tally]
        shingles = set().union(*(_block_shingles(blocks[i], rules) for i in inside))
        layout = (blocks[i] for i in outside if tallies[i] == tally)
        support = sum(
            shingles.isdisjoint(_block_shingles(block, rules)) for block in layout
        )
        if support * pages_in(tally) >= 2 * rules.template_pages:
            template.update(inside)
    return template


def _block_shingles(block: Block, rules: RepeatRules) -> set[tuple[str, ...]]:
    """Return shingles of ``min_tokens // 2`` words, since the rest of an n-gram may be markup."""
    words = block.text.split()
    return set(zip(*(words[i:] for i in range(rules.min_tokens // 2))))


def _find_unique_text_runs(
    blocks: list[Block], doc_freq: list[int], candidates: list[int]
) -> list[int]:
    """Find the runs of unique text that overlap the body, for pages without article markup.

    The body is the container with the most page-specific text, plus containers with the same path.
    ``doc_freq`` is the number of pages containing each block, or 0 if the block is not repeated.
    """
    prose = [i for i in candidates if not blocks[i].is_links]
    scores = Counter()
    for i in prose:
        discount = (
            min(max(doc_freq[i], _LEAST_DISCOUNT), _MOST_DISCOUNT) if doc_freq[i] else 1
        )
        scores[blocks[i].container] += len(blocks[i].text) / discount
    if not scores:
        return []
    best_container = max(scores, key=scores.get)
    core = [i for i in prose if blocks[i].container == best_container]
    is_duplicate = all(doc_freq[i] for i in core)
    unique = {i for i in prose if is_duplicate or not doc_freq[i]}
    core_span = (i for i in candidates if core[0] <= i <= core[-1])
    unique.update(i for i in core_span if blocks[i].container == best_container)
    path = blocks[core[0]].container_path
    runs = (
        list(group)
        for is_unique, group in groupby(range(len(blocks)), lambda i: i in unique)
        if is_unique
    )
    return [
        i
        for run in runs
        if any(blocks[i].container_path == path for i in run)
        for i in run
    ]
