"""Allowing or blocking pages by a list of URLs, with a Bloom filter before the exact join.

A listed URL covers its host, all subdomains, and every path that starts with
its own path. A page's URL is put into canonical form and spelled out as all
the listed forms that could cover it; a blocked Bloom filter of the list drops
nearly all of them at once. What it lets pass goes to an exact hash join with
the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.sequences import mix

#: Filter bits per listed URL, and the largest filter in blocks of 64 bytes; a longer list only makes it less selective.
BITS_PER_URL, MOST_BLOCKS = 16, 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url):
    """Host of a URL column: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url):
    """Path of a URL column: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _codes(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key.encode("utf-8", "surrogatepass")) for key in keys], dtype=np.uint64)


def _bits(codes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each code, and the one bit that it sets in each of the block's eight words."""
    shifts = np.arange(8, dtype=np.uint64) * np.uint64(6)
    places = (mix(codes)[:, None] >> shifts) & np.uint64(63)
    return (codes % np.uint64(blocks)).astype(np.int64), np.uint64(1) << places


def _filter_words(blocks: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(_codes(batch.column("key").to_pylist()), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *[pa.array(bits[:, k].view(np.int64)) for k in range(8)]],
                                             names=["block", *[f"w{k}" for k in range(8)]])
    return build


def bloom_filter(listed: DataFrame, count: int) -> np.ndarray:
    """Blocked Bloom filter of the column ``key``: one row of eight 64-bit words per block, at most 4 MB in all."""
    blocks = min(MOST_BLOCKS, count * BITS_PER_URL // 512 + 1)
    words = [f"w{k}" for k in range(8)]
    rows = listed.select("key").mapInArrow(_filter_words(blocks), "block long, " + ", ".join(f"{w} long" for w in words))
    table = rows.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toPandas()
    filled = np.zeros((blocks, 8), dtype=np.uint64)
    filled[table["block"].to_numpy(np.int64)] = table[words].to_numpy(np.int64).view(np.uint64)
    return filled


def _possible(filled: np.ndarray, lengths: list[int]):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, (host, path) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                labels = host.split(".")
                for k in range(len(labels)):
                    domain = ".".join(labels[k:])
                    for length in lengths:
                        if length > len(path):
                            break
                        rows.append(row)
                        keys.append(domain + path[:length])
            if not keys:
                continue
            block, bits = _bits(_codes(keys), len(filled))
            hits = np.flatnonzero(((filled[block] & bits) == bits).all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("url").take(pa.array(np.array(rows)[hits])), pa.array([keys[i] for i in hits], pa.string())],
                names=["url", "key"])
    return probe


def judge_urls(spark: SparkSession, pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``listed`` has ``host``, ``path`` (as the start of paths, with its leading
    slash) and ``verdict``. Of several listed URLs that cover a page the
    longest wins, the longer host among equals; one listed with both verdicts
    blocks. ``rule`` is the host and path of the winner, or null, and then the
    verdict is ``otherwise``. A null URL or one without ``://`` has an empty
    host and path. Rows with a null host in the list are ignored, as are other
    columns; repeated pages are judged alike. Empty tables are fine.
    """
    host, path = F.translate("host", _UPPER, _LOWER), F.coalesce("path", F.lit(""))
    rules = listed.where("host is not null").select(host.alias("rule_host"), path.alias("rule_path"), "verdict")
    rules = rules.withColumn("key", F.concat("rule_host", "rule_path")).groupBy("key").agg(
        F.max("verdict").alias("listed_verdict"), F.max(F.length("rule_host")).alias("host_length"))
    size = rules.count()
    lengths = sorted(r[0] for r in listed.select(F.length(path)).distinct().collect())  # bounded by the longest listed path
    source = pages.select("page_id", F.col("url").cast("string").alias("url"))
    parts = source.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    distinct = parts.where("url is not null").select("url", "host", "path").distinct()
    possible = distinct.mapInArrow(_possible(bloom_filter(rules, size), lengths), "url string, key string")
    winners = possible.join(rules, "key").groupBy("url").agg(
        F.max(F.struct(F.length("key").alias("size"), "host_length", "key", "listed_verdict")).alias("winner"))
    return parts.join(winners, "url", "left").select(
        "page_id", "host", "path", F.col("winner.key").alias("rule"),
        F.coalesce("winner.listed_verdict", F.lit(otherwise)).alias("verdict"))
