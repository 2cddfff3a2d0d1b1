"""Allows or blocks URLs by pattern rules, running few patterns per URL.

Each rule is filed under the rarest of the literal tokens that any URL it fits
must contain, as counted over the URLs themselves.  A URL's tokens then fetch
the rules worth trying, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"[A-Za-z0-9]+")
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried on host and path end to end; ``tokens`` occur in all that it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start with the given one.

    ``site`` is a host and a path, like ``example.com/news/``.
    """
    tokens = TOKEN.findall(site)
    # A path may go on after the rule's end, so a token that the rule ends with may be cut.
    whole = tokens[:-1] if site[-1:].isalnum() else tokens
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(site)}", tuple(whole))


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty for a null or a text without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


def count_tokens(batches: Iterator[pa.RecordBatch], wanted: frozenset[str]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for url in batch.column("url").to_pylist():
            counts.update(wanted.intersection(TOKEN.findall("".join(split_address(url)))))
    yield pa.RecordBatch.from_pydict({"token": pa.array(list(counts), pa.string()), "urls": pa.array(list(counts.values()), pa.int64())})


def judge(batches: Iterator[pa.RecordBatch], index: dict[str | None, list[tuple[Rule, re.Pattern]]], otherwise: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for url in batch.column("url").to_pylist():
            host, path = split_address(url)
            address = host + path
            tried = [rule for token in {None, *TOKEN.findall(address)} for rule in index.get(token, ())]
            fits = [rule for rule, pattern in tried if pattern.match(address)]
            best = max(fits, key=lambda rule: (len(rule.name), rule.name), default=None)
            out.append((host, path, best and best.name, best.verdict if best else otherwise))
        columns = list(zip(*out)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)], ["page_id", "host", "path", "rule", "verdict"]
        )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge every row's ``url``; the fitting rule with the longest name wins.

    ``pages`` needs ``page_id`` (long) and ``url``; other columns are ignored.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``otherwise`` if none fits), one row per input row.  A null URL,
    or one without ``://``, has an empty host and path.  The rules travel with
    the tasks, so their number, not the data, sets the memory needed.
    """
    urls = pages.select("page_id", "url")
    wanted = frozenset(token for rule in rules for token in rule.tokens)
    counted = urls.mapInArrow(partial(count_tokens, wanted=wanted), "token string, urls long")
    frequency = {row["token"]: row["urls"] for row in counted.groupBy("token").agg(F.sum("urls").alias("urls")).collect()}
    index = defaultdict(list)
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (frequency.get(token, 0), token), default=None)
        index[rarest].append((rule, re.compile(rule.pattern)))
    return urls.mapInArrow(
        partial(judge, index=dict(index), otherwise=otherwise), "page_id long, host string, path string, rule string, verdict string"
    )


#: What the page crawl takes and leaves.
PAGE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), PAGE_RULES)
