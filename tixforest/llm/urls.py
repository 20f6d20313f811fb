"""Judging web addresses by host rules and by a weighted vocabulary.

One automaton finds all terms in an address at once. A term counts only where it stands alone:
no letter or digit touches it. A single strict term rejects an address; soft terms, which also
occur in harmless ones, do so only when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms for adult, gambling, piracy and spam sites; each strict one is enough on its own.
STRICT_TERMS = (
    "camgirls", "cialis", "escorts", "hentai", "keygen", "milf", "onlinecasino", "pokies", "porn", "pornhub",
    "porno", "spam", "spammer", "sportsbook", "viagra", "warez", "xxx",
)
# Terms that need company: they also name towns, health pages, games, shops and offers.
SOFT_TERMS = (
    "ads", "adult", "adults", "bet", "bets", "betting", "bonus", "casino", "cheap", "crack", "dating", "discount",
    "erotic", "fetish", "free", "hot", "jackpot", "loans", "money", "naked", "nude", "pharmacy", "pills", "poker",
    "popup", "prize", "replica", "sex", "sexy", "slots", "torrent", "track", "tracker", "tracking", "webcam", "win",
    "winner", "x",
)
DISTINCT_SOFT_TERMS = 2


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, distinct_soft: int = DISTINCT_SOFT_TERMS) -> DataFrame:
    """``page_id, host, path, rule, verdict, terms`` for every page.

    ``rules`` are ``(verdict, host, path)`` and fit the host, its subdomains and all paths that
    start with the rule's; the longest rule wins and decides. Without one, the vocabulary does,
    over the whole address with A-Z in lower case; ``terms`` lists what it found. An address that
    is null or lacks ``://`` has an empty host and path and fits no rule.
    """
    rule_of: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        rule_of.setdefault(host, []).append((path, verdict))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ahocorasick.Automaton()
        for term in (*soft, *strict):
            vocabulary.add_word(term, (term, term in strict))
        vocabulary.make_automaton()
        for batch in batches:
            rows = []
            for host, path, url in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "url")), strict=True):
                rule, verdict = _fitting_rule(host, path, rule_of)
                found = _terms(url or "", vocabulary)
                if rule is None:
                    rejected = any(found.values()) or len(found) >= distinct_soft
                    verdict = "block" if rejected else "allow"
                rows.append((rule, verdict, sorted(found)))
            rule, verdict, terms = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(rule, pa.string()),
                 pa.array(verdict, pa.string()), pa.array(terms, pa.list_(pa.string()))],
                ["page_id", "host", "path", "rule", "verdict", "terms"],
            )

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", address, group), F.lit(""))

    parts = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(part(1), letters, letters.lower()).alias("host"),
        part(2).alias("path"),
        F.translate("url", letters, letters.lower()).alias("url"),
    )
    return parts.mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string, terms array<string>"
    )


def _fitting_rule(host: str, path: str, rule_of: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule for the host or a domain above it."""
    best: tuple[str | None, str | None] = (None, None)
    while host:
        for start, verdict in rule_of.get(host, ()):
            if path.startswith(start) and len(host + start) > len(best[0] or ""):
                best = (host + start, verdict)
        host = host.partition(".")[2]
    return best


def _terms(url: str, vocabulary: ahocorasick.Automaton) -> dict[str, bool]:
    """Terms that stand alone in the address, and whether each is strict."""
    found = {}
    for end, (term, is_strict) in vocabulary.iter(url):
        begin = end + 1 - len(term)
        if not (begin and url[begin - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            found[term] = is_strict
    return found
