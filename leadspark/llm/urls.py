"""URL filtering: host rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds every term of the vocabulary in a URL's host
and path in a single scan.  A term counts only as a whole word.  One strict
term rejects the URL; soft terms reject it when several different ones occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

#: Terms that reject a URL on their own.
STRICT = ("casino", "escorts", "hentai", "porn", "porno", "sexcam", "viagra", "xxx")
#: Terms that are harmless alone and telling together.
SOFT = ("ad", "ads", "adult", "bet", "bets", "bonus", "cam", "cheap", "click", "farm", "free", "jackpot",
        "loan", "loans", "nude", "pill", "pills", "poker", "sex", "spam", "track", "tracker", "win", "x")

#: Rules by host and path prefix; the longest rule that fits a URL decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
RESULT = "host string, path string, rule string, verdict string, strict_terms int, soft_terms int"


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    if len(found):
        found.make_automaton()
    return found


def count_terms(text: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms occur in ``text`` as whole words."""
    automaton, found, text = _automaton(strict, soft), set(), text.lower()
    if not len(automaton):
        return 0, 0
    for end, (term, is_strict) in automaton.iter(text):
        before, after = text[max(0, end - len(term)):end - len(term) + 1], text[end + 1:end + 2]
        if not before.isalnum() and not after.isalnum():
            found.add((term, is_strict))
    hard = sum(is_strict for _, is_strict in found)
    return hard, len(found) - hard


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both empty if the URL is null or has no ``://``."""
    parts = PARTS.search(url or "")
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


def find_rule(host: str, path: str, by_host: Mapping[str, list[str]]) -> str | None:
    """The longest rule for the host or a parent domain whose path starts the URL's path."""
    labels, fits = host.split("."), []
    for k in range(len(labels)):
        parent = ".".join(labels[k:])
        fits += [parent + start for start in by_host.get(parent, ()) if path.startswith(start)]
    return max(fits, key=len, default=None)


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Iterable[str] = STRICT,
                soft: Iterable[str] = SOFT, soft_limit: int = 2) -> DataFrame:
    """Every row with its URL's host, path, deciding rule, verdict and term counts.

    ``verdict`` is the rule's where one fits.  Otherwise it is ``block`` from
    one strict term or ``soft_limit`` different soft terms on, else ``allow``.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Input columns with the names of result columns are replaced.
    """
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append(slash + path)
    strict, soft = tuple(strict), tuple(soft)

    def judge(url):
        host, path = split_url(url)
        hard, mild = count_terms(f"{host} {path}", strict, soft)
        rule = find_rule(host, path, by_host)
        verdict = rules[rule] if rule else "block" if hard or mild >= soft_limit else "allow"
        return host, path, rule, verdict, hard, mild

    @F.pandas_udf(RESULT)
    def judged(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(u) for u in urls], columns=[c.split()[0] for c in RESULT.split(", ")])

    kept = [c for c in pages.columns if c not in {c.split()[0] for c in RESULT.split(", ")}]
    return pages.select(*kept, judged("url").alias("_judged")).select(*kept, "_judged.*")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url")).drop("url")
