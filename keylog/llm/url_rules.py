"""Allowing or blocking URLs by many pattern rules, of which each URL tries only a few.

A rule is a host and the beginning of a path, such as ``example.com/shop/``. It
fits that host and its subdomains, and every path that begins like that; ``*``
stands for any run of characters, within the host if it is in the host. The longest fitting rule decides.

Rules become regular expressions, and each is filed under one of its *words*:
runs of ASCII letters and digits that every fitting URL holds as whole words. The
word that the fewest URLs hold is taken. A URL looks its own words up and tries
the rules it finds there, so most URLs try none, however many rules there are.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
Repeated rows are judged alike; other columns stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.sources.logs import read_table

WORD = re.compile(r"[A-Za-z0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules held by one expression; more rules make more expressions, whose finds are compared.
RULES_AT_ONCE = 50_000

# Words of rules sent to every task to be counted; more are joined to the counts of all words.
WORDS_TO_BROADCAST = 100_000

# The news sites' own list: whole top-level domains, and the languages of example sites that differ from it.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words at the beginning or end of a host name's part that advertise gambling, pills, adult content, tracking or link farms.
UNWANTED_HOSTS = {
    **{f"{word}-*/": "block" for word in ("adult", "ads", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")},
    **{f"*-{word}.*/": "block" for word in ("adult", "ads", "bets", "casino", "farm", "loans", "pills", "poker", "porn", "tracker")},
}


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host of a URL with A-Z in lower case, and its path; both empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_words(rule: str) -> set[str]:
    """Words that every URL fitting ``rule`` holds: those that no ``*`` and no open end can extend."""
    return {m[0] for m in WORD.finditer(rule) if rule[m.start() - 1 : m.start()] != "*" and rule[m.end() : m.end() + 1] not in ("*", "")}


def expression(rule: str) -> re.Pattern:
    """A rule as a regular expression over host and path together."""
    host, slash, path = rule.partition("/")
    host, path = "[^/]*".join(map(re.escape, host.split("*"))), ".*".join(map(re.escape, path.split("*")))
    return re.compile(r"(?:[^/]*\.)?" + host + slash + path, re.DOTALL)


def word_counts(urls: DataFrame, place: Column, words: set[str]) -> dict[str, int]:
    """How many rows hold each of ``words``; at most one number for each word comes back."""
    known = urls.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    found = urls.select(F.explode(F.array_distinct(F.split(place, "[^A-Za-z0-9]+"))).alias("word"))
    if len(words) <= WORDS_TO_BROADCAST:
        counts = found.join(F.broadcast(known), "word").groupBy("word").count()
    else:
        counts = found.groupBy("word").count().join(known, "word")
    return {r.word: r["count"] for r in counts.collect()}


def filed(rules: Sequence[str], counts: Mapping[str, int]) -> dict[str, list[str]]:
    """Rules under their rarest word; rules without a word are under the empty one, which every URL tries."""
    index: dict[str, list[str]] = {}
    for rule in rules:
        rarest = min(rule_words(rule), key=lambda w: (counts.get(w, 0), w), default="")
        index.setdefault(rarest, []).append(rule)
    return index


def longest_rule(place: Column, index: dict[str, list[str]]) -> Column:
    """The longest rule of ``index`` that fits host and path; of equally long ones the last by name."""

    @F.arrow_udf("string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compiled: dict[str, re.Pattern] = {}

        def fits(rule: str, text: str) -> bool:
            if rule not in compiled:
                compiled[rule] = expression(rule)
            return compiled[rule].match(text) is not None

        def best(text: str | None) -> str | None:
            candidates = [rule for word in {"", *WORD.findall(text)} if word in index for rule in index[word]] if text else []
            return max((r for r in candidates if fits(r, text)), key=lambda r: (len(r), r), default=None)

        for batch in batches:
            yield pa.array([best(text) for text in batch.to_pylist()], pa.string())

    return find(place)


def deciding_rule(urls: DataFrame, place: Column, rules: Sequence[str]) -> Column:
    """The rule that decides over each row's host and path, or null."""
    counts = word_counts(urls, place, {w for rule in rules for w in rule_words(rule)})
    found = []
    for i in range(0, len(rules), RULES_AT_ONCE):
        rule = longest_rule(place, filed(rules[i : i + RULES_AT_ONCE], counts))
        found.append(F.when(rule.isNotNull(), F.struct(F.length(rule).alias("length"), rule.alias("rule"))))
    if not found:
        return F.lit(None).cast("string")
    return (F.greatest(*found) if len(found) > 1 else found[0])["rule"]


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], otherwise: Mapping[str, str] = UNWANTED_HOSTS, url: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and ``verdict`` of each URL.

    ``rules`` maps rules to ``allow`` or ``block``. URLs that fit none of them are judged by
    the rules of ``otherwise``, named in the column ``pattern``, and else allowed.
    """
    host, path = host_and_path(url)
    place = F.concat(host, path)
    verdict_of = lambda column, table: F.element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), column)
    found = pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": deciding_rule(pages, place, list(rules)),
            "pattern": deciding_rule(pages, place, list(otherwise)),
        }
    )
    verdicts = [verdict_of(F.col(name), table) for name, table in (("rule", rules), ("pattern", otherwise)) if table]
    return found.withColumn("pattern", F.when(F.col("rule").isNull(), F.col("pattern"))).withColumn(
        "verdict", F.coalesce(*verdicts, F.lit("allow"))
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may enter a corpus, by the list of sites and else by unwanted host names."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "pattern", "verdict")
