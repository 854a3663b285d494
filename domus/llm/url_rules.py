"""URL filtering by many pattern rules, each found through its rarest literal token.

A rule is a regular expression over ``host + path``.  Running every expression on
every URL would cost rules times URLs, so each rule is filed under one literal
token (a run of letters and digits) that all its matches contain: the one that
the fewest URLs have.  A URL's tokens then fetch the few rules that can match, and
only those run.  Rules without a literal token run on every URL.

The longest matching site rule decides; where none matches, any matching junk
pattern blocks and all other URLs are allowed.

Defined results: a null URL, or one without ``://``, has an empty host and path
and is allowed; equal URLs get equal verdicts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``literals`` are tokens that every matching URL contains as whole tokens, in lower case."""

    name: str
    pattern: str
    verdict: str
    literals: tuple[str, ...]
    site: bool = False  # site rules overrule patterns, the longest name first


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, all its subdomains, and the paths that start with ``path``."""
    return UrlRule(host + path, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", verdict,
                   tuple(re.findall(TOKEN, host.lower())), site=True)


SITE_RULES = (
    site_rule("block", "net", "/"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)

#: Words that name a kind of junk, as whole words of a host or as a folder of a path.
JUNK_WORDS = {
    "gambling": "casino casinos poker roulette blackjack baccarat jackpot jackpots betting bets sportsbook sportsbooks "
                "bookmaker bookmakers gambling",
    "pills": "pills viagra cialis levitra kamagra sildenafil tadalafil tramadol xanax phentermine",
    "adult": "adult porn porno pornos xxx nsfw hentai milf escorts camgirls sexcam sexcams",
    "advertising": "ads adserver adservers adservice adserving advert adverts popunder popunders popads",
    "spam": "spam",
}
#: Pairs of words that name junk only together, side by side in a host or path.
JUNK_PAIRS = {
    "gambling": ("online free slot", "slots"),
    "advertising": ("ad banner", "server servers network exchange click"),
    "tracking": ("ad click link email visitor user pixel", "track tracker trackers tracking"),
    "tracking image": ("pixel beacon", "gif png"),
}
#: Words that make a junk word harmless, before and after it.
HARMLESS_BEFORE = ("anti", "no", "stop", "young", "responsible")
HARMLESS_AFTER = ("education", "learning", "literacy", "school", "care", "filter", "help", "aware", "addiction")


def junk_word_rule(kind: str, word: str) -> UrlRule:
    """A last part of a path, as in ``/wiki/Casino``, is the title of a page and no folder."""
    before = "".join(f"(?<!(?<![a-z0-9]){w}[-.])" for w in HARMLESS_BEFORE)
    after = rf"(?![a-z0-9]|[-.](?:{'|'.join(HARMLESS_AFTER)})(?![a-z0-9]))"
    return UrlRule(f"{kind}: {word}", rf"(?ai)\A[^/]*(?<![a-z0-9]){before}{word}{after}|/{word}/", "block", (word,))


def junk_pair_rule(kind: str, first: str, second: str) -> UrlRule:
    return UrlRule(f"{kind}: {first} {second}", rf"(?ai)(?<![a-z0-9]){first}[-_./]{second}(?![a-z0-9])", "block",
                   (first, second))


JUNK_PATTERNS = (
    *(junk_word_rule(kind, word) for kind, words in JUNK_WORDS.items() for word in words.split()),
    *(junk_pair_rule(kind, first, second) for kind, (firsts, seconds) in JUNK_PAIRS.items()
      for first in firsts.split() for second in seconds.split()))

RULES = SITE_RULES + JUNK_PATTERNS


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Rules by their rarest literal token."""

    def __init__(self, rules: tuple[UrlRule, ...], token_counts: dict[str, int]):
        self.always: list[tuple[re.Pattern, UrlRule]] = []
        self.by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = {}
        for rule in rules:
            entry = (re.compile(rule.pattern), rule)
            if rule.literals:
                rarest = min(rule.literals, key=lambda t: (token_counts.get(t, 0), t))
                self.by_token.setdefault(rarest, []).append(entry)
            else:
                self.always.append(entry)

    def matches(self, host: str, path: str) -> list[UrlRule]:
        place = host + path
        found = list(self.always)
        for token in set(re.findall(TOKEN, place.lower())):
            found += self.by_token.get(token, ())
        return [rule for pattern, rule in found if pattern.search(place)]

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """The deciding site rule, the verdict, and the junk pattern that blocked, if one did."""
        matching = self.matches(host, path)
        sites = [r for r in matching if r.site]
        if sites:
            rule = max(sites, key=lambda r: (len(r.name), r.name))
            return rule.name, rule.verdict, None
        junk = min((r.name for r in matching if r.verdict == "block"), default=None)
        return None, "block" if junk else "allow", junk


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Judge every row's ``url``; returns page_id, host, path, rule, verdict and pattern.

    Token frequencies are counted over all URLs, for the tokens of the rules only.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    literals = sorted({t for r in rules for t in r.literals})
    place = F.lower(F.concat("host", "path"))
    seen = urls.select(F.explode(F.array_intersect(
        F.split(place, "[^a-z0-9]+"), F.array(*map(F.lit, literals)))).alias("token")) if literals else None
    # At most one row for each token of the rules.
    counts = {r["token"]: r["count"] for r in seen.groupBy("token").count().collect()} if literals else {}
    index = RuleIndex(rules, counts)

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.judge(h, p) for h, p in zip(hosts, paths)],
                            columns=["rule", "verdict", "pattern"], dtype=object)

    return urls.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*")
