"""URL filter rules, indexed by their rarest literal token.

A rule becomes a regular expression over host and path and a list of literal tokens, runs of
letters and digits that a URL must have as a whole for the rule to fit. Each rule is filed under
the one of them that the fewest URLs have. A URL's own tokens fetch its candidate rules, and
only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.frames import others, read_table

_TOKEN = re.compile(r"[a-z0-9]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that fit a name: `host/path` (a prefix rule) or a pattern.

    A prefix rule fits its host and all subdomains where the path begins with its path. In a
    pattern, ``*`` stands for anything and ``^`` for a boundary: an end of the URL or a character
    other than letters and digits. The longest prefix rule goes before the others, and every
    prefix rule before every pattern.
    """

    name: str
    verdict: str
    pattern: bool = False

    def expression(self) -> str:
        if not self.pattern:
            return r"(?:[^/]*\.)?" + re.escape(self.name)
        parts = {"*": ".*", "^": r"(?:^|$|(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        return ".*" + "".join(parts.get(c) or re.escape(c) for c in self.name)

    def tokens(self) -> list[str]:
        """Tokens of the name that stand between characters which are no wildcards, letters or digits."""
        text = self.name.translate(_LOWER) if self.pattern else "^" + self.name.translate(_LOWER)
        spans = [m.span() for m in _TOKEN.finditer(text)]
        return [text[a:b] for a, b in spans if a and text[a - 1] != "*" and b < len(text) and text[b] != "*"]


#: Rules for whole domains and their sections.
SITE_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)
#: Patterns that mark link farms, advertising and adult or gambling pages anywhere.
PATTERN_RULES = tuple(
    Rule(name, "block", pattern=True)
    for name in ("^spam-farm^", "^link-farm^", "^ads^", "^adserver^", "^doubleclick^", "^casino^", "^porn^", "^xxx^", "^free-download^", "^malware^")
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for a URL without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class RuleIndex:
    """Rules by rarest token. `seen` has the number of URLs by token; tokens not in it count as 0."""

    def __init__(self, rules: Iterable[Rule], seen: dict[str, int]):
        self.by_token: dict[str, list[tuple[tuple, re.Pattern, Rule]]] = {}
        self.always = []
        for place, rule in enumerate(rules):
            entry = ((rule.pattern, -len(rule.name), place), re.compile(rule.expression(), re.S), rule)
            tokens = rule.tokens()
            if tokens:
                self.by_token.setdefault(min(tokens, key=lambda t: (seen.get(t, 0), t)), []).append(entry)
            else:
                self.always.append(entry)

    def judge(self, host: str, path: str) -> tuple[Rule | None, int]:
        """The rule that decides, if any, and how many rules were candidates."""
        target = host + path
        fetched = [e for t in set(_TOKEN.findall(target.translate(_LOWER))) for e in self.by_token.get(t, ())] + self.always
        fetched.sort(key=lambda e: e[0])
        return next((rule for _, expression, rule in fetched if expression.match(target)), None), len(fetched)


def _apply(rules: tuple[Rule, ...], seen: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, seen)
        for batch in batches:
            out = []
            for url in batch.column("url"):
                host, path = split_url(url.as_py())
                rule, tested = index.judge(host, path)
                site = rule.name if rule and not rule.pattern else None
                out.append((host, path, site, rule.verdict if rule else "allow", rule.name if rule else None, tested))
            kinds = [pa.string()] * 5 + [pa.int32()]
            columns = [pa.array(list(values), kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *ADDED])

    return apply


ADDED = ("host", "path", "rule", "verdict", "decided_by", "candidates")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Judge every URL: adds host, path, rule, verdict, decided_by and candidates.

    `rule` is the site rule that decides (NULL if none does), decided_by the rule of either sort, and
    candidates the number of expressions that were looked at. A URL that no rule fits is allowed, as are NULL
    and malformed ones. Rows keep their other columns; those named like an added one are replaced.
    The list of rules is held by every task, so it should stay below a few million.
    """
    wanted = sorted({t for rule in rules for t in rule.tokens()})
    words = F.array_distinct(F.split(F.lower(F.coalesce("url", F.lit(""))), "[^a-z0-9]+"))
    found = pages.select(F.explode(F.array_intersect(words, F.lit(wanted).cast("array<string>"))).alias("token")).groupBy("token").count()
    seen = {row["token"]: row["count"] for row in found.collect()}
    rest = pages.select(*others(pages, ADDED))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rest.dtypes)
    return rest.mapInArrow(_apply(rules, seen), f"{fields}, host string, path string, rule string, verdict string, decided_by string, candidates int")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the site rules and, where none fits, the pattern rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES + PATTERN_RULES).drop("url")
