"""URL filtering with per-site rules, falling back to a weighted term blocklist when no rule matches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.frames import sanitize_text, expand_struct

ALLOW, BLOCK = "allow", "block"

# Adult, gambling, drug and piracy terms for which a single match marks a URL as spam.
STRICT_TERMS = (
    "camgirl",
    "cialis",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that also occur in legitimate URLs, weighted by how strongly they indicate spam.
SOFT_TERMS = {
    **dict.fromkeys(
        ("bet", "bets", "betting", "casino", "jackpot", "poker", "roulette", "slots"),
        1.5,
    ),
    **dict.fromkeys(("escort", "escorts", "nude", "payday", "pills", "sex"), 1.5),
    **dict.fromkeys(
        (
            "ads",
            "adult",
            "crack",
            "dating",
            "loan",
            "loans",
            "pharmacy",
            "replica",
            "torrent",
        ),
        1.0,
    ),
    **dict.fromkeys(("click", "popup", "track", "tracker", "webcam"), 1.0),
    **dict.fromkeys(("bonus", "buy", "cheap", "free", "hot", "win"), 0.5),
}

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight double, terms array<string>, terms_reject boolean"
_HITS_ARROW_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
        "terms_reject": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TermBlocklist:
    """Rejects URLs based on the terms they contain.

    A URL is rejected if it has any strict term, or at least ``min_soft_terms`` distinct soft terms with a total weight
    of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def matcher(self) -> Callable[[pa.Array], pa.Array]:
        """Build a matcher that counts all terms in one pass over each URL, ignoring matches adjacent to a letter."""
        strict_terms = {term.casefold() for term in self.strict}
        weights = {term.casefold(): weight for term, weight in self.soft.items()}
        automaton = ahocorasick.Automaton()
        for term in strict_terms | weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(url: str) -> tuple:
            normalized = f" {unquote(url).casefold()} "
            matches = automaton.iter(normalized) if len(automaton) else ()
            hits = [
                term
                for end, term in matches
                if not (
                    normalized[end - len(term)].isalpha()
                    or normalized[end + 1].isalpha()
                )
            ]
            num_strict = sum(term in strict_terms for term in hits)
            soft_hits = sorted(set(hits) - strict_terms)
            weight = float(sum(weights[term] for term in soft_hits))
            is_rejected = num_strict > 0 or (
                len(soft_hits) >= self.min_soft_terms and weight >= self.min_soft_weight
            )
            return num_strict, len(soft_hits), weight, sorted(set(hits)), is_rejected

        return lambda urls: pa.array(
            [match_terms(url) for url in urls.to_pylist()], _HITS_ARROW_TYPE
        )


def _parse_host_and_path(url: Column) -> Column:
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    return F.struct(
        host.alias("host"), F.regexp_extract(url, _URL_PATTERN, 2).alias("path")
    )


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the blocklist hits, the matched ``rule`` and the ``verdict`` without a shuffle.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the blocklist is applied
    case-insensitively to the full percent-decoded URL. A URL that is null or has no ``://`` gets an empty host and
    path, so null and empty URLs are allowed. Duplicate rows get the same verdict.
    """
    annotated_df = expand_struct(
        pages, map_texts(url_column, blocklist.matcher, _HITS_SCHEMA)
    )
    annotated_df = expand_struct(
        annotated_df, _parse_host_and_path(sanitize_text(url_column))
    )
    rule = _match_longest_rule(rules)
    blocklist_verdict = F.when(F.col("terms_reject"), BLOCK).otherwise(ALLOW)
    return annotated_df.withColumns(
        {"rule": rule[0], "verdict": F.coalesce(rule[1], blocklist_verdict)}
    )
