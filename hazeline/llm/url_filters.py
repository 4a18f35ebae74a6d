"""URL allow and block rules, indexed by their rarest token, as in ad blocker filter lists.

Evaluating every rule against every URL is O(rules * URLs). However, most rules contain a token (a maximal
alphanumeric run) that every matching URL must also contain. Spark counts the URLs containing each such token,
and each rule is stored in an inverted index under its rarest one. A URL is then matched only against the
rules indexed under its tokens, plus the few rules that have no token.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    concat,
    explode,
    regexp_extract,
)

from hazeline.llm.corpus import (
    lower_ascii,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

ALLOW, BLOCK = "allow", "block"

# Limit on the total regex length across all rules, since they are broadcast with the index.
MAX_RULE_CHARACTERS = 2**26

_TOKEN_PATTERN = "[a-z0-9]+"
_SEPARATOR_PATTERN = r"(?:\A|[^a-z0-9]|\Z)"
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NO_TOKEN = ""
_MAX_COMPILED = 2**14


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens in a pattern that are not adjacent to a `*` wildcard."""
    return tuple(
        re.findall(
            rf"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])",
            pattern.translate(_LOWERCASE_TABLE),
        )
    )


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for addresses (host plus path) that match `regex`.

    Every matching address contains all `tokens` after ASCII lowercasing. Create rules with `site` or `pattern`.
    """

    text: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "") -> "UrlRule":
        """Create a rule matching a host and all its subdomains, limited to paths that start with `path`."""
        if not host or "/" in host or path and not path.startswith("/"):
            raise ValueError(
                "A site needs a host without a slash, and a path that is empty or starts with one."
            )
        text = host.translate(_LOWERCASE_TABLE) + path
        regex = rf"\A(?:[^/]*\.)?{re.escape(text)}" + ("" if path else "(?![^/])")
        return cls(
            text,
            verdict,
            regex,
            _extract_complete_tokens(f"{text}*" if path else text),
            True,
        )

    @classmethod
    def pattern(cls, verdict: str, text: str) -> "UrlRule":
        """Create a rule matching a wildcard pattern anywhere in the address, ignoring ASCII case.

        `*` matches any characters, and `^` matches a non-token character or either end of the address. Each
        segment between wildcards is matched atomically at its earliest position. Avoiding backtracking this
        way loses no matches and keeps matching time linear in the length of the address.
        """
        segments = (
            _SEPARATOR_PATTERN.join(map(re.escape, segment.split("^")))
            for segment in text.split("*")
            if segment
        )
        regex = r"(?ais)\A" + "".join(f"(?>.*?{segment})" for segment in segments)
        return cls(text, verdict, regex, _extract_complete_tokens(f"*{text}*"), False)


# URLs that rarely yield useful training text: gambling, pills, spam, trackers, adult sites, logins, binaries.
LOW_QUALITY_RULES = tuple(
    UrlRule.pattern(BLOCK, text)
    for text in """^casino^ ^poker^ ^cheap^pills^ ^viagra^ ^spam^farm^ ^link^farm^ ^ads^track ^adserver^ ^porn^ ^xxx^
    /wp-login.php /wp-admin/ /cgi-bin/ .exe^ .apk^""".split()
)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its `verdict`, and the matching `rule` or `pattern`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path continues
    up to a `?` or `#`. Both are empty if the URL is null or has no `://`. Precedence is site over pattern rules,
    then longer over shorter, then block over allow, then input order. The selected rule's text goes in `rule`
    for a site rule and in `pattern` otherwise. If no rule matches, both are null and the verdict is `default`.
    No rows are dropped, and each verdict is independent of the other rows.
    """
    if sum(len(rule.regex) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            "These rules are too many to broadcast; apply them in several lists."
        )
    url_parts = [
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    parsed_df = pages.withColumns(
        {"host": lower_ascii(url_parts[0]), "path": url_parts[1]}
    )
    address = concat("host", "path")

    sorted_rules = sorted(
        rules,
        key=lambda rule: (not rule.is_site, -len(rule.text), rule.verdict != BLOCK),
    )
    index = index_by_rarest_token(
        sorted_rules, _count_token_frequencies(parsed_df, address, sorted_rules)
    )
    outcomes = [
        (
            (rule.text, None, rule.verdict)
            if rule.is_site
            else (None, rule.text, rule.verdict)
        )
        for rule in sorted_rules
    ]
    regexes = [rule.regex for rule in sorted_rules]
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (index, regexes, [*outcomes, (None, None, default)])
    )

    def apply_rules(partition: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, regexes, outcomes = broadcast_rules.value
        compile_cached = lru_cache(_MAX_COMPILED)(re.compile)
        result_type = pa.struct(
            [(name, pa.string()) for name in ("rule", "pattern", "verdict")]
        )

        def find_first_match(address: str) -> int:
            return next(
                (
                    i
                    for i in find_candidate_rules(index, address)
                    if compile_cached(regexes[i]).search(address)
                ),
                -1,
            )

        for addresses in partition:
            yield pa.array(
                [
                    outcomes[find_first_match(address)]
                    for address in addresses.to_pylist()
                ],
                result_type,
            )

    return with_struct_fields(
        parsed_df,
        arrow_udf(apply_rules, "rule string, pattern string, verdict string")(address),
    )


def index_by_rarest_token(
    rules: Sequence[UrlRule], frequencies: Mapping[str, int]
) -> dict[str, list[int]]:
    """Build an inverted index of rule indices, keyed by each rule's rarest token. Ties go to the longest token."""
    index = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        rarest_token = min(
            rule.tokens,
            key=lambda token: (frequencies.get(token, 0), -len(token)),
            default=_NO_TOKEN,
        )
        index[rarest_token].append(rule_idx)
    return dict(index)


def find_candidate_rules(index: Mapping[str, Sequence[int]], address: str) -> list[int]:
    """Return the sorted indices of the rules that could match an address."""
    tokens = {
        _NO_TOKEN,
        *re.findall(_TOKEN_PATTERN, address.translate(_LOWERCASE_TABLE)),
    }
    return sorted(rule_idx for token in tokens for rule_idx in index.get(token, ()))


def _count_token_frequencies(
    pages: DataFrame, address: Column, rules: Sequence[UrlRule]
) -> dict[str, int]:
    """Count the addresses containing each rule token. The rule set's size bounds the broadcast and the collected result."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    rule_tokens_df = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    url_tokens_df = pages.select(
        explode(
            array_distinct(extract_words(lower_ascii(address), _TOKEN_PATTERN))
        ).alias("token")
    )
    return dict(
        url_tokens_df.join(broadcast(rule_tokens_df), "token", "left_semi")
        .groupBy("token")
        .count()
        .collect()
    )
