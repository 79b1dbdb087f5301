"""Detect and redact credentials, scanning for all rules in a single pass over the bytes.

The combined automaton finds every offset where a rule matches. The rule's regex is then applied
only at those offsets, anchored, to extract the secret's span. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.automaton import SEPARATOR, Automaton, compile_automaton
from holdfast.llm.batches import batch_by_weight, iter_utf8_bytes
from holdfast.llm.documents import unnest_rows, nest_rows


class Rule(NamedTuple):
    """A rule that reports capture ``group`` of ``pattern`` if it has at least ``min_length`` bytes.

    Matches are leftmost and non-overlapping; a match that is too short still consumes its input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of other credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_length=36,
    ),
    Rule("bearer", r"Bearer ([A-Za-z0-9+/_.~=-]+)", group=1, min_length=24),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

_BYTES_PER_SCAN = 1 << 22


def secret_spans(text: Column, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Return a ``(kind, start, end)`` span per secret, sorted by start and then by rule order.

    Offsets are zero-based code points and ``end`` is exclusive. Different kinds may overlap.
    """
    automaton = compile_automaton([rule.pattern for rule in rules])

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        batches = batch_by_weight(iter_utf8_bytes(texts), len, _BYTES_PER_SCAN)
        return pa.array(
            [spans for batch in batches for spans in _scan(batch, rules, automaton)],
            SPANS_TYPE,
        )

    return scan(text)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each row's full text.

    Null or empty text has no spans. Rows are scanned independently, so ids and duplicates do not
    matter, and empty input returns no rows. An existing ``secrets`` column is overwritten.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), rules))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved, and null text stays null.
    """
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        masked = F.concat(
            acc.kept, text.substr(acc.at + 1, span.start - acc.at), F.lit(mask)
        )
        output = F.when(span.start >= acc.at, masked).otherwise(acc.kept)
        return F.struct(output.alias("kept"), F.greatest(acc.at, span.end).alias("at"))

    redacted = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        redact_span,
        lambda acc: F.concat(acc.kept, F.substr(text, acc.at + 1)),
    )
    scanned = nest_rows(docs, secret_spans(F.col("text"), rules).alias("secrets"))
    return unnest_rows(
        scanned.select(F.col("row").withField("text", redacted).alias("row"))
    )


def _scan(
    texts: list[bytes], rules: Sequence[Rule], automaton: Automaton
) -> list[list[tuple]]:
    data = SEPARATOR.join(texts)
    lengths = np.array([len(text) for text in texts])
    text_ends = np.cumsum(lengths + len(SEPARATOR)) - len(SEPARATOR)
    matches = sorted(
        (start, rule_idx, end)
        for rule_idx, (rule, starts) in enumerate(
            zip(rules, automaton.match_starts(data))
        )
        for start, end in _find_byte_spans(data, text_ends, rule, starts)
    )
    spans = [[] for _ in texts]
    if matches:
        starts, rule_indices, ends = np.array(matches).T
        text_indices = np.searchsorted(text_ends, starts)
        offsets = np.array([(text_ends - lengths)[text_indices], starts, ends])
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
        text_starts, starts, ends = offsets - np.searchsorted(
            continuation_bytes, offsets
        )
        for text_idx, rule_idx, start, end in zip(
            text_indices, rule_indices, starts - text_starts, ends - text_starts
        ):
            spans[text_idx].append((rules[rule_idx].kind, int(start), int(end)))
    return spans


def _find_byte_spans(
    data: bytes, text_ends: np.ndarray, rule: Rule, starts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of a rule's secrets, given all of its match start offsets."""
    pattern = re.compile(rule.pattern.encode())
    idx = 0
    limits = text_ends[np.searchsorted(text_ends, starts)]
    while idx < len(starts):
        match = pattern.match(data, starts[idx], limits[idx])
        start, end = match.span(rule.group)
        if end - start >= rule.min_length:
            yield start, end
        idx = np.searchsorted(starts, match.end())
