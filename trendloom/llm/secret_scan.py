"""Credential detection and redaction.

Matches of the three strict patterns are always reported. Other candidates are extracted wherever
the context suggests a credential and classified by guess cost: low for ordinary words and
placeholders (ignored), higher for a human-chosen `password`, and highest for a generated `random`
value.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.guess_cost import MAX_WORD, MIN_WORD, estimate_guess_cost
from trendloom.llm.steps import make_elementwise_udf, store, unique_column_name
from trendloom.llm.texts import find_all, sanitized_text

# Maps each strict kind to (pattern, minimum value length). The value is the last capture group.
STRICT_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
KINDS = (*STRICT_PATTERNS, "password", "random")

# Passwords an attacker would try first, and placeholders used in examples.
COMMON_PASSWORDS = """
    password 123456 12345678 qwerty abc123 admin letmein welcome iloveyou monkey dragon football
    baseball master sunshine princess shadow superman login hello secret token key api pass test
    example sample changeme default placeholder redacted hidden required optional your here none
    null true false string value user root guest
""".split()

_SECRET_NAME_PATTERN = (
    r"pass(?:word|wd|phrase|code|(?<![a-z]pass))|pwd|secret|token|credentials?"
    r"|(?:api|access|secret)[_-]?key"
)
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.)]))"""
# Contexts where a credential can appear: after its key name, or in a URL, header or CLI option.
_CONTEXT_PATTERNS = (
    rf"""(?i)(?:{_SECRET_NAME_PATTERN})["']?(?:\x20*(?::=|=>|[:=])\x20*|\x20+is\x20+){_SECRET_VALUE_PATTERN}""",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"(?:Bearer|bearer|BEARER)\x20+([A-Za-z0-9+/_.=~-]*[A-Za-z0-9=])",
    rf"--(?:{_SECRET_NAME_PATTERN})\x20+{_SECRET_VALUE_PATTERN}",
)
# References to a secret stored elsewhere: $NAME, ${name}, {{name}}, <name>, [name], call().
_REFERENCE_PATTERN = re.compile(r"\$[A-Z_]+|\$?\{.*|<.*>|\[.*\]|[a-z_.]+[(\[].*")

_SECRETS_TYPE = (
    "array<struct<kind: string, start: long, end: long, bits: double, segments: array<string>, "
    "match_start: long>>"
)


def common_words(docs: DataFrame, limit: int = 30_000) -> list[str]:
    """Return the top `limit` corpus words by frequency, in the order an attacker would try them."""
    words_df = docs.select(
        F.explode(find_all(sanitized_text(), r"\p{L}+")).alias("word")
    )
    valid_words_df = words_df.filter(F.length("word").between(MIN_WORD, MAX_WORD))
    word_counts = store(
        valid_words_df.groupBy(F.lower("word").alias("word")).agg(
            F.count("*").alias("uses")
        )
    )
    # Derive a frequency cutoff from a histogram first; otherwise each task sends `limit` words.
    bucket = F.floor(8 * F.log2("uses"))
    min_bucket = 0
    n_words = 0
    for min_bucket, bucket_size in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) >= limit:
            break
    top_words_df = (
        word_counts.filter(bucket >= min_bucket)
        .orderBy(F.desc("uses"), "word")
        .limit(limit)
    )
    return top_words_df.select("word").toArrow()["word"].to_pylist()


def _find_value_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )


def _find_strict_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_length) in STRICT_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield kind, start, end, match.start()


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text.

    `words` extends the dictionary used to estimate guess cost. Context-based candidates are
    reported if their cost is at least `password_bits`.
    """

    words: Sequence[str] = ()
    min_length: int = 6
    password_bits: float = 18.0
    random_bits: float = 64.0

    @cached_property
    def _ranks(self) -> Mapping[str, int]:
        unique_words = dict.fromkeys([*COMMON_PASSWORDS, *self.words])
        return {word: rank for rank, word in enumerate(unique_words, 1)}

    def find(self, text: str) -> list[tuple]:
        """Return the secrets in `text`, sorted by start offset and then in `KINDS` order."""
        secrets = [
            (
                kind,
                start,
                end,
                *estimate_guess_cost(text[start:end], self._ranks),
                match_start,
            )
            for kind, start, end, match_start in _find_strict_matches(text)
        ]
        candidates = {
            span
            for pattern in _CONTEXT_PATTERNS
            for span in _find_value_spans(pattern, text)
        }
        for start, end in candidates - {secret[1:3] for secret in secrets}:
            value = text[start:end]
            if len(value) >= self.min_length and not _REFERENCE_PATTERN.fullmatch(
                value
            ):
                bits, segments = estimate_guess_cost(value, self._ranks)
                if bits >= self.password_bits:
                    kind = "random" if bits >= self.random_bits else "password"
                    secrets.append((kind, start, end, bits, segments, start))
        return sorted(
            secrets, key=lambda secret: (secret[1], KINDS.index(secret[0]), secret[2])
        )

    def redact(self, text: str, replacement: str) -> str | None:
        """Replace each contiguous run of secrets with `replacement`; return `None` if none exist."""
        parts, cursor = [], 0
        for _, start, end, *_ in self.find(text):
            if start > cursor or not parts:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return `doc_id` and detected `secrets` for each input row, omitting the secret values.

    Each secret has a `kind`, the `start` and `end` of its value in code points, its guess cost in
    `bits` and the `segments` that explain the cost. `match_start` is the offset of the key name for
    `assign`, and equals `start` for all other kinds. Secrets of different kinds may overlap. Null
    and empty texts have no secrets; ids may be null or duplicated.
    """
    return docs.select(
        "doc_id",
        make_elementwise_udf(scanner.find, _SECRETS_TYPE)(sanitized_text()).alias(
            "secrets"
        ),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, preserving all rows and columns.

    In redacted rows, `length_column` is set to the new text length. All other rows are unchanged,
    including those with null text.
    """
    temp_column = unique_column_name(docs, "redacted")
    redacted = make_elementwise_udf(
        lambda text: scanner.redact(text, replacement), "string"
    )(sanitized_text())
    updates = {"text": F.coalesce(temp_column, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(temp_column), length_column)
    return docs.withColumn(temp_column, redacted).withColumns(updates).drop(temp_column)
