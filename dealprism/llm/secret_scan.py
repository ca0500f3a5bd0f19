"""Secret detection using three known patterns and a zstandard compressibility test.

Identifiers, paths and placeholders repeat nearby text or common programming vocabulary, so they add
few bytes to the output of a compressor primed with both. A random key adds roughly its entropy.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from dealprism.llm.columns import text_or_empty, sanitize_utf8
from dealprism.llm.tasks import make_arrow_udf

SECRET_KINDS = ("assign", "access", "hex", "novel")

# Known secret patterns: (regex, capture group of the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_HEXADECIMAL = re.compile(r"[0-9A-Fa-f-]+")
# Natural-language words, alone or joined by delimiters, are never candidates, however rare.
_PLAIN_WORDS = re.compile(
    r"(?:[+/_=-]++|(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?![A-Za-z0-9]))++"
)
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]{3,}|[+/_-]")
_SENSITIVE_KEYWORDS = re.compile(
    r"auth|bearer|cookie|cred|key|pass|private|pwd|secret|session|signature|token|://[^/\s]*:$",
    re.IGNORECASE,
)
# A private key's body is sensitive regardless of how many header lines precede it.
_PEM_HEADER = re.compile(
    r"PRIVATE KEY(?: BLOCK)?-----(?:\s|\\++(?:[nr](?![\w+/]))?|[\w-]++: [^\r\n\\]*+)++"
)
# Delimiters within a long secret or a list: punctuation, and possibly escaped or quoted newlines.
_SEPARATOR = r"(?:\\++[nr]|[+/-]{1,2}\s|[^\w+/\\-]|\\++)"
_GAP = re.compile(rf"(?:\.[\w-]++(?=\.)|{_SEPARATOR})*+")
_NEXT_FRAGMENT = re.compile(
    rf"(?P<gap>{_SEPARATOR}++)(?P<piece>[A-Za-z0-9+/_-]+={{0,2}})"
)
_LINE_END = re.compile(r"""[\x20\t"']*+(?:[\r\n]|\\++[nr]|\Z)""")
_PEM_FOOTER = re.compile(rf"{_SEPARATOR}*+-----END")
_MASK_CHAR = "\0"
# zstandard skips match finding in the last bytes of its input, so pad after the measured data.
_PADDING = bytes(24)

# Common words in identifiers and placeholders, used to build the compression dictionary.
IDENTIFIER_WORDS = tuple("""
    access account admin api application auth authorization base64 bearer cache callback certificate
    change client config connection context create credential current data database default delete
    development enabled encrypt endpoint environment error example expired factory file from get
    handler header here hidden identifier insert invalid key length local manager message missing
    name number options password path placeholder private production provider public redacted
    refresh replace request required reset response sample secret security server service session
    set settings sha256 storage string system test token type update user validate value variable
    your
    """.split())


class Span(NamedTuple):
    """A secret's kind and location. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for reporting a string that matches no known secret pattern.

    A sensitive keyword must occur within `reach` characters before the string. When compressed
    after the identifier words and `context` characters from each side, the string must add at least
    `entropy_share` of the entropy of a random string with the same length and alphabet. A key adds
    roughly its full entropy among other random strings. A rare identifier can too, so strings that
    look like identifiers must add the full entropy plus `extra_bytes`.

    The sensitive context propagates across consecutive strings with no word between them, such as
    the lines of a key block or the dot-separated segments of a token. Each gets its own span.
    """

    reach: int = 48
    context: int = 1024
    extra_bytes: int = 2
    identifier_words: tuple[str, ...] = IDENTIFIER_WORDS
    entropy_share: float = 0.5

    def marginal_bytes(self, candidate: str, context_text: str) -> int:
        """Return the number of compressed bytes that the candidate adds to its context.

        Copies of the candidate are removed from the context, as they would make it compressible.
        """
        baseline = context_text.replace(candidate, "").encode()
        compress = _build_dict_compressor(self.identifier_words).compress
        extended = baseline + candidate.encode()
        return len(compress(extended + _PADDING)) - len(compress(baseline + _PADDING))

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of incompressible strings that occur in a sensitive context.

        Candidates that are novel in isolation are excluded from every context, so that one key
        cannot make another compressible.
        """
        matches = list(self._sensitive_candidates(text))
        masked = _mask_matches(
            text, [match for match in matches if self._is_novel(match[0])]
        )
        last_end = 0
        for match in matches:
            start, end = match.span()
            context_text = (
                masked[end : end + self.context]
                + masked[max(start - self.context, 0) : start]
            )
            if start >= last_end and self._is_novel(
                match[0], context_text.replace(_MASK_CHAR, "")
            ):
                fragments = _find_fragment_spans(text, start, end)
                last_end = fragments[-1].end
                yield from fragments

    def _sensitive_candidates(self, text: str) -> Iterator[re.Match]:
        pem_body_starts = {header.end() for header in _PEM_HEADER.finditer(text)}
        previous = None
        for match in _CANDIDATE.finditer(text):
            start = match.start()
            plain_match = _PLAIN_WORDS.fullmatch(match[0])
            is_sensitive = (
                start in pem_body_starts
                or (previous and _GAP.fullmatch(text, previous.end(), start))
                or (
                    not plain_match
                    and _SENSITIVE_KEYWORDS.search(
                        text, max(start - self.reach, 0), start
                    )
                )
            )
            previous = match if is_sensitive else None
            if is_sensitive and not plain_match:
                yield match

    def _is_novel(self, candidate: str, context_text: str = "") -> bool:
        added_bytes = self.marginal_bytes(candidate, context_text)
        entropy = _max_entropy_bytes(candidate)
        if _looks_like_identifier(candidate):
            return added_bytes >= entropy + self.extra_bytes
        return added_bytes >= entropy * self.entropy_share


def find_secrets(
    docs: DataFrame, config: NoveltyConfig = NoveltyConfig(), with_names: bool = False
) -> DataFrame:
    """Add or replace `secrets`: the `Span`s in `text`, sorted by start, then `SECRET_KINDS` order.

    An assignment's span covers its value, or the full match including the name if `with_names` is
    set. Spans from different known patterns may overlap. A novel string is reported unless those
    spans fully cover it. Null or empty text has no spans, long texts are not truncated, and each
    row is scanned independently.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"
    scan_udf = make_arrow_udf(
        docs.sparkSession, partial(_scan_batch, config, with_names), schema
    )
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "<SECRET>",
    config: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Replace each range of `text` that `find_secrets` reports. Nulls are preserved."""
    redact_udf = make_arrow_udf(
        docs.sparkSession, partial(_redact_batch, config, replacement), "string"
    )
    return docs.withColumn("text", redact_udf(sanitize_utf8()))


def find_secret_spans(
    text: str, config: NoveltyConfig, with_names: bool = False
) -> list[Span]:
    """Return the secret spans in a single text, sorted by start offset."""
    spans = [
        Span(kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    spans += [
        span for span in config.spans(text) if not all(covered[span.start : span.end])
    ]
    return sorted(spans, key=lambda span: span.start)


def _max_entropy_bytes(candidate: str) -> float:
    """Return the entropy in bytes of a random string with the same length and character classes."""
    n_letters = 6 if _HEXADECIMAL.fullmatch(candidate) else 26
    class_sizes = {"[a-z]": n_letters, "[A-Z]": n_letters, "[0-9]": 10, "[+/_-]": 2}
    alphabet_size = sum(
        size for pattern, size in class_sizes.items() if re.search(pattern, candidate)
    )
    return len(candidate) * math.log2(alphabet_size) / 8


def _looks_like_identifier(candidate: str) -> bool:
    """Return whether a string is at least two-thirds words and has at most one run of digits."""
    word_chars = sum(map(len, _IDENTIFIER_PART.findall(candidate)))
    return (
        3 * word_chars >= 2 * len(candidate)
        and len(re.findall("[0-9]+", candidate)) <= 1
    )


def _find_fragment_spans(text: str, start: int, end: int) -> list[Span]:
    """Return the spans of a novel string and its continuations, which may be too short to score."""
    fragments = [Span("novel", start, end)]
    while (next_match := _NEXT_FRAGMENT.match(text, end)) and _is_continuation(
        next_match, end - start
    ):
        start, end = next_match.span("piece")
        fragments.append(Span("novel", start, end))
    return fragments


def _is_continuation(match: re.Match, previous_length: int) -> bool:
    """Return whether the matched fragment is a secret's next dot-separated segment or line."""
    text, fragment = match.string, match["piece"]
    looks_random = not (
        _PLAIN_WORDS.fullmatch(fragment) or _looks_like_identifier(fragment)
    )
    if match["gap"] == ".":
        return looks_random
    if _PEM_FOOTER.match(text, match.end()):
        return True
    has_base64_padding = fragment.endswith("=") and len(fragment) % 4 == 0
    is_full_line = all(_LINE_END.match(text, offset) for offset in match.span())
    return is_full_line and (
        looks_random or has_base64_padding or len(fragment) == previous_length
    )


def _mask_matches(text: str, matches: list[re.Match]) -> str:
    """Replace the matches with mask characters, preserving all offsets."""
    parts, last_end = [], 0
    for match in matches:
        parts += [text[last_end : match.start()], _MASK_CHAR * len(match[0])]
        last_end = match.end()
    return "".join([*parts, text[last_end:]])


def _scan_batch(config: NoveltyConfig, with_names: bool, texts: pa.Array) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    spans = [find_secret_spans(text.as_py(), config, with_names) for text in texts]
    return pa.array(spans, pa.list_(span_type))


def _redact_batch(config: NoveltyConfig, replacement: str, texts: pa.Array) -> pa.Array:
    values = (text.as_py() for text in texts)
    return pa.array(
        (text and _redact_text(text, config, replacement) for text in values),
        pa.string(),
    )


def _redact_text(text: str, config: NoveltyConfig, replacement: str) -> str:
    clean_parts, last_end = [], 0
    for span in find_secret_spans(text, config):
        if span.start >= last_end:
            clean_parts.append(text[last_end : span.start])
        last_end = max(last_end, span.end)
    return replacement.join([*clean_parts, text[last_end:]])


@lru_cache(maxsize=2)
def _build_dict_compressor(words: tuple[str, ...]) -> zstandard.ZstdCompressor:
    case_variants = [
        "_".join(words),
        "_".join(words).upper(),
        "".join(map(str.title, words)),
    ]
    content = " ".join(case_variants).encode()
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=6, dict_data=dictionary, write_content_size=False
    )
