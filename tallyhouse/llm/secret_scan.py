"""Detect credentials in text using known formats and a compression-based entropy estimate.

Three formats are always reported. Beyond those, a candidate is any long contiguous string after a
credential keyword, on the same line or a continuation line. Each candidate is compressed together
with its context using Zstandard and a dictionary of identifier words. Names, paths and placeholders
add few bytes, since they consist of those words or repeat the surrounding code. A random key adds
nearly its full length. A multi-part string, such as a JWT or a multi-line private key, is reported
in full if any part looks random.

Adjacent keys share a prefix and alphabet, so they compress well together and would cause false
negatives. Strings that look random in isolation are therefore masked out of the context. Tokens are
also scored without their prefix, and the threshold is lower for keys with a small alphabet.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from tallyhouse.llm.batches import make_text_udf
from tallyhouse.llm.words import to_python_strings

FORMATS = ASSIGN, ACCESS, HEX = "assign", "access", "hex"
NOVEL = "novel"
MIN_BYTES_PER_CHARACTER = 0.72
CONTEXT_CHARACTERS = 1024
PLACEHOLDER = "[SECRET]"

# Maps each format to a regex whose first group captures the secret, and a minimum secret length.
_PATTERNS = {
    ASSIGN: (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ACCESS: (r"(AKIA[A-Z0-9]{16,})", 20),
    HEX: (r"([0-9a-f]{24,})", 24),
}
# Credential keywords and URL userinfo, which mark later strings on the line as sensitive.
_KEYWORD_PATTERN = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|auth\b"
    r"|key|private|signature|session|cookie|salt\b|webhook)|://[^\s:/@]+:"
)
_KEYWORD_REGEX = re.compile(_KEYWORD_PATTERN, re.ASCII)
# Beyond this distance from a keyword, an unquoted number is assumed to be a card or order number.
_MAX_NUMBER_DISTANCE = 40
# Token prefixes of well-known services. These strings are sensitive even without a keyword.
_TOKEN_START = re.compile(
    r"\b(?:gh[pousr]_|github_pat_|glpat-|sk[-_]|xox[abps]-|hf_|AIza|eyJ)"
)
_PREFIX = re.compile(rf"{_TOKEN_START.pattern}(?:[a-z]{{2,}}[0-9]{{0,2}}[-_])*")
# Alphabets smaller than the full alphanumeric set: hexadecimal, base 32 and base 36.
_SMALL_ALPHABETS = {
    16: re.compile(r"(?=.*[A-Fa-f])(?:[0-9a-f-]+|[0-9A-F-]+)"),
    32: re.compile(r"(?=.*[A-Z])[A-Z2-7]+=*"),
    36: re.compile(r"(?=.*[A-Za-z])(?:[0-9a-z]+|[0-9A-Z]+)"),
}
_ALPHANUMERIC_SIZE = 62
# Separator between private key lines, which JSON and source code may escape, quote or concatenate.
_LINE_GAP = r"""(?:\s|\\[rn]|["'](?:\s*+\+\s*+["'])?)*+"""
# Private key body: its long lines, plus any short ones just before the END marker.
_KEY_BLOCK = re.compile(
    rf"BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----{_LINE_GAP}"
    rf"((?:{_LINE_GAP}[A-Za-z0-9+/=]{{12,}}+)++"
    rf"(?:(?:{_LINE_GAP}[A-Za-z0-9+/=]++){{1,2}}(?={_LINE_GAP}-----END))?)"
)
_KEY_CHARACTERS = r"A-Za-z0-9+/_!#$%*~^\-"
_CANDIDATE = re.compile(rf"[{_KEY_CHARACTERS}]{{12,}}={{0,2}}")
# Dot-separated parts, or an entire quoted string if it could be a generated password.
_STRING = re.compile(
    rf"""(?<=["'])[{_KEY_CHARACTERS}.@&?]{{12,}}+={{0,2}}(?=["'])"""
    rf"|(?=[{_KEY_CHARACTERS}.]{{12}})[{_KEY_CHARACTERS}]++(?:\.[{_KEY_CHARACTERS}]++)*+={{0,2}}"
)
_LINE = re.compile(r"^([^\S\n]*+)(\S.*)", re.MULTILINE)
# Assignment targets, and statements whose colon opens a code block rather than assigning a value.
_ASSIGNED_NAME = re.compile(r"""(?<![\w.-])([\w.-]++)["'\]]*+[ \t]*+[:=]""")
_STATEMENT = re.compile(r"(?:class|def|async|if|elif|for|while|with|except) ")
# A line after which a list may continue: a single long string or a code fence.
_LIST_LINE = re.compile(
    rf"""(?:[-*] |\d+\. )?["'`]?[{_KEY_CHARACTERS}.=]{{12,}}+["'`,]*|```\w*"""
)
# Generated passwords are mixed case, unlike hostnames, file names and email addresses.
_MIXED_CASE = re.compile(r"[a-z0-9][A-Z]|[A-Z][0-9]*[A-Z][a-z]")
# A single word, or words joined in a common naming style, is treated as natural language (in any
# language) rather than a key. It is a candidate only when quoted.
_WORDS = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[^A-Za-z0-9])++[0-9]{0,4}\W*"
)
# Words commonly found in identifiers and sample values.
IDENTIFIER_WORDS = (
    "access account address admin algorithm api application argument authentication authorization "
    "backend base buffer bucket builder cache callback certificate change changeme class client "
    "config configuration connection content context controller cookie create credentials current "
    "data database default delete development directory dummy encoded encryption endpoint "
    "environment error example expiration factory file format from function generate get handler "
    "hash header here host http index input insert instance key length load local location login "
    "manager message method name number object options output parameter password path placeholder "
    "private production project provider public read refresh replace request resource response "
    "sample secret security server service session settings sha256 signature storage store string "
    "system test timeout token type update user username utf8 validate value variable version "
    "with your 0123456789 abcdefghijklmnopqrstuvwxyz"
).split()

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

CharRange = tuple[int, int]


class SecretSpan(NamedTuple):
    """A secret's ``kind`` and its half-open range ``[start, end)``, in code points."""

    kind: str
    start: int
    end: int


@cache
def _get_compressor(identifier_words: tuple[str, ...]) -> zstandard.ZstdCompressor:
    snake_case = "_".join(identifier_words)
    case_variants = snake_case.upper(), snake_case.title().replace("_", ""), snake_case
    dictionary = zstandard.ZstdCompressionDict(
        " ".join(case_variants).encode().ljust(8),
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        13, source_size=4 * CONTEXT_CHARACTERS, dict_size=len(dictionary), min_match=3
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary)


def compute_novelty(
    text: str, start: int, end: int, identifier_words: Sequence[str] = IDENTIFIER_WORDS
) -> float:
    """Return the compressed bytes per character that ``text[start:end]`` adds to its context.

    Exact duplicates are removed from the context first, so a repeated key is still detected.
    """
    candidate = text[start:end]
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    context = f"{text[end : end + CONTEXT_CHARACTERS]}\n{before}".replace(candidate, "")
    # Zstandard stores incompressible input raw, so start both frames with compressible padding.
    context = " " * 256 + context
    compress = _get_compressor(tuple(identifier_words)).compress
    added_bytes = len(compress((context + candidate).encode())) - len(
        compress(context.encode())
    )
    return added_bytes / len(candidate)


def scan(
    text: str,
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
    with_names: bool = False,
) -> list[SecretSpan]:
    """Return all secrets in a text, sorted by start, then in ``FORMATS`` order with novel last.

    An assignment's span covers only its value, or starts at its name if ``with_names`` is set.
    """
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    spans = [
        SecretSpan(kind, *match.span(0 if with_names else 1)) for kind, match in matches
    ]
    reported = np.zeros(len(text), bool)
    for _, match in matches:
        reported[slice(*match.span(1))] = True
    get_masked_text = cache(lambda: _mask_random_strings(text, identifier_words))

    def is_novel(start: int, end: int) -> bool:
        before = get_masked_text()[max(0, start - CONTEXT_CHARACTERS) : start]
        after = get_masked_text()[end : end + CONTEXT_CHARACTERS]
        return _is_random(text[start:end], identifier_words, before, after)

    spans += [
        SecretSpan(NOVEL, *string_range)
        for string_range, candidates in _find_sensitive_strings(text)
        if any(
            is_novel(start, end)
            for start, end in candidates
            if not reported[start:end].all()
        )
    ]
    return sorted(spans, key=lambda span: span.start)


def _is_random(
    candidate: str, identifier_words: Sequence[str], before: str = "", after: str = ""
) -> bool:
    """Return whether a string compresses about as poorly as a random one of the same alphabet."""
    sizes = [
        size
        for size, alphabet in _SMALL_ALPHABETS.items()
        if alphabet.fullmatch(candidate)
    ]
    alphabet_size = (
        min(sizes) if sizes and not _WORDS.fullmatch(candidate) else _ALPHANUMERIC_SIZE
    )
    start = len(before)
    end = len(before) + len(candidate)
    novelty = compute_novelty(before + candidate + after, start, end, identifier_words)
    return novelty >= MIN_BYTES_PER_CHARACTER * math.log(
        alphabet_size, _ALPHANUMERIC_SIZE
    )


def _mask_random_strings(text: str, identifier_words: Sequence[str]) -> str:
    """Replace strings that look random in isolation with spaces, with or without a keyword."""

    def is_key(part: str) -> bool:
        is_single_case = part.isalpha() and (part.islower() or part.isupper())
        return (is_single_case or not _WORDS.fullmatch(part)) and _is_random(
            part, identifier_words
        )

    def mask_match(match: re.Match) -> str:
        ranges = _iter_candidate_ranges(
            match, list(_CANDIDATE.finditer(text, *match.span()))
        )
        has_key = any(is_key(text[start:end]) for start, end in ranges)
        return " " * len(match[0]) if has_key else match[0]

    return _STRING.sub(mask_match, text)


def _keyword_context_masks(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the start offsets in a keyword's scope, for strings and unquoted numbers.

    A keyword's scope is the rest of its line and any continuation lines: those inside open
    brackets, in the block indented under its name, or following an incomplete line.
    """
    string_mask, number_mask = np.zeros((2, len(text)), bool)
    bracket_depth = 0
    name_indent = math.inf
    expects_continuation = False
    prev_end = 0
    for line in _LINE.finditer(text):
        indent, content = len(line[1]), line[2].rstrip()
        if indent + content.startswith("- ") <= name_indent:
            name_indent = math.inf
        # Reset unclosed brackets at the end of a paragraph.
        if not indent and line.start() > prev_end + 1:
            bracket_depth = 0
        prev_end = line.end()
        is_continuation = (
            bracket_depth > 0 or name_indent < math.inf or expects_continuation
        )
        keyword_ends = [
            keyword.end() for keyword in _KEYWORD_REGEX.finditer(text, *line.span())
        ]
        if not is_continuation and not keyword_ends:
            continue
        start = line.start() if is_continuation else keyword_ends[0]
        string_mask[start : line.end()] = True
        number_mask[start : line.end()] = is_continuation
        for end in keyword_ends:
            number_mask[end : min(end + _MAX_NUMBER_DISTANCE, line.end())] = True
        for bracket in re.findall(r"[][(){}]", text[start : line.end()]):
            bracket_depth = (
                bracket_depth + 1 if bracket in "[({" else max(bracket_depth - 1, 0)
            )
        names = _ASSIGNED_NAME.findall(content) if keyword_ends else []
        if any(map(_KEYWORD_REGEX.search, names)) and not _STATEMENT.match(content):
            name_indent = min(name_indent, indent + 2 * content.startswith("- "))
        in_list = (
            is_continuation
            and name_indent == math.inf
            and bool(_LIST_LINE.fullmatch(content))
        )
        expects_continuation = in_list or content.endswith((":", "=", "=>", "+", "\\"))
    return string_mask, number_mask


def _find_sensitive_strings(
    text: str,
) -> Iterator[tuple[CharRange, Iterator[CharRange]]]:
    """Yield the range of each sensitive string along with its candidate ranges.

    Covers private key bodies and long strings that follow a keyword or have a known token prefix.
    """
    string_mask, number_mask = _keyword_context_masks(text)
    in_key_block = np.zeros(len(text), bool)
    for block in _KEY_BLOCK.finditer(text):
        in_key_block[slice(*block.span(1))] = True
        lines = _CANDIDATE.finditer(text, *block.span(1))
        yield block.span(1), (
            line.span() for line in lines if not _WORDS.fullmatch(line[0])
        )
    for match in _STRING.finditer(text):
        if in_key_block[match.end() - 1]:
            continue
        parts = list(_CANDIDATE.finditer(text, *match.span()))
        is_unquoted_number = not _is_quoted(match) and not any(
            map(str.isalpha, match[0])
        )
        sensitive = number_mask if is_unquoted_number else string_mask
        if any(
            sensitive[m.start()] or _TOKEN_START.match(m[0]) for m in (match, *parts)
        ):
            yield match.span(), _iter_candidate_ranges(match, parts)


def _iter_candidate_ranges(
    match: re.Match, parts: list[re.Match]
) -> Iterator[CharRange]:
    """Yield the ranges to score: a string's long parts, and the whole string if password-like.

    A part with a known token prefix is scored both with and without that prefix.
    """
    for part in parts:
        if _is_quoted(part) or not _WORDS.fullmatch(part[0]):
            yield part.span()
        if prefix := _PREFIX.match(part[0]):
            body = part[0][prefix.end() :]
            if _CANDIDATE.fullmatch(body) and not _WORDS.fullmatch(body):
                yield part.end() - len(body), part.end()
    is_password = _is_quoted(match) and _MIXED_CASE.search(match[0])
    if (
        is_password
        and not _CANDIDATE.fullmatch(match[0])
        and not _WORDS.fullmatch(match[0])
    ):
        yield match.span()


def _is_quoted(match: re.Match) -> bool:
    start, end = match.span()
    return match.string[start - 1 : start] + match.string[end : end + 1] in ('""', "''")


def _prefilter_texts(texts: pa.StringArray) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for texts matching any pattern or keyword.

    Filtering in Arrow avoids converting the other texts to Python strings.
    """
    format_patterns = (pattern for pattern, _ in _PATTERNS.values())
    combined_pattern = "|".join(
        [*format_patterns, _KEYWORD_PATTERN, _TOKEN_START.pattern]
    )
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.binary()), combined_pattern)
    )
    return zip(rows.to_pylist(), to_python_strings(texts.take(rows)))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each ``scan`` result.

    The kinds are ``assign`` (six or more characters assigned to a password, secret, token or API
    key), ``access`` (a cloud access key ID), ``hex`` (24 or more lowercase hexadecimal digits) and
    ``novel``. Spans of different kinds may overlap. A null or empty text has no spans. An existing
    ``secrets`` column is overwritten; all other columns and all rows are preserved.
    """

    def scan_batch(texts: pa.StringArray) -> pa.ListArray:
        spans_by_row: list[list[SecretSpan]] = [[]] * len(texts)
        for row, candidate_text in _prefilter_texts(texts):
            spans_by_row[row] = scan(candidate_text, identifier_words, with_names)
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.withColumn("secrets", scan_udf(text))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
    identifier_words: Sequence[str] = IDENTIFIER_WORDS,
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans.

    All other content, including null texts, is unchanged.
    """

    def redact_batch(texts: pa.StringArray) -> pa.StringArray:
        redacted: list[str | None] = [None] * len(texts)
        for row, candidate_text in _prefilter_texts(texts):
            parts, offset = [], 0
            for span in scan(candidate_text, identifier_words):
                if span.start >= offset:
                    parts.append(candidate_text[offset : span.start])
                offset = max(offset, span.end)
            redacted[row] = (
                placeholder.join([*parts, candidate_text[offset:]]) if parts else None
            )
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        text, coalesce(make_text_udf(redact_batch, "string")(text), text)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
