"""Regex-based generators of candidate PII spans.

Each generator finds the leftmost non-overlapping matches of one pattern; matches from different
generators may overlap. Strict generators have a validation check and need no further scoring. Loose
generators aim for high recall and rely on the model to filter out false positives.

Unbounded quantifiers are possessive and anchored to the start of a run. This finds the same matches
while avoiding quadratic time and stack overflows on megabyte-long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tapeworks.llm.pii.checksums import is_card_number, is_ip_address, is_phone_number
from tapeworks.llm.pii.lists import bind_once, prefix_scan

PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "birth_date",
    "secret",
)
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of ``pattern``. A generator with a ``check`` is strict."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


# Prefixes of common API key and access token formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_", "xoxb-", "eyJ")

_KEY_START_PATTERN = rf"(?=[A-Za-z_+/-]*+[0-9]|{'|'.join(KEY_PREFIXES)})"
_AT_PATTERN = r"(?: ?(?:\[(?:at|AT)\]|\((?:at|AT)\)) ?| @ )"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![0-9].)(?:\)?[ ./-]?\(?[0-9]){6,14}+(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+(?!\p{L}))?"
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9](?<![0-9]{2})[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "secret", rf"(?<![\w+/-]){_KEY_START_PATTERN}[\w+/-]{{16,}}+=?=?"
    ),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+"""),
)

# Every match contains or follows one of these, so most prose only needs this prefilter scan.
_PREFILTER_PATTERN = "[0-9@=:]"
_PREFILTER_SUBSTRINGS = ("[at]", "(at)", "[AT]", "(AT)", *KEY_PREFIXES)


def generate_candidates(text: Column) -> Column:
    """Return the candidate spans in ``text``, excluding those that fail a strict generator's check.

    Each has its ``generator`` index, ``kind``, ``certain`` flag, ``start`` and exclusive ``end``
    offsets in code points, matched ``value``, and the context ``before`` and ``after`` it.
    """
    generators = array(
        *(
            struct(
                lit(index).alias("number"),
                lit(generator.kind).alias("kind"),
                lit(generator.check is not None).alias("certain"),
            )
            for index, generator in enumerate(GENERATORS)
        )
    )

    def run_generators(text: Column) -> Column:
        passes_prefilter = reduce(
            or_,
            map(text.contains, _PREFILTER_SUBSTRINGS),
            text.rlike(_PREFILTER_PATTERN),
        )
        active_generators = when(passes_prefilter, generators).otherwise(array())
        return flatten(
            transform(
                active_generators, lambda generator: _find_matches(text, generator)
            )
        )

    return F.filter(bind_once(text, run_generators), _passes_check)


def _find_matches(text: Column, generator: Column) -> Column:
    """Find a generator's matches, deriving offsets from cumulative gap and match lengths."""
    generator_index = generator["number"]
    matches = _dispatch_by_generator(
        generator_index, lambda gen: regexp_extract_all(text, lit(gen.pattern), 0)
    )
    gaps = _dispatch_by_generator(generator_index, lambda gen: split(text, gen.pattern))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            return struct(
                generator_index.alias("generator"),
                generator["kind"].alias("kind"),
                generator["certain"].alias("certain"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        lengths = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(
            prefix_scan(lengths, lambda acc, length: acc + length), build_candidate
        )

    def to_candidates(matches: Column) -> Column:
        candidates = bind_once(gaps, lambda gaps: locate_matches(matches, gaps))
        return when(size(matches) > 0, candidates).otherwise(array())

    return bind_once(matches, to_candidates)


def _passes_check(candidate: Column) -> Column:
    generator_index = candidate["generator"]
    value = candidate["value"]
    return _dispatch_by_generator(
        generator_index, lambda gen: gen.check(value) if gen.check else lit(True)
    )


def _dispatch_by_generator(
    generator_index: Column, build_expr: Callable[[CandidateGenerator], Column]
) -> Column:
    """Build one branch per generator, so each pattern is a literal and is compiled only once."""
    cases = (
        when(generator_index == index, build_expr(gen))
        for index, gen in enumerate(GENERATORS)
    )
    return coalesce(*cases)
