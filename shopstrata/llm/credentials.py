"""Secret scanning that links credential parts by proximity, using only Spark SQL functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong rules are
reported wherever they match. Weak rules produce too many false positives on their own, so their
matches are reported only if a complementary part is nearby in the same paragraph.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shopstrata.llm.columns import AliasedTable, column, exclude_columns
from shopstrata.session import SKEW_HANDLING_CONF, set_defaults
from shopstrata.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256
MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of candidate. Its matches are leftmost and non-overlapping.

    Attributes:
        role: The credential part it detects. A secret complements the other two roles.
        pattern: A Java regular expression whose group 1 is the candidate and ends the match.
        strong: Whether matches are reported without a complementary part.
        min_length: Shorter candidates are dropped, though their matches still consume text.
        hints: Prefilter substrings. Every match contains one, so texts with none skip the regex.
        whole_match: Whether the reported span includes the matched prefix before the candidate.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    hints: tuple[str, ...] = ()
    whole_match: bool = False

    def may_match(self, text: Column) -> Column:
        """Return whether the pattern occurs in the text."""
        passes_prefilter = (
            _any_of(text.contains(hint) for hint in self.hints)
            if self.hints
            else lit(True)
        )
        return passes_prefilter & text.rlike(self.pattern)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_length=6,
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong=True, hints=("AKIA",)),
    Rule("hex", SECRET, "([0-9a-f]{24,})", strong=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|account|key|app)_?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "passcode",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pass|pwd|pin|key|auth){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "opaque",
        SECRET,
        rf"(?<![A-Za-z0-9+/_.-])(?={_KEY_CHAR_PATTERN}*[a-z])(?={_KEY_CHAR_PATTERN}*[A-Z])(?={_KEY_CHAR_PATTERN}*[0-9])({_KEY_CHAR_PATTERN}{{20,}}=*)",
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"""(?i:host(?:name)?|server|endpoint(?:_url)?){_ASSIGNMENT_PATTERN}([\w-]+[.:][^\s"',;]+)""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "service",
        ENDPOINT,
        r"""((?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|s3)://[^\s"',;]+)""",
        hints=("://",),
    ),
    Rule("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)(?=@)", hints=("://",)),
)

_PARAGRAPH_BREAK = Rule("break", "break", r"(\n[\x20\t\r]*\n)")


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row for credentials and return its ``keep`` columns and ``spans``.

    ``spans`` is an array of (kind, start, end), with end-exclusive code point offsets. Spans are
    sorted by start, then by rule order, and spans of different kinds may overlap. Null and empty
    texts have none. Rows are scanned independently, so parts are never linked across duplicate rows
    or rows with null or shared ids. ``spans`` replaces a ``keep`` column of the same name.

    Texts that cannot contain a finding pass straight through. Only the others are materialized,
    and only their candidates' offsets are joined.

    Args:
        reach: Maximum distance between two linked parts, in code points.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    set_defaults(docs.sparkSession, SKEW_HANDLING_CONF)
    passthrough = struct(*map(column, exclude_columns(keep, ["spans"]))).alias("kept")
    input_df = docs.select(passthrough, coalesce(column(text), lit("")).alias("text"))
    needs_scan = _may_contain_secret(col("text"), rules)

    flagged_docs = materialize(
        input_df.where(needs_scan).withColumn("row", monotonically_increasing_id())
    )
    candidates = materialize(_extract_candidates(flagged_docs, rules))
    findings = candidates.where("strong").unionByName(
        _find_linked_parts(candidates, reach)
    )
    findings = findings.withColumn("start", col("start") - col("lead"))
    sorted_findings = sort_array(collect_list(struct("start", "rule", "end", "kind")))
    spans = transform(
        sorted_findings, lambda span: struct(span.kind, span.start, span.end)
    )
    spans_by_row = findings.groupBy("row").agg(spans.cast(_SPANS_TYPE).alias("spans"))

    empty_spans = array().cast(_SPANS_TYPE)
    scanned_docs = flagged_docs.join(spans_by_row, "row", "left").select(
        "kept", coalesce("spans", empty_spans)
    )
    clean_docs = input_df.where(~needs_scan).select("kept", empty_spans.alias("spans"))
    return clean_docs.union(scanned_docs).select("kept.*", "spans")


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping or adjacent credential spans with ``mask``.

    All rows and columns are preserved. Rows without a span, including null texts, are unchanged.

    Args:
        length: Name of a text length column to recompute for redacted rows.
    """
    aliased = AliasedTable(docs)
    text_col = aliased.name(text)
    has_spans = size("spans") > 0
    result_df = scan_secrets(aliased.rows, rules, reach, text_col, aliased.rows.columns)
    masked_text = _mask_spans(col(text_col), col("spans"), mask)
    result_df = result_df.withColumn(
        text_col, when(has_spans, masked_text).otherwise(col(text_col))
    )
    if length:
        length_col = aliased.name(length)
        result_df = result_df.withColumn(
            length_col, when(has_spans, F.length(text_col)).otherwise(col(length_col))
        )
    return aliased.restore(result_df)


def _may_contain_secret(text: Column, rules: Sequence[Rule]) -> Column:
    """Return whether the text matches a strong rule or two weak rules with complementary roles."""
    weak_rules = [rule for rule in rules if not rule.strong]
    return _any_of(rule.may_match(text) for rule in rules if rule.strong) | (
        _any_of(rule.may_match(text) for rule in weak_rules if rule.role != SECRET)
        & _any_of(rule.may_match(text) for rule in weak_rules if rule.role == SECRET)
    )


def _extract_candidates(flagged_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per candidate, with its ``start``, ``end`` and paragraph index ``scope``.

    The reported span begins ``lead`` code points before ``start``.
    """
    rule_structs = [
        struct(
            lit(rule_idx).alias("rule"),
            lit(rule.kind).alias("kind"),
            lit(rule.role == SECRET).alias("is_secret"),
            lit(rule.strong).alias("strong"),
            lit(rule.min_length).alias("min_length"),
            lit(rule.whole_match).alias("whole_match"),
            when(rule.may_match(col("text")), _match_lengths(rule)).alias("matches"),
        )
        for rule_idx, rule in enumerate([*rules, _PARAGRAPH_BREAK])
    ]
    matches = flagged_docs.select("row", inline(array(*rule_structs)))
    matches = matches.select("*", posexplode("matches")).select("*", "col.*")

    # A match's end offset is the running total of gap and match lengths.
    cumulative_window = Window.partitionBy("row", "rule").orderBy("pos")
    is_break = col("rule") == len(rules)
    return (
        matches.where(isnotnull("whole"))
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("whole")).over(cumulative_window))
        .withColumn("start", col("end") - col("size"))
        .withColumn("lead", expr("IF(whole_match, whole - size, 0)"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
        )
        .where(~is_break & (col("size") >= col("min_length")))
        .select(
            "row",
            "scope",
            "rule",
            "kind",
            "is_secret",
            "strong",
            "start",
            "end",
            "lead",
        )
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match's preceding ``gap``, ``whole`` text and candidate."""
    pattern = lit(rule.pattern)
    substrings = {
        "gap": split("text", rule.pattern),
        "whole": regexp_extract_all("text", pattern, 0),
        "size": regexp_extract_all("text", pattern, 1),
    }
    return arrays_zip(
        *(
            transform(values, F.length).alias(name)
            for name, values in substrings.items()
        )
    )


def _find_linked_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary part within ``reach`` code points.

    Uses a binned range join. Each bin of ``reach`` code points is aggregated to the bounding
    interval of its candidates. A candidate padded by ``reach`` is longer than a bin, so it overlaps
    that interval if and only if it overlaps one of the bin's candidates. The join therefore stays
    linear regardless of candidate density.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / reach), floor(end / reach)))

    range_start = col("start") - reach
    range_end = col("end") + reach
    bin_bounds = (
        candidates.withColumn("bin", explode_bins(col("start"), col("end")))
        .groupBy("row", "scope", "bin", (~col("is_secret")).alias("is_secret"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    return (
        candidates.where(~col("strong"))
        .withColumn("bin", explode_bins(range_start, range_end))
        .join(bin_bounds, ["row", "scope", "bin", "is_secret"])
        .where((col("first") <= range_end) & (col("last") >= range_start))
        .select(*candidates.columns)
        .distinct()
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # With starts and ends sorted independently, each gap runs from an end to the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), lit(0).cast("long")).alias("start"),
        array_append(spans["start"], F.length(text).cast("long")).alias("end"),
    )
    unmasked_gaps = F.filter(
        gaps, lambda gap, i: (gap.start < gap.end) | i.isin(0, size(spans))
    )

    def join_with_mask(characters: Column) -> Column:
        def extract_text(gap: Column) -> Column:
            start = gap.start.cast("int")
            end = gap.end.cast("int")
            return array_join(F.slice(characters, start + 1, end - start), "")

        return array_join(transform(unmasked_gaps, extract_text), mask)

    # Split once to avoid rescanning the text from the start for every gap.
    return transform(array(split(text, "")), join_with_mask)[0]


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
