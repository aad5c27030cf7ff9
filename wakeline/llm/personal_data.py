"""Detect personal data (PII) by pattern bootstrapping, using only built-in Spark functions.

*Seeds* are identifiers matched by a strict rule. *Candidates* are all other identifier-like strings.
A mention's lexical *patterns* are its surrounding words (context) and its word shape. Patterns and
distinct values form a bipartite graph that is scored iteratively (Agichtein and Gravano 2000):

- A pattern's confidence for a PII kind is the fraction of its values accepted as that kind. Values of
  other kinds count as full negatives, so a generic context like "the ..." never qualifies. Unlabelled
  values count as partial negatives for a context and as full negatives for a word shape.
- An unlabelled value is accepted once high-confidence patterns support it. It then supports its own
  patterns in the next round.

For example, a label can propagate from "call me on +1 202 555 0100" to "call me on 555-0142", and from
there to "fax: 555-0142".
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.tasks import sanitize_text
from wakeline.operators.combining import broadcast_if_small, null_safe_join
from wakeline.operators.selection import first_per_key
from wakeline.session import materialize, configure_session, scratch_table

DIGIT_GROUP = "[0-9]{1,8}+(?![0-9])"
# Each rule is a (required substring, regex) pair. Lookbehinds and possessive quantifiers do not change the
# matches; they keep matching linear-time and avoid stack overflows on very long runs of characters.
PII_RULES = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
    # A cloud access key, or a value that contains a digit and is assigned to a credential field.
    "secret": (
        "",
        r"AKIA[0-9A-Z]{16}\b"
        r"""|(?<=[=: "'])(?=[A-Za-z_/+-]*+[0-9])(?<=(?i:password|secret|token|api_key) ?[=:] ?["']?)[\w/+-]{8,}+""",
    ),
    # Short groups of digits, or a word containing a digit, an at sign or an underscore.
    "candidate": (
        "",
        r"(?<![\p{L}\p{N}_@./+-])"
        rf"(?:[+(]?{DIGIT_GROUP}(?:(?! [0-9]++\.[0-9])[ ()./-]{{1,2}}{DIGIT_GROUP})++(?![\p{{L}}_@])"
        r"|(?=[\p{L}./+-]*+[0-9@_])[@+]?[\p{L}\p{N}_]++(?:[@./+-][\p{L}\p{N}_]++)*+)",
    ),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
CANDIDATE = "candidate"
CANDIDATE_CHARS = (6, 256)
# Every rule match contains one of these, so text without them can be skipped.
PREFILTER_PATTERN = "[0-9@_]|AKIA"

# MARK delimits matches. Existing occurrences in the text are replaced with STAND_IN, which no rule matches.
MARK, STAND_IN = "\x01", "\x02"
CONTEXT_CHARS = 48
VALUE_PLACEHOLDER = "<>"
WORD_BEFORE = r"(?<!\p{L})\p{L}++\P{L}{0,4}"
WORD_AFTER = r"\P{L}{0,4}\p{L}++"


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and weights that control label propagation during bootstrapping."""

    rounds: int = 3
    # Minimum number of distinct accepted values of a kind that a pattern must match.
    least_support: int = 3
    # Weight of an unlabelled value as evidence against a context; a value of another kind has weight 1.
    unknown_weight: float = 0.2
    least_pattern_confidence: float = 0.8
    # Minimum confidence to accept a value. Confidence in new values decays by the fraction `drift` per round.
    least_value_confidence: float = 0.75
    drift: float = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly inside nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride to avoid quadratic copying."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def apply_pass(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    return F.aggregate(passes, values, apply_pass)


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == CANDIDATE, F.length(value).between(*CANDIDATE_CHARS))
        .otherwise(True)
    )


def _digest(text: Column) -> Column:
    """Return the SHA-256 digest of `text` if it passes the prefilter, or null otherwise."""
    return F.when(text.rlike(PREFILTER_PATTERN), F.unhex(F.sha2(text, 256)))


def find_mentions(documents: DataFrame) -> DataFrame:
    """Find seeds, and candidates that overlap no seed, in each distinct text, along with their context."""
    text = F.col("text")

    def split_on_matches(required_substring: str, regex: str) -> Column:
        delimited = F.regexp_replace(
            F.replace(text, F.lit(MARK), F.lit(STAND_IN)), regex, f"{MARK}$0{MARK}"
        )
        return F.when(text.contains(required_substring), F.split(delimited, MARK))

    rule_exprs = [
        F.struct(
            F.lit(kind).alias("kind"), split_on_matches(*PII_RULES[kind]).alias("parts")
        )
        for kind in PII_RULES
    ]
    texts = (
        documents.select(sanitize_text().alias("text"))
        .filter(text.rlike(PREFILTER_PATTERN))
        .withColumn("digest", _digest(text))
    )
    split_texts = texts.select("digest", F.inline(F.array(*rule_exprs))).filter(
        F.size("parts") > 1
    )
    parts = F.col("parts")

    def build_matches(end_offsets: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
            lambda i: F.struct(
                end_offsets[i - 1].alias("start"),
                end_offsets[i].alias("end"),
                parts[i].alias("value"),
                F.right(parts[i - 1], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(parts[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    end_offsets = _prefix_scan(
        F.transform(parts, lambda part: F.length(part)), lambda acc, x: acc + x
    )
    matches = split_texts.select(
        "digest", "kind", F.inline(_let(end_offsets, build_matches))
    )
    valid_matches = matches.filter(_is_valid(F.col("kind"), F.col("value"))).distinct()

    is_seed = F.col("kind") != CANDIDATE
    text_window = Window.partitionBy("digest")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        valid_matches.withColumn("stays", is_seed | ~overlaps_seed.eqNullSafe(True))
        .filter("stays")
        .drop("stays")
    )


def _pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return distinct (`pattern`, `value`) edges. A pattern is a context (`fax: <>`) or a word shape (`A-999`)."""

    def extract_context(col_name: str, regex: str) -> Column:
        return F.regexp_substr(
            F.regexp_replace(F.lower(col_name), r"\s+", " "), F.lit(regex)
        )

    placeholder = F.lit(VALUE_PLACEHOLDER)
    word_shape = F.col("value")
    for char_class, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        word_shape = F.regexp_replace(word_shape, char_class, symbol)
    prev_word = extract_context("before", rf"{WORD_BEFORE}\z")
    patterns = F.array(
        word_shape,
        F.concat(prev_word, placeholder),
        F.concat(extract_context("before", rf"{WORD_BEFORE * 2}\z"), placeholder),
        F.concat(prev_word, placeholder, extract_context("after", f"^{WORD_AFTER}")),
        F.concat(placeholder, extract_context("after", f"^{WORD_AFTER * 2}")),
    )
    edges = mentions.select(F.explode(patterns).alias("pattern"), "value")
    return edges.filter(F.col("pattern").isNotNull()).distinct()


def _select_confident_patterns(
    edges: DataFrame, accepted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    by_kind = edges.join(accepted, "value", "left").groupBy("pattern", "kind")
    stats = by_kind.agg(
        F.count("*").alias("support"), F.sum("confidence").alias("trust")
    )
    unknown_weight = F.when(
        F.col("pattern").contains(VALUE_PLACEHOLDER), settings.unknown_weight
    ).otherwise(1.0)
    weight = F.coalesce("trust", F.col("support") * unknown_weight)
    scored = stats.withColumn(
        "confidence",
        F.col("trust") / (F.sum(weight).over(Window.partitionBy("pattern")) + 1),
    )
    is_confident = F.col("confidence") >= settings.least_pattern_confidence
    return scored.filter(
        is_confident & (F.col("support") >= settings.least_support)
    ).drop("support", "trust")


def bootstrap(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return each accepted `value` with its `kind`, `confidence` and discovery `round` (0 for seeds)."""
    edges = materialize(_pattern_graph(mentions))
    seed_values = mentions.filter(F.col("kind") != CANDIDATE).select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value", "kind").dropna())
    seed_values = seed_values.groupBy("value").agg(F.min("kind").alias("kind"))
    accepted = materialize(
        seed_values.withColumns({"confidence": F.lit(1.0), "round": F.lit(0)})
    )

    for round_number in range(1, settings.rounds + 1):
        patterns = _select_confident_patterns(edges, accepted, settings)
        candidate_edges = null_safe_join(
            edges.join(accepted, "value", "anti"), patterns, ["pattern"]
        )
        error_probability = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        confidence = F.round(
            (1 - error_probability) * (1 - settings.drift) ** round_number, 9
        )
        scored = candidate_edges.groupBy("value", "kind").agg(
            confidence.alias("confidence")
        )
        confident_values = scored.filter(
            F.col("confidence") >= settings.least_value_confidence
        )
        with scratch_table(
            first_per_key(confident_values, ["value"], [F.desc("confidence"), "kind"])
        ) as new_values:
            if new_values.isEmpty():
                break
            accepted = materialize(
                accepted.unionByName(
                    new_values.withColumn("round", F.lit(round_number))
                )
            )
    return accepted


def _with_spans(
    documents: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapSettings,
    content: Column,
) -> DataFrame:
    """Return each row's `content` and the PII `spans` in its text, sorted by start offset."""
    configure_session(documents.sparkSession)
    mentions = materialize(find_mentions(documents))
    is_candidate = F.col("kind") == CANDIDATE
    inferred_spans = (
        mentions.filter(is_candidate)
        .drop("kind")
        .join(bootstrap(mentions, seeds, settings), "value")
    )
    inferred_spans = inferred_spans.select(
        "digest", "start", "end", F.concat(F.lit("likely_"), "kind").alias("kind")
    )
    all_spans = (
        mentions.filter(~is_candidate)
        .select(*inferred_spans.columns)
        .union(inferred_spans)
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "kind")))
    spans_by_digest = broadcast_if_small(
        all_spans.groupBy("digest").agg(spans.alias("spans"))
    )

    # Many texts have a null digest. Give them evenly distributed, non-matching join keys to avoid skew.
    join_key = F.coalesce(
        _digest(sanitize_text()), F.xxhash64("doc_id").cast("string").cast("binary")
    )
    joined = documents.select(join_key.alias("digest"), content.alias("content")).join(
        spans_by_digest, "digest", "left"
    )
    return joined.select("content", F.coalesce("spans", F.array()).alias("spans"))


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`start`, `end`, `kind`) found in each row's full `text`.

    Offsets are zero-based code points, with the end exclusive. Each rule takes its leftmost non-overlapping
    matches and validates them: octets up to 255 for an IP address, 13 to 19 digits and a valid Luhn checksum
    for a card, and 9 to 15 digits for a phone number. Spans from different rules may overlap. Bootstrapped
    spans have the kind `likely_<kind>` and never overlap other spans. `seeds` may supply additional known
    identifiers (`value`, `kind`).

    Null or empty text has no spans. Every row gets a result, even if its `doc_id` is null or duplicated,
    and duplicates do not increase a pattern's support. Ties between kinds are broken alphabetically.
    Empty input produces empty output, and other columns are ignored.
    """
    return _with_spans(documents, seeds, settings, F.col("doc_id")).withColumnRenamed(
        "content", "doc_id"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`, sorted by kind (`BASE_KINDS` order first), then by start."""

    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(BASE_KINDS), span.kind)
        return F.struct(kind_rank == 0, kind_rank, span.kind, span.alias("span"))

    sorted_spans = F.sort_array(F.transform(spans, add_sort_key))["span"]
    return F.array_join(
        F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`, merging overlapping spans under the first span's mask.

    `spans` must be sorted by start and end.
    """

    def build_masked_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end, F.concat(slice_text(prev_end, span.start), mask)
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    masked = _let(
        F.split(text, ""),
        lambda chars: _let(
            running_max_ends, lambda max_ends: build_masked_text(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Mask the spans from `find_personal_data` in `text`, preserving all rows and columns. Null text stays null."""
    annotated = _with_spans(documents, seeds, settings, F.struct("*"))
    masked = mask_spans(
        F.make_valid_utf8(F.col("content.text").cast("string")), F.col("spans")
    )
    return annotated.select(
        F.col("content").withField("text", masked).alias("content")
    ).select("content.*")
