"""Redacting personally identifiable information (PII) and the terms from which it could be inferred.

The protected entities are e-mail addresses, IP addresses, card numbers and phone numbers. Following
Sánchez and Batet ("C-sanitized", JASIST 2016), an entity ``c`` has information content ``-log p(c)``,
and a term ``t`` reveals ``log(p(c, t) / (p(c) p(t)))`` of it (their pointwise mutual information).
The fraction revealed is the term's *disclosure*, which is 1 if the term never occurs without the
entity. The probabilities are relative document frequencies in the corpus.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from halfstar.functions.expressions import double, named_exprs
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_text_hash,
    let,
    isolate_columns,
    extract_spans,
)
from halfstar.operators.joins import salted_join, tiled_join
from halfstar.storage.scratch import materialize, materialize_with_metrics

TERM_PATTERN = r"[\p{L}\p{M}]++"
REMOVED, GENERALISED = "removed", "generalised"
TERM_PLACEHOLDER = "[TERM]"
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(match), passes_luhn_check)


@dataclass(frozen=True)
class Detector:
    """Detects one entity type: ``pattern`` finds matches, ``valid`` validates them and ``identity`` normalizes them."""

    pattern: str
    valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The possessive quantifiers and start-of-run assertions do not change what matches. They prevent
# quadratic backtracking and stack overflows on long runs of letters or digits.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, lower),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        _extract_digits,
    ),
}
# Every entity contains one of these characters, and most texts contain none.
ENTITY_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Disclosure thresholds and replacements for terms that reveal an entity.

    :param generalise_from: minimum disclosure at which a term is replaced by a broader one.
    :param remove_from: minimum disclosure at which a term is removed.
    :param min_documents: minimum number of documents in which the term and entity co-occur, as fewer
        may be chance. Identical texts count once; documents that only share a passage count separately.
    :param broader_terms: replacements keyed by lower-case term. Any other term becomes ``[TERM]``.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_documents: int = 3
    broader_terms: Mapping[str, str] = field(default_factory=dict)


DEFAULT_DISCLOSURE_CONFIG = DisclosureConfig()


@isolate_columns("doc_id", "text")
def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DEFAULT_DISCLOSURE_CONFIG
) -> DataFrame:
    """Replace entities with a placeholder for their type, and generalise or remove the terms that reveal them.

    Each detector finds the leftmost non-overlapping matches, and invalid matches are dropped without
    a retry. A revealing term is redacted from every document that contains its entity, at any distance.
    Documents without an entity, including null and empty ones, are unchanged. Long texts are not
    truncated. Thresholds are inclusive. Duplicate rows each count towards the probabilities. See
    :mod:`halfstar.llm.corpus` for how other edge cases in rows and columns are handled.

    :return: ``docs`` with the sanitised ``text`` and the ``spans`` found in the original text:
        ``kind``, ``start`` and exclusive ``end`` in code points, and ``replacement``. Spans are
        ordered by start, longest first. A span contained in an earlier one has a null replacement.
    """
    texts = with_text_hash(docs).select(*DOCUMENT_KEY, "text")
    pii_docs = materialize(
        texts.where(_has_entity())
        .groupBy(*DOCUMENT_KEY, "text")
        .agg(*named_exprs(copies="count(*)"))
    )
    mentions = materialize(_extract_mentions(pii_docs))
    spans = mentions.selectExpr(
        *DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        "concat('[', upper(kind), ']') AS replacement",
    )
    if (
        revealing_terms := _find_revealing_terms(texts, pii_docs, mentions, disclosure)
    ) is not None:
        spans = spans.unionByName(_term_spans(pii_docs, revealing_terms, disclosure))
    # Join the spans only to documents with an entity, so that all other texts are never shuffled.
    with_spans = join_by_document(
        with_text_hash(docs.where(_has_entity())),
        materialize(_collect_spans_by_document(spans)),
        "inner",
    )
    redacted = with_spans.withColumn(
        "text", _apply_replacements(col("text"), col("spans"))
    ).drop("text_hash")
    return redacted.unionByName(
        docs.where(~_has_entity()).withColumn("spans", array().cast(SPANS_TYPE))
    )


def _has_entity() -> Column:
    conditions = (
        exists(regexp_extract_all("text", lit(detector.pattern), 0), detector.valid)
        for detector in DETECTORS.values()
    )
    return (
        isnotnull("text")
        & col("text").rlike(ENTITY_PREFILTER_PATTERN)
        & reduce(or_, conditions)
    )


def _with_match_offsets(matches: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``start`` and ``end`` offsets, computed from each match's index (``place``) and the ``gap`` before it."""
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + length("match")).over(running_window)
    )
    return with_end.withColumn("start", col("end") - length("match"))


def _extract_matches(
    pattern: str, extra_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Return an array with one struct per match in ``text``, including the fields returned by ``extra_fields``."""

    def to_struct(gaps: Column, match: Column, index: Column) -> Column:
        fields = {
            "place": index,
            "gap": length(gaps[index]),
            "match": match,
        } | extra_fields(match)
        return struct(*(value.alias(name) for name, value in fields.items()))

    def to_structs(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split("text", pattern))
        return let(
            gaps,
            lambda gaps: transform(
                matches, lambda match, index: to_struct(gaps, match, index)
            ),
        )

    return let(regexp_extract_all("text", lit(pattern), 0), to_structs)


def _extract_terms(text: Column) -> Column:
    """Return a text's distinct lower-case terms. Tokenizes first, as punctuation can change how a letter is lower-cased."""
    joined_terms = array_join(regexp_extract_all(text, lit(TERM_PATTERN), 0), " ")
    return array_remove(array_distinct(split(lower(joined_terms), " ")), "")


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return every valid match with its ``entity`` hash."""

    def detect_matches(kind: str, detector: Detector) -> Column:
        def entity_fields(match: Column) -> dict[str, Column]:
            entity = xxhash64(lit(kind), detector.identity(match))
            return {"kind": lit(kind), "entity": entity, "valid": detector.valid(match)}

        return _extract_matches(detector.pattern, entity_fields)

    matches = pii_docs.select(
        *DOCUMENT_KEY,
        "copies",
        inline(concat(*map(detect_matches, DETECTORS, DETECTORS.values()))),
    )
    return (
        _with_match_offsets(matches, [*DOCUMENT_KEY, "kind"])
        .where("valid")
        .select(*DOCUMENT_KEY, "copies", "kind", "start", "end", "entity")
    )


def _find_revealing_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    mentions: DataFrame,
    disclosure: DisclosureConfig,
) -> DataFrame | None:
    """Return each ``term`` that reaches the threshold for an entity in its document, with its maximum ``disclosure``.

    One document represents all duplicates of a text. Returns ``None`` if there is no such term.
    """
    num_docs = texts.count()
    term = explode(_extract_terms(col("text"))).alias("term")
    doc_entities = mentions.select(*DOCUMENT_KEY, "copies", "entity").distinct()
    entities, metrics = materialize_with_metrics(
        _candidate_entities(doc_entities, num_docs, disclosure),
        commonest="max(commonest)",
    )
    text_entities = materialize(
        salted_join(doc_entities, entities, "entity", "inner", origin=mentions)
        .groupBy("text_hash", *entities.columns)
        .agg(*named_exprs(doc_id="min(doc_id)", copies="sum(copies)"))
    )
    term_counts = (
        texts.select(term).groupBy("term").agg(*named_exprs(with_term="count(*)"))
    )
    term_counts = materialize(
        term_counts.where(
            col("with_term").between(
                disclosure.min_documents, lit(metrics["commonest"])
            )
        )
    )

    doc_terms = join_by_document(
        pii_docs, text_entities.select(DOCUMENT_KEY), "left_semi"
    ).select(*DOCUMENT_KEY, term)
    candidates = materialize(salted_join(doc_terms, term_counts, "term", "inner"))
    cooccurrences = (
        tiled_join(candidates, text_entities.drop("doc_id"), "text_hash")
        .where("with_term <= commonest")
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(*named_exprs(both="sum(copies)", documents="count(*)"))
        .where(col("documents") >= disclosure.min_documents)
    )
    # Disclosure is computed as one minus the fraction of the information that the term leaves undisclosed.
    undisclosed_fraction = try_divide(
        expr("ln(with_term / both)"), expr(f"ln({num_docs} / with_entity)")
    )
    risky_pairs = cooccurrences.select(
        "entity", "term", (1 - undisclosed_fraction).alias("disclosure")
    )
    risky_pairs, metrics = materialize_with_metrics(
        risky_pairs.where(col("disclosure") >= disclosure.generalise_from),
        pairs="count(*)",
    )
    return (
        materialize(_find_exposed_documents(candidates, text_entities, risky_pairs))
        if metrics["pairs"]
        else None
    )


def _find_exposed_documents(
    candidates: DataFrame, text_entities: DataFrame, risky_pairs: DataFrame
) -> DataFrame:
    """Map ``risky_pairs`` back to their documents without regenerating all entity-term pairs.

    A term that never occurs without some entity is revealing in every document it appears in. Any other
    term is joined to the entities it reveals, and counts only where the document contains one of them.
    """
    full_disclosure_terms = materialize(
        risky_pairs.where("disclosure = 1").select("term", "disclosure").distinct()
    )
    candidate_pairs = tiled_join(
        candidates,
        materialize(
            salted_join(risky_pairs, full_disclosure_terms, "term", "left_anti")
        ),
        "term",
    )
    confirmed_pairs = candidate_pairs.join(
        text_entities, ["text_hash", "entity"], "left_semi"
    )
    max_disclosures = confirmed_pairs.groupBy(*DOCUMENT_KEY, "term").agg(
        *named_exprs(disclosure="max(disclosure)")
    )
    return max_disclosures.union(
        salted_join(candidates, full_disclosure_terms, "term", "inner").select(
            max_disclosures.columns
        )
    )


def _candidate_entities(
    doc_entities: DataFrame, num_docs: int, disclosure: DisclosureConfig
) -> DataFrame:
    """Return the entities a term could reveal, with an upper bound (``commonest``) on that term's document frequency.

    A term cannot co-occur with an entity in more documents than contain the entity, so a term above the
    bound cannot reach the threshold. Entities in exactly the same documents have the same disclosures,
    so only one representative is kept. This avoids cross joining every address in a mirrored directory
    with every name in it.
    """
    entity_counts = doc_entities.groupBy("entity").agg(
        *named_exprs(with_entity="sum(copies)", documents="count(DISTINCT text_hash)"),
        bit_xor(xxhash64(*DOCUMENT_KEY)).alias("holders_hash"),
    )
    # Add one so that rounding error cannot exclude a term exactly at the threshold.
    max_doc_frequency = f"with_entity * pow({num_docs} / with_entity, {double(1 - disclosure.generalise_from)}) + 1"
    return (
        entity_counts.where(
            (col("documents") >= disclosure.min_documents)
            & (col("with_entity") < num_docs)
        )
        .groupBy("holders_hash", "with_entity")
        .agg(*named_exprs(entity="min(entity)"))
        .select("entity", "with_entity", *named_exprs(commonest=max_doc_frequency))
    )


def _term_spans(
    pii_docs: DataFrame, revealing_terms: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return a span for every occurrence of a document's revealing terms, in all duplicates of its text."""
    affected_docs = join_by_document(
        pii_docs, revealing_terms.select(DOCUMENT_KEY), "left_semi"
    )
    terms = _with_match_offsets(
        affected_docs.select(
            *DOCUMENT_KEY,
            inline(
                _extract_matches(TERM_PATTERN, lambda match: {"term": lower(match)})
            ),
        ),
        DOCUMENT_KEY,
    )
    occurrences = join_by_document(terms, revealing_terms, "inner", also=["term"])
    should_remove = col("disclosure") >= disclosure.remove_from
    broader_term_map = create_map(
        *(lit(word) for pair in disclosure.broader_terms.items() for word in pair)
    )
    generalised_term = coalesce(
        broader_term_map.cast("map<string, string>")[col("term")], lit(TERM_PLACEHOLDER)
    )
    kind = when(should_remove, REMOVED).otherwise(GENERALISED)
    replacement = when(should_remove, "").otherwise(generalised_term)
    spans = occurrences.select(
        "text_hash",
        kind.alias("kind"),
        "start",
        "end",
        replacement.alias("replacement"),
    )
    return salted_join(pii_docs.select(DOCUMENT_KEY), spans, "text_hash", "inner")


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a sorted array, dropping term spans contained in an entity."""
    span_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", desc("end"), "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    replacement = when(
        col("end") > coalesce(max_previous_end, lit(0)), col("replacement")
    )
    return (
        spans.withColumns(
            {"replacement": replacement, "place": row_number().over(span_window)}
        )
        .where(col("replacement").isNotNull() | col("kind").isin(*DETECTORS))
        .withColumn("span", struct("kind", "start", "end", "replacement"))
        .groupBy(DOCUMENT_KEY)
        .agg(*named_exprs(spans="sort_array(collect_list(struct(place, span))).span"))
    )


def _apply_replacements(text: Column, spans: Column) -> Column:
    def apply_edits(edits: Column) -> Column:
        starts = array_prepend(edits["end"], lit(0).cast("bigint"))
        ends = array_append(edits["start"], length(text))
        unchanged_segments = extract_spans(
            text, arrays_zip(starts.alias("start"), ends.alias("end"))
        )
        return array_join(
            zip_with(
                unchanged_segments,
                edits["replacement"],
                lambda segment, replacement: concat_ws("", segment, replacement),
            ),
            "",
        )

    return let(
        F.filter(spans, lambda span: span["replacement"].isNotNull()), apply_edits
    )
