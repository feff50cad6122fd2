"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Protected entities are email addresses, IP addresses, card numbers, phone numbers and any configured
names. Redacting an entity is not enough if another term, such as its owner's name, can re-identify
it. Across the corpus, an entity's information content is -log2 p(entity) bits, and the amount a
term discloses is its pointwise mutual information (PMI) with the entity. A term that discloses
nearly all of that information is sanitised wherever it occurs: it is generalised to a prefix, or
removed if the prefix also discloses too much.

Counts stay in DataFrames. Tasks receive only a fixed-size Bloom filter, which drops nearly all
non-sensitive terms before the exact joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from matchlog.llm.arrays import (
    offsets_from_parent_indices,
    offsets_from_sizes,
    range_coverage_mask,
    distinct_per_parent,
    find_in_sorted,
    list_offsets,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
    to_struct_array,
    value_counts,
)
from matchlog.llm.frames import (
    Columns,
    keyed,
    map_chunks,
    apply_text_kernel,
    row_key,
    materialize_stage,
    to_valid_utf8,
)
from matchlog.llm.identifiers import find_identifiers
from matchlog.llm.text import Words, hash_ranges, split_terms
from matchlog.operators.skew import salted_join
from matchlog.sources.scratch import release

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_UNMASKED_LETTERS = 2
_BLOOM_FILTER_BITS = 25
_SPANS_SQL_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur if they are at most ``reach`` terms apart in a document. The term
    must disclose at least ``least_bits``, leave at most ``bits_left`` of the entity's information
    undisclosed, and co-occur in at least ``least_contexts`` distinct contexts, so duplicates alone
    are not sufficient. A term that is part of the entity, such as an email's local part, does not
    co-occur by chance: one context is enough, provided that no document contains the term without
    the entity. ``names`` lists words or phrases to protect in addition to the identifiers.
    """

    reach: int = 10
    bits_left: float = 0.15
    least_bits: float = 1.0
    least_contexts: int = 3
    names: tuple[str, ...] = ()


def _hash_term_forms(terms: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each term and of its generalised form (prefix)."""
    return terms.hashes().view(np.int64), mix64(terms.hashes(_UNMASKED_LETTERS)).view(
        np.int64
    )


def _map_spans_to_terms(
    spans: pa.ListArray, terms: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and the half-open range of terms it overlaps."""
    text_indices = owners(list_offsets(spans))
    flat_spans = spans.flatten()
    starts, ends = (
        terms.text_bounds[text_indices] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    return (
        text_indices,
        np.searchsorted(terms.ends, starts, "right"),
        np.searchsorted(terms.starts, ends),
    )


def _occurs_outside_spans(
    terms: Words, term_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a flat mask of the span terms that also occur outside all spans in the same text."""
    text_term_keys = mix64(term_hashes.view(np.uint64)) + terms.owners.view(np.uint64)
    span_keys = text_term_keys[concat_ranges(starts, ends - starts)]
    unique_keys, inverse = np.unique(span_keys, return_inverse=True)
    _, matched_indices = find_in_sorted(
        unique_keys, text_term_keys[~range_coverage_mask(starts, ends, len(terms))]
    )
    return np.isin(inverse, matched_indices)


def _extract_mentions(texts: pa.Array, rule: DisclosureConfig) -> pa.ListArray:
    """Extract each text's entity mentions, with hashes of the context window and its term forms.

    ``parts`` holds the term and prefix hashes of the entity's own terms that would still appear
    elsewhere in the text after redaction.
    """
    spans = find_identifiers(texts, rule.names)
    has_mentions = np.diff(list_offsets(spans)) > 0
    terms = split_terms(texts.filter(has_mentions))
    text_indices, starts, ends = _map_spans_to_terms(spans.filter(has_mentions), terms)
    window_starts = np.maximum(starts - rule.reach, terms.bounds[text_indices])
    window_ends = np.minimum(ends + rule.reach, terms.bounds[text_indices + 1])
    term_hashes, prefix_hashes = _hash_term_forms(terms)
    hashes = np.column_stack([term_hashes, prefix_hashes])
    occurs_outside = _occurs_outside_spans(terms, term_hashes, starts, ends)
    part_indices = concat_ranges(starts, ends - starts)[occurs_outside]
    mentions = to_struct_array(
        entity=hash_ranges(term_hashes, starts, ends).view(np.int64),
        context=hash_ranges(term_hashes, window_starts, window_ends).view(np.int64),
        terms=to_list_array(
            hashes[concat_ranges(window_starts, window_ends - window_starts)].ravel(),
            2 * offsets_from_sizes(window_ends - window_starts),
        ),
        parts=to_list_array(
            hashes[part_indices].ravel(),
            2 * offsets_from_sizes(occurs_outside)[offsets_from_sizes(ends - starts)],
        ),
    )
    return to_list_array(mentions, list_offsets(spans))


def _build_bloom_filter(terms: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter over the ``term`` column."""
    bits = terms.selectExpr(f"term & {(1 << _BLOOM_FILTER_BITS) - 1} AS bit").groupBy(
        expr("bit >> 6")
    )
    words = bits.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_FILTER_BITS - 6, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _passes(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        bloom_filter[hashes >> 6 & len(bloom_filter) - 1] >> (hashes & 63) & 1
    ).astype(bool)


def _count_document_frequencies(
    texts: DataFrame, candidate_terms: DataFrame
) -> DataFrame:
    """Count the documents containing each candidate ``term``."""
    bloom_filter = _build_bloom_filter(candidate_terms)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        terms = split_terms(chunk["text"])
        hashes = np.concatenate(_hash_term_forms(terms))
        is_candidate = _passes(bloom_filter, hashes)
        doc_terms, _ = distinct_per_parent(
            hashes[is_candidate], np.tile(terms.owners, 2)[is_candidate]
        )
        return dict(zip(["term", "documents"], value_counts(doc_terms)))

    counts = map_chunks(texts.select("text"), count_chunk, "term long, documents long")
    return counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def disclosures(
    documents: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return materialised pairs of a ``term`` and an ``entity`` it discloses, both as hashes.

    ``information`` is the entity's information content in bits, and ``disclosed`` is the number of
    bits the term reveals.
    """
    texts = documents.select(to_valid_utf8().alias("text"))
    return_type = "array<struct<entity: long, context: long, terms: array<long>, parts: array<long>>>"
    mentions_col = apply_text_kernel(
        "text", lambda chunk: _extract_mentions(chunk, rule), return_type
    )
    rows = texts.select(mentions_col.alias("found")).withColumn(
        "row", monotonically_increasing_id()
    )
    mentions = materialize_stage(rows.select("row", inline("found")), "mentions")

    entity_counts = mentions.groupBy("entity").agg(
        count_distinct("row").alias("with_entity")
    )
    has_min_contexts = col("contexts") >= rule.least_contexts
    cooccurrences = (
        mentions.withColumn("term", explode(array_distinct("terms")))
        .groupBy("entity", "term")
        .agg(
            count_distinct("row").alias("with_both"),
            count_distinct("context").alias("contexts"),
            bool_or(array_contains("parts", col("term"))).alias("is_part"),
        )
        .filter(has_min_contexts | col("is_part"))
    )
    cooccurrences = materialize_stage(cooccurrences, "co-occurrences")
    entity_bits = log2(documents.count() / col("with_entity"))
    residual_bits = log2(col("with_term") / col("with_both"))
    disclosing_pairs = (
        salted_join(
            cooccurrences, _count_document_frequencies(texts, cooccurrences), ["term"]
        )
        .filter(residual_bits <= when(has_min_contexts, rule.bits_left).otherwise(0))
        .join(entity_counts, "entity")
        .select(
            "term",
            "entity",
            entity_bits.alias("information"),
            (entity_bits - residual_bits).alias("disclosed"),
        )
        .filter(col("disclosed") >= rule.least_bits)
    )
    disclosing_pairs = materialize_stage(disclosing_pairs, "disclosures")
    release(mentions, cooccurrences)
    return disclosing_pairs


def _sightings(
    texts: pa.Array, rule: DisclosureConfig, bloom_filter: np.ndarray
) -> pa.StructArray:
    """Return each text's identifier spans and any terms outside them that pass the Bloom filter."""
    spans = find_identifiers(texts, rule.names)
    terms = split_terms(texts)
    _, starts, ends = _map_spans_to_terms(spans, terms)
    term_hashes, prefix_hashes = _hash_term_forms(terms)
    candidate_indices = np.flatnonzero(
        _passes(bloom_filter, term_hashes)
        & ~range_coverage_mask(starts, ends, len(terms))
    )
    text_indices = terms.owners[candidate_indices]
    candidates = to_struct_array(
        start=terms.starts[candidate_indices] - terms.text_bounds[text_indices],
        end=terms.ends[candidate_indices] - terms.text_bounds[text_indices],
        term=term_hashes[candidate_indices],
        general=prefix_hashes[candidate_indices],
    )
    return to_struct_array(
        identifiers=spans,
        suspects=to_list_array(
            candidates, offsets_from_parent_indices(text_indices, len(texts))
        ),
    )


def _find_pii_spans(documents: DataFrame, rule: DisclosureConfig) -> DataFrame:
    """Return each row's ``key`` and the PII ``spans`` to redact."""
    sensitive_terms = disclosures(documents, rule).select("term").distinct()
    bloom_filter = _build_bloom_filter(sensitive_terms)
    return_type = f"""struct<identifiers: {_SPANS_SQL_TYPE},
        suspects: array<struct<start: int, end: int, term: long, general: long>>>"""
    matches_col = apply_text_kernel(
        "text", lambda texts: _sightings(texts, rule, bloom_filter), return_type
    )
    matches = documents.select(row_key(), matches_col.alias("found")).select(
        "key", "found.*"
    )
    matches = materialize_stage(matches, "sightings")

    candidates = matches.select("key", inline("suspects"))
    sensitive_prefixes = sensitive_terms.selectExpr(
        "term AS general", "true AS telling"
    )
    candidate_terms = candidates.select("term", "general").distinct()
    confirmed_terms = candidate_terms.join(sensitive_terms, "term").join(
        sensitive_prefixes, "general", "left"
    )
    can_generalise = col("telling").isNull() & (
        col("end") - col("start") > _UNMASKED_LETTERS + 1
    )
    span = struct(
        lit(TERM_KIND).alias("kind"),
        "start",
        "end",
        can_generalise.alias("generalised"),
    )
    term_spans = salted_join(candidates.drop("general"), confirmed_terms, ["term"])
    term_spans = term_spans.groupBy("key").agg(collect_set(span).alias("terms"))
    identifiers = transform(
        "identifiers", lambda span: span.withField("generalised", lit(True))
    )
    spans = concat(identifiers, coalesce(sort_array("terms"), array()))
    return matches.join(term_spans, "key", "left").select("key", spans.alias("spans"))


def find_personal_data(
    documents: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``: identifiers first, then disclosing terms.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a flag for
    whether it can be ``generalised`` rather than removed. Null, empty or PII-free text yields an
    empty array. Duplicate rows are each counted and returned, and empty input returns no rows.
    """
    return _find_pii_spans(documents, rule).select("key.doc_id", "spans")


def _iter_redacted_parts(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            yield text[cursor : span["start"]]
            if span["kind"] != TERM_KIND:
                yield f"[{span['kind'].upper()}]"
            elif span["generalised"]:
                yield text[span["start"] : span["start"] + _UNMASKED_LETTERS] + "*"
            else:
                yield REDACTION_PLACEHOLDER
        cursor = max(cursor, span["end"])
    yield text[cursor:]


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                row_spans and "".join(_iter_redacted_parts(row_text, row_spans))
                for row_text, row_spans in rows
            ],
            pa.string(),
        )

    return arrow_udf(redact_batch, "string")(
        when(spans.isNotNull(), to_valid_utf8(text)), spans
    )


def sanitise(
    documents: DataFrame, rule: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact personal data from ``text`` and update ``n_chars`` if that column is present.

    Identifiers are replaced by their kind, such as ``[EMAIL]``; overlapping identifiers use the
    kind of the first. Disclosing terms are replaced by their first two letters and an asterisk, or
    by ``[REMOVED]``. Rows with neither are unchanged, including those with null text. Duplicate
    rows and all other columns are preserved.
    """
    pii_spans = (
        _find_pii_spans(documents, rule)
        .filter("size(spans) > 0")
        .dropDuplicates(["key"])
    )
    rows = keyed(documents).join(pii_spans, "key", "left")
    rows = rows.select(
        "document", _redact_spans(col("document.text"), col("spans")).alias("clean")
    )
    redacted_doc = col("document").withField("text", coalesce("clean", "document.text"))
    if documents.columns.count("n_chars") == 1:
        length = F.length("clean").cast(documents.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField(
            "n_chars", coalesce(length, "document.n_chars")
        )
    return rows.select(redacted_doc.alias("document")).select("document.*")
