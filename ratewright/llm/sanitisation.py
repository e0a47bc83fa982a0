"""Information-theoretic sanitisation of personal data, using only DataFrame functions.

The protected entities are the identifiers detected by `identifiers`. Masking them is not enough when a word
in the same document, such as a surname, discloses them. Following C-sanitisation (Sánchez and Batet, JASIST 2016),
the disclosure of an entity c by a term t is the fraction of c's information content that t carries:

    PMI(c; t) / IC(c)  =  log(p(c | t) / p(c)) / -log p(c)

The probabilities are estimated from document frequencies over the whole corpus. A term over the threshold is
generalised to its stem (a short prefix), or redacted if the stem also discloses the entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    map_contains_key,
    map_from_entries,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ratewright.llm.bloom import bloom_filter_join
from ratewright.llm.columns import let, row_key, unique_column_name
from ratewright.llm.identifiers import (
    IDENTIFIER_TYPES,
    find_mentions,
    extract_matches,
    filter_matches,
    with_offsets,
)
from ratewright.operators.lookup import lookup
from ratewright.sizing import is_small
from ratewright.storage.scratch import materialize, scratch_scope

TERM = r"[\p{L}\p{M}]+"
STEM_LETTERS = 3
# The term-entity join is salted so that a document's terms join about this many of its entities per salt value.
ENTITIES_PER_PART = 32
REMOVED = "[REDACTED]"
SPAN_KINDS = [*IDENTIFIER_TYPES, "term"]
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, replacement: string, covered: bigint>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine whether a term discloses an entity.

    A term co-occurs with an entity in every document that contains both, at any distance. If it co-occurs in at least
    `min_documents` documents and reaches `max_disclosure`, it is replaced throughout those documents. It is also
    replaced in the rest of the corpus if it still reaches the threshold when copies of a text count as one passage,
    and at least `min_passages` distinct passages support it.
    """

    max_disclosure: float = 0.9
    min_documents: int = 2
    min_passages: int = 3


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    column: str = "spans",
) -> DataFrame:
    """Return every row of `docs` (doc_id, text and any other columns) with `text` sanitised and its spans added.

    `column` lists (kind, start, end, replacement) sorted by start, in code points of the original text with the end
    exclusive. It overwrites an existing column of that name. Spans may overlap, and all covered text is replaced.
    Null and empty texts are unchanged and have no spans. Null ids are allowed. Duplicate rows are all returned, but
    count once as evidence of disclosure. Spans with the same start are ordered by `SPAN_KINDS`, and a term exactly at
    the threshold is replaced. Texts of any length are processed in full. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "sanitised_row")
    spans_col = unique_column_name(docs, "found_spans")
    spans = _find_spans(docs.select(row_key().alias("row"), "text"), policy).toDF(
        key_col, spans_col
    )
    spans_or_empty = coalesce(spans_col, array().cast(SPANS_TYPE))
    return (
        docs.withColumn(key_col, row_key())
        .join(spans, key_col, "left")
        .withColumn(
            "text",
            when(isnull(spans_col), col("text")).otherwise(
                _apply_replacements(col("text"), col(spans_col))
            ),
        )
        .withColumn(
            column, transform(spans_or_empty, lambda span: span.dropFields("covered"))
        )
        .drop(key_col, spans_col)
    )


def _find_spans(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return (row, spans) for rows with at least one span. `covered` is the maximum end of the preceding spans."""
    with scratch_scope() as materialize_result:
        mentions = materialize(find_mentions(texts))
        masked = mentions.withColumn(
            "replacement", concat(lit("["), upper("kind"), lit("]"))
        )
        columns = ["row", "kind", "start", "end", "replacement"]
        spans = masked.select(columns).unionByName(
            _find_term_spans(
                texts, _build_replacements(texts, mentions, policy)
            ).select(columns)
        )

        span_window = Window.partitionBy("row").orderBy(
            "start", array_position(lit(SPAN_KINDS), col("kind"))
        )
        max_prev_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = struct(
            "kind",
            "start",
            "end",
            "replacement",
            coalesce(max_prev_end, lit(0)).alias("covered"),
        )
        numbered = spans.select(
            "row",
            struct(row_number().over(span_window), span.alias("span")).alias("entry"),
        )
        return materialize_result(
            numbered.groupBy("row").agg(
                sort_array(collect_list("entry"))["span"].alias("spans")
            )
        )


def _build_replacements(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (row, edits) for documents with disclosing terms, where `edits` maps each term to its replacement."""
    n_texts = texts.count()
    cooccurrences = materialize(
        _find_cooccurrences(
            texts, _find_entity_documents(mentions, policy), n_texts, policy
        )
    )
    disclosing_terms = materialize(_disclosing_terms(cooccurrences, n_texts, policy))
    edits = lookup(cooccurrences, disclosing_terms, ["entity", "term"], "inner").select(
        "row", "term", "remove"
    )

    if not disclosing_terms.filter("everywhere").isEmpty():
        global_terms = materialize(
            disclosing_terms.filter("everywhere")
            .groupBy("term")
            .agg(F.max("remove").alias("remove"))
        )
        doc_terms = texts.select(
            "row", explode(array_distinct(_extract_terms(col("text")))).alias("term")
        )
        edits = edits.unionByName(lookup(doc_terms, global_terms, "term", "inner"))
    replacement = when(bool_or("remove"), REMOVED).otherwise(_stem(col("term")))
    entries = edits.groupBy("row", "term").agg(
        struct("term", replacement).alias("entry")
    )
    return materialize(
        entries.groupBy("row").agg(
            map_from_entries(collect_list("entry")).alias("edits")
        )
    )


def _find_entity_documents(mentions: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return (row, entity, n_entity, spared) for the entities found in at least `min_documents` documents.

    A term that co-occurs with an entity in several documents is still found if one of them is skipped. So for each
    entity, the document with the most entities (`spared`), such as a directory, is left out of the term-entity join.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one representative
    is kept. A duplicated address list would otherwise pair every address with every name.
    """
    doc_entities = materialize(mentions.select("row", "entity").distinct())
    skipped_row = when(
        lit(policy.min_documents > 1), F.max(struct("crowd", "row"))["row"]
    ).alias("spared")
    entities = materialize(
        doc_entities.withColumn("crowd", count("*").over(Window.partitionBy("row")))
        .groupBy("entity")
        .agg(
            count("*").alias("n_entity"),
            bit_xor(xxhash64("row")).alias("rows_hash"),
            skipped_row,
        )
        .filter(col("n_entity") >= policy.min_documents)
        .groupBy("n_entity", "rows_hash", "spared")
        .agg(F.min("entity").alias("entity"))
        .drop("rows_hash")
    )
    return materialize(lookup(doc_entities, entities, "entity", "inner"))


def _find_cooccurrences(
    texts: DataFrame, entity_docs: DataFrame, n_texts: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return (row, passage, term, n_term, entity, n_entity) for each pair of a term or stem and an entity in a document.

    A pair is pruned if the term would miss the threshold even if it occurred in all of the entity's documents,
    that is if n_term > n_entity / prior ^ (1 - max_disclosure). The bound grows with n_entity, so a term that
    is too common for its most frequent entity is filtered out before the join.
    """
    max_n_entity = F.max("n_entity").alias("n_entity")
    could_disclose = _is_disclosing("n_entity", n_texts, policy)
    is_not_skipped = ~col("row").eqNullSafe(col("spared"))
    n_salts = ceil(count_if(is_not_skipped) / ENTITIES_PER_PART).alias("n_parts")
    doc_stats = materialize(entity_docs.groupBy("row").agg(max_n_entity, n_salts))
    doc_terms = materialize(
        bloom_filter_join(texts, doc_stats, "row")
        .withColumns(
            {
                "passage": _passage_minhash(col("text")),
                "terms": array_distinct(_extract_terms(col("text"))),
            }
        )
        .select(
            "row",
            "passage",
            "n_entity",
            "n_parts",
            _with_stems(col("terms")).alias("terms"),
        )
    ).select("row", "passage", "n_entity", "n_parts", explode("terms").alias("term"))

    term_counts = doc_terms.groupBy("term").agg(
        max_n_entity, count("*").alias("n_holders")
    )
    candidate_terms = materialize(
        term_counts.filter(col("n_holders") >= policy.min_documents).drop("n_holders")
    )
    rare_terms = materialize(
        _document_frequencies(texts, candidate_terms)
        .filter(could_disclose)
        .drop("n_entity")
    )
    terms = materialize(
        lookup(doc_terms.drop("n_entity"), rare_terms, "term", "inner").distinct()
    )

    salt = pmod(xxhash64("entity"), "n_parts").alias("part")
    salted_entities = (
        entity_docs.filter(is_not_skipped)
        .join(doc_stats.drop("n_entity"), "row")
        .select(*entity_docs.columns, salt)
    )
    replicated_terms = terms.filter("n_parts > 0").withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    pairs = materialize(
        replicated_terms.join(salted_entities, ["row", "part"]).filter(could_disclose)
    )
    probes = pairs.filter("spared IS NOT NULL").selectExpr(
        "spared AS row", "term", "entity", "n_entity"
    )
    skipped_doc_pairs = lookup(
        probes.distinct(), terms, ["row", "term"], "inner", like=probes
    ).drop("n_parts")
    return pairs.select(skipped_doc_pairs.columns).unionByName(skipped_doc_pairs)


def _passage_minhash(text: Column) -> Column:
    """Compute a MinHash of a text's word bigrams, which is equal for exact duplicates and most near-duplicates.

    Email addresses are excluded, since short texts would otherwise look similar just for containing the same address.
    """

    def hash_bigrams(terms: Column) -> Column:
        return zip_with(
            terms,
            F.slice(terms, 2, size(terms)),
            lambda term, next_term: xxhash64(term, next_term),
        )

    bigram_hashes = let(
        _extract_terms(regexp_replace(text, IDENTIFIER_TYPES["email"].pattern, " ")),
        hash_bigrams,
    )
    return let(
        bigram_hashes, lambda hashes: xxhash64(array_min(hashes), array_max(hashes))
    )


def _is_disclosing(
    cooccurrence_col: str, n_texts: int, policy: DisclosurePolicy
) -> Column:
    """Return whether a term discloses an entity, given the document counts `n_term`, `n_entity` and `cooccurrence_col`."""
    # Add one to the document count, so that an entity found in every document still has nonzero information content.
    prior = col("n_entity") / (n_texts + 1)
    return log(
        col(cooccurrence_col) / col("n_term") / prior
    ) >= policy.max_disclosure * log(1 / prior)


def _disclosing_terms(
    neighbours: DataFrame, n_texts: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return (entity, term, everywhere, remove) for the pairs that reach the disclosure threshold."""
    is_global = _is_disclosing("n_passages", n_texts, policy) & (
        col("n_passages") >= policy.min_passages
    )
    disclosing_pairs = materialize(
        neighbours.groupBy("entity", "term", "n_entity", "n_term")
        .agg(count("*").alias("n_both"), count_distinct("passage").alias("n_passages"))
        .filter(
            (col("n_both") >= policy.min_documents)
            & _is_disclosing("n_both", n_texts, policy)
        )
        .select("entity", "term", is_global.alias("everywhere"))
    )

    term = col("term")
    is_stem = col("term").endswith("*")
    stems = disclosing_pairs.filter(is_stem).select(
        "entity", term.alias("stem"), lit(True).alias("stem_discloses")
    )
    flagged_terms = lookup(
        disclosing_pairs.filter(~is_stem).withColumn("stem", _stem(term)),
        stems,
        ["entity", "stem"],
    )
    should_redact = isnotnull("stem_discloses") | (length(term) <= STEM_LETTERS)
    return flagged_terms.select(
        "entity", "term", "everywhere", should_redact.alias("remove")
    )


def _document_frequencies(texts: DataFrame, candidate_terms: DataFrame) -> DataFrame:
    """Add `n_term` to the candidate terms and stems. If they are too many to broadcast, aggregate before joining."""
    doc_terms = texts.select(
        array_distinct(_extract_terms(col("text"))).alias("terms")
    ).select(explode(_with_stems(col("terms"))).alias("term"))
    n_term = count("*").alias("n_term")
    if is_small(candidate_terms):
        return (
            doc_terms.join(candidate_terms, "term")
            .groupBy(candidate_terms.columns)
            .agg(n_term)
        )
    return doc_terms.groupBy("term").agg(n_term).join(candidate_terms, "term")


def _find_term_spans(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the spans of the terms to replace. Other words are filtered out before exploding into rows."""
    term_matches = filter_matches(
        extract_matches(col("text"), TERM),
        lambda word: map_contains_key("edits", _fold(word)),
    )
    replacement = col("edits")[_fold(col("match"))].alias("replacement")
    return with_offsets(
        bloom_filter_join(texts, edits, "row")
        .select("row", "edits", inline(term_matches))
        .select("row", lit("term").alias("kind"), "number", "match", "gap", replacement)
    )


def _fold(text: Column) -> Column:
    """Lowercase and normalise the Greek final sigma, so that a word case-folds the same alone and inside a text."""
    return replace(lower(text), lit("ς"), lit("σ"))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(_fold(text), lit(TERM), 0)


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LETTERS), lit("*"))


def _with_stems(terms: Column) -> Column:
    return concat(terms, array_distinct(transform(terms, _stem)))


def _apply_replacements(text: Column, spans: Column) -> Column:
    def build_segment(span: Column) -> Column:
        prefix = substring(
            text,
            (span["covered"] + 1).cast("int"),
            (span["start"] - span["covered"]).cast("int"),
        )
        return when(span["end"] > span["covered"], concat(prefix, span["replacement"]))

    suffix = substr(text, (array_max(spans["end"]) + 1).cast("int"))
    return concat(array_join(transform(spans, build_segment), ""), suffix)
