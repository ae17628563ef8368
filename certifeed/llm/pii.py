"""Pseudonymise PII consistently across a corpus, using surrogates derived from a secret key.

The first scan detects mentions. Detected full names are joined with the capitalised word pairs of all
documents, so a name detected in one document is matched in all of them. Each distinct entity is then
assigned a surrogate, with collisions resolved in Spark so that the mapping is one-to-one across the
corpus. A final scan applies the replacements. Intermediate tables containing raw PII are deleted
before that scan starts.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lead,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from certifeed.llm import surrogates
from certifeed.llm.corpus import (
    join_annotation,
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    select_texts,
    replace_text,
    exclude_doc_ids,
)
from certifeed.llm.pii_detection import find_mentions, find_full_name_candidates
from certifeed.operators.columns import union_all
from certifeed.operators.skew import skew_join
from certifeed.workspace import materialize, materialize_with_count, tidily

_ENTITY_KEYS = ["kind", "value"]
_FULL_NAME_COLUMNS = ["given", "family"]
_MENTION_STRUCT = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "start", "end")]
    + [(name, pa.string()) for name in (*_ENTITY_KEYS, "gender")]
)


def _detect_mentions(texts: DataFrame) -> DataFrame:
    def detect_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        known_names = batch["known"] if "known" in batch.column_names else None
        mentions = [
            (batch["doc_id"][row].as_py(), *mention)
            for row, mention in find_mentions(batch["text"], known_names)
        ]
        return pa.RecordBatch.from_struct_array(pa.array(mentions, _MENTION_STRUCT))

    schema = (
        "doc_id long, start long, end long, kind string, value string, gender string"
    )
    return materialize(map_texts(texts, detect_in_batch, schema))


def _extract_full_names(mentions: DataFrame) -> DataFrame:
    """Return the distinct (`given`, `family`) name pairs that occur as adjacent mentions."""
    next_mention = lead(struct("start", *_ENTITY_KEYS)).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    pairs = mentions.where(col("kind").endswith("_name")).withColumn(
        "next", next_mention
    )
    adjacent_pairs = pairs.where(
        "kind = 'given_name' AND next.kind = 'family_name' AND next.start = end + 1"
    )
    return adjacent_pairs.selectExpr(
        "value AS given", "next.value AS family"
    ).distinct()


def detect_entities(docs: DataFrame) -> DataFrame:
    """Return each mention's `doc_id`, `start` and `end` (in code points), `kind`, `value` and, for given names, `gender`.

    A full name detected in any document is matched in all documents. `doc_id` must be unique.
    """

    def extract_name_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [
            (batch["doc_id"][row].as_py(), *name)
            for row, *name in find_full_name_candidates(batch["text"])
        ]
        fields = {
            "doc_id": pa.int64(),
            **dict.fromkeys(_FULL_NAME_COLUMNS, pa.string()),
        }
        return pa.RecordBatch.from_struct_array(pa.array(pairs, pa.struct(fields)))

    texts = select_texts(docs)
    mentions = _detect_mentions(texts)
    full_names, n_full_names = materialize_with_count(_extract_full_names(mentions))
    if not n_full_names:
        return mentions
    matches = skew_join(
        map_texts(
            texts, extract_name_candidates, "doc_id long, given string, family string"
        ),
        full_names,
        _FULL_NAME_COLUMNS,
    )
    known_names = matches.groupBy("doc_id").agg(
        collect_list(struct(*_FULL_NAME_COLUMNS)).alias("known")
    )
    known_names = materialize_join_side(known_names, octet_length(to_json("known")))
    return materialize(
        exclude_doc_ids(mentions, known_names).union(
            _detect_mentions(texts.join(known_names, "doc_id"))
        )
    )


def _generate_surrogate_candidates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                surrogates.generate_surrogate(key, attempt=attempt, **entity)
                for entity in batch.to_pylist()
            ]
            yield batch.select(_ENTITY_KEYS).append_column(
                "surrogate", pa.array(candidates, pa.string())
            )

    return entities.mapInArrow(
        generate_candidates, "kind string, value string, surrogate string"
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each (`kind`, `value`) pair a `surrogate` that is unique within its kind.

    A surrogate never equals a real value of its kind in the corpus, except that given names may map to each
    other. On a collision, the smallest value gets the candidate and the others are retried.
    """
    hint_aggs = [
        F.min(name).alias(name)
        for name in ("gender", "owner")
        if name in mentions.columns
    ]
    pending = materialize(mentions.groupBy(*_ENTITY_KEYS).agg(*hint_aggs))
    real_values = pending.where("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assignments = []
    for attempt in count():
        candidates = _generate_surrogate_candidates(pending, key, attempt).where(
            "surrogate != value"
        )
        unique_candidates = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assignments.append(
            materialize(
                unique_candidates.join(
                    union_all([real_values, *assignments]),
                    ["kind", "surrogate"],
                    "left_anti",
                )
            )
        )
        pending, n_pending = materialize_with_count(
            pending.join(assignments[-1], _ENTITY_KEYS, "left_anti")
        )
        if not n_pending:
            return union_all(assignments).select(*_ENTITY_KEYS, "surrogate")


def _map_email_local_parts(full_names: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Map each email local part derived from a full name (`mailbox`) to its surrogate name in the same format (`owner`)."""

    def generate_local_part_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            originals, replacements = (
                [
                    local_part
                    for name in batch[column].to_pylist()
                    for local_part in surrogates.generate_email_local_parts(*name)
                ]
                for column in ("real", "made_up")
            )
            yield pa.record_batch(
                {
                    "mailbox": pa.array(originals, pa.string()),
                    "owner": pa.array(replacements, pa.string()),
                }
            )

    for part in _FULL_NAME_COLUMNS:
        part_mapping = name_mapping.where(f"kind = '{part}_name'").selectExpr(
            f"value AS {part}", f"surrogate AS new_{part}"
        )
        full_names = skew_join(full_names, part_mapping, [part])
    name_pairs = full_names.selectExpr(
        "array(given, family) AS real", "array(new_given, new_family) AS made_up"
    )
    return (
        name_pairs.mapInArrow(generate_local_part_pairs, "mailbox string, owner string")
        .groupBy("mailbox")
        .agg(F.min("owner").alias("owner"))
    )


def _build_surrogate_mapping(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign surrogates to all entities. Names are assigned first if an email address could be derived from one."""
    full_names, n_full_names = materialize_with_count(_extract_full_names(mentions))
    if not n_full_names:
        return assign_surrogates(mentions, key)
    is_name = col("kind").endswith("_name")
    name_mapping = assign_surrogates(mentions.where(is_name), key)
    local_part = when(col("kind") == "email", regexp_replace("value", "[0-9]*@.*", ""))
    other_entities = (
        mentions.where(~is_name)
        .select(*_ENTITY_KEYS, "gender", local_part.alias("mailbox"))
        .distinct()
    )
    return name_mapping.union(
        assign_surrogates(
            skew_join(
                other_entities,
                _map_email_local_parts(full_names, name_mapping),
                ["mailbox"],
                "left",
            ),
            key,
        )
    )


@tidily
def _build_edits(docs: DataFrame, key: bytes) -> DataFrame:
    mentions = detect_entities(docs)
    mapping = materialize_join_side(
        _build_surrogate_mapping(mentions, key),
        octet_length("value") + octet_length("surrogate"),
    )
    spans = sort_array(collect_list(struct("start", "end", "kind", "surrogate")))
    return (
        mentions.join(mapping, _ENTITY_KEYS).groupBy("doc_id").agg(spans.alias("edits"))
    )


def _apply_edits(text: str, edits: list[dict]) -> str:
    parts, cursor = [], 0
    for edit in edits:
        original = text[edit["start"] : edit["end"]]
        parts += [
            text[cursor : edit["start"]],
            surrogates.format_surrogate(edit["kind"], original, edit["surrogate"]),
        ]
        cursor = edit["end"]
    return "".join([*parts, text[cursor:]])


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in texts of any length, adding the replacement count `n_entities` and the distinct `kinds` replaced.

    Covers email, IP, MAC and street addresses; phone, card, IBAN and social security numbers; passwords,
    access tokens and private keys; and names identified from context, including other occurrences of their
    parts. A full name detected once is replaced in every document, and email addresses derived from it use
    its surrogate. The result is deterministic for a given corpus and secret `key`.

    All columns are preserved, but existing `n_entities` and `kinds` columns are overwritten. Texts without PII,
    including null and empty ones, are unchanged. Rows with a null `doc_id` are dropped, and duplicate ids
    resolve to the greatest text in sort order. Empty input gives empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")

    @arrow_udf("string")
    def rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edits.to_pylist())
        return pa.array(
            [_apply_edits(text, spans) if spans else None for text, spans in rows],
            pa.string(),
        )

    docs = deduplicate_by_id(docs)
    annotated_docs, edits_column = join_annotation(
        docs, _build_edits(docs, key), "edits", octet_length(to_json("edits"))
    )
    edits = col(edits_column)
    # Send only texts that have edits to the Python UDF.
    rewritten_docs = replace_text(
        annotated_docs, rewrite_texts(when(edits.isNotNull(), col("text")), edits)
    )
    kinds = coalesce(edits["kind"], array())
    return rewritten_docs.withColumns(
        {"n_entities": size(kinds), "kinds": array_distinct(kinds)}
    ).drop(edits_column)
