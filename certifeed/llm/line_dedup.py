"""Deduplicate lines repeated across many documents, using only DataFrame functions.

Lines are shuffled only as hashes. These are range partitioned and sorted by hash, document and position,
so a line's occurrences are contiguous, starting with the document that keeps it, and a very common line
simply spans several partitions. Each document is then joined to a compressed bitmap of the lines to keep.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc,
    bit_count,
    broadcast,
    btrim,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    flatten,
    getbit,
    length,
    lit,
    lower,
    map_values,
    octet_length,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    split,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from certifeed.llm.corpus import (
    join_annotation,
    deduplicate_by_id,
    make_temp_column_name,
    select_texts,
    replace_text,
)
from certifeed.operators.columns import prevent_inlining
from certifeed.operators.skew import get_shuffle_partitions, spread
from certifeed.workspace import materialize, tidily

_HASH_COLUMNS = ["high", "low"]


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and 128-bit hash of each normalized line with at least `min_chars` characters."""
    lines = spread(select_texts(docs), "doc_id").select(
        "doc_id", posexplode_outer(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn(
        "line", explode(array(btrim("line", lit(string.whitespace))))
    )
    # `lower` is much faster than `translate` and equivalent for ASCII text.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed_lines = trimmed.where(length("line") >= min_chars).withColumn("key", key)
    return keyed_lines.selectExpr(
        "xxhash64(1, key) AS high", "xxhash64(2, key) AS low", "doc_id", "position"
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int, keep_largest: bool
) -> DataFrame:
    """Return occurrences of frequent lines, excluding those in each line's first document in sort order."""
    doc_order = desc("doc_id") if keep_largest else asc("doc_id")
    partitioned = occurrences.repartitionByRange(
        *_HASH_COLUMNS, doc_order
    ).sortWithinPartitions(*_HASH_COLUMNS, doc_order, "position")
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))

    hash_window = Window.partitionBy("range", *_HASH_COLUMNS).orderBy(doc_order)
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        partitioned.repartitionById(get_shuffle_partitions(partitioned), "range")
        .withColumns(
            {
                "first": first("doc_id").over(hash_window),
                "nth": dense_rank().over(hash_window),
            }
        )
        .withColumn("documents", F.max("nth").over(unbounded_window))
    )

    # A hash that crosses a partition boundary starts the next partition, so there is at most one per partition.
    boundary_hashes = (
        partitioned.groupBy("range")
        .agg(F.min("high").alias("border"))
        .select("border")
        .distinct()
    )
    with_boundaries = ranked.join(
        broadcast(boundary_hashes), col("high") == col("border"), "left"
    )
    candidates = materialize(
        with_boundaries.where(f"border IS NOT NULL OR documents >= {min_documents}")
    )
    partial_stats = (
        candidates.where("border IS NOT NULL")
        .select("range", *_HASH_COLUMNS, "first", "documents")
        .distinct()
    )
    first_doc_id = (F.max if keep_largest else F.min)("first")
    global_stats = partial_stats.groupBy(*_HASH_COLUMNS).agg(
        first_doc_id.alias("overall_first"),
        F.sum("documents").alias("overall_documents"),
    )
    return candidates.join(broadcast(global_stats), _HASH_COLUMNS, "left").where(
        f"coalesce(overall_documents, documents) >= {min_documents} AND doc_id != coalesce(overall_first, first)"
    )


@tidily
def keep_bitmaps(
    docs: DataFrame, min_chars: int, min_documents: int, keep_largest: bool
) -> DataFrame:
    """Return a `bitmap` of retained lines for each `doc_id` with lines to drop. Ids must be unique.

    Bit `p % 64` of word `p // 64` represents line `p`. The bitmap maps word indices to 64-bit words
    and omits words with all bits set.
    """
    duplicates = _find_duplicate_occurrences(
        materialize(_extract_line_occurrences(docs, min_chars)),
        min_documents,
        keep_largest,
    )
    bitmap_words = duplicates.groupBy(
        "doc_id", expr("shiftright(position, 6) AS word")
    ).agg(expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
    return bitmap_words.groupBy("doc_id").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS bitmap")
    )


def _join_retained_lines(lines: Column, bitmap: Column) -> Column:
    def unpack_bits(bits: Column) -> Column:
        return transform(
            sequence(lit(0), lit(63)), lambda position: getbit(bits, position) == 1
        )

    word_indices = sequence(lit(0), shiftright(size(lines), 6))
    bitmap_words = transform(
        word_indices,
        lambda word_idx: coalesce(try_element_at(bitmap, word_idx), lit(-1)),
    )
    keep_flags = flatten(transform(bitmap_words, unpack_bits))
    return array_join(
        zip_with(lines, keep_flags, lambda line, keep: when(keep, line)), "\n"
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep_largest: bool = True,
    counts: bool = False,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove each line that occurs in at least `min_documents` documents from all but one of them.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    Trimmed lines shorter than `min_chars` code points are always kept. The document with the largest
    `doc_id` (the smallest if `keep_largest` is false) keeps all its copies of the line.

    All columns are preserved, regardless of name. `counts` adds `n_lines` (before removal) and
    `n_dropped`, replacing any existing columns with those names. A null or empty text counts as one
    empty line and is left unchanged. A text with all lines removed becomes empty. If `keep_emptied` is
    false, documents reduced to only whitespace by line removal are dropped. Texts are never truncated.
    Rows with a null `doc_id` are dropped, and duplicate ids keep the greatest text. Empty input returns
    an empty result.
    """
    docs = deduplicate_by_id(docs)
    bitmaps = keep_bitmaps(docs, min_chars, min_documents, keep_largest)
    annotated, bitmap_col = join_annotation(
        docs, bitmaps, "bitmap", 16 * size("bitmap")
    )
    bitmap = col(bitmap_col)
    lines_col = make_temp_column_name()
    annotated = annotated.withColumn(lines_col, _split_lines())
    if counts:
        bitmap_words = map_values(bitmap)
        n_dropped = aggregate(
            bitmap_words,
            lit(0).cast("long"),
            lambda acc, bits: acc + 64 - bit_count(bits),
        )
        annotated = annotated.withColumns(
            {
                "n_lines": size(lines_col).cast("long"),
                "n_dropped": coalesce(n_dropped, lit(0)),
            }
        )
    deduped_text = when(
        bitmap.isNotNull(), _join_retained_lines(col(lines_col), bitmap)
    )
    deduped_col = make_temp_column_name()
    if not keep_emptied:
        annotated = annotated.withColumn(deduped_col, prevent_inlining(deduped_text))
        deduped_text = col(deduped_col)
        annotated = annotated.where(
            ~btrim(deduped_text, lit(string.whitespace)).eqNullSafe("")
        )
    return replace_text(annotated, deduped_text).drop(
        bitmap_col, lines_col, deduped_col
    )
