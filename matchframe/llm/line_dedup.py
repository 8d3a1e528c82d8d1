"""Deduplicate lines across documents to remove boilerplate such as menus, footers and cookie notices.

Lines are counted by digest, and only the positions of dropped lines are joined back to the documents.
Each text is therefore shuffled at most once, and no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from matchframe.llm.columns import (
    ascii_lower,
    let,
    index_range,
    text_or_empty,
    expand_struct,
)
from matchframe.operators.skew import HotKeys
from matchframe.runtime import (
    drop_scratch_tables,
    shuffle_cleanup,
    materialize,
    materialize_with_metrics,
)

_WHITESPACE = " \t\n\v\f\r"
# With SHA-256 truncated to 128 bits, the collision probability across 1e12 distinct lines is below 1e-14.
_DIGEST_BYTES = 16
_NULL_ID_SENTINEL = 2**63 - 1
_ROW_KEY_COLUMNS = ["doc", "version"]


def _row_keys() -> list[Column]:
    """Return the join key columns: the document id, and a hash that distinguishes texts with the same id."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), xxhash64(text_or_empty()).alias("version")]


def line_digests(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return the ``position`` and ``digest`` of every line with at least ``min_chars`` code points after trimming."""
    lines_df = docs.select(*_row_keys(), text_or_empty().alias("text")).select(
        *_ROW_KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    digest = unhex(substring(sha2(ascii_lower(stripped), 256), 1, 2 * _DIGEST_BYTES))
    return lines_df.filter(length(stripped) >= min_chars).select(
        *_ROW_KEY_COLUMNS, "position", digest.alias("digest")
    )


def find_duplicate_lines(digests_df: DataFrame, min_documents: int = 2) -> DataFrame:
    """Return digests in at least ``min_documents``, with ``documents`` and ``lines`` counts and min id ``keeper``."""
    counts_df = digests_df.groupBy("digest").agg(
        count_distinct("doc").alias("documents"),
        count("*").alias("lines"),
        F.min("doc").alias("keeper"),
    )
    return counts_df.filter(col("documents") >= min_documents)


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """Materialise the ``dropped`` line positions for each row that has lines to remove."""
    with shuffle_cleanup(docs.sparkSession):
        digests_df = materialize(line_digests(docs, min_chars))
        duplicates_df, metrics = materialize_with_metrics(
            find_duplicate_lines(digests_df, min_documents), lines="nvl(max(lines), 0)"
        )
        hot_keys = HotKeys.among(digests_df, metrics["lines"], ["digest"])
        joined_df = hot_keys.left_join(
            digests_df,
            duplicates_df.select("digest", "keeper"),
            ["digest"],
            deal_by="doc",
        )
        to_drop_df = joined_df.filter(
            "doc <> keeper" if keep_first else "keeper IS NOT NULL"
        )
        positions_df = materialize(
            to_drop_df.groupBy(*_ROW_KEY_COLUMNS).agg(
                sort_array(collect_set("position")).alias("dropped")
            )
        )
    drop_scratch_tables(digests_df, duplicates_df)
    return positions_df


def remove_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines whose dedup key has at least ``min_chars`` code points and occurs in at least ``min_documents``.

    Text is split on line feeds. The dedup key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If ``keep_first`` is set, the document with the smallest id keeps all its occurrences of a key. Adds
    ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept_text``; other columns are preserved.

    A null or empty text counts as one empty line. Runtime is linear in the text length. Rows with the same id
    form one document and are not deduplicated against each other. Null-id rows form one document that sorts last.
    """
    positions_df = _dropped_positions(docs, min_documents, min_chars, keep_first)
    dropped = coalesce(positions_df["dropped"], array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        kept_lines = transform(
            array_except(index_range(size(lines)), dropped),
            lambda position: lines[position],
        )
        return struct(
            size(lines).cast("bigint").alias("n_lines"),
            dropped.alias("dropped_lines"),
            array_join(kept_lines, "\n").alias("kept_text"),
        )

    joined_df = docs.select(*_row_keys(), struct("*").alias("row")).join(
        positions_df, _ROW_KEY_COLUMNS, "left"
    )
    return expand_struct(
        joined_df,
        let(split(text_or_empty("row.text"), "\n"), rebuild_text),
        keep="row.*",
    )
