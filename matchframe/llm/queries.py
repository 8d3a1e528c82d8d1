"""Queries that run each corpus operator on a data directory's full ``documents`` table and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from matchframe.llm.decontamination import find_contamination
from matchframe.llm.language import fit_languages, identify_languages
from matchframe.llm.licenses import scan_licenses
from matchframe.llm.line_dedup import remove_duplicate_lines
from matchframe.llm.merkle import Manifest
from matchframe.llm.packing import chunk_documents, pack_pieces
from matchframe.llm.periodic_runs import collapse_runs, most_repeated_run
from matchframe.llm.quality_classifier import fit_quality, score_quality
from matchframe.llm.quality_rules import evaluate_quality
from matchframe.llm.secret_scan import KNOWN_KINDS, RANDOM, scan_secrets
from matchframe.llm.simhash import simhash_groups
from matchframe.llm.substrings import remove_repeated_passages
from matchframe.llm.token_counts import count_tokens
from matchframe.llm.tokenizer import tokenizer_path
from matchframe.queries.inputs import table_path
from matchframe.runtime import read_parquet_parallel

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 1024


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``benchmark`` or ``labels``."""
    return read_parquet_parallel(spark, table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, training on the 75% not ``held_out``."""
    docs = load(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    mixture = expr(
        "array_join(transform(mixture, part -> format_string('%s:%.3f', part.lang, part.share)), ',')"
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        mixture.alias("mixture"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(load(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match (if any) with its similarity and passage, plus all matched licenses."""
    return scan_licenses(load(spark, data_dir)).selectExpr(
        "doc_id",
        *[
            f"get(license_matches, 0).{field} AS {field}"
            for field in ("license", "dice", "passage")
        ],
        "array_join(array_distinct(license_matches.license), ',') AS licenses",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched benchmark items."""
    return find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT DISTINCT id::VARCHAR AS item, least(len(words), 13) AS width,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT serial, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM phrases) WHERE side = 'document'
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT serial, item, unnest(range(start, start + width)) AS word FROM windows JOIN phrases USING (phrase))
    GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (serial) WHERE side = 'document'
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(load(spark, data_dir), shingle_words=3, max_distance=3)
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the 2/3 of labels not ``held_out``."""
    docs = load(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality(
        docs, load(spark, data_dir, "labels").filter(~held_out), metadata=["n_chars"]
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether they are typical for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(load(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = chunk_documents(
        load(spark, data_dir), tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the known-pattern spans, and all spans."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_kind_sql(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    known_spans_sql = f"filter(secrets, span -> span.kind <> '{RANDOM}')"
    return scan_secrets(load(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_kind_sql, KNOWN_KINDS),
        f"sha2({format_spans_sql(known_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_kind_sql(RANDOM),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat an earlier passage, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir).select("doc_id", "text"), window=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i : i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM documents JOIN split USING (doc_id) LEFT JOIN kept USING (doc_id)
"""


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    runs_sql = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    collapsed = collapse_runs(
        docs.select("doc_id", "text"), min_words=24, min_repeats=3
    )
    return collapsed.withColumn("strongest", most_repeated_run(col("runs"))).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2({runs_sql}, 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
        "n_dropped",
    )


def audit_report(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return each ``published`` document's manifest entry and whether its ``current`` row gives the same Merkle root."""
    siblings_sql = "array_join(transform(proof, step -> step.left || step.right), '')"
    audited = (
        Manifest.build(published)
        .audit(current)
        .withColumn("proof_sha256", expr(f"sha2({siblings_sql}, 256)"))
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each document that also appear in an earlier document, and hash the remaining text."""
    deduplicated = remove_duplicate_lines(
        load(spark, data_dir).select("doc_id", "text"), min_documents=2, min_chars=10
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(kept_text, 256) AS kept_sha256",
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS serial, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, serial, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id, serial
"""
