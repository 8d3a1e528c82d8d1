"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is materialized as Parquet before the next starts.
Edge cases follow each stage's operator: null or empty texts are filtered out in the first stage, and
duplicate rows in the second. Columns outside the document schema are dropped.

When run as a script, it reads from a data directory and writes the training sequences to an output directory.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from matchframe.llm.decontamination import decontaminate, find_contamination
from matchframe.llm.language import (
    UNDETERMINED,
    LanguageModel,
    fit_languages,
    identify_languages,
)
from matchframe.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from matchframe.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, load
from matchframe.llm.secret_scan import redact_secrets, scan_secrets
from matchframe.llm.simhash import drop_near_duplicates
from matchframe.llm.tokenizer import tokenizer_path
from matchframe.queries.inputs import table_path
from matchframe.runtime import (
    drop_scratch_tables,
    shuffle_cleanup,
    materialize_with_count,
    scratch_scope,
)
from matchframe.session import get_spark
from matchframe.sources.files import check_no_path_overlap, check_safe_to_overwrite
from matchframe.sources.tables import write_table

log = logging.getLogger("matchframe.llm.pipeline")

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Keeps texts that mix known languages, but drops those written almost entirely in unknown ones.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: LanguageModel | None = None,
) -> DataFrame:
    """Filter to documents in one of the ``languages``, and fill null ``lang`` values with the prediction.

    If no model is given, one is fitted on the documents' labels. Raises ``ValueError`` if there is text to
    classify but the model has no languages, since every document would be dropped.
    """
    languages = languages or fit_languages(docs)
    if (
        not languages.languages
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language was learned: no text has a lang. Name a labelled table to learn from."
        )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    filtered_df = identify_languages(docs, languages).filter(is_known_language)
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    flagged_df = find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return decontaminate(flagged_df, cut_spans=False).select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, and recompute ``n_chars`` for the redacted texts."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return (
        redact_secrets(scan_secrets(docs))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, and assign each chunk's ``ids`` a position in a training sequence."""
    chunks_df = chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, languages: LanguageModel | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory, and return the packed chunks.

    ``languages`` is an optional pre-fitted model for unlabelled documents.
    """
    docs, scratch_tables = load(spark, sf_dir), []
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            stage_fn = (
                partial(stage, languages=languages)
                if stage is keep_known_languages
                else stage
            )
            docs, row_count = materialize_with_count(stage_fn(spark, docs, sf_dir))
            log.info("%s: %d rows", name, row_count)
            drop_scratch_tables(*scratch_tables)
            scratch_tables = [docs]
    return docs


def write_sequences(
    spark: SparkSession, data_dir: str, output: str, labelled_path: str | None = None
) -> DataFrame:
    """Run all stages and write one row per training sequence to ``output``.

    Existing output is overwritten only if it is a previously written table. If ``labelled_path`` is given,
    the language identification model is fitted on that table.
    """
    input_paths = [table_path(data_dir, name) for name in ("documents", "benchmark")]
    check_no_path_overlap(
        spark, [*input_paths, labelled_path] if labelled_path else input_paths, [output]
    )
    check_safe_to_overwrite(spark, output, "part-*.parquet")
    languages = (
        fit_languages(spark.read.parquet(labelled_path)) if labelled_path else None
    )
    with scratch_scope(spark):
        return write_table(assemble_sequences(run(spark, data_dir, languages)), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences for a corpus, and log the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the Parquet table of sequences")
    parser.add_argument(
        "--labelled",
        help="Parquet table with text and lang to learn the languages from",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    write_sequences(get_spark(), args.data_dir, args.output, args.labelled)


if __name__ == "__main__":
    main()
