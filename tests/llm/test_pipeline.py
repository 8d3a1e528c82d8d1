import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchframe.llm import queries
from matchframe.llm.language import fit_languages
from matchframe.llm.tokenizer import tokenizer_path
from matchframe.runtime import materialize
from tests.llm.support import collect_sorted_by_id, generate_text, write_corpus


def test_stages_filter_or_redact_dirty_documents_and_preserve_clean_ones(
    spark, tmp_path
):
    benchmark_text = generate_text(100, 30)
    clean_texts = {
        doc_id: generate_text(doc_id, 120, "aa" if doc_id % 2 else "bb")
        for doc_id in range(20)
    }
    clean_texts[20] = f"{generate_text(20, 60, 'aa')} {generate_text(20, 60, 'bb')}"
    # The password is a dummy test value.
    dirty_texts = {
        30: "1234 5678",
        31: None,
        32: clean_texts[1].upper(),
        33: f"{generate_text(33, 60)} {benchmark_text}",
    }
    dirty_texts[34] = f"{generate_text(34, 120)} password: hunter2hunter2"
    texts = clean_texts | dirty_texts
    documents = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents, [(0, benchmark_text)])

    docs_df, dropped_ids = queries.load(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.join(output_df, "doc_id", "anti").collect()}
        )
        docs_df = output_df
    assert dropped_ids == [{30, 31}, {32}, {33}, set()]
    expected = clean_texts | {34: f"{generate_text(34, 120)} password: [REDACTED]"}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces} == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected.items()
    }
    assert len({row.sequence_id for row in pieces}) == -(
        -sum(row.length for row in pieces) // 4096
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_main_writes_assembled_sequences_and_logs_each_stage(spark, tmp_path, caplog):
    texts = [generate_text(i % 5, 120) for i in range(6)]
    corpus_dir = write_corpus(
        tmp_path,
        [(doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)],
    )
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"])
    (sequence,) = spark.read.parquet(f"{corpus_dir}/sequences").collect()
    assert (sorted(sequence.doc_ids), len(sequence.ids)) == (
        [0, 1, 2, 3, 4],
        4 * sequence.length,
    )
    log_messages = [
        record.getMessage()
        for record in caplog.records
        if record.name == corpus_pipeline.log.name
    ]
    assert log_messages[:2] == ["language_id: 6 rows", "simhash_near_dedup: 5 rows"]
    with pytest.raises(ValueError, match="would replace"):
        corpus_pipeline.write_sequences(
            spark, corpus_dir, f"{corpus_dir}/documents.parquet"
        )


def test_unlabelled_corpus_requires_labelled_table_and_failure_preserves_output(
    spark, tmp_path
):
    (tmp_path / "labelled").mkdir()
    labelled_dir = write_corpus(
        tmp_path / "labelled",
        [(0, generate_text(0, 500, lang), lang) for lang in ("aa", "bb")],
    )
    corpus_dir = write_corpus(
        tmp_path,
        [
            (1, generate_text(1, 80, "aa")),
            (2, generate_text(2, 80, "bb")),
            (3, generate_text(3, 80, "cc")),
        ],
    )
    language_model = fit_languages(queries.load(spark, labelled_dir))
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, queries.load(spark, corpus_dir), corpus_dir, language_model
    )
    assert [(row.doc_id, row.lang) for row in collect_sorted_by_id(filtered_df)] == [
        (1, "aa"),
        (2, "bb"),
    ]

    corpus_pipeline.main(
        [
            corpus_dir,
            f"{corpus_dir}/sequences",
            "--labelled",
            f"{labelled_dir}/documents.parquet",
        ]
    )
    with pytest.raises(ValueError, match="No language was learned"):
        corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"])
    assert sorted(spark.read.parquet(f"{corpus_dir}/sequences").first().doc_ids) == [
        1,
        2,
    ]


def test_stages_process_very_long_texts_without_truncation(spark, tmp_path):
    long_text = generate_text(1, 200_000)
    benchmark_text = generate_text(2, 12_000)
    # The password is a dummy test value.
    texts = [
        f"{long_text} password: hunter2hunter2",
        f"{long_text} PASSWORD: hunter2hunter2",
        f"{generate_text(3, 200_000)} {benchmark_text}",
    ]
    documents = [
        (doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    documents.append(
        (3, f"{generate_text(4, 5000)} {generate_text(4, 200_000, 'cc')}", None)
    )
    pieces = (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents, [(0, benchmark_text)])
        )
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = tokenizer.encode(
        f"{long_text} password: [REDACTED]", add_special_tokens=False
    ).ids
    assert {row.doc_id for row in pieces} == {0}
    assert np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist() == [
        *expected,
        1,
    ]
