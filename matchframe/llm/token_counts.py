"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct

from matchframe.llm.batches import BATCH_BYTES, apply_text_kernel
from matchframe.llm.columns import text_or_empty, expand_struct
from matchframe.llm.tokenizer import distribute_encoder


def count_tokens(
    docs: DataFrame, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (token count using the ``tokenizer`` file) to each document.

    An Arrow UDF encodes batches of ``batch_bytes`` and returns only the counts. Long texts are split at
    boundaries that cannot affect the count. Null and empty texts get 0 in both columns. Rows are processed
    independently, without a shuffle, and other columns pass through unchanged.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)
    n_tokens = apply_text_kernel(
        lambda batch: pa.array(get_encoder().counts(batch["text"])),
        "bigint",
        batch_bytes,
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return expand_struct(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
