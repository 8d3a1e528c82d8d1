import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm.batches import Words, by_bytes


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t\0").map(str.encode)))
def test_words_match_whitespace_split(texts):
    words = Words.of(pa.array([b"sliced off", *texts], pa.binary())[1:])
    assert words.spelled().to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert words.sizes.tolist() == [len(text.split()) for text in texts]


def test_splits_batches_by_byte_size_without_dropping_rows():
    input_batch = pa.record_batch(
        {"text": [b"x" * size for size in (3, 3, 0, 50, 4, 4, 4)]}
    )
    sizes = [
        [len(text) for text in batch["text"].to_pylist()]
        for batch in by_bytes(input_batch, 10)
    ]
    assert sizes == [[3, 3, 0], [50], [4, 4], [4]]
