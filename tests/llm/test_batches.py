import pyarrow as pa

from pagelift.llm.batches import iter_text_chunks


def collect_chunks(texts: list[str], *args) -> list[tuple]:
    sliced = pa.array(["sliced off", *texts])[1:]
    return [
        (rows.start, rows.stop, chunk.to_pylist())
        for rows, chunk in iter_text_chunks(sliced, *args)
    ]


def test_batches_short_texts_and_splits_long_texts_after_whitespace():
    assert collect_chunks(["a", "", "one two\nthrée four", "unbreakable", "b"], 4) == [
        (0, 2, ["a", ""]),
        (2, 3, ["one two\n"]),
        (2, 3, ["thrée "]),
        (2, 3, ["four"]),
        (3, 4, ["unbreakable"]),
        (4, 5, ["b"]),
    ]


def test_handles_custom_delimiter_and_empty_input():
    assert collect_chunks(["a b,c d,"], 1, b",") == [(0, 1, ["a b,"]), (0, 1, ["c d,"])]
    assert collect_chunks([], 1) == []
