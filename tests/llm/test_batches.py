"""Texts are hashed in portions of bounded size."""

from spillway.llm.batches import slices


def test_a_batch_of_long_texts_is_cut_into_small_portions():
    texts = [b"x" * 99_999] * 30 + [b"y" * 2_000_000, None]
    portions = list(slices(texts))
    assert [a for a, _ in portions] == [0, *(b for _, b in portions[:-1])]
    assert portions[-1][1] == len(texts)
    assert all(b - a == 1 or sum(len(t or b"") for t in texts[a:b]) <= 500_000 for a, b in portions)
