import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm.arrays import intersection_sizes
from rowgate.llm.words import WordSpans, shingle_sets
from tests.llm.plain import WORD_PATTERN, build_shingles

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\x00éÉ \t\n\x1c\N{NO-BREAK SPACE}🙂", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_only_for_equal_words(texts):
    spans = WordSpans.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    assert spans.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = spans.hashes().values.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_intersection_sizes_match_python_sets(texts, width):
    actual = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [build_shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == [len(shingles) for shingles in expected]
    overlap_counts = intersection_sizes(actual)
    assert all(
        overlap_counts[i, j] == len(expected[i] & expected[j])
        for i in range(len(texts))
        for j in range(i)
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(WordSpans.of(pa.array(variants)).hashes().values.tolist())) == 100
