import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.arrays import KeyIndex, Ragged, lengths_to_offsets, splitmix64
from tallyworks.llm.words import hash_ngrams, hash_words, hash_normalized_words

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"abcdefgh", b"\0", b" ", b"\n", b"\x1c", b"\xc3"])
    ).map(b"".join)
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, size):
    hashes = hash_ngrams(hash_words(texts), range(size), pad=True)
    tokenized = [text.split() for text in texts]
    ngrams = [
        [tuple(row[i : i + size]) for i in range(max(len(row) - size + 1, bool(row)))]
        for row in tokenized
    ]
    assert hashes.lengths.tolist() == [len(row) for row in ngrams]
    flat_ngrams = [ngram for row in ngrams for ngram in row]
    assert (
        len(set(zip(flat_ngrams, hashes.values)))
        == len(set(flat_ngrams))
        == len(set(hashes.values))
    )


def test_normalized_words_ignore_case_punctuation_and_invalid_bytes():
    hashes = hash_normalized_words(
        ["Élan, «ДОМ»-7!".encode() + b"\xff", "élan дом 7".encode(), b"elan"]
    )
    assert hashes.row(0).tolist() == hashes.row(1).tolist()
    assert hashes.lengths.tolist() == [3, 3, 1] and hashes.row(2)[0] != hashes.row(0)[0]


@given(st.lists(st.lists(st.integers(0, 4))))
@settings(deadline=None)
def test_tally_counts_values_per_row(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    distinct, counts = Ragged(
        values, lengths_to_offsets([len(row) for row in rows])
    ).tally()
    expected = [
        (i, value, row.count(value))
        for i, row in enumerate(rows)
        for value in sorted(set(row))
    ]
    assert list(zip(distinct.owners, distinct.values, counts)) == expected


def test_key_index_finds_only_indexed_keys():
    keys = np.sort(splitmix64(np.arange(1, 500)))
    missing_keys = np.append(
        splitmix64(np.arange(500, 900)), np.array([0, 2**64 - 1], np.uint64)
    )
    assert KeyIndex(keys).find(keys).tolist() == list(range(499))
    assert (
        set(KeyIndex(keys).find(missing_keys))
        == set(KeyIndex(keys[:0]).find(missing_keys))
        == {-1}
    )
