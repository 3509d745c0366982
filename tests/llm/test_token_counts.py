import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallyworks.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import SYLLABLES, INTERNAL_COLUMN_NAMES, generate_text


def count_tokens_greedy(vocab, text):
    """Return the word, token and unknown-word counts using greedy longest-prefix matching."""
    max_token_length = max(map(len, vocab), default=0)
    counts = []
    for word in text.split():
        word, offset, count = b" " + word, 0, 0
        while offset is not None and offset < len(word):
            ends = range(min(offset + max_token_length, len(word)), offset, -1)
            offset, count = (
                next((end for end in ends if word[offset:end] in vocab), None),
                count + 1,
            )
        counts.append(offset and count)
    return len(counts), sum(count or 1 for count in counts), counts.count(None)


@given(
    st.sets(st.from_regex(rb" ?[ab]{1,5}| ", fullmatch=True), max_size=14),
    st.lists(st.from_regex(rb"[aab c]{0,30}", fullmatch=True), max_size=5),
    st.sampled_from([1, 40]),
)
@settings(deadline=None, max_examples=200)
def test_counts_match_greedy_reference(vocab, texts, num_repeats):
    counts = LongestMatchAutomaton(vocab).count(texts * num_repeats).to_pylist()
    assert [tuple(row.values()) for row in counts] == [
        count_tokens_greedy(vocab, text) for text in texts
    ] * num_repeats


def test_counts_match_wordpiece_tokenizer(tmp_path):
    vocab = ["[UNK]", "k", "ka", "kalo", "lo", "mi", "tu", "ren"]
    vocab += ["##a", "##k", "##lo", "##lomi", "##mi", "##tusa", "##tu"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab))
    tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(vocab)}, unk_token="[UNK]"
    )
    text = generate_text(random.Random(1), 500)
    tokens = [
        token.value for word in text.split() for token in tokenizer.tokenize(word)
    ]
    counts = LongestMatchAutomaton(read_vocabulary(str(tmp_path / "vocab.txt"))).count(
        [text.encode()]
    )
    assert counts.to_pylist() == [
        {"n_words": 500, "n_tokens": len(tokens), "n_unknown": tokens.count("[UNK]")}
    ]


@pytest.mark.parametrize("empty", [False, True])
def test_default_vocabulary_handles_edge_cases(frame, cluttered, empty):
    vocab = set(read_vocabulary())
    rng = random.Random(2)
    texts = [None, "", " \n", "漢字🙂\x00", "twice", "twice", "ab" * 100_000]
    texts += [generate_text(rng, 300, language) for language in SYLLABLES]
    texts = [] if empty else texts
    docs_df = cluttered(frame([(None, text) for text in texts]), "n_tokens")
    counts_df = count_tokens(docs_df, LongestMatchAutomaton(vocab))
    assert [row[-3:] for row in counts_df.collect()] == [
        count_tokens_greedy(vocab, (text or "").encode()) for text in texts
    ]
    assert counts_df.columns == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        "n_words",
        "n_tokens",
        "n_unknown",
    ]
