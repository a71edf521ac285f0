"""New words are encoded many at a time, with the ids that each has alone."""

import os

import numpy as np
import pytest

from barwise.llm.pattern_packing import WORDS_TOGETHER, WordTokenizer


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("odd", [[], ["a\x01b", "\x01"]])
def test_words_encoded_together_have_the_ids_of_each_alone(odd):
    """Made-up words, some with marks, special tokens and combining characters in them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    alone, words.tokenizer = words.tokenizer, Counting(words.tokenizer)
    new = [f"Wort{i}," for i in range(1000)] + ["'s", "́x", "<|endoftext|>", "​", "\x02\x03", "don't"] + odd
    words.learn(new, np.arange(len(new), dtype=np.uint64))
    want = [alone.encode(w, add_special_tokens=False).ids for w in new]
    assert words.count.tolist() == [len(x) for x in want] and list(words.ids) == [i for x in want for i in x]
    if not odd:
        assert words.tokenizer.texts <= len(new) / WORDS_TOGETHER + 1
