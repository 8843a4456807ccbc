"""Encoding by words equals the tokenizers library, also for strings that name special tokens."""

import random

import pytest
from tokenizers import Tokenizer

from chainlake.llm.tokens import TextEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_strings_are_encoded_as_the_library_does(name):
    path = tokenizer_file(name)
    # Made-up texts; some hold the name of a special token.
    texts = ["end <|endoftext|> of", "end<|endoftext|>", "<|startoftext|> a", "a <| b |> c", "plain words here", "", "two  spaces", "a\n\nb c"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in TextEncoder(path).encode(texts)] == [e.ids for e in expected]


class Watched:
    """A tokenizer that notes which texts go through it whole."""

    def __init__(self, tokenizer):
        self.tokenizer, self.seen = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **options):
        self.seen += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_only_words_with_uncertain_pieces_go_through_the_whole_tokenizer(name):
    rng = random.Random(4)
    letters = [chr(c) for c in range(0xC0, 0x250)]
    # Made-up words of all Latin letters, digits, signs and line feeds.
    scraps = [*letters, *map(chr, range(33, 127)), *"abcdefghij" * 20, *"\n.,1" * 10]
    texts = [" ".join("x" + "".join(rng.choices(scraps, k=rng.randrange(9))) + "y" for _ in range(20)) for _ in range(500)]
    texts += [f"{c} a{c}a" for c in letters]
    certain = {"\n", *map(chr, range(32, 127)), *map(chr, range(0xC0, 0x180))} - set("'×÷İ")
    tool = TextEncoder(tokenizer_file(name))
    tool.tokenizer = Watched(tool.tokenizer)
    assert [ids.tolist() for ids in tool.encode(texts)] == [e.ids for e in tool.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tool.tokenizer.seen and all(set(word) - certain for word in tool.tokenizer.seen)
