"""Hashes of words, and tokenizers that words can't be encoded for."""

import os
import random

import numpy as np
import pytest
from tickwise.llm import token_files
from tickwise.llm.text import word_hashes


def test_equal_words_have_equal_hashes():
    rng = random.Random(7)
    words = ["".join(rng.choice("abé\x85ß") for _ in range(rng.randrange(1, 12))) for _ in range(3000)] + ["x" * 5000, "x" * 5001, "x" * 4095 + "yx", "x" * 4096 + "y"]
    text = "".join(w + rng.choice([" ", "\t\n", "\x0b", "\r\x0c "]) for w in words)
    found = word_hashes(text.encode()).tolist()
    assert len(found) == len(words) and len(set(found)) == len(set(words)) == len({*zip(words, found, strict=True)})
    assert word_hashes(b"").size == word_hashes(b" \n").size == 0 and word_hashes(b" a").tolist() == word_hashes(b"a").tolist()


def test_a_tokenizer_that_keeps_white_space_is_refused(tmp_path):
    from tokenizers import Tokenizer, models

    Tokenizer(models.BPE(vocab={"a": 0, " ": 1, "\t": 2, "\n": 3}, merges=[])).save(str(tmp_path / "plain.json"))
    with pytest.raises(ValueError):
        token_files.WordEncoder(str(tmp_path / "plain.json"))


def test_words_of_letters_go_straight_to_the_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.WordEncoder(path)
    whole = encoder.tokenizer
    # Made up: marks that join letters, letters that case folding changes, and text like the tokenizer's own tokens.
    odd = "Éa éa, don't I'LL İs ß ẞ a.b a.. x'S! µm ªº 12a3 éa. á ´a <|endoftext|> a<|endoftext|> ... a\u0085b \x1ca"
    for text in (odd, odd.upper(), "", " \n"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    encoder._ids = None
    assert encoder.encode("Plötzlich unheardofword") == encoder.encode("PLÖTZLICH unheardofword")
