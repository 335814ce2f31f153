"""Texts that once stopped a job or gave different ids; all are made up for the tests."""
from dataclasses import replace

import numpy as np

from paylens.llm.byte_pairs import Vocabulary, _kept, Encoder
from paylens.llm.personal_data import plain_spans


def test_long_runs_of_zeros_are_a_valid_part_of_an_address():
    zeros = "0" * 5000
    assert plain_spans(f"{zeros}.1.2.3") == [("ip", 0, 5006)]
    assert plain_spans(f"{zeros}256.1.2.3") == [] and plain_spans("0.00.000.255") == [("ip", 0, 12)]


def test_encoders_with_and_without_special_tokens_are_kept_apart():
    plain = Vocabulary([bytes([b]) for b in range(256)] + [b"<end>"], np.empty((0, 3), np.int32), {})
    special = replace(plain, special={"<end>": 256})
    assert _kept(Encoder, plain) is not _kept(Encoder, special)
    assert _kept(Encoder, special) is _kept(Encoder, replace(special))
