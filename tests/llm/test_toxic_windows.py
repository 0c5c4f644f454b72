"""Toxic words count together wherever they stand in a text; codes and words are made up for this test."""

import numpy as np
import pyarrow as pa

from showpulse.llm import toxicity


def test_words_close_together_share_a_window_at_any_place():
    plain, insults = [f"word{i}" for i in range(300)], ["grobnik", "smurt"]
    common, marked = (np.concatenate(list(toxicity._codes(pa.array([" ".join(w)])))).tobytes() for w in (plain, insults))
    texts = []
    for at in range(0, 150, 7):
        words = list(plain)
        words[at], words[at + 60] = insults
        texts.append(" ".join(words))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts) + 2)), pa.array([*texts, " ".join(plain), None])], ["doc_id", "text"])
    gains = next(toxicity._largest_gain(common, marked + common)(iter([batch]))).column("score").to_pylist()
    one = next(toxicity._largest_gain(common, marked + common)(iter([pa.RecordBatch.from_arrays(
        [pa.array([1]), pa.array([" ".join([*plain[:30], insults[0], *plain[30:]])])], ["doc_id", "text"])]))).column("score")[0].as_py()
    assert min(gains[:-2]) > 1.5 * one > 0 == gains[-2] == gains[-1]
