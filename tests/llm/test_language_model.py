"""How the language model cuts texts into words."""

import pyarrow as pa

from batchlens.llm import language_model


def test_words_are_cut_at_ascii_white_space_only():
    texts = [" One\tTWO\x0b\x0c\r\n three\x1cfour ", "\xa0É　x\x85", "", " \n ", None]
    wanted = [["one", "two", "three\x1cfour", ""], ["\xa0É　x\x85", ""], [""], [""], [""]]
    assert language_model.split_words(pa.array(texts)).to_pylist() == wanted


def test_hashes_and_endings_of_words():
    hashes, endings = language_model._hashes_and_endings(pa.array(["", "a", "ba", "cba", "é"]))
    assert endings.tolist() == [0, 97, 98 * 256 + 97, 98 * 256 + 97, 0xC3A9]
    assert len(set(hashes.tolist())) == 5
