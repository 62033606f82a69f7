import base64
import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from text_samples import documents, odd_texts, seeded, sentence
from tokenizers import Tokenizer

from venuegeo.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, decode_ids, encode_texts
from venuegeo.llm.packing import PackingOptions, fill_windows, pack_documents, spread_evenly


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def made_texts(seed):
    rng = seeded(seed)
    letters = "abcdefgh  \n\t'sté漢字😀019.,!?-ABC\u00a0\u2028"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(120)]
    texts += ["internationalisation" * 30, "they'll we've I'm 1234567 don't", "   leading and trailing   ",
              "<|endoftext|> as plain text", "aaaaabaaaab" * 40, "=" * 333, " " * 700 + "x"]
    return texts + [sentence(rng, 2500)] + odd_texts()


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_those_of_merging_and_decode_to_the_text(spark, folder, name):
    path = os.path.join(folder, name)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    merging = tiktoken.Encoding("merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_texts(1)
    found = {r.doc_id: r for r in decode_ids(encode_texts(documents(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == merging.encode_ordinary(text or ""), text
        assert bytes(found[i].decoded) == (text or "").encode()


def test_incompatible_longest_match_is_given_up():
    tokens = [b"a", b"b", b"c", b"bc", b"ab"]  # "abc": the longest match "ab" would leave "c", but "bc" merges first
    encoder = BytePairEncoder(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    assert encoder.encode_piece("abc") == [0, 3]


def test_every_id_lies_in_one_place_of_a_window(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = made_texts(2)
    pieces = pack_documents(documents(spark, texts), path).collect()
    by_document, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        by_window[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(by_document[i])
        assert [x for _, part, _ in parts for x in part] == ids
        assert [s for s, _, _ in parts] == np.cumsum([0] + [len(part) for _, part, _ in parts])[:-1].tolist()
        assert {n for _, _, n in parts} == {len(ids)}
    for window in by_window.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end and length > 0
            end += length
        assert end <= 1024


def test_windows_are_few_and_near_equal():
    rng = seeded(3)
    for _ in range(50):
        sizes = [rng.randrange(1, 257) for _ in range(rng.randrange(1, 400))]
        windows = fill_windows(sizes, 1024)
        sums = [sum(sizes[i] for i in w) for w in windows]
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        assert max(sums) <= 1024 and len(windows) <= -(-sum(sizes) // 1024) + 1
        assert max(sums) - min(sums) <= 256
    assert fill_windows([], 1024) == []
    assert sorted(map(sorted, spread_evenly([8, 7, 6, 5, 4], 2))) in ([[0, 1], [2, 3, 4]], [[0, 3], [1, 2, 4]], [[0, 2], [1, 3, 4]])


def test_little_padding_and_odd_rows(spark, folder):
    path, rng = os.path.join(folder, "byte_bpe_50k.json"), seeded(4)
    df = documents(spark, [sentence(rng, rng.randrange(1, 900)) for _ in range(400)]).coalesce(1)
    pieces = pack_documents(df, path)
    tokens, windows = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert tokens > 0.98 * 1024 * windows
    odd = spark.createDataFrame([(None, "a"), (None, None), (3, "a"), (3, "a")], "doc_id long, text string")
    assert pack_documents(odd, path, options=PackingOptions(capacity=2, piece=1, group=1)).count() == 4
    assert pack_documents(odd.limit(0), path).count() == 0
