"""Byte-pair ids, resampling and spelling variants against plain computations on small texts."""

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from tallyhouse.llm.byte_pairs import PATTERN, Decoder, Transducer, decode_ids, encode_texts, read_ranks
from tallyhouse.llm.jobs import byte_pair_round_trip
from tallyhouse.llm.resampling import feature_hashes, resample
from tallyhouse.llm.spelling import spelling_forms, spelling_variants
from tests.llm.documents import collected, made_up, made_up_rows, words

ODD = ["don't we'll  's\n't", "a's's \x1c\x85\xa0b", "x" * 3000, "  \n\n ", "<|endoftext|>", "é́ﬀ文字🙂🙂", "aaaaaaaaab ab aba", "12 345 ½x"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_pairs_round_trip(spark, ranks):
    rows = made_up_rows() + [(100 + i, t, "en", "a") for i, t in enumerate(ODD)]
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = collected(decode_ids(encode_texts(made_up(spark, rows), ranks), ranks, block=3))
    want = Counter((k, tuple(whole.encode_ordinary(t or "")), t or "") for k, t, *_ in rows)
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in got) == want
    assert encode_texts(made_up(spark, []), ranks).count() == 0


def test_transducer_equals_merging_by_rank():
    draw = random.Random(4)
    ranks = {bytes((b,)): b for b in range(256)}
    while len(ranks) < 330:  # merges made up for the test
        a, b = draw.sample([t for t in ranks if set(t) <= set(b"abc")], 2)
        ranks.setdefault(draw.choice([a + b, a + a]), len(ranks))
    whole = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    few = Transducer(ranks, memory=50)
    for _ in range(3000):
        text = "".join(draw.choice("abcd") for _ in range(draw.randint(1, 40)))
        assert few(text.encode()) == whole.encode_ordinary(text), text


def test_decoder_waits_for_whole_characters():
    decoder = Decoder({0: b"\xe2\x82", 1: b"\xac!", 2: b"\xff"})
    assert [decoder([0]), decoder([1]), decoder([2, 0]), decoder([], last=True)] == ["", "€!", "�", "�"]


def test_round_trip_job_gives_digests(spark, tmp_path):
    made_up(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = collected(byte_pair_round_trip(spark, str(tmp_path)))
    want = Counter((k, sha256((t or "").encode()).hexdigest()) for k, t, *_ in made_up_rows())
    assert Counter((r["doc_id"], r["decoded_sha256"]) for r in got) == want
    assert all(r["n_tokens"] == 0 and r["ids_sha256"] == sha256(b"").hexdigest() for r in got if r["doc_id"] in (7, 8))


def plain_features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(found) - n + 1)], len(found)


def test_feature_hashes_equal_plain_checksums():
    texts = [r[1] or "" for r in made_up_rows()] + ["Ab" * 9000 + " c " + "d" * 256 + " " + "e" * 255, "x", "--", "a_b C"]
    hashes, owner, count = feature_hashes([t.encode() for t in texts])
    for i, text in enumerate(texts):
        features, n = plain_features(text)
        assert sorted(hashes[owner == i].tolist()) == sorted(map(zlib.crc32, features)) and count[i] == n


def test_resampling_follows_weights_and_noise(spark):
    rows = [(i, words(i % 70, 15 + i % 40), "en", "a") for i in range(300)] + [(900 + i, t, "en", "a") for i, (_, t, *_) in enumerate(made_up_rows())]
    target = [(i, words(i, 60), "en", "a") for i in range(5)] + [(9, None, "en", "a")]
    have, want = (Counter(zlib.crc32(f) % 500 for r in part for f in plain_features(r[1])[0]) for part in (rows, target))
    s, t, expected = have.total(), want.total(), []
    for key, text, *_ in rows:
        features, n = plain_features(text)
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (s + 500) / ((have[b] + 1) * (t + 500)))) for b in (zlib.crc32(f) % 500 for f in features))
        chance = (int(sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), n))
    fit = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(fit[: 20 * len(fit) // 100])}
    got = collected(resample(made_up(spark, rows), made_up(spark, target), percent=20, buckets=500))
    assert sorted((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == sorted(r[:4] for r in expected)
    assert {r["doc_id"]: r["rank"] for r in got if r["rank"]} == rank
    assert resample(made_up(spark, []), made_up(spark, target)).count() == resample(made_up(spark, []), made_up(spark, [])).count() == 0


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [8, 8192])
def test_spelling_variants_match_all_pairs(spark, block):
    draw = random.Random(8)
    vocabulary = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): draw.randint(1, 40) for _ in range(350)}
    vocabulary |= {"a" * 300: 9, "a" * 299 + "b": 3, "a" * 301: 30, "abcdxyz": 5, "÷×÷×÷": 5}
    want = []
    for word, n in vocabulary.items():
        near = [w for w in vocabulary if one_apart(word, w)]
        best = min(near, key=lambda w: (-vocabulary[w], w), default=None)
        want.append([word, best if best and vocabulary[best] >= 2 * n else None, n, len(near)])
    forms = {w[0]: w[1] for w in want}
    for row in want:
        root = row[0]
        while forms[root]:
            root = forms[root]
        row += [root, vocabulary.get(row[1])]
    got = spelling_variants(spark.createDataFrame(list(vocabulary.items()), "word string, n long"), block=block)
    assert sorted(map(tuple, got.select("word", "form", "n", "n_near", "root", "form_n").collect())) == sorted(map(tuple, want))


def test_rare_short_and_missing_words_have_no_form(spark):
    rows = [(w,) for w in ["letter"] * 9 + ["leter"] * 3 + ["lettr"] * 2 + ["lett"] * 5 + [None, ""]]
    got = collected(spelling_forms(spark.createDataFrame(rows, "word string")))
    assert {(r["word"], r["root"], r["n_near"]) for r in got} == {("letter", "letter", 1), ("leter", "letter", 1)}
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
