import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.embeddings import near_duplicate_embeddings
from tallyhouse.llm.mixing import mix_sources, mixed_documents
from tallyhouse.llm.packing import pack_documents, plan_layout
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.token_ids import Encoder, vocabulary
from tests.llm.documents import collected, made_up, made_up_rows, words


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    texts = [r[1] or "" for r in made_up_rows()] + ["don't (stop). a..b , c\n\n  d\t", "x   y   z. <|endoftext|> e", " .. 3.14 it's É.", "ı İ ß. Σ"]
    whole = Tokenizer.from_file(tokenizer(name))
    for text, ids in zip(texts, Encoder(vocabulary(tokenizer(name)))(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text[:80]


def test_recurring_words_are_encoded_once_however_many_rare_ones_come():
    encode, asked = Encoder(vocabulary(tokenizer("byte_bpe_50k.json")), memory=100), Counter()
    whole = encode.tokenizer

    class Counting:
        def encode_batch_fast(self, pieces, **options):
            asked.update(pieces)
            return whole.encode_batch_fast(pieces, **options)

    encode.tokenizer = Counting()
    for i in range(20):
        text = "common" + "".join(f" rare{i}x{k}" for k in range(30))
        assert encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert asked["common"] == 1 and len(encode.known) + len(encode.older) <= 200


def test_packing_places_every_piece_without_gaps(spark):
    rows = [(i, words(i, i * 7 % 60), "en", "a") for i in range(150)] + made_up_rows()
    got = collected(pack_documents(made_up(spark, rows), vocabulary(tokenizer("word_bpe_49k.json")), capacity=128))
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(r["length"] for r in got)
    assert len({(r["row_number"], r["piece"]) for r in got}) == len(got) and len(sequences) <= -(-total // 128) * 1.03 + 1
    assert pack_documents(made_up(spark, []), vocabulary(tokenizer("word_bpe_49k.json"))).count() == 0


def test_layout_uses_each_piece_once():
    histogram = np.random.default_rng(3).integers(0, 50, 101)
    histogram[0] = 0
    layout = plan_layout(histogram, 100)
    assert {n: layout.placed[n] for n in range(1, 101) if histogram[n]} == {n: histogram[n] for n in range(1, 101) if histogram[n]}


def test_token_files_return_what_was_written(spark, tmp_path):
    content, folder = vocabulary(tokenizer("byte_bpe_50k.json")), f"file://{tmp_path}/tokens"
    index = write_token_files(made_up(spark), folder, content, end_id=2, length=64)
    got = sorted(collected(read_token_files(index, folder)), key=lambda r: r["start"])
    whole = Tokenizer.from_str(content)
    want = Counter((k, zlib.crc32(np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for k, t, *_ in made_up_rows())
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in got) == want
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert keys == sorted(keys)


def test_ids_that_do_not_fit_are_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        write_token_files(made_up(spark), f"file://{tmp_path}/t", vocabulary(tokenizer("byte_bpe_50k.json")), end_id=2, dtype="uint8")


def test_sources_meet_their_targets(spark):
    rows = [(i, words(i, 5 + i % 9), "en", ["a", "b", "c", None][i % 17 % 4]) for i in range(3000)] + made_up_rows()[6:10] + [(5000 + i // 3, words(i // 3, 9), "en", "c") for i in range(90)]
    got = collected(mix_sources(made_up(spark, rows)))
    total, taken, target = sum(r["size"] for r in got), Counter(), {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) and len(r["shards"]) * r["size"] == r["taken"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    mixed = mixed_documents(made_up(spark, rows))
    assert mixed.columns == made_up(spark).columns and mixed.count() == sum(len(r["shards"]) for r in got)
    assert mix_sources(made_up(spark, [])).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.05 * (i % 5)).tolist(), i % 12 % 3) for i in range(400)]
    rows += [(500 + i, rows[0][1], rows[0][2]) for i in range(5)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [None] * 16, 1), (603, [float("nan")] * 16, 1), (604, rows[0][1], None), (605, [1.0, 2.0], 1), (606, [], 1)]
    fit = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in fit])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in fit])
    link = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    root = np.array([r[0] for r in fit])
    for _ in fit:
        root = np.minimum(root, np.where(link, root, 10**9).min(1))
    want = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(n), int(c)) for r, n, c in zip(fit, link.sum(1), root)}
    frame = lambda part: spark.createDataFrame(part, "vec_id long, embedding array<double>, label int").repartition(3)
    got = collected(near_duplicate_embeddings(frame(rows), block=32))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want
    assert near_duplicate_embeddings(frame([])).count() == 0
