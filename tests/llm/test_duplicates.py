from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.components import open_sides
from tallyhouse.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates, frequent_digests
from tallyhouse.llm.language import predict_language
from tallyhouse.llm.mixing import mix_sources, mixed_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates, may_be_similar, near_duplicates, parities
from tests.llm.documents import collected, made_up, made_up_rows, words


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def test_exact_groups_match_a_plain_grouping(spark):
    groups = defaultdict(list)
    for key, text, *_ in made_up_rows():
        groups[ascii_lower(text)].append(key)
    want = Counter((k, max((x for x in ks if x is not None), default=None), len(ks), sha256(t.encode()).hexdigest()) for t, ks in groups.items() for k in ks)
    got = collected(exact_duplicates(made_up(spark), counters=4))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_duplicates(made_up(spark, [])).count() == 0
    stays = drop_exact_duplicates(made_up(spark))
    assert stays.columns == made_up(spark).columns and stays.count() == len(groups)


def test_frequent_values_are_all_found(spark):
    rows = [(b"hot",)] * 600 + [(b"warm",)] * 300 + [(str(i).encode(),) for i in range(600)]
    found = frequent_digests(spark.createDataFrame(rows, "digest binary").repartition(5), counters=10)
    names = {bytes(r["digest"]) for r in found.collect()}
    assert {b"hot"} <= names and len(names) <= 10


def shingle_set(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_bounds_never_rule_out_similar_sets(spark):
    draw, rows = np.random.default_rng(3), []
    for size in (1, 9, 90, 900, 9000):
        for changed in (0.0, 0.1, 0.11, 0.12, 0.3, 1.0):
            one = np.unique(draw.integers(0, 2**32, size, np.uint32))
            other = np.unique(np.concatenate([one[int(len(one) * changed) :], draw.integers(0, 2**32, int(len(one) * changed), np.uint32)]))
            both = len(np.intersect1d(one, other))
            similar = both >= 0.8 * (len(one) + len(other) - both)
            rows.append((similar, *[(float(len(s)), parities(s).tolist()) for s in (one, other)]))
    trait = "struct<size: double, parity: array<bigint>>"
    made = spark.createDataFrame(rows, f"similar boolean, one {trait}, other {trait}")
    told = made.select("similar", may_be_similar(F.col("one"), F.col("other"), 0.8).alias("possible")).collect()
    assert all(r["possible"] for r in told if r["similar"])
    assert any(r["similar"] for r in told) and any(not r["possible"] for r in told)


def test_a_large_component_does_not_meet_itself(spark):
    # in bucket 1 a component of 500 nodes and a single one, in bucket 2 components of 3, 2 and 1
    rows = [(1, i, 0) for i in range(500)] + [(1, 500, 500)] + [(2, 600 + i, c) for i, c in enumerate([600, 600, 600, 603, 603, 605])]
    placed = spark.createDataFrame(rows, "bucket long, node long, component long")
    one, other = open_sides(placed, placed.groupBy("bucket", "component").agg(F.count("*").alias("n")))
    met = one.join(other.select("bucket", F.col("node").alias("b"), F.col("component").alias("cb")), "bucket")
    assert met.count() <= 3 * (500 + 11)
    pairs = Counter(frozenset((r["node"], r["b"])) for r in met.where("main or component < cb").collect())
    assert pairs == Counter(frozenset((a, b)) for k, a, c in rows for m, b, d in rows if k == m and c < d)


def test_near_groups_match_all_pairs(spark):
    base = words(7, 300).split()
    # copies with more and more words changed, so that some only reach the group through others
    chain = [(100 + i, " ".join(w if j % 60 >= i or j < 60 else f"x{j}" for j, w in enumerate(base)), "en", "a") for i in range(6)]
    rows = made_up_rows() + chain
    sets = [shingle_set(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = defaultdict(list)
    for i, r in enumerate(root):
        ids[r].append(rows[i][0])
    want = Counter((k, min((x for x in v if x is not None), default=None), len(v)) for v in ids.values() for k in v)
    got = collected(near_duplicates(made_up(spark, rows)))
    assert Counter((r["doc_id"], r["class_id"], r["class_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(ids)
    assert near_duplicates(made_up(spark, [])).count() == 0
    stays = drop_near_duplicates(made_up(spark, rows))
    assert stays.columns == made_up(spark).columns and stays.count() == len(ids)


def test_pipeline_steps_keep_rows_apart_that_differ_in_nulls_alone(spark):
    schema = "doc_id long, text string, source string, _language string, row_hash string, tags array<string>"
    one, other = words(31, 40), words(32, 40)
    # made up for the test: hashes pass over nulls, so these pairs of rows look alike to them
    rows = [(1, one, None, "x", None, None), (1, other, None, None, "x", None), (None, "a", "b", None, None, [None, "t"]),
            (None, "b", None, "b", None, ["t", None]), (7, None, "a", None, None, None), (7, "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    told = predict_language(docs, None).drop("lang_pred", "score")
    assert told.columns == docs.columns and Counter(map(str, told.collect())) == Counter(map(str, docs.collect()))
    assert {r["text"] for r in drop_exact_duplicates(docs).collect()} == {one, other, "a", "b", None}
    assert drop_near_duplicates(docs).where("doc_id = 1").count() == 2
    wanted = mix_sources(docs).select("doc_id", F.size("shards").alias("n"), "size").collect()
    mixed = mixed_documents(docs)
    assert mixed.count() == sum(r["n"] for r in wanted) and mixed.columns == docs.columns
    assert Counter(r["text"] in (one, other) for r in mixed.collect())[True] == sum(r["n"] for r in wanted if r["size"] == 40)
