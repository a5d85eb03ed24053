import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.fuzzy_lines import drop_repeated_lines
from tallyhouse.llm.language import learn_languages, predict_language
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tests.llm.documents import collected, made_up, made_up_rows, words

#: The same forms without the library's guards against slow matching.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, form in PLAIN.items():
        for m in re.finditer(form, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            fits = {
                "email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield kind, m.start(), m.end()


def test_fixed_forms_match_a_plain_search(spark):
    # addresses and numbers made up for the test
    texts = [
        "mail a.b@c.example.com_d@e.org, x@y z@ @q.r", "é😀 1.2.3.4.5.6.7.8 and 300.1.1.1 and 1.1.1.256", "4111 1111-1111 1111 4111111111111112",
        "+1 (555) 010-0000 +12 +1234567890123456", "a@b" + ".c" * 5000, "1" * 20000, "x" * 20000 + "@", "+1((((", None, "",
    ]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + made_up_rows()
    got = collected(find_personal_data(made_up(spark, rows)))
    want = Counter((r[0], tuple(plain_spans(r[1]))) for r in rows)
    assert Counter((r["doc_id"], tuple((s["kind"], s["start"], s["end"]) for s in r["base"])) for r in got) == want
    assert find_personal_data(made_up(spark, [])).count() == 0


def test_contexts_of_known_data_find_new_identifiers(spark):
    # customer numbers made up for the test
    known = [(i, f"{words(i, 5)} reach me: user{i}@mail.example.com {words(i + 50, 5)}", "en", "a") for i in range(20)]
    got = collected(find_personal_data(made_up(spark, [*known, (99, "please reach me: user99[at]mail-9", "en", "a"), (98, "chapter number 123456", "en", "a")])))
    found = {r["doc_id"]: r["found"] for r in got if r["found"]}
    assert list(found) == [99] and found[99][0]["start"] == len("please reach me: ")


def test_contexts_of_found_identifiers_find_more(spark):
    # addresses and customer numbers made up for the test
    rows = [f"reach me: user{i}@mail.example.com" for i in range(100)]
    rows += [f"reach me: client-{i + 10} {words(i, 4)} account holder client-{i + 10}" for i in range(12)] + ["new account holder client-99"]
    got = collected(find_personal_data(made_up(spark, [(i, x, "en", "a") for i, x in enumerate(rows)])))
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["found"]] for r in got if r["found"]}
    assert found.pop(112) == [("email", len("new account holder "))]
    assert sorted(found) == list(range(100, 112)) and all(len(x) == 2 for x in found.values())


def test_repeated_passages_match_all_strings(spark):
    rows, length = made_up_rows(), 400
    count = Counter(raw[i : i + length] for r in rows for raw in [(r[1] or "").encode()] for i in range(len(raw) - length + 1))
    want = Counter()
    for key, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if count[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        want[key, len(raw), bytes(c for c, g in zip(raw, gone) if not g), len(re.findall(b"\1+", gone))] += 1
    got = collected(remove_repeated_passages(made_up(spark)))
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in got) == want
    assert remove_repeated_passages(made_up(spark, [])).count() == 0


def test_one_of_similar_lines_stays(spark):
    long = words(8, 400)
    rows = [(1, f"{long}\nfirst only", "en", "a"), (2, f"{long.upper()}  \n\n{words(9, 30)}", "en", "a"), (3, f"{long}s\n{long}", "en", "a"), (4, None, "en", "a"), (None, long, "en", "a")]
    got = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in collected(drop_repeated_lines(made_up(spark, rows)))}
    assert got[1] == (2, 0, rows[0][1]) and got[2] == (3, 1, f"\n{words(9, 30)}")
    assert got[3] == (2, 2, "") and got[4] == (1, 0, "") and got[None] == (1, 1, "")
    assert drop_repeated_lines(made_up(spark, [])).count() == 0


def test_similar_lines_of_any_length_are_found(spark):
    # made-up lines, and copies in which words or characters are replaced up to an edit similarity of 0.8
    draw, lines = random.Random(5), []
    for i in range(120):
        line = words(1000 + i, [5, 7, 10, 20, 35, 50][i % 6])
        new, left = line.split(" "), len(line) // 5
        for k in draw.sample(range(len(new)), len(new)):
            if len(new[k]) > left:
                break
            left -= len(new[k])
            new[k] = "".join(draw.choice("xyz") for _ in new[k])
        lines += [line, " ".join(new)]
    lines += ["文字列の比較は行ごとに行う", "文字列の比較は列ごとに行う", "abcde", "abxde", "abcdefghi", "abcdefgh", "wxyz", "wxy"]
    docs = made_up(spark, [(i, x, "en", "a") for i, x in enumerate(lines)])
    one, other = (docs.selectExpr(f"doc_id {x}", f"text text_{x}") for x in "ab")
    near = one.join(other, F.expr("a < b and levenshtein(text_a, text_b) <= 0.2 * greatest(length(text_a), length(text_b))"))
    want = {r["b"] for r in near.select("b").collect()}
    got = {r["doc_id"] for r in drop_repeated_lines(docs).where("n_removed = 1").collect()}
    assert len(want) == 123 and got <= want and len(got) >= 0.98 * len(want)
    assert {241, 243, 245} <= got


def test_languages_are_told_apart_on_unseen_texts(spark):
    # invented languages: each has its own letters
    letters = {"en": "aeinorst", "de": "aeinorsz", "fr": "aeiouqlv", "es": "aeiouzlc"}
    def text(lang, i):
        return words(i, 40).translate({ord(c): letters[lang][n % 8] for n, c in enumerate("abcdefghiklmnoprstuw")})
    rows = [(i, text(lang, i), lang if i % 2 else None, "a") for i in range(200) for lang in [list(letters)[i // 2 % 4]]]
    docs = made_up(spark, rows + [(900, None, "en", "a"), (901, "12 !", "en", "a")])
    told = {r["doc_id"]: r for r in collected(predict_language(docs, learn_languages(docs)))}
    right = [told[i]["lang_pred"] == list(letters)[i // 2 % 4] for i in range(0, 200, 2)]
    assert sum(right) >= 95 and all(0 <= r["score"] <= 1 for r in told.values())
    assert told[900]["lang_pred"] == told[901]["lang_pred"] == "und"
    assert learn_languages(made_up(spark, [])) is None
    assert predict_language(docs, None).where("lang_pred is null").count() == 200
