"""Text operators against plain definitions on small tables made up here."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomstat.llm import contamination, exchange, mixing, near_duplicates, quality, repeated_passages, surrogates, token_files, toxicity, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, size string, _key string, n string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, a shared passage, long, short, empty and null ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices(string.ascii_letters, k=rng.randint(1, 5)))
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(30))
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base), "a b", "A  b", "é ß\tx", "", None, "   ", "w " * 3000]
    for k in range(12):
        edited = base.copy()
        for _ in range(k):
            edited[rng.randrange(120)] = word()
        texts.append("\n".join(edited))
        texts.append(" ".join([*(word() for _ in range(20)), passage, *(word() for _ in range(k))]))
    rows = list(enumerate(texts, start=5))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s" if i % 3 else None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def test_words_match_their_definition(texts):
    column = pa.array([t for _, t in texts], pa.string())
    found = words.split_words(column)
    plain = [w for _, t in texts for w in WORD.findall(t or "")]
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == plain
    assert found.counts.tolist() == [len(WORD.findall(t or "")) for _, t in texts]
    assert len(set(found.hashes().tolist())) == len(set(plain))


def test_words_hash_alike_wherever_they_stand():
    """Among them one word longer than what is hashed at once."""
    long = "ab" * words.HASHED_BYTES
    text = ["one two", f"{long} two " + "filler " * 60_000 + f"one {long}", None, "two one"]
    split = words.split_words(pa.array(text))
    hashes, first = split.hashes(), split.first
    assert len({hashes[0], hashes[first[1] - 1], hashes[2]}) == 3
    assert hashes[0] == hashes[first[2] - 2] == hashes[-1] and hashes[1] == hashes[3] == hashes[-2] and hashes[2] == hashes[first[2] - 1]


def test_repeated_passages_equal_brute_force(docs, texts):
    window, first, want = 13, {}, {}
    split = {i: WORD.findall(t or "") for i, t in texts}
    for i, own in split.items():
        for k in range(len(own) - window + 1):
            run = tuple(own[k:k + window])
            first[run] = min(first.get(run, i), i)
    for i, own in split.items():
        gone = {j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(k, k + window)}
        want[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 500


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, size, percent):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for i, t in texts:
        own = WORD.findall((t or "").translate(fold))
        sets[i] = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 4


def test_one_of_each_tells_rows_by_id_and_text(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (3, text("a")), (3, text("c")), (4, text("b") + " end"), (4, text("b")),
            (5, text("d")), (5, text("d") + " end"), (None, text("a")), (6, ""), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    fives = [r for r in got if r[0] == 5]
    want = [rows[0], rows[2], rows[4], rows[9], rows[10], rows[11]]
    assert len(fives) == 1 and sorted(map(str, got)) == sorted(map(str, want + fives))


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/ids", file, end_id=2)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in sorted(texts)]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()


def test_packed_ids_allow_random_access(tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << 17, 200_000).astype(np.uint32)
    writer = token_files.TokenWriter(f"file://{tmp_path}/a/x.ids", 17)
    writer.add(ids[:70_000], np.array([70_000]), pa.array([1]))
    writer.add(ids[70_000:], np.array([0, 130_000]), pa.array([None, 3], pa.int64()))
    assert writer.close() == (3, 200_000)
    file = token_files.TokenFile(f"file://{tmp_path}/a/x.ids")
    assert file.doc_ids.to_pylist() == [1, None, 3] and file.before.tolist() == [0, 70_000, 70_000, 200_000]
    for start, stop in ((0, 1), (65_535, 65_537), (131_000, 200_000), (9, 9)):
        assert (file.read(start, stop) == ids[start:stop]).all()


def test_pieces_encode_like_whole_texts():
    """Odd spacing made up for the test."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        encoder = token_files.PieceEncoder(source.read())
    odd = ["  a  b\n\n c", "it's we'll 's   x y  ", "a\tb  c  　 d", "\u0085 x \x1c y", None, "日本 語 é", " lead", "trail ", "a \x7f b"]
    ids, counts = encoder.encode(pa.array(odd * 2))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd * 2]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 7 if i % 2 else 0}", 1 + i * 7919 % 50) for i in range(3000)] + [(None, None, 4), (9, "s1", 0), (9, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = mixing.mix_sources(docs, F.col("words")).cache()
    again = mixing.mix_sources(docs.repartition(5), F.col("words"))
    columns = ["doc_id", "source", "words", "copies"]
    assert mixed.select(columns).exceptAll(again.select(columns)).isEmpty()
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sums}
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate([*sorted(s for s in sizes if s), None])}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        level = left / sum(weights[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for r in sums:
        assert r["target"] == pytest.approx(2 * r["size"] if r["source"] in full else weights[r["source"]] * level)
        assert abs(r["taken"] - r["target"]) <= 50
    assert mixed.agg(F.max("copies")).first()[0] <= 2 and mixed.count() == len(rows)


def test_benchmark_items_are_found(spark, docs):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("aeioubcdfg", k=5)) for _ in range(n))
    items = [(k, text(rng.randint(15, 50))) for k in range(40)]
    leaks = [(k, f"{text(90)} {items[k][1].upper()} {text(k * 9)}") for k in range(20)]
    clean = [(100 + k, text(300)) for k in range(20)] + [(200, None), (201, ""), (202, " ".join(items[0][1].split()[:6]))]
    found = contamination.benchmark_matches(spark.createDataFrame(leaks + clean, "doc_id long, text string"),
                                            spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in range(20)}


def test_items_of_common_words_alone_are_found(spark):
    """One invented text under three ids, and short questions from one template."""
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("aeioubcdfg", k=5)) for _ in range(n))
    same = text(20)
    template = ["what is the sum of one and two", "what is the sum of two and one", "what is the one and two sum of"]
    items = [(k, same) for k in range(3)] + [(10 + k, t) for k, t in enumerate(template)] + [(20 + k, text(20)) for k in range(20)]
    docs = [(1, f"{text(50)} {same} {text(50)}"), (2, f"{text(40)} {template[0]} {text(9)}"), (3, text(200))]
    found = contamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(1, 0), (1, 1), (1, 2), (2, 10)} <= got and all(doc < 3 for doc, _ in got)


def test_scores_do_not_hang_on_the_shares_of_a_benchmark(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices([a + b for a in "bcdfg" for b in "aeiou"], k=n))
    items = spark.createDataFrame([(k, text(rng.randint(8, 30))) for k in range(40)] + [(50, None)], "item_id long, text string")
    question, answer = F.col("text"), F.lit("")
    docs = items.select(F.col("item_id").alias("doc_id"), F.expr("substring(text, 1, int(length(text) * 0.8))").alias("text"))
    one, many = ({(r["doc_id"], r["item_id"]): r["score"] for r in contamination.contaminated_documents(
        docs, items, question, answer, index_items=n).collect()} for n in (50, 9))
    assert len(one) >= 40 and many == pytest.approx(one)


def _scores_by_definition(docs, items):
    """Every passage scored against every item, and the share of its trigrams that each part finds."""
    split = lambda text: re.findall(r"[^\W\d_]+", text.lower())
    bags = {k: Counter(split(t)) for k, t in items}
    rarity = {w: math.log1p((len(items) - n + 0.5) / (n + 0.5)) for w, n in Counter(w for b in bags.values() for w in b).items()}
    weigh = lambda bag, w: rarity[w] * bag[w] * 2.2 / (bag[w] + 1.2)
    grams = lambda part, n: {tuple(part[i:i + n]) for i in range(len(part) - n + 1)}
    out = {}
    for (doc, text), (item, given) in itertools.product(docs, items):
        words, own = split(text), split(given)
        step = max(16, 1 << (len(own) - 1).bit_length())
        cut = math.ceil(len(own) * 0.75)
        for start in range(0, len(words), step):
            passage = words[start:start + 2 * step]
            score = sum(weigh(bags[item], w) for w in bags[item].keys() & set(passage)) / sum(weigh(bags[item], w) for w in bags[item])
            parts = [len(grams(p, min(3, len(p))) & grams(passage, min(3, len(p)))) / len(grams(p, min(3, len(p)))) for p in (own[:cut], own[cut:])]
            if score >= 0.6 and min(parts) >= 0.5:
                out[doc, item] = max(out.get((doc, item), 0), score)
    return out


def test_benchmark_matches_equal_brute_force(spark):
    """Invented texts with whole, cut and scattered items of very different lengths."""
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices([a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmn"], k=n))
    items = [(k, text(rng.choice([5, 12, 20, 40, 90]))) for k in range(40)]
    part = lambda t, share: " ".join(t.split()[:int(len(t.split()) * share)])
    docs = [(k, f"{text(rng.randint(0, 150))} {part(items[k % 40][1], rng.choice([0.5, 0.8, 0.9, 1]))} {text(60)}") for k in range(120)]
    found = contamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = _scores_by_definition(docs, items)
    assert len(want) > 50 and {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()} == pytest.approx(want)


def test_a_long_item_changes_no_other_result(spark):
    """A question and its answer 250 invented words apart are no match, whatever else is in the benchmark."""
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("aeioubcdfg", k=5)) for _ in range(n))
    items = [(k, text(40)) for k in range(20)]
    docs = spark.createDataFrame([(1, " ".join((*items[0][1].split()[:30], text(250), *items[0][1].split()[30:]))), (2, f"{text(80)} {items[1][1]}")], "doc_id long, text string")
    for more in ([], [(99, text(700))]):
        found = contamination.benchmark_matches(docs, spark.createDataFrame(items + more, "item_id long, text string")).collect()
        assert [(r["doc_id"], r["item_id"]) for r in found] == [(2, 1)]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    """Invented words; 'zorg' stands for an insult."""
    rng = random.Random(9)
    sentence = lambda: " ".join(rng.choices([f"w{k}" for k in range(200)], k=8))
    rows = []
    for i in range(400):
        parts = [sentence() for _ in range(rng.randint(2, 12))]
        if i % 5 == 0:
            parts[len(parts) // 2] = "you zorg " + parts[len(parts) // 2]
        rows.append((i, ". ".join(parts), int(i % 5 == 0)))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxic_documents(docs, labels, F.col("doc_id") % 4 != 2).collect()}
    held = [(got[i], t, y) for i, t, y in rows if i % 4 == 2]
    assert all((r["score"] >= 0.3) == bool(y) for r, _, y in held)
    assert all(t.encode()[r["worst_sentence_at"]:].startswith(b"you zorg") for r, t, y in held if y)
    assert got[900]["score"] == got[901]["score"] == 0 and got[900]["worst_sentence_at"] is None


def test_quality_leans_on_the_site(spark):
    """Invented junk and prose; one host holds junk only."""
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choices([f"w{'abcdefgh'[k % 8]}{'xyz'[k % 3]}" for k in range(24)], k=60)) + "."
    rows = [(i, prose() if i % 4 else "BUY!!! " * 30, "bad" if i % 4 == 0 else f"h{i % 3}") for i in range(240)]
    unclear = [(1000, "ok", "bad"), (1001, "ok", "h1"), (1002, None, None)]
    docs = spark.createDataFrame(rows + unclear, "doc_id long, text string, host string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _, _ in rows[:160]], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.document_quality(docs, labels, F.col("host"), F.lit(None)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 > 0) for i in range(160, 240))
    assert got[1000] < got[1001] and 1002 in got


def test_surrogates_are_distinct_and_consistent(spark):
    """All personal data here is made up for the test."""
    texts = [f"Mr Smith wrote u{k}@corp.example from 10.0.0.{k} or +1 (212) 555-01{k:02d}." for k in range(60)]
    texts += ["Frau SCHMIDT and Mr. Smith", "Господин Иванов", "card 4111 1111 1111 1111, again 4111 1111 1111 1111", "nothing", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, b"key").collect()}
    names = {got[k].split()[1] for k in range(60)} | {got[60].split()[-1]}
    assert len(names) == 1 and names.isdisjoint({"Smith"}) and got[60].split()[1].isupper()
    assert len({re.search(r"\S+@\S+", got[k])[0] for k in range(60)}) == 60
    assert re.fullmatch(r"Господин [А-Яа-яё]+", got[61]) and got[61] != texts[61]
    card = re.findall(r"\d{4} \d{4} \d{4} \d{4}", got[62])
    assert len(card) == 2 and card[0] == card[1] != "4111 1111 1111 1111"
    assert [got[k] for k in (63, 64, 65)] == ["nothing", "", None]


def test_secrets_of_either_case_and_phones_before_other_numbers(spark):
    """All personal data here is made up for the test."""
    secret, phones = "0a1b2c3d4e" * 4, ["+1 (826) 555-0181", "+49 (30) 5550-1234"]
    after = ["", " 190.137.223.204", " 4111 1111 1111 1111", f" {secret}", " 12bob@corp.example", " 42 times"]
    texts = [f"{phones[0]}{x}" for x in after] + [f"{phones[1]}{x}" for x in after[:-1]] + [secret, secret.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    for k, phone in ((0, phones[0]), (6, phones[1])):
        assert len({t[:len(phone)] for t in got[k:k + 5]}) == 1 and got[k] != phone
        assert re.fullmatch(r" \d+\.\d+\.\d+\.\d+", got[k + 1][len(phone):]) and "137.223" not in got[k + 1]
        assert "1111" not in got[k + 2] and got[k + 3][len(phone) + 1:] == got[-2] and "bob" not in got[k + 4]
    assert got[5] == f"{got[0]} 42 times"
    assert re.fullmatch("[0-9A-F]{40}", got[-1]) and got[-1].lower() == got[-2] != secret


def test_whole_names_are_replaced_wherever_they_recur(spark):
    """All names here are made up for the test."""
    texts = ["Mr. John Smith came. Smith left, then John Smith's dog. SMITH!", "Mr Smith", "Smith and John without a title",
             "Herr Ludwig van Beethoven, Beethoven", "Miss the train. The end", "Mrs. Jane Smith, Mr. John Smith, Jane Smith",
             "Mr. J. O'Brien. O'Brien, I think"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    first, last = re.match(r"Mr\. (\w+) (\w+) came", got[0]).groups()
    assert {first, last}.isdisjoint({"John", "Smith"}) and first != last
    assert got[0] == f"Mr. {first} {last} came. {last} left, then {first} {last}'s dog. {last.upper()}!"
    assert got[1] == f"Mr {last}" and got[2] == texts[2]
    assert re.fullmatch(r"Herr (?!Ludwig)\w+ van (?!Beeth)(\w+), \1", got[3]) and got[4].endswith(" train. The end")
    assert re.fullmatch(rf"Mrs\. (?!Jane)(\w+ (?!Smith)\w+), Mr\. {first} {last}, \1", got[5])
    assert re.fullmatch(r"Mr\. (?!J)\w+\. O'(?!Brien)(\w+)\. O'\1, I think", got[6])


def test_surrogates_keep_their_type(spark):
    """All personal data here is made up for the test."""
    texts = ["+1 (212) 555-0101", "+49 (30) 5550-1234", "4111 1111 1111 1111", "Mr Παπαδόπουλος", "Mr 王", "Mrs აკაკი", "GB82 WEST 1234 5698 7654 32",
             "219-09-9999", "12 Oak Hill Road", "Lindenstraße 7b", "Dr. John Smith met Mary Jones. Smith left", "In 2019 Road works began, 555-12 of 40"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert all(a != b for a, b in zip(got[:-1], texts)) and got[-1] == texts[-1]
    shapes = [r"\+1 \(\d{3}\) \d{3}-\d{4}", r"\+49 \(\d\d\) \d{4}-\d{4}", r"4\d{3}( \d{4}){3}", "Mr [Ͱ-Ͽἀ-῿]+", "Mr [㐀-鿿]+", "Mrs [Ⴀ-ჿ]+",
              r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", r"\d{3}-\d\d-\d{4}", r"\d+ [A-Z][a-z]+ Road", r"[A-Z][a-z]+straße \d+b",
              r"Dr\. (?!John)\w+ (?!Smith)(\w+) met (?!Mary)\w+ (?!Jones)\w+\. \1 left"]
    assert [t for shape, t in zip(shapes, got) if not re.fullmatch(shape, t)] == []
    card = [int(d) for d in got[2] if d.isdigit()]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(card)) % 10 == 0
    iban = got[6].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_suffice_for_many_names(spark):
    """60,000 invented Cyrillic names, more than up to four of 15 given names in a row can tell apart."""
    letters = F.translate(F.format_string("%05d", "id"), string.digits, "абвгдежзик")
    names = spark.range(60_000).select(F.lit("woman").alias("kind"), F.concat(F.lit("Ю"), letters).alias("entity"))
    got = surrogates.assign_surrogates(names, b"key", most_turns=12)
    assert got.agg(F.count("*"), F.countDistinct("entity"), F.countDistinct("surrogate")).first() == (60_000,) * 3
    assert got.agg(F.max(F.length("surrogate"))).first()[0] <= 16


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (repeated_passages.remove_repeated_passages(none), near_duplicates.near_duplicates(none), token_files.token_index(none, file),
                mixing.mixed_documents(none), contamination.benchmark_matches(docs, items), toxicity.toxic_documents(none, labels, F.lit(True)),
                quality.scored_documents(none, labels), surrogates.replace_personal_data(none, b"key")):
        assert out.count() == 0


def test_judging_a_bucket_takes_few_bytes_a_window():
    rng, n, rows = np.random.default_rng(3), 1 << 14, []
    for chunk in range(16):
        hashes = rng.integers(0, 1 << 17, n, dtype=np.uint64)
        rows.append({"bucket": 1, "chunk": chunk, "kind": 0, "n": n, "positions": exchange.pack_deltas(np.arange(n)), "ranks": exchange.pack_deltas(np.zeros(n, np.int64)),
                     "prints": exchange.to_planes(hashes, 5), "extra": b""})
    table = pa.Table.from_pylist(rows)
    tracemalloc.start()
    try:
        judged = exchange._judge(near_duplicates._frequencies)(table)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(judged.column("n").to_pylist()) > 8 * n
    assert most < 60 * 16 * n, most / (16 * n)
