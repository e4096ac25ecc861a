"""Document operators against brute force. All texts are made up for these tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow.llm import language_model, lengths, mixing, near_duplicates, notices, packing, quality, repeats
from visitflow.llm.encoding import Encoder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, lang string, source string, sequence_id string, n_tokens long"


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 997}" for k in range(n))


def documents():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    passage = prose(5, 70)
    texts = [
        base, " ".join(near), base, prose(2, 90), "", None, "  \t\n ", "One two", "ONE  TWO", "É one two", prose(3, 9000),
        f"{prose(8, 30)} {passage} {prose(9, 30)}", f"{prose(10, 25)}\n{passage}\n{prose(11, 40)}", "the " * 300, "x" * 700,
        "Relesed under the MIT Licence. Nothing else.", "MIT\nlicense, apache license; MIT License",
    ]
    return [(i * 10, t, None if i % 5 == 0 else "en", f"s{i % 3}", "clash", -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SHAPE)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, n):
    words = WORDS.findall(lower(text))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = {row[0]: shingles(row[1], 5) for row in documents()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_crowd_of_form_letters(spark):
    # made-up letters: 160 shingles in all, 2 more in each pair, 20 of its own in each; 80.2 % in pairs, 78.4 % else
    form, rows = " ".join(f"form{k}" for k in range(164)), []
    for i in range(600):
        pair = " ".join(f"pair{i // 2}x{k}" for k in range(6))
        own = " ".join(f"own{i}x{k}" for k in range(16))
        rows.append((i, f"{form} {own} {pair}"))
    sets = [shingles(text, 5) for _, text in rows[:3]]
    assert [len(sets[0] & s) for s in sets] == [182, 162, 160]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_repeats_in_rows_that_share_an_id(spark):
    passage, own = prose(5, 70), prose(8, 60)
    rows = [(5, f"{own} {passage}"), (5, prose(9, 60)), (6, f"{passage} end"), (None, f"{passage} and more"), (None, prose(3, 80)), (7, own[:100])]
    found = {(r.doc_id, r.text) for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(5, prose(9, 60)), (None, prose(3, 80)), (7, own[:100])} < found and len(found) == 6
    assert {len(t) for i, t in found if t not in dict(rows).values()} <= set(range(len(own) + 3))


@pytest.mark.parametrize("per_task", [4_096, 1])
def test_repeats_equal_every_window(docs, empty, monkeypatch, per_task):
    monkeypatch.setattr(repeats, "TASK_STRETCHES", per_task)  # 1: all shared anchors are too crowded for a task
    size = 200
    bodies = {row[0]: (row[1] or "").encode() for row in documents()}
    times = Counter(b[k : k + size] for b in bodies.values() for k in range(len(b) - size + 1))
    found = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    for i, body in bodies.items():
        covered = set()
        for k in range(len(body) - size + 1):
            if times[body[k : k + size]] > 1:
                covered.update(range(k, k + size))
        left = bytes(c for k, c in enumerate(body) if k not in covered)
        assert (found[i] or "").encode() == left
    assert found[50] is None
    assert repeats.without_repeats(empty).columns == empty.columns


def test_packing_is_an_exact_round_trip(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Encoder(folder).encode
    rows = packing.pack(packing.pieces(docs, folder)).collect()
    placed = {}
    for row in rows:
        placed.setdefault(row.sequence_id, []).append((row.offset, row.length))
        text = dict((r[0], r[1]) for r in documents())[row.doc_id]
        ids = encode(text or "") + bytes(4)
        assert zlib.crc32(ids[4 * row.start : 4 * (row.start + row.length)]) == row.ids_crc32
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(placed) == math.ceil(sum(r.length for r in rows) / packing.SEQUENCE_TOKENS)
    assert packing.pack(packing.pieces(empty, folder)).count() == 0


def test_encoding_equals_the_public_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = Encoder(folder).encode
    for text in ["a  b c", " a b ", "a \n b", "x\n\ny z", "don't stop\t now", "été là 　 x", "a b  ", "1 2,3  !", "\n a", "<|endoftext|>", "a<|endoftext|> b",
                 " " * 3000, "x" + " \n" * 1500 + "y", "a \x1c" + " " * 2000 + "\x1cb", "a" + "\u3000" * 1001 + " b"]:
        assert list(memoryview(encode(text)).cast("I")) == model.encode(text, add_special_tokens=False).ids, text


def test_encoding_of_long_runs():
    encode = Encoder(os.environ["TOKENIZER_DIR"]).encode
    assert len(encode("a" + " " * 5_000_000 + "b")) == 4 * 5_000_001
    assert len(encode("a" * 1_000_000)) == 4 * 250_000


def test_lengths_answer_every_limit(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    sizes = [len(Encoder(folder).encode(t or "")) // 4 for _, t, *_ in documents()]
    histogram = lengths.length_histogram(lengths.token_lengths(docs, folder))
    for row in histogram.collect():
        assert row.documents == sizes.count(row.n_tokens)
        assert row.truncated_tokens == sum(min(s, row.n_tokens) for s in sizes)
        assert row.share_up_to == pytest.approx(sum(s <= row.n_tokens for s in sizes) / len(sizes))
    for row in lengths.limit_report(histogram, [0, 50, 100_000]).collect():
        assert row.tokens_kept == sum(min(s, row.context_limit) for s in sizes)
    assert lengths.length_histogram(lengths.token_lengths(empty, folder)).count() == 0


def test_language_model_base_scores(docs, empty):
    words = {row[0]: [*WORDS.findall(lower(row[1])), None] for row in documents()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for row in language_model.scores(docs).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words[row.doc_id]), sum(w in counts for w in words[row.doc_id]))
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(base)
        assert math.isfinite(row.score) and row.score < 0
    assert language_model.scores(empty).count() == 0


def plain_scores(rows):
    """Scores by a model in dictionaries: uniform, word and pair estimates, mixed by how frequent the word before is."""
    words = {i: [*WORDS.findall(lower(t)), None] for i, t in rows}
    part = {i: zlib.crc32(str(i).encode()) % 7 for i in words}

    def count(ids):
        single, pairs = Counter(), Counter()
        for i in ids:
            single.update(words[i])
            pairs.update(zip([None, *words[i]], words[i]))
        return single, pairs

    def estimates(single, pairs, i):
        total = sum(single.values())
        for before, word in zip([None, *words[i]], words[i]):
            group = single[before].bit_length()
            yield group, (1 / (types + 1), single[word] / max(total, 1), pairs[before, word] / max(single[before], 1))

    learnt = [i for i in words if part[i] != 2]
    counts = count(learnt)
    types = len(counts[0])
    deleted = count([i for i in learnt if part[i] != 3])
    # the weights are learnt from estimates rounded to quarters of a power of two
    near = lambda x: 2 ** (round(math.log2(x) * 4) / 4) if x else 0
    held_out = [(g, (even, near(word), near(pair))) for i in words if part[i] == 3 for g, (even, word, pair) in estimates(*deleted, i)]
    weights = {g: [1 / 3] * 3 for g in range(66)}
    for _ in range(50):
        expected = {g: [1 / 3] * 3 for g in weights}
        for group, shares in held_out:
            mixed = [w * s for w, s in zip(weights[group], shares)]
            for k in range(3):
                expected[group][k] += mixed[k] / sum(mixed)
        weights = {g: [x / sum(e) for x in e] for g, e in expected.items()}
    return {i: sum(math.log10(sum(w * s for w, s in zip(weights[g], shares))) for g, shares in estimates(*counts, i)) for i in words}


def test_language_model_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2_000)
    rows = [(i, prose(i % 9, 40 + i)) for i in range(60)] + [(60, None), (61, "")]
    found = {r.doc_id: r.score for r in language_model.scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == pytest.approx(plain_scores(rows))


def test_counts_beyond_32_bits():
    counts = np.array([1, 2**32, 2**40 + 3], np.int64)
    assert language_model._values(language_model._planes(counts)).tolist() == counts.tolist()


def test_notices_in_a_long_text(spark):
    rows = [(1, "MIT license " * 1_000_000), (1, "no notice")]
    found = {r.n_words: r for r in notices.scan(spark.createDataFrame(rows, "doc_id long, text string")).drop("spans").collect()}
    long = found[2_000_000]
    assert (long.n_base, long.first_word, long.last_word) == (1_000_000, 0, 1_999_998) and found[2].labels == ""


def test_notices_with_and_without_errors(docs, empty):
    found = {r.doc_id: r for r in notices.scan(docs).collect()}
    assert (found[150].labels, found[150].base_labels, found[150].n_base) == ("mit", "", 0)
    assert 0.8 < found[150].score < 1 and found[150].spans[0].edits == 2
    assert (found[160].n_base, found[160].first_word, found[160].last_word, found[160].base_labels) == (3, 0, 4, "apache,mit")
    assert (found[50].n_words, found[50].first_word, found[50].score) == (0, None, 0)
    assert notices.scan(empty).count() == 0


def test_mixture_meets_its_targets(spark, docs, empty):
    cells = spark.createDataFrame([(None, "x", 100), ("b", "x", 300), ("b", "y", 600)], "source string, lang string, tokens long")
    sources = spark.createDataFrame([(None, 1.0), ("b", 3.0)], "source string, target double")
    langs = spark.createDataFrame([("x", 1.0), ("y", 1.0)], "lang string, target double")
    weights = mixing.rake(cells, {"source": sources, "lang": langs}).groupBy("lang").agg(F.sum("weight").alias("w")).collect()
    assert [r.w for r in weights] == pytest.approx([0.5, 0.5], abs=1e-3)
    rows = mixing.with_probability(docs).collect()
    assert len(rows) == len(documents()) and all(0 < r.probability <= 1 for r in rows)
    assert mixing.with_probability(empty).count() == 0


def test_mixture_to_given_targets(spark):
    rows = [(i, prose(i, 50), "en" if i % 2 else "fr", f"s{i % 3}", "a" if i % 5 else "b") for i in range(600)] + [(600, "", "en", "s0", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kind string")
    sources = spark.createDataFrame([("s0", 1.0), ("s1", 3.0), ("elsewhere", 9.0)], "source string, target double")
    kinds = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "topic string, target double")
    mixed = mixing.with_probability(docs, {"source": sources, "topic": kinds}, F.col("kind"))
    kept = F.sum(F.col("n_tokens") * F.col("probability"))
    found = {r[0]: r[1] for c in ("source", "kind") for r in mixed.groupBy(c).agg(kept).collect()}
    assert found["s2"] == 0
    assert found["s1"] / found["s0"] == pytest.approx(3, rel=0.1)
    assert found["a"] / found["b"] == pytest.approx(1, rel=0.1)
    assert mixed.filter("doc_id = 600").first().probability == 1


def test_mixture_is_fitted_until_slow_targets_hold(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("b", "x", 100), ("b", "y", 100)], "source string, lang string, tokens long")
    sources = spark.createDataFrame([("a", 0.46), ("b", 0.54)], "source string, target double")
    langs = spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, target double")
    weights = {(r.source, r.lang): r.weight for r in mixing.rake(cells, {"source": sources, "lang": langs}).collect()}
    assert weights == pytest.approx({("a", "x"): 0.46, ("b", "x"): 0.04, ("b", "y"): 0.5}, abs=2 * mixing.TOLERANCE)


def test_one_odd_document_does_not_thin_out_the_mixture(spark):
    rows = [(i, prose(i, 50), "en", "large" if i % 3 else "small") for i in range(900)] + [(900, prose(900, 50), "en", "odd")]
    mixed = mixing.with_probability(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    rates = {r.source: r.probability for r in mixed.select("source", "probability").distinct().collect()}
    assert rates["odd"] == pytest.approx(1)
    assert rates["small"] == pytest.approx(1, abs=0.01)
    assert 2 * rates["large"] / rates["small"] == pytest.approx(2**0.85, abs=0.01)
    found = {r.source: r for r in mixing.shares(mixed, "source", mixing.POWERS["source"]).collect()}
    assert found["odd"].share == pytest.approx(1 / (600 * rates["large"] + 300 * rates["small"] + 1))
    assert found["odd"].share < found["odd"].target


def test_contradictory_labels_teach_nothing(spark, docs):
    labels = spark.createDataFrame([(i * 10, k) for i in range(17) for k in (0, 1)], "doc_id long, quality int")
    assert {r.quality_score for r in quality.with_score(docs, quality.train(docs, labels)).collect()} == {0.5}


def test_quality_is_learnt_from_statistics(spark, docs, empty):
    rows = [(i, prose(i, 60) if i % 2 else "!! " * 40 + prose(i, 5).upper(), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.drop("quality"), table.select("doc_id", "quality"))
    scored = quality.with_score(table, model).filter(~quality.training_part("doc_id")).collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in scored) > 0.95 * len(scored)
    assert quality.with_score(docs, model).count() == len(documents())
    nothing = quality.train(empty, table.select("doc_id", "quality"))
    assert {r.quality_score for r in quality.with_score(docs, nothing).collect()} == {0.5}
